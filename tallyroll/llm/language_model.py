"""Score documents with a hidden Markov language model that is trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. Each frequent word gets its own model
symbol. All other words share one rare-word symbol, whose probability is split in proportion to their smoothed counts.
This bounds the size of the model shipped to tasks, while rare-word counts, which grow with the corpus, stay in a table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.hidden_markov import (
    HiddenMarkovModel,
    fit_baum_welch,
    get_symbol_dtype,
)
from tallyroll.llm.joins import salted_join
from tallyroll.llm.words import (
    RaggedArray,
    as_bytes,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from tallyroll.storage.scratch import materialize

END, RARE, FIRST_WORD = range(3)
# Additive smoothing constant, applied to every token and to the single token that represents all unseen words.
SMOOTHING = 0.1
# Longer words are replaced by their digest to bound the row width of every word table.
MAX_UNHASHED_WORD_BYTES = 64
# A rare word that occurs at least this often in one scoring batch is a hot key and is salted in the word count join.
HOT_WORD_MIN_COUNT = 16


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its vocabulary and unigram counts.

    `symbols` maps frequent words to consecutive ids, `counts` is indexed by symbol, and `word_counts` covers all words.
    """

    hidden: HiddenMarkovModel
    symbols: dict[bytes, int]
    counts: np.ndarray
    word_counts: DataFrame
    n_rare_words: int


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    max_words: int = 65_000,
    min_count: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens in the `text` column.

    Up to `max_words` words that occur at least `min_count` times become symbols. Duplicate rows are counted each time,
    and a null text contributes one end token. Empty input yields a model with no known tokens.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "word binary, count long")
    token_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    word, count = F.col("word"), F.col("count")
    is_end = F.length(word) == 0
    n_tokens, n_ends, n_words = token_counts.select(
        F.sum(count), F.sum(F.when(is_end, count)), F.count_if(~is_end)
    ).first()
    eligible_words = token_counts.where(~is_end & (count >= min_count))
    frequent_words = (
        eligible_words.orderBy(count.desc(), word).limit(max_words).toArrow()
    )
    symbols = {
        token: FIRST_WORD + rank
        for rank, token in enumerate(frequent_words["word"].to_pylist())
    }
    counts = np.concatenate([[n_ends or 0, 0], frequent_words["count"].to_numpy()])
    counts[RARE] = (n_tokens or 0) - counts.sum()

    hmm = fit_baum_welch(
        materialize(_build_symbol_sequences(texts, symbols)),
        counts + SMOOTHING,
        states,
        iterations,
        seed,
    )
    return LanguageModel(hmm, symbols, counts, token_counts, n_words - len(symbols))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the exact log10 probability of the full text under the model, and `base_score` is the smoothed unigram
    baseline. `n_known` counts the document's tokens seen in training, and `train_tokens` is the training corpus size.

    A null or blank text consists of just the end token. Ids are passed through, so null ids and duplicate rows each
    produce an output row. Other columns are ignored, and empty input yields an empty result.
    """
    partial_scores = materialize(
        _score_symbols(docs, model).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    partial_counts = partial_scores.select("rare").mapInArrow(
        _count_hot_words, "word binary, uses long"
    )
    hot_words = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    rare_words = partial_scores.select("row_no", F.explode("rare").alias("word"))
    known_rare_words = salted_join(
        rare_words, model.word_counts, "word", "uses", hot_words
    ).where("count IS NOT NULL")
    rare_word_gains = known_rare_words.groupBy("row_no").agg(
        F.count("*").alias("n_rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )

    train_tokens = int(model.counts.sum())
    vocabulary_size = (
        len(model.symbols) + model.n_rare_words + int(model.counts[END] > 0)
    )
    log_total_mass = math.log10(train_tokens + SMOOTHING * (vocabulary_size + 1))
    log_rare_mass = math.log10(
        model.counts[RARE] + SMOOTHING * (model.n_rare_words + 1)
    )
    rare_log_counts = F.col("n_rare") * math.log10(SMOOTHING) + F.zeroifnull("gain")
    return partial_scores.join(rare_word_gains, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total_mass
        ).alias("base_score"),
        (
            F.col("log_likelihood") + rare_log_counts - F.col("n_rare") * log_rare_mass
        ).alias("score"),
    )


def _normalize_vocabulary(vocabulary: pa.Array) -> pa.Array:
    """ASCII-lowercase words and hash the long ones. Digests start with a space to avoid collisions with real words."""
    words = pc.ascii_lower(vocabulary)
    is_long = pc.greater(pc.binary_length(words), MAX_UNHASHED_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word).hexdigest()}"
        for word in as_bytes(words.filter(is_long))
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _count_hot_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = batch["rare"].flatten().value_counts().flatten()
        yield pa.record_batch({"word": words, "uses": counts}).filter(
            pc.greater_equal(counts, HOT_WORD_MIN_COUNT)
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts. The empty word represents the end token."""
    for batch in slice_batches(batches, "text"):
        vocabulary, words = split_words(batch["text"], _normalize_vocabulary)
        counts = np.bincount(words.values, minlength=len(vocabulary))
        yield pa.record_batch(
            {"word": vocabulary.cast(pa.binary()), "count": counts}
        ).filter(counts > 0)
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})


def _encode_texts(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[RaggedArray, pa.Array]:
    """Return each text's symbol sequence, including the end token, and its list of rare words."""
    vocabulary, words = split_words(texts, _normalize_vocabulary)
    binary_vocabulary = vocabulary.cast(pa.binary())
    ranks = (
        pc.index_in(binary_vocabulary, frequent_words)
        .fill_null(RARE - FIRST_WORD)
        .to_numpy()
    )
    encoded = (FIRST_WORD + ranks).astype(
        get_symbol_dtype(FIRST_WORD + len(frequent_words))
    )[words.values]
    rare_words = words.where(encoded == RARE)
    rare_lists = pa.ListArray.from_arrays(
        rare_words.offsets, binary_vocabulary.take(rare_words.values)
    )
    return (
        RaggedArray(
            np.insert(encoded, words.offsets[1:], END),
            lengths_to_offsets(words.lengths + 1),
        ),
        rare_lists,
    )


def _build_symbol_sequences(texts: DataFrame, symbols: dict[bytes, int]) -> DataFrame:
    frequent_words = pa.array(list(symbols), pa.binary())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"symbols": _encode_texts(batch["text"], frequent_words)[0].to_binary()}
            )

    return texts.mapInArrow(encode_batches, "symbols binary")


def _score_symbols(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the per-document score terms that do not need rare-word counts, and list the `rare` words to look up."""
    hmm = model.hidden
    frequent_words = pa.array(list(model.symbols), pa.binary())
    is_known = model.counts > 0
    log_counts = np.log10(model.counts + SMOOTHING)
    is_known[RARE], log_counts[RARE] = False, 0

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sequences, rare_words = _encode_texts(batch["text"], frequent_words)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": sequences.lengths,
                "n_known": sequences.sums(is_known[sequences.values]).astype(np.int64),
                "log_counts": sequences.sums(log_counts[sequences.values]),
                "log_likelihood": hmm.log10_likelihoods(sequences),
                "n_rare": rare_words.value_lengths(),
                "rare": rare_words,
            }
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches,
        """doc_id long, n_tokens long, n_known long, log_counts double, log_likelihood double,
           n_rare int, rare array<binary>""",
    )
