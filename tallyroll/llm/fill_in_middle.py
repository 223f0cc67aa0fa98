"""Fill-in-the-middle (FIM): move the middle of each text to the end to train infilling (Bavarian et al., 2022).

A document is a piece table over two buffers: its text and the sentinels. The text is split into three pieces, each is
paired with a sentinel, and a FIM form is a permutation of these six pieces. The inverse permutation restores the text.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import case_when, evaluate_once
from tallyroll.llm.columns import bind_once, null_to_empty, unpack_row
from tallyroll.llm.piece_table import (
    invert_permutation,
    permute,
    make_piece,
    render_pieces,
    split,
)

# Each pattern's matches cover the entire text, so splits fall on line or code point boundaries.
LINE_PATTERN = r"[^\n]*+\n|[^\n]+"
CODE_POINT_PATTERN = r"(?s)."

TEXT_BUFFER, SENTINEL_BUFFER = range(2)
PLAIN_FORM = "plain"
# Piece order before permutation: sentinel, prefix, sentinel, middle, sentinel, suffix.
PIECE_ORDER_BY_FORM = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform `rate_pct` of documents, `spm_pct` of those suffix-first, splitting between `units`.

    The `sentinels` mark the start of the prefix, middle and suffix, in that order.
    """

    rate_pct: int = 100
    spm_pct: int = 50
    units: str = LINE_PATTERN
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 7

    def __post_init__(self) -> None:
        has_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            second.startswith(first[offset:])
            for first, second in pairs
            for offset in range(1, len(first))
        ):
            raise ValueError(
                "sentinels that contain or overlap one another could not be found again"
            )

    @property
    def sentinel_buffer(self) -> Column:
        return F.lit("".join(self.sentinels))

    @property
    def sentinel_bytes(self) -> list[int]:
        return [len(sentinel.encode()) for sentinel in self.sentinels]


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding `n_units`, `form`, `prefix_chars`, `middle_chars`, `pieces` and the rendered `output`.

    The form is 'psm' or 'spm', giving the order of prefix, suffix and middle. Documents that are not sampled, are empty
    or contain a sentinel get the form 'plain', with unchanged text and null lengths. Any of the parts may be empty.

    Split points and form are derived from the seed and `doc_id`, so reruns and duplicate rows give the same result.
    Null IDs and texts are treated as empty strings. Texts are never truncated. Other columns pass through unless their
    name collides with an output column, and empty input gives empty output.
    """
    text = null_to_empty("row.text")
    digest = F.col("draws")
    hash_input = F.concat(
        F.lit(f"{config.seed}:"), null_to_empty(F.col("doc_id").cast("string"))
    )
    first_split_draw, second_split_draw, rate_draw, form_draw = (
        _extract_digest_number(digest, index) for index in range(4)
    )

    def split_text(unit_bytes: Column) -> Column:
        split_points = F.sort_array(
            F.array(
                *[
                    draw % (F.size(unit_bytes) + 1)
                    for draw in (first_split_draw, second_split_draw)
                ]
            )
        )
        offsets = F.transform(
            split_points,
            lambda end: F.aggregate(
                F.slice(unit_bytes, 1, end), F.lit(0), operator.add
            ),
        )
        return F.struct(
            F.size(unit_bytes).cast("long").alias("n_units"),
            split(_full_text_piece(text), offsets).alias("parts"),
        )

    unit_bytes = F.transform(
        F.regexp_extract_all(text, F.lit(config.units), 0), F.octet_length
    )
    is_ineligible = reduce(
        operator.or_, map(text.contains, config.sentinels), text == ""
    )
    form_cases = [
        (is_ineligible | (rate_draw % 100 >= config.rate_pct), PLAIN_FORM),
        (form_draw % 100 < config.spm_pct, "spm"),
    ]
    hashed_docs = docs.select(
        F.struct("*").alias("row"), F.sha2(hash_input, 256).alias("draws")
    )
    split_docs = hashed_docs.select(
        "row",
        case_when(form_cases, "psm").alias("form"),
        F.inline(F.array(bind_once(unit_bytes, split_text))),
    )

    parts = F.col("parts")
    is_fim = F.col("form") != PLAIN_FORM
    sizes = config.sentinel_bytes
    sentinels = [
        make_piece(SENTINEL_BUFFER, start, size)
        for start, size in zip(accumulate(sizes, initial=0), sizes)
    ]
    interleaved = F.flatten(
        F.zip_with(
            F.array(*sentinels), parts, lambda sentinel, part: F.array(sentinel, part)
        )
    )
    pieces = F.when(
        is_fim,
        permute(interleaved, _get_piece_order(F.col("form"), PIECE_ORDER_BY_FORM)),
    ).otherwise(F.array(_full_text_piece(text)))
    output_columns = {
        "prefix_chars": F.when(
            is_fim, F.length(render_pieces(F.array(parts[0]), text))
        ).cast("long"),
        "middle_chars": F.when(
            is_fim, F.length(render_pieces(F.array(parts[1]), text))
        ).cast("long"),
        "output": render_pieces(F.col("pieces"), text, config.sentinel_buffer),
    }
    transformed_docs = split_docs.withColumn(
        "pieces", evaluate_once(pieces)
    ).withColumns(output_columns)
    return unpack_row(
        transformed_docs,
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "pieces",
        "output",
    )


def get_original_pieces(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Return the original text as pieces over the single buffer `output`, using only the output and its form."""

    def find_sentinel_bounds(sentinel: str, size: int) -> Column:
        start = F.octet_length(F.substring_index(output, sentinel, 1))
        return bind_once(start, lambda offset: F.array(offset, offset + size))

    offsets = F.sort_array(
        F.concat(*map(find_sentinel_bounds, config.sentinels, config.sentinel_bytes))
    )
    # A FIM output starts with a sentinel, so nothing precedes the first offset.
    output_pieces = split(_full_text_piece(output), F.slice(offsets, 2, 5))
    text_piece_orders = {
        name: invert_permutation(order)[1::2]
        for name, order in PIECE_ORDER_BY_FORM.items()
    }
    return F.when(form == PLAIN_FORM, F.array(_full_text_piece(output))).otherwise(
        permute(output_pieces, _get_piece_order(form, text_piece_orders))
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert `fill_in_middle` to recover the original text. Return null if `output` or `form` is null."""
    return F.when(
        output.isNotNull(),
        render_pieces(get_original_pieces(output, form, config), output),
    )


def _extract_digest_number(digest: Column, index: int) -> Column:
    """Parse the eight-digit group at `index` of a hex digest as a long."""
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def _full_text_piece(text: Column) -> Column:
    return make_piece(TEXT_BUFFER, 0, F.octet_length(text))


def _get_piece_order(form: Column, orders: Mapping[str, Sequence[int]]) -> Column:
    return case_when(
        (form == name, F.lit(list(order))) for name, order in orders.items()
    )
