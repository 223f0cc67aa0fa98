"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import evaluate_once

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of `text`. Null gets its own hash, distinct from that of any string."""
    return F.substring(
        F.unhex(F.sha2(null_to_empty(F.concat(F.lit(":"), text)), 256)), 1, 16
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key from both id and text, to distinguish documents with null or duplicate ids."""
    return fingerprint(
        F.concat_ws(":", null_to_empty(docs["doc_id"].cast("string")), docs["text"])
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns that contain them are cast to string."""
    unhashable_columns = {
        name for name, data_type in df.dtypes if re.search("map<|variant", data_type)
    }
    return F.xxhash64(
        *[
            F.col(name).cast("string") if name in unhashable_columns else name
            for name in df.columns
        ]
    )


def in_fold(key: Column, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `key` as a string, modulo `num_folds`, equals `fold`. A null key is in no fold."""
    return (F.crc32(key.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), func)[0]


def unpack_row(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of the `row` struct followed by `result_columns`, which replace fields of the same name.

    Operators that preserve their input columns pack them into `row` first to avoid name collisions with their own.
    """
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in fields], *result_columns
    )


def with_struct_fields(df: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the `results` struct as columns, evaluating it once per row regardless of downstream use."""
    packed = df.select(
        F.struct("*").alias("row"), evaluate_once(results).alias("results")
    ).select("row", "results.*")
    return unpack_row(packed, *packed.columns[1:])


def with_updated_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack the documents in the `row` struct with new text. Update `n_chars`, if present, where the text changed."""
    row = F.col("row")
    fields = {
        field.name: row[field.name] for field in packed.schema["row"].dataType
    } | {"text": F.col("text")}
    if "n_chars" in fields:
        fields["n_chars"] = F.when(
            row["text"].eqNullSafe(F.col("text")), row["n_chars"]
        ).otherwise(F.length("text"))
    updated = packed.select("row", evaluate_once(text).alias("text"))
    return updated.select(*[value.alias(name) for name, value in fields.items()])
