"""Strict parsing of untrusted JSON text.

Text is parsed once into a variant, and fields are then extracted with an explicit schema. A field that does not
match the schema becomes null without affecting other fields. Leaves are declared as `variant` and converted by
the functions at the end of this module, which, unlike casts, do not implicitly coerce between numbers and strings.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's parser stops after the first value and ignores trailing content. Text is therefore parsed as
# [text, marker]: it is a single complete value if and only if the marker is the second element. The marker is
# random so that the input cannot spoof it.
END_MARKER = secrets.token_hex(16)

# Text up to this size is guaranteed to fit within the 128 MB variant limit.
SAFE_VARIANT_BYTES = 8 << 20
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Matches the variant type of an integer too large for 64 bits.
WIDE_INTEGER_TYPE_PATTERN = r"DECIMAL\((19|[23][0-9]),0\)"


def with_parsed_json(
    df: DataFrame,
    text: Column,
    fallback_parser: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add a `document` column with the parsed `text`, or null if it is not exactly one valid JSON value.

    Valid JSON that is too large for one variant is passed to `fallback_parser`, which must return a
    `build_split_document` struct. Without a fallback parser, such input fails the job.
    """
    # Duplicate keys are valid JSON, and Spark has no per-call option to allow them.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def to_document(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == END_MARKER
        is_too_large = (F.octet_length(text) > SAFE_VARIANT_BYTES) & is_valid_json(text)
        fallback = (
            fallback_parser(text)
            if fallback_parser
            else F.raise_error("a JSON document is too large to be read")
        )
        return F.when(is_single_value, build_split_document(wrapped, F.lit(None))).when(
            is_too_large, fallback
        )

    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    # Use a generator so that the document is not re-parsed by every filter that references it.
    return df.withColumn(
        "document", F.explode(F.transform(F.array(parsed), to_document))
    )


def build_split_document(wrapped: Column, detached: Column) -> Column:
    """Build a document struct from a variant array starting with the root and the array elements detached from it."""
    return F.struct(
        wrapped.alias("wrapped"), detached.cast("array<variant>").alias("detached")
    )


def is_valid_json(text: Column) -> Column:
    """Check whether text of any size is exactly one valid JSON value."""
    wrapped_json = F.concat(
        F.lit('{"members":{"value":'), text, F.lit(f',"{END_MARKER}":0}}}}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    parsed = F.from_json(
        wrapped_json, "members map<string, string>, error string", options
    )
    expected_keys = F.lit(["value", END_MARKER])
    return F.exists(
        F.array(parsed),
        lambda row: row["error"].isNull()
        & expected_keys.eqNullSafe(F.map_keys(row["members"])),
    )


def extract_json_path(document: Column, path: str, schema: str) -> Column:
    """Extract the value at `path`, such as ".meta.total" or "" for the root, using `schema`."""
    return F.try_variant_get(document["wrapped"], f"$[0]{path}", schema)


def json_kind(document: Column) -> Column:
    """Return the root type ('object', 'list' or 'scalar'), or null for invalid JSON."""
    return (
        F.when(extract_json_path(document, "", "struct<>").isNotNull(), "object")
        .when(extract_json_path(document, "", "array<struct<>>").isNotNull(), "list")
        .when(document.isNotNull(), "scalar")
    )


def json_string(value: Column) -> Column:
    """Convert a JSON string to a Spark string; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Convert a JSON integer that fits in 64 bits to a bigint; return null otherwise, including for 7.0 and "7"."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Convert a JSON number to a double; return null for any other value."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_identifier(value: Column) -> Column:
    """Convert a JSON string or integer to a string, so that 7 and "7" match; return null for any other value."""
    return F.when(
        F.schema_of_variant(value).rlike(
            f"^(BIGINT|STRING|{WIDE_INTEGER_TYPE_PATTERN})"
        ),
        value.cast("string"),
    )


def is_json_truthy(value: Column) -> Column:
    """Return false for a missing value, null, false, 0 or "", and true otherwise."""
    is_truthy = ~F.to_json(value).isin("null", "false", '""') & ~json_number(
        value
    ).eqNullSafe(0.0)
    return F.coalesce(is_truthy, F.lit(False))
