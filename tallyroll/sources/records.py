"""Extract records from a JSON document, which is either an envelope with `results` or a top-level array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.json_text import (
    STRICT_JSON_OPTIONS,
    json_identifier,
    extract_json_path,
    build_split_document,
    with_parsed_json,
)

# PII fields are omitted from the schema, so they are dropped on read. Text fields are declared as binary
# because only JSON strings cast to it; the string type would also accept numbers and arrays.
RECORD_SCHEMA = """struct<
    id: variant,
    identificacao: struct<lotacao: binary, cargo: binary>,
    requerimento: struct<nivel_rsc_pretendido: binary>
>"""
ALLOWED_SCHEMA = "record_id string, unit_raw string, job_raw string, level_raw string"
# The allowed fields and their parents, in the format returned by `field_paths`.
ALLOWED_PATHS = (
    "id",
    "identificacao",
    "identificacao.lotacao",
    "identificacao.cargo",
    "requerimento",
    "requerimento.nivel_rsc_pretendido",
)
# A variant would round integers longer than 38 digits, so such IDs are quoted before parsing.
OVERLONG_ID_PATTERN = r'"id"[ \t\r\n]*+:[ \t\r\n]*+(-?[1-9][0-9]{38,}+)(?![.eE])'


def with_records(df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed `document` column used by the functions below. The job fails only if a record exceeds 128 MB."""
    text_with_quoted_ids = F.when(
        text.rlike(OVERLONG_ID_PATTERN),
        F.regexp_replace(text, OVERLONG_ID_PATTERN, '"id":"$1"'),
    ).otherwise(text)
    return with_parsed_json(df, text_with_quoted_ids, parse_by_record)


def parse_by_record(text: Column) -> Column:
    """Parse a valid envelope or array into a document with one variant per record."""

    def parse(schema: str) -> Column:
        return F.from_json(text, schema, {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"})

    def build_document(root: Column, records: Column) -> Column:
        return build_split_document(F.to_variant_object(F.array(root)), records)

    envelopes = F.array(
        parse("count variant, metadata variant, results array<variant>")
    )
    envelope_document = F.transform(
        envelopes,
        lambda fields: build_document(fields.dropFields("results"), fields["results"]),
    )[0]
    array_document = build_document(
        F.array().cast("array<int>"), parse("array<variant>")
    )
    return F.when(text.rlike(r"\A\s*+\["), array_document).otherwise(envelope_document)


def _extract_record_array(document: Column, schema: str) -> Column:
    detached_records = F.transform(
        document["detached"], lambda record: F.try_variant_get(record, "$", schema)
    )
    return F.coalesce(
        detached_records,
        *(
            extract_json_path(document, path, f"array<{schema}>")
            for path in (".results", "")
        ),
    )


def count_records(document: Column) -> Column:
    """Count the records, including nulls and duplicates. Return 0 if there is no records array."""
    return F.coalesce(
        F.array_size(_extract_record_array(document, "struct<>")), F.lit(0)
    ).cast("bigint")


def allowed_fields(document: Column) -> Column:
    """Extract the allowed fields from each record. Values of the wrong JSON type become null."""
    return F.transform(
        _extract_record_array(document, RECORD_SCHEMA),
        lambda record: F.struct(
            json_identifier(record["id"]).alias("record_id"),
            record["identificacao"]["lotacao"].cast("string").alias("unit_raw"),
            record["identificacao"]["cargo"].cast("string").alias("job_raw"),
            record["requerimento"]["nivel_rsc_pretendido"]
            .cast("string")
            .alias("level_raw"),
        ),
    )


def as_served(fields: Column) -> Column:
    """Convert a record's allowed fields back to the names and nesting of the source schema."""
    return F.struct(
        fields["record_id"].alias("id"),
        F.struct(
            fields["unit_raw"].alias("lotacao"), fields["job_raw"].alias("cargo")
        ).alias("identificacao"),
        F.struct(fields["level_raw"].alias("nivel_rsc_pretendido")).alias(
            "requerimento"
        ),
    )


def extract_full_records(document: Column) -> Column:
    """Extract each full `record` as a variant, including PII."""
    return F.transform(
        _extract_record_array(document, "variant"),
        lambda record: F.struct(record.alias("record")),
    )


def field_paths(document: Column) -> Column:
    """Return each record's distinct field `paths`: its top-level keys, plus "key.subkey" for nested objects."""

    def get_field_paths(field: Column) -> Column:
        nested_paths = F.transform(
            F.map_keys(field["value"]), lambda key: F.concat_ws(".", field["key"], key)
        )
        return F.coalesce(
            F.array_prepend(nested_paths, field["key"]), F.array(field["key"])
        )

    def get_record_paths(record: Column) -> Column:
        paths = F.flatten(F.transform(F.map_entries(record), get_field_paths))
        return F.struct(F.array_distinct(paths).alias("paths"))

    return F.transform(
        _extract_record_array(document, "map<string, map<string, struct<>>>"),
        get_record_paths,
    )


def explode_items(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the `items` array into one row per element, with its fields and a 1-based `item_no`."""
    # An inner explode would make Spark evaluate `items` again in a filter for empty arrays.
    exploded_df = df.select(
        *passthrough_cols, F.posexplode_outer("items").alias("index", "item")
    )
    return exploded_df.where("index IS NOT NULL").selectExpr(
        *passthrough_cols, "index + 1L AS item_no", "item.*"
    )
