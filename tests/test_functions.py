import hashlib
import json
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyroll.functions import (
    categories,
    csv_text,
    display,
    json_text,
    rates,
    text,
    times,
)
from tallyroll.functions.pseudonyms import pseudonymize_id, make_salt_column
from tallyroll.rules import Rules
from tests.builders import make_df

VALUE = "value"


@pytest.fixture(scope="module")
def apply(spark):
    """Evaluate a column function on a list of values."""

    def evaluate(column_fn, values, value_type="string"):
        input_df = make_df(
            spark, f"{VALUE} {value_type}", [(value,) for value in values]
        )
        return input_df.select(column_fn(F.col(VALUE))).toArrow().column(0).to_pylist()

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected, value_type="string"):
        assert (
            dict(
                zip(expected, apply(column_fn, list(expected), value_type), strict=True)
            )
            == expected
        )

    return assert_mapping


def test_parses_and_classifies_units(check):
    def parse_and_classify_unit(raw):
        unit = categories.parse_unit(raw)
        return F.array(unit, categories.classify_unit(unit))

    check(
        parse_and_classify_unit,
        {
            "COTIC/CA": ["CA", "Interior"],
            " diad/cnat ": ["CNAT", "Capital"],
            "X/RE": ["RE", "Reitoria"],
            "cogleg": ["RE", "Reitoria"],
            "X/AUDGE": ["AUDGE", "Interior"],
            "A/\xa0ZN /C": ["ZN", "Capital"],
            "\tMO\t": ["MO", "Interior"],
            "X/": ["", "Interior"],
            "X//RE": ["", "Interior"],
            "X/-": ["-", "Outro"],
            "outro": ["OUTRO", "Outro"],
            "nan": ["Outro", "Outro"],
            " \u2003": ["Outro", "Outro"],
            "": ["Não Informado", "Outro"],
            None: ["Não Informado", "Outro"],
        },
    )


def test_normalizes_and_classifies_jobs(check):
    check(
        lambda raw: F.array(
            categories.normalize_job_name(raw), categories.classify_job(raw)
        ),
        {
            "ASSISTENTE EM ADMINISTRACAO (X) - 701200": [
                "Assistente em Administração",
                "Classe D",
            ],
            "AUX EM ADMINISTRACAO - 701405": ["Auxiliar em Administração", "Classe C"],
            "TECNICO DE LABORATORIO AREA - 701244": [
                "Técnico de Laboratório Area",
                "Classe D",
            ],
            "ANALISTA DE TEC DA INFORMACAO - 701062": [
                "Analista De Técnico Da Informacao",
                "Classe E",
            ],
            "PEDAGOGO-AREA - 701058": ["Pedagogo", "Classe E"],
            "MEDICO - PCCTAE (PCMED) - 123": ["Médico", "Classe E"],
            "PORTEIRO - 70107014": ["Porteiro", "Classe C"],
            "ODONTOLOGO - 30H - DEC JUD - 647001": [
                "Odontólogo - 30H - Dec Jud",
                "Classe E",
            ],
            "BIOTEC  D'AGUA\xa0-\xa0١٢": ["BioTécnico  D'Agua", "Classe D"],
            "medico (pcmed) - 1": ["Medico", "Classe D"],
            "  ": ["", "Classe D"],
            "": ["Não Informado", "Não Informado"],
            None: ["Não Informado", "Não Informado"],
        },
    )


def test_normalize_level_in_default_and_strict_modes(check):
    check(
        lambda raw: F.array(
            categories.normalize_level(raw),
            categories.normalize_level(raw, strict=True),
        ),
        {
            "RSC-I": ["RSC-I", "RSC-I"],
            " rsc-v ": ["RSC-V", "RSC-V"],
            "RSC-IV": ["RSC-V", "RSC-IV"],
            "NIVEL II": ["RSC-V", "RSC-II"],
            "II ou VI": ["RSC-VI", "RSC-II"],
            "RSC-VII": ["RSC-VI", "RSC-VII"],
            "éi": ["RSC-I", "ÉI"],
            "rsc-3": ["RSC-3", "RSC-3"],
            "  ": ["", ""],
            "": ["RSC-III", "RSC-III"],
            None: ["RSC-III", "RSC-III"],
        },
    )


def test_custom_rules_override_defaults(check):
    rules = Rules(
        unit_aliases=[("HQ", ["BOARD"])],
        unit_types=[],
        job_terms=[],
        job_class_codes=[],
    )
    check(
        lambda raw: categories.parse_unit(raw, rules), {"board": "HQ", "AUDGE": "AUDGE"}
    )
    check(lambda unit: categories.classify_unit(unit, rules), {"RE": "Interior"})
    check(
        lambda raw: categories.normalize_job_name(raw, rules), {"TEC X - 7014": "Tec X"}
    )
    check(lambda raw: categories.classify_job(raw, rules), {"TEC X - 7014": "Classe D"})


def test_replacements_are_literal_and_applied_sequentially(check):
    replacements = [("a.", "$1\\"), ("É", "b"), ("bb", "c")]
    check(
        lambda value: text.replace_terms(value, replacements),
        {"A.ax": "$1\\ax", "éB": "c", "": "", None: None},
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aBçÃéß1 -'.\t\n\xa0\u0301\u3000", max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_title_case_and_trim_match_python(apply, values):
    assert apply(text.title_case, values) == [value.title() for value in values]
    assert apply(text.trim, values) == [value.strip() for value in values]


def test_safe_pct_rounding_matches_numpy(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (16, 80, 330, 400, 2000)
        for numerator in range(2 * denominator)
    ]
    result_df = make_df(spark, "part bigint, whole bigint", pairs).select(
        rates.safe_pct("part", "whole")
    )
    assert [row[0] for row in result_df.collect()] == [
        np.round(numerator / denominator * 100, 1) for numerator, denominator in pairs
    ]


def test_safe_pct_handles_zero_and_null_denominators(check):
    check(
        lambda denominator: rates.safe_pct(F.lit(2), denominator),
        {0: 0.0, None: None, 1: 200.0},
        "bigint",
    )


def test_lenient_number_parsing(check):
    valid = {
        "34,2%": 34.2,
        "1.360": 1.36,
        "%": 0.0,
        " ": 0.0,
        " -1e2 ": -100.0,
        ".5": 0.5,
    }
    invalid = dict.fromkeys(
        ["1.234,5", "5%%", "-", "—", "NaN", "Infinity", "1d", "0x10", "", None]
    )
    check(rates.parse_number, valid | invalid)


def test_display_formatting(check):
    check(
        rates.rate_band,
        {50.0: "high", 49.9: "middle", 30.0: "middle", 29.9: "low", None: "low"},
        "double",
    )
    check(
        display.percent_text,
        {50.0: "50.0%", 12345678.9: "12345678.9%", None: "—"},
        "double",
    )
    check(
        display.grouped_digits, {0: "0", 1360: "1.360", 1234567: "1.234.567"}, "bigint"
    )
    check(display.count_or_dash, {0: "—", None: "—", 1360: "1360"}, "bigint")
    check(
        display.rank_tier, {1: 1, 2: 2, 3: 2, 4: 3, 7: 3, 8: 4, 11: 4, 12: 5}, "bigint"
    )


def test_parse_instant_requires_iso_timestamp_with_offset(check):
    instant = datetime(2025, 3, 2, 2, 55, tzinfo=UTC)
    valid = dict.fromkeys(
        ["2025-03-02T02:55Z", "2025-03-01T23:55:00-03:00", "2025-03-02T03:55:00+0100"],
        instant,
    )
    valid["2025-03-02T02:55:00,1234567+00"] = instant.replace(microsecond=123456)
    invalid = dict.fromkeys(
        [
            "2025-03-02T02:55:00",
            "2025-03-02",
            "2025-02-30T00:00:00Z",
            "2025-03-02T02:55Z\n",
            "now",
        ]
    )
    check(times.parse_instant, valid | invalid)


def test_format_timestamp_uses_requested_time_zone(check):
    def format_local_time(value):
        return times.format_timestamp(
            times.parse_instant(value), "dd/MM/yyyy, HH:mm", "America/Fortaleza"
        )

    # The second local time does not exist in the session time zone because it falls in a DST gap.
    expected = {
        "2026-08-22T02:55:18.159163+00:00": "21/08/2026, 23:55",
        "2025-09-28T05:30Z": "28/09/2025, 02:30",
    }
    check(format_local_time, expected | {None: None})


def test_pseudonymize_id_returns_truncated_salted_hash(spark, check):
    salt = make_salt_column(spark, "s")
    expected = {"1": "1b25f38c1aa8553b", None: hashlib.sha256(b"s:").hexdigest()[:16]}
    check(lambda record_id: pseudonymize_id(record_id, salt), expected)


def test_generated_salts_are_unique(spark):
    first_salt, second_salt = (
        spark.range(1).select(make_salt_column(spark), make_salt_column(spark)).first()
    )
    assert first_salt != second_salt
    assert len(bytes.fromhex(first_salt)) == 32


def test_salt_is_not_exposed_in_query_plan(spark, capsys):
    pseudonyms_df = spark.range(3).select(
        pseudonymize_id(F.col("id"), make_salt_column(spark, "made-up-secret"))
    )
    pseudonyms_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        pseudonyms_df.explain(mode)
    assert "made-up-secret" not in capsys.readouterr().out


def test_csv_parsing_and_serialization(check):
    long_cell = 'x""' * 20_000
    check(
        csv_text.split_cells,
        {
            "a,, b,": ["a", "", " b", ""],
            '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
            f'"{long_cell}"': [long_cell.replace('""', '"')],
        },
    )
    check(
        csv_text.split_lines, {"\na\r\n\r\n \nb": ["a", " ", "b"], "": [], None: None}
    )
    check(
        lambda value: csv_text.join_cells([value, F.lit(1)]),
        {'a,"b"': '"a,""b""",1', "a\nb": '"a b",1', None: ",1"},
    )


def test_json_parsing_accepts_only_complete_valid_documents(spark):
    valid = {
        " {} ": "object",
        '{"a": 1, "a": 2}': "object",
        "[1, {}]": "list",
        "null": "scalar",
        '"[]"': "scalar",
    }
    invalid = dict.fromkeys(
        [
            "{} x",
            "{}]",
            "1, 2",
            "[1,]",
            "{'a': 1}",
            "[NaN]",
            "[01]",
            '["\t"]',
            "{",
            "",
            None,
        ]
    )
    input_df = make_df(
        spark, f"{VALUE} string", [(value,) for value in valid | invalid]
    )
    result_df = json_text.with_parsed_json(input_df, F.col(VALUE)).select(
        VALUE, json_text.json_kind(F.col("document"))
    )
    assert dict(result_df.collect()) == valid | invalid


def test_json_extractors_respect_value_types(apply):
    values = ["7", 7, 7.0, 10**25, True, None, [7]]

    def extract_values(extractor):
        return apply(
            lambda value: extractor(F.parse_json(value)),
            [json.dumps(value) for value in values],
        )

    assert extract_values(json_text.json_string) == [
        "7",
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert extract_values(json_text.json_integer) == [
        None,
        7,
        None,
        None,
        None,
        None,
        None,
    ]
    assert extract_values(json_text.json_number) == [
        None,
        7.0,
        7.0,
        1e25,
        None,
        None,
        None,
    ]
    assert extract_values(json_text.json_identifier) == [
        "7",
        "7",
        None,
        str(10**25),
        None,
        None,
        None,
    ]
