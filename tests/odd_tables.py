"""Generate six small input tables consisting mostly of edge cases. The text is synthetic and deliberately corrupted."""

import json
import random

from tallyroll.sources.release_files import (
    FACT_FILE,
    JOB_FILE,
    OVERALL_FILE,
    REQUIRED_FILES,
    SUMMARY_FILE,
    UNIT_FILE,
)
from tests.builders import (
    PERSON,
    STAFF_NUMBER,
    make_application,
    day,
    make_event,
    make_page,
    make_roster_row,
    make_raw_file,
    make_record,
)

UNITS = [
    *["X/RE"] * 8,
    *["A/MO"] * 6,
    *[
        None,
        "",
        " ",
        "-",
        "nan",
        "NA",
        "X/",
        "X/-",
        "outro",
        " cogleg\t",
        "X/AUDGE",
        "a/ zn\xa0/c",
        "*",
        "/",
    ],
    *[
        "não informado",
        "X/São",
        "X/São",
        'X/A,"B"\\',
        "X/A\nB",
        "X/A\r\nB",
        "X/Ａ",
        "X/\U0001d11e",
    ],
    *[f"X/{PERSON}", "X/ana@exemplo.test"],
]
JOBS = [
    *["TEC EM QUIMICA (QUADRO) - 7012769"] * 8,
    *["VIGILANTE"] * 5,
    *[
        None,
        "",
        "\t",
        "NULL",
        "nan",
        "- 7014",
        "VIGILANTE - 7014",
        "vigilante (PCMED) - 1",
        "VIGILANTES",
        "*",
    ],
    *[
        "biotec da informacao",
        "ÉTICO",
        "ÉTICO",
        "etico",
        "D'AGUA 25h - 6470",
        '100% $1 \\ "B", C',
        "A\nB",
    ],
    *["AUX (A) - 1 / CHEFE (B) - 2", f"PORTEIRO {STAFF_NUMBER}"],
]
LEVELS = [
    *["RSC-V"] * 6,
    *["rsc-vi"] * 3,
    None,
    "",
    " ",
    "RSC-IV",
    "Nível II",
    "RSC-VII",
    "rsc-3",
    "I",
    "1I",
    "*",
]
NON_STRING_VALUES = [7, 1.5, True, [], ["RE"], {"a": "b"}]
BROKEN_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "<html>",
    '{"results": [{"id": 1}',
    "{} junk",
    "[] []",
]
COUNTS = ["0", "1", "4", "5", "12", "-3", "2.5", "", "x", " 7", '"8"', "1234567890123"]
RATE_VALUES = [
    "0",
    "100",
    "100.1",
    "-0.1",
    '"34,2%"',
    "%",
    "—",
    "1e2",
    " +.5 ",
    '"1.234,5"',
    "NaN",
    "",
    "5.",
]
LABEL_VALUES = [
    "RE",
    "ZN",
    "MO",
    "",
    '""',
    "Outros",
    "outros",
    "AGRUPADOS",
    '"a, ""b"""',
    " RE",
]
TIMESTAMP_VALUES = [
    None,
    "",
    5,
    "ontem",
    "2025-03-02",
    "2025-03-02T02:55:48.5+00:00",
    "2025-02-30T00:00:00Z",
]


def generate_edge_case_tables(seed=7):
    """Return the generated rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "applications": _generate_applications(rng),
        "roster": [
            make_roster_row(
                rng.choice([1, 1, 2, 4]), rng.choice(UNITS), rng.choice(JOBS)
            )
            for _ in range(400)
        ],
        "case_events": _generate_events(rng),
        "api_pages": _generate_pages(rng),
        "raw_files": _generate_raw_files(rng),
        "release_files": [
            *(
                file
                for release_id in range(60)
                for file in _generate_release_files(rng, release_id)
            ),
            *((60, name, "\n") for name in REQUIRED_FILES),
        ],
    }


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_applications(rng):
    rows = []
    for _ in range(500):
        record_id = rng.choice([None, -(2**63), 2**62, *range(60)])
        row = make_application(
            rng.choice([1, 1, 1, 2, 3, 5]),
            record_id,
            *map(rng.choice, (UNITS, JOBS, LEVELS)),
        )
        row["identificacao"]["siape"] = rng.choice(
            [None, "", " ", STAFF_NUMBER, *map(str, range(700, 730))]
        )
        row["processo_anterior_id"] = rng.choice([None] * 150 + list(range(70)))
        row["documentos"] = rng.choice(
            [None, [], [None, {"descricao": None}, {"descricao": ""}]]
        )
        if rng.random() < 0.1:
            row[rng.choice(["identificacao", "requerimento"])] = None
        rows.append(row)
    return [*_with_duplicates(rng, rows), {"source_id": 6}]


def _generate_events(rng):
    statuses = [
        "Submetido",
        "Submetido",
        "Deferido",
        "Indeferido",
        "Arquivado",
        "deferido",
        None,
    ]
    rows = []
    for _ in range(600):
        event_time = day(
            rng.randrange(-360, 1, 30), hours=-2, microseconds=rng.choice([-1, 0, 0, 1])
        )
        recorded_at = event_time + (
            day(rng.choice([0, 1, 8, 8, 45]), microseconds=rng.choice([0, 1])) - day(1)
        )
        happened_at = None if rng.random() < 0.1 else event_time
        fields = (
            rng.randrange(70),
            rng.choice(statuses),
            happened_at,
            rng.choice(LEVELS),
            recorded_at,
        )
        rows.append(make_event(*fields, source_id=rng.choice([1, 1, 2, 9])))
    return _with_duplicates(rng, rows)


def _generate_api_record(rng):
    if rng.random() < 0.08:
        return rng.choice([None, 3, '{"id": 1}', [make_record(1)], {}])
    record_id = rng.choice([None, "1", "x", 2.0, True, 2**63, *[1, 2, 3] * 4])
    if rng.random() < 0.6:
        return make_record(record_id)
    record = make_record(
        record_id,
        *(rng.choice(values + NON_STRING_VALUES) for values in (UNITS, JOBS, LEVELS)),
    )
    if rng.random() < 0.4:
        record[
            rng.choice(["identificacao", "requerimento", "ID", "memorial.introducao"])
        ] = rng.choice(NON_STRING_VALUES)
    return record


def _generate_json_document(rng, **fields):
    records = [_generate_api_record(rng) for _ in range(rng.randrange(6))]
    payload_variants = [
        records,
        *[{**fields, "results": records}] * 6,
        fields,
        {"results": {"id": 1}},
    ]
    if rng.random() < 0.1:
        return rng.choice(BROKEN_JSON)
    return json.dumps(
        rng.choice(payload_variants),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )


def _generate_pages(rng):
    rows = []
    for _ in range(170):
        body = _generate_json_document(
            rng, count=rng.choice([*[None] * 12, "3", 3.0, 2**63, 3, 5])
        )
        page_key = (
            rng.choice([1, 2, 3, 4, 7, 8]),
            rng.randrange(1, 10),
            rng.choice([1, 2, 5000]),
        )
        page = make_page(
            *page_key,
            body,
            rng.choice([*[200] * 12, 503, None]),
            second=rng.randrange(3),
        )
        rows.append({**page, "landed_at": day(rng.randrange(1, 12))})
    return [*_with_duplicates(rng, rows), make_page(9, 1, 1, None, status=None)]


def _generate_raw_files(rng):
    names = [
        "raw_latest.json",
        "RAW_LATEST.JSON",
        "raw_1.json",
        "raw_2.json",
        "é.json",
        "z.json",
        "raw_3.json ",
    ]
    return [
        make_raw_file(
            source_id,
            name,
            _generate_json_document(
                rng, metadata={"collected_at": rng.choice(TIMESTAMP_VALUES)}
            ),
            rng.randrange(2),
        )
        for source_id in range(1, 40)
        for name in rng.sample(names, rng.randrange(1, 4))
    ]


def _generate_csv(rng, columns):
    names = [name for name in columns if rng.random() < 0.9] + rng.choice(
        [[], [], ["Nome_CPF"], [*columns][:1]]
    )
    rng.shuffle(names)
    lines = [",".join(rng.choice([name, f'"{name}"']) for name in names)]
    for _ in range(rng.randrange(5)):
        cells = [rng.choice(columns.get(name, LABEL_VALUES)) for name in names]
        lines.append(
            ",".join(rng.choice([cells, cells, cells[:-1], [*cells, "surplus"], []]))
        )
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", line_end]) + line_end.join(lines) + rng.choice(["", line_end])
    )


def _generate_summary(rng):
    def sample_fields(**choices):
        return {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.8
        }

    counts = [0, 1, 2, 3, 3, 9, -1, 2.0, "3", None, True]
    labels = ["RE", "ZN", "MO", "", None, 4]
    measures = dict.fromkeys(
        ["total_processos", "total", "total_avaliados", "total_ativos"], counts
    )
    ranking = [
        sample_fields(
            campus=labels,
            tipo_campus=labels,
            cargo=labels,
            participacao_pct=[1.5, 2, "3"],
            **measures,
        )
        for _ in range(rng.randrange(4))
    ]
    distribution = sample_fields(a=counts, b=counts, é=counts)
    meta = sample_fields(
        coletado_em=TIMESTAMP_VALUES,
        gerado_em=TIMESTAMP_VALUES,
        total_geral_avaliados=counts,
        total_tae_ativos=counts,
        taxa_cobertura_global_pct=counts,
        status_sincronizacao=["ok", "ok", "aviso", "Aviso"],
        erro_sincronizacao=[None, False, 0, 0.0, "", "0", True, []],
        mensagem_sincronizacao=labels,
    )
    sections = sample_fields(
        meta=[meta, meta, meta, []],
        distribuicao_niveis=[distribution, distribution, [1]],
        distribuicao_classes=[distribution, None],
        ranking_campi=[ranking, [*ranking, None], {}],
        top_cargos=[ranking, "x"],
    )
    return (
        rng.choice(BROKEN_JSON + ["[]"])
        if rng.random() < 0.15
        else json.dumps(sections)
    )


def _generate_release_files(rng, release_id):
    metric_columns = {
        "total_processos": rng.choice([COUNTS, ["1"]]),
        "taxa_deferimento": RATE_VALUES,
    }
    unit_columns = {
        "campus": LABEL_VALUES,
        "tipo_campus": LABEL_VALUES,
        "total_ativos": COUNTS,
        "total": COUNTS,
    }
    contents = {
        FACT_FILE: _generate_csv(
            rng,
            {
                "id_anonimo": ["0123456789abcdef", "0123456789ABCDEF", ""],
                "campus": LABEL_VALUES,
            },
        ),
        UNIT_FILE: _generate_csv(
            rng,
            {
                **metric_columns,
                **unit_columns,
                "taxa_adesao_pct": RATE_VALUES,
                "participacao_pct": RATE_VALUES,
            },
        ),
        JOB_FILE: _generate_csv(
            rng, {"cargo": LABEL_VALUES, "classe_cargo": LABEL_VALUES, **metric_columns}
        ),
        OVERALL_FILE: _generate_csv(rng, metric_columns),
        SUMMARY_FILE: _generate_summary(rng),
    }
    included_names = [name for name in contents if release_id and rng.random() < 0.95]
    files = [
        (release_id, name, rng.choice([contents[name]] * 30 + ["", None]))
        for name in included_names
    ]
    return [*files, (release_id, "rascunho.csv", "nome\nx\n")]
