"""Builders for small test inputs. All names, staff numbers and addresses in the tests are fictitious."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyroll.sources.tables import SCHEMAS

PERSON = "Zuleide Inventada"
STAFF_NUMBER = "9990001112"
NARRATIVE = "Relato inventado para o teste"
PERSONAL_VALUES = (PERSON, STAFF_NUMBER, NARRATIVE)

_ids = count(1)


def day(day_number, **offset):
    """Return 02:00 UTC on a day of October 2025, plus `offset`. Out-of-range days roll over into adjacent months."""
    return datetime(2025, 10, 1, 2, tzinfo=UTC) + timedelta(
        days=day_number - 1, **offset
    )


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_record(record_id, unit="X/RE", job="VIGILANTE", level="RSC-V"):
    """Build a raw application record in the format returned by a source."""
    return {
        "id": record_id,
        "identificacao": {
            "nome": PERSON,
            "siape": STAFF_NUMBER,
            "lotacao": unit,
            "cargo": job,
        },
        "requerimento": {"nivel_rsc_pretendido": level},
        "memorial": {"introducao": NARRATIVE},
        "documentos": [{"descricao": NARRATIVE}],
    }


def make_application(source_id, record_id, *args, **kwargs):
    return {"source_id": source_id, **make_record(record_id, *args, **kwargs)}


def make_roster_row(source_id, unit="RE", job="VIGILANTE"):
    return {"source_id": source_id, "campus": unit, "cargo": job}


def make_event(
    application_id, status, happened_at, level=None, recorded_at=None, source_id=1
):
    return {
        "event_id": next(_ids),
        "source_id": source_id,
        "application_id": application_id,
        "status": status,
        "nivel_reconhecido": level,
        "happened_at": happened_at,
        "recorded_at": recorded_at or happened_at or day(1),
    }


def make_envelope(records, **fields):
    return json.dumps({**fields, "results": records})


def make_page(source_id, run_day, page_no, body, status=200, second=10):
    """Build a row for a page fetch that completed `second` seconds after its run started."""
    return {
        "fetch_id": next(_ids),
        "source_id": source_id,
        "run_at": day(run_day),
        "page_no": page_no,
        "url": f"https://s{source_id}.example/?page={page_no}",
        "http_status": status,
        "fetched_at": day(run_day, seconds=second),
        "landed_at": day(run_day, seconds=second + 1),
        "body": body,
    }


def make_raw_file(source_id, file_name, content, modified_day=1):
    return {
        "file_id": next(_ids),
        "source_id": source_id,
        "file_name": file_name,
        "modified_at": day(modified_day),
        "content": content,
    }


def read_published_text(folder):
    """Return the concatenated text of all CSV and JSON files under `folder`."""
    paths = (path for path in folder.rglob("*") if path.suffix in (".csv", ".json"))
    return "".join(path.read_text() for path in paths if path.is_file())
