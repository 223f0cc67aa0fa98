"""Tests that controlled rounding is additive, bounded in error, unbiased and does not help infer exact counts."""

import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyroll.cli import main
from tallyroll.operators import rounding
from tallyroll.operators.rounding import (
    round_table,
    find_rounding_violations,
    with_margins,
)
from tallyroll.queries.privacy import round_job_levels
from tallyroll.storage.scratch import materialize
from tallyroll.storage.sealing import generate_master_key
from tests.builders import make_df
from tests.compare import row_multiset, expected_rows, rows

SCHEMA = "source_id bigint, job string, level string, records bigint"


def tables_to_cells(tables):
    return {
        (source_id, str(job), str(level)): count
        for source_id, table in enumerate(tables)
        for job, row in enumerate(table)
        for level, count in enumerate(row)
    }


def add_margins(cells):
    counts = Counter()
    for (source_id, *job, level), count in cells.items():
        for row, column in product((job, [None] * len(job)), (level, None)):
            counts[source_id, *row, column] += count
    return +counts


def collect_counts(df):
    return Counter(
        {row[:-1]: row[-1] * occurrences for row, occurrences in rows(df).items()}
    )


def create_df_with_margins(spark, cells):
    return materialize(
        with_margins(
            make_df(spark, SCHEMA, [(*key, n) for key, n in cells.items()]), ["job"]
        )
    )


def compute_rounded_counts(spark, cells, base=5, salt="test"):
    return collect_counts(
        round_table(create_df_with_margins(spark, cells), ["job"], base=base, salt=salt)
    )


def is_valid_rounding(rounded, cells, base):
    exact = add_margins(cells)
    return all(
        rounded[key] % base == 0 and abs(rounded[key] - exact[key]) < base
        for key in {*rounded, *exact}
    )


def assert_controlled_rounding(rounded, cells, base=5):
    assert is_valid_rounding(rounded, cells, base)
    assert dict(rounded) == dict(
        add_margins({key: n for key, n in rounded.items() if None not in key})
    )


@pytest.mark.parametrize(("base", "shards"), [(5, 256), (3, 2)])
def test_rounding_random_tables_is_additive_with_bounded_error(
    spark, monkeypatch, base, shards
):
    monkeypatch.setattr(rounding, "SHARDS", shards)
    rng = random.Random(base)
    shapes = [
        (5_000, 6),
        *((rng.randrange(1, 12), rng.randrange(1, 8)) for _ in range(200)),
    ]
    cells = tables_to_cells(
        [rng.choices([0, 0, *range(12)], k=num_cols) for _ in range(num_rows)]
        for num_rows, num_cols in shapes
    )
    assert_controlled_rounding(compute_rounded_counts(spark, cells, base), cells, base)


def test_rounding_is_unbiased(spark, monkeypatch):
    monkeypatch.setattr(rounding, "SHARDS", 2)
    table = [[1, 2, 9], [4, 0, 3], [1, 1, 5], [7, 3, 1]]
    num_trials = 3_000
    means = Counter()
    for (_, *labels), count in compute_rounded_counts(
        spark, tables_to_cells([table] * num_trials)
    ).items():
        means[0, *labels] += count / num_trials
    assert dict(means) == pytest.approx(
        dict(add_margins(tables_to_cells([table]))), abs=0.2
    )


def test_margins_do_not_narrow_feasible_cell_values(spark):
    for table in ([[9, 2], [7, 6]], [[2, 2], [0, 1]]):
        cells = tables_to_cells([table])
        rounded = compute_rounded_counts(spark, cells, base=3)
        ranges = [range(max(rounded[key] - 2, 0), rounded[key] + 3) for key in cells]
        feasible_tables = [
            values
            for values in product(*ranges)
            if is_valid_rounding(rounded, dict(zip(cells, values)), 3)
        ]
        assert list(map(set, zip(*feasible_tables))) == list(map(set, ranges))


def test_rounding_depends_on_salt_not_row_order_or_partitioning(spark):
    cells = tables_to_cells([[[job % 7, job % 4, 1] for job in range(600)]])
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        compute_rounded_counts(other_session, dict(reversed(cells.items())))
        == compute_rounded_counts(spark, cells)
        != compute_rounded_counts(spark, cells, salt="new")
    )


def test_shard_leaves_at_most_two_unrounded_counts_per_column():
    rng, edges = random.Random(0), []
    for job in range(2_000):
        row = rng.choices(range(1, 5), k=6)
        for level, count in enumerate([*row, -sum(row)]):
            if count % 5:
                endpoints = [f"job {job}", f"level {level}"]
                edges.append(
                    {"ends": endpoints, "records": count, "draw": rng.getrandbits(60)}
                )
    adjusted_edges = list(rounding._cancel_cycles(edges, 5))
    assert len(adjusted_edges) == len(edges)
    assert sum(edge["records"] % 5 != 0 for edge in adjusted_edges) <= 2 * 7


def test_reports_rounding_violations(spark):
    exact_df = create_df_with_margins(spark, tables_to_cells([[[3, 3]], [[4]], [[5]]]))
    rounded = {
        **add_margins(tables_to_cells([[[5, 5]]])),
        (0, "0", None): 5,
        (1, "0", "0"): 4,
    }
    violations_df = find_rounding_violations(
        make_df(spark, SCHEMA, [(*key, n) for key, n in rounded.items()]),
        exact_df,
        ["job"],
    )
    assert rows(violations_df) == row_multiset(
        (0, "0", None), *product((1, 2), ("0", None), ("0", None))
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_data_dir"])
def test_published_table_is_controlled_rounding_of_sql_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts = expected_rows(input_dir, "job_level_counts")
    cells = {
        (row["source_id"], row["job"], row["job_class"], row["level"]): row["records"]
        for row in counts
    }
    assert_controlled_rounding(
        collect_counts(round_job_levels(spark, input_dir)), cells
    )


def test_command_requires_long_salt_and_row_order_does_not_leak_exact_counts(
    spark, data_dir, tmp_path
):
    command = f"publish-rounded --records {data_dir}/applications.parquet --salt-file {tmp_path}/salt"
    for salt, exit_code in (("guessable", 1), (generate_master_key(), 0)):
        (tmp_path / "salt").write_text(salt)
        assert (
            main(f"{command} --store {tmp_path}/store --output {tmp_path}/site".split())
            == exit_code
        )
    parts = [pq.read_table(path) for path in tmp_path.glob("site/rounded/*.parquet")]
    sort_keys = [
        (name, "ascending") for name in ("source_id", "job", "job_class", "level")
    ]
    assert parts and all(
        part.equals(part.sort_by(sort_keys, null_placement="at_start"))
        for part in parts
    )
