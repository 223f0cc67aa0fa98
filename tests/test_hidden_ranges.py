"""Test suppressed cell bounds against hand-computed results and brute-force enumeration."""

import random
from itertools import product

from tallyroll.operators.hidden_ranges import compute_suppressed_cell_bounds
from tests.builders import make_df
from tests.compare import row_multiset, rows

SCHEMA = "source_id bigint, job string, level string, records bigint"


def compute_hidden_ranges(spark, tables, k):
    cells = [
        (source_id, str(job), str(level), records)
        for source_id, table in enumerate(tables)
        for job, row in enumerate(table)
        for level, records in enumerate(row)
    ]
    return rows(
        compute_suppressed_cell_bounds(
            make_df(spark, SCHEMA, cells), ["job"], "level", k
        )
    )


def brute_force_ranges(source_id, table, k):
    def enumerate_candidate_rows(row):
        candidates = product(
            *(range(k) if records < k else [records] for records in row)
        )
        return [candidate for candidate in candidates if sum(candidate) == sum(row)]

    totals = list(map(sum, zip(*table)))
    feasible_tables = [
        candidate
        for candidate in product(*map(enumerate_candidate_rows, table))
        if list(map(sum, zip(*candidate))) == totals
    ]
    for job, level in product(range(len(table)), range(len(totals))):
        if table[job][level] < k and totals[level] and sum(table[job]):
            values = {candidate[job][level] for candidate in feasible_tables}
            yield source_id, str(job), str(level), table[job][level], min(values), max(
                values
            ), len(values) == 1


def test_margins_disclose_single_suppressed_cell_and_cells_at_upper_bound(spark):
    actual = compute_hidden_ranges(
        spark, [[[9, 2], [7, 6]], [[4, 4], [0, 1]], [[3, 4], [1, 0]], [[5]]], 5
    )
    assert actual == row_multiset(
        (0, "0", "1", 2, 2, 2, True),
        *(
            (1, job, level, n, n, n, True)
            for job, level, n in zip("0011", "0101", (4, 4, 0, 1))
        ),
        *((2, "0", level, n, 3, 4, False) for level, n in zip("01", (3, 4))),
        *((2, "1", level, n, 0, 1, False) for level, n in zip("01", (1, 0))),
    )


def test_bounds_match_brute_force(spark):
    rng, tables = random.Random(0), []
    for _ in range(400):
        values, n_levels = rng.choice(
            [[0, 1, 2, 3], [0, 0, 0, 2, 2, 7], [1, 2, 2, 2, 9]]
        ), rng.randrange(1, 5)
        row_patterns = [rng.choices(values, k=n_levels) for _ in range(4)]
        tables.append(rng.choices(row_patterns, k=rng.randrange(1, 5)))
    expected = [
        cell
        for source_id, table in enumerate(tables)
        for cell in brute_force_ranges(source_id, table, 3)
    ]
    assert compute_hidden_ranges(spark, tables, 3) == row_multiset(*expected)


def test_scales_to_many_jobs_with_few_distinct_row_patterns(spark):
    cells_df = spark.range(100_000).selectExpr(
        "1L", "string(id)", "IF(id = 0, 'rare', 'usual')", "1 + id % 2 * 2"
    )
    bounds_df = compute_suppressed_cell_bounds(
        cells_df.toDF("source_id", "job", "level", "records"), ["job"]
    )
    assert rows(bounds_df, "level", "lowest", "highest") == {
        ("rare", 0, 1): 100_000,
        ("usual", 0, 1): 50_000,
        ("usual", 2, 3): 50_000,
    }
