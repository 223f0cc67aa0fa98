"""Test crosstab suppression against an attacker who reconstructs the suppressed cells."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyroll.operators.linked_tables import suppress_crosstab_cells
from tallyroll.queries.privacy import protect_linked_tables
from tests.builders import make_df

SCHEMA = "source_id bigint, release_no int, unit string, level string, run_at timestamp, records bigint"


def add_margins(inner_counts):
    """Return counts by (source, release, unit, level), adding marginal totals keyed by None."""
    counts = Counter()
    for (source, release, unit, level), records in inner_counts.items():
        for labels in product((unit, None), (level, None)):
            counts[source, release, *labels] += records
    return counts


def has_alternative_value(cell, suppressed):
    """Return whether a non-negative integer table can match all published counts yet differ in this cell.

    A table with margins is a network flow between its rows and columns. It can change exactly along cycles of
    suppressed cells that are alternately incremented and decremented, and only a positive cell can be decremented.
    """

    def get_residual_edges(unit, level):
        row, column = ("row", unit), ("column", level)
        increment_edge = (
            (row, column) if (unit is None) == (level is None) else (column, row)
        )
        return (
            [increment_edge, increment_edge[::-1]]
            if suppressed[unit, level]
            else [increment_edge]
        )

    adjacency = defaultdict(set)
    for start, end in (
        edge
        for other in suppressed
        if other != cell
        for edge in get_residual_edges(*other)
    ):
        adjacency[start].add(end)

    def has_path(start, target):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        return target in visited

    return any(has_path(end, start) for start, end in get_residual_edges(*cell))


def assert_safe(protected_df, true_counts):
    """Assert that the disclosure rules hold, treating every unpublished cell as suppressed even if it is empty."""
    published = {
        (row.source_id, row.release_no, row.unit, row.level): row.records
        for row in protected_df.collect()
    }
    assert all(records == true_counts[key] for key, records in published.items())
    suppressed = defaultdict(dict)
    histories = defaultdict(list)
    units = defaultdict(set)
    levels = defaultdict(set)
    for (source, _, unit, level), records in published.items():
        histories[source, unit, level].append(records)
    for source, release, unit, level in +true_counts:
        units[source, release].add(unit)
        levels[source, release].add(level)
    for release in units:
        unpublished = (
            cell
            for cell in product(units[release], levels[release])
            if (*release, *cell) not in published
        )
        suppressed[release] = {
            cell: true_counts[*release, *cell] for cell in unpublished
        }
    assert min(published.values()) >= 5
    assert not any(
        0 < abs(a - b) < 5
        for history in histories.values()
        for a, b in combinations(history, 2)
    )
    for release, cells in suppressed.items():
        assert all(
            has_alternative_value(cell, cells)
            for cell, records in cells.items()
            if records
        )
        residuals = Counter()
        for (unit, level), records in cells.items():
            if level is not None:
                residuals["row", unit, None] += records
            if unit is not None:
                residuals["column", None, level] += records
        assert all(
            total >= 5
            for (_, *margin), total in (+residuals).items()
            if (*release, *margin) in published
        )
    return published


def protect_and_verify(spark, inner_counts):
    true_counts = +add_margins(inner_counts)
    return assert_safe(
        suppress_crosstab_cells(
            make_df(spark, SCHEMA, [(*key, None, n) for key, n in true_counts.items()])
        ),
        true_counts,
    )


def test_attacker_reconstructs_insufficiently_suppressed_cells():
    assert not has_alternative_value(
        ("a", "x"), {("a", "x"): 2, ("a", "y"): 9, ("b", "x"): 9}
    )
    assert not has_alternative_value(
        ("a", "x"), {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 9, ("b", "y"): 9}
    )


def test_small_cell_requires_three_secondary_suppressions(spark):
    inner_counts = {(1, 0, unit, level): 10 for unit in "abc" for level in "xyz"} | {
        (1, 0, "a", "x"): 2
    }
    assert len(protect_and_verify(spark, inner_counts)) == 16 - 4


def test_small_change_is_suppressed_only_in_release_that_introduces_it(spark):
    inner_counts = {
        (1, release, unit, level): 10
        for release in (0, 1)
        for unit in "ab"
        for level in "xy"
    }
    published = protect_and_verify(spark, inner_counts | {(1, 1, "a", "x"): 11})
    assert sum(release == 0 for _, release, _, _ in published) == 9
    assert (1, 1, None, None) not in published


def test_empty_cells_and_large_increases_do_not_trigger_suppression(spark):
    sizes = enumerate([2, 10, 12, 15])
    inner_counts = {
        (1, release, unit, unit): records
        for release, records in sizes
        for unit in "abc"
    }
    published = protect_and_verify(spark, inner_counts)
    assert [sum(key[1] == release for key in published) for release in (1, 3)] == [
        3 * 3 + 1
    ] * 2


def test_large_sparse_crosstab_is_not_densified(spark):
    inner_df = spark.range(20_000).selectExpr(
        "string(id) AS label", "IF(id % 100 = 0, 1L, 9L) AS records"
    )
    cells_df = inner_df.selectExpr(
        "stack(4, label, label, label, NULL, NULL, label, NULL, NULL) AS (unit, level)",
        "records",
    )
    counts_df = cells_df.groupBy("unit", "level").agg(F.sum("records").alias("records"))
    release_df = counts_df.selectExpr(
        "*", "1L AS source_id", "0 AS release_no", "timestamp(NULL) AS run_at"
    )
    assert 0.98 * 60_000 < suppress_crosstab_cells(release_df).count() < 60_000


def test_random_tables_satisfy_disclosure_rules(spark):
    rng = random.Random(11)
    inner_counts = {}
    for source in range(400):
        releases, units, levels = (range(rng.randrange(1, size)) for size in (4, 6, 5))
        for unit, level in product(units, levels):
            records = rng.choice([0, 0, 1, 3, 5, 8, 20, 40])
            for release in releases:
                records = max(0, records + rng.choice([0, 0, 0, 0, 1, -5, 7, -40]))
                inner_counts[source, release, "u" * unit, "l" * level] = records
    protect_and_verify(spark, inner_counts)
