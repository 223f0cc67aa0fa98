"""Unbiased controlled rounding of two-way tables: totals stay additive without tightening the bounds on any count.

Suppression keeps exact totals, from which `compute_suppressed_cell_bounds` recovers many suppressed counts. Here every
cell, including totals, is rounded to one of the two nearest multiples of a base. Any single count could differ from its
published value by any amount less than the base, with its totals adjusted to match, and still give the same output.

With the margins negated, every row and column sums to zero. The unrounded cells therefore form cycles that alternate
between rows and columns, and shifting counts around a cycle rounds a cell without changing any sum (Cox, 1987).
The first pass cancels cycles in parallel over shards of the table's rows. Each shard's remainder is acyclic, so it has
at most two cells per column regardless of the row count. A second pass rounds those cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyroll.functions.pseudonyms import pseudonymize_id, make_salt_column
from tallyroll.functions.times import ISO_FORMAT
from tallyroll.keys import JOB_COLUMNS, SOURCE_KEY
from tallyroll.operators.spreading import repartition_fully
from tallyroll.rules import MIN_CELL_SIZE
from tallyroll.storage.scratch import materialize
from tallyroll.tasks import BATCH_ROWS

SHARDS = 256
DRAW_DIGITS = 15


def with_margins(
    cells_df: DataFrame,
    rows: Sequence[str] = JOB_COLUMNS,
    column: str = "level",
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Sum `records` by `rows` and `column` and add marginal totals, whose rolled-up labels are null."""
    grouping_sets = [
        [*scope, *row_key, *column_key]
        for row_key in (rows, ())
        for column_key in ([column], ())
    ]
    return (
        cells_df.where("records > 0")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("records").alias("records"))
    )


def round_table(
    counts_df: DataFrame,
    rows: Sequence[str] = JOB_COLUMNS,
    column: str = "level",
    base: int = MIN_CELL_SIZE,
    salt: str | None = None,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Round the materialized output of `with_margins` to multiples of `base`, keeping all totals additive.

    Existing multiples are unchanged and other counts are rounded without bias. Zero results are omitted, like empty
    cells. Output is deterministic for a given table and `salt` on any cluster; a new salt is generated if none is given.
    """
    if base < 1:
        raise ValueError("the base must be at least 1")
    label_columns = [*scope, *rows, column]
    salt_column = make_salt_column(counts_df.sparkSession, salt)
    sign = F.when(F.col(rows[0]).isNull() == F.col(column).isNull(), 1).otherwise(-1)
    is_rounded = F.col("records") % base == 0

    def round_cycles(signed_df: DataFrame, num_shards: int) -> DataFrame:
        hex_digest = pseudonymize_id(
            F.concat(F.lit(f"{num_shards}"), _json_key(*label_columns)),
            salt_column,
            DRAW_DIGITS,
        )
        edges_df = signed_df.where(~is_rounded).withColumn(
            "shard", F.pmod(F.xxhash64(*rows), F.lit(num_shards))
        )
        edges_df = edges_df.select(
            F.struct(*label_columns).alias("labels"),
            "records",
            _json_key(*scope, "shard").alias("shard"),
            F.array(_json_key(*rows), _json_key(column)).alias("ends"),
            F.conv(hex_digest, 16, 10).cast("long").alias("draw"),
        )
        return signed_df.where(is_rounded).union(
            _round_shards(edges_df, base).select("labels.*", "records")
        )

    signed_df = counts_df.select(
        *label_columns, (sign * F.col("records")).alias("records")
    )
    rounded_df = round_cycles(materialize(round_cycles(signed_df, SHARDS)), 1)
    return rounded_df.where("records != 0").withColumn("records", F.abs("records"))


def find_rounding_violations(
    rounded_df: DataFrame,
    exact_df: DataFrame,
    rows: Sequence[str] = JOB_COLUMNS,
    column: str = "level",
    base: int = MIN_CELL_SIZE,
    scope: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Return the labels of counts not rounded to an adjacent multiple of `base`, and of totals that do not add up."""
    label_columns = [*scope, *rows, column]
    recomputed_df = with_margins(
        rounded_df.dropna(subset=[*rows, column]), rows, column, scope
    )
    combined_df = rounded_df.withColumnRenamed("records", "shown")
    for name, df in (("exact", exact_df), ("summed", recomputed_df)):
        combined_df = combined_df.unionByName(
            df.withColumnRenamed("records", name), allowMissingColumns=True
        )
    comparison_df = combined_df.groupBy(*label_columns).agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in ("shown", "exact", "summed"))
    )
    return comparison_df.where(
        f"shown % {base} != 0 OR abs(shown - exact) >= {base} OR shown != summed"
    ).select(label_columns)


def _json_key(*columns: str) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": ISO_FORMAT,
        "timeZone": "UTC",
    }
    return F.to_json(F.struct(*columns), options)


def _round_shards(edges_df: DataFrame, base: int) -> DataFrame:
    """Stream each shard through `_cancel_cycles` row by row, in sorted order so that task retries are deterministic."""
    schema = edges_df.select("labels", "records").schema
    arrow_schema = to_arrow_schema(schema)

    def round_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = groupby(
            (edge for batch in batches for edge in batch.to_pylist()),
            itemgetter("shard"),
        )
        adjusted_edges = (
            edge for _, shard in shards for edge in _cancel_cycles(shard, base)
        )
        while chunk := list(islice(adjusted_edges, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        repartition_fully(edges_df, "shard")
        .sortWithinPartitions("shard", "ends")
        .mapInArrow(round_partition, schema)
    )


def _cancel_cycles(edges: Iterable[dict], base: int) -> Iterator[dict]:
    """Yield each edge as soon as it is rounded, then the acyclic remainder. Only that remainder is held in memory."""
    forest: dict[str, dict[str, dict]] = {}
    for edge in edges:
        row, column = edge["ends"]
        path = _find_path(forest, row, column)
        forest.setdefault(row, {})[column] = forest.setdefault(column, {})[row] = edge
        if not path:
            continue
        cycle = [
            (cycle_edge, (-1) ** index)
            for index, cycle_edge in enumerate([edge, *path])
        ]
        up, down = (
            min(
                direction * sign * cycle_edge["records"] % base
                for cycle_edge, sign in cycle
            )
            for direction in (-1, 1)
        )
        shift = up if edge["draw"] % (up + down) < down else -down
        for cycle_edge, sign in cycle:
            cycle_edge["records"] += sign * shift
            if cycle_edge["records"] % base == 0:
                _remove_edge(forest, *cycle_edge["ends"])
                yield cycle_edge
    yield from (
        edge
        for node, neighbors in forest.items()
        for edge in neighbors.values()
        if edge["ends"][0] == node
    )


def _find_path(
    forest: dict[str, dict[str, dict]], start: str, target: str
) -> list[dict]:
    """Return the edges from the `target` column back to the `start` row, or an empty list if there is no path."""
    parents, stack = {start: start}, (
        [start] if start in forest and target in forest else []
    )
    while stack and target not in parents:
        node = stack.pop()
        next_nodes = (
            [target]
            if target in forest[node]
            else [neighbor for neighbor in forest[node] if neighbor not in parents]
        )
        parents |= dict.fromkeys(next_nodes, node)
        stack += next_nodes
    path = []
    while target in parents and target != start:
        path.append(forest[target][parents[target]])
        target = parents[target]
    return path


def _remove_edge(forest: dict[str, dict[str, dict]], row: str, column: str) -> None:
    for node, neighbor in ((row, column), (column, row)):
        del forest[node][neighbor]
        if not forest[node]:
            del forest[node]
