"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyroll.operators.cases import aggregate_cases, with_outcomes
from tallyroll.operators.runs import Snapshots, latest_runs
from tallyroll.operators.spreading import build_dense_grid
from tallyroll.queries import get_query_catalog
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.scratch import materialize
from tests.builders import day, make_event, make_df
from tests.compare import row_multiset, rows


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled and a 1 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.mark.parametrize("name", ["job_adoption", "unit_monthly"])
def test_pii_fields_are_pruned_from_read_schema(spark, data_dir, plan, name):
    read_schemas = "".join(
        re.findall(
            "ReadSchema: .*",
            plan(get_query_catalog()[name](spark, data_dir), "formatted"),
        )
    )
    assert "identificacao" in read_schemas
    assert not re.search("nome|siape|memorial|conclusao|documentos", read_schemas)


def test_file_selection_does_not_read_content(spark, data_dir, plan):
    assert "content" not in plan(
        get_query_catalog()["pick_latest_file"](spark, data_dir), "formatted"
    )


def test_unit_adoption_uses_three_shuffles_and_no_join(spark, data_dir, plan):
    plan_text = plan(get_query_catalog()["unit_adoption"](spark, data_dir))
    assert (plan_text.count("Exchange"), plan_text.count("Join")) == (3, 0)


@pytest.mark.parametrize(
    "name",
    ["check_completeness", "read_summary_distributions", "read_published_rankings"],
)
def test_json_is_parsed_once(spark, data_dir, plan, name):
    assert plan(get_query_catalog()[name](spark, data_dir)).count("parseJson") == 1


def test_kpi_queries_scan_each_input_once(spark, data_dir, plan):
    assert not re.search(
        "identificacao|campus",
        plan(get_query_catalog()["filtered_kpis"](spark, data_dir)),
    )
    totals_df = get_query_catalog()["coverage_totals"](spark, data_dir)
    totals_df.collect()
    assert plan(totals_df).partition("== Initial Plan ==")[0].count("FileScan") == 2


def test_key_lookup_pushes_down_time_filter(spark, plan, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["run_at"], "run_at timestamp", time_column="run_at"
    )
    table.upsert(
        make_df(spark, "run_at timestamp", [(day(number),) for number in range(1, 6)])
    )
    matched_df = table.entries(
        make_df(spark, "run_at timestamp", [(day(3),), (day(5),)])
    )
    assert rows(matched_df) == row_multiset((day(3),), (day(5),))
    assert "GreaterThanOrEqual(run_at" in plan(matched_df, "formatted")
    assert table.entries(make_df(spark, "run_at timestamp", [])).isEmpty()


def test_case_join_splits_skewed_partition(large_cluster, plan):
    records_df = large_cluster.range(20_000, numPartitions=4).selectExpr(
        "1L AS source_id", "'7' AS record_id", "id"
    )
    cases_df = aggregate_cases(
        make_df(large_cluster, "case_events", [make_event(7, "Submetido", day(1))])
    )
    joined_df = with_outcomes(materialize(records_df), cases_df)
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan(joined_df)


def test_run_records_join_splits_skewed_partition(large_cluster, plan):
    run_key_columns = [F.lit(1).alias("source_id"), F.lit(day(1)).alias("run_at")]
    records_df = materialize(
        large_cluster.range(20_000, numPartitions=4).select(*run_key_columns, "id")
    )
    runs_df = materialize(
        large_cluster.range(1).select(
            *run_key_columns, F.lit("accepted").alias("verdict")
        )
    )
    joined_df = Snapshots(runs_df, records_df).records_of(latest_runs(runs_df))
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan(joined_df)


def test_source_lookup_splits_skewed_partition(large_cluster, plan, tmp_path):
    table = KeyedTable(
        large_cluster, str(tmp_path), ["source_id", "id"], "source_id bigint, id bigint"
    )
    entries_df = materialize(
        large_cluster.range(20_000, numPartitions=4).selectExpr("1L AS source_id", "id")
    )
    table.upsert(entries_df)
    matched_df = table.entries(entries_df.select("source_id"))
    assert len(matched_df.collect()) == 20_000
    assert "skew=true" in plan(matched_df)


def test_dense_grid_for_single_source_spans_multiple_partitions(spark):
    units_df, days_df = (
        spark.range(size).selectExpr("1L AS source_id", f"id AS axis_{size}")
        for size in (1000, 7)
    )
    # Materialize the inputs so that constant folding does not remove source_id from the join key.
    rows_per_partition = rows(
        build_dense_grid(materialize(units_df), materialize(days_df)).select(
            F.spark_partition_id()
        )
    )
    assert rows_per_partition.total() == 7000
    assert len(rows_per_partition) >= min(4, spark.sparkContext.defaultParallelism)
