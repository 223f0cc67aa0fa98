from tallyroll.llm.joins import salted_join
from tallyroll.storage.scratch import materialize
from tests.compare import rows


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = materialize(
        session.range(9_000).selectExpr("id", "IF(id < 8000, 0, id) AS key")
    )
    lookup_df = materialize(facts_df.where("key < 8500").groupBy("key").count())
    joined_df = salted_join(facts_df, lookup_df, "key", "count")
    assert rows(joined_df, "count") == {(8000,): 8000, (1,): 500, (None,): 500}
    assert (
        max(rows(joined_df.selectExpr("spark_partition_id()", "count")).values())
        < 2_500
    )


def test_salted_join_supports_map_and_variant_columns(spark):
    extra_cols = [
        "map('tag', id) AS tags",
        "struct(parse_json(string(id)) AS value) AS nested",
    ]
    facts_df = materialize(spark.range(20).selectExpr("0 AS key", *extra_cols))
    joined_df = salted_join(
        facts_df, materialize(facts_df.groupBy("key").count()), "key", "count"
    )
    actual_df = joined_df.selectExpr("tags.tag", "CAST(nested.value AS int)", "count")
    assert rows(actual_df) == {(i, i, 20): 1 for i in range(20)}
