"""Publishing jobs that run on the full record table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.keys import JOB_COLUMNS, RUN_KEY, SOURCE_KEY, UNIT_COLUMNS
from tallyroll.operators.adoption import union_facts_and_staff, build_tally
from tallyroll.operators.cases import build_dated_fact, aggregate_cases
from tallyroll.operators.checks import (
    require_empty,
    require_equal_totals,
    require_no_personal_columns,
)
from tallyroll.operators.facts import categorize
from tallyroll.operators.perturbation import NoiseConfig, perturb_counts
from tallyroll.operators.rounding import (
    round_table,
    find_rounding_violations,
    with_margins,
)
from tallyroll.operators.runs import IS_ACCEPTED_SQL, Snapshots
from tallyroll.operators.summary import build_summary_document
from tallyroll.plans.releases import ReleaseStore, build_release_tally
from tallyroll.rules import DEFAULT_RULES, MIN_CELL_SIZE, Rules
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.release_format import read_dataset, write_dataset
from tallyroll.storage.scratch import materialize, scratch_scope, write_table


@scratch_scope()
def publish_release(records: DataFrame, roster: DataFrame, store: ReleaseStore) -> None:
    """Publish a release for each source in the records or roster, and withdraw the releases of all other sources."""
    published = store.editions().select(*SOURCE_KEY)
    by_source = (
        union_facts_and_staff(records, roster)
        .unionByName(published, allowMissingColumns=True)
        .groupBy(*SOURCE_KEY)
    )
    editions = by_source.agg(F.sum("records").alias("records")).withColumn(
        "collected_at", F.current_timestamp()
    )
    store.publish(materialize(editions), records, roster)


def describe_release(store: ReleaseStore) -> DataFrame:
    """Read the metrics of all five published datasets into one long-format table."""

    def to_long_format(df: DataFrame, dataset: str, *exprs: str) -> DataFrame:
        columns = (
            "dataset",
            "label",
            "category",
            "level",
            "records",
            "population",
            "pct",
        )
        return df.selectExpr(*SOURCE_KEY, f"'{dataset}'", *exprs).toDF(
            *SOURCE_KEY, *columns
        )

    overall = store.read("overall")
    facts = (
        store.read("fact")
        .selectExpr(*SOURCE_KEY, "1L AS records")
        .union(overall.selectExpr(*SOURCE_KEY, "0L"))
    )
    fact_counts = facts.groupBy(*SOURCE_KEY).agg(F.sum("records").alias("records"))
    empty_labels = ("''", "''", "''")
    coverage_columns = ("records", "population", "coverage_pct")
    datasets = (
        to_long_format(
            store.read("units"),
            "units",
            *UNIT_COLUMNS,
            "''",
            "records",
            "population",
            "adoption_pct",
        ),
        to_long_format(
            store.read("job_levels"),
            "job_levels",
            *JOB_COLUMNS,
            "level",
            "records",
            "NULL",
            "NULL",
        ),
        to_long_format(overall, "overall", *empty_labels, *coverage_columns),
        to_long_format(
            store.read("summary").select(*SOURCE_KEY, "meta.*"),
            "summary",
            *empty_labels,
            *coverage_columns,
        ),
        to_long_format(fact_counts, "fact", *empty_labels, "records", "NULL", "NULL"),
    )
    return reduce(DataFrame.union, datasets)


@scratch_scope()
def publish_summaries(
    records: DataFrame,
    roster: DataFrame,
    public: PublicFolder,
    collected_at: str,
    generated_at: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish only the summary documents and return the published data."""
    spark = records.sparkSession
    dimension_counts = build_release_tally(records, roster, SOURCE_KEY, rules)
    with public.replacing("summaries") as staging_path:
        write_dataset(
            build_summary_document(
                dimension_counts, collected_at, generated_at, rules=rules
            ),
            staging_path,
            "summary",
        )
    return read_dataset(spark, f"{public.path}/summaries", "summary")


def publish_dated_facts(
    records: DataFrame,
    case_events: DataFrame,
    public: PublicFolder,
    salt: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the fact table with actual outcomes as Parquet, replacing the previous version, and read it back."""
    facts = build_dated_fact(records, aggregate_cases(case_events, rules), salt, rules)
    with public.replacing("dated_fact") as staging_path:
        staged = write_table(facts, staging_path)
        require_no_personal_columns({"dated_fact": staged})
        require_equal_totals({"dated_fact": staged, "input": records})
    return public.spark.read.schema(staged.schema).parquet(f"{public.path}/dated_fact")


def publish_suppressed(
    df: DataFrame, records: DataFrame, public: PublicFolder, k: int = MIN_CELL_SIZE
) -> DataFrame:
    """Publish `operators.suppression` output if no ungrouped count is below `k` and its totals match `records`."""
    with public.replacing("suppressed") as staging_path:
        staged = write_table(df, staging_path)
        small_cells = staged.where(~F.col("grouped") & (F.col("records") < k))
        require_empty(small_cells.select(*SOURCE_KEY), f"ungrouped counts below {k}")
        require_equal_totals({"suppressed": staged, "input": records})
    return public.spark.read.schema(staged.schema).parquet(f"{public.path}/suppressed")


@scratch_scope()
def publish_rounded(
    records: DataFrame,
    public: PublicFolder,
    salt: str,
    base: int = MIN_CELL_SIZE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish job-by-level counts and totals rounded to multiples of `base`, checking rounding error and additivity.

    Keep `salt` secret and reuse it on every call. Otherwise, readers could average several roundings of the same counts.
    """
    exact_counts = materialize(
        with_margins(build_tally(records, None, (*JOB_COLUMNS, "level"), rules))
    )
    rounded = round_table(exact_counts, base=base, salt=salt)
    # Repartition and sort so that row order and file layout do not reveal which counts are exact.
    repartitioned = rounded.repartition(*SOURCE_KEY, *JOB_COLUMNS).sortWithinPartitions(
        *SOURCE_KEY, *JOB_COLUMNS, "level"
    )
    with public.replacing("rounded") as staging_path:
        require_empty(
            find_rounding_violations(
                write_table(repartitioned, staging_path), exact_counts, base=base
            ),
            "figures are rounded wrongly",
        )
    return public.spark.read.schema(rounded.schema).parquet(f"{public.path}/rounded")


@scratch_scope()
def publish_series(
    snapshots: Snapshots,
    public: PublicFolder,
    salt: str,
    axes: Sequence[str] = ("unit", "level"),
    noise: NoiseConfig = NoiseConfig(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish perturbed counts and totals for every accepted run. The same records always get the same noise.

    Keep `salt` secret and reuse it on every call, so that republishing leaves the counts of earlier runs unchanged.
    """
    facts = categorize(
        snapshots.records_of(snapshots.runs.where(IS_ACCEPTED_SQL)), axes, rules
    )
    series = perturb_counts(facts, axes, salt, noise, RUN_KEY).sortWithinPartitions(
        *RUN_KEY, *axes
    )
    with public.replacing("series") as staging_path:
        small_cells = write_table(series, staging_path).where(
            F.col("records") < noise.k
        )
        require_empty(small_cells.select(*RUN_KEY), f"figures below {noise.k}")
    return public.spark.read.schema(series.schema).parquet(f"{public.path}/series")
