"""Test that cell key perturbation is unbiased, yields no small counts and is consistent for the same records."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyroll.cli import main
from tallyroll.operators.perturbation import NoiseConfig, perturb_counts
from tallyroll.storage.sealing import generate_master_key
from tests.builders import day, make_envelope, make_page, make_record, write_parquet
from tests.compare import rows

# Dummy salts for testing only.
SALT, OTHER_SALT = "first", "second"


def create_uniform_facts_df(spark):
    return spark.range(8_000).selectExpr(
        "1L AS source_id", "string(id) AS record_id", "string(id % 400) AS unit"
    )


def collect_perturbed_counts(facts_df, dimensions=("unit",), salt=SALT):
    return {
        tuple(row[1:-1]): row.records
        for row in perturb_counts(facts_df, dimensions, salt).collect()
    }


@pytest.mark.parametrize(
    ("noise", "fewest"), [(NoiseConfig(), 5), (NoiseConfig(reach=3, k=3), 6)]
)
def test_noise_is_unbiased_and_does_not_disclose_true_counts(spark, noise, fewest):
    n_draws = 3 * 5 * 7 * noise.k
    cases_df = spark.range(30 * n_draws).selectExpr(
        f"id DIV {n_draws} AS n", f"id % {n_draws} AS draw"
    )
    sums = defaultdict(int)
    true_counts_by_perturbed = defaultdict(set)
    for n, perturbed in cases_df.select(
        "n", noise.applied(F.col("n"), F.col("draw"))
    ).collect():
        assert perturbed == 0 or perturbed >= noise.k
        assert abs(perturbed - n) <= noise.reach + (noise.k - 1) * (
            n < noise.k + noise.reach
        )
        sums[n] += perturbed
        true_counts_by_perturbed[perturbed].add(n)
    assert sums == {n: n * n_draws for n in range(30)}
    assert (
        min(
            len(counts)
            for perturbed, counts in true_counts_by_perturbed.items()
            if perturbed < 25
        )
        == fewest
    )


def test_same_records_get_same_perturbed_count_across_tables(spark):
    facts_df = create_uniform_facts_df(spark)
    by_unit = collect_perturbed_counts(facts_df)
    by_unit_and_level = collect_perturbed_counts(
        facts_df.repartition(5).withColumn("level", F.lit("only")), ["unit", "level"]
    )
    assert by_unit_and_level == {
        (*unit, level): perturbed
        for unit, perturbed in by_unit.items()
        for level in ("only", None)
    }
    assert by_unit != collect_perturbed_counts(facts_df, salt=OTHER_SALT)


def test_differencing_releases_rarely_reveals_single_removed_record(spark):
    facts_df = create_uniform_facts_df(spark)
    before = collect_perturbed_counts(facts_df)
    after = collect_perturbed_counts(facts_df.where("bigint(record_id) >= 400"))
    deltas = [before[unit] - after[unit] for unit in before if unit != (None,)]
    assert set(deltas) == set(range(-3, 6))
    assert deltas.count(1) < 0.3 * len(deltas)


def test_new_run_preserves_previously_published_counts(spark, tmp_path):
    (tmp_path / "salt").write_text(generate_master_key())
    body = make_envelope(
        [make_record(record_id) for record_id in (*range(30), 0, None, None)]
    )
    releases = []
    for days in ([1], [1, 2]):
        pages_path = write_parquet(
            tmp_path / "pages.parquet",
            "api_pages",
            [make_page(1, day_no, 1, body) for day_no in days],
        )
        dir_args = f"--store {tmp_path}/store --output {tmp_path}/site"
        assert (
            main(
                f"publish-series --pages {pages_path} --salt-file {tmp_path}/salt {dir_args}".split()
            )
            == 0
        )
        releases.append(
            rows(spark.read.parquet(f"{tmp_path}/site/series"), "run_at", "records")
        )
    ((_, perturbed),) = releases[0]
    assert abs(perturbed - 33) <= NoiseConfig().reach
    assert releases[1] == {(day(1), perturbed): 4, (day(2), perturbed): 4}
