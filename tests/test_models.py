"""Test models and estimates for accuracy on held-out sources and for handling of insufficient or edge-case input."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyroll.models.approval import predict_approval
from tallyroll.models.job_classes import predict_job_class
from tallyroll.models.levels import impute_missing_levels
from tallyroll.models.unit_profiles import cluster_unit_profiles
from tallyroll.operators.facts import project_allowlist
from tallyroll.queries import adoption, models
from tallyroll.queries.duckdb_sql import load_duckdb_sql
from tallyroll.rules import DEFAULT_RULES
from tests.builders import make_application, day, make_event, make_df
from tests.compare import row_multiset, run_duckdb, rows


def read_facts(data_dir):
    sql = f"""
        SELECT f.source_id, f.source_id % 5 = 0 AS held_out, unit, title, job, job_class, strict_level, status,
            nullif(identificacao.siape, '') AS staff_number, coalesce(level_raw, '') = '' AS missing,
            regexp_matches(nullif(job_raw, ''), '7014|7012|7010|6470|PCMED') AS coded,
            coalesce(len(documentos), 0) AS attachments
        FROM ({load_duckdb_sql("facts")}) f
        LEFT JOIN ({load_duckdb_sql("processing_days")}) c ON c.source_id = f.source_id AND application_id = id
    """
    return run_duckdb(data_dir, sql).to_pylist()


@pytest.fixture(scope="module")
def facts(large_data_dir):
    return read_facts(large_data_dir)


def split(facts):
    return [fact for fact in facts if not fact["held_out"]], [
        fact for fact in facts if fact["held_out"]
    ]


def fit_mode_baseline(training, feature, target):
    """Map each feature value to its most frequent target, falling back to the global mode for unseen values."""
    counts = defaultdict(Counter)
    for fact in training:
        counts[fact[feature]][fact[target]] += 1
    global_mode = Counter(fact[target] for fact in training).most_common(1)[0][0]
    return defaultdict(
        lambda: global_mode,
        {
            value: target_counts.most_common(1)[0][0]
            for value, target_counts in counts.items()
        },
    )


def records(spark, applications):
    return project_allowlist(make_df(spark, "applications", applications))


def test_job_class_model_is_at_least_as_accurate_as_title_baseline(
    spark, large_data_dir, facts
):
    predictions = {
        row.title: row
        for row in models.predict_job_class(spark, large_data_dir).collect()
    }
    training, held_out = split([fact for fact in facts if fact["coded"]])
    baseline = fit_mode_baseline(training, "title", "job_class")
    n_correct = sum(
        predictions[fact["title"]].predicted_class == fact["job_class"]
        for fact in held_out
    )
    assert n_correct >= sum(
        baseline[fact["title"]] == fact["job_class"] for fact in held_out
    )
    counts = Counter(
        (fact["title"], fact["coded"]) for fact in facts if fact["coded"] is not None
    )
    assert set(predictions) == {title for title, _ in counts}
    assert all(
        (row.coded, row.uncoded) == (counts[title, True], counts[title, False])
        for title, row in predictions.items()
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions.values())


def test_unseen_titles_are_classified_by_tokens_without_label_leakage(spark):
    jobs = [(1, "AJUDANTE GERAL - 7014")] * 3 + [(1, "PERITO GERAL - 7010")] * 9
    jobs += [(5, "AJUDANTE NOVO - 7012"), (1, " "), (1, None)]
    predictions_df = predict_job_class(
        records(spark, [make_application(source, 1, job=job) for source, job in jobs])
    )
    assert rows(predictions_df, "title", "predicted_class") == row_multiset(
        ("Ajudante Geral", "Classe C"),
        ("Perito Geral", "Classe E"),
        ("Ajudante Novo", "Classe C"),
        ("", "Classe E"),
    )


def test_level_imputation_is_as_accurate_as_job_class_baseline(
    spark, large_data_dir, facts
):
    predictions = {
        (row.job, row.job_class): row
        for row in models.impute_missing_levels(spark, large_data_dir).collect()
    }
    labelled = [
        fact
        for fact in facts
        if not fact["missing"] and fact["strict_level"] in DEFAULT_RULES.levels
    ]
    training, held_out = split(labelled)
    baseline = fit_mode_baseline(training, "job_class", "strict_level")
    n_correct = sum(
        predictions[fact["job"], fact["job_class"]].predicted_level
        == fact["strict_level"]
        for fact in held_out
    )
    n_baseline_correct = sum(
        baseline[fact["job_class"]] == fact["strict_level"] for fact in held_out
    )
    assert n_correct >= n_baseline_correct - 0.01 * len(held_out)
    assert sum(row.labelled for row in predictions.values()) == len(labelled)
    assert sum(row.missing for row in predictions.values()) == sum(
        fact["missing"] for fact in facts
    )


def test_approval_model_outperforms_attachment_count_baseline(
    spark, large_data_dir, facts
):
    predictions = {
        tuple(row[:3]): row
        for row in models.predict_approval(spark, large_data_dir).collect()
    }
    training, held_out = split(
        [fact for fact in facts if fact["status"] in ("Deferido", "Indeferido")]
    )
    decided = Counter(fact["attachments"] for fact in training)
    approved = Counter(
        fact["attachments"] for fact in training if fact["status"] == "Deferido"
    )

    def log_loss(predict_proba):
        return -sum(
            math.log(
                predict_proba(fact)
                if fact["status"] == "Deferido"
                else 1 - predict_proba(fact)
            )
            for fact in held_out
        )

    baseline_loss = log_loss(
        lambda fact: (approved[fact["attachments"]] + 1)
        / (decided[fact["attachments"]] + 2)
    )
    assert (
        log_loss(
            lambda fact: predictions[
                fact["job_class"], fact["strict_level"], fact["attachments"]
            ].probability
        )
        < baseline_loss
    )
    n_pending = sum(fact["status"] in (None, "Pendente") for fact in facts)
    totals = [
        sum(row[column] for row in predictions.values())
        for column in ("trained", "held_out", "pending")
    ]
    assert totals == [len(training), len(held_out), n_pending]


def test_models_fall_back_to_defaults_when_all_rows_are_held_out(spark):
    applications_df = make_df(
        spark,
        "applications",
        [make_application(5, 1, job="X - 7014", level="RSC-I"), {"source_id": -5}],
    )
    events_df = make_df(
        spark, "case_events", [make_event(1, "Deferido", day(1), source_id=5)]
    )
    assert rows(
        predict_job_class(project_allowlist(applications_df)), "predicted_class"
    ) == row_multiset(("Classe D",))
    assert set(
        rows(
            impute_missing_levels(project_allowlist(applications_df)), "predicted_level"
        )
    ) == {("RSC-III",)}
    assert set(rows(predict_approval(applications_df, events_df), "probability")) == {
        (0.5,)
    }


def test_unit_profile_clustering_converges(spark, large_data_dir, facts):
    units = models.cluster_unit_profiles(spark, large_data_dir).toPandas()
    sizes = Counter((fact["source_id"], fact["unit"]) for fact in facts)
    assert units.set_index(["source_id", "unit"]).records.to_dict() == {
        key: n for key, n in sizes.items() if n >= 5
    }

    points = units[["share_vi", "share_v", "share_iii"]]

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(units.cluster) <= compute_inertia(
        np.minimum((4 * units.share_vi).astype(int), 3)
    )
    centroids = points.groupby(units.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == units.cluster).mean() >= 0.99


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_no_empty_clusters_when_all_units_start_in_one_cluster(spark, distinct_points):
    counts = [
        (source, f"U{n}", level, records)
        for source in (1, 2)
        for n in range(distinct_points)
        for level, records in (("RSC-V", n), ("", 6 - n))
    ]
    cells_df = make_df(
        spark, "source_id bigint, unit string, level string, records bigint", counts
    )
    assignments = rows(cluster_unit_profiles(cells_df), "unit", "cluster")
    assert set(assignments.values()) == {2}
    assert {cluster for _, cluster in assignments} == set(
        range(min(distinct_points, 4))
    )
    assert (
        rows(cluster_unit_profiles(cells_df.repartition(3)), "unit", "cluster")
        == assignments
    )


@pytest.mark.parametrize("tables", ["large_data_dir", "odd_data_dir"])
def test_approx_distinct_reach_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for fact in read_facts(data_dir):
        for source in (fact["source_id"], None):
            groups[source].append(fact)
    estimates = adoption.approx_distinct_reach(spark, data_dir).collect()
    assert {row.source_id: row.records for row in estimates} == {
        source: len(group) for source, group in groups.items()
    }
    for row in estimates:
        for estimate, column in (
            (row.applicants, "staff_number"),
            (row.units, "unit"),
            (row.jobs, "job"),
        ):
            exact = len({fact[column] for fact in groups[row.source_id]} - {None})
            assert estimate == pytest.approx(exact, rel=0.03)
