"""Test resubmission chains, connected components and typo clusters against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tallyroll.operators.applicants import resolve_resubmission_chains
from tallyroll.operators.graphs import connected_components
from tallyroll.operators.typos import cluster_job_titles
from tests.builders import make_df
from tests.compare import row_multiset, rows


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        component_by_node.update(
            dict.fromkeys(merged := component_by_node[a] | component_by_node[b], merged)
        )
    return component_by_node


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_clusters(job_counts):
    eligible_jobs = [job for job in job_counts if len(job.lower()) >= 8]
    edges = [
        (a, b)
        for a, b in combinations(eligible_jobs, 2)
        if within_one_edit(a.lower(), b.lower())
    ]
    return row_multiset(
        *(
            (
                job,
                job_counts[job],
                min(cluster, key=lambda member: (-job_counts[member], member)),
                len(cluster),
            )
            for job, cluster in components(job_counts, edges).items()
        )
    )


def test_resubmission_chains_handle_long_paths_dangling_links_and_cycles(spark):
    chain = {0: None} | {n: n - 1 for n in range(1, 300)}
    dangling = {1000: 999, 1001: 1000}
    cycles = {2000: 2000, 2001: 2000} | {3000 + n: 3000 + (n + 1) % 7 for n in range(7)}
    applications = [
        {"source_id": 1, "id": node, "processo_anterior_id": parent}
        for node, parent in (chain | dangling | cycles).items()
    ]
    applications += [
        {"source_id": 1, "id": 5, "processo_anterior_id": 2000},
        {"source_id": 2, "id": 999},
    ]
    assert rows(
        resolve_resubmission_chains(make_df(spark, "applications", applications))
    ) == row_multiset(
        *((1, node, 0, node, "complete") for node in chain),
        *((1, node, 1000, node - 1000, "dangling") for node in dangling),
        *((1, node, None, None, "loop") for node in cycles),
        (2, 999, 999, 0, "complete"),
    )


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)),
    ]
    component_ids = {
        node: min(component)
        for node, component in components(range(400), edges).items()
    }
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (500, 500)])
    )
    assert rows(result_df) == row_multiset(
        *(
            (node, component_id)
            for node, component_id in component_ids.items()
            if node != component_id
        )
    )


def test_cluster_job_titles_handles_edge_cases(spark):
    rng = random.Random(5)
    job_titles = [
        "".join(rng.choices("aAé", k=rng.randrange(7, 11))) for _ in range(150)
    ]
    job_titles += [
        "",
        "\U0001d11ebcdefgh",
        "xbcdefgh",
        "bcdefgh",
        "z" * 1500,
        "z" * 1499 + "y",
        "y" + "z" * 1498 + "y",
    ]
    job_counts = Counter(job_titles)
    job_counts_df = make_df(
        spark,
        "job string, records bigint, population bigint",
        [(job, 1, n - 1) for job, n in job_counts.items()],
    )
    assert rows(cluster_job_titles(job_counts_df)) == expected_clusters(job_counts)
