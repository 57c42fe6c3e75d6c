"""Graph jobs against brute force: union-find for components, a dense linear solve for PageRank."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from docmart.operators.graph import connected_components, pagerank
from docmart.plans import graphs


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_product_components_match_union_find(spark, sf_medium):
    parent = {}
    for row in pq.read_table(f"{sf_medium}/recommendation_docs.parquet", columns=["recommended_products"]).to_pylist():
        items = [p for p in (row["recommended_products"] or []) if p is not None]
        for p in items:
            parent.setdefault(p, p)
        for p in items[1:]:
            a, b = _find(parent, items[0]), _find(parent, p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(_find(parent, p), []).append(p)
    expected = {p: min(group) for group in members.values() for p in group}
    got = {r["product_id"]: r["component"] for r in graphs.product_components(spark, sf_medium).collect()}
    assert got == expected


def test_connected_components_on_a_long_chain(spark):
    # A path 0-1-...-99 written out of order plus a separate triangle: two components.
    nodes = [f"n{i:03d}" for i in range(100)]
    pairs = [(nodes[i + 1], nodes[i]) for i in range(0, 99, 2)] + [(nodes[i], nodes[i + 1]) for i in range(1, 99, 2)]
    pairs += [("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(got[n] == "n000" for n in nodes)
    assert got["t1"] == got["t2"] == got["t3"] == "t1"


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in edges:
        out[idx[u]] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[idx[u]]
    for j in range(n):
        if out[j] == 0:
            m[:, j] = 1.0 / n
    a = np.eye(n) - d * m
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_matches_linear_solve(spark):
    # A small weighted graph with a self-move and a dangling page.
    edges = [("a", "b", 3.0), ("b", "a", 1.0), ("b", "c", 2.0), ("c", "c", 1.0), ("c", "d", 1.0), ("a", "e", 1.0)]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    want = _exact_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_page_rank_job_matches_linear_solve(spark, sf_small):
    moves = graphs.page_pairs(graphs.merged_sessions(spark, sf_small)).groupBy("from_page", "to_page").count().collect()
    want = _exact_pagerank([(r[0], r[1], float(r[2])) for r in moves])
    got = {r["page"]: r["rank"] for r in graphs.page_rank(spark, sf_small).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
