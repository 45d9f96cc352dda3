"""Graph operators: components against union-find, ring rules, PageRank."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ringscope.operators import graph as G
from tests.helpers import rows_of


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for p in pairs for n in p}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_path_is_one_component(spark):
    pairs = [(i, i + 1) for i in range(1, 1000)]
    random.Random(3).shuffle(pairs)
    out = G.connected_components(_edges(spark, pairs))
    assert out.count() == 1000
    assert {r["component"] for r in out.collect()} == {1}


def test_no_edges_no_rows(spark):
    assert G.connected_components(_edges(spark, [])).count() == 0


@pytest.mark.parametrize("seed", [5, 6])
def test_components_equal_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(1, 120), rng.randint(1, 120)) for _ in range(110)]
    pairs = [(a, b) for a, b in pairs if a != b]
    # repeats and both directions do not change the result
    pairs += [(b, a) for a, b in pairs[:20]]
    got = {r["member_id"]: r["component"] for r in G.connected_components(_edges(spark, pairs)).collect()}
    assert got == _union_find(pairs)


def _clique(ids):
    ids = list(ids)
    return [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :]]


def _rings(spark, pairs):
    e = _edges(spark, pairs)
    return G.find_rings(G.connected_components(e), G.vertex_degrees(e))


def test_ring_rules(spark):
    assert _rings(spark, _clique(range(1, 9))).count() == 0
    nine = rows_of(_rings(spark, _clique(range(1, 10))))
    assert len(nine) == 9 and {r[0] for r in nine} == {1} and {r[1] for r in nine} == {9}
    star = [(1, i) for i in range(2, 22)]
    assert _rings(spark, star).count() == 0


def test_ring_id_may_belong_to_a_dropped_member(spark):
    pairs = _clique(range(2, 11)) + [(1, 2)]
    out = rows_of(_rings(spark, pairs))
    assert {r[0] for r in out} == {1} and {r[1] for r in out} == {9}
    assert 1 not in {r[2] for r in out}


def test_two_cliques_joined_by_one_edge_make_one_ring(spark):
    pairs = _clique(range(1, 8)) + _clique(range(11, 18)) + [(7, 11)]
    out = rows_of(_rings(spark, pairs))
    assert len(out) == 14 and {r[1] for r in out} == {14}


def test_vertex_degrees(spark):
    out = dict((r["member_id"], r["degree"]) for r in G.vertex_degrees(_edges(spark, [(1, 2), (1, 3), (2, 3), (3, 4)])).collect())
    assert out == {1: 2, 2: 2, 3: 3, 4: 1}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(9)
    nodes = list(range(1, 31))
    pairs = set()
    for n in nodes[1:]:
        pairs.add((rng.choice(nodes[: n - 1]), n))
    for _ in range(40):
        a, b = rng.sample(nodes, 2)
        pairs.add((min(a, b), max(a, b)))
    pairs = sorted(pairs)
    ours = {r["member_id"]: r["pagerank"] for r in G.pagerank(_edges(spark, pairs), tol=1e-9).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    adj = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(axis=1)
    rank = np.ones(len(nodes))
    for _ in range(500):
        rank = 0.15 + 0.85 * adj.T.dot(rank / deg)
    rank = rank * len(nodes) / rank.sum()
    for n in nodes:
        assert abs(ours[n] - rank[idx[n]]) < 1e-6


def test_key_members_top_ten(spark):
    pairs = [(1, i) for i in range(2, 30)] + [(2, 3)]
    edges = spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "src bigint, dst bigint, total double")
    out = G.key_members(edges).collect()
    assert [r["rank_no"] for r in out] == list(range(1, 11))
    assert out[0]["member_id"] == 1
    assert out[1]["member_id"] in (2, 3)


def test_similarity_clusters_need_more_than_five(spark):
    pairs = [(i, i + 1) for i in range(1, 5)] + [(20 + i, 21 + i) for i in range(6)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    out = G.similarity_clusters(edges).collect()
    assert len(out) == 1 and out[0]["cluster"] == 20 and out[0]["size"] == 7
    assert out[0]["members"] == list(range(20, 27))
