"""Vector links and highest products against plain matrix products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import near_vectors, top_products, vectors
from sightline.llm.near_vectors import linked_pairs, near_vector_groups
from sightline.llm.top_products import search

ODD = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]


@pytest.fixture
def small_cells(monkeypatch):
    """Many cells and blocks from few vectors."""
    monkeypatch.setattr(vectors, "CELL", 60)
    monkeypatch.setattr(near_vectors, "CELL", 60)
    monkeypatch.setattr(near_vectors, "LEAF", 16)
    monkeypatch.setattr(top_products, "SHARD", 50)
    monkeypatch.setattr(top_products, "LEAF", 16)


def _points(rng, n=400):
    """A tight group, looser groups and vectors far from all others."""
    middles = rng.normal(size=(6, 8))
    loose = middles[rng.integers(0, 6, n // 2)] + rng.normal(size=(n // 2, 8)) * 0.35
    tight = middles[0] + rng.normal(size=(n // 4, 8)) * 0.01
    return np.vstack([loose, tight, tight[:5], tight[:5] * 3, rng.normal(size=(n // 4, 8))])


def _components(linked, ids):
    group = ids.copy()
    while True:
        new = np.array([min(g, group[l].min(initial=g)) for g, l in zip(group, linked)])
        if (new == group).all():
            return group
        group = new


def test_trees_find_all_links():
    points = vectors.unit_rows(_points(np.random.default_rng(4), 1200))
    linked = points @ points.T >= 0.9
    np.fill_diagonal(linked, False)
    counts, a, b = linked_pairs(points, None, 0.9)
    assert (counts == linked.sum(1)).all()
    tree = np.zeros_like(linked)
    tree[a, b] = tree[b, a] = True
    ids = np.arange(len(points))
    assert (_components(tree, ids) == _components(linked, ids)).all()
    counts, _, _ = linked_pairs(points[:500], points[500:], 0.9)
    assert (counts[:500] == linked[:500, 500:].sum(1)).all() and (counts[500:] == linked[500:, :500].sum(1)).all()


def test_groups_with_odd_vectors(spark, small_cells):
    points = _points(np.random.default_rng(7))
    ids = np.random.default_rng(1).permutation(len(points)) + 10
    rows = [(int(i), p.tolist(), 1) for i, p in zip(ids, points)] + [(i, v, 1) for i, v in enumerate(ODD)]
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    unit = vectors.unit_rows(points)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    groups = _components(linked, ids)
    assert len(got) == len(rows)
    assert [got[i].n_links for i in ids] == linked.sum(1).tolist()
    assert [got[i].component_id for i in ids] == groups.tolist()
    assert all(tuple(got[i]) == (i, 0, i, True) for i in range(len(ODD)))


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "vec_id long, embedding array<float>")
    assert near_vector_groups(rows).where("n_links = 0 and kept").count() == len(ODD)
    assert near_vector_groups(rows.limit(0)).collect() == []


def _best(points, ids, query, k):
    scores = points @ points[query]
    order = [j for j in np.lexsort((ids, -scores)) if j != query][:k]
    return [(r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(order)]


def test_highest_products(spark, small_cells):
    points = np.floor(_points(np.random.default_rng(9)) * 20).astype(int)
    ids = np.random.default_rng(2).permutation(len(points))
    rows = spark.createDataFrame([(int(i), p.astype(float).tolist()) for i, p in zip(ids, points)], "id long, vector array<double>")
    got = top_products.top_products(rows, rows.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    for q in np.flatnonzero(ids % 10 == 0):
        assert [tuple(r)[1:] for r in got if r.query_id == ids[q]] == _best(points, ids, q, 5)


def test_fewer_candidates_than_places_and_large_numbers():
    points = np.array([[2.0**31, 1], [2.0**31, 2], [-(2.0**31), 0]])
    found, score = search(points[:1], np.array([0]), np.array([top_products.NO_SCORE]), points, np.array([0, 1, 2]), 5)
    assert found[0, :2].tolist() == [1, 2] and score[0, :2].tolist() == [2**62 + 2, -(2**62)]
    assert (score[0, 2:] == top_products.NO_SCORE).all()


def test_no_vectors_to_search(spark):
    rows = spark.createDataFrame([], "id long, vector array<double>")
    assert top_products.top_products(rows, rows).collect() == []
    one = spark.createDataFrame([(0, [1.0])], "id long, vector array<double>")
    assert top_products.top_products(one, one).select(F.count("*")).first()[0] == 0
