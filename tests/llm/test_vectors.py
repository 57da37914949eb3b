"""Searches over vectors against brute force, on small invented tables."""

from __future__ import annotations

import numpy as np
import pytest

from shipshape.llm.hard_negatives import mine_hard_negatives, strassen
from shipshape.llm.nearest_vectors import nearest_vectors
from shipshape.llm.neighbour_graph import NeighbourGraph

SCHEMA = "vec_id long, embedding array<float>, label int, score string, chunk int"
ODD = [(90, None, 1, "", 0), (91, [0.5, None, 0.1, 0.2], 1, "", 0), (92, [float("nan"), 0.0, 0.1, 0.2], 1, "", 0), (93, [0.1, 0.2, 0.3, 0.4], None, "", 0),
       (94, [0.1, 0.2], 1, "", 0), (95, [float("inf"), 0.0, 0.1, 0.2], 1, "", 0), (None, [0.1, 0.2, 0.3, 0.4], 1, "", 0), (96, [0.0] * 4, 1, "", 0), (96, [0.0] * 4, 1, "", 0)]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(80, 4)).astype(np.float32)
    vectors[50:70] = vectors[3]  # many copies of one vector
    return vectors, rng.integers(0, 3, 80)


def table(spark, points):
    vectors, labels = points
    return spark.createDataFrame([(i, v.tolist(), int(l), "", 1) for i, (v, l) in enumerate(zip(vectors, labels))] + ODD, SCHEMA)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 65, 130), (0, 64, 64), (129, 40, 67)])
def test_products_are_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(1)
    for top in (300, 2**27):  # the larger ones are too large for doubles
        a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
        assert (strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark, points):
    vectors, labels = points
    ids = np.append(np.arange(80), 96)
    whole = np.floor(np.vstack([vectors, np.zeros((1, 4))]).astype(float) * 256).astype(np.int64)
    labels, want = np.append(labels, 1), set()
    for a in range(0, 80, 10):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            close = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want |= {(a, int(ids[p]), n, int(ids[i]), int(scores[p]), int(scores[i])) for n, i in enumerate(close, 1)}
    rows = table(spark, points)
    found = mine_hard_negatives(rows, rows.where("vec_id % 10 = 0")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_nearest_vectors_with_copies_and_odd_rows(spark, points):
    vectors = points[0].astype(float)
    vectors = np.vstack([vectors, np.float32([[0.1, 0.2, 0.3, 0.4]]).astype(float)])
    ids, want = np.append(np.arange(80), 93), {}
    for q in range(0, 80, 10):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        want |= {(q, n): (int(ids[i]), far[i]) for n, i in enumerate([i for i in np.lexsort((ids, far)) if i != q][:10], 1)}
    rows = table(spark, points)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_vectors(rows, rows.where("vec_id % 10 = 0")).collect()}
    assert found.keys() == want.keys() and all(found[k][0] == want[k][0] and found[k][1] == pytest.approx(want[k][1], abs=1e-12) for k in want)


def test_empty_tables(spark, points):
    rows = table(spark, points)
    for search in (mine_hard_negatives, nearest_vectors):
        assert search(rows.limit(0), rows).count() == search(rows, rows.limit(0)).count() == 0


def test_graph_finds_nine_of_ten_true_neighbours():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 48))
    graph = NeighbourGraph(vectors)
    true = np.argsort(((vectors[:200, None] - vectors) ** 2).sum(axis=2), axis=1)[:, :10]
    found = graph.search(vectors[:200], 160)[0]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(true.tolist(), found.tolist())]) >= 9
    assert (graph.edges[:, :32] != np.arange(4000)[:, None]).all()
