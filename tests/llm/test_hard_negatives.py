"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"  # score clashes with a column made on the way


def plain(rows: list[tuple]) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[2]] for r in rows])
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort([ids, -score])
        score = score.tolist()  # whole numbers of any size
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(fits[:5])}
    return found


def mined(spark, rows: list[tuple]) -> set[tuple]:
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return set(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()))


def test_clustered_vectors_with_ties(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "SPAN", 20)
    monkeypatch.setattr(hard_negatives, "CELLS", 2000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 4))
    rows = [(i, int(rng.integers(3)), [float(x) for x in centres[i % 6] + rng.normal(size=4) * 0.05]) for i in range(600)]
    rows += [(600 + i, i % 3, [1.0, 0.5, 0.0, -0.5]) for i in range(200)]  # equal vectors
    assert mined(spark, rows) == plain(rows)


def test_blocks_in_tasks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "SPAN", 10)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=4)]) for i in range(400)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert mined(spark, rows) == plain(rows)
    finally:
        spark.conf.unset(coalesce)


def test_odd_rows(spark):
    # Made-up vectors: missing or non-finite parts, a missing label, a repeated row, and an anchor without positives.
    good = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.8, 0.2]), (3, 2, [0.1, 1.0]), (10, 3, [1.0, 1.0])]
    odd = [(4, 2, None), (5, 2, [None, 1.0]), (6, 2, [float("nan"), 1.0]), (7, None, [0.85, 0.0]), (8, 2, [float("inf"), 0.0]), (None, 2, [0.85, 0.0]),
           (2, 2, [0.8, 0.2])]
    assert mined(spark, good + odd) == plain(good)
    assert mined(spark, odd[:6]) == set()


@pytest.mark.parametrize("size", [5e5, 2e6])
def test_scores_that_no_double_holds(spark, size):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=16) * size]) for i in range(200)]
    assert max(abs(r[4]) for r in plain(rows)) > 1 << 53
    assert mined(spark, rows) == plain(rows)


def test_components_beyond_a_long(spark):
    # Made-up vectors: two of them score far below any long with the rest, or with each other.
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.0]), (2, 2, [0.8, 0.0]), (3, 2, [-1e30, 1.0]), (4, 1, [-1e30, 0.0])]
    assert mined(spark, rows) == plain(rows[:3])
    with pytest.raises(Exception, match="does not fit into a long"):
        mined(spark, [(0, 1, [1e15]), (1, 1, [1e15])])


def test_a_tree_covers_its_rows():
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(5, 4)), 200, axis=0) + rng.normal(size=(1000, 4)) * 0.01

    def rows_under(node: hard_negatives.Node) -> list[int]:
        rows = node.rows.tolist() if node.rows is not None else [r for child in node.below for r in rows_under(child)]
        assert all(child.radius <= node.radius / 2 + 1e-12 for child in node.below)
        assert np.linalg.norm(points[rows][:, :-1] - node.centre, axis=1).max() <= node.radius + 1e-12
        return rows

    root = hard_negatives.cover_tree(points, np.arange(1000), 0)
    assert root.below and sorted(rows_under(root)) == list(range(1000))
