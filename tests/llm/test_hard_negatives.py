from itertools import pairwise

import numpy as np

from cadenza.llm import hard_negatives
from cadenza.llm.hard_negatives import MultiIndex, mine_hard_negatives, products

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(ids, labels, vectors, positives=5, negatives=10):
    """All scores of every anchor, sorted."""
    whole, out = np.floor(vectors.astype(float) * 256).astype(np.int64), set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            hard = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            out |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(hard[:negatives], 1)}
    return out


def mined(spark, ids, labels, vectors, more=()):
    rows = [(int(i), int(c), v.tolist(), "own") for i, c, v in zip(ids, labels, vectors)]
    found = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame([*rows, *more], SCHEMA), "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "FIRST", 150)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(9, 12))
    vectors = (centres[rng.integers(0, 9, 1200)] + rng.normal(0, 0.4, (1200, 12))).astype(np.float32)
    vectors[300:700] = vectors[5]  # a third of all rows are the same, under all labels
    vectors[700:720] = 0
    odd = [(9000, 1, None, ""), (9010, None, [1.0] * 12, ""), (9020, 1, [float("nan")] * 12, ""), (9030, 1, [None] * 12, ""), (9040, 1, [1.0], ""),
           (9050, 1, [float("-inf")] * 12, ""), (9060, 1, [3e38] * 12, ""), (9070, 1, [], "")]
    ids, labels = rng.permutation(1200), rng.integers(0, 4, 1200)
    assert mined(spark, ids, labels, vectors, odd) == plain(ids, labels, vectors)


def test_few_rows(spark):
    for vectors in ([[1.0], [0.5], [0.4]], [[1.0, 0.0, 2.0], [0.5, 0.0, 1.0], [0.5, 0.1, 0.0]], [[0.0, 0.0]] * 3):
        vectors = np.array(vectors)
        assert mined(spark, np.arange(3), np.array([0, 0, 1]), vectors) == plain(np.arange(3), np.array([0, 0, 1]), vectors)
    assert mined(spark, [], [], []) == set()
    assert mined(spark, [10], [1], np.ones((1, 2))) == set()


def test_bounds_hold_and_leave_far_cells_out():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(20, 8))[rng.integers(0, 20, 2000)] * 1000 + rng.normal(0, 5, (2000, 8))).astype(np.int64)
    index = MultiIndex(vectors, 16)
    (one, two), distances = index.place(vectors)
    np.add.at(index.rows, (one, two), 1)
    for radius, word, distance in zip(index.radii, (one, two), distances):
        np.maximum.at(radius, word, distance)
    for anchor in vectors[:20]:
        cells, score = list(index.cells(anchor)), vectors @ anchor
        assert sum(index.rows.flat[c] for c, _, _ in cells) == len(vectors)
        assert all(a >= b for (_, a, _), (_, b, _) in pairwise(cells))
        for cell, high, low in cells:
            own = score[one * len(index.books[1]) + two == cell]
            assert low <= own.min() and own.max() <= high
        tenth = np.sort(score)[-10]
        assert sum(index.rows.flat[c] for c, high, _ in cells if high >= tenth) < len(vectors) / 2


def test_products_of_large_numbers_are_exact():
    left, right = np.array([[2**30, 1]]), np.array([[2**30, 1], [2**30, 2]])
    assert products(left, right).tolist() == [[2**60 + 1, 2**60 + 2]]
