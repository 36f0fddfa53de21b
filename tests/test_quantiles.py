"""Exact quantiles by distributed selection, checked against NumPy."""

import math
import random

import numpy as np
import pytest

from cadenza.operators import quantiles
from cadenza.operators.quantiles import exact_quantiles
from cadenza.operators.stats import five_number_summary

QS = (0.25, 0.5, 0.75)


def _groups():
    rnd = random.Random(7)
    rows = []
    # A hot group with many repeats, a spread group, extreme magnitudes, tiny groups.
    rows += [("hot", float(rnd.choice([1, 2, 2, 3, 1000]))) for _ in range(3000)]
    rows += [("spread", rnd.uniform(-1e6, 1e6)) for _ in range(1500)]
    rows += [("extreme", v) for v in (-1.7e308, 1.7e308, 0.0, 5e-324, -0.0, 1.0, 2.0)]
    rows += [("one", 42.0), ("two", 1.0), ("two", 3.0)]
    rows += [("nan", 1.0), ("nan", float("nan")), ("nan", 3.0), ("null", None), ("null", None)]
    rows += [("mixed", None), ("mixed", 4.0), ("mixed", 2.0)]
    return rows


@pytest.mark.parametrize("max_window,buckets", [(200_000, 1024), (10, 4), (50, 16)])
def test_matches_numpy(spark, max_window, buckets):
    rows = _groups()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", QS, buckets=buckets,
                                              max_window=max_window).collect()}
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, vals in by_key.items():
        clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
        r = got[k]
        assert r["_n"] == len(clean)
        assert r["_has_nan"] == any(v is not None and math.isnan(v) for v in vals)
        if len(clean) == 0:
            assert r["_q"] is None
            continue
        want = np.quantile(clean, QS)
        for a, b in zip(r["_q"], want):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-300), (k, a, b)
        assert r["_min"] == clean.min() and r["_max"] == clean.max()


def test_five_numbers_nan_and_empty(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, float("nan")), (2, None),
                                (3, 100.0), (3, 200.0), (3, 300.0), (3, 400.0)], "year int, duration double")
    plain = {r["year"]: r for r in five_number_summary(df).collect()}
    assert all(math.isnan(plain[1][c]) for c in ("min_duration", "p25", "p50", "p75", "max_duration"))
    assert all(plain[2][c] is None for c in ("min_duration", "p25", "max_duration"))
    assert [plain[3][c] for c in ("min_duration", "p25", "p50", "p75", "max_duration")] == \
        [100.0, 175.0, 250.0, 325.0, 400.0]
    skip = {r["year"]: r for r in five_number_summary(df, skip_nan=True, with_count=True).collect()}
    assert skip[1]["n"] == 3 and skip[1]["p25"] == 1.5 and skip[1]["p50"] == 2.0
    assert skip[2]["n"] == 0 and skip[2]["p50"] is None


def test_hot_values_and_infinities_are_never_ranked_in_bulk(spark, monkeypatch):
    inf = float("inf")
    rows = [("hot", 7.0)] * 800 + [("hot", float(k)) for k in range(200)]
    rows += [("ends", inf)] * 300 + [("ends", -inf)] * 300 + [("ends", k / 7) for k in range(401)]
    rows += [("one", inf)] + [("one", k / 3) for k in range(500)]
    df = spark.createDataFrame(rows, "k string, v double")
    largest = []

    def spy(values, targets, keys, target_rows, select=quantiles._select):
        open_ones = targets.where("_lo < _hi").agg({"_cnt": "max"}).first()[0]
        largest.append(open_ones or 0)
        return select(values, targets, keys, target_rows)

    monkeypatch.setattr(quantiles, "_select", spy)
    got = {r["k"]: r["_q"] for r in exact_quantiles(df, ["k"], "v", QS, buckets=8, max_window=20).collect()}
    assert largest and max(largest) <= 20
    assert got["hot"] == [7.0, 7.0, 7.0]
    assert got["ends"] == [-inf, 200 / 7, inf]
    assert got["one"] == pytest.approx([125 / 3, 250 / 3, 125.0])


def test_few_passes_for_values_of_any_size(spark, monkeypatch):
    rng = np.random.default_rng(3)
    groups = {"spread": np.exp(rng.uniform(-700, 700, 2000)) * rng.choice([-1, 1], 2000),
              "small": 10.0 ** rng.uniform(-60, 60, 2000),
              "close": 1 + np.arange(2000) * 2.0 ** -52,
              "tiny": np.arange(2000) * 5e-324,
              "two heaps": np.concatenate([np.full(1000, -1e300), 1e-300 + np.arange(1000) * 1e-316])}
    passes = []

    def spy(*args, refine=quantiles._refine):
        passes.append(1)
        return refine(*args)

    monkeypatch.setattr(quantiles, "_refine", spy)
    df = spark.createDataFrame([(k, float(v)) for k, own in groups.items() for v in own], "k string, v double")
    got = {r["k"]: r["_q"] for r in exact_quantiles(df, ["k"], "v", QS, max_window=1).collect()}
    assert len(passes) <= 7
    for k, own in groups.items():
        assert got[k] == pytest.approx(np.quantile(own, QS).tolist(), rel=1e-12, abs=1e-323), k
