"""Reports without reference SQL, checked by brute force, exact round trips or stated bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadenza.operators import cooccurrence, regression
from cadenza.plans import catalogue_reports as reports
from cadenza.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _songs(folder):
    return pq.read_table(f"{folder}/songs.parquet").to_pylist()


def test_approx_duration_quartiles_within_rank_error(spark, folder):
    values = defaultdict(list)
    for s in _songs(folder):
        d = s["duration"]
        if s["year"] not in (0, None) and d is not None and not math.isnan(d):
            values[s["year"]].append(d)
    got = {r["year"]: r for r in reports.approx_duration_quartiles(spark, folder).collect()}
    assert set(got) == set(values)
    for year, vals in values.items():
        v = sorted(vals)
        n = len(v)
        r = got[year]
        assert r["n"] == n and r["min_duration"] == v[0] and r["max_duration"] == v[-1]
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = max(0, math.floor(q * (n - 1) - 0.01 * n))
            hi = min(n - 1, math.ceil(q * (n - 1) + 0.01 * n))
            assert v[lo] <= r[c] <= v[hi], (year, c)


def _exact_pairs(folder):
    sets = defaultdict(set)
    for s in _songs(folder):
        if s["artist_id"] is not None:
            sets[s["artist_id"]].update(t for t in (s["artist_terms"] or []) if t is not None)
    counts = Counter()
    for terms in sets.values():
        counts.update(combinations(sorted(terms), 2))
    return counts


def test_approx_top_pairs_bounds(spark, folder):
    exact = _exact_pairs(folder)
    total = sum(exact.values())
    n50 = sorted(exact.values(), reverse=True)[49]
    got = reports.approx_top_term_pairs(spark, folder).collect()
    assert len(got) == 50 and len({(r["term_a"], r["term_b"]) for r in got}) == 50
    returned = set()
    for r in got:
        pair = (r["term_a"], r["term_b"])
        returned.add(pair)
        assert abs(r["n_est"] - exact[pair]) <= 0.0001 * total
        assert exact[pair] >= n50 - 0.0002 * total
    for pair, n in exact.items():
        if n > n50 + 0.0002 * total:
            assert pair in returned


def test_top_pairs_from_few_slots(spark, sf001):
    exact = _exact_pairs(sf001)
    pairs = cooccurrence.term_pairs(cooccurrence.term_sets(tables.songs(spark, sf001))).repartition(3)
    for slots in (1, 200):
        got = {(r["term_a"], r["term_b"]): r["n_est"] for r in cooccurrence.approx_top_pairs(pairs, k=50, slots=slots, error=0).collect()}
        assert len(got) == 50 and all(exact[p] == n for p, n in got.items())
        assert sorted(got.values()) == sorted(exact.values())[-50:]
    assert cooccurrence.approx_top_pairs(pairs.limit(0)).count() == 0
    few = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "b")], "term_a string, term_b string")
    assert [tuple(r) for r in cooccurrence.approx_top_pairs(few).collect()] == [("a", "b", 2), ("a", "c", 1)]


def test_fit_year_normal_matches_numpy(spark, folder):
    model = reports.fit_year_normal(spark, folder).first()
    ex = regression.usable_examples(reports.yearly_training_examples(spark, folder)).collect()
    x = np.array([list(r["features"]) + [1.0] for r in ex])
    y = np.array([r["label"] for r in ex])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert model["n"] == len(ex)
    got = [model["w_duration"], model["w_tempo"], model["w_loudness"], model["intercept"]]
    # Compare fitted values rather than raw coefficients, which are ill-conditioned.
    assert np.allclose(x @ np.array(got), x @ w, rtol=1e-9, atol=1e-6)


def test_feature_lines_round_trip(spark, folder):
    rows = reports.feature_lines(spark, folder).collect()
    songs = _songs(folder)
    assert len(rows) == len(songs)

    def key(year, duration, loudness, tempo, name):
        def num(v):
            return "nan" if isinstance(v, float) and math.isnan(v) else v
        return (year, num(duration), num(loudness), num(tempo), name)
    want = Counter((s["track_id"], key(s["year"], s["duration"], s["loudness"], s["tempo"],
                                       s["artist_name"] if s["artist_name"] is not None else ""))
                   for s in songs)
    got = Counter()
    for r in rows:
        year, duration, loudness, tempo, name = r["line"].split(",", 4)
        f = [float(v) if v else None for v in (duration, loudness, tempo)]
        got[(r["track_id"], key(int(year) if year else None, *f, name))] += 1
    assert got == want


def test_partitioned_write_reads_back_the_same_rows(spark, folder, tmp_path):
    from cadenza.sources.writers import write_table
    songs = tables.songs(spark, folder)
    out = str(tmp_path / "by_year")
    write_table(songs, out, partition_by=["year"], cluster_by=["track_id"])
    back = spark.read.parquet(out).select(*songs.columns)
    assert back.exceptAll(songs).count() == 0 and songs.exceptAll(back).count() == 0
    counts = {r["year"]: r["rows"] for r in reports.partitioned_catalogue_write(spark, folder).collect()}
    assert sum(counts.values()) == songs.count()


def test_clustered_write_keeps_files_per_year_few(spark, sf001, tmp_path):
    import os
    from cadenza.sources.writers import write_table
    songs = tables.songs(spark, sf001).repartition(8)
    out = str(tmp_path / "clustered")
    write_table(songs, out, partition_by=["year"], cluster_by=["track_id"])
    files = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")]
    years = songs.select("year").distinct().count()
    # About one file per task plus one per year boundary, not tasks x years.
    assert len(files) <= years + int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
