"""Properties over generated inputs: orderings, totals, splits and partition independence."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.operators import cooccurrence, regression, stats
from cadenza.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.integers(0, 3),
                            st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
                  min_size=1, max_size=200)


@SETTINGS
@given(rows=values, parts=st.integers(1, 5), window=st.sampled_from([3, 1000]))
def test_quantiles_match_numpy_under_any_partitioning(spark, rows, parts, window):
    df = spark.createDataFrame(rows, "k int, v double").repartition(parts)
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.75),
                                              buckets=4, max_window=window).collect()}
    for k in {k for k, _ in rows}:
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        if len(vals) == 0:
            assert got[k]["_q"] is None
            continue
        q = got[k]["_q"]
        assert q[0] <= q[1] <= q[2]
        assert got[k]["_min"] <= q[0] and q[2] <= got[k]["_max"]
        for a, b in zip(q, np.quantile(vals, (0.25, 0.5, 0.75))):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


terms = st.lists(st.tuples(st.sampled_from(["a1", "a2", "a3", None]),
                           st.lists(st.one_of(st.none(), st.sampled_from(["rock", "Rock", "pop", "jazz ", "dub"])),
                                    max_size=5)),
                 min_size=1, max_size=30)


@SETTINGS
@given(rows=terms)
def test_pair_shares_sum_to_100_and_match_total(spark, rows):
    df = spark.createDataFrame(rows, "artist_id string, artist_terms array<string>")
    sets = cooccurrence.term_sets(df)
    shares = cooccurrence.pair_shares(cooccurrence.pair_counts(cooccurrence.term_pairs(sets))).collect()
    total = cooccurrence.total_pairs(sets).first()["total"]
    assert sum(r["n"] for r in shares) == total
    if shares:
        assert math.isclose(sum(r["pct"] for r in shares), 100.0, rel_tol=1e-9)
    assert all(r["term_a"] < r["term_b"] for r in shares)


@SETTINGS
@given(years=st.sets(st.integers(-5, 3000), min_size=1, max_size=60))
def test_split_is_disjoint_complete_and_order_free(spark, years):
    df = spark.createDataFrame([(y,) for y in years], "year int")
    train, test = regression.train_test_split(df, "year")
    a, b = {r[0] for r in train.collect()}, {r[0] for r in test.collect()}
    assert a.isdisjoint(b) and a | b == years
    again = {r[0] for r in regression.train_test_split(df.repartition(3), "year")[1].collect()}
    assert again == b


@SETTINGS
@given(rows=values)
def test_five_numbers_are_ordered(spark, rows):
    df = spark.createDataFrame(rows, "year int, duration double")
    for r in stats.five_number_summary(df).collect():
        nums = [r[c] for c in ("min_duration", "p25", "p50", "p75", "max_duration")]
        if nums[0] is not None:
            assert nums == sorted(nums)


doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                    st.sampled_from([5e-324, 1.7976931348623157e308, -0.0, 1e-5, 0.1, 1e21]))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 3000)), doubles, doubles),
                     min_size=1, max_size=50))
def test_formatted_numbers_read_back_exactly(spark, rows):
    from cadenza.functions.columns import format_line
    df = spark.createDataFrame(rows, "year int, a double, b double")
    lines = [r[0] for r in df.select(format_line(["year", "a", "b"])).collect()]
    assert len(lines) == len(rows)
    for line, (year, a, b) in zip(lines, rows):
        y, x, z = line.split(",")
        assert (int(y) if y else None) == year
        for text, want in ((x, a), (z, b)):
            if want is None:
                assert text == ""
            elif math.isnan(want):
                assert text == "NaN"
            else:
                got = float(text)
                assert got == want and math.copysign(1, got) == math.copysign(1, want)
