"""A seven-track catalogue and edge cases whose answers are worked out by hand."""

import csv
import glob
import io
import math

import pytest
from pyspark.sql import functions as F

from cadenza.functions.columns import format_line, name_length, pearson
from cadenza.operators import cooccurrence, features, regression, stats
from cadenza.sources.writers import write_excel_csv


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [
        ("t1", "A", "Café", 2000, 100.0, -10.0, 100.0, ["rock", "pop"]),
        ("t2", "A", "Café", 2000, 200.0, -8.0, 110.0, ["pop", "indie"]),
        ("t3", "B", "Bo", 2000, 300.0, -6.0, 120.0, ["pop", "rock"]),
        ("t4", "B", "Bo", 2000, 400.0, -4.0, 130.0, ["rock", "rock"]),
        ("t5", "C", "Cyd", 2001, 260.0, -6.0, 125.0, ["jazz"]),
        ("t6", "D", "Dara", 2002, 270.0, -5.0, 120.0, []),
        ("t7", "E", "Eve", 0, 999.0, -30.0, 60.0, ["rock", "jazz"]),
    ]
    return spark.createDataFrame(rows, "track_id string, artist_id string, artist_name string, "
                                       "year int, duration double, loudness double, tempo double, "
                                       "artist_terms array<string>")


def test_known_years_and_counts(tiny):
    assert {r["track_id"] for r in features.known_years(tiny).collect()} == {f"t{i}" for i in range(1, 7)}
    counts = {r["year"]: r["n"] for r in stats.group_counts(features.known_years(tiny)).collect()}
    assert counts == {2000: 4, 2001: 1, 2002: 1}


def test_yearly_means(tiny):
    df = features.known_years(features.with_name_length(tiny))
    got = {r["year"]: tuple(r)[1:] for r in stats.group_means(
        df, ["artist_name_len", "duration", "loudness", "tempo"]).collect()}
    assert got == {2000: (3.5, 250.0, -7.0, 115.0), 2001: (3.0, 260.0, -6.0, 125.0),
                   2002: (4.0, 270.0, -5.0, 120.0)}


def test_five_numbers(tiny):
    got = {r["year"]: tuple(r)[1:] for r in stats.five_number_summary(features.known_years(tiny)).collect()}
    assert got == {2000: (100.0, 175.0, 250.0, 325.0, 400.0), 2001: (260.0,) * 5,
                   2002: (270.0,) * 5}


def test_term_sets_pairs_and_top(tiny):
    sets = {r["artist_id"]: list(r["terms"]) for r in cooccurrence.term_sets(tiny).collect()}
    assert sets == {"A": ["indie", "pop", "rock"], "B": ["pop", "rock"], "C": ["jazz"], "D": [],
                    "E": ["jazz", "rock"]}
    s = cooccurrence.term_sets(tiny)
    assert cooccurrence.total_pairs(s).first()["total"] == 5
    top = cooccurrence.top_pairs(cooccurrence.pair_shares(cooccurrence.pair_counts(
        cooccurrence.term_pairs(s))), 50).collect()
    assert [(r["rank"], r["term_a"], r["term_b"], r["pct"]) for r in top] == [
        (1, "pop", "rock", 40.0), (2, "indie", "pop", 20.0), (3, "indie", "rock", 20.0),
        (4, "jazz", "rock", 20.0)]
    top2 = cooccurrence.top_pairs(cooccurrence.pair_shares(cooccurrence.pair_counts(
        cooccurrence.term_pairs(s))), 2).collect()
    assert [(r["term_a"], r["term_b"]) for r in top2] == [("pop", "rock"), ("indie", "pop")]


def test_pairs_are_canonical_across_artists(spark):
    df = spark.createDataFrame([("x", ["a", "b"]), ("y", ["b", "a"])],
                               "artist_id string, artist_terms array<string>")
    got = cooccurrence.pair_counts(cooccurrence.term_pairs(cooccurrence.term_sets(df))).collect()
    assert [(r["term_a"], r["term_b"], r["n"]) for r in got] == [("a", "b", 2)]


def test_correlations_over_yearly_means(tiny):
    df = features.known_years(features.with_name_length(tiny))
    means = stats.group_means(df, ["artist_name_len", "duration", "loudness", "tempo"])
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(
        means, ["year", "artist_name_len", "duration", "loudness", "tempo"]).collect()}
    assert math.isclose(got[("year", "duration")], 1.0)
    assert math.isclose(got[("year", "tempo")], 0.5)
    assert math.isclose(got[("artist_name_len", "tempo")], -0.5)


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, None, 7.0), (3.0, 5.0, 7.0), (4.0, 9.0, 7.0)],
                               "x double, y double, c double")
    r = df.agg(pearson("x", "y").alias("r"), pearson("x", "c").alias("rc")).first()
    assert round(r["r"], 6) == 0.963123
    assert r["rc"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None


def test_name_length_is_in_bytes(spark):
    df = spark.createDataFrame([("Café",), (" a ",), (None,)], "s string")
    assert [r[0] for r in df.select(name_length("s")).collect()] == [5.0, 3.0, None]


def test_gradient_step(spark):
    ex = spark.createDataFrame([(2.0, [1.0]), (4.0, [2.0])], "label double, features array<double>")
    model = regression.fit_gd(ex, n_features=1, iterations=1, step=0.1)
    assert math.isclose(model.weights[0], 0.35) and math.isclose(model.intercept, 1.2)
    assert model.iterations == 1


def test_relative_error_keeps_sign_and_skips_zero(spark):
    p = spark.createDataFrame([(2000.0, 1000.0), (2000.0, 2500.0)], "label double, prediction double")
    assert math.isclose(regression.mean_relative_error(p).first()["avg_error"], 0.6)
    q = spark.createDataFrame([(2000.0, -1000.0), (2000.0, 0.0)], "label double, prediction double")
    r = regression.mean_relative_error(q).first()
    assert math.isclose(r["avg_error"], -3.0) and r["n"] == 1
    empty = q.where("prediction = 0")
    r = regression.mean_relative_error(empty).first()
    assert r["avg_error"] is None and r["n"] == 0


def test_split_is_stable_and_disjoint(spark):
    years = spark.range(1960, 2011).select(F.col("id").cast("int").alias("year"))
    a = {r["year"]: r["t"] for r in years.select("year", regression.is_test(F.col("year")).alias("t")).collect()}
    b = {r["year"]: r["t"] for r in years.repartition(7).select(
        "year", regression.is_test(F.col("year")).alias("t")).collect()}
    assert a == b and len(a) == 51
    assert sorted(y for y, t in a.items() if t) == [1966, 1969, 1971, 1978, 1984, 1985, 1986, 1987,
                                                   1993, 1995, 2001, 2003, 2006, 2008]


def test_empty_training_set_is_an_error(spark):
    ex = spark.createDataFrame([], "label double, features array<double>")
    with pytest.raises(ValueError):
        regression.fit_gd(ex)


def test_format_line_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("x", "y", "z")], "p string, q string, r string")
    assert [r[0] for r in df.select(format_line(["p", "q", "r"])).collect()] == ["a,,b", "x,y,z"]


def test_excel_csv_quoting(spark, tmp_path):
    # Made-up tag text with a comma and a quote, to exercise CSV quoting.
    df = spark.createDataFrame([(1, "a,b", '12" mix', 1.5)], "rank int, term_a string, term_b string, pct double")
    write_excel_csv(df, ["term_a", "term_b", "pct"], str(tmp_path / "out"), order_by="rank")
    raw = b"".join(open(p, "rb").read() for p in glob.glob(str(tmp_path / "out" / "part-*")))
    assert raw == b'"a,b","12"" mix",1.5\r\n'
    assert list(csv.reader(io.StringIO(raw.decode(), newline=""))) == [["a,b", '12" mix', "1.5"]]
