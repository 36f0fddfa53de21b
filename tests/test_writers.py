"""Versioned catalogue tables and the small grouped operators."""

from pyspark.sql import functions as F

from cadenza.operators import stats
from cadenza.sources.writers import read_latest_version, write_version


def test_versions_switch_only_when_published(spark, tmp_path):
    table = str(tmp_path / "catalogue")
    assert write_version(spark.createDataFrame([(1,)], "a int"), table) == 1
    assert [r[0] for r in read_latest_version(spark, table).collect()] == [1]
    # A write that stopped before publishing leaves a folder that readers ignore.
    spark.createDataFrame([(99,)], "a int").write.parquet(f"{table}/version=2")
    assert [r[0] for r in read_latest_version(spark, table).collect()] == [1]
    # The next write replaces the unpublished folder and publishes it.
    assert write_version(spark.createDataFrame([(2,), (3,)], "a int"), table) == 2
    assert sorted(r[0] for r in read_latest_version(spark, table).collect()) == [2, 3]


def test_sums_joined_with_counts_give_means(spark):
    df = spark.createDataFrame([(1, 1.0, None), (1, 3.0, 2.0), (2, float("nan"), 4.0)],
                               "year int, a double, b double")
    sums = stats.group_sums(df, ["a", "b"])
    counts = stats.group_counts(df)
    joined = {r["year"]: r for r in stats.join_sums_counts(sums, counts).collect()}
    assert joined[1]["sum_a"] == 4.0 and joined[1]["sum_b"] == 2.0 and joined[1]["n"] == 2
    assert joined[2]["sum_a"] != joined[2]["sum_a"]
    means = {r["year"]: r for r in stats.group_means(df, ["a", "b"]).collect()}
    assert means[1]["a"] == 2.0 and means[1]["b"] == 2.0
    one = stats.group_sums_with_counts(df, ["a"]).where(F.col("year") == 1).first()
    assert one["n"] == 2 and one["sum_a"] == 4.0
