"""Grouped counts, sums, means, five-number summaries and correlations.

All aggregates are single ``groupBy().agg()`` passes: Spark computes partial
aggregates before the shuffle, so a hot key costs one partial row per input
partition, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import nan_to_null, pearson
from cadenza.operators.joins import keys_for_join
from cadenza.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def group_counts(df: DataFrame, key: str = "year", out: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def group_sums(df: DataFrame, cols: Sequence[str], key: str = "year",
               prefix: str = "sum_") -> DataFrame:
    """Sum of each measure per key; nulls are skipped, NaN propagates."""
    return df.groupBy(key).agg(*[F.sum(F.col(c).cast("double")).alias(prefix + c) for c in cols])


def group_sums_with_counts(df: DataFrame, cols: Sequence[str], key: str = "year",
                           prefix: str = "sum_") -> DataFrame:
    """Row count and per-measure sums per key, in one aggregation."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(prefix + c) for c in cols])


def join_sums_counts(sums: DataFrame, counts: DataFrame, key: str = "year") -> DataFrame:
    """One-to-one inner join of per-key sums and counts."""
    return sums.join(counts, key, "inner")


def group_means(df: DataFrame, cols: Sequence[str], key: str = "year") -> DataFrame:
    """Mean of each measure per key: nulls skipped, null over no value, NaN propagates."""
    return df.groupBy(key).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def five_number_summary(df: DataFrame, value: str = "duration", key: str = "year",
                        skip_nan: bool = False, with_count: bool = False,
                        names: Sequence[str] = ("min_duration", "p25", "p50", "p75",
                                                "max_duration")) -> DataFrame:
    """Minimum, exact linearly interpolated quartiles and maximum of ``value`` per key.

    Nulls are left out.  By default one NaN makes all five numbers of its key
    NaN; with ``skip_nan`` NaN counts as missing.  Every key of ``df`` gets a
    row; its numbers are null when it has no remaining value.  ``with_count``
    adds ``n``, the number of values used.  Quartiles come from
    :func:`cadenza.operators.quantiles.exact_quantiles`, which never gathers a
    whole group into one task.
    """
    q = exact_quantiles(df.select(key, F.col(value).cast("double").alias("_v")), [key], "_v",
                        QUARTILES)
    nan = F.lit(float("nan"))

    def pick(c: Column) -> Column:
        return c if skip_nan else F.when(F.col("_has_nan"), nan).otherwise(c)

    cols = [F.col(key)] + ([F.col("_n").alias("n")] if with_count else []) + [
        pick(F.col("_min")).alias(names[0]),
        pick(F.col("_q")[0]).alias(names[1]),
        pick(F.col("_q")[1]).alias(names[2]),
        pick(F.col("_q")[2]).alias(names[3]),
        pick(F.col("_max")).alias(names[4]),
    ]
    return q.select(*cols)


def approx_five_numbers(df: DataFrame, value: str = "duration", key: str = "year",
                        accuracy: int = 1000) -> DataFrame:
    """Exact count, minimum and maximum with quartiles from Spark's quantile sketch.

    NaN and null values are left out.  ``percentile_approx`` keeps a bounded
    Greenwald-Khanna summary per key, so memory does not grow with the group;
    its rank error is at most ``n / accuracy``.  The quartiles are sorted so
    that p25 <= p50 <= p75.
    """
    v = nan_to_null(F.col(value).cast("double"))
    agg = (df.select(F.col(key), v.alias("_v")).where(F.col("_v").isNotNull())
           .groupBy(key).agg(
               F.count(F.lit(1)).alias("n"),
               F.min("_v").alias("min_duration"),
               F.percentile_approx("_v", list(QUARTILES), accuracy).alias("_q"),
               F.max("_v").alias("max_duration")))
    q = F.array_sort(F.col("_q"))
    return agg.select(key, "n", "min_duration", q[0].alias("p25"), q[1].alias("p50"),
                      q[2].alias("p75"), "max_duration")


def measure_quartiles(df: DataFrame, measures: Sequence[str], key: str = "year") -> DataFrame:
    """Five-number summaries of several measures per key, in long form.

    One row per key and measure with ``n`` (values that are neither null nor
    NaN) and ``min_value, p25, p50, p75, max_value`` of those values.
    """
    long = df.select(
        F.col(key),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                     F.col(m).cast("double").alias("value"))
                            for m in measures])).alias("_m"),
    ).select(key, F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value"))
    return five_number_summary(
        long.withColumn("_k", F.struct(key, "measure")), value="value", key="_k",
        skip_nan=True, with_count=True,
        names=("min_value", "p25", "p50", "p75", "max_value"),
    ).select(F.col("_k")[key].alias(key), F.col("_k.measure").alias("measure"), "n",
             "min_value", "p25", "p50", "p75", "max_value")


def _pair_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row and column pair: ``(_p, x, y)``, pairs numbered in list order."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.array(*[F.struct(F.lit(i).alias("_p"), F.col(a).cast("double").alias("x"),
                                 F.col(b).cast("double").alias("y"))
                        for i, (a, b) in enumerate(pairs)])
    return df.select(F.inline(entries)), pairs


def _pair_names(spark, pairs) -> DataFrame:
    """``(_p, col_a, col_b)`` for every pair, built on the JVM from literal arrays."""
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    idx = F.col("id").cast("int")
    return spark.range(len(pairs)).select(idx.alias("_p"), F.get(names_a, idx).alias("col_a"),
                                          F.get(names_b, idx).alias("col_b"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every pair of columns in list order, as ``(col_a, col_b, corr)``.

    Each input row becomes one row per pair, and a single grouped aggregation
    over the pair number computes every r with partial aggregation, so the
    shuffle carries one partial row per pair and partition.  Pairs use the
    rows where both values are non-null.
    """
    rows, pairs = _pair_rows(df, cols)
    r = rows.groupBy("_p").agg(pearson("x", "y").alias("corr"))
    return (_pair_names(df.sparkSession, pairs).join(F.broadcast(r), "_p", "left")
            .select("col_a", "col_b", "corr"))


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and row count for every column pair, NaN treated as missing.

    ``(col_a, col_b, n, corr)``: each pair uses the rows where both values are
    neither null nor NaN; r is null when fewer than two such rows exist or a
    column is constant over them.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    rows, pairs = _pair_rows(clean, cols)
    r = rows.groupBy("_p").agg(F.regr_count("y", "x").alias("n"), pearson("x", "y").alias("corr"))
    return (_pair_names(df.sparkSession, pairs).join(F.broadcast(r), "_p", "left")
            .select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr"))


def outliers_by_group(df: DataFrame, value: str = "duration", key: str = "year",
                      fences: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``fences`` interquartile ranges outside its group's quartiles.

    Quartiles are exact (NaN and null left out).  Adds ``p25``, ``p75`` and
    ``fence_low`` / ``fence_high``.  The per-group bounds have one row per
    group; they are counted and broadcast when small, else joined by a
    shuffle on the group key.
    """
    q = exact_quantiles(df.select(key, F.col(value).cast("double").alias("_v")), [key], "_v",
                        (0.25, 0.75))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    bounds = q.where(F.col("_q").isNotNull()).select(
        key, F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p75"),
        (F.col("_q")[0] - F.lit(fences) * iqr).alias("fence_low"),
        (F.col("_q")[1] + F.lit(fences) * iqr).alias("fence_high"))
    v = F.col(value)
    return (df.where(v.isNotNull() & ~F.isnan(v))
            .join(keys_for_join(bounds, 100_000), key)
            .where((v < F.col("fence_low")) | (v > F.col("fence_high"))))


def group_span(df: DataFrame, key: str = "artist_id", year: str = "year") -> DataFrame:
    """Per key: first and last known year, rows with a known year and distinct known years."""
    known = df.where(F.col(key).isNotNull() & (F.col(year) != 0))
    per_year = known.groupBy(key, year).agg(F.count(F.lit(1)).alias("_c"))
    return per_year.groupBy(key).agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.sum("_c").alias("tracks"), F.count(F.lit(1)).alias("years"))
