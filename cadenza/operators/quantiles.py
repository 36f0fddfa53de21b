"""Exact quantiles by distributed selection.

Spark's exact ``percentile`` aggregate gathers all values of a group into one
task.  A release year of a large catalogue holds far more values than a task
can sort, so the quantiles are found by selection instead:

1. One grouped pass gives each group's count, minimum and maximum.
2. The target ranks of each quantile (the two neighbours of position
   q*(n-1)) start with the group's whole value interval.  While an interval
   holds more than ``max_window`` values, a histogram pass splits it into
   ``buckets`` buckets; counting per bucket is a partial
   aggregate, so hot groups are spread over all tasks.  Cumulative bucket
   counts locate the bucket holding each rank, whose exact minimum and
   maximum become the new interval.  Bucketing is monotone in the value, so
   the rows of a bucket are exactly the rows inside its new interval.
3. Once every interval is small, the values inside it are ranked with a
   window, which sorts at most ``max_window`` rows per interval, and the
   target ranks are picked and interpolated linearly.

The small per-group tables (statistics and targets) are written to the
shared folder between passes, which cuts their lineage; their size is bounded
by the number of groups times the number of target ranks, and it is measured
before they are broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import fresh_dir

BUCKETS = 1024
MAX_WINDOW = 200_000
BROADCAST_ROWS = 200_000


def _materialize(df: DataFrame) -> DataFrame:
    """Write a small per-group table to the shared folder and read it back (one job)."""
    spark = df.sparkSession
    path = fresh_dir(spark, "quantile-state")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a per-group table only when its measured row count is small."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _within(v: Column) -> Column:
    return (v >= F.col("_lo")) & (v <= F.col("_hi"))


def _bucket(v: Column, buckets: int) -> Column:
    """Bucket of a value in its interval; infinities have buckets of their own at both ends.

    Buckets are equally wide, by value in an interval whose ends differ by no more than a factor of 2, else by
    exponent.  So a few passes split any values, however many orders of magnitude they span.
    """
    def finite(x: Column) -> Column:
        return F.greatest(F.least(x, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max))

    def exponent(x: Column) -> Column:
        # Above 0 for the smallest positive number and below 0 for the largest negative one.
        return F.when(x == 0, 0.0).otherwise(F.signum(x) * (F.log2(F.abs(x)) + 1080))

    low, high, v_ = finite(F.col("_lo")), finite(F.col("_hi")), finite(v)
    narrow = (F.signum(low) * F.signum(high) > 0) & (F.greatest(F.abs(low), F.abs(high)) * 0.5 <= F.least(F.abs(low), F.abs(high)))
    by_value = (v_ - low) / (high - low)
    by_exponent = (exponent(v_) - exponent(low)) / (exponent(high) - exponent(low))
    share = F.when(low == high, F.when(v > F.col("_lo"), 1.0).otherwise(0.0)).when(narrow, by_value).otherwise(by_exponent)
    return (F.when(v == float("inf"), buckets).when(v == float("-inf"), -1)
            .otherwise(F.least(F.lit(buckets - 1), F.floor(share * buckets))).cast("int"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``_n`` (values neither null nor NaN), ``_min``, ``_max`` and ``_has_nan``."""
    v = F.col(value)
    clean = F.when(~F.isnan(v), v)
    return df.groupBy(*keys).agg(
        F.count(clean).alias("_n"), F.min(clean).alias("_min"), F.max(clean).alias("_max"),
        F.coalesce(F.bool_or(F.isnan(v)), F.lit(False)).alias("_has_nan"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    buckets: int = BUCKETS, max_window: int = MAX_WINDOW) -> DataFrame:
    """Per group: group statistics (see :func:`group_stats`) and ``_q``, the exact q-quantiles.

    Quantiles are taken over the values that are neither null nor NaN: the
    value at fractional position q*(n-1) of the sorted values, interpolated
    linearly.  ``_q`` is null for a group without such values.
    """
    keys = list(keys)
    v = F.col(value)
    values = df.select(*keys, v.alias("_v")).where(v.isNotNull() & ~F.isnan(v))
    stats = _materialize(group_stats(df, keys, value))
    summary = stats.agg(F.count(F.lit(1)).alias("groups"), F.max("_n").alias("largest")).first()
    groups, largest = int(summary["groups"]), int(summary["largest"] or 0)
    n_ranks = 2 * len(qs)

    positions = [F.lit(float(q)) * (F.col("_n") - 1).cast("double") for q in qs]
    ranks = F.array_distinct(F.array(*[F.floor(p).cast("long") for p in positions],
                                     *[F.ceil(p).cast("long") for p in positions]))
    targets = (stats.where(F.col("_n") > 0)
               .select(*keys, F.explode(ranks).alias("_rank"),
                       F.col("_min").alias("_lo"), F.col("_max").alias("_hi"),
                       F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_cnt")))

    if largest > max_window:
        active = (F.col("_cnt") > max_window) & (F.col("_lo") < F.col("_hi"))
        while targets.where(active).limit(1).count():
            targets = _materialize(_refine(values, targets, keys, active, buckets,
                                          groups * n_ranks))

    picked = _select(values, targets, keys, groups * n_ranks)
    per_rank = F.map_from_entries(F.collect_list(F.struct("_rank", "_value")))
    chosen = picked.groupBy(*keys).agg(per_rank.alias("_at"))

    def interpolate(p: Column) -> Column:
        lo = F.element_at("_at", F.floor(p).cast("long"))
        hi = F.element_at("_at", F.ceil(p).cast("long"))
        # Infinite neighbours would give inf - inf.
        return F.when((lo == hi) | (lo == float("-inf")), lo).otherwise(lo + (p - F.floor(p)) * (hi - lo))

    quantiles = F.when(F.col("_n") > 0, F.array(*[interpolate(p) for p in positions]))
    return (stats.join(chosen, keys, "left")
            .select(*keys, "_n", "_min", "_max", "_has_nan", quantiles.alias("_q")))


def _refine(values: DataFrame, targets: DataFrame, keys: list[str], active: Column,
            buckets: int, target_rows: int) -> DataFrame:
    """One histogram pass: narrow each active target's interval to the bucket holding its rank."""
    interval = keys + ["_lo", "_hi", "_below"]
    live = targets.where(active)
    intervals = live.select(*interval).distinct()
    inside = values.join(_bounded_broadcast(intervals, target_rows), keys).where(_within(F.col("_v")))
    hist = (inside.groupBy(*interval, _bucket(F.col("_v"), buckets).alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"),
                 F.max("_v").alias("_bmax")))
    w = (Window.partitionBy(*interval).orderBy("_b")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = hist.withColumn("_before", F.sum("_c").over(w) - F.col("_c"))
    start = F.col("_below") + F.col("_before")
    narrowed = (live.join(hist, interval)
                .where((start <= F.col("_rank")) & (F.col("_rank") < start + F.col("_c")))
                .select(*keys, "_rank", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                        start.alias("_below"), F.col("_c").alias("_cnt")))
    return narrowed.unionByName(targets.where(~active))


def _select(values: DataFrame, targets: DataFrame, keys: list[str], target_rows: int) -> DataFrame:
    """``(keys, _rank, _value)``: the value at each target rank, ranking only inside intervals of several values."""
    interval = keys + ["_lo", "_hi", "_below"]
    known = targets.where(F.col("_lo") == F.col("_hi")).select(*keys, "_rank", F.col("_lo").alias("_value"))
    targets = targets.where(F.col("_lo") < F.col("_hi"))
    intervals = targets.select(*interval).distinct()
    inside = values.join(_bounded_broadcast(intervals, target_rows), keys).where(_within(F.col("_v")))
    w = Window.partitionBy(*interval).orderBy("_v")
    ranked = inside.select(*interval, "_v",
                           (F.col("_below") + F.row_number().over(w) - 1).alias("_rank"))
    return (ranked.join(targets.select(*interval, "_rank"), interval + ["_rank"])
            .select(*keys, "_rank", F.col("_v").alias("_value")).unionByName(known))
