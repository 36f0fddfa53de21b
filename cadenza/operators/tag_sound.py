"""Whether the tracks of a genre tag are newer, longer, louder or faster than all others.

Tracks are compared by rank, not by value: of all pairs of a track with the tag and one without, how many have the
greater value on the tag's side?  One corrupt value thus weighs no more than any other.  The share follows from the sum
of the ranks of the tag's tracks, so no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import nan_to_null
from cadenza.operators.catalogue import latest_versions
from cadenza.session import fresh_dir
from cadenza.sources.writers import stored

MEASURES = ("year", "duration", "loudness", "tempo")
#: Measures in which 0 stands for an unknown value.
ZERO_IS_UNKNOWN = ("year", "tempo")


def _value(measure: str) -> Column:
    value = nan_to_null(F.col(measure).cast("double"))
    return F.when(value != 0, value) if measure in ZERO_IS_UNKNOWN else value


def doubled_ranks(values: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Twice the mean rank of every different ``value`` of a ``measure``, and the number of values of each measure.

    Equal values share the mean of their ranks; twice that is a whole number.  Values are sorted over all tasks, and
    each task counts on from the totals of those before it.
    """
    counts = stored(values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).orderBy("measure", "value")
                    .withColumn("part", F.spark_partition_id()), f"{work}/counts")
    totals = counts.groupBy("measure", "part").agg(F.sum("n").alias("in_part"))  # a few rows for each task of the sort
    before = totals.select("measure", "part", (F.sum("in_part").over(Window.partitionBy("measure").orderBy("part")) - F.col("in_part")).alias("before"))
    up_to = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    ranks = counts.withColumn("up_to", up_to).join(F.broadcast(before), ["measure", "part"]).select(
        "measure", "value", (2 * (F.col("before") + F.col("up_to")) - F.col("n") + 1).alias("rank2"))
    return ranks, counts.groupBy("measure").agg(F.sum("n").alias("all"))


def tag_sound(songs: DataFrame) -> DataFrame:
    """``term, measure, tracks, others, higher``: how the tracks of every tag compare with all others in each measure.

    ``tracks`` and ``others`` count the current tracks with and without the tag that have a value.  ``higher`` is the share
    of pairs of one of each in which the first has the greater value, equal values counting half; it is null if either
    side has no track.
    """
    work = fresh_dir(songs.sparkSession, "tag-sound")
    current = latest_versions(songs.select("track_id", "ingested_at", "artist_terms", *MEASURES))
    tags = F.array_compact(F.array_distinct("artist_terms")).alias("terms")
    tracks = stored(current.select(tags, *[_value(m).alias(m) for m in MEASURES]).withColumn("track", F.monotonically_increasing_id()), f"{work}/tracks")
    measured = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    ranks, totals = doubled_ranks(tracks.select(measured).where("value is not null"), work)

    # Tags are many bytes, so only numbers meet the ranks, and the tags join them once for all measures.
    tagged = tracks.where(F.size("terms") > 0)
    ranked = (tagged.select("track", measured).where("value is not null").join(ranks, ["measure", "value"])
              .groupBy("track").agg(*[F.max(F.when(F.col("measure") == m, F.col("rank2"))).alias(m) for m in MEASURES]))
    # Tracks without any value keep their tags in the report.
    by_term = (tagged.select("track", "terms").join(ranked, "track", "left").select(F.explode("terms").alias("term"), *MEASURES).groupBy("term")
               .agg(*[F.struct(F.lit(m).alias("measure"), F.count(m).alias("tracks"), F.sum(F.col(m).cast("decimal(20,0)")).alias("ranks2")).alias(m)
                      for m in MEASURES]))
    sums = by_term.select("term", F.inline(F.array(*MEASURES)))
    n = F.col("tracks").cast("decimal(18,0)")
    greater = (F.col("ranks2") - n * (n + 1)).cast("double")  # twice the number of pairs
    return (sums.join(F.broadcast(totals), "measure", "left")
            .withColumn("others", F.coalesce("all", F.lit(0)) - F.col("tracks"))
            .select("term", "measure", "tracks", "others", F.try_divide(greater, 2.0 * F.col("tracks") * F.col("others")).alias("higher")))
