"""Release years of tracks whose year is unknown, learnt from those whose year is known.

An artist's tracks lie close together in time, so the median year of the artist's known tracks says most.  Tracks
of artists without any take the mean over their tags of each tag's median year, and others the median of all.

Years are whole numbers, so a group's median comes from its counts per year: partial aggregates, and one
small sorted list per group, however many tracks it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.catalogue import latest_versions
from cadenza.operators.regression import is_test

#: Known tracks that a tag needs for its median to count.
TAG_TRACKS = 20


def medians(df: DataFrame, keys: Sequence[str], value: str, least: int = 1) -> DataFrame:
    """``keys`` and ``median`` of a whole-number column, for groups of at least ``least`` rows."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    up_to = F.sum("_c").over(Window.partitionBy(*keys).orderBy(value))
    total = F.sum("_c").over(Window.partitionBy(*keys))
    middle = counts.withColumn("_up", up_to).withColumn("_n", total).where(
        (F.col("_n") >= least) & (2 * F.col("_up") >= F.col("_n")) & (2 * (F.col("_up") - F.col("_c")) <= F.col("_n")))
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"))


def year_estimates(songs: DataFrame) -> DataFrame:
    """``track_id, year, predicted_year`` of every track whose year is unknown or held out.

    Each track counts once, by its latest version.  About a fifth of the known years is held out, chosen by track id;
    no held-out year has any effect on a prediction.  ``year`` is null where unknown.
    """
    current = latest_versions(songs.select("track_id", "ingested_at", "artist_id", "artist_terms", "year"))
    tracks = current.select("track_id", "artist_id", F.array_distinct("artist_terms").alias("tags"), F.when(F.col("year") != 0, F.col("year")).alias("year"))
    held_out = is_test(F.col("track_id"))
    training = tracks.where(F.col("year").isNotNull() & ~held_out)
    overall = medians(training, [], "year").first()
    if overall is None or overall["median"] is None:
        raise ValueError("no track with a known year to learn from")

    wanted = tracks.where(F.col("year").isNull() | held_out)
    by_artist = wanted.join(medians(training.where("artist_id is not null"), ["artist_id"], "year"), "artist_id", "left")
    tagged = training.select(F.explode("tags").alias("tag"), "year").where(F.col("tag").isNotNull())
    by_tag = (by_artist.where("median is null").select("track_id", F.explode("tags").alias("tag"))
              .join(medians(tagged, ["tag"], "year", TAG_TRACKS), "tag")
              .groupBy("track_id").agg(F.avg("median").alias("of_tags")))
    return (by_artist.join(by_tag, "track_id", "left")
            .select("track_id", "year", F.coalesce("median", "of_tags", F.lit(overall["median"])).alias("predicted_year")))
