"""One id for every artist.

A catalogue fed from several places holds some artists under several ids.  Ids whose names agree, up to letter case
and white space, are one artist, and the smallest id stands for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import spelling_key
from cadenza.operators.joins import keys_for_join


def main_artists(songs: DataFrame) -> DataFrame:
    """``artist_id, main_artist_id, ids`` for every artist id: the id that stands for the artist, and how many it has.

    An id goes by the name that most of its different tracks carry, ties going to the smallest.  An id without a name
    stays alone.
    """
    counts = (songs.where(F.col("artist_id").isNotNull())
              .groupBy("artist_id", spelling_key("artist_name").alias("name"))
              .agg(F.count_distinct("track_id").alias("tracks")))
    usual = F.min(F.when(F.col("name") != "", F.struct(-F.col("tracks"), F.col("name"))))
    names = counts.groupBy("artist_id").agg(usual["name"].alias("name"))
    same = (names.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.min("artist_id").alias("main"), F.count(F.lit(1)).alias("n")))
    return names.join(same, "name", "left").select(
        "artist_id", F.coalesce("main", "artist_id").alias("main_artist_id"), F.coalesce("n", F.lit(1)).cast("long").alias("ids"))


def with_main_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """All rows of ``songs`` with the main id of their artist; rows without an artist stay as they are."""
    changed = (artists.where("artist_id <> main_artist_id")
               .select(F.col("artist_id").alias("_artist"), F.col("main_artist_id").alias("_main")))
    return (songs.join(keys_for_join(changed), F.col("artist_id") == F.col("_artist"), "left")
            .withColumn("artist_id", F.coalesce("_main", "artist_id")).select(*songs.columns))
