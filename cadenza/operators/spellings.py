"""One spelling for every genre tag.

Tags that differ only in letter case or white space are spellings of one tag.  The spelling that most artists
use stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import spelling_key


def tag_spellings(songs: DataFrame) -> DataFrame:
    """``term, artists, clean_term`` for every tag as stored: how many artists carry it, and its spelling of choice.

    Rows without an artist bring their tags in but count for no artist.  Ties go to the smallest spelling.
    """
    carried = songs.select("artist_id", F.explode(F.array_distinct("artist_terms")).alias("term")).where(F.col("term").isNotNull()).distinct()
    counts = carried.groupBy("term").agg(F.count("artist_id").alias("artists"))
    w = Window.partitionBy(spelling_key("term")).orderBy(F.desc("artists"), "term")
    return counts.select("term", "artists", F.first("term").over(w).alias("clean_term"))


def with_clean_tags(songs: DataFrame, spellings: DataFrame) -> DataFrame:
    """All rows of ``songs``, their tags in the spelling of choice; order and repeats within a list stay.

    Only spellings that change are joined, and by artist: an artist's tracks repeat its few tags, so every row needs one
    small map.
    """
    changed = spellings.where("term <> clean_term").select("term", "clean_term")
    used = songs.select("artist_id", F.explode(F.array_distinct("artist_terms")).alias("term")).distinct()
    renamed = (used.join(changed, "term").groupBy(F.col("artist_id").alias("_artist"))
               .agg(F.map_from_entries(F.collect_list(F.struct("term", "clean_term"))).alias("_renamed")))
    clean = F.transform("artist_terms", lambda t: F.when(t.isNotNull(), F.coalesce(F.element_at("_renamed", t), t)))
    return (songs.join(renamed, F.col("artist_id").eqNullSafe(F.col("_artist")), "left")
            .withColumn("artist_terms", F.when(F.col("_renamed").isNull(), F.col("artist_terms")).otherwise(clean))
            .select(*songs.columns))
