"""Jobs over the stored catalogue: history, clean tags and artists, a normalised copy, year estimates, the order of genres.

Each function takes a SparkSession and the folder that holds the catalogue tables, writes into a fresh folder under the
session's shared folder and returns the written result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalogue, ingest, same_artists, similar_artists, spellings, tag_sound, tag_tree, year_estimates
from cadenza.session import fresh_dir
from cadenza.sources import tables, writers

#: The ingest ledger is complete from here on.
LEDGER_SINCE = datetime(2025, 3, 1, tzinfo=timezone.utc)
TRACK_COLUMNS = ("track_id", "artist_id", "release", "title", "genre", "year", "duration", "loudness", "tempo", "energy", "danceability")


def track_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every track's values with their periods of validity: when they changed, and the catalogue of any past time."""
    return writers.stored(catalogue.history(tables.songs(spark, folder)), fresh_dir(spark, "track-history"))


def similar_artist_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each artist the 10 artists with the most similar genre tags, to recommend related artists."""
    return similar_artists.similar_artists(tables.songs(spark, folder))


def clean_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every genre tag and the spelling that stands for it; the catalogue is written with these spellings."""
    songs, out = tables.songs(spark, folder), fresh_dir(spark, "clean-tags")
    found = writers.stored(spellings.tag_spellings(songs), f"{out}/spellings")
    spellings.with_clean_tags(songs, found).write.parquet(f"{out}/catalogue")
    return found


def normalized_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """An artist table and a track table from the current tracks, published together; returns the artists."""
    out = fresh_dir(spark, "normalized")
    current = writers.stored(catalogue.latest_versions(tables.songs(spark, folder)), f"{out}/current")
    writers.write_version({"artists": catalogue.artist_table(current), "tracks": current.select(*TRACK_COLUMNS)}, f"{out}/catalogue")
    return writers.read_latest_version(spark, f"{out}/catalogue", "artists")


def track_year_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated years of tracks without one, and of held-out tracks; their mean absolute error is written next to them."""
    out = fresh_dir(spark, "year-estimates")
    estimates = writers.stored(year_estimates.year_estimates(tables.songs(spark, folder)), f"{out}/estimates")
    error = F.abs(F.col("year") - F.col("predicted_year"))
    (estimates.where("year is not null").agg(F.count(F.lit(1)).alias("held_out"), F.avg(error).alias("mean_absolute_error"))
     .coalesce(1).write.json(f"{out}/report"))
    return estimates


def ledger_catalogue_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Files with more or fewer catalogue rows than recorded ingests: rows lost or written twice."""
    return ingest.ledger_mismatches(tables.songs(spark, folder), tables.ingest_ledger(spark, folder), LEDGER_SINCE)


def same_song_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks whose song the same artist has under several track ids, and the one that stands for it."""
    return catalogue.same_songs(tables.songs(spark, folder))


def merged_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist id and the one that stands for its artist; the catalogue is written with these ids."""
    songs, out = tables.songs(spark, folder), fresh_dir(spark, "merged-artists")
    found = writers.stored(same_artists.main_artists(songs), f"{out}/artists")
    same_artists.with_main_artists(songs, found).write.parquet(f"{out}/catalogue")
    return found


def tag_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Genre tags as a tree from broad to narrow, to roll rare tags up into main genres."""
    return tag_tree.tag_tree(tables.songs(spark, folder))


def genre_sound(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the tracks of each genre tag are newer, longer, louder or faster than all others, by rank."""
    return tag_sound.tag_sound(tables.songs(spark, folder))
