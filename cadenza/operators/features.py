"""Projections and the known-year filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import name_length
from cadenza.schema import TRACK_DETAIL_COLUMNS


def track_details(songs: DataFrame) -> DataFrame:
    """The 14-field track detail record, every row kept (year 0 included)."""
    return songs.select(*TRACK_DETAIL_COLUMNS)


def artist_features(songs: DataFrame, key: str = "track_id") -> DataFrame:
    """Year, loudness and the two artist figures of every row (one per track, not per artist)."""
    return songs.select(key, "year", "loudness", "artist_hotttnesss", "artist_familiarity")


def with_name_length(df: DataFrame, name: str = "artist_name",
                     out: str = "artist_name_len") -> DataFrame:
    return df.withColumn(out, name_length(name))


def numeric_features(songs: DataFrame, key: str | None = "track_id") -> DataFrame:
    """Numeric inputs of the correlation analysis, artist name length in UTF-8 bytes."""
    cols = ([key] if key else []) + [
        "year", name_length("artist_name").alias("artist_name_len"),
        "artist_hotttnesss", "artist_familiarity", "duration", "loudness", "tempo"]
    return songs.select(*cols)


def known_years(df: DataFrame, col: str = "year", unknown: int = 0) -> DataFrame:
    """Rows whose year is known: not ``unknown`` and not null (odd years are kept)."""
    return df.where(F.col(col) != F.lit(unknown))
