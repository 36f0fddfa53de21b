"""Reading the stored tables of a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songs")


def track_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_files")


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_ledger")
