"""Continuous ingest: track files decoded as they land in the corpus.

Files are read as a stream (a folder watched with the ``binaryFile`` source,
or a stored listing table); each micro-batch is decoded once and split into
catalogue rows and quarantined files, both written into the batch's own
folder so that a restart from the checkpoint replays a batch in place.
Files are never dropped for an old modification time: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schema import TRACK_FILES_SCHEMA
from cadenza.session import fresh_dir
from cadenza.sources import decode
from cadenza.streaming.sinks import read_batches, run_available, stream_table, write_batch

CATALOGUE_COLUMNS = (
    "track_id", "artist_id", "artist_name", "release", "title", "genre", "artist_location",
    "year", "duration", "loudness", "tempo", "energy", "danceability", "artist_hotttnesss",
    "artist_familiarity", "artist_terms", "source_path", "source_modified",
)


def ingest_files(stream: DataFrame, out: str, checkpoint: str, suffix: str = ".h5") -> None:
    """Decode each micro-batch of files into ``<out>/catalogue`` and ``<out>/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_qualifying(batch, suffix).persist()
        try:
            write_batch(decode.decoded_rows(decoded).select(*CATALOGUE_COLUMNS),
                        f"{out}/catalogue", batch_id)
            write_batch(decode.quarantine_rows(decoded), f"{out}/quarantine", batch_id)
        finally:
            decoded.unpersist()

    run_available(stream, handle, checkpoint)


def stream_catalogue(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/catalogue").drop("batch")


def stream_ingest_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listing table as a stream and return the catalogue rows written."""
    work = fresh_dir(spark, "stream-ingest")
    files = stream_table(spark, f"{folder.rstrip('/')}/track_files.parquet", TRACK_FILES_SCHEMA)
    ingest_files(files, f"{work}/out", f"{work}/checkpoint")
    return stream_catalogue(spark, f"{work}/out")
