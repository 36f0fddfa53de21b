"""Jobs that start from the raw corpus of track files.

Each job scans a corpus listing (a stored listing table, or a folder tree read
with :func:`cadenza.sources.files.list_corpus`), decodes the qualifying files
on the executors and writes its result.  The ``*_job`` functions take the
listing and an output folder; the functions named after a report take
``(spark, folder)`` like the catalogue reports and write into a fresh folder
under the session's shared folder.

Run from the command line::

    python -m cadenza.plans.corpus_jobs <job> <corpus-root> <output-folder>

where <job> is ``ingest``, ``incremental`` (repeatable: ingests only new or
changed files), ``stream`` (repeatable, checkpointed), ``pack`` (all track files in few
large ones) or one of the analyses
``track_details``, ``positional_track_details`` (reads seven fields by slot), ``artist_features``, ``duration_summary``,
``tag_cooccurrence``, ``yearly_correlation``, ``year_regression``.
"""

from __future__ import annotations

import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import features, ingest, regression, stats
from cadenza.plans.catalogue_reports import top_pairs_from_songs
from cadenza.schema import CORRELATION_MEASURES, LEDGER_SCHEMA, TRACK_DETAIL_COLUMNS
from cadenza.session import build_session, fresh_dir
from cadenza.sources import decode, packs, slots, tables, writers
from cadenza.sources.files import list_corpus, scan_track_files, stream_corpus
from cadenza.sources.parted import create_parted, read_parted
from cadenza.streaming import ingest_stream

CATALOGUE_OUTPUT_COLUMNS = (
    "track_id", "artist_id", "artist_name", "release", "title", "genre", "artist_location",
    "year", "duration", "loudness", "tempo", "energy", "danceability", "artist_hotttnesss",
    "artist_familiarity", "artist_terms", "source_path", "source_modified",
)


def _decoded(files: DataFrame) -> DataFrame:
    return decode.decoded_rows(decode.decode_qualifying(files))


# Ingest ------------------------------------------------------------------

def ingest_job(files: DataFrame, output: str) -> tuple[str, str]:
    """Decode a corpus into ``<output>/catalogue`` and ``<output>/quarantine``.

    The decoded rows (content dropped) are persisted so that both writes share
    one decoding pass.  Returns the two folders.
    """
    decoded = decode.decode_qualifying(files).persist()
    catalogue_path, quarantine_path = f"{output}/catalogue", f"{output}/quarantine"
    try:
        decode.decoded_rows(decoded).select(*CATALOGUE_OUTPUT_COLUMNS).write.parquet(catalogue_path)
        decode.quarantine_rows(decoded).write.parquet(quarantine_path)
    finally:
        decoded.unpersist()
    return catalogue_path, quarantine_path


def ingest_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of every decodable track file, from the written catalogue table."""
    catalogue_path, _ = ingest_job(tables.track_files(spark, folder), fresh_dir(spark, "ingest"))
    return spark.read.parquet(catalogue_path)


def undecodable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying files that do not decode, with the first reason that applies."""
    return decode.quarantine_rows(decode.decode_qualifying(tables.track_files(spark, folder)))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable files and their bytes per reason and top-level folder of the corpus.

    The corpus root is the deepest folder that holds every listed file; files right in it count for ``.``.
    """
    files = tables.track_files(spark, folder)
    # What the first and the last path share, all paths between them share too.
    ends = files.where("path is not null").agg(F.min("path"), F.max("path")).first()
    root = os.path.commonprefix([path or "" for path in ends]).rpartition("/")[:2]
    bad = decode.quarantine_rows(decode.decode_qualifying(files))
    below = F.substring(F.col("path"), len("".join(root)) + 1, 2**31 - 1)
    top = F.regexp_extract(below, r"^([^/]*)/", 1)
    return (bad.groupBy(F.when(top == "", F.lit(".")).otherwise(top).alias("folder"), "reason")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def uncatalogued_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks that decodable files carry but the catalogue has no row for: new tracks to ingest.

    One row per such track id: ``files``, the number of decodable files
    carrying it, and ``path``, the smallest of their paths.
    """
    files = tables.track_files(spark, folder)
    songs = tables.songs(spark, folder)
    delivered = _decoded(files).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("files"), F.min("source_path").alias("path"))
    return delivered.join(songs.select("track_id"), "track_id", "left_anti")


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty qualifying track files of the corpus listing."""
    return scan_track_files(tables.track_files(spark, folder))


def field_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each track file's fields sit at the positions positional decoding reads."""
    return decode.field_layout(tables.track_files(spark, folder))


# The six analyses from the raw corpus -----------------------------------

def track_details_job(files: DataFrame, output: str) -> DataFrame:
    """Write the track detail records to ``<output>/track_details``, next to the catalogue and quarantine."""
    catalogue_path, _ = ingest_job(files, output)
    records = files.sparkSession.read.parquet(catalogue_path).select(*TRACK_DETAIL_COLUMNS, "source_path")
    return writers.stored(records, f"{output}/track_details")


def positional_track_details_job(files: DataFrame, output: str) -> DataFrame:
    """Write the track detail records, seven fields read by slot, to ``<output>/track_details``, the rest to ``<output>/quarantine``."""
    decoded = writers.stored(slots.decode_by_slot(files), f"{output}/decoded")
    decode.quarantine_rows(decoded).write.parquet(f"{output}/quarantine")
    return writers.stored(decoded.where("reason is null").drop("reason", "length"), f"{output}/track_details")


def artist_features_job(files: DataFrame, output: str) -> DataFrame:
    """Year, loudness and artist figures per decodable file, written as headerless lines."""
    rows = writers.stored(features.artist_features(_decoded(files), key="source_path"),
                          f"{output}/rows")
    writers.write_delimited(rows, ["year", "loudness", "artist_hotttnesss", "artist_familiarity"],
                            f"{output}/artist_features")
    return rows


def duration_summary_job(files: DataFrame, output: str) -> DataFrame:
    """Five-number duration summary per known year, written as 'year,min,p25,p50,p75,max' lines.

    The decoded (year, duration) values are persisted while the summary is
    computed, because exact selection reads them in several passes; the
    summary is stored as a table and the text is written from it.
    """
    values = features.known_years(_decoded(files)).select("year", "duration").persist()
    try:
        summary = writers.stored(stats.five_number_summary(values), f"{output}/summary")
    finally:
        values.unpersist()
    writers.write_delimited(summary, ["year", "min_duration", "p25", "p50", "p75", "max_duration"],
                            f"{output}/duration")
    return summary


def tag_cooccurrence_job(files: DataFrame, output: str) -> DataFrame:
    """The 50 most shared tag pairs, written as a headerless CRLF CSV of term_a, term_b, pct."""
    top = writers.stored(top_pairs_from_songs(_decoded(files)), f"{output}/top_pairs")
    writers.write_excel_csv(top, ["term_a", "term_b", "pct"], f"{output}/artist_genres",
                            order_by="rank")
    return top


def yearly_correlation_job(files: DataFrame, output: str) -> DataFrame:
    """Pearson r among year and six yearly means (21 rows), also written as JSON lines."""
    numeric = features.known_years(features.numeric_features(_decoded(files), key=None))
    means = stats.group_means(numeric, CORRELATION_MEASURES)
    corr = writers.stored(stats.correlation_matrix(means, ("year",) + CORRELATION_MEASURES),
                          f"{output}/correlations")
    corr.coalesce(1).write.json(f"{output}/correlations_json")
    return corr


def year_regression_job(files: DataFrame, output: str) -> DataFrame:
    """Fit the year model on ~80% of usable years; report weights, test predictions and error."""
    spark = files.sparkSession
    usable = regression.usable_examples(regression.labeled_features(_decoded(files))).persist()
    try:
        flagged = regression.flag_test_years(usable)
        model = regression.fit_gd(flagged.where(~F.col("is_test")))
        predictions = (regression.predict(flagged.where(F.col("is_test")), model)
                       .select(F.col("label").cast("int").alias("year"), "label", "prediction"))
        predictions.write.parquet(f"{output}/predictions")
        score = regression.mean_relative_error(predictions).first()
    finally:
        usable.unpersist()
    report = {"weights": dict(zip(["duration", "tempo", "loudness"], model.weights)),
              "intercept": model.intercept, "iterations": model.iterations,
              "avg_error": score["avg_error"], "n": score["n"],
              "test_rows": spark.read.parquet(f"{output}/predictions").count()}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(
        f"{output}/model")
    return spark.read.parquet(f"{output}/predictions").select("year", "prediction")


def pack_job(files: DataFrame, output: str) -> DataFrame:
    """All track files, their bytes unchanged, in few large files; returns the checked index of what was packed."""
    return packs.checked_index(files.sparkSession, output, packs.write_packs(files, output))


def _run_job(job, spark: SparkSession, folder: str, name: str) -> DataFrame:
    return job(tables.track_files(spark, folder), fresh_dir(spark, name))


def track_details_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listed corpus and return each decodable file's 14-field track record."""
    return _run_job(track_details_job, spark, folder, "track-details")


def positional_track_details_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's track record with seven fields read by slot, for corpora that name their fields otherwise."""
    return _run_job(positional_track_details_job, spark, folder, "positional-details")


def artist_features_report(spark: SparkSession, folder: str) -> DataFrame:
    """Year, loudness and artist figures of each decodable file, also written as lines."""
    return _run_job(artist_features_job, spark, folder, "artist-features")


def duration_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duration five-number summary per known year of the decoded corpus, also written as text."""
    return _run_job(duration_summary_job, spark, folder, "duration-summary")


def tag_cooccurrence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most shared tag pairs of the decoded corpus, also written as CSV."""
    return _run_job(tag_cooccurrence_job, spark, folder, "tag-cooccurrence")


def yearly_correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r among year and six yearly means of the decoded corpus (21 rows)."""
    return _run_job(yearly_correlation_job, spark, folder, "yearly-correlation")


def year_regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out year predictions of the year model trained on the decoded corpus."""
    return _run_job(year_regression_job, spark, folder, "year-regression")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each track file went when the corpus was packed, with its length and digest as read back."""
    return _run_job(pack_job, spark, folder, "packed-corpus")


# Deliveries and incremental ingest ---------------------------------------

def delivery_duplicate_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids that more than one decodable delivered file carries."""
    return ingest.delivery_duplicates(_decoded(tables.track_files(spark, folder)))


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For delivered files of catalogued tracks: which fields differ from the current version."""
    # The decoded delivery is staged once; it is read three times below.
    delivered = writers.stored(_decoded(tables.track_files(spark, folder)),
                               fresh_dir(spark, "delivery"))
    current = ingest.current_versions_of(tables.songs(spark, folder), delivered)
    return ingest.delivery_changes(delivered, current)


def pending_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying files an incremental ingest still has to process, new or changed."""
    return ingest.pending_files(tables.track_files(spark, folder), tables.ingest_ledger(spark, folder))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run one incremental ingest and return the catalogue rows it appended."""
    out = fresh_dir(spark, "incremental")
    catalogue_dir, ledger_dir = f"{out}/catalogue", f"{out}/ledger"
    run_id = ingest.incremental_ingest(tables.track_files(spark, folder),
                                       tables.ingest_ledger(spark, folder), catalogue_dir, ledger_dir)
    rows = ingest.committed_catalogue(spark, catalogue_dir, ledger_dir)
    return rows.where(F.col("run_id") == run_id).select(*CATALOGUE_OUTPUT_COLUMNS[:-1])


def upsert_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into a managed copy of the catalogue; return what readers then see.

    The stored catalogue is published as a table in parts, of which the delivery replaces those it touches.
    """
    out = fresh_dir(spark, "catalogue")
    create_parted(tables.songs(spark, folder), f"{out}/table", "track_id")
    ingest.upsert_into(f"{out}/table", tables.track_files(spark, folder), f"{out}/quarantine")
    return read_parted(spark, f"{out}/table")


def ingest_corpus_job(files: DataFrame, output: str) -> DataFrame:
    """Ingest a whole corpus into ``<output>/catalogue`` and ``<output>/quarantine``."""
    catalogue_path, _ = ingest_job(files, output)
    return files.sparkSession.read.parquet(catalogue_path)


def incremental_job(files: DataFrame, output: str) -> DataFrame:
    """Ingest only new or changed files, keeping the ledger in ``<output>/ledger``.

    Run it again on the same output folder to pick up later deliveries; files
    already ingested in their current version are skipped, and a run stopped
    part-way is repeated in place.  Returns the committed catalogue rows.
    """
    spark = files.sparkSession
    catalogue_dir, ledger_dir = f"{output}/catalogue", f"{output}/ledger"
    ingest.incremental_ingest(files, spark.createDataFrame([], LEDGER_SCHEMA),
                              catalogue_dir, ledger_dir)
    return ingest.committed_catalogue(spark, catalogue_dir, ledger_dir)


def stream_job(root: str, output: str) -> DataFrame:
    """Ingest every file that has landed under ``root`` since the last call (checkpointed)."""
    spark = SparkSession.getActiveSession()
    ingest_stream.ingest_files(stream_corpus(spark, root), f"{output}/out", f"{output}/checkpoint")
    return ingest_stream.stream_catalogue(spark, f"{output}/out")


JOBS = {
    "ingest": ingest_corpus_job,
    "incremental": incremental_job,
    "track_details": track_details_job,
    "positional_track_details": positional_track_details_job,
    "artist_features": artist_features_job,
    "duration_summary": duration_summary_job,
    "tag_cooccurrence": tag_cooccurrence_job,
    "yearly_correlation": yearly_correlation_job,
    "year_regression": year_regression_job,
    "pack": pack_job,
}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    names = list(JOBS) + ["stream"]
    if len(args) != 3 or args[0] not in names:
        print(f"usage: corpus_jobs {{{','.join(names)}}} <corpus-root> <output-folder>")
        return 2
    name, root, output = args
    spark = build_session()
    if name == "stream":
        stream_job(root, output)
    else:
        JOBS[name](list_corpus(spark, root), output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
