"""Incremental ingest of a corpus into the catalogue, guided by the ingest ledger.

The ledger has one row per file per ingest run (``path, modification_time,
length, outcome, track_id, error, run_id, finished_at``).  A file is done when
some run ingested exactly that version of it (same path, time and length);
``started`` and ``failed`` rows never make a file done.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.catalogue import latest_versions
from cadenza.operators.joins import keys_for_join
from cadenza.schema import CATALOGUE_COLUMNS, LEDGER_SCHEMA, SCALAR_COLUMNS
from cadenza.sources.decode import decode_qualifying, decoded_rows, quarantine_rows
from cadenza.sources.files import scan_track_files
from cadenza.sources.parted import change_parted

OUTCOMES = ("ingested", "failed", "started")


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per run: ``ingested``, ``failed`` and ``unfinished`` rows, and ``last_finished_at``."""
    def n(outcome: str):
        return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("long")
    return ledger.groupBy("run_id").agg(
        n("ingested").alias("ingested"), n("failed").alias("failed"),
        n("started").alias("unfinished"), F.max("finished_at").alias("last_finished_at"))


def pending_files(files: DataFrame, ledger: DataFrame, suffix: str = ".h5") -> DataFrame:
    """Qualifying non-empty files that no run has ingested in their current version.

    ``status`` is ``changed`` when an earlier version of the path was ingested
    and ``new`` otherwise.  The ledger is reduced to its distinct ingested
    versions and distinct ingested paths (partial aggregates, so a path that
    recurs in every run collapses before the shuffle); the listing is then
    anti-joined on the exact version and left-joined on the path.  Only the
    small listing columns take part, never the file contents.
    """
    ingested = ledger.where(F.col("outcome") == "ingested")
    versions = ingested.select("path", "modification_time", "length").distinct()
    seen = ingested.select("path").distinct().withColumn("_seen", F.lit(True))
    listed = scan_track_files(files, suffix)
    pending = listed.join(versions, ["path", "modification_time", "length"], "left_anti")
    return (pending.join(seen, "path", "left")
            .select("path", "modification_time", "length",
                    F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("new")).alias("status")))


def next_run_id(ledger: DataFrame) -> int:
    """One more than the highest run id in the ledger (1 for an empty ledger)."""
    top = ledger.agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def ledger_mismatches(songs: DataFrame, ledger: DataFrame, since: datetime) -> DataFrame:
    """``path, ledger_ingests, catalogue_rows`` of files whose catalogue rows don't match the ledger.

    Only rows ingested from ``since`` on count, the time from which the ledger is complete.  Both tables are
    added up in one aggregation, so a path that only one of them has gets a zero for the other.
    """
    written = songs.where(F.col("ingested_at") >= F.lit(since)).select(F.col("source_path").alias("path"), F.lit(0).alias("l"), F.lit(1).alias("c"))
    recorded = ledger.where(F.col("outcome") == "ingested").select("path", F.lit(1).alias("l"), F.lit(0).alias("c"))
    return (recorded.unionAll(written).groupBy("path")
            .agg(F.sum("l").alias("ledger_ingests"), F.sum("c").alias("catalogue_rows"))
            .where("ledger_ingests <> catalogue_rows"))


def ledger_rows(decoded: DataFrame, run_id: int, finished_at: datetime) -> DataFrame:
    """One ledger row per processed file: ``ingested`` with its track, or ``failed`` with the reason."""
    ok = F.col("reason").isNull()
    return decoded.select(
        F.col("source_path").alias("path"),
        F.col("source_modified").alias("modification_time"),
        "length",
        F.when(ok, F.lit("ingested")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(ok, F.col("track_id")).alias("track_id"),
        F.col("reason").alias("error"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
    )


def incremental_ingest(files: DataFrame, ledger: DataFrame, catalogue_dir: str, ledger_dir: str,
                       suffix: str = ".h5", now: datetime | None = None) -> int:
    """Decode the pending files, append them to the catalogue and the ledger; return the run id.

    Crash safety: the run id is one more than the highest id in the ledger
    (the given ledger plus the runs this job appended).  Catalogue rows go to
    ``<catalogue_dir>/run_id=<id>``, overwriting that partition, and only then
    are the run's ledger rows written to ``<ledger_dir>/run_id=<id>``.  One small
    record in ``<ledger_dir>/_commits`` then commits the run; ledger rows without
    it don't count.  A run stopped before its commit is repeated with
    the same id and the same pending files, replacing its partial catalogue
    rows: no file is written twice and none is lost.  Readers use
    :func:`committed_catalogue`, which ignores uncommitted run partitions.
    """
    spark = files.sparkSession
    history = ledger.unionByName(_appended_ledger(spark, ledger_dir), allowMissingColumns=True)
    run_id = next_run_id(history)
    pending = pending_files(files, history, suffix).select(
        "path", "modification_time", "length").persist()
    decoded = decode_qualifying(pending_contents(files, pending), suffix).persist()
    try:
        when = now or datetime.now(timezone.utc)
        rows = decoded_rows(decoded).withColumn("ingested_at", F.lit(when).cast("timestamp"))
        rows.select(*CATALOGUE_COLUMNS).write.mode("overwrite").parquet(
            f"{catalogue_dir.rstrip('/')}/run_id={run_id}")
        ledger_rows(decoded, run_id, when).drop("run_id").write.mode("overwrite").parquet(
            f"{ledger_dir.rstrip('/')}/run_id={run_id}")
        spark.createDataFrame([(run_id,)], "run_id long").write.mode("append").parquet(
            f"{ledger_dir.rstrip('/')}/_commits")
    finally:
        decoded.unpersist()
        pending.unpersist()
    return run_id


def pending_contents(files: DataFrame, pending: DataFrame) -> DataFrame:
    """The listed files with their content that are pending.

    New files are mostly recent, so the scan takes only the pending files' range of times and skips whole row groups.
    Within it, the keys are usually few and are broadcast: contents are filtered where they are read instead of being
    shuffled.
    """
    micros = F.unix_micros("modification_time")
    first, last = pending.agg(F.min(micros), F.max(micros)).first()
    in_range = F.lit(False) if first is None else F.col("modification_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return files.where(in_range).join(keys_for_join(pending), ["path", "modification_time", "length"], "left_semi")


def _appended_ledger(spark, ledger_dir: str) -> DataFrame:
    """Ledger rows of the runs that have a commit record."""
    try:
        commits = spark.read.schema("run_id long").parquet(f"{ledger_dir.rstrip('/')}/_commits").distinct()
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).join(commits, "run_id", "left_semi")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def committed_catalogue(spark, catalogue_dir: str, ledger_dir: str) -> DataFrame:
    """Catalogue rows appended by committed runs only."""
    runs = _appended_ledger(spark, ledger_dir).select("run_id").distinct()
    rows = spark.read.parquet(catalogue_dir)
    return rows.join(runs, "run_id", "left_semi")


def latest_delivery_per_track(delivered: DataFrame) -> DataFrame:
    """Per track id, the delivered file with the latest modification time (ties: smallest path)."""
    w = Window.partitionBy("track_id").orderBy(F.col("source_modified").desc(),
                                               F.col("source_path").asc())
    return (delivered.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def upsert(songs: DataFrame, delivered: DataFrame, merged_at: datetime) -> DataFrame:
    """The catalogue with each delivered track's rows replaced by its latest delivered file.

    Catalogue rows of other tracks are kept unchanged, repeats included.  The
    delivered track ids are counted; a delivery of bounded size is broadcast,
    so the catalogue is filtered where it is read without being shuffled.
    """
    latest = latest_delivery_per_track(delivered)
    new_rows = latest.select(*SCALAR_COLUMNS, "artist_terms", "source_path",
                             F.lit(merged_at).cast("timestamp").alias("ingested_at"))
    replaced = keys_for_join(latest.select("track_id"))
    kept = songs.join(replaced, "track_id", "left_anti").select(*CATALOGUE_COLUMNS)
    return kept.unionByName(new_rows.select(*CATALOGUE_COLUMNS))


def upsert_into(table: str, files: DataFrame, quarantine: str, merged_at: datetime | None = None,
                suffix: str = ".h5") -> int:
    """Merge a delivery of track files into a catalogue table in parts; return the new version.

    The delivery is decoded once, and undecodable files are written to ``quarantine``.  Only the parts that hold delivered
    tracks are read and rewritten.  Readers switch to the merged catalogue in one step.  One writer at a time is
    assumed per table.
    """
    decoded = decode_qualifying(files, suffix).persist()
    try:
        quarantine_rows(decoded).write.mode("errorifexists").parquet(quarantine)
        delivered, when = decoded_rows(decoded), merged_at or datetime.now(timezone.utc)
        return change_parted(table, delivered.select("track_id"), "track_id", lambda songs: upsert(songs, delivered, when))
    finally:
        decoded.unpersist()


def delivery_duplicates(delivered: DataFrame) -> DataFrame:
    """Track ids carried by more than one delivered file, with the sorted paths."""
    return (delivered.groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sort_array(F.collect_list("source_path")).alias("paths"))
            .where(F.col("files") > 1))


def current_versions_of(songs: DataFrame, delivered: DataFrame) -> DataFrame:
    """The current catalogue row of each delivered track, and of no other track.

    The catalogue is first restricted to the delivered track ids (a counted,
    usually broadcast key set), so finding the latest version sorts only the
    rows of those tracks rather than the whole catalogue.
    """
    ids = keys_for_join(delivered.select("track_id").distinct())
    return latest_versions(songs.join(ids, "track_id", "left_semi"))


def delivery_changes(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """For each delivered file of a catalogued track: the sorted names of the columns that differ.

    Values compare exactly with null-safe equality, under which NaN equals NaN
    and arrays compare element by element in order.
    """
    compared = sorted(SCALAR_COLUMNS[1:] + ("artist_terms",))
    cur = current.select("track_id", *[F.col(c).alias(f"_cur_{c}") for c in compared])
    joined = delivered.join(cur, "track_id", "inner")
    flags = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in compared])
    return joined.select("track_id", "source_path",
                         F.filter(flags, lambda x: x.isNotNull()).alias("changed"))
