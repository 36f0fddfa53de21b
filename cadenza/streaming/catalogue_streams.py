"""Catalogue analyses maintained while rows arrive as a stream.

Rows may arrive in any order and late rows are never dropped, so no
watermark is used: results are keyed by year or by tag pair, domains that do
not grow with the catalogue's row count.

* Yearly counts and means are streaming aggregations in update mode; the
  state store keeps one running sum and count per year, and every
  micro-batch writes the years it changed.
* Exact quartiles need every value, so the values themselves are appended to
  a table partitioned by year, and each micro-batch recomputes the summary
  of only the years it touched, reading only those partitions.
* Tag-pair counts are maintained incrementally: a streaming de-duplication
  (state: one entry per distinct artist-tag) emits only tags new to their
  artist, and each micro-batch counts just the pairs those new tags form,
  with each other and with the artist's earlier tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import name_length
from cadenza.operators import cooccurrence, stats
from cadenza.schema import CATALOGUE_SCHEMA, CORRELATION_MEASURES
from cadenza.session import fresh_dir
from cadenza.streaming.sinks import (latest_per_key, read_batches, run_available, stream_table,
                                     write_batch)

TOP_K = 50


def songs_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The catalogue table ``<folder>/songs.parquet`` read as a stream."""
    return stream_table(spark, f"{folder.rstrip('/')}/songs.parquet", CATALOGUE_SCHEMA,
                        max_files_per_trigger)


def _known(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("year") != 0)


# Running aggregates per year --------------------------------------------

def maintain_yearly_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    counts = _known(stream).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, lambda df, bid: write_batch(df, out, bid), checkpoint, "update")


def maintain_yearly_means(stream: DataFrame, out: str, checkpoint: str) -> None:
    numeric = _known(stream).select(
        "year", name_length("artist_name").alias("artist_name_len"),
        *[c for c in CORRELATION_MEASURES if c != "artist_name_len"])
    means = numeric.groupBy("year").agg(*[F.avg(F.col(c)).alias(c) for c in CORRELATION_MEASURES])
    run_available(means, lambda df, bid: write_batch(df, out, bid), checkpoint, "update")


def current_by_year(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["year"])


def stream_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per known year, maintained by a streaming aggregation over the catalogue."""
    work = fresh_dir(spark, "stream-yearly-counts")
    maintain_yearly_counts(songs_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return current_by_year(spark, f"{work}/out")


def stream_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """The six yearly mean measures, maintained by a streaming aggregation."""
    work = fresh_dir(spark, "stream-yearly-means")
    maintain_yearly_means(songs_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return current_by_year(spark, f"{work}/out")


# Exact five numbers per year --------------------------------------------

_VALUE_SCHEMA = T.StructType([T.StructField("duration", T.DoubleType()),
                              T.StructField("year", T.IntegerType())])


def maintain_duration_five_numbers(stream: DataFrame, work: str, checkpoint: str) -> None:
    values_root, summary_root = f"{work}/values", f"{work}/summary"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Values go to batch=<id>/year=<y>; rewriting the batch folder makes a replay idempotent.
        (batch.select("duration", "year").write.mode("overwrite").partitionBy("year")
         .parquet(f"{values_root}/batch={batch_id}"))
        # The years a batch touches are few (bounded by the year domain); naming them
        # as literals lets Spark prune the value folders of every other year.
        touched = [r[0] for r in batch.select("year").distinct().collect()]
        values = read_batches(spark, values_root, _VALUE_SCHEMA)
        values = values.where((F.col("batch") <= F.lit(batch_id)) & F.col("year").isin(touched))
        summary = stats.five_number_summary(values)
        write_batch(summary, summary_root, batch_id)

    run_available(_known(stream).select("year", "duration"), handle, checkpoint)


def stream_duration_five_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year duration minimum, exact quartiles and maximum, maintained over a stream."""
    work = fresh_dir(spark, "stream-duration-five-numbers")
    maintain_duration_five_numbers(songs_stream(spark, folder), work, f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/summary"), ["year"])


# Tag-pair counts ---------------------------------------------------------

_TERM_SCHEMA = T.StructType([T.StructField("artist_id", T.StringType()),
                             T.StructField("term", T.StringType())])
_PAIR_SCHEMA = T.StructType([T.StructField("term_a", T.StringType()),
                             T.StructField("term_b", T.StringType()),
                             T.StructField("n", T.LongType())])


def new_pairs(new_terms: DataFrame, old_terms: DataFrame) -> DataFrame:
    """Pairs formed by tags new to an artist: with each other and with the artist's earlier tags."""
    a = new_terms.select("artist_id", F.col("term").alias("t1"))
    b_new = new_terms.select("artist_id", F.col("term").alias("t2"))
    b_old = old_terms.join(new_terms.select("artist_id").distinct(), "artist_id", "left_semi") \
        .select("artist_id", F.col("term").alias("t2"))
    within = a.join(b_new, "artist_id").where(F.col("t1") < F.col("t2"))
    across = a.join(b_old, "artist_id")
    both = within.unionByName(across)
    return both.select(F.least("t1", "t2").alias("term_a"), F.greatest("t1", "t2").alias("term_b"))


def maintain_pair_counts(stream: DataFrame, work: str, checkpoint: str) -> None:
    terms_root, pairs_root = f"{work}/terms", f"{work}/pairs"
    artist_terms = (stream.where(F.col("artist_id").isNotNull())
                    .select("artist_id", F.explode("artist_terms").alias("term"))
                    .where(F.col("term").isNotNull())
                    .dropDuplicates(["artist_id", "term"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            old = read_batches(spark, terms_root, _TERM_SCHEMA, before=batch_id).drop("batch")
            delta = cooccurrence.pair_counts(new_pairs(batch, old))
            write_batch(delta, pairs_root, batch_id)
            write_batch(batch, terms_root, batch_id)
        finally:
            batch.unpersist()

    run_available(artist_terms, handle, checkpoint)


def current_pair_counts(spark: SparkSession, work: str) -> DataFrame:
    deltas = read_batches(spark, f"{work}/pairs", _PAIR_SCHEMA)
    return deltas.groupBy("term_a", "term_b").agg(F.sum("n").alias("n"))


def stream_top_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most shared tag pairs, from pair counts maintained over a stream."""
    work = fresh_dir(spark, "stream-top-term-pairs")
    maintain_pair_counts(songs_stream(spark, folder), work, f"{work}/checkpoint")
    shares = cooccurrence.pair_shares(current_pair_counts(spark, work))
    return cooccurrence.top_pairs(shares, TOP_K)
