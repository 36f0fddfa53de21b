"""Analyses of a stored catalogue.

Each function takes a SparkSession and the folder that holds the catalogue
tables (``songs.parquet``, ``track_files.parquet``, ``ingest_ledger.parquet``)
and returns a lazy DataFrame; functions whose job includes writing an export
perform that write into a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import format_line
from cadenza.operators import catalogue, cooccurrence, features, regression, stats
from cadenza.operators.ingest import run_summary
from cadenza.schema import CORRELATION_MEASURES, MODEL_FEATURES, SUMMARY_MEASURES
from cadenza.session import fresh_dir
from cadenza.sources import tables, writers

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
TOP_K = 50
FEATURE_LINE_COLUMNS = ("year", "duration", "loudness", "tempo", "artist_name")
CORRELATION_COLUMNS = ("year",) + CORRELATION_MEASURES


# Projections and filters -------------------------------------------------

def track_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-field track detail record of every catalogue row."""
    return features.track_details(tables.songs(spark, folder))


def artist_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Year, loudness and artist figures of every row, also written as headerless lines."""
    rows = features.artist_features(tables.songs(spark, folder))
    writers.write_delimited(rows, ["year", "loudness", "artist_hotttnesss", "artist_familiarity"],
                            fresh_dir(spark, "artist-features"))
    return rows


def feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One delimited text line of year, duration, loudness, tempo and artist name per row."""
    songs = tables.songs(spark, folder)
    return songs.select("track_id", format_line(FEATURE_LINE_COLUMNS, ",").alias("line"))


def known_year_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose year is known (not 0, not null)."""
    return features.known_years(tables.songs(spark, folder))


def numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation measures of every row, artist name length in UTF-8 bytes."""
    return features.numeric_features(tables.songs(spark, folder))


# Yearly aggregates -------------------------------------------------------

def _known_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return features.known_years(features.numeric_features(tables.songs(spark, folder), key=None))


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per known year."""
    return stats.group_counts(features.known_years(tables.songs(spark, folder).select("year")))


def yearly_sums_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year: row count and the sums of the six correlation measures."""
    return stats.group_sums_with_counts(_known_numeric(spark, folder), CORRELATION_MEASURES)


def yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year: the means of the six correlation measures."""
    return stats.group_means(_known_numeric(spark, folder), CORRELATION_MEASURES)


def yearly_model_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year: mean duration, tempo and loudness, the year model's features."""
    return stats.group_means(features.known_years(tables.songs(spark, folder)), MODEL_FEATURES)


def duration_five_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year: minimum, exact quartiles and maximum of duration; NaN spoils its year."""
    return stats.five_number_summary(features.known_years(tables.songs(spark, folder)))


def duration_five_numbers_skip_nan(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`duration_five_numbers`, with NaN durations treated as missing, plus ``n``."""
    return stats.five_number_summary(features.known_years(tables.songs(spark, folder)),
                                     skip_nan=True, with_count=True)


def approx_duration_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year: exact count, minimum and maximum; quartiles within 1% rank error."""
    return stats.approx_five_numbers(features.known_years(tables.songs(spark, folder)),
                                     accuracy=1000)


def measure_quartiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summaries of every measure per known year, in long form."""
    return stats.measure_quartiles(features.known_years(tables.songs(spark, folder)),
                                   SUMMARY_MEASURES)


def yearly_mean_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r among year and the six yearly means, 21 rows, each year weighing the same."""
    means = stats.group_means(_known_numeric(spark, folder), CORRELATION_MEASURES)
    return stats.correlation_matrix(means, CORRELATION_COLUMNS)


def track_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and pair counts among year and six measures over individual known-year rows."""
    return stats.pairwise_correlations(_known_numeric(spark, folder), CORRELATION_COLUMNS)


def duration_outlier_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Known-year tracks whose duration lies beyond 3 interquartile ranges of their year's quartiles."""
    songs = features.known_years(tables.songs(spark, folder).select(
        "track_id", "source_path", "ingested_at", "year", "duration"))
    out = stats.outliers_by_group(songs, "duration", "year", fences=3.0)
    return out.select("track_id", "source_path", "ingested_at", "year", "duration", "p25", "p75")


def tempo_outlier_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Known-year tracks whose detected tempo lies beyond 3 interquartile ranges of their year's.

    A tempo of 0 means no tempo was detected; such rows are left out of the
    quartiles and of the result.
    """
    songs = features.known_years(tables.songs(spark, folder).select(
        "track_id", "source_path", "ingested_at", "year", "tempo")).where(F.col("tempo") != 0)
    out = stats.outliers_by_group(songs, "tempo", "year", fences=3.0)
    return out.select("track_id", "source_path", "ingested_at", "year", "tempo", "p25", "p75")


def artist_year_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist: first and last known release year, known-year tracks and distinct known years."""
    return stats.group_span(tables.songs(spark, folder).select("artist_id", "year"))


# Catalogue maintenance ---------------------------------------------------

def column_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN and empty values of every catalogue column."""
    return catalogue.column_quality(tables.songs(spark, folder))


def duplicate_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with more than one row: rows and distinct ingest times."""
    return catalogue.duplicate_keys(tables.songs(spark, folder).select("track_id", "ingested_at"))


def latest_song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per track: its most recently ingested version."""
    return catalogue.latest_versions(tables.songs(spark, folder))


def catalogue_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as it stood at 2026-01-01 00:00 UTC, one row per track."""
    return catalogue.as_of(tables.songs(spark, folder), AS_OF)


def artist_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists whose name or figures disagree across their tracks."""
    return catalogue.attribute_conflicts(tables.songs(spark, folder))


def partitioned_catalogue_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue partitioned by year and report rows per partition of the written table."""
    out = fresh_dir(spark, "catalogue-by-year")
    writers.write_table(tables.songs(spark, folder), out, partition_by=["year"],
                        cluster_by=["track_id"])
    return spark.read.parquet(out).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


# Tag co-occurrence -------------------------------------------------------

def _term_sets(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.term_sets(tables.songs(spark, folder).select("artist_id", "artist_terms"))


def artist_term_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's distinct, sorted tag set."""
    return _term_sets(spark, folder)


def artist_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of two different tags in each artist's set."""
    return cooccurrence.term_pairs(_term_sets(spark, folder))


def total_pair_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Sum over artists of k(k-1)/2, and the number of artists."""
    return cooccurrence.total_pairs(_term_sets(spark, folder))


def term_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists per tag pair."""
    return cooccurrence.pair_counts(cooccurrence.term_pairs(_term_sets(spark, folder)))


def term_pair_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Artists per tag pair and the pair's percent of all pair occurrences."""
    return cooccurrence.pair_shares(term_pair_counts(spark, folder))


def top_pairs_from_songs(songs: DataFrame, k: int = TOP_K) -> DataFrame:
    sets = cooccurrence.term_sets(songs.select("artist_id", "artist_terms"))
    shares = cooccurrence.pair_shares(cooccurrence.pair_counts(cooccurrence.term_pairs(sets)))
    return cooccurrence.top_pairs(shares, k)


def top_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most shared tag pairs, ranked, also written as a headerless CRLF CSV."""
    out = fresh_dir(spark, "top-term-pairs")
    top = writers.stored(top_pairs_from_songs(tables.songs(spark, folder)), f"{out}/table")
    writers.write_excel_csv(top, ["term_a", "term_b", "pct"], f"{out}/csv", order_by="rank")
    return top


def term_artist_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists and rows carrying each tag."""
    return cooccurrence.term_artist_counts(
        tables.songs(spark, folder).select("artist_id", "artist_terms"))


def approx_top_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most shared tag pairs, found by a count table of bounded size."""
    sets = writers.stored(_term_sets(spark, folder), fresh_dir(spark, "term-sets"))
    return cooccurrence.approx_top_pairs(cooccurrence.term_pairs(sets), TOP_K)


def yearly_tag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year and tag, the tracks carrying the tag and their share of the year's tracks."""
    songs = features.known_years(tables.songs(spark, folder).select("year", "artist_terms"))
    return cooccurrence.yearly_term_shares(songs)


# Year model --------------------------------------------------------------

def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return regression.labeled_features(tables.songs(spark, folder))


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return regression.usable_examples(_examples(spark, folder))


def yearly_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled example per known year: label and [mean duration, tempo, loudness]."""
    return _examples(spark, folder)


def year_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each known year and whether it is held out for testing (seed 15, about 20%)."""
    years = features.known_years(tables.songs(spark, folder).select("year")).distinct()
    return years.select("year", regression.is_test(F.col("year")).alias("is_test"))


def _gd_model(spark: SparkSession, folder: str) -> regression.LinearModel:
    return regression.fit_gd(_usable(spark, folder))


def fit_year_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, intercept and iteration count of the gradient-descent fit on all usable years."""
    model = _gd_model(spark, folder)
    return regression.model_frame(spark, model, ["w_duration", "w_tempo", "w_loudness"],
                                  {"iterations": (model.iterations, "int")})


def gd_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every step of the gradient-descent fit: parameters after the step and its norm."""
    model = _gd_model(spark, folder)
    rows = [(t, *theta, norm) for t, theta, norm in model.trace]
    return spark.createDataFrame(rows, "t int, w_duration double, w_tempo double, "
                                       "w_loudness double, intercept double, step_norm double")


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    usable = _usable(spark, folder)
    model = regression.fit_gd(usable)
    return regression.predict(usable, model)


def predict_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable year predicted by the model fitted on all usable years."""
    return _predictions(spark, folder).select(F.col("label").cast("int").alias("year"),
                                              "label", "prediction")


def mean_relative_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of |label - prediction| / prediction over all usable years."""
    return regression.mean_relative_error(_predictions(spark, folder))


def fit_year_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Exact least-squares weights and intercept, and the number of examples used."""
    model, n = regression.fit_normal(_usable(spark, folder))
    return regression.model_frame(spark, model, ["w_duration", "w_tempo", "w_loudness"],
                                  {"n": (n, "long")})


def year_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on about 80% of usable years, report mean relative error on the held-out years.

    The fitted parameters and the test years' predictions are written as tables ``model`` and
    ``predictions`` of a new folder ``year-model-...`` in the shared folder.
    """
    flagged = regression.flag_test_years(_usable(spark, folder))
    model = regression.fit_gd(flagged.where(~F.col("is_test")))
    work = fresh_dir(spark, "year-model")
    regression.model_frame(spark, model, ["w_duration", "w_tempo", "w_loudness"]).write.parquet(f"{work}/model")
    predictions = writers.stored(regression.predict(flagged.where(F.col("is_test")), model), f"{work}/predictions")
    score = regression.mean_relative_error(predictions)
    counts = flagged.agg(
        F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("long").alias("n_test"))
    return counts.crossJoin(score).select(
        "n_train", "n_test", F.col("n").alias("n_error"), "avg_error")


# Ingest ledger -----------------------------------------------------------

def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest run: files ingested, failed and left unfinished, and the last finish time."""
    return run_summary(tables.ingest_ledger(spark, folder))
