"""Column layout of the catalogue, the corpus listing and the ingest ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The record groups of a track file and the catalogue fields each one holds,
# with the Spark type every field is decoded to.
METADATA_FIELDS = (
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("release", T.StringType()),
    ("title", T.StringType()),
    ("genre", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_hotttnesss", T.DoubleType()),
    ("artist_familiarity", T.DoubleType()),
)
ANALYSIS_FIELDS = (
    ("track_id", T.StringType()),
    ("duration", T.DoubleType()),
    ("loudness", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("danceability", T.DoubleType()),
)
MUSICBRAINZ_FIELDS = (
    ("year", T.IntegerType()),
)
GROUP_FIELDS = {
    "metadata": METADATA_FIELDS,
    "analysis": ANALYSIS_FIELDS,
    "musicbrainz": MUSICBRAINZ_FIELDS,
}

# Positions (zero-based) that positional decoding reads in each record table.
POSITIONAL_LAYOUT = {
    "metadata": ((9, "artist_name"), (11, "genre"), (14, "release"), (18, "title")),
    "analysis": ((3, "duration"), (30, "track_id")),
    "musicbrainz": ((1, "year"),),
}

# The 15 scalar catalogue columns, in catalogue order.
SCALAR_COLUMNS = (
    "track_id", "artist_id", "artist_name", "release", "title", "genre",
    "artist_location", "year", "duration", "loudness", "tempo", "energy",
    "danceability", "artist_hotttnesss", "artist_familiarity",
)
CATALOGUE_COLUMNS = SCALAR_COLUMNS + ("artist_terms", "source_path", "ingested_at")

_TYPES = {name: dtype for fields in GROUP_FIELDS.values() for name, dtype in fields}


def scalar_type(name: str) -> T.DataType:
    return _TYPES[name]


CATALOGUE_SCHEMA = T.StructType(
    [T.StructField(c, scalar_type(c)) for c in SCALAR_COLUMNS]
    + [T.StructField("artist_terms", T.ArrayType(T.StringType())),
       T.StructField("source_path", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())]
)

# The 14-field track detail record, in the order browsing and export use.
TRACK_DETAIL_COLUMNS = (
    "artist_name", "release", "title", "genre", "year", "duration", "track_id",
    "loudness", "tempo", "energy", "danceability", "artist_hotttnesss",
    "artist_familiarity", "artist_location",
)

# Measures the correlation analysis relates to year, in report order.
CORRELATION_MEASURES = (
    "artist_name_len", "artist_hotttnesss", "artist_familiarity", "duration",
    "loudness", "tempo",
)
# Features of the year model, in model order.
MODEL_FEATURES = ("duration", "tempo", "loudness")
# Measures summarised by five numbers per year.
SUMMARY_MEASURES = ("duration", "loudness", "tempo", "artist_hotttnesss", "artist_familiarity")

TRACK_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("outcome", T.StringType(), False),
    T.StructField("track_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("finished_at", T.TimestampType()),
])
