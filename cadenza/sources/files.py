"""Finding track files in a corpus.

A corpus is any DataFrame with the columns a directory listing gives:
``path``, ``modification_time``, ``length`` and ``content``.  It comes either
from a stored listing table or from :func:`list_corpus`, which reads a folder
tree with Spark's ``binaryFile`` source, distributed over the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The columns Spark's binaryFile source produces.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


#: Age limit for files of a stream, in effect none: by default Spark leaves out files that are a week
#: older than the newest one.  A stream remembers every path it has read; very large trees are better
#: ingested by the ledger.
ANY_AGE = "36500d"


def file_name(path: Column | str = "path") -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def qualifies(path: Column | str = "path", suffix: str = ".h5") -> Column:
    """True for a track file name: ends in ``suffix`` in any case, not hidden or underscored."""
    name = file_name(path)
    return (F.lower(name).endswith(suffix.lower())
            & ~name.startswith("_") & ~name.startswith("."))


def scan_track_files(files: DataFrame, suffix: str = ".h5") -> DataFrame:
    """Non-empty qualifying files at any depth: ``(path, length, modification_time)``.

    Only the listing columns are selected, so a Parquet listing is read without
    its ``content`` column.
    """
    return (files.where(qualifies("path", suffix) & (F.col("length") > 0))
            .select("path", "length", "modification_time"))


def _case_free_glob(suffix: str) -> str:
    return "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)


def list_corpus(spark: SparkSession, root: str, suffix: str = ".h5") -> DataFrame:
    """Read every file under ``root`` whose name ends in ``suffix`` (any case).

    Spark's file index lists the tree in parallel and already skips names that
    start with '_' or '.'.  The result has the listing-table columns.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", _case_free_glob(suffix))
            .load(root)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def stream_corpus(spark: SparkSession, root: str, suffix: str = ".h5",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The same listing as a stream: each new file under ``root`` arrives once."""
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE)
              .option("pathGlobFilter", _case_free_glob(suffix)))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(root)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))
