"""Writers for exports and catalogue tables.

Every writer produces a folder of part files written by the executors in
parallel; nothing is funnelled through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import format_line


def write_delimited(df: DataFrame, cols: Sequence[str], path: str, sep: str = ",",
                    mode: str = "errorifexists") -> None:
    """Headerless, unquoted lines with LF ends: the values of ``cols`` joined by ``sep``.

    A null becomes an empty field, so every line has len(cols) - 1 separators
    outside the values themselves.
    """
    df.select(format_line(cols, sep).alias("value")).write.mode(mode).text(path)


def write_excel_csv(df: DataFrame, cols: Sequence[str], path: str, order_by: str | None = None,
                    mode: str = "errorifexists") -> None:
    """Headerless spreadsheet-style CSV: quotes only where needed, doubled inner quotes, CRLF.

    With ``order_by`` the (small, already ranked) result is written as one
    ordered part file.
    """
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.when(text.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    if order_by:
        df = df.orderBy(order_by).coalesce(1)
    lines = df.select(F.concat_ws(",", *map(field, cols)).alias("value"))
    lines.write.mode(mode).option("lineSep", "\r\n").text(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Used when one result feeds several outputs (a returned table and an
    export), so that it is computed once instead of once per output.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned (null keys get their own partition).

    With ``cluster_by``, rows are first range-partitioned on the partition
    columns followed by ``cluster_by``.  Each task then holds one or a few
    partition values, so the table gets about one file per task instead of
    one per task and value, while a value with very many rows (a hot year) is
    still split over many tasks by the trailing columns.
    """
    if partition_by and cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame | dict[str, DataFrame], table: str) -> int:
    """Write ``df`` as the next version of a versioned table and publish it.

    The rows go to ``<table>/version=<k>``; only after that write has committed
    is ``k`` appended to the table's commit log ``<table>/_commits``.  Readers
    (:func:`read_latest_version`) open the highest committed version, so they
    see either the old table or the new one, never a half-written mix.  A
    stopped write leaves an unpublished folder that the next write replaces.

    Several named tables are published together: one record commits them all.
    """
    root = table.rstrip("/")
    parts = df if isinstance(df, dict) else {"": df}
    spark = next(iter(parts.values())).sparkSession
    version = (_latest_committed(spark, root) or 0) + 1
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{root}/version={version}/{name}".rstrip("/"))
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{root}/_commits")
    return version


def _latest_committed(spark, root: str) -> int | None:
    try:
        row = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).first()
    except Exception as exc:  # a table without commits yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0]


def read_latest_version(spark, table: str, name: str = "") -> DataFrame:
    """The highest committed version of a versioned table, or of one of several published together."""
    root = table.rstrip("/")
    version = _latest_committed(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version in {root}")
    return spark.read.parquet(f"{root}/version={version}/{name}".rstrip("/"))
