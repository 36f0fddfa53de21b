"""Tables in parts, of which a change rewrites only those that it touches.

Rows are dealt to parts by the hash of their key.  Each part is a folder of files that never change.  A version
of the table is a list of folders, published by one record in the table's commit log.  A change writes new folders for
the parts it touches and lists them with the old folders of all others.  Readers see the old list or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.writers import read_latest_version, write_version


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(df: DataFrame, table: str, key: str, parts: int) -> dict[int, str]:
    """Write the rows into new folders; the folder of each part that has rows."""
    folder = f"data-{uuid.uuid4().hex[:12]}"
    rows = df.withColumn("_part", _part(key, parts)).repartition("_part")
    rows.write.partitionBy("_part").parquet(f"{table}/{folder}")
    held = df.sparkSession.read.schema("_part int").parquet(f"{table}/{folder}").select("_part").distinct().collect()
    return {r["_part"]: f"{folder}/_part={r['_part']}" for r in held}


def _publish(spark: SparkSession, table: str, folders: dict[int, str], parts: int, schema: str) -> int:
    rows = [(p, folders.get(p), parts, schema) for p in range(parts)]
    return write_version(spark.createDataFrame(rows, "part int, folder string, parts int, schema string").coalesce(1), f"{table}/_list")


def _listed(spark: SparkSession, table: str) -> tuple[dict[int, str], int, str]:
    rows = read_latest_version(spark, f"{table}/_list").collect()  # one for each part
    return {r["part"]: r["folder"] for r in rows if r["folder"]}, rows[0]["parts"], rows[0]["schema"]


def _read(spark: SparkSession, table: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{f}" for f in folders])


def create_parted(df: DataFrame, table: str, key: str, parts: int = 64) -> int:
    """Write ``df`` as a table in ``parts`` parts by ``key``; returns the version.  A part should hold some hundred MB."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return _publish(df.sparkSession, table, _write(df, table, key, parts), parts, schema)


def read_parted(spark: SparkSession, table: str) -> DataFrame:
    """The published version of a table in parts."""
    folders, _, schema = _listed(spark, table)
    return _read(spark, table, sorted(folders.values()), schema)


def change_parted(table: str, keys: DataFrame, key: str, change: Callable[[DataFrame], DataFrame]) -> int:
    """Replace the parts that hold ``keys`` by ``change`` of their rows, and publish the table; returns the version.

    Rows that ``change`` returns must belong to these parts.  One writer at a time is assumed.
    """
    spark = keys.sparkSession
    folders, parts, schema = _listed(spark, table)
    touched = {r["_part"] for r in keys.select(_part(key, parts).alias("_part")).distinct().collect()}
    old = _read(spark, table, sorted(folders[p] for p in touched if p in folders), schema)
    kept = {p: f for p, f in folders.items() if p not in touched}
    return _publish(spark, table, kept | (_write(change(old), table, key, parts) if touched else {}), parts, schema)
