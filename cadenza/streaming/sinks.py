"""Idempotent micro-batch sinks and the stream runner.

Every micro-batch writes into its own ``batch=<id>`` folder with mode
``overwrite``.  When a query restarts from its checkpoint, Spark replays the
last uncommitted batch with the same id and the same input, so the replay
replaces that folder instead of adding to it: a restart neither loses nor
double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.files import ANY_AGE


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream.

    A streaming file source watches a folder or a glob; a table stored as a
    single file is watched through a glob that matches only that file.
    """
    if not path.rstrip("/").endswith(".parquet") or any(c in path for c in "*?["):
        target = path
    else:
        target = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch`` id column.

    With ``before``, only batches with a smaller id are read; the filter on
    the partition column prunes the other folders.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
    try:
        df = reader.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            if schema is None:
                raise
            return spark.createDataFrame([], T.StructType(
                list(schema.fields) + [T.StructField("batch", T.LongType())]))
        raise
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "batch") -> DataFrame:
    """Per key, the row from the newest batch (the key's current value)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", order)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything the source holds now, in micro-batches, then stop.

    Uses ``trigger(availableNow=True)``; progress is kept in ``checkpoint`` so
    a later call resumes after the last committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
