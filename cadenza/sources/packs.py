"""Many small track files packed into few large files.

A pack is one Parquet file that holds the path, modification time, bytes and digest of its track files.  Packs are
planned from the listing alone.  Files are laid end to end, and those that start within one half of a pack's size
belong together; as each is at most the other half, they never exceed the size.  Larger files get a pack each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import keys_for_join
from cadenza.sources.files import qualifies
from cadenza.sources.writers import stored

PACK_BYTES = 128 * 1024 * 1024
#: Groups in which files are laid out at the same time.
GROUPS = 1024

_PACKED = "path string, modification_time timestamp, content binary, sha256 string, pack long"


def pack_numbers(listing: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``path, pack`` for every file of a listing with ``path`` (unique) and ``length``.

    The files of a pack hold at most ``pack_bytes`` together, or it is a single file.  There are at most
    ``1 + 2 * total / pack_bytes`` packs.  Numbers of packs may have gaps.
    """
    half = pack_bytes // 2
    large = F.col("length") > half
    files = listing.select("path", F.pmod(F.xxhash64("path"), F.lit(GROUPS)).alias("group"), large.alias("large"),
                           F.when(large, 0).otherwise(F.col("length")).alias("small"))
    singles = F.col("large").cast("long")
    totals = files.groupBy("group").agg(F.sum("small").alias("bytes"), F.sum(singles).alias("singles"))
    groups = Window.orderBy("group")  # over one row for each group
    starts = totals.select("group", (F.sum("bytes").over(groups) - F.col("bytes")).alias("start"),
                           (F.sum("singles").over(groups) - F.col("singles")).alias("first_single"))
    own = Window.partitionBy("group").orderBy("path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (files.withColumn("at", F.sum("small").over(own) - F.col("small")).withColumn("single", F.sum(singles).over(own) - singles)
              .join(F.broadcast(starts), "group"))
    # Shared packs have even numbers, single files odd ones.
    shared = F.floor((F.col("start") + F.col("at")) / half) * 2
    return placed.select("path", F.when(F.col("large"), (F.col("first_single") + F.col("single")) * 2 + 1).otherwise(shared).cast("long").alias("pack"))


def write_packs(files: DataFrame, folder: str, pack_bytes: int = PACK_BYTES) -> int:
    """Pack all track files, empty and undecodable ones included, into ``folder``; returns their number.

    Each pack has a task of its own, which thus never sorts more than one pack's bytes.
    """
    chosen = files.where(qualifies())
    plan = stored(pack_numbers(chosen.select("path", "length"), pack_bytes), f"{folder}/plan")
    single, number = F.col("pack") % 2 == 1, F.shiftright("pack", 1)
    size = plan.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.max(F.when(~single, number)) + 1, F.lit(0)).alias("shared"),
                    F.count_if(single).alias("singles")).first()
    task = F.when(single, size["shared"] + number).otherwise(number).cast("int")
    (chosen.select("path", "modification_time", "content", F.sha2("content", 256).alias("sha256")).join(keys_for_join(plan), "path")
     .repartitionById(max(size["shared"] + size["singles"], 1), task).write.partitionBy("pack").option("maxRecordsPerFile", 0).parquet(f"{folder}/packs"))
    return size["files"]


def read_packs(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modification_time, content, sha256, pack`` of every packed file."""
    return spark.read.schema(_PACKED).parquet(f"{folder}/packs")


def checked_index(spark: SparkSession, folder: str, files: int) -> DataFrame:
    """``path, modification_time, length, sha256, pack`` of all packed files, from their bytes as read back.

    Raises ValueError if a file's bytes don't match the digest taken before packing, or if there aren't ``files`` files.
    """
    digest = F.sha2("content", 256)
    index = stored(read_packs(spark, folder).select("path", "modification_time", F.octet_length("content").cast("long").alias("length"),
                                                    digest.alias("sha256"), "pack", (digest == F.col("sha256")).alias("intact")), f"{folder}/index")
    found = index.agg(F.count(F.lit(1)).alias("files"), F.count_if("intact").alias("intact")).first()
    if not found["files"] == found["intact"] == files:
        raise ValueError(f"{files} files were packed; {found['files']} were read back, {found['intact']} of them unchanged")
    return index.drop("intact")
