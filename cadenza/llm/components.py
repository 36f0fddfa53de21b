"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the folder that all executors share and read it again, so later steps start from files."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link each node's neighbours to the least of them; ``pairs`` has ``a`` and ``b``, and each node its least below."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.withColumn("least", F.least("a", "least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is linked with) of every node that an edge (``a``, ``b``) names.

    Rounds of linking the neighbours of each node to the least one, first the larger neighbours, then the
    smaller ones, until each component is a star.  Loops and repeated edges do no harm.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = _to_least(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        now = stored(small.where("a != b").distinct(), "edges")
        new = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b").distinct())
