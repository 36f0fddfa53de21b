"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over its share of the
documents.  A document's number of copies is a Poisson number with that mean, got by inverting the
distribution at a point that a seeded hash of the document gives.  No state is shared between
tasks, repeated runs give the same mixture, and a source of any size is spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cadenza.llm.textio import read_table


@F.pandas_udf(StructType([StructField("least", LongType()), StructField("steps", ArrayType(DoubleType()))]))
def poisson_steps(rates: pd.Series) -> pd.DataFrame:
    """The distribution function of each rate, from ``least`` copies on, as far as doubles tell it from 0 and 1."""
    rows = []
    for rate in rates:
        rate = max(float(rate or 0), 0.0)
        reach = 12 * np.sqrt(rate) + 30
        low = max(0, int(rate - reach))
        k = np.arange(low, int(rate + reach) + 1)
        if rate == 0:
            rows.append((0, [1.0]))
            continue
        logs = np.concatenate([[0.0], np.cumsum(np.log(rate / k[1:]))])
        mass = np.exp(logs - logs.max())
        rows.append((low, np.cumsum(mass / mass.sum())[:-1].tolist()))
    return pd.DataFrame(rows, columns=["least", "steps"])


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights that grow as the source's number of documents to ``power``: 1 keeps the mix, 0 levels it."""
    return docs.groupBy("source").count().select("source", F.pow("count", F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The mean number of copies of each source's documents, for a mixture as large as ``docs``.

    Null is a source like any other.  Sources without a positive weight, or without documents,
    leave the others to fill the mixture.
    """
    counts = docs.groupBy("source").count()
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    both = counts.join(wanted, counts["source"].eqNullSafe(wanted["source"])).select(counts["source"], "count", "weight")
    total = both.agg(F.sum("weight").alias("weights"))
    rows = docs.agg(F.count(F.lit(1)).alias("rows"))
    return both.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(rows)).select(
        "source", (F.col("weight") / F.col("weights") * F.col("rows") / F.col("count")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Documents repeated to the target weights and shuffled over all partitions, with their columns as they were.

    ``weights`` has ``source`` and ``weight``.  Rows that are equal in doc_id and text are repeated alike.
    """
    steps = repetition_rates(docs, weights).select(F.col("source").alias("of_source"), poisson_steps("rate").alias("p"))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("in_source"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    point = (F.shiftrightunsigned("key", 11) + 0.5) / F.lit(2.0 ** 53)
    counted = (rows.join(steps, F.col("in_source").eqNullSafe(F.col("of_source")))
               .select("row", "key", (F.col("p.least") + F.size(F.filter("p.steps", lambda s: s < point))).cast("int").alias("copies")))
    copies = counted.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "key")
    placed = copies.select("row", F.xxhash64("key", "copy").alias("place"))
    return placed.repartition(F.col("place")).sortWithinPartitions(F.xxhash64("place", F.lit(seed))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that large sources weigh less: each source's share follows the root of its size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))
