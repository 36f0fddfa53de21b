"""From raw documents to training tokens: filter, deduplicate, mask, mix, tokenize.

Each stage takes (spark, docs, folder) and returns what the next one gets.  ``run`` writes every stage's
result as a table and goes on from there, so a stopped run loses at most one stage's work in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.personal_data import mask_personal_data
from cadenza.llm.quality import keep_good
from cadenza.llm.similar_texts import keep_one_of_each
from cadenza.llm.source_mix import mix_sources, tempered_weights
from cadenza.llm.word_bpe import tokenize
from cadenza.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules pass."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80% alike)."""
    return keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source's share follows the root of its size, shuffled."""
    return mix_sources(docs, tempered_weights(docs))


def tokenized_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    return tokenize(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("source mixture", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the tokenized mixture."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
