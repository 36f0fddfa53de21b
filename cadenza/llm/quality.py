"""Quality filter by weak supervision.

Simple rules vote on each text (good, bad, or abstain).  How often each rule is right isn't known;
expectation-maximisation estimates it from how the rules agree over all texts, and a text stays if
the probability that it is good, given its votes, reaches one half.  Only the counts of the
different vote patterns (at most 3 to the number of rules) leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cadenza.llm.textio import read_table

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\r\x0b\x0c"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lone_marks")
MEASURES = StructType([StructField(x, LongType()) for x in COUNTS] + [StructField("letter_share", DoubleType())])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= found
    return int(covered.sum())


def measure(text: str | None) -> tuple:
    """The figures that the rules look at; a null text counts as an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    solid = len(raw) - sum(map(raw.count, WHITE.encode()))
    letters = len(raw) - len(raw.translate(None, _LETTERS))
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(len(w) == 1 and not w.isalnum() for w in words), letters / solid if solid else 0.0)


@F.arrow_udf(MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    kind = pa.struct([*((x, pa.int64()) for x in COUNTS), ("letter_share", pa.float64())])
    # One text at a time becomes a string, as a whole batch of them would double the memory of the task.
    return pa.array([dict(zip(MEASURES.names, measure(x.as_py()))) for x in texts], kind)


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, -1)
    return F.coalesce((vote if good is None else vote.when(good, 1)).otherwise(0), F.lit(0))


def rule_votes(m: Column) -> dict[str, Column]:
    """-1 (bad), 1 (good) or 0 (abstains) of every rule, from a column of measures."""
    words = F.greatest(m["n_words"], F.lit(1))
    length = m["word_chars"] / words
    return {
        "few_symbols": _vote(m["n_symbols"] > 0.1 * words, m["n_symbols"] < 0.02 * words),
        "mostly_letters": _vote(m["letter_share"] < 0.8, m["letter_share"] > 0.9),
        "few_lone_marks": _vote(m["n_lone_marks"] > 0.1 * words),
        "usual_word_length": _vote((length < 3) | (length > 12)),
        "few_repeated_lines": _vote(m["n_dup_lines"] > 0.3 * m["n_lines"]),
        "few_repeated_words": _vote(m["n_repeat_words"] > 0.4 * words),
    }


def fit_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good texts and each rule's accuracy, by expectation-maximisation over vote patterns.

    ``votes`` has a row of -1, 0 and 1 for each pattern, ``counts`` how many texts show it.  The
    start trusts every rule alike; accuracies stay between 0.6 and 0.99, so no rule is turned around.
    """
    share, accuracy = 0.8, np.full(votes.shape[1], 0.8)
    if not counts.sum():
        return share, accuracy
    for _ in range(rounds):
        good = posterior(votes, share, accuracy)
        right = (counts[:, None] * (np.where(votes > 0, good[:, None], 0) + np.where(votes < 0, 1 - good[:, None], 0))).sum(0)
        cast = (counts[:, None] * (votes != 0)).sum(0)
        new = np.clip((right + 0.8 * 10) / (cast + 10), 0.6, 0.99)
        share = float(np.clip((counts * good).sum() / counts.sum(), 0.05, 0.95))
        if np.abs(new - accuracy).max() < 1e-6:
            return share, new
        accuracy = new
    return share, accuracy


def posterior(votes: np.ndarray, share: float, accuracy: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(math.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy)))))


def fit_rules(docs: DataFrame) -> tuple[float, dict[str, float]]:
    """Estimate the share of good texts and the rules' accuracies over all texts of ``docs``."""
    votes = rule_votes(F.col("m"))
    # Failed texts are left out at the end: Spark would move a filter below the measuring and measure twice.
    patterns = (docs.select(text_measures("text").alias("m"))
                .groupBy(base_failed(F.col("m")).alias("failed"), *(v.alias(k) for k, v in votes.items())).count().toPandas())
    patterns = patterns[~patterns["failed"].astype(bool)]
    share, accuracy = fit_accuracies(patterns[list(votes)].to_numpy(float), patterns["count"].to_numpy(float))
    return share, dict(zip(votes, accuracy.tolist()))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def judge_quality(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a struct ``quality``: the measures, ``base_failed``, ``probability`` and ``kept``.

    Texts under 50 words, null and empty ones among them, and texts of which over half is repeated
    word windows fail outright.  Repeated rows are judged alike; an existing column ``quality`` gives way.
    """
    share, accuracy = fit_rules(docs)
    m = F.col("quality")
    log_odds = F.lit(math.log(share / (1 - share)))
    for name, vote in rule_votes(m).items():
        log_odds = log_odds + vote * F.lit(math.log(accuracy[name] / (1 - accuracy[name])))
    probability = 1 / (1 + F.exp(-log_odds))
    judged = docs.withColumn("quality", text_measures("text"))
    return judged.withColumn("quality", F.struct(
        "quality.*", base_failed(m).alias("base_failed"), probability.alias("probability"),
        (~base_failed(m) & (probability >= 0.5)).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they were."""
    return judge_quality(docs.select(F.struct("*").alias("row"), "text")).where("quality.kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, outright failures and the verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.probability")
