"""Toxicity scores from subword-bag embeddings.

Each word counts as the bag of its character n-grams, each n-gram has an embedding, and the mean
embedding of a passage goes through a linear softmax.  Embeddings and softmax are trained together.
Words never seen in training, such as misspelt insults, share n-grams with known ones.

A few words can make a long text toxic, and in a mean over the whole text they would be lost.  So a text is
read in passages of a few words and scores as its worst one; in training, each text teaches through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.textio import read_table, text_chunks
from cadenza.session import fresh_dir

SIZES, BUCKET_BITS, WIDTH = (4, 5, 6), 20, 8
#: Bytes of a passage.
PASSAGE = 25
#: Texts that an n-gram must occur in to be learnt, and the damping of first steps.
MIN_TEXTS, CAUTION = 3, 1e-6
#: Bytes of labelled text that training reads at most; texts are taken in the order of a hash.
TRAIN_BYTES = 12_000_000


def _fold() -> np.ndarray:
    """Bytes with A-Z lower-cased and everything but letters turned into white space."""
    table = np.full(256, 32, np.uint64)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


FOLD = _fold()


def subwords(texts: list[str | None]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram size the bucket and passage of every n-gram; and the text of each passage.

    Every text has at least one passage, an empty text an empty one.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    c = FOLD[np.frombuffer(b" " + b" ".join(raw) + b" " * max(SIZES), np.uint8)]
    n = int(sizes.sum())
    per_text = -(-sizes // PASSAGE)
    first = np.cumsum(per_text) - per_text
    starts = np.cumsum(sizes) - sizes
    passage = np.repeat(first, sizes) + (np.arange(n) - np.repeat(starts, sizes)) // PASSAGE
    found = []
    code, inside = c[:n], np.ones(n, bool)
    for k in range(1, max(SIZES)):
        if k > 1:
            inside = inside & (c[k - 1:n + k - 1] != 32)
        code = code * np.uint64(0x100000001B3) + c[k:n + k]
        if k + 1 in SIZES:
            bucket = ((code + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            found.append((bucket[inside].astype(np.int32), passage[inside]))
    return found, np.repeat(np.arange(len(raw)), per_text)


def worst_passages(value: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The passage with the highest value of each text."""
    order = np.lexsort((-value, text))
    return order[np.flatnonzero(np.diff(text[order], prepend=-1))]


class SubwordModel:
    """Embeddings of n-grams and a softmax over their mean; n-grams that training didn't see weigh nothing."""

    def __init__(self, seed: int = 0):
        self.embedding = np.zeros((1 << BUCKET_BITS, WIDTH), np.float32)
        self.softmax = np.random.default_rng(seed).normal(0, 1, (WIDTH, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def weights(self) -> np.ndarray:
        """What each n-gram adds to the log odds of the label 1."""
        return self.embedding @ (self.softmax[:, 1] - self.softmax[:, 0])

    def fit(self, texts: list[str | None], labels: np.ndarray, rounds: int = 12, batch: int = 128, rate: float = 1.0) -> SubwordModel:
        """Adagrad on the softmax loss, both labels weighing the same.

        The first rounds learn from all passages of a text, the later ones from its worst passage.
        N-grams of fewer than ``MIN_TEXTS`` texts are left out, as they would only be learnt by heart.
        """
        if not len(labels) or labels.min() == labels.max():
            if len(labels):
                self.bias[int(labels[0])] = 3.0
            return self
        buckets, passages, shares, text, passages_so_far = [], [], [], [], 0
        seen_in, low = np.zeros(1 << BUCKET_BITS, np.int32), (1 << BUCKET_BITS) - 1
        for k in range(0, len(texts), 100):
            found, own = subwords(texts[k:k + 100])
            bucket, of = (np.concatenate(x) for x in zip(*found))
            length = np.bincount(of, minlength=len(own))
            key, times = np.unique(of.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
            bucket, of = key & low, key >> BUCKET_BITS
            seen_in += np.bincount(np.unique(own[of] << BUCKET_BITS | bucket) & low, minlength=1 << BUCKET_BITS).astype(np.int32)
            buckets.append(bucket.astype(np.int32))
            passages.append((of + passages_so_far).astype(np.int32))
            shares.append((times / length[of]).astype(np.float32))
            text.append(own + k)
            passages_so_far += len(own)
        text = np.concatenate(text)
        usual = [seen_in[x] >= MIN_TEXTS for x in buckets]
        kept = []
        for own in (buckets, passages, shares):
            kept.append(np.concatenate([x[u] for x, u in zip(own, usual)]))
            own.clear()
        bucket, of, share = kept
        edges = np.searchsorted(of, np.arange(len(text) + 1, dtype=np.int32))
        prior = np.bincount(labels, minlength=2) / len(labels)
        seen, seen_out = np.full(1 << BUCKET_BITS, CAUTION, np.float32), CAUTION
        rng = np.random.default_rng(1)
        for k in range(rounds):
            weights, value = self.weights(), np.zeros(len(text))
            for a in range(0, len(text), 50_000):  # in slices, as the sums need wider numbers
                b = min(a + 50_000, len(text))
                own = slice(edges[a], edges[b])
                value[a:b] = np.bincount(of[own] - a, weights[bucket[own]] * share[own], b - a)
            chosen = worst_passages(value if k >= rounds // 4 else rng.random(len(text)), text)
            for rows in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // batch)):
                low, high = edges[chosen[rows]], edges[chosen[rows] + 1]
                size = high - low
                at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                grams, row, part = bucket[at], np.repeat(np.arange(len(rows)), size), share[at]
                vectors = self.embedding[grams] * part[:, None]
                mean = np.stack([np.bincount(row, vectors[:, j], len(rows)) for j in range(WIDTH)], 1)
                z = mean @ self.softmax + self.bias
                p = np.exp(z - z.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                y = labels[text[chosen[rows]]]
                p[np.arange(len(y)), y] -= 1
                p *= (0.5 / prior[y])[:, None] / len(rows)
                back = p @ self.softmax.T
                touched, place = np.unique(grams, return_inverse=True)
                step = np.stack([np.bincount(place, back[row, j] * part, len(touched)) for j in range(WIDTH)], 1)
                seen[touched] += (step ** 2).mean(1)
                self.embedding[touched] -= rate * step / np.sqrt(seen[touched])[:, None]
                out = mean.T @ p
                seen_out += float((out ** 2).mean() + (p.sum(0) ** 2).mean())
                self.softmax -= 0.05 * out / np.sqrt(seen_out)
                self.bias -= 0.05 * p.sum(0) / np.sqrt(seen_out)
        return self


def text_scores(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability that the worst passage of each text is toxic."""
    found, text = subwords(texts)
    total, size = np.zeros(len(text)), np.zeros(len(text))
    for bucket, of in found:
        total += np.bincount(of, weights[bucket], len(text))
        size += np.bincount(of, minlength=len(text))
    value = total / np.maximum(size, 1) + bias
    return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(value, np.flatnonzero(np.diff(text, prepend=-1))), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, train_bytes: int = TRAIN_BYTES) -> SubwordModel:
    """Fit on the ``text`` of ``docs`` and the ``label`` (0 or 1) that ``labels`` has for its ``doc_id``.

    Training reads a bounded sample: whole texts in hash order up to ``train_bytes``.  The sample's share is set from the
    total size, so every labelled text is as likely to be in it.  Copies of a text with the same label count once: they
    would all be drawn together, beyond the bound.  Labels meet fingerprints and lengths only; texts are fetched for the
    sample alone.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("print"), F.octet_length("text").alias("size"))
    path = fresh_dir(docs.sparkSession, "labelled-texts")
    (texts.join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")), "doc_id")
     .groupBy("print", "label").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size")).write.parquet(path))
    known = docs.sparkSession.read.parquet(path)
    total = known.agg(F.sum("size")).first()[0] or 0
    share = F.pmod("print", F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, train_bytes / max(total, 1))))
    # Bounded by the sample's bytes.
    sample = docs.join(F.broadcast(known.where(share).select("doc_id", "label")), "doc_id").select("text", "label").toPandas()
    sample = sample.sort_values(["text", "label"])
    return SubwordModel().fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """All rows of ``docs`` with ``toxicity``, the probability (0 to 1) that the worst passage is toxic.

    Null, empty and letterless texts score as the model's bias says of no evidence.  An existing column
    ``toxicity`` gives way.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.weights().astype(np.float32), float(model.bias[1] - model.bias[0])))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = known.value
        for texts in batches:
            column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
            parts = [np.zeros(0)]
            for chunk in text_chunks(iter([column]), 1_000_000):
                parts.append(text_scores(chunk.column("text").to_pylist(), weights, bias))
            yield pd.Series(np.concatenate(parts))

    return docs.withColumn("toxicity", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
