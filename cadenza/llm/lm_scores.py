"""Score texts by cross-entropy difference between two n-gram language models.

The target model is counted over texts known to be good, the background model over all texts.  Both are
bigram models over one vocabulary of hashed word classes with matched additive smoothing, so their losses
can be subtracted word by word.  A text's score is its mean loss under the target model minus that under the
background model: the lower, the more it reads like the target.  A text's own words are taken out of the
counts first, so no text is judged by a model that has seen it.

The models are as large as the corpus makes them and are never in one place.  Each chunk of texts sends its
distinct n-grams with their counts, dealt by ranges of hashes; the sums return to the chunks in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.textio import read_table, text_chunks, word_prints
from cadenza.operators.joins import keys_for_join

#: The vocabulary has two to this number of word classes in a small corpus, and one class for so many bytes in a larger one.
CLASS_BITS, CLASS_BYTES = 20, 512
#: What smoothing adds to the background's count of every possible bigram.
ADDED = 0.5
#: Bytes of text whose n-grams one range of hashes holds, about.
RANGE_BYTES = 16_000_000

_ROWS = "range long, block long, grams binary, counts binary, wanted binary"


def class_bits(size: int) -> int:
    """The number of bits of a word's class in a corpus of ``size`` bytes; with two of them, a code has 63 bits at most."""
    return min(31, max(CLASS_BITS, math.ceil(math.log2(max(size, 1) / CLASS_BYTES))))


def ngrams(texts: list[str | None], bits: int = CLASS_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Code and text of the bigram that ends at each word, then of the context of each word.

    A bigram's code is odd and holds the classes of both words; a context's is even.  The first word of a text
    follows a class 0 that stands for the beginning.
    """
    words, text = word_prints(texts)
    word = words >> np.uint64(64 - bits)
    before = np.concatenate([word[:0], [np.uint64(0)], word[:-1]])[:len(word)]
    before[np.diff(text, prepend=-1) != 0] = 0
    context = before << np.uint64(bits + 1)
    return np.concatenate([context | word << np.uint64(1) | np.uint64(1), context]), np.concatenate([text, text])


def scattered(codes: np.ndarray, bits: int) -> np.ndarray:
    """Codes of ``bits`` bits spread evenly over all numbers of as many bits; different codes stay different."""
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        codes = codes * np.uint64(factor) & np.uint64((1 << bits) - 1)
        codes = codes ^ codes >> np.uint64(bits // 2)
    return codes


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers as all their first bytes, all their second bytes and so on: small ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["range", "block", "grams", "counts", "wanted"])


def count_ngrams(texts: DataFrame, ranges: int, bits: int) -> DataFrame:
    """For each chunk of ``texts``, how often its n-grams occur in the texts of other chunks and in those of the target.

    ``texts`` has ``doc_id``, ``text`` and ``target``.  Of a chunk (``block``), the row with a negative ``range``
    says which texts hold which n-gram; the others have the counts, in order of ``range`` and hash.
    """
    shift = np.uint64(2 * bits + 1 - math.ceil(math.log2(max(ranges, 2))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, chunk in enumerate(text_chunks(batches)):
            codes, text = ngrams(chunk.column("text").to_pylist(), bits)
            target = chunk.column("target").to_numpy(zero_copy_only=False).astype(np.int64)
            codes, place = np.unique(codes, return_inverse=True)
            hashes = scattered(codes, 2 * bits + 1)
            order = np.argsort(hashes)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            pairs, times = np.unique(rank[place] << 16 | text, return_counts=True)
            gram, text = pairs >> 16, pairs & 0xFFFF
            counts = np.bincount(gram, times, len(codes))
            wanted = np.bincount(gram, times * target[text], len(codes))
            own = {"doc_id": chunk.column("doc_id").to_pylist(), "target": target, "text": text.astype(np.uint16), "times": times.astype(np.uint32),
                   "holders": np.bincount(gram, minlength=len(codes)).astype(np.uint16), "is_bigram": np.packbits((codes[order] & np.uint64(1)).astype(bool))}
            sink = pa.BufferOutputStream()
            packed = pa.RecordBatch.from_arrays([pa.array([x]) for x in own.values()], list(own))
            with pa.ipc.new_stream(sink, packed.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(packed)
            rows = [(-1 - (task + k), task + k, sink.getvalue().to_pybytes(), None, None)]
            hashes = hashes[order]
            part = (hashes >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(part)]):
                rows.append((int(part[a]), task + k, _pack(np.diff(hashes[a:b], prepend=np.uint64(0))), _pack(counts[a:b]), _pack(wanted[a:b])))
            yield _table(rows)

    def add(rows: pa.Table) -> pa.Table:
        if rows.column("range")[0].as_py() < 0:
            return rows
        hashes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in rows.column("grams").to_pylist()]
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        cuts = np.cumsum([len(x) for x in hashes])[:-1]
        sums = []
        for own in (np.concatenate([_unpack(x) for x in rows.column(c).to_pylist()]) for c in ("counts", "wanted")):
            # Without its own count, a chunk gets zeros for the many n-grams that no other has; they take no room.
            sums.append(np.split(np.bincount(place, own)[place] - own, cuts))
        return pa.Table.from_batches([_table([
            (part, block, None, _pack(n), _pack(m))
            for part, block, n, m in zip(rows.column("range").to_pylist(), rows.column("block").to_pylist(), *sums)])])

    return texts.select("doc_id", "text", "target").mapInArrow(send, _ROWS).groupBy("range").applyInArrow(add, _ROWS)


def score_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``lm_score`` (mean loss difference a word) and ``lm_tokens`` (words) of every row of ``docs``.

    The target model learns from the rows whose ``doc_id`` is in ``target``, the background model from all.  Null
    and empty texts have no words and score 0.  Repeated rows each keep their row.  Without a target, its model is
    uniform.  Other columns are left out.  ``docs`` should come from a table, so that a repeated task finds the
    same rows.
    """
    # Up to a checked number, the ids go to the texts; only beyond it are texts shuffled to meet them.
    wanted_ids = keys_for_join(target.select(F.col("doc_id").alias("wanted_id")).distinct())

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(wanted_ids, rows["doc_id"] == F.col("wanted_id"), "left").withColumn("target", F.col("wanted_id").isNotNull())

    # Only ids and sizes are joined for the totals.
    sizes = docs.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    total, wanted = marked(sizes).agg(F.sum("size"), F.sum(F.when(F.col("target"), F.col("size")))).first()
    texts = marked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    share = max((wanted or 0) / max(total or 0, 1), 1e-9)
    bits = class_bits(total or 0)
    ranges = max((total or 0) // RANGE_BYTES, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range")
        own = {k: v[0].values.to_numpy(zero_copy_only=False) for k, v in zip(*(lambda t: (t.column_names, t.columns))(
            pa.ipc.open_stream(rows.column("grams")[0].as_py()).read_all()))}
        text, times, holders = own["text"], own["times"].astype(float), own["holders"]
        gram = np.repeat(np.arange(len(holders)), holders)
        counts, wanted = ((np.concatenate([np.zeros(0), *map(_unpack, rows.column(c).to_pylist()[1:])]) + np.bincount(gram, here, len(holders)))[gram]
                          for c, here in (("counts", times), ("wanted", times * own["target"][text])))
        is_bigram = np.repeat(np.unpackbits(own["is_bigram"], count=len(holders)).astype(bool), holders)
        # Both models add in proportion to their size; a context has as many possible bigrams as there are classes.
        added = np.where(is_bigram, ADDED, ADDED * 2 ** bits)
        gain = np.log(wanted - times * own["target"][text] + share * added) - np.log(counts - times + added)
        n = len(own["doc_id"])
        words = np.bincount(text, times * is_bigram, n)
        loss = np.bincount(text, times * np.where(is_bigram, -gain, gain), n) / np.maximum(words, 1)
        return pa.table({"doc_id": pa.array(own["doc_id"], pa.int64(), from_pandas=True), "lm_score": loss, "lm_tokens": words.astype(np.int64)})

    return count_ngrams(texts, ranges, bits).groupBy("block").applyInArrow(score, "doc_id long, lm_score double, lm_tokens long")


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by how much more it reads like documents judged good than like all documents."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return score_texts(read_table(spark, folder, "documents"), good)
