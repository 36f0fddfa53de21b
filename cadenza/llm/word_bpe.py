"""Byte-level BPE encoding that encodes every distinct word once for the whole corpus, and decoding.

Texts are split into pre-tokens.  Each block of texts keeps its pre-tokens as places in the list of
its distinct words and sends these words to the task that is in charge of their fingerprints; there, each
word is encoded once, whatever number of blocks holds it.  The ids come back to their block and are
put together by position.  Words and places travel packed and compressed, so that a text moves as
about a third of its size and no frequent word gathers more than one entry a block.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.llm.pretokens import distinct_tokens, gather
from cadenza.llm.textio import read_table, text_chunks

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Words that one encoding task remembers; more are encoded again when they return.
REMEMBERED = 1_000_000

PLACES, DOC_IDS = 0, 1
_PACKED = "slot int, block long, part int, payload binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Encodes a pre-token as one piece."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers under 2^32, each array by byte planes (the high ones are mostly 0), compressed."""
    head = np.array([len(a) for a in arrays], "<u8").tobytes()
    return zlib.compress(head + b"".join(np.ascontiguousarray(a.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for a in arrays), 1)


def unpack(payload: bytes, n: int) -> list[np.ndarray]:
    raw = np.frombuffer(zlib.decompress(payload), np.uint8)
    at, out = 8 * n, []
    for size in raw[:at].view("<u8").tolist():
        out.append(np.ascontiguousarray(raw[at:at + 4 * size].reshape(4, size).T).view("<u4").ravel())
        at += 4 * size
    return out


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], slots: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``, which has ``doc_id`` (a whole number) and ``text``.

    Null and empty texts have no ids.  Repeated rows and doc_ids each keep their row.  Other columns are
    left out.  ``docs`` should come from a table, so that a repeated task finds the same rows.
    """
    spark = docs.sparkSession
    slots = slots or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return split(batches, False)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return split(batches, True)

    def split(batches: Iterator[pa.RecordBatch], as_words: bool) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, chunk in enumerate(text_chunks(batches)):
            words, hashes, tokens, counts = distinct_tokens(chunk.column("text").to_pylist())
            slot = (hashes % np.uint64(slots)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            if not as_words:
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                yield _rows([(0, task + k, PLACES, pack(place[tokens], counts)), (0, task + k, DOC_IDS, _column_bytes(chunk.column("doc_id")))])
                continue
            rows = []
            cuts = np.flatnonzero(np.diff(slot[order], prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                own = [words[i].encode("utf-8", "surrogatepass") for i in order[a:b].tolist()]
                sizes = np.fromiter(map(len, own), "<u4", len(own))
                rows.append((int(slot[order[a]]), task + k, a, zlib.compress(np.array([len(own)], "<u4").tobytes() + sizes.tobytes() + b"".join(own), 1)))
            if rows:
                yield _rows(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = word_encoder(shared.value), {}
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            for i, part in enumerate(batch.column("part").to_pylist()):
                raw = zlib.decompress(payloads[i])
                n = int.from_bytes(raw[:4], "little")
                ends = np.cumsum(np.frombuffer(raw, "<u4", n, 4), dtype=np.int64) + 4 + 4 * n
                found = []
                for a, b in zip([4 + 4 * n, *ends[:-1].tolist()], ends.tolist()):
                    word = raw[a:b]
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        ids = known[word] = encoder.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                    found.append(ids)
                payloads[i] = pack(np.fromiter(map(len, found), np.int64, n), np.array([x for ids in found for x in ids], np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(payloads, pa.binary())], names=batch.schema.names)

    def join(words: pa.Table, own: pa.Table) -> pa.Table:
        parts, texts = (dict(zip(x.column("part").to_pylist(), x.column("payload").to_pylist())) for x in (words, own))
        places, counts = unpack(texts[PLACES], 2)
        doc_ids = pa.ipc.open_stream(texts[DOC_IDS]).read_all().column(0)
        encoded = [unpack(parts[k], 2) for k in sorted(parts)]
        ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *(x[0] for x in encoded)]), dtype=np.int64)
        ids, length = gather(np.concatenate([np.zeros(0, "<u4"), *(x[1] for x in encoded)]).astype(np.int32), ends, places.astype(np.int64))
        of_text = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return pa.table({"doc_id": doc_ids.combine_chunks(), "ids": pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(ids))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = texts.mapInArrow(words_of, _PACKED).repartition("slot").mapInArrow(encode, _PACKED)
    # Texts are split twice, as that costs less than sending their places through the words' shuffle too.
    places = texts.mapInArrow(places_of, _PACKED)
    return encoded.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(join, "doc_id long, ids array<int>")


def _column_bytes(column: pa.Array) -> bytes:
    table = pa.table({"doc_id": column})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
        ["slot", "block", "part", "payload"])


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All rows of ``encoded`` with ``bytes``, the bytes of their ``ids``, joined from the table of token bytes.

    The table has as many rows as the vocabulary, so every task holds it.  No ids give no bytes; an id that
    the vocabulary lacks is an error.  An existing column ``bytes`` gives way.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("binary")
    def token_bytes(ids: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return pd.Series([b"".join(map(token, x.tolist())) if x is not None else b"" for x in ids], dtype=object)

    return encoded.withColumn("bytes", token_bytes("ids"))


@F.pandas_udf(StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of the ids as little-endian unsigned 32-bit numbers."""
    from hashlib import sha256
    return pd.Series([sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], dtype=object)


def tokenize(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Ids and digests of every row of ``docs``: doc_id, ids, n_tokens, ids_sha256 and decoded_sha256.

    ``tokenizers`` is the folder that holds the rank file; by default, the one that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          ids_digest("ids").alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return tokenize(read_table(spark, folder, "documents")).drop("ids")
