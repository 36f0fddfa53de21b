"""Token-id files, compressed by Re-Pair grammars, with random access to every text.

Texts are written in ascending order of their ids.  Each row of the table is a block of whole texts: the
pairs of ids that occur often in the block become rules, again and again, and the texts are stored as the
shorter sequence that is left.  A row holds

- ``shard``, ``block``: its place in the order of all texts;
- ``doc_ids``, ``n_tokens``: the texts in it and their lengths in ids, end ids included;
- ``rules``: pairs of little-endian unsigned 32-bit numbers; rule k stands for the id ``base`` + k;
- ``spans``: how many ids each rule stands for;
- ``symbols``, ``offsets``: the sequence and where in it each text begins.

A text is read by expanding its own symbols only; the lengths in ``spans`` tell which symbols hold the
ids from one position to another.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.pretokens import distinct_tokens, gather
from cadenza.llm.textio import read_table, text_chunks
from cadenza.session import fresh_dir

VOCABULARY, END_ID = "byte_bpe_50k.json", 0
#: How often a pair must occur for a rule.
LEAST = 8
SLOT_BITS = 20
#: Parts pre-tokens in a list; none holds a letter next to a digit.
BREAK = "a0"

_SCHEMA = ("shard int, block int, base long, doc_ids array<long>, n_tokens array<int>, rules binary, spans binary, "
           "symbols binary, offsets array<int>")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in such files
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {x["content"] for x in tokenizer.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items() if token not in special}


def _slot(pairs: np.ndarray) -> np.ndarray:
    return pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)


def compress(ids: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rules, their spans, the remaining sequence and each text's end in it.  No rule crosses the end of a text.

    A pair found to be rare never becomes frequent again, so after the first round only the pairs around new
    symbols, and those that had to wait, are counted.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    counted = ~last
    rules, spans = [np.zeros((0, 2), np.uint32)], np.ones(base, np.int64)
    while True:
        own = np.flatnonzero(counted)
        pairs = symbols[own].astype(np.uint64) << np.uint64(32) | symbols[own + 1]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, int)
        frequent = ordered[edges[:-1]][np.diff(edges) >= LEAST]
        if not len(frequent):
            break
        # A pair that loses its slot to another one waits for the next round.
        slots = np.full(1 << SLOT_BITS, -1, np.int32)
        slots[_slot(frequent)] = np.arange(len(frequent))
        place = slots[_slot(pairs)]
        counted[own[place < 0]] = False
        hit = np.flatnonzero((frequent[place] == pairs) & (place >= 0))
        at, place = own[hit], place[hit]
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        other = (at - np.repeat(at[run], np.diff(run, append=len(at)))) % 2 == 0  # of overlapping pairs every other one
        at, place = at[other], place[other]
        taken = np.zeros(len(frequent), bool)
        taken[place] = True
        left, right = frequent[taken] >> np.uint64(32), frequent[taken] & np.uint64(0xFFFFFFFF)
        symbols[at] = (np.cumsum(taken) - 1 + len(spans))[place]
        rules.append(np.stack([left, right], 1).astype(np.uint32))
        spans = np.append(spans, spans[left.astype(np.int64)] + spans[right.astype(np.int64)])
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last, counted = symbols[stays], last[stays], counted[stays]
        at -= np.arange(len(at))  # where the new symbols are now
        counted[at] = counted[at - 1] = True
        counted &= ~last
    return np.concatenate(rules), spans[base:], symbols, np.flatnonzero(last) + 1


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that symbols stand for.  Each distinct symbol is expanded once."""
    present = np.zeros(base + len(rules), bool)
    present[symbols] = True
    ids = np.flatnonzero(present)
    owner = np.arange(len(ids))
    while len(found := np.flatnonzero(ids >= base)):
        pair = rules[ids[found] - base].astype(np.int64)
        size = np.ones(len(ids), np.int64)
        size[found] = 2
        at = (np.cumsum(size) - size)[found]
        ids, owner = np.repeat(ids, size), np.repeat(owner, size)
        ids[at], ids[at + 1] = pair[:, 0], pair[:, 1]
    return gather(ids, np.cumsum(np.bincount(owner)), (np.cumsum(present) - 1)[symbols])[0]


def list_encoder(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    """Encodes each of many pre-tokens, parted by ``BREAK``, as one piece."""
    return tiktoken.Encoding("list of words", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary,
                             special_tokens={BREAK: max(vocabulary.values()) + 1})


def encode_words(encoder: tiktoken.Encoding, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pre-tokens, joined, and where those of each end."""
    ids = encoder.encode_to_numpy("".join([w + BREAK for w in words]), allowed_special={BREAK}, disallowed_special=())
    breaks = ids == encoder.max_token_value
    return ids[~breaks], np.flatnonzero(breaks) - np.arange(len(words))


def write_token_table(docs: DataFrame, vocabulary: dict[bytes, int], path: str) -> None:
    """Encode ``text`` of every row, end each with the end id and write the blocks in ascending order of ``doc_id``.

    Null and empty texts hold only the end id.  Repeated doc_ids each keep their place; a null doc_id comes first.
    """
    shared, base = docs.sparkSession.sparkContext.broadcast(vocabulary), max(vocabulary.values(), default=0) + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = list_encoder(shared.value)
        for k, chunk in enumerate(text_chunks(batches)):
            words, _, tokens, counts = distinct_tokens(chunk.column("text").to_pylist())
            found, ends = encode_words(encoder, words)
            tokens = np.insert(tokens, np.cumsum(counts), len(words))  # the end id follows the words' ids
            ids, length = gather(np.append(found, np.uint32(END_ID)), np.append(ends, len(found) + 1), tokens)
            text_ends = np.cumsum(length)[np.cumsum(counts + 1) - 1]
            rules, spans, symbols, symbol_ends = compress(ids, text_ends, base)
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "block": k, "base": base,
                "doc_ids": chunk.column("doc_id").to_pylist(), "n_tokens": np.diff(text_ends, prepend=0).tolist(),
                "rules": zlib.compress(rules.astype("<u4").tobytes(), 1), "spans": zlib.compress(spans.astype("<u4").tobytes(), 1),
                "symbols": zlib.compress(symbols.astype("<u4").tobytes(), 1),
                "offsets": np.concatenate([[0], symbol_ends[:-1]]).tolist(),
            }], pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("base", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("n_tokens", pa.list_(pa.int32())), ("rules", pa.binary()), ("spans", pa.binary()),
                           ("symbols", pa.binary()), ("offsets", pa.list_(pa.int32()))]))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(blocks, _SCHEMA).write.parquet(path)


def read_text(row: dict, place: int) -> np.ndarray:
    """The ids of one text of a block, without expanding the others."""
    rules, symbols = (np.frombuffer(zlib.decompress(row[x]), "<u4") for x in ("rules", "symbols"))
    offsets = [*row["offsets"], len(symbols)]
    return expand(symbols[offsets[place]:offsets[place + 1]], rules.reshape(-1, 2), row["base"])


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids_crc32`` of every text in the files."""
    table = spark.read.parquet(path)
    sizes = table.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    shards = sorted(sizes.groupBy("shard").agg(F.sum("size").alias("size")).collect())
    before = spark.createDataFrame([(s, t - n) for (s, n), t in zip(shards, accumulate(n for _, n in shards))], "shard int, before long")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("inside")).join(F.broadcast(before), "shard")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                rules, symbols = (np.frombuffer(zlib.decompress(row[x]), "<u4") for x in ("rules", "symbols"))
                raw = expand(symbols, rules.reshape(-1, 2), row["base"]).astype("<u4").tobytes()
                ends = np.cumsum(row["n_tokens"], dtype=np.int64)
                begins = ends - np.array(row["n_tokens"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array([row["block"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(row["n_tokens"], pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.int64()),
                ], ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = table.mapInArrow(texts, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files and return what the files hold of each document.

    ``tokenizers`` is the folder with the tokenizer file; by default, the one that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    path = fresh_dir(spark, "token-files")
    write_token_table(read_table(spark, folder, "documents"), vocabulary, path)
    return read_token_table(spark, path)
