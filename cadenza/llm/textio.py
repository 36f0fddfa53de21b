"""Helpers that the text operators share: table access, bounded chunks of text, byte fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that one numpy step inside a task works on; a longer single text is a step of its own.
CHUNK_BYTES = 4_000_000
#: Texts in a chunk at most, so that a place in it fits into 16 bits.
CHUNK_ROWS = 60_000

_LOWER = bytes(range(256)).lower()
_SOLID = bytes(code not in b" \t\n\r\x0b\x0c" for code in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES,
                column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes of text; no text is split or left out."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit + np.arange(len(sizes)) // CHUNK_ROWS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def spread(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed, well mixed odd 64-bit factors: the same on every machine and in every run."""
    x = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit fingerprints so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def piece_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each piece ``codes[starts[i]:starts[i + 1]]`` (the last one runs to the end)."""
    found = [np.zeros(0, np.uint64)]
    steps = np.unique(np.searchsorted(starts, np.arange(0, len(codes), 1 << 18))) if len(starts) else []
    for a, b in zip([0, *steps], [*steps, len(starts)]):
        if a == b:
            continue
        own, first = codes[starts[a]:starts[b] if b < len(starts) else len(codes)], starts[a:b] - starts[a]
        lengths = np.diff(first, append=len(own))
        place = np.arange(len(own)) - np.repeat(first, lengths)
        found.append(mix(np.add.reduceat((own + np.uint64(1)) * spread(int(lengths.max()))[place], first)))
    return np.concatenate(found)


def word_prints(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and text of every word; words are parted by ASCII white space, A-Z count as a-z."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    # Tables applied to bytes, and places counted by word, keep a chunk of text from growing to many times its size.
    joined = b" ".join([*raw, b""]).translate(_LOWER)
    codes, solid = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_SOLID), bool)
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    begins, lengths = edges[::2], edges[1::2] - edges[::2]
    return piece_hashes(codes[solid], np.cumsum(lengths) - lengths), np.searchsorted(np.cumsum(sizes), begins, side="right")
