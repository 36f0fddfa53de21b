"""Groups of near-duplicate texts: an exact Jaccard join of their sets of word n-grams.

Two texts are linked if their sets of n-grams (shingles) are similar enough; a group is all that links reach.

1. Shingles are counted over all texts.  Those of one text alone can't match, so a text that holds too many
   of them has no partner, and most texts leave here.
2. Equal sets become one.
3. Shingles are ordered by frequency, rare ones first.  Similar sets share a given number of shingles near
   the beginning, in a prefix.  Rare shingles of the prefix are index keys by themselves.  For frequent ones
   the prefix is extended until similar sets must share two of one class in it, and pairs of a class are the keys.
4. Sets that share keys form families, and within a family the sets are compared exactly.  Only the links that
   join parts not yet joined are kept, never all pairs.  A large family is first compared with a few of its own
   sets.  That joins most copies of one text, and only sets outside the largest group then meet all others, block by block.

Shingles are 48-bit fingerprints, sent packed: all of a chunk of texts for one range of fingerprints is one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.components import components, stored
from cadenza.llm.textio import mix, read_table, spread, text_chunks, word_prints

#: Bytes of text whose shingles one group of the count holds, about.
RANGE_BYTES = 16_000_000
#: Texts that a rare shingle occurs in at most.
RARE = 16
#: Sets in a block of a family, and sets that all of a larger family are first compared with.
BLOCK, SAMPLES = 500, 16

_BITS, _SHARED = 48, 0xFFFF
_LOW = np.uint64((1 << _BITS) - 1)


def shingles(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and 48-bit fingerprint of each distinct shingle, in this order.

    Words are parted by ASCII white space, A-Z count as a-z.  A text of fewer than ``n`` words has its whole
    sequence as its only shingle; one without words has none.
    """
    words, text = word_prints(texts)
    factors, count = spread(n, 7), np.bincount(text, minlength=len(texts))
    whole = max(len(words) - n + 1, 0)
    hashes = sum((words[k:whole + k] * factors[k] for k in range(n)), np.zeros(whole, np.uint64))
    inside = text[:whole] == text[n - 1:whole + n - 1]
    short = (count[text] < n) if len(text) else np.zeros(0, bool)
    texts_of_short, first = np.unique(text[short], return_index=True)
    place = np.flatnonzero(short)
    alone = words[short] * factors[place - place[first][np.searchsorted(texts_of_short, text[short])]] if len(place) else words[:0]
    alone = np.add.reduceat(alone, first) + count[texts_of_short].astype(np.uint64) if len(first) else alone
    of = np.concatenate([text[:whole][inside], texts_of_short]).astype(np.uint64)
    both = np.unique(of << np.uint64(_BITS) | mix(np.concatenate([hashes[inside], alone])) & _LOW)
    return (both >> np.uint64(_BITS)).astype(np.int64), both & _LOW


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


_PACKED = {"range": pa.int64(), "block": pa.int64(), "tokens": pa.binary(), "texts": pa.binary(), "more": pa.binary()}
_SETS = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "print": pa.binary(), "tokens": pa.list_(pa.int64())}


def _cut(values: np.ndarray) -> list[tuple[int, int]]:
    """Runs of equal values as (start, end)."""
    cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])).tolist() if len(values) else []
    return list(zip(cuts, [*cuts[1:], len(values)]))


def shared_shingles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each text's number of shingles, a fingerprint of the set, and its shingles that other texts hold too.

    Shared shingles are numbers of which the high 15 bits are the frequency, in ascending order.  They are null
    where the text has too few for any partner.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = max(size / RANGE_BYTES, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    low_bits = np.uint64(_BITS - math.ceil(math.log2(least)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, chunk in enumerate(text_chunks(batches)):
            text, token = shingles(chunk.column("text").to_pylist(), n)
            counts = np.bincount(text, minlength=chunk.num_rows)
            prints = np.zeros((chunk.num_rows, 2), np.uint64)
            if len(text):
                at = np.cumsum(counts)[counts > 0] - counts[counts > 0]
                prints[counts > 0] = np.stack([np.add.reduceat(mix(token + np.uint64(s)), at) for s in (1, 1 << 60)], 1)
            order = np.argsort(token, kind="stable")
            token, text = token[order], text[order].astype(np.uint16)
            runs = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.zeros(0, np.int64)
            times = np.diff(runs, append=len(token))
            # A shingle that several texts of the chunk hold is sent once, and its texts wait in the chunk's own row.
            several = np.repeat(times > 1, times)
            own = {"doc_ids": pa.array([chunk.column("doc_id").to_pylist()]), "counts": pa.array([counts.tolist()]),
                   "prints": pa.array([prints.tobytes()]), "tokens": pa.array([token[several].tobytes()]), "texts": pa.array([text[several].tobytes()])}
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.table(own).schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
                writer.write_table(pa.table(own))
            rows = [(-1 - (task + k), task + k, sink.getvalue().to_pybytes(), None, None)]
            token, text = token[runs], np.where(times > 1, _SHARED, text[runs]).astype(np.uint16)
            part = (token >> low_bits).astype(np.int64)
            for a, b in _cut(part):
                step = np.diff(token[a:b], prepend=token[a] >> low_bits << low_bits)
                width = max(1, (int(step.max()).bit_length() + 7) // 8)
                rows.append((int(part[a]), task + k, step.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                             text[a:b].tobytes(), times[a:b][times[a:b] > 1].astype("<u2").tobytes()))
            yield _batch(_PACKED, rows)

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        if part < 0:
            return rows
        tokens, texts, times = [], [], []
        for token, text, more in zip(*(rows.column(c).to_pylist() for c in ("tokens", "texts", "more"))):
            texts.append(np.frombuffer(text, np.uint16))
            wide = np.zeros((len(texts[-1]), 8), np.uint8)
            raw = np.frombuffer(token, np.uint8).reshape(len(wide), -1)
            wide[:, :raw.shape[1]] = raw
            tokens.append(np.cumsum(wide.view("<u8").ravel(), dtype=np.uint64) + (np.uint64(part) << low_bits))
            times.append(np.ones(len(wide), np.int64))
            times[-1][texts[-1] == _SHARED] = np.frombuffer(more, "<u2")
        block = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        token, text, times = map(np.concatenate, (tokens, texts, times))
        order = np.argsort(token, kind="stable")
        runs = np.flatnonzero(np.concatenate([[True], np.diff(token[order]) > 0]))
        total = np.add.reduceat(times[order], runs)
        frequency = np.empty(len(token), np.int64)
        frequency[order] = np.repeat(total, np.diff(runs, append=len(token)))
        shared = np.flatnonzero(frequency > 1)
        keyed = np.minimum(frequency[shared], 0x7FFF).astype(np.uint64) << np.uint64(_BITS) | token[shared]
        blocks = rows.column("block").to_pylist()
        return pa.Table.from_batches([_batch(_PACKED, [
            (part, blocks[block[shared[a]]], keyed[a:b].tobytes(), text[shared[a:b]].tobytes(), None) for a, b in _cut(block[shared])])])

    def gather(rows: pa.Table) -> pa.Table:
        own, tokens, texts = None, [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)]
        for part, token, text in zip(*(rows.column(c).to_pylist() for c in ("range", "tokens", "texts"))):
            if part < 0:
                own = pa.ipc.open_stream(token).read_all().to_pylist()[0]
            else:
                tokens.append(np.frombuffer(token, np.uint64))
                texts.append(np.frombuffer(text, np.uint16))
        token, text = np.concatenate(tokens), np.concatenate(texts)
        several = text == _SHARED
        known = np.sort(token[several] & _LOW)
        keyed = token[several][np.argsort(token[several] & _LOW)]
        waiting = np.frombuffer(own["tokens"], np.uint64)
        token = np.concatenate([token[~several], keyed[np.searchsorted(known, waiting)]])
        text = np.concatenate([text[~several], np.frombuffer(own["texts"], np.uint16)]).astype(np.int64)
        order = np.lexsort((token, text))
        token, counts = token[order].astype(np.int64), np.array(own["counts"])
        found = np.bincount(text, minlength=len(counts))
        ends = np.cumsum(found)
        linked = (100 * found >= percent * counts) & (counts > 0)
        prints = own["prints"]
        return pa.Table.from_batches([_batch(_SETS, [
            (doc, size, prints[16 * i:16 * i + 16], token[ends[i] - found[i]:ends[i]] if linked[i] else None)
            for i, (doc, size) in enumerate(zip(own["doc_ids"], own["counts"]))])])

    packed = "range long, block long, tokens binary, texts binary, more binary"
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(send, packed)
    counted = sent.groupBy("range").applyInArrow(count, packed)
    return counted.groupBy("block").applyInArrow(gather, "doc_id long, n_shingles long, print binary, tokens array<long>")


def prefix_keys(tokens: np.ndarray, size: int, percent: int) -> list[int]:
    """Index keys of a set of ``size`` shingles, of which ``tokens`` are shared, rare ones first.

    Any two different sets that are similar enough have a key in common.  Sets are compared under the
    common steps of their sizes, each ``100 / percent`` times the one below: similar sets are at most one
    step apart, and each set has the keys of its own and of the next step.  A step fixes the number of classes.
    """
    share = percent / 100
    step = math.floor(math.log(size) / (-math.log(share) + 1e-9))
    alone, needed, keys = size - len(tokens), -(-percent * size // 100), set()
    for k in (step, step + 1):
        usual = share ** -k
        classes = max(1, min(math.ceil((1 - share) * usual), math.floor(share * share * usual) - 1))
        prefix = tokens[:max(0, size - needed + classes + 1 - alone)]
        rare = prefix >> _BITS <= RARE
        keys.update(prefix[rare].tolist())
        by_class: dict[int, list[int]] = {}
        for token in prefix[~rare].tolist():
            by_class.setdefault(token % classes, []).append(token)
        keys.update(hash((k, *pair)) for own in by_class.values() for pair in combinations(own, 2))
    return list(keys)


def compare(ids: list[int], sizes: np.ndarray, tokens: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different sides (of all sets, if there is one side) that join what wasn't joined."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    _, place = np.unique(np.concatenate(tokens), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), length)
    order = np.argsort(place, kind="stable")
    sorted_owner, ends = owner[order], np.cumsum(np.bincount(place))
    begins, cuts, links = ends - np.bincount(place), np.cumsum(length), []
    both = side.min() != side.max()
    for i in np.flatnonzero(side == side.min()).tolist():
        own = place[cuts[i] - length[i]:cuts[i]]
        run = ends[own] - begins[own]
        at = np.repeat(begins[own] - np.cumsum(run) + run, run) + np.arange(run.sum())
        common = np.bincount(sorted_owner[at], minlength=len(ids))
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar & (side != side[i] if both else np.arange(len(ids)) > i)).tolist():
            if find(i) != find(j):
                root[find(i)] = find(j)
                links.append((ids[i], ids[j]))
    return links


def _large_families(members: DataFrame, linked: Callable[..., DataFrame]) -> DataFrame:
    """Links that join all similar sets of families of more than a block."""
    def dealt(sets: DataFrame, size: str, name: str) -> DataFrame:
        return sets.withColumn(name, F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / BLOCK)))

    def to_all(sets: DataFrame, size: str, name: str) -> DataFrame:
        return sets.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / BLOCK) - 1)))

    members = stored(members, "large-families")
    order = Window.partitionBy("component").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    some = members.withColumn("order", F.row_number().over(order)).where(F.col("order") <= SAMPLES).drop("order")
    first = stored(linked(to_all(some, "size", "part").withColumn("side", F.lit(0)).unionByName(
        dealt(members, "size", "part").withColumn("side", F.lit(1))), "part"), "first-links")

    groups = components(first)
    grouped = (members.join(groups.select("node", F.col("component").alias("group")), F.col("doc_id") == F.col("node"), "left")
               .withColumn("group", F.coalesce("group", "doc_id")))
    counts = grouped.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
    # Sets of the largest group are joined already; each of the others meets every set of the family.
    open_ones = stored(grouped.join(main.where("rest > 0"), "component"), "open-families")
    rest = to_all(dealt(open_ones.where(F.col("group") != F.col("main")), "rest", "low"), "size", "high").withColumn("side", F.lit(0))
    return first.unionByName(linked(rest.unionByName(to_all(dealt(open_ones, "size", "high"), "rest", "low").withColumn("side", F.lit(1))), "low", "high"))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least doc_id of its group) of every row of ``docs``.

    ``docs`` has ``doc_id`` (a whole number, unique) and ``text``; other columns are left out.  Texts are linked
    if ``100 * intersection >= percent * union`` of their shingles of ``n`` words; ``percent`` is over 50.
    Texts without words, null ones among them, have no shingles and stand alone.  Rows with the same doc_id
    are one document.  ``docs`` should come from a table, so that a repeated task finds the same rows.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    sets = stored(shared_shingles(docs, n, percent), "shingle-sets")
    one = (sets.where("tokens is not null").groupBy("n_shingles", "print")
           .agg(F.min(F.struct("doc_id", "tokens")).alias("first"), F.count(F.lit(1)).alias("copies")))
    one = stored(one.select("n_shingles", "print", "first.*", "copies"), "distinct-sets")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("n_shingles").to_pylist(), batch.column("tokens"))
            found = [(doc, prefix_keys(tokens.values.to_numpy(), size, percent)) for doc, size, tokens in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for _, own in found for k in own], pa.int64()),
                pa.array(np.repeat([doc for doc, _ in found], [len(own) for _, own in found]).astype(np.int64))], ["key", "doc_id"])

    index = stored(one.select("doc_id", "n_shingles", "tokens").mapInArrow(keys, "key long, doc_id long"), "prefix-keys")
    heads = index.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("other")).where("head < other")
    families = stored(components(index.join(heads, "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))), "families")
    sizes = stored(families.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "family-sizes")
    members = one.join(families, one["doc_id"] == families["node"]).join(sizes, "component").select("component", "doc_id", "n_shingles", "tokens", "size")

    def links(rows: pa.Table) -> pa.Table:
        tokens = [x.values.to_numpy() for x in rows.column("tokens")]
        found = compare(rows.column("doc_id").to_pylist(), rows.column("n_shingles").to_numpy(), tokens, rows.column("side").to_numpy(), percent)
        return pa.Table.from_batches([_batch({"a": pa.int64(), "b": pa.int64()}, found)])

    def linked(sets: DataFrame, *place: str) -> DataFrame:
        return sets.select("component", "doc_id", "n_shingles", "tokens", "side", *place).groupBy("component", *place).applyInArrow(links, "a long, b long")

    edges = linked(members.where(F.col("size") <= BLOCK).withColumn("side", F.lit(0)))
    if sizes.where(F.col("size") > BLOCK).limit(1).count():
        edges = edges.unionByName(_large_families(members.where(F.col("size") > BLOCK), linked))
    groups = components(edges)
    joined = one.where("copies > 1").select("doc_id", "n_shingles", "print").unionByName(
        one.join(groups.where("node != component"), one["doc_id"] == F.col("node"), "left_semi").select("doc_id", "n_shingles", "print")).distinct()
    labels = joined.join(groups, joined["doc_id"] == groups["node"], "left").select(
        "n_shingles", "print", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "print").join(labels, ["n_shingles", "print"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the least doc_id stays, as it was."""
    others = similar_groups(docs, n, percent).where("component_id != doc_id").select(F.col("doc_id").alias("other"))
    return docs.join(others, docs["doc_id"] == others["other"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which at least 90% of the three-word shingles agree."""
    return similar_groups(read_table(spark, folder, "documents"), n=3, percent=90)
