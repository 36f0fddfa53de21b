"""The artists whose tag sets are most alike, exactly.

The common tags join almost all artists, and the tenth best match of most is only half alike.  No index thus leaves out
many pairs, so every tag set is compared with every other, as cheaply as possible: the most common tags of a set are the
bits of a few numbers, and the rare ones are looked up.

The sets are dealt out in groups.  One task holds a group and reads all artists once, in the order of their ids, keeping
the best of each set so far.  Neither a task nor the driver ever holds all sets.

Artists with equal tag sets are searched as one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.cooccurrence import artist_terms
from cadenza.session import fresh_dir
from cadenza.sources.writers import stored

#: Numbers of 64 bits that hold a set's common tags.
WORDS = 2
#: Sets in a group, about: at most, and at least if there are enough tasks.
MOST, LEAST = 16_384, 1_024
#: Sets that are compared with a batch of artists at once.
ROWS = 16

# The comparison is sent to the tasks whole, so that executors need not have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOUND = "set long, member long, shared long, similarity double"


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, common tags as bits, sizes, and the rare tags with the rows they belong to."""
    rare = batch.column("rare")
    rows = np.repeat(np.arange(batch.num_rows), np.diff(rare.offsets.to_numpy()))
    bits = np.stack([batch.column(f"word{w}").to_numpy().view(np.uint64) for w in range(WORDS)])
    return batch.column("number").to_numpy(), bits, batch.column("size").to_numpy(), rare.flatten().to_numpy(), rows


class _Best:
    """The ``k`` best matches so far of a group of sets; of equally good ones the first stay."""

    def __init__(self, parts: list[tuple], k: int):
        starts = np.cumsum([0, *(len(p[0]) for p in parts)])
        self.sets, self.sizes = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
        self.bits = np.concatenate([p[1] for p in parts], axis=1)
        tags, rows = np.concatenate([p[3] for p in parts]), np.concatenate([p[4] + s for p, s in zip(parts, starts)])
        order = np.argsort(tags, kind="stable")
        self.tags, self.rows = tags[order], rows[order]
        self.similarity = np.zeros((len(self.sets), k))
        self.member, self.shared = (np.zeros((len(self.sets), k), np.int64) for _ in range(2))

    def _rare(self, tags: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every rare tag that a set shares with an artist, as row and column, in the order of rows."""
        first = np.searchsorted(self.tags, tags)
        n = np.searchsorted(self.tags, tags, "right") - first
        rows = self.rows[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        return rows[order], np.repeat(columns, n)[order]

    def add(self, number: np.ndarray, bits: np.ndarray, sizes: np.ndarray, tags: np.ndarray, columns: np.ndarray) -> None:
        rare_rows, rare_columns = self._rare(tags, columns)
        kinds, kind = np.unique(sizes, return_inverse=True)
        for at in range(0, len(self.sets), ROWS):
            rows = slice(at, at + ROWS)
            shared = np.zeros((len(self.sets[rows]), len(sizes)), np.uint16)
            for own, other in zip(self.bits, bits):
                shared += np.bitwise_count(own[rows, None] & other)
            a, b = np.searchsorted(rare_rows, (at, at + ROWS))
            np.add.at(shared, (rare_rows[a:b] - at, rare_columns[a:b]), 1)
            # What must be shared to be more alike than the last of the best; the small number is far below any true difference.
            last = self.similarity[rows, -1:]
            least = np.floor(last / (1 + last) * (self.sizes[rows, None] + kinds) + 1e-7).astype(np.uint16)
            row, column = np.divmod(np.flatnonzero(shared > np.take(least, kind, axis=1, mode="clip")), len(sizes))
            if len(row):
                self._merge(at, row, column, shared[row, column].astype(np.int64), number, sizes)

    def _merge(self, at: int, row: np.ndarray, column: np.ndarray, shared: np.ndarray, number: np.ndarray, sizes: np.ndarray) -> None:
        changed, k = np.unique(row), self.similarity.shape[1]
        similarity = shared / (self.sizes[at + row] + sizes[column] - shared)
        rows = np.concatenate([np.repeat(changed, k), row])
        new = [np.concatenate([old[at + changed].ravel(), x])
               for old, x in ((self.similarity, similarity), (self.member, number[column]), (self.shared, shared))]
        order = np.lexsort((-new[0], rows))  # keeps the order of equals
        first = np.searchsorted(rows[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        for old, x in zip((self.similarity, self.member, self.shared), new):
            old[at + changed] = x[kept]

    def found(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.shared)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.sets[row], self.member[row, place], self.shared[row, place], self.similarity[row, place])],
                                          ["set", "member", "shared", "similarity"])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task gets the sets of its group first, then all artists in the order of their ids."""
        parts, best, seen = [], None, 0
        for batch in batches:
            sets = int(np.count_nonzero(batch.column("wanted").to_numpy(zero_copy_only=False)))
            if sets:
                parts.append(_columns(batch.slice(0, sets)))
            while sets < batch.num_rows:
                best = best or _Best(parts, k)
                # Short steps at first: until good matches are known, most artists would be sorted in.
                step = batch.slice(sets, max(64, 4 * seen))
                best.add(*_columns(step))
                sets, seen = sets + step.num_rows, seen + step.num_rows
        if best:
            yield best.found()
    return search


def similar_artists(songs: DataFrame, k: int = 10) -> DataFrame:
    """``artist_id, rank, similar_artist_id, shared, similarity``: the ``k`` artists with the most similar tags.

    Similarity is the number of shared tags over the number of tags in either set; ties go to the smaller id.
    Artists without a shared tag are never listed.
    """
    spark = songs.sparkSession
    work = fresh_dir(spark, "similar-artists")
    carried = stored(artist_terms(songs), f"{work}/carried")
    counts = carried.groupBy("term").count()
    tags = stored(counts.select("term", "count", F.monotonically_increasing_id().alias("tag")), f"{work}/tags")
    common = tags.orderBy(F.desc("count"), "term").limit(64 * WORDS)
    bits = common.select("tag", (F.row_number().over(Window.orderBy(F.desc("count"), "term")) - 1).alias("bit"))  # a few rows
    tags = stored(tags.join(F.broadcast(bits), "tag", "left").select("term", "tag", "bit"), f"{work}/bits")
    words = [F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / 64) == w, F.expr("shiftleft(1L, bit % 64)"))), F.lit(0).cast("long")).alias(f"word{w}")
             for w in range(WORDS)]
    rare = F.sort_array(F.collect_list(F.when(F.col("bit").isNull(), F.col("tag")))).alias("rare")
    artists = stored(carried.join(tags, "term").groupBy("artist_id").agg(*words, rare, F.count(F.lit(1)).alias("size")), f"{work}/artists")

    # Of equal sets, no artist needs more than the k + 1 smallest ids.
    same = [*(f"word{w}" for w in range(WORDS)), "rare", "size"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("artist_id"))
    members = stored(artists.withColumn("place", place).where(F.col("place") <= k + 1).orderBy("artist_id")
                     .withColumn("number", F.monotonically_increasing_id()), f"{work}/members")
    sets = members.where("place = 1")  # a set has the number of its first artist
    n = sets.count()
    groups = max(-(-n // MOST), min(3 * spark.sparkContext.defaultParallelism, -(-n // LEAST)), 1)
    group = F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int")
    dealt = (sets.select(group.alias("group"), F.lit(True).alias("wanted"), "number", *same)
             .unionByName(members.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(False).alias("wanted"), "number", *same)))
    found = stored(dealt.repartitionById(groups, F.col("group")).sortWithinPartitions(F.desc("wanted"), "number").mapInArrow(_search(k + 1), _FOUND),
                   f"{work}/found")

    # Every set has its own artists among its best, so each artist leaves itself out.  Joins are merged: these tables grow with the catalogue.
    near = (found.join(members.select(F.col("number").alias("member"), F.col("artist_id").alias("id")).hint("merge"), "member").groupBy("set")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "id", "shared", "similarity"))).alias("near")))
    lists = sets.join(near.hint("merge"), sets["number"] == near["set"]).select(*same, "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("artist_id")), 1, k)
    return (artists.join(lists.hint("merge"), same).select("artist_id", F.posexplode(others).alias("place", "of"))
            .select("artist_id", (F.col("place") + 1).alias("rank"), F.col("of.id").alias("similar_artist_id"), "of.shared", "of.similarity"))
