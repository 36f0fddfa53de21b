"""Hard negatives for training embeddings: rows of another label that are near an anchor, but not too near.

An inverted multi-index finds them.  Each half of the vectors has a codebook of its own, and a cell holds the
rows with one codeword in the first half and one in the second.  With the radius around each codeword, a half
bounds what its part of the inner product can reach, and the sum of two halves bounds a whole cell.  A heap
goes through the cells from the highest bound down without listing them all, and stops once no further cell can
change the answer.  So results are exact.

Every search runs twice: first over a few cells, whose results give a score to beat, then over all cells
that can hold a better one.  Large cells are cut into blocks, and anchors travel to blocks in batches.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import fresh_dir

#: Vectors that the codebooks are fitted on at most, rows that a cell holds on average, and codewords of a half at least and at most.
SAMPLE, CELL, CODEWORDS = 20_000, 4_000, (4, 512)
#: Rows in a block of a cell, and rows that the first search goes through.
BLOCK, FIRST = 4_000, 8_000
#: Whole numbers up to this are exact in double precision.
EXACT = 2.0 ** 53


class MultiIndex:
    """Codebooks and radii of both halves, and how many rows each cell holds."""

    def __init__(self, sample: np.ndarray, codewords: int, seed: int = 0):
        self.half = sample.shape[1] // 2
        self.books = [self._fit(x.astype(float), codewords, np.random.default_rng(seed)) for x in self._halves(sample)]
        self.radii = [np.zeros(len(b)) for b in self.books]
        self.rows = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[..., :self.half], vectors[..., self.half:]]

    @staticmethod
    def _nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (x @ book.T - (book ** 2).sum(1) / 2).argmax(1)

    def _fit(self, x: np.ndarray, codewords: int, rng: np.random.Generator) -> np.ndarray:
        points = np.unique(x, axis=0)
        book = points[rng.choice(len(points), min(codewords, len(points)), replace=False)]
        for _ in range(10):
            near = self._nearest(x, book)
            book = np.array([x[near == k].mean(0) if (near == k).any() else book[k] for k in range(len(book))])
        return book

    def place(self, vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The codeword of each half of each vector, and the distance to it."""
        halves = [x.astype(float) for x in self._halves(vectors)]
        words = [self._nearest(x, b) for x, b in zip(halves, self.books)]
        return words, [np.sqrt(((x - b[w]) ** 2).sum(1)) for x, b, w in zip(halves, self.books, words)]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """Number, highest and lowest possible score of the cells that hold rows, highest bound first."""
        high, low = [], []
        for x, book, radius in zip(self._halves(anchor.astype(float)), self.books, self.radii):
            # The margin covers rounding.
            middle, reach = book @ x, np.linalg.norm(x) * radius * (1 + 1e-9) + 1e-9 * np.abs(book) @ np.abs(x) + 0.25
            high.append(middle + reach)
            low.append(middle - reach)
        one, two = (np.argsort(-x, kind="stable") for x in high)
        queue = [(-high[0][one[0]] - high[1][two[0]], 0, 0)]
        while queue:
            bound, i, j = heapq.heappop(queue)
            a, b = one[i], two[j]
            if self.rows[a, b]:
                yield int(a * len(two) + b), -bound, low[0][a] + low[1][b]
            if j + 1 < len(two):
                heapq.heappush(queue, (-high[0][a] - high[1][two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(queue, (-high[0][one[i + 1]] - high[1][b], i + 1, 0))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number vectors, through doubles where these are exact."""
    most = np.sqrt((left.astype(float) ** 2).sum(1).max(initial=0) * (right.astype(float) ** 2).sum(1).max(initial=0))
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < EXACT else left @ right.T


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i8").reshape(-1, width)


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``vec_id, label, v``: the usable rows with their components as whole numbers, packed; and the vectors' length."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + (F.abs(x) * scale + 1) ** 2) < 2.0 ** 62
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(finite & fits)
    usual = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 0

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(v=[np.asarray(v, "<i8").tobytes() for v in batch["v"]])

    chosen = rows.where(F.size("embedding") == width).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v"))
    return chosen.mapInPandas(pack, "vec_id long, label long, v binary"), width


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _first(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, equal ones by id."""
    close = np.arange(len(score))
    if len(score) > n:
        close = np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])
    return close[np.lexsort((ids[close], -score[close]))[:n]]


def _build(rows: DataFrame, width: int, total: int) -> tuple[MultiIndex, DataFrame]:
    """The index over all rows, and its blocks: ``cell, block, ids, labels, vectors``."""
    spark = rows.sparkSession
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, SAMPLE / total))
    sample = rows.where(share).orderBy("vec_id").select("v").toPandas()["v"]
    sample = sample if len(sample) else rows.select("v").limit(1).toPandas()["v"]
    index = MultiIndex(_matrix(sample, width), int(np.clip(round((total / CELL) ** 0.5), *CODEWORDS)))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                (a, b), (near_a, near_b) = shared.value.place(_matrix(batch["v"], width))
                yield batch.assign(one=a, two=b, near_one=near_a, near_two=near_b)

    placed = _stored(rows.mapInPandas(place, "vec_id long, label long, v binary, one int, two int, near_one double, near_two double"), "cells")
    # One row for each cell in use; their number is bounded by the codebooks.
    for r in placed.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n"), F.max("near_one").alias("a"), F.max("near_two").alias("b")).collect():
        index.rows[r["one"], r["two"]] = r["n"]
        index.radii[0][r["one"]] = max(index.radii[0][r["one"]], r["a"])
        index.radii[1][r["two"]] = max(index.radii[1][r["two"]], r["b"])
    blocks = -(-index.rows // BLOCK)
    sizes = spark.createDataFrame([(int(a), int(b), int(blocks[a, b])) for a, b in np.argwhere(blocks)], "one int, two int, blocks long")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": group["cell"][:1], "block": group["block"][:1], "ids": [group["vec_id"].to_numpy("<i8").tobytes()],
                             "labels": [group["label"].to_numpy("<i8").tobytes()], "vectors": [b"".join(group["v"])]})

    packed = (placed.join(F.broadcast(sizes), ["one", "two"])
              .select("vec_id", "label", "v", (F.col("one") * len(index.books[1]) + F.col("two")).alias("cell"),
                      F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
              .groupBy("cell", "block").applyInPandas(pack, "cell int, block long, ids binary, labels binary, vectors binary"))
    return index, _stored(packed, "blocks")


def _search(index: MultiIndex, blocks: DataFrame, anchors: DataFrame, width: int, visit: Callable, find: Callable) -> DataFrame:
    """``anchor_id, part, vec_id, score`` of what ``find`` picks from the blocks of the cells that ``visit`` names for each anchor.

    ``anchors`` has ``vec_id``, ``label``, ``v`` and ``wanted``: in turn the lowest and the highest score of each part of the answer.
    """
    cut = -(-index.rows // BLOCK)
    shared = blocks.sparkSession.sparkContext.broadcast(index)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            to: dict[int, list[int]] = {}
            for i, (vector, wanted) in enumerate(zip(_matrix(batch["v"], width), batch["wanted"])):
                for cell in visit(shared.value, vector, wanted.reshape(-1, 2)):
                    to.setdefault(cell, []).append(i)
            for cell, some in to.items():
                own = batch.iloc[some]
                yield pd.DataFrame({"cell": cell, "block": range(cut.flat[cell]), "anchor_ids": own["vec_id"].to_numpy("<i8").tobytes(),
                                    "anchor_labels": own["label"].to_numpy("<i8").tobytes(), "anchors": b"".join(own["v"]), "wanted": [[w.tobytes() for w in own["wanted"]]] * cut.flat[cell]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples():
                ids, labels, anchor_ids, own = (np.frombuffer(b, "<i8") for b in (x.ids, x.labels, x.anchor_ids, x.anchor_labels))
                vectors, out = np.frombuffer(x.vectors, "<i8").reshape(-1, width), []
                queries = np.frombuffer(x.anchors, "<i8").reshape(-1, width)
                for k in range(0, len(queries), 500):
                    for q, score in enumerate(products(queries[k:k + 500], vectors), k):
                        for part, at in find(score, ids, labels == own[q], ids != anchor_ids[q], np.frombuffer(x.wanted[q], "<i8").reshape(-1, 2)):
                            out.append((np.full(len(at), anchor_ids[q]), np.full(len(at), part), ids[at], score[at]))
                if out:
                    yield pd.DataFrame(dict(zip(("anchor_id", "part", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    sent = anchors.mapInPandas(send, "cell int, block long, anchor_ids binary, anchor_labels binary, anchors binary, wanted array<binary>")
    return blocks.join(sent, ["cell", "block"]).mapInPandas(search, "anchor_id long, part int, vec_id long, score long")


def _some_cells(index: MultiIndex, anchor: np.ndarray, wanted: np.ndarray) -> Iterator[int]:
    """The first cells that can hold wanted scores, until they have enough rows."""
    rows = 0
    for cell, high, low in index.cells(anchor):
        if rows >= FIRST or not len(wanted) or high < wanted[:, 0].min():
            return
        if ((low <= wanted[:, 1]) & (high >= wanted[:, 0])).any():
            rows += index.rows.flat[cell]
            yield cell


def _all_cells(index: MultiIndex, anchor: np.ndarray, wanted: np.ndarray) -> Iterator[int]:
    """Every cell that can hold a wanted score."""
    for cell, high, low in index.cells(anchor):
        if not len(wanted) or high < wanted[:, 0].min():
            return
        if ((low <= wanted[:, 1]) & (high >= wanted[:, 0])).any():
            yield cell


def _ranked(found: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _percent(score: Column, percent: int, up: int = 0) -> Column:
    """Whole part of ``percent`` of a score that isn't negative; decimals, as products can outgrow 64 bits."""
    return F.call_function("div", score.cast("decimal(19,0)") * percent + up, F.lit(100).cast("decimal(3,0)"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``vectors`` has ``vec_id`` (unique), ``label`` and ``embedding``; ``is_anchor`` is a condition on vec_id.  Components become
    whole numbers, ``floor(scale * x)``, so scores (inner products) are exact.  An anchor's positives are the nearest other
    rows of its label.  A positive's negatives are the nearest rows of other labels that score from ``window[0]`` to ``window[1]``
    percent of it.  Equal scores go by vec_id.

    Rows with a null label or vector, with null or non-finite components, of an unusual length, or so long that scores
    would not fit 64 bits take no part.  Other columns are left out.  An empty table gives no rows.
    """
    found, width = _packed(vectors, scale)
    rows = _stored(found, "vectors")
    total, spark = rows.count(), vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index, blocks = _build(rows, width, total)
    lowest, highest = F.lit(-2 ** 62).cast("long"), F.lit(2 ** 62).cast("long")

    def nearest_of_label(score, ids, same, other, wanted):
        at = np.flatnonzero(same & other & (score >= wanted[0, 0]))
        return [(0, at[_first(score[at], ids[at], positives)])]

    def nearest_in_windows(score, ids, same, other, wanted):
        at = np.flatnonzero(~same & (score >= wanted[:, 0].min()) & (score <= wanted[:, 1].max()))
        at = at[np.lexsort((ids[at], -score[at]))]
        low = -score[at]
        for part, (least, most) in enumerate(wanted):
            own = at[np.searchsorted(low, -most):np.searchsorted(low, -least, side="right")][:negatives]
            if len(own):
                yield part, own

    def raised(found: DataFrame, n: int) -> DataFrame:
        """The score that the last of ``n`` results found so far has: what others must reach."""
        return _ranked(found, n).where(F.col("rank") == n).select(F.col("anchor_id").alias("vec_id"), "part", F.col("score").alias("bar"))

    anchors = rows.where(is_anchor)
    start = anchors.withColumn("wanted", F.array(lowest, highest))
    bar = raised(_search(index, blocks, start, width, _some_cells, nearest_of_label), positives)
    start = anchors.join(bar, "vec_id", "left").select("vec_id", "label", "v", F.array(F.coalesce("bar", lowest), highest).alias("wanted"))
    near = _stored(_ranked(_search(index, blocks, start, width, _all_cells, nearest_of_label), positives)
                   .where("score >= 0")  # of a negative score, 30 percent are more than 90
                   .select("anchor_id", (F.col("rank") - 1).alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                           _percent(F.col("score"), window[0], up=99).alias("low"), _percent(F.col("score"), window[1]).alias("high")), "positives")

    def with_windows(windows: DataFrame) -> DataFrame:
        """Anchors with the windows of all their positives, in order."""
        of = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("part", "low", "high"))).alias("of"))
        return anchors.join(of, "vec_id").select("vec_id", "label", "v", F.flatten(F.transform("of", lambda x: F.array(x["low"], x["high"]))).alias("wanted"))

    bar = raised(_search(index, blocks, with_windows(near), width, _some_cells, nearest_in_windows), negatives).withColumnRenamed("vec_id", "anchor_id")
    tight = near.join(bar, ["anchor_id", "part"], "left").withColumn("low", F.greatest("low", F.coalesce("bar", "low")))
    hard = _ranked(_search(index, blocks, with_windows(tight), width, _all_cells, nearest_in_windows), negatives)
    return (hard.join(near, ["anchor_id", "part"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
