"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector goes to its leaf.  A search takes leaves from a
priority queue, best bin first, over the whole tree.  How many leaves it visits is widened until the exact
neighbours of some queries, found by comparing them with every vector, are met with the wanted recall.

Large leaves are cut into blocks, and queries travel to blocks in batches, so no task holds a whole leaf or
all queries.  Every block of a visited leaf is searched in full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.textio import read_table

#: Vectors that the tree is fitted on at most; children of a node; sampled vectors that a leaf may hold.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 150
#: Queries whose exact neighbours set the number of visits, and the share of them to be met.
CALIBRATION, RECALL = 100, 0.96
#: Vectors in a block of a leaf.
BLOCK = 4_000


class Tree:
    """Centres of all nodes, each node's children, and the number of each leaf."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.centres, self.children, self.leaf_of = [vectors.mean(0) if len(vectors) else np.zeros(0)], [[]], {}
        rng, work = np.random.default_rng(seed), [(0, vectors)]
        while work:
            node, own = work.pop()
            parts = self._split(own, rng) if len(own) > LEAF else []
            if len(parts) < 2:
                self.leaf_of[node] = len(self.leaf_of)
            for part in parts if len(parts) > 1 else []:
                self.children[node].append(len(self.centres))
                work.append((len(self.centres), part))
                self.centres.append(part.mean(0))
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(own: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = own[rng.choice(len(own), BRANCHES, replace=False)]
        for _ in range(12):
            near = (own @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            centres = np.array([own[near == k].mean(0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
        near = (own @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        return [own[near == k] for k in range(BRANCHES) if (near == k).any()]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, work = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            if node in self.leaf_of:
                out[rows] = self.leaf_of[node]
                continue
            centres = self.centres[self.children[node]]
            near = (vectors[rows] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            work += [(child, rows[near == k]) for k, child in enumerate(self.children[node]) if (near == k).any()]
        return out

    def best_bins(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves, always opening the node nearest to the query next.

        With the ``sizes`` of the leaves, it goes on until those found hold at least ``least`` vectors.
        """
        near, queue, found, held = self.centres @ query, [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if node in self.leaf_of:
                found.append(self.leaf_of[node])
                held += (sizes or {}).get(found[-1], 0)
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared: of the usual length, finite and not all zero."""
    rows = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size("vector") == (usual["width"] if usual else 0)) & finite & F.exists("vector", lambda x: x != 0))


def nearest_in(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of these vectors, itself left out, equal ones by id.

    Products are summed in the same order for every pair, so equal vectors get equal scores in every block.
    """
    rough, found = queries @ vectors.T, []
    for q, (own, row) in enumerate(zip(query_ids.tolist(), rough)):
        row[ids == own] = -np.inf
        close = np.arange(len(ids))
        if len(ids) > k:
            bar = np.partition(row, len(ids) - k)[len(ids) - k]
            close = np.flatnonzero(row >= bar - 1e-9 * max(1.0, abs(bar)))
        close = close[ids[close] != own]
        score = (vectors[close] * queries[q]).sum(1)
        best = np.lexsort((ids[close], -score))[:k]
        found.append((np.full(len(best), own), ids[close][best], score[best]))
    parts = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, parts))))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def visits_needed(rows: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The fewest leaves that hold the wanted share of the exact neighbours of the calibration queries."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION).toPandas()
    if not len(some):
        return 1
    shared = rows.sparkSession.sparkContext.broadcast((tree, some["vec_id"].to_numpy(), _matrix(some["vector"])))

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, query_ids, vectors = shared.value
        for batch in batches:
            if len(batch):
                own = _matrix(batch["vector"])
                found = nearest_in(batch["vec_id"].to_numpy(), own, query_ids, vectors, k)
                leaf = dict(zip(batch["vec_id"].tolist(), tree.leaves(own).tolist()))
                yield found.assign(leaf=found["vec_id"].map(leaf).astype("int32"))

    truth = _ranked(rows.mapInPandas(exact, "query_id long, vec_id long, score double, leaf int"), k).toPandas()
    order = {q: {leaf: i + 1 for i, leaf in enumerate(tree.best_bins(v, len(tree.leaf_of)))} for q, v in zip(some["vec_id"], some["vector"])}
    visit = np.sort([order[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"])])
    return int(visit[int(np.ceil(recall * len(visit))) - 1]) if len(visit) else 1


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of the ``k`` nearest found of each query.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` is a condition on vec_id.  A query finds
    all rows but itself.  Vectors that are null, zero, of an unusual length or hold null or non-finite
    components take no part.  Other columns are left out.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    total = rows.count()
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / max(total, 1)))
    tree = Tree(_matrix(rows.where(share).orderBy("vec_id").toPandas()["vector"]))
    queries = rows.where(is_query)
    visits = visits_needed(rows, queries, tree, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaves(_matrix(batch))) if len(batch) else pd.Series([], dtype="int32")

    placed = rows.withColumn("leaf", leaf_of("vector"))
    held = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    blocks = {leaf: -(-count // BLOCK) for leaf, count in held.items()}
    sizes = spark.createDataFrame(list(blocks.items()), "leaf int, blocks long")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"leaf": group["leaf"][:1], "block": group["block"][:1], "ids": [group["vec_id"].to_numpy("<i8").tobytes()],
                             "vectors": [_matrix(group["vector"]).astype("<f8").tobytes()]})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, to = _matrix(batch["vector"]), {}
            for i, query in enumerate(own):
                for leaf in shared.value.best_bins(query, visits, held, k + 1):  # the query is among them
                    to.setdefault(leaf, []).append(i)
            ids = batch["vec_id"].to_numpy("<i8")
            for leaf, some in to.items():
                yield pd.DataFrame({"leaf": leaf, "block": range(blocks.get(leaf, 0)), "query_ids": ids[some].tobytes(), "queries": own[some].astype("<f8").tobytes()})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples():
                ids, query_ids = np.frombuffer(x.ids, "<i8"), np.frombuffer(x.query_ids, "<i8")
                yield nearest_in(ids, np.frombuffer(x.vectors, "<f8").reshape(len(ids), -1), query_ids,
                                 np.frombuffer(x.queries, "<f8").reshape(len(query_ids), -1), k)

    packed = (placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .groupBy("leaf", "block").applyInPandas(pack, "leaf int, block long, ids binary, vectors binary"))
    sent = queries.mapInPandas(send, "leaf int, block long, query_ids binary, queries binary")
    pairs = packed.join(sent, ["leaf", "block"]).mapInPandas(search, "query_id long, vec_id long, score double")
    return _ranked(pairs, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
