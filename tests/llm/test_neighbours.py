import numpy as np

from cadenza.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, query, k):
    score = (vectors * vectors[ids.tolist().index(query)]).sum(1)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
    return ids[order].tolist(), score[order].tolist()


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(0, 0.5, (3000, 24))).astype(np.float32)
    vectors[1000:2000] = vectors[7]  # a third of all rows are the same
    ids = np.arange(3000)
    rows = [(int(i), v.tolist(), "old") for i, v in zip(ids, vectors)]
    odd = [(9000, None, ""), (9020, [0.0] * 24, ""), (9040, [float("nan")] * 24, ""), (9060, [None] * 24, ""), (9080, [1.0], ""), (9100, [float("inf")] * 24, "")]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0", 10).toPandas().sort_values(["query_id", "rank"])
    assert sorted(found["query_id"].unique()) == list(range(0, 3000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        want, score = exact(ids, vectors.astype(float), query, 10)
        assert own["rank"].tolist() == list(range(1, 11))
        hits += len(set(want) & set(own["vec_id"]))
        if set(want) == set(own["vec_id"]):
            assert own["vec_id"].tolist() == want and own["score"].tolist() == score
    assert hits / (150 * 10) >= 0.9


def test_few_and_no_rows(spark):
    some = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (2, [0.5, 0.0], "")], SCHEMA)
    assert [(r.rank, r.vec_id, r.score) for r in nearest_neighbours(some, "vec_id = 0", 5).orderBy("rank").collect()] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest_neighbours(some.limit(0), "vec_id = 0", 5).count() == 0


def test_small_leaves_still_give_all_rows(spark):
    groups = np.repeat(np.eye(40), 12, axis=0)  # a leaf may hold one group, fewer rows than asked for
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(groups)], SCHEMA)
    found = nearest_neighbours(rows, "vec_id % 4 = 0", 20, recall=0.5).groupBy("query_id").count().collect()
    assert len(found) == 120 and {r["count"] for r in found} == {20}
