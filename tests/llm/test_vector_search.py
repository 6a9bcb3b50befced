"""Recall and order of the vector search against brute force."""

import numpy as np

from portage.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, shard int"


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (4000, 1)).astype(np.float32)
    x[1000:1300] = x[1000] + rng.normal(size=(300, 24)).astype(np.float32) * 0.01
    x[2000:2040] = x[2000]
    rows = [(i, v.tolist(), 0, None, None) for i, v in enumerate(x)]
    odd = [(5000, None, 0, 0, 0), (5020, [0.0] * 24, 0, 0, 0), (5040, [float("nan")] * 24, 0, 0, 0), (5060, [None] * 24, 0, 0, 0),
           (None, x[0].tolist(), 0, 0, 0), rows[20]]
    got = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0").toPandas()
    assert set(got.query_id) == set(range(0, 4000, 20)) and (got.groupby("query_id").size() == 20).all()
    x, hits = x.astype(float), 0
    for query, part in got.sort_values("rank").groupby("query_id"):
        score = x @ x[query]
        assert np.allclose(part.score, score[part.vec_id]) and query not in set(part.vec_id)
        assert list(zip(-part.score, part.vec_id)) == sorted(zip(-part.score, part.vec_id))
        score[query] = -np.inf
        hits += (part.score >= np.sort(score)[-20] - 1e-9).sum()
    assert hits / len(got) > 0.97


def test_few_and_no_rows(spark):
    rows = [(i, [float(i), 1.0], 0, None, None) for i in range(20, 25)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(k, 25 - k, 20.0 * (25 - k) + 1) for k in range(1, 5)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").collect() == []


def test_a_search_that_misses_neighbours_is_widened(spark):
    x = np.random.default_rng(5).normal(size=(12_000, 32))
    table = spark.createDataFrame([(i, v.tolist(), 0, None, None) for i, v in enumerate(x)], SCHEMA)
    got = nearest_vectors(table, "vec_id % 100 = 0", width=20).toPandas()
    hits = sum((part.score >= np.sort(np.delete(x @ x[q], q))[-20] - 1e-9).sum() for q, part in got.groupby("query_id"))
    assert hits / (20 * got.query_id.nunique()) > 0.94
