"""Links and groups of embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from portage.llm import embedding_dedup
from portage.llm.embedding_dedup import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, shard int, links int"


@pytest.fixture
def vectors():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[100] + rng.normal(size=(300, 16)) * 0.22  # one large group, partly beyond the range
    for k in range(500, 900, 4):
        x[k:k + 4] = x[k] + rng.normal(size=(4, 16)) * 0.1
    return (x * rng.uniform(0.1, 9, (1500, 1))).astype(np.float32)


def test_links_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", 300)  # several shards, some of several tiles
    rows = [(3 * i % 1501, v.tolist(), 0, None, None) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0, 0, 0), (5001, [0.0] * 16, 0, 0, 0), (5002, [float("inf")] * 16, 0, 0, 0), (5003, [], 0, 0, 0), rows[0]]
    got = linked_vectors(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(got) == len(rows) + len(odd)
    ids = np.array([r[0] for r in rows])
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    links = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    root = ids.copy()
    while not np.array_equal(root, low := np.minimum(root, np.where(near, root, 9999).min(axis=1))):
        root = low
    group = dict(zip(ids.tolist(), root.tolist()))
    found = got[got.vec_id < 5000].drop_duplicates("vec_id").set_index("vec_id")
    assert sum(links.values()) > 10_000
    assert all(found.n_links[i] <= n for i, n in links.items())
    assert found.n_links.sum() >= 0.97 * sum(links.values())
    assert np.mean([found.component_id[i] == g for i, g in group.items()]) > 0.99
    assert (got.kept == (got.vec_id == got.component_id)).all()
    assert (got[got.vec_id >= 5000].n_links == 0).all() and got[got.vec_id >= 5000].kept.all()


def test_every_copy_of_a_common_vector_is_counted(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2400, 16)).astype(np.float32)
    x[200:2200] = x[200]
    x[2200:2210] = x[200] + rng.normal(size=(10, 16)).astype(np.float32) * 0.01
    got = linked_vectors(spark.createDataFrame([(i, v.tolist(), 0, None, None) for i, v in enumerate(x)], SCHEMA)).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = got.set_index("vec_id").sort_index()
    assert links[200] >= 2009 and got.n_links.tolist() == links.tolist()
    assert (got.component_id[200:2210] == got.component_id[200]).all()


def test_all_pairs_are_compared_where_the_search_misses_links(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "DEGREE", 1)  # a graph too thin to find most links
    rows = [(i, v.tolist(), 0, None, None) for i, v in enumerate(vectors)]
    got = linked_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert got.n_links.tolist() == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
