"""Nearest neighbours from hierarchical small-world graphs, one for each shard.

Vectors are dealt to shards by a hash of their id.  In a shard every vector
is on layer 0 and a shrinking part of them on each layer above; a search
walks down from the top.  Each shard's best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.llm.neighbor_graph import both_ways, greedy_search, nearest, robust_prune, usable_vectors
from portage.llm.tables import Workspace, read_table

SHARD_ROWS = 32_768
LEAST_SHARDS = 8
QUERIES_AT_ONCE = 4096
AUDITED = 256  # queries whose neighbours are also found by comparing all vectors
LAYER = "shard int, layer int, members binary, neighbours binary, degree int, ids binary, vectors binary"


def equal_length(x: np.ndarray) -> np.ndarray:
    """``x`` with one more component, after which all rows are as long as the longest.

    Queries get a zero there.  So inner products stay as they are, and the
    largest one now belongs to the closest row.
    """
    square = np.einsum("nd,nd->n", x, x)
    return np.column_stack([x, np.sqrt(np.maximum(square.max(initial=0) - square, 0))])


def layers_of(ids: np.ndarray, degree: int) -> np.ndarray:
    """The top layer of each row: one in ``degree`` reaches each next layer."""
    random = np.random.default_rng(len(ids)).random(len(ids))
    return np.floor(-np.log(np.maximum(random, 1e-12)) / np.log(degree)).astype(int)


def build_layers(x: np.ndarray, top: np.ndarray, degree: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, graph over them) from layer 0 upwards."""
    x, out = equal_length(x).astype(np.float32), []
    for layer in range(int(top.max(initial=0)) + 1):
        members = np.flatnonzero(top >= layer)
        some = x[members]
        kept = robust_prune(some, nearest(some, 3 * degree), degree, 1.1)
        out.append((members, both_ways(kept, 2 * degree)))
    return out


def search_layers(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
                  width: int) -> np.ndarray:
    """Candidate rows for each query (-1: none)."""
    entries = np.zeros((len(queries), 1), np.int64)
    for depth, (members, graph) in enumerate(reversed(layers)):
        last = depth == len(layers) - 1
        best, _ = greedy_search(x[members], graph, queries, entries, width if last else 16)
        rows = np.where(best >= 0, members[best], -1)
        if last:
            return rows
        entries = np.where(rows >= 0, np.searchsorted(layers[len(layers) - 2 - depth][0], rows), -1)
    return entries


def build_index(vectors: DataFrame, shards: int, degree: int = 16) -> DataFrame:
    """One row for each shard and layer; layer 0 also holds the shard's ids and vectors."""
    def build(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        x = np.stack(rows["vector"].tolist())
        ids = rows["vec_id"].to_numpy(np.int64)
        out = []
        for layer, (members, graph) in enumerate(build_layers(x, layers_of(ids, degree), degree)):
            own = (ids.tobytes(), x.tobytes()) if layer == 0 else (None, None)
            out.append((keys[0], layer, members.astype(np.int32).tobytes(), graph.tobytes(), graph.shape[1], *own))
        return pd.DataFrame(out, columns=[part.split()[0] for part in LAYER.split(", ")])

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    return vectors.select(shard, "vec_id", "vector").groupBy("shard").applyInPandas(build, LAYER)


def nearest_in_index(queries: DataFrame, index: DataFrame, n_queries: int, shards: int, k: int, width: int) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` of every shard for every query."""
    parts = -(-n_queries // QUERIES_AT_ONCE) or 1

    def search(keys: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(stored):
            stored = stored.sort_values("layer")
            ids = np.frombuffer(stored["ids"].iloc[0], np.int64)
            x = np.frombuffer(stored["vectors"].iloc[0], np.float64).reshape(len(ids), -1)
            layers = [(np.frombuffer(m, np.int32), np.frombuffer(g, np.int32).reshape(-1, d))
                      for m, g, d in zip(stored["members"], stored["neighbours"], stored["degree"])]
            asked = asked.sort_values("query_id")
            for a in range(0, len(asked), 256):
                own = asked["query_id"].to_numpy(np.int64)[a:a + 256]
                q = np.stack(asked["vector"].iloc[a:a + 256].tolist())
                near = search_layers(x.astype(np.float32), layers, q.astype(np.float32), width)
                row, place = np.nonzero(near >= 0)
                j = near[row, place]
                row, j = row[ids[j] != own[row]], j[ids[j] != own[row]]
                score = np.einsum("pd,pd->p", q[row], x[j])
                order = np.lexsort((ids[j], -score, row))
                row, j, score = row[order], j[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                out.append(pd.DataFrame({"query_id": own[row[best]], "vec_id": ids[j[best]], "score": score[best]}))
        return pd.concat(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    part = F.pmod(F.xxhash64("query_id"), F.lit(parts))
    asked = queries.select("query_id", "vector", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    stored = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    return asked.groupBy("shard", "part").cogroup(stored.groupBy("shard", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")


def recall_of_sample(vectors: DataFrame, queries: DataFrame, found: DataFrame, k: int) -> float:
    """The share of true neighbours found, for a bounded sample of queries that are compared with every vector."""
    sample = queries.orderBy(F.xxhash64("query_id")).limit(AUDITED).toPandas()
    if sample.empty:
        return 1.0
    ids, q = sample["query_id"].to_numpy(np.int64), np.stack(sample["vector"].tolist())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, own = np.stack(rows["vector"].tolist()), rows["vec_id"].to_numpy(np.int64)
            score = np.where(own == ids[:, None], -np.inf, q @ x.T)
            best = np.argpartition(-score, min(k, len(x)) - 1, axis=1)[:, :k]
            yield pd.DataFrame({"query_id": np.repeat(ids, best.shape[1]), "score": np.take_along_axis(score, best, 1).ravel()})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    near = vectors.mapInPandas(compare, "query_id long, score double").where("score > double('-inf')")
    least = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("there"))
    hits = found.join(F.broadcast(least), "query_id").where(F.col("score") >= F.col("least") - 1e-9 * F.abs("least"))
    there = least.agg(F.sum("there")).first()[0]
    return min(1.0, hits.count() / there) if there else 1.0


def nearest_vectors(table: DataFrame, is_query: str, k: int = 20, width: int = 160, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row.

    ``table`` has vec_id and embedding, all of one length; ``is_query`` is a
    condition on vec_id.  Nearness is the inner product in double precision,
    ties go to the smaller vec_id, and a query does not find its own id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part.  With fewer candidates than ``k`` all that were found are returned.
    ``width`` rows are held during a search: more of them raise recall and cost.
    Recall is measured on a sample of queries, and while it is below ``recall``
    all are searched again with twice the width.
    """
    work = Workspace(table.sparkSession, "vector-search")
    vectors = work.keep(usable_vectors(table), "vectors")
    queries = vectors.where(is_query).withColumnRenamed("vec_id", "query_id")
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_ROWS))
    index = work.keep(build_index(vectors, shards), "index")
    order, asked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"), queries.count()
    while True:
        found = nearest_in_index(queries, index, asked, shards, k, width)
        found = work.keep(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"), f"found-{width}")
        if width >= SHARD_ROWS or recall_of_sample(vectors, queries, found, k) >= recall:
            return found
        width *= 2


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
