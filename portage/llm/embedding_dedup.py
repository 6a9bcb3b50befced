"""Near-duplicate embeddings by search in a robust-pruned neighbour graph.

Equal vectors are searched as one, and their number is counted in every link.
Vectors go to the shards of their nearest cluster centres, so shards overlap.
Every shard builds a graph of pruned neighbour lists, and the lists that a
vector got in its shards are united.  Each vector is then looked up by a
greedy walk from the medoid, which goes on to grow over everything in range.
All links are checked on the original vectors, and recall is measured on a
sample; if it is too low, shards are made to overlap more, and where they
cannot, all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.components import connected_components, joining_pairs
from portage.llm.neighbor_graph import (both_ways, from_pairs, greedy_search, nearest, range_search, robust_prune,
                                        usable_vectors)
from portage.llm.tables import Workspace, read_table

SHARD_ROWS = 4096  # a larger shard is split into tiles, and every two tiles are searched together
MOST_CENTRES = 4096
SAMPLE_FOR_CENTRE = 64  # vectors for each centre, from which centres are found
AUDITED = 512
DEGREE = 32


def centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Cluster centres of a bounded sample that a hash of the id picks."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(count * min(SAMPLE_FOR_CENTRE, 2**18 // count)).toPandas()
    x = np.stack(sample["vector"].tolist())
    found = x[:count]
    for _ in range(8):
        nearest_centre = np.concatenate([(x[a:a + 1024] @ found.T).argmax(axis=1) for a in range(0, len(x), 1024)])
        total = np.zeros_like(found)
        np.add.at(total, nearest_centre, x)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(length > 0, total / np.maximum(length, 1e-12), found)
    return found


def place(vectors: DataFrame, found: np.ndarray, overlap: int) -> DataFrame:
    """``vectors`` with the ascending ``shards`` of their nearest centres."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.stack(rows["vector"].tolist()) if len(rows) else np.zeros((0, found.shape[1]))
            near = np.argpartition(-(x @ found.T), overlap - 1, axis=1)[:, :overlap]
            yield rows.assign(shards=list(np.sort(near, axis=1).astype(np.int32)))

    return vectors.mapInPandas(assign, "vec_id long, vector array<double>, copies long, shards array<int>")


def units(placed: DataFrame) -> DataFrame:
    """A row for each unit that a vector is searched in: (shard, a, b), with the vector's own tile.

    A shard of one tile is one unit.  A larger one gives a unit for every
    tile and every pair of tiles, so no unit is larger than two tiles.
    """
    sizes = placed.select(F.explode("shards").alias("shard")).groupBy("shard").count().select(
        "shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("tiles"))
    rows = placed.select("vec_id", "vector", "copies", "shards", F.explode("shards").alias("shard"))
    rows = rows.join(F.broadcast(sizes), "shard")  # at most MOST_CENTRES rows
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    rows = rows.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return rows.select("vec_id", "vector", "copies", "shards", "shard", "tile",
                       F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))


def neighbour_lists(rows: DataFrame) -> DataFrame:
    """(vec_id, neighbours): the united pruned lists of all units that hold a vector."""
    def build(unit: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(unit["vector"].tolist()).astype(np.float32), unit["vec_id"].to_numpy(np.int64)
        graph = both_ways(robust_prune(x, nearest(x, 2 * DEGREE), DEGREE, 1.2, True), 2 * DEGREE)
        return pd.DataFrame({"vec_id": ids, "neighbours": [ids[g[g >= 0]] for g in graph]})

    lists = rows.groupBy("shard", "a", "b").applyInPandas(build, "vec_id long, neighbours array<bigint>")
    return lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def links_in_units(rows: DataFrame, least: float, compare_all: bool = False) -> DataFrame:
    """(vec_id, links, other): link counts of each vector, and pairs that connect linked ones.

    A link to a vector with copies counts once for each of them.
    Two vectors may meet in several units.  Only the unit of their first
    common shard and their own tiles counts them.  ``compare_all`` compares
    all pairs of a unit instead of searching its graph.
    """
    def search(keys: tuple, unit: pd.DataFrame) -> pd.DataFrame:
        shard, a, b = keys
        unit = unit.sort_values("vec_id")
        x, ids = np.stack(unit["vector"].tolist()), unit["vec_id"].to_numpy(np.int64)
        shards, tile = np.stack(unit["shards"].tolist()), unit["tile"].to_numpy()
        copies = unit["copies"].to_numpy(np.int64)
        if not compare_all:
            lists = unit["neighbours"].tolist()
            source = np.repeat(np.arange(len(ids)), [len(n) for n in lists])
            named = np.concatenate(lists).astype(np.int64) if len(source) else source
            target = np.minimum(np.searchsorted(ids, named), len(ids) - 1)
            here = ids[target] == named
            graph = from_pairs(source[here], target[here], np.arange(len(source))[here], len(ids), 3 * DEGREE)
            quick = x.astype(np.float32)
            medoid = int((x @ x.mean(axis=0)).argmax())
        links, label, joined = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for start in range(0, len(ids), 256):
            queries = np.arange(start, min(start + 256, len(ids)))
            if compare_all:
                q, j = np.nonzero(x[queries] @ x.T >= least)
            else:
                entries, _ = greedy_search(quick, graph, quick[queries], np.full((len(queries), 1), medoid), 24)
                q, j = range_search(x, graph, x[queries], np.column_stack([entries, queries]), least, 0.1)
            q = queries[q]
            first = np.full(len(q), -1)
            for k in range(shards.shape[1] - 1, -1, -1):
                common = (shards[j] == shards[q, k][:, None]).any(axis=1)
                first[common] = shards[q[common], k]
            own = (q != j) & (first == shard) & (np.minimum(tile[q], tile[j]) == a) & (np.maximum(tile[q], tile[j]) == b)
            q, j = q[own], j[own]
            np.add.at(links, q, copies[j])
            joined.append(joining_pairs(label, q, j))
        some = np.flatnonzero(links)
        return pd.concat([
            pd.DataFrame({"vec_id": ids[some], "links": links[some], "other": ids[some]}),
            *(pd.DataFrame({"vec_id": ids[i], "links": 0, "other": ids[j]}) for i, j in joined if len(i))])

    return rows.groupBy("shard", "a", "b").applyInPandas(search, "vec_id long, links long, other long")


def audited_recall(vectors: DataFrame, counts: DataFrame, least: float) -> float:
    """The share of links to other vectors found for a bounded sample, by comparing it with every vector."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("audit"))).limit(AUDITED).join(counts, "vec_id", "left").toPandas()
    queries, found = np.stack(sample["vector"].tolist()), sample["links"].fillna(0).sum()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            near = 0
            for a in range(0, len(rows), 2048):
                part = rows.iloc[a:a + 2048]
                linked = (np.stack(part["vector"].tolist()) @ queries.T >= least).sum(axis=1)
                near += int(linked @ part["copies"].to_numpy(np.int64))
            yield pd.DataFrame({"near": [near]})

    there = vectors.select("vector", "copies").mapInPandas(compare, "near long").agg(F.sum("near")).first()[0]
    there -= sample["copies"].sum()
    return found / there if there > 0 else 1.0


def linked_vectors(table: DataFrame, least: float = 0.9, overlap: int = 3, recall: float = 0.97) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding).

    Vectors link at a cosine of ``least`` or more, in double precision.
    Those that are null or zero, or hold null or non-finite components, link
    with nothing.  component_id is the smallest vec_id that links reach.  Rows
    that repeat an id count as one vector, and all get its result.
    """
    work = Workspace(table.sparkSession, "embedding-dedup")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    every = work.keep(usable_vectors(table).withColumn("length", length).select(
        "vec_id", F.transform("vector", lambda v: v / F.col("length")).alias("vector")), "every")
    vectors = work.keep(every.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).select(
        "vec_id", "vector", "copies"), "vectors")
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"))
    n = vectors.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    count = min(MOST_CENTRES, -(-n * overlap // SHARD_ROWS) if n > SHARD_ROWS else 1)
    found, attempt = centres(vectors, count), 0
    while True:
        overlap = min(overlap, len(found))
        placed = units(work.keep(place(vectors, found, overlap), f"placed-{attempt}"))
        lists = work.keep(neighbour_lists(placed), f"graph-{attempt}")
        links = work.keep(links_in_units(placed.join(lists, "vec_id"), least), f"links-{attempt}")
        counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        if audited_recall(vectors, counts, least) >= recall:
            break
        if overlap == len(found):  # every shard holds all vectors, and the first one counts their links
            links = work.keep(links_in_units(placed.where("shard = 0"), least, True), "links-compared")
            counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
            break
        overlap, attempt = 2 * overlap, attempt + 1
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), work)
    results = vectors.select("vec_id", "copies").join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        F.col("vec_id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"))
    repeated = vectors.where("copies > 1").select("vector", F.col("vec_id").alias("its_first"))
    firsts = work.keep(every.join(repeated, "vector").select("vec_id", "its_first"), "firsts")
    rows = rows.join(firsts, "vec_id", "left").withColumn("first", F.coalesce("its_first", "vec_id"))
    component = F.coalesce("component", "vec_id")
    return rows.join(results, "first", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near copies, its group, and whether it stays."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
