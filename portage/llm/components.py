"""Connected components of a large link table, and spanning links inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portage.llm.tables import Workspace


def joining_pairs(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links (i, j), those between groups that ``label`` still holds apart.

    ``label`` maps each row to the smallest row of its group and is updated in
    place.  Links inside one group add nothing to connectivity and are left
    out, so a clique of n rows gives about n links instead of n * n / 2.
    """
    a, b = label[i], label[j]
    apart = a != b
    i, j, a, b = i[apart], j[apart], a[apart], b[apart]
    if len(i):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, up := label[label]):
            label[:] = up
    return i, j


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, 64-bit).

    ``component`` is the smallest node that links reach.  Each round points
    larger neighbours, then smaller ones, at the smallest node known, which
    halves path lengths; every round is written to the shared folder.  A hub
    is handled by pre-aggregated minima and joins that Spark can split.
    Null ends and self links are ignored; an empty table gives no rows.
    """
    edges = work.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}-0",
    )
    step, before = 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = edges.join(least, "u")
        edges = linked.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        )).alias("e")).select("e.u", "e.v").where("u <> v").distinct()
        edges = work.keep(edges, f"{name}-{step}")
