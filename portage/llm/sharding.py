"""Shards of nearly equal bytes from groups of documents that stay together.

Documents with equal texts form a group, which no shard border may cut.  Groups
are balanced by Karmarkar-Karp differencing.  It works on a bounded number of
items: every large group by itself, and the many small ones bundled by a hash.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table

BUNDLES = 1 << 16
SLICE_BITS = 12  # so many bits of a row's place name the part of a shard in which it is numbered


def balance(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, so that the sums of ``sizes`` are nearly equal.

    Each item starts as a partial partition: itself in one shard, nothing in
    the others.  The two partitions of largest spread are combined, the
    fullest shard of one with the emptiest of the other, until one is left.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    sums = {k: np.r_[np.int64(size), np.zeros(shards - 1, np.int64)] for k, size in enumerate(sizes)}
    spreads = [(-int(size) if shards > 1 else 0, k) for k, size in enumerate(sizes)]
    heapq.heapify(spreads)
    joined = []
    while len(spreads) > 1:
        (_, a), (_, b) = heapq.heappop(spreads), heapq.heappop(spreads)
        total = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order] - total[order[-1]]
        new = len(sizes) + len(joined)
        joined.append((a, b, order.astype(np.int32)))
        sums[new] = total
        heapq.heappush(spreads, (-int(total[0]), new))
    names = {spreads[0][1]: np.arange(shards)}
    for k in range(len(joined) - 1, -1, -1):
        a, b, order = joined[k]
        mine = np.empty(shards, np.int64)
        mine[order] = names.pop(len(sizes) + k)
        names[a], names[b] = mine, mine[::-1]
    return np.array([names[k][0] for k in range(len(sizes))])


def plan_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """(item, shard) from ``sizes`` (group_id, size), with one or more rows for each group.

    A group above a fixed part of the total is an item by its own id, any
    other belongs to the item of its id modulo ``BUNDLES``.  So there are fewer
    than 2 * BUNDLES items, however many groups there are.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    groups = sizes.groupBy("group_id").agg(F.sum("size").alias("size"))
    item = F.when(F.col("size") > total / BUNDLES, F.col("group_id")).otherwise(bundle())
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).toPandas().sort_values("item")
    plan = pd.DataFrame({"item": items["item"].astype("int64"), "shard": balance(items["size"].to_numpy(np.int64), shards)})
    return sizes.sparkSession.createDataFrame(plan, "item long, shard int")


def bundle() -> Column:
    return F.pmod("group_id", F.lit(BUNDLES))


def place(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (group_id, place, ...) with their ``shard`` and ``slot``.

    Slots of a shard have no gaps, start at 0 and follow the 64-bit column
    ``place``.  Each slice of a shard is numbered by itself, so that no task
    has to order a whole shard.
    """
    plan = F.broadcast(plan)  # fewer than 2 * BUNDLES rows
    alone = plan.withColumnsRenamed({"item": "group_id", "shard": "own_shard"})
    rows = rows.join(alone, "group_id", "left").withColumn("item", bundle()).join(plan, "item", "left").withColumn(
        "shard", F.coalesce("own_shard", "shard")).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    ahead = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "slice").agg(F.count("*").alias("rows")).select(
        "shard", "slice", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("shard", "slice").orderBy("place")
    return rows.join(counts, ["shard", "slice"]).withColumn(
        "slot", F.col("ahead") + F.row_number().over(inside) - 1).drop("own_shard", "item", "slice", "ahead", "place", "group_id")


def measured(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of docs with size, group_id and place; a null text counts as an empty one.

    A size is the bytes of the text and one more.  Two texts with the same
    hash would only share a group.
    """
    text = F.coalesce("text", F.lit(""))
    size, group = (F.octet_length(text) + 1).cast("long"), F.xxhash64(text)
    return docs.select(*columns, size.alias("size"), group.alias("group_id"), F.xxhash64("doc_id", group).alias("place"))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Writes ``docs`` (doc_id, text, ...) to a folder for each shard below ``path``, in the order of their slots.

    A column ``shard`` or ``slot`` that ``docs`` has is replaced.
    """
    plan = plan_shards(measured(docs), shards)
    kept = [F.col(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = place(measured(docs, F.struct(*kept).alias("row")), plan)
    rows.select("row.*", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document.

    Rows that repeat an id each get a slot.  ``grown_shard``, the place after
    one more shard, is null: balanced bytes do not keep documents in place.
    """
    docs = read_table(spark, base_dir, "documents")
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    rows = Workspace(spark, "sharding").keep(measured(docs, F.col("doc_id"), crc), "sizes")
    return place(rows, plan_shards(rows, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
