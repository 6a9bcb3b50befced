"""Dependency graphs between tables and between rows.

Table-level graphs (the estate's declared foreign keys) are peeled level by
level with anti joins: level 0 is every node without a parent, level k every
node whose parents all have a level below k, which gives each node the
longest path from a root.  Each round is one set of joins; its result is
checkpointed to the shared checkpoint folder so lineage stays short however
deep the graph is.  Nodes never peeled lie on a cycle or below one.

Cycles are found by handing labels down the edges, so that the work grows
with the edges and not with the pairs of related nodes.

Transitive ancestry is computed by semi-naive iteration: each round only
extends the pairs found in the previous round.

Row-level levels follow the fixed parent-before-child order of the table
graph, so they need one join per referencing table and no iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.sources.workspace import checkpoint_root


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def node_label(schema_col: str, table_col: str) -> F.Column:
    return F.concat_ws(".", F.col(schema_col), F.col(table_col))


def estate_nodes(catalog: DataFrame) -> DataFrame:
    """Distinct (table_schema, table_name) pairs of the catalog, with a node label."""
    return (
        catalog.select("table_schema", "table_name").dropDuplicates()
        .withColumn("node", F.struct("table_schema", "table_name"))
    )


def estate_edges(nodes: DataFrame, fks: DataFrame) -> DataFrame:
    """(parent, child) node structs: one per distinct declared parent/child pair.

    Self edges, repeated edges and edges with an endpoint outside ``nodes``
    are dropped.
    """
    e = fks.select(
        F.struct(F.col("referenced_table_schema").alias("table_schema"),
                 F.col("referenced_table_name").alias("table_name")).alias("parent"),
        F.struct("table_schema", "table_name").alias("child"),
    ).filter(F.col("parent") != F.col("child")).dropDuplicates()
    keys = nodes.select("node")
    return (
        e.join(keys.withColumnRenamed("node", "parent"), "parent", "left_semi")
        .join(keys.withColumnRenamed("node", "child"), "child", "left_semi")
    )


def peel_levels(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, level) for every node not on or below a cycle.

    ``nodes`` has a ``node`` column; ``edges`` has ``parent`` and ``child``.
    Stops when a round peels nothing.
    """
    keys = _cut(spark, nodes.select("node").distinct())
    edges = _cut(spark, edges.select("parent", "child").distinct())
    assigned = None
    level = 0
    frontier = keys.join(edges.select(F.col("child").alias("node")), "node", "left_anti")
    while True:
        frontier = _cut(spark, frontier.withColumn("level", F.lit(level)))
        if frontier.isEmpty():
            break
        assigned = frontier if assigned is None else _cut(spark, assigned.unionByName(frontier))
        level += 1
        open_edges = edges.join(assigned.select(F.col("node").alias("parent")), "parent", "left_anti")
        frontier = (
            keys.join(assigned.select("node"), "node", "left_anti")
            .join(open_edges.select(F.col("child").alias("node")), "node", "left_anti")
        )
    if assigned is None:
        return keys.withColumn("level", F.lit(None).cast("int")).limit(0)
    return assigned.select("node", F.col("level").cast("int"))


def ancestor_pairs(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """All (ancestor, node) pairs reachable along edges, cycles included.

    A node on a cycle appears as its own ancestor here; callers drop those
    pairs when a node must not count itself.
    """
    step = _cut(spark, edges.select(F.col("parent").alias("ancestor"), F.col("child").alias("node")).distinct())
    closure = step
    delta = step
    while True:
        hop = step.select(F.col("ancestor").alias("node"), F.col("node").alias("reached"))
        grown = (
            delta.join(hop, "node")
            .select("ancestor", F.col("reached").alias("node"))
            .distinct()
        )
        new = _cut(spark, grown.join(closure, ["ancestor", "node"], "left_anti"))
        if new.isEmpty():
            break
        closure = _cut(spark, closure.unionByName(new))
        delta = new
    return closure


def _between_cycles(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The edges left when those from nodes without parents, and to nodes without children, are dropped until none is."""
    edges, count = _cut(spark, edges), None
    while count != (count := edges.count()):
        edges = _cut(spark, edges.join(edges.select(F.col("child").alias("parent")).distinct(), "parent", "left_semi").join(
            edges.select(F.col("parent").alias("child")).distinct(), "child", "left_semi"))
    return edges


def cycle_members(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node) for every node on a cycle; ``edges`` holds (parent, child) without self edges.

    Each node takes the largest label among itself and its ancestors.  Those
    that carry a node's label and also lead to that node lie on its cycles.
    They are set aside, and the search goes on among the rest.  Only one label
    for each node is kept, never its list of ancestors.
    """
    edges, found = edges.select("parent", "child").distinct(), []
    while not (edges := _between_cycles(spark, edges)).isEmpty():
        labels = edges.select(F.explode(F.array("parent", "child")).alias("node")).distinct().withColumn("label", F.col("node"))
        moved = True
        while moved:
            handed = edges.join(labels.withColumnRenamed("node", "parent"), "parent").groupBy(F.col("child").alias("node")).agg(
                F.max("label").alias("handed"))
            labels = _cut(spark, labels.join(handed, "node", "left").select(
                "node", F.greatest("label", "handed").alias("label"), F.coalesce(F.col("handed") > F.col("label"), F.lit(False)).alias("moved")))
            moved = not labels.where("moved").isEmpty()
            labels = labels.drop("moved")
        alike = _cut(spark, edges.join(labels.withColumnRenamed("node", "parent"), "parent").join(
            labels.select(F.col("node").alias("child"), "label"), ["child", "label"]))
        members = new = _cut(spark, labels.where("node = label"))
        while not new.isEmpty():
            leading = alike.join(new.withColumnRenamed("node", "child"), ["child", "label"]).select(F.col("parent").alias("node"), "label")
            new = _cut(spark, leading.distinct().join(members, ["node", "label"], "left_anti"))
            members = _cut(spark, members.unionByName(new))
        found.append(members.join(members.groupBy("label").count().where("count > 1"), "label", "left_semi").select("node"))
        edges = alike.join(members.select(F.col("node").alias("parent")), "parent", "left_anti").join(
            members.select(F.col("node").alias("child")), "child", "left_anti").select("parent", "child")
    return reduce(DataFrame.unionByName, found) if found else edges.select(F.col("parent").alias("node"))


def parents_list(edges: DataFrame, label) -> DataFrame:
    """(node, parents) with parents as sorted distinct labels."""
    return edges.groupBy(F.col("child").alias("node")).agg(
        F.sort_array(F.collect_set(label(F.col("parent")))).alias("parents")
    )


def struct_label(c: F.Column) -> F.Column:
    return F.concat_ws(".", c["table_schema"], c["table_name"])


# Row-level reference graph of the five legacy tables: (child table, child key,
# reference column, parent table, parent key), listed parents before children.
ROW_REFERENCES: list[tuple[str, str, str, str, str]] = [
    ("prv_tbl", "prv_id", "dept_id", "dept_master", "dept_id"),
    ("enc_log", "enc_id", "pat_id", "patient_records", "pat_id"),
    ("enc_log", "enc_id", "prv_id", "prv_tbl", "prv_id"),
    ("dx_codes", "dx_id", "enc_id", "enc_log", "enc_id"),
]
ROW_KEYS: dict[str, str] = {
    "dept_master": "dept_id",
    "prv_tbl": "prv_id",
    "patient_records": "pat_id",
    "enc_log": "enc_id",
    "dx_codes": "dx_id",
}


def row_levels(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, level) for every distinct row key of the five tables.

    Tables are visited parents first; each child's level is one more than the
    largest level among the parent rows it references, 0 without any.  Each
    step is a join of distinct (key, reference) pairs with the parent levels;
    a hot parent key (one provider taking a tenth of all encounters) is split
    by adaptive skew-join handling, and parents small enough at run time are
    broadcast by adaptive execution.  Levels of a table that other tables
    refer to are checkpointed, so they are computed once and read twice.
    """
    levels: dict[str, DataFrame] = {}
    for table, key in ROW_KEYS.items():
        keys = tables[table].select(F.col(key).alias("row_key")).filter(F.col("row_key").isNotNull()).distinct()
        refs = [r for r in ROW_REFERENCES if r[0] == table]
        if not refs:
            levels[table] = keys.withColumn("level", F.lit(0))
            continue
        parent_hits = []
        for _, ckey, ref, ptable, _ in refs:
            pairs = tables[table].select(F.col(ckey).alias("row_key"), F.col(ref).alias("ref")).filter(
                F.col("row_key").isNotNull() & F.col("ref").isNotNull()
            ).distinct()
            plev = levels[ptable].select(F.col("row_key").alias("ref"), F.col("level").alias("plevel"))
            parent_hits.append(pairs.join(plev, "ref").select("row_key", "plevel"))
        hits = reduce(lambda a, b: a.unionByName(b), parent_hits)
        best = hits.groupBy("row_key").agg((F.max("plevel") + 1).alias("level"))
        levels[table] = keys.join(best, "row_key", "left").select(
            "row_key", F.coalesce("level", F.lit(0)).alias("level")
        )
        if any(r[3] == table for r in ROW_REFERENCES):
            levels[table] = _cut(keys.sparkSession, levels[table])
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(t).alias("table_name"), F.col("row_key").cast("long"), F.col("level").cast("int"))
         for t, df in levels.items()],
    )
