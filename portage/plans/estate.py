"""Estate-wide planning jobs over the column catalog and declared foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.operators import graph, sensitive
from portage.plans.profiling import PII_BY_NAME_SQL
from portage.sources.tables import read_table


def _graph(spark: SparkSession, base_dir: str):
    catalog = read_table(spark, base_dir, "column_catalog")
    nodes = graph.estate_nodes(catalog)
    edges = graph.estate_edges(nodes, read_table(spark, base_dir, "fk_constraints"))
    return catalog, nodes, edges


def _split(df: DataFrame, col: str = "node") -> DataFrame:
    return df.select(F.col(f"{col}.table_schema").alias("table_schema"),
                     F.col(f"{col}.table_name").alias("table_name"), *[c for c in df.columns if c != col])


def migration_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loadable estate table with its level, parents and load position."""
    _, nodes, edges = _graph(spark, base_dir)
    levels = graph.peel_levels(spark, nodes, edges)
    parents = graph.parents_list(edges, graph.struct_label)
    empty = F.array().cast("array<string>")
    out = _split(levels.join(parents, "node", "left").select(
        "node", "level", F.coalesce("parents", empty).alias("parents")))
    return out.select(
        "table_schema", "table_name", "level", "parents",
        F.row_number().over(Window.orderBy("level", "table_schema", "table_name")).cast("long").alias("load_position"))


def dependency_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estate tables on a foreign-key cycle or downstream of one."""
    _, nodes, edges = _graph(spark, base_dir)
    levels = graph.peel_levels(spark, nodes, edges)
    blocked = nodes.select("node").join(levels.select("node"), "node", "left_anti")
    inner = edges.join(blocked.withColumnRenamed("node", "parent"), "parent", "left_semi").join(
        blocked.withColumnRenamed("node", "child"), "child", "left_semi")
    cyc = graph.cycle_members(spark, inner).withColumn("on_cycle", F.lit(True))
    parents = graph.parents_list(edges, graph.struct_label)
    empty = F.array().cast("array<string>")
    return _split(blocked.join(cyc, "node", "left").join(parents, "node", "left").select(
        "node", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
        F.coalesce("parents", empty).alias("parents")))


def required_parent_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transitive parents of every estate table."""
    _, nodes, edges = _graph(spark, base_dir)
    closure = graph.ancestor_pairs(spark, edges).filter(F.col("ancestor") != F.col("node"))
    anc = closure.groupBy("node").agg(F.sort_array(F.collect_set(graph.struct_label(F.col("ancestor")))).alias("a"))
    empty = F.array().cast("array<string>")
    return _split(nodes.select("node").join(anc, "node", "left").select(
        "node", F.coalesce("a", empty).alias("ancestors"))).withColumn(
        "ancestor_count", F.size("ancestors").cast("long"))


def estate_table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per estate table: columns, keys, sensitive-named columns, parents and children."""
    catalog, nodes, edges = _graph(spark, base_dir)
    cols = catalog.dropDuplicates(["table_schema", "table_name", "column_name"])
    named = sensitive.pii_by_name(catalog).select("table_schema", "table_name", "column_name").distinct()
    sens = named.groupBy("table_schema", "table_name").agg(F.count(F.lit(1)).alias("sensitive_columns"))
    base = cols.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(F.col("column_key") == "PRI").alias("key_columns"))
    par = edges.groupBy(F.col("child").alias("node")).agg(F.count_distinct("parent").alias("parent_tables"))
    chi = edges.groupBy(F.col("parent").alias("node")).agg(F.count_distinct("child").alias("child_tables"))
    deg = _split(nodes.select("node").join(par, "node", "left").join(chi, "node", "left"))
    return (base.join(sens, ["table_schema", "table_name"], "left")
            .join(deg, ["table_schema", "table_name"], "left")
            .select("table_schema", "table_name", "column_count", "key_columns",
                    (F.col("key_columns") > 0).alias("has_primary_key"),
                    F.coalesce("sensitive_columns", F.lit(0)).cast("long").alias("sensitive_columns"),
                    F.coalesce("parent_tables", F.lit(0)).cast("long").alias("parent_tables"),
                    F.coalesce("child_tables", F.lit(0)).cast("long").alias("child_tables")))


# DuckDB: the estate graph as nodes and distinct parent -> child edges between known nodes.
_GRAPH_SQL = """
nodes AS (SELECT DISTINCT table_schema AS s, table_name AS t FROM column_catalog),
edges AS (
  SELECT DISTINCT f.referenced_table_schema AS ps, f.referenced_table_name AS pt, f.table_schema AS cs,
                  f.table_name AS ct
  FROM fk_constraints f
  JOIN nodes p ON p.s = f.referenced_table_schema AND p.t = f.referenced_table_name
  JOIN nodes c ON c.s = f.table_schema AND c.t = f.table_name
  WHERE NOT (f.referenced_table_schema = f.table_schema AND f.referenced_table_name = f.table_name)),
reach(a_s, a_t, n_s, n_t) AS (
  SELECT ps, pt, cs, ct FROM edges
  UNION
  SELECT r.a_s, r.a_t, e.cs, e.ct FROM reach r JOIN edges e ON r.n_s = e.ps AND r.n_t = e.pt)
"""

# DuckDB statement giving the same rows as required_parent_tables, for testing.
REQUIRED_PARENT_TABLES_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL}
SELECT n.s AS table_schema, n.t AS table_name,
       coalesce(list_sort(list(DISTINCT r.a_s || '.' || r.a_t) FILTER (WHERE r.a_s IS NOT NULL)), []) AS ancestors,
       count(DISTINCT r.a_s || '.' || r.a_t) AS ancestor_count
FROM nodes n LEFT JOIN reach r ON r.n_s = n.s AND r.n_t = n.t AND NOT (r.a_s = n.s AND r.a_t = n.t)
GROUP BY n.s, n.t
"""

# DuckDB statement giving the same rows as dependency_cycles, for testing.
DEPENDENCY_CYCLES_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL},
cyc AS (SELECT DISTINCT n_s AS s, n_t AS t FROM reach WHERE a_s = n_s AND a_t = n_t),
blocked AS (SELECT s, t FROM cyc
            UNION SELECT r.n_s, r.n_t FROM reach r JOIN cyc c ON r.a_s = c.s AND r.a_t = c.t),
par AS (SELECT cs, ct, list_sort(list(DISTINCT ps || '.' || pt)) AS parents FROM edges GROUP BY cs, ct)
SELECT b.s AS table_schema, b.t AS table_name,
       EXISTS (SELECT 1 FROM cyc c WHERE c.s = b.s AND c.t = b.t) AS on_cycle,
       coalesce(p.parents, []) AS parents
FROM blocked b LEFT JOIN par p ON p.cs = b.s AND p.ct = b.t
"""

# DuckDB statement giving the same rows as migration_order, for testing.
MIGRATION_ORDER_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL},
cyc AS (SELECT DISTINCT n_s AS s, n_t AS t FROM reach WHERE a_s = n_s AND a_t = n_t),
blocked AS (SELECT s, t FROM cyc
            UNION SELECT r.n_s, r.n_t FROM reach r JOIN cyc c ON r.a_s = c.s AND r.a_t = c.t),
ok AS (SELECT s, t FROM nodes EXCEPT SELECT s, t FROM blocked),
depth(s, t, d) AS (
  SELECT s, t, 0 FROM ok
  UNION
  SELECT e.cs, e.ct, d.d + 1 FROM depth d JOIN edges e ON e.ps = d.s AND e.pt = d.t
  JOIN ok o ON o.s = e.cs AND o.t = e.ct),
lv AS (SELECT s, t, max(d) AS level FROM depth GROUP BY s, t),
par AS (SELECT cs, ct, list_sort(list(DISTINCT ps || '.' || pt)) AS parents FROM edges GROUP BY cs, ct)
SELECT lv.s AS table_schema, lv.t AS table_name, CAST(lv.level AS INTEGER) AS level,
       coalesce(p.parents, []) AS parents,
       row_number() OVER (ORDER BY lv.level, lv.s, lv.t) AS load_position
FROM lv LEFT JOIN par p ON p.cs = lv.s AND p.ct = lv.t
"""

# DuckDB statement giving the same rows as estate_table_inventory, for testing.
ESTATE_TABLE_INVENTORY_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL},
cols AS (SELECT DISTINCT ON (table_schema, table_name, column_name) * FROM column_catalog),
sens AS (SELECT table_schema, table_name, count(DISTINCT column_name) AS k FROM ({PII_BY_NAME_SQL}) GROUP BY ALL),
base AS (SELECT table_schema, table_name, count(*) AS column_count,
                count(*) FILTER (WHERE column_key = 'PRI') AS key_columns FROM cols GROUP BY ALL),
up AS (SELECT cs AS s, ct AS t, count(*) AS n FROM edges GROUP BY ALL),
down AS (SELECT ps AS s, pt AS t, count(*) AS n FROM edges GROUP BY ALL)
SELECT b.table_schema, b.table_name, column_count, key_columns, key_columns > 0 AS has_primary_key,
       coalesce(sens.k, 0) AS sensitive_columns, coalesce(up.n, 0) AS parent_tables,
       coalesce(down.n, 0) AS child_tables
FROM base b
LEFT JOIN sens USING (table_schema, table_name)
LEFT JOIN up ON up.s = b.table_schema AND up.t = b.table_name
LEFT JOIN down ON down.s = b.table_schema AND down.t = b.table_name
"""
