"""Jobs over tables that no catalog, rule or mark describes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.functions.text import value_digest
from portage.operators import composite
from portage.operators.composite import Key, Reference
from portage.operators.frames import union_all
from portage.operators.validation import null_counts
from portage.sources import sinks
from portage.sources.tables import read_table
from portage.sources.workspace import new_workspace, use_utc

#: The parents of each table of an order-processing schema.
ORDER_TABLES: dict[str, tuple[str, ...]] = {
    "region": (), "nation": ("region",), "customer": ("nation",), "supplier": ("nation",), "part": (),
    "orders": ("customer",), "lineitem": ("orders", "part", "supplier"),
}
CATALOG_KEY = Key("column_catalog", ("table_schema", "table_name", "column_name"))
COMPOSITE_KEYS = (Key("lineitem", ("l_orderkey", "l_linenumber")), Key("audit_log", ("chain_id", "entry_id")), CATALOG_KEY)
COMPOSITE_REFERENCES = (
    Reference("mapping_proposals", ("source_schema", "source_table", "source_column"), CATALOG_KEY),
    Reference("fk_constraints", ("table_schema", "table_name", "column_name"), CATALOG_KEY),
    Reference("fk_constraints", ("referenced_table_schema", "referenced_table_name", "referenced_column_name"), CATALOG_KEY),
    Reference("audit_log", ("chain_id", "prev_hash"), Key("audit_log", ("chain_id", "entry_hash"))),
)
PROFILE = ("table_name string, column_name string, ordinal int, load_level int, row_count long, null_count long, cardinality long")


def load_levels(parents: dict[str, tuple[str, ...]]) -> dict[str, int]:
    """0 for a table without parents, else one more than its highest parent."""
    levels: dict[str, int] = {}
    while len(levels) < len(parents):
        ready = {t: 1 + max((levels[p] for p in ps if p != t), default=-1) for t, ps in parents.items()
                 if t not in levels and all(p in levels or p == t for p in ps)}
        if not ready:
            raise ValueError("tables refer to each other in a cycle or to unknown ones: " + ", ".join(sorted(set(parents) - set(levels))))
        levels |= ready
    return levels


def column_profile(table: str, rows: DataFrame, level: int) -> DataFrame:
    """One row for each column, from one pass; values are counted by their digests."""
    spark = rows.sparkSession
    cells = F.explode(F.array(*(F.struct(F.lit(k).alias("ordinal"), value_digest(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                                for k, f in enumerate(rows.schema.fields, 1)))).alias("c")
    values = rows.select(cells).groupBy("c.ordinal", "c.value").agg(F.count("*").alias("n"))
    counts = values.groupBy("ordinal").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("cardinality"))
    columns = spark.createDataFrame([(table, f.name, k, level) for k, f in enumerate(rows.schema.fields, 1)],
                                    "table_name string, column_name string, ordinal int, load_level int")
    return columns.join(counts, "ordinal", "left").fillna(0).select(*(c.split()[0] for c in PROFILE.split(", ")))


def migrate_new_schema(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                       parents: dict[str, tuple[str, ...]] = ORDER_TABLES) -> DataFrame:
    """Profiles and loads all tables of ``parents`` as they are, parents first, and validates what was stored.

    Columns and types come from the tables.  Targets in ``target_dir`` are
    replaced; the profile and the results are stored beside them.
    """
    use_utc(spark)
    target_dir = target_dir or new_workspace(spark, "new-schema")
    tables, stored, profiles = {t: read_table(spark, base_dir, t) for t in parents}, {}, []
    for table, level in sorted(load_levels(parents).items(), key=lambda t: (t[1], t[0])):
        path = os.path.join(target_dir, "targets", table)
        sinks.write_table(tables[table], path)
        stored[table] = spark.read.schema(tables[table].schema).parquet(path)
        profiles.append(column_profile(table, tables[table], level))
    path = os.path.join(target_dir, "profile")
    sinks.write_table(union_all(profiles, spark, PROFILE), path)
    found = null_counts(stored).select("table_name", "column_name", F.col("rows").alias("target_rows"), F.col("nulls").alias("target_nulls"))
    report = spark.read.schema(PROFILE).parquet(path).join(found, ["table_name", "column_name"])
    wrong = report.where("row_count <> target_rows OR null_count <> target_nulls").select("table_name").distinct()
    report = report.join(wrong.withColumn("status", F.lit("FAILED")), "table_name", "left").fillna("OK", ["status"])
    path = os.path.join(target_dir, "load_results")
    sinks.write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def verify_composite_keys(spark: SparkSession, base_dir: str, keys: tuple[Key, ...] = COMPOSITE_KEYS,
                          references: tuple[Reference, ...] = COMPOSITE_REFERENCES) -> DataFrame:
    """Keys and references over several columns, each with its violations."""
    use_utc(spark)
    names = {k.table for k in keys} | {t for r in references for t in (r.table, r.parent.table)}
    return composite.verify(spark, {t: read_table(spark, base_dir, t) for t in names}, list(keys), list(references))
