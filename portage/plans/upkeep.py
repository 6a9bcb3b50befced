"""Jobs that change the targets of an earlier load in place.

``workspace`` is the folder of that load.  Readers find every target through its
published version (``portage.sources.versions``), so a job that breaks off at
any point leaves whole targets and can simply be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import loading
from portage.operators.merging import merge_table
from portage.operators.rules import apply_rules, mark_column
from portage.plans.common import Estate, full_load, open_estate
from portage.plans.migration import current_marks, validation_report
from portage.sources import sinks, versions
from portage.sources.tables import SOURCE_SCHEMAS
from portage.sources.versions import Version

SOURCE_KEYS = {table: columns[0][0] for table, columns in SOURCE_SCHEMAS.items()}


def written(spark: SparkSession, rows: list[tuple], schema: str, workspace: str, name: str) -> DataFrame:
    """A small report, stored in the workspace and read back."""
    path = os.path.join(workspace, name)
    sinks.write_table(spark.createDataFrame(rows, schema).coalesce(1), path)
    return spark.read.schema(schema).parquet(path)


def merge_incremental_load(spark: SparkSession, base_dir: str, workspace: str,
                           keys: dict[str, str] | None = None, tables: list[str] | None = None) -> DataFrame:
    """Merges rows at or above each table's mark into its target, so that updated rows replace their old copies.

    Tables without a usable mark are merged whole.  ``keys`` names the key
    column of each source table; ``tables`` are those to merge, all by default.
    """
    estate, keys = open_estate(spark, base_dir), keys or SOURCE_KEYS
    by_table = loading.check_ready(estate.sources, estate.rules, tables)
    marks, current, results = current_marks(spark, estate, workspace), versions.published(spark, workspace), []
    parents = {t: p & set(by_table) for t, p in estate.legacy_parents().items()}
    for table in loading.load_order(list(by_table), parents):
        source, rules = estate.sources[table], by_table[table]
        column, value = marks.get(table, (None, None))
        usable = value if column is not None and column == mark_column(rules, source.columns) else None
        results.append(merge_table(spark, table, source, rules, keys[table], workspace, usable, current.get(table)))
    return written(spark, [(r.table_name, r.rows_added, r.rows_replaced, r.rows_in_target_after) for r in results],
                   "table_name string, rows_added bigint, rows_replaced bigint, rows_in_target_after bigint",
                   workspace, "merge_results")


def publishable(statuses: dict[str, str], parents: dict[str, set[str]]) -> set[str]:
    """The tables that passed and whose parents are all publishable; none on or below a cycle is."""
    out: set[str] = set()
    while more := {t for t, status in statuses.items() if t not in out and status == "OK"
                   and (parents.get(t, set()) & set(statuses)) - {t} <= out}:
        out |= more
    return out


def migrate_with_rollback(spark: SparkSession, base_dir: str, workspace: str) -> DataFrame:
    """Loads every table anew, and publishes only what passes validation.

    The new targets are written and judged beside the present ones.  A table is
    published if it and all its parents passed, and all of them in one step.
    Any other keeps its earlier target and mark; what was written for it stays
    in its folder under ``attempts`` for inspection.
    """
    estate = open_estate(spark, base_dir)
    attempt = os.path.join("attempts", os.path.basename(versions.new_folder("all")))
    new = full_load(estate, "reload", workspace=os.path.join(workspace, attempt), in_order=False)
    report = validation_report(new)
    statuses = {r.table_name: (r.status, r.target_rows) for r in report.select("table_name", "status", "target_rows").collect()}
    passed = publishable({t: status for t, (status, _) in statuses.items()}, estate.legacy_parents())
    versions.publish(spark, workspace, [reloaded(estate, attempt, r) for r in new.results if r.table_name in passed])
    found = loading.read_targets(spark, workspace, estate.sources, {t: estate.by_table[t] for t in statuses})
    rows = [(t, status, "published" if t in passed else "kept",
             count if t in passed else found[t].count() if t in found else 0) for t, (status, count) in statuses.items()]
    return written(spark, rows, "table_name string, status string, outcome string, target_rows bigint",
                   workspace, "reload_results")


def reloaded(estate: Estate, attempt: str, result: loading.LoadResult) -> Version:
    """The version that a finished full load below ``attempt`` makes."""
    folder = f"{attempt}/targets/{result.table_name}/{sinks.BATCH_COLUMN}={sinks.FULL_BATCH}"
    mark = result.watermark_column
    kind = estate.sources[result.table_name].schema[mark].dataType.simpleString() if mark else None
    return Version(result.table_name, {sinks.FULL_BATCH: (folder, result.rows_migrated)} if result.rows_migrated else {},
                   mark, kind, result.watermark_value_after)
