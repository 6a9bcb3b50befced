"""Shared setup of the jobs: the estate's tables, rules and the parent graph."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import loading
from portage.operators.rules import Rule, collect_rules, rules_by_table
from portage.sources.tables import LEGACY_SCHEMA, SOURCE_TABLES, read_sources, read_table
from portage.sources.workspace import new_workspace, use_session_defaults


@dataclass
class Estate:
    """The inputs of a migration: sources, rules and catalog, all lazy except rules."""

    spark: SparkSession
    base_dir: str
    sources: dict[str, DataFrame]
    rules_df: DataFrame
    rules: list[Rule]
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def by_table(self) -> dict[str, list[Rule]]:
        return rules_by_table(self.rules)

    def legacy_parents(self) -> dict[str, set[str]]:
        """Parents of each source table from the legacy schema's declared keys."""
        if "parents" not in self._cache:
            fks = self.table("fk_constraints").filter(
                (F.col("table_schema") == LEGACY_SCHEMA) & (F.col("referenced_table_schema") == LEGACY_SCHEMA)
            ).select("table_name", "referenced_table_name").distinct().collect()
            parents: dict[str, set[str]] = {}
            for r in fks:
                if r.table_name != r.referenced_table_name:
                    parents.setdefault(r.table_name, set()).add(r.referenced_table_name)
            self._cache["parents"] = parents
        return self._cache["parents"]


def open_estate(spark: SparkSession, base_dir: str) -> Estate:
    use_session_defaults(spark)
    sources = read_sources(spark, base_dir)
    rules_df = read_table(spark, base_dir, "mapping_rules")
    return Estate(spark, base_dir, sources, rules_df, collect_rules(rules_df))


@dataclass
class LoadedEstate:
    estate: Estate
    workspace: str
    results: list[loading.LoadResult]
    loads: DataFrame
    targets: dict[str, DataFrame]


def full_load(estate: Estate, job: str, tables: list[str] | None = None,
              workspace: str | None = None, in_order: bool = True) -> LoadedEstate:
    """Run a full load into a new workspace and read back its targets.

    With ``in_order`` parents come first, and a reference cycle stops the load.
    """
    ws = workspace or new_workspace(estate.spark, job)
    results = loading.run_load(estate.spark, estate.sources, estate.rules, estate.legacy_parents() if in_order else {}, ws,
                               tables=tables)
    loads = loading.results_frame(estate.spark, results)
    loading.sinks.write_table(loads.coalesce(1), os.path.join(ws, "load_results"))
    by_table = {t: r for t, r in estate.by_table.items() if tables is None or t in tables}
    targets = loading.read_targets(estate.spark, ws, estate.sources, by_table)
    loading.save_target_schemas(estate.spark, ws, {t: df.schema for t, df in targets.items()})
    return LoadedEstate(estate, ws, results, loads, targets)


def finished_load(estate: Estate, load_dir: str) -> LoadedEstate:
    """A load that ran earlier, from the folder of its targets and results."""
    loads = estate.spark.read.schema(loading.LOAD_RESULT_SCHEMA).parquet(os.path.join(load_dir, "load_results"))
    loaded = {r.table_name for r in loads.select("table_name").collect()}  # one row for each table
    by_table = {t: r for t, r in estate.by_table.items() if t in loaded}
    return LoadedEstate(estate, load_dir, [], loads, loading.read_targets(
        estate.spark, load_dir, estate.sources, by_table))


__all__ = ["Estate", "LoadedEstate", "open_estate", "finished_load", "full_load", "SOURCE_TABLES", "LEGACY_SCHEMA"]
