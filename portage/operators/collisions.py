"""Rules that give different source values the same target value."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.functions.text import value_digest
from portage.operators.frames import union_all
from portage.operators.rules import Rule, rule_columns
from portage.sources.sinks import write_once

NO_VALUE = b""  # stands for null, which is a value like any other


def value_pairs(source: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """(source_table, ordinal, s, t, n): every pair of source and target value of each rule, and its rows."""
    results = source.select("*", F.struct(*rule_columns(rules)).alias("__results"))
    kinds = results.schema["__results"].dataType
    cells = F.explode(F.array(*(F.struct(
        F.lit(r.ordinal).alias("ordinal"),
        F.coalesce(value_digest(F.col(f"`{r.source_column}`"), source.schema[r.source_column].dataType), F.lit(NO_VALUE)).alias("s"),
        F.coalesce(value_digest(F.col("__results").getField(r.target_column), kinds[r.target_column].dataType), F.lit(NO_VALUE)).alias("t"))
        for r in rules))).alias("c")
    return results.select(cells).groupBy("c.ordinal", "c.s", "c.t").agg(F.count("*").alias("n")).select(
        F.lit(table).alias("source_table"), "ordinal", "s", "t", "n")


def reconcile_values(spark: SparkSession, sources: dict[str, DataFrame], rules: list[Rule], folder: str) -> DataFrame:
    """For each rule, how many source values it merges, and how many rows hold one of them.

    A source value is merged if a different one gets the same target value
    anywhere.  ``rules`` must resolve over their tables.  Pairs are counted
    before they are compared, so a frequent value is one row.
    """
    rules = [r for r in rules if r.source_table in sources and r.source_column in sources[r.source_table].columns]
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.source_table, []).append(r)
    pairs = write_once(union_all([value_pairs(sources[t], t, some) for t, some in by_table.items()], spark,
                                 "source_table string, ordinal int, s binary, t binary, n long"), os.path.join(folder, "pairs"))
    rule = ["source_table", "ordinal"]
    results = pairs.groupBy(*rule, "t").agg(F.count("*").alias("sources"))
    shared = results.where("sources > 1").select(*rule, "t", F.lit(True).alias("shared"))
    values = pairs.join(shared, [*rule, "t"], "left").groupBy(*rule, "s").agg(
        F.sum("n").alias("n"), F.coalesce(F.bool_or("shared"), F.lit(False)).alias("merged"))
    counts = values.groupBy(*rule).agg(
        F.count("*").alias("source_values"), F.count_if("merged").alias("merged_values"),
        F.sum(F.when(F.col("merged"), F.col("n")).otherwise(0)).alias("merged_rows"))
    counts = counts.join(results.groupBy(*rule).agg(F.count("*").alias("target_values")), rule)
    every = spark.createDataFrame([(r.source_table, r.ordinal, r.source_column, r.target_column) for r in rules],
                                  "source_table string, ordinal int, source_column string, target_column string")
    found = every.join(counts, rule, "left").fillna(0)
    return found.select(*every.columns, "source_values", "target_values", "merged_values", "merged_rows",
                        ((F.col("target_values") == 1) & (F.col("source_values") > 1)).alias("constant"))
