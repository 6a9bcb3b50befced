"""Keys and references that span several columns.

A row with a null, empty or blank value in one of the columns is incomplete:
it breaks a key, and a reference is not checked for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.functions.text import is_present, value_text
from portage.operators.frames import union_all

COLUMNS = ("kind string, table_name string, column_names string, ref_table string, ref_columns string, "
           "incomplete_rows long, violations long, holds boolean")


@dataclass(frozen=True)
class Key:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Reference:
    table: str
    columns: tuple[str, ...]
    parent: Key


def combinations(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(values, complete, n): each combination of values as text, and its number of rows; incomplete rows are one."""
    texts = [value_text(F.col(f"`{c}`")) for c in columns]
    complete: Column = F.lit(True)
    for text in texts:
        complete = complete & is_present(text)
    values = F.when(complete, F.struct(*(t.alias(f"v{k}") for k, t in enumerate(texts))))
    return rows.select(values.alias("values")).groupBy("values").agg(F.count("*").alias("n")).withColumn(
        "complete", F.col("values").isNotNull())


def key_result(rows: DataFrame, key: Key) -> DataFrame:
    """Violations are incomplete rows and all rows of a combination beyond its first."""
    n, complete = F.col("n"), F.col("complete")
    bad = F.coalesce(F.sum(F.when(complete, n - 1).otherwise(n)), F.lit(0)).alias("violations")
    counts = combinations(rows, key.columns).agg(
        F.coalesce(F.sum(F.when(~complete, n)), F.lit(0)).alias("incomplete_rows"), bad, F.count_if(complete).alias("present"))
    return counts.select(
        F.lit("key").alias("kind"), F.lit(key.table).alias("table_name"), F.lit(",".join(key.columns)).alias("column_names"),
        F.lit(None).cast("string").alias("ref_table"), F.lit(None).cast("string").alias("ref_columns"), "incomplete_rows", "violations",
        ((F.col("violations") == 0) & (F.col("present") > 0)).alias("holds"))


def reference_result(rows: DataFrame, parents: DataFrame, reference: Reference) -> DataFrame:
    """Violations are the complete combinations that no single parent row holds."""
    parent = reference.parent
    known = combinations(parents, parent.columns).where("complete").select("values", F.lit(True).alias("known"))
    found = combinations(rows, reference.columns).join(known, "values", "left")
    complete = F.col("complete")
    counts = found.agg(
        F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).alias("incomplete_rows"),
        F.count_if(complete & F.col("known").isNull()).alias("violations"), F.count_if(complete).alias("present"))
    return counts.select(
        F.lit("reference").alias("kind"), F.lit(reference.table).alias("table_name"), F.lit(",".join(reference.columns)).alias("column_names"),
        F.lit(parent.table).alias("ref_table"), F.lit(",".join(parent.columns)).alias("ref_columns"), "incomplete_rows", "violations",
        ((F.col("violations") == 0) & (F.col("present") > 0)).alias("holds"))


def verify(spark: SparkSession, tables: dict[str, DataFrame], keys: list[Key], references: list[Reference]) -> DataFrame:
    """One row for each key and reference, with its violations."""
    return union_all([key_result(tables[k.table], k) for k in keys]
                     + [reference_result(tables[r.table], tables[r.parent.table], r) for r in references], spark, COLUMNS)
