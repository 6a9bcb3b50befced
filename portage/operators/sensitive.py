"""Sensitive-data classification by column name and by value.

Name detection is a projection over the catalog (ten patterns evaluated per
row, no join).  Value detection runs the ordered value patterns over (column,
value, count) rows: single cells in a scan, or values that a profile has
grouped anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portage.functions.patterns import name_categories, value_category


def pii_by_name(catalog: DataFrame) -> DataFrame:
    """One row per catalog column and matching name category."""
    cols = catalog.select("table_schema", "table_name", "column_name").dropDuplicates()
    return cols.select(
        "table_schema", "table_name", "column_name",
        F.explode(name_categories(F.col("column_name"))).alias("category"),
    )


def pii_by_value(groups: DataFrame) -> DataFrame:
    """(table_name, column_name, category, value_count) over every non-null value."""
    return (
        groups.filter(F.col("value").isNotNull())
        .withColumn("category", value_category(F.col("value")))
        .filter(F.col("category").isNotNull())
        .groupBy("table_name", "column_name", "category")
        .agg(F.sum("value_count").cast("long").alias("value_count"))
    )


REPORTED_VALUE_CATEGORIES = ("email", "ssn", "phone")


def value_category_counts() -> list:
    """Aggregates over a grouped (value, value_count) table: matches per category."""
    cat = value_category(F.col("value"))
    return [F.sum(F.when(F.col("value").isNotNull() & (cat == c), F.col("value_count"))).alias(f"pii_{c}")
            for c in REPORTED_VALUE_CATEGORIES]


def value_hits_from_stats(stats: DataFrame) -> DataFrame:
    """(table_name, column_name, category, value_count) from the per-category columns."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"pii_{c}").cast("long").alias("value_count"))
        for c in REPORTED_VALUE_CATEGORIES])).alias("p")
    return stats.select("table_name", "column_name", pairs).select(
        "table_name", "column_name", "p.category", "p.value_count").filter(F.col("value_count") > 0)


def column_categories(name_hits: DataFrame, value_hits: DataFrame) -> DataFrame:
    """(table_name, column_name, categories array, by_name, by_value) per flagged column."""
    both = name_hits.select(
        "table_name", "column_name", "category", F.lit(True).alias("by_name"), F.lit(False).alias("by_value")
    ).unionByName(
        value_hits.select(
            "table_name", "column_name", "category", F.lit(False).alias("by_name"), F.lit(True).alias("by_value")
        )
    )
    return both.groupBy("table_name", "column_name").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.max("by_name").alias("by_name"),
        F.max("by_value").alias("by_value"),
    )


def pii_table_summary(flags: DataFrame) -> DataFrame:
    """Per table with a flagged column: sorted flagged columns, categories, methods."""
    return flags.groupBy("table_name").agg(
        F.array_join(F.sort_array(F.collect_set("column_name")), ",").alias("flagged_columns"),
        F.count_distinct("column_name").cast("int").alias("flagged_count"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))), ",").alias("categories"),
        F.max("by_name").alias("by_name"),
        F.max("by_value").alias("by_value"),
    ).select(
        "table_name", "flagged_columns", "flagged_count", "categories",
        F.array_join(F.array(
            F.when(F.col("by_name"), F.lit("name")), F.when(F.col("by_value"), F.lit("value"))
        ), ",").alias("methods"),
    )
