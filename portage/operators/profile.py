"""Column profiling: row counts, nulls, exact and approximate cardinality,
value histograms and deterministic samples.

Exact profiling of a wide table with one ``count_distinct`` per column would
multiply rows inside a single aggregate.  Instead every table is turned into
(table, column, value-as-text) cells once and grouped on that triple once;
null counts, distinct counts, histograms, samples and value-pattern scans are
all derived from that one grouped table.  The group-by does a map-side partial
aggregation, so a column with few values (however hot) shrinks to a handful
of rows per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.functions.text import rate4, value_text

LOW_CARDINALITY_MAX = 25
SAMPLE_SIZE = 10


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, repeated rows counted."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def table_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal) of every column, from the schemas."""
    rows = [(t, c, i + 1) for t, df in tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int")


def cells(tables: dict[str, DataFrame], collation: str | None = None) -> DataFrame:
    """(table_name, column_name, value) for every cell, values as text, nulls kept.

    Text compares exactly by default; a ``collation`` such as ``UNICODE_CI_AI``
    makes values that differ only in case or accents one value.
    """
    parts = []
    for name, df in tables.items():
        def text(c):
            t = value_text(F.col(f"`{c}`"))
            return F.collate(t, collation) if collation else t

        texts = df.select(*[text(c).alias(c) for c in df.columns])
        parts.append(
            texts.unpivot([], df.columns, "column_name", "value").select(
                F.lit(name).alias("table_name"), "column_name", "value")
        )
    return _union(parts)


def value_groups(tables: dict[str, DataFrame], collation: str | None = None) -> DataFrame:
    """(table_name, column_name, value, value_count) with one null group per column."""
    return cells(tables, collation).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("value_count")
    )


def few_valued(tables: dict[str, DataFrame], rows: int = 10_000) -> dict[str, DataFrame]:
    """The tables without the columns that cannot be of low cardinality.

    More than 25 distinct values among some rows rule a column out for good.
    So large columns are never grouped; the others still are, over all rows.
    """
    out = {}
    for name, df in tables.items():
        some = df.limit(rows).agg(*[F.size(F.collect_set(value_text(F.col(f"`{c}`")))).alias(f"c{k}") for k, c in enumerate(df.columns)])
        kept = [c for c, distinct in zip(df.columns, some.first()) if distinct <= LOW_CARDINALITY_MAX]
        if kept:
            out[name] = df.select(*[F.col(f"`{c}`") for c in kept])
    return out


def column_aggregates(groups: DataFrame, *extra) -> DataFrame:
    """Per column of the grouped value table: null_count, cardinality and any
    ``extra`` aggregates over (value, value_count), all in one pass."""
    return groups.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("value_count")).otherwise(0)).alias("null_count"),
        F.count("value").alias("cardinality"),
        *extra,
    )


def column_stats(spark: SparkSession, tables: dict[str, DataFrame],
                 groups: DataFrame | None = None, per_col: DataFrame | None = None) -> DataFrame:
    """Per column: row_count, null_count, null_rate, cardinality, low_cardinality.

    Built from the grouped value table plus the table row counts, so an empty
    table still has a row per column (nulls 0, rate 0.0, cardinality 0).
    """
    if per_col is None:
        per_col = column_aggregates(value_groups(tables) if groups is None else groups)
    extra = [c for c in per_col.columns if c not in ("table_name", "column_name", "null_count", "cardinality")]
    counts = table_row_counts(tables)
    cols = table_columns(spark, tables)
    return (
        cols.join(F.broadcast(counts), "table_name", "left")
        .join(per_col, ["table_name", "column_name"], "left")
        .select(
            "table_name", "column_name", "ordinal",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
            F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
            *extra,
        )
        .withColumn("null_rate", rate4(F.col("null_count"), F.col("row_count")))
        .withColumn("low_cardinality", F.col("cardinality").between(1, LOW_CARDINALITY_MAX))
    )


def value_counts(groups: DataFrame, stats: DataFrame) -> DataFrame:
    """Histogram of each low-cardinality column, most frequent value first.

    rank is 1-based by count descending, ties by value in code-point order
    (Spark compares strings by UTF-8 bytes, which is code-point order).
    """
    eligible = stats.filter("low_cardinality").select("table_name", "column_name")
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("value_count"), F.asc("value"))
    return (
        groups.filter(F.col("value").isNotNull())
        .join(F.broadcast(eligible), ["table_name", "column_name"], "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .select("table_name", "column_name", "value", F.col("value_count").cast("long"), "rank")
    )


def samples(groups: DataFrame, stats: DataFrame) -> DataFrame:
    """Deterministic samples: all values of a low-cardinality column, else the
    10 smallest distinct values in code-point order; whole values, no nulls.

    The ``position <= 25`` filter lets Spark push a per-column limit below the
    window's shuffle, so a column with millions of distinct values sends at
    most 25 rows per task to the window.
    """
    w = Window.partitionBy("table_name", "column_name").orderBy(F.asc("value"))
    ranked = (
        groups.filter(F.col("value").isNotNull())
        .select("table_name", "column_name", "value")
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= LOW_CARDINALITY_MAX)
    )
    card = stats.select("table_name", "column_name", "cardinality")
    return (
        ranked.join(F.broadcast(card), ["table_name", "column_name"])
        .filter((F.col("cardinality") <= LOW_CARDINALITY_MAX) | (F.col("position") <= SAMPLE_SIZE))
        .select("table_name", "column_name", "position", F.col("value").alias("sample"))
    )


def code_columns(stats: DataFrame) -> DataFrame:
    """Columns worth reviewing as codes: 1 to 25 distinct values, not all null."""
    return stats.filter(F.col("low_cardinality") & (F.col("null_count") < F.col("row_count"))).select(
        "table_name", "column_name", "cardinality", "null_rate"
    )


def approx_cardinality(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column from mergeable HLL sketches.

    One aggregate pass per table and no shuffle of values: each task builds a
    compact sketch per column and the sketches are merged.  With
    ``lg_config_k`` 14 the relative standard error is about 0.8%, and small
    cardinalities are counted exactly.  Values are sketched as text, so text
    compares exactly.  The sketch skips empty strings, so every value gets a
    one-letter prefix first and the empty text still counts; an all-null
    column estimates 0.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.hll_sketch_estimate(F.hll_sketch_agg(
                F.concat(F.lit("v"), value_text(F.col(f"`{c}`"))), lg_config_k)).alias(f"c{i}")
            for i, c in enumerate(df.columns)
        ]
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("approx"))
            for i, c in enumerate(df.columns)
        ])).alias("s")
        parts.append(
            df.agg(*aggs).select(F.col("__rows").alias("exact_rows"), stack).select(
                F.lit(name).alias("table_name"), "s.column_name", "exact_rows",
                F.col("s.approx").cast("double").alias("approx_cardinality"),
            )
        )
    return _union(parts)
