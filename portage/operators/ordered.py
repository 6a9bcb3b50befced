"""Order-dependent computations without a single global window.

A window with no partition key (or one hot key) sends every row to one task.
These helpers split the ordered sequence into ranges of the order column
("buckets"), compute the running value inside each bucket with an ordinary
partitioned window, and combine it with a running value over the per-bucket
summaries, which hold one row per bucket.  Every row-level step runs in
parallel across buckets, however the rows are skewed across keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def bucket_width(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """A bucket width that spreads the order column's range over ``buckets`` ranges."""
    r = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if r.lo is None:
        return 1
    return max(1, (int(r.hi) - int(r.lo)) // buckets + 1)


def bucket_of(c: Column, width: int) -> Column:
    """Floor division of a whole-number column by ``width``."""
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       partition_cols: list[str] | None = None,
                       buckets: int = DEFAULT_BUCKETS, distinct: bool = False) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a strictly
    smaller ``order_col`` in the same partition (null when there is none).

    Rows are shuffled once, by bucket; with ``distinct`` repeated rows are
    dropped on that same partitioning, and the in-bucket window and the
    per-bucket maxima reuse it too.
    """
    parts = list(partition_cols or [])
    width = bucket_width(df, order_col, buckets)
    b = df.withColumn("__bucket", bucket_of(F.col(order_col), width)).repartition(*parts, "__bucket")
    if distinct:
        b = b.dropDuplicates()
    w_local = (Window.partitionBy(*parts, "__bucket").orderBy(F.col(order_col))
               .rangeBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("__local", F.max(value_col).over(w_local))
    per_bucket = b.groupBy(*parts, "__bucket").agg(F.max(value_col).alias("__bmax"))
    w_b = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("__prefix", F.max("__bmax").over(w_b)).drop("__bmax")
    return (
        local.join(prefix, [*parts, "__bucket"])
        .withColumn(out_col, F.greatest(F.col("__local"), F.col("__prefix")))
        .drop("__local", "__prefix", "__bucket")
    )


def positions_and_previous(df: DataFrame, partition_cols: list[str], order_col: str,
                           tie_cols: list[str], carry_col: str,
                           buckets_per_partition_width: int = 1024) -> DataFrame:
    """Add ``position`` (1-based within the partition, by order then ties) and
    ``previous`` (``carry_col`` of the row just before, null for the first).

    Buckets are fixed ranges of ``order_col`` (``buckets_per_partition_width``
    wide) inside each partition key, so a very long partition is processed by
    many tasks.  Per-bucket counts and last values are combined by a window
    over the bucket summaries only.
    """
    width = buckets_per_partition_width
    order = [F.col(order_col)] + [F.col(c) for c in tie_cols]
    b = df.withColumn("__bucket", bucket_of(F.col(order_col), width)).repartition(*partition_cols, "__bucket")
    w_local = Window.partitionBy(*partition_cols, "__bucket").orderBy(*order)
    local = (b.withColumn("__pos", F.row_number().over(w_local))
              .withColumn("__prev", F.lag(carry_col).over(w_local)))
    key = F.struct(*order)
    per_bucket = b.groupBy(*partition_cols, "__bucket").agg(
        F.count(F.lit(1)).alias("__n"), F.max_by(F.col(carry_col), key).alias("__last"))
    w_b = Window.partitionBy(*partition_cols).orderBy("__bucket")
    summary = (per_bucket
               .withColumn("__offset", F.coalesce(
                   F.sum("__n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("__before", F.lag("__last").over(w_b))
               .drop("__n", "__last"))
    return (
        local.join(summary, [*partition_cols, "__bucket"])
        .withColumn("position", (F.col("__offset") + F.col("__pos")).cast("long"))
        .withColumn("previous", F.when(F.col("__pos") == 1, F.col("__before")).otherwise(F.col("__prev")))
        .drop("__bucket", "__pos", "__prev", "__offset", "__before")
    )


def number_sorted(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """``df`` with its ``position`` from 1 in the order of some columns.

    Rows are written in that order to the new folder ``path``.  A row's place in its file and
    the rows of the files before give its position, so no task sees all rows.
    """
    df.orderBy(*order).write.parquet(path)
    number = F.regexp_extract_all("_metadata.file_name", F.lit(r"(?:part-|-c)(\d+)"), F.lit(1)).cast("array<int>")
    rows = df.sparkSession.read.schema(df.schema).parquet(path).select("*", number.alias("__file"), F.col("_metadata.row_index").alias("__row"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    files = rows.groupBy("__file").agg(F.count("*").alias("__n")).select(
        "__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return rows.join(F.broadcast(files), "__file").select((F.col("__before") + F.col("__row") + 1).alias("position"), *df.columns)
