"""Target tables, marks and reports as Parquet folders.

A target table is a Parquet folder partitioned by ``load_batch``.  A full load
replaces the whole folder with the single batch ``full``; an incremental load
writes its delta into a batch named for the mark it started from, using
dynamic partition overwrite.  Rerunning the same incremental step therefore
replaces its own batch instead of doubling rows, and a crash mid-write leaves
no partial batch once the step is rerun.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"
FULL_BATCH = "full"


def target_path(targets_dir: str, table: str) -> str:
    return os.path.join(targets_dir, table)


def write_full(df: DataFrame, path: str) -> None:
    """Replace a target table with ``df`` as its only batch."""
    (df.withColumn(BATCH_COLUMN, F.lit(FULL_BATCH))
       .write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(path))


def batch_name(start_mark: str) -> str:
    return "after " + start_mark


def write_batch(df: DataFrame, path: str, batch: str) -> None:
    """Append ``df`` as batch ``batch``, replacing only an earlier copy of that batch."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def read_target(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a target table without its batch column.

    With ``schema`` given, a folder holding no rows (an empty load) reads as
    an empty frame of that schema.
    """
    reader = spark.read
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
        reader = reader.schema(full)
    df = reader.parquet(path)
    return df.drop(BATCH_COLUMN)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``, on any file system that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def target_exists(spark: SparkSession, path: str) -> bool:
    """True when a target was written to ``path``, even one without rows."""
    try:
        spark.read.schema(f"{BATCH_COLUMN} string").parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table with at least one data file."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str) -> None:
    """Write a report or control table, replacing an earlier one."""
    df.write.mode("overwrite").parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to a new folder and read it back.

    Unlike persisted data it leaves nothing in the session, and it survives
    the loss of an executor.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_keyed_rows(df: DataFrame, path: str, key: str) -> None:
    """Replace only the rows of the ``key`` values present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(key).parquet(path))
