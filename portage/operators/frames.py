"""Small helpers over several DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def union_all(frames: list[DataFrame], spark: SparkSession, columns: str) -> DataFrame:
    """All frames together; an empty table of these columns if there are none."""
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else spark.createDataFrame([], columns)
