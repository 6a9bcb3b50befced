"""Small helpers that the corpus operators share for reading and keeping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portage.sources.workspace import new_workspace


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """A new folder below the shared checkpoint folder for one run's tables.

    ``keep`` writes a DataFrame once and reads it back, so that later steps
    neither repeat the work nor depend on executors that may be lost.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_workspace(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
