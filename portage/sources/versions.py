"""Published versions of target tables.

A load that must never show readers a half-written or unchecked target writes
to new folders first.  The manifest of a workspace then names the folders that
make up each target, with its high-water mark.  A run publishes all its tables
by appending one file to the manifest, so readers find all of them or none,
and target and mark can't disagree.  Folders are never written twice.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portage.sources import sinks

MANIFEST = "published"
MANIFEST_SCHEMA = ("version long, table_name string, part string, folder string, rows long, mark_column string, "
                   "mark_type string, mark string")


@dataclass(frozen=True)
class Version:
    """A target as readers find it: (folder below the workspace, rows) of each part, and its mark."""

    table: str
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)
    mark_column: str | None = None
    mark_type: str | None = None
    mark: str | None = None

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


def new_folder(table: str) -> str:
    """A folder below the workspace that no version has used."""
    return os.path.join("versions", table, uuid.uuid4().hex[:12])


def published(spark: SparkSession, workspace: str) -> dict[str, Version]:
    """The current version of every table that was ever published in ``workspace``."""
    path = os.path.join(workspace, MANIFEST)
    if not sinks.path_exists(spark, path):
        return {}
    newest = F.max("version").over(Window.partitionBy("table_name"))
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path).withColumn("newest", newest).where("version = newest")
    out: dict[str, Version] = {}
    for r in rows.collect():  # one row for each part of a target
        v = out.setdefault(r.table_name, Version(r.table_name, {}, r.mark_column, r.mark_type, r.mark))
        if r.part is not None:
            v.parts[r.part] = (r.folder, r.rows)
    return out


def publish(spark: SparkSession, workspace: str, versions: list[Version]) -> None:
    """Makes ``versions`` the current ones, all in one step.  Other tables keep theirs."""
    if not versions:
        return
    path = os.path.join(workspace, MANIFEST)
    old = spark.read.schema(MANIFEST_SCHEMA).parquet(path) if sinks.path_exists(spark, path) else None
    last = (old.agg(F.max("version")).first()[0] if old else None) or 0
    rows = [(last + 1, v.table, part, folder, n, v.mark_column, v.mark_type, v.mark)
            for v in versions for part, (folder, n) in (v.parts or {None: (None, 0)}).items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_version(spark: SparkSession, workspace: str, version: Version, schema: T.StructType,
                 parts: list[str] | None = None) -> DataFrame:
    """The rows of a published target, or of some of its parts."""
    folders = [os.path.join(workspace, folder) for part, (folder, _) in version.parts.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, workspace: str, table: str, schema: T.StructType,
                 known: dict[str, Version] | None = None) -> DataFrame | None:
    """The target that readers find: its published version, else the one that a plain load left; None without any."""
    known = published(spark, workspace) if known is None else known
    if table in known:
        return read_version(spark, workspace, known[table], schema)
    path = sinks.target_path(os.path.join(workspace, "targets"), table)
    return sinks.read_target(spark, path, schema) if sinks.target_exists(spark, path) else None
