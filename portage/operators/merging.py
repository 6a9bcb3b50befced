"""Loads that merge new and changed rows into a target by its key.

A merged target is stored in parts by a hash of its key, and holds one row for
each key.  A merge compares the rows it takes with the parts that can hold their
keys, and writes only parts in which something differs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators.loading import observe_load
from portage.operators.rules import Rule, apply_rules, mark_column
from portage.sources import versions
from portage.sources.sinks import write_once
from portage.sources.versions import Version

PART_ROWS = 2_000_000
KEYED = "key "  # begins the names of parts that hold a share of the keys


class NoTargetKey(ValueError):
    """Raised when no rule carries the source key into the target."""


@dataclass
class Merged:
    table_name: str
    rows_added: int
    rows_replaced: int
    rows_in_target_after: int


def digest(columns: list[str]) -> Column:
    """A hash of a row in which a null differs from a missing value elsewhere."""
    return F.xxhash64(*(c for name in columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())))


def keyed(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """(k, part, digest, row) of target rows."""
    return rows.select(F.col(f"`{key}`").alias("k"), F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(parts)).cast("int").alias("part"),
                       digest(rows.columns).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))


def newest_rows(source: DataFrame, key: str, mark: str | None) -> DataFrame:
    """One row for each key: the one with the highest mark, ties by a hash of the row."""
    order = F.struct(*([F.col(f"`{mark}`")] if mark else []), digest(source.columns))
    row = F.max_by(F.struct(*(F.col(f"`{c}`") for c in source.columns)), order).alias("row")
    return source.groupBy(F.col(f"`{key}`").alias("__key")).agg(row).select("row.*")


def merge_table(spark: SparkSession, table: str, source: DataFrame, rules: list[Rule], key: str, workspace: str,
                stored_mark: str | None, current: Version | None) -> Merged:
    """Merges the rows at or above the mark, ties included, or all rows where there is no mark or no target.

    A key in the target gets the new row in place of all its old ones.  Copies
    that earlier loads left of other keys are collapsed as well.  Rows without
    a key count as one key.  Target and mark are published together, so a run that
    breaks off changes nothing and can be repeated.
    """
    target_key = next((r.target_column for r in rules if r.source_column == key), None)
    if target_key is None:
        raise NoTargetKey(f"{table}: no rule carries {key} into the target")
    mark, taken, schema = mark_column(rules, source.columns), source, apply_rules(source, rules).schema
    stored = versions.read_current(spark, workspace, table, schema, {table: current} if current else {})
    if stored_mark is not None and stored is not None:
        taken = source.where(F.col(f"`{mark}`") >= F.lit(stored_mark).cast(source.schema[mark].dataType))
    taken, seen = observe_load(taken, mark, f"merge_{table}")
    scratch = versions.new_folder(table)
    new_rows = write_once(apply_rules(newest_rows(taken, key, mark), rules), os.path.join(workspace, scratch, "taken"))

    sorted_by_key = current is not None and all(name.startswith(KEYED) for name in current.parts) and bool(current.parts)
    if sorted_by_key:
        parts = int(next(iter(current.parts)).split("/")[1])
        new = keyed(new_rows, target_key, parts)
        touched = [f"{KEYED}{r.part}/{parts}" for r in new.select("part").distinct().collect()]
        old = keyed(versions.read_version(spark, workspace, current, schema, touched), target_key, parts)
    else:
        stored = spark.createDataFrame([], schema) if stored is None else stored
        parts = 1 + (stored.count() + new_rows.count()) // PART_ROWS
        new, old = keyed(new_rows, target_key, parts), keyed(stored, target_key, parts)

    held = old.groupBy("k", "part").agg(F.count("*").alias("copies"), F.max("digest").alias("held"))
    both = new.select("k", "part", "digest", F.lit(True).alias("taken")).alias("n").join(
        held.alias("o"), F.col("n.k").eqNullSafe(F.col("o.k")) & (F.col("n.part") == F.col("o.part")), "full_outer")
    is_new, is_old = F.col("taken").isNotNull(), F.col("copies").isNotNull()
    differs = (F.col("copies") > 1) | is_new & (~is_old | (F.col("held") != F.col("digest")))
    changes = both.groupBy(F.coalesce("n.part", "o.part").alias("part")).agg(
        F.count_if(is_new & ~is_old).alias("added"), F.count_if(is_new & is_old).alias("replaced"),
        F.count("*").alias("rows"), F.bool_or(F.coalesce(differs, F.lit(False))).alias("differs")).collect()

    after = {name: part for name, part in current.parts.items()} if sorted_by_key else {}
    written = [c for c in changes if c.differs or not sorted_by_key]
    if written:
        some = F.broadcast(spark.createDataFrame([(c.part,) for c in written], "part int"))  # one row for each part
        rest = old.join(some, "part").alias("o").join(
            new.select("k", "part").alias("n"), F.col("n.k").eqNullSafe(F.col("o.k")) & (F.col("n.part") == F.col("o.part")), "left_anti")
        rest = rest.groupBy("k", "part").agg(F.max_by("row", "digest").alias("row")).select("part", "row")
        rows = rest.unionByName(new.join(some, "part").select("part", "row")).repartition("part")
        rows.select(F.col("part").alias("key_part"), "row.*").write.partitionBy("key_part").parquet(os.path.join(workspace, scratch, "rows"))
        after |= {f"{KEYED}{c.part}/{parts}": (f"{scratch}/rows/key_part={c.part}", c.rows) for c in written}
    value = (seen.get.get("mark") if mark else None) or stored_mark
    version = Version(table, after, mark, source.schema[mark].dataType.simpleString() if mark else None, value)
    if version != current:
        versions.publish(spark, workspace, [version])
    return Merged(table, sum(c.added for c in changes), sum(c.replaced for c in changes), version.rows)
