"""One fingerprint over any number of records: the root of a hash tree.

A hash chain is computed one entry after another.  A tree is hashed by many
tasks, and only its root needs a place in a chain.  A record that was changed, removed
or added later changes the root.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portage.operators.audit import SEP
from portage.operators.ordered import number_sorted
from portage.sources.sinks import write_once

LEAVES = 4096  # records of one subtree, a power of two
RECORD = ("prompt_id", "status", "target_column", "transformation_rule", "confidence", "override_note")


def record_hash() -> Column:
    return F.sha2(F.concat_ws(SEP, *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RECORD)), 256)


def mapping_records(proposals: DataFrame, mappings: DataFrame) -> DataFrame:
    """(prompt_id, status, record_hash): each mapping's suggestion and, unless it is pending, its approval."""
    approved = F.when(F.col("human_reviewed"), F.lit("human_decision")).otherwise(F.lit("auto_approved"))
    suggested = proposals.withColumn("status", F.lit("ai_suggestion")).withColumn("override_note", F.lit(""))
    cleared = mappings.where("state <> 'pending'").withColumn("status", approved)
    return suggested.select(*RECORD).unionByName(cleared.select(*RECORD)).select("prompt_id", "status", record_hash().alias("record_hash"))


def tree_root(hashes: DataFrame, folder: str) -> str | None:
    """The root over ``hashes`` (position from 1, record_hash); None without any.

    Neighbours are hashed in pairs, level by level; an unpaired last one moves
    up unchanged.  Whole subtrees are independent, so each task does some.
    """
    def subtree(rows):
        from hashlib import sha256

        import pandas as pd

        level = rows.sort_values("position")["record_hash"].tolist()
        while len(level) > 1:
            level = [sha256("".join(level[k:k + 2]).encode()).hexdigest() if k + 1 < len(level) else level[k]
                     for k in range(0, len(level), 2)]
        return pd.DataFrame({"position": [(rows["position"].iloc[0] - 1) // LEAVES + 1], "record_hash": level})

    level, rows = 0, hashes.select("position", "record_hash")
    while len(top := rows.take(2)) > 1:
        tree = F.floor((F.col("position") - 1) / LEAVES)
        level += 1
        rows = write_once(rows.groupBy(tree).applyInPandas(subtree, "position long, record_hash string"), os.path.join(folder, f"level-{level}"))
    return top[0].record_hash if top else None


def sealed(records: DataFrame, folder: str) -> DataFrame:
    """``records`` with their position by prompt_id and status, and the root over all of them; stored in ``folder``."""
    placed = number_sorted(records, ["prompt_id", "status"], os.path.join(folder, "sorted"))
    root = tree_root(placed, folder)
    return write_once(placed.select("position", "prompt_id", "status", "record_hash", F.lit(root).cast("string").alias("root_hash")),
                      os.path.join(folder, "records"))


def differences(stored: DataFrame, now: DataFrame) -> DataFrame:
    """(prompt_id, status, finding): records that were changed, are missing or were added since ``stored`` was sealed."""
    s, n = stored.alias("s"), now.alias("n")
    same = F.col("s.prompt_id").eqNullSafe(F.col("n.prompt_id")) & (F.col("s.status") == F.col("n.status"))
    finding = F.when(F.col("n.status").isNull(), "missing").when(F.col("s.status").isNull(), "added").when(
        F.col("s.record_hash") != F.col("n.record_hash"), "changed")
    return s.join(n, same, "full_outer").select(F.coalesce("s.prompt_id", "n.prompt_id").alias("prompt_id"),
                                                F.coalesce("s.status", "n.status").alias("status"),
                                                finding.alias("finding")).where("finding is not null")
