"""Removing the rows of people not seen for a long time from stored targets.

The source tables say who has expired and which rows are theirs.  A target may
not carry the columns that decide, so a source row is found in its target by
all the values that the rules make of it.  Equal target rows can't be told
apart: as many of them go as belong to expired people, and never more than
leave one for each source row that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portage.operators.merging import digest
from portage.operators.rules import Rule, rule_columns

OWNER = "__owner"


def last_seen(people: DataFrame, key: str, times: list[str], visits: DataFrame, visit_time: str) -> DataFrame:
    """(key, last_seen) of everyone in ``people``; null without any time."""
    own = people.select(key, F.greatest(*times).alias("seen"), F.lit(True).alias("known"))
    seen = own.unionByName(visits.select(key, F.col(visit_time).alias("seen"), F.lit(False).alias("known")))
    by_key = seen.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("seen").alias("last_seen"), F.bool_or("known").alias("known"))
    return by_key.where("known").drop("known")


def fingerprint(columns: list[str]) -> Column:
    """96 bits of a row: enough to tell apart the rows of any table."""
    return F.struct(digest(columns).alias("a"), F.hash(*(F.col(f"`{c}`") for c in columns)).alias("b"))


def owned_rows(source: DataFrame, rules: list[Rule], owners: DataFrame, key: str) -> DataFrame:
    """(row, owner, n): the source rows as the target holds them; owner is null for rows that stay.

    ``owners`` holds (key, owner) with each key once.
    """
    marked = source.join(owners.withColumnRenamed("owner", OWNER), key, "left")
    rows = marked.select(*rule_columns(rules), OWNER)
    return rows.groupBy(fingerprint(rows.columns[:-1]).alias("row"), F.col(OWNER).alias("owner")).agg(F.count("*").alias("n"))


def removals(target: DataFrame, owned: DataFrame) -> DataFrame:
    """(row, owner, removed, held): what the target loses for each owner, of the equal rows it holds."""
    both = owned.groupBy("row").agg(
        F.sum(F.when(F.col("owner").isNotNull(), F.col("n"))).alias("going"),
        F.coalesce(F.sum(F.when(F.col("owner").isNull(), F.col("n"))), F.lit(0)).alias("staying")).where("going > 0")
    held = target.select(fingerprint(target.columns).alias("row")).join(both, "row").groupBy("row", "going", "staying").agg(
        F.count("*").alias("held"))
    found = held.select("row", "held", F.least("going", F.col("held") - F.col("staying")).alias("total")).where("total > 0")
    before = F.sum("n").over(Window.partitionBy("row").orderBy("owner")) - F.col("n")
    shares = owned.where("owner IS NOT NULL").join(found, "row").withColumn("before", before)
    return shares.select("row", "owner", F.least("n", F.col("total") - F.col("before")).alias("removed"), "held").where("removed > 0")


def without(target: DataFrame, removed: DataFrame) -> DataFrame:
    """The target less the removed rows."""
    lost = removed.groupBy("row", "held").agg(F.sum("removed").alias("lost"))
    rows = target.select(fingerprint(target.columns).alias("row"), F.struct(*(F.col(f"`{c}`") for c in target.columns)).alias("values"))
    some = rows.join(lost.where("lost < held"), "row").groupBy("row", "held", "lost").agg(F.first("values").alias("values"))
    some = some.select("values", F.explode(F.sequence(F.lit(1).cast("long"), F.col("held") - F.col("lost")))).select("values.*")
    return rows.join(lost, "row", "left_anti").select("values.*").unionByName(some)
