"""Loads from a source that gained and lost columns since its last load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portage.operators.loading import UnresolvedRules
from portage.operators.merging import NoTargetKey, digest
from portage.operators.rules import Rule, check_row_expression


def column_changes(source: DataFrame, stored: T.StructType, rules: list[Rule]) -> dict[str, str]:
    """For each target column: 'added' if the stored target lacks it, 'dropped' if the source lost its column, else 'same'."""
    out = {}
    for r in rules:
        dropped = r.source_column not in source.columns
        why = ("no such column" if r.target_column not in stored.names else None) if dropped else check_row_expression(source, r.logic)
        if why:
            raise UnresolvedRules(f"{r.source_table}.{r.target_column}: {why}")
        out[r.target_column] = "dropped" if dropped else "same" if r.target_column in stored.names else "added"
    return out


def new_rows(source: DataFrame, rules: list[Rule], stored: T.StructType) -> DataFrame:
    """Source rows for the target: a column without a source or a rule is null, any other keeps the type it has there."""
    types = {f.name: f.dataType for f in stored.fields}

    def value(r: Rule) -> Column:
        made = F.expr(r.logic) if r.source_column in source.columns else F.lit(None)
        return (made.cast(types[r.target_column]) if r.target_column in types else made).alias(r.target_column)

    made = {r.target_column for r in rules}
    return source.select(*map(value, rules), *(F.lit(None).cast(t).alias(c) for c, t in types.items() if c not in made))


def target_key(rules: list[Rule], changes: dict[str, str], key: str) -> str:
    found = next((r.target_column for r in rules if r.source_column == key and changes[r.target_column] == "same"), None)
    if found is None:
        raise NoTargetKey(f"no rule carries {key} into the target")
    return found


def filled(target: DataFrame, rows: DataFrame, key: str, changes: dict[str, str]) -> DataFrame:
    """The stored rows with values for the columns that they lack, from the source rows of the same key.

    Copies of a key are matched in the order of the values that both sides
    hold, so repeated rows keep what belongs to each.  Where the source has
    fewer copies, its last one serves the rest.  A row whose key has left the
    source gets nulls.
    """
    shared = [c for c in rows.columns if changes.get(c) == "same"]
    added = [c for c in rows.columns if changes.get(c) == "added"]
    held = F.struct(*(F.col(f"`{c}`") for c in target.columns)).alias("held")
    gained = F.struct(*(F.col(f"`{c}`") for c in added)).alias("gained")
    k, order = F.col(f"`{key}`").alias("k"), digest(shared).alias("order")
    sides = target.select(k, order, held, F.lit(1).alias("side")).unionByName(
        rows.select(k, order, gained, F.lit(0).alias("side")), allowMissingColumns=True).repartition("k")
    sides = sides.withColumn("copy", F.row_number().over(Window.partitionBy("k", "side").orderBy("order")))
    source_row = F.last("gained", ignorenulls=True).over(Window.partitionBy("k").orderBy("copy", "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return sides.withColumn("gained", source_row).where("side = 1").select("held.*", "gained.*").select(*(f"`{c}`" for c in rows.columns))
