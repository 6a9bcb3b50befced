"""Declared-key checks and key discovery (semi and anti joins).

Checks of declared keys group each key column once and anti-join distinct
child values against distinct parent values, so a hot foreign-key value is
collapsed by map-side aggregation before any shuffle.  Key discovery on the
loaded targets rules most columns out by their counts and distinct-value
sketches, so only the values of likely keys are ever shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.functions.text import is_present, value_text
from portage.operators.frames import union_all


def declared_primary_keys(catalog: DataFrame, schema: str, tables: list[str]) -> list[tuple[str, str]]:
    """(table, column) of the catalog's PRI columns for ``tables``, in ordinal order."""
    rows = (
        catalog.filter((F.col("table_schema") == schema) & (F.col("column_key") == "PRI")
                       & F.col("table_name").isin(tables))
        .select("table_name", "column_name", "ordinal_position").distinct()
        .orderBy("table_name", "ordinal_position", "column_name").collect()
    )
    return [(r.table_name, r.column_name) for r in rows]


def declared_foreign_keys(fks: DataFrame, schema: str) -> list[tuple[str, str, str, str]]:
    """(table, column, parent table, parent column) of the schema's constraint rows."""
    rows = (
        fks.filter(F.col("table_schema") == schema)
        .select("table_name", "column_name", "referenced_table_name", "referenced_column_name")
        .distinct().orderBy("table_name", "column_name", "referenced_table_name").collect()
    )
    return [tuple(r) for r in rows]


def duplicate_key_rows(tables: dict[str, DataFrame], pks: list[tuple[str, str]]) -> DataFrame:
    """Non-null primary-key values stored in more than one row, with their counts."""
    parts = []
    for table, col in pks:
        if table not in tables or col not in tables[table].columns:
            continue
        parts.append(
            tables[table].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("key_column"),
                    F.col("key_value").cast("long"), "occurrences")
        )
    return union_all(parts, next(iter(tables.values())).sparkSession,
                     "table_name string, key_column string, key_value long, occurrences long")


def orphan_rows(tables: dict[str, DataFrame], fks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Per constraint and non-null child value with no parent row: the child row count."""
    parts = []
    for table, col, ptable, pcol in fks:
        if table not in tables or ptable not in tables:
            continue
        child = (
            tables[table].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parent = tables[ptable].select(F.col(pcol).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
        parts.append(
            child.join(parent, "key_value", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(ptable).alias("parent_table"), F.lit(pcol).alias("parent_column"),
                F.col("key_value").cast("long"), "child_rows",
            )
        )
    return union_all(parts, next(iter(tables.values())).sparkSession,
                     "table_name string, column_name string, parent_table string, parent_column string, "
                     "key_value long, child_rows long")


def verify_declared_constraints(tables: dict[str, DataFrame], pks: list[tuple[str, str]],
                                fks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Test declared primary and foreign keys against the data, counting violations.

    Values compare as text; null, empty and white-space-only values are absent.
    """
    parts = []
    for table, col in pks:
        df = tables[table]
        txt = value_text(F.col(col))
        grouped = df.groupBy(F.when(is_present(txt), txt).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("absent"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).alias("extra"),
        ).select(
            F.lit("primary").alias("kind"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(None).cast("string").alias("ref_table"), F.lit(None).cast("string").alias("ref_column"),
            ((F.col("rows") > 0) & (F.col("absent") + F.col("extra") == 0)).alias("holds"),
            (F.col("absent") + F.col("extra")).cast("long").alias("violations"),
        ))
    for table, col, ptable, pcol in fks:
        child_txt = value_text(F.col(col))
        child = tables[table].select(child_txt.alias("v")).filter(is_present(F.col("v"))).distinct()
        parent = tables[ptable].select(value_text(F.col(pcol)).alias("v")).filter(F.col("v").isNotNull()).distinct()
        missing = child.join(parent, "v", "left_anti")
        tagged = child.select(F.lit(True).alias("present"), F.lit(False).alias("missing")).unionByName(
            missing.select(F.lit(False).alias("present"), F.lit(True).alias("missing")))
        stats = tagged.agg(F.count_if("present").alias("present"), F.count_if("missing").alias("missing"))
        parts.append(stats.select(
            F.lit("foreign").alias("kind"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(ptable).alias("ref_table"), F.lit(pcol).alias("ref_column"),
            ((F.col("present") > 0) & (F.col("missing") == 0)).alias("holds"),
            F.col("missing").cast("long").alias("violations"),
        ))
    return union_all(parts, next(iter(tables.values())).sparkSession,
                     "kind string, table_name string, column_name string, ref_table string, ref_column string, "
                     "holds boolean, violations long")


def _letters(s: str) -> str:
    return re.sub(r"[^a-z]", "", s.lower())


def key_candidates(table: str, columns: list[str], declared_targets: list[str]) -> list[str]:
    """Candidate key columns of a target in order of preference.

    Declared keys (through their rule's rename) first; then ``*_id`` columns
    whose letters-only stem contains or is contained in the table name's
    letters-only form; then the other ``*_id`` columns; then every column.
    """
    out: list[str] = []

    def add(c):
        if c not in out:
            out.append(c)

    for c in declared_targets:
        if c in columns:
            add(c)
    tname = _letters(table)
    ids = [c for c in columns if c.lower().endswith("_id")]
    for c in ids:
        stem = _letters(c[: -len("_id")])
        if stem and tname and (stem in tname or tname in stem):
            add(c)
    for c in ids:
        add(c)
    for c in columns:
        add(c)
    return out


def _texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as text under the names c0, c1, ...; absent values are null."""
    texts = [value_text(F.col(f"`{c}`")) for c in columns]
    return df.select(*[F.when(is_present(t), t).alias(f"c{k}") for k, t in enumerate(texts)])


def possible_keys(df: DataFrame, candidates: list[str]) -> list[str]:
    """The candidates that may be keys, in their order, from one scan that shuffles sketches only.

    An absent value rules a column out for good.  So does a sketch that counts
    a tenth fewer distinct values than rows: its standard error is 0.8 percent.
    """
    stats = _texts(df, candidates).agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(f"c{k}"), F.hll_sketch_estimate(F.hll_sketch_agg(f"c{k}", F.lit(14)))).alias(f"c{k}")
        for k in range(len(candidates))]).first()
    seen = [tuple(stats[f"c{k}"]) for k in range(len(candidates))]
    return [c for c, (present, distinct) in zip(candidates, seen)
            if stats.rows and present == stats.rows and distinct >= 0.9 * stats.rows]


def discover_primary_keys(targets: dict[str, DataFrame], candidates: dict[str, list[str]]) -> dict[str, str | None]:
    """The first candidate of each target whose values are all present and all different, else None.

    Only candidates that the sketches leave are counted exactly, the next one
    of every open target together, until each target has its key.
    """
    found: dict[str, str | None] = dict.fromkeys(candidates)
    left = {t: possible_keys(targets[t], cs) for t, cs in candidates.items() if cs}
    while left := {t: cs for t, cs in left.items() if cs}:
        repeats = [_texts(targets[t], cs[:1]).groupBy("c0").count().filter("count > 1").limit(1).select(F.lit(t).alias("t"))
                   for t, cs in left.items()]
        broken = {r.t for r in reduce(DataFrame.unionByName, repeats).collect()}
        found |= {t: cs[0] for t, cs in left.items() if t not in broken}
        left = {t: cs[1:] for t, cs in left.items() if t in broken}
    return found


def discover_foreign_keys(targets: dict[str, DataFrame], keys: dict[str, str | None],
                          probe: int = 100) -> list[tuple[str, str, str]]:
    """(table, column, parent table) for columns named like another target's key that holds all their values.

    The first such parent in table-name order wins.  Up to ``probe`` values of
    each column are looked up in the parent first: a missing one rules the pair
    out.  Only the values of the other pairs are shuffled and compared in full.
    """
    pairs = [(t, c, p) for t, df in targets.items() for c in df.columns for p in sorted(keys) if p != t and keys[p] == c]

    def values(table, column):
        return _texts(targets[table], [column]).filter("c0 IS NOT NULL")

    def passing(tests):
        rows = reduce(DataFrame.unionByName, [df.select(F.lit(k).alias("k"), F.col("ok")) for k, df in tests.items()])
        return [pairs[r.k] for r in rows.collect() if r.ok]

    some: dict[int, set[str]] = {k: set() for k in range(len(pairs))}
    if pairs:
        for r in reduce(DataFrame.unionByName, [values(t, c).limit(probe).select(F.lit(k).alias("k"), "c0")
                                                for k, (t, c, _) in enumerate(pairs)]).collect():
            some[r.k].add(r.c0)
    looked_up = {k: values(pairs[k][2], pairs[k][1]).filter(F.col("c0").isin(asked))
                 .agg((F.count_distinct("c0") == len(asked)).alias("ok")) for k, asked in some.items() if asked}
    pairs = passing(looked_up) if looked_up else []
    pairs = passing({k: values(t, c).distinct().join(values(p, c), "c0", "left_anti").limit(1)
                     .agg((F.count("c0") == 0).alias("ok")) for k, (t, c, p) in enumerate(pairs)}) if pairs else []
    first: dict[tuple[str, str], str] = {}
    for t, c, p in sorted(pairs):
        first.setdefault((t, c), p)
    return [(t, c, p) for (t, c), p in first.items()]
