"""Rule checks against the source data before and after a load.

Each check scans a source table once for all of its rules: per-rule results
are packed into an array of structs, exploded and grouped, so the work does
not multiply with the number of rules.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.functions.text import value_text
from portage.operators.frames import union_all
from portage.operators.rules import Rule, check_row_expression

DRY_RUN_SCHEMA = ("source_table string, ordinal int, source_column string, target_column string, "
                  "status string, nulls_introduced bigint")


def rule_statuses(sources: dict[str, DataFrame], rules: list[Rule]) -> list[tuple[Rule, str]]:
    """'skipped', 'unresolved' or 'ok' for every rule, decided by the analyzer alone."""
    targets: dict[tuple[str, str], int] = {}
    for r in rules:
        if r.usable:
            k = (r.source_table, r.target_column)
            targets[k] = targets.get(k, 0) + 1
    out = []
    for r in rules:
        if not r.usable:
            out.append((r, "skipped"))
        elif r.source_table not in sources or targets[(r.source_table, r.target_column)] > 1:
            out.append((r, "unresolved"))
        elif check_row_expression(sources[r.source_table], r.logic) is not None:
            out.append((r, "unresolved"))
        else:
            out.append((r, "ok"))
    return out


def _turned_into_null(source: DataFrame, rule: Rule) -> Column:
    """How many rows hold a value that ``rule`` turns into null."""
    value = F.expr(rule.logic + "\n")
    if rule.source_column not in source.columns:
        return F.count_if(value.isNull() & F.lit(False))
    return F.count_if(value.isNull() & F.col(f"`{rule.source_column}`").isNotNull())


def nulls_introduced(source: DataFrame, rules: list[Rule]) -> list[int | None]:
    """For each rule, the non-null inputs it turns into nulls; None if it fails on a row.

    One pass counts for all rules.  Only if it fails are rules counted in
    halves, so that the others keep their counts.
    """
    if not rules:
        return []
    try:
        return list(source.agg(*[_turned_into_null(source, r).alias(f"r{i}") for i, r in enumerate(rules)]).first())
    except PySparkException as error:
        if error.getCondition() is None:  # not the fault of a value: the run itself broke
            raise
    half = len(rules) // 2
    return [None] if not half else nulls_introduced(source, rules[:half]) + nulls_introduced(source, rules[half:])


def rule_dry_run(spark: SparkSession, sources: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: status and, for 'ok' rules, non-null inputs turned into nulls.

    A rule that raises an error on a stored row gives no value for it and is
    'unresolved'.
    """
    statuses = rule_statuses(sources, rules)
    counts: dict[Rule, int | None] = {}
    for table in sorted({r.source_table for r, s in statuses if s == "ok"}):
        ok = [r for r, s in statuses if s == "ok" and r.source_table == table]
        counts.update(zip(ok, nulls_introduced(sources[table], ok)))
    return spark.createDataFrame(
        [(r.source_table, r.ordinal, r.source_column, r.target_column,
          "unresolved" if s == "ok" and counts[r] is None else s, counts.get(r)) for r, s in statuses],
        DRY_RUN_SCHEMA)


def new_null_rows(sources: dict[str, DataFrame], ok_rules: list[Rule], pk_of: dict[str, str]) -> DataFrame:
    """Source rows whose non-null value a rule turned into null, by key and value."""
    parts = []
    for table in sorted({r.source_table for r in ok_rules}):
        src = sources[table]
        key = pk_of.get(table)
        rules = [r for r in ok_rules if r.source_table == table and r.source_column in src.columns]
        if not rules:
            continue
        hits = F.array(*[
            F.when(F.col(f"`{r.source_column}`").isNotNull() & F.expr(r.logic + "\n").isNull(),
                   F.struct(F.lit(r.target_column).alias("target_column"),
                            value_text(F.col(f"`{r.source_column}`")).alias("source_value")))
            for r in rules])
        keycol = F.col(f"`{key}`").cast("long") if key else F.lit(None).cast("long")
        parts.append(
            src.select(keycol.alias("row_key"), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"))
            .groupBy(F.lit(table).alias("source_table"), "h.target_column", "row_key", "h.source_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
    return union_all(parts, next(iter(sources.values())).sparkSession,
                  "source_table string, target_column string, row_key long, source_value string, occurrences long")


def code_transitions(sources: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """(source value, target value) pairs with row counts for the given rules.

    ``rules`` are the usable rules whose source column is low-cardinality;
    both sides are text and null is kept as a value.
    """
    parts = []
    for table in sorted({r.source_table for r in rules}):
        trs = [r for r in rules if r.source_table == table]
        pairs = F.array(*[
            F.struct(F.lit(r.target_column).alias("target_column"),
                     value_text(F.col(f"`{r.source_column}`")).alias("source_value"),
                     value_text(F.expr(r.logic + "\n")).alias("target_value"))
            for r in trs])
        parts.append(
            sources[table].select(F.explode(pairs).alias("p"))
            .groupBy(F.lit(table).alias("source_table"), "p.target_column", "p.source_value", "p.target_value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return union_all(parts, next(iter(sources.values())).sparkSession,
                  "source_table string, target_column string, source_value string, target_value string, rows long")
