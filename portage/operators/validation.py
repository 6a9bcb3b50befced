"""Validation of a load: null reconciliation, value distributions, row counts,
expectation suites and advisory data tests.

Each side of a comparison is one aggregate per table (null counts of all
columns in a single pass); the per-rule comparison then joins small results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.functions.text import rate4, value_text
from portage.operators.rules import Rule

RULE_SCHEMA = "source_table string, ordinal int, source_column string, target_column string"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name)
                   for t, df in tables.items()])


def rules_frame(spark: SparkSession, by_table: dict[str, list[Rule]]) -> DataFrame:
    rows = [(r.source_table, r.ordinal, r.source_column, r.target_column)
            for rules in by_table.values() for r in rules]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column, one pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
        ]
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)
        ])).alias("s")
        parts.append(df.agg(*aggs).select(F.col("__rows").alias("rows"), stack).select(
            F.lit(name).alias("table_name"), "s.column_name", "rows",
            F.col("s.nulls").cast("long").alias("nulls")))
    return _union(parts)


def reconcile_nulls(spark: SparkSession, sources: dict[str, DataFrame], targets: dict[str, DataFrame],
                    by_table: dict[str, list[Rule]]) -> DataFrame:
    """Source and target null counts per usable rule; new_nulls flags a column
    that had no null and now has one (counts, never rounded rates)."""
    rules = rules_frame(spark, by_table)
    src = null_counts({t: sources[t] for t in by_table}).select(
        F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column"),
        F.col("rows").alias("source_rows"), F.col("nulls").alias("source_nulls"))
    tgt = null_counts({t: targets[t] for t in by_table if t in targets}).select(
        F.col("table_name").alias("source_table"), F.col("column_name").alias("target_column"),
        F.col("rows").alias("target_rows"), F.col("nulls").alias("target_nulls"))
    return (
        rules.join(src, ["source_table", "source_column"])
        .join(tgt, ["source_table", "target_column"])
        .select(
            "source_table", "source_column", "target_column", "source_nulls", "target_nulls",
            rate4(F.col("source_nulls"), F.col("source_rows")).alias("source_null_rate"),
            rate4(F.col("target_nulls"), F.col("target_rows")).alias("target_null_rate"),
            ((F.col("source_nulls") == 0) & (F.col("target_nulls") > 0)).alias("new_nulls"),
        )
    )


def reconcile_distributions(spark: SparkSession, source_groups: DataFrame, source_stats: DataFrame,
                            targets: dict[str, DataFrame], by_table: dict[str, list[Rule]]) -> DataFrame:
    """Value counts of low-cardinality source columns beside their target's counts.

    Source counts exclude null; target counts include null as one value.
    Values compare as text; the pair is matched null-safely.  Each target is
    scanned once for all of its eligible columns.
    """
    rules = rules_frame(spark, by_table)
    eligible = rules.join(
        source_stats.filter("low_cardinality").select(
            F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column")),
        ["source_table", "source_column"], "left_semi")
    pairs = [(r.source_table, r.target_column) for r in eligible.collect()]
    src = source_groups.filter(F.col("value").isNotNull()).select(
        F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column"),
        "value", F.col("value_count").alias("source_count"))
    src = eligible.join(src, ["source_table", "source_column"]).select(
        "source_table", "target_column", "value", "source_count")
    tparts = []
    for table in sorted({t for t, _ in pairs}):
        cells = F.explode(F.array(*[
            F.struct(F.lit(target).alias("target_column"), value_text(F.col(f"`{target}`")).alias("value"))
            for t, target in pairs if t == table])).alias("c")
        tparts.append(
            targets[table].select(cells).groupBy("c.target_column", "c.value")
            .agg(F.count(F.lit(1)).alias("target_count"))
            .select(F.lit(table).alias("source_table"), "target_column", "value", "target_count"))
    if not tparts:
        return src.withColumn("target_count", F.lit(None).cast("long")).limit(0)
    tgt = _union(tparts)
    cond = ((src.source_table == tgt.source_table) & (src.target_column == tgt.target_column)
            & src.value.eqNullSafe(tgt.value))
    return src.join(tgt, cond, "full_outer").select(
        F.coalesce(src.source_table, tgt.source_table).alias("source_table"),
        F.coalesce(src.target_column, tgt.target_column).alias("target_column"),
        F.coalesce(src.value, tgt.value).alias("value"),
        src.source_count.cast("long").alias("source_count"),
        tgt.target_count.cast("long").alias("target_count"),
    )


def validate_migration(recon: DataFrame, loads: DataFrame, sources: dict[str, DataFrame],
                       targets: dict[str, DataFrame]) -> DataFrame:
    """Per loaded table: OK or FAILED on new-null rules and row-count mismatch.

    run_ok is the same on every row: true when no table failed.  Expectation
    suites never change the verdict.
    """
    src_counts = _counts({t: sources[t] for t in targets}, "source_rows")
    tgt_counts = _counts(targets, "target_rows")
    counts_df = src_counts.join(tgt_counts, "table_name")
    failing = recon.filter("new_nulls").groupBy(F.col("source_table").alias("table_name")).agg(
        F.count(F.lit(1)).cast("int").alias("new_null_rules"))
    per_table = (
        loads.select("table_name", F.col("mode").alias("load_mode"), "rows_migrated")
        .join(counts_df, "table_name", "left")
        .join(failing, "table_name", "left")
        .select(
            "table_name", "load_mode", "source_rows", "target_rows",
            F.coalesce("new_null_rules", F.lit(0)).alias("new_null_rules"),
            (F.col("target_rows") != F.col("rows_migrated")).alias("count_mismatch"),
        )
        .withColumn("status", F.when((F.col("new_null_rules") > 0) | F.col("count_mismatch"), "FAILED")
                    .otherwise("OK"))
    )
    return per_table.withColumn("run_ok", F.bool_and(F.col("status") == "OK").over(Window.partitionBy()))


def run_checkpoints(spark: SparkSession, sources: dict[str, DataFrame], transformed: dict[str, DataFrame],
                    targets: dict[str, DataFrame], loads: DataFrame, pk_columns: dict[str, list[str]],
                    by_table: dict[str, list[Rule]]) -> DataFrame:
    """Three suites per loaded table, one row per check.

    source_baseline: row_count_min and not_null per declared key column.
    post_extraction: column_exists per rule target and column_set.
    post_load: row_count_equal against rows_migrated.
    """
    schema = ("suite string, table_name string, check_type string, column_name string, "
              "success boolean, observed bigint, unexpected_count bigint")
    parts = []
    for table in targets:
        keys = [k for k in pk_columns.get(table, []) if k in sources[table].columns]
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(F.col(k).isNull()).alias(f"k{i}") for i, k in enumerate(keys)]
        base = sources[table].agg(*aggs)
        checks = [F.struct(F.lit("row_count_min").alias("check_type"), F.lit("").alias("column_name"),
                           (F.col("rows") >= 1).alias("success"), F.col("rows").alias("observed"),
                           F.lit(None).cast("long").alias("unexpected_count"))]
        for i, k in enumerate(keys):
            checks.append(F.struct(F.lit("not_null").alias("check_type"), F.lit(k).alias("column_name"),
                                   (F.col(f"k{i}") == 0).alias("success"), F.col("rows").alias("observed"),
                                   F.col(f"k{i}").cast("long").alias("unexpected_count")))
        parts.append(base.select(F.explode(F.array(*checks)).alias("c")).select(
            F.lit("source_baseline").alias("suite"), F.lit(table).alias("table_name"), "c.*"))
        have = set(transformed[table].columns)
        rows = []
        wanted = [r.target_column for r in by_table[table]]
        for t in wanted:
            rows.append(("post_extraction", table, "column_exists", t, t in have, None, None))
        rows.append(("post_extraction", table, "column_set", "", all(t in have for t in wanted), None, None))
        parts.append(spark.createDataFrame(rows, schema))
        loaded = loads.filter(F.col("table_name") == table).select("table_name", "rows_migrated")
        parts.append(targets[table].agg(F.count(F.lit(1)).alias("n")).withColumn(
            "table_name", F.lit(table)).join(loaded, "table_name").select(
            F.lit("post_load").alias("suite"), F.lit(table).alias("table_name"),
            F.lit("row_count_equal").alias("check_type"), F.lit("").alias("column_name"),
            (F.col("n") == F.col("rows_migrated")).alias("success"), F.col("n").cast("long").alias("observed"),
            F.lit(None).cast("long").alias("unexpected_count")))
    checks = _union(parts)
    w = Window.partitionBy("suite", "table_name")
    return checks.withColumn("suite_success", F.bool_and("success").over(w))


def expect_row_count(df: DataFrame, minimum: int | None = 1, expected: int | None = None) -> DataFrame:
    """One row: observed count and whether it is at least ``minimum`` and equal to
    ``expected`` (a missing expectation passes)."""
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if minimum is not None:
        ok = ok & (n >= F.lit(minimum))
    if expected is not None:
        ok = ok & (n == F.lit(expected))
    return df.agg(n.alias("observed"), ok.alias("success"))


def expect_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row: element count and the number of nulls in ``column``."""
    return df.agg(F.count(F.lit(1)).alias("element_count"),
                  F.count_if(F.col(f"`{column}`").isNull()).alias("unexpected_count")).withColumn(
        "success", F.col("unexpected_count") == 0)


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of non-null values of ``column`` stored more than once."""
    dup = (df.filter(F.col(f"`{column}`").isNotNull()).groupBy(f"`{column}`").count()
           .filter("count > 1").agg(F.count(F.lit(1)).alias("failures")))
    return dup.withColumn("success", F.col("failures") == 0)


def expect_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose non-null value has no parent row.

    Child rows are counted by value first, so a frequent value is one row of the join."""
    par = parent.select(F.col(f"`{parent_column}`").alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    kids = child.groupBy(F.col(f"`{column}`").alias("__k")).agg(F.count(F.lit(1)).alias("__n")).filter("__k IS NOT NULL")
    lost = kids.join(par, "__k", "left_anti")
    return lost.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("failures")).withColumn(
        "success", F.col("failures") == 0)


def run_data_tests(targets: dict[str, DataFrame], pk: dict[str, str | None],
                   rels: list[tuple[str, str, str]]) -> DataFrame | None:
    """not_null and unique on each discovered key (severity error) and
    relationships on each discovered pair (severity warn); advisory only."""
    keys = {t: key for t, key in pk.items() if key is not None}
    parts = []
    for table, key in keys.items():
        nn = expect_not_null(targets[table], key).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("test"), F.lit(key).alias("column_name"),
            F.lit("error").alias("severity"), F.col("unexpected_count").cast("long").alias("failures"))
        dup = expect_unique(targets[table], key).select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("test"), F.lit(key).alias("column_name"),
            F.lit("error").alias("severity"), F.col("failures").cast("long"))
        parts += [nn, dup]
    for table, col, parent in rels:
        parts.append(expect_relationship(targets[table], col, targets[parent], keys[parent]).select(
            F.lit(table).alias("table_name"), F.lit("relationships").alias("test"), F.lit(col).alias("column_name"),
            F.lit("warn").alias("severity"), F.col("failures").cast("long")))
    if not parts:
        return None
    tests = _union(parts)
    return tests.withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "error", "fail").otherwise("warn"))
