"""Full, incremental and subset loads of the legacy tables into targets.

For each table the load is one lazy plan — scan, optional mark filter pushed
to the Parquet scan, rule projection, write — and its counters (rows written,
largest raw mark value) are gathered by ``observe`` while the write runs, so
no extra pass over the data is needed.  Marks are saved per table only after
its write has committed; a table's mark lives in its own partition of the
mark table, so saving one never touches another.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portage.operators.rules import Rule, apply_rules, check_row_expression, mark_column, rules_by_table
from portage.sources import jdbc, sinks, versions
from portage.sources.versions import Version

GATE_THRESHOLD = 0.80
TARGET_SCHEMAS = "target_schemas"


class GateViolation(RuntimeError):
    """Raised when a rule below the confidence threshold lacks review and note."""


class UnresolvedRules(RuntimeError):
    """Raised when a usable rule does not resolve against its source table."""


class UnknownTables(ValueError):
    """Raised when a requested table is not a source table with rules."""


class StagingMismatch(RuntimeError):
    """Raised when a database holds other rows than were sent, as after a repeated task."""


@dataclass
class LoadResult:
    table_name: str
    mode: str
    rows_migrated: int
    rows_in_target_after: int
    watermark_column: str | None
    watermark_value_after: str | None


LOAD_RESULT_SCHEMA = (
    "table_name string, mode string, rows_migrated bigint, rows_in_target_after bigint, "
    "watermark_column string, watermark_value_after string"
)
MARK_SCHEMA = "table_name string, column_name string, data_type string, mark string"


def gate_violations(rules: list[Rule]) -> list[Rule]:
    """Rules below the threshold without both a review flag and a non-blank note."""
    bad = []
    for r in rules:
        conf = r.confidence
        passes = conf is not None and float(conf) >= GATE_THRESHOLD
        reviewed = bool(r.human_reviewed) and r.override_note is not None and r.override_note.strip() != ""
        if not (passes or reviewed):
            bad.append(r)
    return bad


def preflight(sources: dict[str, DataFrame], by_table: dict[str, list[Rule]]) -> list[str]:
    """Problems that would stop a load, found before anything is written."""
    problems = []
    for table, rules in by_table.items():
        if table not in sources:
            problems.append(f"{table}: not a source table")
            continue
        seen: dict[str, int] = {}
        for r in rules:
            seen[r.target_column] = seen.get(r.target_column, 0) + 1
            why = check_row_expression(sources[table], r.logic)
            if why:
                problems.append(f"{table}.{r.target_column}: {why}")
        problems += [f"{table}.{t}: mapped {n} times" for t, n in seen.items() if n > 1]
    return problems


def load_order(tables: list[str], parents: dict[str, set[str]]) -> list[str]:
    """Parents before children, ties by name: order by (level, name).

    ``parents`` is the table-level edge list of the loaded tables, a handful
    of entries per table, already reduced to these tables.
    """
    level: dict[str, int] = {}
    remaining = set(tables)
    depth = 0
    while remaining:
        ready = {t for t in remaining if not (parents.get(t, set()) & remaining) - {t}}
        if not ready:
            raise RuntimeError("foreign-key cycle among " + ", ".join(sorted(remaining)))
        for t in ready:
            level[t] = depth
        remaining -= ready
        depth += 1
    return sorted(tables, key=lambda t: (level[t], t))


def observe_load(src: DataFrame, mark: str | None, name: str):
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if mark:
        metrics.append(F.max(F.col(mark)).cast("string").alias("mark"))
    return src.observe(obs, *metrics), obs


def save_mark(spark: SparkSession, marks_dir: str, table: str, column: str | None,
              dtype: str | None, mark: str | None) -> None:
    row = spark.createDataFrame([(table, column, dtype, mark)], MARK_SCHEMA)
    sinks.write_keyed_rows(row.coalesce(1), marks_dir, "table_name")


def read_marks(spark: SparkSession, marks_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType.fromDDL(MARK_SCHEMA)).parquet(marks_dir).select(
        "table_name", "column_name", "data_type", "mark")


def save_target_schemas(spark: SparkSession, workspace: str, schemas: dict[str, T.StructType]) -> None:
    """Notes the columns that each target got, for loads after its source or rules changed."""
    rows = spark.createDataFrame([(schema.json(), t) for t, schema in schemas.items()], "columns string, table_name string")
    sinks.write_keyed_rows(rows.coalesce(1), os.path.join(workspace, TARGET_SCHEMAS), "table_name")


def target_schema(spark: SparkSession, workspace: str, table: str) -> T.StructType | None:
    """The columns that a target got at its last load, if noted."""
    path = os.path.join(workspace, TARGET_SCHEMAS)
    if not sinks.path_exists(spark, path):
        return None
    row = spark.read.schema("columns string, table_name string").parquet(path).where(F.col("table_name") == table).first()
    return T.StructType.fromJson(json.loads(row.columns)) if row else None


def full_load_table(spark: SparkSession, table: str, src: DataFrame, rules: list[Rule],
                    targets_dir: str, marks_dir: str) -> LoadResult:
    """Replace one target with the transformed source; save its mark after commit."""
    mark = mark_column(rules, src.columns)
    observed, obs = observe_load(src, mark, f"full_{table}")
    out = apply_rules(observed, rules)
    path = sinks.target_path(targets_dir, table)
    sinks.write_full(out, path)
    m = obs.get
    after = m.get("mark") if mark else None
    dtype = src.schema[mark].dataType.simpleString() if mark else None
    if after is not None:  # without a value the table keeps the mark it may have
        save_mark(spark, marks_dir, table, mark, dtype, after)
    in_target = sinks.read_target(spark, path, apply_rules(src, rules).schema).count()
    return LoadResult(table, "full", int(m.get("rows", 0)), in_target, mark, after)


def incremental_load_table(spark: SparkSession, table: str, src: DataFrame, rules: list[Rule],
                           targets_dir: str, marks_dir: str, stored_mark: str | None) -> LoadResult:
    """Append the rows strictly above the stored mark; replace when there is none.

    The delta is filtered on the raw mark column before the rule projection,
    so the comparison reaches the Parquet scan as a pushed filter.  Ties with
    the mark and null mark values are never loaded.
    """
    mark = mark_column(rules, src.columns)
    path = sinks.target_path(targets_dir, table)
    if mark is None or stored_mark is None or not sinks.target_exists(spark, path):
        return full_load_table(spark, table, src, rules, targets_dir, marks_dir)
    mtype = src.schema[mark].dataType
    start = F.lit(stored_mark).cast(mtype)
    start_text = spark.range(1).select(start.cast("string").alias("m")).first().m
    delta = src.filter(F.col(mark) > start)
    observed, obs = observe_load(delta, mark, f"incr_{table}")
    out = apply_rules(observed, rules)
    sinks.write_batch(out, path, sinks.batch_name(start_text))
    m = obs.get
    after = m.get("mark") or start_text
    save_mark(spark, marks_dir, table, mark, mtype.simpleString(), after)
    in_target = sinks.read_target(spark, path, apply_rules(src, rules).schema).count()
    return LoadResult(table, "incremental", int(m.get("rows", 0)), in_target, mark, after)


def load_published_table(spark: SparkSession, table: str, src: DataFrame, rules: list[Rule], workspace: str,
                         current: Version, stored_mark: str | None) -> LoadResult:
    """The same loads for a target with published versions: target and mark change in one step."""
    mark, start_text = mark_column(rules, src.columns), None
    if mark and stored_mark is not None:
        start = F.lit(stored_mark).cast(src.schema[mark].dataType)
        start_text = spark.range(1).select(start.cast("string").alias("m")).first().m
        src = src.filter(F.col(mark) > start)
    observed, obs = observe_load(src, mark, f"publish_{table}")
    folder = versions.new_folder(table)
    apply_rules(observed, rules).write.parquet(os.path.join(workspace, folder))
    rows, value = int(obs.get.get("rows", 0)), (obs.get.get("mark") if mark else None) or stored_mark
    parts = dict(current.parts) if start_text else {}
    if rows:
        parts[sinks.batch_name(start_text) if start_text else sinks.FULL_BATCH] = (folder, rows)
    new = Version(table, parts, mark, src.schema[mark].dataType.simpleString() if mark else None, value)
    versions.publish(spark, workspace, [new])
    return LoadResult(table, "incremental" if start_text else "full", rows, new.rows, mark, value)


def load_database_table(spark: SparkSession, table: str, src: DataFrame, rules: list[Rule], database: jdbc.Database,
                        incremental: bool) -> LoadResult:
    """Load one target of a database through a staging table.

    The target and its mark change in one transaction, after the staged rows
    were counted.  A load that fails before leaves both as they were.
    """
    mark = mark_column(rules, src.columns)
    stored = database.mark(spark, table) if incremental and database.exists(spark, table) else None
    start = stored[1] if stored and stored[0] == mark else None
    if start is not None:
        src = src.filter(F.col(mark) > F.lit(start).cast(src.schema[mark].dataType))
    observed, obs = observe_load(src, mark, f"database_{table}")
    out, staged = apply_rules(observed, rules), f"{table}_{uuid.uuid4().hex[:8]}"
    try:
        jdbc.write_append(out, database.url, staged, database.options)
        rows, value = int(obs.get.get("rows", 0)), (obs.get.get("mark") if mark else None) or start
        if (there := database.count(spark, staged)) != rows:
            raise StagingMismatch(f"{table}: {there} rows staged, {rows} sent")
        database.publish(spark, staged, table, out.columns, start is not None, (mark, value) if value else None)
    except Exception:
        if database.exists(spark, staged):
            database.transaction(spark, [(f"DROP TABLE {staged}", [])])
        raise
    return LoadResult(table, "full" if start is None else "incremental", rows, database.count(spark, table), mark, value)


def check_ready(sources: dict[str, DataFrame], rules: list[Rule], tables: list[str] | None) -> dict[str, list[Rule]]:
    """Refuse a load that would break the gate, the rules or the table list."""
    bad = gate_violations(rules)
    if bad:
        raise GateViolation(
            "rules below the review threshold without review and note: "
            + ", ".join(f"{r.source_table}.{r.target_column}" for r in bad)
        )
    by_table = rules_by_table(rules)
    if tables is not None:
        unknown = [t for t in tables if t not in by_table or t not in sources]
        if unknown:
            raise UnknownTables("not source tables with rules: " + ", ".join(unknown))
        by_table = {t: by_table[t] for t in tables}
    problems = preflight(sources, by_table)
    if problems:
        raise UnresolvedRules("; ".join(problems))
    return by_table


def run_load(spark: SparkSession, sources: dict[str, DataFrame], rules: list[Rule],
             parents: dict[str, set[str]], workspace: str | None, *, incremental: bool = False,
             stored_marks: dict[str, tuple[str, str | None]] | None = None,
             tables: list[str] | None = None, database: jdbc.Database | None = None) -> list[LoadResult]:
    """Load tables parents first and return one result per loaded table.

    ``stored_marks`` maps a table to (mark column, mark text) for incremental
    loads; a table loads incrementally only when its stored mark is on the
    same column the rules select and is not null.  With a ``database``, targets
    and marks live there, and no workspace is needed.
    """
    by_table = check_ready(sources, rules, tables)
    order = load_order(list(by_table), {t: p & set(by_table) for t, p in parents.items()})
    if database is not None:
        return [load_database_table(spark, t, sources[t], by_table[t], database, incremental) for t in order]
    targets_dir = os.path.join(workspace, "targets")
    marks_dir = os.path.join(workspace, "marks")
    results, published = [], versions.published(spark, workspace)
    for table in order:
        src = sources[table]
        trules = by_table[table]
        if incremental:
            mark = mark_column(trules, src.columns)
            stored = (stored_marks or {}).get(table)
            value = stored[1] if stored and stored[0] == mark else None
        if table in published:
            results.append(load_published_table(spark, table, src, trules, workspace, published[table],
                                                value if incremental else None))
        elif incremental:
            results.append(incremental_load_table(spark, table, src, trules, targets_dir, marks_dir, value))
        else:
            results.append(full_load_table(spark, table, src, trules, targets_dir, marks_dir))
    return results


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.mode, r.rows_migrated, r.rows_in_target_after, r.watermark_column,
          r.watermark_value_after) for r in results],
        LOAD_RESULT_SCHEMA,
    )


def read_targets(spark: SparkSession, workspace: str, sources: dict[str, DataFrame],
                 by_table: dict[str, list[Rule]]) -> dict[str, DataFrame]:
    """Every loaded target of a workspace, read with its rule schema."""
    out, published = {}, versions.published(spark, workspace)
    for table, rules in by_table.items():
        target = versions.read_current(spark, workspace, table, apply_rules(sources[table], rules).schema, published)
        if target is not None:
            out[table] = target
    return out
