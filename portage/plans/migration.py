"""Load, extract, check and validation jobs over a folder of legacy tables.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``.  Jobs that write (targets, marks, reports) write into a
new folder below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import checks, collisions, keys, loading, marks, masking, profile, validation
from portage.operators.graph import row_levels
from portage.operators.rules import apply_rules
from portage.plans.common import LEGACY_SCHEMA, Estate, LoadedEstate, finished_load, full_load, open_estate
from portage.sources import jdbc, sinks, versions
from portage.sources.workspace import new_workspace


def _write_and_read(spark: SparkSession, df: DataFrame, ws: str, name: str) -> DataFrame:
    path = os.path.join(ws, name)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def _loaded(spark: SparkSession, base_dir: str, job: str, load_dir: str | None = None) -> LoadedEstate:
    """The finished load in ``load_dir``, or a new one where none is given."""
    estate = open_estate(spark, base_dir)
    return finished_load(estate, load_dir) if load_dir else full_load(estate, job)


def migrate_full_load(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """Transform and replace every target parents first; report rows and marks.

    Targets, marks and results go to ``load_dir``, which later checks can
    read, or else to a new folder.
    """
    le = full_load(open_estate(spark, base_dir), "full-load", workspace=load_dir)
    return spark.read.parquet(os.path.join(le.workspace, "load_results"))


def migrate_into_database(spark: SparkSession, base_dir: str, database: jdbc.Database, incremental: bool = False,
                          tables: list[str] | None = None) -> DataFrame:
    """Load the targets into a database, each with its mark in one transaction.

    With ``incremental``, only rows above the marks stored there are added.
    All executors must reach the database.
    """
    estate = open_estate(spark, base_dir)
    return loading.results_frame(spark, loading.run_load(
        spark, estate.sources, estate.rules, estate.legacy_parents(), None, incremental=incremental, tables=tables,
        database=database))


def excluded_parents(estate: Estate, tables: list[str]) -> dict[str, str]:
    parents = estate.legacy_parents()
    return {t: ",".join(sorted(p for p in parents.get(t, set()) if p not in tables and p != t))
            for t in tables}


def migrate_table_subset(spark: SparkSession, base_dir: str,
                         tables: tuple[str, ...] = ("enc_log", "dx_codes")) -> DataFrame:
    """Fully load the named tables only, warning about parents left out."""
    estate = open_estate(spark, base_dir)
    le = full_load(estate, "subset-load", tables=list(tables))
    warn = excluded_parents(estate, list(tables))
    for t, p in warn.items():
        if p:
            print(f"warning: {t} is loaded without its parent tables {p}")
    ex = spark.createDataFrame(list(warn.items()), "table_name string, excluded_parents string")
    out = le.loads.select("table_name", "mode", "rows_migrated").join(ex, "table_name", "left")
    return _write_and_read(spark, out.select("table_name", "mode", "rows_migrated",
                                             F.coalesce("excluded_parents", F.lit("")).alias("excluded_parents")),
                           le.workspace, "subset_results")


def stored_marks(estate: Estate) -> dict[str, tuple[str, str | None]]:
    """table -> (column, mark text) from the stored load marks (a few rows)."""
    rows = estate.table("load_marks").select("table_name", "column_name", "mark").collect()
    return {r.table_name: (r.column_name, r.mark) for r in rows}


def current_marks(spark: SparkSession, estate: Estate, workspace: str) -> dict[str, tuple[str, str | None]]:
    """The marks an incremental run starts from: the workspace's saved marks
    when it has any, else the stored load marks of the estate."""
    path = os.path.join(workspace, "marks")
    marks = stored_marks(estate)
    if sinks.table_exists(spark, path):
        marks = {r.table_name: (r.column_name, r.mark) for r in loading.read_marks(spark, path).collect()}
    return marks | {t: (v.mark_column, v.mark) for t, v in versions.published(spark, workspace).items()}


def migrate_incremental_load(spark: SparkSession, base_dir: str, workspace: str,
                             tables: list[str] | None = None) -> DataFrame:
    """Append rows above each table's mark to the targets in ``workspace``.

    Tables without a usable mark, or without an existing target, are replaced
    in full.  Each table's mark is saved only after its write commits, and
    other tables' marks are left as they are.
    """
    estate = open_estate(spark, base_dir)
    results = loading.run_load(spark, estate.sources, estate.rules, estate.legacy_parents(), workspace,
                               incremental=True, stored_marks=current_marks(spark, estate, workspace),
                               tables=tables)
    for r in results:
        if r.mode == "incremental" and not r.rows_migrated:
            print(f"warning: {r.table_name} has no rows above its mark {r.watermark_value_after}")
    out = loading.results_frame(spark, results).select(
        "table_name", "mode", "rows_migrated", "watermark_column", "watermark_value_after")
    return _write_and_read(spark, out.coalesce(1), workspace, "incremental_results")


def resume_incremental_load(spark: SparkSession, base_dir: str, workspace: str) -> DataFrame:
    """Rerun an incremental load in ``workspace`` after an interruption.

    Tables whose step committed have already saved their new mark, so their
    delta is now empty; the interrupted table still has its old mark, and its
    batch, named for that mark, is rewritten whole.  Targets and marks end as
    after one uninterrupted run.  Reports each table's rows written by this
    rerun and its state afterwards.
    """
    estate = open_estate(spark, base_dir)
    results = loading.run_load(spark, estate.sources, estate.rules, estate.legacy_parents(), workspace,
                               incremental=True, stored_marks=current_marks(spark, estate, workspace))
    out = loading.results_frame(spark, results)
    return _write_and_read(spark, out.coalesce(1), workspace, "resume_results")


def _enc_mark(estate: Estate) -> str:
    col, mark = stored_marks(estate).get("enc_log", (None, None))
    if col != "enc_dt" or mark is None:
        raise ValueError("no stored enc_dt mark for enc_log")
    return mark


def incremental_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters strictly above the stored enc_dt mark, transformed by their rules."""
    estate = open_estate(spark, base_dir)
    return marks.extract_above_mark(estate.sources["enc_log"], estate.by_table["enc_log"], "enc_dt",
                                    _enc_mark(estate))


def rows_tied_at_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows above, tied with, below and null at each stored mark."""
    estate = open_estate(spark, base_dir)
    stored = [(t, c, m) for t, (c, m) in stored_marks(estate).items() if m is not None]
    return marks.rows_tied_at_mark(estate.sources, stored)


def late_rows_missed_by_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back-dated encounters a strictly rising enc_dt load never picks up."""
    estate = open_estate(spark, base_dir)
    return marks.late_rows(estate.sources["enc_log"])


def land_as_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters transformed by their rules and landed as text; writes the text target."""
    estate = open_estate(spark, base_dir)
    out = marks.land_as_text(apply_rules(estate.sources["enc_log"], estate.by_table["enc_log"]))
    return _write_and_read(spark, out, new_workspace(spark, "text-target"), "enc_log")


def dedupe_landed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct encounter rows with the number of landed copies; writes the table."""
    estate = open_estate(spark, base_dir)
    out = marks.dedupe_copies(estate.sources["enc_log"])
    return _write_and_read(spark, out, new_workspace(spark, "dedupe"), "enc_log_deduplicated")


def rule_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every rule and count the non-null inputs it turns into nulls."""
    estate = open_estate(spark, base_dir)
    return checks.rule_dry_run(spark, estate.sources, estate.rules)


def reconcile_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that give different source values the same target value, such as one that returns a constant."""
    estate = open_estate(spark, base_dir)
    ok = {(r.source_table, r.ordinal) for r in checks.rule_dry_run(spark, estate.sources, estate.rules).where("status = 'ok'").collect()}
    return collisions.reconcile_values(spark, estate.sources, [r for r in estate.rules if (r.source_table, r.ordinal) in ok],
                                       new_workspace(spark, "values"))


def mask_nonproduction_copy(spark: SparkSession, base_dir: str, secret: bytes | None = None, load_dir: str | None = None,
                            returned: str = "patient_records") -> DataFrame:
    """After a full load, or from the one in ``load_dir``: copies of all targets with tokens for sensitive values.

    The same ``secret`` gives the same tokens in every run.  Without one, a new
    secret is drawn and forgotten.  Returns the copy of one table.
    """
    le = _loaded(spark, base_dir, "mask", load_dir)
    secret, copies = secret or os.urandom(32), new_workspace(spark, "masked-copy")
    sensitive = masking.sensitive_targets(spark, [r for rules in le.estate.by_table.values() for r in rules])
    for table, target in le.targets.items():
        sinks.write_table(masking.masked(target, {c for t, c in sensitive if t == table}, secret), os.path.join(copies, table))
    return spark.read.parquet(os.path.join(copies, returned))


def _catalog(estate: Estate) -> DataFrame:
    return estate.table("column_catalog")


def _pk_of(estate: Estate) -> dict[str, str]:
    pks = keys.declared_primary_keys(_catalog(estate), LEGACY_SCHEMA, list(estate.sources))
    out: dict[str, str] = {}
    for t, c in pks:
        out.setdefault(t, c)
    return out


def new_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows (key and value) that an 'ok' rule turned into nulls."""
    estate = open_estate(spark, base_dir)
    ok = [r for r, s in checks.rule_statuses(estate.sources, estate.rules) if s == "ok"]
    return checks.new_null_rows(estate.sources, ok, _pk_of(estate))


def _low_card_rules(spark: SparkSession, estate: Estate):
    few = profile.few_valued(estate.sources)
    if not few:
        return []
    stats = profile.column_stats(spark, few)
    low = {(r.table_name, r.column_name) for r in stats.filter("low_cardinality")
           .select("table_name", "column_name").collect()}
    return [r for rules in estate.by_table.values() for r in rules
            if (r.source_table, r.source_column) in low]


def code_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each code of a low-cardinality source column maps to its target value."""
    estate = open_estate(spark, base_dir)
    return checks.code_transitions(estate.sources, _low_card_rules(spark, estate))


def reconcile_nulls(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: source against target null counts per rule."""
    le = _loaded(spark, base_dir, "reconcile", load_dir)
    return validation.reconcile_nulls(spark, le.estate.sources, le.targets, le.estate.by_table)


def reconcile_distributions(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: source and target value counts side by side."""
    le = _loaded(spark, base_dir, "distributions", load_dir)
    few = profile.few_valued(le.estate.sources)
    src = few or le.estate.sources
    groups = sinks.write_once(profile.value_groups(src), os.path.join(new_workspace(spark, "values"), "groups"))
    stats = profile.column_stats(spark, src, groups)
    return validation.reconcile_distributions(spark, groups, stats, le.targets, le.estate.by_table)


def validation_report(le: LoadedEstate) -> DataFrame:
    spark = le.estate.spark
    recon = validation.reconcile_nulls(spark, le.estate.sources, le.targets, le.estate.by_table)
    return validation.validate_migration(recon, le.loads, le.estate.sources, le.targets)


class ValidationFailed(RuntimeError):
    """A finished load has a hard reconciliation failure."""


def validate_migration(spark: SparkSession, base_dir: str, fail_on_error: bool = False,
                       load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: the OK/FAILED verdict per table; writes the report.

    With ``fail_on_error`` the run ends with ``ValidationFailed`` when run_ok
    is false, after the report is written.
    """
    le = _loaded(spark, base_dir, "validate", load_dir)
    report = _write_and_read(spark, validation_report(le), le.workspace, "validation_report")
    if fail_on_error and not report.filter("run_ok").take(1):
        raise ValidationFailed(f"validation failed; report in {le.workspace}/validation_report")
    return report


def validate_stored_load(spark: SparkSession, base_dir: str, load_dir: str) -> DataFrame:
    """The finished load in ``load_dir`` against today's source; nothing is loaded again.

    A source that grew since is no failure: only a target that lost rows since
    it was written, or a column with new nulls, is.  Writes the report to a
    new folder and leaves the load as it is.
    """
    le = _loaded(spark, base_dir, "stored", load_dir)
    pk = _keys_frame(spark, _discovery(le)[1])
    report = validation_report(le).join(le.loads.select("table_name", "rows_migrated"), "table_name").join(
        pk.select("table_name", "key_column"), "table_name", "left")
    return _write_and_read(spark, report.select(
        "table_name", "source_rows", "rows_migrated", "target_rows", "new_null_rules", "key_column", "status"),
        new_workspace(spark, "stored-load"), "validation_report")


def run_checkpoints(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: the three expectation suites per table; writes the results."""
    le = _loaded(spark, base_dir, "checkpoints", load_dir)
    est = le.estate
    pks = keys.declared_primary_keys(_catalog(est), LEGACY_SCHEMA, list(est.sources))
    pk_cols: dict[str, list[str]] = {}
    for t, c in pks:
        pk_cols.setdefault(t, []).append(c)
    transformed = {t: apply_rules(est.sources[t], rules) for t, rules in est.by_table.items()}
    out = validation.run_checkpoints(spark, est.sources, transformed, le.targets, le.loads, pk_cols,
                                     est.by_table)
    return _write_and_read(spark, out, le.workspace, "checkpoint_results")


def _discovery(le: LoadedEstate) -> tuple[dict[str, DataFrame], dict[str, str | None]]:
    """Each target with its rule columns, and the key found in it."""
    est = le.estate
    projected = {t: le.targets[t].select(*dict.fromkeys(r.target_column for r in rules))
                 for t, rules in est.by_table.items() if t in le.targets}
    pks = set(keys.declared_primary_keys(_catalog(est), LEGACY_SCHEMA, list(est.sources)))
    rule_count = Counter((r.source_table, r.source_column) for rules in est.by_table.values() for r in rules)
    candidates = {}
    for t, df in projected.items():
        declared = [r.target_column for r in est.by_table[t]
                    if (t, r.source_column) in pks and rule_count[(t, r.source_column)] == 1]
        candidates[t] = keys.key_candidates(t, df.columns, declared)
    return projected, keys.discover_primary_keys(projected, candidates)


def _keys_frame(spark: SparkSession, found: dict[str, str | None]) -> DataFrame:
    return spark.createDataFrame(list(found.items()), "table_name string, key_column string")


def discover_primary_keys(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: the first verified key candidate of each target."""
    return _keys_frame(spark, _discovery(_loaded(spark, base_dir, "discover-keys", load_dir))[1])


def discover_foreign_keys(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: columns named like another target's key and contained in it."""
    projected, pk = _discovery(_loaded(spark, base_dir, "discover-fks", load_dir))
    return spark.createDataFrame(keys.discover_foreign_keys(projected, pk),
                                 "table_name string, column_name string, parent_table string")


def run_data_tests(spark: SparkSession, base_dir: str, load_dir: str | None = None) -> DataFrame:
    """After a full load, or on the finished one in ``load_dir``: not-null, unique and relationship tests on discovered keys."""
    le = _loaded(spark, base_dir, "data-tests", load_dir)
    projected, pk = _discovery(le)
    tests = validation.run_data_tests(projected, pk, keys.discover_foreign_keys(projected, pk))
    if tests is None:
        print("warning: no data test could be built")
        return spark.createDataFrame(
            [], "table_name string, test string, column_name string, severity string, failures bigint, "
                "status string")
    return _write_and_read(spark, tests, le.workspace, "data_tests")


def duplicate_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared primary-key values stored in more than one row."""
    estate = open_estate(spark, base_dir)
    pks = keys.declared_primary_keys(_catalog(estate), LEGACY_SCHEMA, list(estate.sources))
    return keys.duplicate_key_rows(estate.sources, pks)


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child values of declared foreign keys that match no parent row."""
    estate = open_estate(spark, base_dir)
    fks = keys.declared_foreign_keys(estate.table("fk_constraints"), LEGACY_SCHEMA)
    return keys.orphan_rows(estate.sources, fks)


def verify_declared_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared primary and foreign key tested against the data."""
    estate = open_estate(spark, base_dir)
    pks = keys.declared_primary_keys(_catalog(estate), LEGACY_SCHEMA, list(estate.sources))
    fks = keys.declared_foreign_keys(estate.table("fk_constraints"), LEGACY_SCHEMA)
    fks = [f for f in fks if f[0] in estate.sources and f[2] in estate.sources]
    return keys.verify_declared_constraints(estate.sources, pks, fks)


def row_dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load level of every source row in the row-level reference graph."""
    estate = open_estate(spark, base_dir)
    return row_levels(estate.sources)


def publish_data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full load and validation, then the data dictionary.

    The dictionary table is written (published) only when validation has
    run_ok true; otherwise the same rows are returned unpublished with a
    warning, so the blocking failure can be inspected beside them.
    """
    from portage.plans.review import data_dictionary

    le = _loaded(spark, base_dir, "dictionary")
    report = _write_and_read(spark, validation_report(le), le.workspace, "validation_report")
    dictionary = data_dictionary(spark, base_dir)
    if report.filter("run_ok").take(1):
        return _write_and_read(spark, dictionary, le.workspace, "data_dictionary")
    failed = [r.table_name for r in report.filter(F.col("status") == "FAILED").select("table_name").collect()]
    print("warning: validation failed for " + ", ".join(failed) + "; the data dictionary is not published")
    return dictionary


# DuckDB statements giving the same rows as some of the jobs above, for testing.
DUPLICATE_KEY_ROWS_SQL = """
SELECT 'dept_master' AS table_name, 'dept_id' AS key_column, dept_id AS key_value, count(*) AS occurrences
  FROM dept_master WHERE dept_id IS NOT NULL GROUP BY dept_id HAVING count(*) > 1
UNION ALL SELECT 'prv_tbl', 'prv_id', prv_id, count(*) FROM prv_tbl
  WHERE prv_id IS NOT NULL GROUP BY prv_id HAVING count(*) > 1
UNION ALL SELECT 'patient_records', 'pat_id', pat_id, count(*) FROM patient_records
  WHERE pat_id IS NOT NULL GROUP BY pat_id HAVING count(*) > 1
UNION ALL SELECT 'enc_log', 'enc_id', enc_id, count(*) FROM enc_log
  WHERE enc_id IS NOT NULL GROUP BY enc_id HAVING count(*) > 1
UNION ALL SELECT 'dx_codes', 'dx_id', dx_id, count(*) FROM dx_codes
  WHERE dx_id IS NOT NULL GROUP BY dx_id HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'dx_codes' AS table_name, 'enc_id' AS column_name, 'enc_log' AS parent_table, 'enc_id' AS parent_column,
       enc_id AS key_value, count(*) AS child_rows
  FROM dx_codes WHERE enc_id IS NOT NULL AND enc_id NOT IN (SELECT enc_id FROM enc_log WHERE enc_id IS NOT NULL)
  GROUP BY enc_id
UNION ALL SELECT 'enc_log', 'prv_id', 'prv_tbl', 'prv_id', prv_id, count(*)
  FROM enc_log WHERE prv_id IS NOT NULL AND prv_id NOT IN (SELECT prv_id FROM prv_tbl WHERE prv_id IS NOT NULL)
  GROUP BY prv_id
UNION ALL SELECT 'enc_log', 'pat_id', 'patient_records', 'pat_id', pat_id, count(*)
  FROM enc_log WHERE pat_id IS NOT NULL
   AND pat_id NOT IN (SELECT pat_id FROM patient_records WHERE pat_id IS NOT NULL)
  GROUP BY pat_id
UNION ALL SELECT 'prv_tbl', 'dept_id', 'dept_master', 'dept_id', dept_id, count(*)
  FROM prv_tbl WHERE dept_id IS NOT NULL
   AND dept_id NOT IN (SELECT dept_id FROM dept_master WHERE dept_id IS NOT NULL)
  GROUP BY dept_id
"""

LATE_ROWS_MISSED_BY_MARK_SQL = """
WITH d AS (SELECT DISTINCT enc_id, enc_dt FROM enc_log WHERE enc_id IS NOT NULL),
r AS (SELECT enc_id, enc_dt,
        max(enc_dt) OVER (ORDER BY enc_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_mark
      FROM d)
SELECT enc_id, enc_dt, running_mark,
       CAST(floor(epoch_us(running_mark) / 1000000.0 - epoch_us(enc_dt) / 1000000.0) AS BIGINT) AS behind_seconds
FROM r WHERE enc_dt < running_mark
"""

ROWS_TIED_AT_MARK_SQL = """
SELECT 'enc_log' AS table_name, 'enc_dt' AS column_name, m.mark,
       count(*) FILTER (WHERE e.enc_dt > CAST(m.mark AS TIMESTAMP)) AS rows_above,
       count(*) FILTER (WHERE e.enc_dt = CAST(m.mark AS TIMESTAMP)) AS rows_tied,
       count(*) FILTER (WHERE e.enc_dt < CAST(m.mark AS TIMESTAMP)) AS rows_below,
       count(*) FILTER (WHERE e.enc_dt IS NULL) AS rows_null
FROM enc_log e, (SELECT mark FROM load_marks WHERE table_name = 'enc_log' AND column_name = 'enc_dt'
                 AND mark IS NOT NULL) m
GROUP BY m.mark
"""

# DuckDB statement giving the same rows as dedupe_landed_extract, for testing.
DEDUPE_LANDED_EXTRACT_SQL = """
SELECT enc_id, pat_id, prv_id, enc_typ_cd, enc_dt, bill_amt, pmt_st_cd, notes_txt, count(*) AS landed_copies
FROM enc_log GROUP BY ALL
"""

# DuckDB statement giving the same rows as verify_declared_constraints, for testing.
VERIFY_DECLARED_CONSTRAINTS_SQL = """
WITH pk AS (
  SELECT 'dept_master' AS t, 'dept_id' AS c, CAST(dept_id AS VARCHAR) AS v FROM dept_master
  UNION ALL SELECT 'prv_tbl', 'prv_id', CAST(prv_id AS VARCHAR) FROM prv_tbl
  UNION ALL SELECT 'patient_records', 'pat_id', CAST(pat_id AS VARCHAR) FROM patient_records
  UNION ALL SELECT 'enc_log', 'enc_id', CAST(enc_id AS VARCHAR) FROM enc_log
  UNION ALL SELECT 'dx_codes', 'dx_id', CAST(dx_id AS VARCHAR) FROM dx_codes),
g AS (SELECT t, c, CASE WHEN trim(v) <> '' THEN v END AS v, count(*) AS n FROM pk GROUP BY ALL),
p AS (SELECT t, c, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)
             + coalesce(sum(n - 1) FILTER (WHERE v IS NOT NULL AND n > 1), 0) AS bad FROM g GROUP BY t, c),
fk AS (
  SELECT 'dx_codes' AS t, 'enc_id' AS c, 'enc_log' AS rt, 'enc_id' AS rc,
         (SELECT count(DISTINCT CAST(enc_id AS VARCHAR)) FROM dx_codes WHERE enc_id IS NOT NULL) AS present,
         (SELECT count(DISTINCT enc_id) FROM dx_codes WHERE enc_id IS NOT NULL
            AND enc_id NOT IN (SELECT enc_id FROM enc_log WHERE enc_id IS NOT NULL)) AS missing
  UNION ALL SELECT 'enc_log', 'prv_id', 'prv_tbl', 'prv_id',
         (SELECT count(DISTINCT prv_id) FROM enc_log WHERE prv_id IS NOT NULL),
         (SELECT count(DISTINCT prv_id) FROM enc_log WHERE prv_id IS NOT NULL
            AND prv_id NOT IN (SELECT prv_id FROM prv_tbl WHERE prv_id IS NOT NULL))
  UNION ALL SELECT 'enc_log', 'pat_id', 'patient_records', 'pat_id',
         (SELECT count(DISTINCT pat_id) FROM enc_log WHERE pat_id IS NOT NULL),
         (SELECT count(DISTINCT pat_id) FROM enc_log WHERE pat_id IS NOT NULL
            AND pat_id NOT IN (SELECT pat_id FROM patient_records WHERE pat_id IS NOT NULL))
  UNION ALL SELECT 'prv_tbl', 'dept_id', 'dept_master', 'dept_id',
         (SELECT count(DISTINCT dept_id) FROM prv_tbl WHERE dept_id IS NOT NULL),
         (SELECT count(DISTINCT dept_id) FROM prv_tbl WHERE dept_id IS NOT NULL
            AND dept_id NOT IN (SELECT dept_id FROM dept_master WHERE dept_id IS NOT NULL)))
SELECT 'primary' AS kind, t AS table_name, c AS column_name, NULL AS ref_table, NULL AS ref_column,
       rows > 0 AND bad = 0 AS holds, bad AS violations FROM p
UNION ALL
SELECT 'foreign', t, c, rt, rc, present > 0 AND missing = 0, missing FROM fk
"""

# DuckDB statement giving the same rows as row_dependency_levels, for testing.
ROW_DEPENDENCY_LEVELS_SQL = """
WITH dept AS (SELECT DISTINCT dept_id AS k, 0 AS level FROM dept_master WHERE dept_id IS NOT NULL),
pat AS (SELECT DISTINCT pat_id AS k, 0 AS level FROM patient_records WHERE pat_id IS NOT NULL),
prv AS (SELECT p.prv_id AS k, coalesce(max(d.level) + 1, 0) AS level
        FROM (SELECT DISTINCT prv_id, dept_id FROM prv_tbl WHERE prv_id IS NOT NULL) p
        LEFT JOIN dept d ON d.k = p.dept_id GROUP BY p.prv_id),
enc_refs AS (SELECT DISTINCT enc_id, pat_id, prv_id FROM enc_log WHERE enc_id IS NOT NULL),
enc AS (SELECT e.enc_id AS k, coalesce(greatest(max(pa.level), max(pr.level)) + 1, 0) AS level
        FROM enc_refs e LEFT JOIN pat pa ON pa.k = e.pat_id LEFT JOIN prv pr ON pr.k = e.prv_id
        GROUP BY e.enc_id),
dx AS (SELECT x.dx_id AS k, coalesce(max(en.level) + 1, 0) AS level
       FROM (SELECT DISTINCT dx_id, enc_id FROM dx_codes WHERE dx_id IS NOT NULL) x
       LEFT JOIN enc en ON en.k = x.enc_id GROUP BY x.dx_id)
SELECT 'dept_master' AS table_name, k AS row_key, CAST(level AS INTEGER) AS level FROM dept
UNION ALL SELECT 'prv_tbl', k, CAST(level AS INTEGER) FROM prv
UNION ALL SELECT 'patient_records', k, CAST(level AS INTEGER) FROM pat
UNION ALL SELECT 'enc_log', k, CAST(level AS INTEGER) FROM enc
UNION ALL SELECT 'dx_codes', k, CAST(level AS INTEGER) FROM dx
"""
