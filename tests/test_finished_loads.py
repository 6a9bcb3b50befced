"""Empty tables, finished loads, changed files, repeated appends and the rule check."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from portage.functions.text import parse_json_exact
from portage.operators import checks, keys
from portage.operators.rules import Rule, check_row_expression
from portage.plans import audit, migration, profiling
from portage.sources.tables import SOURCE_SCHEMAS


def copy_of(folder, new):
    """A writable copy, also where the tables are read-only."""
    os.mkdir(new)
    for name in os.listdir(folder):
        shutil.copyfile(f"{folder}/{name}", f"{new}/{name}")


@pytest.fixture
def with_empty_table(spark, small, tmp_path):
    folder = str(tmp_path / "estate")
    copy_of(small, folder)
    for extra in ("", "2"):
        empty = spark.read.parquet(f"{small}/dept_master.parquet").limit(0)
        empty.coalesce(1).write.parquet(f"{tmp_path}/empty{extra}")
    os.remove(f"{folder}/dept_master.parquet")
    shutil.copytree(tmp_path / "empty", f"{folder}/dept_master.parquet")
    return folder


def test_empty_table_keeps_its_rows_in_every_check(spark, with_empty_table, tmp_path):
    load = str(tmp_path / "load")
    migration.migrate_full_load(spark, with_empty_table, load)
    before = sorted(os.listdir(load))
    report = {r.table_name: r for r in migration.validate_migration(spark, with_empty_table, load_dir=load).collect()}
    empty = report["dept_master"]
    assert (empty.source_rows, empty.target_rows, empty.count_mismatch, empty.status) == (0, 0, False, "OK")
    nulls = migration.reconcile_nulls(spark, with_empty_table, load).where("source_table = 'dept_master'").collect()
    assert nulls and all(r.source_null_rate == 0.0 == r.target_null_rate for r in nulls)
    checks = migration.run_checkpoints(spark, with_empty_table, load).where("table_name = 'dept_master'")
    assert [r.success for r in checks.where("check_type = 'row_count_min'").collect()] == [False]
    assert "dept_master" in {r.table_name for r in migration.discover_primary_keys(spark, with_empty_table, load).collect()}
    stored = {r.table_name: r for r in migration.validate_stored_load(spark, with_empty_table, load).collect()}
    assert len(stored) == len(SOURCE_SCHEMAS) and stored["dept_master"].target_rows == 0
    assert set(before) <= set(os.listdir(load)) and not spark.sparkContext._jsc.getPersistentRDDs()


def test_value_counts_follow_changed_files(spark, small, tmp_path):
    folder = str(tmp_path / "estate")
    copy_of(small, folder)
    flags = lambda: profiling.profile_value_counts(spark, folder).where("column_name = 'active_flg'").agg(
        F.sum("value_count")).first()[0]
    before = flags()
    spark.read.parquet(f"{small}/dept_master.parquet").limit(3).toPandas().to_parquet(f"{folder}/dept_master.parquet")
    assert flags() <= 3 < before


def test_audit_append_twice_adds_nothing(spark, small, tmp_path):
    log = str(tmp_path / "log")
    first = audit.append_audit_trail(spark, small, log).count()
    assert audit.append_audit_trail(spark, small, log).count() == first > 0


def test_json_must_be_the_whole_text(spark):
    texts = ['{"a": 1}', '{"a": 1}]', '{"a": 1}] Let me know', '{"a": 1}, "end"]', '{"a": 1} {"a": 2}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(parse_json_exact(F.col("t")).isNotNull()).collect()] == [True] + [False] * 4


def test_rule_check(spark):
    table = spark.createDataFrame([], "id long, x string")
    spark.udf.register("shout", lambda s: s and s.upper(), "string")
    for logic in ("trim(x)", "trim(x) AS y", "shout(x)", "id -- the (select) key", "concat(x, '(select 1)')"):
        assert check_row_expression(table, logic) is None, logic
    for logic in ("id, x", "trim(x)) or (true", "max(x)", "explode(array(id))", "row_number() over (order by id)",
                  "(select 1)", "exists(select 1)", "missing"):
        assert check_row_expression(table, logic), logic


def test_dry_run_judges_each_rule_by_itself(spark):
    table = spark.createDataFrame([("1",), ("abc",), (None,)], "x string")
    rules = [Rule("t", 1, "x", "a", "trim(x)"), Rule("t", 2, "x", "a", " "), Rule("t", 3, "x", "n", "CAST(x AS INT)"),
             Rule("t", 4, "x", "b", "nullif(x, '1')"), Rule("t", 5, "x", "c", "x"), Rule("t", 6, "x", "c", "upper(x)")]
    got = {r.ordinal: (r.status, r.nulls_introduced) for r in checks.rule_dry_run(spark, {"t": table}, rules).collect()}
    assert got == {1: ("ok", 0), 2: ("skipped", None), 3: ("unresolved", None), 4: ("ok", 1),
                   5: ("unresolved", None), 6: ("unresolved", None)}


def test_reports_with_nothing_to_report_are_empty(spark):
    tables = {"t": spark.createDataFrame([("1",)], "x string")}
    for report in (checks.new_null_rows(tables, [], {}), checks.code_transitions(tables, []),
                   keys.duplicate_key_rows(tables, []), keys.orphan_rows(tables, [])):
        assert report.columns and report.count() == 0
