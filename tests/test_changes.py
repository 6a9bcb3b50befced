"""Changed rules, changed source columns and the retention limit, on the targets of an earlier load."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from portage.operators import evolving, loading, retention
from portage.operators.rules import Rule
from portage.plans import changes
from portage.plans.common import full_load, open_estate
from portage.sources import versions

EXPIRED_SQL = """
WITH seen AS (
  SELECT pat_id, unnest([admit_dt, discharge_dt]) AS t FROM patient_records
  UNION ALL SELECT pat_id, enc_dt FROM enc_log WHERE pat_id IN (SELECT pat_id FROM patient_records)),
expired AS (SELECT pat_id, max(t) AS last_seen FROM seen GROUP BY 1 HAVING max(t) < TIMESTAMP '{cutoff}')
SELECT pat_id, last_seen,
  (SELECT count(*) FROM enc_log e WHERE e.pat_id = x.pat_id) AS encounters,
  (SELECT count(*) FROM dx_codes d WHERE d.enc_id IN (SELECT enc_id FROM enc_log e WHERE e.pat_id = x.pat_id)) AS diagnoses
FROM expired x"""


def targets_of(spark, estate, load):
    return {t: sorted(map(str, df.collect())) for t, df in loading.read_targets(spark, load, estate.sources, estate.by_table).items()}


@pytest.fixture
def loaded(spark, small, tmp_path):
    load, estate = str(tmp_path / "load"), open_estate(spark, small)
    full_load(estate, "t", workspace=load)
    return estate, load


def test_purge_removes_expired_patients_and_all_that_is_theirs(spark, small, loaded, monkeypatch):
    estate, load = loaded
    before, cutoff = targets_of(spark, estate, load), "2023-06-01 00:00:00"
    with monkeypatch.context() as m:  # a run that breaks off leaves every target whole
        m.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            changes.purge_expired_patients(spark, small, load, cutoff)
    assert targets_of(spark, estate, load) == before
    got = changes.purge_expired_patients(spark, small, load, cutoff)
    con = duckdb.connect()
    for t in ("patient_records", "enc_log", "dx_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    expected = con.execute(EXPIRED_SQL.format(cutoff=cutoff)).fetchall()
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(expected) and sum(r[3] for r in rows) > 0
    gone = {r[0] for r in rows}
    left = loading.read_targets(spark, load, estate.sources, estate.by_table)
    assert not gone & {r.patient_id for t in ("patient_records", "enc_log") for r in left[t].select("patient_id").collect()}
    after = targets_of(spark, estate, load)
    assert [len(before[t]) - len(after[t]) for t in ("patient_records", "enc_log", "dx_codes")] == [
        len(rows), sum(r[2] for r in rows), sum(r[3] for r in rows)]
    assert after["dept_master"] == before["dept_master"]
    assert changes.purge_expired_patients(spark, small, load, cutoff).count() == 0
    assert targets_of(spark, estate, load) == after


def test_equal_target_rows_leave_one_for_each_row_that_stays(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "a"), (4, None)], "id long, x string")
    rules = [Rule("t", 1, "x", "x", "x")]  # the key isn't carried into the target
    owners = spark.createDataFrame([(1, 1), (4, 4)], "id long, owner long")
    owned = retention.owned_rows(source, rules, owners, "id")
    target = source.select("x")
    removed = retention.removals(target, owned)
    assert sorted((r.owner, r.removed) for r in removed.collect()) == [(1, 2), (4, 1), (4, 1)]
    rest = retention.without(target, removed)
    assert sorted(r.x for r in rest.collect()) == ["a", "b"]
    assert retention.removals(rest, owned).count() == 0


def test_changed_columns(spark):
    source = spark.createDataFrame([(1, "a"), (2, " b"), (3, None), (3, None)], "id int, x string")

    def rules(**logic):
        return [Rule("t", k, "x", c, e) for k, (c, e) in enumerate(logic.items())]

    old = rules(a="x", b="x", c="x", d="id", e="id", f="x")
    new = rules(a="x", b="trim(x) -- spaces", c="coalesce(x, x)", d="cast(id AS long)", g="x", f="max(x)")
    assert changes.changed_columns(source, old, new, {"f"}) == {
        "a": ("same", 0), "b": ("changed", 1), "c": ("same", 0), "d": ("changed", 4), "e": ("removed", 4), "f": ("invalid", None),
        "g": ("added", 4)}


def test_rules_are_applied_only_when_the_review_is_finished(spark, small, loaded, monkeypatch):
    estate, load = loaded
    before = targets_of(spark, estate, load)
    got = changes.migrate_rule_change(spark, small, load).collect()
    assert not any(r.rebuilt for r in got) and targets_of(spark, estate, load) == before  # a mapping is pending
    kinds = {(r.table_name, r.target_column): (r.change, r.rows_changed) for r in got}
    encounters = estate.sources["enc_log"].count()
    assert kinds["enc_log", "payment_status_code"] == ("added", encounters) and kinds["enc_log", "payment_status"] == ("removed", encounters)
    assert kinds["enc_log", "notes"] == ("same", 0)

    state = changes.governed.review.review_state
    monkeypatch.setattr(changes.governed.review, "review_state", lambda *a: state(*a).where("state <> 'pending'"))
    got = changes.migrate_rule_change(spark, small, load).collect()
    rebuilt = {r.table_name for r in got if r.rebuilt}
    assert rebuilt == {r.table_name for r in got if r.change != "same"} and "enc_log" in rebuilt
    published = versions.published(spark, load)
    assert set(published) == rebuilt
    folder = os.path.join(load, published["enc_log"].parts["full"][0])
    assert "payment_status_code" in spark.read.parquet(folder).columns


def test_evolved_source_fills_old_rows_and_keeps_lost_columns(spark, tmp_path):
    rules = [Rule("t", k, c, c, c) for k, c in enumerate(("id", "enc_dt", "x", "lost", "new"))]
    time = "timestamp_ntz'2024-01-0{}'"
    rows = [(1, 1, "a", "p", 10), (1, 1, "a", "p", 10), (2, 2, "b", None, None), (3, 3, "c", "q", 30), (4, 4, "d", "r", 40)]
    whole = spark.createDataFrame(rows, "id long, day int, x string, lost string, new int").withColumn(
        "enc_dt", F.expr("make_timestamp_ntz(2024, 1, day, 0, 0, 0)")).drop("day")
    load, earlier = str(tmp_path / "load"), whole.where(f"enc_dt <= {time.format(3)}").drop("new")
    loading.run_load(spark, {"t": earlier}, [Rule("t", r.ordinal, r.source_column, r.target_column, r.logic, 1.0) for r in rules[:4]], {}, load)
    loading.save_target_schemas(spark, load, {"t": earlier.select("id", "enc_dt", "x", "lost").schema})
    today = whole.drop("lost").withColumn("ward", F.col("x"))
    for change in ("added", "same"):  # a second run changes nothing
        got = {r.source_column: tuple(r)[1:] for r in changes.migrate_evolved_source(spark, today, rules, "t", "id", load).collect()}
        target = versions.read_version(spark, load, versions.published(spark, load)["t"], whole.schema)
        assert sorted(map(tuple, target.select("id", "x", "lost", "new").collect()), key=str) == sorted(
            [(1, "a", "p", 10), (1, "a", "p", 10), (2, "b", None, None), (3, "c", "q", 30), (4, "d", None, 40)], key=str)
        assert got["new"] == ("new", change, 5, 1)
        assert got["lost"] == ("lost", "dropped", 5, 2) and got["ward"] == (None, "unmapped", 5, None) and got["id"][2:] == (5, 0)
        assert versions.published(spark, load)["t"].mark == "2024-01-04 00:00:00"
    assert [r.column_name for r in spark.read.parquet(f"{load}/columns_to_map").collect()] == ["ward"]


def test_copies_of_a_key_get_their_own_values(spark):
    kinds = {"k": "same", "x": "same", "new": "added"}
    target = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "c"), (2, "c"), (None, "n")], "k int, x string")
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "a", 1), (2, "c", 3)], "k int, x string, new int")
    got = evolving.filled(target, rows, "k", kinds).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "c", 3), (2, "c", 3), (None, "n", None)], key=str)
