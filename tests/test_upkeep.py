"""Merges, reloads and incremental loads into the targets of an earlier load, on rows that the tests build."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from portage.operators import loading
from portage.plans import migration, upkeep
from portage.plans.common import full_load, open_estate
from portage.sources import versions

MARK = "2024-07-01 00:00:00"


def copy_of(spark, folder, new, changed):
    """The tables of ``folder``, some of them replaced."""
    for name in os.listdir(folder):
        table = name.removesuffix(".parquet")
        if table in changed:
            changed[table].write.parquet(f"{new}/{name}")
        else:
            os.makedirs(new, exist_ok=True)
            os.symlink(f"{folder}/{name}", f"{new}/{name}")
    return new


@pytest.fixture
def before(spark, small, tmp_path):
    """Tables as they were when the load in place ran: fewer encounters, some of them different."""
    enc = spark.read.parquet(f"{small}/enc_log.parquet").where(F.col("enc_dt") <= F.lit(MARK).cast("timestamp_ntz"))
    late = F.col("enc_dt") == F.max("enc_dt").over(Window.partitionBy())
    enc = enc.withColumn("bill_amt", F.when(late, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("bill_amt")))
    folder = copy_of(spark, small, str(tmp_path / "before"), {"enc_log": enc})
    load = str(tmp_path / "load")
    full_load(open_estate(spark, folder), "t", workspace=load)
    return folder, load


def targets_of(spark, small, load):
    estate = open_estate(spark, small)
    return {t: sorted(map(str, df.collect())) for t, df in loading.read_targets(spark, load, estate.sources, estate.by_table).items()}


def files(load):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(f"{load}/versions") for f in names if "/rows" in d)


def test_merge_replaces_updated_rows_and_a_second_run_changes_nothing(spark, small, before, tmp_path):
    _, load = before
    got = {r.table_name: r for r in upkeep.merge_incremental_load(spark, small, load, tables=["enc_log", "dept_master"]).collect()}
    enc = spark.read.parquet(f"{small}/enc_log.parquet")
    ids, loaded = enc.select("enc_id").distinct().count(), spark.read.parquet(f"{before[0]}/enc_log.parquet")
    assert got["enc_log"].rows_in_target_after == ids < enc.count()
    assert got["enc_log"].rows_added == ids - loaded.select("enc_id").distinct().count() > 0
    assert got["enc_log"].rows_replaced >= 1  # the row tied at the mark
    full = str(tmp_path / "full")
    full_load(open_estate(spark, small), "t", workspace=full)
    merged, expected = targets_of(spark, small, load), targets_of(spark, small, full)
    assert merged == {t: sorted(set(rows)) for t, rows in expected.items()}
    stored = files(load)
    again = {r.table_name: r for r in upkeep.merge_incremental_load(spark, small, load, tables=["enc_log", "dept_master"]).collect()}
    assert files(load) == stored and again["enc_log"].rows_added == 0
    assert {t: r.rows_in_target_after for t, r in again.items()} == {t: r.rows_in_target_after for t, r in got.items()}


def test_merge_writes_only_parts_that_differ(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr("portage.operators.merging.PART_ROWS", 100)
    load = str(tmp_path / "load")
    upkeep.merge_incremental_load(spark, small, load, tables=["patient_records"])  # into an empty folder
    parts = versions.published(spark, load)["patient_records"].parts
    assert len(parts) > 3
    people = spark.read.parquet(f"{small}/patient_records.parquet")
    one = people.agg(F.max("pat_id")).first()[0]
    newer = people.withColumn("updated_ts", F.when(F.col("pat_id") == one, F.lit("2030-01-01").cast("timestamp")).otherwise(F.col("updated_ts")))
    after = copy_of(spark, small, str(tmp_path / "after"), {"patient_records": newer})
    got = {r.table_name: r for r in upkeep.merge_incremental_load(spark, after, load, tables=["patient_records"]).collect()}
    version = versions.published(spark, load)["patient_records"]
    assert sum(version.parts[p] != parts[p] for p in parts) == 1 and version.mark.startswith("2030")
    assert got["patient_records"].rows_added == 0 and got["patient_records"].rows_in_target_after == people.count()


def test_reload_publishes_only_what_passed(spark, small, before):
    folder, load = before
    earlier = targets_of(spark, small, load)
    got = {r.table_name: r for r in upkeep.migrate_with_rollback(spark, small, load).collect()}
    assert (got["enc_log"].status, got["enc_log"].outcome) == ("FAILED", "kept")  # a rule makes new nulls
    assert (got["dx_codes"].status, got["dx_codes"].outcome) == ("OK", "kept")  # its parent was kept
    assert got["patient_records"].outcome == "published"
    found = targets_of(spark, small, load)
    assert found["enc_log"] == earlier["enc_log"] and set(versions.published(spark, load)) == {
        t for t, r in got.items() if r.outcome == "published"}
    assert {t: len(rows) for t, rows in found.items()} == {t: r.target_rows for t, r in got.items()}


def test_a_reload_that_breaks_off_leaves_the_targets(spark, small, before, monkeypatch):
    _, load = before
    earlier = targets_of(spark, small, load)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        upkeep.migrate_with_rollback(spark, small, load)
    assert targets_of(spark, small, load) == earlier


def test_tables_below_a_cycle_are_not_published():
    ok = dict.fromkeys("abcde", "OK")
    assert upkeep.publishable(ok, {"a": {"b"}, "b": {"a"}, "c": {"a"}, "d": {"d", "x"}, "e": {"d"}}) == {"d", "e"}
    assert upkeep.publishable(ok | {"a": "FAILED"}, {"b": {"a"}, "c": {"b"}}) == {"d", "e"}


def test_incremental_load_appends_a_delta_once(spark, small, before, capsys, monkeypatch):
    folder, load = before
    enc = spark.read.parquet(f"{small}/enc_log.parquet")
    mark = {r.table_name: r.mark for r in loading.read_marks(spark, load + "/marks").collect()}["enc_log"]
    above = enc.where(F.col("enc_dt") > F.lit(mark).cast("timestamp_ntz"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the run stops between the commit of the rows and their mark
        m.setattr(loading, "save_mark", stop)
        with pytest.raises(KeyboardInterrupt):
            migration.migrate_incremental_load(spark, small, load, tables=["enc_log"])
    got = migration.migrate_incremental_load(spark, small, load, tables=["enc_log"]).first()
    assert got.rows_migrated == above.count() > 0
    rows = targets_of(spark, small, load)["enc_log"]
    assert len(rows) == spark.read.parquet(f"{folder}/enc_log.parquet").count() + above.count()
    latest = str(enc.agg(F.max("enc_dt")).first()[0])
    assert {r.table_name: r.mark for r in loading.read_marks(spark, load + "/marks").collect()}["enc_log"] == latest
    capsys.readouterr()
    assert migration.migrate_incremental_load(spark, small, load, tables=["enc_log"]).first().rows_migrated == 0
    assert "enc_log has no rows above its mark" in capsys.readouterr().out


def test_incremental_load_into_a_merged_target(spark, small, before):
    folder, load = before
    upkeep.merge_incremental_load(spark, folder, load, tables=["enc_log"])
    count = len(targets_of(spark, small, load)["enc_log"])
    got = migration.migrate_incremental_load(spark, small, load, tables=["enc_log"]).first()
    assert got.mode == "incremental" and got.rows_migrated > 0
    assert len(targets_of(spark, small, load)["enc_log"]) == count + got.rows_migrated
