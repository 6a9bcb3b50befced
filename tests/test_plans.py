"""Plan shape: mark filters reach the Parquet scan and scans read only needed columns."""

from portage.plans import migration


def test_mark_filter_is_pushed_to_the_scan(spark, small, capsys):
    df = migration.incremental_extract(spark, small)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "GreaterThan(enc_dt" in plan


def test_full_load_then_incremental_appends_only_new_rows(spark, small):
    from portage.operators import loading
    from portage.plans.common import full_load, open_estate
    from portage.sources.workspace import new_workspace

    ws = new_workspace(spark, "incremental-test")
    est = open_estate(spark, small)
    first = {r.table_name: r for r in full_load(est, "t", workspace=ws).results}
    mark = first["enc_log"].watermark_value_after
    again = migration.migrate_incremental_load(spark, small, ws).collect()
    by = {r.table_name: r for r in again}
    assert by["enc_log"].mode == "incremental" and by["enc_log"].rows_migrated == 0
    assert by["enc_log"].watermark_value_after == mark
    marks = {r.table_name: r.mark for r in loading.read_marks(spark, ws + "/marks").collect()}
    assert marks["enc_log"] == mark
    rerun = migration.migrate_incremental_load(spark, small, ws).collect()
    assert {r.table_name: r.rows_migrated for r in rerun}["enc_log"] == 0
    targets = loading.read_targets(spark, ws, est.sources, est.by_table)
    assert targets["enc_log"].count() == est.sources["enc_log"].count()


def test_subset_load_refuses_unknown_tables_and_warns(spark, small, capsys):
    import pytest

    from portage.operators.loading import UnknownTables

    with pytest.raises(UnknownTables):
        migration.migrate_table_subset(spark, small, tables=("enc_log", "no_such_table"))
    out = {r.table_name: r for r in migration.migrate_table_subset(spark, small).collect()}
    assert set(out) == {"enc_log", "dx_codes"}
    assert out["enc_log"].excluded_parents == "patient_records,prv_tbl" and out["dx_codes"].excluded_parents == ""
    assert "without its parent tables" in capsys.readouterr().out


def test_scan_refuses_a_changed_schema(spark, small):
    import os

    import pytest

    from portage.plans import profiling
    from portage.sources.workspace import new_workspace

    folder = new_workspace(spark, "schema-test")
    enc = spark.read.parquet(os.path.join(small, "enc_log.parquet"))
    enc.withColumn("bill_amt", enc.bill_amt.cast("double")).write.parquet(os.path.join(folder, "enc_log.parquet"))
    with pytest.raises(ValueError, match="bill_amt"):
        profiling.scan_source_table(spark, folder)
    assert profiling.scan_source_table(spark, small).count() == enc.count()


def test_jdbc_round_trip_with_embedded_database(spark, small):
    import os

    from portage.operators.rules import apply_rules
    from portage.plans.common import open_estate
    from portage.sources import jdbc
    from portage.sources.workspace import new_workspace

    est = open_estate(spark, small)
    target = apply_rules(est.sources["enc_log"], est.by_table["enc_log"]).drop("notes")
    url = f"jdbc:derby:{os.path.join(new_workspace(spark, 'jdbc-test'), 'db')};create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.write_replace(target, url, "ENC_TARGET", opts)
    jdbc.write_replace(target, url, "ENC_TARGET", opts)
    back = jdbc.read_partitioned(spark, url, "ENC_TARGET", "encounter_id", 4, opts)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, target.collect()))
    jdbc.write_append(target.limit(3), url, "ENC_TARGET", opts)
    assert back.count() == target.count() + 3
