"""The whole run: each stage's outcome, and what it logs."""

import os

import pytest
from pyspark.sql import functions as F

from portage.operators import audit
from portage.plans import governed


def run(spark, folder, tmp_path, **options):
    rows = governed.governed_migration_run(spark, folder, workspace=str(tmp_path / "run"), log_dir=str(tmp_path / "log"), **options)
    return {r.stage: r for r in rows.collect()}


def test_a_pending_mapping_ends_the_run(spark, small, tmp_path):
    got = run(spark, small, tmp_path)
    assert [got[s].status for s in governed.STAGES] == ["ok", "ok", "pending"] + 5 * ["skipped"]
    assert not os.path.exists(tmp_path / "run" / "load")
    log = spark.read.parquet(str(tmp_path / "log"))
    assert all(r.ok for r in audit.verify_chains(log).collect()) and log.select("chain_id").distinct().count() == 1 + got["propose"].rows
    run(spark, small, tmp_path)  # a second run continues every chain
    again = spark.read.parquet(str(tmp_path / "log"))
    assert again.count() == 2 * log.count()
    assert all(r.ok for r in audit.verify_chains(again).collect())


def test_cleared_mappings_are_loaded_by_the_rules_of_the_run(spark, small, tmp_path):
    got = run(spark, small, tmp_path, cleared_only=True)
    assert [got[s].status for s in governed.STAGES] == 8 * ["ok"]
    enc = spark.read.parquet(f"{tmp_path}/run/load/targets/enc_log")
    assert "payment_status_code" in enc.columns  # the stored rules call it payment_status
    assert spark.read.parquet(f"{tmp_path}/run/data_dictionary").count() == got["compile"].rows


def test_a_blocked_table_and_a_broken_rule_end_the_run(spark, small, tmp_path, monkeypatch):
    blocked = spark.createDataFrame([("ops_legacy", "enc_log")], "table_schema string, table_name string")
    monkeypatch.setattr(governed.estate_plans, "dependency_cycles", lambda *_: blocked)
    state = governed.Run(spark, small, str(tmp_path), governed.open_estate(spark, small), True)
    with pytest.raises(governed.StageFailed, match="enc_log"):
        governed.order(state)
    governed.propose(state)
    governed.decide(state)
    mappings = state.made["mappings"]
    state.made["mappings"] = mappings.withColumn("transformation_rule", F.when(F.col("source_column") == "dob", "max(dob)").otherwise(
        F.col("transformation_rule")))
    with pytest.raises(governed.StageFailed, match="patient_records.dob"):
        governed.compile_rules(state)
