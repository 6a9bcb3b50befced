"""Streaming jobs: restarts neither lose nor repeat rows, and results match the batch jobs."""

import datetime as dt
import os
from decimal import Decimal

from portage.plans import audit as audit_plans
from portage.plans import review as review_plans
from portage.sources.workspace import new_workspace
from portage.streaming import plans

ENC_SCHEMA = ("enc_id bigint, pat_id bigint, prv_id bigint, enc_typ_cd string, enc_dt timestamp_ntz, "
              "bill_amt decimal(10,2), pmt_st_cd string, notes_txt string")


def _enc_rows(ids):
    # Made-up encounters for the test; one id arrives twice and one is back-dated.
    base = dt.datetime(2024, 1, 1)
    return [(i, 10 + i % 3, None if i % 4 == 0 else 1, " op", base + dt.timedelta(hours=i if i != 5 else -30),
             Decimal("12.50") if i % 2 else None, "?" if i == 3 else "p", None) for i in ids]


def test_ingest_restart_keeps_every_row_once(spark, small):
    ws = new_workspace(spark, "stream-test")
    src = os.path.join(ws, "arrivals")
    spark.createDataFrame(_enc_rows([1, 2, 3, 4]), ENC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(_enc_rows([4, 5, 6]), ENC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    first = plans.stream_encounter_ingest(spark, src, small, workspace=ws, files_per_batch=1)
    assert sorted(r.encounter_id for r in first.collect()) == [1, 2, 3, 4, 5, 6]
    spark.createDataFrame(_enc_rows([2, 7, 8]), ENC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    again = plans.stream_encounter_ingest(spark, src, small, workspace=ws, files_per_batch=1)
    ids = [r.encounter_id for r in again.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]
    row3 = [r for r in again.collect() if r.encounter_id == 3][0]
    assert row3.payment_status is None and row3.encounter_type_code == "OP"


def test_null_monitor_counts_across_restarts(spark):
    ws = new_workspace(spark, "stream-nulls-test")
    src = os.path.join(ws, "arrivals")
    spark.createDataFrame(_enc_rows([1, 2, 3, 4]), ENC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    plans.stream_null_monitor(spark, src, workspace=ws, files_per_batch=1)
    spark.createDataFrame(_enc_rows([4, 5]), ENC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    got = {r.column_name: (r.rows_seen, r.null_count, r.null_rate)
           for r in plans.stream_null_monitor(spark, src, workspace=ws, files_per_batch=1).collect()}
    assert got["enc_id"] == (6, 0, 0.0)
    assert got["prv_id"] == (6, 2, 0.3333)
    assert got["notes_txt"] == (6, 6, 1.0)


def test_streamed_review_and_audit_equal_batch(spark, small):
    ws = new_workspace(spark, "stream-review-test")
    src = os.path.join(ws, "arrivals")
    decisions = spark.read.parquet(os.path.join(small, "review_decisions.parquet"))
    for part in range(3):
        decisions.filter(f"pmod(decision_id, 3) = {2 - part}").write.mode("append").parquet(src)
    streamed = plans.stream_review_state(spark, src, small, workspace=ws, files_per_batch=1)
    batch = review_plans.mappings(spark, small)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))

    log_src = os.path.join(ws, "audit_arrivals")
    log = spark.read.parquet(os.path.join(small, "audit_log.parquet"))
    for part in range(2):
        log.filter(f"pmod(entry_id, 2) = {part}").write.mode("append").parquet(log_src)
    verified = plans.stream_audit_verify(spark, log_src, workspace=os.path.join(ws, "verify"), files_per_batch=1)
    expected = audit_plans.verify_audit_trail(spark, small)
    assert sorted(map(tuple, verified.collect())) == sorted(map(tuple, expected.collect()))


def test_streamed_proposals_equal_batch(spark, small):
    ws = new_workspace(spark, "stream-proposals-test")
    src = os.path.join(ws, "arrivals")
    raw = spark.read.parquet(os.path.join(small, "mapping_proposals.parquet"))
    raw.write.mode("append").parquet(src)
    raw.sample(fraction=0.3, seed=7).write.mode("append").parquet(src)
    streamed = plans.stream_proposal_normalize(spark, src, workspace=ws, files_per_batch=1)
    batch = review_plans.proposals(spark, small)
    assert streamed.count() == batch.count()
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.select(*streamed.columns).collect()))


def test_null_monitor_matches_sql_over_stored_table(spark, small):
    import duckdb

    ws = new_workspace(spark, "stream-nulls-sql")
    src = os.path.join(ws, "arrivals")
    spark.read.parquet(os.path.join(small, "enc_log.parquet")).repartition(3).write.parquet(src)
    got = sorted(map(tuple, plans.stream_null_monitor(spark, src, workspace=ws, files_per_batch=1).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW enc_log AS SELECT * FROM read_parquet('{os.path.join(small, 'enc_log.parquet')}')")
    want = sorted(con.execute(plans.STREAM_NULL_MONITOR_SQL).fetchall())
    assert got == want
