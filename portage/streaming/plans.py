"""Streaming jobs over a folder of tables: each runs its stream to the end of
the available input (an ``availableNow`` trigger) and returns the result.

All files that wait are one batch, unless ``files_per_batch`` limits how many
a batch takes, for instance to work off a large backlog in smaller steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portage.operators import review
from portage.plans.common import open_estate
from portage.sources.tables import table_path
from portage.sources.workspace import new_workspace, use_session_defaults
from portage.streaming import jobs


def stream_encounter_ingest(spark: SparkSession, source: str, base_dir: str,
                            workspace: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Ingest the encounter files under ``source`` into a target; return the target."""
    estate = open_estate(spark, base_dir)
    ws = workspace or new_workspace(spark, "stream-ingest")
    target = os.path.join(ws, "target")
    q = jobs.encounter_ingest(jobs.read_stream(spark, source, max_files=files_per_batch), estate.by_table["enc_log"],
                              "enc_id", target, os.path.join(ws, "checkpoint"))
    jobs.await_all(q)
    return spark.read.parquet(target)


def stream_null_monitor(spark: SparkSession, source: str, workspace: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running null counts per column of the encounter files under ``source``."""
    use_session_defaults(spark)
    ws = workspace or new_workspace(spark, "stream-nulls")
    out = os.path.join(ws, "null_counts")
    jobs.await_all(jobs.null_monitor(jobs.read_stream(spark, source, max_files=files_per_batch), out,
                                     os.path.join(ws, "checkpoint")))
    return jobs.latest_null_counts(spark, out)


def stream_audit_verify(spark: SparkSession, source: str, workspace: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Chain verification kept current as audit entries arrive."""
    ws = workspace or new_workspace(spark, "stream-audit")
    result = os.path.join(ws, "verification")
    jobs.await_all(jobs.audit_verify(jobs.read_stream(spark, source, max_files=files_per_batch), os.path.join(ws, "stored_entries"),
                                     result, os.path.join(ws, "checkpoint")))
    return jobs.latest_by_key(spark, result, "chain_id")


def stream_review_state(spark: SparkSession, source: str, base_dir: str,
                        workspace: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Review state kept current as reviewer decisions arrive."""
    use_session_defaults(spark)
    ws = workspace or new_workspace(spark, "stream-review")
    props = review.normalize_proposals(spark.read.parquet(table_path(base_dir, "mapping_proposals")))
    result = os.path.join(ws, "state")
    jobs.await_all(jobs.review_state(jobs.read_stream(spark, source, max_files=files_per_batch), props,
                                     os.path.join(ws, "stored_decisions"), result, os.path.join(ws, "checkpoint")))
    return jobs.current_review_state(spark, props, result)


def stream_proposal_normalize(spark: SparkSession, source: str, workspace: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Proposal table appended as model answers arrive, without repeats."""
    use_session_defaults(spark)
    ws = workspace or new_workspace(spark, "stream-proposals")
    target = os.path.join(ws, "proposals")
    jobs.await_all(jobs.proposal_normalize(jobs.read_stream(spark, source, max_files=files_per_batch), target,
                                           os.path.join(ws, "checkpoint")))
    return spark.read.parquet(target)


# DuckDB statement giving the final result of stream_null_monitor over the stored table, for testing.
STREAM_NULL_MONITOR_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows_seen, count(*) - count({c}) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE floor((20000 * (count(*) - count({c})) + count(*)) / (2 * count(*))) "
    f"/ 10000 END AS null_rate FROM enc_log"
    for c in ("enc_id", "pat_id", "prv_id", "enc_typ_cd", "enc_dt", "bill_amt", "pmt_st_cd", "notes_txt")
)
