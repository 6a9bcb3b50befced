"""Audit-trail jobs: append reviewer decisions, verify chains, query the log."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from portage.operators import audit, review, seal
from portage.sources import sinks
from portage.sources.tables import read_table
from portage.sources.workspace import new_workspace, use_session_defaults


def append_audit_trail(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Chain every distinct reviewer decision per prompt and append it to a log.

    With ``log_dir`` naming an existing log, entries continue after each
    chain's current head, and decisions that it already holds are left out.
    The log is only ever appended to.
    """
    use_session_defaults(spark)
    entries = audit.decision_entries(read_table(spark, base_dir, "review_decisions"))
    keys = entries.select("chain_id").distinct()
    log_dir = log_dir or os.path.join(new_workspace(spark, "audit"), "audit_log")
    heads = None
    if sinks.table_exists(spark, log_dir):
        log = spark.read.parquet(log_dir)
        logged = log.select("chain_id", "node", "payload").distinct()  # the payload names the decision
        entries, heads = entries.join(logged, ["chain_id", "node", "payload"], "left_anti"), audit.chain_heads(log)
    chained = audit.append_entries(entries, heads)
    chained.write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir).join(keys, "chain_id", "left_semi")


def verify_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain: intact or the first broken position and why."""
    return audit.verify_chains(read_table(spark, base_dir, "audit_log"))


def audit_chain_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The head of every chain, where the next append must link."""
    return audit.chain_heads(read_table(spark, base_dir, "audit_log"))


def audit_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry counts by (node, status)."""
    return audit.status_counts(read_table(spark, base_dir, "audit_log"))


def audit_decision_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Human decisions in the log traced to their proposal's source column."""
    use_session_defaults(spark)
    return audit.decision_trace(read_table(spark, base_dir, "audit_log"),
                                read_table(spark, base_dir, "mapping_proposals"))


def audit_mapping_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every proposal, the entries that prove its suggestion and its approval."""
    use_session_defaults(spark)
    return audit.mapping_coverage(read_table(spark, base_dir, "mapping_proposals"), read_table(spark, base_dir, "audit_log"))


def seal_mapping_log(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Seals all suggestions and approvals under one root, which goes to the audit log as one entry."""
    ws = new_workspace(spark, "seal")
    records = seal.sealed(current_records(spark, base_dir, ws), ws)
    first = records.select("root_hash").first()
    if first is None:
        return records
    log_dir = log_dir or os.path.join(ws, "audit_log")
    entry = spark.createDataFrame(
        [("mapping-seal", 0, None, "seal", "sealed", f"{records.count()} records in {ws}", json.dumps({"root": first.root_hash}))],
        "chain_id string, seq int, event_time string, node string, status string, detail string, payload string")
    heads = audit.chain_heads(spark.read.schema(audit.ENTRY_SCHEMA).parquet(log_dir)) if sinks.path_exists(spark, log_dir) else None
    audit.append_entries(entry, heads).coalesce(1).write.mode("append").parquet(log_dir)
    return records


def current_records(spark: SparkSession, base_dir: str, workspace: str) -> DataFrame:
    use_session_defaults(spark)
    proposals = sinks.write_once(review.normalize_proposals(read_table(spark, base_dir, "mapping_proposals")),
                                 os.path.join(workspace, "proposals"))
    return seal.mapping_records(proposals, review.review_state(proposals, read_table(spark, base_dir, "review_decisions")))


def check_seal(spark: SparkSession, base_dir: str, records: DataFrame, root: str) -> DataFrame:
    """What differs between today's mappings and the stored ``records``; these must still have the root in the log."""
    ws = new_workspace(spark, "seal-check")
    if seal.tree_root(records, ws) != root:
        raise BrokenSeal("the stored records do not have the root that was logged")
    return seal.differences(records, current_records(spark, base_dir, ws))


class BrokenSeal(RuntimeError):
    """The stored records are not those that were sealed."""


# DuckDB statements giving the same rows as the audit queries, for testing.
AUDIT_STATUS_COUNTS_SQL = """
SELECT node, status, count(*) AS entries FROM audit_log GROUP BY node, status
"""

AUDIT_CHAIN_HEADS_SQL = """
SELECT chain_id, entries, head_entry_id, head_hash, head_time FROM (
  SELECT chain_id, count(*) OVER (PARTITION BY chain_id) AS entries,
         entry_id AS head_entry_id, entry_hash AS head_hash, event_time AS head_time,
         row_number() OVER (PARTITION BY chain_id ORDER BY entry_id DESC, entry_hash DESC) AS rn
  FROM audit_log) WHERE rn = 1
"""

VERIFY_AUDIT_TRAIL_SQL = """
WITH placed AS (
  SELECT *,
    row_number() OVER w AS position,
    lag(entry_hash) OVER w AS expected,
    sha256(concat_ws(chr(31), coalesce(chain_id, ''), coalesce(CAST(entry_id AS VARCHAR), ''),
      coalesce(event_time, ''), coalesce(node, ''), coalesce(status, ''), coalesce(detail, ''),
      coalesce(payload, ''), coalesce(prev_hash, ''))) AS calc
  FROM audit_log
  WINDOW w AS (PARTITION BY chain_id ORDER BY entry_id, entry_hash, prev_hash, event_time, node, status,
                                               detail, payload)
), judged AS (
  SELECT chain_id, position,
    CASE WHEN prev_hash IS DISTINCT FROM expected THEN 'link'
         WHEN entry_hash IS DISTINCT FROM calc THEN 'content' END AS why
  FROM placed
)
SELECT chain_id, count(*) AS entries, min(position) FILTER (WHERE why IS NOT NULL) IS NULL AS ok,
       min(position) FILTER (WHERE why IS NOT NULL) AS broken_at,
       arg_min(why, position) FILTER (WHERE why IS NOT NULL) AS reason
FROM judged GROUP BY chain_id
"""

AUDIT_DECISION_TRACE_SQL = """
WITH h AS (SELECT chain_id, entry_id, entry_hash, min(detail) AS detail, min(payload) AS payload
           FROM audit_log WHERE status = 'human_decision' GROUP BY ALL),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS o FROM h),
t AS (SELECT chain_id, entry_id, entry_hash,
             CASE WHEN json_type(o, '$.prompt_id') = 'VARCHAR' THEN json_extract_string(o, '$.prompt_id') END
               AS prompt_id,
             CASE WHEN json_type(o, '$.decision') = 'VARCHAR' THEN json_extract_string(o, '$.decision') END
               AS decision,
             detail FROM j),
p AS (SELECT DISTINCT ON (prompt_id) prompt_id, source_table, source_column FROM mapping_proposals)
SELECT t.chain_id, t.entry_id, t.entry_hash, t.prompt_id, t.decision, t.detail, p.source_table, p.source_column
FROM t LEFT JOIN p USING (prompt_id)
"""

# DuckDB statement giving the same rows as append_audit_trail on a new log, for testing.
APPEND_AUDIT_TRAIL_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT ON (decision_id) * FROM review_decisions ORDER BY decision_id),
e AS (SELECT prompt_id AS chain_id, row_number() OVER (PARTITION BY prompt_id ORDER BY decision_id) AS entry_id,
             strftime(reviewed_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_time,
             'review' AS node, 'human_decision' AS status,
             coalesce(decision, '') || ': ' || coalesce(trim(note, chr(32) || chr(9) || chr(10) || chr(13)), '')
               AS detail,
             '{"decision_id": ' || CAST(decision_id AS VARCHAR) || '}' AS payload
      FROM d),
c AS (
  SELECT chain_id, entry_id, event_time, node, status, detail, payload, CAST(NULL AS VARCHAR) AS prev_hash,
         sha256(concat_ws(chr(31), chain_id, CAST(entry_id AS VARCHAR), event_time, node, status, detail, payload,
                          '')) AS entry_hash
  FROM e WHERE entry_id = 1
  UNION ALL
  SELECT e.chain_id, e.entry_id, e.event_time, e.node, e.status, e.detail, e.payload, c.entry_hash,
         sha256(concat_ws(chr(31), e.chain_id, CAST(e.entry_id AS VARCHAR), e.event_time, e.node, e.status,
                          e.detail, e.payload, c.entry_hash))
  FROM e JOIN c ON e.chain_id = c.chain_id AND e.entry_id = c.entry_id + 1)
SELECT * FROM c
"""
