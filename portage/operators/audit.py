"""Hash-chained audit trail: appending, verifying and querying many chains.

An entry's hash is the lower-case hex SHA-256 of the UTF-8 text of chain_id,
entry_id, event_time, node, status, detail, payload and prev_hash joined by
U+001F, nulls as empty text.

Verifying is fully parallel: each row needs only its own fields and the stored
hash of the row before it, found with bucketed windows so one very long chain
still spreads over many tasks.  Appending is sequential within a chain (each
hash feeds the next), so rows are clustered by chain, sorted within partitions
and hashed by a streaming Arrow-batch function that carries one hash per chain
across batches; no chain is ever held whole in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portage.functions.text import parse_json_exact
from portage.operators.ordered import positions_and_previous

SEP = "\u001f"
HASHED_FIELDS = ("chain_id", "entry_id", "event_time", "node", "status", "detail", "payload", "prev_hash")
ENTRY_SCHEMA = ("chain_id string, entry_id bigint, event_time string, node string, status string, "
                "detail string, payload string, prev_hash string, entry_hash string")


def entry_hash(prev_hash: Column | None = None) -> Column:
    """SHA-256 hex of the entry's fields (with ``prev_hash`` or its own column)."""
    parts = []
    for f in HASHED_FIELDS:
        c = prev_hash if (f == "prev_hash" and prev_hash is not None) else F.col(f)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.sha2(F.concat_ws(SEP, *parts), 256)


def judged_entries(log: DataFrame, *keep: Column | str) -> DataFrame:
    """(chain_id, position, why, ...): every entry with what is wrong with it, 'link', 'content' or null.

    Positions follow (entry_id, entry_hash); repeated rows keep their own
    positions.  The link test (prev_hash equals the previous row's
    entry_hash, null only for the first) comes before the content test.
    """
    rows = log.withColumn("__calc", entry_hash())
    ties = ["entry_hash", "prev_hash", "event_time", "node", "status", "detail", "payload"]
    placed = positions_and_previous(rows, ["chain_id"], "entry_id", ties, "entry_hash")
    link_bad = ~F.col("prev_hash").eqNullSafe(F.col("previous"))
    content_bad = ~F.col("entry_hash").eqNullSafe(F.col("__calc"))
    return placed.select(
        "chain_id", "position",
        F.when(link_bad, F.lit("link")).when(content_bad, F.lit("content")).alias("why"), *keep)


def verify_chains(log: DataFrame) -> DataFrame:
    """Per chain: entries, ok, the first broken position and why."""
    return judged_entries(log).groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min(F.when(F.col("why").isNotNull(), F.col("position"))).alias("broken_at"),
        F.min_by(F.col("why"), F.when(F.col("why").isNotNull(), F.col("position"))).alias("reason"),
    ).select("chain_id", "entries", F.col("broken_at").isNull().alias("ok"), "broken_at", "reason")


def chain_heads(log: DataFrame) -> DataFrame:
    """Per chain: entry count and the head (largest entry_id, then largest hash)."""
    key = F.struct("entry_id", "entry_hash")
    return log.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max_by(F.struct("entry_id", "entry_hash", "event_time"), key).alias("h"),
    ).select("chain_id", "entries", F.col("h.entry_id").alias("head_entry_id"),
             F.col("h.entry_hash").alias("head_hash"), F.col("h.event_time").alias("head_time"))


def status_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("node", "status").agg(F.count(F.lit(1)).alias("entries"))


def _json_text(payload: Column, field: str) -> Column:
    v = parse_json_exact(payload)
    f = F.try_variant_get(v, f"$.{field}", "variant")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_obj & (F.schema_of_variant(f) == "STRING"), F.try_variant_get(f, "$", "string"))


def decision_trace(log: DataFrame, proposals: DataFrame) -> DataFrame:
    """Human decisions in the log traced to their proposal's source column."""
    hd = log.filter(F.col("status") == "human_decision").groupBy("chain_id", "entry_id", "entry_hash").agg(
        F.min(F.struct("detail", "payload")).alias("r"))
    traced = hd.select(
        "chain_id", "entry_id", "entry_hash",
        _json_text(F.col("r.payload"), "prompt_id").alias("prompt_id"),
        _json_text(F.col("r.payload"), "decision").alias("decision"),
        F.col("r.detail").alias("detail"),
    )
    props = proposals.select("prompt_id", "source_table", "source_column").dropDuplicates(["prompt_id"])
    return traced.join(props, "prompt_id", "left").select(
        "chain_id", "entry_id", "entry_hash", "prompt_id", "decision", "detail", "source_table", "source_column")


APPROVALS = ("human_decision", "auto_approved")


def mapping_coverage(proposals: DataFrame, log: DataFrame) -> DataFrame:
    """Whether the trusted part of the log holds each proposal's suggestion and approval.

    An entry is trusted if its chain is intact or breaks only later.  Entries
    are joined to proposals by the prompt_id in their payload.
    """
    entries = judged_entries(log, "status", _json_text(F.col("payload"), "prompt_id").alias("prompt_id"))
    broken = entries.where("why is not null").groupBy("chain_id").agg(F.min("position").alias("broken_at"))
    told = entries.where(F.col("status").isin("ai_suggestion", *APPROVALS) & F.col("prompt_id").isNotNull())
    trusted = F.col("broken_at").isNull() | (F.col("position") < F.col("broken_at"))
    counts = told.join(broken, "chain_id", "left").groupBy("prompt_id").agg(
        F.count_if(trusted & (F.col("status") == "ai_suggestion")).alias("suggestions"),
        F.count_if(trusted & F.col("status").isin(*APPROVALS)).alias("approvals"),
        F.count_if(~trusted).alias("untrusted"))
    props = proposals.select("prompt_id", "source_schema", "source_table", "source_column").dropDuplicates(["prompt_id"])
    return props.join(counts, "prompt_id", "left").fillna(0, ["suggestions", "approvals", "untrusted"]).withColumn(
        "traceable", (F.col("suggestions") > 0) & (F.col("approvals") > 0))


def decision_entries(decisions: DataFrame) -> DataFrame:
    """Unhashed audit entries for reviewer decisions, one chain per prompt_id.

    Every distinct decision is recorded, accepted or not; the log records,
    it does not judge.
    """
    d = decisions.dropDuplicates(["decision_id"])
    note = F.coalesce(F.regexp_replace(F.col("note"), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), F.lit(""))
    return d.select(
        F.col("prompt_id").alias("chain_id"),
        F.col("decision_id").alias("seq"),
        F.date_format(F.col("reviewed_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("event_time"),
        F.lit("review").alias("node"),
        F.lit("human_decision").alias("status"),
        F.concat(F.coalesce(F.col("decision"), F.lit("")), F.lit(": "), note).alias("detail"),
        F.concat(F.lit('{"decision_id": '), F.col("decision_id").cast("string"), F.lit("}")).alias("payload"),
    )


def _confidence_text(c: Column) -> Column:
    return F.format_number(c.cast("double"), 2)


def suggestion_entries(proposals: DataFrame, chain_id: str, seq_base: int) -> DataFrame:
    """One 'ai_suggestion' entry per proposal, ordered by prompt_id after ``seq_base``.

    Detail reads ``table.column -> target (confidence 0.90)``; the payload
    carries the prompt_id so every later decision can be traced to it.
    """
    conf = _confidence_text(F.col("confidence"))
    return proposals.select(
        F.lit(chain_id).alias("chain_id"),
        F.struct(F.lit(seq_base).alias("stage"), F.col("prompt_id").alias("key")).alias("seq"),
        F.lit(None).cast("string").alias("event_time"),
        F.lit("propose").alias("node"), F.lit("ai_suggestion").alias("status"),
        F.concat(F.col("source_table"), F.lit("."), F.col("source_column"), F.lit(" -> "),
                 F.coalesce(F.col("target_column"), F.lit("")), F.lit(" (confidence "), conf,
                 F.lit(")")).alias("detail"),
        F.to_json(F.struct("prompt_id", "source_table", "source_column",
                           F.col("confidence").cast("double").alias("confidence"))).alias("payload"),
    )


def gate_entries(mappings: DataFrame, chain_id: str, seq_base: int) -> DataFrame:
    """One 'human_decision' or 'auto_approved' entry per cleared mapping.

    Pending mappings are not logged: they have not passed the gate yet.
    """
    cleared = mappings.filter(F.col("state") != "pending")
    status = F.when(F.col("human_reviewed"), F.lit("human_decision")).otherwise(F.lit("auto_approved"))
    return cleared.select(
        F.lit(chain_id).alias("chain_id"),
        F.struct(F.lit(seq_base).alias("stage"), F.col("prompt_id").alias("key")).alias("seq"),
        F.lit(None).cast("string").alias("event_time"),
        F.lit("review").alias("node"), status.alias("status"),
        F.concat(F.col("source_table"), F.lit("."), F.col("source_column"), F.lit(": "),
                 F.coalesce(F.col("review_decision"), F.lit("auto-approved")),
                 F.when(F.col("override_note").isNotNull(), F.concat(F.lit(" - "), F.col("override_note")))
                  .otherwise(F.lit(""))).alias("detail"),
        F.to_json(F.struct("prompt_id", F.col("review_decision").alias("decision"))).alias("payload"),
    )


def _chain_hasher(sep: str, columns: list[str]):
    """The per-partition hashing function, built as a closure so executors can
    run it without importing this package.

    It numbers and hashes entries of chains arriving sorted by (chain_id, seq)
    and carries only the last (entry_id, hash) of the current chain between
    rows, so memory stays constant however long a chain is.
    """

    def hash_batches(batches):
        import hashlib

        import pandas as pd

        def text(v):
            return "" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)

        chain, last_id, last_hash = None, 0, None
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if r.chain_id != chain:
                    chain = r.chain_id
                    last_id = 0 if pd.isna(r.head_entry_id) else int(r.head_entry_id)
                    last_hash = None if pd.isna(r.head_hash) else r.head_hash
                entry_id = last_id + 1
                vals = [r.chain_id, entry_id, r.event_time, r.node, r.status, r.detail, r.payload, last_hash]
                h = hashlib.sha256(sep.join(text(v) for v in vals).encode("utf-8")).hexdigest()
                out.append((r.chain_id, entry_id, r.event_time, r.node, r.status, r.detail, r.payload,
                            last_hash, h))
                last_id, last_hash = entry_id, h
            yield pd.DataFrame(out, columns=columns)

    return hash_batches


def append_entries(entries: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Hash-chain new entries after each chain's current head.

    ``entries`` has chain_id, seq (order within the chain) and the entry
    fields; ``heads`` (optional) has chain_id, head_entry_id and head_hash of
    the existing log.  Rows are hash-partitioned by chain and sorted within
    partitions, then hashed in order in a streaming pass.
    """
    if heads is None:
        e = entries.withColumn("head_entry_id", F.lit(None).cast("long")).withColumn(
            "head_hash", F.lit(None).cast("string"))
    else:
        e = entries.join(heads.select("chain_id", "head_entry_id", "head_hash"), "chain_id", "left")
    ordered = e.repartition("chain_id").sortWithinPartitions("chain_id", "seq")
    columns = [c.split()[0] for c in ENTRY_SCHEMA.split(", ")]
    return ordered.mapInPandas(_chain_hasher(SEP, columns), ENTRY_SCHEMA)
