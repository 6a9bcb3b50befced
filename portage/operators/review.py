"""Mapping review: normalising model answers, folding reviewer decisions,
gating by confidence and compiling rules.

Proposals and decisions are tables of any size.  The fold of decisions into a
mapping is an aggregate per prompt (``max_by`` over decision_id per edited
field), so it is computed with map-side partial aggregation and never gathers
a prompt's decisions into one place.  Only the revision history, which must
list every intermediate state, uses a window per prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portage.functions.text import is_blank, parse_json_exact, strip_ws

GATE_THRESHOLD = 0.80
NO_REASONING = "[No reasoning returned -- response may have been truncated. Review manually.]"
CONFIDENCE_TYPE = "decimal(7,6)"
TEXT_FIELDS = ("target_column", "transformation_rule", "null_handling", "inferred_meaning")
EDITABLE = ("target_column", "transformation_rule", "null_handling")

_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _confidence(v: Column) -> tuple[Column, Column]:
    """(value as double or null, ok flag) following the confidence rules."""
    c = _field(v, "confidence")
    kind = _kind(c)
    is_num = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    text = strip_ws(F.regexp_replace(strip_ws(F.try_variant_get(c, "$", "string")), "%$", ""))
    from_text = F.when(text.rlike(_NUMBER_TEXT), text.cast("double"))
    raw = (F.when(c.isNull() | (kind == "VOID"), F.lit(0.0))
           .when(is_num, F.try_variant_get(c, "$", "double"))
           .when(kind == "STRING", from_text))
    scaled = F.when(raw > 1, raw / 100).otherwise(raw)
    ok = scaled.isNotNull() & (scaled >= 0) & (scaled <= 1) & ~F.isnan(scaled)
    return scaled, F.coalesce(ok, F.lit(False))


def _edge_cases(v: Column) -> Column:
    e = _field(v, "edge_cases")
    kind = _kind(e)
    as_text = F.try_variant_get(e, "$", "string")
    items = F.transform(
        F.try_variant_get(e, "$", "array<variant>"),
        lambda x: F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x)),
    )
    empty = F.array().cast("array<string>")
    return (F.when(e.isNull() | (kind == "VOID"), empty)
            .when(kind == "STRING", F.when(is_blank(as_text), empty).otherwise(F.array(as_text)))
            .when(kind.startswith("ARRAY"), items)
            .otherwise(F.array(F.to_json(e))))


def normalize_proposals(raw: DataFrame) -> DataFrame:
    """Typed proposals from raw model answers, one row per prompt_id.

    An answer that is not one JSON object with string target_column,
    transformation_rule, null_handling and inferred_meaning, whose reasoning is
    there but no string, or whose confidence is unreadable or outside 0..1
    after scaling, becomes an error row: error true, confidence 0, those fields null, edge cases empty.
    """
    distinct = raw.dropDuplicates(["prompt_id"])
    v = parse_json_exact(strip_ws(F.col("model_response")))
    parsed = distinct.select(
        "prompt_id", "source_schema", "source_table", "source_column", v.alias("v"))
    is_obj = F.coalesce(_kind(F.col("v")).startswith("OBJECT"), F.lit(False))
    fields_ok = is_obj
    for f in TEXT_FIELDS:
        fields_ok = fields_ok & F.coalesce(_kind(_field(F.col("v"), f)) == "STRING", F.lit(False))
    conf, conf_ok = _confidence(F.col("v"))
    reasoning = _field(F.col("v"), "reasoning")
    good = fields_ok & conf_ok & (reasoning.isNull() | F.coalesce(_kind(reasoning) == "STRING", F.lit(False)))
    reasoning_text = F.coalesce(F.try_variant_get(reasoning, "$", "string"), F.lit(NO_REASONING))
    out = [F.col("prompt_id"), "source_schema", "source_table", "source_column"]
    for f in TEXT_FIELDS:
        out.append(F.when(good, F.try_variant_get(F.col("v"), f"$.{f}", "string")).alias(f))
    out += [
        F.when(good, _edge_cases(F.col("v"))).otherwise(F.array().cast("array<string>")).alias("edge_cases"),
        F.when(good, conf).otherwise(F.lit(0.0)).cast(CONFIDENCE_TYPE).alias("confidence"),
        F.when(good, reasoning_text).alias("reasoning"),
        (~good).alias("error"),
    ]
    return parsed.select(*out)


def split_decisions(decisions: DataFrame, proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) decisions, one row per decision_id.

    A decision is rejected when its note is blank (checked first) or its
    prompt_id has no proposal; rejected rows carry ``reason``.
    """
    d = decisions.dropDuplicates(["decision_id"])
    known = proposals.select("prompt_id").withColumn("__known", F.lit(True))
    tagged = d.join(known, "prompt_id", "left")
    reason = (F.when(is_blank(F.col("note")), F.lit("blank_note"))
              .when(F.col("__known").isNull(), F.lit("unknown_prompt")))
    tagged = tagged.withColumn("reason", reason).drop("__known")
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def _edit(field: str) -> Column:
    """The trimmed edit of ``field`` when this decision is an override that sets it."""
    return F.when((F.col("decision") == "override") & ~is_blank(F.col(field)), strip_ws(F.col(field)))


def fold_decisions(accepted: DataFrame) -> DataFrame:
    """Per prompt: accepted count, last decision fields, and the last edit per field."""
    order = F.col("decision_id")
    aggs = [
        F.count(F.lit(1)).alias("accepted"),
        F.max_by(F.col("decision"), order).alias("review_decision"),
        F.max_by(strip_ws(F.col("note")), order).alias("override_note"),
        F.max_by(F.col("reviewed_at"), order).alias("reviewed_at"),
    ]
    for f in EDITABLE:
        aggs.append(F.max_by(_edit(f), F.when(_edit(f).isNotNull(), order)).alias(f"edit_{f}"))
    return accepted.groupBy("prompt_id").agg(*aggs)


def review_state(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each proposal's current mapping after its accepted decisions, with gate state."""
    accepted, _ = split_decisions(decisions, proposals)
    folded = fold_decisions(accepted)
    p = proposals.alias("p")
    j = p.join(folded.alias("f"), "prompt_id", "left")
    current = {f: F.coalesce(F.col(f"f.edit_{f}"), F.col(f"p.{f}")) for f in EDITABLE}
    reviewed = F.coalesce(F.col("f.accepted") > 0, F.lit(False))
    return j.select(
        "prompt_id", F.col("p.source_table"), F.col("p.source_column"),
        current["target_column"].alias("target_column"),
        current["transformation_rule"].alias("transformation_rule"),
        current["null_handling"].alias("null_handling"),
        F.col("p.confidence").alias("confidence"),
        reviewed.alias("human_reviewed"),
        F.col("f.override_note").alias("override_note"),
        F.col("f.review_decision").alias("review_decision"),
        F.col("f.reviewed_at").alias("reviewed_at"),
        F.greatest(F.coalesce(F.col("f.accepted"), F.lit(0)) - 1, F.lit(0)).cast("int").alias("revision_count"),
        F.when(F.col("p.target_column").isNotNull()
               & ~F.col("p.target_column").eqNullSafe(current["target_column"]),
               F.col("p.target_column")).alias("original_target_column"),
        F.when(F.col("p.confidence") >= F.lit(GATE_THRESHOLD), "auto")
         .when(reviewed, "resolved").otherwise("pending").alias("state"),
    )


def rejected_decisions(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    _, rejected = split_decisions(decisions, proposals)
    return rejected.select("decision_id", "prompt_id", "decision", "reviewed_at", "reason")


def gate_violation(conf: Column, reviewed: Column, note: Column) -> Column:
    """Below the threshold without both a review and a non-blank note; nulls fail."""
    passes = F.coalesce(conf >= F.lit(GATE_THRESHOLD), F.lit(False))
    approved = F.coalesce(reviewed, F.lit(False)) & ~is_blank(note)
    return ~(passes | approved)


def compile_rules(mappings: DataFrame) -> DataFrame:
    """Rule rows from reviewed mappings, with violations and one pipeline_ready flag.

    The flag is one aggregate over the whole rule set, read back as a single
    value and attached as a literal, so no join is needed to spread it.
    """
    rules = mappings.select(
        "prompt_id", "source_table", "source_column", "target_column",
        F.col("transformation_rule").alias("logic"), "null_handling", "confidence", "human_reviewed",
        "override_note",
        gate_violation(F.col("confidence"), F.col("human_reviewed"), F.col("override_note")).alias("violation"),
    )
    verdict = rules.agg(
        ((F.count(F.lit(1)) > 0) & ~F.coalesce(F.max("violation"), F.lit(False))).alias("ready")).first()
    return rules.withColumn("pipeline_ready", F.lit(bool(verdict.ready)))


def review_status(mappings: DataFrame) -> DataFrame:
    """One row of gate counters and whether review is finished."""
    return mappings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("confidence") < F.lit(GATE_THRESHOLD)).alias("gated"),
        F.count_if(F.col("state") == "pending").alias("pending"),
        F.count_if(F.col("state") == "resolved").alias("resolved"),
        F.count_if(F.col("state") == "auto").alias("auto_passed"),
        F.count_if(F.col("revision_count") > 0).alias("revised"),
    ).withColumn("ready", (F.col("pending") == 0) & (F.col("total") > 0))


def review_status_by_table(mappings: DataFrame, proposals: DataFrame) -> DataFrame:
    """Gate counters per (source_schema, source_table)."""
    j = mappings.join(proposals.select("prompt_id", "source_schema", "error"), "prompt_id")
    return j.groupBy("source_schema", "source_table").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error")).alias("error_proposals"),
        F.count_if(F.col("confidence") < F.lit(GATE_THRESHOLD)).alias("gated"),
        F.count_if(F.col("state") == "pending").alias("pending"),
        F.count_if(F.col("state") == "resolved").alias("resolved"),
        F.count_if(F.col("state") == "auto").alias("auto_passed"),
    ).withColumn("ready", F.col("pending") == 0)


def revision_history(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every superseded state of each reviewed mapping.

    Revision 0 is the proposal as normalised, superseded by the first accepted
    decision; revision k is the state after the k-th accepted decision,
    superseded by the next one.  The state in force is the last non-blank
    override edit per field so far, else the proposal's value.
    """
    accepted, _ = split_decisions(decisions, proposals)
    w = Window.partitionBy("prompt_id").orderBy("decision_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = accepted.select(
        "prompt_id", "decision_id", "decision", strip_ws(F.col("note")).alias("note"), "reviewed_at",
        *[F.last(_edit(f), ignorenulls=True).over(running).alias(f"edit_{f}") for f in EDITABLE],
        F.row_number().over(w).alias("revision"),
        F.lead("reviewed_at").over(w).alias("superseded_at"),
    )
    p = proposals.select("prompt_id", *EDITABLE)
    later = steps.join(p, "prompt_id").select(
        "prompt_id", F.col("revision").cast("int"), "decision", "note",
        *[F.coalesce(F.col(f"edit_{f}"), F.col(f)).alias(f) for f in EDITABLE],
        "reviewed_at", "superseded_at",
    )
    last_rev = steps.groupBy("prompt_id").agg(F.max("revision").alias("__last"))
    later = later.join(last_rev, "prompt_id").filter(F.col("revision") < F.col("__last")).drop("__last")
    first = steps.filter(F.col("revision") == 1).select("prompt_id", F.col("reviewed_at").alias("superseded_at"))
    origin = p.join(first, "prompt_id").select(
        "prompt_id", F.lit(0).alias("revision"), F.lit(None).cast("string").alias("decision"),
        F.lit(None).cast("string").alias("note"), *EDITABLE,
        F.lit(None).cast("timestamp_ntz").alias("reviewed_at"), "superseded_at",
    )
    return origin.unionByName(later)


def review_provenance(mappings: DataFrame) -> DataFrame:
    """Provenance label and override flag per reviewed mapping."""
    reviewed = F.coalesce(F.col("human_reviewed"), F.lit(False))
    return mappings.select(
        "prompt_id", "source_table", "source_column", "target_column", "confidence",
        F.coalesce(F.col("review_decision"),
                   F.when(reviewed, F.lit("human reviewed")), F.lit("auto-approved")).alias("label"),
        (reviewed | ~is_blank(F.col("override_note")) | F.col("original_target_column").isNotNull()).alias("is_override"),
    )
