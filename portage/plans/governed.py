"""The whole governed migration as one run that follows its own review."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import audit, checks, lineage, review, seal
from portage.operators.rules import Rule
from portage.plans import estate as estate_plans
from portage.plans import migration, profiling
from portage.plans.common import LEGACY_SCHEMA, Estate, full_load, open_estate
from portage.sources import sinks
from portage.sources.tables import SOURCE_SCHEMAS, read_table
from portage.sources.workspace import new_workspace

RUN_SCHEMA = "stage_order int, stage string, status string, rows bigint, detail string"
RUN_CHAIN = "governed-migration"


class StageFailed(RuntimeError):
    """Ends a run: the stage's status, its rows and why."""

    def __init__(self, detail: str, rows: int = 0, status: str = "failed"):
        super().__init__(detail)
        self.detail, self.rows, self.status = detail, rows, status


@dataclass
class Run:
    spark: SparkSession
    base_dir: str
    workspace: str
    estate: Estate
    cleared_only: bool
    made: dict[str, object] = field(default_factory=dict)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.workspace, name)
        sinks.write_table(df, path)
        self.made[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.made[name]


def profile(run: Run) -> tuple[int, str]:
    prof, _, stats = profiling.build_profile(run.spark, run.base_dir)
    rows = run.keep("profile", prof).count()
    run.keep("fk_edges", profiling.fk_edge_list(run.spark, run.base_dir))
    stats.unpersist()
    return rows, "columns profiled"


def propose(run: Run) -> tuple[int, str]:
    """The recorded answers of the model, as typed proposals."""
    calls = read_table(run.spark, run.base_dir, "model_calls").withColumn("source_schema", F.lit(LEGACY_SCHEMA))
    proposals = run.keep("proposals", review.normalize_proposals(calls))
    return proposals.count(), f"{proposals.where('error').count()} answers unusable"


def decide(run: Run) -> tuple[int, str]:
    """The reviewers' decisions; a pending mapping ends the run here, unless cleared ones may go on alone."""
    mappings = run.keep("mappings", review.review_state(run.made["proposals"], read_table(run.spark, run.base_dir, "call_reviews")))
    pending = mappings.where("state = 'pending'").count()
    if pending and not run.cleared_only:
        raise StageFailed(f"{pending} mappings pending review", mappings.count(), "pending")
    return mappings.count(), f"{pending} mappings pending review"


def as_rules(compiled: DataFrame) -> list[Rule]:
    """Compiled rules in the order of the source columns."""
    place = {(t, c): k for t, columns in SOURCE_SCHEMAS.items() for k, (c, _) in enumerate(columns)}
    rows = sorted(compiled.collect(), key=lambda r: (r.source_table, place.get((r.source_table, r.source_column), 999), r.prompt_id))
    return [Rule(r.source_table, k, r.source_column, r.target_column, r.logic, r.confidence, r.human_reviewed, r.override_note,
                 r.prompt_id) for k, r in enumerate(rows, 1)]


def compile_rules(run: Run) -> tuple[int, str]:
    """This run's own rules, each checked against the source tables."""
    compiled = run.keep("rules", review.compile_rules(run.made["mappings"].where("state <> 'pending'")))
    violations, ready = compiled.agg(F.count_if("violation"), F.bool_and("pipeline_ready")).first()
    rules = as_rules(compiled)
    if not ready:
        raise StageFailed(f"{violations} rules break the gate", len(rules))
    bad = checks.rule_dry_run(run.spark, run.estate.sources, rules).where("status = 'unresolved'").collect()
    if bad:
        raise StageFailed("rules that do not resolve: " + ", ".join(f"{r.source_table}.{r.source_column}" for r in bad), len(rules))
    run.estate = replace(run.estate, rules=rules)
    return len(rules), "rules ready"


def order(run: Run) -> tuple[int, str]:
    """Ends the run if a table to load is on a reference cycle or below one."""
    blocked = estate_plans.dependency_cycles(run.spark, run.base_dir).select("table_schema", "table_name")
    ours = blocked.where((F.col("table_schema") == LEGACY_SCHEMA) & F.col("table_name").isin(list(run.estate.by_table))).collect()
    if ours:
        raise StageFailed("blocked by reference cycles: " + ", ".join(sorted(r.table_name for r in ours)), len(ours))
    return len(run.estate.by_table), f"{blocked.count()} other tables of the estate are blocked by cycles"


def load(run: Run) -> tuple[int, str]:
    run.made["load"] = done = full_load(run.estate, "governed-load", workspace=os.path.join(run.workspace, "load"))
    return sum(r.rows_migrated for r in done.results), f"{len(done.results)} tables loaded"


def validate(run: Run) -> tuple[int, str]:
    report = run.keep("validation_report", migration.validation_report(run.made["load"]))
    failed = sorted(r.table_name for r in report.where("status = 'FAILED'").collect())
    if failed:
        raise StageFailed("failed: " + ", ".join(failed), report.count())
    return report.count(), "all tables passed"


def document(run: Run) -> tuple[int, str]:
    return run.keep("data_dictionary", lineage.data_dictionary(run.made["rules"], run.made["profile"])).count(), "dictionary published"


STAGES: dict[str, Callable[[Run], tuple[int, str]]] = {
    "profile": profile, "propose": propose, "review": decide, "compile": compile_rules, "order": order, "load": load,
    "validate": validate, "document": document}


def log_run(run: Run, stages: DataFrame, log_dir: str) -> None:
    """Continues the stored audit log: a chain for the run, and one for each mapping, so that many tasks hash them.

    The run's chain also holds the root over all suggestions and approvals,
    which shows a mapping's chain that was removed as a whole.
    """
    entries = stages.select(
        F.lit(RUN_CHAIN).alias("chain_id"), F.struct(F.col("stage_order").alias("stage"), F.lit("").alias("key")).alias("seq"),
        F.lit(None).cast("string").alias("event_time"), F.col("stage").alias("node"), "status",
        F.concat_ws(": ", "stage", "detail").alias("detail"), F.to_json(F.struct("rows")).alias("payload"))
    if "mappings" in run.made:
        by_prompt = [audit.suggestion_entries(run.made["proposals"], "", 1), audit.gate_entries(run.made["mappings"], "", 2)]
        records = seal.sealed(seal.mapping_records(run.made["proposals"], run.made["mappings"]), new_workspace(run.spark, "seal"))
        root = records.groupBy("root_hash").agg(F.count("*").alias("records")).select(
            F.lit(RUN_CHAIN).alias("chain_id"), F.struct(F.lit(len(STAGES) + 1).alias("stage"), F.lit("").alias("key")).alias("seq"),
            F.lit(None).cast("string").alias("event_time"), F.lit("seal").alias("node"), F.lit("sealed").alias("status"),
            F.lit("root over all suggestions and approvals").alias("detail"), F.to_json(F.struct("root_hash", "records")).alias("payload"))
        for some in by_prompt:
            entries = entries.unionByName(some.withColumn("chain_id", F.col("seq.key")))
        entries = entries.unionByName(root)
    heads = audit.chain_heads(read_table(run.spark, run.base_dir, "audit_log"))
    if sinks.path_exists(run.spark, log_dir):
        new = audit.chain_heads(run.spark.read.schema(audit.ENTRY_SCHEMA).parquet(log_dir))
        heads = heads.join(new, "chain_id", "left_anti").unionByName(new)
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    audit.append_entries(entries.withColumn("event_time", F.lit(now)), heads).write.mode("append").parquet(log_dir)


def governed_migration_run(spark: SparkSession, base_dir: str, cleared_only: bool = False, workspace: str | None = None,
                           log_dir: str | None = None) -> DataFrame:
    """Profile, propose, review, compile, order, load, validate and document; one row for each stage.

    The run loads by the rules that its own review cleared.  It ends at the
    first stage that fails, and at the review while a mapping is pending;
    later stages are 'skipped'.  ``cleared_only`` goes on with the cleared
    mappings.  All of it is logged to ``log_dir``, after the entries of the
    stored audit log.
    """
    workspace = workspace or new_workspace(spark, "governed-run")
    run, stages, ended = Run(spark, base_dir, workspace, open_estate(spark, base_dir), cleared_only), [], False
    for k, (name, stage) in enumerate(STAGES.items(), 1):
        if ended:
            stages.append((k, name, "skipped", None, "the run ended earlier"))
            continue
        try:
            stages.append((k, name, "ok", *stage(run)))
        except StageFailed as why:
            ended = True
            stages.append((k, name, why.status, why.rows, why.detail))
    result = run.keep("run_stages", spark.createDataFrame(stages, RUN_SCHEMA).coalesce(1))
    log_run(run, result, log_dir or os.path.join(workspace, "audit_log"))
    return result
