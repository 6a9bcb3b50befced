"""Jobs for what changes after a load: its rules, its source's columns, and whose data may still be kept.

``workspace`` is the folder of an earlier load.  Each job writes beside the
targets in place and publishes all that it changed in one step, so a run that
breaks off leaves whole targets and can simply be run again.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import checks, evolving, loading, retention, review
from portage.operators.rules import Rule, apply_rules, mark_column, rules_by_table
from portage.plans import governed
from portage.plans.common import Estate, full_load, open_estate
from portage.plans.migration import current_marks
from portage.plans.upkeep import reloaded, written
from portage.sources import sinks, versions
from portage.sources.versions import Version
from portage.sources.workspace import use_utc

PURGED = "purged_patients"
CHANGE_SCHEMA = "table_name string, target_column string, change string, rows_changed long, rebuilt boolean"


def changed_columns(source: DataFrame, old: list[Rule], new: list[Rule], invalid: set[str]) -> dict[str, tuple[str, int | None]]:
    """(change, source rows whose value differs) for each target column.

    One pass counts for all columns.  It reads only those whose rule text changed.
    """
    before, after = {r.target_column: r.logic for r in old}, {r.target_column: r.logic for r in new}
    kinds = {}
    for column in {**before, **after}:
        if column in invalid:
            kinds[column] = "invalid"
        elif column not in after or column not in before:
            kinds[column] = "added" if column in after else "removed"
        elif before[column] == after[column]:
            kinds[column] = "same"
        else:
            types = source.select(F.expr(before[column]).alias("a"), F.expr(after[column]).alias("b")).schema
            kinds[column] = "compared" if types["a"].dataType == types["b"].dataType else "changed"
    compared = [c for c, kind in kinds.items() if kind == "compared"]
    differs = (~F.expr(before[c]).eqNullSafe(F.expr(after[c])) for c in compared)
    rows, *counts = source.agg(F.count("*"), *(F.count_if(d).alias(f"c{k}") for k, d in enumerate(differs))).first()
    found = dict(zip(compared, counts))
    fixed = {"invalid": None, "same": 0}
    return {c: ("changed" if found[c] else "same", found[c]) if c in found else (kind, fixed.get(kind, rows)) for c, kind in kinds.items()}


def reviewed_rules(run: governed.Run) -> tuple[list[Rule], bool]:
    """The usable rules of the present review, and whether a whole run would load by them."""
    governed.propose(run)
    try:
        for stage in (governed.decide, governed.compile_rules, governed.order):
            stage(run)
        ready = True
    except governed.StageFailed:
        ready = False
    return [r for r in governed.as_rules(review.compile_rules(run.made["mappings"])) if r.usable], ready


def migrate_rule_change(spark: SparkSession, base_dir: str, workspace: str) -> DataFrame:
    """What the reviewed rules change in each target column, and new targets for the tables concerned.

    The targets in place were made by the stored rules.  Values are compared
    on today's source rows.  Nothing is rebuilt unless the review is finished
    and all its rules are ready; a table without any new rule stays as it is.
    The new rules are kept with the new targets, under ``attempts``.
    """
    estate, attempt = open_estate(spark, base_dir), os.path.join("attempts", os.path.basename(versions.new_folder("all")))
    rules, ready = reviewed_rules(governed.Run(spark, base_dir, os.path.join(workspace, attempt), estate, False))
    tried = checks.rule_dry_run(spark, estate.sources, rules).where("status <> 'ok'").collect()
    invalid = {(r.source_table, r.target_column) for r in tried}
    old, new, found = estate.by_table, rules_by_table(rules), {}
    for table in sorted({*old, *new}):
        bad = {c for t, c in invalid if t == table}
        found[table] = changed_columns(estate.sources[table], old.get(table, []), new.get(table, []), bad) if table in estate.sources else {
            c: ("invalid", None) for c in bad}
    concerned = {t for t, columns in found.items() if ready and t in new and any(change != "same" for change, _ in columns.values())}
    if concerned:
        estate = replace(estate, rules=rules)
        made = full_load(estate, "rules", sorted(concerned), os.path.join(workspace, attempt))
        versions.publish(spark, workspace, [reloaded(estate, attempt, r) for r in made.results])
    return written(spark, [(t, c, *change, t in concerned) for t, columns in found.items() for c, change in columns.items()],
                   CHANGE_SCHEMA, workspace, "rule_changes")


def saved_mark(spark: SparkSession, workspace: str, table: str, column: str | None, known: dict[str, Version]) -> str | None:
    """The mark that the last load of a table left, if it is on ``column``."""
    if table in known:
        return known[table].mark if known[table].mark_column == column else None
    path = os.path.join(workspace, "marks")
    if column is None or not sinks.table_exists(spark, path):
        return None
    row = loading.read_marks(spark, path).where((F.col("table_name") == table) & (F.col("column_name") == column)).first()
    return row.mark if row else None


def migrate_evolved_source(spark: SparkSession, source: DataFrame, rules: list[Rule], table: str, key: str, workspace: str) -> DataFrame:
    """Adds a source's new rows to its target, though the source gained and lost columns since its last load.

    A column that the target lacks is filled in for the rows in place as well, by
    ``key``.  A lost column keeps its values, and is null in added rows.  New
    rows are those above the mark of the last load, or without one those whose
    key the target lacks.  Columns without a rule are listed in
    ``columns_to_map`` for mapping and review.
    """
    use_utc(spark)
    rules = [r for r in rules if r.usable]
    schema, known = loading.target_schema(spark, workspace, table), versions.published(spark, workspace)
    schema = schema or apply_rules(source, [r for r in rules if r.source_column in source.columns]).schema
    changes = evolving.column_changes(source, schema, rules)
    target = versions.read_current(spark, workspace, table, schema, known)
    target = spark.createDataFrame([], schema) if target is None else target
    target_key, mark, folder = evolving.target_key(rules, changes, key), mark_column(rules, source.columns), versions.new_folder(table)
    value = saved_mark(spark, workspace, table, mark, known)
    if value is not None:
        start = F.lit(value).cast(source.schema[mark].dataType)
        old, new = source.where(F.col(mark).isNull() | (F.col(mark) <= start)), source.where(F.col(mark) > start)
    else:
        made = source.withColumn("__key", F.expr(next(r.logic for r in rules if r.target_column == target_key)))
        old, new = source, made.join(target.select(F.col(f"`{target_key}`").alias("__key")), "__key", "left_anti").select(*source.columns)

    parts, write = {}, lambda rows, name: rows.write.parquet(os.path.join(workspace, folder, name))
    if table in known and "added" not in changes.values():
        parts |= known[table].parts
    else:
        if "added" in changes.values():
            target = evolving.filled(target, evolving.new_rows(old, rules, schema), target_key, changes)
        target, seen = loading.observe_load(target, None, f"fill_{table}")
        write(target, "filled")
        parts |= {sinks.FULL_BATCH: (f"{folder}/filled", seen.get["rows"])} if seen.get["rows"] else {}
    new, seen = loading.observe_load(new, mark, f"evolve_{table}")
    new = evolving.new_rows(new, rules, schema)
    write(new, "new")
    if seen.get["rows"]:
        parts[folder] = (f"{folder}/new", seen.get["rows"])
    kind = source.schema[mark].dataType.simpleString() if mark else None
    version = Version(table, parts, mark, kind, (seen.get.get("mark") if mark else None) or value)
    versions.publish(spark, workspace, [version])
    loading.save_target_schemas(spark, workspace, {table: new.schema})

    mapped = {r.source_column for r in rules}
    unmapped = [f for f in source.schema.fields if f.name not in mapped]
    written(spark, [(table, f.name, f.dataType.simpleString()) for f in unmapped],
            "table_name string, column_name string, data_type string", workspace, "columns_to_map")
    stored = versions.read_version(spark, workspace, version, new.schema)
    rows, *nulls = stored.agg(F.count("*"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{k}") for k, c in enumerate(changes))).first()
    report = [(r.source_column, r.target_column, changes[r.target_column], rows, n) for r, n in zip(rules, nulls)]
    return written(spark, report + [(f.name, None, "unmapped", rows, None) for f in unmapped],
                   "source_column string, target_column string, change string, target_rows long, target_nulls long",
                   workspace, "evolution_results")


def kept_version(estate: Estate, table: str, parts: dict[str, tuple[str, int]], marks: dict[str, tuple[str, str | None]]) -> Version:
    """New parts of a target whose mark stays."""
    column, mark = marks.get(table, (None, None))
    schema = estate.sources[table].schema
    return Version(table, parts, column, schema[column].dataType.simpleString() if column in schema.names else None, mark)


def purge_expired_patients(spark: SparkSession, base_dir: str, workspace: str, cutoff: str = "2021-01-01 00:00:00") -> DataFrame:
    """Removes patients last seen before ``cutoff`` from the targets, with their encounters and the diagnoses of those.

    A patient is last seen at an admission, a discharge or an encounter; one
    without any such time stays.  Returns a row for each patient of whom
    anything was removed.  An encounter id that several patients share counts
    its diagnoses for the first of them.  The record is published in the same
    step as the targets, so neither exists without the other.  A full reload
    brings purged rows back as long as the source has them.
    """
    estate, known = open_estate(spark, base_dir), versions.published(spark, workspace)
    patients, encounters, diagnoses = (estate.sources[t] for t in ("patient_records", "enc_log", "dx_codes"))
    folder = versions.new_folder(PURGED)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_once(df, os.path.join(workspace, folder, name))

    seen = retention.last_seen(patients, "pat_id", ["admit_dt", "discharge_dt"], encounters, "enc_dt")
    expired = keep(seen.where(F.col("last_seen") < F.lit(cutoff).cast("timestamp_ntz")), "expired")
    owners = expired.select("pat_id", F.col("pat_id").alias("owner"))
    visits = encounters.join(owners, "pat_id").groupBy("enc_id").agg(F.min("owner").alias("owner"))
    marks, targets, changed, counts = current_marks(spark, estate, workspace), loading.read_targets(
        spark, workspace, estate.sources, estate.by_table), [], expired
    for table, source, owned_by, key in (("patient_records", patients, owners, "pat_id"), ("enc_log", encounters, owners, "pat_id"),
                                         ("dx_codes", diagnoses, visits, "enc_id")):
        removed = spark.createDataFrame([], "owner long, removed long")
        if table in targets:
            owned = keep(retention.owned_rows(source, estate.by_table[table], owned_by, key), f"owned-{table}")
            removed = keep(retention.removals(targets[table], owned), f"removed-{table}")
            if not removed.isEmpty():
                rest, count = loading.observe_load(retention.without(targets[table], removed), None, f"purge_{table}")
                rest.write.parquet(os.path.join(workspace, folder, table))
                rows = count.get["rows"]
                changed.append(kept_version(estate, table, {sinks.FULL_BATCH: (f"{folder}/{table}", rows)} if rows else {}, marks))
        counts = counts.join(removed.groupBy(F.col("owner").alias("pat_id")).agg(F.sum("removed").alias(table)), "pat_id", "left")
    record = keep(counts.where("coalesce(patient_records, enc_log, dx_codes) IS NOT NULL").select(
        "pat_id", "last_seen", F.coalesce("enc_log", F.lit(0)).cast("long").alias("encounters"),
        F.coalesce("dx_codes", F.lit(0)).cast("long").alias("diagnoses")), "record")
    if changed:
        earlier = known[PURGED].parts if PURGED in known else {}
        versions.publish(spark, workspace, changed + [Version(PURGED, earlier | {folder: (f"{folder}/record", record.count())})])
    return record
