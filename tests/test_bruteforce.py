"""Jobs compared with plain Python over the collected small tables."""

import datetime as dt
import hashlib
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from portage.plans import audit, migration, profiling
from portage.plans.common import open_estate


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    return str(v)


def _pairs(spark, folder):
    """Per usable rule: list of (source value, rule value) for every source row."""
    est = open_estate(spark, folder)
    out = {}
    for table, rules in est.by_table.items():
        src = est.sources[table]
        cols = []
        for i, r in enumerate(rules):
            cols += [F.col(r.source_column).alias(f"s{i}"), F.expr(r.logic + "\n").alias(f"t{i}")]
        rows = src.select(*cols).collect()
        for i, r in enumerate(rules):
            out[(table, r.target_column, r.source_column)] = [(row[f"s{i}"], row[f"t{i}"]) for row in rows]
    return est, out


@pytest.fixture(scope="module")
def pairs(spark, small):
    return _pairs(spark, small)


def test_reconcile_nulls(spark, small, pairs):
    _, p = pairs
    got = {(r.source_table, r.target_column): (r.source_nulls, r.target_nulls, r.new_nulls)
           for r in migration.reconcile_nulls(spark, small).collect()}
    want = {}
    for (t, tc, _), vals in p.items():
        sn = sum(1 for s, _ in vals if s is None)
        tn = sum(1 for _, v in vals if v is None)
        want[(t, tc)] = (sn, tn, sn == 0 and tn > 0)
    assert got == want


def test_new_null_rows_and_dry_run(spark, small, pairs):
    est, p = pairs
    keys = {"dept_master": "dept_id", "prv_tbl": "prv_id", "patient_records": "pat_id", "enc_log": "enc_id",
            "dx_codes": "dx_id"}
    want = Counter()
    for (t, tc, sc), vals in p.items():
        key_vals = [r[0] for r in est.sources[t].select(keys[t]).collect()]
        for k, (s, v) in zip(key_vals, vals):
            if s is not None and v is None:
                want[(t, tc, k, _text(s))] += 1
    got = {(r.source_table, r.target_column, r.row_key, r.source_value): r.occurrences
           for r in migration.new_null_rows(spark, small).collect()}
    assert got == dict(want)
    dry = {(r.source_table, r.target_column): r.nulls_introduced
           for r in migration.rule_dry_run(spark, small).collect() if r.status == "ok"}
    assert dry == {(t, tc): sum(1 for s, v in vals if s is not None and v is None) for (t, tc, _), vals in p.items()}


def test_code_transitions(spark, small, pairs):
    _, p = pairs
    got = {(r.source_table, r.target_column, r.source_value, r.target_value): r.rows
           for r in migration.code_transitions(spark, small).collect()}
    want = Counter()
    for (t, tc, _), vals in p.items():
        if 1 <= len({_text(s) for s, _ in vals if s is not None}) <= 25:
            for s, v in vals:
                want[(t, tc, _text(s), _text(v))] += 1
    assert got == dict(want)


def test_land_as_text(spark, small, pairs):
    _, p = pairs
    enc = {tc: vals for (t, tc, _), vals in p.items() if t == "enc_log"}

    def land(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "1" if v else "0"
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%dT%H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
        if isinstance(v, Decimal):
            return f"{v:f}"
        return str(v)

    got = sorted(map(tuple, migration.land_as_text(spark, small).collect()), key=repr)
    cols = list(enc)
    n = len(next(iter(enc.values())))
    want = sorted((tuple(land(enc[c][i][1]) for c in cols) for i in range(n)), key=repr)
    assert got == want


def test_incremental_extract(spark, small):
    est = open_estate(spark, small)
    mark = [r.mark for r in est.table("load_marks").collect() if r.table_name == "enc_log"][0]
    cut = dt.datetime.fromisoformat(mark)
    want = sorted(r.enc_id for r in est.sources["enc_log"].collect() if r.enc_dt > cut)
    got = sorted(r.encounter_id for r in migration.incremental_extract(spark, small).collect())
    assert got == want


def test_append_audit_trail_hashes(spark, small):
    d = spark.read.parquet(os.path.join(small, "review_decisions.parquet")).dropDuplicates(["decision_id"]).collect()
    chains = {}
    for r in sorted(d, key=lambda r: r.decision_id):
        chains.setdefault(r.prompt_id, []).append(r)
    want = []
    for chain, rows in chains.items():
        prev = None
        for i, r in enumerate(rows, start=1):
            t = r.reviewed_at.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
            detail = f"{r.decision}: " + ("" if r.note is None else r.note.strip(" \t\r\n"))
            payload = '{"decision_id": ' + str(r.decision_id) + "}"
            text = "\u001f".join([chain, str(i), t, "review", "human_decision", detail, payload, prev or ""])
            h = hashlib.sha256(text.encode("utf-8")).hexdigest()
            want.append((chain, i, t, "review", "human_decision", detail, payload, prev, h))
            prev = h
    got = sorted(map(tuple, audit.append_audit_trail(spark, small).collect()))
    assert got == sorted(want)


def test_row_dependency_levels(spark, small):
    est = open_estate(spark, small)
    rows = {t: est.sources[t].collect() for t in est.sources}
    lv = {("dept_master", r.dept_id): 0 for r in rows["dept_master"] if r.dept_id is not None}
    lv.update({("patient_records", r.pat_id): 0 for r in rows["patient_records"] if r.pat_id is not None})
    for r in rows["prv_tbl"]:
        p = lv.get(("dept_master", r.dept_id)) if r.dept_id is not None else None
        key = ("prv_tbl", r.prv_id)
        lv[key] = max(lv.get(key, 0), 0 if p is None else p + 1)
    for r in rows["enc_log"]:
        ps = [lv.get(("patient_records", r.pat_id)), lv.get(("prv_tbl", r.prv_id)) if r.prv_id is not None else None]
        ps = [x for x in ps if x is not None]
        key = ("enc_log", r.enc_id)
        lv[key] = max(lv.get(key, 0), (max(ps) + 1) if ps else 0)
    for r in rows["dx_codes"]:
        p = lv.get(("enc_log", r.enc_id))
        key = ("dx_codes", r.dx_id)
        lv[key] = max(lv.get(key, 0), 0 if p is None else p + 1)
    got = {(r.table_name, r.row_key): r.level for r in migration.row_dependency_levels(spark, small).collect()}
    assert got == lv


def test_reconcile_distributions(spark, small, pairs):
    _, p = pairs
    got = {(r.source_table, r.target_column, r.value): (r.source_count, r.target_count)
           for r in migration.reconcile_distributions(spark, small).collect()}
    want = {}
    for (t, tc, _), vals in p.items():
        src = Counter(_text(s) for s, _ in vals if s is not None)
        if not 1 <= len(src) <= 25:
            continue
        tgt = Counter(_text(v) for _, v in vals)
        for value in set(src) | set(tgt):
            want[(t, tc, value)] = (src.get(value), tgt.get(value))
    assert got == want


def _targets(pairs):
    """table -> {target column: [value per row]} in rule order."""
    out = {}
    for (t, tc, _), vals in pairs.items():
        out.setdefault(t, {})[tc] = [v for _, v in vals]
    return out


def _letters(s):
    return "".join(ch for ch in s.lower() if "a" <= ch <= "z")


def _is_key(values):
    texts = [_text(v) for v in values]
    present = [x for x in texts if x is not None and x.strip() != ""]
    return len(texts) > 0 and len(present) == len(texts) and len(set(present)) == len(present)


def test_discovered_keys_and_data_tests(spark, small, pairs):
    est, p = pairs
    targets = _targets(p)
    declared = {"dept_master": "dept_id", "prv_tbl": "prv_id", "patient_records": "pat_id", "enc_log": "enc_id",
                "dx_codes": "dx_id"}
    want_pk = {}
    for t, cols in targets.items():
        rules = est.by_table[t]
        sources = [r.source_column for r in rules]
        cands = [r.target_column for r in rules
                 if r.source_column == declared[t] and sources.count(r.source_column) == 1]
        ids = [c for c in cols if c.lower().endswith("_id")]
        cands += [c for c in ids if _letters(c[:-3]) and (_letters(c[:-3]) in _letters(t)
                                                           or _letters(t) in _letters(c[:-3]))]
        cands += ids + list(cols)
        want_pk[t] = next((c for c in dict.fromkeys(cands) if _is_key(cols[c])), None)
    got_pk = {r.table_name: r.key_column for r in migration.discover_primary_keys(spark, small).collect()}
    assert got_pk == want_pk

    want_fk = {}
    for t, cols in targets.items():
        for c, vals in cols.items():
            present = {_text(v) for v in vals if _text(v) is not None and _text(v).strip() != ""}
            for parent in sorted(targets):
                if parent == t or want_pk[parent] != c:
                    continue
                keys = {_text(v) for v in targets[parent][c] if v is not None}
                if present and present <= keys:
                    want_fk[(t, c)] = parent
                    break
    got_fk = {(r.table_name, r.column_name): r.parent_table
              for r in migration.discover_foreign_keys(spark, small).collect()}
    assert got_fk == want_fk

    want_tests = {}
    for t, key in want_pk.items():
        if key is None:
            continue
        vals = targets[t][key]
        counts = Counter(v for v in vals if v is not None)
        want_tests[(t, "not_null", key)] = sum(1 for v in vals if v is None)
        want_tests[(t, "unique", key)] = sum(1 for n in counts.values() if n > 1)
    for (t, c), parent in want_fk.items():
        keys = set(v for v in targets[parent][want_pk[parent]] if v is not None)
        want_tests[(t, "relationships", c)] = sum(1 for v in targets[t][c] if v is not None and v not in keys)
    got_tests = {(r.table_name, r.test, r.column_name): r.failures
                 for r in migration.run_data_tests(spark, small).collect()}
    assert got_tests == want_tests


def test_validation_verdict(spark, small, pairs):
    est, p = pairs
    new_null = Counter()
    for (t, tc, _), vals in p.items():
        if all(s is not None for s, _ in vals) and any(v is None for _, v in vals):
            new_null[t] += 1
    rows = {t: est.sources[t].count() for t in est.by_table}
    got = {r.table_name: (r.source_rows, r.target_rows, r.new_null_rules, r.count_mismatch, r.status, r.run_ok)
           for r in migration.validate_migration(spark, small).collect()}
    run_ok = not any(new_null.values())
    want = {t: (rows[t], rows[t], new_null[t], False, "FAILED" if new_null[t] else "OK", run_ok) for t in rows}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_cardinality_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    est = open_estate(spark, path)
    exact = {}
    for t, df in est.sources.items():
        rows = df.collect()
        for c in df.columns:
            exact[(t, c)] = (len(rows), len({_text(r[c]) for r in rows if r[c] is not None}))
    got = {(r.table_name, r.column_name): (r.exact_rows, r.approx_cardinality)
           for r in profiling.approx_profile_cardinality(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - n) <= 0.05 * n, k


def test_full_load_results_and_checkpoints(spark, small, pairs):
    est, p = pairs
    marks = {"patient_records": "updated_ts", "enc_log": "enc_dt"}
    got = {r.table_name: r for r in migration.migrate_full_load(spark, small).collect()}
    for t in est.by_table:
        rows = est.sources[t].count()
        r = got[t]
        assert (r.mode, r.rows_migrated, r.rows_in_target_after) == ("full", rows, rows)
        col = marks.get(t)
        assert r.watermark_column == col
        if col:
            values = [x[col] for x in est.sources[t].select(col).collect() if x[col] is not None]
            assert r.watermark_value_after == (_text(max(values)) if values else None)
    checks = {(r.suite, r.table_name, r.check_type, r.column_name): (r.success, r.observed, r.unexpected_count)
              for r in migration.run_checkpoints(spark, small).collect()}
    keys = {"dept_master": "dept_id", "prv_tbl": "prv_id", "patient_records": "pat_id", "enc_log": "enc_id",
            "dx_codes": "dx_id"}
    for t, rules in est.by_table.items():
        n = est.sources[t].count()
        nulls = est.sources[t].filter(f"{keys[t]} IS NULL").count()
        assert checks[("source_baseline", t, "row_count_min", "")] == (n >= 1, n, None)
        assert checks[("source_baseline", t, "not_null", keys[t])] == (nulls == 0, n, nulls)
        assert checks[("post_extraction", t, "column_set", "")][0] is True
        assert all(checks[("post_extraction", t, "column_exists", r.target_column)][0] for r in rules)
        assert checks[("post_load", t, "row_count_equal", "")] == (True, n, None)
