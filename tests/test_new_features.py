"""Value collisions, masked copies, composite keys, coverage, seals and unknown schemas, on small rows against plain Python."""

import hashlib
import hmac
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portage.operators import audit, composite, masking, seal
from portage.operators.collisions import reconcile_values
from portage.operators.composite import Key, Reference
from portage.operators.rules import Rule
from portage.plans import audit as audit_jobs
from portage.plans import schemas


def test_rules_that_merge_values(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.choice(["a", " a", "A", "b", "", None]), rng.randrange(3)) for _ in range(60)]
    table = spark.createDataFrame(rows, "x string, y int")
    empty = spark.createDataFrame([], "x string, y int")
    logic = {1: ("trim(x)", lambda x, y: x and x.strip(" ")), 2: ("'same'", lambda x, y: "same"), 3: ("x", lambda x, y: x),
             4: ("nullif(upper(x), 'B')", lambda x, y: None if x == "b" else x and x.upper()),
             5: ("concat(x, y)", lambda x, y: None if x is None else f"{x}{y}")}
    rules = [Rule(t, k, "x", f"c{k}", text) for t in ("t", "e") for k, (text, _) in logic.items()] + [Rule("t", 9, "gone", "g", "1")]
    got = {(r.source_table, r.ordinal): r for r in reconcile_values(spark, {"t": table, "e": empty}, rules, str(tmp_path)).collect()}
    assert len(got) == 2 * len(logic)
    for k, (_, f) in logic.items():
        results = {}
        for x, y in rows:
            results.setdefault(f(x, y), set()).add(x)
        merged = {x for xs in results.values() if len(xs) > 1 for x in xs}
        r, sources = got["t", k], {x for x, _ in rows}
        assert (r.source_values, r.target_values, r.merged_values, r.merged_rows, r.constant) == (
            len(sources), len(results), len(merged), sum(x in merged for x, _ in rows), len(results) == 1), k
        assert got["e", k][4:] == (0, 0, 0, 0, False)


def test_tokens_are_keyed_and_hide_personal_texts(spark):
    # Made-up names, a phone number and an address for the test.
    rows = spark.createDataFrame([(1, "Ann", "call back"), (2, " Ann", "555-010-0199"), (3, None, "a@b.example"), (4, "Ann", None)],
                                 "id long, name string, note string")
    secret = b"k" * 20
    expected = lambda text: hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    got = masking.masked(rows, {"name"}, secret).orderBy("id").collect()
    assert [tuple(r) for r in got] == [
        (1, expected("Ann"), "call back"), (2, expected(" Ann"), expected("555-010-0199")), (3, None, expected("a@b.example")),
        (4, expected("Ann"), None)]
    rules = [Rule("p", 1, "fst_nm", "first_name", "fst_nm"), Rule("p", 2, "sex_cd", "sex_code", "sex_cd")]
    assert masking.sensitive_targets(spark, rules) == {("p", "first_name")}
    with pytest.raises(ValueError):
        masking.token(F.lit("x"), b"k" * 65)


def test_columns_that_match_alone_but_never_together(spark):
    parents = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (" ", 3)], "x string, y int")
    kids = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 1), ("c", None)], "x string, y int")
    key, tables = Key("p", ("x", "y")), {"p": parents, "k": kids}
    got = composite.verify(spark, tables, [key, Key("k", ("x", "y"))], [Reference("k", ("x", "y"), key), Reference("p", ("x", "y"), key)]).collect()
    assert [(r.kind, r.table_name, r.incomplete_rows, r.violations, r.holds) for r in got] == [
        ("key", "p", 1, 2, False), ("key", "k", 2, 3, False), ("reference", "k", 2, 2, False), ("reference", "p", 1, 0, True)]
    assert composite.key_result(parents.limit(0), key).first().holds is False


def test_a_tampered_chain_loses_only_what_follows(spark):
    # Made-up audit entries for the test.
    entries = [("c", k, None, "n", status, "d", f'{{"prompt_id": "{p}"}}') for k, (status, p) in enumerate([
        ("ai_suggestion", "p1"), ("auto_approved", "p1"), ("ai_suggestion", "p2"), ("human_decision", "p2")])]
    entries += [("d", 0, None, "n", "ai_suggestion", "d", '{"prompt_id": "p3"}'), ("d", 1, None, "n", "ok", "d", None)]
    log = audit.append_entries(spark.createDataFrame(
        entries, "chain_id string, seq int, event_time string, node string, status string, detail string, payload string"))
    log = log.withColumn("detail", F.when((F.col("chain_id") == "c") & (F.col("entry_id") == 3), "edited").otherwise(F.col("detail")))
    props = spark.createDataFrame([(p, "s", "t", "c") for p in ("p1", "p2", "p3", "p4", "p4")],
                                  "prompt_id string, source_schema string, source_table string, source_column string")
    got = {r.prompt_id: tuple(r)[4:] for r in audit.mapping_coverage(props, log).collect()}
    assert got == {"p1": (1, 1, 0, True), "p2": (0, 0, 2, False), "p3": (1, 0, 0, False), "p4": (0, 0, 0, False)}


def tree(level):
    while len(level) > 1:
        level = [hashlib.sha256("".join(level[k:k + 2]).encode()).hexdigest() if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
    return level[0]


def test_the_root_of_many_subtrees_is_that_of_one_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seal, "LEAVES", 4)
    for n in (1, 4, 5, 23):
        keys = sorted(f"p{k}" for k in range(n))
        records = spark.createDataFrame([(k, "s", k * 2) for k in reversed(keys)], "prompt_id string, status string, record_hash string")
        got = seal.sealed(records.repartition(3), str(tmp_path / str(n))).orderBy("position").collect()
        assert [(r.position, r.prompt_id) for r in got] == list(enumerate(keys, 1))
        assert {r.root_hash for r in got} == {tree([k * 2 for k in keys])}


def test_a_seal_names_what_changed(spark, small, tmp_path):
    log = str(tmp_path / "log")
    records = audit_jobs.seal_mapping_log(spark, small, log)
    root, entry = records.first().root_hash, spark.read.parquet(log).first()
    assert root in entry.payload and audit.verify_chains(spark.read.parquet(log)).first().ok
    one = records.where("position = 2").first()
    now = records.where("position <> 1").withColumn("record_hash", F.when(F.col("position") == 2, "x").otherwise(F.col("record_hash")))
    got = seal.differences(records.where("position <> 3"), now).collect()
    assert Counter(r.finding for r in got) == {"changed": 1, "missing": 1, "added": 1} and one.prompt_id in {r.prompt_id for r in got}
    assert audit_jobs.check_seal(spark, small, records, root).count() == 0
    with pytest.raises(audit_jobs.BrokenSeal):
        audit_jobs.check_seal(spark, small, now, root)


def test_an_unknown_schema_is_loaded_as_it_is(spark, tmp_path):
    source, target = str(tmp_path), str(tmp_path / "target")
    odd = spark.createDataFrame([(math.nan, "x", b"\xff"), (math.nan, "X", b"\xfe"), (-0.0, " x", None), (0.0, None, None), (0.0, None, None)],
                                "`d d` double, s string, b binary")
    odd.write.parquet(f"{source}/odd.parquet")
    odd.limit(0).write.parquet(f"{source}/none.parquet")
    parents = {"odd": ("none", "odd"), "none": ()}
    for _ in range(2):  # a second run replaces the targets
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in schemas.migrate_new_schema(spark, source, target, parents).collect()}
        assert got == {("odd", "d d"): (1, 1, 5, 0, 2, 5, 0, "OK"), ("odd", "s"): (2, 1, 5, 2, 3, 5, 2, "OK"),
                       ("odd", "b"): (3, 1, 5, 3, 2, 5, 3, "OK"), ("none", "d d"): (1, 0, 0, 0, 0, 0, 0, "OK"),
                       ("none", "s"): (2, 0, 0, 0, 0, 0, 0, "OK"), ("none", "b"): (3, 0, 0, 0, 0, 0, 0, "OK")}
    assert spark.read.parquet(f"{target}/targets/odd").schema == odd.schema
    with pytest.raises(ValueError, match="cycle"):
        schemas.load_levels({"a": ("b",), "b": ("a",)})
