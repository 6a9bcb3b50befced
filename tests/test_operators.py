"""Operators checked against brute-force Python on small rows built here."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from portage.functions.text import rate4
from portage.operators import audit, graph, review
from portage.operators.ordered import positions_and_previous, running_max_before
from portage.operators.rules import check_row_expression


def test_rate4_rounds_half_up(spark):
    rows = [(1, 8), (1, 20000), (1, 3), (2, 3), (0, 0), (5, 5), (12345, 100000000)]
    df = spark.createDataFrame(rows, "c long, n long")
    got = [r.r for r in df.select(rate4(F.col("c"), F.col("n")).alias("r")).collect()]
    want = []
    for c, n in rows:
        want.append(0.0 if n == 0 else ((20000 * c + n) // (2 * n)) / 10000)
    assert got == want


def test_row_expression_check(spark):
    df = spark.createDataFrame([(1, " a ")], "id bigint, x string")
    assert check_row_expression(df, "trim(x) -- a comment") is None
    assert check_row_expression(df, "CAST(id AS BIGINT)") is None
    for bad in ["max(id)", "explode(array(1, 2))", "row_number() OVER (ORDER BY id)", "(SELECT 1)",
                "no_such_column", "trim("]:
        assert check_row_expression(df, bad) is not None, bad


def test_running_max_matches_brute_force(spark):
    rows = [(i, (i * 37) % 101) for i in range(1, 400)] + [(1000, 5), (1001, None), (5000, 3)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.m for r in running_max_before(df, "id", "v", "m", buckets=7).collect()}
    for i, _ in rows:
        prior = [v for j, v in rows if j < i and v is not None]
        assert got[i] == (max(prior) if prior else None)


def test_positions_cross_buckets(spark):
    rows = [("a", i, f"h{i}") for i in range(1, 50)] + [("a", 7, "h7"), ("b", 3, "x")]
    df = spark.createDataFrame(rows, "k string, e long, h string")
    got = positions_and_previous(df, ["k"], "e", ["h"], "h", buckets_per_partition_width=4).collect()
    by = {}
    for r in got:
        by.setdefault(r.k, []).append((r.position, r.e, r.h, r.previous))
    for k, lst in by.items():
        lst.sort()
        ordered = sorted((e, h) for kk, e, h in rows if kk == k)
        assert [(p, e, h) for p, e, h, _ in lst] == [(i + 1, e, h) for i, (e, h) in enumerate(ordered)]
        assert [prev for *_, prev in lst] == [None] + [h for _, h in ordered[:-1]]


def _chain(chain_id, n):
    prev, out = None, []
    for i in range(1, n + 1):
        fields = [chain_id, str(i), f"2025-01-01T00:00:0{i % 10}.000000+00:00", "review", "ok", f"d{i}", None, prev]
        h = hashlib.sha256("\u001f".join("" if f is None else f for f in fields).encode()).hexdigest()
        out.append((chain_id, i, fields[2], "review", "ok", f"d{i}", None, prev, h))
        prev = h
    return out


def test_audit_tamper_cases_are_located(spark):
    schema = audit.ENTRY_SCHEMA
    good = _chain("good", 6)
    edited = [r if r[1] != 3 else r[:5] + ("changed",) + r[6:] for r in _chain("edited", 6)]
    deleted = [r for r in _chain("deleted", 6) if r[1] != 4]
    repeated = _chain("repeated", 5)
    repeated = repeated + [repeated[1]]
    flipped = [r if r[1] != 2 else r[:4] + ("failed",) + r[5:] for r in _chain("flipped", 4)]
    df = spark.createDataFrame(good + edited + deleted + repeated + flipped, schema)
    res = {r.chain_id: (r.entries, r.ok, r.broken_at, r.reason) for r in audit.verify_chains(df).collect()}
    assert res["good"] == (6, True, None, None)
    assert res["edited"] == (6, False, 3, "content")
    assert res["deleted"] == (5, False, 4, "link")
    assert res["repeated"] == (6, False, 3, "link")
    assert res["flipped"] == (4, False, 2, "content")


def test_append_then_verify_round_trip(spark):
    # Made-up reviewer decisions for the test.
    rows = [(i, f"p{i % 3}", "approve" if i % 2 else "override", f" note {i}\t", dt.datetime(2025, 1, 1, 0, i))
            for i in range(1, 12)]
    d = spark.createDataFrame(rows, "decision_id long, prompt_id string, decision string, note string, "
                                    "reviewed_at timestamp_ntz")
    log = audit.append_entries(audit.decision_entries(d.unionByName(d)))
    out = log.collect()
    assert len(out) == 11
    assert all(r.detail.endswith(r.detail.strip()) for r in out)
    ver = audit.verify_chains(log).collect()
    assert {r.chain_id for r in ver} == {"p0", "p1", "p2"} and all(r.ok for r in ver)
    heads = audit.chain_heads(log)
    more = spark.createDataFrame([(99, "p1", "approve", "late", dt.datetime(2025, 1, 2))], d.schema)
    log2 = log.unionByName(audit.append_entries(audit.decision_entries(more), heads))
    assert all(r.ok for r in audit.verify_chains(log2).collect())


def test_normalize_proposals_edge_cases(spark):
    # Made-up model answers for the test.
    base = '"target_column": "t", "transformation_rule": "trim(c)", "null_handling": "keep", "inferred_meaning": "m"'
    answers = {
        "pct": "{" + base + ', "confidence": "80%", "edge_cases": "one"}',
        "frac": "{" + base + ', "confidence": 1.5, "edge_cases": ["a", "b"]}',
        "big": "{" + base + ', "confidence": 150}',
        "neg": "{" + base + ', "confidence": -1}',
        "word": "{" + base + ', "confidence": "high"}',
        "missing": "{" + base + "}",
        "fenced": "```json\n{" + base + "}\n```",
        "cut": "{" + base + ', "confidence": 0.9',
        "lacks": '{"target_column": "t", "confidence": 0.9}',
        "blank_edge": "  {" + base + ', "confidence": 0.95, "edge_cases": "  ", "reasoning": "r"}  ',
        "num_field": '{"target_column": 5, "transformation_rule": "x", "null_handling": "k", '
                     '"inferred_meaning": "m", "confidence": 0.9}',
        "trailing": "{" + base + ', "confidence": 0.9} Let me know if this helps.',
        "dupkey": "{" + base + ', "confidence": 0.1, "confidence": 0.85}',
        "two": "{" + base + "} {" + base + "}",
        "null_reasoning": "{" + base + ', "confidence": 0.9, "reasoning": null}',
        "list_reasoning": "{" + base + ', "confidence": 0.9, "reasoning": ["r"]}',
    }
    rows = [(k, "s", "t", "c", v) for k, v in answers.items()] + [("pct", "s", "t", "c", answers["pct"])]
    df = spark.createDataFrame(rows, "prompt_id string, source_schema string, source_table string, "
                                     "source_column string, model_response string")
    from portage.sources.workspace import use_session_defaults

    use_session_defaults(spark)
    got = {r.prompt_id: r for r in review.normalize_proposals(df).collect()}
    assert len(got) == len(answers)
    assert float(got["dupkey"].confidence) == 0.85 and not got["dupkey"].error
    assert float(got["pct"].confidence) == 0.8 and got["pct"].edge_cases == ["one"] and not got["pct"].error
    assert float(got["frac"].confidence) == 0.015 and got["frac"].edge_cases == ["a", "b"]
    assert got["missing"].confidence == 0 and not got["missing"].error
    assert got["missing"].reasoning == review.NO_REASONING
    assert got["blank_edge"].edge_cases == [] and got["blank_edge"].reasoning == "r"
    for k in ["big", "neg", "word", "fenced", "cut", "lacks", "num_field", "trailing", "two",
              "null_reasoning", "list_reasoning"]:
        r = got[k]
        assert r.error and r.confidence == 0 and r.target_column is None and r.edge_cases == [] and r.reasoning is None, k


def test_review_fold_matches_brute_force(spark):
    # Made-up proposals and reviewer decisions for the test.
    props = spark.createDataFrame(
        [("p1", "s", "t", "a", "ta", "trim(a)", "keep", "m", [], 0.5, "r", False),
         ("p2", "s", "t", "b", "tb", "b", "keep", "m", [], 0.9, "r", False),
         ("p3", "s", "t", "c", "tc", "c", "keep", "m", [], 0.1, "r", False)],
        "prompt_id string, source_schema string, source_table string, source_column string, target_column string, "
        "transformation_rule string, null_handling string, inferred_meaning string, edge_cases array<string>, "
        "confidence double, reasoning string, error boolean").withColumn(
        "confidence", F.col("confidence").cast("decimal(7,6)"))
    t = dt.datetime(2025, 1, 1)
    decisions = [
        (3, "p1", "override", "rename", " new_a ", None, "", t),
        (1, "p1", "approve", "ok", None, None, None, t + dt.timedelta(hours=2)),
        (5, "p1", "override", "logic", "", "upper(a)", None, t),
        (6, "p1", "approve", "  ", None, None, None, t),
        (7, "p9", "approve", "who", None, None, None, t),
        (8, "p3", "override", None, "x", None, None, t),
    ]
    d = spark.createDataFrame(decisions + decisions[:1], "decision_id long, prompt_id string, decision string, "
                              "note string, target_column string, transformation_rule string, "
                              "null_handling string, reviewed_at timestamp_ntz")
    got = {r.prompt_id: r for r in review.review_state(props, d).collect()}
    p1 = got["p1"]
    assert (p1.target_column, p1.transformation_rule, p1.null_handling) == ("new_a", "upper(a)", "keep")
    assert p1.human_reviewed and p1.revision_count == 2 and p1.override_note == "logic"
    assert p1.original_target_column == "ta" and p1.state == "resolved"
    assert got["p2"].state == "auto" and got["p3"].state == "pending" and not got["p3"].human_reviewed
    rej = {r.decision_id: r.reason for r in review.rejected_decisions(props, d).collect()}
    assert rej == {6: "blank_note", 7: "unknown_prompt", 8: "blank_note"}
    hist = sorted((r.revision, r.target_column, r.transformation_rule) for r in
                  review.revision_history(props, d).filter("prompt_id = 'p1'").collect())
    assert hist == [(0, "ta", "trim(a)"), (1, "ta", "trim(a)"), (2, "new_a", "trim(a)")]


def test_graph_levels_and_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("y", "z"), ("d", "d")]
    nodes = spark.createDataFrame([(n,) for n in "abcdxyzq"], "node string")
    e = spark.createDataFrame([p for p in edges if p[0] != p[1]], "parent string, child string")
    lv = {r.node: r.level for r in graph.peel_levels(spark, nodes, e).collect()}
    assert lv == {"a": 0, "b": 1, "c": 2, "d": 3, "q": 0}
    anc = {}
    for r in graph.ancestor_pairs(spark, e).collect():
        anc.setdefault(r.node, set()).add(r.ancestor)
    assert anc["d"] == {"a", "b", "c"} and anc["x"] == {"x", "y"} and anc["z"] == {"x", "y"}


def test_proposal_and_gate_events_chain(spark):
    # Made-up proposals and mappings for the test.
    props = spark.createDataFrame(
        [("p1", "t", "a", "ta", 0.9), ("p2", "t", "b", None, 0.0)],
        "prompt_id string, source_table string, source_column string, target_column string, confidence double")
    maps = spark.createDataFrame(
        [("p1", "t", "a", "auto", False, None, None), ("p2", "t", "b", "pending", False, None, None),
         ("p3", "t", "c", "resolved", True, "override", "checked")],
        "prompt_id string, source_table string, source_column string, state string, human_reviewed boolean, "
        "review_decision string, override_note string")
    events = (audit.suggestion_entries(props, "run-x", 1).unionByName(audit.gate_entries(maps, "run-x", 2))
              .withColumn("event_time", F.lit("2025-01-01T00:00:00+00:00")))
    log = audit.append_entries(events)
    rows = sorted(log.collect(), key=lambda r: r.entry_id)
    assert [(r.node, r.status) for r in rows] == [
        ("propose", "ai_suggestion"), ("propose", "ai_suggestion"), ("review", "auto_approved"),
        ("review", "human_decision")]
    assert rows[0].detail == "t.a -> ta (confidence 0.90)"
    assert '"prompt_id":"p1"' in rows[0].payload
    assert all(r.ok for r in audit.verify_chains(log).collect())


def test_collation_merges_case_and_accents(spark):
    from portage.operators import profile

    # Made-up codes for the test.
    df = spark.createDataFrame([("A",), ("a",), (" A",), ("É",), ("e",), (None,)], "code string")
    exact = {r.value: r.value_count for r in profile.value_groups({"t": df}).collect()}
    assert exact == {"A": 1, "a": 1, " A": 1, "É": 1, "e": 1, None: 1}
    merged = sorted(r.value_count for r in profile.value_groups({"t": df}, "UNICODE_CI_AI").collect())
    assert merged == [1, 1, 2, 2]


def test_mapping_context_can_hide_sensitive_samples(spark, small):
    from portage.plans import review as review_plans

    shown = {(r.table_name, r.column_name): r.samples for r in review_plans.mapping_context(spark, small).collect()}
    hidden = {(r.table_name, r.column_name): r.samples
              for r in review_plans.mapping_context(spark, small, hide_sensitive_samples=True).collect()}
    assert shown[("prv_tbl", "prv_nm")] and hidden[("prv_tbl", "prv_nm")] == []
    assert hidden[("dept_master", "active_flg")] == shown[("dept_master", "active_flg")]


def test_rule_building_blocks(spark):
    from portage.functions import rules as rb
    from portage.operators import validation

    # Made-up codes and values for the test.
    df = spark.createDataFrame([(" d", "Y", "12", "P"), ("A ", "n", "x", "?"), (None, None, None, None)],
                               "st string, flag string, num string, pay string")
    out = df.select(
        rb.normalize_code("st").alias("code"), rb.normalize_text("st").alias("text"),
        rb.flag_to_boolean("flag").alias("strict"), rb.flag_to_boolean("flag", ignore_case=True).alias("loose"),
        rb.cast_column("num", "bigint").alias("n"), rb.cast_column("st", "string", max_length=1).alias("cut"),
        rb.decode_codes("pay", {"P": "PAID"}).alias("pay1"),
        rb.decode_codes("pay", {"P": "PAID"}, keep_unknown=True).alias("pay2"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("D", "d", True, True, 12, " ", "PAID", "PAID"),
        ("A", "A", None, False, None, "A", None, "?"),
        (None, None, None, None, None, None, None, None),
    ]
    lookup = spark.createDataFrame([("P", "PAID"), ("U", "UNPAID")], "code string, label string")
    decoded = {r.pay: r.status for r in rb.decode_with_table(df, "pay", lookup, "code", "label", "status").collect()}
    assert decoded == {"P": "PAID", "?": None, None: None}
    assert validation.expect_row_count(df, 1, 3).first().success
    assert not validation.expect_row_count(df, 1, 4).first().success
    assert validation.expect_not_null(df, "st").first().unexpected_count == 1
    assert validation.expect_unique(df.unionByName(df), "st").first().failures == 2
    parent = spark.createDataFrame([("P",)], "pay string")
    assert validation.expect_relationship(df, "pay", parent, "pay").first().failures == 1
