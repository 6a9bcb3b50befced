"""Keys are found with few exact checks, and only in data that proves them."""

from portage.operators import keys


def _targets(spark):
    # Made-up tables: codes repeat, one row of "late" repeats, one child value has no parent.
    parent = spark.createDataFrame([(i, f"n{i % 7}", i if i < 999 else 998, " " if i == 5 else str(i)) for i in range(1000)],
                                   "unit_id int, name string, late int, label string")
    child = spark.createDataFrame([(i, i % 50, None) for i in range(400)], "visit_id int, unit_id int, note string")
    stray = spark.createDataFrame([(i, i if i < 299 else 5000) for i in range(300)], "bill_id int, unit_id long")
    empty = spark.createDataFrame([], "unit_id int, other_id int")
    return {"unit": parent, "visit": child, "bill": stray, "void": empty}


def test_sketches_rule_out_all_but_likely_keys(spark):
    parent = _targets(spark)["unit"]
    assert keys.possible_keys(parent, ["name", "label", "late", "unit_id"]) == ["late", "unit_id"]


def test_first_candidate_that_holds_is_the_key(spark):
    targets = _targets(spark)
    found = keys.discover_primary_keys(targets, {"unit": ["name", "late", "unit_id"], "visit": ["unit_id", "note"],
                                                 "bill": ["bill_id", "unit_id"], "void": ["unit_id"]})
    assert found == {"unit": "unit_id", "visit": None, "bill": "bill_id", "void": None}


def test_one_stray_value_defeats_a_reference(spark):
    targets = _targets(spark)
    found = {"unit": "unit_id", "visit": "visit_id", "bill": "bill_id", "void": None}
    assert keys.discover_foreign_keys(targets, found) == [("visit", "unit_id", "unit")]
    assert keys.discover_foreign_keys(targets, found, probe=300) == [("visit", "unit_id", "unit")]
    assert keys.discover_foreign_keys(targets, {"visit": "visit_id"}) == []
