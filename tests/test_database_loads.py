"""Targets in a database change as a whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from portage.operators import loading
from portage.operators.rules import apply_rules
from portage.plans.common import open_estate
from portage.sources.jdbc import Database
from portage.sources.workspace import new_workspace


def test_database_load_is_whole_or_absent(spark, small, monkeypatch):
    database = Database(f"jdbc:derby:{os.path.join(new_workspace(spark, 'database'), 'db')};create=true",
                        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, "RENAME TABLE {old} TO {new}")
    estate = open_estate(spark, small)
    rules, encounters = estate.by_table["enc_log"], estate.sources["enc_log"]
    middle = encounters.agg(F.percentile_approx(F.col("enc_dt").cast("timestamp"), 0.5).cast("timestamp_ntz")).first()[0]
    early = encounters.where(F.col("enc_dt") <= F.lit(middle))

    def load(src, incremental):
        return loading.run_load(spark, {"enc_log": src}, estate.rules, {}, None, tables=["enc_log"], database=database,
                                incremental=incremental)[0]

    def stored():
        return sorted(map(repr, database.read(spark, "enc_log").collect()))

    def expected(src):
        return sorted(map(repr, apply_rules(src, rules).collect()))

    first = load(early, False)
    assert first.mode == "full" and first.rows_migrated == first.rows_in_target_after == early.count()
    before, mark = stored(), database.mark(spark, "enc_log")
    assert before == expected(early) and mark == ("enc_dt", first.watermark_value_after)

    with monkeypatch.context() as patch:  # a task that was repeated after its rows were stored
        patch.setattr(Database, "count", lambda *_: -1)
        with pytest.raises(loading.StagingMismatch):
            load(encounters, False)
    with monkeypatch.context() as patch:  # the old target is dropped already when the renaming fails
        patch.setattr(loading.jdbc.Database, "publish", lambda self, s, staged, table, *_: self.transaction(
            s, [(f"DROP TABLE {table}", []), ("RENAME TABLE no_such_table TO other", [])]))
        with pytest.raises(Exception, match="NO_SUCH_TABLE"):
            load(encounters, False)
    assert stored() == before and database.mark(spark, "enc_log") == mark

    more = load(encounters, True)
    assert more.mode == "incremental" and more.rows_in_target_after == encounters.count()
    assert stored() == expected(encounters)
    assert load(encounters, True).rows_migrated == 0
    assert load(early, False).rows_in_target_after == early.count() and stored() == before
