"""The quality classifier on held-out labels, and on odd rows."""

import os

import numpy as np
import pytest

from portage.llm.quality import document_quality, features, fit_quality, good_documents, quality_score
from portage.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, score string, n_chars long"


def test_accuracy_on_labels_that_were_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = labels.where("doc_id % 3 = 0")
    model = fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    rows = docs.join(unseen, "doc_id").select("quality", quality_score(model).alias("score")).collect()
    good = np.array([r.quality for r in rows])
    said = np.array([r.score.quality >= 0.5 for r in rows])
    print("kept of good", said[good == 1].mean(), "dropped of bad", 1 - said[good == 0].mean(), len(rows))
    for view in ("text_log_odds", "metadata_log_odds"):
        x = np.array([r.score[view] + model.prior >= 0 for r in rows])
        print(view, x[good == 1].mean(), 1 - x[good == 0].mean())
    assert said[good == 1].mean() > 0.98 and said[good == 0].mean() < 0.2


def test_odd_rows_and_missing_labels(spark, tmp_path):
    rows = [(1, None, None, None, "", None), (1, "", "en", "a", "", 0), (None, "x" * 100_000, "en", "a", None, 100_000),
            (2, "plain words", "", "", "", -1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = document_quality(spark, str(tmp_path)).collect()
    assert len(got) == 4 and all(r.kept and r.quality == 0.5 for r in got)
    docs = read_table(spark, str(tmp_path), "documents")
    assert good_documents(spark, docs, str(tmp_path)).count() == 4
    assert good_documents(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_features_do_not_depend_on_neighbours():
    texts = ["one two two", None, "", "Ünï | code\n" * 40, "a"]
    together = features(texts, ["en"] * 5, [None] * 5, [11, None, 0, 480, 2**62])
    for k, text in enumerate(texts):
        alone = features([text], ["en"], [None], [[11, None, 0, 480, 2**62][k]])
        assert alone[0][0] == pytest.approx(together[0][k]) and alone[1][0] == pytest.approx(together[1][k])


def test_the_metadata_view_does_not_read_the_text():
    one, other = features(["some text", "!!! 123\n\n"], ["en", "en"], ["web", "web"], [90, 90])[1]
    assert (one == other).all()
