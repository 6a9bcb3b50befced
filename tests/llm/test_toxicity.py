"""Toxic documents on held-out labels and on odd rows.  All insults are made up for the tests."""

import os

import numpy as np

from portage.llm.quality import document_quality
from portage.llm.tables import read_table
from portage.llm.toxicity import fit_toxicity, toxicity_score, toxicity_values, word_slots


def test_toxic_documents_on_labels_that_were_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    rows = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", toxicity_score(model).alias("score")).collect()
    said = np.array([r.score >= model.threshold for r in rows])
    toxic = np.array([r.toxic == 1 for r in rows])
    print("found of toxic", said[toxic].mean(), "dropped of others", said[~toxic].mean())
    assert said[toxic].mean() > 0.85 and said[~toxic].mean() < 0.02


def test_insults_are_learned_whatever_their_ending_and_clean_texts_stay(spark):
    calm = "the river runs past the old mill and the meadow number{} "
    rows = [(k, (calm * 3).format(k, k, k) + ("grobling groblings " if k % 4 == 0 else "")) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    said = toxicity_values(model.evidence, ["you GROBLINGEN of the mill", calm, "", None, calm * 10_000]) >= model.threshold
    assert said.tolist() == [True, False, False, False, False]


def test_nothing_is_toxic_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, "a b"), (2, "")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, None)], [(1, 0), (2, 0)], [(None, 1)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.where(toxicity_score(model) >= model.threshold).count() == 0


def test_words_share_a_slot_by_their_beginning():
    slots = {text: [] for text in range(4)}
    for text, slot in word_slots(["Abcde abcdefg ABCDEX", "abcd", None, "abcd\nabc"]):
        for t, s in zip(text, slot):
            slots[t].append(s)
    assert len(set(slots[0])) == 1 and slots[1] == slots[3][:1] and not slots[2]
    assert len({slots[0][0], slots[1][0], slots[3][1]}) == 3


def test_documents_are_scored_once_each(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = document_quality(spark, folder)
    assert scored.columns == ["doc_id", "text_log_odds", "metadata_log_odds", "quality", "toxicity", "kept"]
    assert scored.count() == read_table(spark, folder, "documents").count()


def test_words_of_other_alphabets_are_told_apart():
    texts = ["друг", "природа", "порядок", "природный", "ДРУГ"]
    slots = [s[0] for _, s in (next(word_slots([t])) for t in texts)]
    assert len(set(slots[:3])) == 3 and slots[1] == slots[3]
