"""The whole corpus pipeline on a small folder of tables: each stage by what it did to its input."""

import os

import pytest

import corpus_pipeline
from portage.llm.secrets import REDACTED
from portage.llm.tables import read_table


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary")
def test_each_stage_decides_about_what_the_last_one_kept(spark, small, tmp_path):
    docs = read_table(spark, small, "documents")
    columns, kept = docs.columns, [docs]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept[-1], small).write.parquet(f"{tmp_path}/{k}")
        kept.append(spark.read.parquet(f"{tmp_path}/{k}"))
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in kept]
    assert all(d.columns == columns for d in kept[:-1]) and all(b <= a for a, b in zip(ids, ids[1:]))
    assert 0.5 * len(ids[0]) < len(ids[2]) < len(ids[1]) < len(ids[0])
    assert kept[2].select("text").distinct().count() == kept[2].count()  # no exact copies are left
    assert kept[3].count() == kept[2].count() and kept[3].where(f"contains(text, '{REDACTED}')").count() > 0
    packed = kept[-1].toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
    assert ids[-1] == ids[-2]
