"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of the tables) and returns what the
next one reads.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portage.llm import mixing, packing, quality, secrets, simhash
from portage.llm.tables import Workspace, read_table

STAGES = [
    ("quality classifier", quality.good_documents),
    ("near-duplicates", simhash.one_of_each_group),
    ("secrets", secrets.without_secrets),
    ("source mix", mixing.curriculum),
    ("packing", packing.packed_curriculum),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, base_dir), f"stage-{k}")
    return docs
