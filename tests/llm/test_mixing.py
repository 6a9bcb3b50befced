"""Targets against repeated resharing, and what the mix takes of each source."""

import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from portage.llm.mixing import curriculum, document_sizes, mix_sizes, mixed_documents, moment, source_targets, source_weights

SCHEMA = "doc_id long, text string, source string, size string, target string"


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8")) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        given = {s: left * weight[s] / total for s in free}
        left = 0.0
        for s, words in given.items():
            target[s] += words
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def documents():
    rng = random.Random(4)
    rows = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "a", "b", "Z", "é", None, "tiny" if i % 9 == 0 else "c"])
        rows.append((i, " ".join(["w"] * rng.choice([0, 1, 7, 60, 900 if i % 50 == 0 else 30])), source, "x", None))
    return rows + [(7, rows[7][1], rows[7][2], "x", None), (None, "a b", "a", None, None), (900, None, "only empty", "", "")]


def test_targets_and_taken_words(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(6)
    got = mix_sizes(document_sizes(docs)).collect()
    assert len(got) == 403
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    expected = reshared(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mix_sizes(document_sizes(docs.repartition(3))).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_targets_of_many_sources(spark):
    rng = random.Random(1)
    for count in (1, 2, 20, 90):
        sizes = {f"s{k}": rng.choice([0, 5, 1000, 1100, 90_000 if k == 7 else 900]) for k in range(count)}
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(source_weights(table)).collect()}
        assert got == pytest.approx(reshared(sizes), abs=1e-3)


def test_curriculum_holds_the_words_taken(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    words = lambda df: {r.source: r.n for r in document_sizes(df).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    mixed = curriculum(spark, docs, "")
    assert mixed.columns == docs.columns
    target = reshared(words(docs))
    for source, n in words(mixed).items():
        assert abs(n - target[source]) <= 60  # rows that repeat an id may round up


def test_documents_come_in_training_order(spark, tmp_path):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    positions = [r.position for r in mixed_documents(spark, str(tmp_path)).collect() if r.position is not None]
    assert len(positions) > 300 and positions == sorted(positions)


def test_positions_invert_the_schedule(spark):
    rows = [(s, t / 10, t / 10 + s * (t / 10 - t * t / 100)) for s in (-0.5, 0.0, 0.5) for t in range(11)]
    got = spark.createDataFrame(rows, "slope double, t double, share double").select(
        "t", moment(F.col("share"), F.col("slope")).alias("found")).collect()
    assert all(r.found == pytest.approx(r.t) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sizes(document_sizes(docs)).collect() == [] and curriculum(spark, docs, "").collect() == []
