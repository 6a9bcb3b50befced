"""Shards of equal bytes: every group whole, slots without gaps, and sums close to the best possible."""

import random
import zlib
from collections import defaultdict

import numpy as np

from portage.llm import sharding
from portage.llm.sharding import balance, place, plan_shards, sharded_documents, write_shards

SCHEMA = "doc_id long, text string, shard string, size int, slot int"


def sample():
    rng = random.Random(4)
    texts = [None, "", "é" * 50] + ["w" * rng.randrange(1, 900) + str(k) for k in range(900)]
    texts += ["hot " * 60] * 700  # copies that hold about a third of all bytes
    return [(k, t, "x", 1, None) for k, t in enumerate(texts)] + [(5, texts[5], "x", 1, None), (None, "no id", "", 0, 0)]


def test_shards_are_balanced_and_keep_groups_whole(spark, tmp_path):
    rows = sample()
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = sharded_documents(spark, folder).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    shards, groups = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r)
        groups[r.text_crc32].add(r.shard)
    assert sorted(shards) == list(range(8)) and all(len(g) == 1 for g in groups.values())
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    hot = zlib.crc32(("hot " * 60).encode())
    others = [sum(r.size for r in part) for part in shards.values() if all(r.text_crc32 != hot for r in part)]
    assert len(others) == 7 and max(others) - min(others) < max(others) / 1000
    assert len([r for part in shards.values() for r in part if {q.text_crc32 for q in part} == {hot}]) == 700


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame(sample(), SCHEMA)
    write_shards(docs, f"{tmp_path}/out", 3)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(str, back.select("doc_id", "text", "size").collect())) == sorted(
        map(str, docs.select("doc_id", "text", "size").collect()))
    assert back.select("shard").distinct().count() == 3


def test_bundles_of_small_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUNDLES", 64)
    rows = spark.range(5000).selectExpr("xxhash64(id % 4000) group_id", "10 + id % 7 size", "xxhash64(id) place", "id")
    got = place(rows, plan_shards(rows, 4)).groupBy("shard").agg({"size": "sum"}).toPandas().iloc[:, 1]
    assert len(got) == 4 and got.max() - got.min() < 0.02 * got.sum()


def test_differencing_beats_greedy_placement():
    sizes = np.random.default_rng(2).integers(1, 10**6, 300)
    spread = np.ptp(np.bincount(balance(sizes, 8), sizes, 8))
    greedy = np.zeros(8)
    for size in np.sort(sizes)[::-1]:
        greedy[greedy.argmin()] += size
    assert spread < np.ptp(greedy) / 10
    assert balance(np.zeros(0, int), 8).size == 0 and set(balance(np.array([3, 4]), 1)) == {0}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sharded_documents(spark, str(tmp_path)).collect() == []
