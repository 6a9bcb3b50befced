"""SimHash near-duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from portage.llm.components import connected_components
from portage.llm.simhash import near_duplicates, one_of_each_group, spanning_pairs
from portage.llm.tables import Workspace

SCHEMA = "doc_id long, text string, key string, component_id string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def documents():
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 2, 40, 300]))]
        for copy in range(8):
            edited = list(words)
            if copy > 3:
                edited[rng.randrange(len(edited))] = f"E{copy}"
            rows.append((len(rows) * 3 % 97, "  ".join(edited), "k", None))
    return rows + [(200, None, None, "x"), (201, "", None, "x"), (202, " \t\n", None, "x"), (200, None, None, "x")]


def test_groups_match_brute_force(spark):
    rows = documents()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = smallest_reachable(prints, links)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.fingerprint & (1 << 64) - 1 == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    assert len(set(expected.values())) < len(prints) > 20


def test_bit_planes_find_every_group_within_the_radius():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 9, 700).astype(np.uint64)
    key = np.sort(rng.integers(0, 5, 700))
    links = [p for i, j in spanning_pairs(key, prints, 1, list(range(9))) for p in zip(i, j)]
    near = [(i, j) for i in range(700) for j in range(i + 1, 700)
            if key[i] == key[j] and int(prints[i] ^ prints[j]).bit_count() <= 1]
    assert set(links) <= set(near) and len(links) < len(near)
    assert smallest_reachable(range(700), links) == smallest_reachable(range(700), near)


def test_one_row_of_each_group_stays(spark):
    rows = documents() + [(None, "alone here with null id", "k", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {r.component_id for r in near_duplicates(docs.where("doc_id is not null")).collect()}
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chains_reach_the_smallest_node(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(50, 51), (51, 52), (60, 60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert dict(map(tuple, got.collect())) == {**{n: 0 for n in range(40)}, 50: 50, 51: 50, 52: 50}
