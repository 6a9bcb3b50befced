"""Nodes on cycles, against reachability in plain Python."""

import random

from portage.operators.graph import cycle_members


def on_cycles(edges):
    out = set()
    for start in {a for a, _ in edges}:
        seen, todo = set(), [start]
        while todo:
            at = todo.pop()
            for b in (b for a, b in edges if a == at and b not in seen):
                seen.add(b)
                todo.append(b)
        out |= {start} & seen
    return out


def test_cycle_members(spark):
    # two cycles joined by a path (3 -> 4 -> 5), a tail on each side, and a random graph beside them
    edges = {(0, 1), (1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 5), (6, 7)}
    pick = random.Random(4)
    edges |= {(a, b) for a, b in ((pick.randrange(20, 50), pick.randrange(20, 50)) for _ in range(36)) if a != b}
    got = [r.node for r in cycle_members(spark, spark.createDataFrame(sorted(edges), "parent int, child int")).collect()]
    assert sorted(got) == sorted(on_cycles(edges)) and {1, 2, 3, 5, 6} < set(got) and 4 not in got


def test_no_cycle(spark):
    for rows in ([(1, 2), (2, 3), (1, 3)], []):
        assert cycle_members(spark, spark.createDataFrame(rows, "parent int, child int")).isEmpty()
