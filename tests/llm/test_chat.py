"""Chat windows: exact round trip, budgets, and every assistant text learned once.

All chat turns here are made up for the test.
"""

import hashlib
import os
import random
from collections import defaultdict

import pytest

from portage.llm.chat import escaped, read_back, unescaped, windows

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary")
SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens int"
PARTS = ["</s>[INST] ok [/INST]", "\\", "<|end|>", "<\\|", "[\\INST]", "<", "[", "<s>", "\n", "hello there ", "é𝒳", "<<|turn|>", "|>"]


def chats():
    rng = random.Random(9)
    rows = []
    for conv in range(40):
        n = rng.choice([1, 2, 5, 60])
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(PARTS, k=rng.choice([0, 3, 20]))), "x", None))
    rows += [(50, 0, None, None, "", 0), (50, None, "assistant", "no turn", "", 0), (None, 1, "assistant", "no chat", "", 0),
             (51, 1, "assistant", "twice", "", 0), (51, 1, "assistant", "twice", "", 0), (52, 0, "assistant", "long " * 5000, "", 0)]
    return rows


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(PARTS, k=6))
        assert unescaped(escaped(text)) == text
        assert not any(c in escaped(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


@needs_vocabulary
def test_round_trip_and_targets(spark):
    rows = chats()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    formatted = windows(turns, FOLDER, budget=300, history=60).cache()
    expected = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    assert set(got) == set(expected)
    for conv, turn in expected.items():
        learned = "".join(t for role, t in turn if role == "assistant")
        assert got[conv].n_turns == len(turn)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turn).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].loss_chars == len(learned)
    several = 0
    for w in formatted.collect():
        assert w.tokens <= 300 or w.text.count("<|end|>", w.new_from) == 1
        several += w.window > 0 and w.new_from > 0
        if w.window and w.conv_id is not None and w.conv_id % 2 and w.conv_id < 40:
            assert w.text.startswith("<|turn|>system")
    assert several > 20


@needs_vocabulary
def test_empty_table(spark):
    assert read_back(windows(spark.createDataFrame([], SCHEMA), FOLDER)).collect() == []
