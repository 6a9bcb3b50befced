"""Repeated passages against a plain comparison of all word windows."""

import hashlib
import random

import numpy as np

from portage.llm.passages import without_repeated_passages
from portage.llm.word_windows import WindowHash, blocks, running_min, split_words

SCHEMA = "doc_id long, text string, w1 string, starts string"


def plain(rows, window):
    """{(doc_id, text): (words, removed, kept text)}"""
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            if i is not None:
                w = tuple(words[k:k + window])
                first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - window + 1) for j in range(window)
                if i is not None and first[tuple(words[k:k + window])] < i}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return out


def documents(window):
    rng = random.Random(2)
    shared = [[f"p{k}x{j}" for j in range(window + 7 * k)] for k in range(-1, 3)]
    rows = []
    for i in range(60):
        words = [f"é{rng.randrange(900)}" for _ in range(rng.choice([0, 3, window, 90]))]
        for passage in rng.sample(shared, rng.choice([0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((rng.randrange(1000), rng.choice([" ", "\n", " \t "]).join(words), "x", None))
    same = ["again"] * (3 * window)
    return rows + [(1, " ".join(same), "", ""), (2, " ".join(same[:-5]), "", ""), (3, None, "", ""), (4, "", "", ""),
                   rows[0], (rows[0][0], "other text", "", ""), (None, rows[5][1], "", ""), (None, None, None, None)]


def test_removal_matches_brute_force(spark):
    for window, bits in ((10, 16), (11, 4)):  # a sketch that is far too small must lose nothing either
        rows = documents(window)
        got = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window, bits).collect()
        order = lambda r: str(tuple(r))
        assert sorted(map(tuple, got), key=order) == sorted(plain(rows, window), key=order)
        assert sum(r.n_removed for r in got) > 100


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_and_windows_hash_by_content_alone():
    texts = ["  a bb\tccc", None, "", "bb ccc", "ccc a\x85b bb ccc "]
    (_, data, text_starts), = blocks(texts)
    starts, at, text = split_words(data, text_starts)
    assert text.tolist() == [0, 0, 0, 3, 3, 4, 4, 4, 4]
    family = WindowHash(1)
    words = family.words(data, starts, at)
    assert words[1] == words[3] == words[7] and words[2] == words[4] == words[5] == words[8]
    assert len(set(words.tolist())) == 4
    pairs = family.windows(words, 2)
    assert pairs[1] == pairs[3] == pairs[7] and len(set(pairs.tolist())) == 6
    assert hashlib.sha256(words.tobytes()).digest() == hashlib.sha256(WindowHash(1).words(data, starts, at)).digest()


def test_running_min():
    x = np.random.default_rng(0).integers(0, 99, 200)
    for length in (1, 2, 5, 26):
        assert running_min(x, length).tolist() == [min(x[k:k + length]) for k in range(201 - length)]
