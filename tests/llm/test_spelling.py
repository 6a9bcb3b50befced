"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from portage.llm.spelling import grams_of, most_affected, near_words, spelling_variants
from portage.llm.tables import Workspace


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def misspelt(rng, word):
    k, letter = rng.randrange(len(word) + 1), rng.choice("abné")
    return rng.choice([word[:k] + letter + word[k:], word[:k] + word[k + 1:], word[:k] + letter + word[k + 1:]])


def vocabulary(rng, size):
    words = {"".join(rng.choice("abcné") for _ in range(rng.randrange(6, 12))) for _ in range(size)} | {"aaaaaa", "aaaaaaa", "banana", "ananas"}
    words |= {misspelt(rng, w) for w in sorted(words) for _ in range(2)}
    return sorted(w for w in words if len(w) >= 6)


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    counts = {w: rng.choice([3, 4, 5, 6, 9, 30, 40, 200]) for w in vocabulary(rng, 150)}
    texts = [w.replace("a", "A", 1) for w, n in counts.items() for _ in range(n)] + ["short", "ÉÉÉÉÉÉ"] * 9
    rng.shuffle(texts)
    docs = [(k, "1, ".join(texts[k::50]) + "_", "x") for k in range(50)] + [(None, None, ""), (1, "", "")]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(docs, "doc_id long, text string, word string")).collect()}
    words = {w: n for w, n in counts.items() if n >= 5} | {"ÉÉÉÉÉÉ": 9}
    assert {w: r.n for w, r in got.items()} == words
    form = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
        assert (got[w].n_near, got[w].form, got[w].form_n) == (len(near), form[w], words.get(form[w])), w
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        assert got[w].root == root
    assert sum(f is not None for f in form.values()) > 50


def test_frequent_grams_grow_and_no_pair_is_lost(spark):
    rng = random.Random(9)
    words = Counter(vocabulary(rng, 400))
    for frequent in (20, 150, 3000):  # from short grams to the longest
        table = spark.createDataFrame(list(words.items()), "word string, n long")
        got = {(r.word, r.other) for r in near_words(table, Workspace(spark, "words"), frequent=frequent).collect()}
        assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_grams_and_their_bound():
    grams = grams_of("banana", {"an": 9, "ana": 5}, 5)
    assert grams == ["ba", "anan", "na", "ana$", "na", "a$"]
    assert most_affected(grams) == 3


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
