"""Spelling variants of words, found by an index of grams of variable length.

A dictionary of frequent grams decides how long the gram at each place of a
word is: it grows until it is rare.  One edit changes only the grams that hold
the edited place.  So two words at one edit share one of the few rarest grams of
each, and only the lists of those are merged.  Candidates are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portage.llm.tables import Workspace

LETTERS = "A-Za-zÀ-ÿ"
END = "$"  # stands behind the last letter, and is none itself
SHORTEST_GRAM = 2
FREQUENT = 20_000  # a frequent gram holds more than one in so many of all places
LIST_ROWS = 20_000  # a longer list of words is split


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, letters: int = 6, occurrences: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, A to Z in lower case, with their number in all documents."""
    word = re.compile(f"[{LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = Counter()
            for text in rows["text"].dropna():
                found.update(word.findall(lower_ascii(text)))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def frequent_grams(words: DataFrame, longest: int, frequent: int = FREQUENT) -> dict[str, int]:
    """Grams in more than one in ``frequent`` of all places of words, with their number.

    There are fewer than ``frequent`` of each length, whatever the number of words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = Counter()
            for word in rows["word"] + END:
                for q in range(SHORTEST_GRAM, longest + 1):
                    found.update(word[p:p + q] for p in range(len(word) - q + 1))
            yield pd.DataFrame({"gram": list(found), "n": list(found.values())})

    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in counts.where(F.col("n") > places / frequent).collect()}


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each place: the shortest one there that is not frequent, or as long as is allowed."""
    text, out = word + END, []
    for p in range(len(word)):
        q = SHORTEST_GRAM
        while q < longest and p + q < len(text) and text[p:p + q] in frequent:
            q += 1
        out.append(text[p:p + q])
    return out


def most_affected(grams: list[str]) -> int:
    """The most grams that one inserted, deleted or replaced letter can change."""
    ends = [p + len(gram) for p, gram in enumerate(grams)]
    return max(sum(ends[p] > place for p in range(place + 1)) for place in range(len(grams)))


def rarest_grams(grams: list[str], frequent: dict[str, int]) -> list[tuple[str, int]]:
    """(gram, place) of the rarest grams, one more than an edit can change, and of their repeats.

    All words sort grams alike.  The first gram in that order that two words
    at one edit have in common is therefore among these in both.
    """
    order = sorted(zip(grams, range(len(grams))), key=lambda g: (frequent.get(g[0], 0), g))
    last = order[min(most_affected(grams), len(order) - 1)][0]
    return order[:max(k for k, (gram, _) in enumerate(order) if gram == last) + 1]


def near_words(words: DataFrame, work: Workspace, letters: int = 6, frequent: int = FREQUENT) -> DataFrame:
    """(word, n, other, other_n): all ordered pairs of ``words`` (word, n) that differ by exactly one edit.

    Words have at least ``letters`` letters, and grams at most one fewer, so
    that an edit always leaves a gram.  A list holds the words with one gram
    at one place and of one length.  A word looks into the list of its own
    length and into those where a longer word has the gram.
    """
    longest = letters - 1
    known = frequent_grams(words, longest, frequent)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [(word, n, gram, place, 1 + known.get(gram, 0) // LIST_ROWS) for word, n in zip(rows["word"], rows["n"])
                   for gram, place in rarest_grams(grams_of(word, known, longest), known)]
            yield pd.DataFrame(out, columns=["word", "n", "gram", "place", "parts"])

    lists = work.keep(words.select("word", "n").mapInPandas(index, "word string, n long, gram string, place int, parts int"), "lists")
    key = ["gram", "place", "letters", "part"]
    stored = lists.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "gram", "place", F.length("word").alias("letters"),
                          F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"))
    wanted = F.array(*(F.struct((F.col("place") + move).alias("place"), (F.length("word") + more).alias("letters"))
                       for move, more in ((0, 0), (0, 1), (1, 1))))
    asking = lists.select("word", "n", "gram", "parts", F.explode(wanted).alias("at")).select(
        "word", "n", "gram", "at.*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = asking.join(stored, key).where(once & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "other_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) from ``forms`` (word, form): where following forms ends.  Each round doubles the steps taken."""
    roots, turn = work.keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0"), 0
    while roots.where("moved").take(1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        roots = work.keep(roots.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (text, ...).

    Words have at least ``letters`` letters and ``occurrences``.  A word's form is
    the most frequent word at one edit from it (the first in code-point order
    among equals) if that is at least ``ratio`` times as frequent, else null.
    ``root`` is where following forms ends.  Null and empty texts have no words.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.keep(count_words(docs, letters, occurrences), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words, work, letters).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = work.keep(near.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"),
                                 F.when(is_form, -F.col("best.less")).alias("form_n")), "near")
    roots = last_forms(near.where("form is not null"), work)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
