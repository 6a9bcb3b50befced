"""Toxic documents, told by the words that labelled toxic documents prefer.

A word counts by its first letters, so that its inflected forms count together.
Each labelled document has one vote, spread evenly over its words.  A
beginning whose share among toxic documents clearly exceeds that among the
others is evidence, and a document's toxicity is the mean evidence of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portage.llm.word_windows import blocks, mixed, split_words

BEGINNING = 5  # characters of a word that count
SLOT_BITS = 18  # beginnings are told apart by a hash of this many bits
SMALL_SHARE = 3e-5  # added to both shares, so that rare words are no evidence
MARGIN = 1.5  # log-ratio of the shares from which a beginning is evidence
STEP = 5e-4  # toxicity is compared in steps of this size
STEPS = 2000
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


@dataclass
class Toxicity:
    """Evidence of each beginning, and the toxicity from which a document is toxic."""

    evidence: np.ndarray | None = None
    threshold: float = np.inf


def word_slots(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, slot of the beginning) of every word, in blocks of whole texts."""
    for first, data, text_starts in blocks(texts):
        starts, at, text = split_words(data, text_starts)
        key, letters, open_ = np.zeros(len(starts), np.uint64), np.zeros(len(starts), int), np.ones(len(starts), bool)
        for k in range(4 * BEGINNING if (data > 127).any() else BEGINNING):  # a character has one to four bytes
            place = np.minimum(starts + k, len(data) - 1)
            byte = data[place]
            letters += (byte & 0xC0) != 0x80
            open_ &= (at[place] == k) & (starts + k < len(data)) & (letters <= BEGINNING)
            key = np.where(open_, key * BASE + LOWER[byte], key)
        yield first + text, (mixed(key) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def toxicity_values(evidence: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """Mean evidence of each text's words; zero for a text without words."""
    total, words = np.zeros(len(texts)), np.zeros(len(texts))
    for text, slots in word_slots(texts):
        total += np.bincount(text, evidence[slots], len(texts))
        words += np.bincount(text, minlength=len(texts))
    return total / np.maximum(words, 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, cost: float = 10.0, most: int = 50_000) -> Toxicity:
    """Learns from ``docs`` with ``labels`` (doc_id, toxic 0 or 1).

    It learns from at most ``most`` labelled ids, those with the least hashes,
    so that the labels can go to the texts and no text is shuffled.

    The threshold is set on a fifth of the labelled documents, picked by a
    hash of the id, which the evidence does not come from.  There, dropping a
    share of the clean documents weighs ``cost`` times as much as keeping that
    share of the toxic ones.  Without labels of both kinds nothing is toxic.
    What reaches the driver has a fixed size: a row for each slot and step.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 << SLOT_BITS))
        documents = np.zeros(2)
        for rows in batches:
            toxic = (rows["toxic"].to_numpy() > 0).astype(int)
            documents += np.bincount(toxic, minlength=2)
            for text, slots in word_slots(rows["text"].tolist()):
                vote = 1 / np.maximum(np.bincount(text, minlength=len(rows)), 1)[text]
                for kind in (0, 1):
                    some = toxic[text] == kind
                    total[kind] += np.bincount(slots[some], vote[some], 1 << SLOT_BITS)
        used = np.flatnonzero(total.any(axis=0))
        yield pd.DataFrame({"slot": np.r_[-1, used], "clean": np.r_[documents[0], total[0, used]],
                            "toxic": np.r_[documents[1], total[1, used]]})

    found = known.where(~held_out).mapInPandas(votes, "slot long, clean double, toxic double")
    found = found.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    documents, found = found[found["slot"] < 0], found[found["slot"] >= 0]
    n_clean, n_toxic = documents["clean"].sum(), documents["toxic"].sum()
    if not n_clean or not n_toxic:
        return Toxicity()
    evidence = np.zeros(1 << SLOT_BITS)
    ratio = np.log((found["toxic"] / n_toxic + SMALL_SHARE) / (found["clean"] / n_clean + SMALL_SHARE))
    evidence[found["slot"]] = np.maximum(ratio - MARGIN, 0)

    step = F.least(F.floor(toxicity_score(Toxicity(evidence)) / STEP), F.lit(STEPS - 1)).cast("int")
    counts = np.zeros((2, STEPS))
    for r in known.where(held_out).groupBy(step.alias("step"), (F.col("toxic") > 0).alias("toxic")).count().collect():
        counts[int(r["toxic"]), r["step"]] = r["count"]
    if not counts.sum(axis=1).all():
        return Toxicity()
    clean, toxic = (c[::-1].cumsum()[::-1] / c.sum() for c in counts)  # shares at or above each step
    gain = (toxic - cost * clean)[1:]
    if gain.max() <= 0:
        return Toxicity()
    best = np.flatnonzero(gain == gain.max())
    return Toxicity(evidence, (1 + (best[0] + best[-1]) / 2) * STEP)


def toxicity_score(model: Toxicity) -> Column:
    """The toxicity of each row's ``text``; zero where nothing was learned."""
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        if model.evidence is None:
            return pd.Series(0.0, index=text.index)
        return pd.Series(toxicity_values(model.evidence, text.tolist()), index=text.index)

    return score("text")
