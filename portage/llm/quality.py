"""Document quality by co-training two views.

One classifier reads a document's text (hashed character sequences, lines and
kinds of characters), the other only its metadata (language, source and stated
length).  Both start from labelled documents.  In each round, documents
that one view is sure of become training examples for the other.  At the end
both views are calibrated on labelled documents that neither was trained on,
and their evidence is added up.

The classifiers are linear discriminants.  Their fit needs only sums over
documents, which Spark adds up, so every labelled and every confidently
pseudo-labelled document counts and nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table
from portage.llm.toxicity import fit_toxicity, toxicity_score
from portage.llm.word_windows import WindowHash, blocks, split_words

GRAMS, LAYOUT = 256, 16
TEXT_FEATURES = GRAMS + LAYOUT
LANGUAGES, SOURCES, LENGTHS = 8, 16, 16
META_FEATURES = LENGTHS + LANGUAGES + SOURCES
WORD_COUNT = GRAMS + 10  # place of the logarithm of the number of words in the text view
FEW_WORDS = 40  # at this length evidence counts half
ROWS_AT_ONCE = 64  # matrix rows that are summed as one group
RIDGE = 1e-4
VIEWS = ("text", "meta")
FIT, HELD_OUT, BORROWED = 0, 1, 2
WORDS = WindowHash(3)

#: Kinds of bytes: other, lower case, upper case, digit, space, line end, stop or comma, symbol, beyond ASCII.
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?'\"-",
                                b"!#$%&()*+/<=>@[\\]^_`{|}~", range(128, 256)), 1):
    KIND[list(_bytes)] = _kind
KINDS = 9


def _slot(value: object, slots: int) -> int:
    """A fixed slot for a name; slot 0 is for null."""
    if value is None or value != value:
        return 0
    return 1 + sum((k + 1) * b for k, b in enumerate(str(value).encode())) % (slots - 1)


def features(texts: list[str | None], languages, sources, lengths) -> tuple[np.ndarray, np.ndarray]:
    """Both views of each document: its whole text, and its metadata.  A null text is empty."""
    text_view = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    meta_view = np.zeros((len(texts), META_FEATURES), np.float32)
    for first, data, text_starts in blocks(texts):
        n = len(text_starts)
        size = np.diff(np.r_[text_starts, len(data)])
        of = np.repeat(np.arange(n), size)
        count = lambda where, per, slots: np.bincount(of[where] * slots + per, minlength=n * slots).reshape(n, slots)
        if len(data) > 2:
            wide = data.astype(np.uint32)
            grams = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
            inside = np.flatnonzero(of[:-2] == of[2:])
            counts = count(inside, (grams >> np.uint32(24)).astype(np.int64)[inside], GRAMS)
            text_view[first:first + n, :GRAMS] = np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])
        starts, at, text = split_words(data, text_starts)
        words = WORDS.words(data, starts, at)
        same = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        n_words = np.bincount(text, minlength=n)
        kinds = count(slice(None), KIND[data], KINDS)
        share = kinds / np.maximum(size, 1)[:, None]
        lines = kinds[:, 5] + 1
        text_view[first:first + n, GRAMS:] = np.column_stack([
            np.sqrt(share), np.log1p(size) / 10, np.log1p(n_words) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10,
            np.bincount(text[1:][same], minlength=n) / np.maximum(n_words, 1),
            np.log1p(size / np.maximum(n_words, 1)) / 5, n_words == 0])
    rows = np.arange(len(texts))
    meta_view[rows, np.minimum(np.log2(1 + np.maximum(np.nan_to_num(np.asarray(lengths, float)), 0)), LENGTHS - 1).astype(int)] = 1
    meta_view[rows, LENGTHS + np.array([_slot(v, LANGUAGES) for v in languages], int)] = 1
    meta_view[rows, LENGTHS + LANGUAGES + np.array([_slot(v, SOURCES) for v in sources], int)] = 1
    return text_view, meta_view


@dataclass
class View:
    """A direction, and what a step along it says about the odds of good quality."""

    direction: np.ndarray
    middle: float = 0.0
    slope: float = 0.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * (rows @ self.direction - self.middle), -12, 12)


@dataclass
class Model:
    """``views`` is empty when the labels do not hold both classes."""

    prior: float = 0.0
    views: dict[str, View] = field(default_factory=dict)

    def log_odds(self, rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Evidence of both views.  A few words say little, so it grows with their number."""
        words = np.expm1(10 * rows["text"][:, WORD_COUNT].astype(float))
        return {v: self.views[v].log_odds(rows[v]) * words / (words + FEW_WORDS) for v in VIEWS}


def _sums(rows: np.ndarray) -> np.ndarray:
    """Count, sums and products of feature rows, as one symmetric matrix."""
    rows = np.column_stack([np.ones(len(rows), np.float32), rows])
    return (rows.T @ rows).astype(np.float64)


def training_sums(table: DataFrame, model: Model | None, sure: float) -> dict[tuple, np.ndarray]:
    """{(view, role, class): sums} over labelled rows and those that the other view is sure of."""
    width = {"text": TEXT_FEATURES, "meta": META_FEATURES}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            rows = {v: np.frombuffer(b"".join(batch[v]), np.float16).reshape(len(batch), width[v]).astype(np.float32)
                    for v in VIEWS}
            label, role = batch["quality"].fillna(-1).to_numpy(int), batch["role"].to_numpy(int)
            odds = model.log_odds(rows) if model else None
            for view, other in zip(VIEWS, VIEWS[::-1]):
                for good in (0, 1):
                    said = np.zeros(len(batch), bool) if odds is None else (
                        (odds[other] >= sure) if good else (odds[other] <= -sure))
                    for r in (FIT, HELD_OUT, BORROWED):
                        some = (label < 0) & said if r == BORROWED else (label == good) & (role == r)
                        if some.any():
                            key = (view, r, good)
                            total[key] = total.get(key, 0) + _sums(rows[view][some])
        for (view, r, good), sums in total.items():
            for k in range(0, len(sums), ROWS_AT_ONCE):
                yield pd.DataFrame({"view": [view], "role": [r], "good": [good], "part": [k],
                                    "sums": [sums[k:k + ROWS_AT_ONCE].tobytes()]})

    def merge(keys: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(s, np.float64) for batch in batches for s in batch["sums"])
        yield pd.DataFrame([(*keys, total.tobytes())], columns=["view", "role", "good", "part", "sums"])

    schema = "view string, role int, good int, part int, sums binary"
    merged = table.mapInPandas(add, schema).groupBy("view", "role", "good", "part").applyInPandas(merge, schema)
    out: dict[tuple, np.ndarray] = {}
    for r in sorted(merged.collect(), key=lambda r: r.part):  # at most a few hundred matrix parts
        rows = np.frombuffer(r.sums, np.float64).reshape(-1, width[r.view] + 1)
        key = (r.view, r.role, r.good)
        out[key] = np.vstack([out[key], rows]) if key in out else rows
    return out


def _direction(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The linear discriminant between two classes of equal weight."""
    means, spread = [], 0
    for sums in (bad, good):
        mean = sums[0, 1:] / sums[0, 0]
        means.append(mean)
        spread = spread + sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    return np.linalg.solve(spread + RIDGE * np.eye(len(means[0])), means[1] - means[0])


def _calibrated(direction: np.ndarray, bad: np.ndarray, good: np.ndarray) -> View:
    """Odds from where the two classes lie along the direction."""
    at, spread = [], 0.0
    for sums in (bad, good):
        mean = sums[0, 1:] / sums[0, 0] @ direction
        at.append(mean)
        spread += max(direction @ (sums[1:, 1:] / sums[0, 0]) @ direction - mean**2, 1e-9) / 2
    return View(direction, (at[0] + at[1]) / 2, max(at[1] - at[0], 0.0) / spread)


def _lent(sums: dict[tuple, np.ndarray], view: str, good: int, trust: float) -> np.ndarray:
    """Sums over labelled documents, and those from the other view at no more than ``trust`` times their weight."""
    own, lent = sums[view, FIT, good], sums.get((view, BORROWED, good))
    return own if lent is None else own + lent * min(1.0, trust * own[0, 0] / lent[0, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 6.0, trust: float = 0.2) -> Model:
    """Co-trains both views on ``docs`` with ``labels`` (doc_id, quality 0 or 1).

    A fifth of the labelled documents, picked by a hash of the id, is held out
    for calibration.  ``sure`` is the log-odds from which a view labels a
    document for the other, and ``trust`` the weight of all such documents
    against the labelled ones.  Of several labels for one id the highest counts.
    """
    work = Workspace(docs.sparkSession, "quality")

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text, meta = features(rows["text"].tolist(), rows["lang"], rows["source"], rows["n_chars"])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text": [x.tobytes() for x in text.astype(np.float16)],
                                "meta": [x.tobytes() for x in meta.astype(np.float16)]})

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source", "n_chars").mapInPandas(
        views, "doc_id long, text binary, meta binary").join(known, "doc_id", "left")
    role = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, HELD_OUT).otherwise(FIT)
    table = work.keep(table.select("text", "meta", "quality", role.alias("role")), "views")
    model, first = None, None
    for _ in range(rounds + 1):
        sums = training_sums(table, model, sure)
        first = first or sums
        if any((v, FIT, c) not in first for v in VIEWS for c in (0, 1)):
            return Model()
        fitted = {}
        for v in VIEWS:
            held = [first.get((v, HELD_OUT, c), first[v, FIT, c]) for c in (0, 1)]
            fitted[v] = _calibrated(_direction(*(_lent(sums, v, c, trust) for c in (0, 1))), *held)
        n = [first["text", FIT, c][0, 0] for c in (0, 1)]
        model = Model(float(np.log(n[1] / n[0])), fitted)
    return model


def quality_score(model: Model) -> Column:
    """A struct for each row of documents: text and metadata log-odds, and the joint probability of good quality."""
    @F.pandas_udf("text_log_odds double, metadata_log_odds double, quality double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        if not model.views:
            return pd.DataFrame({"text_log_odds": 0.0, "metadata_log_odds": 0.0, "quality": 0.5}, index=text.index)
        odds = model.log_odds(dict(zip(VIEWS, features(text.tolist(), lang, source, n_chars))))
        return pd.DataFrame({"text_log_odds": odds["text"], "metadata_log_odds": odds["meta"],
                             "quality": 1 / (1 + np.exp(-(odds["text"] + odds["meta"] + model.prior)))})

    return score("text", "lang", "source", "n_chars")


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document with the evidence of both views, its quality and toxicity, and whether it is kept.

    A document is kept when its quality reaches ``threshold`` and it is not
    toxic.  Without labels of both classes nothing is known: quality is 0.5,
    toxicity is 0 and all documents are kept.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    toxic = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", quality_score(fit_quality(docs, labels)).alias("score"),
                         toxicity_score(toxic).alias("toxicity"))
    kept = (F.col("score.quality") >= threshold) & (F.col("toxicity") < toxic.threshold)
    return scored.select("doc_id", "score.*", "toxicity", kept.alias("kept"))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality reaches ``threshold`` and that are not toxic, unchanged."""
    labels = read_table(spark, base_dir, "labels")
    toxic = fit_toxicity(docs, labels)
    good = quality_score(fit_quality(docs, labels))["quality"] >= threshold
    return docs.where(good & (toxicity_score(toxic) < toxic.threshold))
