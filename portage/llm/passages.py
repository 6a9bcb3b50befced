"""Removal of word passages that an earlier document already holds.

A window is a run of ``window`` words.  Counting every window of a corpus
exactly would shuffle several times the corpus.  So each task first counts
into a count-min sketch, and the sketches are merged.  A sketch can count too
high but never too low, so windows whose estimate is one are unique for sure.
Only the others are grouped exactly.

Neighbouring windows overlap almost wholly, and so one count serves several of
them: a window is counted by the least hash among its runs of half as many
words.  Equal windows have equal least runs, so the estimate of a run is also
an upper bound for each window that it stands for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table
from portage.llm.word_windows import WindowHash, blocks, running_min, split_words

SKETCH_ROWS = 2
SKETCH_BITS = 26  # cells in a row of the sketch, as a power of two
SEGMENT_BITS = 20  # cells that are merged at a time
MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _cells(marks: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((marks * MIXERS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def _windows(texts: list[str | None], window: int, seeds: tuple[int, ...]) -> Iterator[tuple]:
    """(text of each window, its first word in that text, the mark that counts it, a hash for each seed)."""
    families = [WindowHash(s) for s in seeds]
    part = (window + 1) // 2
    for first, data, text_starts in blocks(texts):
        starts, at, text = split_words(data, text_starts)
        n = len(starts) - window + 1
        if n <= 0:
            continue
        whole = np.flatnonzero(text[:n] == text[window - 1:])
        words = [f.words(data, starts, at) for f in families]
        marks = running_min(families[0].windows(words[0], part), window - part + 1)[whole]
        position = whole - np.searchsorted(text, text[whole])
        yield (first + text[whole], position, marks,
               [lambda some, f=f, w=w: f.windows(w, window)[whole[some]] for f, w in zip(families, words)])


def repeated_cells(docs: DataFrame, window: int, bits: int = SKETCH_BITS) -> list[np.ndarray]:
    """For each sketch row, a bit for every cell that was counted twice or more.

    Every task fills a sketch of saturating counters (none, one, more), and
    the segments of all sketches are added up in Spark.  The result's size is
    fixed by ``bits``: two rows of 8 MB at the default, whatever the input.
    """
    segment = min(SEGMENT_BITS, bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros((SKETCH_ROWS, 1 << bits), np.uint8)
        for rows in batches:
            for text, _, marks, _ in _windows(rows["text"].tolist(), window, (1,)):
                change = np.r_[True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])] if len(marks) else []
                marks = marks[change]
                for row in range(SKETCH_ROWS):
                    cells = np.sort(_cells(marks, row, bits))
                    again = cells[1:][cells[1:] == cells[:-1]]
                    sketch[row, cells] = np.minimum(sketch[row, cells] + 1, 2)
                    sketch[row, again] = 2
        for row in range(SKETCH_ROWS):
            for k, cells in enumerate(sketch[row].reshape(-1, 1 << segment)):
                if cells.any():
                    seen = np.packbits(cells > 0).tobytes() + np.packbits(cells > 1).tobytes()
                    yield pd.DataFrame({"row": [row], "segment": [k], "seen": [zlib.compress(seen, 1)]})

    def merge(keys: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once = np.zeros(1 << segment >> 3, np.uint8)
        more = once.copy()
        for rows in batches:
            for seen in rows["seen"]:
                one, two = np.frombuffer(zlib.decompress(seen), np.uint8).reshape(2, -1)
                more |= two | once & one
                once |= one
        yield pd.DataFrame({"row": [keys[0]], "segment": [keys[1]], "more": [more.tobytes()]})

    merged = docs.select("text").mapInPandas(count, "row int, segment int, seen binary")
    merged = merged.groupBy("row", "segment").applyInPandas(merge, "row int, segment int, more binary")
    out = [np.zeros(1 << bits >> 3, np.uint8) for _ in range(SKETCH_ROWS)]
    for found in merged.toLocalIterator():
        at = found["segment"] << segment >> 3
        out[found["row"]][at:at + len(found["more"])] = np.frombuffer(found["more"], np.uint8)
    return out


def suspect_windows(docs: DataFrame, window: int, repeated: list[np.ndarray]) -> DataFrame:
    """(doc_id, version, position, w1, w2) of every window estimated to repeat.

    w1 and w2 are 96 bits of its hash: even among 10 ** 13 windows, two
    different ones hardly ever share them.
    """
    bits = (len(repeated[0]) << 3).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, versions = rows["doc_id"].to_numpy(), rows["version"].to_numpy()
            for text, position, marks, hashes in _windows(rows["text"].tolist(), window, (1, 2)):
                maybe = np.ones(len(marks), bool)
                for row in range(SKETCH_ROWS):
                    cells = _cells(marks, row, bits)
                    maybe &= shared.value[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 == 1
                some = np.flatnonzero(maybe)
                if len(some):
                    w1, w2 = (h(some) for h in hashes)
                    yield pd.DataFrame({"doc_id": ids[text[some]], "version": versions[text[some]],
                                        "position": position[some].astype(np.int32), "w1": w1.view(np.int64),
                                        "w2": (w2 >> np.uint64(32)).astype(np.uint32).view(np.int32)})

    return docs.where("doc_id is not null").mapInPandas(
        find, "doc_id long, version int, position int, w1 long, w2 int")


def kept_words(text: str | None, starts, window: int) -> tuple[int, int, bytes]:
    """(words, removed words, what is left joined by one space) of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if starts is None or not len(starts):
        return len(words), 0, b" ".join(words)
    drop = np.zeros(len(words) + 1, np.int32)
    starts = np.unique(np.asarray(starts, np.int64))
    drop[starts] += 1
    drop[starts + window] -= 1
    keep = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
    return len(words), len(words) - len(keep), b" ".join([words[k] for k in keep])


def without_repeated_passages(docs: DataFrame, window: int = 50, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes when a window that covers it also starts in a document with a
    smaller doc_id.  Windows are judged on the input, so the result does not
    depend on the order of removal.  Words are split at ASCII white space and
    compared unchanged; a null text has none.  Rows with a null doc_id are
    kept whole and remove nothing elsewhere.  Rows that repeat an id are
    judged each by its own text.
    """
    work = Workspace(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("version"))
    windows = work.keep(suspect_windows(docs, window, repeated_cells(docs, window, sketch_bits)), "windows")
    first = windows.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = windows.join(first.where("first < last"), ["w1", "w2"]).where("doc_id > first")
    starts = later.groupBy("doc_id", "version").agg(F.collect_list("position").alias("starts"))
    starts = work.keep(starts, "starts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            done = [kept_words(t, s, window) for t, s in zip(rows["text"], rows["starts"])]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [d[0] for d in done],
                                "n_removed": [d[1] for d in done], "kept_text": [d[2].decode("utf-8", "replace") for d in done]})

    joined = docs.join(starts.hint("shuffle_hash"), ["doc_id", "version"], "left").select("doc_id", "text", "starts")
    return joined.mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its words, those removed, and a digest of what is left."""
    cut = without_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
