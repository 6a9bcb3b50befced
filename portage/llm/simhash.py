"""SimHash near-duplicates, compared on bit planes.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles.  Two texts are linked when their fingerprints differ in
at most ``radius`` bits.  Fingerprints are cut into 2 * radius + 2 blocks; two
linked ones agree on at least radius + 2 blocks, so they meet in one of the
tables keyed by that many blocks.  Rows that share a key are compared on
vertical bit planes: one machine word holds the same bit of 64 comparisons,
and carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.components import connected_components, joining_pairs
from portage.llm.tables import Workspace, read_table

HASH_SEED = 42
BITS = 64
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text; 0 when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shifted = [words[k:] for k in range(min(shingle_words, len(words)))]
    ones, total = np.zeros(BITS, np.int64), len(shifted[-1])
    hashes = np.fromiter((hashed(b" ".join(s), HASH_SEED) for s in zip(*shifted)), "<u8", total)
    for part in range(0, total, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row.  A-Z is lower-cased, words are split
    at ASCII white space; a null text counts as one without words."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": np.array(
                [fingerprint(t, shingle_words) for t in rows["text"]], np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, "doc_id long, fingerprint long")


def block_masks(radius: int) -> list[tuple[np.uint64, list[int]]]:
    """For each table: the mask of its key bits, and the bits left to compare."""
    edges = np.linspace(0, BITS, 2 * radius + 3).round().astype(int)
    blocks = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks = []
    for free in combinations(blocks, radius):
        rest = [b for block in free for b in block]
        masks.append((FULL ^ np.uint64(sum(1 << b for b in rest)), rest))
    return masks


def _ahead(plane: np.ndarray, block: np.ndarray, by: int) -> np.ndarray:
    """For some blocks of a plane: lane i of the result is lane i + by of the plane."""
    at, bits = block + by // 64, by % 64
    word = lambda k: np.where(k < len(plane), plane[np.minimum(k, len(plane) - 1)], np.uint64(0))
    return word(at) >> np.uint64(bits) | word(at + 1) << np.uint64(64 - bits) if bits else word(at)


def _lanes(flags: np.ndarray) -> np.ndarray:
    """One bit per row, in 64-bit words."""
    packed = np.packbits(flags, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view("<u8")


def spanning_pairs(key: np.ndarray, prints: np.ndarray, radius: int,
                   bits: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs that connect all rows of equal key within ``radius`` bits.

    ``key`` is sorted and ``bits`` are those in which rows of a key can differ.
    All rows are compared with the row ``by`` places on, for by = 1, 2, ...;
    groups that are too short drop out as ``by`` doubles.  Counters start so
    high that they overflow at radius + 1.  A block of 64 comparisons is
    abandoned as soon as all of them have.
    """
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    label, width = np.arange(len(key)), max(1, radius.bit_length())
    start_at = (1 << width) - 1 - radius
    by = 1
    rows = np.flatnonzero(size > by)
    while len(rows):
        planes = [_lanes((prints[rows] >> np.uint64(b)) & np.uint64(1) != 0) for b in bits]
        until = min(2 * by, int(size[rows].max()))
        while by < until:
            over = ~_lanes(np.r_[group[rows[by:]] == group[rows[:-by]], np.zeros(by, bool)])
            block = np.flatnonzero(over != FULL)
            over = over[block]
            count = [np.full_like(over, FULL if start_at >> k & 1 else 0) for k in range(width)]
            for plane in planes:
                carry = plane[block] ^ _ahead(plane, block, by)
                for k in range(width):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                over |= carry
                going = over != FULL
                if not going.all():
                    block, over, count = block[going], over[going], [c[going] for c in count]
                if not len(block):
                    break
            else:
                lane = np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little"))
                near = 64 * block[lane // 64] + lane % 64
                i, j = joining_pairs(label, rows[near], rows[near + by])
                if len(i):
                    yield i, j
            by += 1
        rows = rows[size[rows] > by]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect every group of distinct ``fingerprint`` values."""
    masks = block_masks(radius)

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = rows["fingerprint"].to_numpy(np.int64)
            for k, (mask, _) in enumerate(masks):
                yield pd.DataFrame({"table": np.int32(k), "key": (x.view(np.uint64) & mask).view(np.int64),
                                    "fingerprint": x})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in _with_end(batches):
            if rows is not None and len(rows):
                held = rows if held is None else pd.concat([held, rows], ignore_index=True)
                last = held.iloc[-1]
                open_from = int(((held["table"] == last["table"]) & (held["key"] == last["key"])).to_numpy().argmax())
                done, held = held.iloc[:open_from], held.iloc[open_from:]
            elif rows is None and held is not None:
                done = held
            else:
                continue
            for table, part in done.groupby("table", sort=False):
                x = part["fingerprint"].to_numpy(np.int64)
                for i, j in spanning_pairs(part["key"].to_numpy(), x.view(np.uint64), radius, masks[table][1]):
                    yield pd.DataFrame({"a": x[i], "b": x[j]})

    keyed = prints.select("fingerprint").mapInPandas(tables, "table int, key long, fingerprint long")
    return (keyed.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInPandas(compare, "a long, b long"))


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    Equal fingerprints are collapsed before any comparison, so a group of
    copies costs one fingerprint.  Rows without words share fingerprint 0 and
    are linked like any other.  A row with a null id takes part and gets the
    group's smallest known id (null if there is none).  An empty table gives
    an empty result; other columns of ``docs`` are not read.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    prints = work.keep(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = work.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    found = connected_components(fingerprint_links(distinct, radius), work)
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = work.keep(rooted.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near copies."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without near copies of a document with a smaller id.

    Of rows that share an id, one stays.  Rows with a null id cannot be told
    apart by it and stay, once for each text.
    """
    columns = docs.columns
    found = near_duplicates(docs)
    spare = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(spare, "doc_id", "left_anti")
    once = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("__once", once).dropDuplicates(["doc_id", "__once"]).select(*columns)
