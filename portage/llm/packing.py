"""Packing of tokenized documents into fixed-length training sequences.

Documents become token ids; those longer than a sequence are cut into pieces.
Pieces are then packed by vector best fit: every open sequence has three
residual capacities (tokens, documents, attention cost), and a piece goes to
the sequence that it fits best in all three.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table

END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  Attention cost is the sum of squared lengths."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024


SPECIAL = "<|endoftext|>"
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(path: str):
    """A byte-level encoding from a file of ranks; its one special token follows the last rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(encoding, text: str, special: bool = True) -> list[int]:
    """The ids of ``text``; a literal <|endoftext|> is one id if ``special``.

    The encoder's pattern cannot match white space of any length, so a very
    long run is given to it as the piece that the pattern would make of it:
    the whole run, without its last character if a word follows.
    """
    allowed, out, at = {SPECIAL} if special else set(), [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 5000 else ():
        ends = run.end() == len(text) or special and text.startswith(SPECIAL, run.end())
        out += encoding.encode(text[at:run.start()], allowed_special=allowed, disallowed_special=())
        at = run.end() if ends else run.end() - 1
        out += encoding._encode_single_piece(text[run.start():at])
    return out + encoding.encode(text[at:], allowed_special=allowed, disallowed_special=())


def document_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 1024, order: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row; ids are 32-bit little-endian.

    A document is its token ids and the end-of-text id.  Only a longer one is
    cut: into pieces of exactly ``length`` ids after a first piece that may be
    shorter.  A null text counts as empty, and a literal <|endoftext|> in a
    text is one id.  The 64-bit columns ``order`` are
    kept with every piece.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = vocabulary(path)
        for rows in batches:
            out = []
            for doc_id, text, *place in zip(rows["doc_id"], rows["text"], *(rows[c] for c in order)):
                ids = np.array([*token_ids(encoding, text or ""), END_OF_TEXT], "<u4").tobytes()
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                out += [(doc_id, k, a, b - a, ids[4 * a:4 * b], *place) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", *order])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *order).mapInPandas(
        cut, ", ".join([PIECES, *(f"{c} long" for c in order)]))


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "dot") -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; longest pieces are placed first.

    Among the open sequences where a piece fits every capacity, ``dot`` takes
    the smallest product of residual and demand, weighted by scarcity;
    ``norm`` takes the smallest residual that would be left.  A piece that
    fits nowhere opens a sequence.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    order = np.argsort(-lengths, kind="stable")
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if len(lengths) and (demand.max(axis=0) > full).any():
        raise ValueError(f"a piece is larger than {capacity}")
    weight = demand.mean(axis=0) / full / full if len(lengths) else full
    least = lengths.min(initial=capacity.tokens)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    residual, names = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    opened = used = 0
    for k in order:
        need = demand[k]
        left = residual[:opened]
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            score = left[fits] @ (weight * need) if rule == "dot" else (((left[fits] - need) / full) ** 2) @ (weight * full)
            at = fits[np.argmin(score)]
        else:
            at, opened = opened, opened + 1
            residual[at], names[at], used = full, used, used + 1
        sequence[k], offset[k] = names[at], capacity.tokens - residual[at, 0]
        residual[at] -= need
        if residual[at, 0] < least or residual[at, 1] < 1:
            opened -= 1
            residual[at], names[at] = residual[opened], names[opened]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "dot", at_once: int = 16384,
         order: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    Pieces are dealt out by a hash of their identity and packed
    ``at_once`` at a time, so memory is bounded and at most a few sequences in
    ``at_once`` stay partly filled.  Ids of sequences are unique, not dense.
    With ``order``, runs of pieces that follow each other by these columns are
    packed together, and ids of sequences rise in that order.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 40
        for rows in gathered(batches, at_once):
            sequence, offset = best_fit(rows["length"].to_numpy(np.int64), capacity, rule)
            if order:
                _, first = np.unique(sequence, return_index=True)
                sequence = np.argsort(np.argsort(first))[sequence]
            yield rows.assign(sequence_id=next_id + sequence, offset=offset)
            next_id += int(sequence.max()) + 1

    if order:
        dealt = pieces.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        dealt = pieces.select(*columns).repartition(F.xxhash64("doc_id", "piece", "length"))
        dealt = dealt.sortWithinPartitions(F.xxhash64("piece", "doc_id"), "length")
    return dealt.mapInPandas(place, f"{kinds}, sequence_id long, offset long")


def gathered(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of ``n`` rows or, at the end, fewer."""
    held, size = [], 0
    for rows in batches:
        while len(rows):
            part, rows = rows.iloc[:n - size], rows.iloc[n - size:]
            held.append(part)
            size += len(part)
            if size == n:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packed_corpus(spark, read_table(spark, base_dir, "documents"), base_dir)


def packed_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of ``docs`` with a checksum of their ids; only these small rows are shuffled."""
    pieces = document_pieces(docs, os.environ["TOKENIZER_DIR"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_curriculum(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Like ``packed_corpus``, for documents read from files that were written in training order.

    Sequences follow that order, so each holds documents that are due at about
    the same time.  Runs are short for that; each may leave a few sequences
    partly filled.
    """
    part = F.coalesce(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    docs = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.row_index").alias("row"))
    pieces = document_pieces(docs, os.environ["TOKENIZER_DIR"], order=("part", "row"))
    pieces = Workspace(spark, "packing").keep(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "row"), "pieces")
    return pack(pieces, at_once=1024, order=("part", "row", "piece")).drop("part", "row")
