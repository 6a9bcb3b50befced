"""Packing: exact round trip of ids, capacities, and sequences near the minimum."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from portage.llm.packing import VOCABULARY, Capacity, best_fit, document_pieces, pack, packed_curriculum, token_ids, vocabulary

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary")
TEXTS = ["", None, "one two", "  two   spaces \n and\tmore  ", "it's <|endoftext|> here", "a\n b \nc  d", " ", "   ", "x  ",
         "naïve 12 3%%   z  y", "word " * 3000, "long  gap      here", "\n\n  x", "a  b", "tail \n"]


@needs_vocabulary
def test_pieces_restore_documents_and_fill_sequences(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 4)] + [(None, "no id", "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = pack(document_pieces(docs, FOLDER, 64), Capacity(64, 8, 64 * 64)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
        by_doc[r.doc_id].append(r)
    for i, text, _ in rows[:len(TEXTS)]:
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        if i != 3:
            ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
            assert all(r.length == 64 for r in parts[1:])
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert sum(r.length for r in parts) <= 64 and len(parts) <= 8
    assert len(by_doc[None]) == 1


def test_every_capacity_holds_and_few_sequences_are_used():
    lengths = np.random.default_rng(1).integers(1, 1025, 3000)
    for rule in ("dot", "norm"):
        sequence, _ = best_fit(lengths, Capacity(), rule)
        assert np.bincount(sequence, lengths).max() <= 1024
        assert sequence.max() + 1 <= 1.04 * lengths.sum() / 1024 + 1
        tight = Capacity(1024, 3, 600_000)
        sequence, _ = best_fit(lengths[lengths < 700], tight, rule)
        assert np.bincount(sequence).max() <= 3
        assert np.bincount(sequence, lengths[lengths < 700].astype(float) ** 2).max() <= 600_000
    with pytest.raises(ValueError):
        best_fit(np.array([2000]), Capacity())


@needs_vocabulary
def test_sequences_follow_the_written_order(spark, tmp_path):
    rows = [(i, "word " * (20 + i * 7 % 300)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.orderBy("doc_id").write.parquet(f"{tmp_path}/docs")
    got = packed_curriculum(spark, spark.read.parquet(f"{tmp_path}/docs"), "").toPandas()
    assert sorted(got.doc_id) == list(range(4000))
    sequences = got.groupby("sequence_id")
    assert sequences.length.sum().max() <= 1024
    assert (sequences.doc_id.max() - sequences.doc_id.min()).max() < 1024
    first = sequences.doc_id.min().sort_index().to_numpy()
    assert (np.diff(first) > 0).all()
    assert len(first) <= 1.05 * got.length.sum() / 1024 + 8


@needs_vocabulary
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(document_pieces(docs, FOLDER)).collect() == []


@needs_vocabulary
def test_white_space_of_any_length_has_the_same_ids():
    encoding = vocabulary(os.path.join(FOLDER, VOCABULARY))
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    gap, mixed = " " * 3_000_000, " \n\t\u3000" * 2000
    for text in (f"a{gap}b", gap, f"{gap}<|endoftext|>{mixed}.", f"a\n{mixed}", f"x {mixed}\n12{mixed} y"):
        assert token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids
