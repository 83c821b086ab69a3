"""Packing: an exact round trip of token ids, and bins against the least possible number."""

import os
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from shopstream.llm.encoding import default_tokenizer, text_encoder
from shopstream.llm.packing import best_fit, cut, pack_documents

ODD = [None, "", " ", "  a  b ", "a \n b\n  c", "it's  'll x'", "<|endoftext|> x", "tab\t x", "日本 語  x ", "trail \n", "word " * 3000]


def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encode = text_encoder(default_tokenizer())
    for text in [*ODD[1:], "a  <|endoftext|><|endoftext|>b <|endoftext", " " * 1_002_000 + "x"]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_only_the_first_piece_is_short():
    assert list(cut(5, 10)) == [(0, 5)]
    assert list(cut(20, 10)) == [(0, 10), (10, 10)]
    assert list(cut(23, 10)) == [(0, 3), (3, 10), (13, 10)]


def test_best_fit_uses_the_fullest_bin():
    assert sorted(map(sorted, best_fit([6, 5, 4, 5], 10))) == [[0, 2], [1, 3]]
    assert best_fit([], 10) == []


def test_pieces_restore_every_document(spark):
    texts = ODD + ["some words " * n for n in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(9)
    out = pack_documents(docs, default_tokenizer(), capacity=256).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = {}, {}
    for r in out:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert sum(r.length for r in pieces) == len(ids)
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert len(pieces) == -(-len(ids) // 256)
    for members in by_sequence.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == list(np.cumsum([0] + [r.length for r in members])[:-1])
        assert sum(r.length for r in members) <= 256
    assert len(by_sequence) <= 1.05 * sum(r.length for r in out) / 256 + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, os.path.join(default_tokenizer())).count() == 0
