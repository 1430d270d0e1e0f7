"""Packed sequences hold every token of every document once."""

import os

import numpy as np
from conftest import data
from tokenizers import Tokenizer

from orderbase.llm.packing import hilbert_keys, load_encoder, pack


def rebuilt(packed):
    """Each document's ids as (doc_id, ids), put together from its pieces."""
    pieces = {}
    for s in packed.collect():
        assert len(s.input_ids) <= 1024
        at = 0
        for p in s.pieces:
            assert p.offset == at
            at += p.length
            own = s.input_ids[p.offset : at]
            pieces.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, own))
        assert at == len(s.input_ids)
    return {k: sum((ids for _, ids in sorted(v)), []) for k, v in pieces.items()}


def test_documents_come_back_whole(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b   c \n\n d ", "word " * 30_000, "<|endoftext|> x", "é\U0001f600中 it's 12 !?", "x" * 3000]
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(data("sf0.001") + "/documents.parquet").collect()]
    rows += [(10_000 + i, t) for i, t in enumerate(texts)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    expected = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id, len(ids)] = ids
    assert rebuilt(packed) == expected
    short = [1024 - len(s.input_ids) for s in packed.collect()]
    assert sum(n > 0 for n in short) <= 8


def test_very_long_blanks_give_the_ids_of_the_other_library():
    folder = os.environ["TOKENIZER_DIR"]
    token_ids, tokenizer = load_encoder(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "x", "a" + "\n" * 2_000_000):
        assert token_ids(text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    packed = pack(docs, os.environ["TOKENIZER_DIR"])
    pieces = [p for s in packed.collect() for p in s.pieces]
    assert sorted((p.doc_id or 0, p.length) for p in pieces) == [(0, 2), (1, 2), (1, 2)]
    assert pack(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_curve_visits_every_cell_in_unit_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(points, bits)
        assert sorted(keys.tolist()) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
