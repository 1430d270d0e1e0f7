"""The compact columns of the jobs over text tables, worked out again in plain Python.

The chat turns and crawled pages added here are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
from conftest import data
from tokenizers import Tokenizer

from orderbase.llm import queries

RULES = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(data(folder) + "/documents.parquet").collect()}


def test_quality_columns(spark):
    rows = queries.document_quality(spark, data("sf0.001")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents(spark, "sf0.001"))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_secret_columns(spark):
    texts = documents(spark, "sf0.01")
    rows = queries.document_secrets(spark, data("sf0.01")).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in rows)
    for r in rows:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, least)) in enumerate(RULES.items())
            for m in re.finditer(pattern, texts[r.doc_id]) if len(m[1]) >= least
        ]
        told = [s for _, _, s in sorted(spans)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(kind) for s in told) for kind in RULES]
        assert r.base_sha256 == digest(",".join(told))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in RULES] == told


def test_packed_columns(spark):
    texts = documents(spark, "sf0.001")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    reached, ends = defaultdict(int), defaultdict(int)
    rows = queries.packed_pieces(spark, data("sf0.001")).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        reached[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert reached == {i: len(t) for i, t in ids.items()} and max(ends.values()) <= 1024


def test_conversation_columns(spark):
    said = "\\### Assistant: </turn> ok"
    quoting = spark.createDataFrame(
        [(-7, 0, "user", said), (-7, 1, "assistant", said)], "conv_id long, turn long, role string, text string"
    )
    turns = spark.read.parquet(data("sf0.001") + "/conversations.parquet").select(*quoting.columns).union(quoting)
    expected = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        expected[r.conv_id].append((r.role, r.text or ""))
    rows = queries.conversation_digests(turns).collect()
    assert sorted(r.conv_id for r in rows) == sorted(expected)
    for r in rows:
        told = expected[r.conv_id]
        learnt = "".join(text for role, text in told if role == "assistant")
        assert r.n_turns == len(told) and r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in told))
        assert r.loss_chars == len(learnt) and r.loss_sha256 == digest(learnt)
        assert r.formatted_chars >= sum(len(text) for _, text in told)


def test_revisit_columns(spark):
    rows = [
        (1, "http://a.example/", 10, "response", {"ETag": "x", "Date": "d1"}, "page"),
        (2, "http://a.example/", 20, "revisit", {"ETag": "x", "Date": "d2"}, None),
        (3, "http://a.example/", 5, "revisit", {"ETag": "x", "Date": "d0"}, None),
    ]
    captures = spark.createDataFrame(
        rows, "record_id long, url string, captured_at long, kind string, headers map<string,string>, body string"
    )
    found = {r.record_id: r for r in queries.revisit_digests(captures).collect()}
    assert found[2].response_id == 1 and found[2].date == "d2" and found[2].body_sha256 == digest("page")
    assert found[3].response_id is None and found[3].body_sha256 is None
