"""Near-duplicate documents against brute force on word shingles."""

import random
import re

import numpy as np
import pytest
from conftest import data

from orderbase.llm import minhash
from orderbase.llm.graph import connected_components
from orderbase.llm.minhash import near_duplicates, similar_groups, sketch


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width, percent=80):
    sets = [(i, shingles(t, width)) for i, t in rows]
    reach = {i: i for i, _ in rows}

    def root(i):
        while reach[i] != i:
            i = reach[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                reach[y] = x
    return {(i, len(s), root(i), root(i) == i) for i, s in sets}


def made_up_copies():
    """Groups of edited copies, some of them linked only through others."""
    rng, rows = random.Random(4), []
    for group in range(30):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 20, 60, 200]))]
        for _ in range(80 if group == 0 else rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.randrange(0, len(words) // 12 + 1)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, rows[0][1].upper()) for k in range(40)]
    odd = [None, "", " \n", "one", "One", "a b", "a b c", "a b\tc", "É x", "é x", "x " * 50_000]
    return rows + [(10_000 + k, t) for k, t in enumerate(odd)]


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr("orderbase.llm.minhash.BLOCK_HASHES", 1500)
    rows = made_up_copies()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows] + [(None, "a b", 1)], "doc_id long, text string, id int")
    assert {tuple(r) for r in near_duplicates(docs, width=width).collect()} == brute(rows, width)
    assert near_duplicates(docs.limit(0), width=width).count() == 0


def test_texts_chained_by_shared_words_are_compared_by_band(spark, monkeypatch):
    """Made-up texts share half their words, so chance bands chain them; a few have an edited copy."""
    monkeypatch.setattr("orderbase.llm.minhash.BLOCK_HASHES", 300)
    rng, notice = random.Random(7), [f"n{i}" for i in range(60)]
    rows = [(i, " ".join([*notice, *(f"w{rng.randrange(10**6)}" for _ in range(60))])) for i in range(250)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 250, 25)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1)
    assert {tuple(r) for r in found.collect()} == brute(rows, 1)


def test_whole_table(spark):
    docs = spark.read.parquet(data("sf0.001") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in near_duplicates(docs, width=2).collect()} == brute(rows, 2)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 3, 50, 2000):
        pool = rng.integers(0, 1 << 63, 3 * size, dtype=np.int64).astype(np.uint64)
        a, b = pool[: 2 * size], pool[size:]
        x, y = sketch(a, 1000), sketch(b, 1000)
        assert abs((x == y).mean() - 1 / 3) < (0.08 if size > 10 else 0.35)
        assert (sketch(a, 1000) == x).all()


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (70, 50), (70, 61), (61, 61), (80, 80), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 1 for i in range(2, 41)} | {60: 50, 61: 50, 70: 50}
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)


def test_texts_sharing_half_their_words_form_no_group(spark, monkeypatch):
    """Made-up texts share half their words and many bands by chance; only edited copies are compared in full."""
    compared = []

    def groups(*args):
        compared.append(similar_groups(*args))
        return compared[-1]

    monkeypatch.setattr(minhash, "similar_groups", groups)
    monkeypatch.setattr(minhash, "BLOCK_SKETCHES", 3)
    rng, notice = random.Random(9), [f"n{i}" for i in range(60)]
    rows = [(i, " ".join([*notice, *(f"w{rng.randrange(10**6)}" for _ in range(60))])) for i in range(2000)]
    rows += [(5000 + i, f"{rows[i][1]} end{i}") for i in range(0, 2000, 100)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).where("not kept").collect()
    pairs = {(5000 + i, i) for i in range(0, 2000, 100)}
    assert {(r.doc_id, r.component_id) for r in found} == pairs
    assert {tuple(r) for r in compared[0].collect()} == pairs
