"""Repeated stretches against a search of every period and place.  All texts are made up."""

import random

import pytest

from orderbase.llm.repeats import find_runs, repeated_stretches


def brute(words, least_times, least_words):
    """Longest stretches that repeat after q words, for each q; the smallest q counts."""
    found = {}
    for q in range(1, len(words) // least_times + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(least_words, least_times * q):
                found.setdefault((start, at + q), q)
            at += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up_texts():
    rng = random.Random(12)
    for _ in range(400):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 6]))}" for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.5:
            a, p = rng.randrange(len(words)), rng.randrange(1, 9)
            words[a:] = [words[a + i % min(p, len(words) - a)] for i in range(len(words) - a)]
        yield " ".join(words)
    yield from (None, "", " \n\t", "one", "Ha ha ha ha ha ha", "\x0bé é\té é\né é ", "a a " * 7, "x y z " * 50_000)


@pytest.mark.parametrize(("least_times", "least_words"), [(4, 6), (2, 2)])
def test_runs_match_brute_force(spark, least_times, least_words):
    texts = list(made_up_texts())
    rows = [(None if i % 7 == 0 else i // 2, t, [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    found = repeated_stretches(docs, least_times=least_times, least_words=least_words).collect()
    assert len(found) == len(rows)
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        looping = len(words) > 1000
        runs = [(0, len(words), 3)] if looping else brute(words, least_times, least_words)
        dropped = set().union(*(range(s + q, s + n) for s, n, q in runs))
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        expected.append((str(doc_id), len(words), runs, left))
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_empty_table_and_bad_argument(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_stretches(docs).count() == 0
    with pytest.raises(ValueError, match="repeats at least once"):
        repeated_stretches(docs, least_times=1)


def test_no_words():
    import numpy as np

    assert len(find_runs(np.empty(0, np.int64), 4, 6)) == 0
