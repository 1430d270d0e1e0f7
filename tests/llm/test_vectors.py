"""Top-k search and near-duplicate embeddings against brute force."""

import numpy as np
from conftest import data

from orderbase.llm import topk
from orderbase.llm.lattice import near_duplicates, nearest_lattice_point, shortest_steps
from orderbase.llm.queries import similar_vectors

SPARSE = "id long, terms array<int>, weights array<long>"


def brute_top(queries, rows, k):
    out = set()
    for q, terms, weights in queries:
        own = dict(zip(terms, weights, strict=True))
        scored = sorted(
            (-sum(own.get(t, 0) * w for t, w in zip(ts, ws, strict=True)), i) for i, ts, ws in rows if i != q
        )
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_top_k_is_exact_over_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 20)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = []
    for i in range(120):
        terms = sorted(rng.choice(12, rng.integers(0, 6), replace=False).tolist())
        rows.append((i, terms, rng.integers(-3, 4, len(terms)).tolist()))
    frame = spark.createDataFrame([*rows, (None, [1], [1]), (500, None, None)], SPARSE)
    queries = [r for r in rows if r[0] % 5 == 0]
    found = topk.top_k(frame.where("id % 5 = 0 and id < 500"), frame, 4)
    assert {tuple(r) for r in found.collect()} == brute_top(queries, rows, 4)


def test_fewer_candidates_than_asked(spark):
    rows = [(1, [0], [2]), (2, [0], [3])]
    frame = spark.createDataFrame(rows, SPARSE)
    assert {tuple(r) for r in topk.top_k(frame, frame, 5).collect()} == {(1, 1, 2, 6), (2, 1, 1, 6)}
    assert topk.top_k(frame.limit(0), frame, 5).count() == 0


def test_similar_vectors_match_brute_force(spark):
    rows = spark.read.parquet(data("odd") + "/embeddings.parquet").where("embedding is not null").collect()
    ids = np.array([r.vec_id for r in rows])
    x = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        order = sorted((-s, i) for s, i in zip((x @ x[q]).tolist(), ids.tolist(), strict=True) if i != ids[q])
        expected |= {(int(ids[q]), rank, i, -s) for rank, (s, i) in enumerate(order[:5], 1)}
    assert {tuple(r) for r in similar_vectors(spark, data("odd")).collect()} == expected


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 8)) * 2
    point, steps = nearest_lattice_point(x), shortest_steps()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    own = ((x - point) ** 2).sum(axis=1)
    assert (own[:, None] <= ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2) + 1e-9).all()


def brute_links(rows, least):
    usable = [
        (i, label, np.array(v, float)) for i, label, v in rows
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    links = {i: set() for i, _, _ in rows}
    for n, (i, a, u) in enumerate(usable):
        for j, b, v in usable[:n]:
            if a == b and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= least:
                links[i].add(j)
                links[j].add(i)
    out = set()
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.add((i, len(links[i]), min(seen), min(seen) == i))
    return out


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("orderbase.llm.lattice.BLOCK", 30)
    rng = np.random.default_rng(3)
    rows, number = [], 0
    for group in range(40):
        centre = rng.normal(size=64)
        # One large group whose members are only partly linked, and many small ones.
        for _ in range(90 if group == 0 else rng.integers(1, 5)):
            rows.append((number, int(group % 3), (centre + rng.normal(size=64) * rng.choice([0.1, 0.2, 0.27])).tolist()))
            number += 1
    rows += [(number + k, 0, rows[0][2]) for k in range(50)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 64, [nan] * 64, [inf] + [1.0] * 63, [None] + [1.0] * 63, [1.0] * 8, [1.0] * 8]
    rows += [(1000 + k, 0, v) for k, v in enumerate(odd)] + [(1100, None, rows[0][2]), (1101, 1, rows[0][2])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert {tuple(r) for r in near_duplicates(frame).collect()} == brute_links(rows, 0.93)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_repeated_query_rows_and_several_vectors_of_one_id(spark, monkeypatch):
    monkeypatch.setattr(topk, "CHUNK", 2)
    candidates = spark.createDataFrame([(i, [0, 1], [i, 10 - i]) for i in range(1, 6)], SPARSE)
    queries = [(50, [0], [1])] * 3 + [(60, [0], [1]), (60, [1], [1]), (60, [1], [2])]
    found = {tuple(r) for r in topk.top_k(spark.createDataFrame(queries, SPARSE), candidates, 3).collect()}
    assert found == {(50, 1, 5, 5), (50, 2, 4, 4), (50, 3, 3, 3), (60, 1, 1, 18), (60, 2, 2, 16), (60, 3, 3, 14)}


def test_one_id_for_vectors_of_two_labels(spark):
    """Made-up vectors: id 1 names one under each label, and id 5 repeats a row."""
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.1]), (1, 1, [0.0, 1.0]), (3, 1, [0.1, 1.0]), (5, 2, [1.0, 1.0]), (5, 2, [1.0, 1.0])]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>")).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (5, 1, 5), (5, 1, 5)]
