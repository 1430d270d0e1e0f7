"""Near-duplicate embeddings by E8 lattice hashing with exact cosine checks.

In each of several tables, random projections map a vector to two points in
eight dimensions, and each point is decoded to its nearest point of the E8
lattice.  The pair of lattice points names the vector's cell.  The vector is also
filed under the cells reached by moving one of the points to a near neighbour, so
close vectors on either side of a cell wall still meet.

Vectors meeting in a cell are compared by cosine.  Cells report only which
vectors are connected; links are then counted exactly inside each connected
group.  Equal vectors are folded to one first, and large cells and groups are
split into blocks that are compared pair by pair, so no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbase.llm.graph import connected_components
from orderbase.llm.minhash import mix64
from orderbase.llm.staging import small, stage

#: Eight tables with three neighbours per point miss a pair of cosine 0.93 about twice in 100,000.
TABLES, POINTS, NEIGHBOURS, SCALE = 8, 2, 3, 0.5
#: Vectors of a block.
BLOCK = 2048


def shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    whole = [
        [s if k == i else t if k == j else 0 for k in range(8)]
        for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)
    ]
    half = [s for s in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0]
    return np.array(whole + half, float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point to each row: the closer of the even integer points and those shifted by 1/2."""
    a, b = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _hashed(points: np.ndarray) -> np.ndarray:
    key = np.zeros(points.shape[:-1], np.uint64)
    for k in range(8):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + (2 * points[..., k]).astype(np.int64).view(np.uint64))
    return key


def cells(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """For each unit vector the keys of its own and neighbouring cells in every table."""
    random, steps = np.random.default_rng(seed), shortest_steps()
    out = []
    for table in range(TABLES):
        own, near = [], []
        for _ in range(POINTS):
            x = vectors @ (random.normal(size=(vectors.shape[1], 8)) * SCALE)
            point = nearest_lattice_point(x)
            towards = np.argpartition((point - x) @ steps.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            own.append(_hashed(point))
            near.append(_hashed(point[:, None] + steps[towards]))
        a, b = own
        names = [a[:, None] + mix64(b)[:, None], near[0] + mix64(b)[:, None], a[:, None] + mix64(near[1])]
        out.append(mix64(np.hstack(names) + np.uint64(table)))
    return np.hstack(out)


def _file(batches):
    """Rows of (id, cell), cells of different labels and vector lengths kept apart."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = part.column(2).to_pylist()
            size = np.array([len(r) for r in rows])
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                x = np.array([rows[i] for i in own])
                keys = cells(x / np.linalg.norm(x, axis=1)[:, None])
                keys = mix64(keys ^ mix64(labels[own].astype(np.int64).view(np.uint64) + np.uint64(n))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[own], keys.shape[1])), pa.array(keys.ravel().view(np.int64))],
                    ["id", "cell"],
                )


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Deal each group into blocks and bring every pair of blocks together.

    Adds ``a, b`` (the pair) and ``own`` (the row's block), and sorts by them.
    """
    n = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("n"), F.count("*").alias("rows"))
    return (
        members.join(n.where("rows > 1"), group)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("id", "copies", "vector", group, F.least("own", "other").alias("a"),
                F.greatest("own", "other").alias("b"), "own")
    )


def _compared(group: str, answer: Callable, names: tuple[str, str]):
    """Run ``answer(ids, copies, linked)`` on every block pair of partitions sorted by it."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def handle(table: pa.Table, last: bool):
            table = table.combine_chunks()
            keys = np.column_stack([table.column(c).to_numpy() for c in (group, "a", "b")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cuts = np.concatenate([[0], cuts, [len(keys)] if last else []]).astype(int)
            ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
            column = table.column("vector").combine_chunks()
            flat, at = column.flatten().to_numpy(), column.offsets.to_numpy()
            at = at - at[0]
            found = []
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if j - i < 2 or len({*np.diff(at[i : j + 1])}) > 1:
                    continue
                x = flat[at[i] : at[j]].astype(float).reshape(j - i, -1)
                x /= np.sqrt((x * x).sum(axis=1))[:, None]
                linked = x @ x.T >= answer.least
                linked.flat[:: j - i + 1] = False
                if keys[i, 1] != keys[i, 2]:
                    linked &= own[i:j, None] != own[None, i:j]
                if linked.any():
                    found.append(answer(ids[i:j], copies[i:j], linked))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)
            return cuts[-1]

        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            done = yield from handle(table, False)
            held = table.slice(done).to_batches()
        if held:
            yield from handle(pa.Table.from_batches(held), True)

    return run


class _Connected:
    """Each linked vector with the smallest id it is connected to inside the block pair."""

    def __init__(self, least: float) -> None:
        self.least = least

    def __call__(self, ids, copies, linked):
        reached = ids
        while True:
            near = np.minimum(reached, np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (near == reached).all():
                return ids[reached != ids], reached[reached != ids]
            reached = near


class _Counted(_Connected):
    """Each vector with the number of vectors linked to it inside the block pair."""

    def __call__(self, ids, copies, linked):
        return ids, linked @ copies


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` holds ``vec_id, label, embedding`` (an array of numbers).  Vectors with a
    null label, and those that are null, empty, zero or hold a null or non-finite
    component, link with nothing; so do vectors of different length.  Returns one row per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is its own id).  Rows that repeat an id count
    as vectors of their own with that id.
    """
    all_rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"),
                              F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    content = F.struct("label", F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))
    keyed = stage(all_rows.withColumn("content", F.when(usable, content)), "vectors")
    distinct = stage(
        keyed.where("content is not null").groupBy("content")
        .agg(F.min_by(F.struct(F.col("id").alias("vec_id"), "label", "vector"), "id").alias("first"), F.count("*").alias("copies"))
        # An id may name several vectors, so each distinct one is known by a number of its own.
        .select("content", "first.*", "copies", F.monotonically_increasing_id().alias("id")),
        "distinct-vectors",
    )
    filed = stage(distinct.select("id", "label", "vector").mapInArrow(_file, "id long, cell long"), "cells")
    shared = filed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    members = filed.join(shared, "cell").join(distinct.select("id", "copies", "vector"), "id")

    def compare(members: DataFrame, group: str, answer: Callable, names: tuple[str, str]) -> DataFrame:
        dealt = _block_pairs(members, group).repartition(group, "a", "b").sortWithinPartitions(group, "a", "b")
        return dealt.mapInArrow(_compared(group, answer, names), f"{names[0]} long, {names[1]} long")

    links = compare(members, "cell", _Connected(least), ("id", "reached"))
    groups = connected_components(links)
    groups = stage(groups.union(groups.select(F.col("component").alias("id"), "component").distinct()), "groups")
    inside = groups.join(distinct.select("id", "copies", "vector"), "id")
    counted = compare(inside, "component", _Counted(least), ("id", "n")).groupBy("id").agg(F.sum("n").alias("n"))
    smallest = groups.join(distinct.select("id", "vec_id"), "id").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    named = groups.join(small(stage(smallest, "smallest-ids")), "component").select("id", "smallest")
    summary = stage(
        distinct.select("content", "id", "vec_id", "copies").join(named, "id", "left").join(counted, "id", "left").select(
            "content", F.coalesce("smallest", "vec_id").alias("reached"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "summary",
    )
    result = keyed.select("id", "content").join(summary, "content", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("reached", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
