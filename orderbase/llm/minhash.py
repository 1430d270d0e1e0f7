"""Near-duplicate text by sketches of word shingles, with exact confirmation.

1. Every document's set of word shingles is hashed to 64 bits and sketched by
   fast similarity sketching: rounds of hashed bin placement run until every
   coordinate is filled, so the sketch concentrates like independent MinHash at
   a cost close to one hash per shingle.
2. Coordinates are banded.  Documents sharing a band are candidates, and their
   sketches are compared: first with the smallest document of the band, then, for
   those unlike it, with all others there.
3. Documents with similar sketches gather in groups, and each group is compared on the
   full shingle sets, so reported links are exact.  Texts that only share passages
   form no group.

Equal sets are folded to one representative first, so thousands of copies cost
one row.  Large groups are split into blocks, and every pair of blocks is
compared in a task of its own; very large ones are first split by shared band.  No pair of documents is ever written as a row:
a block reports each document with the smallest document it is connected to.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.llm.graph import connected_components
from orderbase.llm.staging import small, stage

#: 40 bands of 5 coordinates miss a pair of similarity 0.8 once in ten million.
BANDS, ROWS = 40, 5
#: Shingle hashes that one side of a block comparison holds at most, on average (16 MB).
BLOCK_HASHES = 2_000_000
#: Sketches that one side of a block comparison holds on average.
BLOCK_SKETCHES = 4096
_ROUND_BITS, _VALUE_BITS = 15, 48


def mix64(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of ``text``.

    Words are runs of non-blank ASCII-separated characters, A-Z lower-cased.  A
    text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(len(h), width), np.uint64)
    for k in range(min(width, len(h))):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n])
    return np.unique(out)


def sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch with ``size`` coordinates of a non-empty set.

    Round i hashes every element to a bin; a bin keeps the smallest value of the
    first round that reaches it.  From round ``size`` on, round ``size + j``
    sends everything to bin j, so every bin fills.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, int(1.3 * size * np.log(size)) // len(hashes) + 1)
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        x = mix64(hashes[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        bins = ((x >> np.uint64(_VALUE_BITS)) * np.uint64(size)) >> np.uint64(16)
        bins = np.where(rounds < size, bins, rounds - np.uint64(size)).astype(np.int64)
        value = (rounds << np.uint64(_VALUE_BITS)) | (x & np.uint64((1 << _VALUE_BITS) - 1))
        np.minimum.at(out, bins.ravel(), value.ravel())
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


def band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.reshape(bands, rows).T:
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketches(width: int, bands: int, rows: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                size, print_a, print_b, keys, marks = [], [], [], [], []
                for text in part.column(1).to_pylist():
                    h = shingle_set(text, width)
                    size.append(len(h))
                    print_a.append(int(np.bitwise_xor.reduce(mix64(h)).view(np.int64)) if len(h) else 0)
                    print_b.append(int(h.sum(dtype=np.uint64).view(np.int64)) if len(h) else 0)
                    coordinates = sketch(h, bands * rows) if len(h) else None
                    keys.append(band_keys(coordinates, bands, rows) if len(h) else None)
                    marks.append(coordinates.astype(np.uint8).tobytes() if len(h) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(print_a, pa.int64()),
                     pa.array(print_b, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                    ["id", "n_shingles", "print_a", "print_b", "bands", "marks"],
                )

    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t, width).view(np.int64) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("group"), pa.array(sets, pa.list_(pa.int64()))],
                    ["id", "group", "hashes"],
                )

    return run


def _reached(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of the ascending ``ids`` the smallest one it reaches.

    ``linked(at, left)`` picks from the places ``left`` those linked to place ``at``.  A
    search compares each document only with those no search has reached yet.
    """
    reached, left = ids.copy(), np.arange(len(ids))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            found = linked(queue.pop(), left)
            if len(found):
                reached[found] = ids[root]
                queue.extend(found.tolist())
                left = np.setdiff1d(left, found, assume_unique=True)
    return reached


def linked_to_smallest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest id it reaches through links among ``sets``.

    Two sets are linked if 100 * intersection >= percent * union.
    """
    order = np.argsort(ids)
    flat = np.concatenate([sets[i] for i in order])
    size = np.array([len(sets[i]) for i in order], np.int64)
    words, flat = np.unique(flat, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(size)])
    present = np.zeros(len(words), np.int64)

    def linked(at: int, left: np.ndarray) -> np.ndarray:
        own = flat[starts[at] : starts[at + 1]]
        # Sets that differ too much in size cannot be linked, whatever they hold.
        low, high = np.minimum(size[left], size[at]), np.maximum(size[left], size[at])
        near = left[100 * low >= percent * high]
        if not len(near):
            return near
        present[own] = 1
        begins = np.concatenate([[0], np.cumsum(size[near])[:-1]])
        spans = np.repeat(starts[near] - begins, size[near])
        shared = np.add.reduceat(present[flat[np.arange(size[near].sum()) + spans]], begins)
        present[own] = 0
        return near[100 * shared >= percent * (size[near] + size[at] - shared)]

    out = np.empty(len(ids), np.int64)
    out[order] = _reached(ids[order], linked)
    return out


def least_matches(size: int, percent: int) -> float:
    """Equal coordinates that the sketches of two linked sets have: six standard deviations below the mean."""
    share = percent / 100
    return size * share - 6 * (size * share * (1 - share)) ** 0.5


def _coordinates(marks) -> np.ndarray:
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), -1)


def _alike(least: float):
    """Whether the sketches of a document and of the first one in its band are similar."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                same = (_coordinates(batch.column(2)) == _coordinates(batch.column(3))).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(same >= least)], ["id", "hub", "alike"]
                )

    return run


def _similar_sketches(least: float):
    """Each document with the smallest one it reaches through similar sketches."""

    def run(table):
        table = table.sort_by("id")
        ids, marks = table.column("id").to_numpy(), _coordinates(table.column("marks"))
        reached = _reached(ids, lambda at, left: left[(marks[left] == marks[at]).sum(axis=1) >= least])
        return pa.table({"id": ids, "smallest": reached})

    return run


def _compare(percent: int):
    def run(table):
        ids = table.column("id").to_numpy()
        column = table.column("hashes").combine_chunks()
        flat, at = column.flatten().to_numpy(), column.offsets.to_numpy()
        at = at - at[0]
        sets = [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.table({"id": ids, "smallest": linked_to_smallest(ids, sets, percent)})

    return run


def similar_groups(sketches: DataFrame, members: DataFrame, hubs: DataFrame, least: float) -> DataFrame:
    """``id, component`` of documents connected by bands they share and at least ``least`` equal coordinates.

    ``sketches`` has ``id, marks``; ``members`` has ``id, band``; and ``hubs`` the smallest
    document and the number of documents of each shared band: ``band, hub, n``.
    """
    met = stage(members.join(hubs, "band").where("id > hub"), "shared-members")
    first = sketches.select(F.col("id").alias("hub"), F.col("marks").alias("first_marks"))
    compared = stage(
        met.select("id", "hub").distinct().join(sketches, "id").join(first, "hub")
        .select("id", "hub", "marks", "first_marks").mapInArrow(_alike(least), "id long, hub long, alike boolean"),
        "compared-sketches",
    )
    # Whoever is unlike the first document of a band may still be like any other there.  These
    # are dealt into blocks that each meet every block of the band's documents.
    unlike = stage(
        met.where("n > 2").join(compared.where("not alike"), ["id", "hub"], "left_semi").select("band", "id", "n"), "unlike-first"
    )
    blocks = small(stage(
        unlike.groupBy("band").agg(
            F.ceil(F.count("*") / F.lit(BLOCK_SKETCHES)).cast("int").alias("sides"),
            F.ceil(F.max("n") / F.lit(BLOCK_SKETCHES)).cast("int").alias("others"),
        ), "bands-to-compare",
    ))

    def own(blocks_: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks_)).cast("int")

    def each(blocks_: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks_) - 1))

    dealt = (
        unlike.join(blocks, "band").select("id", "band", own("sides").alias("a"), each("others").alias("b"))
        .union(members.join(blocks, "band").select("id", "band", each("sides").alias("a"), own("others").alias("b")))
        .distinct()
    )
    links = dealt.join(sketches, "id").groupBy("band", "a", "b").applyInArrow(_similar_sketches(least), "id long, smallest long")
    return connected_components(compared.where("alike").select("id", "hub").union(links.where("id <> smallest")))


def near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row with a ``doc_id``: ``doc_id, n_shingles,
    component_id, kept``.  ``component_id`` is the smallest id reachable through
    links and ``kept`` marks that document.  Texts without words (null, empty,
    blank) link with nothing and are kept.  Rows that repeat an id are one document
    holding each of their texts.  Rows without an id are left out.  Empty tables
    give empty results.
    """
    bare = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    sketched = stage(
        bare.mapInArrow(
            _sketches(width, bands, rows),
            "id long, n_shingles long, print_a long, print_b long, bands array<long>, marks binary",
        ),
        "sketches",
    )
    content = ["n_shingles", "print_a", "print_b"]
    folded = stage(
        sketched.where("n_shingles > 0").groupBy(*content)
        .agg(F.min_by(F.struct("id", "bands", "marks"), "id").alias("first"))
        .select(*content, "first.*"),
        "distinct-sets",
    )
    members = folded.select("id", F.explode("bands").alias("band"))
    hubs = stage(
        members.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1"), "shared-bands"
    )
    groups = similar_groups(folded.select("id", "marks"), members, hubs, least_matches(bands * rows, percent))
    groups = groups.union(groups.select(F.col("component").alias("id"), "component").distinct())
    grouped = stage(
        groups.join(folded.select("id", "n_shingles"), "id")
        .select("id", F.col("component").alias("group"), "n_shingles"),
        "groups",
    )
    # Many texts, each like the next, may be chained together.  A group so large that its blocks
    # outnumber the bands is compared band by band instead: each set then travels less often.
    largest = BLOCK_HASHES * bands
    chained = small(stage(
        grouped.groupBy("group").agg(F.sum("n_shingles").alias("held")).where(F.col("held") > largest).select("group"), "chained"
    ))
    by_band = (
        grouped.join(chained, "group", "left_semi").join(members, "id").join(hubs.select("band"), "band", "left_semi")
        .select("id", F.xxhash64("group", "band").alias("group"), "n_shingles")
    )
    grouped = stage(grouped.join(chained, "group", "left_anti").select("id", "group", "n_shingles").union(by_band), "compared")
    sets = (
        bare.join(small(grouped), "id").select("id", "text", "group")
        .mapInArrow(_sets(width), "id long, group long, hashes array<long>")
    )
    # A group above the block size is dealt into n blocks; block pair (a, b) meets in one task.
    blocks = grouped.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_HASHES)).cast("int").alias("n")
    )
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    dealt = (
        sets.join(small(stage(blocks, "blocks")), "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("id", "hashes", "group", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    links = dealt.groupBy("group", "a", "b").applyInArrow(_compare(percent), "id long, smallest long")
    labels = connected_components(links.where("id <> smallest"))
    # Back from representatives to every document.
    first = folded.join(labels, "id", "left").select(
        *content, F.coalesce("component", "id").alias("reached")
    )
    result = sketched.drop("bands", "marks").join(stage(first, "labels"), content, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("reached", "id").alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
