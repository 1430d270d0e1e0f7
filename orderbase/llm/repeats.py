"""Stretches of text in which the same words come round again and again.

Looping text ("all rights reserved all rights reserved ...") spoils training.  A
*run* is a longest stretch of consecutive words in which every word equals the one
``period`` words before it.  Runs are found exactly, on whole texts:

1. A suffix array orders all places of a text by the words that follow; the number
   of words that neighbours share cuts it into intervals of places followed by the
   same ``depth`` words.
2. Two places of an interval that lie ``depth`` words apart start a phrase said twice
   in a row.  Only members of the smaller parts of an interval are tried, which is
   enough to find the last such pair of every run and keeps the work near-linear.
3. Each pair is rotated left as far as the repetition goes, which gives the run.

The texts of a batch are searched together, with words that are equal only within
one text.  The tree of intervals is never built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words searched at once; a longer text is searched alone.
SEARCH_WORDS = 200_000

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places in the order of the words that follow them, and ``ranks``.

    ``ranks[k]`` is equal for two places exactly if their next ``2**k`` words are equal.
    The last of them holds every place's position in the order.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    key, tied, rank, ranks = words[order], np.arange(n), np.full(n + 1, -1), []
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        ranks.append(rank.astype(np.int32))
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order, ranks
        # Places that still tie are ordered by the rank of what follows the words compared.
        here, width = order[tied], 1 << (len(ranks) - 1)
        key = rank[here] * (n + 1) + rank[np.minimum(here + width, n)] + 1
        by = np.argsort(key, kind="stable")
        order[tied], key = here[by], key[by]


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on, or before them if ``back``.  Needs ``a < b``."""
    n, total = len(ranks[0]) - 1, np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        width = 1 << k
        x, y = (a - total - width, b - total - width) if back else (a + total, b + total)
        inside = (x >= 0) & (y < n)
        total += width * (inside & (ranks[k][np.clip(x, 0, n)] == ranks[k][np.clip(y, 0, n)]))
    return total


def interval_bounds(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the nearest ones before and after it whose depth is smaller."""
    values = depth.tolist()
    before, after, open_ = [0] * len(values), [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            after[open_.pop()] = at
        if open_:
            top = open_[-1]
            before[at] = before[top] if values[top] == value else top
        open_.append(at)
    return np.array(before), np.array(after)


def _smaller_parts(order: np.ndarray, depth: np.ndarray, least_members: int):
    """Members of all parts but the largest of each interval: place, depth, and bounds of the interval."""
    before, after = interval_bounds(np.append(depth, 0))
    cut = np.flatnonzero(depth)
    cut = cut[after[cut] - before[cut] >= least_members]
    cut = cut[np.lexsort((cut, depth[cut], before[cut]))]
    if not len(cut):
        return (np.empty(0, np.int64),) * 4
    # An interval is cut into parts wherever neighbours share just its depth.
    same = (before[cut][1:] == before[cut][:-1]) & (depth[cut][1:] == depth[cut][:-1])
    opens, closes = np.append(True, ~same), np.append(~same, True)
    interval = np.cumsum(opens) - 1
    start = np.concatenate([before[cut][opens], cut])
    stop = np.concatenate([cut[opens], np.where(closes, after[cut], np.append(cut[1:], 0))])
    part_of = np.concatenate([interval[opens], interval])
    by = np.lexsort((stop - start, part_of))
    by = by[np.append(part_of[by][1:] == part_of[by][:-1], False)]  # the last, largest part is left out
    start, size, first = start[by], (stop - start)[by], cut[opens][part_of[by]]
    places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    return order[places], *(np.repeat(x[first], size) for x in (depth, before, after))


def find_runs(words: np.ndarray, least_times: int, least_words: int) -> np.ndarray:
    """Runs of at least ``least_times`` periods and ``least_words`` words: rows of start, end, period."""
    if not len(words):
        return np.empty((0, 3), np.int64)
    order, ranks = suffix_order(words)
    depth = np.append(0, shared_words(ranks, np.minimum(order[1:], order[:-1]), np.maximum(order[1:], order[:-1])))
    place, period, low, high = _smaller_parts(order, depth, least_times)
    n, found = len(words), []
    for other in (place + period, place - period):
        inside = (other >= 0) & (other < n)
        rank = ranks[-1][np.where(inside, other, 0)]
        pair = inside & (rank >= low) & (rank < high)
        found.append(np.stack([np.minimum(place, other)[pair], period[pair]]))
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # The last pair of a run: what follows it breaks the repetition.
    end = start + 2 * period
    last = (end == n) | (words[start + period] != words[np.minimum(end, n - 1)])
    start, period, end = start[last], period[last], end[last]
    start = start - shared_words(ranks, start, start + period, back=True)
    long = end - start >= np.maximum(least_words, least_times * period)
    runs = np.stack([start, end, period], axis=1)[long]
    # A stretch that repeats after p words also repeats after 2p, 3p, ...: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _search(texts: list[list[bytes]], least_times: int, least_words: int):
    """Runs of each text, and the text with only the first period of every run."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, sizes.sum())
    words += np.repeat(np.arange(len(texts)) * len(numbers), sizes)
    runs = find_runs(words, least_times, least_words)
    inner = np.zeros(len(words) + 1, np.int64)
    np.add.at(inner, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inner, runs[:, 1], -1)
    kept = np.cumsum(inner) == 0
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins + sizes, runs[:, 0], side="right")
    found: list[list[dict]] = [[] for _ in texts]
    for text, (start, end, period) in zip(owner.tolist(), runs.tolist(), strict=True):
        found[text].append({"start": start - int(begins[text]), "length": end - start, "period": period})
    left = [
        b" ".join(t if not f else [w for w, k in zip(t, kept[b : b + len(t)].tolist(), strict=True) if k])
        for t, f, b in zip(texts, found, begins.tolist(), strict=True)
    ]
    return found, left


def _runs(least_times: int, least_words: int):
    def answer(ids, texts):
        found, left = _search(texts, least_times, least_words)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(found, RUN_TYPE),
             pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    def run(batches):
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or "").encode().split()
                if texts and held + len(words) > SEARCH_WORDS:
                    yield answer(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                held += len(words)
        if texts:
            yield answer(ids, texts)

    return run


def repeated_stretches(docs: DataFrame, *, least_times: int = 4, least_words: int = 6) -> DataFrame:
    """Find the runs of every text and collapse each to its first period.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.  Words
    are split at ASCII white space and compared exactly.  Returns one row per row:
    ``doc_id``; ``n_words``; ``runs``, each with its first word's number ``start`` (from
    0), its ``length`` and ``period`` in words, by start, then period; and ``collapsed``, the
    words outside every run or within the first period of all runs that hold them, joined
    by one space.  A run has at least ``least_times`` (2 or more) periods and ``least_words`` words.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.  Rows
    without an id and rows that repeat one are searched like any other.
    """
    if least_times < 2:
        raise ValueError("a run repeats at least once")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _runs(least_times, least_words),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )
