"""Text quality scores from a kernel model over document statistics.

Each text becomes a short vector of statistics.  Random Fourier features
approximate a Gaussian kernel on them, every partition sums its share of the
normal equations, and the driver solves one small ridge system.  Isotonic
regression on out-of-fold scores turns the result into calibrated scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbase.llm.staging import stage

#: Fourier features, ridge penalty, kernel width in standard deviations, isotonic bins.
FEATURES, PENALTY, WIDTH, BINS = 256, 0.1, 8.0, 400
FOLDS = 2
_STATISTICS = 20


def statistics(text: str | None) -> list[float]:
    """Twenty statistics of the whole text: shares of characters, word shapes and repeats."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * _STATISTICS
    n, w = len(raw), len(words)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = seen[seen > 0] / n
    marks = np.concatenate([seen[33:48], seen[58:65], seen[91:97], seen[123:127]])
    size = np.fromiter(map(len, words), np.int64, w)
    lines = [x for x in raw.split(b"\n") if x]
    return [
        np.log1p(w) / 10,
        np.log1p(n / w),
        size.std() / (n / w),
        seen[65:91].sum() / n,
        seen[97:123].sum() / n,
        seen[48:58].sum() / n,
        seen[128:].sum() / n,
        marks.sum() / n,
        (marks.sum() - seen[44] - seen[46]) / n,
        marks.max() / n,
        (seen[44] + seen[46]) / w,
        seen[33] / w,
        seen[124] / w,
        seen[10] / w,
        float(-(share * np.log(share)).sum()),
        len(set(words)) / w,
        sum(map(bytes.__eq__, words, words[1:])) / w,
        sum(map(bytes.isupper, words)) / w,
        (size == 1).mean(),
        len(set(lines)) / max(1, len(lines)),
    ]


def _statistics(batches):
    for batch in batches:
        values = [statistics(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "stats"]
        )


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, _STATISTICS)


class KernelModel:
    """Random Fourier features of standardised statistics, ridge weights and calibration."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.directions = random.normal(size=(_STATISTICS, FEATURES)) / WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(z), 1))])

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(raw, *self.steps), 0, 1)


def _partial_sums(model: KernelModel):
    """One row per partition: for each fold the sums of x x', x y."""

    def run(batches):
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            fold = batch.column(2).to_numpy(zero_copy_only=False)
            for k in range(FOLDS):
                own = x[fold == k]
                sums[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    return run


def _solve(sums: np.ndarray) -> np.ndarray:
    penalty = np.eye(FEATURES + 1) * PENALTY
    penalty[-1, -1] = 1e-6
    return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: centres and means of the blocks of the best increasing fit."""
    blocks: list[list[float]] = []
    for xi, yi, ni in sorted(zip(x, y, n, strict=True)):
        blocks.append([xi * ni, yi * ni, ni])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    b = np.array(blocks)
    return b[:, 0] / b[:, 2], b[:, 1] / b[:, 2]


def fit(labelled: DataFrame, seed: int = 7) -> KernelModel | None:
    """Fit on ``doc_id, stats, label`` (label 0 or 1).  None if there is no labelled row.

    Only sums leave the executors: means, normal equations, and label counts per score bin.
    """
    moments = labelled.agg(
        F.array(*[F.avg(F.col("stats")[i]) for i in range(_STATISTICS)]),
        F.array(*[F.stddev_pop(F.col("stats")[i]) for i in range(_STATISTICS)]),
    ).first()
    if moments[0][0] is None:
        return None
    mean, spread = (np.array(m, float) for m in moments)
    model = KernelModel(mean, np.maximum(spread, 1e-6), seed)
    rows = labelled.select(
        "stats", F.col("label").cast("double"),
        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    shape = (FOLDS, FEATURES + 1, FEATURES + 2)
    sums = (
        rows.mapInArrow(_partial_sums(model), "sums binary").rdd
        .map(lambda row: np.frombuffer(row[0]).reshape(shape))
        .treeReduce(np.add)
    )
    others = [_solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)]
    model.weights = _solve(sums.sum(axis=0))

    def out_of_fold(batches):
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            fold = batch.column(2).to_numpy(zero_copy_only=False)
            raw = np.choose(fold, [x @ w for w in others])
            bins = np.clip(np.floor((raw + 0.5) / 2 * BINS), 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bins), pa.array(raw), batch.column(1)], ["bin", "raw", "label"]
            )

    scored = rows.mapInArrow(out_of_fold, "bin long, raw double, label double")
    bins = scored.groupBy("bin").agg(F.avg("raw"), F.avg("label"), F.count("*")).collect()
    model.steps = isotonic(*(np.array([b[i] for b in bins], float) for i in (1, 2, 3)))
    return model


def _scores(model: KernelModel | None):
    def run(batches):
        for batch in batches:
            if model is None:
                score = np.full(batch.num_rows, 0.5)
            else:
                score = model.calibrated(model.features(_matrix(batch.column(1))) @ model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id, text``) for quality, from 0 to 1.

    ``labels`` holds ``doc_id, label`` with label 1 for good text; null labels and
    ids unknown to ``docs`` are ignored.  Only statistics of the text enter a score,
    so equal texts score alike.  Null, empty and blank texts share one vector of
    zeros and are scored from it.  Without any label every score is 0.5.  Returns
    ``doc_id, score``, one row per input row, repeated and null ids included.
    """
    stats = stage(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_statistics, "doc_id long, stats array<double>"),
        "statistics",
    )
    known = labels.select(F.col("doc_id").cast("long"), "label").where("label is not null")
    model = fit(stage(stats.join(known, "doc_id"), "labelled"))
    return stats.mapInArrow(_scores(model), "doc_id long, score double")
