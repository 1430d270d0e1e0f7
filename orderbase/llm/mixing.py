"""Mix sources to target token weights by entropy balancing.

Of all document rates that give each source its target number of words, entropy
balancing takes those closest (in Kullback-Leibler divergence) to using every
document once.  They have the form rate = exp(tilt * size), cut off at the most
copies allowed, with one tilt per source.  Newton steps on the convex dual find
all tilts at once; every step is one aggregation.  Rates are then rounded to
whole copies so that each source's total comes close to its target.

All work is built-in Spark SQL.  The driver sees only convergence flags.  What is kept
per source is written after every step, so Spark knows its size and broadcasts it
only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderbase.llm.staging import stage

#: Source weights in code-point order, repeating, and the most copies of a document.
WEIGHTS, MOST = (5, 2, 1), 3
#: Newton stops at this relative distance from the target.
TOLERANCE, STEPS = 1e-4, 40
#: Thresholds tried at once per pass when rates are rounded, and single-document corrections.
GRID, CORRECTIONS = 12, 4
#: Draws are multiples of this; closer thresholds round alike.
DRAW_STEP = 1 / (1 << 40)

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Target words per source: shares by weight, stopped at ``most`` times the source's size.

    ``sizes`` holds ``source, size`` per document.  What a stopped source leaves is
    shared again by weight among the others until none is above its stop.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    sources = stage(sums.withColumn("weight", weight.cast("double")), "sources")
    total, everyone = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (everyone or 1), None
    stop = F.lit(most) * F.col("source_size")
    while level != before:
        before = level
        free = F.col("weight") * level < stop
        fixed, shares = sources.agg(
            F.coalesce(F.sum(F.when(~free, stop)), F.lit(0)), F.sum(F.when(free, F.col("weight")))
        ).first()
        level = ((total or 0) - fixed) / shares if shares else level
    return sources.select("source", "source_size", F.least(F.col("weight") * level, stop.cast("double")).alias("target"))


def _rate(tilt: Column, size: Column, most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * size, F.lit(50.0))))


def _tilts(classes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Solve sum(n * size * rate) = target for every source's tilt.

    ``classes`` counts documents by source and size.  A Newton step that leaves the
    bracket known to hold the solution is replaced by the bracket's middle.
    """
    words = F.col("n") * F.col("size")
    unit = classes.groupBy("source").agg(
        F.min("size").alias("least"), (F.sum(words * F.col("size")) / F.sum(words)).alias("usual")
    )
    # At the upper end even the shortest document reaches the most copies.
    ratio = F.greatest(F.col("target"), F.lit(1e-9)) / F.col("source_size")
    state = targets.join(unit, targets["source"].eqNullSafe(unit["source"])).select(
        targets["source"], "source_size", "target", (F.log(ratio) / F.col("usual")).alias("tilt"),
        F.when(ratio < 1, F.lit(-50.0)).otherwise(F.lit(0.0)).alias("low"),
        F.when(ratio < 1, F.lit(0.0)).otherwise(F.log(F.lit(float(most))) / F.col("least") + 1e-12).alias("high"),
        F.lit(False).alias("done"),
    )
    state = stage(state, "tilts")
    for _ in range(STEPS):
        now = state
        rate = _rate(F.col("tilt"), F.col("size"), most)
        sums = classes.join(now, classes["source"].eqNullSafe(now["source"])).groupBy(now["source"]).agg(
            *[F.first(c).alias(c) for c in ("source_size", "target", "tilt", "low", "high")],
            F.sum(words * rate).alias("value"),
            F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("value") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - gap / F.col("slope")
        inside = (F.col("slope") > 0) & (step > low) & (step < high)
        done = (F.abs(gap) <= TOLERANCE * F.col("target")) | (high - low < 1e-13)
        state = stage(
            sums.select(
                "source", "source_size", "target",
                F.when(done, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            ),
            "tilts",
        )
        if not state.where("not done").take(1):
            break
    return state


def _copies(rate: Column, draw: Column, shift: Column, most: int) -> Column:
    """Whole copies of a document: its rate, rounded up if its draw is below the fraction plus shift."""
    return F.least(F.lit(most), F.greatest(F.lit(0), F.floor(rate + F.lit(1.0) - draw + shift))).cast("long")


def _key() -> Column:
    """What equal documents share, whatever the partitions, so that reruns agree."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text").alias("key")


def _draw(key: Column) -> Column:
    """A repeatable number in (0, 1] per document."""
    return (F.pmod(key, F.lit(1 << 40)) + 1) * DRAW_STEP


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST
) -> tuple[DataFrame, DataFrame]:
    """Choose how often each document is used.

    Returns the sized documents (``doc_id, source, size, tilt, target, ..., copies``) and
    the plan per source.  See ``mixed_sizes`` and ``mix`` for the two uses.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key()), "sizes")
    # Rows that repeat a document share its draw, and count as often as they occur.
    units = stage(sized.groupBy("source", "size", "key").agg(F.count("*").alias("n")), "units")
    targets = stage(source_targets(sized, weights, most), "targets")
    classes = stage(
        units.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n")), "size-classes"
    )
    tilts = _tilts(classes, targets, most).select("source", "tilt")
    plan = targets.join(tilts, targets["source"].eqNullSafe(tilts["source"]), "left").select(
        targets["source"], "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt"),
        F.lit(-1.0).alias("low"), F.lit(1.0).alias("high"), F.lit(0.0).alias("shift"),
        F.array().cast("array<struct<key:bigint,change:bigint>>").alias("changes"),
    )
    plan = stage(plan, "plan")
    kept = ("source_size", "target", "tilt")
    # The total taken rises with the shift, document by document: narrow it down to the step below the target,
    # until less than a usual document is missing or, where rows share a draw, no threshold lies between.
    open_sources = True
    while open_sources:
        width = (F.col("high") - F.col("low")) / GRID
        taken = F.array(*[
            F.sum(F.col("n") * F.col("size") * _copies(F.col("rate"), F.col("draw"), F.col("low") + width * k, most))
            for k in range(GRID)
        ])
        sums = _planned(units, plan, most).groupBy("source").agg(
            *[F.first(c).alias(c) for c in (*kept, "low", "high", "changes")], taken.alias("taken"),
            F.coalesce(F.avg(F.when(F.col("size") > 0, F.col("size"))), F.lit(0.0)).alias("usual"),
        )
        below = F.greatest(F.size(F.filter("taken", lambda t: t <= F.col("target"))) - 1, F.lit(0))
        rest = F.col("target") - F.get("taken", below)
        plan = stage(
            sums.select(
                "source", *kept, (F.col("low") + width * below).alias("low"),
                (F.col("low") + width * (below + 1)).alias("high"), (F.col("low") + width * below).alias("shift"),
                "changes", rest.alias("rest"), ((F.abs(rest) <= F.col("usual")) | (width < DRAW_STEP)).alias("done"),
            ),
            "plan",
        )
        open_sources = bool(plan.where("not done").take(1))
    plan = plan.drop("done")
    # What is left is about one document at most: add or drop a copy of the one that fits best.
    for _ in range(CORRECTIONS):
        change = F.signum("rest").cast("long")
        after = F.col("rest") - change * F.col("size") * F.col("n")
        fits = (F.col("copies") + change).between(0, most) & (F.abs(after) < F.abs("rest"))
        choice = F.struct(F.abs(after).alias("by"), F.struct("key", change.alias("change")).alias("found"), after.alias("rest"))
        best = _planned(units, plan, most).groupBy("source").agg(
            *[F.first(c).alias(c) for c in (*kept, "shift", "changes")], F.first("rest").alias("before"),
            F.min(F.when(fits, choice)).alias("best"),
        )
        plan = stage(
            best.select(
                "source", *kept, "shift",
                F.when(F.col("best").isNull(), F.col("changes"))
                .otherwise(F.concat("changes", F.array("best.found"))).alias("changes"),
                F.coalesce("best.rest", "before").alias("rest"),
            ),
            "plan",
        )
    return sized, plan


def _planned(sized: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """``sized`` (``key, source, size``) with its source's plan and ``rate, draw, copies``."""
    of = plan.withColumnRenamed("source", "plan_source")
    changed = F.aggregate(
        F.filter("changes", lambda x: x["key"] == F.col("key")), F.lit(0).cast("long"),
        lambda total, x: total + x["change"],
    )
    whole = _copies(F.col("rate"), F.col("draw"), F.col("shift"), most)
    return (
        sized.join(of, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
        .withColumn("rate", _rate(F.col("tilt"), F.col("size"), most))
        .withColumn("draw", _draw(F.col("key")))
        .withColumn("copies", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most), whole + changed))).otherwise(0))
    )


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs an integer ``doc_id``, ``source`` and ``text``.  Returns one row per
    input row: ``doc_id, source, size, source_size, target, copies, taken``, where
    ``taken`` is ``copies * size``.  Null and empty texts have size 0 and are not taken.
    A null source is a source of its own.  Rows equal in id and text are used equally often.
    """
    sized, plan = plan_mix(docs, weights, most)
    return _planned(sized, plan, most).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix uses it, with its columns."""
    _, plan = plan_mix(docs, weights, most)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    keyed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(), row)
    repeated = _planned(keyed, plan, most).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )
    return repeated.select("row.*")
