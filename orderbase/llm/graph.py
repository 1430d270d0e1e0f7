"""Connected components of a link table by alternating star contraction.

Each round rewires links towards the smallest known id.  Rows never exceed the
number of links plus vertices.  A vertex of very high degree is only ever joined with
one row, its current minimum.  The minima are written first: joined with a stored
table, the links of one vertex may be split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbase.llm.staging import small, stage


def _minimum(links: DataFrame) -> DataFrame:
    return small(stage(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to its smallest neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_minimum(both), "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them.  Links have u > v."""
    least = _minimum(links)
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every vertex with a smaller neighbour has just one, which has none itself."""
    ends = links.select("u", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("v", F.lit(0), F.lit(1))
    )
    below = F.sum("below")
    return not ends.groupBy("u").agg(below.alias("n"), F.max("above").alias("above")).where("n + above > 1 and n > 0").take(1)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest id it can reach.

    ``links`` has two integer columns, the ends of each link, in any order.
    Returns ``id, component`` for vertices with a link to another vertex; the
    smallest vertex of a component is left out, as are self-links and nulls.
    """
    a, b = links.columns[:2]
    current = stage(
        links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .where("u > v")
        .distinct(),
        "links",
    )
    while not _is_settled(current):
        current = stage(_small_star(_large_star(current)), "links")
    return current.select(F.col("u").alias("id"), F.col("v").alias("component"))
