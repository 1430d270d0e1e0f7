"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.session import new_stage_dir

#: A table of at most this many rows of a few numbers each may be broadcast.
BROADCAST_ROWS = 200_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there."""
    spark = df.sparkSession
    path = new_stage_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(staged: DataFrame, items: Column | None = None) -> DataFrame:
    """A staged table of narrow rows, marked for broadcast only if its counted size allows it.

    ``items`` is the number of entries a row holds, for rows with lists.
    """
    held = staged.agg(F.coalesce(F.sum(F.greatest(items, F.lit(1))), F.lit(0))).first()[0] if items is not None else staged.count()
    return F.broadcast(staged) if held <= BROADCAST_ROWS else staged
