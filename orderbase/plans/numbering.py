"""Positions 1..n for the rows of a sorted result, computed in parallel.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
one task.  For results that grow with the data (the urgent-spend report has
one row per qualifying customer) the rows are numbered instead as follows:

1. sort globally (range partitioning; partition ``i`` holds only rows that
   sort before those of partition ``i + 1``) and checkpoint the sorted rows
   to the shared folder, which fixes partitions and their order;
2. count the rows of each partition -- one small row per partition;
3. turn the counts into start offsets with a running sum over that small
   table and broadcast it;
4. a row's position is its partition's offset plus its index inside the
   partition (taken from ``monotonically_increasing_id``, whose low 33 bits
   are exactly that index).

Only per-partition counts travel; no row leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderbase.session import shared_dir

_INDEX_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column (``int``) giving each row's place
    in ``order``.  The broadcast side holds one row per partition."""
    shared_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset")
    )
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_offset") + index + F.lit(1)).cast("int").alias(name),
    )
