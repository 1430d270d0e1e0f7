"""Share out the suppliers' stock among the line items that wait for it.

Who gets what depends on all earlier lines of the same part and supplier, a running
sum.  One pair may hold a large share of all lines, so the lines are range-partitioned
by pair and place in the queue: each task sums its own stretch, and the totals of a
pair's earlier stretches (one row per pair and task) are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderbase.functions.text import char_equals
from orderbase.operators.audit import bounded_broadcast
from orderbase.schema import spec
from orderbase.session import shared_dir
from orderbase.warehouse import Warehouse

QUANTITY = "decimal(18,2)"


def allocate_stock(wh: Warehouse, open_status: str = "O") -> DataFrame:
    """What each open line item gets of its supplier's stock, earliest promised date first.

    The stock of a part and supplier is the greatest ``ps_availqty`` stored for them;
    missing and negative stock is 0.  Lines are served by ``l_commitdate``, then order key,
    line number and quantity (nulls last).  Each gets its quantity or what is left.  Rows equal
    in all columns are one line.  Returns ``l_orderkey, l_linenumber, l_partkey,
    l_suppkey, l_quantity, allocated``, one row per open line.
    """
    shared_dir(wh["lineitem"].sparkSession)
    stock = wh["partsupp"].groupBy(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey")).agg(
        F.greatest(F.max("ps_availqty"), F.lit(0)).cast(QUANTITY).alias("stock")
    )
    pair = ["l_partkey", "l_suppkey"]
    shown = ["l_orderkey", "l_linenumber", *pair, "l_quantity"]
    waiting = (
        wh["lineitem"].where(char_equals("l_linestatus", open_status)).select(*spec("lineitem").column_names).distinct()
        .select(*shown, "l_commitdate", F.greatest(F.coalesce("l_quantity", F.lit(0)), F.lit(0)).cast(QUANTITY).alias("wanted"))
        .join(stock, pair, "left")
    )
    queue = [F.col(c).asc_nulls_last() for c in ("l_commitdate", "l_orderkey", "l_linenumber", "l_quantity")]
    # Written, so that every line stays in its stretch.
    lines = waiting.repartitionByRange(*pair, *queue).withColumn("stretch", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*pair).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        lines.where("l_partkey IS NOT NULL AND l_suppkey IS NOT NULL").groupBy(*pair, "stretch").agg(F.sum("wanted").alias("sum"))
        .select(*pair, "stretch", F.sum("sum").over(earlier).alias("before")).where("before IS NOT NULL")
    )
    inside = Window.partitionBy(*pair, "stretch").orderBy(*queue).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("wanted").over(inside), F.lit(0)) + F.coalesce("before", F.lit(0))
    left = F.greatest(F.coalesce("stock", F.lit(0)) - taken, F.lit(0))
    return lines.join(bounded_broadcast(before), [*pair, "stretch"], "left").select(
        *shown, F.least("wanted", left).cast(QUANTITY).alias("allocated")
    )


ALLOCATE_STOCK_SQL = """
WITH stock AS (
  SELECT ps_partkey, ps_suppkey, greatest(max(ps_availqty), 0) AS stock FROM partsupps GROUP BY 1, 2
), waiting AS (
  SELECT l.*, greatest(coalesce(l_quantity, 0), 0) AS wanted, coalesce(stock, 0) AS stock
  FROM (SELECT DISTINCT * FROM order_lines WHERE rtrim(l_linestatus) = 'O') l
  LEFT JOIN stock ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
       CAST(least(wanted, greatest(stock - coalesce(sum(wanted) OVER (
         PARTITION BY l_partkey, l_suppkey
         ORDER BY l_commitdate NULLS LAST, l_orderkey NULLS LAST, l_linenumber NULLS LAST, l_quantity NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) AS DECIMAL(18,2)) AS allocated
FROM waiting
"""
