"""How customers and suppliers behave over many orders.

* :func:`customer_cohorts` -- customers grouped by the quarter of their first order,
  and what each group orders in every later quarter;
* :func:`suppliers_delaying_orders` -- suppliers that alone held up an order they
  shared with others.

Both fold the fact table before anything else, so that a customer or an order with
a large share of all rows becomes a few rows per task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderbase.warehouse import Warehouse

#: The date stored for orders whose real date is unknown.
UNKNOWN_DATE = date(1900, 1, 1)


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers per first and later order quarter, with what they spent.

    One row per ``cohort_quarter`` and ``order_quarter`` (first days of calendar
    quarters): ``cohort_size``, the ``customers`` of the cohort who ordered in that quarter,
    and ``total_spent`` over all their order rows.  Orders without a known date and those
    of customers that are not stored do not count.
    """
    quarter = F.trunc("o_orderdate", "quarter")
    spent = wh["orders"].where(F.col("o_orderdate") != F.lit(UNKNOWN_DATE)).groupBy(
        "o_custkey", quarter.alias("order_quarter")
    ).agg(F.sum("o_totalprice").alias("spent"))
    known = spent.join(wh["customer"], F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    cohorts = (
        known.withColumn("cohort_quarter", F.min("order_quarter").over(Window.partitionBy("o_custkey")))
        .groupBy("cohort_quarter", "order_quarter")
        .agg(F.count("*").alias("customers"), F.sum("spent").cast("decimal(28,2)").alias("total_spent"))
    )
    # All customers of a cohort order in its first quarter.  One row per pair of quarters is left here.
    first = F.max(F.when(F.col("order_quarter") == F.col("cohort_quarter"), F.col("customers")))
    return cohorts.select(
        "cohort_quarter", "order_quarter", first.over(Window.partitionBy("cohort_quarter")).alias("cohort_size"),
        "customers", "total_spent",
    )


CUSTOMER_COHORTS_SQL = """
WITH o AS (
  SELECT o_custkey, CAST(date_trunc('quarter', o_orderdate) AS DATE) AS q, o_totalprice
  FROM purchase_orders
  WHERE o_orderdate <> DATE '1900-01-01' AND o_custkey IN (SELECT c_custkey FROM customers)
), f AS (SELECT o_custkey, min(q) AS c FROM o GROUP BY 1)
SELECT c AS cohort_quarter, q AS order_quarter,
       (SELECT count(*) FROM f g WHERE g.c = f.c) AS cohort_size,
       count(DISTINCT o_custkey) AS customers, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS total_spent
FROM o JOIN f USING (o_custkey) GROUP BY f.c, q
"""


def suppliers_delaying_orders(wh: Warehouse) -> DataFrame:
    """Per supplier, the orders shared with other suppliers and those it alone delivered late.

    A supplier is late in an order if one of its lines there was received after the
    promised date.  Returns ``l_suppkey, shared_orders, delayed_orders`` for suppliers
    with a shared order.
    """
    late = F.coalesce(F.max(F.col("l_receiptdate") > F.col("l_commitdate")), F.lit(False)).cast("int")
    deliveries = (
        wh["lineitem"].where("l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL")
        .groupBy("l_orderkey", "l_suppkey").agg(late.alias("late"))
    )
    order = Window.partitionBy("l_orderkey")
    shared = deliveries.withColumns(
        {"suppliers": F.count("*").over(order), "late_suppliers": F.sum("late").over(order)}
    ).where("suppliers > 1")
    return shared.groupBy("l_suppkey").agg(
        F.count("*").alias("shared_orders"),
        F.count_if((F.col("late") == 1) & (F.col("late_suppliers") == 1)).alias("delayed_orders"),
    )


SUPPLIERS_DELAYING_ORDERS_SQL = """
WITH d AS (
  SELECT l_orderkey, l_suppkey, coalesce(bool_or(l_receiptdate > l_commitdate), false) AS late
  FROM order_lines WHERE l_suppkey IS NOT NULL GROUP BY 1, 2
)
SELECT a.l_suppkey, count(*) AS shared_orders,
       count(*) FILTER (WHERE a.late AND NOT EXISTS (
         SELECT 1 FROM d c WHERE c.l_orderkey = a.l_orderkey AND c.l_suppkey <> a.l_suppkey AND c.late)) AS delayed_orders
FROM d a
WHERE EXISTS (SELECT 1 FROM d b WHERE b.l_orderkey = a.l_orderkey AND b.l_suppkey <> a.l_suppkey)
GROUP BY 1
"""
