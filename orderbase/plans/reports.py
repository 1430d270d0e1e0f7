"""The three order reports, and the jobs built on them.

* :func:`recent_orders_in_region` -- the ``k`` latest orders of customers in
  one region;
* :func:`urgent_spend_in_top_segment` -- spend per customer on urgent,
  unfinished orders outside one region, within the market segment that has
  the most customers;
* :func:`lineitems_by_priority` -- line items per order priority for orders
  placed in a date range.

Every constant of the reports is a keyword argument.  Ties that the plain
sort keys leave open are broken on the keys (``o_orderkey``, ``c_custkey``,
segment name) so the results are reproducible.

Plans are shaped for large inputs: the fact side of each join is
aggregated per join key *before* the shuffle (map-side partial aggregation
folds hot keys, such as one customer with a large share of all orders,
into one row per task), and the aggregate's hash partitioning is then reused
by the join and the final aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderbase.functions.text import char_differs, char_equals, char_value, render_row
from orderbase.operators.relational import (
    customer_geography,
    in_date_range,
    latest_first,
    order_geography,
    top_segment,
)
from orderbase.session import shared_dir
from orderbase.warehouse import Warehouse

SPEND_TYPE = "decimal(28,2)"


def recent_orders_in_region(wh: Warehouse, region: str = "AMERICA", k: int = 10) -> DataFrame:
    """The ``k`` most recent orders placed by customers of ``region``.

    The region filter reaches the region scan and, through the broadcast
    nation/region join, narrows the customers before they meet the orders;
    the cut is a ``TakeOrderedAndProject`` (per-task top ``k``, no global
    sort).
    """
    rows = order_geography(wh, ["o_orderkey", "o_totalprice", "o_orderdate"]).where(
        char_equals("r_name", region)
    )
    return (
        rows.select("o_orderkey", "o_totalprice", "o_orderdate")
        .orderBy(*latest_first())
        .limit(k)
    )


RECENT_ORDERS_IN_REGION_SQL = """
SELECT o.o_orderkey, o.o_totalprice, o.o_orderdate
FROM purchase_orders o
JOIN customers c ON o.o_custkey = c.c_custkey
JOIN nations n ON c.c_nationkey = n.n_nationkey
JOIN regions r ON n.n_regionkey = r.r_regionkey
WHERE rtrim(r.r_name) = 'AMERICA'
ORDER BY o.o_orderdate DESC NULLS LAST, o.o_orderkey ASC NULLS LAST,
         o.o_totalprice ASC NULLS LAST
LIMIT 10
"""


def urgent_spend_in_top_segment(
    wh: Warehouse,
    priority: str = "1-URGENT",
    exclude_status: str = "F",
    exclude_region: str = "EUROPE",
) -> DataFrame:
    """Spend per customer on urgent, unfinished orders outside a region.

    Only customers of the segment with the most customer rows count (the
    segment is a scalar subquery over the whole customer table).  The
    orders are summed per ``o_custkey`` first; each customer row that
    passes the segment and region tests then contributes its key's sum, so
    repeated customer rows multiply exactly as a row-level join would.
    """
    orders = wh["orders"].where(
        char_equals("o_orderpriority", priority) & char_differs("o_orderstatus", exclude_status)
    )
    spend = orders.groupBy("o_custkey").agg(F.sum("o_totalprice").alias("spent"))
    customers = customer_geography(wh, ["c_mktsegment"]).where(
        char_differs("r_name", exclude_region)
        & (char_value("c_mktsegment") == top_segment(wh))
    )
    per_row = spend.join(customers.select("c_custkey"), F.col("o_custkey") == F.col("c_custkey"))
    return (
        per_row.groupBy("c_custkey")
        .agg(F.sum("spent").cast(SPEND_TYPE).alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("c_custkey").asc_nulls_last())
    )


_URGENT_SPEND_BODY = """
WITH top AS (
  SELECT rtrim(c_mktsegment) AS seg FROM customers GROUP BY 1
  ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 1
), report AS (
  SELECT c.c_custkey, CAST(sum(o.o_totalprice) AS DECIMAL(28,2)) AS total_spent
  FROM purchase_orders o
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN nations n ON c.c_nationkey = n.n_nationkey
  JOIN regions r ON n.n_regionkey = r.r_regionkey
  WHERE rtrim(o.o_orderpriority) = '1-URGENT'
    AND rtrim(o.o_orderstatus) <> 'F'
    AND rtrim(r.r_name) <> 'EUROPE'
    AND rtrim(c.c_mktsegment) = (SELECT seg FROM top)
  GROUP BY c.c_custkey
)
"""

URGENT_SPEND_IN_TOP_SEGMENT_SQL = (
    _URGENT_SPEND_BODY
    + """
SELECT c_custkey, total_spent FROM report
ORDER BY total_spent DESC NULLS LAST, c_custkey ASC NULLS LAST
"""
)


def lineitems_by_priority(
    wh: Warehouse, start: date = date(1997, 4, 1), end: date = date(2003, 4, 1)
) -> DataFrame:
    """Line items per order priority, for orders placed in ``[start, end)``.

    Line items are counted per ``l_orderkey`` before the join (only that one
    column of the largest table is read), so the shuffle carries one row per
    order key and task instead of one per line item.
    """
    lines = wh["lineitem"].groupBy("l_orderkey").agg(F.count("*").alias("lines"))
    orders = wh["orders"].where(in_date_range("o_orderdate", start, end)).select(
        "o_orderkey", char_value("o_orderpriority").alias("o_orderpriority")
    )
    pairs = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return (
        pairs.groupBy("o_orderpriority")
        .agg(F.sum("lines").cast("long").alias("num_items"))
        .orderBy(F.col("o_orderpriority").asc_nulls_last())
    )


LINEITEMS_BY_PRIORITY_SQL = """
SELECT rtrim(o.o_orderpriority) AS o_orderpriority, count(*) AS num_items
FROM order_lines l JOIN purchase_orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate >= DATE '1997-04-01' AND o.o_orderdate < DATE '2003-04-01'
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def recent_orders_by_region(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` latest orders of each region's customers, in one pass.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle (``WindowGroupLimit``), so each task forwards at most ``k``
    rows per region and no region's orders gather in one task.
    """
    rows = order_geography(wh, ["o_orderkey", "o_totalprice", "o_orderdate"]).where(
        F.col("r_name").isNotNull()
    )
    w = Window.partitionBy("r_name").orderBy(*latest_first())
    return (
        rows.select("r_name", "o_orderkey", "o_totalprice", "o_orderdate")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("r_name", "position", "o_orderkey", "o_totalprice", "o_orderdate")
    )


RECENT_ORDERS_BY_REGION_SQL = """
SELECT r_name, position, o_orderkey, o_totalprice, o_orderdate FROM (
  SELECT rtrim(r.r_name) AS r_name, o.o_orderkey, o.o_totalprice, o.o_orderdate,
         CAST(row_number() OVER (PARTITION BY rtrim(r.r_name)
           ORDER BY o.o_orderdate DESC NULLS LAST, o.o_orderkey ASC NULLS LAST,
                    o.o_totalprice ASC NULLS LAST) AS INTEGER) AS position
  FROM purchase_orders o
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN nations n ON c.c_nationkey = n.n_nationkey
  JOIN regions r ON n.n_regionkey = r.r_regionkey
  WHERE r.r_name IS NOT NULL
) WHERE position <= 10
"""


def profit_by_nation_and_year(wh: Warehouse) -> DataFrame:
    """Profit on line items per supplier nation and order year.

    Profit is the discounted price less the supply cost of the quantity sold.  Amounts
    are summed per supplier and year before nations are joined, so a supplier with
    very many line items is a few rows from then on.
    """
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount")) - F.col("ps_supplycost") * F.col("l_quantity")
    sold = (
        wh["lineitem"]
        .join(wh["orders"].select("o_orderkey", F.year("o_orderdate").alias("order_year")), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(wh["partsupp"], (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .groupBy("l_suppkey", "order_year")
        .agg(F.sum(amount).alias("profit"))
    )
    nations = wh["supplier"].join(wh["nation"], F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", char_value("n_name").alias("n_name")
    )
    return (
        sold.join(nations, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("n_name", "order_year")
        .agg(F.sum("profit").cast("decimal(38,4)").alias("profit"))
    )


PROFIT_BY_NATION_AND_YEAR_SQL = """
SELECT rtrim(n.n_name) AS n_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity) AS DECIMAL(38, 4)) AS profit
FROM order_lines l
JOIN purchase_orders o ON l.l_orderkey = o.o_orderkey
JOIN suppliers s ON l.l_suppkey = s.s_suppkey
JOIN nations n ON s.s_nationkey = n.n_nationkey
JOIN partsupps ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
GROUP BY 1, 2
"""


def cheapest_supplier_by_region(wh: Warehouse) -> DataFrame:
    """The lowest offer for every part in every region; ties go to the smallest supplier key."""
    places = (
        wh["supplier"].join(wh["nation"], F.col("s_nationkey") == F.col("n_nationkey"))
        .join(wh["region"], F.col("n_regionkey") == F.col("r_regionkey"))
        .select("s_suppkey", char_value("r_name").alias("r_name")).distinct()
    )
    return (
        wh["partsupp"].where("ps_supplycost IS NOT NULL")
        .join(places, F.col("ps_suppkey") == F.col("s_suppkey"))
        .groupBy("r_name", "ps_partkey")
        .agg(F.min(F.struct("ps_supplycost", "ps_suppkey")).alias("best"))
        .select("r_name", "ps_partkey", "best.ps_suppkey", "best.ps_supplycost")
    )


CHEAPEST_SUPPLIER_BY_REGION_SQL = """
SELECT r_name, ps_partkey, ps_suppkey, ps_supplycost FROM (
  SELECT rtrim(r.r_name) AS r_name, ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost,
         row_number() OVER (PARTITION BY rtrim(r.r_name), ps.ps_partkey
           ORDER BY ps.ps_supplycost, ps.ps_suppkey) AS place
  FROM partsupps ps
  JOIN suppliers s ON ps.ps_suppkey = s.s_suppkey
  JOIN nations n ON s.s_nationkey = n.n_nationkey
  JOIN regions r ON n.n_regionkey = r.r_regionkey
  WHERE ps.ps_supplycost IS NOT NULL
) WHERE place = 1
"""


def with_positions(report: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of ``report`` in ``order``, numbered from 1.

    The cut happens first (a per-task top ``k``); numbering then runs over
    at most ``k`` rows, so the single window partition is bounded by ``k``.
    """
    cut = report.orderBy(*order).limit(k)
    return cut.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def preview_with_total(wh: Warehouse, n: int = 50, **params) -> DataFrame:
    """The first ``n`` rows of the urgent-spend report and its full row count.

    The report is written once to the shared folder, then cut and counted there, so the
    orders are summed once and no report row travels to the driver to be counted.
    """
    shared_dir(wh["orders"].sparkSession)
    report = urgent_spend_in_top_segment(wh, **params).checkpoint()
    total = report.agg(F.count("*")).scalar()
    order = [F.col("total_spent").desc_nulls_last(), F.col("c_custkey").asc_nulls_last()]
    return report.orderBy(*order).limit(n).select("c_custkey", "total_spent", total.alias("total_rows"))


PREVIEW_WITH_TOTAL_SQL = (
    _URGENT_SPEND_BODY
    + """
SELECT c_custkey, total_spent, count(*) OVER () AS total_rows FROM report
ORDER BY total_spent DESC NULLS LAST, c_custkey ASC NULLS LAST
LIMIT 50
"""
)


def format_rows(wh: Warehouse, region: str = "AMERICA", k: int = 10) -> DataFrame:
    """Each row of the recent-orders report as one printable line.

    Every value is followed by ``' | '`` (the last too); keys print as
    integers, prices with two decimals, dates as ``YYYY-MM-DD`` and NULL as
    ``null``.
    """
    report = recent_orders_in_region(wh, region=region, k=k)
    numbered = with_positions(report, latest_first(), k)
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        render_row("o_orderkey", "o_totalprice", "o_orderdate").alias("line"),
    )


FORMAT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_orderdate DESC NULLS LAST, o_orderkey ASC NULLS LAST,
                                o_totalprice ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(CAST(o_orderkey AS VARCHAR), 'null') || ' | ' ||
       coalesce(CAST(o_totalprice AS VARCHAR), 'null') || ' | ' ||
       coalesce(strftime(o_orderdate, '%Y-%m-%d'), 'null') || ' | ' AS line
FROM (""" + RECENT_ORDERS_IN_REGION_SQL + """) t
"""


def region_order_summary(wh: Warehouse) -> DataFrame:
    """Orders, customers and total order value per customer region.

    Counts follow the row-level join of orders, customers, nations and
    regions: ``order_rows`` counts joined rows (a repeated customer row
    counts its orders again), ``customers`` counts the distinct customer
    keys with at least one joined order, and ``total_value`` sums the order
    prices.  Orders are first folded to one row per ``o_custkey`` (count and
    sum), so a customer holding a large share of all orders travels through
    the shuffle as one row per task, and the distinct count works on
    customer keys, not order rows.
    """
    per_key = wh["orders"].groupBy("o_custkey").agg(
        F.count("*").alias("orders"), F.sum("o_totalprice").alias("value")
    )
    customers = customer_geography(wh, []).select("c_custkey", "r_name")
    joined = per_key.join(customers, F.col("o_custkey") == F.col("c_custkey"))
    return (
        joined.groupBy("r_name")
        .agg(
            F.sum("orders").cast("long").alias("order_rows"),
            F.count_distinct("c_custkey").alias("customers"),
            F.sum("value").cast(SPEND_TYPE).alias("total_value"),
        )
        .orderBy(F.col("r_name").asc_nulls_last())
    )


REGION_ORDER_SUMMARY_SQL = """
SELECT rtrim(r.r_name) AS r_name, count(*) AS order_rows,
       count(DISTINCT c.c_custkey) AS customers,
       CAST(sum(o.o_totalprice) AS DECIMAL(28,2)) AS total_value
FROM purchase_orders o
JOIN customers c ON o.o_custkey = c.c_custkey
JOIN nations n ON c.c_nationkey = n.n_nationkey
JOIN regions r ON n.n_regionkey = r.r_regionkey
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def lineitems_by_priority_and_year(
    wh: Warehouse, start: date = date(1997, 4, 1), end: date = date(2003, 4, 1)
) -> DataFrame:
    """Line items per order priority and order year, for orders in ``[start, end)``.

    The yearly split of :func:`lineitems_by_priority`: summed over the years
    of one priority it gives that report's count.  Line items are counted per
    ``l_orderkey`` before the join, as there.
    """
    lines = wh["lineitem"].groupBy("l_orderkey").agg(F.count("*").alias("lines"))
    orders = wh["orders"].where(in_date_range("o_orderdate", start, end)).select(
        "o_orderkey",
        char_value("o_orderpriority").alias("o_orderpriority"),
        F.year("o_orderdate").alias("order_year"),
    )
    pairs = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return (
        pairs.groupBy("o_orderpriority", "order_year")
        .agg(F.sum("lines").cast("long").alias("num_items"))
        .orderBy(F.col("o_orderpriority").asc_nulls_last(), F.col("order_year").asc_nulls_last())
    )


LINEITEMS_BY_PRIORITY_AND_YEAR_SQL = """
SELECT rtrim(o.o_orderpriority) AS o_orderpriority,
       CAST(year(o.o_orderdate) AS INTEGER) AS order_year, count(*) AS num_items
FROM order_lines l JOIN purchase_orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate >= DATE '1997-04-01' AND o.o_orderdate < DATE '2003-04-01'
GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""
