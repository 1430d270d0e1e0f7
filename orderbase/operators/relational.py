"""Relational building blocks of the order reports.

Each function takes DataFrames of a :class:`~orderbase.warehouse.Warehouse`
and returns a lazy DataFrame, so Catalyst sees the whole plan: filters reach
the Parquet scans, only the needed columns are read, and the small
dimension tables (region, nation) are broadcast by the planner's own size
check (``spark.sql.autoBroadcastJoinThreshold``; with adaptive execution the
check uses the sizes measured at run time).  No join is forced to broadcast,
because customer, orders and lineitem grow with the data.

``CHAR`` columns may be stored blank-padded; every comparison and every
printed ``CHAR`` value drops trailing blanks first (case and leading blanks
still count).

The ``*_SQL`` constants state the same results in plain SQL over the stored
tables (``regions``, ``customers``, ``purchase_orders`` ...); the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.functions.text import char_differs, char_equals, char_value
from orderbase.warehouse import Warehouse

ORDER_COLUMNS = (
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
)


# --------------------------------------------------------------------------
# Sort orders
# --------------------------------------------------------------------------


def latest_first() -> list[Column]:
    """Newest order first; ties broken by key, then price, so a cut is stable."""
    return [
        F.col("o_orderdate").desc_nulls_last(),
        F.col("o_orderkey").asc_nulls_last(),
        F.col("o_totalprice").asc_nulls_last(),
    ]


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def nation_region(wh: Warehouse) -> DataFrame:
    """Each nation with its region's name; both tables are tiny and fixed."""
    region = wh["region"].select("r_regionkey", char_value("r_name").alias("r_name"))
    nation = wh["nation"].select(
        "n_nationkey", "n_regionkey", char_value("n_name").alias("n_name")
    )
    return nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"))


def customer_geography(wh: Warehouse, customer_columns: list[str]) -> DataFrame:
    """Customers placed in their nation and region (inner joins).

    Nation and region are joined to each other first, so the customers
    meet one small, broadcastable relation instead of two.
    """
    geo = nation_region(wh).select("n_nationkey", "n_name", "r_name")
    cols = list(dict.fromkeys(["c_custkey", "c_nationkey", *customer_columns]))
    return wh["customer"].select(*cols).join(
        geo, F.col("c_nationkey") == F.col("n_nationkey")
    )


def join_orders_customer(wh: Warehouse) -> DataFrame:
    """Every (order, customer) pair with ``o_custkey = c_custkey``.

    A sort-merge join at scale; adaptive execution splits the partitions of
    hot customers (one customer may hold a large share of all orders).
    """
    orders = wh["orders"].select("o_orderkey", "o_custkey", "o_totalprice")
    customers = wh["customer"].select(
        "c_custkey", "c_nationkey", char_value("c_mktsegment").alias("c_mktsegment")
    )
    return orders.join(customers, F.col("o_custkey") == F.col("c_custkey")).select(
        "o_orderkey", "c_custkey", "c_nationkey", "c_mktsegment", "o_totalprice"
    )


JOIN_ORDERS_CUSTOMER_SQL = """
SELECT o.o_orderkey, c.c_custkey, c.c_nationkey, rtrim(c.c_mktsegment) AS c_mktsegment,
       o.o_totalprice
FROM purchase_orders o JOIN customers c ON o.o_custkey = c.c_custkey
"""


def order_geography(wh: Warehouse, order_columns: list[str], customer_columns: list[str] = ()) -> DataFrame:
    """Orders joined to their customer, its nation and that nation's region."""
    cols = list(dict.fromkeys(["o_custkey", *order_columns]))
    customers = customer_geography(wh, list(customer_columns))
    return wh["orders"].select(*cols).join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )


def join_geography(wh: Warehouse) -> DataFrame:
    """Every order with its customer's nation and region names."""
    return order_geography(wh, ["o_orderkey"]).select(
        "o_orderkey", "c_custkey", "n_name", "r_name"
    )


JOIN_GEOGRAPHY_SQL = """
SELECT o.o_orderkey, c.c_custkey, rtrim(n.n_name) AS n_name, rtrim(r.r_name) AS r_name
FROM purchase_orders o
JOIN customers c ON o.o_custkey = c.c_custkey
JOIN nations n ON c.c_nationkey = n.n_nationkey
JOIN regions r ON n.n_regionkey = r.r_regionkey
"""


def join_lineitem_orders(wh: Warehouse) -> DataFrame:
    """Every (line item, order) pair with ``l_orderkey = o_orderkey``."""
    lines = wh["lineitem"].select("l_orderkey", "l_linenumber")
    orders = wh["orders"].select(
        "o_orderkey",
        "o_orderdate",
        char_value("o_orderpriority").alias("o_orderpriority"),
    )
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey", "l_linenumber", "o_orderdate", "o_orderpriority"
    )


JOIN_LINEITEM_ORDERS_SQL = """
SELECT l.l_orderkey, l.l_linenumber, o.o_orderdate, rtrim(o.o_orderpriority) AS o_orderpriority
FROM order_lines l JOIN purchase_orders o ON l.l_orderkey = o.o_orderkey
"""


def widen_integer_keys(wh: Warehouse) -> DataFrame:
    """Orders matched to customers on 64-bit keys, counting pairs past 32 bits.

    Both sides are first reduced to (key, rows) by a map-side combined
    aggregate, so the join shuffles one row per distinct key instead of
    every order; a hot customer costs nothing extra.
    """
    o = (
        wh["orders"]
        .where(F.col("o_custkey").isNotNull())
        .groupBy(F.col("o_custkey").cast("long").alias("k"))
        .agg(F.count("*").alias("o_rows"))
    )
    c = (
        wh["customer"]
        .where(F.col("c_custkey").isNotNull())
        .groupBy(F.col("c_custkey").cast("long").alias("k"))
        .agg(F.count("*").alias("c_rows"))
    )
    pairs = o.join(c, "k", "left")
    matched = F.col("c_rows").isNotNull()
    return pairs.agg(
        F.coalesce(F.sum(F.when(matched, F.col("o_rows") * F.col("c_rows"))), F.lit(0))
        .cast("long")
        .alias("matched_pairs"),
        F.coalesce(
            F.sum(
                F.when(matched & (F.col("k") > 2147483647), F.col("o_rows") * F.col("c_rows"))
            ),
            F.lit(0),
        )
        .cast("long")
        .alias("matched_pairs_over_int32"),
        F.coalesce(F.sum(F.when(~matched, F.col("o_rows"))), F.lit(0))
        .cast("long")
        .alias("unmatched_orders"),
    )


WIDEN_INTEGER_KEYS_SQL = """
SELECT
  (SELECT count(*) FROM purchase_orders o JOIN customers c
     ON CAST(o.o_custkey AS BIGINT) = CAST(c.c_custkey AS BIGINT)) AS matched_pairs,
  (SELECT count(*) FROM purchase_orders o JOIN customers c
     ON CAST(o.o_custkey AS BIGINT) = CAST(c.c_custkey AS BIGINT)
   WHERE o.o_custkey > 2147483647) AS matched_pairs_over_int32,
  (SELECT count(*) FROM purchase_orders o
   WHERE o.o_custkey IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.c_custkey = o.o_custkey))
    AS unmatched_orders
"""


# --------------------------------------------------------------------------
# Projections and filters
# --------------------------------------------------------------------------


def project_alias(wh: Warehouse) -> DataFrame:
    """Order key, price and date of every order under output names."""
    return wh["orders"].select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
    )


PROJECT_ALIAS_SQL = """
SELECT o_orderkey AS order_key, o_totalprice AS total_price, o_orderdate AS order_date
FROM purchase_orders
"""


def filter_equal(wh: Warehouse, value: str = "1-URGENT") -> DataFrame:
    """Orders whose priority equals ``value`` (trailing blanks ignored)."""
    return wh["orders"].where(char_equals("o_orderpriority", value)).select(*ORDER_COLUMNS)


FILTER_EQUAL_SQL = """
SELECT * FROM purchase_orders WHERE rtrim(o_orderpriority) = '1-URGENT'
"""


def filter_not_equal(wh: Warehouse, value: str = "F") -> DataFrame:
    """Orders with a known status other than ``value``."""
    return wh["orders"].where(char_differs("o_orderstatus", value)).select(*ORDER_COLUMNS)


FILTER_NOT_EQUAL_SQL = """
SELECT * FROM purchase_orders WHERE rtrim(o_orderstatus) <> 'F'
"""


def in_date_range(col: str, start: date, end: date) -> Column:
    """Half-open range ``start <= col < end``; NULL is outside."""
    c = F.col(col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def filter_date_range(
    wh: Warehouse, start: date = date(1997, 4, 1), end: date = date(2003, 4, 1)
) -> DataFrame:
    """Orders placed on or after ``start`` and before ``end``."""
    return wh["orders"].where(in_date_range("o_orderdate", start, end)).select(*ORDER_COLUMNS)


FILTER_DATE_RANGE_SQL = """
SELECT * FROM purchase_orders
WHERE o_orderdate >= DATE '1997-04-01' AND o_orderdate < DATE '2003-04-01'
"""


def filter_conjunction(
    wh: Warehouse,
    priority: str = "1-URGENT",
    exclude_status: str = "F",
    exclude_region: str = "EUROPE",
) -> DataFrame:
    """Urgent, unfinished orders of customers outside a region."""
    rows = order_geography(wh, ["o_orderkey", "o_totalprice", "o_orderpriority", "o_orderstatus"])
    return rows.where(
        char_equals("o_orderpriority", priority)
        & char_differs("o_orderstatus", exclude_status)
        & char_differs("r_name", exclude_region)
    ).select("o_orderkey", "c_custkey", "o_totalprice")


FILTER_CONJUNCTION_SQL = """
SELECT o.o_orderkey, c.c_custkey, o.o_totalprice
FROM purchase_orders o
JOIN customers c ON o.o_custkey = c.c_custkey
JOIN nations n ON c.c_nationkey = n.n_nationkey
JOIN regions r ON n.n_regionkey = r.r_regionkey
WHERE rtrim(o.o_orderpriority) = '1-URGENT'
  AND rtrim(o.o_orderstatus) <> 'F'
  AND rtrim(r.r_name) <> 'EUROPE'
"""


# --------------------------------------------------------------------------
# Aggregations
# --------------------------------------------------------------------------


def customers_per_segment(wh: Warehouse) -> DataFrame:
    """Customer rows per market segment, largest first."""
    return (
        wh["customer"]
        .groupBy(char_value("c_mktsegment").alias("c_mktsegment"))
        .agg(F.count("*").alias("customer_rows"))
        .orderBy(F.col("customer_rows").desc(), F.col("c_mktsegment").asc_nulls_last())
    )


CUSTOMERS_PER_SEGMENT_SQL = """
SELECT rtrim(c_mktsegment) AS c_mktsegment, count(*) AS customer_rows
FROM customers GROUP BY 1 ORDER BY customer_rows DESC, c_mktsegment ASC NULLS LAST
"""


def most_frequent_value(wh: Warehouse) -> DataFrame:
    """The segment held by the most customer rows, with its count.

    Ties go to the alphabetically first segment, NULL last.  The group
    count is tiny (one row per segment) and the final pick is a top-1, so
    no global sort of customers happens.
    """
    counts = wh["customer"].groupBy(char_value("c_mktsegment").alias("c_mktsegment")).agg(
        F.count("*").alias("customer_rows")
    )
    return counts.orderBy(
        F.col("customer_rows").desc(), F.col("c_mktsegment").asc_nulls_last()
    ).limit(1)


MOST_FREQUENT_VALUE_SQL = """
SELECT rtrim(c_mktsegment) AS c_mktsegment, count(*) AS customer_rows
FROM customers GROUP BY 1 ORDER BY customer_rows DESC, c_mktsegment ASC NULLS LAST LIMIT 1
"""


def top_segment(wh: Warehouse) -> Column:
    """The most frequent segment as a scalar subquery column.

    The value is computed on the executors and substituted into the plan;
    nothing is collected to the Python side.
    """
    return most_frequent_value(wh).select("c_mktsegment").scalar()


def filter_scalar_subquery(wh: Warehouse) -> DataFrame:
    """Customers in the segment that has the most customers."""
    segment = char_value("c_mktsegment")
    return wh["customer"].where(segment == top_segment(wh)).select(
        "c_custkey", segment.alias("c_mktsegment")
    )


FILTER_SCALAR_SUBQUERY_SQL = """
SELECT c_custkey, rtrim(c_mktsegment) AS c_mktsegment FROM customers
WHERE rtrim(c_mktsegment) = (
  SELECT rtrim(c_mktsegment) FROM customers GROUP BY 1
  ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 1)
"""


def count_rows(wh: Warehouse) -> DataFrame:
    """Stored rows of every table, under its stored name.

    Each count is answered from Parquet footers where possible; the eight
    one-row results are unioned.
    """
    parts = [
        wh[t].agg(F.count("*").alias("row_count")).select(
            F.lit(wh.name(t)).alias("table_name"), "row_count"
        )
        for t in wh.tables()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_ROWS_SQL = """
SELECT 'regions' AS table_name, count(*) AS row_count FROM regions UNION ALL
SELECT 'nations', count(*) FROM nations UNION ALL
SELECT 'suppliers', count(*) FROM suppliers UNION ALL
SELECT 'parts', count(*) FROM parts UNION ALL
SELECT 'partsupps', count(*) FROM partsupps UNION ALL
SELECT 'customers', count(*) FROM customers UNION ALL
SELECT 'purchase_orders', count(*) FROM purchase_orders UNION ALL
SELECT 'order_lines', count(*) FROM order_lines
"""


def group_count(wh: Warehouse) -> DataFrame:
    """Order rows per priority (trailing blanks removed, NULL its own group)."""
    return wh["orders"].groupBy(char_value("o_orderpriority").alias("o_orderpriority")).agg(
        F.count("*").alias("order_rows")
    )


GROUP_COUNT_SQL = """
SELECT rtrim(o_orderpriority) AS o_orderpriority, count(*) AS order_rows
FROM purchase_orders GROUP BY 1
"""


def spend_per_customer_key(wh: Warehouse) -> DataFrame:
    """Exact decimal sum of order value per ``o_custkey`` (NULL key a group)."""
    return wh["orders"].groupBy("o_custkey").agg(
        F.sum("o_totalprice").cast("decimal(28,2)").alias("total_price")
    )


def group_sum(wh: Warehouse) -> DataFrame:
    """Total order value per customer key."""
    return spend_per_customer_key(wh)


GROUP_SUM_SQL = """
SELECT o_custkey, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS total_price
FROM purchase_orders GROUP BY o_custkey
"""


def char_compare(wh: Warehouse, literal: str = "1-URGENT") -> DataFrame:
    """Each stored priority spelling, whether it equals ``literal`` as CHAR."""
    return wh["orders"].groupBy(F.col("o_orderpriority").alias("stored_value")).agg(
        F.count("*").alias("row_count")
    ).select(
        "stored_value",
        char_equals("stored_value", literal).alias("matches"),
        "row_count",
    )


CHAR_COMPARE_SQL = """
SELECT o_orderpriority AS stored_value, rtrim(o_orderpriority) = '1-URGENT' AS matches,
       count(*) AS row_count
FROM purchase_orders GROUP BY o_orderpriority
"""


# --------------------------------------------------------------------------
# Sorts and top-k
# --------------------------------------------------------------------------


def sort_ascending(wh: Warehouse) -> DataFrame:
    """All orders by priority (character order, NULL last), then key.

    A global sort: Spark samples the keys, range-partitions and sorts each
    range, spilling to disk when a range exceeds memory.
    """
    return wh["orders"].select(
        "o_orderkey", char_value("o_orderpriority").alias("o_orderpriority")
    ).orderBy(F.col("o_orderpriority").asc_nulls_last(), F.col("o_orderkey").asc_nulls_last())


SORT_ASCENDING_SQL = """
SELECT o_orderkey, rtrim(o_orderpriority) AS o_orderpriority FROM purchase_orders
ORDER BY o_orderpriority ASC NULLS LAST, o_orderkey ASC NULLS LAST
"""


def sort_descending(wh: Warehouse) -> DataFrame:
    """Customer keys ranked by total order value, largest first."""
    return spend_per_customer_key(wh).orderBy(
        F.col("total_price").desc_nulls_last(), F.col("o_custkey").asc_nulls_last()
    )


SORT_DESCENDING_SQL = """
SELECT o_custkey, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS total_price
FROM purchase_orders GROUP BY o_custkey
ORDER BY total_price DESC NULLS LAST, o_custkey ASC NULLS LAST
"""


def top_k(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` latest orders of all customers.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own best ``k`` rows, and the driver merges those, so the
    table is never sorted as a whole.
    """
    return (
        wh["orders"]
        .select("o_orderkey", "o_totalprice", "o_orderdate")
        .orderBy(*latest_first())
        .limit(k)
    )


TOP_K_SQL = """
SELECT o_orderkey, o_totalprice, o_orderdate FROM purchase_orders
ORDER BY o_orderdate DESC NULLS LAST, o_orderkey ASC NULLS LAST, o_totalprice ASC NULLS LAST
LIMIT 10
"""


SCAN_TABLE_SQL = """
SELECT s_suppkey, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment FROM suppliers
"""
