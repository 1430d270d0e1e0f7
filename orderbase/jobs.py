"""Runnable jobs: one function per job, each taking a session and a folder.

The folder holds the stored warehouse tables as Parquet (``regions``,
``nations``, ``suppliers``, ``parts``, ``partsupps``, ``customers``,
``purchase_orders``, ``order_lines``) and the raw lines of a delivery
(``tbl_lines``: ``file_name, line_number, line``).  Each job returns a lazy
DataFrame; jobs that load data write their tables below the session's shared
folder (``spark.checkpoint.dir``) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbase.operators import audit, profile, relational
from orderbase.plans import allocation, behaviour, history, increments, merge, refresh, repair, reports
from orderbase.schema import LOAD_ORDER, ORDERS
from orderbase.session import new_database_name, new_run_dir, path_status
from orderbase.sources import database as external
from orderbase.sources import delimited, load, unload
from orderbase.streaming import delivery
from orderbase.warehouse import parquet_path, read_warehouse


def _wh(spark: SparkSession, base: str, tables: list[str]):
    return read_warehouse(spark, base, tables)


GEO = ["region", "nation", "customer", "orders"]


# Reports ------------------------------------------------------------------


def recent_orders_in_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_orders_in_region(_wh(spark, base, GEO))


def urgent_spend_in_top_segment(spark: SparkSession, base: str) -> DataFrame:
    return reports.urgent_spend_in_top_segment(_wh(spark, base, GEO))


def lineitems_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return reports.lineitems_by_priority(_wh(spark, base, ["orders", "lineitem"]))


def recent_orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_orders_by_region(_wh(spark, base, GEO))


def preview_with_total(spark: SparkSession, base: str) -> DataFrame:
    return reports.preview_with_total(_wh(spark, base, GEO))


def format_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.format_rows(_wh(spark, base, GEO))


def region_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.region_order_summary(_wh(spark, base, GEO))


def lineitems_by_priority_and_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.lineitems_by_priority_and_year(_wh(spark, base, ["orders", "lineitem"]))


def profit_by_nation_and_year(spark: SparkSession, base: str) -> DataFrame:
    tables = ["lineitem", "orders", "partsupp", "supplier", "nation"]
    return reports.profit_by_nation_and_year(_wh(spark, base, tables))


def cheapest_supplier_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.cheapest_supplier_by_region(_wh(spark, base, ["partsupp", "supplier", "nation", "region"]))


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return behaviour.customer_cohorts(_wh(spark, base, ["customer", "orders"]))


def suppliers_delaying_orders(spark: SparkSession, base: str) -> DataFrame:
    return behaviour.suppliers_delaying_orders(_wh(spark, base, ["lineitem"]))


def allocate_stock(spark: SparkSession, base: str) -> DataFrame:
    return allocation.allocate_stock(_wh(spark, base, ["lineitem", "partsupp"]))


# Relational operators ------------------------------------------------------


def project_alias(spark: SparkSession, base: str) -> DataFrame:
    return relational.project_alias(_wh(spark, base, ["orders"]))


def filter_equal(spark: SparkSession, base: str) -> DataFrame:
    return relational.filter_equal(_wh(spark, base, ["orders"]))


def filter_not_equal(spark: SparkSession, base: str) -> DataFrame:
    return relational.filter_not_equal(_wh(spark, base, ["orders"]))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    return relational.filter_date_range(_wh(spark, base, ["orders"]))


def filter_conjunction(spark: SparkSession, base: str) -> DataFrame:
    return relational.filter_conjunction(_wh(spark, base, GEO))


def filter_scalar_subquery(spark: SparkSession, base: str) -> DataFrame:
    return relational.filter_scalar_subquery(_wh(spark, base, ["customer"]))


def join_orders_customer(spark: SparkSession, base: str) -> DataFrame:
    return relational.join_orders_customer(_wh(spark, base, ["customer", "orders"]))


def join_geography(spark: SparkSession, base: str) -> DataFrame:
    return relational.join_geography(_wh(spark, base, GEO))


def join_lineitem_orders(spark: SparkSession, base: str) -> DataFrame:
    return relational.join_lineitem_orders(_wh(spark, base, ["orders", "lineitem"]))


def widen_integer_keys(spark: SparkSession, base: str) -> DataFrame:
    return relational.widen_integer_keys(_wh(spark, base, ["customer", "orders"]))


def char_compare(spark: SparkSession, base: str) -> DataFrame:
    return relational.char_compare(_wh(spark, base, ["orders"]))


def group_count(spark: SparkSession, base: str) -> DataFrame:
    return relational.group_count(_wh(spark, base, ["orders"]))


def group_sum(spark: SparkSession, base: str) -> DataFrame:
    return relational.group_sum(_wh(spark, base, ["orders"]))


def sort_ascending(spark: SparkSession, base: str) -> DataFrame:
    return relational.sort_ascending(_wh(spark, base, ["orders"]))


def sort_descending(spark: SparkSession, base: str) -> DataFrame:
    return relational.sort_descending(_wh(spark, base, ["orders"]))


def top_k(spark: SparkSession, base: str) -> DataFrame:
    return relational.top_k(_wh(spark, base, ["orders"]))


def customers_per_segment(spark: SparkSession, base: str) -> DataFrame:
    return relational.customers_per_segment(_wh(spark, base, ["customer"]))


def most_frequent_value(spark: SparkSession, base: str) -> DataFrame:
    return relational.most_frequent_value(_wh(spark, base, ["customer"]))


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    return relational.count_rows(read_warehouse(spark, base))


# Audits ------------------------------------------------------------------


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return audit.check_not_null(read_warehouse(spark, base))


def check_string_length(spark: SparkSession, base: str) -> DataFrame:
    return audit.check_string_length(read_warehouse(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return audit.check_primary_key(read_warehouse(spark, base))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    return audit.check_foreign_key(read_warehouse(spark, base))


def audit_all_tables(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_tables(read_warehouse(spark, base))


def profile_warehouse(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_warehouse(read_warehouse(spark, base))


# Delivered files --------------------------------------------------------

LINES_TABLE = "tbl_lines"
NEXT_LINES_TABLE = "tbl_lines_next"


def read_lines(spark: SparkSession, base: str, name: str = LINES_TABLE) -> DataFrame:
    """The delivery's numbered text lines."""
    return spark.read.parquet(parquet_path(base, name))


def _scan_file(table: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return delimited.scan_table_file(read_lines(spark, base), table)

    job.__name__ = f"scan_{table}_file"
    job.__doc__ = f"Typed rows of the valid lines of the delivered {table} files."
    return job


scan_region_file = _scan_file("region")
scan_nation_file = _scan_file("nation")
scan_supplier_file = _scan_file("supplier")
scan_part_file = _scan_file("part")
scan_partsupp_file = _scan_file("partsupp")
scan_customer_file = _scan_file("customer")
scan_orders_file = _scan_file("orders")
scan_lineitem_file = _scan_file("lineitem")


def scan_delimited(spark: SparkSession, base: str) -> DataFrame:
    return delimited.file_summary(read_lines(spark, base))


def parse_date(spark: SparkSession, base: str) -> DataFrame:
    return delimited.order_date_fields(read_lines(spark, base))


def parse_numeric(spark: SparkSession, base: str) -> DataFrame:
    return delimited.order_number_fields(read_lines(spark, base))


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored suppliers table exactly as stored."""
    return read_warehouse(spark, base, ["supplier"])["supplier"]


# Loads into a fresh database ---------------------------------------------


def _fresh_database(spark: SparkSession, label: str) -> tuple[str, str]:
    name = new_database_name(label)
    return name, new_run_dir(spark, name)


def _loaded(spark: SparkSession, base: str, label: str) -> str:
    database, location = _fresh_database(spark, label)
    load.refresh_tables(spark, read_lines(spark, base), database, location)
    return database


def load_all_tables(spark: SparkSession, base: str) -> DataFrame:
    database = _loaded(spark, base, "bulk_load")
    return load.row_counts(spark, database)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    database, location = _fresh_database(spark, "load_report")
    results = load.refresh_tables(spark, read_lines(spark, base), database, location)
    return load.load_report(spark, results)


def load_errors(spark: SparkSession, base: str) -> DataFrame:
    database = _loaded(spark, base, "load_errors")
    return spark.table(load.qualified(database, load.QUARANTINE_TABLE))


def copy_all_or_nothing(spark: SparkSession, base: str) -> DataFrame:
    database, location = _fresh_database(spark, "copy")
    return load.copy_all_or_nothing(spark, read_lines(spark, base), database, location)


def load_table(spark: SparkSession, base: str) -> DataFrame:
    """The orders table after the delivered orders lines were appended to it.

    The folder's tables are read-only, so the stored orders are first copied into a
    table of a new database.  To append to a table that exists, call
    ``load.load_table``, which writes only the delivery.
    """
    database, location = _fresh_database(spark, "orders_append")
    load.create_database(spark, database, location)
    load.create_tables(spark, database, (ORDERS,))
    load.append_rows(read_warehouse(spark, base, ["orders"])["orders"], database, ORDERS)
    load.load_table(spark, read_lines(spark, base), database, ORDERS)
    return spark.table(load.qualified(database, ORDERS.name))


def delivery_key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows whose primary key the stored warehouse already holds."""
    lines = read_lines(spark, base)
    delivered = {t.name: delimited.scan_table_file(lines, t) for t in LOAD_ORDER}
    wh = read_warehouse(spark, base, list(delivered))
    return audit.delivery_key_overlap(delivered, wh)


def audit_delivery(spark: SparkSession, base: str) -> DataFrame:
    database, location = _fresh_database(spark, "audit")
    return refresh.audit_delivery(spark, read_lines(spark, base), database, location)


def refresh_and_report(spark: SparkSession, base: str) -> DataFrame:
    database, location = _fresh_database(spark, "refresh")
    return refresh.refresh_and_report(spark, read_lines(spark, base), database, location).reports


def refresh_report_loads(spark: SparkSession, base: str) -> DataFrame:
    """One refresh's load report, rejected lines and three reports."""
    database, location = _fresh_database(spark, "refresh")
    return refresh.combined_outcome(refresh.refresh_and_report(spark, read_lines(spark, base), database, location))


def load_new_files(spark: SparkSession, base: str) -> DataFrame:
    """Load two deliveries in turn, each file name once; what became of every file."""
    target = new_run_dir(spark, "deliveries")
    for name in (LINES_TABLE, NEXT_LINES_TABLE):
        increments.load_new_files(spark, read_lines(spark, base, name), target)
    files = increments.delivered_files(spark, target)
    return files.select(
        F.col("batch").alias("delivery"), "file_name", "table_name", "loaded", "row_count", "rejected_lines"
    )


def merge_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Merge the later delivery into a new copy of the warehouse; every key it changed."""
    database, location = _fresh_database(spark, "merge")
    return merge.merge_delivery(
        spark, read_warehouse(spark, base), read_lines(spark, base, NEXT_LINES_TABLE), database, location
    )


def merge_and_report(spark: SparkSession, base: str) -> DataFrame:
    """Merge two deliveries in turn into new copies of the warehouse; the reports before and after each."""
    places = [_fresh_database(spark, "merge") for _ in range(2)]
    deliveries = [read_lines(spark, base), read_lines(spark, base, NEXT_LINES_TABLE)]
    names, locations = zip(*places, strict=True)
    return merge.merge_and_report(spark, read_warehouse(spark, base), deliveries, names, locations)


def keep_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each warehouse row over two deliveries."""
    database, location = _fresh_database(spark, "history")
    deliveries = [read_lines(spark, base), read_lines(spark, base, NEXT_LINES_TABLE)]
    return history.keep_history(spark, read_warehouse(spark, base), deliveries, database, location)


def repair_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Split the warehouse into clean tables and rows set aside; the counts per table."""
    database, location = _fresh_database(spark, "repair")
    return repair.repair_warehouse(spark, read_warehouse(spark, base), database, location)


def unload_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored tables as delivery files; every row's line and whether the files hold it."""
    wh = read_warehouse(spark, base)
    return unload.unloaded_rows(spark, wh, unload.unload_warehouse(spark, wh, new_run_dir(spark, "unloaded")))


def load_external_database(spark: SparkSession, base: str) -> DataFrame:
    """Load the delivery into a SQL database with enforced keys; every row as the database returns it.

    The database is embedded in this process, so the job needs a session in local mode.  For
    one that a cluster can reach, call ``sources.database.load_database`` with its address.
    """
    name, location = _fresh_database(spark, "external")
    url, properties = f"jdbc:derby:memory:{name};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    external.load_database(spark, read_lines(spark, base), url, properties, name, location)
    return external.stored_lines(spark, url, properties)


def _streamed(spark: SparkSession, base: str) -> str:
    """Stream the delivery's line files into fresh tables; their folder."""
    run = new_run_dir(spark, "delivery_stream")
    lines = f"{base}/{LINES_TABLE}.parquet"
    # A stream reads folders: the table's own if it is one, else the folder that holds its single file.
    alone = path_status(spark, lines) == "file"
    query = delivery.start_delivery_stream(
        spark,
        base if alone else lines,
        f"{run}/tables",
        f"{run}/checkpoint",
        file_glob=f"{LINES_TABLE}.parquet" if alone else None,
    )
    query.awaitTermination()
    return f"{run}/tables"


def stream_load_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Stream the delivery's line files into the eight tables; table sizes."""
    return delivery.streamed_row_counts(spark, _streamed(spark, base))


def stream_load_errors(spark: SparkSession, base: str) -> DataFrame:
    """Stream the delivery's line files; every line the stream quarantined.

    The same lines, with the same reasons, as the bulk load's rejects.
    """
    return delivery.read_streamed_errors(spark, _streamed(spark, base))
