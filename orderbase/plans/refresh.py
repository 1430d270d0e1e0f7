"""The full refresh: reload the warehouse from a delivery, then report.

:func:`refresh_and_report` drops and recreates the eight tables, loads
every table's files parents first (invalid lines to the quarantine), keeps
the per-table load report, and runs the three reports on the freshly loaded
tables.  All inputs are checked before anything is dropped; a rerun after a
stop rebuilds every table from scratch, so two runs on one delivery give
the same tables and rows.

:func:`audit_delivery` loads the same way and then audits the loaded tables
(required values, repeated keys, orphaned references), writing the summary
beside them before anyone reads the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderbase.operators.audit import audit_tables
from orderbase.operators.relational import latest_first
from orderbase.plans import reports
from orderbase.plans.numbering import number_rows
from orderbase.schema import LOAD_ORDER
from orderbase.sources.line_files import read_line_files
from orderbase.sources.load import (
    QUARANTINE_TABLE,
    load_report,
    qualified,
    refresh_tables,
    store_table,
)
from orderbase.warehouse import catalog_warehouse

REPORT_COLUMNS = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_totalprice", T.DecimalType(18, 2)),
        T.StructField("o_orderdate", T.DateType()),
        T.StructField("c_custkey", T.LongType()),
        T.StructField("total_spent", T.DecimalType(28, 2)),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("num_items", T.LongType()),
    ]
)


def _as_report(df: DataFrame, name: str) -> DataFrame:
    """Widen one report to the shared columns, NULL where it has none."""
    return df.select(
        *[
            (F.lit(name) if f.name == "report" else F.col(f.name) if f.name in df.columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in REPORT_COLUMNS.fields
        ]
    )


def combined_reports(wh) -> DataFrame:
    """The three reports on one warehouse as ``report, position, ...`` rows.

    Report 1 is cut to ten rows before numbering; reports 2 and 3 are
    numbered in parallel (:mod:`orderbase.plans.numbering`) because their
    size grows with the data.
    """
    q1 = reports.with_positions(
        reports.recent_orders_in_region(wh), latest_first(), 10
    )
    q2 = number_rows(
        reports.urgent_spend_in_top_segment(wh),
        [F.col("total_spent").desc_nulls_last(), F.col("c_custkey").asc_nulls_last()],
    )
    q3 = number_rows(
        reports.lineitems_by_priority(wh), [F.col("o_orderpriority").asc_nulls_last()]
    )
    return (
        _as_report(q1, "q1")
        .unionByName(_as_report(q2, "q2"))
        .unionByName(_as_report(q3, "q3"))
    )


LOAD_REPORT_TABLE = "load_report"


@dataclass
class Refresh:
    """What a refresh leaves behind: its database, load report and reports."""

    database: str
    loads: DataFrame
    errors: DataFrame
    reports: DataFrame


def refresh_and_report(
    spark: SparkSession, lines: DataFrame, database: str, location: str | None = None
) -> Refresh:
    """Reload the eight tables from ``lines`` into ``database``, then report."""
    results = refresh_tables(spark, lines, database, location)
    store_table(load_report(spark, results), database, LOAD_REPORT_TABLE)
    wh = catalog_warehouse(spark, database)
    return Refresh(
        database,
        spark.table(qualified(database, LOAD_REPORT_TABLE)),
        spark.table(qualified(database, QUARANTINE_TABLE)),
        combined_reports(wh),
    )


def combined_outcome(done: Refresh) -> DataFrame:
    """A refresh's load report, rejected lines and reports in one table.

    ``section`` is "load", "reject" or "report"; ``source`` names the table, the file or
    the report; ``position`` is the place in load order, the line number or the place in
    the report.  Columns that a section does not have are NULL.
    """
    order = F.array(*[F.lit(t.name) for t in LOAD_ORDER])
    loads = done.loads.withColumns({"source": F.col("table_name"), "position": F.array_position(order, F.col("table_name"))})
    errors = done.errors.withColumnsRenamed({"file_name": "source", "line_number": "position"})
    found = done.reports.withColumnRenamed("report", "source").withColumn("position", F.col("position").cast("long"))
    parts = [
        rows.withColumn("section", F.lit(name)) for name, rows in (("load", loads), ("reject", errors), ("report", found))
    ]
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.select(
        "section", "source", "position", "table_name", "row_count", "seconds", "line", "reason",
        *REPORT_COLUMNS.fieldNames()[2:],
    )


def refresh_from_files(
    spark: SparkSession, path: str, database: str, location: str | None = None, prefix: str = ""
) -> Refresh:
    """Reload the eight tables from the ``.tbl`` text files in ``path``, then report.

    ``prefix`` names a folder within ``path``.  The tables, the quarantine and the load report are in ``database``; another
    call for the same database replaces them.
    """
    return refresh_and_report(spark, read_line_files(spark, f"{path.rstrip('/')}/{prefix}" if prefix else path), database, location)


AUDIT_SUMMARY_TABLE = "audit_summary"


def audit_delivery(
    spark: SparkSession, lines: DataFrame, database: str, location: str | None = None
) -> DataFrame:
    """Load a delivery, audit the loaded tables, store and return the summary.

    Columns ``table_name, row_count, repeated_keys, orphan_rows``, one row per
    table in load order; the summary is written as ``audit_summary`` in the
    tables' database.
    """
    refresh_tables(spark, lines, database, location)
    wh = catalog_warehouse(spark, database)
    summary = audit_tables(wh).select("table_name", "row_count", "repeated_keys", "orphan_rows")
    store_table(summary, database, AUDIT_SUMMARY_TABLE)
    return spark.table(qualified(database, AUDIT_SUMMARY_TABLE))
