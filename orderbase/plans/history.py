"""Every version of each warehouse row, across deliveries.

A version is a row with the load that brought it (``from_load``) and the load that
replaced it (``to_load``, null while it is current).  A delivery closes the versions of
the keys it brings again with other values and opens new ones, so the tables
can be read as they were after any load.  All loads are compared at once, key by key:
however many deliveries there are, a stored row is shuffled once and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderbase.functions.text import char_value
from orderbase.operators.audit import key_text, union_all
from orderbase.plans.merge import last_versions
from orderbase.schema import LOAD_ORDER, TableSpec
from orderbase.sources.delimited import as_line
from orderbase.sources.load import QUARANTINE_TABLE, create_database, qualified, rejects, stage_lines, store_table
from orderbase.warehouse import Warehouse


def stored_rows(rows: DataFrame, table: TableSpec) -> DataFrame:
    """The stored rows as load 0."""
    values = [char_value(c.name).alias(c.name) if c.kind == "char" else F.col(c.name) for c in table.columns]
    return rows.select(*values, F.lit(0).alias("load"))


def row_versions(rows: DataFrame, table: TableSpec) -> DataFrame:
    """The versions of ``rows``: a table's stored rows (``load`` 0) and one row per key of each delivery (1, 2, ...).

    A row lasts until a later delivery brings its key with other values.  Equal rows that
    last until the same load are one version, which the earliest of them opened.
    """
    columns, row = table.column_names, F.struct(*table.column_names)
    delivered = F.when(F.col("load") > 0, F.struct("load", row.alias("row")))
    replaced = F.filter("brought", lambda b: (b["load"] > F.col("load")) & ~b["row"].eqNullSafe(row))
    return (
        rows.withColumn("brought", F.collect_list(delivered).over(Window.partitionBy(*table.primary_key)))
        .select(*columns, "load", F.array_min(replaced["load"]).alias("to_load"))
        .groupBy(*columns, "to_load").agg(F.min("load").alias("from_load"))
        .select(*columns, "from_load", "to_load")
    )


def keep_history(
    spark: SparkSession, wh: Warehouse, deliveries: list[DataFrame], database: str, location: str | None = None
) -> DataFrame:
    """Write the versions of every table over the stored rows (load 0) and each delivery in turn.

    ``database`` gets one history table per warehouse table, under its name, and the rejected lines.
    Returns a row per version: ``table_name, key_value, from_load, to_load, line``, where ``line`` is
    the row as a delivered line.
    """
    create_database(spark, database, location)
    staged, out = [stage_lines(lines) for lines in deliveries], []
    for table in LOAD_ORDER:
        loads = [stored_rows(wh[table.name], table)]
        for load, lines in enumerate(staged, 1):
            latest = last_versions(lines.where(F.col("table_name") == table.name), table)
            loads.append(latest.select(*table.column_names, F.lit(load).alias("load")))
        store_table(row_versions(union_all(loads), table), database, table.name)
        out.append(
            spark.table(qualified(database, table.name)).select(
                F.lit(wh.name(table.name)).alias("table_name"), key_text(table.primary_key).alias("key_value"),
                "from_load", "to_load", as_line(table).alias("line"),
            )
        )
    store_table(union_all([rejects(lines) for lines in staged]), database, QUARANTINE_TABLE)
    return union_all(out)


def table_after(spark: SparkSession, database: str, table: TableSpec, load: int) -> DataFrame:
    """A table's distinct rows as they were after ``load``."""
    return spark.table(qualified(database, table.name)).where(
        (F.col("from_load") <= load) & (F.col("to_load").isNull() | (F.col("to_load") > load))
    ).select(*table.column_names)
