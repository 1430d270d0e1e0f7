"""Deliveries loaded one after another, each file once.

A warehouse folder holds the eight tables, the quarantine and a record of the
files seen, all split by the number of the load that wrote them.  A load first
writes its rows and last its record, whose success marker commits it.  A load
that stopped halfway left no marker, so the next one takes the same number and
replaces whatever was written.  Readers take committed loads only.  Run one load
at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from orderbase.operators.audit import bounded_broadcast
from orderbase.schema import LOAD_ORDER, TableSpec
from orderbase.session import count_paths
from orderbase.sources.delimited import table_of_file
from orderbase.sources.load import QUARANTINE_SCHEMA, QUARANTINE_TABLE
from orderbase.streaming.delivery import BATCH_COLUMN, write_batch

FILES_TABLE = "delivered_files"
FILES_SCHEMA = (
    f"file_name string, table_name string, loaded boolean, row_count long, rejected_lines long, {BATCH_COLUMN} int"
)


def committed_loads(spark: SparkSession, target: str) -> int:
    """How many loads into ``target`` have finished."""
    return count_paths(spark, f"{target}/{FILES_TABLE}/{BATCH_COLUMN}=*/_SUCCESS")


def delivered_files(spark: SparkSession, target: str) -> DataFrame:
    """Every file of every finished load: ``file_name, table_name, loaded, row_count, rejected_lines, batch``.

    ``loaded`` is false, and both counts are 0, where an earlier load had taken a file of that name.
    """
    loads = committed_loads(spark, target)
    if not loads:
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(f"{target}/{FILES_TABLE}").where(F.col(BATCH_COLUMN) <= loads)


def loaded_table(spark: SparkSession, target: str, table: TableSpec) -> DataFrame:
    """The rows that finished loads brought to one table."""
    loads = committed_loads(spark, target)
    if not loads:
        return spark.createDataFrame([], table.struct)
    rows = spark.read.schema(table.struct.add(BATCH_COLUMN, IntegerType())).parquet(f"{target}/{table.name}")
    return rows.where(F.col(BATCH_COLUMN) <= loads).select(*table.column_names)


def load_new_files(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Append the files of a delivery that no earlier load took; returns the load's number.

    A file is known by its name, whatever it holds now, and counts as loaded even
    if all its lines are invalid.  Files of no table are ignored.
    """
    number = committed_loads(spark, target) + 1
    taken = delivered_files(spark, target).where("loaded").select("file_name", F.lit(True).alias("taken"))
    # One row per file, so even a delivery of many files stays small enough to broadcast.
    files = bounded_broadcast(
        lines.groupBy("file_name").agg(F.count("*").alias("lines"))
        .withColumn("table_name", table_of_file(LOAD_ORDER)).where("table_name is not null")
        .join(taken, "file_name", "left")
        .select("file_name", "table_name", "lines", F.col("taken").isNull().alias("loaded"))
    )
    write_batch(lines.join(files.where("loaded"), "file_name", "left_semi"), number, target)
    rejected = (
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/{QUARANTINE_TABLE}/{BATCH_COLUMN}={number}")
        .groupBy("file_name").agg(F.count("*").alias("rejected"))
    )
    bad = F.coalesce("rejected", F.lit(0))
    files.join(rejected, "file_name", "left").select(
        "file_name", "table_name", "loaded",
        F.when(F.col("loaded"), F.col("lines") - bad).otherwise(0).alias("row_count"),
        bad.alias("rejected_lines"),
    ).write.mode("overwrite").parquet(f"{target}/{FILES_TABLE}/{BATCH_COLUMN}={number}")
    return number
