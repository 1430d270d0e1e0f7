"""The stored tables as delivery files, which the loading jobs read back without loss.

Each row becomes a line, and the loader's own rules parse that line again.  A row is
written only if the same values come back; the others, such as rows with an empty
text (it would return as NULL) or with a ``|`` in a text, are set aside as stored.

Every run writes to a folder of its own below the given one and removes nothing, so
files in use stay whole.  The newest finished run counts: :func:`latest_unload`.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbase.functions.text import char_value
from orderbase.operators.audit import union_all
from orderbase.schema import LOAD_ORDER, TableSpec
from orderbase.sources.delimited import as_line, validate_lines
from orderbase.warehouse import Warehouse


def rows_as_lines(rows: DataFrame, table: TableSpec) -> DataFrame:
    """``stored`` (the row as it is), ``line``, and ``written``: whether the line loads as the same values."""
    lines = rows.select(F.struct("*").alias("stored"), as_line(table).alias("line"))
    parsed = validate_lines(lines, table, ("stored", "line"))
    same = [
        F.col(c.name).eqNullSafe(char_value(f"stored.{c.name}") if c.kind == "char" else F.col(f"stored.{c.name}"))
        for c in table.columns
    ]
    one_line = F.col("reason").isNull() & ~F.contains("line", F.lit("\n"))
    return parsed.select("stored", "line", reduce(lambda a, b: a & b, same, one_line).alias("written"))


def unload_warehouse(spark: SparkSession, wh: Warehouse, folder: str) -> str:
    """Write the eight tables below ``folder``; returns the new folder of this run.

    It holds ``files``, with text files named ``<table>.tbl-...``, and ``set_aside/<table>``, Parquet
    tables of the rows left out, all columns unchanged.
    """
    run = f"{folder.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for table in LOAD_ORDER:
        judged = rows_as_lines(wh[table.name], table)
        judged.where("not written").select("stored.*").write.parquet(f"{run}/set_aside/{table.name}")
        # The mark of success follows the last table's files, when the run is whole.
        judged.where("written").select("line").write.mode("append").options(**{
            "lineSep": "\n",
            "mapreduce.output.basename": f"{table.name}.tbl",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": table is LOAD_ORDER[-1],
        }).text(f"{run}/files")
    return run


def latest_unload(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest finished run below ``folder``, None if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/files/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((mark.getPath().getParent().getParent().toString() for mark in found), default=None)


def unloaded_rows(spark: SparkSession, wh: Warehouse, run: str) -> DataFrame:
    """``table_name, line, written`` for every stored row, as read back from the files and the rows set aside."""
    parts = []
    for table in LOAD_ORDER:
        written = spark.read.text(f"{run}/files/{table.name}.tbl*", lineSep="\n").select(F.col("value").alias("line"), F.lit(True).alias("written"))
        aside = spark.read.schema(wh[table.name].schema).parquet(f"{run}/set_aside/{table.name}")
        parts.append(
            written.union(aside.select(as_line(table), F.lit(False))).select(F.lit(wh.name(table.name)).alias("table_name"), "line", "written")
        )
    return union_all(parts)
