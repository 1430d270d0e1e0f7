"""Profile of every stored column: missing and distinct values, range, most frequent value.

Each table is read once.  A row gives one value per column, and equal values are counted
before they are shuffled, so a value that fills a column is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.functions.text import char_value
from orderbase.operators.audit import union_all
from orderbase.schema import Column as ColumnSpec
from orderbase.schema import TableSpec, spec
from orderbase.warehouse import Warehouse


def _value(column: ColumnSpec) -> Column:
    """A column's name, its value as text, and a number to sort by where text would sort wrongly."""
    stored = char_value(column.name) if column.kind == "char" else F.col(column.name)
    # Dates sort as text, too.
    number = F.lit(None) if column.is_text or column.kind == "date" else stored
    return F.struct(
        F.lit(column.name).alias("column_name"), number.cast("decimal(38,2)").alias("number"), stored.cast("string").alias("text")
    )


def column_profile(rows: DataFrame, table: TableSpec) -> DataFrame:
    """One row per column of a table; see :func:`profile_warehouse`."""
    values = rows.select(F.inline(F.array(*[_value(c) for c in table.columns])))
    counts = values.groupBy("column_name", "number", "text").agg(F.count("*").alias("n"))
    value = F.when(F.col("text").isNotNull(), F.struct("number", "text"))
    top = F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("n"), "number", "text")))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("text").alias("distinct_count"), F.min(value)["text"].alias("min_value"), F.max(value)["text"].alias("max_value"),
        top["text"].alias("top_value"), F.coalesce(-top["n"], F.lit(0)).alias("top_count"),
    )
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, table.column_names))).alias("column_name"))
    return names.join(found, "column_name", "left").fillna(0)


def profile_warehouse(wh: Warehouse) -> DataFrame:
    """``table_name, column_name, row_count, null_count, distinct_count, min_value, max_value, top_value, top_count``.

    ``CHAR`` values lose trailing blanks.  Numbers compare by value, text by character
    code; of equally frequent values the smallest is the top value.  Values are given as
    text.  A column without any has nulls and zeros.
    """
    return union_all([
        column_profile(wh[t], spec(t)).select(F.lit(wh.name(t)).alias("table_name"), "*") for t in wh.tables()
    ])
