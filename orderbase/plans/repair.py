"""Split a warehouse into clean tables and rows set aside with a reason.

Tables are cleaned parents first, so a reference counts only if its parent row is
itself clean.  A row is set aside for the first reason that applies:

* ``repeats``: it equals another row in all columns (one of them stays);
* ``null_required``: a required column is null;
* ``over_width``: a text is longer than its column's declared width;
* ``key_conflicts``: another row still left has the same primary key (all of them go);
* ``orphans``: a reference finds no clean parent row.

Equal rows are counted before anything else, so a row repeated a billion times is
one row from then on, both here and among the rows set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbase.functions.text import char_value
from orderbase.operators.audit import bounded_broadcast, orphan_keys, union_all
from orderbase.schema import LOAD_ORDER, TableSpec
from orderbase.session import shared_dir
from orderbase.sources.load import create_database, qualified, store_table
from orderbase.warehouse import Warehouse

REASONS = ("repeats", "null_required", "over_width", "key_conflicts", "orphans")


def _any(tests):
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def judge_rows(rows: DataFrame, table: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with ``copies`` (how often each occurs) and ``reason`` (null if clean)."""
    texts = [char_value(c.name).alias(c.name) if c.kind == "char" else F.col(c.name) for c in table.columns]
    empty = _any(F.col(c).isNull() for c in table.required_columns)
    wide = _any(F.coalesce(F.length(c.name) > c.width, F.lit(False)) for c in table.text_columns)
    judged = (
        rows.select(*texts).groupBy(*table.column_names).agg(F.count("*").alias("copies"))
        .withColumn("reason", F.when(empty, "null_required").when(wide, "over_width"))
        .checkpoint()
    )
    key = list(table.primary_key)
    shared = judged.where("reason is null").groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    findings = [(key, shared.select(*key), "key_conflicts")]
    findings += [
        (list(ref.columns), orphan_keys(judged.where("reason is null"), parents[ref.parent], ref).select(*ref.columns), "orphans")
        for ref in table.references
    ]
    for columns, keys, reason in findings:
        judged = judged.join(bounded_broadcast(keys.withColumn("found", F.lit(reason))), columns, "left").select(
            *table.column_names, "copies", F.coalesce("reason", "found").alias("reason")
        )
    return judged


def repair_warehouse(spark: SparkSession, wh: Warehouse, database: str, location: str | None = None) -> DataFrame:
    """Write the clean tables, and ``<table>_set_aside`` for each, to ``database``.

    Rows set aside keep their values and have ``reason`` and ``copies``, the number of
    stored rows they stand for.  ``CHAR`` values lose trailing blanks; the stored tables
    do not change.  Returns a row per table: ``table_name, row_count``, the number of
    rows per reason, and ``clean_rows``.
    """
    shared_dir(spark)
    create_database(spark, database, location)
    clean, summary = {}, []
    for table in LOAD_ORDER:
        judged = judge_rows(wh[table.name], table, clean)
        store_table(judged.where("reason is null").select(*table.column_names), database, table.name)
        clean[table.name] = spark.table(qualified(database, table.name))
        extra = judged.where("copies > 1").select(
            *table.column_names, F.lit("repeats").alias("reason"), (F.col("copies") - 1).alias("copies")
        )
        faulty = judged.where("reason is not null").select(*table.column_names, "reason", F.lit(1).cast("long").alias("copies"))
        store_table(extra.union(faulty), database, f"{table.name}_set_aside")
        aside = spark.table(qualified(database, f"{table.name}_set_aside"))
        counts = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).alias(r) for r in REASONS]
        summary.append(
            aside.agg(*counts).select(
                F.lit(wh.name(table.name)).alias("table_name"),
                wh[table.name].agg(F.count("*")).scalar().alias("row_count"), *REASONS,
                clean[table.name].agg(F.count("*")).scalar().alias("clean_rows"),
            )
        )
    return union_all(summary)
