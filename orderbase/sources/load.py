"""Typed warehouse tables in a Spark catalog database, and bulk loads into them.

Every line of a delivery (``file_name, line_number, line``) passes once through
the validator of :mod:`orderbase.sources.delimited` and is written with its fields
and its outcome.  From these parsed lines the typed tables are filled one by one,
parents first, and invalid lines go to a quarantine table beside them, so no line
is lost and none reaches a table half-parsed.

Tables are Parquet tables of one database whose location lies below
the cluster's shared folder, so a lost executor never takes written rows
with it.  The loads themselves are map-only jobs: one that parses, and an
append for each table that copies its own columns -- no shuffle, whatever the
size of the delivery.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderbase.schema import LOAD_ORDER, TableSpec, spec
from orderbase.session import new_stage_dir
from orderbase.sources.delimited import LINE_COLUMNS, table_of_file, valid_rows, validate_lines

QUARANTINE_TABLE = "load_errors"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def parsed_lines(lines: DataFrame, tables: tuple[TableSpec, ...]) -> DataFrame:
    """``table_name``, the line, its ``reason`` and its fields, for lines that have their ``table_name``.

    A line fills the columns of its own table; those of the others are NULL.
    """
    parts = [
        validate_lines(lines.where(F.col("table_name") == t.name), t).withColumn("table_name", F.lit(t.name))
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def stage_lines(lines: DataFrame, tables: tuple[TableSpec, ...] = LOAD_ORDER) -> DataFrame:
    """The lines of ``tables`` parsed and written once to the shared folder, split by ``table_name``.

    The delivery is read once: its lines are first written apart by table, so that
    each table's rules run on its own lines only.  Lines of other files are left out.
    """
    missing = [c for c in LINE_COLUMNS if c not in lines.columns]
    if missing:
        raise ValueError(f"delivery lines lack columns {missing}")
    spark = lines.sparkSession

    def written(rows: DataFrame, label: str) -> DataFrame:
        path = new_stage_dir(spark, label)
        rows.write.partitionBy("table_name").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    named = lines.select(*LINE_COLUMNS, table_of_file(tables).alias("table_name"))
    return written(parsed_lines(written(named.where("table_name IS NOT NULL"), "delivery"), tables), "parsed-delivery")


def line_counts(staged: DataFrame) -> dict[str, int]:
    """Invalid lines of each table that has lines.  Only these few counts reach the driver."""
    counts = staged.groupBy("table_name").agg(F.count("reason").alias("invalid")).collect()
    return {r.table_name: r.invalid for r in counts}


def require_files(counts: dict[str, int], tables: tuple[TableSpec, ...] = LOAD_ORDER) -> None:
    """Raise when the delivery has no files for a table, before anything is dropped."""
    absent = [t.name for t in tables if t.name not in counts]
    if absent:
        raise ValueError(f"the delivery has no files for {absent}")


def rows_of(staged: DataFrame, table: TableSpec) -> DataFrame:
    """One table's valid rows among the staged lines."""
    return valid_rows(staged.where(F.col("table_name") == table.name), table)


def rejects(staged: DataFrame) -> DataFrame:
    """The invalid lines among the staged ones, exactly as delivered."""
    return staged.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` (at ``location`` when given) unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def drop_tables(spark: SparkSession, database: str, tables=LOAD_ORDER) -> None:
    """Drop the tables if present, children first (reverse load order)."""
    for t in reversed(tuple(tables)):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, t.name)}")


def store_table(rows: DataFrame, database: str, name: str) -> None:
    """Write ``rows`` as a table in the database's own folder, over whatever an earlier run left there."""
    folder = rows.sparkSession.catalog.getDatabase(database).locationUri.rstrip("/")
    rows.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}", format="parquet")


def create_tables(spark: SparkSession, database: str, tables=LOAD_ORDER) -> None:
    """Recreate the tables empty, typed by their specs, plus the quarantine."""
    drop_tables(spark, database, tables)
    for t in tables:
        store_table(spark.createDataFrame([], t.struct), database, t.name)
    store_table(spark.createDataFrame([], QUARANTINE_SCHEMA), database, QUARANTINE_TABLE)


def append_rows(rows: DataFrame, database: str, table: TableSpec) -> None:
    """Append typed rows to a stored table, columns matched by position."""
    rows.select(*table.column_names).write.insertInto(qualified(database, table.name))


def quarantine(staged: DataFrame, database: str) -> None:
    """Append the invalid lines to the quarantine table."""
    rejects(staged).write.insertInto(qualified(database, QUARANTINE_TABLE))


@dataclass
class LoadResult:
    table_name: str
    row_count: int
    seconds: float


def stored_count(spark: SparkSession, database: str, table: TableSpec, check_required: bool = False) -> int:
    """Rows of a stored table.  ``check_required`` raises if one of them lacks a required value."""
    names = table.required_columns if check_required else []
    found = spark.table(qualified(database, table.name)).agg(
        F.count("*").alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names]
    ).first()
    for name in names:
        if found[name]:
            raise ValueError(f"{table.name}.{name} is missing in {found[name]} loaded rows")
    return found.row_count


def load_staged(staged: DataFrame, database: str, table: TableSpec, check_required: bool = False) -> LoadResult:
    """Append one table's valid rows, then count the whole table.  ``seconds`` is the time of the append alone."""
    started = time.perf_counter()
    append_rows(rows_of(staged, table), database, table)
    seconds = time.perf_counter() - started
    return LoadResult(table.name, stored_count(staged.sparkSession, database, table, check_required), seconds)


def load_table(spark: SparkSession, lines: DataFrame, database: str, table: TableSpec | str) -> LoadResult:
    """Append one table's valid delivered lines to the table that exists, and quarantine the rest."""
    table = spec(table) if isinstance(table, str) else table
    staged = stage_lines(lines, (table,))
    quarantine(staged, database)
    return load_staged(staged, database, table)


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """The per-table load report ``table_name, row_count, seconds``.

    One row per table: the report holds the measured figures, never data
    rows, so it is built on the driver.
    """
    return spark.createDataFrame(
        [(r.table_name, r.row_count, float(r.seconds)) for r in results],
        LOAD_REPORT_SCHEMA,
    )


def row_counts(spark: SparkSession, database: str, tables=LOAD_ORDER) -> DataFrame:
    """``table_name, row_count`` of the stored tables, one aggregate each."""
    parts = [
        spark.table(qualified(database, t.name)).agg(F.count("*").alias("row_count")).select(
            F.lit(t.name).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_and_rejected(spark: SparkSession, database: str, tables=LOAD_ORDER) -> DataFrame:
    """``table_name, row_count, rejected_lines`` of a loaded database, one row per table."""
    rejected = spark.table(qualified(database, QUARANTINE_TABLE)).groupBy("table_name").agg(
        F.count("*").alias("rejected_lines")
    )
    return row_counts(spark, database, tables).join(rejected, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines")
    )


def refresh_tables(
    spark: SparkSession,
    lines: DataFrame,
    database: str,
    location: str | None = None,
    tables=LOAD_ORDER,
) -> list[LoadResult]:
    """Full reload: drop, recreate empty, load every table parents first.

    The input is checked before anything is dropped.  A refresh is not atomic
    across tables; running it again rebuilds every table from scratch.
    """
    staged = stage_lines(lines, tables)
    require_files(line_counts(staged), tables)
    create_database(spark, database, location)
    create_tables(spark, database, tables)
    quarantine(staged, database)
    return [load_staged(staged, database, t, check_required=True) for t in tables]


# --------------------------------------------------------------------------
# All-or-nothing copy
# --------------------------------------------------------------------------

COPY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def copy_all_or_nothing(
    spark: SparkSession,
    lines: DataFrame,
    database: str,
    location: str | None = None,
    tables=LOAD_ORDER,
) -> DataFrame:
    """Recreate the tables, then copy each table's files all-or-nothing.

    A table with an invalid line stays empty and its invalid lines go to the
    quarantine.  Tables fail independently.  Returns ``table_name, loaded, row_count``.
    """
    staged = stage_lines(lines, tables)
    invalid = line_counts(staged)
    require_files(invalid, tables)
    create_database(spark, database, location)
    create_tables(spark, database, tables)
    quarantine(staged, database)
    results = [
        (t.name, True, load_staged(staged, database, t).row_count) if not invalid[t.name] else (t.name, False, 0) for t in tables
    ]
    return spark.createDataFrame(results, COPY_RESULT_SCHEMA)
