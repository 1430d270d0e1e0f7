"""Continuous loading of delivered lines with Structured Streaming.

New line files (``file_name, line_number, line`` as Parquet) landing in a
folder are picked up micro-batch by micro-batch.  Each batch is parsed once,
exactly as the bulk load does it; valid rows are appended to the
table's folder and invalid lines to the quarantine folder.

Exactly once, across restarts: the stream's checkpoint records which input
files make up each batch before the batch runs, and a batch's output goes to
its own partition folder ``batch=<id>``, written in overwrite mode.  A batch
that is replayed after a stop therefore replaces its own earlier, possibly
partial, output instead of adding to it, and a restarted query resumes after
the last committed batch.  No line is lost or loaded twice, whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderbase.schema import LOAD_ORDER, TableSpec
from orderbase.session import path_status
from orderbase.sources.load import QUARANTINE_SCHEMA, QUARANTINE_TABLE, rejects, rows_of, stage_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BATCH_COLUMN = "batch"

#: Files that one batch takes at most, so a large backlog arrives in steps.
FILES_PER_BATCH = 1000


def write_batch(batch: DataFrame, batch_id: int, target: str, tables: tuple[TableSpec, ...] = LOAD_ORDER) -> None:
    """Write a batch's valid rows and invalid lines, replacing what an earlier try of it left."""
    staged = stage_lines(batch, tables)
    for t in tables:
        rows_of(staged, t).write.mode("overwrite").parquet(f"{target}/{t.name}/{BATCH_COLUMN}={batch_id}")
    rejects(staged).write.mode("overwrite").parquet(f"{target}/{QUARANTINE_TABLE}/{BATCH_COLUMN}={batch_id}")


def start_delivery_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_glob: str | None = None,
    available_now: bool = True,
    tables: tuple[TableSpec, ...] = LOAD_ORDER,
) -> StreamingQuery:
    """Start loading the line files under ``source`` into tables under ``target``.

    ``file_glob`` limits the files taken from ``source`` by name.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, number: write_batch(batch, number, target, tables))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_streamed_table(spark: SparkSession, target: str, table: TableSpec) -> DataFrame:
    """All rows the stream has committed to one table (batch column dropped)."""
    if path_status(spark, f"{target}/{table.name}") is None:
        return spark.createDataFrame([], table.struct)
    schema = T.StructType([*table.struct.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(f"{target}/{table.name}").select(*table.column_names)


def read_streamed_errors(spark: SparkSession, target: str) -> DataFrame:
    """Every line the stream has quarantined."""
    if path_status(spark, f"{target}/{QUARANTINE_TABLE}") is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    errors = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/{QUARANTINE_TABLE}")
    return errors.select(*QUARANTINE_SCHEMA.fieldNames())


def streamed_row_counts(spark: SparkSession, target: str, tables=LOAD_ORDER) -> DataFrame:
    """``table_name, row_count`` of the streamed tables."""
    parts = [
        read_streamed_table(spark, target, t)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(t.name).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
