"""The continuous load: restarts neither lose nor double a line, and the
stream ends with the same tables and quarantine as the bulk load."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import data
from helpers import assert_same_rows
from orderbase import jobs
from orderbase.schema import LOAD_ORDER
from orderbase.sources import load
from orderbase.streaming import delivery

CHUNKS = 3


def _write_chunks(folder: str, target: str, which: range) -> None:
    """Write parts of the delivery as separate line files into ``target``."""
    table = pq.read_table(os.path.join(folder, f"{jobs.LINES_TABLE}.parquet"))
    step = -(-table.num_rows // CHUNKS)
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i}.parquet"))


def _run(spark, source, target, checkpoint):
    query = delivery.start_delivery_stream(
        spark, source, target, checkpoint, files_per_batch=1
    )
    query.awaitTermination()
    return query


def test_stream_restarts_match_the_bulk_load(spark):
    folder = data("odd")
    run = tempfile.mkdtemp(prefix="stream-test-")
    source, target, checkpoint = (os.path.join(run, d) for d in ("in", "out", "cp"))
    os.makedirs(source)

    _write_chunks(folder, source, range(0, 2))
    _run(spark, source, target, checkpoint)
    first = {r.table_name: r.row_count for r in delivery.streamed_row_counts(spark, target).collect()}

    # A restart with nothing new adds nothing.
    _run(spark, source, target, checkpoint)
    again = {r.table_name: r.row_count for r in delivery.streamed_row_counts(spark, target).collect()}
    assert again == first

    # Files that arrive later are picked up by the restarted stream.
    _write_chunks(folder, source, range(2, CHUNKS))
    _run(spark, source, target, checkpoint)

    lines = jobs.read_lines(spark, folder)
    database = "stream_compare_test"
    load.refresh_tables(spark, lines, database)
    for t in LOAD_ORDER:
        assert_same_rows(
            delivery.read_streamed_table(spark, target, t).collect(),
            spark.table(load.qualified(database, t.name)).collect(),
        )
    assert_same_rows(
        delivery.read_streamed_errors(spark, target).collect(),
        spark.table(load.qualified(database, load.QUARANTINE_TABLE)).collect(),
    )


def test_stream_load_errors_equal_bulk_load_errors(spark):
    folder = data("sf0.001")
    assert_same_rows(
        jobs.stream_load_errors(spark, folder).collect(),
        jobs.load_errors(spark, folder).collect(),
    )
