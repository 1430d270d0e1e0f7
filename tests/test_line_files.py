"""Delivered text files: numbered lines, however Spark splits the files."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import data
from orderbase import jobs
from orderbase.plans import refresh
from orderbase.schema import LOAD_ORDER
from orderbase.session import new_stage_dir, shared_dir
from orderbase.sources import load


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def _write_files(spark, folder, target):
    """The delivery's lines as the text files they came from."""
    files = defaultdict(list)
    for r in jobs.read_lines(spark, folder).orderBy("file_name", "line_number").collect():
        files[r.file_name].append(r.line)
    for name, lines in files.items():
        (target / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return {(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)}


def test_intermediate_tables_lie_in_one_folder_of_the_application(spark):
    first, second = (new_stage_dir(spark, "lines") for _ in range(2))
    assert first != second
    assert {p.rsplit("/", 1)[0] for p in (first, second)} == {
        f"{shared_dir(spark)}/stages-{spark.sparkContext.applicationId}"
    }


def test_a_folder_loads_into_the_named_database_and_again_without_a_second_copy(spark, tmp_path):
    files = tmp_path / "delivery"
    files.mkdir()
    _write_files(spark, data("sf0.001"), files)
    expected = {tuple(r) for r in jobs.load_all_tables(spark, data("sf0.001")).collect()}
    for _ in range(2):
        refresh.refresh_from_files(spark, str(files), "from_files", str(tmp_path / "tables"))
        report = spark.table("from_files.load_report").collect()
        assert {(r.table_name, r.row_count) for r in report} == expected
        assert {tuple(r) for r in load.row_counts(spark, "from_files").collect()} == expected
    names = {r.tableName for r in spark.sql("SHOW TABLES IN from_files").collect()}
    assert names == {t.name for t in LOAD_ORDER} | {load.QUARANTINE_TABLE, refresh.LOAD_REPORT_TABLE}
