"""Refreshes over earlier files, strict input, streamed folders, and the profit and supplier reports."""

from collections import Counter

import pytest
from conftest import data, duck
from pyspark.sql import functions as F

from orderbase import jobs
from orderbase.functions.parse import parse_date
from orderbase.plans import refresh, reports
from orderbase.schema import LOAD_ORDER
from orderbase.session import new_database_name, new_run_dir
from orderbase.sources import delimited, load
from orderbase.streaming.delivery import read_streamed_errors


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(data("sf0.001") + "/tbl_lines.parquet")


def valid_counts(lines):
    rows = delimited.classify_lines(lines, LOAD_ORDER).where("reason IS NULL").groupBy("table_name").count()
    return {r.table_name: r["count"] for r in rows.collect()}


def test_refresh_replaces_what_an_earlier_session_left(spark, lines):
    location = new_run_dir(spark, "refresh")
    expected = valid_counts(lines)
    # The second database stands for a new session: its catalog is empty, the files are there.
    for name in (new_database_name("first"), new_database_name("second")):
        done = refresh.refresh_and_report(spark, lines, name, location)
        assert {r.table_name: r.row_count for r in done.loads.collect()} == expected
        assert {r.table_name: r.row_count for r in load.row_counts(spark, name).collect()} == expected
        assert spark.table(f"{name}.load_report").count() == 8


def test_missing_files_stop_a_refresh_before_anything_is_dropped(spark, lines):
    name = new_database_name("strict")
    load.create_database(spark, name, new_run_dir(spark, name))
    load.create_tables(spark, name)
    with pytest.raises(ValueError, match="lineitem"):
        load.refresh_tables(spark, lines.where(~F.col("file_name").startswith("lineitem")), name)
    assert spark.catalog.tableExists(f"{name}.lineitem")


def test_a_missing_required_value_fails_the_load(spark):
    name, region = new_database_name("required"), LOAD_ORDER[0]
    load.create_database(spark, name, new_run_dir(spark, name))
    load.create_tables(spark, name, (region,))
    load.append_rows(spark.createDataFrame([(None, "EUROPE", "x")], region.struct), name, region)
    with pytest.raises(ValueError, match="r_regionkey is missing in 1"):
        load.stored_count(spark, name, region, check_required=True)


def test_stream_loads_a_folder_of_files(spark, lines, tmp_path):
    lines.repartition(5).write.parquet(f"{tmp_path}/tbl_lines.parquet")
    streamed = {r.table_name: r.row_count for r in jobs.stream_load_delivery(spark, str(tmp_path)).collect()}
    assert streamed == valid_counts(lines)


def test_a_damaged_stream_output_raises(spark, tmp_path):
    folder = tmp_path / load.QUARANTINE_TABLE
    folder.mkdir()
    (folder / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_streamed_errors(spark, str(tmp_path)).collect()
    assert read_streamed_errors(spark, f"{tmp_path}/none").count() == 0


def test_dates_start_with_year_one(spark):
    rows = spark.createDataFrame([("0000-01-01",), ("0001-01-01",)], "d string").select(parse_date("d")).collect()
    assert [r[0] and r[0].year for r in rows] == [None, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.profit_by_nation_and_year, reports.PROFIT_BY_NATION_AND_YEAR_SQL),
    (jobs.cheapest_supplier_by_region, reports.CHEAPEST_SUPPLIER_BY_REGION_SQL),
])
def test_reports_match_sql(spark, folder, job, sql):
    found = Counter(tuple(r) for r in job(spark, data(folder)).collect())
    assert found and found == Counter(duck(data(folder)).sql(sql).fetchall())
