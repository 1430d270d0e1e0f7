"""Validation and typing of delivered pipe-delimited lines."""

from __future__ import annotations

import collections
import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from conftest import data
from helpers import assert_same_rows
from line_rules import line_is_valid, table_of
from orderbase import jobs
from orderbase.functions.parse import parse_date, parse_decimal, parse_integer
from orderbase.schema import LOAD_ORDER, spec
from orderbase.sources import delimited


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_file_summary_matches_line_by_line_rules(spark, copy):
    lines = jobs.read_lines(spark, data(copy))
    expected = collections.defaultdict(lambda: [0, 0])
    for r in lines.collect():
        table = table_of(r.file_name)
        if table is None:
            continue
        expected[(r.file_name, table.name)][0 if line_is_valid(table, r.line) else 1] += 1
    got = {
        (r.file_name, r.table_name): [r.valid_lines, r.invalid_lines]
        for r in delimited.file_summary(lines).collect()
    }
    assert got == dict(expected)


def test_parsers_are_strict(spark):
    # Made-up field texts, each a spelling the load must accept or refuse.
    texts = [
        "42", "-7", " 42", "42 ", "+42", "4.0", "", "9223372036854775807",
        "9223372036854775808", "2147483647", "2147483648", "1.5", "-0.25",
        "1.", ".5", "1.234", "2024-02-29", "2023-02-29", "2024-13-01",
        "2024-1-05", "1900-01-01", "2024-04-31", "abc", "42\r", "42\n",
        "1.5\r", "2024-02-29\n", "1900-02-29", "2000-02-29", "2024-00-10",
        "2024-01-00", "2024-06-31",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = {
        r.raw: (r.i64, r.i32, r.dec, r.day)
        for r in df.select(
            "raw",
            parse_integer("raw", 64).alias("i64"),
            parse_integer("raw", 32).alias("i32"),
            parse_decimal("raw").alias("dec"),
            parse_date("raw").alias("day"),
        ).collect()
    }
    assert got["42"] == (42, 42, decimal.Decimal("42.00"), None)
    assert got["-7"][:2] == (-7, -7)
    for bad in (" 42", "42 ", "+42", "", "abc", "42\r", "42\n", "1.5\r", "2024-02-29\n"):
        assert got[bad] == (None, None, None, None), bad
    assert got["4.0"][:2] == (None, None)
    assert got["9223372036854775807"][:2] == (9223372036854775807, None)
    assert got["9223372036854775808"][:2] == (None, None)
    assert got["2147483647"][1] == 2147483647
    assert got["2147483648"][1] is None
    assert got["1.5"][2] == decimal.Decimal("1.50")
    assert got["-0.25"][2] == decimal.Decimal("-0.25")
    for bad in ("1.", ".5", "1.234"):
        assert got[bad][2] is None, bad
    assert got["2024-02-29"][3] == datetime.date(2024, 2, 29)
    assert got["1900-01-01"][3] == datetime.date(1900, 1, 1)
    assert got["2000-02-29"][3] == datetime.date(2000, 2, 29)
    for bad in (
        "2023-02-29", "2024-13-01", "2024-1-05", "2024-04-31", "1900-02-29",
        "2024-00-10", "2024-01-00", "2024-06-31",
    ):
        assert got[bad][3] is None, bad


def test_validate_lines_reasons_and_types(spark):
    # Made-up region lines covering each way a line can fail.
    rows = [
        ("region.tbl", 1, "0|AFRICA|plain comment|"),
        ("region.tbl", 2, "1|AMERICA                  |padded name|"),
        ("region.tbl", 3, "2|ASIA|no trailing bar"),
        ("region.tbl", 4, "3|EUROPE|comment|\r"),
        ("region.tbl", 5, ""),
        ("region.tbl", 6, "4|MIDDLE EAST|"),
        ("region.tbl", 7, "|NOWHERE|missing key|"),
        ("region.tbl", 8, " 5|LEADING|blank before key|"),
        ("region.tbl", 9, "6|" + "X" * 26 + "|too wide|"),
        ("region.tbl", 10, "7|EMPTY COMMENT||"),
        ("region.tbl", 11, "99999999999999999999|HUGE|overflow|"),
        ("region.tbl", 12, "8|A|b|c|"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    out = {r.line_number: r for r in delimited.validate_lines(lines, "region").collect()}
    valid = {n for n, r in out.items() if r.reason is None}
    assert valid == {1, 2, 10}
    assert out[2].r_name == "AMERICA"
    assert out[10].r_comment is None
    assert out[1].r_regionkey == 0
    typed = delimited.scan_table_file(lines, "region")
    assert typed.columns == spec("region").column_names
    assert typed.count() == 3
    rejected = delimited.rejected_lines(delimited.validate_lines(lines, "region"), "region")
    assert sorted(r.line_number for r in rejected.collect()) == [3, 4, 5, 6, 7, 8, 9, 11, 12]


def test_order_fields_keep_every_orders_line(spark):
    folder = data("sf0.001")
    lines = jobs.read_lines(spark, folder)
    orders_lines = lines.where(F.col("file_name").startswith("orders.tbl"))
    expected_dates = {}
    for r in orders_lines.collect():
        fields = r.line.split("|")
        if len(fields) >= 5:
            expected_dates[(r.file_name, r.line_number)] = fields[4]
    got = jobs.parse_date(spark, folder).collect()
    assert {(r.file_name, r.line_number): r.raw for r in got} == expected_dates
    for r in got:
        if r.order_date is not None:
            assert r.order_date.isoformat() == r.raw
    numbers = jobs.parse_numeric(spark, folder).collect()
    assert all(r.order_key is None or str(r.order_key) == r.raw_key for r in numbers)


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_one_pass_rejects_equal_the_per_table_rejects(spark, copy):
    lines = jobs.read_lines(spark, data(copy))
    per_table = []
    for t in LOAD_ORDER:
        validated = delimited.validate_lines(delimited.table_files(lines, t.name), t)
        per_table.extend(delimited.rejected_lines(validated, t).collect())
    assert_same_rows(delimited.all_rejected_lines(lines).collect(), per_table)


def test_order_field_parsing_matches_sql_on_odd_lines(spark):
    import duckdb
    import pandas as pd

    from orderbase.sql import sql_file

    # Made-up orders lines with malformed, blank-padded, overflowing and
    # impossible values, plus lines too short to hold the parsed fields.
    lines = [
        "1|36901|O|173665.47|1996-01-02|5-LOW|Clerk#000000951|0|note|",
        "-7|1|F|-0.5|2024-02-29|1-URGENT|c|0|x|",
        " 2|1|F| 10.00|2024-02-30|1-URGENT|c|0|x|",
        "3 |1|F|+10|1900-1-01|1-URGENT|c|0|x|",
        "9223372036854775807|1|F|9999999999999999.99|2023-12-31|x|c|0|x|",
        "9223372036854775808|1|F|99999999999999999|2023-13-01|x|c|0|x|",
        "|1|F||||c|0|x|",
        "12\r|1|F|1.5\r|2024-01-01\r|x|c|0|x|",
        "4|1|F|1.234|2024-01-01",
        "5|1|F",
        "6|1|F|7",
        "",
    ]
    rows = [("orders.tbl.1", i + 1, line) for i, line in enumerate(lines)]
    rows.append(("customer.tbl.1", 1, "1|Customer#1|addr|1|phone|1.00|BUILDING|c|"))
    frame = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    con = duckdb.connect()
    con.register(
        "tbl_lines", pd.DataFrame(rows, columns=["file_name", "line_number", "line"])
    )
    for fields, sql in (
        (delimited.order_date_fields, "parse_order_date"),
        (delimited.order_number_fields, "parse_order_numbers"),
    ):
        expected = con.sql(sql_file("sources", sql)).fetchall()
        assert expected
        assert_same_rows(fields(frame).collect(), expected)
