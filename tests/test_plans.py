"""The physical plans have the shape the jobs are written for: filters and
column selection reach the Parquet scans, top-k cuts never sort a whole
table, no Python runs per row, and each delivered line is parsed once."""

from __future__ import annotations

import re

import pytest

from conftest import data
from orderbase import jobs
from orderbase.schema import LOAD_ORDER, spec
from orderbase.sources import delimited

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def optimized_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="extended")
    out = capsys.readouterr().out
    return out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


@pytest.fixture(scope="module")
def folder():
    return data("sf0.01")


def test_top_k_is_not_a_global_sort(spark, folder, capsys):
    for job in (jobs.recent_orders_in_region, jobs.top_k):
        text = plan_text(job(spark, folder), capsys)
        assert "TakeOrderedAndProject" in text
        assert not re.search(r"\bSort \[", text)


def test_per_region_cut_happens_before_the_shuffle(spark, folder, capsys):
    text = plan_text(jobs.recent_orders_by_region(spark, folder), capsys)
    assert "WindowGroupLimit" in text


def test_date_range_reaches_the_orders_scan(spark, folder, capsys):
    text = plan_text(jobs.lineitems_by_priority(spark, folder), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("o_orderdate" in line for line in pushed)


def test_only_the_join_key_of_lineitem_is_read(spark, folder, capsys):
    text = plan_text(jobs.lineitems_by_priority(spark, folder), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "l_orderkey" in line]
    assert schemas
    assert all(re.search(r"struct<l_orderkey:bigint>", line) for line in schemas)


def test_region_filter_sits_on_the_region_scan(spark, folder, capsys):
    lines = optimized_text(jobs.recent_orders_in_region(spark, folder), capsys).splitlines()
    at = [i for i, line in enumerate(lines) if "Filter" in line and "AMERICA" in line]
    assert at
    assert all(
        any("Relation" in line and "r_regionkey" in line for line in lines[i + 1 : i + 3])
        for i in at
    )


def test_priority_filter_reaches_the_orders_scan(spark, folder, capsys):
    text = plan_text(jobs.urgent_spend_in_top_segment(spark, folder), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("StringStartsWith(o_orderpriority,1-URGENT)" in line for line in pushed)


@pytest.mark.parametrize(
    "job",
    [
        jobs.recent_orders_in_region,
        jobs.urgent_spend_in_top_segment,
        jobs.lineitems_by_priority,
        jobs.recent_orders_by_region,
        jobs.region_order_summary,
        jobs.check_foreign_key,
        jobs.audit_all_tables,
        jobs.scan_delimited,
        jobs.scan_lineitem_file,
    ],
)
def test_no_python_runs_per_row(spark, folder, capsys, job):
    text = plan_text(job(spark, folder), capsys)
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("table", ["lineitem", "orders"])
def test_each_delivered_line_is_split_once(spark, folder, capsys, table):
    lines = jobs.read_lines(spark, folder)
    validated = delimited.validate_lines(delimited.table_files(lines, table), table)
    for df in (
        delimited.valid_rows(validated, spec(table)),
        delimited.rejected_lines(validated, spec(table)),
    ):
        assert optimized_text(df, capsys).count("split(") == 1


@pytest.mark.parametrize("job", [jobs.parse_date, jobs.parse_numeric])
def test_order_field_parsing_splits_each_line_once(spark, folder, capsys, job):
    assert optimized_text(job(spark, folder), capsys).count("split(") == 1
    pushed = plan_text(job(spark, folder), capsys)
    assert "StringStartsWith(file_name,orders.tbl)" in pushed


def test_file_summary_reads_the_delivery_once(spark, folder, capsys):
    text = optimized_text(jobs.scan_delimited(spark, folder), capsys)
    assert text.count("Relation") == 1
    assert text.count("split(") == 1


def test_orphan_count_reads_line_items_without_a_shuffle(spark, folder, capsys):
    from orderbase.operators.audit import orphan_row_count
    from orderbase.warehouse import read_warehouse

    wh = read_warehouse(spark, folder, ["lineitem", "orders", "part", "supplier", "partsupp"])
    text = plan_text(orphan_row_count(wh, "lineitem"), capsys)
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 4
    assert not re.search(r"hashpartitioning\(l_", text)


def test_large_key_sets_are_not_broadcast(spark, capsys):
    from orderbase.operators.audit import bounded_broadcast

    keys = spark.range(100).withColumnRenamed("id", "k")
    probe = spark.range(1000).withColumnRenamed("id", "k")
    # Only the hint may cause a broadcast here, not the planner's own estimate.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan_text(probe.join(bounded_broadcast(keys, max_rows=100), "k"), capsys)
        large = plan_text(probe.join(bounded_broadcast(keys, max_rows=99), "k"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large


def test_key_overlap_does_not_shuffle_the_stored_line_items(spark, folder, capsys):
    from orderbase.operators.audit import key_overlap
    from orderbase.warehouse import read_warehouse

    lines = jobs.read_lines(spark, folder)
    delivered = delimited.scan_table_file(lines, "lineitem")
    stored = read_warehouse(spark, folder, ["lineitem"])["lineitem"]
    text = plan_text(key_overlap(delivered, stored, spec("lineitem"), "lineitem"), capsys)
    tree = text.split("\n\n")[0]
    assert "BroadcastHashJoin LeftSemi" in tree


def test_a_load_parses_each_line_once(spark, folder, monkeypatch):
    """All tables of a refresh come from one parse: the written plan splits once per table's own lines."""
    from orderbase.sources import load

    parsed = []
    original = load.parsed_lines
    monkeypatch.setattr(load, "parsed_lines", lambda *a: parsed.append(original(*a)) or parsed[-1])
    staged = load.stage_lines(jobs.read_lines(spark, folder))
    assert len(parsed) == 1
    plan = parsed[0]._jdf.queryExecution().optimizedPlan().toString()
    scans = re.findall(r"Filter \(isnotnull\(table_name#\d+\) AND \(table_name#\d+ = (\w+)\)\)", plan)
    assert sorted(scans) == sorted(t.name for t in LOAD_ORDER)
    assert plan.count("split(") == len(LOAD_ORDER)
    for df in (load.rejects(staged), *(load.rows_of(staged, t) for t in LOAD_ORDER)):
        assert "split(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_reference_audits_read_each_child_table_once(spark, folder, capsys):
    text = optimized_text(jobs.check_foreign_key(spark, folder), capsys)
    assert sum("Relation" in line and "l_orderkey" in line for line in text.splitlines()) == 1


def test_the_preview_sums_the_orders_once(spark, folder, capsys):
    text = plan_text(jobs.preview_with_total(spark, folder), capsys)
    assert "TakeOrderedAndProject" in text
    assert "Scan parquet" not in text
