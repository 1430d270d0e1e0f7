"""Deliveries loaded in turn, merged by key, and the repair of a stored warehouse."""

from collections import Counter

import pytest
from conftest import data, duck

from orderbase import jobs
from orderbase.operators import audit
from orderbase.plans import increments, repair
from orderbase.schema import LOAD_ORDER, REGION, WAREHOUSE_NAMES
from orderbase.session import new_database_name, new_run_dir
from orderbase.sources import delimited
from orderbase.streaming.delivery import write_batch
from orderbase.warehouse import catalog_warehouse, read_warehouse


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def deliveries(spark):
    return [jobs.read_lines(spark, data("sf0.001"), name) for name in ("tbl_lines", "tbl_lines_next")]


def test_each_file_is_loaded_once(spark, deliveries):
    expected, seen = {}, set()
    for number, lines in enumerate(deliveries, 1):
        files = delimited.file_summary(lines).collect()
        for f in files:
            new = f.file_name not in seen
            expected[number, f.file_name] = (f.table_name, new, f.valid_lines * new, f.invalid_lines * new)
        seen |= {f.file_name for f in files}
    found = jobs.load_new_files(spark, data("sf0.001")).collect()
    assert {(r.delivery, r.file_name): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert {loaded for _, loaded, *_ in expected.values()} == {True, False}


def test_a_stopped_load_leaves_nothing_behind(spark, deliveries):
    first, later = deliveries
    target = new_run_dir(spark, "deliveries")
    write_batch(later, 1, target)  # A load that stopped before its record was written.
    assert increments.loaded_table(spark, target, REGION).count() == 0
    for _ in range(2):
        increments.load_new_files(spark, first, target)
    for table in LOAD_ORDER:
        assert rows(increments.loaded_table(spark, target, table)) == rows(delimited.scan_table_file(first, table))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_pass_every_audit(spark, folder):
    wh, name = read_warehouse(spark, data(folder)), new_database_name("repaired")
    summary = repair.repair_warehouse(spark, wh, name, new_run_dir(spark, name)).collect()
    assert [r.table_name for r in summary] == list(WAREHOUSE_NAMES.values())
    for r in summary:
        assert r.row_count == sum(r[reason] for reason in repair.REASONS) + r.clean_rows
    assert all(sum(r[reason] for r in summary) for reason in repair.REASONS)
    clean = catalog_warehouse(spark, name)
    for r in audit.audit_tables(clean).collect():
        assert (r.null_required, r.over_width, r.repeated_keys, r.orphan_rows) == (0, 0, 0, 0)
    # Regions and nations have only these few rows to lose; customers show the order of the reasons.
    first = duck(data(folder)).sql("""
        WITH trimmed AS (
            SELECT c_custkey, c_name, c_address, c_nationkey, rtrim(c_phone, ' ') AS c_phone, c_acctbal,
                   rtrim(c_mktsegment, ' ') AS c_mktsegment, c_comment, count(*) AS copies
            FROM customers GROUP BY ALL
        ), judged AS (
            SELECT *, c_custkey IS NULL OR c_nationkey IS NULL AS missing,
                   coalesce(length(c_name) > 25, false) OR coalesce(length(c_address) > 40, false)
                   OR coalesce(length(c_phone) > 15, false) OR coalesce(length(c_mktsegment) > 10, false)
                   OR coalesce(length(c_comment) > 117, false) AS wide
            FROM trimmed
        ), counted AS (
            SELECT *, count(*) FILTER (NOT missing AND NOT wide) OVER (PARTITION BY c_custkey) AS sharing FROM judged
        )
        SELECT sum(copies - 1), count(*) FILTER (missing), count(*) FILTER (wide AND NOT missing),
               count(*) FILTER (NOT wide AND NOT missing AND sharing > 1)
        FROM counted
    """).fetchall()[0]
    customers = next(r for r in summary if r.table_name == "customers")
    assert tuple(customers[reason] for reason in repair.REASONS[:4]) == first
    again = repair.repair_warehouse(spark, clean, f"{name}_again", new_run_dir(spark, name)).collect()
    assert [r.clean_rows for r in again] == [r.row_count for r in again] == [r.clean_rows for r in summary]


def test_one_refresh_gives_loads_rejects_and_reports(spark, deliveries):
    found = jobs.refresh_report_loads(spark, data("sf0.001")).collect()
    loads = {r.source: (r.position, r.row_count) for r in found if r.section == "load"}
    assert [loads[t.name][0] for t in LOAD_ORDER] == list(range(1, 9))
    rejects = Counter((r.table_name, r.source, r.position, r.line, r.reason) for r in found if r.section == "reject")
    assert rejects == rows(delimited.all_rejected_lines(deliveries[0]))
    reports = Counter(
        (r.source, r.position, r.o_orderkey, r.o_totalprice, r.o_orderdate, r.c_custkey, r.total_spent, r.o_orderpriority, r.num_items)
        for r in found if r.section == "report"
    )
    assert reports == rows(jobs.refresh_and_report(spark, data("sf0.001")))
