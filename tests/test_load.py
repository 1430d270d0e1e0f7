"""Bulk loads, all-or-nothing copies and the full refresh."""

from __future__ import annotations

import collections

import duckdb
import pytest

from conftest import data, duck
from helpers import assert_same_rows
from line_rules import line_is_valid, table_of
from orderbase import jobs
from orderbase.plans import refresh, reports
from orderbase.schema import LOAD_ORDER, ORDERS, WAREHOUSE_NAMES
from orderbase.sources import load


def _line_counts(spark, folder):
    """(valid, invalid) lines per table, by the line-by-line rules."""
    counts = collections.defaultdict(lambda: [0, 0])
    for r in jobs.read_lines(spark, folder).collect():
        table = table_of(r.file_name)
        if table is not None:
            counts[table.name][0 if line_is_valid(table, r.line) else 1] += 1
    return {t.name: tuple(counts[t.name]) for t in LOAD_ORDER}


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_load_all_tables_keeps_valid_lines_and_quarantines_the_rest(spark, copy):
    folder = data(copy)
    expected = _line_counts(spark, folder)
    got = {r.table_name: r.row_count for r in jobs.load_all_tables(spark, folder).collect()}
    assert got == {t: v for t, (v, _) in expected.items()}
    errors = collections.Counter(r.table_name for r in jobs.load_errors(spark, folder).collect())
    assert dict(errors) == {t: bad for t, (_, bad) in expected.items() if bad}


def test_load_report_has_one_row_per_table(spark):
    folder = data("sf0.001")
    expected = _line_counts(spark, folder)
    rows = jobs.load_report(spark, folder).collect()
    assert [r.table_name for r in rows] == [t.name for t in LOAD_ORDER]
    assert {r.table_name: r.row_count for r in rows} == {t: v for t, (v, _) in expected.items()}
    assert all(r.seconds >= 0 for r in rows)


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_copy_all_or_nothing(spark, copy):
    folder = data(copy)
    expected = _line_counts(spark, folder)
    got = {r.table_name: (r.loaded, r.row_count) for r in jobs.copy_all_or_nothing(spark, folder).collect()}
    assert got == {
        t: (bad == 0, valid if bad == 0 else 0) for t, (valid, bad) in expected.items()
    }


def test_load_table_appends_to_stored_orders(spark):
    folder = data("sf0.001")
    valid, _ = _line_counts(spark, folder)["orders"]
    stored = duck(folder).sql("SELECT count(*) FROM purchase_orders").fetchall()[0][0]
    result = jobs.load_table(spark, folder)
    assert result.columns == ORDERS.column_names
    assert result.count() == stored + valid


def test_a_load_appends_to_the_table_that_exists(spark):
    folder = data("sf0.001")
    database = "append_test"
    valid, _ = _line_counts(spark, folder)["orders"]
    load.create_database(spark, database)
    load.create_tables(spark, database, (ORDERS,))
    for times in (1, 2):
        load.load_table(spark, jobs.read_lines(spark, folder), database, ORDERS)
        assert spark.table(f"{database}.orders").count() == times * valid


def test_refresh_twice_gives_same_tables(spark):
    folder = data("sf0.001")
    lines = jobs.read_lines(spark, folder)
    database = "refresh_twice_test"
    first = load.refresh_tables(spark, lines, database)
    snapshot = {t.name: spark.table(f"{database}.{t.name}").collect() for t in LOAD_ORDER}
    second = load.refresh_tables(spark, lines, database)
    assert [r.row_count for r in first] == [r.row_count for r in second]
    for t in LOAD_ORDER:
        assert_same_rows(spark.table(f"{database}.{t.name}").collect(), snapshot[t.name])


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_refresh_and_report_gives_the_reports_of_the_loaded_tables(spark, copy):
    lines = jobs.read_lines(spark, data(copy))
    out = refresh.refresh_and_report(spark, lines, f"refresh_report_{copy[4:]}")
    con = duckdb.connect()
    for table, stored in WAREHOUSE_NAMES.items():
        con.register(stored, spark.table(load.qualified(out.database, table)).toArrow())
    found = collections.defaultdict(list)
    for r in sorted(out.reports.collect(), key=lambda r: r.position):
        found[r.report].append(r)
    statements = {
        "q1": reports.RECENT_ORDERS_IN_REGION_SQL,
        "q2": reports.URGENT_SPEND_IN_TOP_SEGMENT_SQL,
        "q3": reports.LINEITEMS_BY_PRIORITY_SQL,
    }
    for name, statement in statements.items():
        expected = con.sql(statement)
        rows = [tuple(r[c] for c in expected.columns) for r in found[name]]
        assert rows == expected.fetchall()
        assert [r.position for r in found[name]] == list(range(1, len(rows) + 1))
    assert any(found.values())


def _expected_audit(spark, folder):
    """Per table: rows, key values held by several rows, and rows whose parent is missing."""
    loaded = {t.name: [] for t in LOAD_ORDER}
    for r in jobs.read_lines(spark, folder).collect():
        table = table_of(r.file_name)
        if table is not None and line_is_valid(table, r.line):
            loaded[table.name].append(dict(zip(table.column_names, r.line.split("|"), strict=False)))

    def keys(name, columns):
        return [tuple(int(row[c]) for c in columns) for row in loaded[name]]

    for t in LOAD_ORDER:
        orphaned = [False] * len(loaded[t.name])
        for ref in t.references:
            parents = set(keys(ref.parent, ref.parent_columns))
            orphaned = [o or k not in parents for o, k in zip(orphaned, keys(t.name, ref.columns), strict=True)]
        repeated = [n for n in collections.Counter(keys(t.name, t.primary_key)).values() if n > 1]
        yield t.name, len(loaded[t.name]), len(repeated), sum(orphaned)


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_audit_delivery_counts_what_the_lines_hold(spark, copy):
    rows = jobs.audit_delivery(spark, data(copy)).collect()
    found = {(r.table_name, r.row_count, r.repeated_keys, r.orphan_rows) for r in rows}
    assert found == set(_expected_audit(spark, data(copy)))
