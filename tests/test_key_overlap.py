"""Delivered keys already in the warehouse, checked line by line in Python."""

from __future__ import annotations

import collections

import pytest

from conftest import data, duck
from line_rules import line_is_valid, table_of
from orderbase import jobs
from orderbase.schema import LOAD_ORDER
from orderbase.warehouse import WAREHOUSE_NAMES


def _expected(spark, folder):
    keys = collections.defaultdict(collections.Counter)
    for r in jobs.read_lines(spark, folder).collect():
        table = table_of(r.file_name)
        if table is None or not line_is_valid(table, r.line):
            continue
        fields = r.line[:-1].split("|")
        key = tuple(int(fields[table.column_names.index(k)]) for k in table.primary_key)
        keys[table.name][key] += 1
    out = {}
    for t in LOAD_ORDER:
        cols = ", ".join(t.primary_key)
        present = " AND ".join(f"{k} IS NOT NULL" for k in t.primary_key)
        stored = set(
            duck(folder)
            .sql(f"SELECT DISTINCT {cols} FROM {WAREHOUSE_NAMES[t.name]} WHERE {present}")
            .fetchall()
        )
        delivered = keys[t.name]
        held = [k for k in delivered if k in stored]
        out[t.name] = (
            sum(delivered.values()),
            sum(delivered[k] for k in held),
            len(held),
        )
    return out


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_overlap_matches_line_by_line_count(spark, copy):
    folder = data(copy)
    got = {
        r.table_name: (r.delivered_rows, r.overlapping_rows, r.overlapping_keys)
        for r in jobs.delivery_key_overlap(spark, folder).collect()
    }
    assert got == _expected(spark, folder)
