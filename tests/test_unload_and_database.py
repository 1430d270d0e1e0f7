"""Stored tables written as delivery files, and a delivery loaded into an external database."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from conftest import data
from line_rules import line_is_valid
from orderbase.schema import LOAD_ORDER, WAREHOUSE_NAMES
from orderbase.sources import delimited, unload
from orderbase.warehouse import Warehouse, read_warehouse

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _values(row, table):
    """A stored row's values, trailing blanks of fixed-width texts left out."""
    return tuple(
        v.rstrip(" ") if c.kind == "char" and v is not None else v for c, v in zip(table.columns, row, strict=True)
    )


def _line(values):
    return "".join(("" if v is None else str(v)) + "|" for v in values)


def _expected(wh):
    found, kept = Counter(), {}
    for table in LOAD_ORDER:
        kept[table.name] = Counter()
        for row in wh[table.name].select(*table.column_names).collect():
            values = _values(row, table)
            written = line_is_valid(table, _line(values)) and "\n" not in _line(values) and "" not in values
            found[WAREHOUSE_NAMES[table.name], _line(values), written] += 1
            kept[table.name][values] += written
    return found, {name: +rows for name, rows in kept.items()}


@pytest.fixture(params=["sf0.001", "odd"])
def stored(spark, request):
    """A stored copy, with made-up regions whose texts do not survive as lines."""
    wh = read_warehouse(spark, data(request.param))
    regions = [
        (7, "NORTH   ", "kept"), (7, "NORTH   ", "kept"), (8, "", "empty name"), (9, "   ", "blank name"), (10, None, None),
        (11, "A|B", "delimiter"), (12, "SOUTH", "two\nlines"), (13, "EAST\r", 'quoted "é"\r'), (14, "X" * 26, "wide"),
        (None, "WEST", "no key"), (-15, "LOW", " "),
    ]
    frames = dict(wh.frames) | {"region": wh["region"].union(spark.createDataFrame(regions, wh["region"].schema))}
    return Warehouse(frames, wh.names)


def test_the_newest_finished_run_counts(spark, tmp_path):
    assert unload.latest_unload(spark, str(tmp_path)) is None
    wh = read_warehouse(spark, data("sf0.001"))
    runs = [unload.unload_warehouse(spark, wh, str(tmp_path)) for _ in range(2)]
    (tmp_path / "9999-stopped" / "files").mkdir(parents=True)
    assert unload.latest_unload(spark, str(tmp_path)).endswith(runs[1])


def _last_lines(spark, lines):
    """The valid lines that count, one per primary key, as the database should return them."""
    last = {}
    for table in LOAD_ORDER:
        valid = delimited.validate_lines(delimited.table_files(lines, table.name), table).where("reason is null")
        for r in sorted(valid.collect(), key=lambda r: (r.file_name, r.line_number)):
            last[table.name, tuple(r[c] for c in table.primary_key)] = _line(_values([r[c] for c in table.column_names], table))
    return Counter((name, line) for (name, _), line in last.items())


def test_lines_show_two_decimals_and_plain_dates(spark):
    table = LOAD_ORDER[6]
    row = (1, 2, "F ", Decimal("0.00"), datetime.date(1994, 1, 2), None, "c", 0, " x ")
    assert spark.createDataFrame([row], table.struct).select(delimited.as_line(table)).first()[0] == "1|2|F|0.00|1994-01-02||c|0| x |"
