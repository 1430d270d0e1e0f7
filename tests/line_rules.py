"""A plain-Python statement of the delivery line rules, one line at a time.

Used as the brute-force side of the validation tests: it shares no code
with the Spark expressions it checks, only the table specs.
"""

from __future__ import annotations

import datetime
import re

from orderbase.schema import LOAD_ORDER, TableSpec

_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?([0-9]+)(\.[0-9]{1,2})?")
_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")


def table_of(file_name: str) -> TableSpec | None:
    for t in LOAD_ORDER:
        if file_name.startswith(f"{t.name}.tbl"):
            return t
    return None


def _value_ok(kind: str, raw: str, width) -> bool:
    if kind in ("key", "bigint", "int"):
        if not _INT.fullmatch(raw):
            return False
        bits = 32 if kind == "int" else 64
        return -(2 ** (bits - 1)) <= int(raw) < 2 ** (bits - 1)
    if kind == "decimal":
        m = _DEC.fullmatch(raw)
        return bool(m) and len(m.group(1).lstrip("0")) <= 16
    if kind == "date":
        m = _DATE.fullmatch(raw)
        if not m:
            return False
        try:
            datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return False
        return True
    if kind == "char":
        return len(raw.rstrip(" ")) <= width
    return len(raw) <= width


def line_is_valid(table: TableSpec, line: str) -> bool:
    if not line.endswith("|"):
        return False
    fields = line[:-1].split("|")
    if len(fields) != len(table.columns):
        return False
    for raw, col in zip(fields, table.columns):
        if raw == "":
            if col.required:
                return False
            continue
        if not _value_ok(col.kind, raw, col.width):
            return False
    return True
