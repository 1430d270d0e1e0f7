"""Comparison of result rows as multisets, with numbers normalised."""

from __future__ import annotations

import collections
import datetime
import decimal


def norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime) and value.time() == datetime.time(0):
        return value.date()
    return value


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in records)


def assert_same_rows(actual, expected) -> None:
    a, b = rows_of(actual), rows_of(expected)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only in result: {only_a}; only expected: {only_b}"
        )
