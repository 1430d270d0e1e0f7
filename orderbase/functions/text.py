"""Fixed-width text semantics.

``CHAR(n)`` values are blank-padded to their width by many warehouses, so a
stored ``'1-URGENT       '`` must equal the literal ``'1-URGENT'``.  Only
trailing blanks are insignificant: case and leading blanks still matter.
All helpers are built-in column expressions and stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_value(col: str | Column) -> Column:
    """A ``CHAR`` value with its trailing blanks removed (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def char_equals(col: str | Column, literal: str) -> Column:
    """``CHAR`` comparison with a literal, blind to trailing blanks on both sides.

    A value equal to the literal after trimming starts with the literal, so
    the prefix test changes no result; unlike the trimmed comparison it is a
    filter Parquet accepts, which lets the scan skip row groups by their
    min/max statistics.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = literal.rstrip(" ")
    return c.startswith(value) & (char_value(c) == F.lit(value))


def char_differs(col: str | Column, literal: str) -> Column:
    """True for a non-NULL value that differs from the literal; NULL otherwise."""
    return char_value(col) != F.lit(literal.rstrip(" "))


def render_value(col: str | Column) -> Column:
    """A value as printable text: decimals keep their scale, dates print as
    ``YYYY-MM-DD`` and NULL prints as ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_row(*cols: str | Column, separator: str = " | ") -> Column:
    """One line of text for a row: every value followed by the separator,
    the last one included."""
    parts: list[Column] = []
    for c in cols:
        parts.append(render_value(c))
        parts.append(F.lit(separator))
    return F.concat(*parts)
