r"""Strict parsing of delimited text fields into typed values.

The bulk load accepts exactly these spellings, with nothing trimmed first:

* integers: an optional ``-`` and digits, inside the 64-bit range for keys
  and ``BIGINT`` columns and inside the 32-bit range for ``INTEGER``;
* decimals: an optional ``-``, digits, and optionally ``.`` with one or two
  digits, inside ``decimal(18,2)`` (16 integer digits);
* dates: ``YYYY-MM-DD`` naming a real calendar day from year 1 on.

Patterns end in ``\z`` (the very end of the text), not ``$``, which in Java
regular expressions also matches before a final line break: ``'12\r'`` must
stay invalid.

Each parser returns NULL for an empty or malformed field.  The pattern check
runs first, so Spark's lenient casts (which strip blanks or accept ``+``) never
see a value the load would reject; ``try_cast`` then rejects overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

DECIMAL_TYPE = T.DecimalType(18, 2)


def _as_col(raw: str | Column) -> Column:
    return F.col(raw) if isinstance(raw, str) else raw


def parse_integer(raw: str | Column, bits: int = 64) -> Column:
    """Integer value of ``raw`` as ``bigint`` (64 bits) or ``int`` (32 bits)."""
    c = _as_col(raw)
    target = T.LongType() if bits == 64 else T.IntegerType()
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(target))


def parse_decimal(raw: str | Column, data_type: T.DecimalType = DECIMAL_TYPE) -> Column:
    """Decimal value of ``raw`` with at most two places."""
    c = _as_col(raw)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(data_type))


def parse_date(raw: str | Column) -> Column:
    """Date named by ``raw`` in ``YYYY-MM-DD``; impossible days give NULL.

    Spark's date parser resolves fields strictly (day 31 of a 30-day month
    or 29 February of a common year gives NULL under ``try_to_date``), so
    once the pattern has fixed the spelling, one parse per value decides.
    """
    c = _as_col(raw)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
