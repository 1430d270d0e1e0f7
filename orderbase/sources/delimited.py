"""Pipe-delimited delivery files, validated against a table spec.

A delivery arrives as text lines, each tagged with the file it came from and
its 1-based number in that file: a DataFrame ``(file_name, line_number,
line)``.  A table's files are those whose name starts with ``<table>.tbl``
(``region.tbl``, ``lineitem.tbl.000``, ...).

A line is valid for its table when

* it ends in ``|`` and, without that last ``|``, splits on ``|`` into exactly
  the table's field count (there is no quoting or escaping);
* every key and foreign-key field is non-empty (an empty field is NULL);
* every non-empty numeric and date field parses strictly
  (:mod:`orderbase.functions.parse`);
* every text field fits its declared width in characters, ``CHAR`` fields
  after losing their trailing blanks.

Validation is one projection over the lines, built from built-in
expressions: no shuffle, no Python, and it scales with the number of input
splits.  Each line gets a ``reason`` naming its first fault, NULL when valid,
so the same pass feeds both the typed rows and the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.functions.parse import parse_date, parse_decimal, parse_integer
from orderbase.functions.text import char_value
from orderbase.schema import LOAD_ORDER, TableSpec, spec

LINE_COLUMNS = ("file_name", "line_number", "line")
DELIMITER = "|"


def table_files(lines: DataFrame, table: str) -> DataFrame:
    """The lines of one table's files; the prefix test reaches the Parquet scan."""
    return lines.where(F.col("file_name").startswith(f"{table}.tbl"))


def table_of_file(tables=LOAD_ORDER) -> Column:
    """Name of the table a line's file belongs to, NULL for other files."""
    return F.coalesce(
        *[F.when(F.col("file_name").startswith(f"{t.name}.tbl"), F.lit(t.name)) for t in tables]
    )


def _field_value(kind: str, raw: Column) -> Column:
    if kind in ("key", "bigint"):
        return parse_integer(raw, 64)
    if kind == "int":
        return parse_integer(raw, 32)
    if kind == "decimal":
        return parse_decimal(raw)
    if kind == "date":
        return parse_date(raw)
    if kind == "char":
        return char_value(raw)
    return raw


_KIND_WORDS = {
    "key": "integer",
    "bigint": "integer",
    "int": "integer",
    "decimal": "decimal",
    "date": "date",
}


def _faults(
    table: TableSpec,
    line: Column,
    ends: Column,
    n_fields: Column,
    raw: Callable[[int], Column],
    value: Callable[[int], Column],
) -> list[Column]:
    """One expression per rule, each the fault's name when the line breaks it.

    ``raw(i)`` is the ``i``-th field as text (NULL when empty or absent) and
    ``value(i)`` its parsed value; the first non-NULL entry is the reason.
    """
    n = len(table.columns)
    faults: list[Column] = [
        F.when(line == "", F.lit("empty line")),
        F.when(~ends, F.lit("no trailing delimiter")),
        F.when(
            n_fields != n,
            F.concat(F.lit(f"expected {n} fields, found "), n_fields.cast("string")),
        ),
    ]
    for i, c in enumerate(table.columns):
        if c.required:
            faults.append(F.when(raw(i).isNull(), F.lit(f"empty {c.name}")))
        if c.is_text:
            faults.append(
                F.when(F.length(value(i)) > c.width, F.lit(f"{c.name} longer than {c.width}"))
            )
        else:
            word = _KIND_WORDS[c.kind]
            faults.append(
                F.when(raw(i).isNotNull() & value(i).isNull(), F.lit(f"bad {word} {c.name}"))
            )
    return faults


def as_line(table: TableSpec) -> Column:
    """A row as a delivered line: each field followed by ``|``, empty where NULL, ``CHAR`` without trailing blanks."""
    values = [char_value(c.name) if c.kind == "char" else F.col(c.name).cast("string") for c in table.columns]
    return F.concat(*[part for v in values for part in (F.coalesce(v, F.lit("")), F.lit(DELIMITER))])


def validate_lines(lines: DataFrame, table: TableSpec | str, carried: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Parse one table's lines: the ``carried`` columns (``line`` among them), ``reason`` and
    one typed column per table column (NULL where the line is invalid)."""
    table = spec(table) if isinstance(table, str) else table
    n = len(table.columns)
    line = F.col("line")
    body = F.left(line, F.length(line) - F.lit(1))
    fields = F.split(body, r"\|", -1)

    staged = lines.select(
        *carried,
        line.endswith(DELIMITER).alias("_ends"),
        fields.alias("_fields"),
    ).select(
        *carried,
        "_ends",
        F.size("_fields").alias("_n"),
        *[
            F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(f"_raw{i}")
            for i in range(n)
        ],
    )

    parsed = staged.select(
        *carried,
        "_ends",
        "_n",
        *[F.col(f"_raw{i}") for i in range(n)],
        *[
            _field_value(c.kind, F.col(f"_raw{i}")).alias(c.name)
            for i, c in enumerate(table.columns)
        ],
    )

    faults = _faults(
        table,
        line,
        F.col("_ends"),
        F.col("_n"),
        lambda i: F.col(f"_raw{i}"),
        lambda i: F.col(table.columns[i].name),
    )

    checked = parsed.select(
        *carried,
        F.coalesce(*faults).alias("reason"),
        *table.column_names,
    )
    # Each line leaves through a one-row generator.  Catalyst pushes a filter
    # on ``reason`` (valid rows, rejected lines) through projections by
    # substituting the expressions behind it, which would split and parse
    # every line once per field reference; a filter on a generator's output
    # stays above it, so every line is split and parsed exactly once.
    return checked.select(F.inline(F.array(F.struct(*checked.columns))))


def valid_rows(validated: DataFrame, table: TableSpec | str) -> DataFrame:
    """Typed table rows of the valid lines, columns in table order."""
    table = spec(table) if isinstance(table, str) else table
    return validated.where(F.col("reason").isNull()).select(*table.column_names)


def rejected_lines(validated: DataFrame, table: TableSpec | str) -> DataFrame:
    """Invalid lines exactly as delivered, with the table and the fault."""
    table = spec(table) if isinstance(table, str) else table
    return validated.where(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        "file_name",
        "line_number",
        "line",
        "reason",
    )


def scan_table_file(lines: DataFrame, table: TableSpec | str) -> DataFrame:
    """Typed rows of one table's delivered files; invalid lines give no row."""
    table = spec(table) if isinstance(table, str) else table
    return valid_rows(validate_lines(table_files(lines, table.name), table), table)


def classify_lines(lines: DataFrame, tables=LOAD_ORDER) -> DataFrame:
    """Every line of the tables' files with its table and fault, in one pass.

    ``file_name, line_number, line, table_name, reason`` (``reason`` NULL
    for a valid line).  The delivery is read once, whatever the number of
    tables: each line is split once, its table is named by its file's
    prefix, and only that table's rules are evaluated for it.  Lines of
    other files are left out.
    """
    width = max(len(t.columns) for t in tables)
    line = F.col("line")
    body = F.left(line, F.length(line) - F.lit(1))
    fields = F.split(body, r"\|", -1)
    staged = (
        lines.select(*LINE_COLUMNS, table_of_file(tables).alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .select(
            *LINE_COLUMNS,
            "table_name",
            line.endswith(DELIMITER).alias("_ends"),
            fields.alias("_fields"),
        )
        .select(
            *LINE_COLUMNS,
            "table_name",
            "_ends",
            F.size("_fields").alias("_n"),
            *[
                F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(f"_raw{i}")
                for i in range(width)
            ],
        )
    )

    reason = None
    for t in tables:
        faults = _faults(
            t,
            line,
            F.col("_ends"),
            F.col("_n"),
            lambda i: F.col(f"_raw{i}"),
            lambda i, t=t: _field_value(t.columns[i].kind, F.col(f"_raw{i}")),
        )
        test = F.col("table_name") == t.name
        branch = F.coalesce(*faults)
        reason = F.when(test, branch) if reason is None else reason.when(test, branch)

    classified = staged.select(*LINE_COLUMNS, "table_name", reason.alias("reason"))
    # As in validate_lines: a filter on ``reason`` must not re-expand it.
    return classified.select(F.inline(F.array(F.struct(*classified.columns))))


def all_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every invalid line of the eight tables' files, from one pass."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "table_name", "file_name", "line_number", "line", "reason"
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Lines, valid lines and invalid lines per delivered file, from one pass."""
    return classify_lines(lines).groupBy("file_name", "table_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
    )


def _orders_fields(lines: DataFrame, at_least: int) -> DataFrame:
    """Orders-file lines with at least ``at_least`` ``|``-separated fields
    (the trailing ``|`` counts as opening an empty last field).

    The field count is taken from the number of ``|`` characters, not from
    the split: a filter on the split array would be pushed below the
    projection with the split copied into it, splitting every line twice.
    """
    line = F.col("line")
    separators = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    return (
        table_files(lines, "orders")
        .where(separators >= at_least - 1)
        .select("file_name", "line_number", F.split(line, r"\|", -1).alias("_fields"))
    )


def order_date_fields(lines: DataFrame) -> DataFrame:
    """The fifth field of every orders line as delivered, and the date it names.

    ``order_date`` is NULL unless the text is exactly ``YYYY-MM-DD`` for a
    real calendar day.
    """
    raw = F.get(F.col("_fields"), 4)
    return _orders_fields(lines, 5).select(
        "file_name", "line_number", raw.alias("raw"), parse_date(raw).alias("order_date")
    )


def order_number_fields(lines: DataFrame) -> DataFrame:
    """The first (key) and fourth (total price) fields of every orders line,
    as delivered and parsed strictly (64-bit integer, two-place decimal)."""
    key = F.get(F.col("_fields"), 0)
    price = F.get(F.col("_fields"), 3)
    return _orders_fields(lines, 4).select(
        "file_name",
        "line_number",
        key.alias("raw_key"),
        parse_integer(key, 64).alias("order_key"),
        price.alias("raw_price"),
        parse_decimal(price).alias("total_price"),
    )
