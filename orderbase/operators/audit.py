"""Audits of the declared constraints.

The schema declares primary keys, NOT NULL foreign keys, text widths and ten
references, but a Parquet warehouse enforces none of them.  Each audit
returns its findings as a DataFrame and never changes the data:

* :func:`check_not_null` -- NULLs in required columns;
* :func:`check_string_length` -- text longer than its declared width;
* :func:`check_primary_key` -- key values held by more than one row;
* :func:`check_foreign_key` -- child rows whose reference finds no parent;
* :func:`audit_tables` -- one summary row per table combining all four.

Scale notes.  NULL and width counts are one aggregate per table (a single
scan, partial counts per task).  Key and reference checks group by the key
first, so a value held by a third of all rows is folded into one row per
task by the map-side combine before anything is shuffled; the reference
check then anti-joins the distinct keys of all references with their parents'
distinct keys at once, so a child table is read once for all its references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbase.functions.text import char_value
from orderbase.schema import Reference, TableSpec, spec
from orderbase.session import shared_dir
from orderbase.warehouse import Warehouse

# Largest orphan-key set (in distinct keys) broadcast to the scan of a child
# table; a key row is a few 64-bit integers, so this stays within tens of MB.
BROADCAST_MAX_KEYS = 1_000_000


def union_all(frames: list[DataFrame]) -> DataFrame:
    """All rows of frames with equal column names."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _all_present(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _text_value(table: TableSpec, name: str) -> Column:
    c = table.column(name)
    return char_value(name) if c.kind == "char" else F.col(name)


# --------------------------------------------------------------------------
# NOT NULL
# --------------------------------------------------------------------------


def null_counts(df: DataFrame, table: TableSpec) -> DataFrame:
    """``column_name, null_count`` for the table's required columns, one scan."""
    cols = table.required_columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_count")


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULLs per required column (primary keys and NOT NULL references)."""
    return union_all(
        [
            null_counts(wh[t], spec(t)).select(
                F.lit(wh.name(t)).alias("table_name"), "column_name", "null_count"
            )
            for t in wh.tables()
        ]
    )


# --------------------------------------------------------------------------
# Text widths
# --------------------------------------------------------------------------


def over_width_counts(df: DataFrame, table: TableSpec) -> DataFrame:
    """``column_name, declared_width, over_count`` for every text column.

    Widths count characters; ``CHAR`` values lose trailing blanks first.
    """
    cols = table.text_columns
    wide = df.agg(
        *[
            F.count_if(F.length(_text_value(table, c.name)) > c.width).alias(c.name)
            for c in cols
        ]
    )
    long = wide.unpivot([], [c.name for c in cols], "column_name", "over_count")
    widths = F.create_map(*[x for c in cols for x in (F.lit(c.name), F.lit(c.width))])
    return long.select(
        "column_name", widths[F.col("column_name")].alias("declared_width"), "over_count"
    )


def check_string_length(wh: Warehouse) -> DataFrame:
    """Values longer than the declared width, per text column."""
    return union_all(
        [
            over_width_counts(wh[t], spec(t)).select(
                F.lit(wh.name(t)).alias("table_name"),
                "column_name",
                F.col("declared_width").cast("int").alias("declared_width"),
                "over_count",
            )
            for t in wh.tables()
        ]
    )


# --------------------------------------------------------------------------
# Primary keys
# --------------------------------------------------------------------------


def key_text(cols: tuple[str, ...]) -> Column:
    """A key's values as decimal integers joined by ``|``; NULL is ``null``."""
    return F.concat_ws(
        "|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    )


def repeated_keys(df: DataFrame, table: TableSpec) -> DataFrame:
    """``key_value, row_count`` for every key value held by two or more rows.

    NULL key parts group like any value.
    """
    key = table.primary_key
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(key_text(key).alias("key_value"), "row_count")
    )


def check_primary_key(wh: Warehouse) -> DataFrame:
    """Repeated primary-key values of every table, single and composite keys."""
    return union_all(
        [
            repeated_keys(wh[t], spec(t)).select(
                F.lit(wh.name(t)).alias("table_name"), "key_value", "row_count"
            )
            for t in wh.tables()
        ]
    )


# --------------------------------------------------------------------------
# References
# --------------------------------------------------------------------------


def orphan_keys(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Distinct reference values of ``child`` with no parent row, and how many
    child rows carry each (``rows``).

    A child row with any NULL reference column refers to nothing and is
    never an orphan.
    """
    cols = ref.columns
    held = child.where(_all_present(cols)).groupBy(*cols).agg(F.count("*").alias("rows"))
    parent_keys = (
        parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, cols)])
        .where(_all_present(cols))
        .distinct()
    )
    return held.join(parent_keys, list(cols), "left_anti")


def declared_references(wh: Warehouse) -> list[tuple[str, Reference]]:
    """Child table and reference, for each declared reference between tables of ``wh``."""
    return [(t, ref) for t in wh.tables() for ref in spec(t).references if ref.parent in wh]


def _reference_value(target: int, columns: tuple[str, ...], **more: Column) -> Column:
    """A key as a row of a table that holds keys of any reference; NULL if one of its columns is NULL."""
    keys = [F.col(c).cast("long") for c in columns] + [F.lit(0).cast("long")] * (2 - len(columns))
    parts = [F.lit(target).alias("target"), keys[0].alias("key_1"), keys[1].alias("key_2")]
    return F.when(_all_present(columns), F.struct(*parts, *[v.alias(k) for k, v in more.items()]))


def all_orphan_keys(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """Reference values without a parent row: ``reference, key_1, key_2, rows``.

    ``reference`` counts through :func:`declared_references`, ``key_2`` is 0 for single keys and
    ``rows`` is the number of child rows.  A child row gives one value per reference, so each
    child table (of ``tables``, or all) is read once, and one grouping and one
    anti join serve every reference.
    """
    references = [(i, t, ref) for i, (t, ref) in enumerate(declared_references(wh)) if tables is None or t in tables]
    targets = list(dict.fromkeys((ref.parent, ref.parent_columns) for _, _, ref in references))

    def values(df: DataFrame, found: list[Column]) -> DataFrame:
        return df.select(F.explode(F.array(*found)).alias("value")).where("value IS NOT NULL").select("value.*")

    held, parents = [], []
    for t in dict.fromkeys(t for _, t, _ in references):
        own = [
            _reference_value(targets.index((ref.parent, ref.parent_columns)), ref.columns, reference=F.lit(i))
            for i, child, ref in references if child == t
        ]
        held.append(values(wh[t], own))
    for t in dict.fromkeys(t for t, _ in targets):
        parents.append(values(wh[t], [_reference_value(i, c) for i, (parent, c) in enumerate(targets) if parent == t]))
    key = ["target", "key_1", "key_2"]
    folded = union_all(held).groupBy(*key, "reference").agg(F.count("*").alias("rows"))
    return folded.join(union_all(parents).distinct(), key, "left_anti").select("reference", "key_1", "key_2", "rows")


def check_foreign_key(wh: Warehouse) -> DataFrame:
    """Orphaned child rows for each declared reference (zero included)."""
    references = declared_references(wh)
    names = [
        F.struct(
            F.lit(i).alias("reference"), F.lit(wh.name(t)).alias("child_table"), F.lit(",".join(ref.columns)).alias("child_columns"),
            F.lit(wh.name(ref.parent)).alias("parent_table"),
        )
        for i, (t, ref) in enumerate(references)
    ]
    declared = wh[references[0][0]].sparkSession.range(1).select(F.inline(F.array(*names)))
    found = all_orphan_keys(wh).groupBy("reference").agg(F.sum("rows").alias("orphans"))
    return declared.join(found, "reference", "left").select(
        "child_table", "child_columns", "parent_table", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphan_rows")
    )


def bounded_broadcast(keys: DataFrame, max_rows: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """``keys`` written to the shared folder, marked for broadcast only when
    it holds at most ``max_rows`` rows.

    The written rows are counted, not estimated; a larger set is left to a
    shuffle join.
    Writing the keys also means they are computed once, for the check and
    the join alike.
    """
    shared_dir(keys.sparkSession)
    fixed = keys.checkpoint(eager=True)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def orphan_row_count(wh: Warehouse, table: str, orphans: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` orphaned in at least one reference, each counted once.

    Every row is tagged against each reference's orphan keys; a row that is
    orphaned twice still counts once.  Orphan keys are few for sound data,
    so they are broadcast once their size is checked: the child table is
    then read without a shuffle, however many references it has.  ``orphans`` are
    keys that :func:`bounded_broadcast` already wrote.
    """
    references = [(i, ref) for i, (t, ref) in enumerate(declared_references(wh)) if t == table]
    child = wh[table]
    if not references:
        return child.sparkSession.range(1).select(F.lit(0).cast("long").alias("orphan_rows"))
    if orphans is None:
        orphans = bounded_broadcast(all_orphan_keys(wh, [table]))
    needed = list(dict.fromkeys(c for _, ref in references for c in ref.columns))
    tagged = child.select(*needed)
    flags = []
    for i, ref in references:
        keys = orphans.where(F.col("reference") == i).select(
            *[F.col(f"key_{n}").alias(c) for n, c in enumerate(ref.columns, 1)], F.lit(True).alias(f"_orphan_{i}")
        )
        tagged = tagged.join(keys, list(ref.columns), "left")
        flags.append(F.coalesce(F.col(f"_orphan_{i}"), F.lit(False)))
    return tagged.agg(F.count_if(reduce(lambda a, b: a | b, flags)).alias("orphan_rows"))


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms) if terms else F.lit(0)


def audit_tables(wh: Warehouse) -> DataFrame:
    """One health row per table: ``row_count, null_required, over_width,
    repeated_keys, orphan_rows``.

    The row count, NULL counts and width counts share one aggregate over the
    table; repeated keys and orphans are scalar subqueries over their own
    grouped plans.  The orphan keys of all references come from one pass.
    """
    orphans, rows = bounded_broadcast(all_orphan_keys(wh)), []
    for t in wh.tables():
        table = spec(t)
        df = wh[t]
        nulls = [F.count_if(F.col(c).isNull()) for c in table.required_columns]
        over = [
            F.count_if(F.length(_text_value(table, c.name)) > c.width)
            for c in table.text_columns
        ]
        stats = df.agg(
            F.count("*").alias("row_count"),
            _total(nulls).cast("long").alias("null_required"),
            _total(over).cast("long").alias("over_width"),
        )
        repeated = repeated_keys(df, table).agg(F.count("*")).scalar()
        orphaned = orphan_row_count(wh, t, orphans).select("orphan_rows").scalar()
        rows.append(
            stats.select(
                F.lit(wh.name(t)).alias("table_name"),
                "row_count",
                "null_required",
                "over_width",
                repeated.cast("long").alias("repeated_keys"),
                orphaned.cast("long").alias("orphan_rows"),
            )
        )
    return union_all(rows)


# --------------------------------------------------------------------------
# Delivered keys already in the warehouse
# --------------------------------------------------------------------------


def key_overlap(delivered: DataFrame, stored: DataFrame, table: TableSpec, name: str) -> DataFrame:
    """``table_name, delivered_rows, overlapping_rows, overlapping_keys`` for
    one table: how many delivered rows (and distinct keys) carry a primary
    key the stored table already holds.

    The delivery is the small side: its rows are counted per key (a hot key
    becomes one row per task before the shuffle), written, and broadcast
    when its size allows (:func:`bounded_broadcast`).  The stored table is
    then only filtered by a semi join against those keys -- no shuffle of
    the warehouse -- and just the matching keys are de-duplicated.
    """
    key = list(table.primary_key)
    per_key = bounded_broadcast(delivered.groupBy(*key).agg(F.count("*").alias("_rows")))
    held = (
        stored.select(*key)
        .join(per_key.select(*key), key, "left_semi")
        .distinct()
        .select(*key, F.lit(True).alias("_held"))
    )
    joined = per_key.join(held, key, "left")
    is_held = F.coalesce(F.col("_held"), F.lit(False))
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("delivered_rows"),
        F.coalesce(F.sum(F.when(is_held, F.col("_rows"))), F.lit(0)).cast("long").alias(
            "overlapping_rows"
        ),
        F.count_if(is_held).alias("overlapping_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def delivery_key_overlap(delivered: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Per table of the delivery, the valid delivered rows whose primary key
    is already stored: a delivery loaded twice, or keys reused across
    deliveries, shows here before an append repeats them."""
    return union_all(
        [
            key_overlap(rows, wh[t], spec(t), t)
            for t, rows in delivered.items()
            if t in wh
        ]
    )
