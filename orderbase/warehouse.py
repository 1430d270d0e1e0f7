"""Access to the eight warehouse relations as DataFrames.

A :class:`Warehouse` maps each table name (``region`` ... ``lineitem``) to a
lazy DataFrame and to the name it is reported under.  It can be backed by
Parquet files in a folder or by tables of a Spark catalog database; every job
in the package takes one and never cares which.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderbase.schema import LOAD_ORDER, WAREHOUSE_NAMES


@dataclass
class Warehouse:
    frames: dict[str, DataFrame]
    names: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        return self.frames[table]

    def __contains__(self, table: str) -> bool:
        return table in self.frames

    def name(self, table: str) -> str:
        """Name the table is reported under (its stored name)."""
        return self.names.get(table, table)

    def tables(self) -> list[str]:
        """Table names present, in load order."""
        return [t.name for t in LOAD_ORDER if t.name in self.frames]


def parquet_path(base: str, stored_name: str) -> str:
    return f"{base.rstrip('/')}/{stored_name}.parquet"


def read_warehouse(
    spark: SparkSession,
    base: str,
    tables: list[str] | None = None,
    stored_names: Mapping[str, str] = WAREHOUSE_NAMES,
) -> Warehouse:
    """Warehouse of Parquet tables ``<base>/<stored name>.parquet``.

    Only the listed tables are opened; the scans stay lazy so that column
    pruning and filter pushdown reach the Parquet reader.
    """
    wanted = tables or [t.name for t in LOAD_ORDER]
    frames = {
        t: spark.read.parquet(parquet_path(base, stored_names[t])) for t in wanted
    }
    return Warehouse(frames, {t: stored_names[t] for t in wanted})


def catalog_warehouse(
    spark: SparkSession, database: str, tables: list[str] | None = None
) -> Warehouse:
    """Warehouse of the catalog tables ``<database>.<table>``."""
    wanted = tables or [t.name for t in LOAD_ORDER]
    frames = {t: spark.table(f"`{database}`.`{t}`") for t in wanted}
    return Warehouse(frames, {t: t for t in wanted})
