"""Table specifications of the order warehouse.

The eight relations (region, nation, supplier, part, partsupp, customer,
orders, lineitem) are described once here: column order, SQL kind, declared
width, primary key and references.  Every loader, audit and report reads its
column lists from these specs, so a change to the schema happens in one place.

Typing decisions:

* every ``*key`` column is 64-bit (``LongType``); keys grow past 2**31 at scale;
* ``DECIMAL`` columns are ``decimal(18,2)``;
* ``CHAR(n)`` columns are stored as strings without trailing blanks;
* ``VARCHAR(n)`` columns are stored as given, with ``n`` checked on load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 2)

# Column kinds and the Spark type each is stored as.
KIND_TYPES = {
    "key": T.LongType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "decimal": DECIMAL,
    "date": T.DateType(),
    "char": T.StringType(),
    "varchar": T.StringType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    width: int | None = None
    required: bool = False

    @property
    def data_type(self) -> T.DataType:
        return KIND_TYPES[self.kind]

    @property
    def is_text(self) -> bool:
        return self.kind in ("char", "varchar")


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    references: tuple[Reference, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.data_type, True) for c in self.columns]
        )

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.is_text]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _key(name: str) -> Column:
    return Column(name, "key", required=True)


def _char(name: str, width: int) -> Column:
    return Column(name, "char", width)


def _varchar(name: str, width: int) -> Column:
    return Column(name, "varchar", width)


REGION = TableSpec(
    "region",
    (_key("r_regionkey"), _char("r_name", 25), _varchar("r_comment", 152)),
    ("r_regionkey",),
)

NATION = TableSpec(
    "nation",
    (
        _key("n_nationkey"),
        _char("n_name", 25),
        _key("n_regionkey"),
        _varchar("n_comment", 152),
    ),
    ("n_nationkey",),
    (Reference(("n_regionkey",), "region", ("r_regionkey",)),),
)

SUPPLIER = TableSpec(
    "supplier",
    (
        _key("s_suppkey"),
        _char("s_name", 25),
        _varchar("s_address", 40),
        _key("s_nationkey"),
        _char("s_phone", 15),
        Column("s_acctbal", "decimal"),
        _varchar("s_comment", 101),
    ),
    ("s_suppkey",),
    (Reference(("s_nationkey",), "nation", ("n_nationkey",)),),
)

PART = TableSpec(
    "part",
    (
        _key("p_partkey"),
        _varchar("p_name", 55),
        _char("p_mfgr", 25),
        _char("p_brand", 10),
        _varchar("p_type", 25),
        Column("p_size", "int"),
        _char("p_container", 10),
        Column("p_retailprice", "decimal"),
        _varchar("p_comment", 23),
    ),
    ("p_partkey",),
)

PARTSUPP = TableSpec(
    "partsupp",
    (
        _key("ps_partkey"),
        _key("ps_suppkey"),
        Column("ps_availqty", "int"),
        Column("ps_supplycost", "decimal"),
        _varchar("ps_comment", 199),
    ),
    ("ps_partkey", "ps_suppkey"),
    (
        Reference(("ps_partkey",), "part", ("p_partkey",)),
        Reference(("ps_suppkey",), "supplier", ("s_suppkey",)),
    ),
)

CUSTOMER = TableSpec(
    "customer",
    (
        _key("c_custkey"),
        _varchar("c_name", 25),
        _varchar("c_address", 40),
        _key("c_nationkey"),
        _char("c_phone", 15),
        Column("c_acctbal", "decimal"),
        _char("c_mktsegment", 10),
        _varchar("c_comment", 117),
    ),
    ("c_custkey",),
    (Reference(("c_nationkey",), "nation", ("n_nationkey",)),),
)

ORDERS = TableSpec(
    "orders",
    (
        _key("o_orderkey"),
        _key("o_custkey"),
        _char("o_orderstatus", 1),
        Column("o_totalprice", "decimal"),
        Column("o_orderdate", "date"),
        _char("o_orderpriority", 15),
        _char("o_clerk", 15),
        Column("o_shippriority", "int"),
        _varchar("o_comment", 79),
    ),
    ("o_orderkey",),
    (Reference(("o_custkey",), "customer", ("c_custkey",)),),
)

LINEITEM = TableSpec(
    "lineitem",
    (
        _key("l_orderkey"),
        _key("l_partkey"),
        _key("l_suppkey"),
        Column("l_linenumber", "int", required=True),
        Column("l_quantity", "decimal"),
        Column("l_extendedprice", "decimal"),
        Column("l_discount", "decimal"),
        Column("l_tax", "decimal"),
        _char("l_returnflag", 1),
        _char("l_linestatus", 1),
        Column("l_shipdate", "date"),
        Column("l_commitdate", "date"),
        Column("l_receiptdate", "date"),
        _char("l_shipinstruct", 25),
        _char("l_shipmode", 10),
        _varchar("l_comment", 44),
    ),
    ("l_orderkey", "l_linenumber"),
    (
        Reference(("l_orderkey",), "orders", ("o_orderkey",)),
        Reference(("l_partkey",), "part", ("p_partkey",)),
        Reference(("l_suppkey",), "supplier", ("s_suppkey",)),
        Reference(("l_partkey", "l_suppkey"), "partsupp", ("ps_partkey", "ps_suppkey")),
    ),
)

# Parents before children: the order tables are loaded in.
LOAD_ORDER: tuple[TableSpec, ...] = (
    REGION,
    NATION,
    SUPPLIER,
    PART,
    PARTSUPP,
    CUSTOMER,
    ORDERS,
    LINEITEM,
)

TABLES: dict[str, TableSpec] = {t.name: t for t in LOAD_ORDER}

# Names under which a warehouse commonly stores the eight relations, keyed by
# table name.  Callers with other names pass their own mapping.
WAREHOUSE_NAMES: dict[str, str] = {
    "region": "regions",
    "nation": "nations",
    "supplier": "suppliers",
    "part": "parts",
    "partsupp": "partsupps",
    "customer": "customers",
    "orders": "purchase_orders",
    "lineitem": "order_lines",
}


def spec(name: str) -> TableSpec:
    return TABLES[name]
