"""Column profiles, row histories, and reports after each merge."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data, duck
from orderbase import jobs
from orderbase.operators.profile import column_profile
from orderbase.plans import history
from orderbase.schema import LINEITEM, LOAD_ORDER, REGION, WAREHOUSE_NAMES
from orderbase.session import count_paths, new_database_name, new_run_dir, shared_dir
from orderbase.sources.load import qualified
from orderbase.warehouse import read_warehouse


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_profiles_match_sql_per_column(spark, copy):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_warehouse(spark, data(copy)).collect()}
    for table in LOAD_ORDER:
        name = WAREHOUSE_NAMES[table.name]
        for c in table.columns:
            value = f"rtrim({c.name}, ' ')" if c.kind == "char" else c.name
            expected = duck(data(copy)).sql(f"""
                WITH v AS (SELECT {value} AS v FROM {name}), n AS (SELECT v, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY v)
                SELECT count(*), count(*) - count(v), count(DISTINCT v), CAST(min(v) AS VARCHAR), CAST(max(v) AS VARCHAR),
                       (SELECT CAST(v AS VARCHAR) FROM n ORDER BY n DESC, v LIMIT 1), (SELECT coalesce(max(n), 0) FROM n)
                FROM v""").fetchall()[0]
            assert found.pop((name, c.name)) == expected, c.name
    assert not found


def test_an_empty_table_has_a_profile(spark):
    found = column_profile(spark.createDataFrame([], REGION.struct), REGION).collect()
    assert sorted(map(tuple, found)) == [(c, 0, 0, 0, None, None, None, 0) for c in sorted(REGION.column_names)]


@pytest.fixture(scope="module")
def deliveries(spark):
    return [jobs.read_lines(spark, data("sf0.001"), name) for name in ("tbl_lines", "tbl_lines_next")]


def test_each_delivery_adds_no_copy_or_shuffle_of_the_stored_rows(spark, deliveries, capsys):
    name, wh = new_database_name("history"), read_warehouse(spark, data("sf0.001"))
    copies = f"{shared_dir(spark)}/rdd-*"
    before = count_paths(spark, copies)
    history.keep_history(spark, wh, deliveries, name, new_run_dir(spark, name))
    assert count_paths(spark, copies) == before
    stored = history.stored_rows(wh["lineitem"], LINEITEM)
    capsys.readouterr()
    history.row_versions(stored.union(stored.withColumn("load", F.lit(1))), LINEITEM).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_versions_open_and_close_with_the_values_of_their_key(spark):
    # Made-up regions: key, name, comment, load.
    rows = [
        (1, "A", None, 0), (1, "A", None, 0), (1, "B", None, 0), (1, "A", None, 1), (1, "A", None, 2),  # A stays, B ends
        (2, "A", "x", 0), (2, "B", "x", 1), (2, "A", "x", 2),  # an old value comes back
        (3, "A", "x", 1), (3, "A", "x", 2), (3, "A", None, 3),  # new, repeated, then changed
        (4, "A", "x", 0), (4, "B", "x", 0),  # never delivered
    ]
    found = history.row_versions(spark.createDataFrame(rows, "r_regionkey long, r_name string, r_comment string, load int"), REGION)
    assert Counter(map(tuple, found.collect())) == Counter([
        (1, "A", None, 0, None), (1, "B", None, 0, 1),
        (2, "A", "x", 0, 1), (2, "B", "x", 1, 2), (2, "A", "x", 2, None),
        (3, "A", "x", 1, 3), (3, "A", None, 3, None),
        (4, "A", "x", 0, None), (4, "B", "x", 0, None),
    ])
