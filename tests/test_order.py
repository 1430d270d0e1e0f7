"""Sorted results come back in their documented order.

Every sort breaks its ties on keys, so rows that compare equal are equal in
every output column and the order is fully determined; the job's rows must
equal the SQL's rows position by position.
"""

from __future__ import annotations

import pytest

from conftest import data, duck
from helpers import norm
from orderbase import jobs
from orderbase.operators import relational
from orderbase.plans import reports

ORDERED = {
    "recent_orders_in_region": (jobs.recent_orders_in_region, reports.RECENT_ORDERS_IN_REGION_SQL),
    "urgent_spend_in_top_segment": (
        jobs.urgent_spend_in_top_segment,
        reports.URGENT_SPEND_IN_TOP_SEGMENT_SQL,
    ),
    "lineitems_by_priority": (jobs.lineitems_by_priority, reports.LINEITEMS_BY_PRIORITY_SQL),
    "preview_with_total": (jobs.preview_with_total, reports.PREVIEW_WITH_TOTAL_SQL),
    "region_order_summary": (jobs.region_order_summary, reports.REGION_ORDER_SUMMARY_SQL),
    "lineitems_by_priority_and_year": (
        jobs.lineitems_by_priority_and_year,
        reports.LINEITEMS_BY_PRIORITY_AND_YEAR_SQL,
    ),
    "sort_ascending": (jobs.sort_ascending, relational.SORT_ASCENDING_SQL),
    "sort_descending": (jobs.sort_descending, relational.SORT_DESCENDING_SQL),
    "top_k": (jobs.top_k, relational.TOP_K_SQL),
}


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_order(spark, name, copy):
    job, sql = ORDERED[name]
    folder = data(copy)
    actual = [tuple(norm(v) for v in r) for r in job(spark, folder).collect()]
    expected = [tuple(norm(v) for v in r) for r in duck(folder).sql(sql).fetchall()]
    assert actual == expected


def test_yearly_split_adds_up_to_the_priority_report(spark):
    folder = data("sf0.01")
    totals: dict = {}
    for r in jobs.lineitems_by_priority_and_year(spark, folder).collect():
        totals[r.o_orderpriority] = totals.get(r.o_orderpriority, 0) + r.num_items
    assert totals == {
        r.o_orderpriority: r.num_items for r in jobs.lineitems_by_priority(spark, folder).collect()
    }
