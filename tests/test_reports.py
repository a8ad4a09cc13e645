"""Order, sales, dispatch and staff reports against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from stockroom.plans import logistics as lg
from stockroom.plans import orders as od
from stockroom.plans import sales as sl
from stockroom.plans import staff as st
from tests.conftest import rows_of_duck, rows_of_spark, same_rows

CASES = [
    (od.current_order_status, od.CURRENT_ORDER_STATUS_SQL, False),
    (od.monthly_product_volume, od.MONTHLY_PRODUCT_VOLUME_SQL, False),
    (od.warehouse_monthly_sales, od.WAREHOUSE_MONTHLY_SALES_SQL, False),
    (od.order_status_mix, od.ORDER_STATUS_MIX_SQL, False),
    (od.salesperson_monthly_orders, od.SALESPERSON_MONTHLY_ORDERS_SQL, False),
    (od.customer_order_frequency, od.CUSTOMER_ORDER_FREQUENCY_SQL, False),
    (od.margin_by_product, od.MARGIN_BY_PRODUCT_SQL, False),
    (od.revenue_at_period_price, od.REVENUE_AT_PERIOD_PRICE_SQL, False),
    (od.product_pair_baskets, od.PRODUCT_PAIR_BASKETS_SQL, False),
    (od.pending_backlog_age, od.PENDING_BACKLOG_AGE_SQL, False),
    (od.unshipped_orders, od.UNSHIPPED_ORDERS_SQL, False),
    (od.late_arrivals, od.LATE_ARRIVALS_SQL, False),
    (sl.orders_per_employee, sl.ORDERS_PER_EMPLOYEE_SQL, False),
    (sl.backlog_above_benchmark, sl.BACKLOG_ABOVE_BENCHMARK_SQL, False),
    (sl.big_sellers_without_product, sl.BIG_SELLERS_WITHOUT_PRODUCT_SQL, False),
    (sl.staff_outselling_supervisors, sl.STAFF_OUTSELLING_SUPERVISORS_SQL, False),
    (sl.main_warehouse_staff_orders, sl.MAIN_WAREHOUSE_STAFF_ORDERS_SQL, False),
    (sl.main_warehouse_profitable_lines, sl.MAIN_WAREHOUSE_PROFITABLE_LINES_SQL, False),
    (sl.seller_rank_in_warehouse, sl.SELLER_RANK_IN_WAREHOUSE_SQL, False),
    (lg.dispatch_efficiency, lg.DISPATCH_EFFICIENCY_SQL, False),
    (lg.integer_mean_lag_by_warehouse, lg.INTEGER_MEAN_LAG_BY_WAREHOUSE_SQL, False),
    (lg.late_morning_dispatches, lg.LATE_MORNING_DISPATCHES_SQL, False),
    (lg.order_fulfilment_gap, lg.ORDER_FULFILMENT_GAP_SQL, False),
    (lg.dispatch_lag_histogram, lg.DISPATCH_LAG_HISTOGRAM_SQL, False),
    (lg.dispatch_workload_by_employee, lg.DISPATCH_WORKLOAD_BY_EMPLOYEE_SQL, False),
    (lg.cross_site_dispatch, lg.CROSS_SITE_DISPATCH_SQL, False),
    (st.non_supervisor_staff, st.NON_SUPERVISOR_STAFF_SQL, False),
    (st.span_of_control, st.SPAN_OF_CONTROL_SQL, False),
    (st.supervisor_chain, st.SUPERVISOR_CHAIN_SQL, False),
    (st.org_headcount_rollup, st.ORG_HEADCOUNT_ROLLUP_SQL, False),
    (st.supervisor_cycles, st.SUPERVISOR_CYCLES_SQL, False),
]


@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, report, sql, ordered):
    got = rows_of_spark(report(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    same_rows(got, want, ordered=ordered)


def test_ordered_outputs(spark, sf_dir):
    counts = [r[2] for r in sl.main_warehouse_staff_orders(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    lines = [(r[0], r[3]) for r in sl.main_warehouse_profitable_lines(spark, sf_dir).collect()]
    for a, b in zip(lines, lines[1:]):
        assert a[0].encode() < b[0].encode() or (a[0] == b[0] and a[1] >= b[1])
