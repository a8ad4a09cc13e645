"""Physical plans: no cartesian products or row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest

from stockroom.plans import inventory, logistics, orders, pricing, quality, sales, staff

BATCH_REPORTS = [
    inventory.best_seller_zones,
    inventory.warehouses_covering_main_stock,
    inventory.fullest_zones,
    inventory.zones_at_capacity,
    inventory.overstock_monthly_sales,
    inventory.below_minimum_stock,
    inventory.product_pareto_class,
    inventory.stock_rebalancing_plan,
    orders.revenue_at_period_price,
    orders.product_pair_baskets,
    orders.warehouse_monthly_sales,
    sales.backlog_above_benchmark,
    sales.big_sellers_without_product,
    sales.staff_outselling_supervisors,
    sales.main_warehouse_profitable_lines,
    logistics.dispatch_efficiency,
    logistics.order_fulfilment_gap,
    staff.span_of_control,
    pricing.price_period_overlaps,
    quality.quality_summary,
    quality.check_foreign_key,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=[r.__name__ for r in BATCH_REPORTS])
def test_no_cartesian_or_python_rows(spark, sf_dir, report):
    plan = plan_of(report(spark, sf_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_year_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(inventory.overstock_monthly_sales(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(registration_date), GreaterThanOrEqual(registration_date" in plan


def test_date_range_reaches_the_scan(spark, sf_dir):
    plan = plan_of(logistics.late_morning_dispatches(spark, sf_dir))
    assert "GreaterThanOrEqual(creation_date,2018-06-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(inventory.best_seller_zones(spark, sf_dir))
    assert "ReadSchema: struct<product_ref:bigint,quantity:int>" in plan
    assert "ReadSchema: struct<warehouse_id:bigint,name:string>" in plan


WINDOWED = [
    sales.seller_rank_in_warehouse,
    orders.salesperson_monthly_orders,
    inventory.stock_rebalancing_plan,
    logistics.approx_dispatch_lag_quantiles,
]

# A window node prints its expressions, then its partition columns and its
# ordering, each list left out when empty; only the ordering has directions.
def is_partitioned(line: str) -> bool:
    import re

    lists = re.findall(r"\], \[([^\[\]]+)\]", line)
    return any("ASC" not in part and "DESC" not in part for part in lists)


def window_lines(plan: str) -> list[str]:
    return [line.rstrip() for line in plan.split("\n") if "Window [" in line]


@pytest.mark.parametrize("report", WINDOWED, ids=[r.__name__ for r in WINDOWED])
def test_windows_are_partitioned(spark, sf_dir, report):
    lines = window_lines(plan_of(report(spark, sf_dir)))
    assert lines
    for line in lines:
        assert is_partitioned(line), line


def test_global_window_only_over_top_k_rows(spark, sf_dir):
    # The top-k numbering is the one global window: it runs over k rows only,
    # after a top-k that keeps k rows per partition.
    plan = plan_of(inventory.top_selling_products(spark, sf_dir))
    lines = window_lines(plan)
    assert lines and not any(is_partitioned(line) for line in lines)
    assert "TakeOrderedAndProject" in plan


HASHED = [
    orders.monthly_product_volume,
    orders.order_status_mix,
    orders.salesperson_monthly_orders,
    orders.customer_order_frequency,
    orders.margin_by_product,
    orders.pending_backlog_age,
    logistics.dispatch_lag_histogram,
]


@pytest.mark.parametrize("report", HASHED, ids=[r.__name__ for r in HASHED])
def test_current_orders_are_hashed_and_read_only_what_is_needed(spark, sf_dir, report):
    plan = plan_of(report(spark, sf_dir))
    assert "SortAggregate" not in plan
    scans = [line for line in plan.split("\n") if "FileScan" in line and "loaded_at" in line]
    assert scans and all(line.split("ReadSchema")[1].count(":") <= 6 for line in scans)


def test_priced_revenue_reads_the_lines_once(spark, sf_dir):
    plan = plan_of(orders.revenue_at_period_price(spark, sf_dir))
    assert plan.count("order_line.parquet") == 1
