"""Stock reports against independent SQL over the same tables, plus edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockroom.plans import inventory as inv
from tests.conftest import rows_of_duck, rows_of_spark, same_rows

CASES = [
    (inv.best_seller_zones, inv.BEST_SELLER_ZONES_SQL, False),
    (inv.warehouses_covering_main_stock, inv.WAREHOUSES_COVERING_MAIN_STOCK_SQL, False),
    (inv.fullest_zones, inv.FULLEST_ZONES_SQL, False),
    (inv.zones_at_capacity, inv.ZONES_AT_CAPACITY_SQL, False),
    (inv.overstock_monthly_sales, inv.OVERSTOCK_MONTHLY_SALES_SQL, True),
    (inv.warehouse_product_stock, inv.WAREHOUSE_PRODUCT_STOCK_SQL, False),
    (inv.below_minimum_stock, inv.BELOW_MINIMUM_STOCK_SQL, False),
    (inv.zone_utilisation, inv.ZONE_UTILISATION_SQL, False),
    (inv.zones_tied_for_most_stock, inv.ZONES_TIED_FOR_MOST_STOCK_SQL, False),
    (inv.fully_stocked_warehouses, inv.FULLY_STOCKED_WAREHOUSES_SQL, False),
    (inv.top_selling_products, inv.TOP_SELLING_PRODUCTS_SQL, True),
    (inv.product_pareto_class, inv.PRODUCT_PARETO_CLASS_SQL, False),
    (inv.distinct_products_per_warehouse, inv.DISTINCT_PRODUCTS_PER_WAREHOUSE_SQL, False),
    (inv.stock_turnover_by_warehouse, inv.STOCK_TURNOVER_BY_WAREHOUSE_SQL, False),
]


@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, report, sql, ordered):
    got = rows_of_spark(report(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    if report is inv.zones_at_capacity:
        # Order is only fixed on the zone name.
        assert [g[0] for g in got] == sorted((g[0] for g in got), reverse=True)
        ordered = False
    same_rows(got, want, ordered=ordered)


def _tables(spark, **rows):
    from stockroom.sources.schema import SPECS

    return {
        name: spark.createDataFrame(rows.get(name, []), SPECS[name].schema)
        for name in SPECS
    }


def test_best_seller_tie_goes_to_smallest_product(spark):
    t = _tables(
        spark,
        warehouse=[(1, "W", "a", None, None, 1)],
        physical_zone=[(10, 1, "Z10", Decimal("5.00"))],
        zone_stock=[(10, 7, 3), (10, 8, 2), (10, 7, 0)],
        order_line=[(1, 8, 5), (2, 7, 5), (3, 9, -1)],
    )
    got = rows_of_spark(inv.best_seller_zones(spark, t))
    assert got == [("W", "Z10")]


def test_fullest_zones_fallback_and_ties(spark):
    wh = [(1, "XPTO", "a", None, None, 1), (2, "XPTO", "b", None, None, 1), (3, "Other", "c", None, None, 1)]
    zones = [(10, 1, "A", Decimal("1")), (11, 2, "B", Decimal("1")), (12, 1, "C", Decimal("1"))]
    t = _tables(spark, warehouse=wh, physical_zone=zones, zone_stock=[(10, 1, 7), (11, 1, 7), (12, 1, 2)])
    assert sorted(rows_of_spark(inv.fullest_zones(spark, t))) == [("A", True), ("B", True)]
    t = _tables(spark, warehouse=wh, physical_zone=zones, zone_stock=[(10, 1, 0), (11, 1, -3)])
    assert rows_of_spark(inv.fullest_zones(spark, t)) == [(inv.NO_STOCK_TEXT, False)]
    assert rows_of_spark(inv.fullest_zones(spark, t, warehouse="nowhere")) == [
        (inv.NO_STOCK_TEXT, False)
    ]


def test_covering_main_stock_division(spark):
    # Main warehouse 1 (two staff) holds {a, b}; candidates hold {a, b, c}, {a}, {a, b at 0}.
    emp = [
        (i, f"c{i}", "n", None, "t", Decimal("1000"), "Vendedor", None, w, None, 1)
        for i, w in [(1, 1), (2, 1), (3, 2)]
    ]
    wh = [(w, f"W{w}", "a", None, None, 1) for w in (1, 2, 3, 4)]
    zones = [(10 + w, w, f"Z{w}", Decimal("9")) for w in (1, 2, 3, 4)]
    stock = [(11, 1, 5), (11, 2, 5), (12, 1, 1), (12, 2, 1), (12, 3, 1), (13, 1, 1), (14, 1, 0), (14, 2, 0)]
    t = _tables(spark, employee=emp, warehouse=wh, physical_zone=zones, zone_stock=stock)
    assert sorted(rows_of_spark(inv.warehouses_covering_main_stock(spark, t))) == [("W2",), ("W4",)]
    stock0 = [(11, 1, 0), (12, 1, 1)]
    t = _tables(spark, employee=emp, warehouse=wh, physical_zone=zones, zone_stock=stock0)
    assert rows_of_spark(inv.warehouses_covering_main_stock(spark, t)) == []


def test_zones_at_capacity_equality_only(spark):
    zones = [(1, 1, "Z1", Decimal("10.00")), (2, 1, "Z2", Decimal("10.00")), (3, 1, "Z3", Decimal("10.00"))]
    t = _tables(spark, physical_zone=zones, zone_stock=[(1, 1, 9), (2, 1, 10), (3, 1, 11)])
    assert rows_of_spark(inv.zones_at_capacity(spark, t)) == [("Z2", 1)]


def test_overstock_thresholds(spark):
    # Minimum 10 with stock 14 and 15; minimum 0 with stock 0; minimum 0 with no stock row.
    zones = [(1, 1, "Z", Decimal("1"))]
    mins = [(1, 1, 10), (1, 2, 10), (1, 3, 0), (1, 4, 0)]
    stock = [(1, 1, 14), (1, 2, 15), (1, 3, 0)]
    prods = [(p, f"P{p}", None, None, None, None) for p in (1, 2, 3, 4)]
    import datetime as dt

    orders = [(1, dt.date(2019, 3, 5), 1, 1, "Pendente", dt.datetime(2019, 3, 5))]
    lines = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 4)]
    t = _tables(
        spark, physical_zone=zones, stock_minimum=mins, zone_stock=stock, product=prods,
        sales_order=orders, order_line=lines,
    )
    got = rows_of_spark(inv.overstock_monthly_sales(spark, t))
    assert got == [("P2", 3, 2), ("P3", 3, 3)]


def test_rebalancing_ignores_negative_minimums_and_unlisted_shortages(spark):
    zones = [(w, w, f"Z{w}", Decimal("100")) for w in range(1, 6)]
    # Site 1 holds 4 with a minimum of -5: it can spare 4, not 9.  Site 2 holds
    # nothing with a minimum of -3: nothing to spare.  Site 3 is below 0 without
    # a listed minimum: no need.  Site 4 needs 6.
    t = _tables(
        spark,
        physical_zone=zones,
        zone_stock=[(1, 1, 4), (3, 1, -7)],
        stock_minimum=[(1, 1, -5), (2, 1, -3), (4, 1, 6)],
    )
    assert rows_of_spark(inv.stock_rebalancing_plan(spark, t)) == [(1, 1, 4, 4)]


def test_rebalancing_plan_moves_the_fewest_units(spark):
    import itertools
    import random

    rnd = random.Random(7)
    zones = [(w, w, f"Z{w}", Decimal("100")) for w in range(1, 7)]
    stock, mins = [], []
    for w, p in itertools.product(range(1, 7), range(1, 5)):
        if rnd.random() < 0.8:
            stock.append((w, p, rnd.randint(-2, 30)))
        if rnd.random() < 0.7:
            mins.append((w, p, rnd.randint(0, 25)))
    t = _tables(spark, physical_zone=zones, zone_stock=stock, stock_minimum=mins)
    plan = rows_of_spark(inv.stock_rebalancing_plan(spark, t))
    # Brute force balance per (warehouse, product).
    units, need = {}, {}
    for w, p, q in stock:
        units[(w, p)] = units.get((w, p), 0) + q
    for w, p, m in mins:
        need[(w, p)] = max(need.get((w, p), m), m)
    keys = set(units) | set(need)
    excess = {}
    for k in keys:
        held, least = units.get(k, 0), need.get(k)
        excess[k] = max(held - max(least or 0, 0), 0) or (min(held - least, 0) if least is not None else 0)
    for p in range(1, 5):
        spare = sum(v for k, v in excess.items() if k[1] == p and v > 0)
        short = sum(-v for k, v in excess.items() if k[1] == p and v < 0)
        moved = sum(r[3] for r in plan if r[0] == p)
        assert moved == min(spare, short)
    for (p, src, dst, n) in plan:
        assert n > 0 and excess[(src, p)] > 0 and excess[(dst, p)] < 0
    for k, v in excess.items():
        out = sum(r[3] for r in plan if (r[1], r[0]) == k)
        inn = sum(r[3] for r in plan if (r[2], r[0]) == k)
        assert out <= max(v, 0) and inn <= max(-v, 0)
