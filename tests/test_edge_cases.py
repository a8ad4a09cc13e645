"""Hand-built edge cases of the staff, sales and dispatch reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockroom.plans import logistics, sales
from stockroom.sources.schema import SPECS
from tests.conftest import rows_of_spark

D = dt.date


def frames(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SPECS[n].schema) for n in SPECS}


def emp(i, name=None, wh=1, sup=None, salary="1000", category="Vendedor", zone=1):
    return (
        i, f"C{i}", name or f"E{i}", None, "T", Decimal(salary), category, D(1990, 1, 1), wh, sup, zone,
    )


def order(i, seller, day=D(2018, 5, 1), status="Pendente", customer=1):
    arrived = dt.datetime.combine(day or D(2020, 1, 1), dt.time())
    return (i, day, customer, seller, status, arrived)


def test_backlog_benchmark_is_strict_and_namesakes_merge(spark):
    zones = [(1, "Porto"), (2, "Lisboa")]
    sites = [
        (1, "Bench", "a", None, None, 1),
        (2, "Two", "a", None, None, 2),
        (3, "Three", "a", None, None, 2),
        (4, "Twin", "a", None, None, 2),
        (5, "Twin", "a", None, None, 2),
    ]
    staff = [emp(w, wh=w) for w in range(1, 6)]
    orders = []
    counts = {1: 2, 2: 2, 3: 3, 4: 2, 5: 2}
    n = 0
    for seller, k in counts.items():
        for _ in range(k):
            n += 1
            orders.append(order(n, seller))
    # On the end date counts (Two reaches 3); the day after does not (Bench stays at 2).
    orders.append(order(100, 2, day=D(2018, 10, 15)))
    orders.append(order(101, 1, day=D(2018, 10, 16)))
    t = frames(spark, geo_zone=zones, warehouse=sites, employee=staff, sales_order=orders)
    got = sorted(rows_of_spark(sales.backlog_above_benchmark(spark, t)))
    assert got == [("Three",), ("Twin",), ("Two",)]
    # Benchmark 3: Two and Three with 3 stay out; the namesakes with 2 + 2 still pass.
    t["sales_order"] = t["sales_order"].unionByName(
        spark.createDataFrame([order(200, 1)], SPECS["sales_order"].schema)
    )
    got = sorted(rows_of_spark(sales.backlog_above_benchmark(spark, t)))
    assert got == [("Twin",)]


def test_big_sellers_threshold_is_per_order_and_strict(spark):
    prods = [
        (1, "Item", None, None, Decimal("100.00"), None),
        (2, "Produto espetacular.", None, None, Decimal("1.00"), None),
        (3, "Cent", None, None, Decimal("0.01"), None),
    ]
    staff = [emp(1), emp(2), emp(3), emp(4)]
    orders = [
        order(1, 1, D(2015, 2, 1)), order(2, 1, D(2015, 3, 1)),  # 600 and 600
        order(3, 2, D(2015, 2, 1)),  # 1000.00
        order(4, 3, D(2015, 2, 1)),  # 1000.01
        order(5, 4, D(2015, 2, 1)), order(6, 4, D(2013, 1, 1)),  # sold the product in another year
    ]
    lines = [
        (1, 1, 6), (2, 1, 6), (3, 1, 10), (4, 1, 10), (4, 3, 1), (5, 1, 20), (6, 2, 1),
    ]
    t = frames(spark, product=prods, employee=staff, sales_order=orders, order_line=lines, geo_zone=[(1, "Z")])
    got = rows_of_spark(sales.big_sellers_without_product(spark, t))
    assert got == [(3, "E3", "Z")]


def test_outselling_supervisors_by_whose_salary(spark):
    staff = [emp(1, salary="5000"), emp(2, sup=1, salary="1500"), emp(3, sup=1, salary="9000")]
    orders = [order(1, 1), order(2, 1), order(3, 1), order(4, 2), order(5, 2), order(6, 3)]
    t = frames(spark, employee=staff, sales_order=orders)
    # The subordinate's salary selects supervisor 1 (3 orders): nobody beats it.
    assert rows_of_spark(sales.staff_outselling_supervisors(spark, t)) == []
    # The supervisor's own salary (5000) is out of range: benchmark 0.
    got = sorted(rows_of_spark(sales.staff_outselling_supervisors(spark, t, salary_of="supervisor")))
    assert got == [("E2",), ("E3",)]


def test_late_morning_bounds(spark):
    notes = [
        (1, D(2018, 7, 12), "09:59:59", 1, 1),
        (2, D(2018, 7, 12), "10:00:00", 1, 1),
        (3, D(2018, 7, 12), None, 1, 1),
        (4, D(2018, 7, 11), "09:00", 1, 1),  # a lag of exactly 10 days
    ]
    t = frames(spark, dispatch_note=notes, sales_order=[order(1, 1, D(2018, 7, 1))])
    got = rows_of_spark(logistics.late_morning_dispatches(spark, t))
    assert got == [(1, D(2018, 7, 12), "09:59:59", 1, 1)]


def test_staff_without_orders_count_zero(spark):
    staff = [emp(1), emp(2), emp(3, wh=2)]
    t = frames(spark, employee=staff, sales_order=[order(1, 1), order(2, 1)],
               warehouse=[(1, "W1", "a", None, None, 1), (2, "W2", "a", None, None, 1)])
    got = rows_of_spark(sales.main_warehouse_staff_orders(spark, t))
    assert got == [("E1", "W1", 2), ("E2", "W1", 0)]


def test_profitable_lines_strict_and_repeated(spark):
    prods = [
        (1, "A", None, Decimal("100.00"), Decimal("600.00"), None),  # profit 500.00
        (2, "B", None, Decimal("100.00"), Decimal("600.01"), None),  # profit 500.01
        (3, "C", None, None, Decimal("900.00"), None),  # no purchase price
    ]
    t = frames(
        spark,
        employee=[emp(1)],
        warehouse=[(1, "W1", "a", None, None, 1)],
        product=prods,
        sales_order=[order(1, 1), order(2, 1)],
        order_line=[(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 2, 1)],
    )
    got = rows_of_spark(sales.main_warehouse_profitable_lines(spark, t))
    assert got == [("E1", "W1", "B", 500.01, 2), ("E1", "W1", "B", 500.01, 2)]


def test_dispatch_efficiency_truncates_and_merges_namesakes(spark):
    staff = [
        emp(1, "Ana", category="Motorista"),
        emp(2, "Rui", category="Motorista"),
        emp(3, "Eva", category="Fiel de Armazem"),
        emp(4, "Ivo", category="Motorista"),
        emp(5, "Twin", category="Motorista"),
        emp(6, "Twin", category="Motorista"),
        emp(7, "Max", category="Vendedor"),
    ]
    base = D(2020, 1, 10)
    orders = [order(i, 7, base) for i in range(1, 11)] + [order(11, 7, None)]
    def note(i, who, lag, oid=None):
        return (i, base + dt.timedelta(days=lag), "10:00", who, oid or i)
    notes = [
        note(1, 1, 1), note(2, 1, 2),
        note(3, 2, -3), note(4, 2, -4),
        note(5, 3, 4), note(6, 3, 0, oid=11),
        note(7, 4, 9),
        note(8, 5, 1), note(9, 6, 2),
        note(10, 7, 5), note(12, 7, 5, oid=10),
    ]
    t = frames(spark, employee=staff, sales_order=orders, dispatch_note=notes)
    got = sorted(rows_of_spark(logistics.dispatch_efficiency(spark, t)))
    assert got == [("Ana", 1, 2), ("Eva", 4, 2), ("Rui", -3, 2), ("Twin", 1, 2)]


def test_truncated_mean_rounds_toward_zero(spark):
    from stockroom.functions.columns import truncated_mean

    df = spark.createDataFrame(
        [("a", -3), ("a", -4), ("b", 7), ("b", 0), ("c", None), ("d", 1), ("d", 2)], "g string, v int"
    )
    got = dict(df.groupBy("g").agg(truncated_mean("v").alias("m")).select("g", "m").collect())
    assert got == {"a": -3, "b": 3, "c": None, "d": 1}


def test_split_self_join_forms_every_pair_once(spark):
    import random
    from collections import Counter

    from stockroom.operators.relational import split_self_join

    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 9)) for g in (1, 1, 1, 2) for _ in range(rnd.randint(1, 12))]
    rows += rows[:3]  # duplicate rows pair as separate rows
    df = spark.createDataFrame(rows, "g int, v int")
    want = Counter((g, a, b) for g, a in rows for h, b in rows if g == h)
    for split_rows in (2000, 3, 1):
        got = Counter(
            tuple(r) for r in split_self_join(df, ["g"], {"v": "a"}, {"v": "b"}, split_rows).collect()
        )
        assert got == want
