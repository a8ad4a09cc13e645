"""Order histories, waiting times, totals and outliers: against SQL, and on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockroom.operators.nearest import nearest_match
from stockroom.plans import allocation, documents, histories, outliers, sales_levels
from stockroom.sources.schema import SPECS
from tests.conftest import rows_of_duck, rows_of_spark, same_rows

CASES = [
    (histories.order_status_histories, histories.ORDER_STATUS_HISTORIES_SQL),
    (histories.time_to_dispatch_curve, histories.TIME_TO_DISPATCH_CURVE_SQL),
    (histories.sales_report_revisions, histories.SALES_REPORT_REVISIONS_SQL),
    (sales_levels.sales_totals_by_level, sales_levels.SALES_TOTALS_BY_LEVEL_SQL),
    (outliers.unusual_order_quantities, outliers.UNUSUAL_ORDER_QUANTITIES_SQL),
    (allocation.nearest_spare_stock, allocation.NEAREST_SPARE_STOCK_SQL),
    (documents.export_order_documents, documents.EXPORT_ORDER_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, report, sql):
    got = rows_of_spark(report(spark, sf_dir))
    assert got
    same_rows(got, rows_of_duck(duck, sql), rel=1e-6)


def frames(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), spec.schema) for name, spec in SPECS.items()}


def order(number, day, status, loaded, seller=1):
    return (number, day and dt.date(2020, *day), 1, seller, status, dt.datetime(2020, *loaded))


def test_open_orders_lower_no_estimate(spark):
    """Four orders wait 2, 3 (open), 5 and 10 days: shares 3/4, then half of that, then none."""
    staff = [(1, "c", "n", None, "t", None, "v", None, 9, None, None)]
    orders = [order(i, (1, 1), "Pendente", (1, 1)) for i in (1, 3, 4)] + [order(2, (1, 8), "Pendente", (1, 8))]
    orders += [order(5, (1, 1), "Cancelada", (1, 1)), order(6, (1, 1), None, (1, 1)), order(7, (1, 2), None, (1, 1), 77)]
    notes = [(1, dt.date(2020, 1, 3), None, 1, 1), (3, dt.date(2020, 1, 6), None, 1, 3), (3, dt.date(2020, 1, 6), None, 1, 3)]
    notes += [(4, dt.date(2020, 1, 11), None, 1, 4), (5, dt.date(2020, 1, 20), None, 1, 4), (6, None, None, 1, 6)]
    t = frames(spark, employee=staff, sales_order=orders, dispatch_note=notes)
    rows = histories.time_to_dispatch_curve(spark, t, as_of="2020-01-11").collect()
    assert sorted(map(tuple, rows)) == [(9, 2, 4, 1, 0.75), (9, 5, 2, 1, 0.375), (9, 10, 1, 1, 0.0)]


def test_reopened_orders_in_any_order_of_rows(spark):
    versions = [
        order(1, None, "Pendente", (1, 1)),
        order(1, None, " CANCELADA", (1, 2)),
        order(1, None, "cancelada", (1, 3)),
        order(1, None, None, (1, 4)),
        order(1, None, "Processada", (1, 5)),
        order(2, None, "Processada", (1, 1)),
        order(2, None, "Cancelada", (1, 2)),
        order(3, None, "Pendente", (1, 1)),
        order(3, None, "pendente ", (1, 2)),
    ] * 2
    random.Random(1).shuffle(versions)
    rows = histories.order_status_histories(spark, frames(spark, sales_order=versions)).collect()
    second, fifth = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 5)
    assert sorted(map(tuple, rows)) == [
        (1, ["pendente", "cancelada", None, "processada"], second, fifth, True),
        (2, ["processada", "cancelada"], second, second, False),
    ]


def test_unknown_groups_differ_from_totals(spark):
    rows = sales_levels.sales_totals_by_level(spark, frames(spark, sales_order=[order(1, None, None, (1, 1))])).collect()
    assert sorted(row.level for row in rows) == sorted(sales_levels.LEVELS)
    assert {tuple(row)[1:7] for row in rows} == {(None, None, None, 1, 1, 0)}
    assert sales_levels.sales_totals_by_level(spark, frames(spark)).collect() == []


def plain_edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_places_across_the_date_line_and_at_the_pole(spark):
    seekers = [(1, 0.0, 179.9), (2, 89.9, 10.0), (3, None, 1.0), (4, 45.0, 0.0)]
    places = [(10, 0.0, -179.9, 5), (11, 0.0, 170.0, 9), (12, 89.9, -170.0, 1), (13, -45.0, 180.0, 1), (14, 0.0, -179.9, 5), (15, 1.0, None, 9)]
    got = nearest_match(
        spark.createDataFrame([("k", *s) for s in seekers], "k string, id long, latitude double, longitude double"),
        spark.createDataFrame([("k", *p) for p in places], "k string, place long, latitude double, longitude double, size int"),
        ["k"],
        F.expr("size <> 1 OR id = 2"),
        "place",
    ).collect()
    assert {row.id: row.place for row in got} == {1: 10, 2: 12, 3: None, 4: 11}
    assert {row.id: row.distance_km and round(row.distance_km) for row in got}[1] == 22
