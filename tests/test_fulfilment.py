"""Shipping, customer, allocation and price updates: against SQL, laws and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stockroom.plans import allocation, pricing, shipping
from stockroom.sources.schema import SPECS
from tests.conftest import data_dir


def check_moves(moves, zones, stock):
    """``zones`` maps a zone to (warehouse, limit), ``stock`` a (zone, product) to its units."""
    total = defaultdict(int)
    for (zone, _), units in stock.items():
        total[zone] += units
    excess = {z: max(0, total[z] - limit) for z, (_, limit) in zones.items()}
    room = {z: max(0, limit - total[z]) for z, (_, limit) in zones.items()}
    given, taken, per_product, per_site = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for site, product, giver, taker, units in moves:
        assert units > 0 and zones[giver][0] == zones[taker][0] == site
        given[giver] += units
        taken[taker] += units
        per_product[giver, product] += units
        per_site[site] += units
    assert len({m[1:4] for m in moves}) == len(moves)
    assert all(given[z] <= excess[z] for z in given) and all(taken[z] <= room[z] for z in taken)
    assert all(units <= stock[key] for key, units in per_product.items())
    for site in {s for s, _ in zones.values()}:
        mine = [z for z, (s, _) in zones.items() if s == site]
        assert per_site[site] == min(sum(excess[z] for z in mine), sum(room[z] for z in mine))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overflow_moves_keep_their_laws(spark, duck, scale):
    folder = data_dir(scale)
    zones = duck.execute(
        f"SELECT physical_zone_id, warehouse_id, GREATEST(0, floor(capacity_volume)) FROM '{folder}/physical_zone.parquet'"
    ).fetchall()
    stock = duck.execute(
        f"SELECT physical_zone_id, product_ref, SUM(quantity) FROM '{folder}/zone_stock.parquet' GROUP BY 1, 2"
    ).fetchall()
    moves = [tuple(r) for r in allocation.zone_overflow_moves(spark, folder).collect()]
    assert moves
    check_moves(moves, {z: (w, int(c)) for z, w, c in zones}, {(z, p): int(q) for z, p, q in stock})


def test_overflow_moves_with_a_negative_holding(spark):
    zones = spark.createDataFrame([(1, 1, 5.9), (2, 1, 4.0), (3, 1, 3.0)], "physical_zone_id long, warehouse_id long, capacity_volume double")
    stock = spark.createDataFrame([(1, 7, 9), (1, 8, -2), (1, 9, 1), (3, 7, 2)], "physical_zone_id long, product_ref long, quantity int")
    moves = allocation.zone_overflow_moves(spark, {"physical_zone": zones, "zone_stock": stock}).collect()
    assert sum(m.units for m in moves) == 3
    check_moves([tuple(m) for m in moves], {1: (1, 5), 2: (1, 4), 3: (1, 3)}, {(1, 7): 9, (1, 8): -2, (1, 9): 1, (3, 7): 2})


def test_updating_prices_twice_changes_nothing(spark, sf_dir, tmp_path):
    first = str(tmp_path / "first")
    pricing.update_price_history(spark, sf_dir, target=first)
    again = {
        "price_history": spark.read.parquet(first),
        "product": spark.read.schema(SPECS["product"].schema).parquet(f"{sf_dir}/product.parquet"),
    }
    assert spark.read.parquet(first).groupBy("history_id").count().where("count > 1").isEmpty()
    assert {r.change for r in pricing.update_price_history(spark, again).select("change").distinct().collect()} == {"kept"}


def test_malformed_transport_times_have_no_month(spark):
    times = [" 2019-02-28 23:59:59\t", "2019-02-30 10:00:00", "2019-02-28 24:00:00", "2019-2-28 10:00:00", "", None]
    trips = spark.createDataFrame(
        [(i, 1, 1, x, 2) for i, x in enumerate(times)],
        "transport_id long, carrier_id long, dispatch_id long, transport_datetime string, hours_used int",
    )
    carrier = spark.createDataFrame([(1, -3)], "carrier_id long, cost_per_hour int")
    got = shipping.transport_cost_per_dispatch(spark, {"transport": trips, "carrier": carrier}).collect()
    assert {(r.month_start, r.transports, int(r.cost)) for r in got} == {(dt.date(2019, 2, 1), 1, -6), (None, 5, -30)}
