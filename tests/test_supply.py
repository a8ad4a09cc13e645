"""Supply plans: least total distance by trying all plans, and the limits of every warehouse."""

from __future__ import annotations

import itertools
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.operators.transfers import cheapest_transfers
from stockroom.plans.inventory import warehouse_stock
from stockroom.plans.supply import cheapest_supply_plan
from tests.conftest import data_dir


def least_cost(spare, short, cost):
    """Try every way to match single units."""
    givers = [g for g, n in enumerate(spare) for _ in range(n)]
    takers = [t for t, n in enumerate(short) for _ in range(n)]
    if len(givers) < len(takers):
        return min(sum(cost[g][t] for g, t in zip(givers, p)) for p in itertools.permutations(takers, len(givers)))
    return min(sum(cost[g][t] for g, t in zip(p, takers)) for p in itertools.permutations(givers, len(takers)))


@pytest.mark.parametrize("seed", range(60))
def test_transfers_cost_as_little_as_any(seed):
    draw = np.random.default_rng(seed)
    spare, short = draw.integers(1, 4, draw.integers(1, 4)), draw.integers(1, 4, draw.integers(1, 4))
    cost = draw.integers(0, 12, (len(spare), len(short)))
    sent = cheapest_transfers(spare, short, cost)
    assert (sent >= 0).all() and sent.sum() == min(spare.sum(), short.sum())
    assert (sent.sum(axis=1) <= spare).all() and (sent.sum(axis=0) <= short).all()
    assert (sent * cost).sum() == least_cost(spare, short, cost.tolist())


def test_transfers_without_givers():
    assert cheapest_transfers(np.array([], int), np.array([3]), np.zeros((0, 1), int)).sum() == 0


def test_transfers_between_very_many_places():
    """Along a road the least cost is known: every gap is crossed by what one side of it has too much."""
    draw = np.random.default_rng(3)
    at = np.sort(draw.choice(10**6, 1400, replace=False))
    over = draw.integers(1, 90, 1400) * draw.permutation([1, -1] * 700)
    over[0 if over.sum() < 0 else over.argmin()] -= over.sum()
    gives, takes = over > 0, over < 0
    cost = np.abs(at[gives][:, None] - at[takes])
    began = time.process_time()
    sent = cheapest_transfers(over[gives], -over[takes], cost)
    assert time.process_time() - began < 60
    assert (sent.sum(axis=1) == over[gives]).all() and (sent.sum(axis=0) == -over[takes]).all()
    assert (sent * cost).sum() == (np.abs(over.cumsum()[:-1]) * np.diff(at)).sum()


def test_hand_worked_plan(spark):
    """Warehouse 1 is nearest to both others; giving to the far one first would cost more."""
    tables = {
        "warehouse": spark.createDataFrame(
            [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 3.0), (4, None, 1.0)],
            "warehouse_id bigint, latitude double, longitude double",
        ),
        "physical_zone": spark.createDataFrame(
            [(10, 1), (20, 2), (30, 3), (40, 4)], "physical_zone_id bigint, warehouse_id bigint"
        ),
        "zone_stock": spark.createDataFrame(
            [(10, 7, 5), (20, 7, 9), (40, 7, 90), (99, 7, 90), (10, 8, 1)],
            "physical_zone_id bigint, product_ref bigint, quantity bigint",
        ),
        "stock_minimum": spark.createDataFrame(
            [(3, 7, 6), (3, 7, 2), (2, 7, 5), (1, 7, -4), (4, 7, 500), (2, 9, 3)],
            "warehouse_id bigint, product_ref bigint, min_stock bigint",
        ),
    }
    got = {r["product_ref"]: r for r in cheapest_supply_plan(spark, tables).collect()}
    assert set(got) == {7, 9}
    plan = got[7]
    assert (plan["short_units"], plan["spare_units"], plan["moved_units"]) == (6, 9, 6)
    assert sorted(map(tuple, plan["transfers"])) == [(1, 3, 2), (2, 3, 4)]
    degree = 6371 * np.pi / 180
    assert plan["unit_km"] == pytest.approx(2 * 3 * degree + 4 * 2 * degree)
    assert (got[9]["moved_units"], got[9]["unit_km"], got[9]["transfers"]) == (0, 0.0, [])


def test_plans_over_all_products_respect_every_warehouse(spark):
    folder = data_dir("sf0.1")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    held = {
        (r["warehouse_id"], r["product_ref"]): r["units"]
        for r in warehouse_stock(read("zone_stock"), read("physical_zone")).collect()
    }
    least = {
        (r["warehouse_id"], r["product_ref"]): max(0, r["least"] or 0)
        for r in read("stock_minimum").groupBy("warehouse_id", "product_ref").agg(F.max("min_stock").alias("least")).collect()
    }
    plans = cheapest_supply_plan(spark, folder).collect()
    assert plans
    for plan in plans:
        given, taken = Counter(), Counter()
        for sender, receiver, units in plan["transfers"]:
            assert units > 0
            given[sender] += units
            taken[receiver] += units
        ref = plan["product_ref"]
        assert given.total() == plan["moved_units"] == min(plan["short_units"], plan["spare_units"])
        assert all(n <= held[site, ref] - least.get((site, ref), 0) for site, n in given.items())
        assert all(n <= least.get((site, ref), 0) - held.get((site, ref), 0) for site, n in taken.items())
