"""Approximate and sampled outputs against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stockroom.plans import logistics as lg
from stockroom.plans import orders as od
from stockroom.sources.tables import tables_from


def test_customer_estimates_within_five_percent(spark, sf_dir):
    t = tables_from(spark, sf_dir)
    exact = {
        (r.warehouse_id, r.year): (r.n, r.c)
        for r in t["sales_order"]
        .where(F.col("registration_date").isNotNull())
        .join(od.seller_sites(t["employee"]), "salesperson_id")
        .groupBy("warehouse_id", F.year("registration_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
        .collect()
    }
    got = od.approx_customers_per_warehouse(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.warehouse_id, r.year)]
        assert r.orders_rows == n
        assert abs(r.customers_estimate - c) <= 0.05 * c


def test_lag_quantiles_within_rank_error(spark, sf_dir):
    t = tables_from(spark, sf_dir)
    pairs = (
        lg.dispatch_pairs(t["dispatch_note"], t["sales_order"])
        .where(F.col("lag").isNotNull())
        .join(t["employee"].select(F.col("employee_id").alias("resp_employee_id"), "warehouse_id"), "resp_employee_id")
    )
    lags = {}
    for r in pairs.select("warehouse_id", "lag").collect():
        lags.setdefault(r.warehouse_id, []).append(r.lag)
    got = lg.approx_dispatch_lag_quantiles(spark, sf_dir).collect()
    assert len(got) == len(lags)
    for r in got:
        values = sorted(lags[r.warehouse_id])
        n = len(values)
        assert r.lags == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank held by v lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_is_reproducible_and_sized(spark, sf_dir):
    n = tables_from(spark, sf_dir)["order_line"].count()
    a = od.sample_order_lines(spark, sf_dir, fraction=0.05, seed=3)
    b = od.sample_order_lines(spark, sf_dir, fraction=0.05, seed=3)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    sd = math.sqrt(n * 0.05 * 0.95)
    assert abs(len(rows_a) - 0.05 * n) <= 4 * sd
    # Sampled rows are input rows, never more often than in the input.
    full = tables_from(spark, sf_dir)["order_line"]
    extra = a.exceptAll(full).count()
    assert extra == 0


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        samples = []
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(od.sample_order_lines(spark, sf_dir, fraction=0.05, seed=3).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] and samples[0] == samples[1]


def test_pairs_of_split_baskets_match_brute_force(spark):
    import itertools
    import random
    from collections import Counter

    from stockroom.sources.schema import SPECS

    rnd = random.Random(5)
    lines = []
    for order_id in range(40):
        size = 30 if order_id == 0 else rnd.randint(1, 6)
        for product in rnd.sample(range(40), size):
            lines.append((order_id, product, rnd.randint(1, 3)))
    lines += lines[:5]  # repeated rows change nothing
    t = {"order_line": spark.createDataFrame(lines, SPECS["order_line"].schema)}
    baskets = {}
    for o, p, _ in lines:
        baskets.setdefault(o, set()).add(p)
    single = Counter(p for b in baskets.values() for p in b)
    together = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    want = sorted((a, b, n) for (a, b), n in together.items() if n >= 2)
    for split in (2000, 4):
        got = od.product_pair_baskets(spark, t, min_orders=2, split_items=split).collect()
        assert sorted((r.product_a, r.product_b, r.together) for r in got) == want
        for r in got:
            assert abs(r.lift - r.together * len(baskets) / (single[r.product_a] * single[r.product_b])) < 1e-9
