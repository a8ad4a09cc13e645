"""Supplying warehouses that are short of a product from those with units to spare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.nearest import EARTH_KM
from stockroom.operators.transfers import cheapest_transfers
from stockroom.plans.inventory import stock_minimums, warehouse_stock
from stockroom.sources.tables import Source, tables_from

PLAN = (
    "product_ref bigint, short_units bigint, spare_units bigint, moved_units bigint, unit_km double, "
    "transfers array<struct<from_warehouse_id:bigint,to_warehouse_id:bigint,units:bigint>>"
)
PLAN_COLUMNS = ["product_ref", "short_units", "spare_units", "moved_units", "unit_km", "transfers"]


def cheapest_supply_plan(spark: SparkSession, source: Source) -> DataFrame:
    """For every product that some warehouse is short of, the transfers with the least total distance.

    A warehouse can give what it holds above its own minimum and lacks what is
    missing to it.  As many units move as both sides allow.  Warehouses without
    coordinates take no part.  One task plans one product at a time, and a product
    has at most one row for each warehouse, however much is stored or sold.
    """
    t = tables_from(spark, source)
    pair = ["warehouse_id", "product_ref"]
    held = warehouse_stock(t["zone_stock"], t["physical_zone"]).select(*pair, "units")
    over = F.coalesce("units", F.lit(0)) - F.greatest(F.lit(0), F.coalesce("min_stock", F.lit(0)))
    sites = t["warehouse"].where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "warehouse_id",
        F.radians(F.col("latitude").cast("double")).alias("north"),
        F.radians(F.col("longitude").cast("double")).alias("east"),
    )
    balance = (
        held.join(stock_minimums(t["stock_minimum"]), pair, "full")
        .select(*pair, over.cast("bigint").alias("over"))
        .where("over <> 0")
        .join(sites, "warehouse_id")
    )
    lacking = balance.where("over < 0").select("product_ref").distinct()
    # The rows are few but planning is slow, so a fixed number keeps Spark from merging small partitions into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    due = balance.join(lacking, "product_ref", "left_semi").repartition(parts, "product_ref")
    columns = ("warehouse_id", "over", "north", "east")
    sites_of = due.groupBy("product_ref").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("site"))
    products = sites_of.select("product_ref", *(F.col(f"site.{c}") for c in columns))
    return products.mapInPandas(_plans, PLAN)


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([_plan(*row) for row in batch.itertuples(index=False)], columns=PLAN_COLUMNS)


def _plan(ref: int, site: np.ndarray, over: np.ndarray, north: np.ndarray, east: np.ndarray) -> dict:
    """The plan of one product, given what each warehouse has over its minimum and where it lies."""
    gives, takes = over > 0, over < 0
    spare, short = over[gives], -over[takes]
    km = _kilometres(north[gives][:, None], east[gives][:, None], north[takes], east[takes])
    # Whole millimetres keep sums of distances exact, so that equal paths compare as equal.
    sent = cheapest_transfers(spare, short, np.rint(km * 1e6).astype(np.int64))
    transfers = [
        {
            "from_warehouse_id": int(site[gives][g]),
            "to_warehouse_id": int(site[takes][t]),
            "units": int(sent[g, t]),
        }
        for g, t in zip(*sent.nonzero())
    ]
    return {
        "product_ref": ref,
        "short_units": short.sum(),
        "spare_units": spare.sum(),
        "moved_units": sent.sum(),
        "unit_km": float((sent * km).sum()),
        "transfers": transfers,
    }


def _kilometres(north: np.ndarray, east: np.ndarray, to_north: np.ndarray, to_east: np.ndarray) -> np.ndarray:
    """Great-circle distances between places given in radians."""
    chord = np.sin((to_north - north) / 2) ** 2 + np.cos(north) * np.cos(to_north) * np.sin((to_east - east) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))
