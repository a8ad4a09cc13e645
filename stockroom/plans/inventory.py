"""Stock reports: where products are held, how full zones are, what to reorder.

Every report takes ``(spark, source, **parameters)``.  ``source`` is a folder of
raw Parquet tables or a mapping from table name to DataFrame.  Stock facts are
aggregated to one row per key before they are joined to zones or warehouses,
so joins see pre-combined rows and a product held in most zones never has to
be gathered in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import in_year
from stockroom.operators.ordered import running_total
from stockroom.operators.relational import (
    contains_all,
    max_with_ties,
    rows_or_fallback,
    top_key,
)
from stockroom.sources.tables import Source, tables_from

# Result row of fullest_zones when no zone of the warehouse holds any stock.
NO_STOCK_TEXT = "ZONA FISICA SEM STOCK"


def zone_totals(zone_stock: DataFrame) -> DataFrame:
    """Units per zone id over the zone's stock rows as given."""
    return zone_stock.groupBy("physical_zone_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )


def warehouse_stock(zone_stock: DataFrame, physical_zone: DataFrame) -> DataFrame:
    """Units of each product per warehouse, summed over the warehouse's zones.

    Stock rows are combined per (zone, product) before the join to zones, so
    the join carries at most one row per stocked pair.
    """
    per_zone = zone_stock.groupBy("physical_zone_id", "product_ref").agg(
        F.sum("quantity").alias("units"),
        F.max(F.col("quantity") > 0).alias("positive"),
    )
    zones = physical_zone.select("physical_zone_id", "warehouse_id")
    return (
        per_zone.join(zones, "physical_zone_id")
        .groupBy("warehouse_id", "product_ref")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.count(F.when(F.col("positive"), 1)).alias("zones_holding"),
        )
    )


def stock_minimums(stock_minimum: DataFrame) -> DataFrame:
    """One minimum per (warehouse, product): the largest listed."""
    return stock_minimum.groupBy("warehouse_id", "product_ref").agg(
        F.max("min_stock").alias("min_stock")
    )


def best_seller(order_line: DataFrame):
    """Scalar column: product with the most units ordered, ties to the smallest ref."""
    return top_key(order_line, "product_ref", F.sum("quantity"))


def main_warehouse(employee: DataFrame):
    """Scalar column: warehouse id with the most employee rows, ties to the smallest id."""
    return top_key(employee, "warehouse_id", F.count(F.lit(1)))


def best_seller_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Warehouse and zone of every positive stock row of the best-selling product.

    The best seller counts every order line as given, whatever the order status.
    """
    t = tables_from(spark, source)
    best = best_seller(t["order_line"])
    stock = t["zone_stock"].where(
        (F.col("product_ref") == best) & (F.col("quantity") > 0)
    ).select("physical_zone_id")
    zones = t["physical_zone"].select("physical_zone_id", "warehouse_id", "designation")
    sites = t["warehouse"].select("warehouse_id", F.col("name").alias("warehouse_name"))
    return (
        stock.join(zones, "physical_zone_id")
        .join(sites, "warehouse_id")
        .select("warehouse_name", F.col("designation").alias("zone_designation"))
    )


BEST_SELLER_ZONES_SQL = """
WITH best AS (
  SELECT product_ref FROM order_line GROUP BY product_ref
  ORDER BY SUM(quantity) DESC, product_ref LIMIT 1)
SELECT w.name AS warehouse_name, z.designation AS zone_designation
FROM zone_stock s
JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
JOIN warehouse w ON w.warehouse_id = z.warehouse_id
WHERE s.quantity > 0 AND s.product_ref = (SELECT product_ref FROM best)
"""


def warehouses_covering_main_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Other warehouses holding every product in positive stock at the main warehouse.

    The main warehouse is the one with the most employees.  A candidate holds a
    product when any of its zones has a stock row for it, whatever the quantity.
    """
    t = tables_from(spark, source)
    main = main_warehouse(t["employee"])
    zones = t["physical_zone"].select("physical_zone_id", "warehouse_id")
    held = t["zone_stock"].select("physical_zone_id", "product_ref", "quantity").join(
        zones, "physical_zone_id"
    )
    required = held.where((F.col("warehouse_id") == main) & (F.col("quantity") > 0))
    candidates = held.where(F.col("warehouse_id") != main)
    covering = contains_all(candidates, required, "warehouse_id", "product_ref")
    return (
        t["warehouse"]
        .where(F.col("warehouse_id") != main)
        .join(covering, "warehouse_id", "left_semi")
        .select(F.col("name").alias("warehouse_name"))
    )


WAREHOUSES_COVERING_MAIN_STOCK_SQL = """
WITH main AS (
  SELECT warehouse_id FROM employee GROUP BY warehouse_id
  ORDER BY COUNT(*) DESC, warehouse_id LIMIT 1),
held AS (
  SELECT z.warehouse_id, s.product_ref, s.quantity
  FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id),
req AS (
  SELECT DISTINCT product_ref FROM held
  WHERE quantity > 0 AND warehouse_id = (SELECT warehouse_id FROM main)),
cov AS (
  SELECT h.warehouse_id FROM held h JOIN req r ON r.product_ref = h.product_ref
  WHERE h.warehouse_id <> (SELECT warehouse_id FROM main)
  GROUP BY h.warehouse_id
  HAVING COUNT(DISTINCT h.product_ref) = (SELECT COUNT(*) FROM req))
SELECT w.name AS warehouse_name FROM warehouse w
WHERE w.warehouse_id IN (SELECT warehouse_id FROM cov)
  AND (SELECT COUNT(*) FROM req) > 0
"""


def fullest_zones(spark: SparkSession, source: Source, warehouse: str = "XPTO") -> DataFrame:
    """Zones of the named warehouse(s) tied for the most units, or one no-stock row.

    Every warehouse with exactly that name is pooled.  When no zone holds a
    positive total (or the name is unknown) the single row
    ``ZONA FISICA SEM STOCK`` with ``has_stock`` false is returned instead.
    """
    t = tables_from(spark, source)
    sites = t["warehouse"].where(F.col("name") == F.lit(warehouse)).select("warehouse_id")
    zones = t["physical_zone"].join(sites, "warehouse_id", "left_semi").select(
        "physical_zone_id", "designation"
    )
    stock = t["zone_stock"].join(zones, "physical_zone_id", "left_semi")
    totals = zones.join(zone_totals(stock), "physical_zone_id", "left").select(
        "designation", F.coalesce("units", F.lit(0)).alias("units")
    )
    best = totals.agg(F.max("units")).scalar()
    hits = totals.where((F.col("units") == best) & (best > 0)).select(
        F.col("designation").alias("result"), F.lit(True).alias("has_stock")
    )
    fallback = spark.range(1).select(
        F.lit(NO_STOCK_TEXT).alias("result"), F.lit(False).alias("has_stock")
    )
    return rows_or_fallback(hits, fallback)


def fullest_zones_sql(warehouse: str = "XPTO") -> str:
    return f"""
WITH zones AS (
  SELECT z.physical_zone_id, z.designation FROM physical_zone z
  WHERE z.warehouse_id IN (SELECT warehouse_id FROM warehouse WHERE name = '{warehouse}')),
tot AS (
  SELECT z.designation, COALESCE(SUM(s.quantity), 0) AS units
  FROM zones z LEFT JOIN zone_stock s ON s.physical_zone_id = z.physical_zone_id
  GROUP BY z.physical_zone_id, z.designation),
m AS (SELECT MAX(units) AS best FROM tot)
SELECT designation AS result, TRUE AS has_stock FROM tot, m
WHERE m.best > 0 AND units = m.best
UNION ALL
SELECT '{NO_STOCK_TEXT}' AS result, FALSE AS has_stock FROM m WHERE COALESCE(m.best, 0) <= 0
"""


FULLEST_ZONES_SQL = fullest_zones_sql()


def zones_at_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Zones whose units equal their capacity exactly, by zone name descending."""
    t = tables_from(spark, source)
    return (
        t["physical_zone"]
        .join(zone_totals(t["zone_stock"]), "physical_zone_id")
        .where(F.col("units") == F.col("capacity_volume"))
        .select(
            F.col("designation").alias("zone_name"),
            F.col("warehouse_id").alias("warehouse_code"),
        )
        .orderBy(F.desc("zone_name"))
    )


ZONES_AT_CAPACITY_SQL = """
SELECT z.designation AS zone_name, z.warehouse_id AS warehouse_code
FROM physical_zone z JOIN (
  SELECT physical_zone_id, SUM(quantity) AS units FROM zone_stock GROUP BY physical_zone_id
) s ON s.physical_zone_id = z.physical_zone_id
WHERE s.units = z.capacity_volume
ORDER BY zone_name DESC
"""


def overstock_monthly_sales(
    spark: SparkSession, source: Source, year: int = 2019, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Monthly units ordered in ``year`` of products overstocked somewhere.

    A product is overstocked when some warehouse holds at least ``factor``
    times its listed minimum.  Lines are pre-aggregated per product and month
    before product names are attached; namesake products then merge.
    """
    t = tables_from(spark, source)
    held = warehouse_stock(t["zone_stock"], t["physical_zone"])
    over = (
        t["stock_minimum"]
        .join(held, ["warehouse_id", "product_ref"])
        .where(F.col("units") >= F.col("min_stock") * F.lit(Decimal(factor)))
        .select("product_ref")
        .distinct()
    )
    orders = t["sales_order"].where(in_year("registration_date", year)).select(
        "order_id", F.month("registration_date").alias("month")
    )
    lines = t["order_line"].join(over, "product_ref", "left_semi").select(
        "order_id", "product_ref", "quantity"
    )
    per_product = (
        orders.join(lines, "order_id")
        .groupBy("product_ref", "month")
        .agg(F.sum("quantity").alias("units"))
    )
    names = t["product"].select("product_ref", F.col("name").alias("product_name"))
    return (
        per_product.join(names, "product_ref")
        .groupBy("product_name", "month")
        .agg(F.sum("units").cast("bigint").alias("monthly_volume"))
        .select("product_name", F.col("month").cast("int").alias("month"), "monthly_volume")
        .orderBy("product_name", "month")
    )


def overstock_monthly_sales_sql(year: int = 2019, factor: str = "1.5") -> str:
    return f"""
WITH held AS (
  SELECT z.warehouse_id, s.product_ref, SUM(s.quantity) AS units
  FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
  GROUP BY z.warehouse_id, s.product_ref),
over AS (
  SELECT DISTINCT m.product_ref FROM stock_minimum m
  JOIN held h ON h.warehouse_id = m.warehouse_id AND h.product_ref = m.product_ref
  WHERE h.units >= m.min_stock * CAST({factor} AS DECIMAL(10,2)))
SELECT p.name AS product_name, CAST(month(o.registration_date) AS INTEGER) AS month,
       CAST(SUM(l.quantity) AS BIGINT) AS monthly_volume
FROM sales_order o JOIN order_line l ON l.order_id = o.order_id
JOIN product p ON p.product_ref = l.product_ref
WHERE l.product_ref IN (SELECT product_ref FROM over)
  AND o.registration_date >= DATE '{year}-01-01' AND o.registration_date < DATE '{year + 1}-01-01'
GROUP BY p.name, month(o.registration_date)
ORDER BY product_name, month
"""


OVERSTOCK_MONTHLY_SALES_SQL = overstock_monthly_sales_sql()


def warehouse_product_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Units on hand of every product in every warehouse, and how many zones hold it."""
    t = tables_from(spark, source)
    return warehouse_stock(t["zone_stock"], t["physical_zone"]).select(
        "warehouse_id", "product_ref", "units", "zones_holding"
    )


WAREHOUSE_PRODUCT_STOCK_SQL = """
SELECT z.warehouse_id, s.product_ref, CAST(SUM(s.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT CASE WHEN s.quantity > 0 THEN s.physical_zone_id END) AS zones_holding
FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
GROUP BY z.warehouse_id, s.product_ref
"""


def _minimum_vs_stock(t) -> DataFrame:
    held = warehouse_stock(t["zone_stock"], t["physical_zone"]).select(
        "warehouse_id", "product_ref", "units"
    )
    return (
        stock_minimums(t["stock_minimum"])
        .join(held, ["warehouse_id", "product_ref"], "left")
        .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
    )


def below_minimum_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Reorder list: listed (warehouse, product) pairs holding less than their minimum."""
    t = tables_from(spark, source)
    return (
        _minimum_vs_stock(t)
        .where(F.col("units") < F.col("min_stock"))
        .select(
            "warehouse_id",
            "product_ref",
            "min_stock",
            "units",
            (F.col("min_stock") - F.col("units")).cast("bigint").alias("shortfall"),
        )
    )


BELOW_MINIMUM_STOCK_SQL = """
WITH m AS (SELECT warehouse_id, product_ref, MAX(min_stock) AS min_stock
           FROM stock_minimum GROUP BY warehouse_id, product_ref),
h AS (SELECT z.warehouse_id, s.product_ref, SUM(s.quantity) AS units
      FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
      GROUP BY z.warehouse_id, s.product_ref)
SELECT m.warehouse_id, m.product_ref, m.min_stock, CAST(COALESCE(h.units, 0) AS BIGINT) AS units,
       CAST(m.min_stock - COALESCE(h.units, 0) AS BIGINT) AS shortfall
FROM m LEFT JOIN h ON h.warehouse_id = m.warehouse_id AND h.product_ref = m.product_ref
WHERE COALESCE(h.units, 0) < m.min_stock
"""


def zone_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Units held against capacity for every zone, with an over/full/under state."""
    t = tables_from(spark, source)
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    cap = F.col("capacity_volume")
    return (
        t["physical_zone"]
        .join(zone_totals(t["zone_stock"]), "physical_zone_id", "left")
        .select(
            "physical_zone_id",
            "warehouse_id",
            units.alias("units"),
            "capacity_volume",
        )
        .select(
            "*",
            F.when(cap > 0, F.col("units").cast("double") / cap.cast("double")).alias(
                "utilisation"
            ),
            F.when(F.col("units") > cap, "over")
            .when(F.col("units") == cap, "full")
            .otherwise("under")
            .alias("state"),
        )
    )


ZONE_UTILISATION_SQL = """
WITH s AS (SELECT physical_zone_id, SUM(quantity) AS units FROM zone_stock GROUP BY 1)
SELECT z.physical_zone_id, z.warehouse_id, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       z.capacity_volume,
       CASE WHEN z.capacity_volume > 0
            THEN CAST(COALESCE(s.units, 0) AS DOUBLE) / CAST(z.capacity_volume AS DOUBLE) END
         AS utilisation,
       CASE WHEN COALESCE(s.units, 0) > z.capacity_volume THEN 'over'
            WHEN COALESCE(s.units, 0) = z.capacity_volume THEN 'full' ELSE 'under' END AS state
FROM physical_zone z LEFT JOIN s ON s.physical_zone_id = z.physical_zone_id
"""


def zones_tied_for_most_stock(spark: SparkSession, source: Source) -> DataFrame:
    """For every warehouse, its zones tied for the most units (when above 0)."""
    t = tables_from(spark, source)
    totals = (
        t["physical_zone"]
        .select("physical_zone_id", "warehouse_id")
        .join(zone_totals(t["zone_stock"]), "physical_zone_id", "left")
        .select(
            "warehouse_id",
            "physical_zone_id",
            F.coalesce("units", F.lit(0)).cast("bigint").alias("total_units"),
        )
    )
    return max_with_ties(totals, "total_units", ["warehouse_id"]).where(
        F.col("total_units") > 0
    ).select("warehouse_id", "physical_zone_id", "total_units")


ZONES_TIED_FOR_MOST_STOCK_SQL = """
WITH t AS (
  SELECT z.warehouse_id, z.physical_zone_id, CAST(COALESCE(SUM(s.quantity), 0) AS BIGINT) AS total_units
  FROM physical_zone z LEFT JOIN zone_stock s ON s.physical_zone_id = z.physical_zone_id
  GROUP BY z.warehouse_id, z.physical_zone_id),
m AS (SELECT warehouse_id, MAX(total_units) AS best FROM t GROUP BY warehouse_id)
SELECT t.warehouse_id, t.physical_zone_id, t.total_units
FROM t JOIN m ON m.warehouse_id = t.warehouse_id
WHERE t.total_units = m.best AND m.best > 0
"""


def fully_stocked_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Per warehouse with minimums: listed products, minimums met, and whether all are met."""
    t = tables_from(spark, source)
    return (
        _minimum_vs_stock(t)
        .groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("required_products"),
            F.count(F.when(F.col("units") >= F.col("min_stock"), 1)).alias("met_products"),
        )
        .withColumn("fully_stocked", F.col("required_products") == F.col("met_products"))
    )


FULLY_STOCKED_WAREHOUSES_SQL = """
WITH m AS (SELECT warehouse_id, product_ref, MAX(min_stock) AS min_stock
           FROM stock_minimum GROUP BY warehouse_id, product_ref),
h AS (SELECT z.warehouse_id, s.product_ref, SUM(s.quantity) AS units
      FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
      GROUP BY z.warehouse_id, s.product_ref)
SELECT m.warehouse_id, COUNT(*) AS required_products,
       COUNT(CASE WHEN COALESCE(h.units, 0) >= m.min_stock THEN 1 END) AS met_products,
       COUNT(*) = COUNT(CASE WHEN COALESCE(h.units, 0) >= m.min_stock THEN 1 END) AS fully_stocked
FROM m LEFT JOIN h ON h.warehouse_id = m.warehouse_id AND h.product_ref = m.product_ref
GROUP BY m.warehouse_id
"""


def product_units(order_line: DataFrame) -> DataFrame:
    return order_line.groupBy("product_ref").agg(
        F.sum("quantity").cast("bigint").alias("units_ordered")
    )


def top_selling_products(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units ordered, ranked 1 to k.

    Each partition keeps only its best ``k`` before the merge (a top-k, not a
    full sort); the final numbering runs over those ``k`` rows only.
    """
    t = tables_from(spark, source)
    order = [F.desc("units_ordered"), F.asc("product_ref")]
    top = product_units(t["order_line"]).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_ref",
        "units_ordered",
    )


def top_selling_products_sql(k: int = 10) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units_ordered DESC, product_ref) AS INTEGER) AS rank,
       product_ref, units_ordered
FROM (SELECT product_ref, CAST(SUM(quantity) AS BIGINT) AS units_ordered
      FROM order_line GROUP BY product_ref)
ORDER BY units_ordered DESC, product_ref LIMIT {k}
"""


TOP_SELLING_PRODUCTS_SQL = top_selling_products_sql()


def product_pareto_class(spark: SparkSession, source: Source) -> DataFrame:
    """ABC classes of products by cumulative share of units ordered (80% / 95%)."""
    t = tables_from(spark, source)
    units = (
        t["order_line"]
        .where(F.col("quantity") > 0)
        .groupBy("product_ref")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    total = units.agg(F.sum("units")).scalar()
    ranked = running_total(units, [F.desc("units"), F.asc("product_ref")], "units", "cum")
    before = (F.col("cum") - F.col("units")) / total
    return ranked.select(
        "product_ref",
        "units",
        (F.col("cum") / total).cast("double").alias("cumulative_share"),
        F.when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C").alias("class"),
    )


PRODUCT_PARETO_CLASS_SQL = """
WITH u AS (SELECT product_ref, CAST(SUM(quantity) AS BIGINT) AS units
           FROM order_line WHERE quantity > 0 GROUP BY product_ref),
c AS (SELECT product_ref, units,
             SUM(units) OVER (ORDER BY units DESC, product_ref
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(units) OVER () AS total
      FROM u)
SELECT product_ref, units, CAST(cum AS DOUBLE) / total AS cumulative_share,
       CASE WHEN CAST(cum - units AS DOUBLE) / total < 0.8 THEN 'A'
            WHEN CAST(cum - units AS DOUBLE) / total < 0.95 THEN 'B' ELSE 'C' END AS class
FROM c
"""


def distinct_products_per_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Per warehouse: distinct products in positive stock and distinct products sold.

    Sales are attributed through the salesperson's warehouse.  Order rows are
    reduced to distinct (order, warehouse) and lines to distinct
    (order, product) before the join, so repeated rows cost no extra shuffle.
    """
    t = tables_from(spark, source)
    zones = t["physical_zone"].select("physical_zone_id", "warehouse_id")
    in_stock = (
        t["zone_stock"]
        .where(F.col("quantity") > 0)
        .select("physical_zone_id", "product_ref")
        .distinct()
        .join(zones, "physical_zone_id")
        .groupBy("warehouse_id")
        .agg(F.countDistinct("product_ref").alias("products_in_stock"))
    )
    sellers = t["employee"].select(
        F.col("employee_id").alias("salesperson_id"), "warehouse_id"
    )
    order_sites = (
        t["sales_order"].select("order_id", "salesperson_id").join(sellers, "salesperson_id")
        .select("order_id", "warehouse_id")
        .distinct()
    )
    lines = t["order_line"].select("order_id", "product_ref").distinct()
    sold = (
        lines.join(order_sites, "order_id")
        .groupBy("warehouse_id")
        .agg(F.countDistinct("product_ref").alias("products_sold"))
    )
    return (
        t["warehouse"]
        .select("warehouse_id")
        .join(in_stock, "warehouse_id", "left")
        .join(sold, "warehouse_id", "left")
        .select(
            "warehouse_id",
            F.coalesce("products_in_stock", F.lit(0)).alias("products_in_stock"),
            F.coalesce("products_sold", F.lit(0)).alias("products_sold"),
        )
    )


DISTINCT_PRODUCTS_PER_WAREHOUSE_SQL = """
WITH st AS (
  SELECT z.warehouse_id, COUNT(DISTINCT s.product_ref) AS n
  FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id
  WHERE s.quantity > 0 GROUP BY z.warehouse_id),
so AS (
  SELECT e.warehouse_id, COUNT(DISTINCT l.product_ref) AS n
  FROM order_line l JOIN sales_order o ON o.order_id = l.order_id
  JOIN employee e ON e.employee_id = o.salesperson_id GROUP BY e.warehouse_id)
SELECT w.warehouse_id, COALESCE(st.n, 0) AS products_in_stock, COALESCE(so.n, 0) AS products_sold
FROM warehouse w LEFT JOIN st ON st.warehouse_id = w.warehouse_id
LEFT JOIN so ON so.warehouse_id = w.warehouse_id
"""


def stock_rebalancing_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Transfers between warehouses that bring every product to its minimum.

    Per product, a warehouse below its listed minimum needs the difference, and
    any warehouse can spare what it holds above the larger of 0 and its minimum,
    so nobody sends more than is there.  Every unit moved ends a shortfall, so the fewest
    units moved is ``min(total spare, total need)`` per product; this plan
    moves exactly that.  Spare and need are laid out as consecutive intervals
    on one line per product (largest first) and matched where the intervals
    overlap, which pairs each segment with exactly one source and one
    destination instead of trying every pair of warehouses.

    Columns: product_ref, from_warehouse_id, to_warehouse_id, units.
    """
    t = tables_from(spark, source)
    held = warehouse_stock(t["zone_stock"], t["physical_zone"]).select(
        "warehouse_id", "product_ref", "units"
    )
    on_hand = F.coalesce("units", F.lit(0))
    kept = F.greatest(F.coalesce("min_stock", F.lit(0)), F.lit(0))
    balance = (
        held.join(stock_minimums(t["stock_minimum"]), ["warehouse_id", "product_ref"], "full")
        .select(
            "warehouse_id",
            "product_ref",
            F.when(on_hand > kept, on_hand - kept)
            .when(on_hand < F.col("min_stock"), on_hand - F.col("min_stock"))
            .otherwise(0)
            .alias("excess"),
        )
        .where(F.col("excess") != 0)
    )
    # Cumulative interval ends per product and side; a product's warehouses
    # are bounded by the warehouse count, not by data volume.
    side = F.when(F.col("excess") > 0, "spare").otherwise("need")
    amount = F.abs(F.col("excess"))
    by_side = Window.partitionBy("product_ref", "side").orderBy(
        F.desc("amount"), F.asc("warehouse_id")
    )
    ends = (
        balance.select("warehouse_id", "product_ref", side.alias("side"), amount.alias("amount"))
        .withColumn("end", F.sum("amount").over(by_side.rowsBetween(Window.unboundedPreceding, 0)))
    )
    totals = ends.groupBy("product_ref").agg(
        F.sum(F.when(F.col("side") == "spare", F.col("amount"))).alias("spare_total"),
        F.sum(F.when(F.col("side") == "need", F.col("amount"))).alias("need_total"),
    ).where(F.col("spare_total").isNotNull() & F.col("need_total").isNotNull())
    moved = F.least("spare_total", "need_total")
    events = ends.join(totals, "product_ref").select(
        "product_ref",
        F.least(F.col("end"), moved).alias("pos"),
        "end",
        F.when(F.col("side") == "spare", F.col("warehouse_id")).alias("src"),
        F.when(F.col("side") == "need", F.col("warehouse_id")).alias("dst"),
    )
    line = Window.partitionBy("product_ref").orderBy("pos", "end", "src", "dst")
    ahead = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    segments = events.select(
        "product_ref",
        (F.col("pos") - F.coalesce(F.lag("pos").over(line), F.lit(0))).alias("units"),
        F.first("src", ignorenulls=True).over(ahead).alias("from_warehouse_id"),
        F.first("dst", ignorenulls=True).over(ahead).alias("to_warehouse_id"),
    )
    return (
        segments.where(F.col("units") > 0)
        .groupBy("product_ref", "from_warehouse_id", "to_warehouse_id")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )


def stock_turnover_by_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Units shipped against units on hand per warehouse and product, to find slow movers.

    Shipped units are dispatch lines summed per zone and product, then per the
    zone's warehouse; on-hand units are the warehouse's stock.  turnover is
    shipped / on hand, null when nothing is on hand.

    Columns: warehouse_id, product_ref, units_on_hand, units_shipped, turnover.
    """
    t = tables_from(spark, source)
    zones = t["physical_zone"].select("physical_zone_id", "warehouse_id")
    shipped = (
        t["dispatch_line"]
        .groupBy("physical_zone_id", "product_ref")
        .agg(F.sum("quantity").alias("q"))
        .join(zones, "physical_zone_id")
        .groupBy("warehouse_id", "product_ref")
        .agg(F.sum("q").cast("bigint").alias("units_shipped"))
    )
    held = warehouse_stock(t["zone_stock"], t["physical_zone"]).select(
        "warehouse_id", "product_ref", F.col("units").alias("units_on_hand")
    )
    both = held.join(shipped, ["warehouse_id", "product_ref"], "full").select(
        "warehouse_id",
        "product_ref",
        F.coalesce("units_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"),
        F.coalesce("units_shipped", F.lit(0)).cast("bigint").alias("units_shipped"),
    )
    return both.withColumn(
        "turnover",
        F.when(
            F.col("units_on_hand") > 0,
            F.col("units_shipped").cast("double") / F.col("units_on_hand"),
        ),
    )


STOCK_TURNOVER_BY_WAREHOUSE_SQL = """
WITH s AS (SELECT z.warehouse_id, l.product_ref, SUM(l.quantity) AS q
           FROM dispatch_line l JOIN physical_zone z ON z.physical_zone_id = l.physical_zone_id GROUP BY 1, 2),
h AS (SELECT z.warehouse_id, k.product_ref, SUM(k.quantity) AS q
      FROM zone_stock k JOIN physical_zone z ON z.physical_zone_id = k.physical_zone_id GROUP BY 1, 2)
SELECT COALESCE(h.warehouse_id, s.warehouse_id) AS warehouse_id,
       COALESCE(h.product_ref, s.product_ref) AS product_ref,
       CAST(COALESCE(h.q, 0) AS BIGINT) AS units_on_hand, CAST(COALESCE(s.q, 0) AS BIGINT) AS units_shipped,
       CASE WHEN COALESCE(h.q, 0) > 0 THEN CAST(COALESCE(s.q, 0) AS DOUBLE) / h.q END AS turnover
FROM h FULL JOIN s ON s.warehouse_id = h.warehouse_id AND s.product_ref = h.product_ref
"""
