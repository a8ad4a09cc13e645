"""Who gets which units: stock for waiting orders, and room for over-full zones."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.nearest import nearest_match
from stockroom.operators.ordered import match_segments, running_total
from stockroom.plans.inventory import BELOW_MINIMUM_STOCK_SQL, below_minimum_stock, stock_minimums, warehouse_stock
from stockroom.plans.logistics import ORDER_FULFILMENT_GAP_SQL, ordered_and_shipped
from stockroom.plans.orders import CURRENT_ORDERS_CTE, PENDING, dated_orders
from stockroom.sources.tables import Source, tables_from


def allocate_stock_to_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Serve pending orders from the stock on hand, oldest first, product by product.

    An order needs what it ordered and did not get yet.  Needs are added up in
    one distributed sort over all products, so a product that most orders want
    is spread over many tasks; what a product's earlier orders need decides how
    much of the stock is left for the next.
    """
    t = tables_from(spark, source)
    pending = dated_orders(t, (F.col("status") == PENDING).alias("pending")).where("pending")
    due = pending.select("order_id", "registration_date")
    theirs = {name: t[name].join(due, "order_id", "left_semi") for name in ("order_line", "dispatch_note")}
    needed = F.coalesce("ordered", F.lit(0)) - F.coalesce("shipped", F.lit(0))
    needs = ordered_and_shipped(ChainMap(theirs, t)).withColumn("needed", needed).where("needed > 0").join(due, "order_id")
    order = [F.col("product_ref"), F.col("registration_date"), F.col("order_id")]
    queue = running_total(
        needs.select("order_id", "product_ref", "registration_date", "needed"), order, "needed", "upto"
    ).withColumn("before", F.col("upto") - F.col("needed"))
    start = queue.groupBy("product_ref").agg(F.min("before").alias("start"))
    stock = t["zone_stock"].groupBy("product_ref").agg(F.sum("quantity").alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - (F.col("before") - F.col("start"))
    return (
        queue.join(start.join(stock, "product_ref", "left"), "product_ref")
        .withColumn("allocated", F.greatest(F.lit(0), F.least("needed", left)).cast("bigint"))
        .select("order_id", "product_ref", "needed", "allocated", (F.col("needed") - F.col("allocated")).alias("missing"))
    )


ALLOCATE_STOCK_TO_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
n AS (SELECT g.order_id, g.product_ref, g.ordered - g.shipped AS needed, c.registration_date
      FROM ({ORDER_FULFILMENT_GAP_SQL}) g JOIN cur c ON c.order_id = g.order_id
      WHERE c.status = 'Pendente' AND c.registration_date IS NOT NULL AND g.ordered > g.shipped),
s AS (SELECT product_ref, SUM(quantity) AS stock FROM zone_stock GROUP BY product_ref),
q AS (SELECT n.*, COALESCE(s.stock, 0) - SUM(needed) OVER (
               PARTITION BY n.product_ref ORDER BY registration_date, order_id) + needed AS available
      FROM n LEFT JOIN s ON s.product_ref = n.product_ref)
SELECT order_id, product_ref, needed, CAST(GREATEST(0, LEAST(needed, available)) AS BIGINT) AS allocated,
       CAST(needed - GREATEST(0, LEAST(needed, available)) AS BIGINT) AS missing
FROM q
"""


def zone_overflow_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Moves within each warehouse that bring over-full zones back within capacity.

    Excess and room of a warehouse's zones are laid out as segments of one line
    and matched where they overlap, so exactly the smaller of the two is moved.
    The same is then done between what each over-full zone holds and what it
    sends.  No window holds more than the zones of one warehouse, or the
    products of one zone and its receivers.
    """
    t = tables_from(spark, source)
    held = t["zone_stock"].groupBy("physical_zone_id", "product_ref").agg(F.sum("quantity").alias("held"))
    totals = held.groupBy("physical_zone_id").agg(F.sum("held").alias("total"))
    limit = F.greatest(F.floor("capacity_volume"), F.lit(0))
    excess = (F.coalesce("total", F.lit(0)) - limit).cast("bigint")
    zones = t["physical_zone"].join(totals, "physical_zone_id", "left").select(
        "warehouse_id", "physical_zone_id", excess.alias("excess")
    )

    def laid_out(rows: DataFrame, line: list[str], item: str, amount: str, name: str) -> DataFrame:
        along = Window.partitionBy(*line).orderBy(item).rowsBetween(Window.unboundedPreceding, 0)
        return rows.select(*line, F.sum(amount).over(along).alias("end"), F.col(item).alias(name))

    site = ["warehouse_id"]
    between = match_segments(
        laid_out(zones.where("excess > 0"), site, "physical_zone_id", "excess", "giver"),
        laid_out(zones.where("excess < 0").withColumn("room", -F.col("excess")), site, "physical_zone_id", "room", "taker"),
        site,
    ).select("warehouse_id", F.col("giver").alias("from_zone_id"), F.col("taker").alias("to_zone_id"), "units")
    sent = laid_out(
        between.withColumn("to", F.struct("to_zone_id", "warehouse_id")), ["from_zone_id"], "to", "units", "taker"
    )
    stock = laid_out(
        held.where("held > 0").withColumnRenamed("physical_zone_id", "from_zone_id"),
        ["from_zone_id"], "product_ref", "held", "giver",
    ).join(sent.select("from_zone_id"), "from_zone_id", "left_semi")
    return match_segments(stock, sent, ["from_zone_id"]).select(
        "taker.warehouse_id",
        F.col("giver").alias("product_ref"),
        "from_zone_id",
        "taker.to_zone_id",
        "units",
    )


def nearest_spare_stock(spark: SparkSession, source: Source) -> DataFrame:
    """For every warehouse below its minimum of a product, the nearest one that can cover the whole shortfall.

    A warehouse can give what it holds above its own minimum.  Shortfalls are
    looked at one by one, so the same spare units may cover several.
    """
    t = tables_from(spark, source)
    sites = t["warehouse"].select("warehouse_id", "latitude", "longitude")
    short = below_minimum_stock(spark, t).select("warehouse_id", "product_ref", "shortfall")
    held = warehouse_stock(t["zone_stock"], t["physical_zone"]).select("warehouse_id", "product_ref", "units")
    spare = F.col("units") - F.greatest(F.lit(0), F.coalesce("min_stock", F.lit(0)))
    givers = (
        held.join(stock_minimums(t["stock_minimum"]), ["warehouse_id", "product_ref"], "left")
        .select(F.col("warehouse_id"), "product_ref", spare.alias("spare"))
        .where("spare > 0")
        .join(sites, "warehouse_id")
        .withColumnRenamed("warehouse_id", "from_warehouse_id")
    )
    return nearest_match(
        short.join(sites, "warehouse_id", "left"),
        givers,
        ["product_ref"],
        (F.col("spare") >= F.col("shortfall")) & (F.col("from_warehouse_id") != F.col("warehouse_id")),
        "from_warehouse_id",
    ).select("warehouse_id", "product_ref", "shortfall", "from_warehouse_id", "distance_km")


NEAREST_SPARE_STOCK_SQL = f"""
WITH b AS ({BELOW_MINIMUM_STOCK_SQL}),
h AS (SELECT z.warehouse_id, s.product_ref, SUM(s.quantity) AS units
      FROM zone_stock s JOIN physical_zone z ON z.physical_zone_id = s.physical_zone_id GROUP BY ALL),
m AS (SELECT warehouse_id, product_ref, MAX(min_stock) AS least FROM stock_minimum GROUP BY ALL),
g AS (SELECT h.warehouse_id, h.product_ref, h.units - GREATEST(0, COALESCE(m.least, 0)) AS spare,
             radians(CAST(w.latitude AS DOUBLE)) AS a, radians(CAST(w.longitude AS DOUBLE)) AS o
      FROM h JOIN warehouse w ON w.warehouse_id = h.warehouse_id
      LEFT JOIN m ON m.warehouse_id = h.warehouse_id AND m.product_ref = h.product_ref
      WHERE w.latitude IS NOT NULL AND w.longitude IS NOT NULL),
s AS (SELECT b.*, radians(CAST(w.latitude AS DOUBLE)) AS a, radians(CAST(w.longitude AS DOUBLE)) AS o
      FROM b LEFT JOIN warehouse w ON w.warehouse_id = b.warehouse_id),
d AS (SELECT s.warehouse_id, s.product_ref, g.warehouse_id AS giver,
             2 * 6371 * asin(sqrt(pow(sin((g.a - s.a) / 2), 2) + cos(g.a) * cos(s.a) * pow(sin((g.o - s.o) / 2), 2))) AS km
      FROM s JOIN g ON g.product_ref = s.product_ref AND g.spare >= s.shortfall AND g.warehouse_id <> s.warehouse_id
      WHERE s.a IS NOT NULL AND s.o IS NOT NULL),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_ref ORDER BY km, giver) = 1)
SELECT s.warehouse_id, s.product_ref, s.shortfall, n.giver AS from_warehouse_id, n.km AS distance_km
FROM s LEFT JOIN n ON n.warehouse_id = s.warehouse_id AND n.product_ref = s.product_ref
"""
