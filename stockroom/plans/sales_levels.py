"""Sales totals on all levels of area, warehouse and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start
from stockroom.plans.orders import CURRENT_ORDERS_CTE, current_orders, order_values, seller_sites
from stockroom.sources.tables import Source, tables_from

#: What each level groups by.
LEVELS = {
    "total": (),
    "area": ("area",),
    "warehouse": ("area", "warehouse_id"),
    "month": ("month_start",),
    "area_month": ("area", "month_start"),
    "warehouse_month": ("area", "warehouse_id", "month_start"),
}
KEYS = ("area", "warehouse_id", "month_start")


def sales_totals_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Orders, customers, units and revenue with all subtotals and the grand total, in one pass.

    ``level`` tells a total, whose ungrouped columns are null, from a group whose
    area, warehouse or month is unknown.  Orders are reduced to one row for each
    customer and finest group before the levels are formed.
    """
    t = tables_from(spark, source)
    sites = t["warehouse"].join(t["geo_zone"], "id_geo_zone", "left").select(
        "warehouse_id", F.col("designation").alias("area")
    )
    orders = (
        current_orders(t["sales_order"], "registration_date", "customer_id", "salesperson_id")
        .join(seller_sites(t["employee"]), "salesperson_id", "left")
        .join(sites, "warehouse_id", "left")
        .join(order_values(t), "order_id", "left")
        .withColumn("month_start", month_start("registration_date"))
    )
    finest = orders.groupBy(*KEYS, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    # Bits of the grouping id are set for the columns that a level leaves out.
    ids = {sum(4 >> i for i, key in enumerate(KEYS) if key not in keys): level for level, keys in LEVELS.items()}
    level = F.coalesce(*(F.when(F.grouping_id() == i, name) for i, name in ids.items()))
    return finest.groupingSets([[F.col(k) for k in keys] for keys in LEVELS.values()], *KEYS).agg(
        level.alias("level"),
        F.sum("orders").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    ).where("orders > 0").select("level", *KEYS, "orders", "customers", "units", "revenue")


def _level_sql(level: str) -> str:
    shown = ", ".join(key if key in LEVELS[level] else f"NULL AS {key}" for key in KEYS)
    grouped = ", ".join(LEVELS[level])
    return f"""SELECT '{level}' AS level, {shown}, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units, COALESCE(SUM(revenue), 0) AS revenue
FROM o {'GROUP BY ' + grouped if grouped else 'HAVING COUNT(*) > 0'}"""


SALES_TOTALS_BY_LEVEL_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
v AS (SELECT l.order_id, SUM(l.quantity) AS units, SUM(l.quantity * p.current_sell_price) AS revenue
      FROM order_line l LEFT JOIN product p ON p.product_ref = l.product_ref GROUP BY l.order_id),
o AS (SELECT c.*, e.warehouse_id, g.designation AS area, v.units, v.revenue,
             CAST(date_trunc('month', c.registration_date) AS DATE) AS month_start
      FROM cur c LEFT JOIN employee e ON e.employee_id = c.salesperson_id
      LEFT JOIN warehouse s ON s.warehouse_id = e.warehouse_id LEFT JOIN geo_zone g ON g.id_geo_zone = s.id_geo_zone
      LEFT JOIN v ON v.order_id = c.order_id)
""" + "\nUNION ALL ".join(map(_level_sql, LEVELS))
