"""Shipping reports: what transports cost, how long orders take, and where goods go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import date_time_value, days_between, month_start
from stockroom.operators.relational import spread
from stockroom.plans.logistics import ORDER_FULFILMENT_GAP_SQL, ordered_and_shipped
from stockroom.plans.orders import CURRENT_ORDERS_CTE, current_orders, dated_orders, seller_sites
from stockroom.sources.tables import Source, tables_from


def transport_cost_per_dispatch(spark: SparkSession, source: Source) -> DataFrame:
    """Transports, hours and cost per dispatch note and month of transport.

    Transports with a missing or malformed date have no month; those without
    hours or with an unknown carrier cost nothing and are counted as uncosted.
    """
    t = tables_from(spark, source)
    trips = (
        t["transport"]
        .select(
            "transport_id",
            "carrier_id",
            "dispatch_id",
            month_start(date_time_value("transport_datetime")).alias("month_start"),
            "hours_used",
        )
        .distinct()
    )
    cost = F.col("hours_used") * F.col("cost_per_hour")
    return (
        trips.join(t["carrier"].select("carrier_id", "cost_per_hour"), "carrier_id", "left")
        .groupBy("dispatch_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("transports"),
            F.coalesce(F.sum("hours_used"), F.lit(0)).cast("decimal(38,2)").alias("hours"),
            F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,4)").alias("cost"),
            F.count(F.when(cost.isNull(), 1)).alias("uncosted"),
        )
    )


TRANSPORT_COST_PER_DISPATCH_SQL = """
WITH s AS (SELECT DISTINCT * FROM transport),
d AS (SELECT *, trim(transport_datetime, ' ' || chr(9) || chr(10) || chr(13)) AS x FROM s),
m AS (SELECT *, CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}')
                     THEN CAST(date_trunc('month', TRY_CAST(x AS TIMESTAMP)) AS DATE) END AS month_start FROM d)
SELECT m.dispatch_id, m.month_start, COUNT(*) AS transports, COALESCE(SUM(m.hours_used), 0) AS hours,
       COALESCE(SUM(m.hours_used * c.cost_per_hour), 0) AS cost,
       COUNT(*) - COUNT(m.hours_used * c.cost_per_hour) AS uncosted
FROM m LEFT JOIN carrier c ON c.carrier_id = m.carrier_id GROUP BY 1, 2
"""


def order_cycle_time(spark: SparkSession, source: Source, target_days: int = 10) -> DataFrame:
    """Days from registration to last dispatch of fully shipped orders, per warehouse and month.

    An order is fully shipped when it has lines and no product of it was
    shipped short.  ``within_target`` is the share of orders that took at most
    ``target_days``.
    """
    t = tables_from(spark, source)
    short = F.coalesce("shipped", F.lit(0)) < F.coalesce("ordered", F.lit(0))
    complete = (
        ordered_and_shipped(t)
        .groupBy("order_id")
        .agg(F.bool_or(short).alias("short"), F.count("ordered").alias("lines"))
        .where("NOT short AND lines > 0")
        .select("order_id")
    )
    notes = spread(t["dispatch_note"], "order_id", joined=t["sales_order"])
    last = notes.groupBy("order_id").agg(F.max("creation_date").alias("last_date"))
    days = days_between("registration_date", "last_date")
    return (
        dated_orders(t, "salesperson_id")
        .join(last.where("last_date IS NOT NULL"), "order_id")
        .join(complete, "order_id", "left_semi")
        .join(seller_sites(t["employee"]), "salesperson_id")
        .groupBy("warehouse_id", month_start("registration_date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(days).alias("mean_days"),
            F.avg((days <= target_days).cast("int")).alias("within_target"),
        )
    )


ORDER_CYCLE_TIME_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS ({ORDER_FULFILMENT_GAP_SQL}),
n AS (SELECT order_id, MAX(creation_date) AS last_date FROM dispatch_note GROUP BY order_id),
d AS (SELECT e.warehouse_id, CAST(date_trunc('month', c.registration_date) AS DATE) AS month_start,
             n.last_date - c.registration_date AS days
      FROM cur c JOIN n ON n.order_id = c.order_id JOIN employee e ON e.employee_id = c.salesperson_id
      WHERE c.registration_date IS NOT NULL AND n.last_date IS NOT NULL
        AND c.order_id IN (SELECT order_id FROM order_line)
        AND c.order_id NOT IN (SELECT order_id FROM g WHERE state = 'short' AND order_id IS NOT NULL))
SELECT warehouse_id, month_start, COUNT(*) AS orders, AVG(days) AS mean_days,
       AVG(CASE WHEN days <= 10 THEN 1.0 ELSE 0.0 END) AS within_target
FROM d GROUP BY 1, 2
"""


def area_shipping_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Notes and units shipped per warehouse area, customer area and year.

    Lines are summed per note and zone before they meet anything else, and per
    note and area before notes are counted.  An area that cannot be found is
    null; its lines still count.
    """
    t = tables_from(spark, source)
    areas = t["geo_zone"].select("id_geo_zone", "designation")
    sites = t["warehouse"].select("warehouse_id", "id_geo_zone").join(areas, "id_geo_zone")
    origins = (
        t["physical_zone"]
        .select("physical_zone_id", "warehouse_id")
        .join(sites, "warehouse_id")
        .select("physical_zone_id", F.col("designation").alias("from_area"))
    )
    customers = t["customer"].select("customer_id", "id_geo_zone").join(areas, "id_geo_zone")
    destinations = (
        current_orders(t["sales_order"], "customer_id")
        .join(customers, "customer_id")
        .select("order_id", F.col("designation").alias("to_area"))
    )
    notes = t["dispatch_note"].select(
        "dispatch_id", "order_id", F.year("creation_date").cast("int").alias("year")
    )
    return (
        t["dispatch_line"]
        .groupBy("dispatch_id", "physical_zone_id")
        .agg(F.sum("quantity").alias("units"))
        .join(origins, "physical_zone_id", "left")
        .groupBy("dispatch_id", "from_area")
        .agg(F.sum("units").alias("units"))
        .join(notes.distinct(), "dispatch_id")
        .join(destinations, "order_id", "left")
        .groupBy("from_area", "to_area", "year")
        .agg(F.count(F.lit(1)).alias("notes"), F.sum("units").alias("units"))
    )


AREA_SHIPPING_FLOWS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
n AS (SELECT DISTINCT * FROM dispatch_note)
SELECT a.designation AS from_area, b.designation AS to_area, CAST(year(n.creation_date) AS INTEGER) AS year,
       COUNT(DISTINCT n.dispatch_id) AS notes, CAST(SUM(l.quantity) AS BIGINT) AS units
FROM dispatch_line l JOIN n ON n.dispatch_id = l.dispatch_id
LEFT JOIN physical_zone z ON z.physical_zone_id = l.physical_zone_id
LEFT JOIN warehouse w ON w.warehouse_id = z.warehouse_id
LEFT JOIN geo_zone a ON a.id_geo_zone = w.id_geo_zone
LEFT JOIN cur o ON o.order_id = n.order_id
LEFT JOIN client c ON c.customer_id = o.customer_id
LEFT JOIN geo_zone b ON b.id_geo_zone = c.id_geo_zone
GROUP BY 1, 2, 3
"""
