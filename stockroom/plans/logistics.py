"""Dispatch reports: how long orders take to ship, who ships them, and what is missing.

The lag of a dispatch is the signed number of calendar days from the order's
registration date to the note's creation date; negative lags (notes dated
before their order) are kept.  Lag statistics are first reduced per
responsible employee, so only one small row per person meets the staff table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import (
    as_date,
    days_between,
    month_start,
    time_seconds,
    truncated_ratio,
)
from stockroom.operators.relational import spread
from stockroom.plans.orders import CURRENT_ORDERS_CTE, dated_orders
from stockroom.sources.tables import Source, tables_from

LOGISTICS_CATEGORIES = ("Fiel de Armazem", "Motorista")


def dispatch_pairs(dispatch_note: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Every note paired with every order row of its order id, with the lag in days."""
    orders = sales_order.select("order_id", "registration_date")
    return dispatch_note.join(orders, "order_id").withColumn(
        "lag", days_between("registration_date", "creation_date")
    )


def lag_stats_per_employee(pairs: DataFrame) -> DataFrame:
    """Per responsible employee: pair count, and the sum and count of known lags."""
    return pairs.groupBy("resp_employee_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("lag").alias("lag_sum"),
        F.count("lag").alias("lag_n"),
    )


def dispatch_efficiency(
    spark: SparkSession,
    source: Source,
    categories: tuple[str, ...] = LOGISTICS_CATEGORIES,
    min_dispatches: int = 2,
) -> DataFrame:
    """Truncated mean lag and dispatch count per logistics employee name.

    Namesakes merge; names need at least ``min_dispatches`` dispatches.
    """
    t = tables_from(spark, source)
    stats = lag_stats_per_employee(dispatch_pairs(t["dispatch_note"], t["sales_order"]))
    staff = t["employee"].where(F.col("category").isin(list(categories))).select(
        F.col("employee_id").alias("resp_employee_id"), "name"
    )
    per_name = (
        stats.join(staff, "resp_employee_id")
        .groupBy("name")
        .agg(
            F.sum("pairs").alias("total_dispatches"),
            F.sum("lag_sum").alias("lag_sum"),
            F.sum("lag_n").alias("lag_n"),
        )
    )
    return per_name.where(F.col("total_dispatches") >= min_dispatches).select(
        F.col("name").alias("employee_name"),
        truncated_ratio(F.col("lag_sum"), F.col("lag_n")).alias("average_processing_days"),
        "total_dispatches",
    )


def dispatch_efficiency_sql(categories=LOGISTICS_CATEGORIES, min_dispatches=2) -> str:
    cats = ", ".join(f"'{c}'" for c in categories)
    return f"""
WITH p AS (
  SELECT e.name, CAST(d.creation_date - o.registration_date AS BIGINT) AS lag
  FROM dispatch_note d JOIN sales_order o ON o.order_id = d.order_id
  JOIN employee e ON e.employee_id = d.resp_employee_id
  WHERE e.category IN ({cats}))
SELECT name AS employee_name,
       CAST(CASE WHEN COUNT(lag) > 0 THEN trunc(SUM(lag) / COUNT(lag)) END AS BIGINT) AS average_processing_days,
       COUNT(*) AS total_dispatches
FROM p GROUP BY name HAVING COUNT(*) >= {min_dispatches}
"""


DISPATCH_EFFICIENCY_SQL = dispatch_efficiency_sql()


def integer_mean_lag_by_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Truncated integer mean lag per warehouse of the responsible employee."""
    t = tables_from(spark, source)
    stats = lag_stats_per_employee(dispatch_pairs(t["dispatch_note"], t["sales_order"]))
    staff = t["employee"].select(F.col("employee_id").alias("resp_employee_id"), "warehouse_id")
    per_site = (
        stats.join(staff, "resp_employee_id")
        .groupBy("warehouse_id")
        .agg(F.sum("pairs").alias("pairs"), F.sum("lag_sum").alias("s"), F.sum("lag_n").alias("n"))
    )
    return per_site.select(
        "warehouse_id", "pairs", truncated_ratio(F.col("s"), F.col("n")).alias("mean_days")
    )


INTEGER_MEAN_LAG_BY_WAREHOUSE_SQL = """
WITH p AS (
  SELECT e.warehouse_id, CAST(d.creation_date - o.registration_date AS BIGINT) AS lag
  FROM dispatch_note d JOIN sales_order o ON o.order_id = d.order_id
  JOIN employee e ON e.employee_id = d.resp_employee_id)
SELECT warehouse_id, COUNT(*) AS pairs,
       CAST(CASE WHEN COUNT(lag) > 0 THEN trunc(SUM(lag) / COUNT(lag)) END AS BIGINT) AS mean_days
FROM p GROUP BY warehouse_id
"""


QUANTILES = ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days"))


def approx_dispatch_lag_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Median, 90th and 99th percentile lag in days per warehouse.

    Lags are whole days, so pairs are first counted per (employee, lag): a
    histogram whose size is bounded by the span of dates, not by the number
    of notes.  Only those counts meet the staff table; per warehouse the
    quantile is the smallest lag whose cumulative count reaches q times the
    total.  This is exact, so it is within any rank error.  The window runs per
    warehouse over its distinct lag values only.
    """
    t = tables_from(spark, source)
    pairs = dispatch_pairs(t["dispatch_note"], t["sales_order"]).where(F.col("lag").isNotNull())
    per_employee = pairs.groupBy("resp_employee_id", "lag").agg(F.count(F.lit(1)).alias("n"))
    staff = t["employee"].select(F.col("employee_id").alias("resp_employee_id"), "warehouse_id")
    histogram = (
        per_employee.join(staff, "resp_employee_id")
        .groupBy("warehouse_id", "lag")
        .agg(F.sum("n").alias("n"))
    )
    upto = (
        Window.partitionBy("warehouse_id")
        .orderBy("lag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = histogram.select(
        "warehouse_id",
        "lag",
        F.sum("n").over(upto).alias("cum"),
        F.sum("n").over(Window.partitionBy("warehouse_id")).alias("lags"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.col("lags") * q, F.col("lag"))).cast("int").alias(name)
        for q, name in QUANTILES
    ]
    return cumulative.groupBy("warehouse_id").agg(F.max("lags").alias("lags"), *picks)


def late_morning_dispatches(
    spark: SparkSession,
    source: Source,
    start: str | dt.date = "2018-06-01",
    end: str | dt.date = "2018-08-31",
    before_hour: int = 10,
    lag_over_days: int = 10,
) -> DataFrame:
    """Notes made in a date range, before ``before_hour``, more than ``lag_over_days`` after the order."""
    t = tables_from(spark, source)
    notes = t["dispatch_note"].where(
        F.col("creation_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
        & (time_seconds(t["dispatch_note"], "creation_time") < before_hour * 3600)
    )
    return (
        dispatch_pairs(notes, t["sales_order"])
        .where(F.col("lag") > lag_over_days)
        .select("dispatch_id", "creation_date", "creation_time", "resp_employee_id", "order_id")
    )


def late_morning_dispatches_sql(start="2018-06-01", end="2018-08-31", before_hour=10, lag_over_days=10):
    return rf"""
WITH n AS (
  SELECT d.*, trim(d.creation_time, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM dispatch_note d
  WHERE d.creation_date BETWEEN DATE '{start}' AND DATE '{end}'),
h AS (
  SELECT *, CASE
     WHEN regexp_full_match(t, '[0-9]{{1,2}}:[0-5][0-9]') THEN CAST(split_part(t, ':', 1) AS INTEGER)
     WHEN regexp_full_match(t, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(t, ':', 1) AS INTEGER)
  END AS hr FROM n)
SELECT h.dispatch_id, h.creation_date, h.creation_time, h.resp_employee_id, h.order_id
FROM h JOIN sales_order o ON o.order_id = h.order_id
WHERE h.hr <= 23 AND h.hr < {before_hour} AND h.creation_date - o.registration_date > {lag_over_days}
"""


LATE_MORNING_DISPATCHES_SQL = late_morning_dispatches_sql()


def ordered_and_shipped(t) -> DataFrame:
    """Units ``ordered`` and ``shipped`` per (order, product), null where there is no line.

    A note repeated in the feed counts its lines once; lines are summed per
    (note, product) before they meet the notes.
    """
    ordered = spread(t["order_line"], "order_id", "product_ref").groupBy("order_id", "product_ref").agg(
        F.sum("quantity").cast("bigint").alias("ordered")
    )
    notes = t["dispatch_note"].select("dispatch_id", "order_id").distinct()
    shipped = (
        spread(t["dispatch_line"], "dispatch_id")
        .groupBy("dispatch_id", "product_ref")
        .agg(F.sum("quantity").alias("q"))
        .join(notes, "dispatch_id")
        .groupBy("order_id", "product_ref")
        .agg(F.sum("q").cast("bigint").alias("shipped"))
    )
    return ordered.join(shipped, ["order_id", "product_ref"], "full")


def order_fulfilment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Ordered against dispatched units per (order, product): complete, short, over or unordered."""
    both = ordered_and_shipped(tables_from(spark, source)).select(
        "order_id",
        "product_ref",
        F.coalesce("ordered", F.lit(0)).cast("bigint").alias("ordered"),
        F.coalesce("shipped", F.lit(0)).cast("bigint").alias("shipped"),
    )
    o, s = F.col("ordered"), F.col("shipped")
    state = (
        F.when(s == o, "complete")
        .when((o == 0) & (s > 0), "unordered")
        .when(s < o, "short")
        .otherwise("over")
    )
    return both.withColumn("state", state)


ORDER_FULFILMENT_GAP_SQL = """
WITH o AS (SELECT order_id, product_ref, SUM(quantity) AS ordered FROM order_line GROUP BY 1, 2),
n AS (SELECT DISTINCT dispatch_id, order_id FROM dispatch_note),
s AS (SELECT n.order_id, l.product_ref, SUM(l.quantity) AS shipped
      FROM dispatch_line l JOIN n ON n.dispatch_id = l.dispatch_id GROUP BY 1, 2),
b AS (SELECT COALESCE(o.order_id, s.order_id) AS order_id, COALESCE(o.product_ref, s.product_ref) AS product_ref,
             CAST(COALESCE(o.ordered, 0) AS BIGINT) AS ordered, CAST(COALESCE(s.shipped, 0) AS BIGINT) AS shipped
      FROM o FULL JOIN s ON s.order_id = o.order_id AND s.product_ref = o.product_ref)
SELECT order_id, product_ref, ordered, shipped,
       CASE WHEN shipped = ordered THEN 'complete' WHEN ordered = 0 AND shipped > 0 THEN 'unordered'
            WHEN shipped < ordered THEN 'short' ELSE 'over' END AS state
FROM b
"""

LAG_BUCKETS = (("0", 0, 0), ("1-2", 1, 2), ("3-7", 3, 7), ("8-14", 8, 14), ("15-30", 15, 30))


def _lag_bucket(lag: Column) -> Column:
    expr = F.when(lag < 0, "<0")
    for name, lo, hi in LAG_BUCKETS:
        expr = expr.when(lag.between(lo, hi), name)
    return expr.when(lag > 30, ">30")


def dispatch_lag_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Orders per order year and bucket of days from order to first dispatch."""
    t = tables_from(spark, source)
    first = (
        t["dispatch_note"]
        .where(F.col("creation_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("creation_date").alias("first_date"))
    )
    return (
        dated_orders(t)
        .join(first, "order_id")
        .groupBy(
            F.year("registration_date").cast("int").alias("year"),
            _lag_bucket(days_between("registration_date", "first_date")).alias("bucket"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
    )


DISPATCH_LAG_HISTOGRAM_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
f AS (SELECT order_id, MIN(creation_date) AS first_date FROM dispatch_note
      WHERE creation_date IS NOT NULL GROUP BY order_id),
l AS (SELECT CAST(year(c.registration_date) AS INTEGER) AS year, f.first_date - c.registration_date AS lag
      FROM cur c JOIN f ON f.order_id = c.order_id WHERE c.registration_date IS NOT NULL)
SELECT year, CASE WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag <= 2 THEN '1-2'
                  WHEN lag <= 7 THEN '3-7' WHEN lag <= 14 THEN '8-14' WHEN lag <= 30 THEN '15-30'
                  ELSE '>30' END AS bucket, COUNT(*) AS orders
FROM l GROUP BY 1, 2
"""


def dispatch_workload_by_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct dispatch notes and units shipped per responsible employee and month."""
    t = tables_from(spark, source)
    notes = (
        t["dispatch_note"]
        .where(F.col("creation_date").isNotNull())
        .select("dispatch_id", "resp_employee_id", "creation_date")
        .distinct()
    )
    units = t["dispatch_line"].groupBy("dispatch_id").agg(F.sum("quantity").alias("units"))
    staff = t["employee"].select(F.col("employee_id").alias("resp_employee_id"), "category")
    per_month = (
        notes.join(units, "dispatch_id", "left")
        .groupBy("resp_employee_id", month_start("creation_date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        )
    )
    return per_month.join(staff, "resp_employee_id", "left").select(
        "resp_employee_id", "month_start", "category", "notes", "units"
    )


DISPATCH_WORKLOAD_BY_EMPLOYEE_SQL = """
WITH n AS (SELECT DISTINCT dispatch_id, resp_employee_id, creation_date FROM dispatch_note
           WHERE creation_date IS NOT NULL),
u AS (SELECT dispatch_id, SUM(quantity) AS units FROM dispatch_line GROUP BY dispatch_id)
SELECT n.resp_employee_id, CAST(date_trunc('month', n.creation_date) AS DATE) AS month_start,
       e.category, COUNT(*) AS notes, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units
FROM n LEFT JOIN u ON u.dispatch_id = n.dispatch_id
LEFT JOIN employee e ON e.employee_id = n.resp_employee_id
GROUP BY 1, 2, 3
"""


def cross_site_dispatch(spark: SparkSession, source: Source) -> DataFrame:
    """Dispatch lines picked from zones of another warehouse than the responsible employee's.

    Notes repeated in the feed count once.  One row per (employee's warehouse,
    zone's warehouse) pair that differ: notes, lines and units.

    Columns: staff_warehouse_id, zone_warehouse_id, notes, lines, units.
    """
    t = tables_from(spark, source)
    notes = t["dispatch_note"].select("dispatch_id", "resp_employee_id").distinct()
    staff = t["employee"].select(
        F.col("employee_id").alias("resp_employee_id"), F.col("warehouse_id").alias("staff_warehouse_id")
    )
    zones = t["physical_zone"].select(
        "physical_zone_id", F.col("warehouse_id").alias("zone_warehouse_id")
    )
    lines = (
        spread(t["dispatch_line"], "dispatch_id")
        .join(zones, "physical_zone_id")
        .groupBy("dispatch_id", "zone_warehouse_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return (
        lines.join(notes.join(staff, "resp_employee_id"), "dispatch_id")
        .where(F.col("staff_warehouse_id") != F.col("zone_warehouse_id"))
        .groupBy("staff_warehouse_id", "zone_warehouse_id")
        .agg(
            F.countDistinct("dispatch_id").alias("notes"),
            F.sum("lines").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )


CROSS_SITE_DISPATCH_SQL = """
WITH n AS (SELECT DISTINCT dispatch_id, resp_employee_id FROM dispatch_note)
SELECT e.warehouse_id AS staff_warehouse_id, z.warehouse_id AS zone_warehouse_id,
       COUNT(DISTINCT l.dispatch_id) AS notes, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units
FROM dispatch_line l JOIN physical_zone z ON z.physical_zone_id = l.physical_zone_id
JOIN n ON n.dispatch_id = l.dispatch_id JOIN employee e ON e.employee_id = n.resp_employee_id
WHERE e.warehouse_id <> z.warehouse_id
GROUP BY 1, 2
"""
