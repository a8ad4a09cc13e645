"""How orders developed: status changes, waiting times, and what past reports could know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import as_date, days_between, month_start, strip_space
from stockroom.plans.orders import CANCELLED, CURRENT_ORDERS_CTE, current_orders, not_cancelled, seller_sites
from stockroom.sources.tables import Source, tables_from


def order_status_histories(spark: SparkSession, source: Source) -> DataFrame:
    """The stages of every order that changed its status, and whether it was reopened after a cancellation.

    Statuses are compared in lower case without white space around them; null is a
    status of its own.  Versions in a row with one status are one stage, so
    repeated rows make no difference.
    """
    versions = tables_from(spark, source)["sales_order"].select(
        "order_id", "loaded_at", F.lower(strip_space("status")).alias("status")
    )
    received = Window.partitionBy("order_id").orderBy("loaded_at")
    before = F.lag(F.struct("status")).over(received)
    stages = versions.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))
    )
    stage = F.sort_array(F.collect_list(F.struct("loaded_at", "status")))
    cancelled = F.min(F.when(F.col("status") == CANCELLED.lower(), F.col("loaded_at")))
    active = F.max(F.when(F.col("status").isin("pendente", "processada"), F.col("loaded_at")))
    return (
        stages.groupBy("order_id")
        .agg(stage.alias("stages"), F.coalesce(active > cancelled, F.lit(False)).alias("reopened"))
        .where(F.size("stages") > 1)
        .select(
            "order_id",
            F.col("stages.status").alias("path"),
            F.col("stages")[1]["loaded_at"].alias("first_change"),
            F.element_at("stages", -1)["loaded_at"].alias("last_change"),
            "reopened",
        )
    )


ORDER_STATUS_HISTORIES_SQL = r"""
WITH v AS (SELECT DISTINCT order_id, loaded_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM sales_order),
l AS (SELECT *, lag(s) OVER w AS p, row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)),
c AS (SELECT order_id, loaded_at, s FROM l WHERE n = 1 OR s IS DISTINCT FROM p)
SELECT order_id, list(s ORDER BY loaded_at) AS path, list(loaded_at ORDER BY loaded_at)[2] AS first_change,
       MAX(loaded_at) AS last_change,
       COALESCE(MAX(loaded_at) FILTER (s IN ('pendente', 'processada')) > MIN(loaded_at) FILTER (s = 'cancelada'), FALSE)
FROM c GROUP BY order_id HAVING COUNT(*) > 1
"""


def time_to_dispatch_curve(
    spark: SparkSession, source: Source, as_of: str | dt.date = dt.date(2021, 1, 1)
) -> DataFrame:
    """Share of orders still waiting after each number of days, per warehouse (Kaplan-Meier estimate).

    An order that is still open on ``as_of`` counts as waiting for as long as it
    has been open, and then leaves the estimate without lowering it.  Cancelled
    orders, and orders whose dispatch notes all lack a date, are left out.
    """
    t = tables_from(spark, source)
    today = F.lit(as_date(as_of))
    orders = current_orders(
        t["sales_order"], "registration_date", "salesperson_id", not_cancelled().alias("wanted")
    ).where(F.col("wanted") & (F.col("registration_date") <= today))
    notes = t["dispatch_note"].groupBy("order_id").agg(
        F.min("creation_date").alias("sent"), F.lit(True).alias("noted")
    )
    sent = F.col("sent") <= today
    waits = (
        orders.join(seller_sites(t["employee"]), "salesperson_id")
        .join(notes, "order_id", "left")
        .where("noted IS NULL OR sent IS NOT NULL")
        .select(
            "warehouse_id",
            F.greatest(F.lit(0), days_between("registration_date", F.when(sent, F.col("sent")).otherwise(today))).alias("days"),
            F.coalesce(sent, F.lit(False)).alias("done"),
        )
    )
    per_day = waits.groupBy("warehouse_id", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count(F.when(F.col("done"), 1)).alias("dispatched")
    )
    # A window holds one row for each number of days at one warehouse.
    later = Window.partitionBy("warehouse_id").orderBy(F.desc("days"))
    upto = Window.partitionBy("warehouse_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("waiting", F.sum("ended").over(later))
        .withColumn("waiting_share", F.product(1 - F.col("dispatched") / F.col("waiting")).over(upto))
        .where("dispatched > 0")
        .select("warehouse_id", "days", "waiting", "dispatched", "waiting_share")
    )


TIME_TO_DISPATCH_CURVE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
n AS (SELECT order_id, MIN(creation_date) AS sent FROM dispatch_note GROUP BY order_id),
w AS (SELECT e.warehouse_id, COALESCE(n.sent <= DATE '2021-01-01', FALSE) AS done,
             GREATEST(0, CASE WHEN n.sent <= DATE '2021-01-01' THEN n.sent ELSE DATE '2021-01-01' END - c.registration_date) AS days
      FROM cur c JOIN employee e ON e.employee_id = c.salesperson_id LEFT JOIN n ON n.order_id = c.order_id
      WHERE c.status IS DISTINCT FROM 'Cancelada' AND c.registration_date <= DATE '2021-01-01'
        AND (n.order_id IS NULL OR n.sent IS NOT NULL)),
d AS (SELECT warehouse_id, days, COUNT(*) FILTER (done) AS dispatched FROM w GROUP BY ALL HAVING COUNT(*) FILTER (done) > 0),
a AS (SELECT d.*, (SELECT COUNT(*) FROM w WHERE w.warehouse_id = d.warehouse_id AND w.days >= d.days) AS waiting FROM d)
SELECT warehouse_id, days, waiting, dispatched,
       product(1 - dispatched / waiting) OVER (PARTITION BY warehouse_id ORDER BY days) AS waiting_share FROM a
"""


def sales_report_revisions(spark: SparkSession, source: Source, months_after: int = 6) -> DataFrame:
    """Orders and units of every month as known at its end and up to ``months_after`` months later.

    A version of an order holds from its arrival to that of the next one, so
    each version counts in the reports whose dates lie between the two.
    """
    t = tables_from(spark, source)
    received = Window.partitionBy("order_id").orderBy("loaded_at")
    versions = t["sales_order"].select(
        "order_id",
        "loaded_at",
        F.lead("loaded_at").over(received).alias("replaced_at"),
        month_start("registration_date").alias("month_start"),
        not_cancelled().alias("wanted"),
    )
    report = F.add_months("month_start", F.col("lag_months") + 1).cast("timestamp_ntz")
    known = (
        versions.where("wanted AND month_start IS NOT NULL")
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(months_after))))
        .where((F.col("loaded_at") < report) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= report)))
    )
    units = t["order_line"].groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return (
        known.join(units, "order_id", "left")
        .groupBy("month_start", "lag_months")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


SALES_REPORT_REVISIONS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', registration_date) AS DATE) AS month_start
           FROM sales_order WHERE registration_date IS NOT NULL),
r AS (SELECT month_start, CAST(i AS INTEGER) AS lag_months,
             CAST(month_start + to_months(CAST(i + 1 AS INTEGER)) AS TIMESTAMP) AS at FROM m, range(7) g(i)),
k AS (SELECT r.month_start, r.lag_months, o.order_id,
             arg_max(struct_pack(s := o.status, d := o.registration_date), o.loaded_at) AS v
      FROM r JOIN sales_order o ON o.loaded_at < r.at GROUP BY ALL),
u AS (SELECT order_id, SUM(quantity) AS units FROM order_line GROUP BY order_id)
SELECT k.month_start, k.lag_months, COUNT(*) AS orders, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units
FROM k LEFT JOIN u ON u.order_id = k.order_id
WHERE v.s IS DISTINCT FROM 'Cancelada' AND date_trunc('month', v.d) = k.month_start GROUP BY ALL
"""
