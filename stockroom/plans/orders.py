"""The order feed: current versions of orders and the reports built on them.

The order table is a feed: an order can arrive again later with a new status,
and rows can repeat exactly.  :func:`current_orders` keeps the latest received
version of each order; reports that describe the business as it stands use it,
while the classic staff reports count rows as received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import as_date, days_between, month_start, strip_space
from stockroom.operators.relational import latest_version, split_self_join, spread
from stockroom.session import work_dir
from stockroom.sources.merged import MergedTable
from stockroom.sources.schema import SPECS
from stockroom.sources.tables import Source, tables_from

CANCELLED = "Cancelada"
PENDING = "Pendente"


def current_orders(sales_order: DataFrame, *values: str | Column) -> DataFrame:
    """Latest received version (greatest ``loaded_at``) of each order id.

    Name the ``values`` a report needs, so that only those are read and shuffled.
    """
    return latest_version(sales_order, "order_id", "loaded_at", values)


def not_cancelled(status: str | Column = "status") -> Column:
    """Status is anything but exactly 'Cancelada'; a null status counts as not cancelled."""
    c = F.col(status) if isinstance(status, str) else status
    return ~c.eqNullSafe(F.lit(CANCELLED))


def seller_sites(employee: DataFrame) -> DataFrame:
    """Salesperson id to the warehouse the salesperson works at."""
    return employee.select(F.col("employee_id").alias("salesperson_id"), "warehouse_id")


def current_orders_table(spark: SparkSession, target: str) -> MergedTable:
    """The stored table of current orders under a target folder."""
    return MergedTable(spark, target, SPECS["sales_order"].schema, "order_id", "loaded_at")


def current_order_status(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Merge the order feed into the stored current-orders table and return that table."""
    table = current_orders_table(spark, target or work_dir(spark, "current-orders"))
    table.merge(tables_from(spark, source)["sales_order"])
    return table.read()


# Latest version of each order, as SQL over the raw feed; reused by other checks.
CURRENT_ORDERS_CTE = """cur AS (
  SELECT DISTINCT o.* FROM sales_order o
  JOIN (SELECT order_id, MAX(loaded_at) AS m FROM sales_order GROUP BY order_id) x
    ON x.order_id = o.order_id AND o.loaded_at = x.m)"""

CURRENT_ORDER_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, registration_date, customer_id, salesperson_id, status, loaded_at FROM cur
"""


def dated_orders(t, *values: str | Column) -> DataFrame:
    """Current orders that have a registration date, with the named values."""
    dated = current_orders(t["sales_order"], "registration_date", *values)
    return dated.where(F.col("registration_date").isNotNull())


def monthly_product_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Units and distinct orders per product and calendar month, from current orders."""
    t = tables_from(spark, source)
    orders = dated_orders(t).select(
        "order_id", month_start("registration_date").alias("month_start")
    )
    return (
        spread(t["order_line"].select("order_id", "product_ref", "quantity"), "order_id")
        .join(orders, "order_id")
        .groupBy("product_ref", "month_start")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


MONTHLY_PRODUCT_VOLUME_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT l.product_ref, CAST(date_trunc('month', o.registration_date) AS DATE) AS month_start,
       CAST(SUM(l.quantity) AS BIGINT) AS units, COUNT(DISTINCT o.order_id) AS orders
FROM cur o JOIN order_line l ON l.order_id = o.order_id
WHERE o.registration_date IS NOT NULL
GROUP BY 1, 2
"""


def order_values(t) -> DataFrame:
    """Per order id: units and revenue at current prices of its lines as given."""
    prices = t["product"].select("product_ref", "current_sell_price")
    return (
        t["order_line"]
        .select("order_id", "product_ref", "quantity")
        .join(prices, "product_ref", "left")
        .groupBy("order_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("current_sell_price")).alias("revenue"),
        )
    )


def warehouse_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Orders, units and revenue per warehouse, month and status, through the salesperson.

    Lines are reduced to one row per order before they meet the orders.
    """
    t = tables_from(spark, source)
    orders = dated_orders(t, "salesperson_id", "status").join(seller_sites(t["employee"]), "salesperson_id").select(
        "order_id", "warehouse_id", month_start("registration_date").alias("month_start"), "status"
    )
    return (
        orders.join(order_values(t), "order_id", "left")
        .groupBy("warehouse_id", "month_start", "status")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )


WAREHOUSE_MONTHLY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT c.order_id, e.warehouse_id, CAST(date_trunc('month', c.registration_date) AS DATE) AS month_start, c.status
      FROM cur c JOIN employee e ON e.employee_id = c.salesperson_id
      WHERE c.registration_date IS NOT NULL),
v AS (SELECT l.order_id, SUM(l.quantity) AS units, SUM(l.quantity * p.current_sell_price) AS revenue
      FROM order_line l LEFT JOIN product p ON p.product_ref = l.product_ref GROUP BY l.order_id)
SELECT o.warehouse_id, o.month_start, o.status, COUNT(DISTINCT o.order_id) AS orders,
       CAST(COALESCE(SUM(v.units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(v.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM o LEFT JOIN v ON v.order_id = o.order_id
GROUP BY 1, 2, 3
"""


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Pending, processed, cancelled and irregular orders per warehouse and year."""
    t = tables_from(spark, source)
    norm = F.lower(strip_space("status"))
    flags = [norm.eqNullSafe(state).alias(state) for state in ("pendente", "processada", "cancelada")]
    orders = dated_orders(t, "salesperson_id", *flags).join(seller_sites(t["employee"]), "salesperson_id")
    counts = orders.groupBy("warehouse_id", F.year("registration_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("pendente"), 1)).alias("pending"),
        F.count(F.when(F.col("processada"), 1)).alias("processed"),
        F.count(F.when(F.col("cancelada"), 1)).alias("cancelled"),
    )
    return counts.select(
        "warehouse_id",
        F.col("year").cast("int").alias("year"),
        "total",
        "pending",
        "processed",
        "cancelled",
        (F.col("total") - F.col("pending") - F.col("processed") - F.col("cancelled")).alias(
            "irregular"
        ),
        (F.col("cancelled") / F.col("total")).cast("double").alias("cancelled_share"),
    )


ORDER_STATUS_MIX_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT e.warehouse_id, CAST(year(c.registration_date) AS INTEGER) AS year,
             lower(trim(c.status, ' ' || chr(9) || chr(10) || chr(13))) AS s
      FROM cur c JOIN employee e ON e.employee_id = c.salesperson_id
      WHERE c.registration_date IS NOT NULL)
SELECT warehouse_id, year, COUNT(*) AS total,
       COUNT(CASE WHEN s = 'pendente' THEN 1 END) AS pending,
       COUNT(CASE WHEN s = 'processada' THEN 1 END) AS processed,
       COUNT(CASE WHEN s = 'cancelada' THEN 1 END) AS cancelled,
       COUNT(*) - COUNT(CASE WHEN s IN ('pendente', 'processada', 'cancelada') THEN 1 END) AS irregular,
       CAST(COUNT(CASE WHEN s = 'cancelada' THEN 1 END) AS DOUBLE) / COUNT(*) AS cancelled_share
FROM o GROUP BY 1, 2
"""


def salesperson_monthly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Orders per salesperson and month, with the running total within each year.

    The running total is a window per (salesperson, year): at most twelve rows.
    """
    t = tables_from(spark, source)
    monthly = (
        dated_orders(t, "salesperson_id")
        .groupBy("salesperson_id", month_start("registration_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    ytd = (
        Window.partitionBy("salesperson_id", F.year("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "salesperson_id", "month_start", "orders", F.sum("orders").over(ytd).alias("year_to_date")
    )


SALESPERSON_MONTHLY_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT salesperson_id, CAST(date_trunc('month', registration_date) AS DATE) AS month_start,
             COUNT(DISTINCT order_id) AS orders
      FROM cur WHERE registration_date IS NOT NULL GROUP BY 1, 2)
SELECT salesperson_id, month_start, orders,
       CAST(SUM(orders) OVER (PARTITION BY salesperson_id, year(month_start) ORDER BY month_start
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS year_to_date
FROM m
"""


def customer_order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Orders, active span and repeat buying per customer, over non-cancelled current orders."""
    t = tables_from(spark, source)
    return (
        dated_orders(t, "customer_id", "salesperson_id", not_cancelled().alias("live"))
        .where("live")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("registration_date").alias("first_date"),
            F.max("registration_date").alias("last_date"),
            F.countDistinct("salesperson_id").alias("salespeople"),
        )
        .select(
            "customer_id",
            "orders",
            "first_date",
            "last_date",
            days_between("first_date", "last_date").alias("active_days"),
            "salespeople",
            (F.col("orders") >= 2).alias("repeat"),
        )
    )


CUSTOMER_ORDER_FREQUENCY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, MIN(registration_date) AS first_date,
       MAX(registration_date) AS last_date,
       CAST(MAX(registration_date) - MIN(registration_date) AS INTEGER) AS active_days,
       COUNT(DISTINCT salesperson_id) AS salespeople, COUNT(DISTINCT order_id) >= 2 AS repeat
FROM cur
WHERE registration_date IS NOT NULL AND (status IS NULL OR status <> 'Cancelada')
GROUP BY customer_id
"""


def margin_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Units, revenue and margin per product over lines of non-cancelled current orders."""
    t = tables_from(spark, source)
    live = current_orders(t["sales_order"], not_cancelled().alias("live")).where("live").select("order_id")
    units = (
        t["order_line"]
        .join(live, "order_id", "left_semi")
        .groupBy("product_ref")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    return units.join(t["product"], "product_ref").select(
        "product_ref",
        "units",
        (F.col("units") * F.col("current_sell_price")).cast("decimal(38,2)").alias("revenue"),
        (F.col("units") * (F.col("current_sell_price") - F.col("purchase_price")))
        .cast("decimal(38,2)")
        .alias("margin"),
    )


MARGIN_BY_PRODUCT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
u AS (SELECT l.product_ref, SUM(l.quantity) AS units FROM order_line l
      WHERE l.order_id IN (SELECT order_id FROM cur WHERE status IS NULL OR status <> 'Cancelada')
      GROUP BY l.product_ref)
SELECT u.product_ref, CAST(u.units AS BIGINT) AS units,
       CAST(u.units * p.current_sell_price AS DECIMAL(38,2)) AS revenue,
       CAST(u.units * (p.current_sell_price - p.purchase_price) AS DECIMAL(38,2)) AS margin
FROM u JOIN product p ON p.product_ref = u.product_ref
"""


def with_period_price(sales: DataFrame, price_history: DataFrame, last_day: Column, bucket_days: int = 366) -> DataFrame:
    """Add to daily ``sales`` the ``price`` in force that day, null if none was.

    ``sales`` has one row per (product_ref, day), with ``units`` and ``lines``.
    Periods cover start to end inclusive (open end: forever); among covering
    periods the latest start wins, then the larger history id.  Periods are
    spread over fixed-width day buckets, up to ``last_day``, so that the join is
    by (product, bucket) and a day never meets every period of its product.
    """

    def bucket(c: Column) -> Column:
        return F.floor(F.unix_date(c) / bucket_days)

    upper = F.greatest(F.least(F.coalesce("end_date", last_day), last_day), F.col("start_date"))
    periods = price_history.where("end_date IS NULL OR end_date >= start_date").select(
        F.col("product_ref").alias("priced_ref"),
        "history_id",
        "sell_price",
        "start_date",
        "end_date",
        F.explode(F.sequence(bucket(F.col("start_date")), bucket(upper))).alias("bucket"),
    )
    covers = (
        (F.col("product_ref") == F.col("priced_ref"))
        & (bucket(F.col("day")) == F.col("bucket"))
        & (F.col("start_date") <= F.col("day"))
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("day")))
    )
    return (
        sales.join(periods, covers, "left")
        .groupBy("product_ref", "day", "units", "lines")
        .agg(F.max_by("sell_price", F.struct("start_date", "history_id")).alias("price"))
    )


def revenue_at_period_price(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue of order lines priced by the price period in force on the order date.

    Lines are summed per product and day first; only those sums are priced.
    """
    t = tables_from(spark, source)
    orders = dated_orders(t, not_cancelled().alias("live")).where("live").select("order_id", F.col("registration_date").alias("day"))
    sales = (
        t["order_line"]
        .join(orders, "order_id")
        .groupBy("product_ref", "day")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    last_day = t["sales_order"].agg(F.max("registration_date")).scalar()
    priced = F.col("price").isNotNull()
    return (
        with_period_price(sales, t["price_history"], last_day)
        .groupBy(month_start("day").alias("month_start"))
        .agg(
            F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
            F.sum(F.when(priced, F.col("lines")).otherwise(0)).alias("priced_lines"),
            F.sum(F.when(priced, 0).otherwise(F.col("lines"))).alias("unpriced_lines"),
        )
    )


REVENUE_AT_PERIOD_PRICE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
li AS (SELECT l.product_ref, l.quantity, c.registration_date AS d
       FROM cur c JOIN order_line l ON l.order_id = c.order_id
       WHERE c.registration_date IS NOT NULL AND (c.status IS NULL OR c.status <> 'Cancelada')),
pr AS (SELECT product_ref, d, sell_price FROM (
         SELECT k.product_ref, k.d, h.sell_price,
                ROW_NUMBER() OVER (PARTITION BY k.product_ref, k.d
                                   ORDER BY h.start_date DESC, h.history_id DESC) AS rn
         FROM (SELECT DISTINCT product_ref, d FROM li) k
         JOIN price_history h ON h.product_ref = k.product_ref AND h.start_date <= k.d
          AND (h.end_date IS NULL OR h.end_date >= k.d)) WHERE rn = 1)
SELECT CAST(date_trunc('month', li.d) AS DATE) AS month_start,
       CAST(SUM(li.quantity * pr.sell_price) AS DECIMAL(38,2)) AS revenue,
       COUNT(pr.sell_price) AS priced_lines, COUNT(*) - COUNT(pr.sell_price) AS unpriced_lines
FROM li LEFT JOIN pr ON pr.product_ref = li.product_ref AND pr.d = li.d
GROUP BY 1
"""


def product_pair_baskets(
    spark: SparkSession, source: Source, min_orders: int = 50, split_items: int = 2000
) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift.

    A pair can only reach ``min_orders`` if each product does on its own, so
    baskets are first cut down to those frequent products (an exact pruning);
    pairs are then formed inside each basket.  A basket with more than
    ``split_items`` frequent products is split over several join keys (see
    :func:`split_self_join`), so one very large order does not land in one task.
    """
    t = tables_from(spark, source)
    baskets = t["order_line"].select("order_id", "product_ref").distinct()
    n_baskets = baskets.agg(F.countDistinct("order_id")).scalar()
    per_product = baskets.groupBy("product_ref").agg(F.count(F.lit(1)).alias("orders_x"))
    frequent = per_product.where(F.col("orders_x") >= min_orders)
    kept = baskets.join(frequent.select("product_ref"), "product_ref", "left_semi")
    pairs = (
        split_self_join(
            kept, ["order_id"], {"product_ref": "product_a"}, {"product_ref": "product_b"}, split_items
        )
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_orders)
    )
    fa = frequent.select(F.col("product_ref").alias("product_a"), F.col("orders_x").alias("oa"))
    fb = frequent.select(F.col("product_ref").alias("product_b"), F.col("orders_x").alias("ob"))
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            (F.col("together") / n_baskets).cast("double").alias("support"),
            (F.col("together") * n_baskets / (F.col("oa") * F.col("ob"))).cast("double").alias("lift"),
        )
    )


def product_pair_baskets_sql(min_orders: int = 50) -> str:
    return f"""
WITH b AS (SELECT DISTINCT order_id, product_ref FROM order_line),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_ref, COUNT(*) AS k FROM b GROUP BY product_ref),
p AS (SELECT x.product_ref AS product_a, y.product_ref AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_ref < y.product_ref
      GROUP BY 1, 2 HAVING COUNT(*) >= {min_orders})
SELECT p.product_a, p.product_b, p.together, CAST(p.together AS DOUBLE) / n.n AS support,
       CAST(p.together AS DOUBLE) * n.n / (ca.k * cb.k) AS lift
FROM p, n, c ca, c cb WHERE ca.product_ref = p.product_a AND cb.product_ref = p.product_b
"""


PRODUCT_PAIR_BASKETS_SQL = product_pair_baskets_sql()


def approx_customers_per_warehouse(
    spark: SparkSession, source: Source, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct customers per warehouse and year, through the salesperson.

    Order rows are first reduced per (salesperson, year) to a row count and a
    mergeable HyperLogLog sketch of customer ids; only those small rows meet
    the staff table, and the sketches are unioned per warehouse.  With
    ``lg_config_k`` 14 the relative standard error is under 1%, well within 5%.
    """
    t = tables_from(spark, source)
    per_seller = (
        t["sales_order"]
        .where(F.col("registration_date").isNotNull())
        .groupBy("salesperson_id", F.year("registration_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"),
        )
    )
    return (
        per_seller.join(seller_sites(t["employee"]), "salesperson_id")
        .groupBy("warehouse_id", "year")
        .agg(
            F.sum("rows").alias("orders_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(
                "customers_estimate"
            ),
        )
    )


def sample_order_lines(
    spark: SparkSession, source: Source, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Reproducible sample of order lines: each row is kept with probability ``fraction``.

    A hash of the seed and the row's place in its file decides, so the sample does
    not depend on how Spark splits the files.  Rows of a DataFrame are told apart
    by their values and, among copies, by a number.
    """
    lines = tables_from(spark, source)["order_line"]
    names = ["order_id", "product_ref", "quantity"]
    if isinstance(source, str):
        place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    else:
        lines = lines.withColumn("copy", F.row_number().over(Window.partitionBy(*names).orderBy(F.lit(0))))
        place = [*map(F.col, names), F.col("copy")]
    drawn = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))
    return lines.where(drawn).select(*names)


AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365))


def _age_bucket(age: Column) -> Column:
    expr = None
    for name, lo, hi in AGE_BUCKETS:
        cond = age.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(age > 365, ">365")


def pending_backlog_age(
    spark: SparkSession, source: Source, as_of: str | dt.date = "2021-01-01"
) -> DataFrame:
    """Pending current orders per warehouse by age bucket at ``as_of``."""
    t = tables_from(spark, source)
    day = F.lit(as_of_date(as_of))
    orders = (
        dated_orders(t, "salesperson_id", (F.col("status") == PENDING).alias("pending"))
        .where(F.col("pending") & (F.col("registration_date") <= day))
        .join(seller_sites(t["employee"]), "salesperson_id")
        .withColumn("bucket", _age_bucket(days_between("registration_date", day)))
    )
    return orders.groupBy("warehouse_id", "bucket").agg(
        F.count(F.lit(1)).alias("orders"), F.min("registration_date").alias("oldest_date")
    )


def as_of_date(value) -> dt.date:
    return as_date(value)


def pending_backlog_age_sql(as_of: str = "2021-01-01") -> str:
    return f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT e.warehouse_id, c.registration_date, DATE '{as_of}' - c.registration_date AS age
      FROM cur c JOIN employee e ON e.employee_id = c.salesperson_id
      WHERE c.status = 'Pendente' AND c.registration_date <= DATE '{as_of}')
SELECT warehouse_id,
       CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
            WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age BETWEEN 91 AND 365 THEN '91-365'
            ELSE '>365' END AS bucket,
       COUNT(*) AS orders, MIN(registration_date) AS oldest_date
FROM o GROUP BY 1, 2
"""


PENDING_BACKLOG_AGE_SQL = pending_backlog_age_sql()


def unshipped_orders(
    spark: SparkSession, source: Source, as_of: str | dt.date = "2021-01-01"
) -> DataFrame:
    """Open current orders with no dispatch note, with their age in days at ``as_of``."""
    t = tables_from(spark, source)
    day = F.lit(as_of_date(as_of))
    return (
        dated_orders(t, "salesperson_id", "status")
        .where(not_cancelled() & (F.col("registration_date") <= day))
        .join(t["dispatch_note"].select("order_id"), "order_id", "left_anti")
        .select(
            "order_id",
            "salesperson_id",
            "status",
            "registration_date",
            days_between("registration_date", day).alias("age_days"),
        )
    )


def unshipped_orders_sql(as_of: str = "2021-01-01") -> str:
    return f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, salesperson_id, status, registration_date,
       CAST(DATE '{as_of}' - registration_date AS INTEGER) AS age_days
FROM cur
WHERE (status IS NULL OR status <> 'Cancelada') AND registration_date <= DATE '{as_of}'
  AND order_id NOT IN (SELECT order_id FROM dispatch_note)
"""


UNSHIPPED_ORDERS_SQL = unshipped_orders_sql()


def late_arrivals(spark: SparkSession, source: Source, late_days: int = 7) -> DataFrame:
    """How late order rows arrive after their registration date, per arrival month.

    Since the registration date is taken at midnight, the whole days elapsed
    (rounded down) equal the calendar days between the two dates.
    """
    t = tables_from(spark, source)
    rows = t["sales_order"].where(F.col("registration_date").isNotNull()).select(
        month_start("loaded_at").alias("arrival_month"),
        days_between("registration_date", F.to_date("loaded_at")).alias("delay"),
    )
    return rows.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def late_arrivals_sql(late_days: int = 7) -> str:
    return f"""
WITH r AS (SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month,
                  CAST(floor(epoch(loaded_at - CAST(registration_date AS TIMESTAMP)) / 86400) AS BIGINT) AS delay
           FROM sales_order WHERE registration_date IS NOT NULL)
SELECT arrival_month, COUNT(*) AS row_count, COUNT(CASE WHEN delay > {late_days} THEN 1 END) AS late_rows,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1
"""


LATE_ARRIVALS_SQL = late_arrivals_sql()
