"""Sales reports on staff and orders as received.

These reports count order rows as they arrive (repeated and later versions
included) and attribute an order to a warehouse through its salesperson,
since an order carries no warehouse of its own.  Order facts are counted per
salesperson first; only those small per-person totals meet the staff tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import as_date, in_year
from stockroom.operators.relational import (
    correlated_count,
    group_counts,
    non_supervisors,
    scalar_or,
    supervisor_ids,
)
from stockroom.plans.inventory import main_warehouse
from stockroom.sources.tables import Source, tables_from


def orders_per_seller(sales_order: DataFrame) -> DataFrame:
    """Order rows per salesperson id, as ``employee_id`` and ``total_orders``."""
    return group_counts(sales_order, "salesperson_id", "total_orders").withColumnRenamed(
        "salesperson_id", "employee_id"
    )


def orders_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Order rows of every employee, 0 for employees who sold nothing."""
    t = tables_from(spark, source)
    return correlated_count(
        t["employee"].select("employee_id"), t["sales_order"], "employee_id", "salesperson_id",
        "total_orders",
    )


ORDERS_PER_EMPLOYEE_SQL = """
SELECT e.employee_id, COUNT(o.order_id) AS total_orders
FROM employee e LEFT JOIN sales_order o ON o.salesperson_id = e.employee_id
GROUP BY e.employee_id
"""


def backlog_above_benchmark(
    spark: SparkSession,
    source: Source,
    zone: str = "Porto",
    start: str | dt.date = "2018-03-01",
    end: str | dt.date = "2018-10-15",
    status: str = "Pendente",
) -> DataFrame:
    """Warehouse names with more orders of ``status`` in a period than any warehouse of an area.

    The benchmark is the largest count of one warehouse id in area ``zone``
    (0 if none); candidates are counted per warehouse name.
    """
    t = tables_from(spark, source)
    per_seller = group_counts(
        t["sales_order"].where(
            (F.col("status") == F.lit(status))
            & F.col("registration_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
        ),
        "salesperson_id",
        "n",
    )
    staff = t["employee"].select(F.col("employee_id").alias("salesperson_id"), "warehouse_id")
    sites = t["warehouse"].select("warehouse_id", "name", "id_geo_zone")
    per_site = (
        per_seller.join(staff, "salesperson_id")
        .join(sites, "warehouse_id")
        .groupBy("warehouse_id", "name", "id_geo_zone")
        .agg(F.sum("n").alias("n"))
    )
    area = t["geo_zone"].where(F.col("designation") == F.lit(zone)).select("id_geo_zone")
    benchmark = scalar_or(per_site.join(area, "id_geo_zone", "left_semi"), F.max("n"), 0)
    return (
        per_site.groupBy("name")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > benchmark)
        .select(F.col("name").alias("warehouse_name"))
    )


def backlog_above_benchmark_sql(
    zone="Porto", start="2018-03-01", end="2018-10-15", status="Pendente"
) -> str:
    return f"""
WITH q AS (
  SELECT w.warehouse_id, w.name, w.id_geo_zone FROM sales_order o
  JOIN employee e ON e.employee_id = o.salesperson_id
  JOIN warehouse w ON w.warehouse_id = e.warehouse_id
  WHERE o.status = '{status}' AND o.registration_date BETWEEN DATE '{start}' AND DATE '{end}'),
b AS (SELECT COALESCE(MAX(n), 0) AS best FROM (
        SELECT warehouse_id, COUNT(*) AS n FROM q
        WHERE id_geo_zone IN (SELECT id_geo_zone FROM geo_zone WHERE designation = '{zone}')
        GROUP BY warehouse_id))
SELECT name AS warehouse_name FROM q GROUP BY name HAVING COUNT(*) > (SELECT best FROM b)
"""


BACKLOG_ABOVE_BENCHMARK_SQL = backlog_above_benchmark_sql()


def big_sellers_without_product(
    spark: SparkSession,
    source: Source,
    year: int = 2015,
    min_order_value: Decimal = Decimal("1000"),
    product: str = "Produto espetacular.",
) -> DataFrame:
    """Employees with an order worth more than ``min_order_value`` in ``year`` who never sold ``product``.

    Order value is quantity times current sell price over the order's lines;
    each order row of the year contributes its lines again, so repeated rows
    add.  Line values are summed per order once, before meeting the order rows.
    """
    t = tables_from(spark, source)
    prices = t["product"].select("product_ref", "current_sell_price")
    in_period = t["sales_order"].where(in_year("registration_date", year))
    line_value = (
        t["order_line"]
        .join(in_period.select("order_id"), "order_id", "left_semi")
        .join(prices, "product_ref")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("current_sell_price")).alias("value"))
    )
    order_rows = in_period.groupBy("order_id", "salesperson_id").agg(F.count(F.lit(1)).alias("copies"))
    high = (
        order_rows.join(line_value, "order_id")
        .where(F.col("value") * F.col("copies") > F.lit(Decimal(min_order_value)))
        .select(F.col("salesperson_id").alias("employee_id"))
        .distinct()
    )
    named = t["product"].where(F.col("name") == F.lit(product)).select("product_ref")
    orders_with = t["order_line"].join(named, "product_ref", "left_semi").select("order_id")
    excluded = (
        t["sales_order"]
        .join(orders_with, "order_id", "left_semi")
        .select(F.col("salesperson_id").alias("employee_id"))
        .distinct()
    )
    zones = t["geo_zone"].select("id_geo_zone", F.col("designation").alias("zone_name"))
    return (
        t["employee"]
        .join(high, "employee_id", "left_semi")
        .join(excluded, "employee_id", "left_anti")
        .join(zones, "id_geo_zone")
        .select(
            F.col("employee_id").alias("employee_number"),
            F.col("name").alias("employee_name"),
            "zone_name",
        )
    )


def big_sellers_without_product_sql(
    year=2015, min_order_value="1000", product="Produto espetacular."
) -> str:
    return f"""
WITH v AS (
  SELECT o.order_id, o.salesperson_id, SUM(l.quantity * p.current_sell_price) AS val
  FROM sales_order o JOIN order_line l ON l.order_id = o.order_id
  JOIN product p ON p.product_ref = l.product_ref
  WHERE o.registration_date >= DATE '{year}-01-01' AND o.registration_date < DATE '{year + 1}-01-01'
  GROUP BY o.order_id, o.salesperson_id),
hi AS (SELECT DISTINCT salesperson_id FROM v WHERE val > {min_order_value}),
ex AS (SELECT DISTINCT o.salesperson_id FROM sales_order o
       JOIN order_line l ON l.order_id = o.order_id JOIN product p ON p.product_ref = l.product_ref
       WHERE p.name = '{product}')
SELECT e.employee_id AS employee_number, e.name AS employee_name, g.designation AS zone_name
FROM employee e JOIN geo_zone g ON g.id_geo_zone = e.id_geo_zone
WHERE e.employee_id IN (SELECT salesperson_id FROM hi)
  AND e.employee_id NOT IN (SELECT salesperson_id FROM ex)
"""


BIG_SELLERS_WITHOUT_PRODUCT_SQL = big_sellers_without_product_sql()


def staff_outselling_supervisors(
    spark: SparkSession,
    source: Source,
    salary_min: Decimal = Decimal("1000"),
    salary_max: Decimal = Decimal("3000"),
    salary_of: str = "subordinate",
) -> DataFrame:
    """Non-supervisors with more orders than any supervisor selected by salary.

    With ``salary_of='subordinate'`` a supervisor is selected when one of the
    people reporting to them earns within the range; with ``'supervisor'``
    the supervisor's own salary must be in range.
    """
    if salary_of not in ("subordinate", "supervisor"):
        raise ValueError("salary_of must be 'subordinate' or 'supervisor'")
    t = tables_from(spark, source)
    emp = t["employee"]
    in_range = F.col("monthly_salary").between(
        F.lit(Decimal(salary_min)), F.lit(Decimal(salary_max))
    )
    if salary_of == "subordinate":
        selected = (
            emp.where(F.col("supervisor_id").isNotNull() & in_range)
            .select(F.col("supervisor_id").alias("employee_id"))
            .distinct()
        )
    else:
        selected = emp.where(in_range).join(supervisor_ids(emp), "employee_id", "left_semi").select(
            "employee_id"
        ).distinct()
    counts = orders_per_seller(t["sales_order"])
    benchmark = scalar_or(selected.join(counts, "employee_id"), F.max("total_orders"), 0)
    return (
        non_supervisors(emp)
        .join(counts, "employee_id", "left")
        .where(F.coalesce("total_orders", F.lit(0)) > benchmark)
        .select("name")
    )


def staff_outselling_supervisors_sql(salary_min=1000, salary_max=3000, salary_of="subordinate"):
    if salary_of == "subordinate":
        sel = f"""SELECT DISTINCT supervisor_id AS id FROM employee
                  WHERE supervisor_id IS NOT NULL AND monthly_salary BETWEEN {salary_min} AND {salary_max}"""
    else:
        sel = f"""SELECT employee_id AS id FROM employee WHERE monthly_salary BETWEEN {salary_min} AND {salary_max}
                  AND employee_id IN (SELECT supervisor_id FROM employee WHERE supervisor_id IS NOT NULL)"""
    return f"""
WITH c AS (SELECT salesperson_id AS id, COUNT(*) AS n FROM sales_order GROUP BY salesperson_id),
b AS (SELECT COALESCE(MAX(c.n), 0) AS best FROM ({sel}) s JOIN c ON c.id = s.id)
SELECT e.name FROM employee e LEFT JOIN c ON c.id = e.employee_id
WHERE e.employee_id NOT IN (SELECT supervisor_id FROM employee WHERE supervisor_id IS NOT NULL)
  AND COALESCE(c.n, 0) > (SELECT best FROM b)
"""


STAFF_OUTSELLING_SUPERVISORS_SQL = staff_outselling_supervisors_sql()


def _main_warehouse_staff(t) -> DataFrame:
    """Non-supervising staff of the main warehouse with their order counts."""
    main = main_warehouse(t["employee"])
    staff = non_supervisors(t["employee"]).where(F.col("warehouse_id") == main)
    counted = correlated_count(
        staff, t["sales_order"], "employee_id", "salesperson_id", "total_orders"
    )
    sites = t["warehouse"].select("warehouse_id", F.col("name").alias("warehouse_name"))
    return counted.join(sites, "warehouse_id")


def main_warehouse_staff_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Order counts of the non-supervising staff of the warehouse with the most employees."""
    t = tables_from(spark, source)
    return (
        _main_warehouse_staff(t)
        .select(F.col("name").alias("employee_name"), "warehouse_name", "total_orders")
        .orderBy(F.desc("total_orders"))
    )


MAIN_WAREHOUSE_CTE = """main AS (
  SELECT warehouse_id FROM employee GROUP BY warehouse_id ORDER BY COUNT(*) DESC, warehouse_id LIMIT 1),
staff AS (
  SELECT e.employee_id, e.name, e.category, w.name AS warehouse_name,
         (SELECT COUNT(*) FROM sales_order o WHERE o.salesperson_id = e.employee_id) AS total_orders
  FROM employee e JOIN warehouse w ON w.warehouse_id = e.warehouse_id
  WHERE e.warehouse_id = (SELECT warehouse_id FROM main)
    AND e.employee_id NOT IN (SELECT supervisor_id FROM employee WHERE supervisor_id IS NOT NULL))"""

MAIN_WAREHOUSE_STAFF_ORDERS_SQL = f"""
WITH {MAIN_WAREHOUSE_CTE}
SELECT name AS employee_name, warehouse_name, total_orders FROM staff ORDER BY total_orders DESC
"""


def main_warehouse_profitable_lines(
    spark: SparkSession,
    source: Source,
    category: str = "Vendedor",
    min_profit: Decimal = Decimal("500"),
) -> DataFrame:
    """Order lines with profit above ``min_profit`` sold by the main warehouse's sellers.

    Profit is (current sell price - purchase price) x quantity, exact.
    Sellers are the main warehouse's non-supervising staff of ``category``.
    """
    t = tables_from(spark, source)
    sellers = _main_warehouse_staff(t).where(F.col("category") == F.lit(category)).select(
        F.col("employee_id").alias("salesperson_id"),
        F.col("name").alias("employee_name"),
        "warehouse_name",
        "total_orders",
    )
    orders = t["sales_order"].select("order_id", "salesperson_id").join(sellers, "salesperson_id")
    products = t["product"].select(
        "product_ref", F.col("name").alias("product_name"), "current_sell_price", "purchase_price"
    )
    profit = (F.col("current_sell_price") - F.col("purchase_price")) * F.col("quantity")
    return (
        orders.join(t["order_line"].select("order_id", "product_ref", "quantity"), "order_id")
        .join(products, "product_ref")
        .select(
            "employee_name",
            "warehouse_name",
            "product_name",
            profit.cast("decimal(22,2)").alias("profit"),
            "total_orders",
        )
        .where(F.col("profit") > F.lit(Decimal(min_profit)))
        .orderBy(F.asc("employee_name"), F.desc("profit"))
    )


def main_warehouse_profitable_lines_sql(category="Vendedor", min_profit=500) -> str:
    return f"""
WITH {MAIN_WAREHOUSE_CTE}
SELECT s.name AS employee_name, s.warehouse_name, p.name AS product_name,
       CAST((p.current_sell_price - p.purchase_price) * l.quantity AS DECIMAL(22,2)) AS profit,
       s.total_orders
FROM staff s JOIN sales_order o ON o.salesperson_id = s.employee_id
JOIN order_line l ON l.order_id = o.order_id JOIN product p ON p.product_ref = l.product_ref
WHERE s.category = '{category}' AND (p.current_sell_price - p.purchase_price) * l.quantity > {min_profit}
ORDER BY employee_name, profit DESC
"""


MAIN_WAREHOUSE_PROFITABLE_LINES_SQL = main_warehouse_profitable_lines_sql()


def seller_rank_in_warehouse(spark: SparkSession, source: Source, year: int = 2019) -> DataFrame:
    """Rank salespeople within their warehouse by distinct orders in ``year``; ties share a rank.

    The ranking window is partitioned by warehouse, so each window holds one
    warehouse's salespeople only.
    """
    t = tables_from(spark, source)
    orders = (
        t["sales_order"]
        .where(in_year("registration_date", year))
        .select("order_id", F.col("salesperson_id").alias("employee_id"))
        .distinct()
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    ranked = orders.join(t["employee"].select("employee_id", "warehouse_id"), "employee_id")
    w = Window.partitionBy("warehouse_id").orderBy(F.desc("orders"))
    return ranked.select(
        "employee_id", "warehouse_id", "orders", F.rank().over(w).cast("int").alias("rank")
    )


def seller_rank_in_warehouse_sql(year=2019) -> str:
    return f"""
WITH o AS (SELECT salesperson_id AS employee_id, COUNT(DISTINCT order_id) AS orders FROM sales_order
           WHERE registration_date >= DATE '{year}-01-01' AND registration_date < DATE '{year + 1}-01-01'
           GROUP BY salesperson_id)
SELECT o.employee_id, e.warehouse_id, o.orders,
       CAST(RANK() OVER (PARTITION BY e.warehouse_id ORDER BY o.orders DESC) AS INTEGER) AS rank
FROM o JOIN employee e ON e.employee_id = o.employee_id
"""


SELLER_RANK_IN_WAREHOUSE_SQL = seller_rank_in_warehouse_sql()
