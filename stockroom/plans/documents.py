"""Orders as nested documents for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.orders import current_orders
from stockroom.session import work_dir
from stockroom.sources.tables import Source, tables_from


def order_documents(t) -> DataFrame:
    """One nested row per current order: its customer's name, its lines and its dispatches.

    Facts are added up per order and product, or per note, before they are
    gathered, so a document grows with the products and notes of one order only.
    """
    lines = (
        t["order_line"]
        .groupBy("order_id", "product_ref")
        .agg(F.sum("quantity").alias("quantity"))
        .join(t["product"].select("product_ref", "name"), "product_ref", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct("product_ref", "name", "quantity"))).alias("lines"))
    )
    units = t["dispatch_line"].groupBy("dispatch_id").agg(F.sum("quantity").alias("units"))
    notes = t["dispatch_note"].select("dispatch_id", "creation_date", "order_id").distinct()
    entry = F.struct("dispatch_id", "creation_date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    dispatches = (
        notes.join(units, "dispatch_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("dispatches"))
    )
    names = t["customer"].select("customer_id", F.col("name").alias("customer_name"))
    return (
        current_orders(t["sales_order"], "registration_date", "customer_id", "status")
        .join(names, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(dispatches, "order_id", "left")
        .select(
            "order_id",
            "registration_date",
            "status",
            "customer_name",
            *(F.coalesce(c, F.array()).alias(c) for c in ("lines", "dispatches")),
        )
    )


def export_order_documents(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write every order as a JSON document, in a folder for each registration year, and read them back.

    Orders without a date have a folder of their own.
    """
    documents = order_documents(tables_from(spark, source))
    target = target or work_dir(spark, "order-documents")
    documents.withColumn("registration_year", F.year("registration_date")).write.partitionBy("registration_year").json(target)
    return spark.read.schema(documents.schema).json(target).select(documents.columns)


EXPORT_ORDER_DOCUMENTS_SQL = """
WITH x AS (SELECT order_id, MAX(loaded_at) AS m FROM sales_order GROUP BY order_id),
cur AS (SELECT DISTINCT o.* FROM sales_order o JOIN x ON x.order_id = o.order_id AND o.loaded_at = x.m),
q AS (SELECT order_id, product_ref, CAST(SUM(quantity) AS BIGINT) AS quantity FROM order_line GROUP BY ALL),
l AS (SELECT order_id, list((q.product_ref, p.name, quantity) ORDER BY q.product_ref) AS lines
      FROM q LEFT JOIN product p ON p.product_ref = q.product_ref GROUP BY order_id),
u AS (SELECT dispatch_id, SUM(quantity) AS units FROM dispatch_line GROUP BY dispatch_id),
n AS (SELECT DISTINCT dispatch_id, creation_date, order_id FROM dispatch_note),
d AS (SELECT order_id, list((n.dispatch_id, creation_date, CAST(COALESCE(units, 0) AS BIGINT)) ORDER BY n.dispatch_id) AS dispatches
      FROM n LEFT JOIN u ON u.dispatch_id = n.dispatch_id GROUP BY order_id)
SELECT cur.order_id, registration_date, status, c.name AS customer_name, COALESCE(lines, []) AS lines,
       COALESCE(dispatches, []) AS dispatches
FROM cur LEFT JOIN client c ON c.customer_id = cur.customer_id
LEFT JOIN l ON l.order_id = cur.order_id LEFT JOIN d ON d.order_id = cur.order_id
"""
