"""Order lines with quantities that are probably typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources.tables import Source, tables_from


def unusual_order_quantities(spark: SparkSession, source: Source, factor: int = 3) -> DataFrame:
    """Lines above their product's upper quartile by more than ``factor`` times the quartile distance.

    Quartiles are exact: lines are first counted by product and quantity, so even
    a product that most lines name leaves only its different quantities to sort.
    """
    lines = tables_from(spark, source)["order_line"].select("order_id", "product_ref", "quantity")
    counts = lines.where("quantity IS NOT NULL").groupBy("product_ref", "quantity").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_ref")
    reached = F.sum("n").over(product.orderBy("quantity"))
    ranked = counts.withColumn("upto", reached).withColumn("total", F.sum("n").over(product))

    def quartile(number: int):
        return F.min(F.when(4 * F.col("upto") >= number * F.col("total"), F.col("quantity")))

    limit = F.col("upper").cast("bigint") + factor * (F.col("upper").cast("bigint") - F.col("lower"))
    usual = (
        ranked.groupBy("product_ref")
        .agg(quartile(1).alias("lower"), quartile(2).alias("usual_quantity"), quartile(3).alias("upper"))
        .select("product_ref", "usual_quantity", limit.alias("limit_quantity"))
    )
    return (
        lines.join(usual, "product_ref")
        .where(F.col("quantity") > F.col("limit_quantity"))
        .select("order_id", "product_ref", "quantity", "usual_quantity", "limit_quantity")
    )


UNUSUAL_ORDER_QUANTITIES_SQL = """
WITH q AS (SELECT product_ref, quantile_disc(quantity, 0.25) AS a, quantile_disc(quantity, 0.5) AS usual_quantity,
                  quantile_disc(quantity, 0.75) AS b FROM order_line GROUP BY product_ref)
SELECT l.order_id, l.product_ref, l.quantity, q.usual_quantity, CAST(b AS BIGINT) + 3 * (b - a) AS limit_quantity
FROM order_line l JOIN q ON q.product_ref = l.product_ref WHERE l.quantity > b + 3 * (b - a)
"""
