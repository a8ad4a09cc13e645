"""Predictive reports: cancellation risk of pending orders and next-month demand.

Both are distributed: features are built with DataFrame aggregations, the
classifier is MLlib's logistic regression (gradients summed across
partitions), and the demand forecast is a per-series least-squares trend
computed with Spark's built-in regression aggregates, so each series is
reduced where it lies and never collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start
from stockroom.operators.relational import spread
from stockroom.plans.orders import dated_orders, seller_sites
from stockroom.session import checkpoint_root
from stockroom.sources.tables import Source, tables_from

NUMERIC_FEATURES = ("lines", "units", "log_value", "products", "priced_share", "month", "weekday")
CATEGORY_FEATURES = ("warehouse", "category")


def order_features(t) -> DataFrame:
    """One row per current order with a date: its normalised status and features."""
    prices = t["product"].select("product_ref", "current_sell_price")
    per_order = (
        spread(t["order_line"], "order_id")
        .join(prices, "product_ref", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("current_sell_price")).alias("value"),
            F.countDistinct("product_ref").alias("products"),
            F.avg(F.col("current_sell_price").isNotNull().cast("double")).alias("priced_share"),
        )
    )
    staff = t["employee"].select(
        F.col("employee_id").alias("salesperson_id"), "warehouse_id", "category"
    )
    orders = dated_orders(t, "salesperson_id", "status")
    return (
        orders.join(per_order, "order_id", "left")
        .join(staff, "salesperson_id", "left")
        .select(
            "order_id",
            "salesperson_id",
            "warehouse_id",
            "registration_date",
            F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("state"),
            F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
            F.coalesce("units", F.lit(0)).cast("double").alias("units"),
            F.log1p(F.greatest(F.coalesce("value", F.lit(0)).cast("double"), F.lit(0.0))).alias(
                "log_value"
            ),
            F.coalesce("products", F.lit(0)).cast("double").alias("products"),
            F.coalesce("priced_share", F.lit(0.0)).alias("priced_share"),
            F.month("registration_date").cast("double").alias("month"),
            F.dayofweek("registration_date").cast("double").alias("weekday"),
            F.coalesce(F.col("warehouse_id").cast("string"), F.lit("unknown")).alias("warehouse"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
        )
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in CATEGORY_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORY_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORY_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORY_FEATURES],
        outputCol="features",
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
        standardization=True,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def labelled_orders(features: DataFrame) -> DataFrame:
    """Orders with a final outcome: cancelled (1) or processed (0)."""
    return features.where(F.col("state").isin("cancelada", "processada")).withColumn(
        "label", (F.col("state") == "cancelada").cast("double")
    )


def cancellation_risk_model(spark: SparkSession, source: Source, reg_param: float = 0.01) -> DataFrame:
    """Score every pending current order by its estimated probability of cancellation.

    The model learns from current orders whose outcome is known (cancelled or
    processed, status compared ignoring case and surrounding spaces).  Without
    any such order there is nothing to learn from and probabilities are null.

    Columns: order_id, salesperson_id, warehouse_id, registration_date,
    cancel_probability.
    """
    t = tables_from(spark, source)
    checkpoint_root(spark)
    # Training makes many passes; checkpointing the joined features once
    # keeps each pass a plain scan and cuts the lineage behind the model.
    features = order_features(t).checkpoint()
    known = labelled_orders(features)
    scored = features.where(F.col("state") == "pendente")
    chance = F.lit(None).cast("double")
    if not known.isEmpty():
        scored = risk_pipeline(reg_param).fit(known).transform(scored)
        chance = vector_to_array("probability")[1]
    return scored.select(
        "order_id", "salesperson_id", "warehouse_id", "registration_date", chance.alias("cancel_probability")
    )


def monthly_series(t) -> DataFrame:
    """Units per (product, warehouse, month) from current orders, through the salesperson."""
    orders = (
        dated_orders(t, "salesperson_id")
        .join(seller_sites(t["employee"]), "salesperson_id")
        .select("order_id", "warehouse_id", month_start("registration_date").alias("month_start"))
    )
    return (
        t["order_line"]
        .select("order_id", "product_ref", "quantity")
        .join(orders, "order_id")
        .groupBy("product_ref", "warehouse_id", "month_start")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


#: Months with sales from which a series can show that it is new rather than rare.
STEADY_MONTHS = 3


def monthly_demand_forecast(
    spark: SparkSession, source: Source, half_life_months: float = 24
) -> DataFrame:
    """Next month's units per product and warehouse from the whole order history.

    The forecast month follows the last month with any order.  A series'
    forecast is the mean of all months since the first month with any order, in
    which a month counts half as much as one ``half_life_months`` later; months
    without orders count as 0, so they add nothing to the sums and need no rows.
    A series that sold in at least ``STEADY_MONTHS`` months, and in half of those
    since its first sale, counts as new in that month, and earlier ones are left
    out.  Every series with an order has a forecast, floored at 0.

    Columns: product_ref, warehouse_id, forecast_month, forecast_units,
    monthly_mean, last_month_units.
    """
    month = F.year("month_start") * 12 + F.month("month_start")
    # Weights relative to a fixed month keep within range for centuries.
    weight = F.pow(F.lit(2.0), (month - 24000) / half_life_months)
    sums = (
        monthly_series(tables_from(spark, source))
        .groupBy("product_ref", "warehouse_id")
        .agg(
            F.sum("units").alias("total"),
            F.sum(F.col("units") * weight).alias("weighted"),
            F.min(month).alias("first"),
            F.count(F.lit(1)).alias("months"),
            F.max(month).alias("last"),
            F.max_by("units", month).alias("last_units"),
            F.max("month_start").alias("last_start"),
        )
    )
    span = sums.agg(F.struct(F.min("first").alias("first"), F.max("last").alias("last"), F.max("last_start").alias("start")))
    with_span = sums.withColumn("span", span.scalar())
    last = F.col("span.last")
    steady = (F.col("months") >= STEADY_MONTHS) & (2 * F.col("months") > last - F.col("first"))
    first = F.when(steady, F.col("first")).otherwise(F.col("span.first"))
    step = 2.0 ** (1 / half_life_months)
    all_weights = (
        F.pow(F.lit(2.0), (last - 24000) / half_life_months)
        * (1 - F.pow(F.lit(1 / step), last - first + 1))
        / (1 - 1 / step)
    )
    return with_span.select(
        "product_ref",
        "warehouse_id",
        F.add_months("span.start", 1).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("weighted") / all_weights).alias("forecast_units"),
        (F.col("total") / (last - first + 1)).cast("double").alias("monthly_mean"),
        F.when(F.col("last") == last, F.col("last_units")).otherwise(0).cast("bigint").alias("last_month_units"),
    )
