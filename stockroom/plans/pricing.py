"""Price history checks: overlapping price periods and open periods out of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import as_date
from stockroom.operators.relational import split_self_join
from stockroom.session import work_dir
from stockroom.sources.tables import Source, tables_from

EPOCH = dt.date(1970, 1, 1)


def _bucket(c: Column, width: int) -> Column:
    return F.floor(F.datediff(c, F.lit(EPOCH)) / width)


def price_period_overlaps(
    spark: SparkSession, source: Source, bucket_days: int = 90, split_rows: int = 2000
) -> DataFrame:
    """Pairs of price periods of one product sharing at least one day.

    A range join written as an equi-join: every period is listed under each
    ``bucket_days``-wide time bucket it covers, periods meet only within the
    same (product, bucket), and a pair is kept only in the bucket of its first
    shared day, so it is reported once.  Open periods are listed up to the
    last start date in the table, beyond which no period can begin.  A
    (product, bucket) with more than ``split_rows`` periods is spread over
    several join keys (see :func:`split_self_join`).
    """
    t = tables_from(spark, source)
    valid = t["price_history"].where(
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    ).select("product_ref", "history_id", "start_date", "end_date")
    last_start = valid.agg(F.max("start_date")).scalar()
    upper = F.greatest(F.least(F.coalesce("end_date", last_start), last_start), F.col("start_date"))
    listed = valid.withColumn(
        "bucket", F.explode(F.sequence(_bucket(F.col("start_date"), bucket_days), _bucket(upper, bucket_days)))
    )
    first_shared = F.greatest("sa", "sb")
    last_shared = F.least("ea", "eb")
    pairs = split_self_join(
        listed,
        ["product_ref", "bucket"],
        {"history_id": "history_id_a", "start_date": "sa", "end_date": "ea"},
        {"history_id": "history_id_b", "start_date": "sb", "end_date": "eb"},
        split_rows,
    )
    return (
        pairs.where(
            (F.col("history_id_a") < F.col("history_id_b"))
            & (F.col("ea").isNull() | (F.col("sb") <= F.col("ea")))
            & (F.col("eb").isNull() | (F.col("sa") <= F.col("eb")))
            & (F.col("bucket") == _bucket(first_shared, bucket_days))
        )
        .select(
            "product_ref",
            "history_id_a",
            "history_id_b",
            (F.datediff(last_shared, first_shared) + 1).cast("int").alias("overlap_days"),
        )
    )


PRICE_PERIOD_OVERLAPS_SQL = """
WITH p AS (SELECT * FROM price_history WHERE end_date IS NULL OR end_date >= start_date)
SELECT a.product_ref, a.history_id AS history_id_a, b.history_id AS history_id_b,
       CASE WHEN a.end_date IS NULL AND b.end_date IS NULL THEN NULL
            ELSE CAST(LEAST(COALESCE(a.end_date, b.end_date), COALESCE(b.end_date, a.end_date))
                      - GREATEST(a.start_date, b.start_date) + 1 AS INTEGER) END AS overlap_days
FROM p a JOIN p b ON a.product_ref = b.product_ref AND a.history_id < b.history_id
WHERE a.start_date <= COALESCE(b.end_date, DATE '9999-12-31')
  AND b.start_date <= COALESCE(a.end_date, DATE '9999-12-31')
"""


def open_price_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Open price periods whose price differs from the product's current sell price."""
    t = tables_from(spark, source)
    open_periods = t["price_history"].where(F.col("end_date").isNull())
    per_product = open_periods.groupBy("product_ref").agg(F.count(F.lit(1)).alias("open_periods"))
    prices = t["product"].select("product_ref", "current_sell_price")
    return (
        open_periods.join(prices, "product_ref")
        .where(~F.col("sell_price").eqNullSafe(F.col("current_sell_price")))
        .join(per_product, "product_ref")
        .select(
            "history_id",
            "product_ref",
            F.col("sell_price").alias("open_price"),
            "current_sell_price",
            "open_periods",
        )
    )


OPEN_PRICE_MISMATCH_SQL = """
WITH o AS (SELECT * FROM price_history WHERE end_date IS NULL),
n AS (SELECT product_ref, COUNT(*) AS open_periods FROM o GROUP BY product_ref)
SELECT o.history_id, o.product_ref, o.sell_price AS open_price, p.current_sell_price, n.open_periods
FROM o JOIN product p ON p.product_ref = o.product_ref JOIN n ON n.product_ref = o.product_ref
WHERE p.current_sell_price IS NULL OR p.current_sell_price <> o.sell_price
"""


def update_price_history(
    spark: SparkSession, source: Source, as_of: str | dt.date = "2021-01-01", target: str | None = None
) -> DataFrame:
    """Write a price history that agrees with the current prices, and return it.

    Open periods that started before ``as_of`` at another price end on the day
    before; every product left without an open period at its current price gets
    one from ``as_of``.  ``change`` tells closed, new and kept periods apart.
    Updating the result again changes nothing.
    """
    t = tables_from(spark, source)
    day = F.lit(as_date(as_of))
    current = t["product"].where("current_sell_price IS NOT NULL").select("product_ref", "current_sell_price")
    history = t["price_history"].select("history_id", "product_ref", "sell_price", "start_date", "end_date")
    outdated = (
        F.col("end_date").isNull() & (F.col("start_date") < day) & (F.col("sell_price") != F.col("current_sell_price"))
    )
    updated = (
        history.join(current, "product_ref", "left")
        .withColumn("change", F.when(outdated, "closed").otherwise("kept"))
        .withColumn("end_date", F.when(outdated, F.date_sub(day, 1)).otherwise(F.col("end_date")))
        .select(*history.columns, "change")
    )
    up_to_date = history.where("end_date IS NULL").select("product_ref", F.col("sell_price").alias("current_sell_price"))
    last_id = F.coalesce(history.agg(F.max("history_id")).scalar(), F.lit(0))
    opened = current.join(up_to_date, ["product_ref", "current_sell_price"], "left_anti").select(
        (last_id + 1 + F.monotonically_increasing_id()).alias("history_id"),
        "product_ref",
        F.col("current_sell_price").alias("sell_price"),
        day.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit("new").alias("change"),
    )
    target = target or work_dir(spark, "price-history")
    updated.unionByName(opened).write.parquet(target)
    return spark.read.parquet(target).select("product_ref", "sell_price", "start_date", "end_date", "change")


UPDATE_PRICE_HISTORY_SQL = """
WITH c AS (SELECT product_ref, current_sell_price AS price FROM product WHERE current_sell_price IS NOT NULL),
h AS (SELECT p.*, p.end_date IS NULL AND p.start_date < DATE '2021-01-01' AND p.sell_price <> c.price AS outdated
      FROM price_history p LEFT JOIN c ON c.product_ref = p.product_ref)
SELECT product_ref, sell_price, start_date, CASE WHEN outdated THEN DATE '2020-12-31' ELSE end_date END AS end_date,
       CASE WHEN outdated THEN 'closed' ELSE 'kept' END AS change FROM h
UNION ALL
SELECT product_ref, price, DATE '2021-01-01', NULL, 'new' FROM c
WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.product_ref = c.product_ref AND p.end_date IS NULL
                  AND p.sell_price = c.price)
"""
