"""The business reports over stored tables: create, load, report, drop."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.plans import inventory, logistics, sales
from stockroom.plans.loading import for_each_table
from stockroom.plans.quality import annotate, conform
from stockroom.session import work_dir
from stockroom.sources.catalog import create_tables, drop_tables, table_scan
from stockroom.sources.schema import LOAD_ORDER, SPECS
from stockroom.sources.tables import Source, tables_from

REPORTS = (
    inventory.best_seller_zones,
    inventory.warehouses_covering_main_stock,
    inventory.fullest_zones,
    inventory.zones_at_capacity,
    inventory.overstock_monthly_sales,
    sales.backlog_above_benchmark,
    sales.big_sellers_without_product,
    sales.staff_outselling_supervisors,
    sales.main_warehouse_staff_orders,
    sales.main_warehouse_profitable_lines,
    logistics.late_morning_dispatches,
    logistics.dispatch_efficiency,
)


def as_text(df: DataFrame) -> Column:
    """All values of a row as an array of text, decimals with two places."""
    return F.array(
        *[
            (F.col(f.name).cast("decimal(38,2)") if isinstance(f.dataType, T.DecimalType) else F.col(f.name)).cast("string")
            for f in df.schema
        ]
    )


def reports_on_loaded_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Load the rows that break no rule into typed tables, run every report on them, drop the tables.

    The tables live in a database of this run alone, which goes with them.
    Returns one row per row of each report: its name and its values as text.
    """
    t = tables_from(spark, source)
    database = f"stockroom_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, work_dir(spark, "tables"), LOAD_ORDER)
    try:

        def load(name: str) -> None:
            spec = SPECS[name]
            good = annotate(t, name).where(F.size("reasons") == 0).select(*spec.column_names)
            conform(good, spec).write.insertInto(f"{database}.{name}")

        for_each_table(LOAD_ORDER, load)
        stored = {name: table_scan(spark, database, name) for name in LOAD_ORDER}
        frames = []
        for report in REPORTS:
            rows = report(spark, stored)
            frames.append(rows.select(F.lit(report.__name__).alias("report"), as_text(rows).alias("values")))
        results = work_dir(spark, "reports")
        reduce(DataFrame.unionAll, frames).write.parquet(results)
    finally:
        drop_tables(spark, database, LOAD_ORDER)
        spark.sql(f"DROP DATABASE {database}")
    return spark.read.parquet(results)
