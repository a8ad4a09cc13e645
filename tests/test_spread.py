"""Large tables are dealt over more tasks the larger they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.operators import relational
from stockroom.plans import logistics, models, orders, quality, shipping
from stockroom.sources.schema import LOAD_ORDER, SPECS


@pytest.fixture
def tables(spark):
    """Made-up orders 1 to 400 with a line, a note and a dispatch line each, one employee and one zone elsewhere."""
    ids = spark.range(1, 401)
    made = {
        "sales_order": {"order_id": "id", "salesperson_id": "1", "registration_date": "date'2020-01-01'", "loaded_at": "timestamp_ntz'2020-01-02'"},
        "order_line": {"order_id": "id", "product_ref": "id % 7", "quantity": "1"},
        "dispatch_note": {"dispatch_id": "id", "order_id": "id", "resp_employee_id": "1", "creation_date": "date'2020-01-03'"},
        "dispatch_line": {"dispatch_id": "id", "product_ref": "id % 7", "physical_zone_id": "1", "quantity": "1"},
        "employee": {"employee_id": "id", "warehouse_id": "1"},
        "physical_zone": {"physical_zone_id": "id", "warehouse_id": "2"},
    }
    single = ("employee", "physical_zone")
    return {
        name: (ids.where("id = 1") if name in single else ids).select(*[F.expr(made[name].get(c.name, "null")).cast(c.dtype).alias(c.name) for c in SPECS[name].columns])
        if name in made
        else spark.createDataFrame([], SPECS[name].schema)
        for name in LOAD_ORDER
    }


def test_no_task_holds_many_more_rows_than_it_may(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    rows = relational.spread(spark.range(4000), "id")
    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 4000 and len(held) == 80 and max(held) < 100


def test_few_rows_stay_where_they_are(spark):
    rows = spark.range(4000)
    assert relational.spread(rows, "id") is rows


@pytest.mark.parametrize(
    "report",
    [
        quality.check_foreign_key,
        quality.check_primary_key,
        orders.monthly_product_volume,
        logistics.cross_site_dispatch,
        shipping.order_cycle_time,
        lambda spark, t: models.order_features(t),
    ],
    ids=["check_foreign_key", "check_primary_key", "monthly_product_volume", "cross_site_dispatch", "order_cycle_time", "order_features"],
)
def test_reports_spread_large_tables(spark, tables, monkeypatch, capsys, report):
    usual = sorted(map(str, report(spark, tables).collect()))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    spread = report(spark, tables)
    spread.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(str, spread.collect())) == usual


def test_whole_rows_are_not_shuffled_to_check_their_keys(spark, tables, capsys):
    quality.annotate(tables, "order_line").explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
