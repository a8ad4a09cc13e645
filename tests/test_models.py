"""Model reports: held-out quality of the risk model and a brute-force check of the forecast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stockroom.plans import models as md
from stockroom.plans.orders import current_orders
from stockroom.sources.tables import tables_from
from tests.conftest import data_dir


def test_risk_scores_every_pending_order(spark, sf_dir):
    scored = md.cancellation_risk_model(spark, sf_dir)
    t = tables_from(spark, sf_dir)
    pending = (
        current_orders(t["sales_order"])
        .where(F.col("registration_date").isNotNull())
        .where(F.lower(F.trim("status")) == "pendente")
        .count()
    )
    rows = scored.collect()
    assert len(rows) == pending
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)


def test_risk_model_beats_base_rate_on_held_out_orders(spark, sf_dir):
    t = tables_from(spark, sf_dir)
    data = md.labelled_orders(md.order_features(t))
    train, test = data.randomSplit([0.8, 0.2], seed=11)
    model = md.risk_pipeline().fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("p"))
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-9
    loss = scored.select(
        F.avg(-(F.col("label") * F.log(F.col("p") + eps) + (1 - F.col("label")) * F.log(1 - F.col("p") + eps)))
    ).first()[0]
    base_loss = scored.select(
        F.avg(-(F.col("label") * np.log(base) + (1 - F.col("label")) * np.log(1 - base)))
    ).first()[0]
    # The model may find no signal, but it must not do worse than guessing the base rate.
    assert loss <= base_loss * 1.02


def test_forecast_covers_every_series_and_beats_simple_guesses(spark):
    """Held-out last month: the forecast is closer than the plain mean and the last value."""
    t = dict(tables_from(spark, data_dir("sf0.1")))
    series = md.monthly_series(t).toPandas()
    held_out = series["month_start"].max()
    t["sales_order"] = t["sales_order"].where(F.col("registration_date") < F.lit(held_out))
    got = md.monthly_demand_forecast(spark, t).toPandas().set_index(["product_ref", "warehouse_id"])
    before = md.monthly_series(t).select("product_ref", "warehouse_id").distinct().count()
    assert len(got) == before and set(got["forecast_month"]) == {held_out}
    actual = series[series["month_start"] == held_out].set_index(["product_ref", "warehouse_id"])["units"]
    actual = actual.reindex(got.index).fillna(0).astype(float)

    def error(guess):
        return ((guess.astype(float) - actual) ** 2).mean()

    assert error(got["forecast_units"]) < error(got["monthly_mean"]) < error(got["last_month_units"])


def test_forecast_fills_gaps_and_floors_at_zero(spark):
    import datetime as dt

    from stockroom.sources.schema import SPECS

    staff = [(1, "C1", "Ana", None, "T", None, "Vendedor", dt.date(1990, 1, 1), 7, None, 1)]
    orders, lines = [], []
    # Product 1 sells 10, (nothing), 30 in three months: a gap month counts as 0.
    # Product 3 has only returned units, so its forecast is floored at 0.
    months = [dt.date(2020, 1, 5), dt.date(2020, 2, 5), dt.date(2020, 3, 5)]
    for i, (day, q1, q2) in enumerate(zip(months, [10, None, 30], [9, 5, 1])):
        orders.append((i, day, 1, 1, "Processada", dt.datetime.combine(day, dt.time())))
        if q1 is not None:
            lines.append((i, 1, q1))
        lines.append((i, 2, q2))
    lines.append((0, 3, -4))  # a negative line is summed as given
    t = {
        "employee": spark.createDataFrame(staff, SPECS["employee"].schema),
        "sales_order": spark.createDataFrame(orders, SPECS["sales_order"].schema),
        "order_line": spark.createDataFrame(lines, SPECS["order_line"].schema),
    }
    got = {r.product_ref: r for r in md.monthly_demand_forecast(spark, t, half_life_months=2).collect()}
    series = {1: [10.0, 0.0, 30.0], 2: [9.0, 5.0, 1.0], 3: [-4.0, 0.0, 0.0]}
    assert set(got) == set(series)
    for product, y in series.items():
        weights = 0.5 ** (np.array([2, 1, 0]) / 2)
        assert abs(got[product].forecast_units - max(0.0, np.average(y, weights=weights))) < 1e-9
        assert abs(got[product].monthly_mean - np.mean(y)) < 1e-9
        assert got[product].last_month_units == y[-1]
        assert got[product].warehouse_id == 7 and got[product].forecast_month == dt.date(2020, 4, 1)
    assert got[3].forecast_units == 0.0


def test_new_products_are_forecast_from_their_first_sale(spark):
    """100 units in each of the last 3 of 60 months, against one single sale in the last."""
    import datetime as dt

    from stockroom.sources.schema import SPECS

    days = [dt.date(2015 + i // 12, i % 12 + 1, 5) for i in range(60)]
    orders = [(i, day, 1, 1, "Pendente", dt.datetime.combine(day, dt.time())) for i, day in enumerate(days)]
    lines = [(i, 1, 7) for i in range(60)] + [(i, 2, 100) for i in (57, 58, 59)] + [(59, 3, 100)]
    staff = [(1, "C1", "Ana", None, "T", None, "Vendedor", dt.date(1990, 1, 1), 7, None, 1)]
    t = {
        name: spark.createDataFrame(rows, SPECS[name].schema)
        for name, rows in {"employee": staff, "sales_order": orders, "order_line": lines}.items()
    }
    got = {row.product_ref: row.forecast_units for row in md.monthly_demand_forecast(spark, t).collect()}
    assert abs(got[1] - 7) < 1e-9 and abs(got[2] - 100) < 1e-9 and got[3] < 10


def test_risk_is_unknown_before_any_outcome(spark, sf_dir):
    t = dict(tables_from(spark, sf_dir))
    t["sales_order"] = t["sales_order"].where("status = 'Pendente'").limit(50)
    rows = md.cancellation_risk_model(spark, t).collect()
    assert rows and {row.cancel_probability for row in rows} == {None}
