"""Loads of further feeds and batches, and reports over the stored tables."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import functions as F

from stockroom.plans import loading, stored_reports
from stockroom.plans.quality import annotate
from stockroom.sources.schema import LOAD_ORDER
from stockroom.sources.tables import tables_from


def test_transport_feed_stores_every_row_once_with_its_reasons(spark, sf_dir, duck, tmp_path):
    target = str(tmp_path / "transport")
    rows = loading.load_transport_feed(spark, sf_dir, target).collect()
    sizes = Counter(r.table_name for r in rows)
    for name in ("carrier", "client", "transport"):
        assert sizes[name] == duck.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
    assert all(r.accepted == (not r.reasons) for r in rows)
    found = Counter((r.table_name, reason) for r in rows for reason in r.reasons)
    expected = {
        ("transport", "not_null:transport_datetime"): "SELECT COUNT(*) FROM transport WHERE transport_datetime IS NULL",
        ("transport", "type:transport_datetime"): r"""SELECT COUNT(*) FROM transport WHERE transport_datetime IS NOT NULL AND NOT (
            regexp_full_match(trim(transport_datetime, chr(9) || ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND TRY_CAST(trim(transport_datetime, chr(9) || ' ') AS TIMESTAMP) IS NOT NULL)""",
        ("carrier", "unique:nif"): "SELECT COUNT(*) FROM carrier WHERE nif IN (SELECT nif FROM carrier GROUP BY nif HAVING COUNT(*) > 1)",
        ("carrier", "check:cost_per_hour"): "SELECT COUNT(*) FROM carrier WHERE cost_per_hour < 0",
        ("client", "foreign_key:id_geo_zone->geo_zone"): "SELECT COUNT(*) FROM client WHERE id_geo_zone NOT IN (SELECT id_geo_zone FROM geo_zone)",
        ("transport", "foreign_key:dispatch_id->dispatch_note"): "SELECT COUNT(*) FROM transport WHERE dispatch_id NOT IN (SELECT dispatch_id FROM dispatch_note)",
    }
    for key, sql in expected.items():
        assert found[key] == duck.execute(sql).fetchone()[0], key
    stored = loading.TableStore(spark, target).typed("transport")
    assert dict(stored.dtypes)["transport_datetime"] == "timestamp_ntz"
    assert stored.where("transport_datetime IS NULL").isEmpty()


def test_later_batches_are_checked_against_stored_rows(spark, sf_dir, tmp_path):
    t = tables_from(spark, sf_dir)
    good = annotate(t, "sales_order").where(F.size("reasons") == 0).drop("row_key", "reasons")
    first = good.orderBy("order_id").limit(3).checkpoint()
    second = good.orderBy("order_id").limit(5).checkpoint()
    target = str(tmp_path / "orders")
    for _ in range(2):
        counts = loading.load_batches(spark, "sales_order", {"a": first, "b": second}, t, target)
        assert {tuple(r) for r in counts.collect()} == {("a", 3, 0), ("b", 2, 3)}


def test_reports_on_stored_tables_equal_those_on_accepted_raw_rows(spark, sf_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    got = Counter((r.report, tuple(r["values"])) for r in stored_reports.reports_on_loaded_tables(spark, sf_dir).collect())
    assert {d.name for d in spark.catalog.listDatabases()} == before
    t = tables_from(spark, sf_dir)
    accepted = {n: annotate(t, n).where(F.size("reasons") == 0).drop("row_key", "reasons").checkpoint() for n in LOAD_ORDER}
    late = "late_morning_dispatches"
    frames = []
    for report in stored_reports.REPORTS:
        if report.__name__ != late:  # its times are stored as seconds
            rows = report(spark, accepted)
            frames.append(rows.select(F.lit(report.__name__), stored_reports.as_text(rows)))
    want = Counter((r[0], tuple(r[1])) for r in reduce(lambda a, b: a.unionAll(b), frames).collect())
    assert want and Counter({k: n for k, n in got.items() if k[0] != late}) == want
