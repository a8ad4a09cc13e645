"""Checks against plain SQL of the declared rules, plus injected faults and load behaviour."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.plans import loading as ld
from stockroom.plans import quality as qa
from stockroom.sources.schema import LOAD_ORDER, SPECS
from stockroom.sources.tables import TEXT_FORMAT, TextTables
from tests.conftest import rows_of_duck, rows_of_spark, same_rows

CASES = [
    (qa.conform_types, qa.CONFORM_TYPES_SQL),
    (qa.check_not_null, qa.CHECK_NOT_NULL_SQL),
    (qa.check_row_rules, qa.CHECK_ROW_RULES_SQL),
    (qa.check_length, qa.CHECK_LENGTH_SQL),
    (qa.check_primary_key, qa.CHECK_PRIMARY_KEY_SQL),
    (qa.check_unique, qa.CHECK_UNIQUE_SQL),
    (qa.check_foreign_key, qa.CHECK_FOREIGN_KEY_SQL),
    (qa.quality_summary, qa.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("check,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, check, sql):
    got = rows_of_spark(check(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    assert want, "the dirty tables should break this rule somewhere"
    same_rows(got, want)


@pytest.mark.parametrize(
    "text,seconds",
    [
        ("09:30:15", 34215),
        (" 9:05 ", 32700),
        ("23:59:59", 86399),
        ("00:00", 0),
        ("24:00:00", None),
        ("25:70", None),
        ("9h30", None),
        ("", None),
        ("9:30:00", None),
        ("12:5", None),
    ],
)
def test_time_text(spark, text, seconds):
    from stockroom.functions.columns import time_text_seconds

    got = spark.createDataFrame([(text,)], "t string").select(time_text_seconds("t")).first()[0]
    assert got == seconds


def _frames(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SPECS[n].schema) for n in SPECS}


def _emp(i, card="C", sup=None, wh=1, salary=Decimal("900")):
    return (i, card, f"name{i}", None, "T1", salary, "Vendedor", dt.date(1990, 1, 1), wh, sup, 1)


def test_injected_faults_are_found(spark):
    t = _frames(
        spark,
        geo_zone=[(1, "Porto")],
        warehouse=[(1, "W" * 101, "addr", None, None, 1), (2, "W2", "addr", None, None, 99)],
        employee=[
            _emp(1, card="A"),
            _emp(2, card="A", sup=1),  # supervisor in the same batch: passes
            _emp(3, card="B", sup=42),  # supervisor that names nobody
            _emp(3, card="D"),  # repeated key
        ],
        sales_order=[
            (1, dt.date(2020, 1, 1), 5, 1, "x", dt.datetime(2020, 1, 1)),
            (2, dt.date(2020, 1, 1), 5, 1, None, dt.datetime(2020, 1, 1)),
            (3, dt.date(2020, 1, 1), 5, 1, "Pendente ", dt.datetime(2020, 1, 1)),
        ],
        zone_stock=[(1, 1, 5)],
        physical_zone=[(1, 1, "Z", Decimal("0.00"))],
        product=[(1, "P", None, None, None, None)],
        dispatch_note=[(1, None, "25:70", 1, 1)],
        dispatch_line=[(1, 1, 1, 2), (1, 2, 1, 0)],
    )
    summary = {(r[0], r[1]): r[2] for r in qa.quality_summary(spark, t).collect()}
    assert summary[("warehouse", "length:name")] == 1
    assert summary[("warehouse", "foreign_key:id_geo_zone->geo_zone")] == 1
    assert summary[("employee", "unique:citizen_card")] == 2
    assert summary[("employee", "primary_key")] == 2
    assert summary[("employee", "foreign_key:supervisor_id->employee")] == 1
    assert summary[("sales_order", "check:status")] == 2
    assert summary[("physical_zone", "check:capacity_volume")] == 1
    assert summary[("dispatch_note", "type:creation_time")] == 1
    assert summary[("dispatch_line", "foreign_key:physical_zone_id|product_ref->zone_stock")] == 1
    assert summary[("dispatch_line", "check:quantity")] == 1
    assert ("sales_order", "not_null:status") not in summary


def test_stored_rows_count_for_keys(spark):
    t = _frames(spark, employee=[_emp(1, card="A")], geo_zone=[(1, "g")], warehouse=[(1, "W", "a", None, None, 1)])
    stored = {"employee": spark.createDataFrame([_emp(1, card="A")], SPECS["employee"].schema)}
    pk = rows_of_spark(qa.check_primary_key(spark, t, stored))
    assert pk == [("employee", "1", 2)]
    uq = rows_of_spark(qa.check_unique(spark, t, stored))
    assert uq == [("employee", "citizen_card", "A", 2)]


def test_defaults_only_for_omitted_columns(spark):
    spec = SPECS["sales_order"]
    rows = [(1, dt.date(2020, 1, 1), 5, 1, None, dt.datetime(2020, 1, 1)),
            (2, dt.date(2020, 1, 1), 5, 1, "x", dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, spec.schema)
    kept = [r.status for r in qa.apply_defaults(df, spec).orderBy("order_id").collect()]
    assert kept == [None, "x"]
    filled = [r.status for r in qa.apply_defaults(df.drop("status"), spec).collect()]
    assert filled == ["Pendente", "Pendente"]
    notes = spark.createDataFrame([(1, "10:00", 1, 1)], "dispatch_id long, creation_time string, resp_employee_id long, order_id long")
    day = qa.apply_defaults(notes, SPECS["dispatch_note"], today=dt.date(2024, 5, 6)).first().creation_date
    assert day == dt.date(2024, 5, 6)


def _clean_frames(spark):
    return _frames(
        spark,
        geo_zone=[(1, "Porto")],
        warehouse=[(1, "W", "addr", None, None, 1)],
        employee=[_emp(1, card="A")],
        dispatch_note=[(1, dt.date(2020, 1, 2), "9:30", 1, 1)],
        sales_order=[(1, dt.date(2020, 1, 1), 5, 1, "Pendente", dt.datetime(2020, 1, 1))],
    )


def test_load_tables_writes_clean_batches_whole(spark):
    t = _clean_frames(spark)
    t["dispatch_note"] = t["dispatch_note"].unionByName(
        spark.createDataFrame([(2, None, "bad", 1, 1)], SPECS["dispatch_note"].schema)
    )
    target = tempfile.mkdtemp(prefix="load-")
    out = {r.table_name: r for r in ld.load_tables(spark, t, target, batch="first").collect()}
    assert out["employee"].violations == 0 and out["employee"].rows_written == 1
    assert out["dispatch_note"].violations == 1 and out["dispatch_note"].rows_written == 0
    store = ld.TableStore(spark, target)
    assert store.typed("employee").count() == 1
    assert store.typed("dispatch_note").count() == 0
    # The same batch again adds nothing; its rows in another batch clash with the stored keys.
    rerun = {r.table_name: r for r in ld.load_tables(spark, t, target, batch="first").collect()}
    assert rerun["employee"].rows_in == 0 and store.typed("employee").count() == 1
    again = {r.table_name: r for r in ld.load_tables(spark, t, target, batch="second").collect()}
    assert again["employee"].rows_written == 0 and again["employee"].violations > 0
    assert store.typed("employee").count() == 1


def test_later_batches_are_stored_and_checked_against_earlier_ones(spark):
    """New files under the same path are loaded once each; a repeated key is rejected."""
    folder = tempfile.mkdtemp(prefix="in-")
    whole, sorted_out = tempfile.mkdtemp(prefix="whole-"), tempfile.mkdtemp(prefix="sorted-")

    def arrive_and_load(*rows):
        frame = spark.createDataFrame(rows, SPECS["geo_zone"].schema)
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/geo_zone.parquet")
        written = [ld.load_tables(spark, folder, whole, ["geo_zone"]).first().rows_written for _ in range(2)]
        for _ in range(2):
            ld.quarantine_load(spark, folder, sorted_out, ["geo_zone"]).collect()
        return written

    def stored(target, kind="typed"):
        return sorted(row.id_geo_zone for row in getattr(ld.TableStore(spark, target), kind)("geo_zone").collect())

    assert arrive_and_load((1, "Porto")) == [1, 0]
    assert arrive_and_load((2, "Braga"), (3, "Faro")) == [2, 0]
    assert stored(whole) == stored(sorted_out) == [1, 2, 3]
    assert arrive_and_load((1, "Porto again"), (4, "Beja")) == [0, 0]
    assert stored(whole) == [1, 2, 3]
    assert stored(sorted_out) == [1, 2, 3, 4] and stored(sorted_out, "quarantine") == [1]


def test_quarantine_and_resume_write_each_row_once(spark, sf_dir):
    fresh = ld.quarantine_load(spark, sf_dir, tempfile.mkdtemp(prefix="q-"))
    want = {
        (r.table_name, r.accepted): r.n
        for r in fresh.groupBy("table_name", "accepted").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert sum(want.values()) == sum(
        spark.read.parquet(f"{sf_dir}/{n}.parquet").count() for n in LOAD_ORDER
    )
    target = tempfile.mkdtemp(prefix="r-")
    t = ld.tables_from(spark, sf_dir)
    store = ld.TableStore(spark, target)
    ld.run_quarantine(store, t, sf_dir, ["geo_zone", "warehouse"])
    # A batch written but never committed, as a killed job would leave it.
    half = qa.annotate(t, "employee").limit(5)
    store.write_batch("employee", half.select(*SPECS["employee"].column_names),
                      half.select(*SPECS["employee"].column_names, "row_key", "reasons"))
    for _ in range(2):
        got = {r.table_name: (r.rows_accepted, r.rows_quarantined) for r in ld.resume_load(spark, sf_dir, target).collect()}
    for name in LOAD_ORDER:
        assert got[name] == (want.get((name, True), 0), want.get((name, False), 0)), name
    # Accepted dispatch notes carry their time as seconds.
    secs = store.typed("dispatch_note").where(F.col("creation_time").isNotNull()).first()
    assert 0 <= secs.creation_time < 86400


def test_local_micros_ignores_session_zone(spark):
    from stockroom.functions.columns import local_micros

    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 28, 1, 30, 0, 250),), (dt.datetime(1969, 12, 31, 23, 59, 59),)],
        "t timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "Europe/Lisbon", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append([r[0] for r in df.select(local_micros("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    want = [(d - epoch) // dt.timedelta(microseconds=1) for d in (dt.datetime(2021, 3, 28, 1, 30, 0, 250), dt.datetime(1969, 12, 31, 23, 59, 59))]
    assert got == [want, want, want]


def test_text_batches_name_every_malformed_value(spark):
    """Made-up order lines and prices as text, some in forms that their types do not have."""
    lines = [("1", "10", "3"), ("2", "10", "3 un"), ("3", "x", None), (" 4 ", "10", "99999999999")]
    prices = [("1", "10", "2.50", "2020-01-01", None), ("2", "10", "2,50", "01/02/2020", "2020-02-30"), ("3", "10", "1.234", "2020-01-01", "")]
    text = {
        name: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SPECS[name].column_names))
        for name, rows in {"order_line": lines, "price_history": prices}.items()
    }
    frames = _frames(spark) | text
    known = ("order_line", "price_history")
    got = {row.row_key: row.reasons for row in qa.annotate(frames, "order_line", tables=known).collect()}
    assert got == {
        "1|10": [],
        "2|10": ["type:quantity"],
        "3|": ["not_null:quantity", "type:product_ref"],
        "4|10": ["type:quantity"],
    }
    got = {row.row_key: row.reasons for row in qa.annotate(frames, "price_history", tables=known).collect()}
    assert got == {
        "1": [],
        "2": ["type:end_date", "type:sell_price", "type:start_date"],
        "3": ["type:end_date", "type:sell_price"],
    }


def test_text_files_load_as_they_were_written(spark):
    """Texts with quotes, blanks and line breaks come back unchanged; bad values are kept as received."""
    folder = tempfile.mkdtemp(prefix="text-")
    products = [
        ("1", ' a "b", c\\', "two\r\nlines", "1.00", "2.5", ""),
        ("2", "é", None, "1,00", None, " "),
        ("2", "é", None, "1,00", None, " "),
    ]
    spec = SPECS["product"]
    files = TextTables(spark, folder)
    rows = spark.createDataFrame(products, ", ".join(f"{c} string" for c in spec.column_names))
    rows.write.options(**TEXT_FORMAT).csv(files.path("product"))
    target = tempfile.mkdtemp(prefix="loaded-")
    for _ in range(2):
        got = ld.load_text_tables(spark, folder, target, ["product"])
        assert sorted(map(tuple, got.collect())) == [
            ("product", "1", True, []),
            ("product", "2", False, ["type:purchase_price"]),
            ("product", "2", False, ["type:purchase_price"]),
        ]
    store = ld.TableStore(spark, target)
    assert [tuple(r) for r in store.typed("product").collect()] == [
        (1, ' a "b", c\\', "two\r\nlines", Decimal("1.00"), Decimal("2.50"), "")
    ]
    assert [tuple(r)[:6] for r in store.quarantined_text("product").collect()] == products[1:]
