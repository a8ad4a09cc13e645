"""Catalog tables: create, validated appends (whole batch or nothing), drop."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from stockroom.sources import catalog
from stockroom.sources.schema import SPECS


def test_create_load_and_drop(spark):
    db = "stockroom_catalog_test"
    location = tempfile.mkdtemp(prefix="catalog-")
    names = catalog.create_tables(spark, db, location)
    assert len(names) == len(SPECS)
    catalog.create_tables(spark, db, location)

    zones = spark.createDataFrame([(1, "Porto"), (2, "Lisboa")], SPECS["geo_zone"].schema)
    assert catalog.load_rows(spark, db, "geo_zone", zones) == 0
    assert catalog.table_scan(spark, db, "geo_zone").count() == 2
    # The same keys again clash with the stored rows: nothing is written.
    assert catalog.load_rows(spark, db, "geo_zone", zones) == 2
    assert catalog.table_scan(spark, db, "geo_zone").count() == 2

    sites = spark.createDataFrame(
        [(1, "W", "addr", None, None, 1), (2, "V", "addr", None, None, 9)], SPECS["warehouse"].schema
    )
    # Area 9 exists nowhere: one violation rejects the whole batch.
    assert catalog.load_rows(spark, db, "warehouse", sites) == 1
    assert catalog.table_scan(spark, db, "warehouse").count() == 0

    orders = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 5, 1, dt.datetime(2020, 1, 1))],
        "order_id long, registration_date date, customer_id long, salesperson_id long, loaded_at timestamp_ntz",
    )
    staff = spark.createDataFrame(
        [(1, "C1", "Ana", None, "T", None, "Vendedor", dt.date(1990, 1, 1), 1, None, 1)],
        SPECS["employee"].schema,
    )
    assert catalog.load_rows(spark, db, "warehouse", sites.where("warehouse_id = 1")) == 0
    assert catalog.load_rows(spark, db, "employee", staff) == 0
    # The order's customer is not stored yet: its customer_id foreign key breaks.
    assert catalog.load_rows(spark, db, "sales_order", orders) == 1
    buyers = spark.createDataFrame(
        [(5, "Buyer", None, None, None, None, None, 1)], SPECS["customer"].schema
    )
    assert catalog.load_rows(spark, db, "customer", buyers) == 0
    assert catalog.load_rows(spark, db, "sales_order", orders) == 0
    assert catalog.table_scan(spark, db, "sales_order").first().status == "Pendente"

    # Carrier names and tax numbers are unique; hourly costs are not negative.
    carriers = spark.createDataFrame(
        [(1, "Fast", "500", None, Decimal("20.00")), (2, "Fast", "501", None, Decimal("-1.00"))],
        SPECS["carrier"].schema,
    )
    assert catalog.load_rows(spark, db, "carrier", carriers) == 3
    assert catalog.load_rows(spark, db, "carrier", carriers.where("carrier_id = 1")) == 0
    trips = spark.createDataFrame(
        [(1, 1, 77, dt.datetime(2020, 1, 2, 8, 0), Decimal("2.50"))], SPECS["transport"].schema
    )
    # Dispatch note 77 does not exist.
    assert catalog.load_rows(spark, db, "transport", trips) == 1

    catalog.drop_tables(spark, db)
    catalog.drop_tables(spark, db)
    assert not spark.catalog.tableExists(f"{db}.geo_zone")
