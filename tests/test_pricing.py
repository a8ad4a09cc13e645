"""Price period checks against SQL, plus edge cases of the range join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.plans import pricing as pr
from stockroom.sources.schema import SPECS
from tests.conftest import rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize(
    "report,sql",
    [(pr.price_period_overlaps, pr.PRICE_PERIOD_OVERLAPS_SQL), (pr.open_price_mismatch, pr.OPEN_PRICE_MISMATCH_SQL)],
    ids=["price_period_overlaps", "open_price_mismatch"],
)
def test_matches_sql(spark, sf_dir, duck, report, sql):
    want = rows_of_duck(duck, sql)
    assert want
    same_rows(rows_of_spark(report(spark, sf_dir)), want)


def test_overlap_edge_cases(spark):
    d = dt.date
    rows = [
        (1, 7, Decimal("1"), d(2020, 1, 1), d(2020, 12, 31)),
        (2, 7, Decimal("1"), d(2020, 12, 31), None),  # one shared day with 1
        (3, 7, Decimal("1"), d(2022, 1, 1), None),  # open, shares forever with 2
        (4, 7, Decimal("1"), d(2021, 5, 1), d(2021, 4, 1)),  # ends before it starts
        (5, 8, Decimal("1"), d(2020, 1, 1), d(2020, 1, 1)),  # other product
        (6, 8, Decimal("1"), d(2020, 1, 2), d(2020, 3, 1)),  # adjacent, no shared day
    ]
    t = {"price_history": spark.createDataFrame(rows, SPECS["price_history"].schema)}
    # split_rows=1 forces every (product, bucket) group to be spread over parts.
    for split_rows in (2000, 1):
        got = sorted(rows_of_spark(pr.price_period_overlaps(spark, t, bucket_days=30, split_rows=split_rows)))
        assert got == [(7, 1, 2, 1), (7, 2, 3, None)]
