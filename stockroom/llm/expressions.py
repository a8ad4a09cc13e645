"""Column expressions that use a value or a lookup table more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def with_table(df: DataFrame, table: Column, out: str, use: Callable[[Column], Column]) -> DataFrame:
    """Add ``use(table)``, where ``table`` is a scalar subquery.

    Array functions take no subquery directly, so it passes through a column of
    its own, which the optimizer folds away again.
    """
    held = f"table of {out}"
    return df.withColumn(held, table).withColumn(out, given(F.col(held), use)).drop(held)
