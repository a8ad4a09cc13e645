"""The typed tables as catalog tables: create, read, append validated batches, drop.

Tables are external Parquet tables under a location the caller chooses, so
they live on shared storage and survive the session.  ``load_rows`` checks a
batch against every declared rule, with keys checked across the batch and the
rows already in the catalog table, and appends it only when nothing breaks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.quality import annotate, apply_defaults, conform
from stockroom.sources.schema import ALL_TABLES, SPECS


def create_tables(
    spark: SparkSession, database: str, location: str, tables: Sequence[str] = ALL_TABLES
) -> list[str]:
    """Create the database and the declared tables, typed and empty, parents first; safe to repeat."""
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name in tables:
        full = f"{database}.{name}"
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(
                full, path=f"{location}/{name}", source="parquet", schema=SPECS[name].typed_schema
            )
        names.append(full)
    return names


def table_scan(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a typed catalog table."""
    return spark.table(f"{database}.{name}")


def load_rows(
    spark: SparkSession, database: str, name: str, rows: DataFrame, today: dt.date | None = None
) -> int:
    """Append a batch to a catalog table if it breaks no declared rule.

    Omitted columns get their declared defaults.  Returns the number of
    violations; when it is above 0 nothing is written.
    """
    spec = SPECS[name]
    stored = {
        n: table_scan(spark, database, n).select(*SPECS[n].key, *SPECS[n].unique)
        for n in ALL_TABLES
    }
    frames = {
        n: spark.createDataFrame([], SPECS[n].schema) for n in ALL_TABLES if n != name
    }
    batch = apply_defaults(rows, spec, today).persist()
    frames[name] = batch
    violations = annotate(frames, name, stored, today, tables=ALL_TABLES).agg(
        F.coalesce(F.sum(F.size("reasons")), F.lit(0))
    ).first()[0]
    if violations == 0:
        conform(batch, spec).write.insertInto(f"{database}.{name}")
    batch.unpersist()
    return int(violations)


def drop_tables(spark: SparkSession, database: str, tables: Sequence[str] = ALL_TABLES) -> None:
    """Drop the tables, children before parents; safe to repeat."""
    for name in reversed(tables):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
