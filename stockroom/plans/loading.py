"""Loading raw batches into typed tables, whole or with a quarantine, restartably.

Layout under a target folder (shared storage on a cluster)::

    typed/<table>/attempt=<attempt>/        accepted rows, stored types
    quarantine/<table>/attempt=<attempt>/   rejected rows with their reasons
    _commits/<table>-<batch>/             one JSON record per finished (table, batch)

A batch is the input files that no earlier batch of the table held, or, for
DataFrames, what the caller names so.  Each attempt writes folders of its own,
which count only once a commit record names them, so what a killed attempt left
behind is never read and each batch is stored exactly once however often a load
runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.columns import key_text, named_flags
from stockroom.plans.quality import annotate, apply_defaults, conform, conversion_flags, type_flags
from stockroom.session import work_dir
from stockroom.sources.schema import ALL_TABLES, LOAD_ORDER, SPECS, TRANSPORT_TABLES, references_within
from stockroom.sources.tables import Source, TextTables, if_present, tables_from

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("accepted", T.LongType()),
        T.StructField("quarantined", T.LongType()),
    ]
)


class TableStore:
    """Typed and quarantine tables under one target folder, with a commit log."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def commits(self, name: str) -> DataFrame:
        """Records of the finished batches of one table."""
        found = if_present(lambda: self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.target}/_commits/{name}-*"))
        return found if found is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def incoming(
        self, t: Mapping, source: Source, name: str, batch: str | None = None
    ) -> tuple[str | None, list[str], DataFrame]:
        """What is still to be loaded of a table: the batch's id, its files and its rows.

        The id is None if nothing is new.  Only the names of new files come to
        the driver, which lists them for reading anyway.
        """
        done = self.commits(name)
        if not isinstance(source, str):
            if batch is None:
                raise ValueError("Name the batch when loading DataFrames")
            return (batch if done.where(F.col("batch") == batch).isEmpty() else None), [], t[name]
        files = t.files(name).join(done.select(F.explode("files").alias("state")), "state", "left_anti").collect()
        if not files:
            return None, [], t[name]
        states = sorted(file.state for file in files)
        return hashlib.sha256("\n".join(states).encode()).hexdigest()[:16], states, t.read(name, [f.path for f in files])

    def write_batch(self, name: str, typed: DataFrame, rejected: DataFrame | None) -> str:
        """Write one batch's rows; they count once :meth:`commit` gets the returned attempt."""
        attempt = f"a{uuid.uuid4().hex}"
        typed.write.parquet(f"{self.target}/typed/{name}/attempt={attempt}")
        if rejected is not None:
            rejected.write.parquet(f"{self.target}/quarantine/{name}/attempt={attempt}")
        return attempt

    def write_and_commit(self, name: str, batch: str, files: list[str], typed: DataFrame, rejected: DataFrame) -> None:
        """Write a batch and make it count, with the numbers of rows that were written."""
        attempt = self.write_batch(name, typed, rejected)
        written = [
            self.spark.read.schema(rows.schema).parquet(f"{self.target}/{kind}/{name}/attempt={attempt}").count()
            for kind, rows in (("typed", typed), ("quarantine", rejected))
        ]
        self.commit(name, batch, attempt, files, *written)

    def commit(
        self, name: str, batch: str, attempt: str, files: list[str], accepted: int, quarantined: int
    ) -> None:
        record = self.spark.createDataFrame(
            [(name, batch, attempt, files, accepted, quarantined)], COMMIT_SCHEMA
        )
        # One folder per (table, batch): a batch committed again replaces its record.
        record.coalesce(1).write.mode("overwrite").json(f"{self.target}/_commits/{name}-{batch}")

    def _read(self, kind: str, name: str, schema: T.StructType) -> DataFrame:
        """Committed rows of a table of one kind, with the ``batch`` they came in."""
        stored = T.StructType([*schema, T.StructField("attempt", T.StringType())])
        rows = if_present(
            lambda: self.spark.read.schema(stored).parquet(f"{self.target}/{kind}/{name}")
        )
        if rows is None:
            rows = self.spark.createDataFrame([], stored)
        return rows.join(self.commits(name).select("attempt", "batch"), "attempt").drop("attempt")

    def batch_counts(self, name: str) -> DataFrame:
        """Rows of every batch in the typed and the quarantine table."""
        kinds = [
            self._read(kind, name, T.StructType([])).select("batch", F.lit(kind).alias("kind"))
            for kind in ("typed", "quarantine")
        ]
        return kinds[0].unionByName(kinds[1]).groupBy("batch").agg(
            F.count(F.when(F.col("kind") == "typed", 1)).alias("rows_accepted"),
            F.count(F.when(F.col("kind") == "quarantine", 1)).alias("rows_quarantined"),
        )

    def typed(self, name: str) -> DataFrame:
        """Committed rows of a typed table."""
        return self._read("typed", name, SPECS[name].typed_schema).drop("batch")

    def quarantine(self, name: str) -> DataFrame:
        """Committed rejected rows of a table, with their key text and reasons."""
        return self._quarantine(name, SPECS[name].schema)

    def quarantined_text(self, name: str) -> DataFrame:
        """Committed rejected rows of a table loaded from text, every value as received."""
        return self._quarantine(name, T.StructType([T.StructField(c, T.StringType()) for c in SPECS[name].column_names]))

    def _quarantine(self, name: str, columns: T.StructType) -> DataFrame:
        schema = T.StructType(
            list(columns)
            + [
                T.StructField("row_key", T.StringType()),
                T.StructField("reasons", T.ArrayType(T.StringType())),
            ]
        )
        return self._read("quarantine", name, schema).drop("batch")

    def stored(self, tables: Iterable[str] = LOAD_ORDER) -> dict[str, DataFrame]:
        """Committed typed rows of every table, in raw column types for key checks."""
        return {name: self.typed(name).select(*SPECS[name].key, *SPECS[name].unique) for name in tables}


def for_each_table(names: Iterable[str], work: Callable[[str], object], parallel: int = 8) -> list:
    """Run independent per-table jobs from a few driver threads, keeping input order.

    Spark runs jobs submitted from several threads side by side, so small
    tables do not wait behind large ones and per-job latency overlaps.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return list(pool.map(work, names))


def load_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tables: Iterable[str] = LOAD_ORDER,
    today: dt.date | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Validate the new rows of each table as one batch; append it whole only if it breaks no rule.

    From a folder, a batch is the files not yet loaded into ``target``; for
    DataFrames, ``batch`` names it.  Keys are checked across the batch and the
    rows already stored; the decision for one table does not depend on its
    parents'.  Returns one row per table: rows_in, violations, rows_written.
    """
    t = tables_from(spark, source)
    store = TableStore(spark, target or work_dir(spark, "load"))
    stored = store.stored()

    def load_one(name: str) -> tuple:
        spec = SPECS[name]
        found, files, rows = store.incoming(t, source, name, batch)
        if found is None:
            return (name, 0, 0, 0)
        checked = annotate(ChainMap({name: rows}, t), name, stored, today).persist()
        rows_in, violations = checked.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.size("reasons")), F.lit(0))
        ).first()
        if violations == 0:
            attempt = store.write_batch(name, conform(checked.select(*spec.column_names), spec), None)
            store.commit(name, found, attempt, files, rows_in, 0)
        checked.unpersist()
        return (name, int(rows_in), int(violations), int(rows_in) if violations == 0 else 0)

    results = for_each_table(tables, load_one)
    schema = "table_name string, rows_in bigint, violations bigint, rows_written bigint"
    return spark.createDataFrame(results, schema)


def quarantine_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tables: Iterable[str] = LOAD_ORDER,
    today: dt.date | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load rule-abiding new rows to typed tables and the rest, with reasons, to quarantine.

    Keys are checked across the batch and the rows already stored, references
    against the parent's raw rows, accepted or not.  What ``target`` holds
    already is skipped, so a rerun after a stop completes the load without
    writing any row twice.  Returns one row per stored row, read back from the
    target: table_name, row_key, accepted, reasons.
    """
    t = tables_from(spark, source)
    store = TableStore(spark, target or work_dir(spark, "quarantine"))
    run_quarantine(store, t, source, tables, today, batch)
    return stored_rows(store)


def run_quarantine(
    store: TableStore,
    t: Mapping,
    source: Source,
    tables: Iterable[str],
    today: dt.date | None = None,
    batch: str | None = None,
    known: Iterable[str] = LOAD_ORDER,
) -> None:
    """Quarantine-load what is new in every table, tables side by side.

    References to tables other than the ``known`` ones are not checked.
    """
    tables = list(tables)
    parents = {ref.parent for name in tables for ref in references_within(SPECS[name], known)}
    stored = store.stored({*tables, *parents})

    def load_one(name: str) -> None:
        found, files, rows = store.incoming(t, source, name, batch)
        if found is None:
            return
        spec = SPECS[name]
        checked = annotate(ChainMap({name: rows}, t), name, stored, today, known).persist()
        good = checked.where(F.size("reasons") == 0)
        bad = checked.where(F.size("reasons") > 0)
        attempt = store.write_batch(
            name,
            conform(good.select(*spec.column_names), spec),
            bad.select(*spec.column_names, "row_key", "reasons"),
        )
        counts = checked.agg(
            F.count(F.when(F.size("reasons") == 0, 1)), F.count(F.when(F.size("reasons") > 0, 1))
        ).first()
        store.commit(name, found, attempt, files, int(counts[0]), int(counts[1]))
        checked.unpersist()

    for_each_table(tables, load_one)


def load_transport_feed(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Load carriers, customers and transports: valid rows typed, the others quarantined with reasons.

    Areas and dispatch notes are looked up in their raw rows.  Returns one row
    per stored row, as :func:`quarantine_load` does.
    """
    t = tables_from(spark, source)
    store = TableStore(spark, target or work_dir(spark, "transport"))
    known = ("geo_zone", "dispatch_note", *TRANSPORT_TABLES)
    run_quarantine(store, t, source, TRANSPORT_TABLES, known=known)
    return stored_rows(store, TRANSPORT_TABLES)


def load_text_tables(
    spark: SparkSession, folder: str, target: str | None = None, tables: Iterable[str] = ALL_TABLES
) -> DataFrame:
    """Load text files into typed tables; rows with malformed values go to quarantine as received.

    Only the form of values is checked: ``reasons`` names every value that is
    present but does not read as its column's type.  Files that ``target`` holds
    already are skipped.  Returns one row per stored row: table_name, row_key (the
    first column's text), accepted, reasons.
    """
    t = TextTables(spark, folder)
    store = TableStore(spark, target or work_dir(spark, "text-load"))

    def load_one(name: str) -> None:
        found, files, rows = store.incoming(t, folder, name)
        if found is None:
            return
        spec = SPECS[name]
        malformed = named_flags(conversion_flags(rows, spec) + type_flags(spec))
        checked = rows.select("*", F.col(spec.column_names[0]).alias("row_key"), F.array_sort(malformed).alias("reasons"))
        good = checked.where(F.size("reasons") == 0)
        typed = conform(apply_defaults(good.select(*spec.column_names), spec), spec)
        store.write_and_commit(name, found, files, typed, checked.where(F.size("reasons") > 0))

    tables = list(tables)
    for_each_table(tables, load_one)
    stored = []
    for name in tables:
        label = F.lit(SPECS[name].feed or name).alias("table_name")
        key = F.col(SPECS[name].column_names[0]).cast("string").alias("row_key")
        stored += [
            store.typed(name).select(label, key, F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")),
            store.quarantined_text(name).select(label, "row_key", F.lit(False).alias("accepted"), "reasons"),
        ]
    return reduce(DataFrame.unionAll, stored)


def load_batches(
    spark: SparkSession, name: str, batches: Mapping[str, DataFrame], parents: Mapping, target: str
) -> DataFrame:
    """Quarantine-load named batches of one table in turn, each checked against those before it.

    A batch that ``target`` holds already is left as it is.  Returns the rows of
    every batch in the typed and the quarantine table.
    """
    store = TableStore(spark, target)
    for batch, rows in batches.items():
        t = ChainMap({name: rows}, parents)
        run_quarantine(store, t, t, [name], batch=batch)
    return store.batch_counts(name)


def stored_rows(store: TableStore, tables: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Every committed row of the typed and quarantine tables, with key text and reasons."""
    frames = []
    for name in tables:
        spec = SPECS[name]
        frames.append(
            store.typed(name).select(
                F.lit(spec.feed or name).alias("table_name"),
                key_text(spec.key).alias("row_key"),
                F.lit(True).alias("accepted"),
                F.array().cast("array<string>").alias("reasons"),
            )
        )
        frames.append(
            store.quarantine(name).select(
                F.lit(spec.feed or name).alias("table_name"), "row_key", F.lit(False).alias("accepted"), "reasons"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_counts(store: TableStore, tables: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Rows per typed and quarantine table, read from the committed batches.

    Every table is listed, with zeros when nothing of it is stored.
    """
    tables = list(tables)
    counts = (
        stored_rows(store, tables)
        .groupBy("table_name")
        .agg(
            F.count(F.when(F.col("accepted"), 1)).alias("rows_accepted"),
            F.count(F.when(~F.col("accepted"), 1)).alias("rows_quarantined"),
        )
    )
    names = store.spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_accepted", F.lit(0)).alias("rows_accepted"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
    )


def resume_load(
    spark: SparkSession, source: Source, target: str | None = None, today: dt.date | None = None
) -> DataFrame:
    """Run (or rerun) the quarantine load into ``target`` and report stored row counts.

    Tables and batches already committed in ``target`` are left unchanged;
    what a stopped run left half-written is never read.
    """
    t = tables_from(spark, source)
    store = TableStore(spark, target or work_dir(spark, "quarantine"))
    run_quarantine(store, t, source, LOAD_ORDER, today)
    return stored_counts(store)
