"""Data-quality checks of raw landing rows against the declared table rules.

Parquet tables enforce neither keys nor check rules, and accept nulls into
declared not-null columns, so every declared rule is checked here as a
set-based Spark job:

* row rules (types, not-null, checks, lengths) are column expressions
  evaluated in one pass over the table;
* key rules (primary key, unique, foreign key) are aggregations and anti or
  outer joins against distinct key sets, never row-by-row lookups.

Every violation carries a rule name (``not_null:<column>``, ``primary_key``,
``unique:<column>``, ``foreign_key:<reference>``, ``check:<column>``,
``length:<column>``, ``type:<column>``) and the row's key as text.  Stored rows
already loaded can be passed as ``stored`` (a mapping of table name to
DataFrame) so that keys are checked across the stored and incoming rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.columns import (
    converted,
    invalid_text,
    key_text,
    named_flags,
    time_text_seconds,
    typed_value,
)
from stockroom.operators.relational import spread
from stockroom.session import work_dir
from stockroom.sources.schema import LOAD_ORDER, SPECS, TableSpec, references_within
from stockroom.sources.tables import Source, tables_from


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(spec: TableSpec) -> Column:
    """The declared key values of a row as text joined by '|'."""
    return key_text(spec.key)


def apply_defaults(
    df: DataFrame, spec: TableSpec, today: dt.date | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Add declared defaults for columns the batch omits; explicit nulls stay null.

    Omitted columns without a default are added as nulls, so that the not-null
    check reports them.  Columns come out in declared order and type; a value that
    does not fit its type becomes null (:func:`conversion_flags` tells which).
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(converted(df, c.name, c.dtype).alias(c.name))
            continue
        default = spec.defaults.get(c.name)
        if default == "current_date":
            value = F.lit(today) if today is not None else F.current_date()
        elif default is not None:
            value = F.lit(default)
        else:
            value = F.lit(None)
        cols.append(value.cast(c.dtype).alias(c.name))
    return df.select(*cols, *keep)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert raw columns to their stored types: times of day to seconds, dates with times to timestamps."""
    cols = []
    for c in spec.columns:
        target = spec.typed_columns.get(c.name)
        if target is None:
            cols.append(F.col(c.name))
        else:
            cols.append(typed_value(c.name, target).cast(target).alias(c.name))
    return df.select(*cols)


def conversion_flags(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    """Values present in a batch that do not fit the declared type of their column."""
    return [
        (f"type:{c.name}", F.col(c.name).isNotNull() & converted(df, c.name, c.dtype).isNull())
        for c in spec.columns
        if c.name in df.columns and df.schema[c.name].dataType != c.dtype
    ]


def type_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"type:{name}", invalid_text(name, target)) for name, target in spec.typed_columns.items()]


def not_null_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"not_null:{name}", F.col(name).isNull()) for name in spec.not_null]


def rule_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    """Only a false condition breaks a rule; an unknown (null) one passes."""
    return [(r.name, ~F.expr(r.condition)) for r in spec.rules]


def length_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"length:{name}", F.length(name) > n) for name, n in spec.lengths]


def row_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return type_flags(spec) + not_null_flags(spec) + rule_flags(spec) + length_flags(spec)


def _keys_with_stored(df: DataFrame, stored: Mapping | None, name: str, cols) -> DataFrame:
    keys = df.select(*cols)
    if stored is not None and name in stored:
        keys = keys.unionByName(stored[name].select(*cols))
    return keys


def _not_null_all(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def repeated_keys(df: DataFrame, cols, stored: Mapping | None = None, name: str | None = None):
    """Key values held by two or more rows (incoming plus stored), with their count."""
    keys = spread(_keys_with_stored(df, stored, name, list(cols)), *cols)
    return (
        keys.where(_not_null_all(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def parent_keys(t: Mapping, spec_ref, stored: Mapping | None = None) -> DataFrame:
    """Key values of a reference's parent (raw plus stored), repeated ones too, named as the child columns."""
    keys = _keys_with_stored(t[spec_ref.parent], stored, spec_ref.parent, list(spec_ref.parent_columns))
    return keys.select(
        *[F.col(p).alias(c) for p, c in zip(spec_ref.parent_columns, spec_ref.columns)]
    )


def conform_types(spark: SparkSession, source: Source) -> DataFrame:
    """Dispatch time text as seconds since midnight, flagging present but invalid values."""
    t = tables_from(spark, source)
    return t["dispatch_note"].select(
        "dispatch_id",
        "creation_time",
        time_text_seconds("creation_time").alias("seconds"),
        invalid_text("creation_time", T.IntegerType()).alias("violation"),
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """One row per raw row and declared not-null column left empty."""
    t = tables_from(spark, source)
    frames = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        flags = [(c, F.col(c).isNull()) for c in spec.not_null]
        frames.append(
            t[name].select(
                F.lit(name).alias("table_name"),
                F.explode(named_flags(flags)).alias("column_name"),
                row_key(spec).alias("row_key"),
            )
        )
    return _union(frames)


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """One row per raw row and declared check rule it breaks."""
    t = tables_from(spark, source)
    frames = [
        t[name].select(
            F.lit(name).alias("table_name"),
            F.explode(named_flags(rule_flags(SPECS[name]))).alias("rule"),
            row_key(SPECS[name]).alias("row_key"),
        )
        for name in LOAD_ORDER
        if SPECS[name].rules
    ]
    return _union(frames)


def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """One row per raw text value longer than its declared maximum (in characters)."""
    t = tables_from(spark, source)
    frames = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        if not spec.lengths:
            continue
        over = [
            F.when(
                F.length(c) > n,
                F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length")),
            )
            for c, n in spec.lengths
        ]
        frames.append(
            t[name]
            .select(row_key(spec).alias("row_key"), F.explode(F.array_compact(F.array(*over))).alias("v"))
            .select(
                F.lit(name).alias("table_name"), "v.column_name", "row_key", "v.length"
            )
        )
    return _union(frames)


def check_primary_key(
    spark: SparkSession, source: Source, stored: Mapping | None = None
) -> DataFrame:
    """Declared key values held by two or more rows among incoming and stored rows."""
    t = tables_from(spark, source)
    frames = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        frames.append(
            repeated_keys(t[name], spec.key, stored, name).select(
                F.lit(name).alias("table_name"), row_key(spec).alias("row_key"), "occurrences"
            )
        )
    return _union(frames)


def check_unique(spark: SparkSession, source: Source, stored: Mapping | None = None) -> DataFrame:
    """Values of declared unique columns held by two or more rows (exact text)."""
    t = tables_from(spark, source)
    frames = []
    for name in LOAD_ORDER:
        for c in SPECS[name].unique:
            frames.append(
                repeated_keys(t[name], [c], stored, name).select(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    "occurrences",
                )
            )
    return _union(frames)


def check_foreign_key(
    spark: SparkSession, source: Source, stored: Mapping | None = None
) -> DataFrame:
    """One row per raw row and reference whose parent key exists neither raw nor stored."""
    t = tables_from(spark, source)
    frames = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        for ref in references_within(spec, LOAD_ORDER):
            cols = list(ref.columns)
            frames.append(
                t[name]
                .where(_not_null_all(cols))
                .join(spread(parent_keys(t, ref, stored), *cols, joined=t[name]), cols, "left_anti")
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(ref.name).alias("reference"),
                    row_key(spec).alias("row_key"),
                    key_text(cols).alias("missing_value"),
                )
            )
    return _union(frames)


def _with_row_reasons(rows: DataFrame, spec: TableSpec, today: dt.date | None) -> DataFrame:
    """Rows in their declared types with ``__row_reasons``, the rules that each breaks by itself.

    A malformed value is reported as such, not as a missing one.
    """
    malformed = conversion_flags(rows, spec)
    if not malformed:
        return apply_defaults(rows, spec, today).withColumn("__row_reasons", named_flags(row_flags(spec)))
    kept = apply_defaults(rows.withColumn("__malformed", named_flags(malformed)), spec, today, keep=["__malformed"])
    missing = F.transform("__malformed", lambda reason: F.replace(reason, F.lit("type:"), F.lit("not_null:")))
    found = F.array_except(named_flags(row_flags(spec)), missing)
    return kept.withColumn("__row_reasons", F.concat("__malformed", found)).drop("__malformed")


def _stored(broken: DataFrame) -> DataFrame:
    """Broken key values, written down so that Spark knows how few they are before it plans a join with them."""
    path = work_dir(broken.sparkSession, "broken-keys")
    broken.write.parquet(path)
    return broken.sparkSession.read.schema(broken.schema).parquet(path)


def annotate(
    t: Mapping,
    name: str,
    stored: Mapping | None = None,
    today: dt.date | None = None,
    tables=LOAD_ORDER,
) -> DataFrame:
    """Raw rows of one table with ``row_key`` and the sorted, distinct ``reasons`` they break.

    Key rules are checked on the key columns alone.  Whole rows meet only the key
    values that break a rule, in outer joins which keep each raw row exactly once
    and move no row while such values are few.  References are checked when their
    parent is among ``tables``.
    """
    spec = SPECS[name]
    rows = _with_row_reasons(t[name], spec, today).withColumn("row_key", row_key(spec))
    df = rows
    key_flags = []
    dup = _stored(repeated_keys(rows, spec.key, stored, name).select(*spec.key))
    df = df.join(dup.withColumn("__pk", F.lit(True)), list(spec.key), "left")
    key_flags.append(("primary_key", F.col("__pk")))
    for i, c in enumerate(spec.unique):
        flag = f"__uq{i}"
        dup = _stored(repeated_keys(rows, [c], stored, name).select(c))
        df = df.join(dup.withColumn(flag, F.lit(True)), c, "left")
        key_flags.append((f"unique:{c}", F.col(flag)))
    for i, ref in enumerate(references_within(spec, tables)):
        flag = f"__fk{i}"
        cols = list(ref.columns)
        parents = spread(parent_keys(t, ref, stored), *cols, joined=rows)
        missing = _stored(rows.select(*cols).where(_not_null_all(cols)).join(parents, cols, "left_anti").distinct())
        df = df.join(missing.withColumn(flag, F.lit(True)), cols, "left")
        key_flags.append((f"foreign_key:{ref.name}", F.col(flag)))
    reasons = F.array_sort(
        F.array_distinct(F.concat(F.col("__row_reasons"), named_flags(key_flags)))
    )
    return df.select(*spec.column_names, "row_key", reasons.alias("reasons"))


def quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rows breaking each declared rule, per table and rule, over all twelve tables."""
    t = tables_from(spark, source)
    frames = [
        annotate(t, name)
        .select(F.lit(name).alias("table_name"), F.explode("reasons").alias("rule"))
        for name in LOAD_ORDER
    ]
    return _union(frames).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# Plain SQL statements of the same checks, written from the declared rules.

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _sql_key(spec: TableSpec) -> str:
    return " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in spec.key)


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _time_seconds_sql(col: str) -> str:
    t = f"trim({col}, {_WS})"
    short = f"regexp_full_match({t}, '[0-9]{{1,2}}:[0-5][0-9]')"
    long = f"regexp_full_match({t}, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')"
    h = f"CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"CAST(split_part({t}, ':', 2) AS INTEGER)"
    s = f"CAST(split_part({t}, ':', 3) AS INTEGER)"
    return (
        f"CASE WHEN {short} AND {h} <= 23 THEN {h} * 3600 + {m} * 60 "
        f"WHEN {long} AND {h} <= 23 THEN {h} * 3600 + {m} * 60 + {s} END"
    )


CONFORM_TYPES_SQL = f"""
SELECT dispatch_id, creation_time, {_time_seconds_sql('creation_time')} AS seconds,
       creation_time IS NOT NULL AND ({_time_seconds_sql('creation_time')}) IS NULL AS violation
FROM dispatch_note
"""

CHECK_NOT_NULL_SQL = _sql_union(
    [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, {_sql_key(SPECS[name])} AS row_key "
        f"FROM {name} WHERE {c} IS NULL"
        for name in LOAD_ORDER
        for c in SPECS[name].not_null
    ]
)

CHECK_ROW_RULES_SQL = _sql_union(
    [
        f"SELECT '{name}' AS table_name, '{r.name}' AS rule, {_sql_key(SPECS[name])} AS row_key "
        f"FROM {name} WHERE NOT ({r.condition})"
        for name in LOAD_ORDER
        for r in SPECS[name].rules
    ]
)

CHECK_LENGTH_SQL = _sql_union(
    [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, {_sql_key(SPECS[name])} AS row_key, "
        f"CAST(length({c}) AS INTEGER) AS length FROM {name} WHERE length({c}) > {n}"
        for name in LOAD_ORDER
        for c, n in SPECS[name].lengths
    ]
)


def _pk_sql(name: str) -> str:
    spec = SPECS[name]
    cols = ", ".join(spec.key)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
    return (
        f"SELECT '{name}' AS table_name, {_sql_key(spec)} AS row_key, COUNT(*) AS occurrences "
        f"FROM {name} WHERE {nn} GROUP BY {cols} HAVING COUNT(*) > 1"
    )


CHECK_PRIMARY_KEY_SQL = _sql_union([_pk_sql(name) for name in LOAD_ORDER])

CHECK_UNIQUE_SQL = _sql_union(
    [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"COUNT(*) AS occurrences FROM {name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
        for name in LOAD_ORDER
        for c in SPECS[name].unique
    ]
)


def _fk_sql(name: str, ref) -> str:
    spec = SPECS[name]
    nn = " AND ".join(f"c.{c} IS NOT NULL" for c in ref.columns)
    match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(ref.parent_columns, ref.columns))
    missing = " || '|' || ".join(f"CAST(c.{c} AS VARCHAR)" for c in ref.columns)
    key = " || '|' || ".join(f"COALESCE(CAST(c.{c} AS VARCHAR), '')" for c in spec.key)
    return (
        f"SELECT '{name}' AS table_name, '{ref.name}' AS reference, {key} AS row_key, "
        f"{missing} AS missing_value FROM {name} c WHERE {nn} "
        f"AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match})"
    )


CHECK_FOREIGN_KEY_SQL = _sql_union(
    [_fk_sql(name, ref) for name in LOAD_ORDER for ref in references_within(SPECS[name], LOAD_ORDER)]
)

QUALITY_SUMMARY_SQL = f"""
SELECT table_name, rule, CAST(SUM(n) AS BIGINT) AS violations FROM (
  SELECT 'dispatch_note' AS table_name, 'type:creation_time' AS rule, COUNT(*) AS n
    FROM ({CONFORM_TYPES_SQL}) WHERE violation
  UNION ALL SELECT table_name, 'not_null:' || column_name, COUNT(*) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 1, 2
  UNION ALL SELECT table_name, rule, COUNT(*) FROM ({CHECK_ROW_RULES_SQL}) GROUP BY 1, 2
  UNION ALL SELECT table_name, 'length:' || column_name, COUNT(*) FROM ({CHECK_LENGTH_SQL}) GROUP BY 1, 2
  UNION ALL SELECT table_name, 'primary_key', SUM(occurrences) FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'unique:' || column_name, SUM(occurrences) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1, 2
  UNION ALL SELECT table_name, 'foreign_key:' || reference, COUNT(*) FROM ({CHECK_FOREIGN_KEY_SQL}) GROUP BY 1, 2
) GROUP BY 1, 2 HAVING SUM(n) > 0
"""
