"""Relational building blocks the reports are made of.

Each helper is a composition of DataFrame operations planned by Catalyst.
Single values (a best key, a maximum, a benchmark) are returned as scalar
subquery columns: Spark runs the subquery once and uses its one value as a
literal, so no cross join and no driver-side ``collect`` is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: So many rows of a table one task may sort or hash at a time, which takes it some 100 MB.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, *keys: str, joined: DataFrame | None = None) -> DataFrame:
    """Deal the rows by their ``keys`` over so many tasks that each gets about ``ROWS_PER_TASK`` at most.

    Spark reads files and merges shuffled partitions by compressed size.  Rows of
    ids and small numbers compress so well that a task would have to hold many
    millions of them, and more the larger the table is.  Joins and groups on the
    same keys use the rows as they lie.  ``joined`` is a table that ``df`` then meets
    by these keys and that may be the larger one.  The rows are counted first, which
    for stored tables reads no data; few rows are left where they are.
    """
    session = df.sparkSession
    rows = max(side.count() for side in (df, joined) if side is not None)
    if rows <= ROWS_PER_TASK * session.sparkContext.defaultParallelism:
        return df
    parts = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def top_key(df: DataFrame, key: str, measure: Column) -> Column:
    """Scalar column: the ``key`` whose aggregate ``measure`` is largest.

    Ties go to the smallest key.  Spark plans this as a partial and final
    aggregate followed by a top-1 (``TakeOrderedAndProject``), not a full sort.
    """
    ranked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(measure.alias("__measure"))
        .orderBy(F.desc_nulls_last("__measure"), F.asc(key))
        .limit(1)
        .select(key)
    )
    return ranked.scalar()


def scalar_or(df: DataFrame, expr: Column, default) -> Column:
    """Scalar column of a one-value aggregate, ``default`` when it is null."""
    return F.coalesce(df.select(expr.alias("__v")).scalar(), F.lit(default))


def group_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key value."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def correlated_count(
    rows: DataFrame, facts: DataFrame, row_key: str, fact_key: str, name: str
) -> DataFrame:
    """Add to each row the number of fact rows with a matching key, 0 when none.

    The facts are aggregated before the join, so the join sees one row per key.
    """
    counts = group_counts(facts, fact_key, name).withColumnRenamed(fact_key, row_key)
    return rows.join(counts, row_key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def non_supervisors(employee: DataFrame) -> DataFrame:
    """Employee rows whose id is no one's (non-null) supervisor id."""
    bosses = (
        employee.where(F.col("supervisor_id").isNotNull())
        .select(F.col("supervisor_id").alias("employee_id"))
        .distinct()
    )
    return employee.join(bosses, "employee_id", "left_anti")


def supervisor_ids(employee: DataFrame) -> DataFrame:
    """Distinct non-null supervisor ids, as ``employee_id``."""
    return (
        employee.where(F.col("supervisor_id").isNotNull())
        .select(F.col("supervisor_id").alias("employee_id"))
        .distinct()
    )


def contains_all(
    pairs: DataFrame, required: DataFrame, group: str, item: str
) -> DataFrame:
    """Relational division: groups of ``pairs`` holding every item of ``required``.

    Returns the qualifying group values.  An empty required set gives no rows.
    """
    need = required.select(item).distinct()
    n_required = need.agg(F.count(F.lit(1))).scalar()
    held = (
        pairs.select(group, item)
        .join(need, item, "left_semi")
        .groupBy(group)
        .agg(F.countDistinct(item).alias("__held"))
    )
    return held.where((F.col("__held") == n_required) & (n_required > 0)).select(group)


def latest_version(
    df: DataFrame, key: str, version: str, values: Sequence[str | Column] = ()
) -> DataFrame:
    """One row per non-null ``key``, with the values of its greatest ``version``.

    Rows equal in key and version must be identical.  ``values`` names columns
    or gives named expressions; without any, all columns are kept.  The choice
    is an aggregate, so partial results are combined before the shuffle and a
    key with many versions never has to be gathered in one place.  Numbers,
    dates and flags are aggregated by hash; a text value makes Spark sort, so
    turn a text into a flag where a flag will do.
    """
    kept = values or [c for c in df.columns if c != key]
    rows = df.where(F.col(key).isNotNull()).select(key, F.col(version).alias("__version"), *kept)
    return rows.groupBy(key).agg(*[F.max_by(c, "__version").alias(c) for c in rows.columns[2:]])


def max_with_ties(df: DataFrame, measure: str, partition: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` equals the maximum, per partition or overall."""
    if partition:
        best = df.groupBy(*partition).agg(F.max(measure).alias("__best"))
        return (
            df.join(best, list(partition))
            .where(F.col(measure) == F.col("__best"))
            .drop("__best")
        )
    best = df.agg(F.max(measure)).scalar()
    return df.where(F.col(measure) == best)


def rows_or_fallback(df: DataFrame, fallback: DataFrame) -> DataFrame:
    """The rows of ``df``, or the ``fallback`` rows when ``df`` has none.

    Emptiness is a one-value scalar subquery (a count over at most one row),
    so no row of ``df`` is collected and no join with it is needed.
    """
    found = df.limit(1).agg(F.count(F.lit(1))).scalar()
    return df.unionByName(fallback.where(found == 0))


def split_self_join(
    df: DataFrame,
    keys: Sequence[str],
    left: dict[str, str],
    right: dict[str, str],
    split_rows: int = 2000,
) -> DataFrame:
    """Every (left row, right row) pair of ``df`` within the same ``keys`` group.

    ``left`` and ``right`` map columns of ``df`` to the names they take on
    each side.  A group with more than ``split_rows`` rows is split: its right
    rows are hashed into parts and each left row is repeated once per part,
    so the group's pairs are spread over several join keys (and tasks) instead
    of one.  Every pair still appears exactly once; small groups are not
    repeated at all.
    """
    keys = list(keys)
    parts = df.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / split_rows)).cast("int").alias("__parts")
    )
    placed = df.join(parts, keys).withColumn(
        "__part", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__parts")).cast("int")
    )
    a = placed.select(
        *keys,
        *[F.col(c).alias(n) for c, n in left.items()],
        F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part"),
    )
    b = placed.select(*keys, "__part", *[F.col(c).alias(n) for c, n in right.items()])
    return a.join(b, [*keys, "__part"]).drop("__part")
