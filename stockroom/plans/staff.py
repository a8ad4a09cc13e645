"""Reporting lines: who supervises whom, directly and through any number of steps.

Supervisor links may name nobody and may loop.  The full chain of every
employee is found by joining known paths end to end, which doubles their length
each round.  Each round is checkpointed to the shared checkpoint folder, which
keeps the plan short and lets a lost executor recompute from the last round
rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.relational import non_supervisors
from stockroom.session import checkpoint_root
from stockroom.sources.tables import Source, tables_from


def non_supervisor_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Employees nobody reports to."""
    t = tables_from(spark, source)
    return non_supervisors(t["employee"]).select("employee_id", "name", "category", "warehouse_id")


NON_SUPERVISOR_STAFF_SQL = """
SELECT employee_id, name, category, warehouse_id FROM employee
WHERE employee_id NOT IN (SELECT supervisor_id FROM employee WHERE supervisor_id IS NOT NULL)
"""


def span_of_control(spark: SparkSession, source: Source) -> DataFrame:
    """Direct reports per supervisor id, whether the id names an employee, and same-site reports.

    Reports are counted per (supervisor, warehouse) before meeting the
    supervisor rows, so a supervisor with very many reports adds one row per
    warehouse to the join, not one per report.
    """
    t = tables_from(spark, source)
    emp = t["employee"]
    reports = (
        emp.where(F.col("supervisor_id").isNotNull())
        .groupBy("supervisor_id", "warehouse_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bosses = emp.select(
        F.col("employee_id").alias("supervisor_id"), F.col("warehouse_id").alias("own_site")
    )
    per_boss = (
        reports.join(bosses, "supervisor_id", "left")
        .groupBy("supervisor_id")
        .agg(
            F.sum("n").alias("direct_reports"),
            F.max(F.col("own_site").isNotNull()).alias("known"),
            F.sum(F.when(F.col("warehouse_id") == F.col("own_site"), F.col("n")).otherwise(0)).alias(
                "same"
            ),
        )
    )
    return per_boss.select(
        "supervisor_id",
        "direct_reports",
        "known",
        F.when(F.col("known"), F.col("same")).cast("bigint").alias("direct_reports_same_warehouse"),
    )


SPAN_OF_CONTROL_SQL = """
SELECT r.supervisor_id, COUNT(*) AS direct_reports, MAX(b.employee_id) IS NOT NULL AS known,
       CASE WHEN MAX(b.employee_id) IS NOT NULL
            THEN COUNT(CASE WHEN r.warehouse_id = b.warehouse_id THEN 1 END) END AS direct_reports_same_warehouse
FROM employee r LEFT JOIN employee b ON b.employee_id = r.supervisor_id
WHERE r.supervisor_id IS NOT NULL
GROUP BY r.supervisor_id
"""


def supervisor_pairs(employee: DataFrame) -> DataFrame:
    """Every (employee_id, ancestor_id, depth) reachable along supervisor links.

    ``depth`` is the fewest links needed.  Each round doubles the length of the
    paths: those of the full length known so far are continued by every known
    path from their end.  Only pairs not seen before are kept, which also ends
    loops, so a tree of depth d takes about log2(d) rounds.
    """
    checkpoint_root(employee.sparkSession)
    pairs = (
        employee.where(F.col("supervisor_id").isNotNull())
        .select("employee_id", F.col("supervisor_id").alias("ancestor_id"), F.lit(1).alias("depth"))
        .distinct()
        .checkpoint()
    )
    newest, length = pairs, 1
    while not (longest := newest.where(F.col("depth") == length)).isEmpty():
        onward = pairs.select(
            F.col("employee_id").alias("ancestor_id"), F.col("ancestor_id").alias("next_id"), "depth"
        )
        newest = (
            longest.drop("depth")
            .join(onward, "ancestor_id")
            .groupBy("employee_id", F.col("next_id").alias("ancestor_id"))
            .agg((F.min("depth") + length).alias("depth"))
            .join(pairs.drop("depth"), ["employee_id", "ancestor_id"], "left_anti")
            .checkpoint()
        )
        pairs = pairs.unionByName(newest)
        length *= 2
    return pairs


def supervisor_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Every direct and indirect supervisor of every employee, with the fewest steps."""
    t = tables_from(spark, source)
    return supervisor_pairs(t["employee"])


# All (employee, ancestor) pairs with the fewest steps; a path never needs more
# steps than there are employees, which bounds the recursion on loops.
SUPERVISOR_PAIRS_CTE = """RECURSIVE r(employee_id, ancestor_id, depth) AS (
  SELECT employee_id, supervisor_id, 1 FROM employee WHERE supervisor_id IS NOT NULL
  UNION
  SELECT r.employee_id, e.supervisor_id, r.depth + 1
  FROM r JOIN employee e ON e.employee_id = r.ancestor_id
  WHERE e.supervisor_id IS NOT NULL AND r.depth < (SELECT COUNT(*) FROM employee)),
p AS (SELECT employee_id, ancestor_id, CAST(MIN(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2)"""

SUPERVISOR_CHAIN_SQL = f"""
WITH {SUPERVISOR_PAIRS_CTE}
SELECT employee_id, ancestor_id, depth FROM p
"""

ORG_HEADCOUNT_ROLLUP_SQL = f"""
WITH {SUPERVISOR_PAIRS_CTE}
SELECT ancestor_id AS supervisor_id, COUNT(CASE WHEN depth = 1 THEN 1 END) AS direct_reports,
       COUNT(CASE WHEN employee_id <> ancestor_id THEN 1 END) AS total_reports,
       CAST(MAX(CASE WHEN employee_id <> ancestor_id THEN depth END) AS INTEGER) AS levels
FROM p GROUP BY ancestor_id
"""

SUPERVISOR_CYCLES_SQL = f"""
WITH {SUPERVISOR_PAIRS_CTE},
m AS (SELECT a.employee_id, MIN(a.ancestor_id) AS mate FROM p a
      JOIN p b ON b.employee_id = a.ancestor_id AND b.ancestor_id = a.employee_id GROUP BY 1)
SELECT s.employee_id, LEAST(s.employee_id, m.mate) AS cycle_id, s.depth AS cycle_length
FROM p s JOIN m ON m.employee_id = s.employee_id WHERE s.employee_id = s.ancestor_id
"""


def org_headcount_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Direct and total headcount below every supervisor id, and the depth of its tree."""
    t = tables_from(spark, source)
    pairs = supervisor_pairs(t["employee"])
    below = F.col("employee_id") != F.col("ancestor_id")
    return pairs.groupBy(F.col("ancestor_id").alias("supervisor_id")).agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("direct_reports"),
        F.count(F.when(below, 1)).alias("total_reports"),
        F.max(F.when(below, F.col("depth"))).cast("int").alias("levels"),
    )


def supervisor_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Employees on a loop of supervisor links, the loop's length and its smallest member id."""
    t = tables_from(spark, source)
    pairs = supervisor_pairs(t["employee"])
    own = F.col("employee_id") == F.col("ancestor_id")
    # Everyone above a member of a loop is on that loop too.
    return (
        pairs.groupBy("employee_id")
        .agg(
            F.min("ancestor_id").alias("cycle_id"),
            F.min(F.when(own, F.col("depth"))).alias("cycle_length"),
        )
        .where(F.col("cycle_length").isNotNull())
    )
