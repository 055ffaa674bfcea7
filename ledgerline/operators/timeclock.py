"""Time-clock operators: missing clock-ins, backfill, hours ranking, open shifts.

A shift is one clock-in/clock-out pair of an employee; a NULL clock-out means
the shift is still open.  Shift rows may be delivered twice as exact copies,
and copies share their id, so every operator counts a shift id once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import assign_ids, micros_between, running_scan, ts_literal

# Expected-result SQL (DuckDB) for the reports below, over tables named as the inputs.
SHIFT_MISSING_SQL = """
WITH s AS (SELECT DISTINCT * FROM shift)
SELECT e.id AS employee_id, s.id AS shift_id
FROM employee e LEFT JOIN s ON s.employee_id = e.id
WHERE s.clock_in IS NULL
"""

SHIFT_HOURS_RANKING_SQL = """
WITH s AS (SELECT DISTINCT * FROM shift)
SELECT e.id AS employee_id, e.name AS name,
       CAST(SUM(date_diff('microsecond', s.clock_in, s.clock_out)) AS BIGINT) AS worked_us
FROM employee e JOIN s ON s.employee_id = e.id
WHERE s.clock_in IS NOT NULL AND s.clock_out IS NOT NULL
GROUP BY e.id, e.name
ORDER BY worked_us DESC, employee_id
"""

SHIFT_OPEN_SQL = """
WITH s AS (SELECT DISTINCT * FROM shift)
SELECT s.id AS shift_id, e.id AS employee_id, e.name AS name, s.clock_in AS clock_in
FROM employee e JOIN s ON s.employee_id = e.id
WHERE s.clock_out IS NULL
ORDER BY s.clock_in ASC NULLS LAST, shift_id
"""

# Each valid closed shift against the latest-ending earlier shift of the same
# employee, in one plain window per employee.
SHIFT_OVERLAP_SQL = """
WITH s AS (
  SELECT DISTINCT id, clock_in, clock_out, employee_id FROM shift
  WHERE clock_in IS NOT NULL AND clock_out IS NOT NULL AND clock_out >= clock_in
    AND employee_id IN (SELECT id FROM employee)
), w AS (
  SELECT *, max({'clock_out': clock_out, 'clock_in': clock_in, 'id': id}) OVER (
           PARTITION BY employee_id ORDER BY clock_in, id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM s
)
SELECT employee_id, id AS shift_id, clock_in, clock_out, prior.id AS overlapped_shift_id,
       date_diff('microsecond', clock_in, least(clock_out, prior.clock_out)) AS overlap_us
FROM w WHERE prior.clock_out > clock_in
"""


def distinct_shifts(shift: DataFrame) -> DataFrame:
    """Each shift once: copies of a shift share its id."""
    return shift.dropDuplicates(["id"])


def _employees(employee: DataFrame, with_name: bool = False) -> DataFrame:
    cols = [F.col("id").alias("employee_id")]
    if with_name:
        cols.append(F.col("name"))
    return employee.select(*cols)


def shift_missing(employee: DataFrame, shift: DataFrame) -> DataFrame:
    """Employees with no recorded clock-in, as (employee_id, shift_id).

    This is the left join of employees to their shifts filtered on a NULL
    clock-in, which is not an anti-join: an employee with no shift at all
    gives one row with a NULL shift_id, and every distinct shift whose
    clock-in is NULL gives a row, even for employees who also have valid
    shifts.  Shifts with a NULL or unknown employee never appear.

    Planned as the union of two cheap parts so the whole shift table is never
    joined row by row: an anti-join of employees against the distinct employee
    ids of shifts (pre-aggregated before the shuffle), and the few NULL
    clock-in shifts, filtered at the scan, semi-joined to employees.
    """
    emp = _employees(employee)
    with_shift = (
        shift.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    )
    no_shift = emp.join(with_shift, "employee_id", "left_anti").select(
        "employee_id", F.lit(None).cast("long").alias("shift_id")
    )
    unclocked = (
        shift.filter(F.col("clock_in").isNull() & F.col("employee_id").isNotNull())
        .select(F.col("id").alias("shift_id"), "employee_id")
        .dropDuplicates(["shift_id"])
        .join(emp, "employee_id", "left_semi")
        .select("employee_id", "shift_id")
    )
    return no_shift.unionByName(unclocked)


def shift_backfill(
    employee: DataFrame,
    shift: DataFrame,
    as_of: str | _dt.datetime,
    hours: int = 8,
    start_id: int | None = None,
) -> DataFrame:
    """The next shift table after backfilling missing clock-ins at ``as_of``.

    Every row of :func:`shift_missing` adds one shift of ``hours`` hours that
    ends at ``as_of``; every open shift (NULL clock-out) of those employees,
    of any age, is closed at ``as_of``; other shifts are unchanged.  New ids
    follow the largest input id (or ``start_id``), in (employee, shift) order.
    NULL clock-ins are never repaired, so a rerun adds shifts again while they
    remain.
    """
    end = ts_literal(as_of)
    targets = shift_missing(employee, shift)
    target_employees = targets.select("employee_id").distinct().withColumn("_target", F.lit(True))
    current = distinct_shifts(shift)
    closed = (
        current.join(target_employees, "employee_id", "left")
        .withColumn(
            "clock_out",
            F.when(F.col("_target") & F.col("clock_out").isNull(), end).otherwise(
                F.col("clock_out")
            ),
        )
        .select("id", "clock_in", "clock_out", "employee_id")
    )
    if start_id is None:
        start_id = shift.agg(F.max("id")).first()[0] or 0
    added = assign_ids(targets, ["employee_id", "shift_id"], start_id).select(
        "id",
        (end - F.make_dt_interval(hours=F.lit(hours))).alias("clock_in"),
        end.alias("clock_out"),
        "employee_id",
    )
    return closed.unionByName(added)


def shift_hours_ranking(employee: DataFrame, shift: DataFrame) -> DataFrame:
    """Total worked microseconds per employee over closed shifts, longest first.

    Durations are summed as they are, negative and overlapping ones included.
    Shifts are aggregated per employee before the join, so the join sees one
    row per employee; employees without a closed shift are absent.  Grouping
    is by id, so namesakes stay apart.
    """
    closed = (
        shift.filter(
            F.col("clock_in").isNotNull()
            & F.col("clock_out").isNotNull()
            & F.col("employee_id").isNotNull()
        )
        .select("id", "employee_id", micros_between("clock_in", "clock_out").alias("_us"))
        .dropDuplicates(["id"])
    )
    totals = closed.groupBy("employee_id").agg(F.sum("_us").cast("long").alias("worked_us"))
    return (
        totals.join(_employees(employee, with_name=True), "employee_id")
        .select("employee_id", "name", "worked_us")
        .orderBy(F.col("worked_us").desc(), F.col("employee_id").asc())
    )


def shift_open(employee: DataFrame, shift: DataFrame) -> DataFrame:
    """Open shifts (NULL clock-out) of known employees, oldest clock-in first.

    NULL clock-ins sort last, ties go by shift id.  There is no age limit.
    """
    open_shifts = (
        shift.filter(F.col("clock_out").isNull() & F.col("employee_id").isNotNull())
        .select(F.col("id").alias("shift_id"), "employee_id", "clock_in")
        .dropDuplicates(["shift_id"])
    )
    return (
        open_shifts.join(_employees(employee, with_name=True), "employee_id")
        .select("shift_id", "employee_id", "name", "clock_in")
        .orderBy(F.col("clock_in").asc_nulls_last(), F.col("shift_id").asc())
    )


def shift_overlaps(employee: DataFrame, shift: DataFrame, bucket: str = "day") -> DataFrame:
    """Closed shifts that start before an earlier shift of the same employee ends.

    Shifts of known employees with both clocks set and clock-out not before
    clock-in are taken in (clock_in, id) order.  A shift overlaps when its
    clock-in falls before the latest clock-out among the employee's earlier
    shifts; it is reported with that earlier shift and the overlap length in
    microseconds.  The hours ranking sums such time twice; this report finds
    it.  The running maximum is cut by ``bucket`` of clock-in, so one
    employee with a large share of the shifts is spread over many tasks, and
    no pairs of shifts are formed.
    """
    valid = (
        shift.filter(
            F.col("clock_in").isNotNull()
            & F.col("clock_out").isNotNull()
            & (F.col("clock_out") >= F.col("clock_in"))
            & F.col("employee_id").isNotNull()
        )
        .select("id", "clock_in", "clock_out", "employee_id")
        .dropDuplicates(["id"])
        .join(_employees(employee), "employee_id", "left_semi")
        .withColumn("_reach", F.struct("clock_out", "clock_in", "id"))
        .withColumn("_bucket", F.date_trunc(bucket, "clock_in"))
    )
    scanned = running_scan(
        valid, ["employee_id"], ["clock_in", "id"], "_bucket", ["_reach"], "max", inclusive=False
    )
    prior = F.col("run__reach")
    return scanned.filter(prior["clock_out"] > F.col("clock_in")).select(
        "employee_id",
        F.col("id").alias("shift_id"),
        "clock_in",
        "clock_out",
        prior["id"].alias("overlapped_shift_id"),
        micros_between(F.col("clock_in"), F.least(F.col("clock_out"), prior["clock_out"])).alias(
            "overlap_us"
        ),
    )
