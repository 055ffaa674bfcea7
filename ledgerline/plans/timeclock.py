"""Time-clock jobs over the ``employee`` and ``shift`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ts_literal
from ledgerline.operators import quality, timeclock, timesheet
from ledgerline.operators.loading import all_or_nothing
from ledgerline.operators.tables import append_rows, apply_defaults, shift_defaults, update_where
from ledgerline.plans.common import Run, read
from ledgerline.sources.schemas import EMPLOYEE, SHIFT

DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Expected-result SQL (DuckDB): the hours ranking over the next shift table, built
# without ids - each added shift lasts 8 hours, each closed one ends at as_of.
TIMECLOCK_DAILY_RUN_SQL = """
WITH s AS (SELECT DISTINCT * FROM shift),
missing AS (
  SELECT e.id AS employee_id, s.id AS shift_id
  FROM employee e LEFT JOIN s ON s.employee_id = e.id WHERE s.clock_in IS NULL
),
nxt AS (
  SELECT s.clock_in,
         CASE WHEN s.clock_out IS NULL
                   AND s.employee_id IN (SELECT employee_id FROM missing)
              THEN TIMESTAMP '2025-01-01 00:00:00' ELSE s.clock_out END AS clock_out,
         s.employee_id
  FROM s
  UNION ALL
  SELECT TIMESTAMP '2024-12-31 16:00:00', TIMESTAMP '2025-01-01 00:00:00', employee_id FROM missing
)
SELECT e.id AS employee_id, e.name AS name,
       CAST(SUM(date_diff('microsecond', n.clock_in, n.clock_out)) AS BIGINT) AS worked_us
FROM employee e JOIN nxt n ON n.employee_id = e.id
WHERE n.clock_in IS NOT NULL AND n.clock_out IS NOT NULL
GROUP BY e.id, e.name
ORDER BY worked_us DESC, employee_id
"""

TIMECLOCK_LOAD_RUN_SQL = """
WITH emp AS (
  SELECT
    (SELECT count(*) FILTER (WHERE name IS NULL) + count(*) FILTER (WHERE password IS NULL)
          + count(*) FILTER (WHERE length(rtrim(name, ' ')) > 100)
          + count(*) FILTER (WHERE length(rtrim(password, ' ')) > 100)
          + count(*) FILTER (WHERE id IS NULL) FROM employee)
    + (SELECT coalesce(sum(c - 1), 0)
       FROM (SELECT count(*) AS c FROM employee WHERE id IS NOT NULL GROUP BY id)) AS n
), sh AS (
  SELECT CASE WHEN (SELECT n FROM emp) = 0
    THEN (SELECT count(*) FROM shift s WHERE s.employee_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.id = s.employee_id))
    ELSE (SELECT count(*) FROM shift WHERE employee_id IS NOT NULL) END AS n
)
SELECT 'employee' AS table_name, CAST(n AS BIGINT) AS violations, n = 0 AS loaded FROM emp
UNION ALL
SELECT 'shift', CAST(n AS BIGINT), n = 0 FROM sh
"""


def shift_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Employees with no recorded clock-in (see :func:`timeclock.shift_missing`)."""
    employee, shift = read(spark, root, "employee", "shift")
    return timeclock.shift_missing(employee, shift)


def shift_hours_report(spark: SparkSession, root: str) -> DataFrame:
    """Worked time per employee over closed shifts, longest first."""
    employee, shift = read(spark, root, "employee", "shift")
    return timeclock.shift_hours_ranking(employee, shift)


def shift_open_report(spark: SparkSession, root: str) -> DataFrame:
    """Open shifts of known employees, oldest clock-in first."""
    employee, shift = read(spark, root, "employee", "shift")
    return timeclock.shift_open(employee, shift)


def shift_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Closed shifts overlapping an earlier shift of the same employee."""
    employee, shift = read(spark, root, "employee", "shift")
    return timeclock.shift_overlaps(employee, shift)


def timesheet_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily timesheet of every employee, and the shifts that do not count with the reason."""
    employee, shift = read(spark, root, "employee", "shift")
    run = Run(spark, "timesheet", out_dir)
    checked = timesheet.check_shifts(employee, shift)
    run.write(timeclock.distinct_shifts(checked.filter(F.col("reason").isNotNull())), "shifts_set_aside")
    pieces = timesheet.worked_pieces(checked.filter(F.col("reason").isNull()))
    return run.write(timesheet.daily_timesheet(pieces), "timesheet")


def staffing_peaks_report(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of employees at work at once, for every day."""
    employee, shift = read(spark, root, "employee", "shift")
    checked = timesheet.check_shifts(employee, shift)
    return timesheet.staffing_peaks(timesheet.worked_pieces(checked.filter(F.col("reason").isNull())))


def shift_backfill_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 8,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill missing clock-ins at ``as_of`` and store the next shift table."""
    employee, shift = read(spark, root, "employee", "shift")
    run = Run(spark, "shift_backfill", out_dir)
    return run.write(timeclock.shift_backfill(employee, shift, as_of, hours), "shift")


def clock_in_run(
    batch: DataFrame, shift: DataFrame, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Append a batch of shifts, one per ``employee_id``, and store the next shift table.

    Columns the batch omits take their defaults: the clock-in is ``as_of``, the
    clock-out NULL.  Returns the new shifts, numbered after the largest id.
    """
    last = shift.agg(F.max("id")).first()[0] or 0
    numbered = append_rows(batch, ["employee_id"], last)
    run = Run(batch.sparkSession, "clock_in", out_dir)
    new = apply_defaults(numbered, SHIFT, shift_defaults(as_of)).select(*SHIFT.columns)
    new = run.write(new, "new_shifts")
    run.write(timeclock.distinct_shifts(shift).unionByName(new), "shift")
    return new


def timeclock_daily_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 8,
    out_dir: str | None = None,
) -> DataFrame:
    """End-of-day job: backfill, store the next shift table, report hours and open shifts.

    ``as_of`` is the job's clock; the machine clock is never read.  Both
    reports are computed over the stored next table and written beside it;
    the input tables are left unchanged.  Returns the hours ranking.
    """
    employee, shift = read(spark, root, "employee", "shift")
    run = Run(spark, "timeclock_daily", out_dir)
    next_shift = run.write(timeclock.shift_backfill(employee, shift, as_of, hours), "shift")
    ranking = run.write(timeclock.shift_hours_ranking(employee, next_shift), "hours_ranking")
    run.write(timeclock.shift_open(employee, next_shift), "open_shifts")
    return ranking.orderBy(F.col("worked_us").desc(), F.col("employee_id").asc())


def close_employee_shifts(
    spark: SparkSession, root: str, employee_id: int = 3, as_of: str = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Close one employee's open shifts at ``as_of`` and store the updated table.

    The condition is ``clock_out IS NULL AND employee_id = <id>``; a shift
    with a NULL employee makes it NULL, so that shift is left alone.
    """
    (shift,) = read(spark, root, "shift")
    condition = F.col("clock_out").isNull() & (F.col("employee_id") == F.lit(employee_id))
    updated = update_where(
        timeclock.distinct_shifts(shift), condition, {"clock_out": ts_literal(as_of)}
    )
    return Run(spark, "shift_update", out_dir).write(updated, "shift")


def timeclock_load_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load employee, then shift, each as one all-or-nothing batch.

    Both tables are validated before either is written.  A shift violates when
    its non-NULL employee matches no employee, or when employee did not load.
    Returns (table_name, violations, loaded) per table.
    """
    employee, shift = read(spark, root, "employee", "shift")
    own = [
        quality.check_not_null(employee, EMPLOYEE),
        quality.check_type_bounds(employee, EMPLOYEE),
        quality.check_primary_key(employee, EMPLOYEE),
    ]
    tables = {"employee": employee, "shift": shift}
    report = all_or_nothing(tables, own, [("shift", "employee_id", "employee")])
    run = Run(spark, "timeclock_load", out_dir)
    for outcome in report:
        if outcome["loaded"]:
            run.write(tables[outcome["table_name"]], outcome["table_name"])
    return spark.createDataFrame(report, "table_name string, violations long, loaded boolean")
