"""Payroll time: the union of each employee's shifts, cut at midnight.

Shifts overlap, repeat and run over midnight.  Every shift is cut into its
days; inside a day, a piece adds only what lies beyond the latest end of the
pieces that started before it.  That running maximum is cut by minutes, so an
employee with a large share of all shifts is spread over many tasks even when
the period covered stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import join_parent, micros_between, running_scan, spread_rows

MINUTE_US = 60_000_000

_COUNTED = """
  SELECT DISTINCT employee_id, clock_in, clock_out FROM shift
  WHERE clock_out > clock_in AND employee_id IN (SELECT id FROM employee)"""

# Expected-result SQL (DuckDB): a new stretch begins where no earlier shift reaches;
# stretches are then cut into days.
_STRETCHES = f"""
WITH s AS ({_COUNTED}
), w AS (
  SELECT *, max(clock_out) OVER (PARTITION BY employee_id ORDER BY clock_in, clock_out
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s
), n AS (
  SELECT *, count(*) FILTER (WHERE reach IS NULL OR reach < clock_in)
              OVER (PARTITION BY employee_id ORDER BY clock_in, clock_out ROWS UNBOUNDED PRECEDING) AS stretch FROM w
), t AS (SELECT employee_id, min(clock_in) AS a, max(clock_out) AS b FROM n GROUP BY employee_id, stretch),
d AS (
  SELECT employee_id, a, b, CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM t
), p AS (
  SELECT employee_id, CAST(day AS DATE) AS work_date, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d
)
"""

TIMESHEET_SQL = _STRETCHES + """
SELECT employee_id, work_date, CAST(sum(date_diff('microsecond', a, b)) AS BIGINT) AS worked_us
FROM p GROUP BY employee_id, work_date
"""

STAFFING_PEAKS_SQL = _STRETCHES + """
, e AS (
  SELECT work_date, moment, sum(step) AS step
  FROM (SELECT work_date, a AS moment, 1 AS step FROM p UNION ALL SELECT work_date, b, -1 FROM p) GROUP BY work_date, moment
), c AS (SELECT *, sum(step) OVER (PARTITION BY work_date ORDER BY moment) AS present FROM e),
top AS (
  SELECT work_date, CAST(present AS BIGINT) AS peak, moment AS peak_at FROM c
  QUALIFY row_number() OVER (PARTITION BY work_date ORDER BY present DESC, moment) = 1
)
SELECT work_date, count(DISTINCT employee_id) AS employees, any_value(peak) AS peak, any_value(peak_at) AS peak_at
FROM p JOIN top USING (work_date) GROUP BY work_date
"""


def check_shifts(employee: DataFrame, shift: DataFrame) -> DataFrame:
    """Shifts with the ``reason`` why one does not count; NULL where it does."""
    known = employee.select(F.col("id").alias("_known")).dropDuplicates(["_known"])
    reason = (
        F.when(F.col("clock_in").isNull(), "no_clock_in")
        .when(F.col("clock_out").isNull(), "still_open")
        .when(F.col("clock_out") <= F.col("clock_in"), "not_after_clock_in")
        .when(F.col("_known").isNull(), "unknown_employee")
    )
    joined = join_parent(shift, known, "employee_id", "id").withColumn("reason", reason)
    return joined.select("employee_id", "id", "clock_in", "clock_out", "reason")


def worked_pieces(counted: DataFrame) -> DataFrame:
    """The time covered by each employee's shifts, as pieces that never overlap.

    Returns employee_id, work_date, start_us and end_us, microseconds after
    midnight; time covered by several shifts is in one piece only.
    """
    last_day = F.to_date(F.col("clock_out") - F.expr("INTERVAL '0.000001' SECOND"))
    midnight = F.col("work_date").cast("timestamp_ntz")
    day_us = 24 * 60 * MINUTE_US
    pieces = (
        counted.select(
            "employee_id", "clock_in", "clock_out",
            F.explode(F.sequence(F.to_date("clock_in"), last_day)).alias("work_date"),
        )
        .select(
            "employee_id",
            "work_date",
            F.greatest(micros_between(midnight, F.col("clock_in")), F.lit(0)).alias("start_us"),
            F.least(micros_between(midnight, F.col("clock_out")), F.lit(day_us)).alias("end_us"),
        )
        .withColumn("_minute", _minute("start_us"))
    )
    # repeated shifts and those that start together collapse
    pieces = (
        spread_rows(pieces, "employee_id", "work_date", "_minute")
        .groupBy("employee_id", "work_date", "_minute", "start_us")
        .agg(F.max("end_us").alias("end_us"))
    )
    scanned = running_scan(
        pieces, ["employee_id", "work_date"], ["start_us"], "_minute", ["end_us"], "max", inclusive=False
    )
    # greatest() skips the NULL of a day's first piece
    begins = F.greatest("start_us", "run_end_us")
    return scanned.filter(F.col("end_us") > begins).select("employee_id", "work_date", begins.alias("start_us"), "end_us")


def _minute(col: str) -> Column:
    return F.floor(F.col(col) / MINUTE_US)


def daily_timesheet(pieces: DataFrame) -> DataFrame:
    """Microseconds worked per employee and day."""
    return pieces.groupBy("employee_id", "work_date").agg(F.sum(F.col("end_us") - F.col("start_us")).alias("worked_us"))


def staffing_peaks(pieces: DataFrame) -> DataFrame:
    """Per day: employees at work, the most at one moment, and when that was first reached.

    Arrivals and departures of one moment are added up first, so one employee
    leaving as another comes, or two shifts that touch, make no peak.
    """
    steps = pieces.select(
        "work_date",
        F.explode(F.array(
            F.struct(F.col("start_us").alias("at_us"), F.lit(1).alias("step")),
            F.struct(F.col("end_us").alias("at_us"), F.lit(-1).alias("step")),
        )).alias("_s"),
    ).select("work_date", "_s.*")
    moments = steps.groupBy("work_date", "at_us").agg(F.sum("step").alias("present")).withColumn("_minute", _minute("at_us"))
    counts = running_scan(moments, ["work_date"], ["at_us"], "_minute", ["present"])
    peaks = counts.groupBy("work_date").agg(F.max(F.struct("run_present", -F.col("at_us"))).alias("_top"))
    employees = (
        pieces.select("work_date", "employee_id").distinct()
        .groupBy("work_date").agg(F.count("employee_id").alias("employees"))
    )
    first_us = -F.col("_top.col2")
    return employees.join(peaks, "work_date").select(
        "work_date",
        "employees",
        F.col("_top.run_present").alias("peak"),
        (F.col("work_date").cast("timestamp_ntz") + F.make_dt_interval(secs=first_us.cast("decimal(18,6)") / 1_000_000)).alias("peak_at"),
    )
