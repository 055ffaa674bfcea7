"""Recurring visits: expand schedule requests into booked visits.

A request asks for fortnightly or monthly visits of a worker to a residence.
The first visit falls one period after the start date - the request's
``anchor``, or the run's ``as_of`` when it has none.  Fortnightly visit k is
the start plus 14·k days.  Each monthly visit adds one calendar month to the
previous visit and clamps to the month's last day, so a clamp carries over:
from 31 January 2024 the visits are 29 February, 29 March, 29 April.

Requests with a period other than exactly 'fortnightly' or 'monthly' are set
aside as rejected; they never fail the whole run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    assign_ids,
    date_literal,
    explode_count,
    fortnight_visit,
    month_lengths,
    monthly_visit,
    running_scan,
)
from ledgerline.functions.spans import day_number, day_of
from ledgerline.sources.schemas import FORTNIGHTLY, MONTHLY, PERIODS

VISIT_COLUMNS = ("request_id", "occurrence", "worker_id", "residence_id", "job_date", "done", "paid")

# Expected-result SQL, recursive: step one visit at a time, as the definition reads.
_SCHEDULE_SQL = """
WITH RECURSIVE r AS (
  SELECT request_id, worker_id, residence_id, period, until, n,
         coalesce(anchor, DATE '{as_of}') AS d0
  FROM schedule_request
  WHERE period IN ('fortnightly', 'monthly') AND {guard}
), v(request_id, worker_id, residence_id, period, until, n, d0, k, d) AS (
  SELECT request_id, worker_id, residence_id, period, until, n, d0, 1,
         CAST(CASE WHEN period = 'fortnightly' THEN d0 + 14
                   ELSE d0 + INTERVAL 1 MONTH END AS DATE)
  FROM r
  UNION ALL
  SELECT request_id, worker_id, residence_id, period, until, n, d0, k + 1,
         CAST(CASE WHEN period = 'fortnightly' THEN d0 + 14 * (k + 1)
                   ELSE d + INTERVAL 1 MONTH END AS DATE)
  FROM v WHERE {step}
)
SELECT request_id, CAST(k AS INTEGER) AS occurrence, worker_id, residence_id, d AS job_date,
       false AS done, CAST(0 AS DECIMAL(10,2)) AS paid
FROM v WHERE {keep}
"""
SCHEDULE_COUNT_SQL = _SCHEDULE_SQL.format(
    as_of="2025-01-01", guard="n > 0", step="k < n", keep="k <= n"
)
SCHEDULE_UNTIL_SQL = _SCHEDULE_SQL.format(
    as_of="2025-01-01", guard="until IS NOT NULL", step="d <= until", keep="d <= until"
)


def _valid_period() -> F.Column:
    return F.col("period").isNotNull() & F.col("period").isin(*PERIODS)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose period is unknown or NULL, with the reason."""
    return requests.filter(~F.coalesce(_valid_period(), F.lit(False))).withColumn(
        "reason", F.lit("unknown_period")
    )


def _start(as_of: str | _dt.date) -> F.Column:
    return F.coalesce(F.col("anchor"), date_literal(as_of))


def _visits(requests: DataFrame, count: F.Column, as_of) -> DataFrame:
    """Expand each request into visits 1..count, with their dates."""
    base = requests.filter(_valid_period()).select(
        "request_id",
        "worker_id",
        "residence_id",
        "period",
        "until",
        _start(as_of).alias("_d0"),
        count.alias("_count"),
    )
    base = base.withColumn(
        "_lengths", F.when(F.col("period") == MONTHLY, month_lengths(F.col("_d0")))
    )
    expanded = explode_count(base, "_count", "occurrence", spread_by=["request_id"])
    k = F.col("occurrence")
    job_date = F.when(
        F.col("period") == FORTNIGHTLY, fortnight_visit(F.col("_d0"), k)
    ).otherwise(monthly_visit(F.col("_d0"), k, F.col("_lengths")))
    return expanded.withColumn("job_date", job_date)


def _as_visits(df: DataFrame) -> DataFrame:
    return df.select(
        "request_id",
        F.col("occurrence").cast("int").alias("occurrence"),
        "worker_id",
        "residence_id",
        "job_date",
        F.lit(False).alias("done"),
        F.lit(0).cast("decimal(10,2)").alias("paid"),
    )


def schedule_count(requests: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Exactly n visits per request with n > 0; ``until`` is ignored."""
    live = requests.filter(F.col("n") > 0)
    return _as_visits(_visits(live, F.col("n"), as_of))


def schedule_until(requests: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Visits up to and including ``until`` per request with an ``until``; n is ignored."""
    live = requests.filter(F.col("until").isNotNull())
    d0 = _start(as_of)
    fortnights = F.floor(F.datediff(F.col("until"), d0) / 14)
    months = (F.year("until") - F.year(d0)) * 12 + (F.month("until") - F.month(d0))
    bound = F.when(F.col("period") == FORTNIGHTLY, fortnights).otherwise(months)
    visits = _visits(live, bound, as_of)
    return _as_visits(visits.filter(F.col("job_date") <= F.col("until")))


def double_bookings(jobs: DataFrame, visits: DataFrame) -> DataFrame:
    """Days on which a worker has several jobs, new ``visits`` among them.

    Returns worker_id, job_date, jobs (visits included) and new_visits.
    """
    def days(rows: DataFrame, new: int) -> DataFrame:
        return rows.select("worker_id", "job_date", F.lit(new).alias("_new"))

    return (
        days(jobs, 0).unionByName(days(visits, 1))
        .groupBy("worker_id", "job_date")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("_new").alias("new_visits"))
        .filter((F.col("jobs") > 1) & (F.col("new_visits") > 0))
    )


LAST_DAY = "9999-12-31"


def free_days(visits: DataFrame, taken: DataFrame) -> DataFrame:
    """Visits moved to days on which their worker has no other job.

    ``visits`` has id, worker_id and job_date, ``taken`` has worker_id and
    job_date.  In order of (job_date, id), each visit gets its worker's first
    day, from its own date on, that is neither taken nor given to an earlier
    visit.  Adds ``wanted_date``, the visit's own date; ``job_date`` becomes the
    day it gets, NULL where none is left up to 9999-12-31.

    A worker's free days are numbered.  The i-th visit gets free day
    i + max(first free day of visit j - j) over the visits j up to it, which
    depends on j's date alone.  So the ordered steps work on one row per worker
    and day, and the visits themselves are only ranked within their day.
    """
    number = day_number(F.col("job_date")).alias("day")
    wanted = visits.groupBy("worker_id", number).agg(F.count(F.lit(1)).alias("visits"))
    busy = taken.select("worker_id", number).distinct().withColumn("busy", F.lit(1))
    before = Window.partitionBy("worker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("worker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        wanted.unionByName(busy, allowMissingColumns=True)
        .groupBy("worker_id", "day")
        .agg(F.sum("visits").alias("visits"), F.sum("busy").alias("busy"))
        # number of the first free day from this one on, and of visits before
        .withColumn("free", F.col("day") - F.coalesce(F.sum("busy").over(before), F.lit(0)))
        .withColumn("earlier", F.coalesce(F.sum("visits").over(before), F.lit(0)))
        .withColumn("pushed", F.max(F.when(F.col("visits") > 0, F.col("free") - F.col("earlier"))).over(so_far))
    )
    in_day = Window.partitionBy("worker_id", "job_date").orderBy("id")
    starts = days.filter("visits > 0").select(
        "worker_id", day_of(F.col("day")).alias("job_date"), (F.col("earlier") + F.col("pushed")).alias("_start")
    )
    placed = (
        visits.withColumn("_rank", F.row_number().over(in_day) - 1)
        .join(starts, ["worker_id", "job_date"])
        .withColumn("_slot", F.col("_start") + F.col("_rank"))
    )
    # free day n lies n days, plus the busy days that come before it, after the first day of all
    last = day_number(F.lit(LAST_DAY).cast("date"))
    slots = placed.filter(F.col("_slot") <= last).select("worker_id", F.col("_slot").alias("free"), F.lit(0).alias("busy"))
    upto = Window.partitionBy("worker_id").orderBy("free").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        slots.unionByName(days.filter("busy > 0").select("worker_id", "free", F.lit(1).alias("busy")))
        .withColumn("day", F.col("free") + F.sum("busy").over(upto))
        .filter((F.col("busy") == 0) & (F.col("day") <= last))
        .select("worker_id", F.col("free").alias("_slot"), day_of(F.col("day")).alias("_given"))
    )
    return (
        placed.join(found, ["worker_id", "_slot"], "left")
        .withColumnRenamed("job_date", "wanted_date")
        .withColumnRenamed("_given", "job_date")
        .drop("_rank", "_start", "_slot")
    )


# Places of one day are scanned in slices of this many, so a busy day spreads over tasks.
PLACES_PER_SLICE = 50_000


def hand_over(jobs: DataFrame, staff: DataFrame, taken: DataFrame) -> DataFrame:
    """Give each of ``jobs`` a worker of ``staff`` who is free on its day.

    ``jobs`` has id and job_date, ``staff`` has id, ``taken`` has worker_id and
    job_date.  Adds ``new_worker_id``; no worker gets two jobs on a day, and it
    is NULL only where all of ``staff`` are taken or have got a job that day.

    The staff stand in a circle.  Each day starts where the jobs of the days
    before it would have ended, so the work goes round instead of always to the
    same people.  The r-th job of a day takes the r-th free place from there:
    place r plus the taken places with at most r free ones before them.  Only a
    running count over the day's jobs and taken places is needed; free workers
    are never listed.
    """
    people = assign_ids(
        staff.filter("id IS NOT NULL").select(F.col("id").alias("new_worker_id")).distinct(),
        ["new_worker_id"], -1, "_number",
    )
    n = F.lit(max(people.count(), 1))
    turns = assign_ids(jobs, ["job_date", "id"], -1, "_turn")
    days = turns.groupBy("job_date").agg(F.min("_turn").alias("_first"))
    slice_of = lambda place: F.floor(place / PLACES_PER_SLICE)
    busy = (
        taken.select(F.col("worker_id").alias("new_worker_id"), "job_date").distinct()
        .join(days, "job_date")
        .join(people, "new_worker_id")
        .select("job_date", F.pmod(F.col("_number") - F.col("_first"), n).alias("_place"), F.lit(1).alias("_busy"))
        .withColumn("_slice", slice_of(F.col("_place")))
    )
    busy = running_scan(busy, ["job_date"], ["_place"], "_slice", ["_busy"], inclusive=False).select(
        "job_date", (F.col("_place") - F.col("run__busy")).alias("_free"), "_busy", F.lit(0).alias("_job")
    )
    wanted = turns.join(days, "job_date").withColumns(
        {"_free": F.col("_turn") - F.col("_first"), "_busy": F.lit(0), "_job": F.lit(1)}
    )
    both = wanted.unionByName(busy, allowMissingColumns=True).withColumn("_slice", slice_of(F.col("_free")))
    place = F.col("_free") + F.col("run__busy")
    return (
        running_scan(both, ["job_date"], ["_free", "_job"], "_slice", ["_busy"])
        .filter("_job = 1")
        .withColumn("_number", F.when(place < n, F.pmod(place + F.col("_first"), n)))
        .join(people, "_number", "left")
        .select(*jobs.columns, "new_worker_id")
    )
