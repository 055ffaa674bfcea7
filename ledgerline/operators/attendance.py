"""Worker attendance: the share of a worker's jobs in a year that were done.

The rate is 100 · done / total on a 0-100 scale, unrounded, and 0 for a
worker with no jobs in the year.  Future-dated (scheduled) jobs in the year
count in the total, so booking visits lowers the rate.  A worker is in breach
when total = 0 or 100 · done < threshold · total, tested in integers, so a
rate of exactly the threshold survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import in_year, in_year_ts, running_scan
from ledgerline.operators.cleaning import change_feed, current_jobs

ATTENDANCE_RATE_SQL = """
WITH cur AS (""" + """
  SELECT * FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
), agg AS (
  SELECT worker_id, count(*) AS total, count(*) FILTER (WHERE done) AS done
  FROM cur WHERE job_date >= DATE '{year}-01-01' AND job_date < DATE '{next_year}-01-01'
  GROUP BY worker_id
)
SELECT w.id AS worker_id, CAST(coalesce(a.total, 0) AS BIGINT) AS total,
       CAST(coalesce(a.done, 0) AS BIGINT) AS done,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0
            ELSE CAST(a.done AS DOUBLE) * 100 / a.total END AS pct
FROM worker w LEFT JOIN agg a ON a.worker_id = w.id
"""
ATTENDANCE_RATE_2024_SQL = ATTENDANCE_RATE_SQL.format(year=2024, next_year=2025)

ATTENDANCE_BY_YEAR_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
)
SELECT worker_id, CAST(year(job_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE done) AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE done) AS DOUBLE) * 100 / count(*) AS pct
FROM cur WHERE worker_id IN (SELECT id FROM worker)
GROUP BY worker_id, year(job_date)
"""

ATTENDANCE_PRUNE_2024_SQL = """
WITH rate AS (""" + ATTENDANCE_RATE_2024_SQL + """)
SELECT r.* FROM rate r
WHERE r.worker_id IN (
  SELECT worker_id FROM cleaning
  WHERE written_at >= TIMESTAMP '2024-01-01 00:00:00' AND written_at < TIMESTAMP '2025-01-01 00:00:00')
  AND (r.total = 0 OR 100 * r.done < 75 * r.total)
"""

ATTENDANCE_STREAM_2024_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
), agg AS (
  SELECT worker_id, count(*) AS total, count(*) FILTER (WHERE done) AS done FROM cur
  WHERE job_date >= DATE '2024-01-01' AND job_date < DATE '2025-01-01' GROUP BY worker_id
), t AS (
  SELECT w.worker_id, coalesce(a.total, 0) AS total, coalesce(a.done, 0) AS done
  FROM (SELECT DISTINCT worker_id FROM cleaning) w LEFT JOIN agg a ON a.worker_id = w.worker_id
)
SELECT worker_id, CAST(total AS BIGINT) AS total, CAST(done AS BIGINT) AS done,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(done AS DOUBLE) * 100 / total END AS pct,
       total = 0 OR 100 * done < 75 * total AS breach
FROM t
"""

# Signed changes summed per worker in one plain window, without buckets.
ATTENDANCE_RUNNING_2024_SQL = """
WITH d AS (SELECT DISTINCT id, written_at, worker_id, job_date, done FROM cleaning),
p AS (
  SELECT *, lag(worker_id) OVER w AS p_worker, lag(job_date) OVER w AS p_date,
         lag(done) OVER w AS p_done, lag(written_at) OVER w AS p_written
  FROM d WINDOW w AS (PARTITION BY id ORDER BY written_at)
), e AS (
  SELECT worker_id, written_at, id,
         CASE WHEN year(job_date) = 2024 THEN 1 ELSE 0 END AS dt,
         CASE WHEN year(job_date) = 2024 AND done THEN 1 ELSE 0 END AS dd, 1 AS own
  FROM p
  UNION ALL
  SELECT p_worker, written_at, id,
         CASE WHEN year(p_date) = 2024 THEN -1 ELSE 0 END,
         CASE WHEN year(p_date) = 2024 AND p_done THEN -1 ELSE 0 END, 0
  FROM p WHERE p_written IS NOT NULL
), g AS (
  SELECT worker_id, written_at, id, sum(dt) AS dt, sum(dd) AS dd, max(own) AS own
  FROM e GROUP BY worker_id, written_at, id
), r AS (
  SELECT *, sum(dt) OVER s AS total, sum(dd) OVER s AS done FROM g
  WINDOW s AS (PARTITION BY worker_id ORDER BY written_at, id ROWS UNBOUNDED PRECEDING)
)
SELECT id, written_at, worker_id, CAST(total AS BIGINT) AS total, CAST(done AS BIGINT) AS done,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(done AS DOUBLE) * 100 / total END AS pct,
       total = 0 OR 100 * done < 75 * total AS breach
FROM r WHERE own = 1
"""


def rate_pct(done: Column, total: Column) -> Column:
    """100 · done / total as a double; 0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(done.cast("double") * 100 / total)


def in_breach(done: Column, total: Column, threshold: int) -> Column:
    """total = 0 or 100 · done < threshold · total, in integers."""
    return (total == 0) | (done * 100 < F.lit(threshold) * total)


def _counts(jobs: DataFrame, by: list[str]) -> DataFrame:
    return jobs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("done")).alias("done")
    )


def _with_rate(df: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    done = F.coalesce(F.col("done"), F.lit(0)).cast("long")
    return df.withColumn("total", total).withColumn("done", done).withColumn(
        "pct", rate_pct(F.col("done"), F.col("total"))
    )


def attendance_rate(worker: DataFrame, jobs: DataFrame, year: int) -> DataFrame:
    """(worker_id, total, done, pct) for every worker row in ``year``.

    ``jobs`` are current job rows (see :func:`current_jobs`); those of unknown
    workers are ignored.  Jobs are counted per worker before the join, so a hot
    worker costs one partial aggregate per task, not one task.
    """
    counted = _counts(jobs.filter(in_year("job_date", year)), ["worker_id"])
    return _with_rate(
        worker.select(F.col("id").alias("worker_id")).join(counted, "worker_id", "left")
    ).select("worker_id", "total", "done", "pct")


def attendance_by_year(worker: DataFrame, jobs: DataFrame) -> DataFrame:
    """(worker_id, year, total, done, pct) for every year a known worker has jobs."""
    known = jobs.join(worker.select(F.col("id").alias("worker_id")), "worker_id", "left_semi")
    counted = _counts(known.withColumn("year", F.year("job_date")), ["worker_id", "year"])
    return _with_rate(counted).select(
        "worker_id", F.col("year").cast("int"), "total", "done", "pct"
    )


def attendance_prune(
    worker: DataFrame, cleaning: DataFrame, year: int, threshold: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Workers touched by the year's job writes whose rate that year is in breach.

    Touched workers are those of images written in ``year`` (any job date);
    rates are over the current jobs dated in ``year`` - the clock's year, not
    the job's.  Untouched workers are kept whatever their rate.  Returns
    (removed rows with worker_id, total, done, pct; remaining worker table).
    """
    touched = (
        cleaning.filter(in_year_ts("written_at", year)).select("worker_id").distinct()
    )
    jobs = current_jobs(cleaning.select("id", "worker_id", "job_date", "done", "written_at"))
    removed = (
        attendance_rate(worker, jobs, year)
        .join(touched, "worker_id", "left_semi")
        .filter(in_breach(F.col("done"), F.col("total"), threshold))
    )
    remaining = worker.join(
        removed.select(F.col("worker_id").alias("id")), "id", "left_anti"
    )
    return removed, remaining


def attendance_running(
    cleaning: DataFrame, year: int, threshold: int = 75, bucket: str = "hour"
) -> DataFrame:
    """Replay job images in (written_at, id) order; rate of the writer after each.

    After image i every job is in the state of its latest image so far.  For
    image i of worker w: total and done count the jobs whose state belongs to
    w and is dated in ``year``.  A moved job leaves its old worker's counts;
    a breach does not undo the write.

    Each image adds its own state and retracts the one it supersedes (the
    change feed), so counts are running sums of signed changes per worker.
    The sums are cut by ``bucket`` of written_at, which spreads one hot
    worker over many tasks.
    """
    feed = change_feed(cleaning)
    counted = in_year("job_date", year)
    events = feed.select(
        "worker_id",
        "written_at",
        "id",
        F.when(counted, F.col("sign")).otherwise(0).cast("long").alias("d_total"),
        F.when(counted & F.col("done"), F.col("sign")).otherwise(0).cast("long").alias("d_done"),
        (F.col("sign") == 1).cast("int").alias("own"),
    )
    per_position = events.groupBy("worker_id", "written_at", "id").agg(
        F.sum("d_total").alias("d_total"),
        F.sum("d_done").alias("d_done"),
        F.max("own").alias("own"),
    ).withColumn("_bucket", F.date_trunc(bucket, "written_at"))
    scanned = running_scan(
        per_position,
        by=["worker_id"],
        order=["written_at", "id"],
        bucket="_bucket",
        cols=["d_total", "d_done"],
    )
    total = F.col("run_d_total").cast("long")
    done = F.col("run_d_done").cast("long")
    return scanned.filter(F.col("own") == 1).select(
        "id",
        "written_at",
        "worker_id",
        total.alias("total"),
        done.alias("done"),
        rate_pct(done, total).alias("pct"),
        in_breach(done, total, threshold).alias("breach"),
    )


def attendance_with_schedule(
    worker: DataFrame, current: DataFrame, *visits: DataFrame, year: int
) -> DataFrame:
    """Attendance in ``year`` once the booked ``visits`` join the current jobs."""
    jobs = current.select("worker_id", "job_date", "done")
    for v in visits:
        jobs = jobs.unionByName(v.select("worker_id", "job_date", "done"))
    return attendance_rate(worker, jobs, year)
