"""House-cleaning jobs over the ``worker``, ``homeowner``, ``residence``,
``cleaning`` and ``schedule_request`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import date_literal, ts_literal
from ledgerline.operators import attendance, scheduling
from ledgerline.operators.cleaning import change_feed, current_jobs, revenue
from ledgerline.operators.loading import (
    accepted_rows,
    check_rows,
    replay_attendance_trigger,
    violation_rows,
)
from ledgerline.operators.tables import append_rows, delete_restrict, load_typed
from ledgerline.plans.common import Run, read, read_current_jobs
from ledgerline.sources.schemas import CLEANING, HOMEOWNER, RESIDENCE, WORKER

DEFAULT_SCHEDULE_AS_OF = "2025-01-01"

# --- expected-result SQL (DuckDB) ---

_CURRENT = """(
  SELECT * FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1)"""

_UNTIL_VISITS = scheduling.SCHEDULE_UNTIL_SQL
_COUNT_VISITS = scheduling.SCHEDULE_COUNT_SQL
_COUNT_VISITS_WITHOUT_UNTIL = scheduling._SCHEDULE_SQL.format(
    as_of="2025-01-01", guard="until IS NULL AND n > 0", step="k < n", keep="k <= n"
)

ATTENDANCE_WITH_SCHEDULE_SQL = f"""
WITH jobs AS (
  SELECT worker_id, job_date, done FROM {_CURRENT} c
  UNION ALL SELECT worker_id, job_date, done FROM ({_UNTIL_VISITS}) u
  UNION ALL SELECT worker_id, job_date, done FROM ({_COUNT_VISITS}) n
), agg AS (
  SELECT worker_id, count(*) AS total, count(*) FILTER (WHERE done) AS done FROM jobs
  WHERE job_date >= DATE '2025-01-01' AND job_date < DATE '2026-01-01' GROUP BY worker_id
)
SELECT w.id AS worker_id, CAST(coalesce(a.total, 0) AS BIGINT) AS total,
       CAST(coalesce(a.done, 0) AS BIGINT) AS done,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0 ELSE CAST(a.done AS DOUBLE) * 100 / a.total END AS pct
FROM worker w LEFT JOIN agg a ON a.worker_id = w.id
"""

APPEND_ROWS_SQL = f"""
SELECT (SELECT max(id) FROM cleaning) + row_number() OVER (ORDER BY request_id, occurrence) AS id,
       request_id, occurrence, worker_id, residence_id, job_date, done,
       CAST(NULL AS VARCHAR) AS feedback, paid, TIMESTAMP '2025-01-01 00:00:00' AS written_at
FROM ({_COUNT_VISITS}) v
"""

SCHEDULE_RUN_SQL = f"""
WITH v AS (
  SELECT * FROM ({_UNTIL_VISITS}) u
  UNION ALL SELECT * FROM ({_COUNT_VISITS_WITHOUT_UNTIL}) n
)
SELECT (SELECT max(id) FROM cleaning) + row_number() OVER (ORDER BY request_id, occurrence) AS id,
       request_id, occurrence, worker_id, residence_id, job_date,
       EXISTS (SELECT 1 FROM worker w WHERE w.id = v.worker_id)
         AND EXISTS (SELECT 1 FROM residence r WHERE r.id = v.residence_id) AS accepted
FROM v
"""

SCHEDULE_DOUBLE_BOOKING_SQL = f"""
WITH jobs AS (
  SELECT worker_id, job_date, 0 AS new FROM {_CURRENT} c
  UNION ALL SELECT worker_id, job_date, 1 FROM ({SCHEDULE_RUN_SQL}) v WHERE accepted
)
SELECT worker_id, job_date, count(*) AS jobs, CAST(sum(new) AS BIGINT) AS new_visits
FROM jobs GROUP BY worker_id, job_date HAVING count(*) > 1 AND sum(new) > 0
"""

REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', c.job_date) AS DATE) AS month, r.city, r.district, count(*) AS visits,
       count(DISTINCT c.worker_id) AS workers, CAST(sum(c.paid) AS DECIMAL(20, 2)) AS paid
FROM {_CURRENT} c JOIN residence r ON r.id = c.residence_id WHERE c.done
GROUP BY ROLLUP (month, r.city, r.district)
"""

DELETE_RESTRICT_SQL = f"""
WITH pruned AS ({attendance.ATTENDANCE_PRUNE_2024_SQL}),
refs AS (SELECT worker_id, count(*) AS n FROM {_CURRENT} c GROUP BY worker_id)
SELECT p.worker_id, CAST(coalesce(r.n, 0) AS BIGINT) AS referencing_jobs,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome
FROM pruned p LEFT JOIN refs r ON r.worker_id = p.worker_id
"""

# Quarantine load, table by table; ids are unique in every input table.
_LOAD_VALIDATED_CTES = f"""
w_rules AS (
  SELECT id, 'not_null' AS rule, 'name' AS col FROM worker WHERE name IS NULL
  UNION ALL SELECT id, 'not_null', 'tax_id' FROM worker WHERE tax_id IS NULL
  UNION ALL SELECT id, 'too_long', 'name' FROM worker WHERE length(rtrim(name, ' ')) > 100
  UNION ALL SELECT id, 'too_long', 'tax_id' FROM worker WHERE length(rtrim(tax_id, ' ')) > 11
), w_pass AS (SELECT * FROM worker WHERE id NOT IN (SELECT id FROM w_rules)),
w_dup AS (
  SELECT id, 'unique' AS rule, 'tax_id' AS col FROM (
    SELECT id, tax_id, min(id) OVER (PARTITION BY rtrim(tax_id, ' ')) AS first_id FROM w_pass
  ) WHERE tax_id IS NOT NULL AND id > first_id
), w_ok AS (SELECT * FROM w_pass WHERE id NOT IN (SELECT id FROM w_dup)),
h_rules AS (
  SELECT id, 'not_null' AS rule, 'name' AS col FROM homeowner WHERE name IS NULL
  UNION ALL SELECT id, 'not_null', 'tax_id' FROM homeowner WHERE tax_id IS NULL
  UNION ALL SELECT id, 'too_long', 'name' FROM homeowner WHERE length(rtrim(name, ' ')) > 100
  UNION ALL SELECT id, 'too_long', 'tax_id' FROM homeowner WHERE length(rtrim(tax_id, ' ')) > 11
), h_pass AS (SELECT * FROM homeowner WHERE id NOT IN (SELECT id FROM h_rules)),
h_dup AS (
  SELECT id, 'unique' AS rule, 'tax_id' AS col FROM (
    SELECT id, tax_id, min(id) OVER (PARTITION BY rtrim(tax_id, ' ')) AS first_id FROM h_pass
  ) WHERE tax_id IS NOT NULL AND id > first_id
), h_ok AS (SELECT * FROM h_pass WHERE id NOT IN (SELECT id FROM h_dup)),
r_rules AS (
  SELECT id, 'not_null' AS rule, 'owner_id' AS col FROM residence WHERE owner_id IS NULL
  UNION ALL SELECT id, 'not_null', 'city' FROM residence WHERE city IS NULL
  UNION ALL SELECT id, 'not_null', 'district' FROM residence WHERE district IS NULL
  UNION ALL SELECT id, 'not_null', 'street' FROM residence WHERE street IS NULL
  UNION ALL SELECT id, 'not_null', 'number' FROM residence WHERE number IS NULL
  UNION ALL SELECT id, 'not_null', 'size_id' FROM residence WHERE size_id IS NULL
  UNION ALL SELECT id, 'too_long', 'city' FROM residence WHERE length(rtrim(city, ' ')) > 100
  UNION ALL SELECT id, 'too_long', 'district' FROM residence WHERE length(rtrim(district, ' ')) > 100
  UNION ALL SELECT id, 'too_long', 'street' FROM residence WHERE length(rtrim(street, ' ')) > 100
  UNION ALL SELECT id, 'too_long', 'unit' FROM residence WHERE length(rtrim(unit, ' ')) > 100
  UNION ALL SELECT id, 'size_in_list', 'size_id' FROM residence WHERE NOT coalesce(size_id IN (1, 2, 3), true)
  UNION ALL SELECT id, 'foreign_key', 'owner_id' FROM residence
    WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM h_ok)
), r_ok AS (SELECT * FROM residence WHERE id NOT IN (SELECT id FROM r_rules)),
c AS {_CURRENT},
c_rules AS (
  SELECT id, 'not_null' AS rule, 'worker_id' AS col FROM c WHERE worker_id IS NULL
  UNION ALL SELECT id, 'not_null', 'residence_id' FROM c WHERE residence_id IS NULL
  UNION ALL SELECT id, 'not_null', 'job_date' FROM c WHERE job_date IS NULL
  UNION ALL SELECT id, 'not_null', 'done' FROM c WHERE done IS NULL
  UNION ALL SELECT id, 'not_null', 'paid' FROM c WHERE paid IS NULL
  UNION ALL SELECT id, 'primary_key', 'id,job_date,worker_id' FROM c
    WHERE id IS NULL OR job_date IS NULL OR worker_id IS NULL
  UNION ALL SELECT id, 'paid_not_negative', 'paid' FROM c WHERE NOT coalesce(paid >= 0, true)
  UNION ALL SELECT id, 'foreign_key', 'worker_id' FROM c
    WHERE worker_id IS NOT NULL AND worker_id NOT IN (SELECT id FROM w_ok)
  UNION ALL SELECT id, 'foreign_key', 'residence_id' FROM c
    WHERE residence_id IS NOT NULL AND residence_id NOT IN (SELECT id FROM r_ok)
)
"""

LOAD_VALIDATED_SQL = "WITH " + _LOAD_VALIDATED_CTES + """
SELECT 'worker' AS table_name, CAST(id AS VARCHAR) AS row_key, rule, col AS column_name FROM w_rules
UNION ALL SELECT 'worker', CAST(id AS VARCHAR), rule, col FROM w_dup
UNION ALL SELECT 'homeowner', CAST(id AS VARCHAR), rule, col FROM h_rules
UNION ALL SELECT 'homeowner', CAST(id AS VARCHAR), rule, col FROM h_dup
UNION ALL SELECT 'residence', CAST(id AS VARCHAR), rule, col FROM r_rules
UNION ALL SELECT 'cleaning', CAST(id AS VARCHAR), rule, col FROM c_rules
"""

# Ids of the rows that a full load accepts.
LOADED_ROWS_SQL = "WITH " + _LOAD_VALIDATED_CTES + """
SELECT 'worker' AS table_name, id FROM w_ok
UNION ALL SELECT 'homeowner', id FROM h_ok
UNION ALL SELECT 'residence', id FROM r_ok
UNION ALL SELECT 'cleaning', id FROM c WHERE id NOT IN (SELECT id FROM c_rules)
"""

# The trigger replayed literally: one job at a time per worker, carrying the
# kept total and done counts of 2024.
CLEANING_LOAD_RUN_SQL = "WITH RECURSIVE " + _LOAD_VALIDATED_CTES + """,
jobs AS (
  SELECT id, worker_id, done, job_date >= DATE '2024-01-01' AND job_date < DATE '2025-01-01' AS in_y,
         row_number() OVER (PARTITION BY worker_id ORDER BY written_at, id) AS k
  FROM c WHERE id NOT IN (SELECT id FROM c_rules)
), step(worker_id, k, id, t, d, kept) AS (
  SELECT worker_id, k, id,
         CASE WHEN in_y AND done THEN 1 ELSE 0 END,
         CASE WHEN in_y AND done THEN 1 ELSE 0 END,
         in_y AND done
  FROM jobs WHERE k = 1
  UNION ALL
  SELECT j.worker_id, j.k, j.id,
         CASE WHEN j.in_y AND 100 * (s.d + CAST(j.done AS INT)) >= 75 * (s.t + 1) THEN s.t + 1 ELSE s.t END,
         CASE WHEN j.in_y AND 100 * (s.d + CAST(j.done AS INT)) >= 75 * (s.t + 1)
              THEN s.d + CAST(j.done AS INT) ELSE s.d END,
         CASE WHEN j.in_y THEN 100 * (s.d + CAST(j.done AS INT)) >= 75 * (s.t + 1)
              ELSE s.t > 0 AND 100 * s.d >= 75 * s.t END
  FROM step s JOIN jobs j ON j.worker_id = s.worker_id AND j.k = s.k + 1
)
SELECT id, worker_id, kept FROM step
"""



def cleaning_current_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest image of every cleaning job."""
    return read_current_jobs(spark, root)


def cleaning_change_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """Job images as signed changes."""
    (cleaning,) = read(spark, root, "cleaning")
    return change_feed(cleaning)


def _schedule_report(spark, root, expand, as_of, out_dir, job) -> DataFrame:
    (requests,) = read(spark, root, "schedule_request")
    run = Run(spark, job, out_dir)
    run.write(scheduling.rejected_requests(requests), "rejected_requests")
    return expand(requests, as_of)


def schedule_until_report(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Visits of every request with a limit date; bad periods are set aside."""
    return _schedule_report(spark, root, scheduling.schedule_until, as_of, out_dir, "schedule_until")


def schedule_count_report(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Exactly n visits of every request with n > 0; bad periods are set aside."""
    return _schedule_report(spark, root, scheduling.schedule_count, as_of, out_dir, "schedule_count")


def attendance_rate_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Attendance of every worker in ``year``."""
    (worker,) = read(spark, root, "worker")
    return attendance.attendance_rate(worker, read_current_jobs(spark, root), year)


def attendance_by_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Attendance of every known worker for every year with jobs."""
    (worker,) = read(spark, root, "worker")
    return attendance.attendance_by_year(worker, read_current_jobs(spark, root))


def attendance_prune_run(
    spark: SparkSession, root: str, year: int = 2024, threshold: int = 75,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove touched workers in breach for ``year``; store the remaining workers."""
    worker, cleaning = read(spark, root, "worker", "cleaning")
    removed, remaining = attendance.attendance_prune(worker, cleaning, year, threshold)
    run = Run(spark, "attendance_prune", out_dir)
    removed = run.write(removed, "removed")
    run.write(worker.join(removed.select(F.col("worker_id").alias("id")), "id", "left_anti"), "worker")
    return removed


def attendance_running_report(
    spark: SparkSession, root: str, year: int = 2024, threshold: int = 75
) -> DataFrame:
    """The writing worker's rate and verdict after every job image."""
    (cleaning,) = read(spark, root, "cleaning")
    return attendance.attendance_running(cleaning, year, threshold)


def attendance_with_schedule_report(
    spark: SparkSession, root: str, year: int = 2025, as_of: str = DEFAULT_SCHEDULE_AS_OF
) -> DataFrame:
    """Attendance in the coming year once all requested visits are booked."""
    worker, requests = read(spark, root, "worker", "schedule_request")
    return attendance.attendance_with_schedule(
        worker,
        read_current_jobs(spark, root),
        scheduling.schedule_until(requests, as_of),
        scheduling.schedule_count(requests, as_of),
        year=year,
    )


def load_typed_report(spark: SparkSession, root: str) -> DataFrame:
    """Worker and homeowner rows conformed to their schema, tax ids as fixed-length text."""
    worker, homeowner = read(spark, root, "worker", "homeowner")
    return load_typed({"worker": (worker, WORKER), "homeowner": (homeowner, HOMEOWNER)})


def _max_job_id(cleaning: DataFrame) -> int:
    return cleaning.agg(F.max("id")).first()[0] or 0


def append_rows_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Book the counted visits as new jobs after the largest job id.

    Writes the next job table (current jobs plus the new rows) and returns
    the new rows, numbered in (request_id, occurrence) order.
    """
    cleaning, requests = read(spark, root, "cleaning", "schedule_request")
    visits = scheduling.schedule_count(requests, as_of)
    new_rows = append_rows(visits, ["request_id", "occurrence"], _max_job_id(cleaning)).select(
        "id",
        "request_id",
        "occurrence",
        "worker_id",
        "residence_id",
        "job_date",
        "done",
        F.lit(None).cast("string").alias("feedback"),
        "paid",
        ts_literal(f"{as_of} 00:00:00").alias("written_at"),
    )
    run = Run(spark, "append_rows", out_dir)
    new_rows = run.write(new_rows, "new_jobs")
    run.write(
        current_jobs(cleaning).unionByName(new_rows.select(*CLEANING.columns)), "cleaning"
    )
    return new_rows


def delete_restrict_run(
    spark: SparkSession, root: str, year: int = 2024, threshold: int = 75,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete the workers pruning removes, unless current jobs still reference them."""
    worker, cleaning = read(spark, root, "worker", "cleaning")
    removed, _ = attendance.attendance_prune(worker, cleaning, year, threshold)
    remaining, report = delete_restrict(
        worker,
        removed.select(F.col("worker_id").alias("id")),
        [(current_jobs(cleaning.select("id", "worker_id", "written_at")), "worker_id")],
    )
    run = Run(spark, "delete_restrict", out_dir)
    report = run.write(
        report.select(
            F.col("id").alias("worker_id"),
            F.col("referencing_rows").alias("referencing_jobs"),
            "outcome",
        ),
        "report",
    )
    run.write(remaining, "worker")
    return report


def validated_load(spark: SparkSession, root: str, run: Run) -> dict[str, DataFrame]:
    """Load the cleaning tables parents first; store accepted and rejected rows.

    Each table is checked once and stored as ``<table>_checked``: every row
    with ``_violations``, the rules it fails, so the rejected rows and their
    reasons are the rows with a non-empty list.  The accepted rows are stored
    as ``<table>``, and children are checked against them.  Returns the
    stored accepted tables, the stored checked tables (``<table>_checked``)
    and all violations (``violations``), stored once.
    """
    worker, homeowner, residence, cleaning = read(
        spark, root, "worker", "homeowner", "residence", "cleaning"
    )
    jobs = current_jobs(cleaning)
    out: dict[str, DataFrame] = {}
    violations = []

    def step(name, df, spec, parents=None):
        # the checks (joins to the accepted parents included) run once; the
        # accepted rows and the violations come from the stored result
        checked = run.write(check_rows(df, spec, parents), f"{name}_checked")
        out[f"{name}_checked"] = checked
        out[name] = run.write(accepted_rows(checked, spec), name)
        violations.append(violation_rows(checked, spec))

    step("worker", worker, WORKER)
    step("homeowner", homeowner, HOMEOWNER)
    step("residence", residence, RESIDENCE, {"owner_id": out["homeowner"]})
    step("cleaning", jobs, CLEANING, {"worker_id": out["worker"], "residence_id": out["residence"]})
    all_bad = violations[0]
    for v in violations[1:]:
        all_bad = all_bad.unionByName(v)
    out["violations"] = run.write(all_bad, "violations")
    return out


def load_validated_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine load of worker, homeowner, residence and current jobs.

    Returns one row per rejected row and failed rule.
    """
    run = Run(spark, "load_validated", out_dir)
    return validated_load(spark, root, run)["violations"]


def cleaning_load_run(
    spark: SparkSession, root: str, year: int = 2024, threshold: int = 75,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine load, then replay the attendance trigger over the accepted jobs.

    ``year`` is the clock's year.  A job leaving its worker below
    ``threshold`` is rolled back and stored with the rejected rows.
    Returns (id, worker_id, kept) per accepted job.
    """
    run = Run(spark, "cleaning_load", out_dir)
    loaded = validated_load(spark, root, run)
    replayed = run.write(
        replay_attendance_trigger(loaded["cleaning"], year, threshold), "cleaning_replayed"
    )
    run.write(replayed.filter("kept").drop("kept"), "cleaning_kept")
    run.write(
        replayed.filter(~F.col("kept")).drop("kept").withColumns(
            {"rule": F.lit("attendance_rollback"), "column_name": F.lit("done")}
        ),
        "cleaning_rolled_back",
    )
    return replayed.select("id", "worker_id", "kept")


def schedule_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Turn requests into booked visits and append those with known parents.

    A request with an ``until`` is expanded to its limit date, otherwise one
    with n > 0 to n visits; requests with an unknown period are set aside.
    Visits are numbered after the largest job id in (request_id, occurrence)
    order; a visit whose worker or residence is unknown is rejected and keeps
    its id.  Writes the next job table: current jobs plus accepted visits.
    """
    worker, residence, cleaning, requests = read(
        spark, root, "worker", "residence", "cleaning", "schedule_request"
    )
    run = Run(spark, "schedule", out_dir)
    run.write(scheduling.rejected_requests(requests), "rejected_requests")
    with_until = requests.filter(F.col("until").isNotNull())
    counted = requests.filter(F.col("until").isNull())
    visits = scheduling.schedule_until(with_until, as_of).unionByName(
        scheduling.schedule_count(counted, as_of)
    )
    numbered = append_rows(visits, ["request_id", "occurrence"], _max_job_id(cleaning))
    workers = worker.select(F.col("id").alias("worker_id")).distinct().withColumn("_w", F.lit(True))
    homes = residence.select(F.col("id").alias("residence_id")).distinct().withColumn("_r", F.lit(True))
    checked = (
        numbered.join(workers, "worker_id", "left")
        .join(homes, "residence_id", "left")
        .withColumn("accepted", F.col("_w").isNotNull() & F.col("_r").isNotNull())
        .withColumn(
            "reason",
            F.when(F.col("_w").isNull(), "unknown_worker").when(
                F.col("_r").isNull(), "unknown_residence"
            ),
        )
        .drop("_w", "_r")
    )
    checked = run.write(checked, "visits")
    accepted = checked.filter("accepted").select(
        "id", "worker_id", "residence_id", "job_date", "done",
        F.lit(None).cast("string").alias("feedback"), "paid",
        ts_literal(f"{as_of} 00:00:00").alias("written_at"),
    )
    run.write(current_jobs(cleaning).unionByName(accepted), "cleaning")
    run.write(checked.filter(~F.col("accepted")), "rejected_visits")
    return checked.select(
        "id", "request_id", "occurrence", "worker_id", "residence_id", "job_date", "accepted"
    )


def schedule_double_booking_report(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Days on which the accepted visits leave a worker with more than one job."""
    visits = schedule_run(spark, root, as_of, out_dir).filter("accepted")
    return scheduling.double_bookings(read_current_jobs(spark, root), visits)


def visit_slots_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_SCHEDULE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Book the accepted visits on days their workers have free, and store the next job table."""
    visits = schedule_run(spark, root, as_of, out_dir).filter("accepted").drop("accepted")
    current = read_current_jobs(spark, root)
    run = Run(spark, "visit_slots", out_dir)
    booked = run.write(
        scheduling.free_days(visits, current).select(
            "id", "request_id", "occurrence", "worker_id", "residence_id", "wanted_date", "job_date"
        ),
        "visits",
    )
    new = booked.filter(F.col("job_date").isNotNull()).select(
        "id", "worker_id", "residence_id", "job_date", F.lit(False).alias("done"),
        F.lit(None).cast("string").alias("feedback"), F.lit(0).cast("decimal(10,2)").alias("paid"),
        ts_literal(f"{as_of} 00:00:00").alias("written_at"),
    )
    run.write(current.unionByName(new), "cleaning")
    return booked


def job_handover_run(
    spark: SparkSession, root: str, as_of: str = "2024-12-31", year: int = 2024, threshold: int = 75,
    out_dir: str | None = None,
) -> DataFrame:
    """Hand the coming jobs of the workers that pruning removes to free remaining workers.

    Coming jobs are dated after ``as_of`` and not done.  Stores the next job
    table, and as ``unstaffed`` the jobs for which nobody is free; those have no
    worker in the next table either.
    """
    worker, cleaning = read(spark, root, "worker", "cleaning")
    run = Run(spark, "job_handover", out_dir)
    removed, _ = attendance.attendance_prune(worker, cleaning, year, threshold)
    leaving = run.write(removed, "removed").select("worker_id")
    staff = worker.join(leaving.withColumnRenamed("worker_id", "id"), "id", "left_anti")
    current = run.write(current_jobs(cleaning), "cleaning_before")
    coming = current.filter(~F.col("done") & (F.col("job_date") > date_literal(as_of)))
    jobs = coming.join(leaving, "worker_id", "left_semi").select(
        "id", "residence_id", "job_date", F.col("worker_id").alias("old_worker_id")
    )
    handed = run.write(scheduling.hand_over(jobs, staff, current), "handed_over")
    run.write(handed.filter("new_worker_id IS NULL"), "unstaffed")
    moved = handed.select("id", "new_worker_id", F.lit(True).alias("_moved"))
    new_worker = F.when(F.col("_moved"), F.col("new_worker_id")).otherwise(F.col("worker_id"))
    run.write(
        current.join(moved, "id", "left").withColumn("worker_id", new_worker).select(*current.columns), "cleaning"
    )
    return handed


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Visits, workers and payments by month, city and district, with subtotals."""
    (residence,) = read(spark, root, "residence")
    return revenue(read_current_jobs(spark, root).filter("done"), residence)
