"""Whether requested visits begin in time, as requests and job reports arrive.

A request is served by a job at its residence, done after the request's start
and no later than its first visit is due, and reported within a week of that.
Matches are written as either side of a pair arrives; requests are kept beside
them, so that one never served still shows in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.common import Run
from ledgerline.sources.schemas import FORTNIGHTLY, PERIODS
from ledgerline.streaming.common import run_to_end, stream_table

REQUEST_SCHEMA = "request_id long, residence_id long, start date, due date"
SERVED_SCHEMA = "request_id long, served_on date"
REPORT_DAYS = 7

# Expected-result SQL (DuckDB).
REQUEST_FULFILMENT_SQL = """
WITH r AS (
  SELECT *, coalesce(anchor, CAST(requested_at AS DATE)) AS start FROM schedule_request
  WHERE period IN ('fortnightly', 'monthly')
), d AS (
  SELECT *, CAST(CASE WHEN period = 'fortnightly' THEN start + 14 ELSE start + INTERVAL 1 MONTH END AS DATE) AS due FROM r
)
SELECT d.request_id, d.residence_id, d.due, min(c.job_date) AS served_on
FROM d LEFT JOIN cleaning c ON c.residence_id = d.residence_id AND c.done
  AND c.job_date > d.start AND c.job_date <= d.due AND c.written_at < d.due + 7
WHERE CASE WHEN d.until IS NULL THEN d.n >= 1 ELSE d.until >= d.due END
GROUP BY ALL
"""


def due_requests(requests: DataFrame) -> DataFrame:
    """Requests that ask for a visit, with the day they start and the day their first visit is due."""
    start = F.coalesce(F.col("anchor"), F.to_date("requested_at"))
    due = F.when(F.col("period") == FORTNIGHTLY, F.date_add(start, 14)).otherwise(F.add_months(start, 1))
    asks = F.when(F.col("until").isNull(), F.col("n") >= 1).otherwise(F.col("until") >= F.col("due"))
    return (
        requests.filter(F.col("period").isin(*PERIODS))
        .withColumns({"start": start, "due": due})
        .filter(asks)
        .select("request_id", "residence_id", "start", "due")
    )


def serving_jobs(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """(request_id, served_on) for every job image that serves a request; images of one job may repeat a pair."""
    done = jobs.filter("done").select(F.col("residence_id").alias("_home"), "job_date", "written_at")
    in_time = (
        (F.col("residence_id") == F.col("_home"))
        & (F.col("job_date") > F.col("start"))
        & (F.col("job_date") <= F.col("due"))
        & (F.col("written_at") < F.date_add("due", REPORT_DAYS).cast("timestamp_ntz"))
    )
    return requests.join(done, in_time).select("request_id", F.col("job_date").alias("served_on"))


def start_fulfilment(requests: DataFrame, jobs: DataFrame, folder: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams: due requests as they arrive, and the jobs that serve them.

    Requests and jobs may arrive in any order and however late, so both sides
    of the join stay in its state, narrowed to the columns it compares.  Each
    file sink commits a micro-batch once; a restart continues from ``folder``.
    """
    due = due_requests(requests)
    queries = []
    for name, rows in (("requests", due), ("served", serving_jobs(due, jobs))):
        writer = (
            rows.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{folder}/{name}")
            .option("checkpointLocation", f"{folder}/checkpoint_{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Every request seen so far, with the first day that served it or NULL."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(f"{folder}/requests").drop("start").distinct()
    served = spark.read.schema(SERVED_SCHEMA).parquet(f"{folder}/served")
    first = served.groupBy("request_id").agg(F.min("served_on").alias("served_on"))
    return requests.join(first, "request_id", "left")


def request_fulfilment_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the requests and job images of ``root`` to the end; store and return every request's outcome."""
    run = Run(spark, "request_fulfilment", out_dir)
    requests, jobs = stream_table(spark, root, "schedule_request"), stream_table(spark, root, "cleaning")
    for query in start_fulfilment(requests, jobs, run.path("stream")):
        run_to_end(query)
    return run.write(fulfilment(spark, run.path("stream")), "fulfilment")
