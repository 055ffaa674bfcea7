"""Cleaning job images: current state and signed change feed.

The cleaning table holds row images of jobs as written: a job is written when
booked or reported and may get later images (marked done, paid changed,
feedback edited, moved to another worker).  The image with the latest
``written_at`` is the job's current state; exact copies (same id and
written_at) are one image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import latest_per_key

CLEANING_CURRENT_SQL = """
SELECT id, worker_id, residence_id, job_date, done, feedback, paid, written_at
FROM (SELECT DISTINCT * FROM cleaning)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
"""

CLEANING_CHANGE_FEED_SQL = """
WITH d AS (SELECT DISTINCT id, written_at, worker_id, job_date, done, paid FROM cleaning),
p AS (
  SELECT *, lag(worker_id) OVER w AS p_worker, lag(job_date) OVER w AS p_date,
         lag(done) OVER w AS p_done, lag(paid) OVER w AS p_paid,
         lag(written_at) OVER w AS p_written
  FROM d WINDOW w AS (PARTITION BY id ORDER BY written_at)
)
SELECT id, written_at, 1 AS sign, worker_id, job_date, done, paid FROM p
UNION ALL
SELECT id, written_at, -1 AS sign, p_worker, p_date, p_done, p_paid FROM p
WHERE p_written IS NOT NULL
"""

IMAGE_FIELDS = ("worker_id", "job_date", "done", "paid")


def current_jobs(cleaning: DataFrame) -> DataFrame:
    """The latest image of every job id; copies collapse, arrival order is irrelevant.

    Callers may pass a projection of the images: only the columns given are
    carried through the shuffle.
    """
    return latest_per_key(cleaning, ["id"], "written_at")


def distinct_images(cleaning: DataFrame) -> DataFrame:
    """Each image once, hash-partitioned by job id for per-job windows.

    The partitioning on id alone serves both the de-duplication on
    (id, written_at) and a later window over id, so one shuffle does both.
    """
    return cleaning.repartition("id").dropDuplicates(["id", "written_at"])


def change_feed(cleaning: DataFrame) -> DataFrame:
    """Signed changes: +1 per image, -1 for the image it supersedes.

    Both rows carry the new image's id and written_at; the -1 row carries
    the previous image's worker_id, job_date, done and paid.  Summing sign
    per job gives 1.
    """
    images = distinct_images(cleaning.select("id", "written_at", *IMAGE_FIELDS))
    w = Window.partitionBy("id").orderBy("written_at")
    fields = [F.col(c) for c in IMAGE_FIELDS]
    prev = F.lag(F.struct(*fields)).over(w)
    with_prev = images.select("id", "written_at", F.struct(*fields).alias("_new"), prev.alias("_old"))
    changes = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("_new").alias("image")),
        F.when(
            F.col("_old").isNotNull(),
            F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("image")),
        ),
    )
    return (
        with_prev.select("id", "written_at", F.explode(changes).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .select(
            "id",
            "written_at",
            F.col("_c.sign").cast("int").alias("sign"),
            *[F.col(f"_c.image.{c}").alias(c) for c in IMAGE_FIELDS],
        )
    )


def revenue(visits: DataFrame, residence: DataFrame) -> DataFrame:
    """Visits, different workers and payments per (month, city, district), (month, city), month and overall.

    NULLs mark the columns a subtotal spans.  Visits are added up per worker
    first, so the four levels share one small input.
    """
    homes = residence.select(F.col("id").alias("residence_id"), "city", "district").dropDuplicates(["residence_id"])
    by_worker = (
        visits.join(homes, "residence_id")
        .groupBy(F.trunc("job_date", "month").alias("month"), "city", "district", "worker_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("paid").alias("paid"))
    )
    return by_worker.rollup("month", "city", "district").agg(
        F.sum("visits").alias("visits"),
        F.count_distinct("worker_id").alias("workers"),
        F.sum("paid").cast("decimal(20,2)").alias("paid"),
    )
