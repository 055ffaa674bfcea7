"""Cleaning job images as a stream: merge into the current table, and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import join_parent, latest_per_key
from ledgerline.plans.common import Run
from ledgerline.sources.schemas import CLEANING
from ledgerline.sources.tables import read_table, write_table
from ledgerline.streaming.common import BatchSink, run_to_end, start_with_disk_state, stream_table

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)


# Expected-result SQL (DuckDB) for the final quarantine.
CLEANING_STREAM_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM cleaning)
SELECT id, written_at, 'not_null' AS rule, 'worker_id' AS column_name FROM d WHERE worker_id IS NULL
UNION ALL SELECT id, written_at, 'not_null', 'residence_id' FROM d WHERE residence_id IS NULL
UNION ALL SELECT id, written_at, 'not_null', 'job_date' FROM d WHERE job_date IS NULL
UNION ALL SELECT id, written_at, 'not_null', 'done' FROM d WHERE done IS NULL
UNION ALL SELECT id, written_at, 'not_null', 'paid' FROM d WHERE paid IS NULL
UNION ALL SELECT id, written_at, 'paid_not_negative', 'paid' FROM d WHERE NOT coalesce(paid >= 0, true)
UNION ALL SELECT id, written_at, 'foreign_key', 'worker_id' FROM d
  WHERE worker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.id = d.worker_id)
UNION ALL SELECT id, written_at, 'foreign_key', 'residence_id' FROM d
  WHERE residence_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM residence r WHERE r.id = d.residence_id)
"""


def start_merge(
    images: DataFrame, sink: BatchSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert arriving images by job id.

    Each micro-batch writes the newest image of every job it holds as its
    upserts.  An older or repeated image may be among them; it changes
    nothing, since ``merged_table`` takes the newest upsert of every id.  The
    stream keeps no state, and a replayed batch rewrites its own folder.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write(latest_per_key(batch, ["id"], "written_at"), batch_id)

    writer = images.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merged_table(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """The current job table: the newest upsert of every id."""
    return latest_per_key(sink.read(spark).drop("batch_id"), ["id"], "written_at")


def cleaning_merge_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the cleaning images of ``root`` to the end and store the current table."""
    run = Run(spark, "cleaning_merge", out_dir)
    sink = BatchSink(run.path("upserts"), CLEANING.schema)
    run_to_end(start_merge(stream_table(spark, root, "cleaning"), sink, run.path("checkpoint")))
    write_table(merged_table(spark, sink), run.path("cleaning_current"))
    return spark.read.parquet(run.path("cleaning_current"))


def image_checks(images: DataFrame, worker: DataFrame, residence: DataFrame) -> DataFrame:
    """Add ``_violations``: the failed rules of each image, checked on its own.

    Rules: not_null on worker_id, residence_id, job_date, done, paid;
    paid_not_negative; foreign_key for an unknown worker or residence.
    The parents are static tables joined to the stream.
    """
    workers = worker.select(F.col("id").alias("_worker"), F.lit(True).alias("_worker_ok")).dropDuplicates(["_worker"])
    homes = residence.select(F.col("id").alias("_home"), F.lit(True).alias("_home_ok")).dropDuplicates(["_home"])
    joined = join_parent(join_parent(images, workers, "worker_id", "id"), homes, "residence_id", "id")
    checks = [
        *[("not_null", c, F.col(c).isNull()) for c in CLEANING.required],
        ("paid_not_negative", "paid", ~F.coalesce(F.col("paid") >= 0, F.lit(True))),
        ("foreign_key", "worker_id", F.col("worker_id").isNotNull() & F.col("_worker_ok").isNull()),
        ("foreign_key", "residence_id", F.col("residence_id").isNotNull() & F.col("_home_ok").isNull()),
    ]
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in checks
        ]
    )
    return joined.withColumn("_violations", F.filter(hits, lambda h: h.isNotNull())).drop(
        "_worker", "_worker_ok", "_home", "_home_ok"
    )


def start_quarantine(
    images: DataFrame,
    worker: DataFrame,
    residence: DataFrame,
    accepted: BatchSink,
    quarantine: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate arriving images; append valid ones, quarantine bad ones with reasons.

    Redelivered copies (same id and written_at) are dropped in checkpointed
    state first, so each image is appended or quarantined once.  Lateness
    does not matter.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # checked here, since Spark cannot persist a batch that joins in the stream's own plan left sorted
        checked = image_checks(batch, worker, residence).persist()
        accepted.write(checked.filter(F.size("_violations") == 0), batch_id)
        quarantine.write(
            checked.filter(F.size("_violations") > 0)
            .select("id", "written_at", F.explode("_violations").alias("_hit"))
            .select("id", "written_at", "_hit.rule", "_hit.column_name"),
            batch_id,
        )
        checked.unpersist()

    distinct = images.dropDuplicates(["id", "written_at"])
    writer = distinct.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_disk_state(images.sparkSession, writer)


def cleaning_quarantine_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the cleaning images of ``root`` as a stream; return the quarantined rules."""
    run = Run(spark, "cleaning_quarantine", out_dir)
    accepted = BatchSink(run.path("images"), CLEANING.schema)
    quarantine = BatchSink(run.path("quarantine"), QUARANTINE_SCHEMA)
    query = start_quarantine(
        stream_table(spark, root, "cleaning"),
        read_table(spark, root, "worker"),
        read_table(spark, root, "residence"),
        accepted,
        quarantine,
        run.path("checkpoint"),
    )
    run_to_end(query)
    return quarantine.read(spark).drop("batch_id")
