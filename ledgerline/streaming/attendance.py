"""Worker attendance kept current as cleaning job images arrive."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions import in_year
from ledgerline.operators.attendance import in_breach, rate_pct
from ledgerline.plans.common import Run
from ledgerline.streaming.common import BatchSink, epoch_micros, run_to_end, stream_table

# The pandas functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("worker_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("done", T.LongType()),
        T.StructField("pct", T.DoubleType()),
        T.StructField("breach", T.BooleanType()),
    ]
)

_DELTA_SCHEMA = "worker_id long, d_total long, d_done long"
# Job ids per state block: one call of the state function serves a block of
# consecutive ids, which spreads the fixed cost of a call over many jobs
# while the state rewritten per touched block stays small.
JOB_BLOCK = 128
_IMAGE = ["id", "written_us", "worker_id", "counted", "counted_done"]
_BLOCK_STATE_SCHEMA = ", ".join(f"{column} array<long>" for column in _IMAGE)


def block_deltas(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Net count changes per worker for the job images of one block of job ids.

    The state holds the current image of every job of the block.  The newest
    arriving image of a job replaces it if it is newer still: the old image's
    counts are retracted from its worker and the new image's added to its
    own, which may be another worker.  Older and redelivered images change nothing, in
    whatever order they arrive.
    """
    newest = None
    for images in batches:
        newest = pd.concat([newest, images.drop(columns="_block", errors="ignore")])
        newest = newest.sort_values("written_us", ascending=False, kind="stable").drop_duplicates("id")
    held = pd.DataFrame(dict(zip(_IMAGE, state.get if state.exists else [[]] * len(_IMAGE))), dtype="int64")
    both = newest[_IMAGE].merge(held, on="id", how="left", suffixes=("", "_held"))
    changed = both[~(both["written_us"] <= both["written_us_held"])]
    if changed.empty:
        return
    current = pd.concat([held[~held["id"].isin(changed["id"])], changed[_IMAGE]])
    state.update(tuple(current[c].tolist() for c in _IMAGE))
    replaced = held[held["id"].isin(changed["id"])]
    deltas = pd.concat([changed[_IMAGE], replaced.assign(counted=-replaced["counted"], counted_done=-replaced["counted_done"])])
    yield deltas.groupby("worker_id", as_index=False)[["counted", "counted_done"]].sum().set_axis(
        ["worker_id", "d_total", "d_done"], axis=1
    )


def start_attendance(
    images: DataFrame,
    year: int,
    threshold: int,
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-worker attendance of ``year`` over a stream of job images.

    Two checkpointed states: the current image per job id (a pandas
    function over Arrow batches, keyed by blocks of job ids) and the counts
    per worker (Spark's streaming aggregation of the signed changes).  No watermark:
    images however late still count.  After each micro-batch the changed
    workers' rates and verdicts are written.
    """
    counted = in_year("job_date", year)
    keyed = images.select(
        "id",
        epoch_micros("written_at").alias("written_us"),
        "worker_id",
        counted.cast("long").alias("counted"),
        (counted & F.col("done")).cast("long").alias("counted_done"),
    )
    blocks = keyed.withColumn("_block", F.floor(F.col("id") / JOB_BLOCK))
    deltas = blocks.groupBy("_block").applyInPandasWithState(
        block_deltas, _DELTA_SCHEMA, _BLOCK_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    # every worker seen in an image gets a verdict, even when no count moves
    seen = images.select(
        "worker_id", F.lit(0).cast("long").alias("d_total"), F.lit(0).cast("long").alias("d_done")
    )
    totals = deltas.unionByName(seen).groupBy("worker_id").agg(
        F.sum("d_total").cast("long").alias("total"), F.sum("d_done").cast("long").alias("done")
    )
    verdicts = totals.select(
        "worker_id",
        "total",
        "done",
        rate_pct(F.col("done"), F.col("total")).alias("pct"),
        in_breach(F.col("done"), F.col("total"), threshold).alias("breach"),
    )
    writer = (
        verdicts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def attendance_verdicts(spark: SparkSession, sink: BatchSink) -> DataFrame:
    return sink.latest(spark, ["worker_id"])


def attendance_stream_run(
    spark: SparkSession, root: str, year: int = 2024, threshold: int = 75,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the cleaning images of ``root`` to the end; return every worker's verdict."""
    run = Run(spark, "attendance_stream", out_dir)
    sink = BatchSink(run.path("verdicts"), VERDICT_SCHEMA)
    query = start_attendance(
        stream_table(spark, root, "cleaning"), year, threshold, sink, run.path("checkpoint")
    )
    run_to_end(query)
    return attendance_verdicts(spark, sink)
