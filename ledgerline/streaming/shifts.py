"""Worked time per employee, kept current as shift rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import micros_between
from ledgerline.plans.common import Run
from ledgerline.sources.tables import read_table
from ledgerline.streaming.common import BatchSink, run_to_end, start_with_disk_state, stream_table

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("worked_us", T.LongType()),
    ]
)


def start_shift_hours(
    shifts: DataFrame,
    employee: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running total of closed-shift time per known employee.

    Each shift id counts once however often it is delivered (the seen ids
    live in the checkpointed state), and there is no lateness cutoff, so
    shifts arriving days late count like any other.  Totals of the employees
    a micro-batch changed are written after it, with their names; the join
    with the names leaves out unknown employees.
    """
    counted = (
        shifts.filter(
            F.col("clock_in").isNotNull()
            & F.col("clock_out").isNotNull()
            & F.col("employee_id").isNotNull()
        )
        .dropDuplicates(["id"])
        .select("employee_id", micros_between("clock_in", "clock_out").alias("_us"))
    )
    totals = counted.groupBy("employee_id").agg(F.sum("_us").cast("long").alias("worked_us"))
    names = employee.select(F.col("id").alias("employee_id"), "name")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.join(names, "employee_id"), batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_disk_state(shifts.sparkSession, writer)


def shift_hours_totals(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """The current total of every employee the stream has seen."""
    return sink.latest(spark, ["employee_id"]).select("employee_id", "name", "worked_us")


def shift_hours_stream_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the shift table of ``root`` through the running totals to the end."""
    run = Run(spark, "shift_hours_stream", out_dir)
    sink = BatchSink(run.path("totals"), TOTALS_SCHEMA)
    employee = read_table(spark, root, "employee")
    query = start_shift_hours(
        stream_table(spark, root, "shift"), employee, sink, run.path("checkpoint")
    )
    run_to_end(query)
    return shift_hours_totals(spark, sink)
