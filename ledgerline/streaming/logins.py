"""Credential matching and sign-in sessions as the attempt log arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.credentials import credential_match, decided_attempts, join_sessions, session_parts
from ledgerline.plans.common import Run
from ledgerline.sources.tables import read_table
from ledgerline.streaming.common import BatchSink, run_to_end, start_with_disk_state, stream_table

MATCH_SCHEMA = "attempt_id long, person_id long, name string, kind string"
PARTS_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("stretch", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("successes", T.LongType()),
])


def start_credential_match(
    attempts: DataFrame,
    person: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Match arriving attempts against the people table into an append-only sink.

    The match is a stream-static join on (email, digest).  Matches are
    de-duplicated on (attempt_id, person_id) in checkpointed state, so an
    attempt logged twice - even in different micro-batches - matches once;
    the state holds matches only, not the whole log.  The Parquet file sink
    commits each micro-batch once, so a restart neither loses nor repeats
    rows.
    """
    matches = credential_match(attempts, person)
    writer = (
        matches.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def credential_match_stream_run(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the attempt log of ``root`` through the matcher; return all matches."""
    run = Run(spark, "credential_match_stream", out_dir)
    person = read_table(spark, root, "person")
    query = start_credential_match(
        stream_table(spark, root, "login_attempt"), person, run.path("matches"), run.path("checkpoint")
    )
    run_to_end(query)
    return spark.read.schema(MATCH_SCHEMA).parquet(run.path("matches"))


def start_login_sessions(
    attempts: DataFrame,
    person: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the attempts per email and hour current as the log arrives in any order.

    Each attempt counts once however often it is delivered.  There is no
    lateness cutoff: a late attempt changes its hour, and with it whatever
    sessions that hour lengthens or joins (see :func:`login_sessions`).
    """
    parts = session_parts(decided_attempts(attempts.dropDuplicates(["attempt_id"]), person))
    writer = (
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_disk_state(attempts.sparkSession, writer)


def login_sessions(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """The current sessions of every email the stream has seen."""
    return join_sessions(sink.latest(spark, ["email", "stretch"]))


def login_sessions_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log of ``root`` to the end and store its sessions."""
    run = Run(spark, "login_sessions", out_dir)
    sink = BatchSink(run.path("parts"), PARTS_SCHEMA)
    person = read_table(spark, root, "person")
    run_to_end(start_login_sessions(stream_table(spark, root, "login_attempt"), person, sink, run.path("checkpoint")))
    return run.write(login_sessions(spark, sink), "sessions")
