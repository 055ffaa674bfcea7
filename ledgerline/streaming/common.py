"""Stream sources and idempotent sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerline.functions import latest_per_key
from ledgerline.session import SESSION_DEFAULTS, path_kind
from ledgerline.sources.schemas import TABLES
from ledgerline.sources.tables import table_path


def stream_table(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a stream with its declared schema.

    A table stored as a folder of Parquet files is followed as new files
    arrive, at most ``files_per_batch`` files per micro-batch so a backlog is
    worked off in bounded batches; a single-file table is picked out of
    ``root`` by name.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if path_kind(spark, path) == "file":
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root)
    return reader.parquet(path)


class BatchSink:
    """Writes each micro-batch to its own ``batch_id=N`` folder under ``path``.

    A replayed micro-batch (after a failure or a restart) overwrites its own
    folder, so the sink holds every batch exactly once.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches written so far, with their ``batch_id``."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if path_kind(spark, self.path) is None:
            # no micro-batch has written yet
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """For every key, the row of the latest batch that changed it."""
        return latest_per_key(self.read(spark), keys, "batch_id").drop("batch_id")


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB, whatever ``spark`` is set to.

    Spark's default state store holds every key in the heap of the executors,
    which a state that grows with the input outgrows.  A stream copies the
    session's settings as it starts, so they are put back right after.  A
    restarted stream stays with the state store of its checkpoint.
    """
    settings = {key: value for key, value in SESSION_DEFAULTS.items() if ".stateStore." in key}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def epoch_micros(col: str) -> F.Column:
    """A zone-free timestamp as microseconds since 1970-01-01."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col)
    )
