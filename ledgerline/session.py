"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock values are zone-free, so the
# session zone is pinned; adaptive execution re-plans joins and shuffles from
# runtime sizes (broadcast only below the measured threshold, skew splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state lives off-heap in RocksDB with incremental checkpoints
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``checkpoint_dir`` only applies when the cluster has not named a shared
    checkpoint folder already (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder(spark, required=False):
        # spark.checkpoint.dir cannot change once the session runs; the
        # context's checkpoint folder can, and shared_folder reads it
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh folder of its own; a cluster
    session without one is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
        if folder:
            # the context appends a random child folder; jobs use its parent
            folder = folder.rstrip("/").rsplit("/", 1)[0]
    if folder:
        return folder.rstrip("/")
    if not required:
        return None
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unique output folder for one run of ``job``.

    Runs never write over earlier runs or over their inputs.
    """
    base = out_dir.rstrip("/") if out_dir else f"{shared_folder(spark)}/ledgerline-runs"
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"``, or None where nothing is stored.

    Asks the file system that Spark reads the path from, which need not be
    one that this process sees.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return None
    return "folder" if files.getFileStatus(hadoop_path).isDirectory() else "file"
