"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import current_jobs
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table, write_table


def read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read record tables of folder ``root`` with their declared schemas."""
    return [read_table(spark, root, n) for n in names]


def read_current_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The current image of every cleaning job."""
    return current_jobs(read_table(spark, root, "cleaning"))


class Run:
    """One run of a job: a fresh output folder and the tables written to it."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = run_folder(spark, job, out_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back.

        Reading back cuts the lineage: later steps start from stored files,
        which also survive the loss of the executors that computed them.
        """
        write_table(df, self.path(name), partition_by)
        return self.spark.read.parquet(self.path(name))
