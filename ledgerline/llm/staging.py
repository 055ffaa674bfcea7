"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Used where several later steps need the same computed rows: they are
    computed once, later plans start from files, and the loss of an executor
    costs nothing that was already written.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
