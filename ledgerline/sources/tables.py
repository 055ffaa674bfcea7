"""Reading and writing record tables."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table and conform it to ``spec``'s declared schema.

    Columns are matched by name, not position, and cast to the declared type.
    A declared column that the table lacks is an error rather than a column of
    NULLs.  Spark takes a table's columns from one of its files;
    :func:`check_files` looks at each.
    """
    df = spark.read.parquet(path)
    present = {name.lower(): name for name in df.columns}
    _refuse_missing(spec, path, present)
    return df.select(
        *[
            F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def _refuse_missing(spec: TableSpec, path: str, present: Iterable[str]) -> None:
    missing = [c for c in spec.columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{spec.name}: declared columns missing from {path}: {missing}")


def check_files(spark: SparkSession, root: str, name: str) -> None:
    """Refuse table ``name`` if any of its files lacks a declared column.

    Run this once after files from elsewhere were added: Spark reads the
    column as NULL for such a file.  Only the files' footers are read, through
    whatever file system Spark has for them.
    """
    spec = TABLES[name]
    files = spark.read.parquet(table_path(root, name)).inputFiles()

    def check(file: str) -> None:
        _refuse_missing(spec, file, {c.lower() for c in spark.read.parquet(file).columns})

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, files))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read record table ``name`` from folder ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, name), TABLES[name])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new location; an existing one is refused."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
