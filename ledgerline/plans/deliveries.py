"""Loading the cleaning tables delivery by delivery.

Stored rows lie in buckets by id, so a delivery is checked against them and
added without moving what is stored.  However the rows are cut into deliveries,
the tables end as after one full load of everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import latest_per_key
from ledgerline.operators.loading import check_rows, violation_rows
from ledgerline.operators.quality import union_all
from ledgerline.plans.common import Run
from ledgerline.sources.schemas import CLEANING, HOMEOWNER, RESIDENCE, WORKER, TableSpec

TABLES = (WORKER, HOMEOWNER, RESIDENCE, CLEANING)


class RecordStore:
    """The stored workers, homeowners, residences and jobs, and rows that wait for a parent.

    Workers and homeowners must arrive in ascending id, so that the first holder
    of a tax id keeps it; residences and job images may arrive in any order.
    """

    def __init__(self, run: Run, buckets: int | None = None):
        self.run, self.spark = run, run.spark
        self.buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.prefix = f"ledgerline_{uuid.uuid4().hex[:12]}"
        self.delivery = 0
        self.waiting: dict[str, DataFrame] = {}
        for spec in TABLES:
            self._append(spec.name, self._none(spec), "id")
        for spec in (WORKER, HOMEOWNER):
            self._append(f"{spec.name}_tax_id", self.spark.createDataFrame([], "value string, holder long"), "value")

    def _none(self, spec: TableSpec) -> DataFrame:
        rows = self.spark.createDataFrame([], spec.schema)
        return rows.withColumns({"_accepted": F.lit(True), "_delivery": F.lit(0)}) if spec is CLEANING else rows

    def _append(self, name: str, rows: DataFrame, key: str) -> None:
        # dealt like the buckets, so every delivery adds one file to a bucket at most
        dealt = rows.repartition(self.buckets, key)
        writer = dealt.write.mode("append").format("parquet").option("path", self.run.path(f"stored/{name}"))
        writer.bucketBy(self.buckets, key).saveAsTable(f"{self.prefix}_{name}")

    def stored(self, name: str) -> DataFrame:
        """All columns of the stored rows of a table."""
        rows = self.spark.table(f"{self.prefix}_{name}")
        if name != CLEANING.name:
            return rows
        newest = Window.partitionBy("id").orderBy(F.desc("written_at"), F.desc("_delivery"))
        current = rows.withColumn("_rank", F.row_number().over(newest)).filter((F.col("_rank") == 1) & F.col("_accepted"))
        return current.select(*CLEANING.columns)

    def add(self, rows: Mapping[str, DataFrame]) -> None:
        """Check a delivery together with what is stored, and add it; rejected rows are written with their rules."""
        self.delivery += 1
        self.rejected: list[DataFrame] = []
        for spec in (WORKER, HOMEOWNER):
            if spec.name in rows:
                self._add_people(rows[spec.name], spec)
        self._add_residences(rows.get(RESIDENCE.name, self.spark.createDataFrame([], RESIDENCE.schema)))
        self._add_images(rows.get(CLEANING.name, self.spark.createDataFrame([], CLEANING.schema)))
        self.run.write(union_all(self.rejected), f"delivery_{self.delivery}/rejected")

    def _write(self, checked: DataFrame, spec: TableSpec) -> DataFrame:
        checked = self.run.write(checked, f"delivery_{self.delivery}/{spec.name}_checked")
        self.rejected.append(violation_rows(checked, spec))
        return checked

    def _add_people(self, rows: DataFrame, spec: TableSpec) -> None:
        holders = self.spark.table(f"{self.prefix}_{spec.name}_tax_id")
        taken = F.array(F.struct(F.lit("unique").alias("rule"), F.lit("tax_id").alias("column_name")))
        checked = check_rows(rows.distinct(), spec).withColumn("value", F.rtrim("tax_id")).join(holders, "value", "left")
        free = F.col("holder").isNull() | (F.size("_violations") > 0)
        # a row that holds its own value is stored already
        checked = self._write(
            checked.filter(~F.col("id").eqNullSafe(F.col("holder")))
            .withColumn("_violations", F.when(free, F.col("_violations")).otherwise(taken)),
            spec,
        )
        accepted = checked.filter(F.size("_violations") == 0)
        self._append(spec.name, accepted.select(*spec.columns), "id")
        self._append(f"{spec.name}_tax_id", accepted.select("value", F.col("id").alias("holder")), "value")

    def _with_waiting(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        rows = rows.select(*spec.columns)
        return rows.unionByName(self.waiting[spec.name]) if spec.name in self.waiting else rows

    def _keep_waiting(self, checked: DataFrame, spec: TableSpec) -> None:
        orphan = (F.size("_violations") > 0) & F.forall("_violations", lambda v: v["rule"] == "foreign_key")
        self.waiting[spec.name] = checked.filter(orphan).select(*spec.columns)

    def _add_residences(self, rows: DataFrame) -> None:
        new = self._with_waiting(rows, RESIDENCE).dropDuplicates(["id"])
        new = new.join(self.stored(RESIDENCE.name).select("id"), "id", "left_anti")
        checked = self._write(check_rows(new, RESIDENCE, {"owner_id": self.stored(HOMEOWNER.name)}), RESIDENCE)
        self._keep_waiting(checked, RESIDENCE)
        self._append(RESIDENCE.name, checked.filter(F.size("_violations") == 0).select(*RESIDENCE.columns), "id")

    def _add_images(self, rows: DataFrame) -> None:
        # the newest image counts, even one that is rejected; a rejected one is looked at again, as its parents may have come
        newest = latest_per_key(self._with_waiting(rows, CLEANING), ["id"], "written_at")
        seen = self.spark.table(f"{self.prefix}_{CLEANING.name}").groupBy("id").agg(
            F.max(F.struct("written_at", "_accepted")).alias("_seen")
        )
        undecided = F.col("_seen").isNull() | (F.struct("written_at", F.lit(True).alias("_accepted")) > F.col("_seen"))
        parents = {"worker_id": self.stored(WORKER.name), "residence_id": self.stored(RESIDENCE.name)}
        checked = self._write(check_rows(newest.join(seen, "id", "left").filter(undecided), CLEANING, parents), CLEANING)
        self._keep_waiting(checked, CLEANING)
        entries = checked.withColumns({"_accepted": F.size("_violations") == 0, "_delivery": F.lit(self.delivery)})
        self._append(CLEANING.name, entries.select(*CLEANING.columns, "_accepted", "_delivery"), "id")


def load_deliveries(
    spark: SparkSession, deliveries: Iterable[Mapping[str, DataFrame]], out_dir: str | None = None
) -> DataFrame:
    """Load deliveries one after the other; return (table_name, id) of every row stored in the end.

    A delivery maps table names to rows.  One sent twice changes nothing.
    """
    store = RecordStore(Run(spark, "deliveries", out_dir))
    for rows in deliveries:
        store.add(rows)
    return union_all([store.stored(spec.name).select(F.lit(spec.name).alias("table_name"), "id") for spec in TABLES])
