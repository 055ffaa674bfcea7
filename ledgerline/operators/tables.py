"""Changing tables: conform, defaults, append with ids, update, restricted delete.

Parquet tables are immutable, so every change returns the next snapshot as a
DataFrame; jobs write it to a new location, never over their input.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import assign_ids, rtrim_blanks, ts_literal
from ledgerline.sources.schemas import TableSpec

LOAD_TYPED_SQL = """
SELECT 'worker' AS table_name, id, name, rtrim(tax_id, ' ') AS tax_id FROM worker
UNION ALL
SELECT 'homeowner' AS table_name, id, name, rtrim(tax_id, ' ') AS tax_id FROM homeowner
"""

UPDATE_WHERE_SQL = """
SELECT id, clock_in,
       CASE WHEN clock_out IS NULL AND employee_id = 3 THEN TIMESTAMP '2025-01-01 00:00:00'
            ELSE clock_out END AS clock_out,
       employee_id
FROM (SELECT DISTINCT * FROM shift)
"""


def conform(df: DataFrame, spec: TableSpec, fixed_length: Sequence[str] = ()) -> DataFrame:
    """Match columns to ``spec`` by name and cast them to the declared types.

    A declared column that is missing is an error.  ``fixed_length`` columns
    lose trailing blanks, as fixed-length text does; over-long values are kept
    for :func:`~ledgerline.operators.quality.check_type_bounds` to flag.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in spec.columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{spec.name}: declared columns missing: {missing}")
    cols = []
    for f in spec.schema.fields:
        c = F.col(present[f.name.lower()]).cast(f.dataType)
        if f.name in fixed_length:
            c = rtrim_blanks(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_typed(tables: Mapping[str, tuple[DataFrame, TableSpec]], fixed_length=("tax_id",)) -> DataFrame:
    """Conform several tables of one shape and stack them with a ``table_name`` column."""
    out = None
    for name, (df, spec) in tables.items():
        typed = conform(df, spec, fixed_length).select(F.lit(name).alias("table_name"), "*")
        out = typed if out is None else out.unionByName(typed)
    return out


def apply_defaults(
    rows: DataFrame, spec: TableSpec, defaults: Mapping[str, Column]
) -> DataFrame:
    """Fill declared columns the rows omit with their default, else NULL.

    Only absent columns are filled; a present column keeps its values,
    explicit NULLs included (this is not ``fillna``).
    """
    out = rows
    for f in spec.schema.fields:
        if f.name not in rows.columns:
            value = defaults.get(f.name, F.lit(None))
            out = out.withColumn(f.name, value.cast(f.dataType))
    return out


def post_defaults(as_of: str | _dt.datetime) -> dict[str, Column]:
    """Defaults of the post table: published now, not shared."""
    return {"published_at": ts_literal(as_of), "shared": F.lit(False)}


def shift_defaults(as_of: str | _dt.datetime) -> dict[str, Column]:
    """Defaults of the shift table: clocked in now."""
    return {"clock_in": ts_literal(as_of)}


def append_rows(
    rows: DataFrame, order_by: Sequence[str], start_id: int, id_col: str = "id"
) -> DataFrame:
    """Give new rows consecutive ids after ``start_id`` in ``order_by`` order.

    The ids do not depend on the partitioning; see
    :func:`~ledgerline.functions.assign_ids`.
    """
    return assign_ids(rows, order_by, start_id, id_col)


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true.

    A predicate that evaluates to NULL leaves the row alone.  One projection,
    no shuffle.
    """
    return df.withColumns(
        {c: F.when(predicate, value).otherwise(F.col(c)) for c, value in assignments.items()}
    )


def delete_restrict(
    parent: DataFrame,
    keys: DataFrame,
    children: Sequence[tuple[DataFrame, str]],
    key: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows by key unless a child row still references them.

    ``keys`` has one column named ``key``.  Returns (next parent table,
    report with key, referencing count and outcome 'blocked' or 'deleted').
    Nothing cascades.
    """
    wanted = keys.select(key).distinct()
    refs = None
    for child, column in children:
        counted = (
            child.select(F.col(column).alias(key))
            .join(wanted, key, "left_semi")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_refs"))
        )
        refs = counted if refs is None else refs.unionByName(counted)
    refs = refs.groupBy(key).agg(F.sum("_refs").alias("_refs"))
    report = wanted.join(refs, key, "left").select(
        key,
        F.coalesce(F.col("_refs"), F.lit(0)).cast("long").alias("referencing_rows"),
    ).withColumn(
        "outcome", F.when(F.col("referencing_rows") > 0, "blocked").otherwise("deleted")
    )
    deleted = report.filter(F.col("outcome") == "deleted").select(key)
    return parent.join(deleted, key, "left_anti"), report
