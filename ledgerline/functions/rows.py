"""Row-level building blocks shared by the operators.

All of them are compositions of DataFrame operations.  Those that order rows
(ids, running totals) split every group into buckets so that one hot key -
a worker holding a third of all jobs, say - is spread over many tasks rather
than sorted and scanned by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_folder


def spread_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Deal rows by ``cols`` over all ``spark.sql.shuffle.partitions``.

    Left to itself, Spark merges partitions up to a size in compressed bytes.
    Narrow rows compress so well that a task then sorts or groups millions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order_col``.

    Exact copies collapse to one row.  Spark plans ``row_number() = 1`` with a
    group limit on both sides of the shuffle, so at most one row per key and
    map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_latest_rank", F.row_number().over(w)).filter(
        F.col("_latest_rank") == 1
    ).drop("_latest_rank")


def explode_count(
    df: DataFrame,
    count_col: str,
    out_col: str,
    chunk_size: int = 10_000,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per k in 1..count for every input row; NULL or count <= 0 gives none.

    Counts are first cut into chunks of ``chunk_size``; the chunk rows are
    hashed on ``spread_by`` and the chunk number, so one row asking for a huge
    count is expanded by many tasks instead of one.
    """
    n = F.col(count_col).cast("long")
    size = F.lit(chunk_size).cast("long")
    chunks = F.when(
        n > 0, F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size).cast("long"))
    )
    with_chunk = df.withColumn("_chunk", F.explode(chunks))
    if spread_by:
        with_chunk = with_chunk.repartition(*[F.col(c) for c in spread_by], F.col("_chunk"))
    lo = F.col("_chunk") * size + 1
    hi = F.least(n, (F.col("_chunk") + 1) * size)
    exploded = with_chunk.withColumn(out_col, F.explode(F.sequence(lo, hi)))
    return exploded.withColumn(out_col, F.col(out_col).cast("int")).drop("_chunk")


def assign_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int,
    id_col: str = "id",
    buckets: int | None = None,
) -> DataFrame:
    """Give rows the ids start+1, start+2, ... in ``order_cols`` order, with no gap.

    ``order_cols`` must identify a row, so the ids do not depend on the
    partitioning.  Rows are cut into ranges of the whole order key, so rows
    that share its first column still spread over many tasks; they are
    numbered inside each range and offset by the sizes of the ranges before.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a reliable checkpoint in the shared folder keeps the ranges as they are
    # if an executor is lost
    shared_folder(spark)
    ranged = (
        df.repartitionByRange(n_buckets, *order)
        .withColumn("_id_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_id_bucket").orderBy(*order)
    numbered = ranged.withColumn("_id_rank", F.row_number().over(within))
    sizes = ranged.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_id_size"))
    # one row per bucket: a bounded table, so ordering and broadcasting it is safe
    before = Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_id_bucket", F.coalesce(F.sum("_id_size").over(before), F.lit(0)).alias("_id_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_id_bucket")
        .withColumn(
            id_col,
            (F.lit(start).cast("long") + F.col("_id_offset") + F.col("_id_rank")).cast("long"),
        )
        .drop("_id_bucket", "_id_rank", "_id_offset")
    )


def join_parent(rows: DataFrame, parent: DataFrame, key: str, spread: str, shares: int = 16) -> DataFrame:
    """Left join of ``parent``, whose first column is its id, on the ``key`` of ``rows``.

    One parent may have a third of all rows.  So rows are dealt over ``shares``
    by the column ``spread``, and every parent row stands in each share.  The
    copies make the parents far larger than Spark estimates, so they are merged
    rather than broadcast: a broadcast would have to fit into every process.
    """
    dealt = F.pmod(F.xxhash64(spread), F.lit(shares)).cast("int")
    standing = parent.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).hint("merge")
    matches = (rows[key] == standing[parent.columns[0]]) & (F.col("_dealt") == F.col("_share"))
    return rows.withColumn("_dealt", dealt).join(standing, matches, "left").drop("_dealt", "_share")


def running_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: str,
    cols: Sequence[str],
    how: str = "sum",
    inclusive: bool = True,
    prefix: str = "run_",
) -> DataFrame:
    """Running sum, minimum or maximum of ``cols`` per ``by`` group in ``order``.

    ``bucket`` is a column that never decreases along ``order`` inside a
    group (an hour of the order timestamp, say).  Each (group, bucket) slice
    is scanned on its own and the totals of earlier slices are added, so a
    group is spread over as many tasks as it has buckets.  With
    ``inclusive=False`` a row sees only the rows before it (NULL for a min or
    max, 0 for a sum, when there are none).  Minimum and maximum also work on
    struct columns, which compare field by field.  NULL groups and buckets are kept.
    Adds ``prefix + col`` for every column.
    """
    agg = {"sum": F.sum, "min": F.min, "max": F.max}[how]
    keys = [*by, bucket]
    per_bucket = df.groupBy(*keys).agg(*[agg(c).alias(c) for c in cols])
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], *[agg(F.col(c)).over(earlier).alias(f"_carry_{c}") for c in cols]
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = df.select("*", *[agg(F.col(c)).over(within).alias(f"_in_{c}") for c in cols])
    # null-safe, so that rows without a group or a bucket stay
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    joined = scanned.join(carried, reduce(and_, same)).drop(*[f"_key_{k}" for k in keys])
    for c in cols:
        inner, carry = F.col(f"_in_{c}"), F.col(f"_carry_{c}")
        if how == "sum":
            value = F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
        elif how == "min":
            value = F.least(inner, carry)
        else:
            value = F.greatest(inner, carry)
        joined = joined.withColumn(prefix + c, value).drop(f"_in_{c}", f"_carry_{c}")
    return joined
