"""Authorship rows checked at write time as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import explode_count, join_parent
from ledgerline.operators.blog import READER, kind_of
from ledgerline.plans.common import Run
from ledgerline.sources.tables import read_table, write_table
from ledgerline.streaming.common import BatchSink, run_to_end, stream_table

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField(
            "violations",
            T.ArrayType(
                T.StructType([T.StructField("rule", T.StringType()), T.StructField("column_name", T.StringType())])
            ),
        ),
        T.StructField("arrivals", T.LongType()),
    ]
)
PAIR_KEY = "person_id,post_id"
OUTCOME_KEY = ["person_id", "post_id", "violations"]

# Expected-result SQL (DuckDB) for the final quarantine.
AUTHORSHIP_STREAM_QUARANTINE_SQL = """
WITH t AS (
  SELECT a.person_id, a.post_id, pe.id IS NOT NULL AS pe_ok,
         coalesce(rtrim(pe.kind, ' ') = 'L', false) AS reader,
         po.id IS NOT NULL AS po_ok, coalesce(po.shared, false) AS shared
  FROM authorship a LEFT JOIN person pe ON pe.id = a.person_id
  LEFT JOIN post po ON po.id = a.post_id
), r AS (
  SELECT person_id, post_id, 'not_null' AS rule, 'person_id' AS col FROM t WHERE person_id IS NULL
  UNION ALL SELECT person_id, post_id, 'not_null', 'post_id' FROM t WHERE post_id IS NULL
  UNION ALL SELECT person_id, post_id, 'foreign_key', 'person_id' FROM t
    WHERE person_id IS NOT NULL AND NOT pe_ok
  UNION ALL SELECT person_id, post_id, 'foreign_key', 'post_id' FROM t
    WHERE post_id IS NOT NULL AND NOT po_ok
  UNION ALL SELECT person_id, post_id, 'author_not_reader', 'person_id' FROM t WHERE reader
  UNION ALL SELECT person_id, post_id, 'post_shared', 'post_id' FROM t WHERE NOT shared
), valid AS (
  SELECT person_id, post_id FROM t
  WHERE person_id IS NOT NULL AND post_id IS NOT NULL AND pe_ok AND po_ok AND NOT reader AND shared
), repeats AS (
  SELECT person_id, post_id, unnest(range(count(*) - 1)) AS copy FROM valid GROUP BY person_id, post_id
)
SELECT person_id, post_id, rule, col AS column_name FROM r
UNION ALL
SELECT person_id, post_id, 'primary_key', 'person_id,post_id' FROM repeats
"""


def row_checks(rows: DataFrame, person: DataFrame, post: DataFrame) -> DataFrame:
    """Rows (person_id, post_id, violations): the rules each authorship row breaks on its own.

    not_null on either id; foreign_key for an unknown person or post;
    author_not_reader when the person is a reader; post_shared unless the
    post exists and is shared (so NULL, false or unknown fails).
    """
    people = person.groupBy(F.col("id").alias("_person")).agg(
        F.lit(True).alias("_person_ok"), F.max(kind_of() == READER).alias("_is_reader")
    )
    posts = post.select(F.col("id").alias("_post"), F.col("shared").alias("_shared")).withColumn(
        "_post_ok", F.lit(True)
    )
    joined = join_parent(rows, people, "person_id", "post_id")
    joined = join_parent(joined, posts, "post_id", "person_id")
    checks = [
        ("not_null", "person_id", F.col("person_id").isNull()),
        ("not_null", "post_id", F.col("post_id").isNull()),
        ("foreign_key", "person_id", F.col("person_id").isNotNull() & F.col("_person_ok").isNull()),
        ("foreign_key", "post_id", F.col("post_id").isNotNull() & F.col("_post_ok").isNull()),
        ("author_not_reader", "person_id", F.coalesce(F.col("_is_reader"), F.lit(False))),
        ("post_shared", "post_id", ~F.coalesce(F.col("_shared"), F.lit(False))),
    ]
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in checks
        ]
    )
    return joined.select("person_id", "post_id", F.filter(hits, lambda h: h.isNotNull()).alias("violations"))


def start_authorship_quarantine(
    rows: DataFrame,
    person: DataFrame,
    post: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Check arriving authorship rows and count the arrivals of every pair and outcome.

    Spark's streaming aggregation keeps the counts in checkpointed state; the
    counts a micro-batch changed are written after it.  ``accepted_pairs`` and
    ``quarantined_rows`` follow from the newest counts, so neither depends on
    the split into micro-batches, and a restart loses and repeats nothing.
    """
    counts = row_checks(rows, person, post).groupBy("person_id", "post_id", "violations").agg(
        F.count("*").alias("arrivals")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def accepted_pairs(arrivals: DataFrame) -> DataFrame:
    """Every valid pair once, however often it arrived."""
    return arrivals.filter(F.size("violations") == 0).select("person_id", "post_id")


def quarantined_rows(arrivals: DataFrame) -> DataFrame:
    """One row per rejected arrival and failed rule.

    A valid pair is accepted at its first arrival; each later one fails
    ``primary_key``.
    """
    valid = F.size("violations") == 0
    repeat = F.array(F.struct(F.lit("primary_key").alias("rule"), F.lit(PAIR_KEY).alias("column_name")))
    failed = arrivals.select(
        "person_id",
        "post_id",
        F.explode(F.when(valid, repeat).otherwise(F.col("violations"))).alias("_hit"),
        F.when(valid, F.col("arrivals") - 1).otherwise(F.col("arrivals")).alias("_copies"),
    )
    return explode_count(failed, "_copies", "_copy").select(
        "person_id", "post_id", "_hit.rule", "_hit.column_name"
    )


def authorship_quarantine_run(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Check the authorship rows of ``root`` as a stream; return the quarantined rules.

    Stores the accepted pairs as ``authorship`` and the rejected rows as
    ``quarantine``.
    """
    run = Run(spark, "authorship_quarantine", out_dir)
    sink = BatchSink(run.path("arrivals"), ARRIVALS_SCHEMA)
    query = start_authorship_quarantine(
        stream_table(spark, root, "authorship"),
        read_table(spark, root, "person"),
        read_table(spark, root, "post"),
        sink,
        run.path("checkpoint"),
    )
    run_to_end(query)
    arrivals = sink.latest(spark, OUTCOME_KEY)
    write_table(accepted_pairs(arrivals), run.path("authorship"))
    write_table(quarantined_rows(arrivals), run.path("quarantine"))
    return spark.read.parquet(run.path("quarantine"))
