"""The price list: one price in force per residence size and day.

Prices are entered with validity ranges that overlap.  On a day, the price in
force for a size is the accepted one with the latest ``valid_from``, then the
greatest id, among those valid that day.  A list has few sizes, so no step may
depend on one size fitting a task: ranges are cut into blocks that aggregate
before they are shuffled, and only steps bounded by the calendar (one row per
size and day at most) order the rows of a size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.spans import day_blocks, day_number, day_of, span_blocks
from ledgerline.sources.schemas import PRICE_AMOUNT, SIZE_CLASSES

# Expected-result SQL (DuckDB): the price in force day by day, then runs of equal days.
PRICE_LIST_SQL = """
WITH ok AS (
  SELECT id, size_id, valid_from, valid_to, CAST(round(amount, 2) AS DECIMAL(10, 2)) AS amount
  FROM price WHERE size_id IN (1, 2, 3) AND abs(round(amount, 2)) < 100000000
), last AS (
  SELECT max(greatest(valid_from, coalesce(valid_to, valid_from))) + 1 AS day FROM ok
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(valid_from) FROM ok), (SELECT day FROM last), INTERVAL 1 DAY)) AS DATE) AS day
), in_force AS (
  SELECT o.size_id, d.day, o.id, o.amount
  FROM days d JOIN ok o ON o.valid_from <= d.day AND (o.valid_to IS NULL OR o.valid_to >= d.day)
  QUALIFY row_number() OVER (PARTITION BY o.size_id, d.day ORDER BY o.valid_from DESC, o.id DESC) = 1
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY size_id, id ORDER BY day) AS INT) AS run FROM in_force
)
SELECT size_id, min(day) AS valid_from,
       CASE WHEN max(day) < (SELECT day FROM last) THEN max(day) END AS valid_to,
       id AS price_id, any_value(amount) AS amount
FROM runs GROUP BY size_id, id, run
"""

# Every job against every accepted price of its size.
PRICE_ON_DATE_SQL = """
WITH ok AS (
  SELECT id, size_id, valid_from, valid_to, CAST(round(amount, 2) AS DECIMAL(10, 2)) AS amount
  FROM price WHERE size_id IN (1, 2, 3) AND abs(round(amount, 2)) < 100000000
), c AS (
  SELECT id, residence_id, job_date FROM (SELECT DISTINCT * FROM cleaning)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
)
SELECT c.id, c.residence_id, c.job_date, r.size_id, o.id AS price_id, o.amount
FROM c LEFT JOIN residence r ON r.id = c.residence_id
LEFT JOIN ok o ON o.size_id = r.size_id AND o.valid_from <= c.job_date AND (o.valid_to IS NULL OR o.valid_to >= c.job_date)
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY o.valid_from DESC NULLS LAST, o.id DESC) = 1
"""

OWNER_STATEMENT_SQL = """
WITH priced AS (""" + PRICE_ON_DATE_SQL + """)
SELECT r.owner_id, CAST(date_trunc('month', p.job_date) AS DATE) AS month,
       count(*) AS visits, count(*) FILTER (WHERE p.amount IS NULL) AS unpriced,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20, 2)) AS listed, CAST(sum(j.paid) AS DECIMAL(20, 2)) AS paid,
       CAST(coalesce(sum(p.amount - j.paid), 0) AS DECIMAL(20, 2)) AS balance
FROM priced p
JOIN (SELECT * FROM (SELECT DISTINCT * FROM cleaning)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1) j ON j.id = p.id AND j.done
JOIN residence r ON r.id = p.residence_id
JOIN homeowner h ON h.id = r.owner_id
GROUP BY ALL
"""


def check_prices(price: DataFrame) -> DataFrame:
    """Prices with ``rules``, the names of the rules each breaks; empty for an accepted one.

    The amount is rounded to the declared column, halves away from zero; it
    stays as entered where it does not fit.
    """
    limit = 10 ** (PRICE_AMOUNT.precision - PRICE_AMOUNT.scale)
    rounded = F.round("amount", PRICE_AMOUNT.scale)
    broken = {
        "not_null": F.col("amount").isNull() | F.col("valid_from").isNull() | F.col("size_id").isNull(),
        "size_in_list": ~F.col("size_id").isin(*SIZE_CLASSES),
        "decimal_overflow": F.abs(rounded) >= limit,
    }
    return price.withColumn("rules", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in broken.items()])))


def price_periods(accepted: DataFrame) -> DataFrame:
    """One row per size and unbroken run of days with the same price in force.

    Returns size_id, valid_from, valid_to (the last day, NULL where the run
    never ends), price_id and amount.  Periods of a size never overlap; days
    without a price are in none.  A range that ends before it starts is never
    in force.
    """
    amount = F.round("amount", PRICE_AMOUNT.scale).cast(PRICE_AMOUNT)
    # of equal ranges only the greatest id counts, which bounds what is left by the calendar
    ranges = (
        accepted.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
        .groupBy("size_id", day_number(F.col("valid_from")).alias("start"), (day_number(F.col("valid_to")) + 1).alias("end"))
        .agg(F.max(F.struct(F.col("id").alias("price_id"), amount.alias("amount"))).alias("entry"))
    )
    offer = F.struct("start", "entry.price_id", "entry.amount").alias("offer")
    best = (
        ranges.select("size_id", offer, F.explode(span_blocks(F.col("start"), F.col("end"))).alias("at"))
        .groupBy("size_id", "at")
        .agg(F.max("offer").alias("offer"))
    )
    # the price in force can only change where some range starts or has ended
    turns = ranges.select("size_id", F.explode(F.array_compact(F.array("start", "end"))).alias("day")).distinct()
    in_force = (
        turns.select("size_id", "day", F.explode(day_blocks(F.col("day"))).alias("at"))
        .join(best, ["size_id", "at"], "left")
        .groupBy("size_id", "day")
        .agg(F.max("offer").alias("offer"))
    )
    by_day = Window.partitionBy("size_id").orderBy("day")
    price_id = F.col("offer.price_id")
    changes = in_force.withColumn("before", F.lag(price_id).over(by_day)).filter(~price_id.eqNullSafe(F.col("before")))
    return (
        changes.withColumn("next", F.lead("day").over(by_day))
        .filter(F.col("offer").isNotNull())
        .select(
            "size_id",
            day_of(F.col("day")).alias("valid_from"),
            day_of(F.col("next") - 1).alias("valid_to"),
            "offer.price_id",
            "offer.amount",
        )
    )


def price_calendar(periods: DataFrame, dates: DataFrame) -> DataFrame:
    """The price in force for every size on each day of ``dates`` (column job_date), where there is one.

    Each day looks up the latest period that started by then, so no day meets
    more than one period.
    """
    days = dates.select("job_date").distinct().filter(F.col("job_date").isNotNull())
    asked = days.select(
        F.explode(F.array(*[F.lit(size).cast("long") for size in SIZE_CLASSES])).alias("size_id"), "job_date"
    )
    starts = periods.select("size_id", F.col("valid_from").alias("job_date"), F.struct("valid_to", "price_id", "amount").alias("period"))
    so_far = Window.partitionBy("size_id").orderBy("job_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        asked.withColumn("asked", F.lit(True))
        .unionByName(starts, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(so_far))
    )
    holds = F.col("period.valid_to").isNull() | (F.col("period.valid_to") >= F.col("job_date"))
    return found.filter(F.col("asked") & F.col("period").isNotNull() & holds).select(
        "size_id", "job_date", "period.price_id", "period.amount"
    )


def price_jobs(jobs: DataFrame, residence: DataFrame, calendar: DataFrame) -> DataFrame:
    """Jobs with ``size_id`` of their residence and ``price_id`` and ``amount`` in force on their date.

    Every job stays once.  The size is NULL for an unknown residence or one
    without a size, the price where none is in force.
    """
    sizes = residence.select(F.col("id").alias("residence_id"), "size_id").dropDuplicates(["residence_id"])
    # the calendar has at most one row per size and day
    return jobs.join(sizes, "residence_id", "left").join(F.broadcast(calendar), ["size_id", "job_date"], "left")


def assign_owners(priced: DataFrame, residence: DataFrame, homeowner: DataFrame) -> DataFrame:
    """Priced jobs with their ``owner_id`` and, where that leads to no homeowner, the ``reason``."""
    homes = residence.select(F.col("id").alias("residence_id"), "owner_id", F.lit(True).alias("_home"))
    owners = homeowner.select(F.col("id").alias("owner_id"), F.lit(True).alias("_owner"))
    return (
        priced.join(homes.dropDuplicates(["residence_id"]), "residence_id", "left")
        .join(owners.dropDuplicates(["owner_id"]), "owner_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_home").isNull(), "unknown_residence")
            .when(F.col("owner_id").isNull(), "residence_without_owner")
            .when(F.col("_owner").isNull(), "unknown_owner"),
        )
        .drop("_home", "_owner")
    )


def owner_statements(visits: DataFrame) -> DataFrame:
    """One row per homeowner and month of ``visits`` (done jobs with owner_id, amount and paid).

    ``balance`` is what the price list asks minus what was paid, over the
    visits that have a price; ``paid`` covers all visits.
    """
    money = "decimal(20,2)"
    none = F.lit(0).cast(money)
    return (
        visits.groupBy("owner_id", F.trunc("job_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("amount").isNull()).alias("unpriced"),
            F.coalesce(F.sum("amount").cast(money), none).alias("listed"),
            F.sum("paid").cast(money).alias("paid"),
            F.coalesce(F.sum(F.col("amount") - F.col("paid")).cast(money), none).alias("balance"),
        )
    )
