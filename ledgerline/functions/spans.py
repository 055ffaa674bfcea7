"""Spans of days cut into aligned blocks.

A span of days is cut into blocks of 1, 2, 4, ... days that start at multiples
of their length.  A span needs at most two blocks of every length, and a day
lies in one block of every length, so "which spans hold this day" becomes an
equi-join on blocks.  Blocks of different spans can be aggregated before they
are shuffled, which range conditions do not allow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days are counted from 0001-01-01; 22 binary digits reach beyond 9999-12-31.
FIRST_DAY = "0001-01-01"
LEVELS = 22


def day_number(day: Column) -> Column:
    return F.date_diff(day, F.lit(FIRST_DAY).cast("date"))


def day_of(number: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))


def span_blocks(start: Column, end: Column) -> Column:
    """Blocks (level, block) that make up the day numbers from ``start`` up to, not including, ``end``.

    A NULL ``end`` means no end; a span without days has no blocks.
    """
    end = F.coalesce(end, F.lit(1 << LEVELS))

    def edges(level: Column) -> Column:
        # whole blocks of this length inside the span run from `low` up to `high`; of these, only
        # an odd first and an even last one are not halves of a longer block inside the span
        length = F.call_function("shiftleft", F.lit(1), level)
        low = F.floor((start + length - 1) / length).cast("int")
        high = F.floor(end / length).cast("int")
        return F.array_compact(F.array(
            F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block"))),
            F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block"))),
        ))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), edges))


def day_blocks(day: Column) -> Column:
    """The block (level, block) of every length that holds day number ``day``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS)),
        lambda level: F.struct(level.alias("level"), F.call_function("shiftright", day, level).alias("block")),
    )
