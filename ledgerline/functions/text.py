"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_blanks(col: Column | str) -> Column:
    """Remove trailing U+0020 blanks only, as a fixed-length text column does.

    Spark's ``rtrim`` strips the space character and nothing else, so tabs,
    no-break spaces and leading blanks are kept.
    """
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def row_key(*cols: str) -> Column:
    """A row's key as text: ids in decimal, several joined by ',', NULL as 'null'."""
    if len(cols) == 1:
        return F.coalesce(F.col(cols[0]).cast("string"), F.lit("null"))
    return F.concat_ws(
        ",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    )


def password_digest(col: Column | str) -> Column:
    """Unsalted MD5 of the UTF-8 bytes as 32 lowercase hex digits; NULL stays NULL.

    This matches legacy digests; it is not a safe way to store passwords.
    """
    return F.md5(F.col(col) if isinstance(col, str) else col)
