"""Column expressions and row helpers shared by the operators."""

from ledgerline.functions.dates import (
    date_literal,
    fortnight_visit,
    in_year,
    in_year_ts,
    micros_between,
    month_lengths,
    monthly_visit,
    ts_literal,
)
from ledgerline.functions.rows import (
    assign_ids,
    explode_count,
    join_parent,
    latest_per_key,
    running_scan,
    spread_rows,
)
from ledgerline.functions.text import password_digest, row_key, rtrim_blanks

__all__ = [
    "assign_ids",
    "date_literal",
    "explode_count",
    "fortnight_visit",
    "in_year",
    "in_year_ts",
    "join_parent",
    "latest_per_key",
    "micros_between",
    "month_lengths",
    "monthly_visit",
    "password_digest",
    "row_key",
    "rtrim_blanks",
    "running_scan",
    "spread_rows",
    "ts_literal",
]
