"""Column expressions shared by the operators: rounding, ticker lists, dates and text rendering."""

from rankdex.functions.numeric import (
    exact_mean,
    round_half_even,
    round_half_up,
    safe_ratio,
    truncate,
)
from rankdex.functions.lists import join_tickers, piece_count, split_tickers
from rankdex.functions.dates import midnight_utc, month_of, utc_date
from rankdex.functions.render import render_double, render_percent, render_value

__all__ = [
    "exact_mean",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "truncate",
    "join_tickers",
    "piece_count",
    "split_tickers",
    "midnight_utc",
    "month_of",
    "utc_date",
    "render_double",
    "render_percent",
    "render_value",
]
