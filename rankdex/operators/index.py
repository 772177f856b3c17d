"""Index levels and returns.

The level is the plain mean of the members' prices, rounded half up to
cents. There is no divisor, so the level jumps whenever membership changes.
Returns chain on the rounded level and are in percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.numeric import exact_mean, round_half_up, safe_ratio
from rankdex.operators.ranking import top_k_per_day


def index_levels(members: DataFrame) -> DataFrame:
    """Mean member price per date, exact (decimal) and rounded half up to 2 decimals."""
    return members.groupBy("date").agg(exact_mean(F.col("price"), 2).alias("index_value"))


def with_returns(levels: DataFrame) -> DataFrame:
    """Daily return and change against the previous row, cumulative return against the first.

    The window has no partition key, but the input has one row per date.
    """
    w = Window.orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    iv = F.col("index_value")
    prev = F.lag("index_value").over(w)
    first = F.first("index_value").over(whole)
    return levels.select(
        "date",
        "index_value",
        round_half_up((safe_ratio(iv, prev) - 1) * 100, 2).alias("daily_return"),
        round_half_up(iv - prev, 2).alias("daily_change"),
        round_half_up((safe_ratio(iv, first) - 1) * 100, 2).alias("cumulative_return"),
    )


def index_values(panel: DataFrame, start=None, end=None, k: int = 100) -> DataFrame:
    """Index series over start <= date <= end: top-k members per date -> level -> returns."""
    p = panel.select("ticker", "date", "price", "market_cap")
    if start is not None:
        p = p.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.where(F.col("date") <= F.lit(end).cast("date"))
    return with_returns(index_levels(top_k_per_day(p, k)))
