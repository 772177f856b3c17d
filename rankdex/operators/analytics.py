"""Time-series views of the stored index and change log.

The index series has one row per date, so windows without a partition key
(drawdown, rolling volatility, month-over-month returns) are bounded by the
calendar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.dates import month_of
from rankdex.functions.lists import piece_count
from rankdex.functions.numeric import safe_ratio


def index_drawdown(index_values: DataFrame) -> DataFrame:
    """Running peak of the level and the percentage drawdown from it (never positive)."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    iv = F.col("index_value")
    peak = F.when(iv.isNotNull(), F.max(iv).over(w))
    return index_values.select("date", "index_value", peak.alias("peak")).withColumn(
        "drawdown",
        F.when(F.col("peak") > 0, (safe_ratio(iv, F.col("peak")) - 1) * 100),
    )


def rolling_volatility(index_values: DataFrame, window: int = 20) -> DataFrame:
    """Population standard deviation of daily returns over each row and the window-1 rows before it."""
    w = Window.orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    n = F.count("daily_return").over(w)
    sd = F.stddev_pop("daily_return").over(w)
    return index_values.select("date", n.alias("n"), F.when(n >= 2, sd).alias("rolling_volatility"))


def monthly_index_returns(index_values: DataFrame) -> DataFrame:
    """Month-end level per calendar month and its return against the previous month's end."""
    months = (
        index_values.where(F.col("index_value").isNotNull())
        .groupBy(month_of(F.col("date")).alias("month"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.max_by("index_value", "date").alias("last_level"),
        )
    )
    prev = F.lag("last_level").over(Window.orderBy("month"))
    return months.withColumn(
        "month_return", F.when(prev != 0, (safe_ratio(F.col("last_level"), prev) - 1) * 100)
    )


def turnover_by_month(changes: DataFrame) -> DataFrame:
    """Per calendar month: change rows, days with a change, added and removed ticker counts."""
    added, removed = piece_count(F.col("added")), piece_count(F.col("removed"))
    return changes.groupBy(month_of(F.col("date")).alias("month")).agg(
        F.count("*").alias("change_rows"),
        F.count_if((added > 0) | (removed > 0)).alias("change_days"),
        F.sum(added).cast("long").alias("added"),
        F.sum(removed).cast("long").alias("removed"),
    )
