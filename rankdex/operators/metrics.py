"""Summary figures of the report: counts, returns, volatility, extremes, stable and removed members.

Each figure is a global aggregate (one row). The figures over one table are
computed in one aggregate so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.lists import piece_count, split_tickers
from rankdex.functions.numeric import exact_mean, round_half_even
from rankdex.operators.membership import stable_members


def _nonempty(c):
    return F.coalesce(c, F.lit("")) != ""


def trading_days(index_values: DataFrame) -> DataFrame:
    return index_values.agg(F.count("*").alias("trading_days"))


def change_days(changes: DataFrame) -> DataFrame:
    """Days with any addition or removal (NULL read as ''), and days with a removal."""
    return changes.agg(
        F.count_if(_nonempty(F.col("added")) | _nonempty(F.col("removed"))).alias("change_days"),
        F.count_if(_nonempty(F.col("removed"))).alias("removal_days"),
    )


def total_return(index_values: DataFrame) -> DataFrame:
    """Cumulative return on the latest date, half-even to 2 decimals; 0.0 when empty or NULL."""
    return index_values.agg(
        F.max("date").alias("latest_date"),
        F.coalesce(round_half_even(F.max_by("cumulative_return", "date"), 2), F.lit(0.0)).alias("total_return"),
    )


def mean_daily_return(index_values: DataFrame) -> DataFrame:
    """Exact mean of the non-null daily returns, half-even to 2 decimals."""
    return index_values.agg(
        exact_mean(F.col("daily_return"), 2, half_even=True).alias("mean_daily_return"),
        F.count("daily_return").alias("return_days"),
    )


def index_volatility(index_values: DataFrame) -> DataFrame:
    """Population standard deviation of the non-null daily returns, not annualised."""
    return index_values.agg(round_half_even(F.stddev_pop("daily_return"), 2).alias("volatility"))


def extreme_day(index_values: DataFrame, best: bool = True) -> DataFrame:
    """Date and value of the highest (or lowest) daily return, ties to the earliest date."""
    r = F.col("daily_return")
    order = [r.desc() if best else r.asc(), F.col("date").asc()]
    name = "best" if best else "worst"
    return (
        index_values.where(r.isNotNull())
        .orderBy(*order)
        .limit(1)
        .select(F.col("date").alias(f"{name}_day"), round_half_even(r, 2).alias(f"{name}_return"))
    )


def index_figures(index_values: DataFrame) -> DataFrame:
    """All index-table figures in one aggregate."""
    r = F.col("daily_return")
    pick = F.struct(r.alias("v"), F.col("date").alias("d"))
    # Highest return, ties to the earliest date: order by (return, -day number).
    agg = index_values.agg(
        F.count("*").alias("trading_days"),
        F.coalesce(round_half_even(F.max_by("cumulative_return", "date"), 2), F.lit(0.0)).alias("total_return"),
        exact_mean(r, 2, half_even=True).alias("mean_daily_return"),
        round_half_even(F.stddev_pop(r), 2).alias("volatility"),
        F.max_by(pick, F.when(r.isNotNull(), F.struct(r, -F.unix_date("date")))).alias("_best"),
        F.min_by(pick, F.when(r.isNotNull(), F.struct(r, F.unix_date("date")))).alias("_worst"),
    )
    return agg.select(
        "trading_days",
        "total_return",
        "mean_daily_return",
        "volatility",
        F.col("_best.d").alias("best_day"),
        round_half_even(F.col("_best.v"), 2).alias("best_return"),
        F.col("_worst.d").alias("worst_day"),
        round_half_even(F.col("_worst.v"), 2).alias("worst_return"),
    )


def removal_counts(changes: DataFrame) -> DataFrame:
    """How often each ticker appears in the removed lists, and its first removal date."""
    pieces = changes.where(_nonempty(F.col("removed"))).select("date", F.explode(split_tickers(F.col("removed"))).alias("ticker"))
    return pieces.groupBy("ticker").agg(F.count("*").alias("removals"), F.min("date").alias("first_removed"))


def most_removed(changes: DataFrame, limit: int = 3) -> DataFrame:
    """The most frequently removed tickers, ties to the earliest first removal, then ticker."""
    order = [F.col("removals").desc(), F.col("first_removed").asc(), F.col("ticker").asc()]
    top = removal_counts(changes).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ticker", "removals")


def mean_daily_turnover(changes: DataFrame) -> DataFrame:
    """Mean of added plus removed piece counts over all change rows, half-even to 2 decimals."""
    turnover = piece_count(F.col("added")) + piece_count(F.col("removed"))
    return changes.agg(
        F.coalesce(round_half_even(F.avg(turnover), 2), F.lit(0.0)).alias("mean_daily_turnover"),
        F.count("*").alias("change_rows"),
    )


def change_figures(changes: DataFrame) -> DataFrame:
    """Change-log figures in one aggregate, plus the rendered most-removed list."""
    turnover = piece_count(F.col("added")) + piece_count(F.col("removed"))
    counts = changes.agg(
        F.count_if(_nonempty(F.col("added")) | _nonempty(F.col("removed"))).alias("change_days"),
        F.coalesce(round_half_even(F.avg(turnover), 2), F.lit(0.0)).alias("mean_daily_turnover"),
        F.count("*").alias("change_rows"),
    )
    top = most_removed(changes).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.format_string("%s(%d)", "ticker", "removals").alias("t")))).alias("_l")
    )
    listed = top.select(
        F.when(F.size("_l") > 0, F.array_join(F.transform("_l", lambda s: s["t"]), ", ")).alias("most_removed")
    )
    return counts.crossJoin(listed)


def composition_figures(composition: DataFrame) -> DataFrame:
    """The ', '-joined first five permanent members, NULL when there are none."""
    top = stable_members(composition).agg(F.array_sort(F.collect_list(F.struct("rank", "ticker"))).alias("_l"))
    return top.select(
        F.when(F.size("_l") > 0, F.array_join(F.transform("_l", lambda s: s["ticker"]), ", ")).alias("stable_members")
    )


SUMMARY_COLUMNS = [
    "trading_days",
    "change_days",
    "total_return",
    "mean_daily_return",
    "volatility",
    "best_day",
    "best_return",
    "worst_day",
    "worst_return",
    "stable_members",
    "most_removed",
    "mean_daily_turnover",
]


def summary_figures(index_values: DataFrame, composition: DataFrame, changes: DataFrame) -> DataFrame:
    """One typed row of every summary figure, plus change_rows for rendering.

    Each side is a global aggregate with exactly one row, so combining them
    never multiplies rows.
    """
    return (
        index_figures(index_values)
        .crossJoin(change_figures(changes))
        .crossJoin(composition_figures(composition))
        .select(*SUMMARY_COLUMNS, "change_rows")
    )


def summary_metrics(index_values: DataFrame, composition: DataFrame, changes: DataFrame) -> DataFrame:
    return summary_figures(index_values, composition, changes).select(*SUMMARY_COLUMNS)
