"""Share splits: finding them in stored prices and restating the history before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankdex.functions.numeric import round_half_even
from rankdex.operators.portfolio import usable_price

#: How far a price ratio may lie from a whole number and still count as a split.
TOLERANCE = 0.02


def _whole(ratio: Column) -> Column:
    """The whole number of 2 or more that the ratio is close to, else 1."""
    n = F.round(ratio)
    return F.when((n >= 2) & (F.abs(ratio - n) <= TOLERANCE * n), n).otherwise(1.0)


def split_factors(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """ticker, factor, divisor and multiplier of each ticker whose stored prices are on another scale than fresh ones.

    factor is the median of stored over fresh price on the dates that both
    have. Stored prices times multiplier over divisor are on the fresh scale.
    """
    both = stored.select("ticker", "date", usable_price().alias("old")).join(
        fresh.select("ticker", "date", usable_price().alias("new")), ["ticker", "date"])
    factors = both.groupBy("ticker").agg(F.median(F.col("old") / F.col("new")).alias("factor"))
    return factors.select(
        "ticker", "factor", _whole(F.col("factor")).alias("divisor"), _whole(F.try_divide(F.lit(1.0), "factor")).alias("multiplier")
    ).where("divisor > 1 OR multiplier > 1")


def restate(stored: DataFrame, splits: DataFrame) -> DataFrame:
    """Stored panel with the prices of split tickers on the new scale, rounded to cents; market caps stay."""
    scaled = round_half_even(F.col("price") * F.col("multiplier") / F.col("divisor"), 2)
    return stored.join(splits.select("ticker", "divisor", "multiplier"), "ticker", "left").withColumn(
        "price", F.when(F.col("divisor").isNull(), F.col("price")).otherwise(scaled)).select(*stored.columns)
