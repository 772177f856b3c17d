"""Fill holes in the price history from bars under misspelt tickers and from trade prints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankdex.functions.numeric import time_then_id_key
from rankdex.sources.prints import eligible, with_trade_date

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spelling(ticker: Column) -> Column:
    """A ticker without surrounding white space and with A-Z in lower case."""
    return F.translate(F.regexp_replace(ticker, r"(?U)^\s+|\s+$", ""), _UPPER, _LOWER)


def _usable(close: Column) -> Column:
    return (close > 0) & ~F.isnan(close)


def relabelled_closes(holes: DataFrame, daily_bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Closes for holes from bars whose ticker has no quote but is spelt like exactly one quoted ticker.

    Of several such bars the latest delivery counts, and only it: an older one
    never stands in for one without a usable close.
    """
    quoted = quotes.select("ticker", spelling(F.col("ticker")).alias("spelling"))
    clear = quoted.groupBy("spelling").agg(F.min("ticker").alias("meant"), F.count("*").alias("n")).where("n = 1")
    strays = daily_bars.select("ticker", "date", "close", "fetched_at").join(quotes.select("ticker"), "ticker", "left_anti").withColumn(
        "spelling", spelling(F.col("ticker")))
    named = strays.join(clear, "spelling").select(
        F.col("meant").alias("ticker"), "date", "close", F.struct(-F.unix_micros("fetched_at"), F.col("ticker")).alias("order"))
    latest = named.join(holes.select("ticker", "date"), ["ticker", "date"], "left_semi").groupBy("ticker", "date").agg(
        F.min_by("close", "order").alias("close"))
    return latest.where(_usable(F.col("close")))


def printed_closes(holes: DataFrame, prints: DataFrame) -> DataFrame:
    """Closes for holes from the ticker's latest eligible print of that date."""
    dated = with_trade_date(prints.where(eligible(prints)).select("print_id", "ticker", "ts", "price")).withColumnRenamed("trade_date", "date")
    return dated.join(holes.select("ticker", "date"), ["ticker", "date"], "left_semi").groupBy("ticker", "date").agg(
        F.max_by("price", time_then_id_key(F.col("ts"), F.col("print_id"))).alias("close"))


def repaired_history(history: DataFrame, holes: DataFrame, daily_bars: DataFrame, quotes: DataFrame, prints: DataFrame) -> DataFrame:
    """The price history with holes filled: ticker, date, source and close.

    source is 'bars' for closes that were there, else 'relabelled' or
    'prints', tried in this order. Holes that neither fills stay open.
    """
    found = relabelled_closes(holes, daily_bars, quotes).select("ticker", "date", F.lit(0).alias("order"), "close").unionByName(
        printed_closes(holes, prints).select("ticker", "date", F.lit(1).alias("order"), "close"))
    filled = found.groupBy("ticker", "date").agg(F.min("order").alias("order"), F.min_by("close", "order").alias("close")).select(
        "ticker", "date", F.when(F.col("order") == 0, F.lit("relabelled")).otherwise(F.lit("prints")).alias("source"), "close")
    return history.select("ticker", "date", F.lit("bars").alias("source"), "close").unionByName(filled)
