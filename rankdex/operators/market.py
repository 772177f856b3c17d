"""The daily market-data panel: last closes, implied shares and estimated caps.

Historical caps are estimated from one snapshot: shares = snapshot cap /
latest close, held constant, times each day's rounded price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.functions.numeric import round_half_even, safe_ratio, truncate


def last_close(bars: DataFrame) -> DataFrame:
    """Each ticker's greatest date and its close (a zero close counts)."""
    return bars.groupBy("ticker").agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))


def implied_shares(quotes: DataFrame, last: DataFrame) -> DataFrame:
    """shares = snapshot market_cap / latest close, 0 when that close is 0; inner join on ticker."""
    j = quotes.select("ticker", "market_cap").join(last.select("ticker", "last_close"), "ticker")
    shares = F.when(F.col("last_close") == 0, F.lit(0.0)).otherwise(
        safe_ratio(F.col("market_cap").cast("double"), F.col("last_close"))
    )
    return j.select("ticker", "market_cap", "last_close", shares.alias("shares"))


def market_data(bars: DataFrame, shares: DataFrame) -> DataFrame:
    """(ticker, date, price, market_cap): price = close rounded half to even to cents,
    market_cap = price x shares truncated toward zero, as double."""
    price = round_half_even(F.col("close"), 2)
    j = bars.select("ticker", "date", "close").join(shares.select("ticker", "shares"), "ticker")
    return j.select(
        "ticker",
        "date",
        price.alias("price"),
        truncate(price * F.col("shares")).alias("market_cap"),
    )


def build_market_data(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Panel from price history and quotes: last close -> implied shares -> daily caps."""
    return market_data(bars, implied_shares(quotes, last_close(bars)))


def snapshot_top_k(quotes: DataFrame, k: int = 100) -> DataFrame:
    """The k largest snapshot quotes as the stocks dimension (ties by ticker).

    A global sort with a limit plans as TakeOrderedAndProject: each task keeps
    its own k best rows, so only k rows per task reach the final merge.
    """
    return (
        quotes.orderBy(F.col("market_cap").desc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", F.coalesce("name", F.lit("")).alias("name"), F.coalesce("sector", F.lit("")).alias("sector"))
    )
