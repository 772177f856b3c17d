"""Daily bar deliveries: current versions, price history, quality checks and revisions.

A bar (ticker, date) may be delivered several times; the delivery with the
greatest fetched_at is the current one. Latest-per-key picks are written as
aggregates (max of a struct led by fetched_at) rather than windows, so
map-side partial aggregation collapses repeated keys before any shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.functions.dates import midnight_utc
from rankdex.schemas import TICKER_MAX_LENGTH

_BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def dedupe_bar_deliveries(daily_bars: DataFrame) -> DataFrame:
    """One row per exact (ticker, date): every column of its latest delivery, NULL and NaN kept.

    Rows equal in (ticker, date, fetched_at) are copies, so picking each
    field by the greatest fetched_at takes them all from one delivery.
    """
    fields = [F.max_by(c, "fetched_at").alias(c) for c in _BAR_FIELDS]
    return daily_bars.groupBy("ticker", "date").agg(*fields, F.max("fetched_at").alias("fetched_at"))


def load_price_history(daily_bars: DataFrame, quotes: DataFrame, start, end, first_deliveries: bool = False) -> DataFrame:
    """Current closes of quoted tickers with start <= date < end, missing closes dropped.

    With first_deliveries, the earliest delivery of each bar counts instead of the latest.

    The date filter reaches the Parquet scan; the semi-join keeps only
    tickers that have a kept quote (exact match). An older delivery never
    stands in for a current one whose close is NULL or NaN.
    """
    window = daily_bars.select("ticker", "date", "close", "fetched_at").where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    )
    quoted = window.join(quotes.select("ticker"), "ticker", "left_semi")
    pick = F.min_by if first_deliveries else F.max_by
    current = quoted.groupBy("ticker", "date").agg(pick("close", "fetched_at").alias("close"))
    return current.where(F.col("close").isNotNull() & ~F.isnan("close"))


def _usable(c):
    return c.isNotNull() & ~F.isnan(c)


def quarantine_bad_bars(daily_bars: DataFrame) -> DataFrame:
    """Every bar row failing a validity check, with all failing checks in a fixed order."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    checks = F.array(
        F.when(close.isNull() | F.isnan(close), F.lit("missing_close")),
        F.when(_usable(close) & (close <= 0), F.lit("nonpositive_close")),
        F.when(F.dayofweek("date").isin(1, 7), F.lit("weekend_date")),
        F.when(F.col("ticker").rlike(r"(?U)^\s|\s$"), F.lit("ticker_untrimmed")),
        F.when(F.length("ticker") > TICKER_MAX_LENGTH, F.lit("ticker_too_long")),
        F.when(_usable(high) & _usable(low) & (high < low), F.lit("high_below_low")),
    )
    return (
        daily_bars.select("ticker", "date", "fetched_at", "close", F.array_compact(checks).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def bar_revisions(daily_bars: DataFrame) -> DataFrame:
    """(ticker, date) pairs whose usable close took at least two values across deliveries."""
    close = F.col("close")
    usable_close = F.when(~F.isnan(close), close)
    agg = daily_bars.groupBy("ticker", "date").agg(
        F.count_distinct("fetched_at").alias("deliveries"),
        F.count_distinct(usable_close).alias("distinct_closes"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
    )
    return agg.where(F.col("distinct_closes") >= 2)


def late_bars(daily_bars: DataFrame, lag_days: int = 3) -> DataFrame:
    """Bars first delivered more than lag_days after midnight UTC of their date."""
    first = daily_bars.groupBy("ticker", "date").agg(F.min("fetched_at").alias("first_fetched_at"))
    midnight = midnight_utc(F.col("date"))
    lag_micros = F.unix_micros("first_fetched_at") - F.unix_micros(midnight)
    return first.where(lag_micros > F.lit(lag_days * 86_400_000_000)).select(
        "ticker",
        "date",
        "first_fetched_at",
        F.floor(lag_micros / F.lit(3_600_000_000)).cast("long").alias("lag_hours"),
    )


def unpivot_closes(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """Turn one close column per ticker into long (ticker, date, close) rows.

    Column names are tickers taken verbatim, dots included; NULL and NaN
    cells give no row. All columns stand in one array expression and all names
    in one constant, and missing cells go inside the array: planning a filter
    over the table takes time with the square of its computed columns.
    """
    tickers = [c for c in wide.columns if c != date_col]
    if not tickers:
        return wide.select(
            F.lit(None).cast("string").alias("ticker"), F.col(date_col).alias("date"), F.lit(None).cast("double").alias("close")
        ).where(F.lit(False))
    closes = ", ".join(f"CAST(`{t.replace('`', '``')}` AS DOUBLE)" for t in tickers)
    names = F.from_json(F.lit(json.dumps(tickers)), "array<string>")
    cells = F.transform(F.expr(f"array({closes})"), lambda close, place: F.struct(place.alias("place"), close.alias("close")))
    found = F.filter(cells, lambda cell: cell["close"].isNotNull() & ~F.isnan(cell["close"]))
    long = wide.select(F.col(date_col).alias("date"), F.inline(found))
    return long.select(names[F.col("place")].alias("ticker"), "date", "close")
