"""Daily bars, quantiles and shares derived from intraday trade prints.

Every aggregate here is a plain or sketch aggregate (max of a struct, sum,
count, percentile_approx, approx_count_distinct). They all combine partially
on the map side, so a ticker carrying a large share of all prints is reduced
to one partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.functions.dates import utc_date
from rankdex.functions.numeric import time_then_id_key
from rankdex.operators.ranking import with_previous_on_calendar
from rankdex.sources.prints import eligible_prints

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# log2 of the registers of a mergeable sketch; its relative standard deviation is below 0.01.
SKETCH_BITS = 14


def daily_close_from_prints(prints: DataFrame) -> DataFrame:
    """Per (ticker, UTC trade date): close of the latest eligible print, volume and print count."""
    return closes_of_prints(eligible_prints(prints.select("print_id", "ticker", "ts", "price", "size", "cond", "received_at")))


def closes_of_prints(p: DataFrame) -> DataFrame:
    """Daily closes of prints that are eligible, distinct and dated."""
    order = time_then_id_key(F.col("ts"), F.col("print_id"))
    return p.groupBy("ticker", F.col("trade_date").alias("date")).agg(
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("long").alias("volume"),
        F.count("*").alias("prints"),
    )


def daily_ohlcv_from_prints(prints: DataFrame) -> DataFrame:
    """Per (ticker, UTC trade date): open, high, low, close, volume and volume-weighted price."""
    p = eligible_prints(prints.select("print_id", "ticker", "ts", "price", "size", "cond", "received_at"))
    order = time_then_id_key(F.col("ts"), F.col("print_id"))
    agg = p.groupBy("ticker", F.col("trade_date").alias("date")).agg(
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").cast("long").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("_notional"),
    )
    return agg.select(
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.when(F.col("volume") != 0, F.try_divide(F.col("_notional"), F.col("volume"))).alias("vwap"),
    )


def trade_size_quantiles(prints: DataFrame) -> DataFrame:
    """Per ticker: exact eligible print count and approximate 50th, 90th and 99th size percentiles."""
    p = eligible_prints(prints.select("print_id", "ticker", "ts", "price", "size", "cond", "received_at"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return p.groupBy("ticker").agg(F.count("*").alias("prints"), q.alias("_q")).select(
        "ticker",
        "prints",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def distinct_tickers_per_day(prints: DataFrame) -> DataFrame:
    """Approximate number of distinct tickers with a print on each UTC date (all prints)."""
    return prints.groupBy(utc_date(F.col("ts")).alias("date")).agg(
        F.approx_count_distinct("ticker", DISTINCT_RSD).cast("double").alias("tickers")
    )


def heavy_hitter_tickers(prints: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Tickers whose share of distinct prints reaches the threshold.

    One pass over the prints gives each ticker a sketch of its distinct
    print_ids, and the union of all sketches the total, so no shuffle on
    print_id is needed. The cut is made at 95% of the threshold so that
    estimation error cannot drop a ticker at the threshold.
    """
    sketches = prints.groupBy("ticker").agg(F.hll_sketch_agg("print_id", SKETCH_BITS).alias("sketch"))
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("total"))
    # total is one row.
    share = F.hll_sketch_estimate("sketch") / F.col("total")
    return sketches.crossJoin(F.broadcast(total)).select("ticker", share.alias("share")).where(F.col("share") >= F.lit(threshold * 0.95))


def return_quantiles(panel: DataFrame) -> DataFrame:
    """Per date: count of one-day ticker returns and their approximate 5th, 50th and 95th percentiles."""
    p = with_previous_on_calendar(panel.select("ticker", "date", "price"), ["price"])
    r = p.where(F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("prev_price") > 0)).select(
        "date", (F.col("price") / F.col("prev_price") - 1).alias("r")
    )
    q = F.percentile_approx("r", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return r.groupBy("date").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "date", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95")
    )
