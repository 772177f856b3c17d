"""Per-date market-cap ranking.

Order within a date: market_cap descending with NULL caps last, ties by
ticker ascending (binary string order, which is code-point order).

Top-k cuts compare row_number with a literal, which Spark plans as a
WindowGroupLimit on both sides of the shuffle: each map task forwards at most
k rows per date, so a date holding a large share of the rows cannot swamp
one reducer.

Full ranks (every row of a date) would otherwise sort a whole date in one
task. ``ranked`` splits each date into cap buckets at approximate quantiles
(a partially aggregated sketch), numbers rows inside each bucket, and adds
the number of rows in the buckets ahead. A cap that is itself a quantile may
be shared by many rows (caps of 0, say), as may a missing cap; those rows are
split further by ticker. The result is the exact rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cap_order() -> list[Column]:
    return [F.col("market_cap").desc_nulls_last(), F.col("ticker").asc()]


def by_date() -> Window:
    return Window.partitionBy("date").orderBy(*cap_order())


# Buckets per date for full ranks; each holds about 1/RANK_BUCKETS of a date's rows.
RANK_BUCKETS = 64


def ticker_number() -> Column:
    """A number that never falls from one ticker to the next in order, from the first six bytes."""
    start = F.hex(F.substring(F.encode("ticker", "UTF-8"), 1, 6))
    return F.conv(F.rpad(start, 12, "0"), 16, 10).cast("long")


def ranked(panel: DataFrame, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Every panel row with rank = its exact position on its date, from 1."""
    cap = F.col("market_cap")
    probs = [i / buckets for i in range(1, buckets)]
    cuts = panel.groupBy("date").agg(
        F.percentile_approx("market_cap", probs, 200).alias("_cuts"),
        F.percentile_approx(ticker_number(), probs, 200).alias("_names"),
    )
    # Bucket 0 holds the largest caps; NULL caps go last.
    bucket = F.when(cap.isNull(), F.lit(buckets)).otherwise(
        F.size(F.filter(F.array_distinct("_cuts"), lambda c: c > cap))
    )
    # A cap equal to a cut is the smallest of its bucket, so its rows follow the others, in ticker order.
    name = ticker_number()
    names = F.coalesce("_names", F.array().cast("array<long>"))
    part = F.when(
        cap.isNull() | F.array_contains("_cuts", cap), 1 + F.size(F.filter(names, lambda n: n <= name))
    ).otherwise(0)
    tagged = panel.join(cuts, "date").withColumn("_bucket", bucket * (buckets + 1) + part).drop("_cuts", "_names")
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("date", "_bucket").orderBy(*cap_order()))
    )
    sizes = tagged.groupBy("date", "_bucket").agg(F.count("*").alias("_n"))
    ahead = sizes.withColumn(
        "_ahead",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("date").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return local.join(ahead.drop("_n"), ["date", "_bucket"]).withColumn(
        "rank", (F.col("_ahead") + F.col("_local")).cast("int")
    ).drop("_bucket", "_local", "_ahead")


def top_k_per_day(panel: DataFrame, k: int = 100) -> DataFrame:
    """The k largest rows of each date (min(k, rows) of them), with their rank."""
    return (
        panel.withColumn("rank", F.row_number().over(by_date()))
        .where(F.col("rank") <= F.lit(k))
        .select("date", "rank", "ticker", "price", "market_cap")
    )


def trading_calendar(df: DataFrame) -> DataFrame:
    """Distinct dates with the previous distinct date (NULL for the first).

    The window has no partition key and runs in one task, but it sees one
    row per date, so its size is bounded by the calendar, not the data.
    """
    dates = df.select("date").distinct()
    return dates.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))


def with_previous_on_calendar(df: DataFrame, value_cols: list[str], dated: DataFrame | None = None) -> DataFrame:
    """Attach each ticker's values on the previous distinct date of the whole table.

    dated is a table with the same dates that is cheaper to read than df.

    A ticker's previous row (lag over its own dates; a ticker holds at most
    one row per date, so its group is bounded by the calendar) counts only
    when it sits on the table's previous date.
    """
    cal = trading_calendar(df if dated is None else dated)
    w = Window.partitionBy("ticker").orderBy("date")
    lagged = df.withColumn("_lag_date", F.lag("date").over(w))
    for c in value_cols:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(w))
    joined = lagged.join(cal, "date")
    on_prev = F.col("_lag_date") == F.col("prev_date")
    out = joined
    for c in value_cols:
        out = out.withColumn(f"prev_{c}", F.when(on_prev, F.col(f"_lag_{c}")))
    return out.drop("_lag_date", *[f"_lag_{c}" for c in value_cols])


def rank_changes(panel: DataFrame) -> DataFrame:
    """Rank on every date and the move since the ticker's rank on the previous table date."""
    r = ranked(panel.select("ticker", "date", "market_cap"))
    moved = with_previous_on_calendar(r.select("ticker", "date", "rank"), ["rank"], dated=panel)
    return moved.select(
        "ticker",
        "date",
        F.col("rank").cast("int").alias("rank"),
        F.col("prev_rank").cast("int").alias("prev_rank"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def boundary_watch(panel: DataFrame, k: int = 100, band: int = 10) -> DataFrame:
    """Rows ranked within band of the cut k, whether they are in, and their cap gap to rank k."""
    w = by_date()
    near = (
        panel.select("date", "ticker", "market_cap")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k + band))
    )
    kth = Window.partitionBy("date")
    gap = near.withColumn("_kth_cap", F.max(F.when(F.col("rank") == k, F.col("market_cap"))).over(kth))
    return gap.where(F.col("rank") > F.lit(k - band)).select(
        "date",
        "ticker",
        F.col("rank").cast("int").alias("rank"),
        (F.col("rank") <= k).alias("in_index"),
        "market_cap",
        (F.col("market_cap") - F.col("_kth_cap")).alias("cap_gap"),
    )
