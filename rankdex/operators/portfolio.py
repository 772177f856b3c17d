"""Holding the index: a rebalanced portfolio's value, and a small basket that follows the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankdex.operators.ranking import top_k_per_day

#: Tracking errors closer than this count as equal.
TIE = 1e-12


def usable_price(price: str = "price") -> Column:
    """The price if above 0, else NULL."""
    return F.when((F.col(price) > 0) & ~F.isnan(price), F.col(price))


def rebalanced_portfolio(panel: DataFrame, k: int = 100, start_value: float = 100.0) -> DataFrame:
    """date, value, holdings and turnover of an equal-weight portfolio of the top k, traded on each month's first date.

    Between two trades the portfolio grows by the mean growth of its holdings,
    whatever its worth, so each period is valued by itself and the periods'
    growths are then multiplied along the calendar. Holdings are worth their
    latest usable price. A month whose top k have no usable price trades nothing.
    """
    calendar = panel.select("date").distinct()
    firsts = calendar.groupBy(F.trunc("date", "month").alias("month")).agg(F.min("date").alias("date"))
    prices = panel.select("ticker", "date", usable_price().alias("price"))
    basket = top_k_per_day(panel.join(firsts.select("date"), "date", "left_semi"), k).select(
        F.col("date").alias("since"), "ticker", usable_price().alias("paid")).where("paid IS NOT NULL")
    trades = basket.groupBy("since").agg(F.count("*").alias("holdings"))

    # Every date belongs to the last trade; a trade's own date also closes the period before.
    days = Window.orderBy("date")
    owned = calendar.join(trades, calendar.date == trades.since, "left").select(
        "date",
        F.last("since", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("since"),
        F.last("since", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    periods = F.array_distinct(F.array("since", "before"))
    held = owned.select("date", F.explode(periods).alias("since")).join(basket, "since").join(prices, ["ticker", "date"], "left")
    course = Window.partitionBy("since", "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = held.select("since", "date", "ticker", (F.last("price", ignorenulls=True).over(course) / F.col("paid")).alias("growth"))
    worth = grown.groupBy("since", "date").agg(F.avg("growth").alias("growth"), F.sum("growth").alias("total"))

    trade_days = owned.where("date = since AND before IS NOT NULL")
    closed = trade_days.select("before", F.col("date").alias("next")).join(
        worth, (F.col("before") == worth.since) & (F.col("next") == worth.date)).select(
        F.col("next").alias("since"), "growth")
    chain = Window.orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = trades.join(closed, "since", "left").select(
        "since", "holdings", (F.product(F.coalesce("growth", F.lit(1.0))).over(chain) * start_value).alias("start"))

    old = trade_days.select("date", F.col("before").alias("since")).join(grown, ["date", "since"]).join(
        worth.select("date", "since", "total"), ["date", "since"]).select("date", "ticker", (-F.col("growth") / F.col("total")).alias("weight"))
    new = trade_days.select("date", "since").join(basket, "since").join(trades, "since").select(
        "date", "ticker", (F.lit(1.0) / F.col("holdings")).alias("weight"))
    turnover = old.unionByName(new).groupBy("date", "ticker").agg(F.abs(F.sum("weight")).alias("change")).groupBy("date").agg(
        F.round(F.sum("change") / 2, 6).alias("turnover"))

    return (
        owned.join(starts, "since", "left")
        .join(worth.select("since", "date", "growth"), ["since", "date"], "left")
        .join(turnover, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("start") * F.col("growth"), F.lit(start_value)).alias("value"),
            F.coalesce("holdings", F.lit(0)).cast("long").alias("holdings"),
            F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
        )
    )


def excess_returns(panel: DataFrame, k: int = 100) -> DataFrame:
    """date, ticker and excess: the daily return of each candidate for a tracking basket minus that of the index.

    Candidates are the last date's top k that have a price on the first date.
    Prices are the latest usable ones, so a candidate without a row has a
    return of 0 that day. The index return is the mean of the date's top k.
    """
    calendar = panel.select("date").distinct()
    ends = calendar.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    course = Window.partitionBy("ticker").orderBy("date")
    price = F.last(usable_price(), ignorenulls=True)
    moved = panel.select(
        "ticker", "date", "price", "market_cap",
        (price.over(course.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         / price.over(course.rowsBetween(Window.unboundedPreceding, -1)) - 1).alias("move"))
    members = top_k_per_day(panel, k).select("date", "ticker")
    index = moved.join(members, ["date", "ticker"], "left_semi").groupBy("date").agg(F.avg("move").alias("index_move")).where("index_move IS NOT NULL")
    # ends is one row; so is the list of candidates, which has k entries at most.
    priced_first = panel.where(usable_price().isNotNull()).join(F.broadcast(ends), F.col("date") == F.col("first"), "left_semi").select("ticker")
    candidates = members.join(F.broadcast(ends), F.col("date") == F.col("last"), "left_semi").select("ticker").join(priced_first, "ticker", "left_semi")
    listed = F.broadcast(candidates.agg(F.collect_set("ticker").alias("tickers")))
    pairs = index.crossJoin(listed).select("date", "index_move", F.explode("tickers").alias("ticker"))
    return pairs.join(moved.select("ticker", "date", "move"), ["ticker", "date"], "left").select(
        "date", "ticker", (F.coalesce("move", F.lit(0.0)) - F.col("index_move")).alias("excess"))


def tracking_basket(excess: DataFrame, rounds: int = 20) -> DataFrame:
    """step, ticker and tracking_error of a basket grown one candidate a round, always the one that follows the index best.

    excess holds the daily returns of candidates minus those of the index; it
    is read once a round, so it should be a written table. A basket's excess
    is the mean of its members'. Each round is one aggregate over all
    candidates, of which the driver gets one number each.
    """
    chosen: list[str] = []
    steps = []
    for step in range(1, rounds + 1):
        held = F.coalesce(F.sum(F.when(F.col("ticker").isin(chosen), F.col("excess"))).over(Window.partitionBy("date")), F.lit(0.0))
        joined = excess.withColumn("basket", (held + F.col("excess")) / step).where(~F.col("ticker").isin(chosen))
        errors = {r.ticker: r.error for r in joined.groupBy("ticker").agg(F.stddev_pop("basket").alias("error")).collect()}
        if not errors:
            break
        least = min(errors.values())
        best = min(t for t, error in errors.items() if error <= least + TIE)
        chosen.append(best)
        steps.append((step, best, errors[best]))
    frame = excess.sparkSession.createDataFrame(steps, "step int, ticker string, tracking_error double")
    return frame.withColumn("tracking_error", F.round("tracking_error", 8))
