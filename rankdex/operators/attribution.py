"""Attribution of the index level to its members and sectors.

The level is the mean of member prices, so member i with price p on a date
with n priced members carries p / n of the level. The day's change then
splits exactly into per-member terms: p_t / n_t for a member today minus
p_prev / n_prev for a member on the previous index date. Entrants and
leavers carry their whole term, so membership changes show up as the jumps
they cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.operators.ranking import top_k_per_day, trading_calendar


def member_weights(panel: DataFrame, start=None, end=None, k: int = 100) -> DataFrame:
    """(date, ticker, level_weight): each top-k member's share p / n of the unrounded level."""
    p = panel.select("ticker", "date", "price", "market_cap")
    if start is not None:
        p = p.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.where(F.col("date") <= F.lit(end).cast("date"))
    members = top_k_per_day(p, k)
    priced = F.count("price").over(Window.partitionBy("date"))
    return members.select("date", "ticker", (F.col("price") / priced).alias("level_weight"))


def member_contributions(panel: DataFrame, start=None, end=None, k: int = 100) -> DataFrame:
    """Per index date after the first and per ticker in either day's membership: its term of the level change.

    status is 'held', 'added' or 'removed'; contribution is today's weight
    minus the previous index date's weight (0 where not a member or not
    priced). The contributions of a date sum to the unrounded level change.
    """
    w = member_weights(panel, start, end, k)
    cal = trading_calendar(w)
    nxt = cal.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("date"), F.col("date").alias("next_date")
    )
    later = cal.where(F.col("prev_date").isNotNull()).select("date")
    cur = w.join(later, "date").select(
        "date", "ticker", F.coalesce("level_weight", F.lit(0.0)).alias("_cur"), F.lit(1).alias("_in_cur"),
        F.lit(0.0).alias("_prev"), F.lit(0).alias("_in_prev"),
    )
    prv = w.join(nxt, "date").select(
        F.col("next_date").alias("date"), "ticker", F.lit(0.0).alias("_cur"), F.lit(0).alias("_in_cur"),
        F.coalesce("level_weight", F.lit(0.0)).alias("_prev"), F.lit(1).alias("_in_prev"),
    )
    both = cur.unionByName(prv).groupBy("date", "ticker").agg(
        F.sum("_cur").alias("_cur"), F.max("_in_cur").alias("_in_cur"),
        F.sum("_prev").alias("_prev"), F.max("_in_prev").alias("_in_prev"),
    )
    status = (
        F.when((F.col("_in_cur") == 1) & (F.col("_in_prev") == 1), F.lit("held"))
        .when(F.col("_in_cur") == 1, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return both.select("date", "ticker", status.alias("status"), (F.col("_cur") - F.col("_prev")).alias("contribution"))


def sector_weights(panel: DataFrame, quotes: DataFrame, start=None, end=None, k: int = 100) -> DataFrame:
    """Per (date, sector): member count and the sector's share of the level (shares of a date sum to 1).

    Sectors come from the kept quotes, exact text; an unquoted member has
    sector NULL. The share is NULL on a date whose level is 0 or NULL.
    """
    w = member_weights(panel, start, end, k).join(quotes.select("ticker", "sector"), "ticker", "left")
    per = w.groupBy("date", "sector").agg(
        F.count("*").alias("members"), F.coalesce(F.sum("level_weight"), F.lit(0.0)).alias("_part")
    )
    level = F.sum("_part").over(Window.partitionBy("date"))
    return per.select(
        "date", "sector", "members", F.when(level != 0, F.col("_part") / level).alias("level_share")
    )


def return_averaged_index(panel: DataFrame, start=None, end=None, k: int = 100, base: float = 100.0) -> DataFrame:
    """An index that chains the mean one-day return of each day's members.

    On each index date after the first, every top-k member with a price on
    that date and on the previous index date contributes r = price / prev - 1
    (a previous price of 0 or NULL gives no return). The level starts at
    `base` and moves by (1 + mean r); dates without any return keep the level.
    Unlike the price-mean level it does not jump when membership changes.
    The chain is a running sum of log(1 + mean r) over one row per date.
    Columns: date, members_with_return, mean_return (percent), level.
    """
    p = panel.select("ticker", "date", "price", "market_cap")
    if start is not None:
        p = p.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.where(F.col("date") <= F.lit(end).cast("date"))
    members = top_k_per_day(p, k).select("date", "ticker")
    cal = trading_calendar(members)
    prices = p.select("ticker", F.col("date").alias("prev_date"), F.col("price").alias("prev_price"))
    joined = members.join(cal, "date").join(p.select("ticker", "date", "price"), ["ticker", "date"]).join(
        prices, ["ticker", "prev_date"], "left"
    )
    r = F.when(F.col("prev_price") > 0, F.col("price") / F.col("prev_price") - 1)
    daily = joined.groupBy("date").agg(F.count(r).alias("members_with_return"), F.avg(r).alias("_r"))
    days = cal.select("date").join(daily, "date", "left")
    # A mean return of -100% or worse wipes the level out; later dates stay at 0.
    growth = F.when(F.col("_r") > -1, F.log1p("_r"))
    running = F.sum(F.coalesce(growth, F.lit(0.0))).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    wiped = F.max(F.when(F.col("_r") <= -1, F.lit(1))).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "date",
        F.coalesce("members_with_return", F.lit(0)).alias("members_with_return"),
        (F.col("_r") * 100).alias("mean_return"),
        F.when(wiped.isNotNull(), F.lit(0.0)).otherwise(F.lit(base) * F.exp(running)).alias("level"),
    )
