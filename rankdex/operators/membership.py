"""Index membership: daily composition, member sets, day-over-day changes, spells and presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.lists import join_tickers
from rankdex.operators.ranking import top_k_per_day, trading_calendar


def daily_composition(panel: DataFrame, k: int = 100) -> DataFrame:
    """Each date's top-k members with the fixed weight 1/k (also on dates with fewer members)."""
    return top_k_per_day(panel.select("ticker", "date", "price", "market_cap"), k).select(
        "date", "ticker", F.lit(1.0 / k).alias("weight")
    )


def members_by_date(composition: DataFrame) -> DataFrame:
    """Sorted distinct member tickers per date, and their count."""
    return composition.groupBy("date").agg(
        F.array_sort(F.collect_set("ticker")).alias("members")
    ).select("date", "members", F.size("members").cast("long").alias("member_count"))


def composition_changes(composition: DataFrame) -> DataFrame:
    """Additions and removals between each date and the previous date present.

    Every membership row is tagged twice: as 'current' on its own date and as
    'previous' on the next date of the calendar. One aggregate per
    (date, ticker) then tells added, removed and unchanged apart, so the diff
    of all dates is one plan. Only changed tickers reach the per-date
    collect, and quiet dates come back from the calendar with ''.
    """
    comp = composition.select("date", "ticker")
    cal = trading_calendar(comp)
    nxt = cal.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("date"), F.col("date").alias("next_date")
    )
    later = cal.where(F.col("prev_date").isNotNull()).select("date")
    cur = comp.join(later, "date").select("date", "ticker", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    prv = comp.join(nxt, "date").select(
        F.col("next_date").alias("date"), "ticker", F.lit(0).alias("cur"), F.lit(1).alias("prev")
    )
    flags = cur.unionByName(prv).groupBy("date", "ticker").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    changed = flags.where(F.col("cur") != F.col("prev")).groupBy("date").agg(
        F.collect_list(F.when(F.col("cur") == 1, F.col("ticker"))).alias("added"),
        F.collect_list(F.when(F.col("prev") == 1, F.col("ticker"))).alias("removed"),
    )
    return later.join(changed, "date", "left").select(
        "date", join_tickers(F.col("added")).alias("added"), join_tickers(F.col("removed")).alias("removed")
    )


def calendar_index(composition: DataFrame) -> DataFrame:
    """Distinct dates numbered from 1 in ascending order (one row per date)."""
    return composition.select("date").distinct().withColumn("day_no", F.row_number().over(Window.orderBy("date")))


def membership_spells(composition: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar dates on which a ticker is a member.

    Gaps-and-islands: within a ticker, day_no minus its row number is constant
    along a run. Per-ticker windows hold at most one row per calendar date.
    """
    comp = composition.select("date", "ticker").distinct()
    numbered = comp.join(calendar_index(comp), "date")
    w = Window.partitionBy("ticker").orderBy("day_no")
    islands = numbered.withColumn("_run", F.col("day_no") - F.row_number().over(w))
    return islands.groupBy("ticker", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days")
    ).select("ticker", "start_date", "end_date", "days")


def ticker_presence(composition: DataFrame) -> DataFrame:
    """Per ticker: distinct member dates, their share of all dates, first and last date."""
    comp = composition.select("date", "ticker")
    total = comp.agg(F.count_distinct("date").alias("total_days"))
    per = comp.groupBy("ticker").agg(
        F.count_distinct("date").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    # total is a global aggregate: exactly one row.
    return per.crossJoin(F.broadcast(total)).select(
        "ticker",
        "days",
        (F.col("days") / F.col("total_days")).alias("presence"),
        "first_date",
        "last_date",
    )


def always_present(composition: DataFrame) -> DataFrame:
    """Tickers whose row count equals the number of distinct composition dates."""
    comp = composition.select("date", "ticker")
    total = comp.agg(F.count_distinct("date").alias("appearances"))
    counts = comp.groupBy("ticker").agg(F.count("*").alias("appearances"))
    # total is a global aggregate (one row), so this equi-join on the count is a lookup.
    return counts.join(F.broadcast(total), "appearances").select("ticker", "appearances")


def stable_members(composition: DataFrame, limit: int = 5) -> DataFrame:
    """The first `limit` permanent members by ticker, numbered from 1."""
    top = always_present(composition).orderBy("ticker").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("ticker")).cast("int").alias("rank"), "ticker")


def sector_composition(composition: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct members per (date, sector), sectors from the kept quotes (NULL when unquoted)."""
    comp = composition.select("date", "ticker")
    sectors = quotes.select("ticker", "sector")
    return comp.join(sectors, "ticker", "left").groupBy("date", "sector").agg(
        F.count_distinct("ticker").alias("members")
    )
