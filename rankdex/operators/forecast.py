"""How likely each company is to be in the index some trading days later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.operators.ranking import top_k_per_day

#: Width of a class of companies, in natural logs of market cap over the smallest member's, and the widest distance told apart.
WIDTH, FARTHEST = 0.05, 3.0


def membership_forecast(panel: DataFrame, learn_until: dt.date, k: int = 100, ahead: int = 20) -> DataFrame:
    """date, ticker, is_member, probability and member_later for every row dated after learn_until.

    Companies are put into classes by how far their market cap lies above or
    below that of the date's smallest member. A class's probability is the
    share of its rows that were members `ahead` trading days later, counted
    over outcomes dated up to learn_until. Nothing dated after a row takes
    part in its probability. Missing caps and those of 0 or less form one
    class; a class without history keeps present members and no others.
    member_later is NULL where the table ends too early to tell.
    """
    members = top_k_per_day(panel, k).select("date", "ticker", "market_cap")
    # One row per date.
    calendar = members.groupBy("date").agg(F.min("market_cap").alias("smallest")).withColumn(
        "horizon", F.lead("date", ahead).over(Window.orderBy("date")))
    distance = F.ln(F.col("market_cap") / F.col("smallest"))
    bounded = F.greatest(F.least(distance, F.lit(FARTHEST)), F.lit(-FARTHEST))
    classed = panel.select("date", "ticker", "market_cap").join(calendar, "date").select(
        "date", "ticker", "horizon",
        F.when((F.col("market_cap") > 0) & (F.col("smallest") > 0), F.floor(bounded / WIDTH)).alias("class"))

    now = members.select("date", "ticker", F.lit(True).alias("is_member"))
    later = members.select(F.col("date").alias("horizon"), "ticker", F.lit(True).alias("found"))
    judged = classed.join(now, ["date", "ticker"], "left").join(later, ["horizon", "ticker"], "left").select(
        "date", "ticker", "horizon", "class",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        F.when(F.col("horizon").isNotNull(), F.coalesce("found", F.lit(False))).alias("member_later"))

    # At most 2 * FARTHEST / WIDTH + 2 rows. Half a row each way keeps rare classes off 0 and 1.
    shares = judged.where(F.col("horizon") <= F.lit(learn_until)).groupBy(F.col("class").alias("known")).agg(
        ((F.count_if("member_later") + 0.5) / (F.count("*") + 1)).alias("share"))
    return judged.where(F.col("date") > F.lit(learn_until)).join(
        F.broadcast(shares), F.col("class").eqNullSafe(F.col("known")), "left").select(
        "date", "ticker", "is_member", F.coalesce("share", F.col("is_member").cast("double")).alias("probability"), "member_later")
