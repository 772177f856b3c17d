"""The index computed in two ways from the same history, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.functions.numeric import round_half_up
from rankdex.operators.index import index_levels, index_values, with_returns
from rankdex.operators.ranking import top_k_per_day


def look_ahead_bias(panel: DataFrame, listed: DataFrame, start, end, k: int = 100) -> DataFrame:
    """The index over all listed tickers against the one over those listed by each date.

    panel holds tickers of the universe, listed their listed_on date (NULL:
    always listed). not_yet_listed counts the members that today's universe
    puts into a date's index before they were listed.
    """
    dated = panel.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))).join(listed.select("ticker", "listed_on"), "ticker")
    early = F.col("listed_on") > F.col("date")
    full_members = top_k_per_day(dated, k)
    full = with_returns(index_levels(full_members)).select(
        "date", F.col("index_value").alias("full_value"), F.col("cumulative_return").alias("full_return"))
    known = index_values(dated.where(F.coalesce(~early, F.lit(True))), k=k).select(
        "date", F.col("index_value").alias("dated_value"), F.col("cumulative_return").alias("dated_return"))
    unlisted = full_members.join(listed.select("ticker", "listed_on"), "ticker").groupBy("date").agg(F.count_if(early).alias("not_yet_listed"))
    return full.join(known, "date", "left").join(unlisted, "date").select(
        "date", "full_value", "dated_value", "full_return", "dated_return", "not_yet_listed")


def revision_impact(first: DataFrame, current: DataFrame, start, end, k: int = 100) -> DataFrame:
    """Levels and members of two versions of the panel: from the first deliveries and from the current ones.

    revision is the difference in level, members_changed the number of tickers
    that only one version has in a date's top k.
    """
    versions = {}
    for name, panel in (("first", first), ("current", current)):
        versions[name] = top_k_per_day(panel.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))), k)
    levels = [index_levels(members).withColumnRenamed("index_value", f"{name}_value") for name, members in versions.items()]
    once = versions["first"].select("date", "ticker").unionByName(versions["current"].select("date", "ticker")).groupBy("date", "ticker").agg(
        F.count("*").alias("n"))
    changed = once.groupBy("date").agg(F.count_if(F.col("n") == 1).alias("members_changed"))
    return levels[0].join(levels[1], "date", "full").join(changed, "date").select(
        "date", "first_value", "current_value",
        round_half_up(F.col("current_value") - F.col("first_value"), 2).alias("revision"), "members_changed")
