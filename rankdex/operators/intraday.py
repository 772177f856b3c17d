"""The index level at every minute of a trading session.

A member's price only changes in a minute in which it trades. Those changes
are added up per minute and then along the session, so the work grows with
the minutes that members trade in and with the minutes of the calendar, not
with members times minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.numeric import EXACT_DECIMAL, round_half_up, time_then_id_key
from rankdex.sources.prints import eligible, with_trade_date

#: Minutes after midnight UTC at which sessions open and close.
OPEN_MINUTE, CLOSE_MINUTE = 870, 1260
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 1440 * _MICROS_PER_MINUTE


def earlier_prices(members: DataFrame, panel: DataFrame) -> DataFrame:
    """Each (date, ticker) with the ticker's last panel price before that date, NULL without any.

    Panel rows and members meet in one window per ticker, which holds two rows a date at most.
    """
    known = panel.join(members.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "date", F.when(~F.isnan("price"), F.col("price")).alias("price"), F.lit(False).alias("asked"))
    asked = members.select("ticker", "date", F.lit(None).cast("double").alias("price"), F.lit(True).alias("asked"))
    before = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    return known.unionByName(asked).withColumn("price", F.last("price", ignorenulls=True).over(before)).where("asked").select(
        "date", "ticker", "price")


def intraday_index(prints: DataFrame, composition: DataFrame, panel: DataFrame) -> DataFrame:
    """ts, index_value, priced and traded for every minute mark of each date on which a member trades.

    A member's price at a mark is that of its latest eligible print of the day
    before the mark, or else its last earlier panel price. The level is the
    exact mean of these prices. priced counts members with a price, traded
    those with a print before the mark. Resent prints change neither.
    """
    members = composition.select("date", "ticker").distinct()
    minute = F.floor((F.unix_micros("ts") % _MICROS_PER_DAY) / _MICROS_PER_MINUTE).cast("int")
    last_mark = CLOSE_MINUTE - OPEN_MINUTE
    # The first mark after the print; prints after the last one only show that the date has trades.
    mark = F.least(F.greatest(minute - OPEN_MINUTE + 1, F.lit(1)), F.lit(last_mark + 1))
    traded = (
        with_trade_date(prints.where(eligible(prints)).select("print_id", "ticker", "ts", "price"))
        .withColumnRenamed("trade_date", "date")
        .join(members, ["date", "ticker"], "left_semi")
        .groupBy("date", "ticker", mark.alias("mark"))
        .agg(F.max_by("price", time_then_id_key(F.col("ts"), F.col("print_id"))).alias("price"))
        .withColumn("traded", F.lit(1))
    )
    days = traded.select("date").distinct()
    opening = earlier_prices(members.join(days, "date", "left_semi"), panel).select(
        "date", "ticker", F.lit(0).alias("mark"), "price", F.lit(0).alias("traded"))

    course = Window.partitionBy("date", "ticker").orderBy("mark")
    price = F.col("price").cast(EXACT_DECIMAL)
    nothing = F.lit(0).cast(EXACT_DECIMAL)
    has_price = F.col("price").isNotNull().cast("int")
    changes = opening.unionByName(traded).select(
        "date",
        F.greatest("mark", F.lit(1)).alias("mark"),
        (F.coalesce(price, nothing) - F.coalesce(F.lag(price).over(course), nothing)).alias("price"),
        (has_price - F.coalesce(F.lag(has_price).over(course), F.lit(0))).alias("priced"),
        (F.col("traded") - F.coalesce(F.lag("traded").over(course), F.lit(0))).alias("traded"),
    )
    marks = days.select("date", F.explode(F.sequence(F.lit(1), F.lit(last_mark))).alias("mark"),
                        nothing.alias("price"), F.lit(0).alias("priced"), F.lit(0).alias("traded"))
    session = Window.partitionBy("date").orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.unionByName(marks).where(F.col("mark") <= last_mark).groupBy("date", "mark").agg(
        *[F.sum(c).alias(c) for c in ("price", "priced", "traded")]).select(
        "date", "mark", *[F.sum(c).over(session).alias(c) for c in ("price", "priced", "traded")])
    at = F.unix_date("date").cast("long") * _MICROS_PER_DAY + (F.col("mark") + OPEN_MINUTE).cast("long") * _MICROS_PER_MINUTE
    level = F.when(F.col("priced") > 0, round_half_up(F.try_divide("price", "priced"), 2).cast("double"))
    return sums.select(F.timestamp_micros(at).alias("ts"), level.alias("index_value"), "priced", "traded")
