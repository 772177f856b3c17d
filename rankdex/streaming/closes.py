"""Maintain daily closes, volumes and print counts from the trade print feed as a stream.

Files may arrive in any order. Each micro-batch appends the eligible prints it
brings for the first time (regular or corrected, positive price, delivered
within 48 hours) to a table of prints, and then recomputes the closes of the
(ticker, UTC date) pairs it touched from that table. No running totals are
kept, so prints that arrive late, twice or out of order end in the same closes
as a batch job over all of them. A batch reads the months it touches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.operators.trades import closes_of_prints
from rankdex.sources.prints import eligible, eligible_prints
from rankdex.streaming.merge import run_stream
from rankdex.streaming.months import MonthTable, month_key

PRINTS = "print_id long, ticker string, ts timestamp, price double, size long, trade_date date"
CLOSES = "ticker string, date date, close double, volume long, prints long"


class CloseState:
    """The prints seen so far and the closes they give, under one root folder."""

    def __init__(self, spark, root: str):
        self.prints = MonthTable(spark, f"{root.rstrip('/')}/prints", PRINTS, "trade_date")
        self.closes = MonthTable(spark, f"{root.rstrip('/')}/closes", CLOSES)

    def last_batch(self) -> int | None:
        return self.closes.last_batch()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a micro-batch once; a batch replayed after a stop goes on where it stopped."""
        done = self.prints.last_batch()
        if done is None or batch_id > done:
            incoming = eligible_prints(batch).select("print_id", "ticker", "ts", "price", "size", "trade_date").distinct().persist()
            months = [r[0] for r in incoming.select(month_key(F.col("trade_date"))).distinct().collect()]
            known = self.prints.read(months).select("trade_date", "print_id")
            self.prints.write(incoming.join(known, ["trade_date", "print_id"], "left_anti"), batch_id, append=True)
            incoming.unpersist()
        done = self.closes.last_batch()
        if done is None or batch_id > done:
            touched = self.prints.batch_rows(batch_id).select("ticker", F.col("trade_date").alias("date")).distinct()
            months = [r[0] for r in touched.select(month_key(F.col("date"))).distinct().collect()]
            prints = self.prints.read(months).join(touched.withColumnRenamed("date", "trade_date"), ["ticker", "trade_date"], "left_semi")
            others = self.closes.read(months).join(touched, ["ticker", "date"], "left_anti")
            self.closes.write(others.unionByName(closes_of_prints(prints)), batch_id)


def start_daily_close(prints: DataFrame, state: CloseState, checkpoint: str, available_now: bool = True):
    """Stream prints into the daily closes (one row per ticker and UTC date)."""
    return run_stream(prints.where(eligible(prints)), state.apply, checkpoint, available_now)


def daily_closes(state: CloseState) -> DataFrame:
    return state.closes.read()
