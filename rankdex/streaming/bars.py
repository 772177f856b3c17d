"""Keep the current daily bars up to date as bar deliveries stream in.

The bars are kept by month. A micro-batch writes the months its deliveries
touch anew, keeping per exact (ticker, date) the delivery with the greatest
fetched_at, and publishes them in one step. Deliveries may arrive in any order
and batch sizes, and a late older delivery never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.schemas import DAILY_BARS
from rankdex.sources.bars import dedupe_bar_deliveries
from rankdex.streaming.merge import run_stream
from rankdex.streaming.months import MonthTable, month_key

BAR_COLUMNS = [c.split(" ")[0] for c in DAILY_BARS.split(", ")]


def merge_deliveries(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep, per exact (ticker, date), the delivery with the greatest fetched_at."""
    return dedupe_bar_deliveries(current.select(*BAR_COLUMNS).unionByName(deliveries.select(*BAR_COLUMNS)))


class BarState:
    """Current bars under one root folder, kept by month and merged a batch at a time."""

    def __init__(self, spark, root: str):
        self.table = MonthTable(spark, root, DAILY_BARS)

    def bars(self) -> DataFrame:
        return self.table.read().select(*BAR_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.last_batch()
        if done is not None and batch_id <= done:
            return
        # Reads the dates only; the deliveries themselves are read, grouped and shuffled once.
        months = [r[0] for r in batch.select(month_key(F.col("date"))).distinct().collect()]
        self.table.write(merge_deliveries(self.table.read(months), batch), batch_id)


def start_bar_ingest(deliveries: DataFrame, state: BarState, checkpoint: str, available_now: bool = True):
    """Stream bar deliveries into the partitioned current-bars table."""
    return run_stream(deliveries, state.apply, checkpoint, available_now)


def current_bars(state: BarState) -> DataFrame:
    return state.bars()
