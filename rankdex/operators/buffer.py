"""The index with a buffer around the cut, so that members near rank k don't keep changing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.functions.lists import join_tickers
from rankdex.operators.index import index_levels, with_returns
from rankdex.operators.ranking import top_k_per_day

_DAY = "date date, prices array<double>, joined array<string>, left array<string>, plain_changes long"


def membership_days(frames: Iterator[pd.DataFrame], k: int, band: int) -> Iterator[pd.DataFrame]:
    """One row per date, from rows in order of date and rank: member prices, who joined and left, and changes without a buffer.

    Members depend on those of the date before, so the dates are walked in
    order; only the last date's members are kept in memory.
    """
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    before, plain_before = None, None
    for date, day in groupby(rows, key=lambda row: row.date):
        day = list(day)
        plain = {row.ticker for row in day if row.rank <= k}
        held = before or set()
        # The sort is stable, so better ranks stay first within each group.
        members = sorted(day, key=lambda row: 0 if row.rank <= k - band else 1 if row.ticker in held else 2)[:k]
        now = {row.ticker for row in members}
        first = before is None
        yield pd.DataFrame({
            "date": [date],
            "prices": [[row.price for row in members]],
            "joined": [[] if first else sorted(now - before)],
            "left": [[] if first else sorted(before - now)],
            "plain_changes": [0 if first else len(plain ^ plain_before)],
        })
        before, plain_before = now, plain


def buffered_index(panel: DataFrame, k: int = 100, band: int = 10) -> DataFrame:
    """Level, return and member changes of an index that a ticker enters at rank k - band and leaves beyond k + band.

    Each date's k places go to ranks up to k - band, then to the members of
    the date before up to rank k + band, then to the best of the others.
    plain_changes counts the tickers that join or leave the plain top k.

    The k + band best rows of a date always fill its places, so only they
    leave the map tasks. One task walks them; their number depends on the
    calendar, not on the number of tickers.
    """
    near = top_k_per_day(panel, k + band).select("date", "rank", "ticker", "price")
    days = near.repartition(1).sortWithinPartitions("date", "rank").mapInPandas(lambda frames: membership_days(frames, k, band), _DAY)
    levels = with_returns(index_levels(days.select("date", F.explode("prices").alias("price"))))
    return levels.join(days.drop("prices"), "date").select(
        "date", "index_value", "daily_return", join_tickers(F.col("joined")).alias("added"),
        join_tickers(F.col("left")).alias("removed"), "plain_changes")
