"""Small hand-checkable inputs built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from rankdex.schemas import DAILY_BARS, QUOTE_INFO

UTC = dt.timezone.utc
GOLDEN_DATES = [dt.date(2024, 1, d) for d in (4, 5, 8, 9, 10, 11)]
GOLDEN_CAPS = {"AAA": 5400, "BBB": 3000, "CCC": 4600, "DDD": 3333, "EEE": 0, "FFF": 9000}
GOLDEN_CLOSES = {
    "AAA": [50, 51, 52, 50, 55, 54],
    "BBB": [80, 82, 60, 84, 85, 60],
    "CCC": [19.5, 19, 21, None, 22, 23],
    "DDD": [30, 31, 35, 36, 33, 33.333],
    "EEE": [10, 10, 10, 10, 10, 10],
}


def golden_quote_info(spark):
    fetched = dt.datetime(2024, 1, 2, 6, 0, tzinfo=UTC)
    rows = [
        (t, fetched, 200, json.dumps({"shortName": f"{t} Corp", "sector": "Tech", "marketCap": cap}))
        for t, cap in GOLDEN_CAPS.items()
    ]
    return spark.createDataFrame(rows, QUOTE_INFO)


def golden_bars(spark):
    rows = []
    for t, closes in GOLDEN_CLOSES.items():
        for d, c in zip(GOLDEN_DATES, closes):
            fetched = dt.datetime(d.year, d.month, d.day, 22, 0, tzinfo=UTC)
            close = None if c is None else float(c)
            rows.append((t, d, close, close, close, close, close, 1000, fetched))
    return spark.createDataFrame(rows, DAILY_BARS)
