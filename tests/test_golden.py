"""The six-day, k = 3 fixture: every value can be checked by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rankdex.operators.index import index_values
from rankdex.operators.market import build_market_data, snapshot_top_k
from rankdex.operators.membership import composition_changes, daily_composition
from rankdex.plans.report import summary_report
from rankdex.sources.bars import load_price_history
from rankdex.sources.quotes import parse_quotes
from tests.fixtures import golden_bars, golden_quote_info

D = dt.date


def _build(spark):
    quotes = parse_quotes(golden_quote_info(spark))
    history = load_price_history(golden_bars(spark), quotes, D(2024, 1, 1), D(2024, 2, 1))
    panel = build_market_data(history, quotes)
    return quotes, panel


def test_market_data_and_stocks(spark):
    quotes, panel = _build(spark)
    assert sorted(r.ticker for r in snapshot_top_k(quotes, 3).collect()) == ["AAA", "CCC", "FFF"]
    assert panel.count() == 23
    last_ddd = panel.where((F.col("ticker") == "DDD") & (F.col("date") == D(2024, 1, 11))).first()
    assert (last_ddd.price, last_ddd.market_cap) == (33.33, 3332.0)


def test_index_values(spark):
    _, panel = _build(spark)
    got = [tuple(r) for r in index_values(panel, D(2024, 1, 1), D(2024, 1, 31), k=3).orderBy("date").collect()]
    assert got == [
        (D(2024, 1, 4), 49.83, None, None, 0.0),
        (D(2024, 1, 5), 50.67, 1.69, 0.84, 1.69),
        (D(2024, 1, 8), 36.0, -28.95, -14.67, -27.75),
        (D(2024, 1, 9), 56.67, 57.42, 20.67, 13.73),
        (D(2024, 1, 10), 54.0, -4.71, -2.67, 8.37),
        (D(2024, 1, 11), 36.78, -31.89, -17.22, -26.19),
    ]


def test_composition_changes(spark):
    _, panel = _build(spark)
    comp = daily_composition(panel, k=3)
    assert {r.weight for r in comp.collect()} == {1 / 3}
    got = [tuple(r) for r in composition_changes(comp).orderBy("date").collect()]
    assert got == [
        (D(2024, 1, 5), "", ""),
        (D(2024, 1, 8), "DDD", "BBB"),
        (D(2024, 1, 9), "BBB", "CCC"),
        (D(2024, 1, 10), "CCC", "DDD"),
        (D(2024, 1, 11), "DDD", "BBB"),
    ]


def test_summary_report(spark):
    _, panel = _build(spark)
    iv = index_values(panel, D(2024, 1, 1), D(2024, 1, 31), k=3)
    comp = daily_composition(panel, k=3)
    changes = composition_changes(comp)
    got = [(r.position, r.metric, r.value) for r in summary_report(iv, comp, changes).orderBy("position").collect()]
    assert got == [
        (1, "Total Trading Days", "6"),
        (2, "Total Composition Changes", "4"),
        (3, "Total Return (%)", "-26.19%"),
        (4, "Average Daily Return (%)", "-1.29%"),
        (5, "Volatility (%)", "32.15%"),
        (6, "Best Day", "2024-01-09"),
        (7, "Best Daily Return (%)", "57.42%"),
        (8, "Worst Day", "2024-01-11"),
        (9, "Worst Daily Return (%)", "-31.89%"),
        (10, "Most Stable Stocks (100% presence)", "AAA"),
        (11, "Most Frequently Removed Stocks", "BBB(2), CCC(1), DDD(1)"),
        (12, "Avg # of Daily Ticker Changes", "1.6"),
    ]
