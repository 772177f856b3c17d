"""The rebalanced portfolio and the tracking basket against plain loops over the same panel."""

from __future__ import annotations

import math
import statistics

import pytest

from rankdex import jobs
from rankdex.operators.portfolio import excess_returns, rebalanced_portfolio, tracking_basket
from tests.support import compare_rows, scale_dir


def by_date(rows):
    table = {}
    for r in rows:
        table.setdefault(r.date, []).append(r)
    return dict(sorted(table.items()))


def top(rows, k):
    return [r.ticker for r in sorted(rows, key=lambda r: (r.market_cap is None, -(r.market_cap or 0), r.ticker))[:k]]


def usable(price):
    return price is not None and price > 0 and not math.isnan(price)


def held_portfolio(rows, k):
    units, latest, month, bought = {}, {}, None, False
    for date, day in by_date(rows).items():
        latest |= {r.ticker: r.price for r in day if usable(r.price)}
        value = sum(n * latest[t] for t, n in units.items()) if bought else 100.0
        turnover, prices = 0.0, {r.ticker: r.price for r in day}
        if (date.year, date.month) != month:
            month = (date.year, date.month)
            basket = [t for t in top(day, k) if usable(prices[t])]
            if basket:
                old = {t: n * latest[t] / value for t, n in units.items()}
                if bought:
                    turnover = round(sum(abs((t in basket) / len(basket) - old.get(t, 0)) for t in {*old, *basket}) / 2, 6)
                units, bought = {t: value / len(basket) / prices[t] for t in basket}, True
        yield date, value, len(units), turnover


def greedy_basket(rows, k, rounds):
    table = by_date(rows)
    dates, latest, prices = list(table), {}, []
    for day in table.values():
        latest = latest | {r.ticker: r.price for r in day if usable(r.price)}
        prices.append(latest)
    moves = [{t: now[t] / before[t] - 1 for t in before} for before, now in zip(prices, prices[1:])]
    index = []
    for date, move in zip(dates[1:], moves):
        found = [move[t] for t in top(table[date], k) if t in move]
        index.append(sum(found) / len(found) if found else None)
    left, basket = {t for t in top(table[dates[-1]], k) if t in prices[0]}, []
    for step in range(1, rounds + 1):
        errors = {}
        for ticker in left:
            chosen = [*basket, ticker]
            errors[ticker] = statistics.pstdev([sum(m[t] for t in chosen) / step - i for m, i in zip(moves, index) if i is not None])
        if not errors:
            return
        best = min(t for t, e in errors.items() if e <= min(errors.values()) + 1e-12)
        basket.append(best)
        left.remove(best)
        yield step, best, round(errors[best], 8)


@pytest.mark.parametrize("scale,k", [("sf0.001", 5), ("odd", 100)])
def test_portfolio_matches_a_loop_over_days(spark, scale, k):
    rows = spark.read.parquet(f"{scale_dir(scale)}/stored_market_data.parquet").collect()
    got = [tuple(r) for r in jobs.backtest_rebalanced_portfolio(spark, scale_dir(scale), k).collect()]
    assert not compare_rows(got, list(held_portfolio(rows, k)))


def test_portfolio_keeps_what_it_cannot_trade(spark):
    """Made-up prices: the first month has no usable price, the third no basket, and a holding stops trading."""
    rows = spark.sql("""SELECT ticker, date(day) AS date, CAST(price AS DOUBLE) AS price, CAST(cap AS DOUBLE) AS market_cap FROM VALUES
        ('A', '2024-01-02', double('NaN'), 9), ('A', '2024-02-01', 10D, 9), ('B', '2024-02-01', 5, 8), ('C', '2024-02-01', 1, 7), ('A', '2024-02-02', 20, 9),
        ('A', '2024-03-01', 0, 9), ('C', '2024-03-01', NULL, 8), ('A', '2024-03-04', 15, 9), ('A', '2024-04-01', 30, 9), ('C', '2024-04-01', 2, 8),
        ('C', '2024-04-02', 4, 8) AS t(ticker, day, price, cap)""")
    got = [tuple(r) for r in rebalanced_portfolio(rows, 2).orderBy("date").collect()]
    assert not compare_rows(got, list(held_portfolio(rows.collect(), 2)))
    assert [r[1] for r in got[:3]] == [100.0, 100.0, 150.0] and got[3][3] == 0.0
    assert rebalanced_portfolio(rows.where("false"), 2).count() == 0


@pytest.mark.parametrize("scale,k,rounds", [("sf0.001", 5, 20), ("odd", 100, 4)])
def test_basket_matches_a_plain_search(spark, scale, k, rounds):
    rows = spark.read.parquet(f"{scale_dir(scale)}/stored_market_data.parquet").collect()
    got = [tuple(r) for r in jobs.tracking_basket(spark, scale_dir(scale), k, rounds).collect()]
    want = list(greedy_basket(rows, k, rounds))
    assert want and not compare_rows(got, want)


def test_basket_without_candidates(spark):
    panel = spark.createDataFrame([], "ticker string, date date, price double, market_cap double")
    assert tracking_basket(excess_returns(panel)).count() == 0
