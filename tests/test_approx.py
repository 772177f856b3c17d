"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from rankdex import jobs
from tests.support import duck, scale_dir


def _rank_ok(values_sorted, value, q):
    n = len(values_sorted)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_trade_size_quantiles(spark):
    data = scale_dir("odd")
    got = jobs.approx_trade_size_quantiles(spark, data).collect()
    con = duck(data)
    sizes = {}
    for t, s in con.execute(
        """SELECT ticker, size FROM (SELECT DISTINCT ON (print_id) * FROM trade_prints ORDER BY print_id)
           WHERE (cond IS NULL OR cond = 'CORR') AND price > 0 AND NOT isnan(price)
             AND epoch_us(received_at) - epoch_us(ts) <= 172800000000"""
    ).fetchall():
        sizes.setdefault(t, []).append(s)
    assert {r.ticker for r in got} == set(sizes)
    for r in got:
        vals = sorted(sizes[r.ticker])
        assert r.prints == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.ticker, q, v)


def test_return_quantiles(spark):
    data = scale_dir("sf0.01")
    got = {r.date: r for r in jobs.approx_return_quantiles(spark, data).collect()}
    con = duck(data)
    rows = con.execute(
        """WITH cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM stored_market_data))
           SELECT c.date, m.price / p.price - 1 FROM stored_market_data m JOIN cal c USING (date)
           JOIN stored_market_data p ON p.ticker = m.ticker AND p.date = c.prev
           WHERE m.price IS NOT NULL AND p.price IS NOT NULL AND p.price > 0"""
    ).fetchall()
    by_date = {}
    for d, r in rows:
        by_date.setdefault(d, []).append(r)
    assert set(got) == set(by_date)
    for d, vals in by_date.items():
        vals.sort()
        assert got[d].n == len(vals)
        for q, v in ((0.05, got[d].q05), (0.5, got[d].q50), (0.95, got[d].q95)):
            assert any(abs(v - x) < 1e-12 for x in vals) and _rank_ok(vals, min(vals, key=lambda x: abs(x - v)), q)


def test_distinct_tickers_and_heavy_hitters(spark):
    data = scale_dir("sf0.01")
    con: duckdb.DuckDBPyConnection = duck(data)
    exact = dict(con.execute("SELECT CAST(ts AS DATE), count(DISTINCT ticker) FROM trade_prints GROUP BY 1").fetchall())
    got = {r.date: r.tickers for r in jobs.approx_distinct_tickers_per_day(spark, data).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    shares = dict(
        con.execute(
            """SELECT ticker, count(DISTINCT print_id) / (SELECT count(DISTINCT print_id) FROM trade_prints)
               FROM trade_prints GROUP BY ticker"""
        ).fetchall()
    )
    hh = {r.ticker: r.share for r in jobs.heavy_hitter_tickers(spark, data).collect()}
    assert {t for t, s in shares.items() if s >= 0.01} <= set(hh)
    assert all(shares[t] >= 0.009 for t in hh)
    assert all(abs(hh[t] - shares[t]) <= 0.1 * shares[t] for t in hh)
