"""Rounding, ties, empty and single-date inputs, NULL handling and report rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rankdex.functions.lists import piece_count, split_tickers
from rankdex.functions.render import render_double, render_percent
from rankdex.operators.index import index_values
from rankdex.operators.membership import composition_changes, daily_composition
from rankdex.operators.metrics import mean_daily_turnover, summary_metrics
from rankdex.operators.upsert import upsert
from rankdex.plans.report import summary_report
from rankdex.schemas import COMPOSITION_CHANGES, DAILY_COMPOSITION, INDEX_VALUES, MARKET_DATA

D = dt.date


def panel(spark, rows):
    return spark.createDataFrame(rows, MARKET_DATA)


def test_price_rounding_and_level_half_up(spark):
    df = spark.createDataFrame([(10.125,), (2.675,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 2)).collect()] == [10.12, 2.68]
    p = panel(spark, [("A", D(2024, 1, 2), 10.12, 2.0), ("B", D(2024, 1, 2), 10.13, 1.0)])
    assert index_values(p).first().index_value == 10.13


def test_equal_caps_at_cut_keep_smaller_ticker(spark):
    p = panel(spark, [("B", D(2024, 1, 2), 1.0, 5.0), ("A", D(2024, 1, 2), 1.0, 5.0), ("C", D(2024, 1, 2), 1.0, 9.0)])
    assert sorted(r.ticker for r in daily_composition(p, k=2).collect()) == ["A", "C"]


def test_null_caps_rank_last_and_weight_is_one_over_k(spark):
    p = panel(spark, [("A", D(2024, 1, 2), 1.0, None), ("B", D(2024, 1, 2), 1.0, 1.0)])
    rows = daily_composition(p, k=1).collect()
    assert [(r.ticker, r.weight) for r in rows] == [("B", 1.0)]
    assert {r.weight for r in daily_composition(p, k=100).collect()} == {0.01}


def test_zero_previous_level_gives_null_return(spark):
    p = panel(spark, [("A", D(2024, 1, 2), 0.0, 1.0), ("A", D(2024, 1, 3), 5.0, 1.0)])
    rows = index_values(p).orderBy("date").collect()
    assert rows[1].daily_return is None and rows[1].daily_change == 5.0 and rows[1].cumulative_return is None


def test_single_date_and_empty_summaries(spark):
    one = panel(spark, [("A", D(2024, 1, 2), 3.0, 1.0)])
    iv, comp = index_values(one), daily_composition(one)
    changes = composition_changes(comp)
    assert changes.count() == 0
    report = {r.metric: r.value for r in summary_report(iv, comp, changes).collect()}
    assert len(report) == 8
    assert report["Average Daily Return (%)"] == "0%" and report["Volatility (%)"] == "0%"
    assert report["Most Stable Stocks (100% presence)"] == "A"
    assert report["Avg # of Daily Ticker Changes"] == "0"

    empty_iv = spark.createDataFrame([], INDEX_VALUES)
    empty_comp = spark.createDataFrame([], DAILY_COMPOSITION)
    empty_changes = spark.createDataFrame([], COMPOSITION_CHANGES)
    rows = [(r.position, r.metric, r.value) for r in summary_report(empty_iv, empty_comp, empty_changes).collect()]
    assert rows == [
        (1, "Total Trading Days", "0"),
        (2, "Total Composition Changes", "0"),
        (3, "Total Return (%)", "0.0%"),
        (4, "Average Daily Return (%)", "0%"),
        (5, "Volatility (%)", "0%"),
        (6, "Most Stable Stocks (100% presence)", "None"),
        (7, "Most Frequently Removed Stocks", "None"),
        (8, "Avg # of Daily Ticker Changes", "0"),
    ]
    m = summary_metrics(empty_iv, empty_comp, empty_changes).first()
    assert m.trading_days == 0 and m.total_return == 0.0 and m.volatility is None and m.best_day is None


def test_null_lists_count_as_empty(spark):
    changes = spark.createDataFrame(
        [(D(2024, 1, 2), None, "A,B"), (D(2024, 1, 3), "", None), (D(2024, 1, 4), "C", "")], COMPOSITION_CHANGES
    )
    m = mean_daily_turnover(changes).first()
    assert (m.mean_daily_turnover, m.change_rows) == (1.0, 3)
    got = changes.select(piece_count(F.col("removed")).alias("n"), split_tickers(F.col("added")).alias("a")).collect()
    assert [(r.n, r.a) for r in got] == [(2, []), (0, []), (0, ["C"])]


def test_upsert_replaces_whole_rows_with_nulls(spark):
    target = spark.createDataFrame([(D(2024, 1, 2), 1.0, 2.0, 3.0, 4.0), (D(2024, 1, 3), 1.0, 1.0, 1.0, 1.0)], INDEX_VALUES)
    updates = spark.createDataFrame([(D(2024, 1, 2), 9.0, None, None, 0.0)], INDEX_VALUES)
    got = {r.date: tuple(r) for r in upsert(target, updates, ["date"]).collect()}
    assert got[D(2024, 1, 2)] == (D(2024, 1, 2), 9.0, None, None, 0.0)
    assert got[D(2024, 1, 3)] == (D(2024, 1, 3), 1.0, 1.0, 1.0, 1.0)
    assert upsert(upsert(target, updates, ["date"]), updates, ["date"]).count() == 2


def test_rendering_without_exponents(spark):
    df = spark.createDataFrame([(1.5,), (-26.19,), (2.0,), (12345678.0,), (0.0001,), (100.0,)], "x double")
    got = [tuple(r) for r in df.select(render_percent(F.col("x")), render_double(F.col("x"))).collect()]
    assert got == [
        ("1.5%", "1.5"),
        ("-26.19%", "-26.19"),
        ("2.0%", "2.0"),
        ("12345678.0%", "12345678.0"),
        ("0.0%", "0.0001"),
        ("100.0%", "100.0"),
    ]


def test_boundary_watch_and_rank_changes_small_k(spark):
    from rankdex.operators.ranking import boundary_watch, rank_changes

    d1, d2, d3 = D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 5)
    p = panel(
        spark,
        [
            ("A", d1, 1.0, 50.0), ("B", d1, 1.0, 40.0), ("C", d1, 1.0, 30.0), ("D", d1, 1.0, None),
            ("A", d2, 1.0, 10.0), ("B", d2, 1.0, 40.0), ("C", d2, 1.0, 40.0),
            ("A", d3, 1.0, 5.0),
        ],
    )
    got = sorted(tuple(r) for r in boundary_watch(p, k=2, band=1).collect())
    assert got == [
        (d1, "B", 2, True, 40.0, 0.0),
        (d1, "C", 3, False, 30.0, -10.0),
        (d2, "A", 3, False, 10.0, -30.0),
        (d2, "C", 2, True, 40.0, 0.0),
    ]
    moves = {(r.ticker, r.date): (r.rank, r.prev_rank, r.rank_change) for r in rank_changes(p).collect()}
    assert moves[("D", d1)] == (4, None, None)
    assert moves[("A", d2)] == (3, 1, -2)
    assert moves[("C", d2)] == (2, 3, 1)
    assert moves[("A", d3)] == (1, 3, 2)


def test_bucketed_full_rank_equals_plain_row_number(spark):
    import random

    from pyspark.sql import Window

    from rankdex.operators.ranking import cap_order, ranked

    rng = random.Random(7)
    rows = []
    for day in (2, 3, 4):
        n = 3000 if day == 2 else 40
        for i in range(n):
            cap = None if rng.random() < 0.05 else float(rng.choice([0, 1, 2, 5, 5, 7, 100, rng.randint(0, 10**6)]))
            rows.append((f"T{i:05d}", D(2024, 1, day), 1.0, cap))
    p = panel(spark, rows)
    want = p.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*cap_order())))
    got = ranked(p, buckets=16)
    assert sorted(tuple(r) for r in got.select("ticker", "date", "rank").collect()) == sorted(
        tuple(r) for r in want.select("ticker", "date", "rank").collect()
    )


def test_member_contributions_sum_to_level_change(spark):
    from rankdex.operators.attribution import member_contributions, sector_weights

    d1, d2, d3 = D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)
    p = panel(
        spark,
        [
            ("A", d1, 10.0, 9.0), ("B", d1, 20.0, 8.0), ("C", d1, 30.0, 1.0),
            ("A", d2, 12.0, 9.0), ("C", d2, 33.0, 8.5), ("B", d2, 21.0, 1.0),
            ("A", d3, None, 9.0), ("B", d3, 24.0, 8.0),
        ],
    )
    rows = member_contributions(p, k=2).collect()
    got = {(r.date, r.ticker): (r.status, round(r.contribution, 9)) for r in rows}
    assert got == {
        (d2, "A"): ("held", 1.0),
        (d2, "B"): ("removed", -10.0),
        (d2, "C"): ("added", 16.5),
        (d3, "A"): ("held", -6.0),
        (d3, "B"): ("added", 24.0),
        (d3, "C"): ("removed", -16.5),
    }
    by_date = {}
    for r in rows:
        by_date[r.date] = by_date.get(r.date, 0.0) + r.contribution
    assert abs(by_date[d2] - (22.5 - 15.0)) < 1e-9 and abs(by_date[d3] - (24.0 - 22.5)) < 1e-9
    quotes = spark.createDataFrame([("A", "", "Tech", 1), ("C", "", "Energy", 1)], "ticker string, name string, sector string, market_cap long")
    shares = {(r.date, r.sector): (r.members, r.level_share) for r in sector_weights(p, quotes, k=2).collect()}
    assert shares[(d1, "Tech")] == (1, 10.0 / 30.0) and shares[(d1, None)] == (1, 20.0 / 30.0)
    assert shares[(d3, "Tech")] == (1, 0.0) and shares[(d3, None)] == (1, 1.0)


def test_return_averaged_index_against_brute_force(spark):
    import math
    import random

    from rankdex.operators.attribution import return_averaged_index

    rng = random.Random(3)
    days = [D(2024, 1, d) for d in (2, 3, 4, 5, 8, 9)]
    rows = []
    for d in days:
        for t in ["A", "B", "C", "D", "E"]:
            if rng.random() < 0.85:
                price = None if rng.random() < 0.1 else round(rng.uniform(0, 50), 2)
                rows.append((t, d, price, float(rng.randint(0, 9))))
    k = 3
    got = {r.date: r for r in return_averaged_index(panel(spark, rows), k=k).collect()}

    by_day = {}
    for t, d, price, cap in rows:
        by_day.setdefault(d, []).append((t, price, cap))
    present = [d for d in days if d in by_day]
    level, prev_day = 100.0, None
    for d in present:
        ranked_rows = sorted(by_day[d], key=lambda x: (-x[2], x[0]))[:k]
        rets = []
        if prev_day is not None:
            prev_prices = {t: p for t, p, _ in by_day[prev_day]}
            for t, p, _ in ranked_rows:
                q = prev_prices.get(t)
                if p is not None and q is not None and q > 0:
                    rets.append(p / q - 1)
        if rets:
            level *= 1 + sum(rets) / len(rets)
        assert got[d].members_with_return == len(rets)
        assert math.isclose(got[d].level, level, rel_tol=1e-9, abs_tol=1e-9)
        prev_day = d
