"""The buffered index, the membership forecast and split restatement against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from rankdex import jobs
from rankdex.operators.buffer import buffered_index
from rankdex.operators.forecast import membership_forecast
from rankdex.operators.splits import restate, split_factors
from rankdex.plans import refresh
from rankdex.plans.store import TableStore
from tests.support import compare_rows, scale_dir
from tests.test_portfolio import by_date, top

PANEL = "ticker string, date date, price double, market_cap double"


def buffered_changes(rows, k, band):
    before, plain_before = None, None
    for date, day in by_date(rows).items():
        order = top(day, len(day))
        places = order[: max(k - band, 0)]
        places += [t for t in order[: k + band] if t in (before or ()) and t not in places]
        places += [t for t in order if t not in places]
        now, plain = set(places[:k]), set(order[:k])
        if before is None:
            yield date, "", "", 0
        else:
            yield date, ",".join(sorted(now - before)), ",".join(sorted(before - now)), len(plain ^ plain_before)
        before, plain_before = now, plain


@pytest.mark.parametrize("scale,k,band", [("sf0.01", 8, 3), ("sf0.01", 8, 0), ("odd", 100, 10), ("sf0.001", 2, 5)])
def test_buffered_members_match_a_loop_over_days(spark, scale, k, band):
    rows = spark.read.parquet(f"{scale_dir(scale)}/stored_market_data.parquet").collect()
    got = jobs.buffered_index(spark, scale_dir(scale), k, band).collect()
    assert not compare_rows([(r.date, r.added, r.removed, r.plain_changes) for r in got], list(buffered_changes(rows, k, band)))


def test_without_a_buffer_the_index_is_the_plain_one(spark):
    want = jobs.build_index_values(spark, scale_dir("sf0.01"), None, None, 8).select("date", "index_value", "daily_return")
    got = jobs.buffered_index(spark, scale_dir("sf0.01"), 8, 0).select(*want.columns)
    assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_a_member_stays_within_the_buffer(spark):
    """Made-up caps: C passes B on the second day, but B is a member and stays; on the third B has no row."""
    days = [dict(A=9, B=8, C=7, D=1), dict(A=9, B=7, C=8, D=1), dict(A=9, C=8, D=1)]
    rows = [(t, dt.date(2024, 1, 2 + i), float(cap), float(cap)) for i, day in enumerate(days) for t, cap in day.items()]
    got = buffered_index(spark.createDataFrame(rows, PANEL), 2, 1).orderBy("date").collect()
    assert [(r.index_value, r.added, r.removed, r.plain_changes) for r in got] == [(8.5, "", "", 0), (8.0, "", "", 2), (8.5, "C", "B", 0)]
    assert buffered_index(spark.createDataFrame([], PANEL)).count() == 0


def squared_errors(rows, panel, k):
    """Mean squared error of the forecast and of keeping today's members, for rows ranked near the cut."""
    near = {(d, t) for d, day in by_date(panel).items() for t in top(day, k + k // 2)[k // 2 :]}
    known = [r for r in rows if r.member_later is not None and (r.date, r.ticker) in near]
    assert len(known) > 1000
    return [sum((p(r) - r.member_later) ** 2 for r in known) / len(known) for p in (lambda r: r.probability, lambda r: r.is_member)]


def test_forecast_beats_keeping_todays_members(spark):
    panel = spark.read.parquet(f"{scale_dir('sf0.1')}/stored_market_data.parquet").collect()
    got = jobs.membership_forecast(spark, scale_dir("sf0.1")).collect()
    assert len(got) == sum(r.date > dt.date(2024, 3, 31) for r in panel) and all(0 <= r.probability <= 1 for r in got)
    error, plain = squared_errors(got, panel, 100)
    assert error <= 0.9 * plain


def test_forecast_knows_nothing_of_the_future(spark):
    panel = spark.read.parquet(f"{scale_dir('sf0.01')}/stored_market_data.parquet")
    learned, last = dt.date(2024, 3, 31), dt.date(2024, 6, 3)
    whole = {(r.date, r.ticker): r for r in membership_forecast(panel, learned, 8).collect()}
    cut = membership_forecast(panel.where(panel.date <= last), learned, 8).collect()
    assert cut and all(math.isclose(r.probability, whole[r.date, r.ticker].probability) for r in cut)
    members = {(d, t) for d, day in by_date(panel.collect()).items() for t in top(day, 8)}
    days = sorted({r.date for r in panel.select("date").distinct().collect()})
    later = dict(zip(days, days[20:]))
    for (date, ticker), row in whole.items():
        assert row.is_member == ((date, ticker) in members)
        assert row.member_later == ((later[date], ticker) in members if date in later else None)


def test_forecast_of_odd_caps(spark):
    """Made-up rows: missing, zero, negative and NaN caps, and a table too short to learn from."""
    caps = [None, 0.0, -1.0, float("nan"), 5.0]
    rows = [(f"T{i}", dt.date(2024, 5, 1), 1.0, cap) for i, cap in enumerate(caps)]
    got = membership_forecast(spark.createDataFrame(rows, PANEL), dt.date(2024, 3, 31), 2).collect()
    assert len(got) == 5 and all(r.member_later is None and r.probability == r.is_member for r in got)


def test_splits_are_found_and_restated(spark):
    """Made-up prices: a 4-for-1 split, a 1-for-5 merger of shares, a ratio between whole numbers, and none in common."""
    day, older = dt.date(2024, 10, 20), dt.date(2020, 1, 2)
    stored = [(t, d, p, 7.0) for d in (older, day) for t, p in [("FOUR", 40.1), ("FIFTH", 2.0), ("HALF", 15.0), ("GONE", 3.0), ("SAME", 9.99)]]
    stored += [("FOUR", dt.date(2020, 1, 3), None, 7.0), ("ODD", day, float("nan"), 7.0)]
    fresh = [("FOUR", day, 10.0, 1.0), ("FIFTH", day, 10.1, 1.0), ("HALF", day, 10.0, 1.0), ("SAME", day, 10.0, 1.0), ("ODD", day, 1.0, 1.0), ("GONE", dt.date(2024, 10, 21), 1.0, 1.0)]
    stored, fresh = spark.createDataFrame(stored, PANEL), spark.createDataFrame(fresh, PANEL)
    splits = split_factors(stored, fresh)
    assert {(r.ticker, r.divisor, r.multiplier) for r in splits.collect()} == {("FOUR", 4, 1), ("FIFTH", 1, 5)}
    prices = {r.ticker: (r.price, r.market_cap) for r in restate(stored, splits).where(f"date = '{older}'").collect()}
    assert prices == {"FOUR": (10.02, 7), "FIFTH": (10, 7), "HALF": (15, 7), "GONE": (3, 7), "SAME": (9.99, 7)}


def test_a_second_run_restates_nothing(spark, tmp_path):
    """The stored panel is put on a made-up older scale first."""
    folder = scale_dir("sf0.001")
    quotes, bars = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("quote_info", "daily_bars"))
    panel = spark.read.parquet(f"{folder}/stored_market_data.parquet")
    panel.withColumn("price", panel.price * 3).write.parquet(f"{tmp_path}/presplit")
    store = TableStore(spark, f"{tmp_path}/tables", initial={"market_data": f"{tmp_path}/presplit"})
    runs = []
    for _ in range(2):
        values = refresh.split_aware_refresh(store, quotes, bars, dt.date(2024, 11, 15)).collect()
        runs.append((store.read("restated_tickers").count(), sorted(map(tuple, values))))
    assert runs[0][0] > 5 and runs[1][0] == 0
    assert not compare_rows(runs[0][1], runs[1][1])
