"""Quote parsing, listing pages, bar checks and print checks on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from rankdex.schemas import DAILY_BARS, LISTING_PAGES, QUOTE_INFO, TRADE_PRINTS
from rankdex.sources.bars import late_bars, quarantine_bad_bars, unpivot_closes
from rankdex.sources.pages import current_universe, universe_from_pages
from rankdex.sources.prints import quarantine_bad_prints
from rankdex.sources.quotes import parse_quotes, quarantine_bad_quotes

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 7, 1, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2025, 1, 1, 6, 0, tzinfo=UTC)


def test_parse_quotes_latest_lookup_rules(spark):
    rows = [
        ("AAA", T1, 200, json.dumps({"shortName": "Old", "sector": "Tech", "marketCap": 10})),
        ("AAA", T2, 200, '{"shortName": "N\\u00e9w", "sector": " tech ", "marketCap": 1.5e3}'),
        ("BBB", T1, 200, json.dumps({"shortName": "B", "marketCap": 7})),
        ("BBB", T2, 404, '{"error": "not found"}'),
        ("CCC", T2, 200, json.dumps({"shortName": None, "marketCap": -42.9})),
        ("DDD", T2, 200, json.dumps({"marketCap": "123"})),
        ("EEE", T2, 200, "[1, 2]"),
        ("FFF", T2, 200, json.dumps({"marketCap": 0})),
        ("GGG", T2, 200, json.dumps({"marketCap": None})),
        ("GGG", T2, 200, json.dumps({"marketCap": None})),
        (" hhh", T2, 200, json.dumps({"marketCap": 5})),
    ]
    qi = spark.createDataFrame(rows, QUOTE_INFO)
    got = {r.ticker: (r.name, r.sector, r.market_cap) for r in parse_quotes(qi).collect()}
    assert got == {"AAA": ("Néw", " tech ", 1500), "CCC": ("", "", -42), " hhh": ("", "", 5)}
    reasons = {r.ticker: r.reason for r in quarantine_bad_quotes(qi).collect()}
    assert reasons == {
        "BBB": "http_error",
        "DDD": "no_market_cap",
        "EEE": "no_info",
        "FFF": "zero_market_cap",
        "GGG": "no_market_cap",
    }
    before = {r.ticker: r.market_cap for r in parse_quotes(qi, dt.datetime(2024, 12, 1, tzinfo=UTC)).collect()}
    assert before == {"AAA": 10, "BBB": 7}


PAGE = (
    "<html><body><table class='notice'><tr><th>Notice</th></tr><tr><td>x</td></tr></table>"
    "<table><tr><th>Symbol</th></tr><tr><td>ZZZ</td></tr></table></body></html>"
)
GOOD = (
    "<html><body><table id='c'>\n<tr><th>Security</th><th> Symbol </th><th>Sector</th></tr>\n"
    "<tr><td>A &amp; B</td><td><a href='/q/AB'> AB\n</a></td><td>Tech</td></tr>\n"
    "<tr><td>Low</td><td>low</td><td>Tech</td></tr>\n"
    "<tr><td>Dup</td><td>AB</td><td>Tech</td></tr>\n"
    "<tr><td>Blank</td><td></td><td>Tech</td></tr>\n"
    "<tr><td>Ent</td><td>X&amp;Y</td><td>Tech</td></tr>\n"
    "</table><table><tr><th>Symbol</th></tr><tr><td>OTHER</td></tr></table></body></html>"
)


def test_universe_from_pages_first_table_only(spark):
    pages = spark.createDataFrame(
        [(1, T1, "https://x.invalid/a?rev=0", GOOD), (2, T1, "https://x.invalid/b?rev=0", PAGE)], LISTING_PAGES
    )
    got = [(r.page_id, r.position, r.ticker) for r in universe_from_pages(pages).orderBy("page_id", "position").collect()]
    assert got == [(1, 1, "AB"), (1, 2, "low"), (1, 3, "AB"), (1, 4, None), (1, 5, "X&Y")]


def test_current_universe_uses_latest_fetch_per_page(spark):
    newer = GOOD.replace("<tr><td>Low</td><td>low</td><td>Tech</td></tr>\n", "")
    pages = spark.createDataFrame(
        [
            (1, T1, "https://x.invalid/a?rev=0", GOOD),
            (3, T2, "https://x.invalid/a?rev=1", newer),
            (2, T1, "https://x.invalid/b?rev=0", GOOD),
        ],
        LISTING_PAGES,
    )
    got = {r.ticker: r.pages for r in current_universe(pages).collect()}
    assert got == {"AB": 2, "X&Y": 2, "low": 1}


def test_quarantine_bad_bars_lists_every_reason(spark):
    nan = float("nan")
    rows = [
        (" AB", dt.date(2024, 1, 6), 1.0, 1.0, 2.0, nan, 1.0, 1, T1),
        ("ABCDEFGHIJK", dt.date(2024, 1, 8), 1.0, 1.0, 1.0, -1.0, 1.0, 1, T1),
        ("OK", dt.date(2024, 1, 8), 1.0, 2.0, 1.0, 1.5, 1.0, 1, T1),
        ("ok", dt.date(2024, 1, 8), 1.0, 2.0, 1.0, 1.5, 1.0, None, T1),
    ]
    bars = spark.createDataFrame(rows, DAILY_BARS)
    got = sorted((r.ticker, r.reasons) for r in quarantine_bad_bars(bars).collect())
    assert got == [
        (" AB", ["missing_close", "weekend_date", "ticker_untrimmed", "high_below_low"]),
        ("ABCDEFGHIJK", ["nonpositive_close", "ticker_too_long"]),
    ]


def test_late_bars_whole_hours(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        ("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 5, 1, 30, tzinfo=UTC)),
        ("A", d, 1.0, 1.0, 1.0, 2.0, 1.0, 1, dt.datetime(2024, 1, 9, 0, 0, tzinfo=UTC)),
        ("B", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 5, 0, 0, tzinfo=UTC)),
    ]
    got = [(r.ticker, r.lag_hours) for r in late_bars(spark.createDataFrame(rows, DAILY_BARS), 3).collect()]
    assert got == [("A", 73)]


def test_quarantine_bad_prints_reasons_and_copies(spark):
    ts = dt.datetime(2024, 1, 2, 15, 0, tzinfo=UTC)
    late = ts + dt.timedelta(hours=49)
    rows = [
        (1, "A", ts, 0.0, 10, "X", "CXL", late),
        (1, "A", ts, 0.0, 10, "X", "CXL", late),
        (2, "A", ts, float("nan"), 10, "X", "EXT", ts),
        (3, "A", ts, 5.0, 10, "X", "CORR", ts),
        (4, "A", ts, 5.0, 10, "X", None, ts + dt.timedelta(hours=48)),
    ]
    got = sorted((r.print_id, r.reasons) for r in quarantine_bad_prints(spark.createDataFrame(rows, TRADE_PRINTS)).collect())
    assert got == [(1, ["cancelled", "bad_price", "too_late"]), (2, ["extended_hours", "bad_price"])]


def test_ingest_prints_is_idempotent(spark, tmp_path):
    from rankdex.sources.prints import ingest_prints

    ts = dt.datetime(2024, 1, 2, 15, 0, tzinfo=UTC)
    rows = [
        (1, "A", ts, 5.0, 10, "X", None, ts),
        (1, "A", ts, 5.0, 10, "X", None, ts),
        (2, "B", ts + dt.timedelta(days=1), 0.0, 3, "Y", "CXL", ts + dt.timedelta(days=1)),
    ]
    prints = spark.createDataFrame(rows, TRADE_PRINTS)
    target = str(tmp_path / "prints")
    first = sorted(tuple(r) for r in ingest_prints(spark, prints, target).collect())
    assert [r[0] for r in first] == [1, 2] and [r[-1] for r in first] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    again = sorted(tuple(r) for r in ingest_prints(spark, prints, target).collect())
    assert again == first


def test_unpivot_closes_keeps_column_names_and_drops_missing_closes(spark):
    day = dt.date(2024, 1, 2)
    wide = spark.createDataFrame([(day, 1.5, None, float("nan"), 0.0), (day + dt.timedelta(days=1), None, 2.5, 3.0, None)],
                                 "date date, `BRK.B` double, ` a b` double, C double, `d-e` double")
    rows = sorted(map(tuple, unpivot_closes(wide).collect()))
    assert rows == [(" a b", dt.date(2024, 1, 3), 2.5), ("BRK.B", day, 1.5), ("C", dt.date(2024, 1, 3), 3.0), ("d-e", day, 0.0)]
    assert unpivot_closes(wide.select("date")).count() == 0


def test_unpivot_closes_plans_no_filter_over_the_columns(spark):
    """Spark compares all computed columns below a filter with each other, which takes hours for thousands of tickers."""
    wide = spark.range(2).selectExpr("date'2024-01-02' AS date", *[f"IF(id = 1, {i}D, NULL) AS `t.{i}`" for i in range(20)])
    long = unpivot_closes(wide)
    assert sorted(map(tuple, long.collect())) == sorted((f"t.{i}", dt.date(2024, 1, 2), float(i)) for i in range(20))
    assert "Filter" not in long._jdf.queryExecution().optimizedPlan().toString()
