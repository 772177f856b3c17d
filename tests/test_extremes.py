"""Values at the edges of their types, nested tables, and exports that must not change a value. All inputs are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rankdex import jobs
from rankdex.functions.render import render_double
from rankdex.operators.index import index_levels
from rankdex.operators.market import market_data
from rankdex.operators.ranking import ranked
from rankdex.plans.refresh import merge_panel
from rankdex.plans.report import export_report
from rankdex.plans.store import TableStore
from rankdex.sources.pages import listing_dates, universe_from_pages
from rankdex.sources.prints import ingest_prints
from rankdex.sources.quotes import parse_quotes, quarantine_bad_quotes
from tests.support import scale_dir


def test_caps_are_truncated_and_never_fail(spark):
    caps = {"A": 0.00001, "B": 1234.99999, "C": 1e19, "D": 0, "E": -5.5, "F": 9e18}
    rows = [(t, dt.datetime(2024, 1, 1), 200, json.dumps({"marketCap": c})) for t, c in caps.items()]
    quotes = spark.createDataFrame(rows, "ticker string, fetched_at timestamp, http_status int, info string")
    assert {r.ticker: r.market_cap for r in parse_quotes(quotes).collect()} == {"A": 0, "B": 1234, "E": -5, "F": 9 * 10**18}
    assert {r.ticker: r.reason for r in quarantine_bad_quotes(quotes).collect()} == {"C": "no_market_cap", "D": "zero_market_cap"}


def test_a_computed_cap_above_the_long_range_is_kept(spark):
    bars = spark.createDataFrame([("A", dt.date(2024, 1, 1), 3.0), ("B", dt.date(2024, 1, 1), 2.5)], "ticker string, date date, close double")
    shares = spark.createDataFrame([("A", 1e19), ("B", 3.0)], "ticker string, shares double")
    assert {r.ticker: r.market_cap for r in market_data(bars, shares).collect()} == {"A": 3e19, "B": 7.0}


def test_exported_values_are_unchanged(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    levels = spark.createDataFrame([(day, 12345678.5, None, None, 0.0)], "date date, index_value double, daily_return double, daily_change double, cumulative_return double")
    members = spark.createDataFrame([(day, t, 0.01) for t in (" AB", "AB", "CD\n")], "date date, ticker string, weight double")
    changes = spark.createDataFrame([(day, "", "")], "date date, added string, removed string")
    counts = {r.dataset: r.rows_written for r in export_report(spark, levels, members, changes, f"file://{tmp_path}/report").collect()}
    assert (counts["daily_composition"], counts["index_performance"]) == (3, 1)
    read = spark.read.options(header=True, multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert {r.ticker for r in read.csv(f"file://{tmp_path}/report/daily_composition").collect()} == {" AB", "AB", "CD\n"}
    assert read.csv(f"file://{tmp_path}/report/index_performance").first().index_value == "12345678.5"


def test_a_nested_table_does_not_end_the_first_one(spark):
    page = ("<table><tr><th>Symbol</th></tr><tr><td>A<table><tr><td>x</td></tr></table></td></tr><tr><td>B</td></tr></table>"
            "<table><tr><th>Symbol</th></tr><tr><td>C</td></tr></table>")
    rows = universe_from_pages(spark.createDataFrame([(1, page), (2, "no table"), (3, None)], "page_id long, html string")).collect()
    assert sorted((r.page_id, r.position, r.ticker) for r in rows) == [(1, 1, "A"), (1, 2, "B")]


def test_print_ingest_goes_on_after_a_partial_first_append(spark, tmp_path):
    prints = spark.read.parquet(f"{scale_dir('sf0.001')}/trade_prints.parquet").where("ts < '2023-01-20'")
    target = f"file://{tmp_path}/prints"
    ingest_prints(spark, prints.where("print_id % 2 = 0"), target)
    (tmp_path / "prints" / "_SUCCESS").unlink()
    assert ingest_prints(spark, prints, target).count() == prints.select("print_id").distinct().count()


def test_daily_runs_build_on_one_store(spark):
    data = scale_dir("sf0.001")
    store = jobs._seeded_store(spark, data, "two-runs")
    first, second = dt.date(2024, 11, 15), dt.date(2024, 11, 18)
    jobs.listed_daily_run(spark, data, store, first)
    before = {r.date: r for r in store.read_committed("index_values").collect()}
    store.write("market_data", store.read("market_data").limit(0))  # left behind by a stopped run, never published
    after = {r.date: r for r in jobs.listed_daily_run(spark, data, store, second).collect()}
    assert set(before) < set(after) and store.last_completed_run() == second
    oldest = min(set(before))
    assert before[oldest] == after[oldest] and store.read_committed("market_data").count() > 0
    versions = store.latest_version("index_values")
    jobs.listed_daily_run(spark, data, store, second)
    assert store.latest_version("index_values") == versions


def test_a_daily_merge_rewrites_only_its_months(spark, tmp_path):
    """A second merge a month later still sees the first one's rows and the dates before both."""
    panel = spark.sql("""SELECT 'A' AS ticker, d AS date, 1D AS price, 1D AS market_cap
        FROM (SELECT explode(sequence(date'2024-01-01', date'2024-06-30')) AS d)
        UNION ALL SELECT 'N', NULL, 1D, 1D""")
    panel.write.parquet(f"file://{tmp_path}/panel")
    store = TableStore(spark, f"file://{tmp_path}/tables", initial={"market_data": f"file://{tmp_path}/panel"})
    expected = {(r.ticker, r.date): r.price for r in panel.collect()}
    for price, first, last in [(2.0, dt.date(2024, 4, 20), dt.date(2024, 5, 10)), (3.0, dt.date(2024, 5, 5), dt.date(2024, 6, 2)),
                               (4.0, dt.date(2024, 5, 8), dt.date(2024, 6, 4))]:
        days = [first + dt.timedelta(days=i) for i in range((last - first).days)]
        new = spark.createDataFrame([(t, d, price, price) for d in days for t in "AB"], "ticker string, date date, price double, market_cap double")
        merged = merge_panel(store, new, first, last)
        expected |= {(t, d): price for d in days for t in "AB"}
        rows = merged.collect()
        assert len(rows) == len(expected) and {(r.ticker, r.date): r.price for r in rows} == expected
        assert sorted(map(tuple, store.read("market_data").collect()), key=str) == sorted(map(tuple, rows), key=str)
        store.commit(tables=["market_data"])
    written = spark.read.parquet(*[str(p) for p in (tmp_path / "tables" / "market_data").iterdir()])
    assert written.agg({"date": "min"}).first()[0] == dt.date(2024, 4, 1)


def test_ranks_of_many_equal_caps(spark):
    """Most rows of a date share a cap or have none; both are split by ticker."""
    caps = [0.0] * 60 + [None] * 40 + [float(i % 7) for i in range(50)]
    rows = [(f"T{i * 37 % 150:03d}", dt.date(2024, 1, 2), cap) for i, cap in enumerate(caps)]
    rows += [("É", dt.date(2024, 1, 2), 0.0), ("T0000000001", dt.date(2024, 1, 2), 0.0), (None, dt.date(2024, 1, 3), None)]
    got = {(r.date, r.ticker): r["rank"] for r in ranked(spark.createDataFrame(rows, "ticker string, date date, market_cap double"), 8).collect()}
    order = sorted((r for r in rows if r[0]), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert got == {(d, t): i + 1 for i, (t, d, _) in enumerate(order)} | {(dt.date(2024, 1, 3), None): 1}


def test_means_keep_very_large_prices(spark):
    day = [dt.date(2024, 1, d) for d in (2, 3)]
    rows = [(day[0], 1e20), (day[0], 2.0), (day[1], 1.01), (day[1], 1.0), (day[1], None)]
    levels = {r.date: r.index_value for r in index_levels(spark.createDataFrame(rows, "date date, price double")).collect()}
    assert levels == {day[0]: 5e19, day[1]: 1.01}


def test_numbers_keep_all_digits_without_exponent(spark):
    numbers = [1 / 3000, 1e-19, -3.25e-5, 1e7, 12345678.9, -1e22, 5e-324, 1.7976931348623157e308, 0.0, 0.01]
    texts = [r.text for r in spark.createDataFrame([(x,) for x in numbers], "x double").select(render_double(F.col("x")).alias("text")).collect()]
    assert [float(t) for t in texts] == numbers and not any("E" in t for t in texts)
    assert texts[:3] == ["0.0003333333333333333", "0.0000000000000000001", "-0.0000325"] and texts[5] == "-10000000000000000000000.0"


def test_commented_rows_are_not_listed(spark):
    page = ("<!-- <table><tr><th>Symbol</th></tr><tr><td>OLD</td></tr></table> --><table><tr><th>Symbol</th><th>Date added</th></tr>"
            "<tr><td>A</td><td> 2020-01-31 </td></tr><!--<tr><td>B</td><td></td></tr>\n--><tr><td>C</td><td>soon</td></tr>"
            "<tr><td>A</td><td>2019-02-28</td></tr><tr><td>D</td><td>2020-02-31</td></tr></table><!-- open <table>")
    pages = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "u", page)], "page_id long, fetched_at timestamp, url string, html string")
    assert [r.ticker for r in universe_from_pages(pages).orderBy("position").collect()] == ["A", "C", "A", "D"]
    assert {r.ticker: r.listed_on for r in listing_dates(pages).collect()} == {"A": dt.date(2019, 2, 28), "C": None, "D": None}


def test_a_run_stopped_before_its_report_writes_it_when_repeated(spark, monkeypatch):
    """The first call stops in the export, as a lost process would."""
    data, day, written = scale_dir("sf0.001"), dt.date(2024, 11, 15), []
    store = jobs._seeded_store(spark, data, "stopped-run")
    before = sorted(map(tuple, store.read_committed("index_values").collect()))

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(jobs.report, "export_report", stop)
    with pytest.raises(InterruptedError):
        jobs.listed_daily_run(spark, data, store, day)
    assert store.last_completed_run() is None and sorted(map(tuple, store.read_committed("index_values").collect())) == before
    monkeypatch.setattr(jobs.report, "export_report", lambda *given: written.append(export_report(*given).count()))
    result = jobs.listed_daily_run(spark, data, store, day)
    assert written == [4] and store.last_completed_run() == day
    unbroken = jobs.listed_daily_run(spark, data, jobs._seeded_store(spark, data, "unbroken-run"), day)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, unbroken.collect()), key=str)
