"""Report export, column widths, upserts that are idempotent, and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

from rankdex import jobs
from rankdex.plans import report
from rankdex.plans.sql import query_tables
from rankdex.schemas import COMPOSITION_CHANGES, DAILY_COMPOSITION, INDEX_VALUES
from tests.support import scale_dir


def test_export_report_writes_ordered_datasets(spark):
    data = scale_dir("odd")
    iv = spark.read.parquet(f"{data}/stored_index_values.parquet")
    comp = spark.read.parquet(f"{data}/stored_composition.parquet")
    changes = spark.read.parquet(f"{data}/stored_changes.parquet")
    out = tempfile.mkdtemp(prefix="report-") + "/out"
    counts = {r.dataset: r.rows_written for r in report.export_report(spark, iv, comp, changes, out).collect()}
    assert counts == {
        "index_performance": iv.count(),
        "daily_composition": comp.count(),
        "composition_changes": changes.count(),
        "summary_metrics": report.summary_report(iv, comp, changes).count(),
    }
    written = spark.read.option("header", True).csv(f"{out}/index_performance").collect()
    dates = [r.date for r in written]
    assert dates == sorted(dates)
    assert spark.read.csv(f"{out}/summary_metrics").first()[0] == "Total Trading Days"


def test_column_widths(spark):
    iv = spark.createDataFrame([(dt.date(2024, 1, 2), 102.5, None, -1.5, 0.01)], INDEX_VALUES)
    comp = spark.createDataFrame([], DAILY_COMPOSITION)
    ch = spark.createDataFrame([(dt.date(2024, 1, 3), "ÄB,C", None)], COMPOSITION_CHANGES)
    widths = report.column_widths({"index_performance": iv, "daily_composition": comp, "composition_changes": ch})
    got = {(r.dataset, r.column_name): r.width for r in widths.collect()}
    assert got[("index_performance", "date")] == 14
    assert got[("index_performance", "index_value")] == 9
    assert got[("index_performance", "daily_return")] == 8
    assert got[("index_performance", "cumulative_return")] == 8
    assert got[("daily_composition", "ticker")] == 4
    assert got[("composition_changes", "added")] == 8
    assert got[("composition_changes", "removed")] == 8


def test_upsert_jobs_rerun_changes_nothing(spark):
    data = scale_dir("sf0.01")
    first = sorted(tuple(r) for r in jobs.upsert_stocks(spark, data).collect())
    again = sorted(tuple(r) for r in jobs.upsert_stocks(spark, data).collect())
    assert first == again
    md1 = jobs.upsert_market_data(spark, data)
    assert md1.count() == md1.select("ticker", "date").distinct().count()


def test_query_tables_runs_caller_sql(spark):
    data = scale_dir("sf0.001")
    df = jobs.query_tables(spark, data, "SELECT count(*) AS n FROM stored_changes")
    assert df.columns == ["n"] and df.first().n == spark.read.parquet(f"{data}/stored_changes.parquet").count()
    assert query_tables(spark, {"t": df}, "SELECT n + 1 AS m FROM t").first().m == df.first().n + 1


def test_full_refresh_run_builds_tables_and_report(spark):
    from rankdex.plans import refresh
    from rankdex.plans.store import TableStore

    data = scale_dir("sf0.01")
    qi = spark.read.parquet(f"{data}/quote_info.parquet")
    bars = spark.read.parquet(f"{data}/daily_bars.parquet")
    root = tempfile.mkdtemp(prefix="full-")
    store = TableStore(spark, f"{root}/tables")
    tables = refresh.full_refresh_run(store, qi, bars, dt.date(2025, 1, 2))
    assert set(tables) == {"stocks", "market_data", "index_values", "daily_composition", "composition_changes"}
    iv = tables["index_values"].collect()
    assert iv and all(dt.date(2024, 12, 3) <= r.date <= dt.date(2025, 1, 2) for r in iv)
    assert min(r.date for r in iv) == min(r.date for r in tables["market_data"].collect())
    counts = {
        r.dataset: r.rows_written
        for r in report.export_report(
            spark, tables["index_values"], tables["daily_composition"], tables["composition_changes"], f"{root}/report"
        ).collect()
    }
    assert counts["index_performance"] == len(iv)
    via_job = sorted(tuple(r) for r in jobs.full_refresh_run(spark, data).collect())
    direct = sorted(
        tuple(r)
        for r in report.summary_report(
            tables["index_values"], tables["daily_composition"], tables["composition_changes"]
        ).collect()
    )
    assert via_job == direct and via_job[0][1] == "Total Trading Days"
