"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the raw inputs (quote_info, daily_bars, trade_prints,
listing_pages) and the stored tables (stored_stocks, stored_market_data,
stored_index_values, stored_composition, stored_changes) from that folder
and returns a DataFrame. Jobs that write tables put them in a fresh folder
under the session's shared checkpoint folder (spark.checkpoint.dir) and
return what they wrote, read back from storage.

Parameter defaults are the job's standard run: the full 2023-2024 history
for the batch builds and 2024-11-15 as the daily run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankdex.operators import (
    analytics,
    attribution,
    audits,
    buffer,
    comparisons,
    explanations,
    forecast,
    index,
    intraday,
    market,
    membership,
    metrics,
    portfolio,
    ranking,
    trades,
)
from rankdex.plans import refresh, report
from rankdex.plans.sql import query_tables as run_sql
from rankdex.plans.store import TableStore, new_run_folder
from rankdex.schemas import STORED_KEYS
from rankdex.sources import bars as bar_sources
from rankdex.sources import pages as page_sources
from rankdex.sources import prints as print_sources
from rankdex.sources import repair
from rankdex.sources.quotes import parse_quotes as parse_quote_lookups
from rankdex.sources.quotes import quarantine_bad_quotes as bad_quote_lookups
from rankdex.sources.tables import read_table, stream_table, table_path

HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2025, 1, 1)  # excluded
INDEX_END = dt.date(2024, 12, 31)  # included
RUN_DATE = dt.date(2024, 11, 15)
TOP_K = 100

# Stored table name in the job's store -> input table holding its earlier contents.
STORED_INPUTS = {
    "stocks": "stored_stocks",
    "market_data": "stored_market_data",
    "index_values": "stored_index_values",
    "daily_composition": "stored_composition",
    "composition_changes": "stored_changes",
}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _seeded_store(spark: SparkSession, data_dir: str, job: str, tables=tuple(STORED_INPUTS)) -> TableStore:
    """A fresh store whose tables start as the stored tables of data_dir (read in place, not copied)."""
    initial = {name: table_path(data_dir, STORED_INPUTS[name]) for name in tables}
    return TableStore(spark, new_run_folder(spark, job), initial=initial)


# ---- quotes, bars, pages -------------------------------------------------------------------

def parse_quotes(spark, data_dir, asof_ts=None):
    return parse_quote_lookups(_t(spark, data_dir, "quote_info"), asof_ts)


def quarantine_bad_quotes(spark, data_dir, asof_ts=None):
    return bad_quote_lookups(_t(spark, data_dir, "quote_info"), asof_ts)


def snapshot_top_k_stocks(spark, data_dir, k=TOP_K):
    return market.snapshot_top_k(parse_quotes(spark, data_dir), k)


def load_price_history(spark, data_dir, start=HISTORY_START, end=HISTORY_END, asof_ts=None):
    quotes = parse_quotes(spark, data_dir, asof_ts)
    return bar_sources.load_price_history(_t(spark, data_dir, "daily_bars"), quotes, start, end)


def dedupe_bar_deliveries(spark, data_dir):
    return bar_sources.dedupe_bar_deliveries(_t(spark, data_dir, "daily_bars"))


def quarantine_bad_bars(spark, data_dir):
    """Write bar rows failing validity checks to a quarantine table and return it."""
    store = TableStore(spark, new_run_folder(spark, "quarantine_bad_bars"), {})
    return store.write("quarantined_bars", bar_sources.quarantine_bad_bars(_t(spark, data_dir, "daily_bars")))


def bar_revisions(spark, data_dir):
    return bar_sources.bar_revisions(_t(spark, data_dir, "daily_bars"))


def late_bars(spark, data_dir, lag_days=3):
    return bar_sources.late_bars(_t(spark, data_dir, "daily_bars"), lag_days)


def universe_from_pages(spark, data_dir):
    return page_sources.universe_from_pages(_t(spark, data_dir, "listing_pages"))


def current_universe(spark, data_dir):
    return page_sources.current_universe(_t(spark, data_dir, "listing_pages"))


# ---- market data and index builds ---------------------------------------------------------

def last_close(spark, data_dir):
    return market.last_close(load_price_history(spark, data_dir))


def implied_shares(spark, data_dir):
    return market.implied_shares(parse_quotes(spark, data_dir), last_close(spark, data_dir))


def build_market_data(spark, data_dir, start=HISTORY_START, end=HISTORY_END, asof_ts=None):
    quotes = parse_quotes(spark, data_dir, asof_ts)
    history = bar_sources.load_price_history(_t(spark, data_dir, "daily_bars"), quotes, start, end)
    return market.build_market_data(history, quotes)


def top_k_per_day(spark, data_dir, k=TOP_K):
    return ranking.top_k_per_day(_t(spark, data_dir, "stored_market_data"), k)


def build_index_values(spark, data_dir, start=HISTORY_START, end=INDEX_END, k=TOP_K):
    return index.index_values(_t(spark, data_dir, "stored_market_data"), start, end, k)


def build_daily_composition(spark, data_dir, k=TOP_K):
    return membership.daily_composition(_t(spark, data_dir, "stored_market_data"), k)


def index_from_raw_inputs(spark, data_dir, k=TOP_K):
    return index.index_values(build_market_data(spark, data_dir), HISTORY_START, INDEX_END, k)


def market_data_from_prints(spark, data_dir, start=HISTORY_START, end=HISTORY_END):
    closes = trades.daily_close_from_prints(_t(spark, data_dir, "trade_prints")).where(
        (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    )
    quotes = parse_quotes(spark, data_dir)
    bars = closes.join(quotes.select("ticker"), "ticker", "left_semi").select("ticker", "date", "close")
    return market.build_market_data(bars, quotes)


def intraday_index(spark, data_dir):
    """The index level at every minute of each session, from the members' trade prints."""
    return intraday.intraday_index(
        _t(spark, data_dir, "trade_prints"), _t(spark, data_dir, "stored_composition"), _t(spark, data_dir, "stored_market_data"))


def repair_price_history(spark, data_dir, root: str | None = None):
    """Write the price history with its holes filled; return the filled ones and where they come from."""
    bars, quotes = _t(spark, data_dir, "daily_bars"), parse_quotes(spark, data_dir)
    history = bar_sources.load_price_history(bars, quotes, HISTORY_START, HISTORY_END)
    repaired = repair.repaired_history(history, audits.missing_close_days(history, bars), bars, quotes, _t(spark, data_dir, "trade_prints"))
    path = f"{root or new_run_folder(spark, 'repair_price_history')}/price_history"
    repaired.write.parquet(path)
    return spark.read.parquet(path).where("source <> 'bars'")


def look_ahead_bias(spark, data_dir, k=TOP_K):
    """The index over today's listed companies against the one over those listed at the time."""
    listed = page_sources.listing_dates(_t(spark, data_dir, "listing_pages"))
    quotes = parse_quotes(spark, data_dir).join(listed.select("ticker"), "ticker", "left_semi")
    history = bar_sources.load_price_history(_t(spark, data_dir, "daily_bars"), quotes, HISTORY_START, HISTORY_END)
    return comparisons.look_ahead_bias(market.build_market_data(history, quotes), listed, HISTORY_START, INDEX_END, k)


def index_revision_impact(spark, data_dir, k=TOP_K):
    """How far later bar deliveries moved the level and members that the first ones gave."""
    bars, quotes = _t(spark, data_dir, "daily_bars"), parse_quotes(spark, data_dir)
    panels = [
        market.build_market_data(bar_sources.load_price_history(bars, quotes, HISTORY_START, HISTORY_END, first), quotes)
        for first in (True, False)
    ]
    return comparisons.revision_impact(*panels, HISTORY_START, INDEX_END, k)


def backtest_rebalanced_portfolio(spark, data_dir, k=TOP_K):
    """Value, holdings and turnover of an equal-weight portfolio of the top k, rebalanced monthly."""
    return portfolio.rebalanced_portfolio(_t(spark, data_dir, "stored_market_data"), k)


def tracking_basket(spark, data_dir, k=TOP_K, rounds=20):
    """A small basket of members that follows the index most closely, in the order of choice."""
    path = f"{new_run_folder(spark, 'tracking_basket')}/excess_returns"
    portfolio.excess_returns(_t(spark, data_dir, "stored_market_data"), k).write.parquet(path)
    return portfolio.tracking_basket(spark.read.parquet(path), rounds)


def buffered_index(spark, data_dir, k=TOP_K, band=10):
    """The index with a buffer around the cut, and how many member changes the plain top k has."""
    return buffer.buffered_index(_t(spark, data_dir, "stored_market_data"), k, band)


def membership_forecast(spark, data_dir, learn_until=dt.date(2024, 3, 31), k=TOP_K, ahead=20):
    """Each company's chance of being in the index 20 trading days later, learned from earlier history."""
    return forecast.membership_forecast(_t(spark, data_dir, "stored_market_data"), learn_until, k, ahead)


def explain_membership_changes(spark, data_dir, k=TOP_K):
    """Every entry to and exit from the index with its reason."""
    return explanations.explain_changes(_t(spark, data_dir, "stored_market_data"), k)


def sector_attribution(spark, data_dir, k=TOP_K):
    """What each sector added to the equal-weighted index's return over the market's, by month."""
    return explanations.sector_attribution(_t(spark, data_dir, "stored_market_data"), parse_quotes(spark, data_dir), k)


def price_effect_of_changes(spark, data_dir):
    """How prices move against the market before and after companies join or leave the index."""
    return explanations.price_effect(_t(spark, data_dir, "stored_composition"), _t(spark, data_dir, "stored_market_data"))


# ---- membership -----------------------------------------------------------------------------

def members_by_date(spark, data_dir):
    return membership.members_by_date(_t(spark, data_dir, "stored_composition"))


def track_composition_changes(spark, data_dir):
    return membership.composition_changes(_t(spark, data_dir, "stored_composition"))


def membership_spells(spark, data_dir):
    return membership.membership_spells(_t(spark, data_dir, "stored_composition"))


def ticker_presence(spark, data_dir):
    return membership.ticker_presence(_t(spark, data_dir, "stored_composition"))


def always_present(spark, data_dir):
    return membership.always_present(_t(spark, data_dir, "stored_composition"))


def stable_members(spark, data_dir, limit=5):
    return membership.stable_members(_t(spark, data_dir, "stored_composition"), limit)


def sector_composition(spark, data_dir):
    return membership.sector_composition(_t(spark, data_dir, "stored_composition"), parse_quotes(spark, data_dir))


def rank_changes(spark, data_dir):
    return ranking.rank_changes(_t(spark, data_dir, "stored_market_data"))


def boundary_watch(spark, data_dir, k=TOP_K, band=10):
    return ranking.boundary_watch(_t(spark, data_dir, "stored_market_data"), k, band)


def member_contributions(spark, data_dir, start=HISTORY_START, end=INDEX_END, k=TOP_K):
    """Each member's term of the day's level change, from the top k of the stored panel."""
    return attribution.member_contributions(_t(spark, data_dir, "stored_market_data"), start, end, k)


def sector_weights(spark, data_dir, start=HISTORY_START, end=INDEX_END, k=TOP_K):
    """Each sector's member count and share of the level, from the stored panel and the latest quotes."""
    return attribution.sector_weights(_t(spark, data_dir, "stored_market_data"), parse_quotes(spark, data_dir), start, end, k)


def return_averaged_index(spark, data_dir, start=HISTORY_START, end=INDEX_END, k=TOP_K):
    """A base-100 index chaining the mean one-day return of each day's top-k members."""
    return attribution.return_averaged_index(_t(spark, data_dir, "stored_market_data"), start, end, k)


# ---- summary figures --------------------------------------------------------------------------

def trading_days(spark, data_dir):
    return metrics.trading_days(_t(spark, data_dir, "stored_index_values"))


def change_days(spark, data_dir):
    return metrics.change_days(_t(spark, data_dir, "stored_changes"))


def total_return(spark, data_dir):
    return metrics.total_return(_t(spark, data_dir, "stored_index_values"))


def mean_daily_return(spark, data_dir):
    return metrics.mean_daily_return(_t(spark, data_dir, "stored_index_values"))


def index_volatility(spark, data_dir):
    return metrics.index_volatility(_t(spark, data_dir, "stored_index_values"))


def best_day(spark, data_dir):
    return metrics.extreme_day(_t(spark, data_dir, "stored_index_values"), best=True)


def worst_day(spark, data_dir):
    return metrics.extreme_day(_t(spark, data_dir, "stored_index_values"), best=False)


def removal_counts(spark, data_dir):
    return metrics.removal_counts(_t(spark, data_dir, "stored_changes"))


def most_removed(spark, data_dir, limit=3):
    return metrics.most_removed(_t(spark, data_dir, "stored_changes"), limit)


def mean_daily_turnover(spark, data_dir):
    return metrics.mean_daily_turnover(_t(spark, data_dir, "stored_changes"))


def _report_inputs(spark, data_dir):
    return (
        _t(spark, data_dir, "stored_index_values"),
        _t(spark, data_dir, "stored_composition"),
        _t(spark, data_dir, "stored_changes"),
    )


def summary_metrics(spark, data_dir):
    return metrics.summary_metrics(*_report_inputs(spark, data_dir))


def summary_report(spark, data_dir):
    return report.summary_report(*_report_inputs(spark, data_dir))


def export_report(spark, data_dir):
    return report.export_report(spark, *_report_inputs(spark, data_dir), new_run_folder(spark, "export_report"))


def report_column_widths(spark, data_dir):
    datasets = report.report_datasets(*_report_inputs(spark, data_dir))
    datasets.pop("summary_metrics")
    return report.column_widths(datasets)


def query_tables(spark, data_dir, statement="SELECT * FROM index_values ORDER BY date"):
    tables = {name: _t(spark, data_dir, source) for name, source in STORED_INPUTS.items()}
    tables.update({source: df for source, df in zip(STORED_INPUTS.values(), tables.values())})
    return run_sql(spark, tables, statement)


# ---- index analytics ----------------------------------------------------------------------------

def index_drawdown(spark, data_dir):
    return analytics.index_drawdown(_t(spark, data_dir, "stored_index_values"))


def rolling_volatility(spark, data_dir, window=20):
    return analytics.rolling_volatility(_t(spark, data_dir, "stored_index_values"), window)


def monthly_index_returns(spark, data_dir):
    return analytics.monthly_index_returns(_t(spark, data_dir, "stored_index_values"))


def turnover_by_month(spark, data_dir):
    return analytics.turnover_by_month(_t(spark, data_dir, "stored_changes"))


def approx_return_quantiles(spark, data_dir):
    return trades.return_quantiles(_t(spark, data_dir, "stored_market_data"))


# ---- audits -----------------------------------------------------------------------------------

def validate_stored_keys(spark, data_dir):
    tables = {source: (_t(spark, data_dir, source), STORED_KEYS[name]) for name, source in STORED_INPUTS.items()}
    return audits.validate_keys(tables)


def stale_members_audit(spark, data_dir, k=TOP_K):
    return audits.stale_members_audit(
        _t(spark, data_dir, "stored_composition"), _t(spark, data_dir, "stored_market_data"), k
    )


def erased_returns_audit(spark, data_dir):
    return audits.erased_returns_audit(_t(spark, data_dir, "stored_index_values"))


def changes_consistency_audit(spark, data_dir):
    return audits.changes_consistency_audit(_t(spark, data_dir, "stored_changes"), _t(spark, data_dir, "stored_composition"))


def market_data_reconciliation(spark, data_dir):
    return audits.market_data_reconciliation(_t(spark, data_dir, "stored_market_data"), build_market_data(spark, data_dir))


def missing_close_days(spark, data_dir):
    return audits.missing_close_days(load_price_history(spark, data_dir), _t(spark, data_dir, "daily_bars"))


# ---- trade prints -------------------------------------------------------------------------------

def daily_close_from_prints(spark, data_dir):
    return trades.daily_close_from_prints(_t(spark, data_dir, "trade_prints"))


def daily_ohlcv_from_prints(spark, data_dir):
    return trades.daily_ohlcv_from_prints(_t(spark, data_dir, "trade_prints"))


def approx_trade_size_quantiles(spark, data_dir):
    return trades.trade_size_quantiles(_t(spark, data_dir, "trade_prints"))


def approx_distinct_tickers_per_day(spark, data_dir):
    return trades.distinct_tickers_per_day(_t(spark, data_dir, "trade_prints"))


def heavy_hitter_tickers(spark, data_dir, threshold=0.01):
    return trades.heavy_hitter_tickers(_t(spark, data_dir, "trade_prints"), threshold)


def ingest_trade_prints(spark, data_dir, root: str | None = None):
    """Add new prints to the print table under root (or a new one), partitioned by trade date.

    A rerun with the same root over the same input adds no rows.
    """
    target = f"{root or new_run_folder(spark, 'ingest_trade_prints')}/trade_prints"
    return print_sources.ingest_prints(spark, _t(spark, data_dir, "trade_prints"), target)


def quarantine_bad_prints(spark, data_dir):
    store = TableStore(spark, new_run_folder(spark, "quarantine_bad_prints"), {})
    flagged = print_sources.quarantine_bad_prints(_t(spark, data_dir, "trade_prints"))
    return store.write("quarantined_prints", flagged)


# ---- merges and refresh runs ---------------------------------------------------------------------

def upsert_stocks(spark, data_dir, k=TOP_K):
    store = _seeded_store(spark, data_dir, "upsert_stocks", ["stocks"])
    return refresh.merge(store, "stocks", snapshot_top_k_stocks(spark, data_dir, k))


def _merged_panel(spark, data_dir, store, as_of):
    quotes = refresh.quotes_before(_t(spark, data_dir, "quote_info"), as_of)
    fresh = refresh.fresh_market_data(_t(spark, data_dir, "daily_bars"), quotes, as_of)
    return refresh.merge_panel(store, fresh, refresh.run_start(as_of), as_of)


def upsert_market_data(spark, data_dir, as_of=RUN_DATE):
    store = _seeded_store(spark, data_dir, "upsert_market_data", ["market_data"])
    return _merged_panel(spark, data_dir, store, as_of)


def upsert_index_values(spark, data_dir, as_of=RUN_DATE, k=TOP_K):
    store = _seeded_store(spark, data_dir, "upsert_index_values", ["market_data", "index_values"])
    panel = _merged_panel(spark, data_dir, store, as_of)
    updates = index.index_values(panel, refresh.run_start(as_of), as_of, k)
    return refresh.merge(store, "index_values", updates)


def upsert_daily_composition(spark, data_dir, as_of=RUN_DATE, k=TOP_K):
    store = _seeded_store(spark, data_dir, "upsert_daily_composition", ["market_data", "daily_composition"])
    panel = _merged_panel(spark, data_dir, store, as_of)
    return refresh.merge(store, "daily_composition", membership.daily_composition(panel, k))


def upsert_composition_changes(spark, data_dir, as_of=RUN_DATE, k=TOP_K):
    store = _seeded_store(
        spark, data_dir, "upsert_composition_changes", ["market_data", "daily_composition", "composition_changes"]
    )
    panel = _merged_panel(spark, data_dir, store, as_of)
    comp = refresh.merge(store, "daily_composition", membership.daily_composition(panel, k))
    return refresh.merge(store, "composition_changes", membership.composition_changes(comp))


def rolling_refresh(spark, data_dir, as_of=RUN_DATE, k=TOP_K, store: TableStore | None = None):
    """One daily run; given the store of earlier runs, it continues them."""
    store = store or _seeded_store(spark, data_dir, "rolling_refresh")
    return refresh.rolling_refresh(store, _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), as_of, k)


def rebuild_refresh(spark, data_dir, as_of=RUN_DATE, k=TOP_K):
    store = _seeded_store(spark, data_dir, "rebuild_refresh", ["stocks", "market_data"])
    return refresh.rolling_refresh(
        store, _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), as_of, k, mode="rebuild"
    )


def catch_up_refresh(spark, data_dir, through=INDEX_END, k=TOP_K, store: TableStore | None = None):
    """Run every missed daily refresh after the last stored index date, up to `through`."""
    store = store or _seeded_store(spark, data_dir, "catch_up_refresh")
    last_stored = store.read_committed("index_values").agg(F.max("date")).first()[0]
    return refresh.replay_batch(
        store, _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), last_stored, through, k
    )


def backfill_daily_runs(spark, data_dir, start=dt.date(2024, 7, 2), through=INDEX_END, k=TOP_K,
                        store: TableStore | None = None):
    """Replay the daily refresh for every weekday bar date from `start` through `through` into empty tables."""
    store = store or TableStore(spark, new_run_folder(spark, "backfill_daily_runs"))
    return refresh.replay_batch(
        store,
        _t(spark, data_dir, "quote_info"),
        _t(spark, data_dir, "daily_bars"),
        start - dt.timedelta(days=1),
        through,
        k,
    )


def daily_ingest(spark, data_dir, as_of=RUN_DATE, k=TOP_K):
    store = _seeded_store(spark, data_dir, "daily_ingest", ["stocks", "market_data"])
    return refresh.daily_ingest(
        store,
        _t(spark, data_dir, "listing_pages"),
        _t(spark, data_dir, "quote_info"),
        _t(spark, data_dir, "daily_bars"),
        as_of,
        k,
    )


def full_refresh_run(spark, data_dir, as_of=dt.date(2025, 1, 2), k=TOP_K):
    root = new_run_folder(spark, "full_refresh_run")
    store = TableStore(spark, f"{root}/tables")
    tables = refresh.full_refresh_run(store, _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), as_of, k)
    iv, comp, changes = tables["index_values"], tables["daily_composition"], tables["composition_changes"]
    report.export_report(spark, iv, comp, changes, f"{root}/report")
    return report.summary_report(iv, comp, changes)


def full_run_from_pages(spark, data_dir, as_of=dt.date(2025, 1, 2), k=TOP_K):
    """The whole job into empty tables for the companies on the listing pages; returns the daily composition."""
    root = new_run_folder(spark, "full_run_from_pages")
    tables = refresh.full_refresh_run(
        TableStore(spark, f"{root}/tables"), _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), as_of, k,
        pages=_t(spark, data_dir, "listing_pages"))
    report.export_report(spark, tables["index_values"], tables["daily_composition"], tables["composition_changes"], f"{root}/report")
    return tables["daily_composition"]


def listed_daily_run(spark, data_dir, store: TableStore, as_of, k=TOP_K):
    """One daily run from listing pages to report on a lasting store; a run the store already has is not repeated.

    The report is written before the run's tables are published. After a stop
    in between, the next call does the run again, report included.
    """

    def export(merged: TableStore) -> None:
        tables = [merged.read(n) for n in ("index_values", "daily_composition", "composition_changes")]
        report.export_report(spark, *tables, f"{new_run_folder(spark, 'daily_report')}/{as_of}")

    if not (store.last_completed_run() and store.last_completed_run() >= as_of):
        refresh.rolling_refresh(store, _t(spark, data_dir, "quote_info"), _t(spark, data_dir, "daily_bars"), as_of, k,
                                pages=_t(spark, data_dir, "listing_pages"), report=export)
    return store.read_committed("index_values")


def daily_job(spark, data_dir, run_dates=(dt.date(2024, 11, 15), dt.date(2024, 11, 18)), k=TOP_K):
    """Daily runs that build on each other in one store; returns the index values after the last."""
    store = _seeded_store(spark, data_dir, "daily_job")
    for as_of in run_dates:
        result = listed_daily_run(spark, data_dir, store, as_of, k)
    return result


# ---- streams --------------------------------------------------------------------------------------

def streaming_daily_close(spark, data_dir, root: str | None = None):
    """Stream trade_prints into daily closes until the feed is drained; return the closes table."""
    from rankdex.streaming import closes

    root = root or new_run_folder(spark, "streaming_daily_close")
    state = closes.CloseState(spark, f"{root}/closes")
    query = closes.start_daily_close(stream_table(spark, data_dir, "trade_prints"), state, f"{root}/checkpoint")
    query.awaitTermination()
    return closes.daily_closes(state)


def streaming_bar_ingest(spark, data_dir, root: str | None = None):
    """Stream daily_bars deliveries into the current-bars table; return it."""
    from rankdex.streaming import bars

    root = root or new_run_folder(spark, "streaming_bar_ingest")
    state = bars.BarState(spark, f"{root}/current")
    query = bars.start_bar_ingest(stream_table(spark, data_dir, "daily_bars"), state, f"{root}/checkpoint")
    query.awaitTermination()
    return bars.current_bars(state)


def streaming_index_refresh(spark, data_dir, k=TOP_K, root: str | None = None):
    """Stream daily_bars deliveries and keep the index series of the full history current; return it."""
    from rankdex.streaming import index as stream_index

    root = root or new_run_folder(spark, "streaming_index_refresh")
    store = stream_index.index_store(spark, f"{root}/tables")
    query = stream_index.start_index_refresh(
        stream_table(spark, data_dir, "daily_bars"),
        parse_quotes(spark, data_dir),
        store,
        f"{root}/checkpoint",
        HISTORY_START,
        HISTORY_END,
        INDEX_END,
        k,
    )
    query.awaitTermination()
    return store.read_committed(stream_index.INDEX_TABLE)
