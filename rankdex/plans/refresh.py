"""Daily refresh pipelines over a TableStore.

A run for date as_of estimates market data for the trailing window
[as_of - 30 days, as_of) from quotes fetched before as_of and the current
bars, then merges every derived table into stored history:

    stocks -> market_data -> index_values -> daily_composition -> composition_changes

Each step reads the version the previous step wrote. In ``upsert`` mode the
derived tables are merged, which keeps the side effects of repeated runs:
the first date of each window gets a NULL return over the stored one,
cumulative returns are rebased per run, and former members are never
removed. ``rebuild`` mode recomputes the three derived tables from the whole
merged panel instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.operators.index import index_values
from rankdex.operators.market import build_market_data, snapshot_top_k
from rankdex.operators.membership import composition_changes, daily_composition
from rankdex.operators.splits import restate, split_factors
from rankdex.operators.upsert import upsert
from rankdex.plans.replay import replay
from rankdex.plans.store import TableStore
from rankdex.schemas import STORED_KEYS
from rankdex.sources.bars import load_price_history
from rankdex.sources.pages import current_universe
from rankdex.sources.quotes import parse_quotes

WINDOW_DAYS = 30


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def run_start(as_of: dt.date, window_days: int = WINDOW_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=window_days)


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def quotes_before(quote_info: DataFrame, as_of: dt.date, universe: DataFrame | None = None) -> DataFrame:
    """Snapshot quotes from lookups fetched before midnight UTC of as_of, optionally limited to a universe."""
    quotes = parse_quotes(quote_info, midnight(as_of))
    if universe is not None:
        quotes = quotes.join(universe.select("ticker"), "ticker", "left_semi")
    return quotes


def listed_before(pages: DataFrame | None, as_of: dt.date) -> DataFrame | None:
    """The universe of the latest listing pages fetched before midnight UTC of as_of; None without pages."""
    return None if pages is None else current_universe(pages.where(F.col("fetched_at") < F.lit(midnight(as_of))))


def fresh_market_data(daily_bars: DataFrame, quotes: DataFrame, as_of: dt.date, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Panel rows for as_of - window_days <= date < as_of."""
    return build_market_data(load_price_history(daily_bars, quotes, run_start(as_of, window_days), as_of), quotes)


def merge(store: TableStore, name: str, updates: DataFrame) -> DataFrame:
    """Upsert updates into the published version of a stored table and write the result as its next version."""
    return store.write(name, upsert(store.read_committed(name), updates, STORED_KEYS[name]))


def month_span(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """The whole months that hold both days: first day, and day after the last."""
    return first.replace(day=1), (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def merge_panel(store: TableStore, updates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Upsert panel rows dated first to last into the published market data, rewriting only the months between."""
    low, high = month_span(first, last)
    stored = store.read_committed("market_data").where((F.col("date") >= F.lit(low)) & (F.col("date") < F.lit(high)))
    return store.write_dates("market_data", upsert(stored, updates, STORED_KEYS["market_data"]), low, high)


def ingest(store: TableStore, quotes: DataFrame, daily_bars: DataFrame, as_of, k: int = 100,
           window_days: int = WINDOW_DAYS) -> DataFrame:
    """Merge the top-k stocks and the trailing-window panel; returns the merged market data."""
    as_of = as_date(as_of)
    merge(store, "stocks", snapshot_top_k(quotes, k))
    fresh = fresh_market_data(daily_bars, quotes, as_of, window_days)
    return merge_panel(store, fresh, run_start(as_of, window_days), as_of)


def derive_by_upsert(store: TableStore, panel: DataFrame, as_of, k: int = 100,
                     window_days: int = WINDOW_DAYS) -> DataFrame:
    """Merge index values of the window, the composition of every date and the recomputed changes."""
    as_of = as_date(as_of)
    iv = merge(store, "index_values", index_values(panel, run_start(as_of, window_days), as_of, k))
    comp = merge(store, "daily_composition", daily_composition(panel, k))
    merge(store, "composition_changes", composition_changes(comp))
    return iv


def derive_by_rebuild(store: TableStore, panel: DataFrame, as_of, k: int = 100) -> DataFrame:
    """Replace the three derived tables with values computed from the whole panel."""
    as_of = as_date(as_of)
    iv = store.write("index_values", index_values(panel, None, as_of, k))
    comp = store.write("daily_composition", daily_composition(panel, k))
    store.write("composition_changes", composition_changes(comp))
    return iv


def rolling_refresh(store: TableStore, quote_info: DataFrame, daily_bars: DataFrame, as_of, k: int = 100,
                    window_days: int = WINDOW_DAYS, mode: str = "upsert", pages: DataFrame | None = None,
                    report: Callable[[TableStore], object] | None = None) -> DataFrame:
    """One daily run, published by one commit; returns the resulting index_values table.

    With pages, only tickers on the listing pages fetched before as_of take
    part. A run that stopped before its commit changes nothing for the next.
    report gets the store with the run's new tables before they are published,
    so a run counts as done only once its report is written.
    """
    as_of = as_date(as_of)
    quotes = quotes_before(quote_info, as_of, listed_before(pages, as_of))
    panel = ingest(store, quotes, daily_bars, as_of, k, window_days)
    if mode == "rebuild":
        result = derive_by_rebuild(store, panel, as_of, k)
    else:
        result = derive_by_upsert(store, panel, as_of, k, window_days)
    if report is not None:
        report(store)
    store.record_runs([as_of])
    store.commit(as_of, tables=[*STORED_KEYS, "_runs"])
    return result


def split_aware_refresh(store: TableStore, quote_info: DataFrame, daily_bars: DataFrame, as_of, k: int = 100,
                        window_days: int = WINDOW_DAYS) -> DataFrame:
    """A daily run in rebuild mode that first restates the whole stored history of tickers whose shares were split.

    Fresh bars come on the scale after a split, stored prices on the one
    before. The tickers restated are written to the table restated_tickers.
    The whole panel is rewritten only if there are any, and then once, merged
    with the fresh rows. Returns the resulting index_values table.
    """
    as_of = as_date(as_of)
    quotes = quotes_before(quote_info, as_of)
    fresh = store.write("fresh_market_data", fresh_market_data(daily_bars, quotes, as_of, window_days))
    stored = store.read_committed("market_data")
    splits = store.write("restated_tickers", split_factors(stored, fresh))
    merge(store, "stocks", snapshot_top_k(quotes, k))
    if splits.isEmpty():
        panel = merge_panel(store, fresh, run_start(as_of, window_days), as_of)
    else:
        panel = store.write("market_data", upsert(restate(stored, splits), fresh, STORED_KEYS["market_data"]))
    result = derive_by_rebuild(store, panel, as_of, k)
    store.record_runs([as_of])
    store.commit(as_of, tables=[*STORED_KEYS, "_runs"])
    return result


def weekday_run_dates(daily_bars: DataFrame, after, through) -> list[dt.date]:
    """Weekday dates present in the bars with after < date <= through, ascending.

    The list is bounded by the calendar (one entry per trading day), not by
    the data, and drives one run per date.
    """
    dates = (
        daily_bars.select("date")
        .where(F.col("date") <= F.lit(as_date(through)))
        .where(~F.dayofweek("date").isin(1, 7))
        .distinct()
    )
    if after is not None:
        dates = dates.where(F.col("date") > F.lit(as_date(after)))
    return [r[0] for r in dates.orderBy("date").collect()]


def replay_runs(store: TableStore, quote_info: DataFrame, daily_bars: DataFrame, after, through, k: int = 100,
                window_days: int = WINDOW_DAYS) -> DataFrame:
    """Run every missed daily refresh one at a time, committing after each run.

    Runs resume after the last committed run date. This is the direct form
    of the replay; ``replay_batch`` computes the same end state in one plan.
    """
    last = store.last_completed_run()
    start_after = max(as_date(after), last) if (after is not None and last is not None) else (last or after)
    for run_date in weekday_run_dates(daily_bars, start_after, through):
        rolling_refresh(store, quote_info, daily_bars, run_date, k, window_days)
    return store.read("index_values")


def replay_batch(store: TableStore, quote_info: DataFrame, daily_bars: DataFrame, after, through, k: int = 100,
                 window_days: int = WINDOW_DAYS) -> DataFrame:
    """All missed daily refreshes as one set-based plan, published by a single commit.

    Starts from the tables of the latest commit and the run dates after the
    last committed run (or after `after`). The five tables are written as new
    versions and then published together with the last run date, so a stop
    at any point leaves the previous commit in force and a restart redoes the
    batch from it; a call with nothing left to run changes nothing.
    """
    last = store.last_completed_run()
    start_after = max(as_date(after), last) if (after is not None and last is not None) else (last or after)
    run_dates = weekday_run_dates(daily_bars, start_after, through)
    if not run_dates:
        return store.read_committed("index_values")
    stored = {name: store.read_committed(name) for name in STORED_KEYS}
    batch = f"_replay_{run_dates[0]:%Y%m%d}_{run_dates[-1]:%Y%m%d}"
    state = replay(
        stored, quote_info, daily_bars, run_dates, k, window_days,
        persist=lambda name, df: store.write(f"{batch}_{name}", df),
    )
    store.write("stocks", state["stocks"])
    low, high = month_span(run_start(run_dates[0], window_days), run_dates[-1])
    merged = state["market_data"].where((F.col("date") >= F.lit(low)) & (F.col("date") < F.lit(high)))
    store.write_dates("market_data", merged, low, high)
    iv = store.write("index_values", state["index_values"])
    comp = store.write("daily_composition", state["daily_composition"])
    store.write("composition_changes", upsert(stored["composition_changes"], composition_changes(comp), ["date"]))
    store.record_runs(run_dates)
    store.commit(run_dates[-1], tables=[*STORED_KEYS, "_runs"])
    return iv


def daily_ingest(store: TableStore, pages: DataFrame, quote_info: DataFrame, daily_bars: DataFrame, as_of,
                 k: int = 100, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Universe from the latest list pages fetched before as_of, then quotes, stocks and panel."""
    as_of = as_date(as_of)
    quotes = quotes_before(quote_info, as_of, listed_before(pages, as_of))
    return ingest(store, quotes, daily_bars, as_of, k, window_days)


def full_refresh_run(store: TableStore, quote_info: DataFrame, daily_bars: DataFrame, as_of, k: int = 100,
                     window_days: int = WINDOW_DAYS, pages: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build all five tables from raw inputs into an empty store and return them.

    With pages, only tickers on the listing pages fetched before as_of take part.
    """
    as_of = as_date(as_of)
    quotes = quotes_before(quote_info, as_of, listed_before(pages, as_of))
    stocks = store.write("stocks", snapshot_top_k(quotes, k))
    panel = store.write("market_data", fresh_market_data(daily_bars, quotes, as_of, window_days))
    iv = store.write("index_values", index_values(panel, run_start(as_of, window_days), as_of, k))
    comp = store.write("daily_composition", daily_composition(panel, k))
    changes = store.write("composition_changes", composition_changes(comp))
    return {
        "stocks": stocks,
        "market_data": panel,
        "index_values": iv,
        "daily_composition": comp,
        "composition_changes": changes,
    }
