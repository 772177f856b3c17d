"""Many daily refresh runs as one set-based plan.

Replaying daily runs d1 < ... < dn one by one (each an upsert of stocks,
market data, index values, composition and changes) costs a handful of
Spark jobs per run. The same end state can be stated over all runs at once:

* Quotes per run: a ticker's lookup is its latest one fetched before the run
  date, so each lookup is active for a contiguous range of run numbers.
* Fresh panel per run: a bar dated t lies in the window of the runs d with
  t < d <= t + window, again a contiguous range of run numbers. Each bar is
  expanded to those runs (at most about 22 weekday runs), joined to the run's
  quote, and priced with that run's shares (snapshot cap / last close in the
  run's window).
* Stored market data: each (ticker, date) keeps the value of the latest run
  that priced it, else its earlier stored value.
* Panel state seen by run d on date t, for runs with t <= d <= t + window: the
  latest value priced by a run at or before d, else the earlier stored value
  (a forward fill over at most ~23 runs per (ticker, date)).
* Index values: run d recomputes dates d - window .. d from its panel state;
  each date keeps the row of the latest run that produced one.
* Composition: every run re-ranks every date of its panel state and only adds
  rows, so the final composition is the union of the top k of every distinct
  state a run saw. Changes are recomputed from that composition.

Every step is a join, an aggregate, or a window over a partition bounded by
the number of runs in one window; nothing iterates per run on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.functions.dates import utc_date
from rankdex.functions.numeric import exact_mean, round_half_even, round_half_up, safe_ratio, truncate
from rankdex.operators.ranking import cap_order
from rankdex.operators.upsert import upsert
from rankdex.schemas import STORED_KEYS
from rankdex.sources.quotes import quotes_from_lookups


def _runs_frame(spark, run_dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(run_dates)], "run_no int, run_date date")


def run_ranges(runs: DataFrame, first_day: dt.date, last_day: dt.date, window_days: int) -> DataFrame:
    """Per calendar day t in [first_day, last_day]: run-number ranges that see it.

    covering_from/covering_to: runs with t < run_date <= t + window (the runs
    whose market-data window contains t). index_from: first run with
    run_date >= t (runs whose index window [d - window, d] contains t start
    there and end at covering_to). One row per day, so the windows here are
    bounded by the calendar span.
    """
    spark = runs.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    marked = days.join(runs, days.day == runs.run_date, "left").select("day", "run_no")
    order = Window.orderBy("day")
    return marked.select(
        "day",
        F.first("run_no", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("covering_from"),
        F.last("run_no", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, window_days)).alias("covering_to"),
        F.first("run_no", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("index_from"),
    )


def quotes_per_run(quote_info: DataFrame, ranges: DataFrame, first_day: dt.date, n_runs: int) -> DataFrame:
    """(run_no, ticker, name, sector, market_cap): each run's snapshot quotes.

    A lookup fetched on UTC day f is visible to runs dated after f. Lookups
    visible from the same run collapse to the latest one first, so a ticker
    keeps at most one row per run before its (calendar-bounded) window.
    """
    lookups = quote_info.select(
        "ticker", "fetched_at", "http_status", "info",
        F.greatest(utc_date(F.col("fetched_at")), F.lit(first_day)).alias("_day"),
    )
    visible = lookups.join(ranges.select(F.col("day").alias("_day"), F.col("covering_from").alias("vis")), "_day").where(
        F.col("vis").isNotNull()
    )
    per_run = visible.groupBy("ticker", "vis").agg(F.max(F.struct("fetched_at", "http_status", "info")).alias("l"))
    nxt = F.lead("vis").over(Window.partitionBy("ticker").orderBy("vis"))
    spans = per_run.select(
        "ticker", "l.http_status", "l.info", "vis", F.coalesce(nxt - 1, F.lit(n_runs)).alias("_until")
    )
    # Parse once per lookup span (a failed lookup still ends the span before it), then expand to runs.
    kept = quotes_from_lookups(spans, keep=["vis", "_until"])
    return kept.select(
        F.explode(F.sequence("vis", "_until")).alias("run_no"), "ticker", "name", "sector", "market_cap"
    )


def fresh_per_run(daily_bars: DataFrame, quotes: DataFrame, ranges: DataFrame, first_day, last_day) -> DataFrame:
    """(run_no, ticker, date, price, market_cap): the panel rows each run prices."""
    window = daily_bars.select("ticker", "date", "close", "fetched_at").where(
        (F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(last_day))
    )
    quoted = window.join(quotes.select("ticker").distinct(), "ticker", "left_semi")
    current = quoted.groupBy("ticker", "date").agg(F.max_by("close", "fetched_at").alias("close")).where(
        F.col("close").isNotNull() & ~F.isnan("close")
    )
    covered = current.join(
        ranges.select(F.col("day").alias("date"), "covering_from", "covering_to"), "date"
    ).where(F.col("covering_from").isNotNull() & (F.col("covering_from") <= F.col("covering_to")))
    expanded = covered.select(
        "ticker", "date", "close", F.explode(F.sequence("covering_from", "covering_to")).alias("run_no")
    )
    priced = expanded.join(quotes.select("run_no", "ticker", "market_cap"), ["run_no", "ticker"])
    last = priced.groupBy("run_no", "ticker").agg(
        F.max_by("close", "date").alias("_last"), F.first("market_cap").alias("_cap")
    )
    shares = last.select(
        "run_no",
        "ticker",
        F.when(F.col("_last") == 0, F.lit(0.0))
        .otherwise(safe_ratio(F.col("_cap").cast("double"), F.col("_last")))
        .alias("shares"),
    )
    price = round_half_even(F.col("close"), 2)
    return priced.join(shares, ["run_no", "ticker"]).select(
        "run_no",
        "ticker",
        "date",
        price.alias("price"),
        truncate(price * F.col("shares")).alias("market_cap"),
    )


def _latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Values of the greatest run_no per key (a key appears once per run)."""
    return df.groupBy(*keys).agg(*[F.max_by(v, "run_no").alias(v) for v in values])


def panel_states(fresh: DataFrame, stored_panel: DataFrame, ranges: DataFrame) -> DataFrame:
    """(run_no, ticker, date, price, market_cap) as seen by each run d with date <= d <= date + window."""
    window_days = ranges.select(F.col("day").alias("date"), "index_from", "covering_to").where(
        F.col("index_from").isNotNull() & (F.col("index_from") <= F.col("covering_to"))
    )
    candidates = (
        fresh.select("ticker", "date")
        .unionByName(stored_panel.select("ticker", "date"))
        .distinct()
        .join(window_days, "date")
    )
    grid = candidates.select("ticker", "date", F.explode(F.sequence("index_from", "covering_to")).alias("run_no"))
    at_run = grid.join(
        fresh.select("run_no", "ticker", "date", F.struct("price", "market_cap").alias("_f")),
        ["run_no", "ticker", "date"],
        "left",
    )
    fill = Window.partitionBy("ticker", "date").orderBy("run_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = at_run.withColumn("_f", F.last("_f", ignorenulls=True).over(fill))
    stored = stored_panel.select("ticker", "date", F.struct("price", "market_cap").alias("_s"))
    state = filled.join(stored, ["ticker", "date"], "left").withColumn("_v", F.coalesce("_f", "_s"))
    return state.where(F.col("_v").isNotNull()).select(
        "run_no", "ticker", "date", F.col("_v.price").alias("price"), F.col("_v.market_cap").alias("market_cap")
    )


def _top_k(panel: DataFrame, partition: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*cap_order())
    return panel.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(k)).drop("_rank")


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def replay(
    stored: dict[str, DataFrame],
    quote_info: DataFrame,
    daily_bars: DataFrame,
    run_dates: list[dt.date],
    k: int = 100,
    window_days: int = 30,
    persist=_as_is,
) -> dict[str, DataFrame]:
    """End state of four tables after daily runs on run_dates (ascending), starting from `stored`.

    The change log follows from the final composition: every run recomputes
    changes over its whole composition and merges them by date, and the
    composition only grows, so the last run's recomputation covers every
    date an earlier run wrote (see ``refresh.replay_batch``).

    persist(name, df) stores an intermediate that several outputs share
    (per-run quotes, per-run fresh rows, per-run members) and returns it read
    back, so it is computed once and its lineage is cut.
    """
    if not run_dates:
        return dict(stored)
    spark = quote_info.sparkSession
    first_day = run_dates[0] - dt.timedelta(days=window_days)
    last_day = run_dates[-1]
    runs = _runs_frame(spark, run_dates)
    ranges = run_ranges(runs, first_day, last_day, window_days)

    quotes = persist("quotes", quotes_per_run(quote_info, ranges, first_day, len(run_dates)))
    top_stocks = _top_k(quotes, ["run_no"], k)
    stocks = upsert(stored["stocks"], _latest(top_stocks, ["ticker"], ["name", "sector"]), STORED_KEYS["stocks"])

    fresh = persist("fresh", fresh_per_run(daily_bars, quotes, ranges, first_day, last_day))
    latest_fresh = _latest(fresh, ["ticker", "date"], ["price", "market_cap"])
    market_data = upsert(stored["market_data"], latest_fresh, STORED_KEYS["market_data"])

    states = panel_states(fresh, stored["market_data"], ranges)
    members = persist("members", _top_k(states, ["run_no", "date"], k))

    levels = members.groupBy("run_no", "date").agg(exact_mean(F.col("price"), 2).alias("index_value"))
    per_run = Window.partitionBy("run_no").orderBy("date")
    iv, prev = F.col("index_value"), F.lag("index_value").over(per_run)
    first = F.first("index_value").over(per_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    series = levels.select(
        "run_no",
        "date",
        "index_value",
        round_half_up((safe_ratio(iv, prev) - 1) * 100, 2).alias("daily_return"),
        round_half_up(iv - prev, 2).alias("daily_change"),
        round_half_up((safe_ratio(iv, first) - 1) * 100, 2).alias("cumulative_return"),
    )
    measures = ["index_value", "daily_return", "daily_change", "cumulative_return"]
    index_values = upsert(stored["index_values"], _latest(series, ["date"], measures), STORED_KEYS["index_values"])

    # Runs that see the earlier stored panel on a date: all of them unless the first run's window covers it.
    first_run = F.lit(run_dates[0])
    sees_stored = (F.col("date") >= first_run) | (F.col("date") < F.date_sub(first_run, window_days))
    stored_top = _top_k(stored["market_data"].where(sees_stored), ["date"], k).select("date", "ticker")
    ranked_rows = members.select("date", "ticker").unionByName(stored_top).distinct()
    updates = ranked_rows.select("date", "ticker", F.lit(1.0 / k).alias("weight"))
    composition = upsert(stored["daily_composition"], updates, STORED_KEYS["daily_composition"])

    return {
        "stocks": stocks,
        "market_data": market_data,
        "index_values": index_values,
        "daily_composition": composition,
    }
