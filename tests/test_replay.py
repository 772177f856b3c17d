"""Replaying daily runs as one plan ends in the same tables as running them one by one."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rankdex import jobs
from rankdex.plans import refresh
from rankdex.plans.store import TableStore
from tests.support import compare_rows, scale_dir

TABLES = ["stocks", "market_data", "index_values", "daily_composition", "composition_changes"]


def _seeded(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for name, source in jobs.STORED_INPUTS.items():
        store.seed(name, spark.read.parquet(f"{data_dir}/{source}.parquet"))
    store.commit()
    return store


@pytest.mark.parametrize(
    "seeded,after,through,k",
    [
        (True, dt.date(2024, 10, 31), dt.date(2024, 11, 12), 5),
        (False, dt.date(2024, 7, 1), dt.date(2024, 7, 12), 3),
    ],
)
def test_batch_replay_equals_run_by_run(spark, seeded, after, through, k):
    data = scale_dir("odd")
    qi, bars = spark.read.parquet(f"{data}/quote_info.parquet"), spark.read.parquet(f"{data}/daily_bars.parquet")
    loop = _seeded(spark, data) if seeded else TableStore(spark, tempfile.mkdtemp(prefix="loop-"))
    batch = _seeded(spark, data) if seeded else TableStore(spark, tempfile.mkdtemp(prefix="batch-"))
    refresh.replay_runs(loop, qi, bars, after, through, k)
    refresh.replay_batch(batch, qi, bars, after, through, k)
    for name in TABLES:
        got = [tuple(r) for r in batch.read_committed(name).collect()]
        want = [tuple(r) for r in loop.read(name).collect()]
        assert not compare_rows(got, want), name
    assert batch.last_completed_run() == loop.last_completed_run()
    assert sorted(r[0] for r in batch.completed_runs().collect()) == sorted(r[0] for r in loop.completed_runs().collect())


def test_uncommitted_writes_are_ignored_and_rerun_changes_nothing(spark):
    data = scale_dir("odd")
    qi, bars = spark.read.parquet(f"{data}/quote_info.parquet"), spark.read.parquet(f"{data}/daily_bars.parquet")
    store = _seeded(spark, data)
    before = sorted(tuple(r) for r in store.read_committed("index_values").collect())
    # A batch that stopped after writing one table: the write is not published.
    store.write("index_values", store.read_committed("index_values").limit(3))
    assert sorted(tuple(r) for r in store.read_committed("index_values").collect()) == before
    through = dt.date(2024, 11, 8)
    first = refresh.replay_batch(store, qi, bars, dt.date(2024, 10, 31), through, 5)
    first_rows = sorted(tuple(r) for r in first.collect())
    again = refresh.replay_batch(store, qi, bars, dt.date(2024, 10, 31), through, 5)
    assert sorted(tuple(r) for r in again.collect()) == first_rows
    assert store.last_completed_run() == dt.date(2024, 11, 8)


def test_rolling_refresh_twice_leaves_same_tables(spark):
    data = scale_dir("odd")
    qi, bars = spark.read.parquet(f"{data}/quote_info.parquet"), spark.read.parquet(f"{data}/daily_bars.parquet")
    store = _seeded(spark, data)
    refresh.rolling_refresh(store, qi, bars, dt.date(2024, 11, 15))
    first = {name: sorted(map(tuple, store.read(name).collect()), key=repr) for name in TABLES}
    refresh.rolling_refresh(store, qi, bars, dt.date(2024, 11, 15))
    for name in TABLES:
        assert sorted(map(tuple, store.read(name).collect()), key=repr) == first[name], name
