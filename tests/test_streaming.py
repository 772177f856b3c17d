"""Streams read in several deliveries, stopped and restarted, end equal to their batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rankdex import jobs
from rankdex.streaming import bars as stream_bars
from rankdex.streaming import closes as stream_closes
from rankdex.streaming import index as stream_index
from tests.support import compare_rows, scale_dir


def _land(table, order_col, parts, folder):
    """Write a table as several delivery files in arrival order."""
    t = pq.read_table(table).sort_by(order_col)
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        chunk = t.slice(cuts[i], cuts[i + 1] - cuts[i])
        if i > 0:
            # The previous file's last rows are delivered again (a resend) with this one.
            chunk = pa.concat_tables([t.slice(cuts[i] - 3, 3), chunk])
        path = os.path.join(folder, f"delivery-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stream(spark, folder, schema_table, max_files):
    schema = spark.read.parquet(schema_table).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def _split_delivery(src_table, order_col, parts):
    """Landing folders: the first half of the deliveries now, the rest after a restart."""
    staged = tempfile.mkdtemp(prefix="deliveries-")
    paths = _land(src_table, order_col, parts, staged)
    landing = tempfile.mkdtemp(prefix="landing-")
    return paths, landing


def _move_in(paths, landing):
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def test_daily_close_stream_restart_matches_batch(spark):
    data = scale_dir("odd")
    src = os.path.join(data, "trade_prints.parquet")
    paths, landing = _split_delivery(src, "received_at", 6)
    root = tempfile.mkdtemp(prefix="closes-")
    state = stream_closes.CloseState(spark, f"{root}/closes")
    _move_in(paths[:3], landing)
    stream_closes.start_daily_close(_stream(spark, landing, src, 1), state, f"{root}/ckpt").awaitTermination()
    assert state.last_batch() >= 2
    _move_in(paths[3:], landing)
    stream_closes.start_daily_close(_stream(spark, landing, src, 2), state, f"{root}/ckpt").awaitTermination()
    got = [tuple(r) for r in stream_closes.daily_closes(state).collect()]
    want = [tuple(r) for r in jobs.daily_close_from_prints(spark, data).collect()]
    assert not compare_rows(got, want)


def test_bar_ingest_stream_restart_matches_dedupe(spark):
    data = scale_dir("odd")
    src = os.path.join(data, "daily_bars.parquet")
    paths, landing = _split_delivery(src, "fetched_at", 5)
    root = tempfile.mkdtemp(prefix="bars-")
    state = stream_bars.BarState(spark, f"{root}/current")
    _move_in(paths[:2], landing)
    stream_bars.start_bar_ingest(_stream(spark, landing, src, 1), state, f"{root}/ckpt").awaitTermination()
    _move_in(paths[2:], landing)
    stream_bars.start_bar_ingest(_stream(spark, landing, src, 1), state, f"{root}/ckpt").awaitTermination()
    # A batch replayed after a failure leaves the table as it is.
    state.apply(spark.read.parquet(paths[-1]), 99)
    got = [tuple(r) for r in stream_bars.current_bars(state).collect()]
    want = [tuple(r) for r in jobs.dedupe_bar_deliveries(spark, data).collect()]
    assert not compare_rows(got, want)


def test_index_refresh_stream_matches_batch(spark):
    data = scale_dir("sf0.001")
    src = os.path.join(data, "daily_bars.parquet")
    paths, landing = _split_delivery(src, "fetched_at", 3)
    root = tempfile.mkdtemp(prefix="index-")
    store = stream_index.index_store(spark, f"{root}/tables")
    quotes = jobs.parse_quotes(spark, data)
    args = (dt.date(2023, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 12, 31))
    _move_in(paths[:1], landing)
    stream_index.start_index_refresh(_stream(spark, landing, src, 1), quotes, store, f"{root}/ckpt", *args).awaitTermination()
    _move_in(paths[1:], landing)
    stream_index.start_index_refresh(_stream(spark, landing, src, 1), quotes, store, f"{root}/ckpt", *args).awaitTermination()
    got = [tuple(r) for r in store.read_committed(stream_index.INDEX_TABLE).collect()]
    want = [tuple(r) for r in jobs.index_from_raw_inputs(spark, data).collect()]
    assert not compare_rows(got, want)


def _backlog(data, name, order_col, folder):
    """A copy of a table in four files. A batch rewrites the months it touches, so files must not each be a batch."""
    (folder / f"{name}.parquet").mkdir()
    _land(os.path.join(data, f"{name}.parquet"), order_col, 4, folder / f"{name}.parquet")


def test_small_files_of_prints_are_one_batch(spark, tmp_path):
    data = scale_dir("sf0.001")
    _backlog(data, "trade_prints", "received_at", tmp_path)
    closes = jobs.streaming_daily_close(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert stream_closes.CloseState(spark, f"{tmp_path}/run/closes").last_batch() == 0
    assert not compare_rows([tuple(r) for r in closes.collect()], [tuple(r) for r in jobs.daily_close_from_prints(spark, data).collect()])


def test_small_files_of_bars_are_one_batch(spark, tmp_path):
    data = scale_dir("sf0.001")
    _backlog(data, "daily_bars", "fetched_at", tmp_path)
    bars = jobs.streaming_bar_ingest(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert stream_bars.BarState(spark, f"{tmp_path}/run/current").table.last_batch() == 0
    assert not compare_rows([tuple(r) for r in bars.collect()], [tuple(r) for r in jobs.dedupe_bar_deliveries(spark, data).collect()])


def test_small_files_of_bars_refresh_the_index_once(spark, tmp_path):
    data = scale_dir("sf0.001")
    _backlog(data, "daily_bars", "fetched_at", tmp_path)
    os.symlink(os.path.join(data, "quote_info.parquet"), tmp_path / "quote_info.parquet")
    index = jobs.streaming_index_refresh(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert stream_index.index_store(spark, f"{tmp_path}/run/tables").latest_version(stream_index.INDEX_TABLE) == 1
    assert not compare_rows([tuple(r) for r in index.collect()], [tuple(r) for r in jobs.index_from_raw_inputs(spark, data).collect()])


def _count_as(path, size):
    """Moves a Parquet file's footer away from its rows, so that the file has a size; the hole between takes no disk."""
    with open(path, "r+b") as f:
        data = f.read()
        footer = 8 + int.from_bytes(data[-8:-4], "little")
        f.truncate(len(data) - footer)
        f.seek(size - footer)
        f.write(data[-footer:])


def _large_backlog(data, folder):
    """Bar deliveries in four files of 0.7 GB each, nearly all of it holes made up for the test."""
    _backlog(data, "daily_bars", "fetched_at", folder)
    for path in (folder / "daily_bars.parquet").iterdir():
        _count_as(path, 700_000_000)


def test_a_large_backlog_refreshes_the_index_once(spark, tmp_path):
    """Every refresh recomputes the whole series, so their number must not grow with the backlog."""
    data = scale_dir("sf0.001")
    _large_backlog(data, tmp_path)
    os.symlink(os.path.join(data, "quote_info.parquet"), tmp_path / "quote_info.parquet")
    index = jobs.streaming_index_refresh(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert stream_index.index_store(spark, f"{tmp_path}/run/tables").latest_version(stream_index.INDEX_TABLE) == 1
    assert not compare_rows([tuple(r) for r in index.collect()], [tuple(r) for r in jobs.index_from_raw_inputs(spark, data).collect()])


def test_a_large_backlog_of_bars_is_one_batch(spark, tmp_path):
    """Every batch writes the months it touches anew, so their number must not grow with the backlog."""
    data = scale_dir("sf0.001")
    _large_backlog(data, tmp_path)
    bars = jobs.streaming_bar_ingest(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert stream_bars.BarState(spark, f"{tmp_path}/run/current").table.last_batch() == 0
    assert not compare_rows([tuple(r) for r in bars.collect()], [tuple(r) for r in jobs.dedupe_bar_deliveries(spark, data).collect()])


def test_replayed_batch_is_not_applied_twice(spark):
    data = scale_dir("sf0.001")
    prints = spark.read.parquet(os.path.join(data, "trade_prints.parquet"))
    eligible = prints.where(stream_closes.eligible(prints)).distinct()
    early = eligible.where("received_at < timestamp'2024-01-01 00:00:00'")
    late = eligible.where("received_at >= timestamp'2024-01-01 00:00:00'")
    state = stream_closes.CloseState(spark, tempfile.mkdtemp(prefix="replay-"))
    state.apply(early, 0)
    # The second batch is applied, then replayed as after a failure before its batch was marked done.
    state.apply(late, 1)
    state.apply(late, 1)
    got = [tuple(r) for r in stream_closes.daily_closes(state).collect()]
    want = [tuple(r) for r in jobs.daily_close_from_prints(spark, data).collect()]
    assert not compare_rows(got, want)


def test_daily_closes_do_not_depend_on_file_order(spark):
    data = scale_dir("sf0.001")
    src = os.path.join(data, "trade_prints.parquet")
    paths, landing = _split_delivery(src, "received_at", 4)
    for i, path in enumerate(reversed(paths)):
        os.link(path, os.path.join(landing, f"{i}.parquet"))
        os.utime(path, (1_600_000_000 + i * 100,) * 2)
    root = tempfile.mkdtemp(prefix="reversed-")
    state = stream_closes.CloseState(spark, f"{root}/closes")
    stream_closes.start_daily_close(_stream(spark, landing, src, 1), state, f"{root}/ckpt").awaitTermination()
    got = [tuple(r) for r in stream_closes.daily_closes(state).collect()]
    assert not compare_rows(got, [tuple(r) for r in jobs.daily_close_from_prints(spark, data).collect()])


def test_a_batch_stopped_between_its_two_tables_is_completed(spark):
    data = scale_dir("sf0.001")
    prints = spark.read.parquet(os.path.join(data, "trade_prints.parquet"))
    state = stream_closes.CloseState(spark, tempfile.mkdtemp(prefix="stopped-"))
    state.apply(prints.where("print_id % 2 = 0"), 0)
    write = state.closes.write

    def stop(*_):
        raise KeyboardInterrupt

    state.closes.write = stop
    try:
        state.apply(prints.where("print_id % 2 = 1"), 1)
    except KeyboardInterrupt:
        pass
    assert state.prints.last_batch() == 1 and state.last_batch() == 0
    state.closes.write = write
    state.apply(prints.where("print_id % 2 = 1"), 1)
    got = [tuple(r) for r in stream_closes.daily_closes(state).collect()]
    assert not compare_rows(got, [tuple(r) for r in jobs.daily_close_from_prints(spark, data).collect()])
