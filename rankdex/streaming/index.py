"""Keep the index series current as bar deliveries stream in.

Shares follow each ticker's latest close, so a late or revised bar can move
every earlier level of that ticker and the top k of any date. Each batch is
merged into the current bars (only the touched month partitions are
rewritten); the series is then recomputed from all current bars and the
quotes and published as a new version of the index table with the batch id,
so a replayed batch is skipped once published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankdex.operators.index import index_values
from rankdex.operators.market import build_market_data
from rankdex.plans.store import TableStore
from rankdex.schemas import INDEX_VALUES
from rankdex.sources.bars import load_price_history
from rankdex.streaming.bars import BarState
from rankdex.streaming.merge import exactly_once, run_stream

INDEX_TABLE = "index_values"


def index_store(spark, root: str) -> TableStore:
    return TableStore(spark, root, {INDEX_TABLE: INDEX_VALUES})


def index_from_bars(bars: DataFrame, quotes: DataFrame, start, end_excluded, index_end, k: int = 100) -> DataFrame:
    history = load_price_history(bars, quotes, start, end_excluded)
    return index_values(build_market_data(history, quotes), start, index_end, k)


def start_index_refresh(deliveries: DataFrame, quotes: DataFrame, store: TableStore, checkpoint: str,
                        start, end_excluded, index_end, k: int = 100, available_now: bool = True):
    """Stream bar deliveries, keeping the current bars and the recomputed index series."""
    bars = BarState(store.spark, f"{store.root}/current_bars")

    def apply(batch: DataFrame, batch_id: int) -> None:
        bars.apply(batch, batch_id)
        store.write(INDEX_TABLE, index_from_bars(bars.bars(), quotes, start, end_excluded, index_end, k))

    return run_stream(deliveries, exactly_once(store, [INDEX_TABLE], apply), checkpoint, available_now)
