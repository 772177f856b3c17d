"""Exactly-once micro-batch merges into a TableStore.

Each micro-batch merges into the current table and writes a new version,
then publishes it with the batch id in one commit. A batch that Spark
replays after a failure (its id is at or below the committed id) is skipped,
so no delivery or print is counted twice; a batch stopped before its commit
is redone from the previous commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rankdex.plans.store import TableStore


def exactly_once(store: TableStore, tables: list[str], apply: Callable[[DataFrame, int], None]):
    """Wrap a foreachBatch function so each batch id is applied and published once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        done = store.last_batch()
        if done is not None and batch_id <= done:
            return
        apply(batch, batch_id)
        store.commit(tables=tables, batch_id=batch_id)

    return run


def run_stream(source: DataFrame, batch_fn, checkpoint: str, available_now: bool = True):
    """Start a foreachBatch query with its progress checkpoint; availableNow drains what is there and stops."""
    writer = source.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
