"""Keyed merge of updates into a stored table.

The result keeps every target row whose key has no update and adds every
update row, which replaces the whole stored row (NULLs included). Nothing is
deleted. Written as an anti-join plus a union, it is a pure DataFrame
function; the caller decides where the result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    cols = target.columns
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))
