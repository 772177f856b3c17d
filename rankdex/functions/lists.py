"""Ticker lists stored as sorted comma-joined text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tickers(tickers: Column, sep: str = ",") -> Column:
    """Sort in code-point order and join; an empty or NULL array gives ''."""
    return F.coalesce(F.array_join(F.array_sort(tickers), sep), F.lit(""))


def split_tickers(text: Column) -> Column:
    """Split stored text into tickers; NULL and '' give an empty array, empty pieces are dropped."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ","), "")


def piece_count(text: Column) -> Column:
    """Number of comma-separated pieces: 0 for NULL or '', else commas + 1."""
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(
        F.length(text) - F.length(F.regexp_replace(text, ",", "")) + 1
    ).cast("long")
