"""Rounding and arithmetic helpers.

Two rounding modes are in play. Index levels and returns round half up
(``F.round``); prices and report figures round half to even (``F.bround``).
Both work on the shortest decimal form of a double, so 2.675 is a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to average prices and returns exactly.
EXACT_DECIMAL = "decimal(30,10)"


def round_half_up(c: Column, scale: int = 2) -> Column:
    return F.round(c, scale)


def round_half_even(c: Column, scale: int = 2) -> Column:
    return F.bround(c, scale)


def truncate(c: Column) -> Column:
    """A double truncated toward zero; it stays a double, so no value is too large."""
    return c - c % 1


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI division error)."""
    return F.try_divide(num, den)


def exact_mean(c: Column, scale: int = 2, half_even: bool = False) -> Column:
    """Mean computed in decimal arithmetic, rounded, returned as double.

    A floating sum depends on summation order, and a mean that lands on a
    half cent could then round either way; the decimal sum does not. Where a
    value is too large for the decimal type, doubles have no digits left that
    rounding could change, and the plain mean of all values is returned. NaN
    counts as missing.
    """
    value = F.when(~F.isnan(c), c)
    exact = value.try_cast(EXACT_DECIMAL)
    m = F.avg(exact)
    r = F.bround(m, scale) if half_even else F.round(m, scale)
    return F.when(F.count(value) > F.count(exact), F.avg(value)).otherwise(r.cast("double"))


def time_then_id_key(ts: Column, row_id: Column) -> Column:
    """One decimal ordering key for "latest ts, ties to the greatest id".

    max_by/min_by with a fixed-width ordering key plan as a HashAggregate,
    where a struct ordering would force a sort-based aggregate. The key is
    unix_micros(ts) * 10^20 + (id + 2^63), which orders exactly like
    (ts, id) for any long id.
    """
    shift = F.expr("CAST(100000000000000000000 AS DECIMAL(38,0))")
    offset = F.expr("CAST(9223372036854775808 AS DECIMAL(20,0))")
    return F.unix_micros(ts).cast("decimal(38,0)") * shift + (row_id.cast("decimal(20,0)") + offset)
