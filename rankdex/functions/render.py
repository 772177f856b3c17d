"""Render numbers and dates as report text, never in exponent notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType


def _strip_zeros(text: Column) -> Column:
    """'1.50' -> '1.5', '2.00' -> '2.0', '-26.19' unchanged."""
    stripped = F.regexp_replace(text, "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)


def render_double(x: Column) -> Column:
    """Shortest decimal form of a double without exponent ('0.01', '-1.5', '100.0', '0.00000000000000000001').

    Very small and very large numbers come as digits and an exponent; the point
    is then moved in the text, so no digit is lost or made up.
    """
    text = x.cast("string")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$|[-.]", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    whole, rest = F.substr(padded, F.lit(1), power + 1), F.substr(padded, power + 2)
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)


def render_percent(x: Column, scale: int = 2) -> Column:
    """Round half to even, then render as '<shortest decimal>%' ('1.5%', '-26.19%', '2.0%')."""
    r = F.bround(x, scale).try_cast(f"decimal(38,{scale})")
    return F.concat(_strip_zeros(r.cast("string")), F.lit("%"))


def render_value(c: Column, dtype: DataType) -> Column:
    """Text a report cell shows for a value: dates yyyy-MM-dd, doubles shortest form, NULL as 'None'."""
    if isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = render_double(c.cast("double"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))
