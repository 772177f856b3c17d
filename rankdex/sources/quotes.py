"""Quote lookups: pick each ticker's latest lookup and turn it into a typed snapshot quote.

A lookup row holds the HTTP status and the raw JSON body. The JSON is read as
a VARIANT, so a marketCap written as a quoted string is told apart from a
number, and exponent notation is read as a number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Types schema_of_variant reports for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _before(df: DataFrame, asof_ts) -> DataFrame:
    if asof_ts is None:
        return df
    if isinstance(asof_ts, _dt.date) and not isinstance(asof_ts, _dt.datetime):
        asof_ts = _dt.datetime(asof_ts.year, asof_ts.month, asof_ts.day, tzinfo=_dt.timezone.utc)
    return df.where(F.col("fetched_at") < F.lit(asof_ts))


def latest_lookups(quote_info: DataFrame, asof_ts=None) -> DataFrame:
    """One row per ticker: its lookup with the greatest fetched_at (before asof_ts if given).

    Rows equal in (ticker, fetched_at) are copies of one lookup. The pick is an
    aggregate, so partial aggregation collapses a heavily repeated ticker
    before the shuffle.
    """
    q = _before(quote_info.select("ticker", "fetched_at", "http_status", "info"), asof_ts)
    latest = F.max(F.struct("fetched_at", "http_status", "info")).alias("l")
    return q.groupBy("ticker").agg(latest).select("ticker", "l.fetched_at", "l.http_status", "l.info")


def _parsed(lookups: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("info"))
    return (
        lookups.withColumn("_v", v)
        .withColumn("_is_object", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
        .withColumn(
            "_cap_is_number",
            F.coalesce(
                F.schema_of_variant(F.variant_get("_v", "$.marketCap", "variant")).rlike(_NUMBER_TYPES),
                F.lit(False),
            ),
        )
        .withColumn("_cap", F.try_variant_get("_v", "$.marketCap", "long"))
        .withColumn("_exact_cap", F.try_variant_get("_v", "$.marketCap", "double"))
    )


def _text_field(key: str) -> Column:
    """A text field of the body, '' when absent or null."""
    return F.coalesce(F.try_variant_get("_v", f"$.{key}", "string"), F.lit(""))


def _reason(http_status: Column) -> Column:
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit("http_error"))
        .when(~F.col("_is_object"), F.lit("no_info"))
        .when(~F.col("_cap_is_number") | F.col("_cap").isNull(), F.lit("no_market_cap"))
        .when(F.col("_exact_cap") == 0, F.lit("zero_market_cap"))
    )


def quotes_from_lookups(lookups: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the kept-quote rules to chosen lookups (http_status, info), carrying extra columns."""
    p = _parsed(lookups)
    return p.where(_reason(F.col("http_status")).isNull()).select(
        *(keep or []),
        "ticker",
        _text_field("shortName").alias("name"),
        _text_field("sector").alias("sector"),
        F.col("_cap").alias("market_cap"),
    )


def parse_quotes(quote_info: DataFrame, asof_ts=None) -> DataFrame:
    """Typed snapshot quotes (ticker, name, sector, market_cap), one per ticker.

    Only each ticker's latest lookup counts; it is kept when the status is
    200, the body is a JSON object and marketCap is a non-zero number. An
    older lookup never stands in for a failed latest one. Names and sectors
    are kept exactly ('' when absent); the cap is truncated toward zero, so a
    non-zero cap below 1 is kept as 0. A cap too large for a long counts as
    missing.
    """
    return quotes_from_lookups(latest_lookups(quote_info, asof_ts))


def quarantine_bad_quotes(quote_info: DataFrame, asof_ts=None) -> DataFrame:
    """Tickers whose latest lookup parse_quotes drops, with the first failing reason."""
    p = _parsed(latest_lookups(quote_info, asof_ts))
    return (
        p.withColumn("reason", _reason(F.col("http_status")))
        .where(F.col("reason").isNotNull())
        .select("ticker", "fetched_at", "http_status", "reason")
    )
