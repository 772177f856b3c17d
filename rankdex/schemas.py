"""Schemas of the stored tables and of the raw inputs, in DDL form.

Stored tables keep the key columns non-null; the job writes them with these
exact column orders so that readers and report exports agree.
"""

STOCKS = "ticker string, name string, sector string"
MARKET_DATA = "ticker string, date date, price double, market_cap double"
INDEX_VALUES = (
    "date date, index_value double, daily_return double, daily_change double, "
    "cumulative_return double"
)
DAILY_COMPOSITION = "date date, ticker string, weight double"
COMPOSITION_CHANGES = "date date, added string, removed string"

QUOTES = "ticker string, name string, sector string, market_cap long"
BARS = "ticker string, date date, close double"

QUOTE_INFO = "ticker string, fetched_at timestamp, http_status int, info string"
DAILY_BARS = (
    "ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume long, fetched_at timestamp"
)
TRADE_PRINTS = (
    "print_id long, ticker string, ts timestamp, price double, size long, venue string, "
    "cond string, received_at timestamp"
)
LISTING_PAGES = "page_id long, fetched_at timestamp, url string, html string"

# Key columns of the five stored tables.
STORED_KEYS = {
    "stocks": ["ticker"],
    "market_data": ["ticker", "date"],
    "index_values": ["date"],
    "daily_composition": ["date", "ticker"],
    "composition_changes": ["date"],
}

STORED_SCHEMAS = {
    "stocks": STOCKS,
    "market_data": MARKET_DATA,
    "index_values": INDEX_VALUES,
    "daily_composition": DAILY_COMPOSITION,
    "composition_changes": COMPOSITION_CHANGES,
}

# Column limit of the stored ticker column.
TICKER_MAX_LENGTH = 10


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list."""
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def conform(df, ddl: str):
    """Select a table's columns in schema order, cast to the schema's types (NaN prices stay NaN)."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in columns(ddl)])
