"""Readers and parsers for the raw inputs: quote lookups, daily bars, trade prints and listing pages."""

from rankdex.sources.tables import read_table
from rankdex.sources.quotes import latest_lookups, parse_quotes, quarantine_bad_quotes
from rankdex.sources.bars import (
    bar_revisions,
    dedupe_bar_deliveries,
    late_bars,
    load_price_history,
    quarantine_bad_bars,
    unpivot_closes,
)
from rankdex.sources.pages import current_universe, universe_from_pages
from rankdex.sources.prints import (
    distinct_prints,
    eligible_prints,
    quarantine_bad_prints,
    with_trade_date,
)

__all__ = [
    "read_table",
    "latest_lookups",
    "parse_quotes",
    "quarantine_bad_quotes",
    "bar_revisions",
    "dedupe_bar_deliveries",
    "late_bars",
    "load_price_history",
    "quarantine_bad_bars",
    "unpivot_closes",
    "current_universe",
    "universe_from_pages",
    "distinct_prints",
    "eligible_prints",
    "quarantine_bad_prints",
    "with_trade_date",
]
