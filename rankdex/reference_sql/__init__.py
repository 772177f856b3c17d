"""DuckDB statements that state what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` runs over the input tables registered as views under
their own names (quote_info, daily_bars, stored_market_data, ...) with the
job's default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
