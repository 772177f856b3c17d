"""rankdex: a Spark-native engine for rank-based equity indices.

From raw quote lookups and daily price bars it estimates historical market
capitalisation, selects each day's largest constituents, computes index levels
and returns, records additions and removals, and summarises performance,
volatility and turnover. Every operator is a DataFrame -> DataFrame function;
I/O sits at the edges (``rankdex.sources`` and ``rankdex.plans.store``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
