"""Cuts at k with a k that real dates exceed, against plain Python."""

import collections
from rankdex.operators.ranking import boundary_watch, top_k_per_day
from tests.support import scale_dir


def _by_date(spark):
    panel = spark.read.parquet(f"{scale_dir('sf0.001')}/stored_market_data.parquet")
    days = collections.defaultdict(list)
    for r in panel.collect():
        days[r.date].append((-r.market_cap, r.ticker))
    return panel, {d: sorted(own) for d, own in days.items()}


def test_top_k_keeps_exactly_k(spark):
    panel, days = _by_date(spark)
    got = {(r.date, r["rank"], r.ticker) for r in top_k_per_day(panel, 3).collect()}
    assert got == {(d, i + 1, t) for d, own in days.items() for i, (_, t) in enumerate(own[:3])}
    assert any(len(own) > 3 for own in days.values())


def test_boundary_watch_covers_the_band(spark):
    panel, days = _by_date(spark)
    got = {(r.date, r["rank"], r.ticker, r.in_index) for r in boundary_watch(panel, 3, 2).collect()}
    assert got == {(d, i + 1, t, i < 3) for d, own in days.items() for i, (_, t) in enumerate(own[:5]) if i > 0}
