"""Properties over generated panels: member counts, the change identity, idempotent upserts, layout independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankdex.operators.index import index_values
from rankdex.operators.membership import composition_changes, daily_composition
from rankdex.operators.upsert import upsert
from rankdex.schemas import MARKET_DATA

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 8, 9)]
TICKERS = ["A", "B", "BB", "a", "C", "D", " E"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(TICKERS),
        st.sampled_from(DAYS),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, 99.99])),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 5.0, 5.0, 7.0, 1e9])),
    ),
    min_size=1,
    max_size=30,
    unique_by=lambda r: (r[0], r[1]),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, k=st.integers(min_value=1, max_value=4))
def test_members_per_date_and_change_identity(spark, rows, k):
    panel = spark.createDataFrame(rows, MARKET_DATA)
    comp = daily_composition(panel, k).collect()
    members = {}
    for r in comp:
        members.setdefault(r.date, set()).add(r.ticker)
    available = {}
    for t, d, _, _ in rows:
        available[d] = available.get(d, 0) + 1
    assert {d: len(m) for d, m in members.items()} == {d: min(k, n) for d, n in available.items()}

    comp_df = spark.createDataFrame([(r.date, r.ticker, r.weight) for r in comp], "date date, ticker string, weight double")
    dates = sorted(members)
    changes = {r.date: r for r in composition_changes(comp_df).collect()}
    assert sorted(changes) == dates[1:]
    for prev, cur in zip(dates, dates[1:]):
        added = set(filter(None, changes[cur].added.split(",")))
        removed = set(filter(None, changes[cur].removed.split(",")))
        assert (members[prev] | added) - removed == members[cur]
        assert changes[cur].added == ",".join(sorted(added))


@SETTINGS
@given(rows=rows_strategy, updates=rows_strategy)
def test_upsert_is_idempotent(spark, rows, updates):
    target = spark.createDataFrame(rows, MARKET_DATA)
    upd = spark.createDataFrame(updates, MARKET_DATA)
    once = upsert(target, upd, ["ticker", "date"])
    twice = upsert(once, upd, ["ticker", "date"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == len({(r[0], r[1]) for r in rows} | {(r[0], r[1]) for r in updates})


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=7))
def test_index_does_not_depend_on_layout(spark, rows, parts):
    panel = spark.createDataFrame(rows, MARKET_DATA)
    shuffled = spark.createDataFrame(list(reversed(rows)), MARKET_DATA).repartition(parts)
    a = sorted(map(tuple, index_values(panel, k=2).collect()))
    b = sorted(map(tuple, index_values(shuffled, k=2).collect()))
    assert a == b
