"""Physical plans: per-date top-k cut before the shuffle, date filters at the scan, no Python in core plans."""

from __future__ import annotations

from rankdex import jobs
from tests.support import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_window_group_limit(spark):
    plan = _plan(jobs.build_daily_composition(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_price_history_pushes_date_filter_to_scan(spark):
    plan = _plan(jobs.load_price_history(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01), LessThan(date,2025-01-01)" in plan


def test_core_index_plan_runs_without_python(spark):
    for df in (jobs.index_from_raw_inputs(spark, scale_dir("sf0.001")), jobs.track_composition_changes(spark, scale_dir("sf0.001"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
