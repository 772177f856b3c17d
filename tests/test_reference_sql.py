"""Every job that has a reference statement returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from rankdex import jobs
from rankdex.reference_sql import statements
from tests.support import compare_rows, duck, scale_dir

# The larger scale runs when RANKDEX_TEST_LARGE is set (it takes several minutes).
SCALES = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("RANKDEX_TEST_LARGE") else [])
CASES = sorted(statements())


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, name, scale):
    data_dir = scale_dir(scale)
    got_df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in got_df.collect()]
    con = duck(data_dir)
    res = con.execute(statements()[name])
    cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert cols == got_df.columns
    problems = compare_rows(got, want)
    assert not problems, "\n".join(problems)
