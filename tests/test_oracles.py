"""Each query that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from skusync.plans import graphs_jobs, jobs, ml_jobs, sync_jobs
from skusync.plans.oracles import oracle_queries
from skusync.streaming import jobs as stream_jobs
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

ORACLES = oracle_queries()


def job(name):
    for module in (sync_jobs, jobs, graphs_jobs, ml_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, which, request):
    root = request.getfixturevalue(which)
    df = job(name)(spark, root)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(root), ORACLES[name], columns)
    assert got == want, diff(got, want)
