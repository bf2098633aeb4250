"""Journey jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from martflow.plans import journeys as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.visit_sessions, jobs.VISIT_SESSIONS_SQL),
    (jobs.device_retention, jobs.DEVICE_RETENTION_SQL),
    (jobs.purchase_funnel_day, jobs.PURCHASE_FUNNEL_DAY_SQL),
    (jobs.order_lifecycle, jobs.ORDER_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
