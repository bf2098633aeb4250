"""Change-feed jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from martflow.plans import changes as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.capture_changes, jobs.CAPTURE_CHANGES_SQL),
    (jobs.routing_rules_current, jobs.ROUTING_RULES_CURRENT_SQL),
    (jobs.route_database_changes, jobs.ROUTE_DATABASE_CHANGES_SQL),
    (jobs.unrouted_changes, jobs.UNROUTED_CHANGES_SQL),
    (jobs.dimension_tables_ddl, jobs.DIMENSION_TABLES_DDL_SQL),
    (jobs.dimension_current_state, jobs.DIMENSION_CURRENT_STATE_SQL),
    (jobs.dimension_current_state_with_deletes, jobs.DIMENSION_CURRENT_STATE_WITH_DELETES_SQL),
    (jobs.dimension_changelog, jobs.DIMENSION_CHANGELOG_SQL),
    (jobs.order_current_state, jobs.ORDER_CURRENT_STATE_SQL),
    (jobs.cart_current_state, jobs.CART_CURRENT_STATE_SQL),
    (jobs.changes_per_table_running, jobs.CHANGES_PER_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
