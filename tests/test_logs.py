"""Behaviour-log jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from martflow.plans import logs as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.split_behavior_log, jobs.SPLIT_BEHAVIOR_LOG_SQL, ()),
    (jobs.start_log, jobs.START_LOG_SQL, ()),
    (jobs.page_log, jobs.PAGE_LOG_SQL, ()),
    (jobs.display_log, jobs.DISPLAY_LOG_SQL, ()),
    (jobs.dirty_log_lines, jobs.DIRTY_LOG_LINES_SQL, ("reason",)),
    (jobs.archive_raw_log, jobs.ARCHIVE_RAW_LOG_SQL, ()),
    (jobs.new_flag_first_day, jobs.NEW_FLAG_FIRST_DAY_SQL, ()),
    (jobs.entry_pages, jobs.ENTRY_PAGES_SQL, ()),
    (jobs.unique_visitors, jobs.UNIQUE_VISITORS_SQL, ()),
    (jobs.bounce_detail, jobs.BOUNCE_DETAIL_SQL, ()),
    (jobs.late_page_lines, jobs.LATE_PAGE_LINES_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ignore=ignore)


def test_every_line_is_good_or_dirty(spark, sf_dir):
    good = jobs.split_behavior_log(spark, sf_dir).select("seq")
    dirty = jobs.dirty_log_lines(spark, sf_dir).select("seq")
    raw = spark.read.parquet(f"{sf_dir}/log_lines.parquet").select("seq")
    assert good.unionByName(dirty).exceptAll(raw).count() == 0
    assert raw.exceptAll(good.unionByName(dirty)).count() == 0
