"""Summary jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from martflow.plans import summaries as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.visitor_stats, jobs.VISITOR_STATS_SQL, ()),
    (jobs.visitor_stats_daily, jobs.VISITOR_STATS_DAILY_SQL, ()),
    (jobs.product_stats, jobs.PRODUCT_STATS_SQL, ()),
    (jobs.product_stats_daily, jobs.PRODUCT_STATS_DAILY_SQL, ()),
    (jobs.province_stats, jobs.PROVINCE_STATS_SQL, ("ts",)),
    (jobs.province_stats_line_amount, jobs.PROVINCE_STATS_LINE_AMOUNT_SQL, ("ts",)),
    (jobs.province_stats_daily, jobs.PROVINCE_STATS_DAILY_SQL, ()),
    (jobs.keyword_stats, jobs.KEYWORD_STATS_SQL, ("ts",)),
    (jobs.keyword_stats_daily, jobs.KEYWORD_STATS_DAILY_SQL, ()),
    (jobs.search_words_dictionary, jobs.SEARCH_WORDS_DICTIONARY_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ignore=ignore)


def test_daily_visitor_sums_equal_ten_second_sums(spark, sf_dir):
    from pyspark.sql import functions as F

    measures = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
    fine = jobs.visitor_stats(spark, sf_dir).groupBy(F.to_date("stt").alias("d"), "vc", "ch", "ar", "is_new").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    daily = jobs.visitor_stats_daily(spark, sf_dir).select(F.to_date("stt").alias("d"), "vc", "ch", "ar", "is_new", *measures)
    assert fine.exceptAll(daily).count() == 0
    assert daily.exceptAll(fine).count() == 0
