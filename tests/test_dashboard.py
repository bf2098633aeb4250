"""Dashboard jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import changes, stats
from martflow.plans import dashboard as jobs
from martflow.sources import tables
from martflow.sources.summary_tables import SummaryTables
from tests.conftest import assert_same, duck

CASES = [
    (jobs.gmv, jobs.GMV_SQL),
    (jobs.gmv_line_amount, jobs.GMV_LINE_AMOUNT_SQL),
    (jobs.province_sales, jobs.PROVINCE_SALES_SQL),
    (jobs.visitors_by_new_flag, jobs.VISITORS_BY_NEW_FLAG_SQL),
    (jobs.visitor_comparison, jobs.VISITOR_COMPARISON_SQL),
    (jobs.visitors_by_hour, jobs.VISITORS_BY_HOUR_SQL),
    (jobs.hourly_visitor_series, jobs.HOURLY_VISITOR_SERIES_SQL),
    (jobs.top_brands, jobs.TOP_BRANDS_SQL),
    (jobs.top_categories, jobs.TOP_CATEGORIES_SQL),
    (jobs.top_spus, jobs.TOP_SPUS_SQL),
    (jobs.top_keywords, jobs.TOP_KEYWORDS_SQL),
    (jobs.top_keywords_weighted, jobs.TOP_KEYWORDS_WEIGHTED_SQL),
    (jobs.traffic_by_channel_day, jobs.TRAFFIC_BY_CHANNEL_DAY_SQL),
    (jobs.traffic_by_province_day, jobs.TRAFFIC_BY_PROVINCE_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_empty_day_has_zero_sales(spark, sf_dir):
    row = jobs.gmv(spark, sf_dir, day="2001-01-01").collect()
    assert len(row) == 1 and row[0]["gmv"] == 0


def test_sales_come_from_the_whole_product_summary_built_once(spark, tmp_path, sf_dir, monkeypatch):
    for name in ("log_lines", "db_changes", "catalog_changes", "rule_changes"):  # new files, so nothing is stored for them
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(3000).write.parquet(f"{tmp_path}/{name}.parquet")
    sources, measures = [], stats.product_measures
    monkeypatch.setattr(stats, "product_measures", lambda *parts: sources.append(parts) or measures(*parts))
    jobs.gmv(spark, str(tmp_path))
    jobs.top_brands(spark, str(tmp_path))
    assert len(sources) == 1 and all(part is not None for part in sources[0])


def test_all_panels_read_the_log_and_the_changes_once(spark, tmp_path, sf_dir, monkeypatch):
    for name in ("log_lines", "db_changes", "catalog_changes", "rule_changes"):  # new files, so nothing is stored for them
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(2000).write.parquet(f"{tmp_path}/{name}.parquet")
    read = []
    for module, name in ((tables, "log_lines"), (changes, "capture_changes")):
        made = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, made=made, name=name: read.append(name) or made(*a))
    jobs.daily_dashboard(spark, str(tmp_path))
    assert sorted(read) == ["capture_changes", "log_lines"]


def test_one_day_reads_the_files_of_that_day_only(spark, sf_dir):
    day = jobs.stored(spark, sf_dir, "visitor_stats", jobs.DAY)
    files = [r[0] for r in day.select(F.input_file_name()).distinct().collect()]
    assert files and all("dt=" + jobs.DAY in f for f in files)
    plan = jobs.visitor_comparison(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "ReadSchema" in plan


SINGLE = {
    "gmv": (lambda r: [("total", "gmv", r["gmv"], None)]),
    "top_brands": (lambda r: [(str(r["tm_id"]), "order_amount", r["order_amount"], r["rank"])]),
    "top_categories": (lambda r: [(str(r["category3_id"]), "order_amount", r["order_amount"], r["rank"])]),
    "top_spus": (lambda r: [(str(r["spu_id"]), m, r[m], r["rank"]) for m in ("order_amount", "order_ct")]),
    "top_keywords": (lambda r: [(r["keyword"], "ct", r["ct"], r["rank"])]),
    "visitor_comparison": (lambda r: [(r["metric"], m, r[m], None) for m in ("new", "old")]),
    "hourly_visitor_series": (lambda r: [(r["hour"], m, r[m], None) for m in ("uv_ct", "pv_ct", "new_uv")]),
}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_all_days_equal_the_answers_for_single_days(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = jobs.daily_dashboard(spark, data_dir).collect()
    days = sorted({str(r["dt"]) for r in rows})
    assert len(rows) == len({r[:4] for r in map(tuple, rows)}) and len(days) > 10
    for day in (days[0], jobs.DAY, days[-1]):
        for panel, form in SINGLE.items():
            want = [x for r in getattr(jobs, panel)(spark, data_dir, day=day).collect() for x in form(r)]
            got = [tuple(r)[2:] for r in rows if str(r["dt"]) == day and r["panel"] == panel]
            assert sorted(got, key=str) == sorted([(i, m, Decimal(v).quantize(Decimal("0.01")), k) for i, m, v, k in want], key=str)
        sales = sorted(r["order_amount"] for r in jobs.province_sales(spark, data_dir, day=day).collect())
        assert sorted(r["value"] for r in rows if str(r["dt"]) == day and r["panel"] == "province_sales") == sales


def test_summaries_without_rows_and_restated_days(spark, tmp_path):
    store = SummaryTables(spark, str(tmp_path))
    rows = spark.createDataFrame([("2026-03-01 01:00:00", 1), ("2026-03-02 01:00:00", 2)], "t string, n int")
    rows = rows.select(F.to_timestamp("t").alias("stt"), "n")
    assert not store.has("s")
    store.replace_days("s", rows.limit(0))
    assert store.has("s") and store.read("s").count() == 0
    store.replace_days("s", rows)
    store.replace_days("s", rows.filter("n = 2").withColumn("n", F.lit(5)))
    assert sorted(r["n"] for r in store.read("s").collect()) == [1, 5]
    assert [r["n"] for r in store.read("s", "2026-03-02").collect()] == [5]
