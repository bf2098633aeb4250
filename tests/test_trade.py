"""Trade jobs against the DuckDB SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martflow.operators import joins, orders
from martflow.plans import trade as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.order_line_join, jobs.ORDER_LINE_JOIN_SQL, ()),
    (jobs.order_wide, jobs.ORDER_WIDE_SQL, ()),
    (jobs.order_wide_left_lookup, jobs.ORDER_WIDE_LEFT_LOOKUP_SQL, ()),
    (jobs.lookup_misses, jobs.LOOKUP_MISSES_SQL, ()),
    (jobs.payment_wide, jobs.PAYMENT_WIDE_SQL, ()),
    (jobs.dirty_change_records, jobs.DIRTY_CHANGE_RECORDS_SQL, ("reason",)),
    (jobs.trade_reconciliation_day, jobs.TRADE_RECONCILIATION_DAY_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ignore=ignore)


def test_every_line_and_payment_has_one_outcome(spark, sf_dir):
    account = jobs.trade_reconciliation_day(spark, sf_dir)
    numbers = {r["kind"]: r["n"] for r in account.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    raw = duck(sf_dir).sql("""SELECT CASE split_part(topic, '.', 3) WHEN 'order_detail' THEN 'line' ELSE 'payment' END, count(DISTINCT seq)
        FROM db_changes WHERE topic IN ('binlog.shop.order_detail', 'binlog.shop.payment_info') AND op IN ('c', 'r') GROUP BY 1""")
    assert numbers == dict(raw.fetchall())
    outcomes = {r["outcome"] for r in account.select("outcome").distinct().collect()}
    assert {"out_of_time", "no_dimension", "wide"} <= outcomes


def test_filled_rows_equal_the_whole_rows(spark, sf_dir):
    filled = jobs.fill_missing_order_wide(spark, sf_dir)
    whole = jobs.order_wide(spark, sf_dir)
    assert filled.exceptAll(whole).count() == 0
    assert whole.exceptAll(filled).count() == 0


def test_outer_join_keeps_every_order_and_line(spark, sf_dir):
    joined = jobs.outer_join_streams(spark, sf_dir)
    t = jobs.trade(spark, sf_dir)
    n_orders = t.orders.select("id").distinct().count()
    n_lines = t.lines.count()
    assert joined.filter("order_time IS NOT NULL").select("order_id").distinct().count() == n_orders
    assert joined.filter("detail_id IS NOT NULL").select("detail_id").count() >= n_lines


def test_large_dimensions_give_the_same_wide_rows(spark, sf_dir):
    t = jobs.trade(spark, sf_dir)
    rows = orders.order_line_rows(orders.join_lines_to_orders(t.orders, t.lines))
    one_user = rows.agg(F.min("user_id")).first()[0]
    rows = rows.withColumn("user_id", F.when(F.col("detail_id") % 3 == 0, one_user).otherwise(F.col("user_id")))
    small = orders.enrich_orders(rows, t.state, "left")
    large = orders.enrich_orders(rows, t.state, "left", broadcast_rows=0).select(small.columns)
    key = F.xxhash64(*small.columns).cast("decimal(38,0)")
    assert small.agg(F.count("*"), F.sum(key)).first() == large.agg(F.count("*"), F.sum(key)).first()


def test_no_partition_holds_all_rows_of_a_heavy_key(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("user_id"))
    users = spark.range(30_000).select(F.col("id").alias("user_id"), F.lit(True).alias("found"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joins.lookup_join(rows, users, "user_id", F.col("id"), "inner")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 30_000
    assert max(sizes) < 10_000
