"""Jobs over log, orders and catalogue history: against SQL, against plain versions, and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators import baskets, changes, owners, stats, touches
from martflow.plans import changes as change_jobs
from martflow.plans import insights as jobs
from martflow.plans import logs as log_jobs
from martflow.plans import summaries
from tests.conftest import assert_same, duck, normal, rows_of_spark

CASES = [
    (jobs.order_channel_attribution, jobs.ORDER_CHANNEL_ATTRIBUTION_SQL),
    (jobs.products_bought_together, jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.dimension_history, jobs.DIMENSION_HISTORY_SQL),
    (summaries.product_keyword_stats, summaries.PRODUCT_KEYWORD_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ignore=("ts",))


def plain_groups(pairs: set) -> set:
    """(mid, group, devices, accounts) by merging sets."""
    owner = {("d", m): ("d", m) for m, _ in pairs} | {("a", u): ("a", u) for _, u in pairs if u}

    def top(x):
        while owner[x] != x:
            owner[x] = owner[owner[x]]
            x = owner[x]
        return x

    for mid, uid in pairs:
        if uid:
            owner[top(("d", mid))] = top(("a", uid))
    groups = {}
    for node in owner:
        groups.setdefault(top(node), {"d": [], "a": []})[node[0]].append(node[1])
    return {(m, min(g["d"]), len(g["d"]), len(g["a"])) for g in groups.values() for m in g["d"]}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_owner_groups_equal_merged_sets(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = log_jobs.good_lines(spark, data_dir).select("mid", "uid").distinct().collect()
    got = jobs.device_owner_groups(spark, data_dir).collect()
    assert len(got) == len({r["mid"] for r in got})
    assert {tuple(r) for r in got} == plain_groups({(r["mid"], r["uid"]) for r in lines if r["mid"]})


def test_owner_groups_follow_long_chains_and_skip_missing_ids(spark):
    chain = [(f"m{i:02}", f"u{i + k}") for i in range(40) for k in (0, 1)]
    crowd = [(f"n{i:04}", "shared") for i in range(1500)]  # one account on many devices
    rows = [*chain, *chain, *crowd, ("x", None), ("y", ""), ("z", ""), (None, "u1"), ("", "u2")]
    got = owners.owner_groups(spark.createDataFrame(rows, "mid string, uid string"))
    assert {tuple(r) for r in got.collect()} == (
        {(f"m{i:02}", "m00", 40, 41) for i in range(40)} | {(m, "n0000", 1500, 1) for m, _ in crowd} | {(m, m, 1, 0) for m in "xyz"}
    )
    assert owners.owner_groups(spark.createDataFrame([], "mid string, uid string")).count() == 0


def test_pairs_of_products_and_their_lift(spark):
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, 1), (None, 5), (5, None)]
    got = baskets.bought_together(baskets.baskets(spark.createDataFrame(rows, "order_id long, sku_id long"))).collect()
    assert {tuple(normal(v) for v in r) for r in got} == {(1, 2, 2, 3, 2, 1.333333), (1, 3, 1, 3, 2, 0.666667), (2, 3, 1, 2, 2, 1.0)}


def test_last_page_before_an_order(spark):
    at = lambda minute: dt.datetime(2026, 3, 9, 10, 0) + dt.timedelta(minutes=minute)
    ms = lambda minute: int(at(minute).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    pages = [(1, "7", ms(0)), (2, "7", ms(59)), (3, "7", ms(59)), (4, "7", ms(61)), (5, "x", ms(0)), (6, None, ms(0))]
    pages = spark.createDataFrame([(s, u, t, "m", f"c{s}", "home") for s, u, t in pages], "seq long, uid string, ts long, mid string, ch string, page_id string")
    orders = [(1, 7, at(60)), (2, 7, at(61)), (3, 7, at(-1)), (4, 8, at(60)), (5, None, at(60)), (6, 7, None), (7, 7, at(3000)), (8, 7, at(59))]
    orders = spark.createDataFrame([(*o, None) for o in orders], "order_id long, user_id long, create_time timestamp, total_amount decimal(16,2)")
    got = touches.last_touches(orders, pages)
    assert {r["order_id"]: r["ch"] for r in got.collect()} == {1: "c3", 2: "c4", 3: None, 4: None, 5: None, 6: None, 7: "c4", 8: "c3"}


def test_versions_of_a_dimension_row(spark):
    """Same times act together, a late record of lower seq only fills what nothing newer has set."""
    rows = [
        (1, 1000, {"id": "1", "name": "a"}),
        (5, 5000, {"id": "1", "name": "b"}),
        (3, 6000, {"id": "1", "name": "old", "size": "9", "other": "x"}),
        (7, 7000, {"id": "1", "name": "b"}),
        (8, 8000, {"id": "1", "name": "c"}),
        (9, 8000, {"id": "1", "name": "d"}),
    ]
    records = spark.createDataFrame([("dim", "1", s, t, d, ["id", "name", "size"]) for s, t, d in rows],
                                    "sink_table string, id string, seq long, ts_ms long, data map<string,string>, columns array<string>")
    got = changes.dimension_versions(records).orderBy("valid_from")
    got = got.select(F.unix_millis("valid_from").alias("since"), F.unix_millis("valid_to").alias("until"), F.expr("data['name']"), F.expr("data['size']"), F.size("data"))
    assert [tuple(r) for r in got.collect()] == [(1000, 5000, "a", None, 2), (5000, 6000, "b", None, 2), (6000, 8000, "b", "9", 3), (8000, None, "d", "9", 3)]


def test_last_versions_are_the_current_state(spark, sf_dir):
    last = jobs.dimension_history(spark, sf_dir).filter("valid_to is null")
    assert rows_of_spark(last, ["sink_table", "id", "data"]) == rows_of_spark(change_jobs.dimension_current_state(spark, sf_dir), ["sink_table", "id", "data"])


def test_words_of_products_add_up(spark):
    rows = [("Red Lamp", 3, 0, 1), ("red mug", 2, 0, 0), (None, 9, 9, 9), ("--", 1, 1, 1)]
    products = spark.createDataFrame(rows, "spu_name string, click_ct long, cart_ct long, order_ct long")
    now = F.timestamp_millis(F.lit(0))
    got = stats.product_keywords(products.withColumns({"stt": now, "edt": now})).select("keyword", "source", "ct")
    assert {tuple(r) for r in got.collect()} == {("red", "CLICK", 5), ("red", "ORDER", 1), ("lamp", "CLICK", 3), ("lamp", "ORDER", 1), ("mug", "CLICK", 2)}
