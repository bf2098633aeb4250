"""Operators on small hand-built inputs that pin down their boundaries."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.functions.words import split_words
from martflow.operators import changes as ch
from martflow.operators import dashboard as db
from martflow.operators import logs as lg
from martflow.operators import orders as od
from martflow.operators import stats as st
from martflow.operators import visitors as vs

DAY = 86_400_000
T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC


def line(mid, ts, last=None, page="home", is_new="0", start=False, displays=None, **extra):
    """A behaviour-log line as the collector receives it (values made up for the test)."""
    event = {"common": {"mid": mid, "is_new": is_new, "ar": "1", "ch": "web", "vc": "v1"}, "ts": ts}
    if start:
        event["start"] = {}
    else:
        event["page"] = {"page_id": page, **({"last_page_id": last} if last is not None else {})}
    if displays is not None:
        event["displays"] = displays
    event.update(extra)
    return json.dumps(event)


def events_of(spark, lines):
    raw = spark.createDataFrame([(i + 1, text) for i, text in enumerate(lines)], "seq bigint, line string")
    return lg.good_lines(lg.parse_lines(raw))


def test_parse_quarantines_what_is_not_an_event(spark):
    raw = spark.createDataFrame(
        [(1, "{bad"), (2, "[1]"), (3, '{"ts": 5}'), (4, ""), (5, '{"common": {}, "ts": "5"}'), (6, line("d", 1))],
        "seq bigint, line string",
    )
    parsed = lg.parse_lines(raw)
    assert sorted(r.seq for r in lg.dirty_lines(parsed).collect()) == [1, 2, 3, 4, 5]
    assert [r.seq for r in lg.good_lines(parsed).collect()] == [6]


def test_empty_start_is_a_start_and_empty_displays_give_no_impressions(spark):
    ev = events_of(spark, [line("d", 1, start=True), line("d", 2, displays=[])])
    kinds = {r.seq: r.kind for r in lg.split_summary(ev).collect()}
    assert kinds == {1: "start", 2: "page"}
    assert lg.display_log(ev).count() == 0


def test_numbers_and_numeric_text_read_alike(spark):
    ev = events_of(spark, [line("d", 1, page="good_detail", displays=[{"item": 42, "order": "2", "pos_id": 1.5}])])
    d = lg.display_log(ev).collect()[0]
    assert (d.item, d.display_order, d.pos_id) == ("42", 2, None)


def test_new_flag_kept_once_or_for_the_first_day(spark):
    ev = events_of(spark, [line("d", 1, is_new="0"), line("d", 2, is_new="1"), line("d", 3, is_new="1")])
    once = {r.seq: r.is_new for r in lg.repair_new_flag(ev).collect()}
    first_day = {r.seq: r.is_new for r in lg.repair_new_flag_first_day(ev).collect()}
    assert once == {1: "0", 2: "1", 3: "0"}
    assert first_day == {1: "0", 2: "1", 3: "1"}


def test_new_flag_claim_on_a_later_day_is_dropped_in_the_first_day_variant(spark):
    ev = events_of(spark, [line("d", T0, is_new="1"), line("d", T0 + DAY, is_new="1")])
    assert {r.seq: r.is_new for r in lg.repair_new_flag_first_day(ev).collect()} == {1: "1", 2: "0"}


def pages_of(spark, rows):
    """rows: (mid, ts_ms, is_entry)."""
    lines = [line(m, t, last=None if entry else "home") for m, t, entry in rows]
    return lg.page_log(lg.repair_new_flag(events_of(spark, lines)))


def test_daily_visitor_is_the_first_entry_of_each_day(spark):
    p = pages_of(spark, [("d", T0 + 1, False), ("d", T0 + 2, True), ("d", T0 + 3, True), ("d", T0 + DAY, False),
                         ("d", T0 + 2 * DAY, True)])
    assert sorted(r.seq for r in vs.unique_visitors(p).collect()) == [2, 5]


def bounced(spark, rows):
    return sorted(r.ts for r in vs.bounces(pages_of(spark, rows)).collect())


def test_bounce_boundaries(spark):
    s = 1000
    assert bounced(spark, [("d", 0, True), ("d", 4 * s, False)]) == []
    assert bounced(spark, [("d", 0, True)]) == [0]
    assert bounced(spark, [("d", 0, True), ("d", 10 * s, False)]) == [0]
    assert bounced(spark, [("d", 0, True), ("d", 3 * s, True), ("d", 6 * s, False)]) == []
    assert bounced(spark, [("d", 0, True), ("d", 8 * s, True), ("d", 15 * s, False)]) == [0]
    assert bounced(spark, [("d", 5 * s, True), ("d", 5 * s, False)]) == []
    assert bounced(spark, [("d", 0, True), ("e", 1 * s, False)]) == [0]


def test_late_lines_follow_the_arrival_order_watermark(spark):
    rows = [(1, "d", 100_000), (2, "d", 50_000), (3, "d", 95_000), (4, "d", 200_000), (5, "d", 180_000), (6, "d", 170_000)]
    p = spark.createDataFrame(rows, "seq bigint, mid string, ts bigint")
    late = {r.seq: (r.watermark, r.lag_ms) for r in vs.late_pages(p).collect()}
    assert late == {2: (89_000, 50_000), 6: (189_000, 30_000)}


def test_running_max_across_blocks_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1000)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq bigint, v bigint")
    got = {r.seq: r.prev_max for r in vs.running_max_before(df, "seq", "v", block=16).collect()}
    best, want = None, {}
    for seq, v in rows:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_windows_are_half_open(spark):
    df = spark.createDataFrame([(9_999,), (10_000,)], "ts bigint")
    w = df.select(F.window(F.timestamp_millis("ts"), "10 seconds").alias("w")).collect()
    starts = sorted(int(r.w.start.replace(tzinfo=dt.timezone.utc).timestamp()) for r in w)
    assert starts == [0, 10]


ORDER_SCHEMA = "sink_table string, data map<string,string>, seq bigint, source_table string"


def fact(sink_table, seq, **data):
    return (sink_table, {k: str(v) for k, v in data.items()}, seq, sink_table)


def at(seconds):
    return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_line_join_bounds_are_inclusive(spark):
    routed = spark.createDataFrame(
        [fact("dwd_order_info", 1, id=7, create_time=at(10), total_amount="100.00")]
        + [fact("dwd_order_detail", 10 + s, id=s, order_id=7, create_time=at(s)) for s in (4, 5, 15, 16)],
        ORDER_SCHEMA,
    )
    rows = od.order_line_rows(od.join_lines_to_orders(od.typed_orders(routed), od.typed_lines(routed))).collect()
    assert sorted(r.detail_id for r in rows) == [5, 15]
    assert {r.create_time for r in rows} == {dt.datetime(2026, 3, 2, 0, 0, 10)}


def test_payment_window_is_the_fifteen_minutes_before(spark):
    wide = spark.createDataFrame(
        [(1, 7, dt.datetime(2026, 3, 2))], "detail_id bigint, order_id bigint, create_time timestamp"
    )
    for c in od.PAYMENT_WIDE_TAIL:
        if c not in wide.columns and c != "order_create_time":
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    routed = spark.createDataFrame(
        [fact("dwd_payment_info", s, id=s, order_id=7, create_time=at(s), total_amount="1.00") for s in (-1, 0, 900, 901)],
        ORDER_SCHEMA,
    )
    got = od.payment_wide(od.typed_payments(routed), wide).collect()
    assert sorted(r.payment_id for r in got) == [0, 900]


def change(seq, table, op, before=None, after=None, ts=1000):
    return (seq, f"binlog.shop.{table}", op, before, after, ts)


CHANGE_SCHEMA = "seq bigint, topic string, op string, before map<string,string>, after map<string,string>, ts_ms bigint"


def rule(seq, table, op, sink_type, sink_table, columns, ts=0, rule_op="r"):
    image = {"source_table": table, "operate_type": op, "sink_type": sink_type, "sink_table": sink_table,
             "sink_columns": columns, "sink_pk": None, "sink_extend": None}
    return (seq, "binlog.shop_config.table_process", rule_op, None, image, ts)


def test_routing_keeps_only_listed_columns_and_returns_unrouted(spark):
    rules = spark.createDataFrame([rule(1, "a", "insert", "kafka", "dwd_a", "id,name")], CHANGE_SCHEMA)
    raw = spark.createDataFrame(
        [change(1, "a", "c", after={"id": "1", "name": "n", "x": "y"}), change(2, "b", "c", after={"id": "2"}),
         change(2, "b", "c", after={"id": "2"})],
        CHANGE_SCHEMA,
    )
    changes = ch.capture_changes(raw)
    routed = ch.route_changes(changes, rules).collect()
    assert [(r.seq, r.data) for r in routed] == [(1, {"id": "1", "name": "n"})]
    assert [r.seq for r in ch.unrouted_changes(changes, rules).collect()] == [2]


def test_rule_in_force_is_the_one_at_commit_time(spark):
    rules = spark.createDataFrame(
        [rule(1, "a", "insert", "kafka", "old", "id", ts=0), rule(2, "a", "insert", "kafka", "new", "id", ts=500),
         rule(3, "a", "insert", "kafka", "new", "id", ts=900, rule_op="d")],
        CHANGE_SCHEMA,
    )
    raw = spark.createDataFrame([change(1, "a", "c", after={"id": "1"}, ts=499), change(2, "a", "c", after={"id": "2"}, ts=950)],
                                CHANGE_SCHEMA)
    routed = {r.seq: r.sink_table for r in ch.route_changes(ch.capture_changes(raw), rules).collect()}
    assert routed == {1: "old", 2: "new"}


def test_dimension_upsert_is_column_by_column(spark):
    rules = spark.createDataFrame(
        [rule(1, "t", "insert", "hbase", "dim_t", "id,a,b"), rule(2, "t", "update", "hbase", "dim_t", "id,a,b")],
        CHANGE_SCHEMA,
    )
    raw = spark.createDataFrame(
        [change(1, "t", "c", after={"id": "1", "a": "a", "b": "b"}),
         change(2, "t", "u", before={"id": "1", "a": "a", "b": "b"}, after={"id": "1", "a": None, "b": "c"}),
         change(3, "t", "d", before={"id": "1", "a": "a", "b": "c"})],
        CHANGE_SCHEMA,
    )
    changes = ch.capture_changes(raw)
    kept = ch.dimension_state(changes, rules).collect()
    assert [(r.id, r.data, r.last_seq) for r in kept] == [("1", {"id": "1", "a": "a", "b": "c"}, 2)]
    assert ch.dimension_state_with_deletes(changes, rules).count() == 0


def test_changelog_retracts_and_adds(spark):
    raw = spark.createDataFrame(
        [change(1, "u", "c", after={"id": "1", "n": "a"}), change(2, "u", "u", before={"id": "1", "n": "a"}, after={"id": "1", "n": "b"}),
         change(3, "u", "d", before={"id": "1", "n": "b"})],
        CHANGE_SCHEMA,
    )
    rows = sorted((r.seq, r.sign, r.image["n"]) for r in ch.changelog(ch.capture_changes(raw), "u").collect())
    assert rows == [(1, "+", "a"), (2, "+", "b"), (2, "-", "a"), (3, "-", "b")]
    assert ch.latest_images(ch.capture_changes(raw), "u").count() == 0


def test_province_amounts_count_lines_or_orders(spark):
    wide = spark.createDataFrame(
        [(1, 7, Decimal("100.00"), Decimal("60.00"), dt.datetime(2026, 3, 2)), (2, 7, Decimal("100.00"), Decimal("40.00"), dt.datetime(2026, 3, 2))],
        "detail_id bigint, order_id bigint, total_amount decimal(16,2), split_total_amount decimal(16,2), create_time timestamp",
    )
    for c in st.PROVINCE_DIMS:
        wide = wide.withColumn(c, F.lit("p"))
    per_line = st.province_stats(wide).collect()[0]
    per_order = st.province_stats(wide, amount="split_total_amount", distinct_orders=True).collect()[0]
    assert (per_line.order_amount, per_line.order_count) == (Decimal("200.00"), 2)
    assert (per_order.order_amount, per_order.order_count) == (Decimal("100.00"), 1)


def test_a_lone_order_in_its_window_counts_one(spark):
    m = spark.createDataFrame([(5, T0, 0, 0, 0, 0, 2, 0, 0, Decimal("9.00"), Decimal(0), Decimal(0), "order", 7)],
                              "sku_id bigint, ts bigint, display_ct bigint, click_ct bigint, favor_ct bigint, cart_ct bigint, "
                              "order_sku_num bigint, comment_ct bigint, good_comment_ct bigint, order_amount decimal(16,2), "
                              "payment_amount decimal(16,2), refund_amount decimal(16,2), kind string, order_id bigint")
    r = st.product_stats(m).collect()[0]
    assert (r.order_ct, r.paid_order_ct, r.order_sku_num) == (1, 0, 2)


def test_visit_ratios_round_half_up_twice(spark):
    row = spark.createDataFrame([(1, 3, 2, 1, 2099), (0, 3, 2, 1, 2099)], "uv bigint, pv bigint, sv bigint, uj bigint, dur bigint")
    r = row.select(*[c.alias(k) for k, c in db.visit_ratios(*[F.col(x) for x in ("uv", "pv", "sv", "uj", "dur")]).items()]).collect()
    assert (r[0].bounce_rate, r[0].seconds_per_visit, r[0].pages_per_visit) == (Decimal("50.00"), Decimal("1.10"), Decimal("1.50"))
    assert (r[1].bounce_rate, r[1].seconds_per_visit, r[1].pages_per_visit) == (Decimal("0.00"),) * 3


def test_hourly_series_fills_the_day(spark):
    by_hour = spark.createDataFrame([(9, 3, 4, 1, 1)], "hour int, uv_ct bigint, pv_ct bigint, uj_ct bigint, new_uv bigint")
    rows = db.hourly_series(spark, by_hour).collect()
    assert len(rows) == 24 and rows[9].hour == "09" and rows[9].uv_ct == 3
    assert sum(1 for r in rows if r.uv_ct == 0 and r.pv_ct == 0) == 23


def test_keywords_rank_by_count_but_report_the_weighted_score(spark):
    stt = dt.datetime(2026, 3, 9, 1)
    ks = spark.createDataFrame([("a", 2, "SEARCH", stt), ("b", 5, "CLICK", stt)], "keyword string, ct bigint, source string, stt timestamp")
    by_count = [(r.keyword, r.ct, r.rank) for r in db.top_keywords(ks, "2026-03-09").collect()]
    by_score = [(r.keyword, r.ct, r.rank) for r in db.top_keywords(ks, "2026-03-09", rank_by="weighted").collect()]
    assert by_count == [("b", 5, 1), ("a", 20, 2)]
    assert by_score == [("a", 20, 1), ("b", 5, 2)]


def words(spark, text, dictionary=None):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(split_words(F.col("t"), dictionary).alias("w")).collect()[0].w


def test_words_are_letter_digit_runs_and_han_characters(spark):
    assert words(spark, "Red red-Bolt") == ["red", "red", "bolt"]
    assert words(spark, "  ") == []
    assert words(spark, None) == []
    assert words(spark, "手机壳 red") == ["手", "机", "壳", "red"]
    assert words(spark, "ＡＢＣ Écharpe x2") == ["ａｂｃ", "écharpe", "x2"]
    assert words(spark, "E\u0301charpe \u0301a 手\u0301b") == ["e\u0301charpe", "a", "手", "b"]
    assert words(spark, "a" * 50_000 + "\u0301" * 50_000) == ["a" * 50_000 + "\u0301" * 50_000]


def test_dictionary_segmentation_takes_the_longest_match(spark):
    assert words(spark, "智能手机壳", {"智能", "智能手机"}) == ["智能手机", "壳"]
    assert words(spark, "无线耳机", {"无线", "耳机", "手机"}) == ["无线", "耳机"]


def test_capture_can_skip_the_snapshot_and_keep_listed_tables(spark):
    raw = spark.createDataFrame(
        [change(1, "a", "r", after={"id": "1"}), change(2, "a", "c", after={"id": "2"}), change(3, "b", "c", after={"id": "3"})],
        CHANGE_SCHEMA,
    )
    assert sorted(r.seq for r in ch.capture_changes(raw).collect()) == [1, 2, 3]
    assert sorted(r.seq for r in ch.capture_changes(raw, start="latest").collect()) == [2, 3]
    assert sorted(r.seq for r in ch.capture_changes(raw, tables=("a",)).collect()) == [1, 2]


def test_only_one_plain_json_object_is_a_good_line(spark):
    good = '{"common": {"mid": "d"}, "ts": 5}'
    # Made-up bad lines: text after the object, two objects, single quotes.
    bad = [good + " x", good + good, good.replace('"', "'"), good + "]", good + "] junk", good + "],[1", good + ',"b":1}', good + "}", f"[{good}]", good[:-1]]
    rows = list(enumerate([good, f" {good} ", *bad]))
    parsed = lg.parse_lines(spark.createDataFrame(rows, "seq long, line string"))
    assert sorted(r["seq"] for r in lg.good_lines(parsed).collect()) == [0, 1]
