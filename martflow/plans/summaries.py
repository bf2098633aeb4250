"""Summary jobs: visitor, product, province and search-word windows, ten-second and daily."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.time import ONE_DAY, TEN_SECONDS
from martflow.operators import logs as lg
from martflow.operators import orders as od
from martflow.operators import stats as st
from martflow.operators import visitors as vs
from martflow.plans import logs as log_jobs
from martflow.plans import trade as trade_jobs
from martflow.sources.stage import stage

DAY_MS = 86_400_000
SEARCH_DICTIONARY = ("智能", "智能手机", "手机", "手机壳", "耳机", "充电器", "无线", "运动鞋")


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good log lines with repaired flags, parsed once and stored for the later stages."""
    return stage(log_jobs.events(spark, data_dir), "log-events")


class Sources:
    """What the summaries of one data folder are made from; each part is stored when first asked for.

    Summaries that are made together share it, so the log and the change feeds are read once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def events(self) -> DataFrame:
        return stored_events(self.spark, self.data_dir)

    @cached_property
    def trade(self) -> trade_jobs.Trade:
        return trade_jobs.trade(self.spark, self.data_dir)

    @cached_property
    def wide(self) -> DataFrame:
        return stage(trade_jobs.wide_orders(self.trade).select(*od.WIDE_COLUMNS), "order-wide")


def _in_day(ts_ms: Column, day: str | None, after_ms: int = 0) -> Column:
    """Event times of one UTC day (plus ``after_ms`` beyond its end); everything when no day."""
    if day is None:
        return F.lit(True)
    start = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (ts_ms >= F.lit(start)) & (ts_ms < F.lit(start + DAY_MS + after_ms))


def visitor_summary(spark: SparkSession, data_dir: str, size: str, day: str | None = None,
                    sources: Sources | None = None) -> DataFrame:
    """Visitor summary; with ``day``, only the windows starting on that day are computed.

    The flag repair still sees the whole log; the pages are then cut to the day (plus
    the bounce timeout, so a follow-up just after midnight still rescues an entry).
    """
    pages = lg.page_log((sources or Sources(spark, data_dir)).events)
    pages = pages.filter(_in_day(F.col("ts"), day, vs.BOUNCE_TIMEOUT_MS))
    measures = st.visitor_measures(pages, vs.unique_visitors(pages), vs.bounces(pages))
    return st.visitor_stats(measures.filter(_in_day(F.col("ts"), day)), size)


def visitor_stats(spark: SparkSession, data_dir: str, sources: Sources | None = None) -> DataFrame:
    """Ten-second visitor summary per app version, channel, area and new flag."""
    return visitor_summary(spark, data_dir, TEN_SECONDS, sources=sources)


def visitor_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor summary with one-day windows."""
    return visitor_summary(spark, data_dir, ONE_DAY)


def product_summary(spark: SparkSession, data_dir: str, size: str, day: str | None = None,
                    sources: Sources | None = None) -> DataFrame:
    """Product summary; ``day`` keeps the windows starting on that day."""
    sources = sources or Sources(spark, data_dir)
    t, events, wide = sources.trade, sources.events, sources.wide
    payments = od.payment_wide(t.payments, wide)
    measures = st.product_measures(
        lg.display_log(events),
        lg.page_log(events),
        od.facts(t.routed, "dwd_favor_info"),
        od.facts(t.routed, "dwd_cart_info"),
        wide,
        payments,
        od.facts(t.routed, "dwd_order_refund_info"),
        od.facts(t.routed, "dwd_comment_info"),
    )
    measures = measures.filter(_in_day(F.col("ts"), day))
    return st.enrich_products(st.product_stats(measures, size), od.products(t.state))


def product_stats(spark: SparkSession, data_dir: str, sources: Sources | None = None) -> DataFrame:
    """Ten-second product summary per sku, with product names looked up after aggregation."""
    return product_summary(spark, data_dir, TEN_SECONDS, sources=sources)


def product_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product summary with one-day windows and exact distinct order counts per day."""
    return product_summary(spark, data_dir, ONE_DAY).select(
        "stt", "edt", "sku_id", "sku_name", "tm_id", "category3_id", "spu_id", "display_ct", "click_ct", "favor_ct",
        "cart_ct", "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct",
        "refund_amount", "comment_ct", "good_comment_ct", "ts",
    )


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_jobs.wide_orders(trade_jobs.trade(spark, data_dir))


def province_summary(spark: SparkSession, data_dir: str, size: str = TEN_SECONDS, day: str | None = None) -> DataFrame:
    wide = wide_rows(spark, data_dir)
    return st.province_stats(wide.filter(_in_day(F.unix_millis("create_time"), day)), size)


def province_stats(spark: SparkSession, data_dir: str, sources: Sources | None = None) -> DataFrame:
    """Ten-second order summary per province: lines and the orders' amounts."""
    return st.province_stats(sources.wide if sources else wide_rows(spark, data_dir))


def province_stats_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province summary over line amounts with each order counted once."""
    out = st.province_stats(wide_rows(spark, data_dir), amount="split_total_amount", distinct_orders=True)
    return out.select("stt", "edt", "province_id", "province_name", "order_amount", "order_count", "ts")


def province_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province summary with one-day windows."""
    return st.province_stats(wide_rows(spark, data_dir), size=ONE_DAY).drop("ts")


def search_words(spark: SparkSession, data_dir: str, dictionary=None, day: str | None = None,
                 sources: Sources | None = None) -> DataFrame:
    pages = lg.page_log(sources.events) if sources else log_jobs.pages(spark, data_dir)
    return st.search_words(pages.filter(_in_day(F.floor(F.col("ts") / 1000) * 1000, day)), dictionary)


def keyword_stats(spark: SparkSession, data_dir: str, sources: Sources | None = None) -> DataFrame:
    """Ten-second counts of the words typed into search."""
    return st.keyword_stats(search_words(spark, data_dir, sources=sources))


def keyword_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-word counts with one-day windows."""
    return st.keyword_stats(search_words(spark, data_dir), size=ONE_DAY).drop("ts")


def product_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second counts of the words in the names of clicked, carted and ordered products."""
    return st.product_keywords(product_stats(spark, data_dir))


def search_words_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search phrases split into words, Chinese segmented by longest dictionary match."""
    return search_words(spark, data_dir, SEARCH_DICTIONARY).select("seq", "pos", "word")




# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------


def _window(ms: str, size_ms: int) -> str:
    """Window start of an epoch-millisecond expression, as a timestamp."""
    return f"make_timestamp((({ms}) // {size_ms}) * {size_ms} * 1000)"


TEN_SECONDS_MS = 10_000
DAY_MS = 86_400_000

VISITOR_ROWS_CTE = f"""{log_jobs.PARSED_CTE},
visitors AS (
    SELECT * FROM entries WHERE mid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mid, CAST(to_timestamp(ts / 1000) AS DATE) ORDER BY ts, seq) = 1
),
bounced AS (
    SELECT e.* FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM pages f WHERE f.mid = e.mid AND NOT (f.last_page_id IS NULL OR f.last_page_id = '')
                      AND f.ts >= e.ts AND f.ts < e.ts + 10000)
),
visitor_rows AS (
    SELECT ts, vc, ch, ar, is_new, 0 AS uv, 1 AS pv,
           CASE WHEN last_page_id IS NULL OR last_page_id = '' THEN 1 ELSE 0 END AS sv, 0 AS uj,
           coalesce(during_time, 0) AS dur FROM pages
    UNION ALL SELECT ts, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM visitors
    UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM bounced
)"""


def _visitor_sql(size_ms: int) -> str:
    stt = _window("ts", size_ms)
    return f"""WITH {VISITOR_ROWS_CTE}
SELECT {stt} AS stt, {stt} + to_milliseconds({size_ms}) AS edt, vc, ch, ar, is_new,
       CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct, CAST(sum(sv) AS BIGINT) AS sv_ct,
       CAST(sum(uj) AS BIGINT) AS uj_ct, CAST(sum(dur) AS BIGINT) AS dur_sum, min(ts) AS ts
FROM visitor_rows GROUP BY ALL"""


VISITOR_STATS_SQL = _visitor_sql(TEN_SECONDS_MS)
VISITOR_STATS_DAILY_SQL = _visitor_sql(DAY_MS)

PRODUCT_ROWS_CTE = f"""{log_jobs.PARSED_CTE}, {trade_jobs.TRADE_CTES},
displays AS (
    SELECT p.ts, unnest(CAST(json_extract(p.line, '$.displays') AS JSON[])) AS e
    FROM pages p WHERE p.n_displays > 0
),
payment_rows AS (
    SELECT w.sku_id, w.order_id, w.split_total_amount, p.create_time AS payment_time
    FROM payments p JOIN wide w
      ON p.order_id = w.order_id AND w.create_time BETWEEN p.create_time - INTERVAL 15 MINUTE AND p.create_time
    WHERE p.id IS NOT NULL AND p.create_time IS NOT NULL
),
fact_rows AS (
    SELECT sink_table, TRY_CAST(data['sku_id'] AS BIGINT) AS sku_id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(data['refund_amount'] AS DECIMAL(16,2)) AS refund_amount, data['appraise'] AS appraise,
           epoch_ms(try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S')) AS ms
    FROM routed WHERE sink_table IN ('dwd_favor_info', 'dwd_cart_info', 'dwd_order_refund_info', 'dwd_comment_info')
),
product_rows AS (
    SELECT TRY_CAST(CASE WHEN regexp_full_match(e->>'$.item', '-?[0-9]+') THEN e->>'$.item' END AS BIGINT) AS sku_id,
           ts AS ms, 'display' AS kind, NULL::BIGINT AS order_id, 0 AS n, 0::DECIMAL(16,2) AS amount
    FROM displays WHERE e->>'$.item_type' = 'sku_id'
    UNION ALL
    SELECT TRY_CAST(CASE WHEN regexp_full_match(item, '-?[0-9]+') THEN item END AS BIGINT), ts, 'click', NULL, 0, 0
    FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL
    SELECT sku_id, ms, CASE sink_table WHEN 'dwd_favor_info' THEN 'favor' WHEN 'dwd_cart_info' THEN 'cart'
                               WHEN 'dwd_order_refund_info' THEN 'refund'
                               ELSE CASE WHEN appraise = '1201' THEN 'good_comment' ELSE 'comment' END END,
           order_id, 0, coalesce(refund_amount, 0)
    FROM fact_rows
    UNION ALL
    SELECT sku_id, epoch_ms(create_time), 'order', order_id, sku_num, total_amount FROM wide
    UNION ALL
    SELECT sku_id, epoch_ms(payment_time), 'payment', order_id, 0, split_total_amount FROM payment_rows
)"""


def _product_sql(size_ms: int) -> str:
    stt = _window("ms", size_ms)
    return f"""WITH {PRODUCT_ROWS_CTE},
grouped AS (
    SELECT {stt} AS stt, sku_id,
           count(*) FILTER (WHERE kind = 'display') AS display_ct,
           count(*) FILTER (WHERE kind = 'click') AS click_ct,
           count(*) FILTER (WHERE kind = 'favor') AS favor_ct,
           count(*) FILTER (WHERE kind = 'cart') AS cart_ct,
           coalesce(sum(n) FILTER (WHERE kind = 'order'), 0) AS order_sku_num,
           coalesce(sum(amount) FILTER (WHERE kind = 'order'), 0) AS order_amount,
           count(DISTINCT order_id) FILTER (WHERE kind = 'order') AS order_ct,
           coalesce(sum(amount) FILTER (WHERE kind = 'payment'), 0) AS payment_amount,
           count(DISTINCT order_id) FILTER (WHERE kind = 'payment') AS paid_order_ct,
           count(DISTINCT order_id) FILTER (WHERE kind = 'refund') AS refund_order_ct,
           coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0) AS refund_amount,
           count(*) FILTER (WHERE kind IN ('comment', 'good_comment')) AS comment_ct,
           count(*) FILTER (WHERE kind = 'good_comment') AS good_comment_ct,
           min(ms) AS ts
    FROM product_rows WHERE sku_id IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
)
SELECT g.stt, g.stt + to_milliseconds({size_ms}) AS edt, g.sku_id, k.sku_name, k.sku_price, k.spu_id, s.spu_name,
       k.tm_id, t.tm_name, k.category3_id, c.category3_name,
       g.display_ct, g.click_ct, g.favor_ct, g.cart_ct, CAST(g.order_sku_num AS BIGINT) AS order_sku_num,
       CAST(g.order_amount AS DECIMAL(26,2)) AS order_amount, g.order_ct,
       CAST(g.payment_amount AS DECIMAL(26,2)) AS payment_amount, g.paid_order_ct, g.refund_order_ct,
       CAST(g.refund_amount AS DECIMAL(26,2)) AS refund_amount, g.comment_ct, g.good_comment_ct, g.ts
FROM grouped g JOIN skus k ON g.sku_id = k.k_id JOIN spus s ON k.spu_id = s.s_id
JOIN tms t ON k.tm_id = t.t_id JOIN c3s c ON k.category3_id = c.c_id"""


PRODUCT_STATS_SQL = _product_sql(TEN_SECONDS_MS)
PRODUCT_STATS_DAILY_SQL = _product_sql(DAY_MS)


def _province_sql(size_ms: int, line_amounts: bool = False) -> str:
    stt = _window("epoch_ms(create_time)", size_ms)
    amount = "split_total_amount" if line_amounts else "total_amount"
    count = "count(DISTINCT order_id)" if line_amounts else "count(*)"
    return f"""WITH {trade_jobs.TRADE_CTES}
SELECT {stt} AS stt, {stt} + to_milliseconds({size_ms}) AS edt, province_id, province_name, province_area_code,
       province_iso_code, province_3166_2_code, CAST(sum({amount}) AS DECIMAL(26,2)) AS order_amount,
       {count} AS order_count
FROM wide GROUP BY ALL"""


PROVINCE_STATS_SQL = _province_sql(TEN_SECONDS_MS)
PROVINCE_STATS_LINE_AMOUNT_SQL = _province_sql(TEN_SECONDS_MS, line_amounts=True)
PROVINCE_STATS_DAILY_SQL = _province_sql(DAY_MS)

# Non-Han letters or decimal digits in runs, with the marks that follow them, or one Han character.
WORD_RE2 = r"(?:[^\P{L}\p{Han}]|\p{Nd})(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})*|\p{Han}"


def _dictionary_re2(words) -> str:
    ordered = sorted(words, key=lambda w: (-len(w), w))
    return r"(?:[^\P{L}\p{Han}]|\p{Nd})+|" + "|".join(ordered) + r"|\p{Han}"


def _keyword_sql(size_ms: int) -> str:
    stt = _window("(ts // 1000) * 1000", size_ms)
    return f"""WITH {log_jobs.PARSED_CTE},
words AS (
    SELECT ts, unnest(list_transform(regexp_extract_all(item, '{WORD_RE2}'), lambda w: lower(w))) AS keyword
    FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL
)
SELECT keyword, count(*) AS ct, 'SEARCH' AS source, {stt} AS stt, {stt} + to_milliseconds({size_ms}) AS edt
FROM words GROUP BY ALL"""


KEYWORD_STATS_SQL = _keyword_sql(TEN_SECONDS_MS)
KEYWORD_STATS_DAILY_SQL = _keyword_sql(DAY_MS)

PRODUCT_KEYWORD_STATS_SQL = f"""WITH products AS ({PRODUCT_STATS_SQL}),
words AS (
    SELECT stt, edt, click_ct, cart_ct, order_ct,
           unnest(list_transform(regexp_extract_all(spu_name, '{WORD_RE2}'), lambda w: lower(w))) AS keyword
    FROM products
),
counted AS (
    SELECT stt, edt, keyword, 'CLICK' AS source, click_ct AS n FROM words
    UNION ALL SELECT stt, edt, keyword, 'CART', cart_ct FROM words
    UNION ALL SELECT stt, edt, keyword, 'ORDER', order_ct FROM words
)
SELECT keyword, CAST(sum(n) AS BIGINT) AS ct, source, stt, edt FROM counted GROUP BY ALL HAVING sum(n) > 0"""

SEARCH_WORDS_DICTIONARY_SQL = f"""WITH {log_jobs.PARSED_CTE},
found AS (
    SELECT seq, list_transform(regexp_extract_all(item, '{_dictionary_re2(SEARCH_DICTIONARY)}'), lambda w: lower(w)) AS ws
    FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL
)
SELECT seq, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS pos, unnest(ws) AS word FROM found"""
