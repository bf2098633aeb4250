"""Dashboard jobs: the daily answers the reporting screens show.

The four summaries behind them are built once for the present content of the input tables and
stored by day. Every answer then reads the days that it needs of the summary that it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.values import as_long
from martflow.operators import dashboard as db
from martflow.operators import orders as od
from martflow.operators.panels import daily_panels
from martflow.plans import summaries as sm
from martflow.plans import trade as trade_jobs
from martflow.session import shared_dir, use_utc
from martflow.sources import tables
from martflow.sources.summary_tables import SummaryTables, version_of

DAY = "2026-03-09"


SUMMARIES = {
    "visitor_stats": sm.visitor_stats,
    "product_stats": sm.product_stats,
    "province_stats": sm.province_stats,
    "keyword_stats": sm.keyword_stats,
}
INPUTS = (tables.LOG_LINES, tables.DB_CHANGES, tables.CATALOG_CHANGES, tables.RULE_CHANGES)


def stored(spark: SparkSession, data_dir: str, name: str, day: str | None = None,
           sources: sm.Sources | None = None) -> DataFrame:
    """A stored summary, or one day of it; it is built if the input tables are new or have changed."""
    use_utc(spark)
    version = version_of(spark, [tables.table_path(data_dir, t) for t in INPUTS])
    store = SummaryTables(spark, os.path.join(shared_dir(spark), f"summaries-{version}"))
    if not store.has(name):
        store.replace_days(name, SUMMARIES[name](spark, data_dir, sources))
    return store.read(name, day)


def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All panels of the dashboard for every day, from the stored summaries."""
    sources = sm.Sources(spark, data_dir)  # read once for all summaries that aren't stored yet
    return daily_panels(*[stored(spark, data_dir, name, sources=sources) for name in SUMMARIES])


def gmv(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Total sales of one day from the product summary."""
    return db.gmv(stored(spark, data_dir, "product_stats", day), day)


def gmv_line_amount(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Daily sales summed over line amounts, so multi-line orders count once."""
    return db.gmv_of_lines(sm.wide_rows(spark, data_dir), day)


def province_sales(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Sales per province for one day."""
    return db.province_sales(stored(spark, data_dir, "province_stats", day), day)


def visitors_by_new_flag(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """One day's visitor measures split by the new-device flag."""
    return db.visitors_by_new_flag(stored(spark, data_dir, "visitor_stats", day), day)


def visitor_comparison(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """New versus returning visitors for one day."""
    return db.visitor_comparison(stored(spark, data_dir, "visitor_stats", day), day)


def visitors_by_hour(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """One day's visitors, page views, bounces and new visitors per hour."""
    return db.visitors_by_hour(stored(spark, data_dir, "visitor_stats", day), day)


def hourly_visitor_series(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """A full 24-hour series of one day's visitors, page views and new visitors."""
    return db.hourly_series(spark, db.visitors_by_hour(stored(spark, data_dir, "visitor_stats", day), day))


def top_brands(spark: SparkSession, data_dir: str, day: str = DAY, limit: int = 10) -> DataFrame:
    """The trademarks with the highest sales on one day."""
    return db.top_sales(stored(spark, data_dir, "product_stats", day), day, "tm_id", "tm_name", limit)


def top_categories(spark: SparkSession, data_dir: str, day: str = DAY, limit: int = 10) -> DataFrame:
    """The third-level categories with the highest sales on one day."""
    return db.top_sales(stored(spark, data_dir, "product_stats", day), day, "category3_id", "category3_name", limit)


def top_spus(spark: SparkSession, data_dir: str, day: str = DAY, limit: int = 10) -> DataFrame:
    """The product families with the highest sales on one day, with their order counts."""
    return db.top_sales(stored(spark, data_dir, "product_stats", day), day, "spu_id", "spu_name", limit, with_orders=True)


def top_keywords(spark: SparkSession, data_dir: str, day: str = DAY, limit: int = 20) -> DataFrame:
    """The most searched words of one day, ranked by count, reported with the weighted score."""
    return db.top_keywords(stored(spark, data_dir, "keyword_stats", day), day, limit)


def top_keywords_weighted(spark: SparkSession, data_dir: str, day: str = DAY, limit: int = 20) -> DataFrame:
    """The most searched words of one day, ranked by the weighted score."""
    return db.top_keywords(stored(spark, data_dir, "keyword_stats", day), day, limit, rank_by="weighted")


def traffic_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per channel with bounce rate."""
    return db.traffic_by_channel(stored(spark, data_dir, "visitor_stats"))


def traffic_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per area code with the provinces that area code belongs to."""
    state = trade_jobs.trade(spark, data_dir).state
    provinces = od.dimension(state, "dim_base_province").select(
        as_long(F.col("id")).alias("province_id"),
        F.col("data").getItem("name").alias("province_name"),
        F.col("data").getItem("area_code").alias("area_code"),
    )
    return db.traffic_by_area(stored(spark, data_dir, "visitor_stats"), provinces)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# Ratios are written in integer arithmetic so that half-up rounding is exact.
# ---------------------------------------------------------------------------

_ON_DAY = f"CAST(stt AS DATE) = DATE '{DAY}'"

GMV_SQL = f"""WITH ps AS ({sm.PRODUCT_STATS_SQL})
SELECT CAST(coalesce(sum(order_amount), 0) AS DECIMAL(38,2)) AS gmv FROM ps WHERE {_ON_DAY}"""

GMV_LINE_AMOUNT_SQL = f"""WITH {trade_jobs.TRADE_CTES}
SELECT CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(38,2)) AS gmv FROM wide
WHERE CAST(create_time AS DATE) = DATE '{DAY}'"""

PROVINCE_SALES_SQL = f"""WITH ps AS ({sm.PROVINCE_STATS_SQL})
SELECT province_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount FROM ps WHERE {_ON_DAY}
GROUP BY province_id, province_name"""

VISITORS_BY_NEW_FLAG_SQL = f"""WITH vs AS ({sm.VISITOR_STATS_SQL})
SELECT is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
       CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM vs WHERE {_ON_DAY} GROUP BY is_new"""

VISITOR_COMPARISON_SQL = f"""WITH vs AS ({sm.VISITOR_STATS_SQL}),
g AS (
    SELECT grp, coalesce(sum(uv_ct), 0)::HUGEINT AS uv, coalesce(sum(pv_ct), 0)::HUGEINT AS pv,
           coalesce(sum(sv_ct), 0)::HUGEINT AS sv, coalesce(sum(uj_ct), 0)::HUGEINT AS uj,
           coalesce(sum(dur_sum), 0)::HUGEINT AS dur
    FROM (SELECT 'new' AS grp UNION ALL SELECT 'old') groups
    LEFT JOIN vs ON {_ON_DAY} AND (CASE WHEN vs.is_new IS NOT DISTINCT FROM '1' THEN 'new' ELSE 'old' END) = groups.grp
    GROUP BY grp
),
r AS (
    SELECT grp, uv, pv,
           CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE (20000 * uj + sv) // (2 * sv) END AS bounce_units,
           CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE (2 * ((2 * dur + sv) // (2 * sv)) * 10 + 1000) // 2000 END
               AS second_tenths,
           CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE (200 * pv + sv) // (2 * sv) END AS page_units
    FROM g
),
m AS (
    SELECT grp, 'uv' AS metric, CAST(uv AS DECIMAL(38,2)) AS v FROM r
    UNION ALL SELECT grp, 'pv', CAST(pv AS DECIMAL(38,2)) FROM r
    UNION ALL SELECT grp, 'bounce_rate', CAST(CAST(bounce_units AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) FROM r
    UNION ALL SELECT grp, 'seconds_per_visit', CAST(CAST(second_tenths AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,2)) FROM r
    UNION ALL SELECT grp, 'pages_per_visit', CAST(CAST(page_units AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) FROM r
)
SELECT metric, max(v) FILTER (WHERE grp = 'new') AS new, max(v) FILTER (WHERE grp = 'old') AS old
FROM m GROUP BY metric"""

VISITORS_BY_HOUR_SQL = f"""WITH vs AS ({sm.VISITOR_STATS_SQL})
SELECT CAST(hour(stt) AS INTEGER) AS hour, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
       CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0) AS BIGINT) AS new_uv
FROM vs WHERE {_ON_DAY} GROUP BY ALL"""

HOURLY_VISITOR_SERIES_SQL = f"""WITH h AS ({VISITORS_BY_HOUR_SQL})
SELECT lpad(CAST(x.hour AS VARCHAR), 2, '0') AS hour, coalesce(h.uv_ct, 0) AS uv_ct, coalesce(h.pv_ct, 0) AS pv_ct,
       coalesce(h.new_uv, 0) AS new_uv
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) x LEFT JOIN h USING (hour)"""


def _top_sales_sql(key: str, name: str, with_orders: bool = False) -> str:
    orders = ", CAST(sum(order_ct) AS BIGINT) AS order_ct" if with_orders else ""
    return f"""WITH ps AS ({sm.PRODUCT_STATS_SQL}),
g AS (
    SELECT {key}, {name}, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount{orders}
    FROM ps WHERE {_ON_DAY} GROUP BY ALL HAVING sum(order_amount) > 0
)
SELECT *, CAST(row_number() OVER (ORDER BY order_amount DESC, {key}) AS INTEGER) AS rank FROM g
ORDER BY order_amount DESC, {key} LIMIT 10"""


TOP_BRANDS_SQL = _top_sales_sql("tm_id", "tm_name")
TOP_CATEGORIES_SQL = _top_sales_sql("category3_id", "category3_name")
TOP_SPUS_SQL = _top_sales_sql("spu_id", "spu_name", with_orders=True)


def _top_keywords_sql(by: str) -> str:
    return f"""WITH ks AS ({sm.KEYWORD_STATS_SQL}),
g AS (
    SELECT keyword,
           CAST(sum(ct * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2
                                     WHEN 'CLICK' THEN 1 ELSE 0 END) AS BIGINT) AS score,
           CAST(sum(ct) AS BIGINT) AS raw
    FROM ks WHERE {_ON_DAY} GROUP BY keyword
)
SELECT keyword, score AS ct, CAST(row_number() OVER (ORDER BY {by} DESC, keyword COLLATE "C") AS INTEGER) AS rank
FROM g ORDER BY {by} DESC, keyword COLLATE "C" LIMIT 20"""


TOP_KEYWORDS_SQL = _top_keywords_sql("raw")
TOP_KEYWORDS_WEIGHTED_SQL = _top_keywords_sql("score")

TRAFFIC_BY_CHANNEL_DAY_SQL = f"""WITH vs AS ({sm.VISITOR_STATS_SQL}),
g AS (
    SELECT CAST(stt AS DATE) AS dt, ch, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
           CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
    FROM vs GROUP BY ALL
)
SELECT *, CAST(CASE WHEN sv_ct = 0 THEN 0
                    ELSE CAST((20000 * uj_ct::HUGEINT + sv_ct) // (2 * sv_ct) AS DECIMAL(36,0)) * 0.01 END
               AS DECIMAL(10,2)) AS bounce_rate
FROM g"""

TRAFFIC_BY_PROVINCE_DAY_SQL = f"""WITH vs AS ({sm.VISITOR_STATS_SQL}),
prov AS (
    WITH {trade_jobs.TRADE_CTES} SELECT p_id AS province_id, province_name, province_area_code AS area_code FROM provinces
),
g AS (
    SELECT CAST(stt AS DATE) AS dt, ar, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
           CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct
    FROM vs GROUP BY ALL
)
SELECT g.dt, g.ar, p.province_id, p.province_name, g.uv_ct, g.pv_ct, g.sv_ct, g.uj_ct
FROM g LEFT JOIN prov p ON g.ar = p.area_code"""
