"""Answers that join the behaviour log, the orders and the history of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.values import as_long
from martflow.operators import baskets as bk
from martflow.operators import changes as ch
from martflow.operators import logs as lg
from martflow.operators.owners import owner_groups
from martflow.operators.touches import last_touches
from martflow.plans import changes as change_jobs
from martflow.plans import logs as log_jobs
from martflow.plans.journeys import shop_changes
from martflow.sources import tables
from martflow.sources.stage import stage


def device_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped by shared accounts, so that visitors can be counted as people."""
    return owner_groups(log_jobs.good_lines(spark, data_dir))


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the channel of the last page that its user saw before."""
    pages = lg.page_log(log_jobs.good_lines(spark, data_dir))
    return last_touches(change_jobs.order_current_state(spark, data_dir), pages)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    image = F.col("image")
    lines = ch.latest_images(shop_changes(spark, data_dir, "order_detail"), "order_detail")
    lines = lines.select(as_long(image["order_id"]).alias("order_id"), as_long(image["sku_id"]).alias("sku_id"))
    return bk.bought_together(stage(bk.baskets(lines), "baskets"))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each dimension row, so that past sales keep the names of their day."""
    rules = tables.rule_changes(spark, data_dir)
    routed = ch.route_changes(change_jobs.captured(spark, data_dir), rules)
    records = ch.dimension_records(routed, ch.dimension_definitions(rules), rules, keep=("ts_ms",))
    return ch.dimension_versions(stage(records, "dimension-records"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

ORDER_CHANNEL_ATTRIBUTION_SQL = f"""WITH {log_jobs.PARSED_CTE}, orders AS ({change_jobs.ORDER_CURRENT_STATE_SQL})
SELECT o.order_id, o.user_id, o.create_time, o.total_amount, p.seq AS touch_seq, p.ts AS touch_ts, p.mid, p.ch, p.page_id
FROM orders o LEFT JOIN pages p ON TRY_CAST(p.uid AS BIGINT) = o.user_id AND p.ts <= epoch_ms(o.create_time)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.ts DESC NULLS LAST, p.seq DESC) = 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {change_jobs.CAPTURED_CTE}, {change_jobs.LATEST_IMAGE_CTE.format(table='order_detail')},
lines AS (
    SELECT DISTINCT TRY_CAST(image['order_id'] AS BIGINT) AS order_id, TRY_CAST(image['sku_id'] AS BIGINT) AS sku_id
    FROM latest WHERE type <> 'delete'
),
known AS (SELECT * FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
each AS (SELECT sku_id, count(*) AS n FROM known GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_both
    FROM known a JOIN known b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM known) / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.sku_id = sku_a JOIN each b ON b.sku_id = sku_b"""

DIMENSION_HISTORY_SQL = f"""WITH {change_jobs.CAPTURED_CTE}, {change_jobs.RULE_VERSIONS_CTE}, {change_jobs.ROUTED_CTE}, {change_jobs.DDL_CTE},
records AS (
    SELECT r.sink_table, r.data[d.pk] AS id, r.seq, r.ts_ms, r.data, d.columns
    FROM routed r JOIN ddl d USING (sink_table) WHERE r.sink_type = 'hbase' AND r.data[d.pk] IS NOT NULL
),
cells AS (
    SELECT sink_table, id, ts_ms, seq, columns, unnest(map_keys(data)) AS col, unnest(map_values(data)) AS val FROM records
),
contents AS (
    SELECT t.sink_table, t.id, t.ts_ms, c.col, arg_max(c.val, c.seq) AS val
    FROM (SELECT DISTINCT sink_table, id, ts_ms FROM records) t
    LEFT JOIN cells c ON c.sink_table = t.sink_table AND c.id = t.id AND c.ts_ms <= t.ts_ms AND list_contains(c.columns, c.col)
    GROUP BY ALL
),
maps AS (
    SELECT sink_table, id, ts_ms, coalesce(map_from_entries(list({{'k': col, 'v': val}} ORDER BY col) FILTER (col IS NOT NULL)),
                                           MAP {{}}::MAP(VARCHAR, VARCHAR)) AS data
    FROM contents GROUP BY ALL
),
versions AS (
    SELECT * FROM maps
    QUALIFY data IS DISTINCT FROM lag(data) OVER (PARTITION BY sink_table, id ORDER BY ts_ms)
)
SELECT sink_table, id, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(lead(ts_ms) OVER (PARTITION BY sink_table, id ORDER BY ts_ms) * 1000) AS valid_to, data
FROM versions"""
