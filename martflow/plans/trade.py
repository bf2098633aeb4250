"""Jobs over the trade facts: order lines with their orders, wide order and payment rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import changes as ch
from martflow.operators import orders as od
from martflow.operators import reconcile as rc
from martflow.plans import changes as ch_sql
from martflow.session import use_utc
from martflow.sources import tables
from martflow.sources.stage import stage
from martflow.streaming.joins import outer_join_streams as join_streams


@dataclass
class Trade:
    """Routed facts and the dimension state derived from the change feeds."""

    changes: DataFrame
    rules: DataFrame
    routed: DataFrame
    _state: DataFrame | None = field(default=None, repr=False)

    @property
    def state(self) -> DataFrame:
        """The dimension state after the whole feed, stored once and shared by every lookup."""
        if self._state is None:
            state = ch.upsert_dimensions(ch.dimension_records(self.routed, ch.dimension_definitions(self.rules), self.rules))
            self._state = stage(state, "dimension-state")
        return self._state

    @property
    def orders(self) -> DataFrame:
        return od.typed_orders(self.routed)

    @property
    def lines(self) -> DataFrame:
        return od.typed_lines(self.routed)

    @property
    def payments(self) -> DataFrame:
        return od.typed_payments(self.routed)


def trade(spark: SparkSession, data_dir: str) -> Trade:
    """Captured and routed changes; the routed facts are stored once for the later joins."""
    use_utc(spark)
    changes = ch.capture_changes(tables.change_feeds(spark, data_dir))
    rules = tables.rule_changes(spark, data_dir)
    return Trade(changes, rules, stage(ch.route_changes(changes, rules), "routed-changes"))


def wide_orders(t: Trade, how: str = "inner", as_of: str = od.AGE_AS_OF) -> DataFrame:
    return od.order_wide(t.orders, t.lines, t.state, how, as_of)


def order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their orders within five seconds."""
    t = trade(spark, data_dir)
    rows = od.order_line_rows(od.join_lines_to_orders(t.orders, t.lines))
    return rows.select(
        "detail_id",
        "order_id",
        "sku_id",
        "sku_num",
        "split_total_amount",
        "total_amount",
        F.col("create_time").alias("order_time"),
        "line_time",
    )


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide order rows with inner dimension lookups."""
    return wide_orders(trade(spark, data_dir)).select(*od.WIDE_COLUMNS)


LEFT_COLUMNS = (
    "detail_id", "order_id", "sku_id", "sku_name", "province_id", "user_id", "total_amount", "split_total_amount",
    "create_time", "province_name", "user_age", "user_gender", "spu_id", "tm_id", "category3_id", "spu_name",
    "tm_name", "category3_name",
)


def order_wide_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide order rows that keep lines whose dimension rows are missing."""
    return wide_orders(trade(spark, data_dir), how="left").select(*LEFT_COLUMNS)


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines the inner lookups drop, with the missing dimensions."""
    return od.missing_dimensions(wide_orders(trade(spark, data_dir), how="left"))


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments beside the wide rows of their order placed in the 15 minutes before."""
    t = trade(spark, data_dir)
    return od.payment_wide(t.payments, wide_orders(t).select(*od.WIDE_COLUMNS))


def dirty_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records set aside: no data at capture, or trade facts that do not type."""
    return set_aside(spark, data_dir, trade(spark, data_dir))


def set_aside(spark: SparkSession, data_dir: str, t: Trade) -> DataFrame:
    no_data = ch.changes_without_data(tables.change_feeds(spark, data_dir))
    return no_data.unionByName(od.untyped_trade_facts(t.routed))


def trade_reconciliation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily account of what became of each order line and payment, so that lost sales show up."""
    t = trade(spark, data_dir)
    reached = rc.steps_reached(t.orders, t.lines, t.payments, t.state)
    return rc.account_by_day(rc.new_records(tables.change_feeds(spark, data_dir)), reached, set_aside(spark, data_dir, t))


def fill_missing_order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows rebuilt from two partial rows per line: the line side and the order side.

    The line-side row carries the line's own columns and dimension names; the order-side
    row carries the order's status, times and amounts. Filling one from the other gives
    the complete row.
    """
    t = trade(spark, data_dir)
    wide = wide_orders(t).select(*od.WIDE_COLUMNS)
    order_side = ("order_status", "create_time", "create_date", "coupon_reduce_amount", "activity_reduce_amount",
                  "original_total_amount", "feight_fee", "total_amount", "user_id")
    line_side = ("sku_id", "sku_name", "order_price", "sku_num")
    partial_line = wide.select(*[F.lit(None).cast(wide.schema[c].dataType).alias(c) if c in order_side else F.col(c)
                                 for c in wide.columns])
    partial_order = wide.select("detail_id", *[c for c in order_side], *[F.lit(None).alias(c) for c in line_side])
    return od.fill_missing(partial_line, partial_order)


def outer_join_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order lines, fully outer-joined within ten seconds of their creation times.

    For stored facts; ``streaming.pipeline.run_orders_and_lines`` does it continuously, by
    commit time. Orders whose lines are more than ten seconds away, and lines without such
    an order, come out once with the other side null.
    """
    t = trade(spark, data_dir)
    orders = t.orders.select(F.col("id").alias("order_id"), "total_amount", F.col("create_time").alias("t"))
    lines = t.lines.select("order_id", F.col("id").alias("detail_id"), "sku_id", F.col("create_time").alias("t"))
    joined = join_streams(orders, lines, "order_id", "t", "10 seconds")
    return joined.select(
        F.coalesce("l_order_id", "r_order_id").alias("order_id"),
        F.col("l_total_amount").alias("total_amount"),
        F.col("l_t").alias("order_time"),
        F.col("r_detail_id").alias("detail_id"),
        F.col("r_sku_id").alias("sku_id"),
        F.col("r_t").alias("line_time"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

_TIME = "'%Y-%m-%d %H:%M:%S'"

TYPED_FACTS_CTE = f"""
orders AS (
    SELECT seq, TRY_CAST(data['id'] AS BIGINT) AS id, TRY_CAST(data['province_id'] AS BIGINT) AS province_id,
           TRY_CAST(data['user_id'] AS BIGINT) AS user_id, data['order_status'] AS order_status,
           TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS total_amount,
           TRY_CAST(data['activity_reduce_amount'] AS DECIMAL(16,2)) AS activity_reduce_amount,
           TRY_CAST(data['coupon_reduce_amount'] AS DECIMAL(16,2)) AS coupon_reduce_amount,
           TRY_CAST(data['original_total_amount'] AS DECIMAL(16,2)) AS original_total_amount,
           TRY_CAST(data['feight_fee'] AS DECIMAL(16,2)) AS feight_fee,
           try_strptime(data['create_time'], {_TIME}) AS create_time
    FROM routed WHERE sink_table = 'dwd_order_info'
),
lines AS (
    SELECT seq, TRY_CAST(data['id'] AS BIGINT) AS id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(data['sku_id'] AS BIGINT) AS sku_id, data['sku_name'] AS sku_name,
           TRY_CAST(data['sku_num'] AS BIGINT) AS sku_num,
           TRY_CAST(data['order_price'] AS DECIMAL(16,2)) AS order_price,
           TRY_CAST(data['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
           TRY_CAST(data['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
           TRY_CAST(data['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
           try_strptime(data['create_time'], {_TIME}) AS create_time
    FROM routed WHERE sink_table = 'dwd_order_detail'
),
payments AS (
    SELECT seq, TRY_CAST(data['id'] AS BIGINT) AS id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(data['user_id'] AS BIGINT) AS user_id,
           TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS total_amount,
           data['subject'] AS subject, data['payment_type'] AS payment_type,
           try_strptime(data['create_time'], {_TIME}) AS create_time,
           try_strptime(data['callback_time'], {_TIME}) AS callback_time
    FROM routed WHERE sink_table = 'dwd_payment_info'
),
joined AS (
    SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name AS line_sku_name,
           o.province_id, o.order_status, o.user_id, o.total_amount, o.activity_reduce_amount,
           o.coupon_reduce_amount, o.original_total_amount, o.feight_fee, l.split_activity_amount,
           l.split_coupon_amount, l.split_total_amount, o.create_time,
           strftime(o.create_time, '%Y-%m-%d') AS create_date, strftime(o.create_time, '%H') AS create_hour,
           l.create_time AS line_time
    FROM lines l JOIN orders o
      ON l.order_id = o.id
     AND l.create_time BETWEEN o.create_time - INTERVAL 5 SECOND AND o.create_time + INTERVAL 5 SECOND
    WHERE l.id IS NOT NULL AND l.order_id IS NOT NULL AND l.create_time IS NOT NULL
      AND o.id IS NOT NULL AND o.create_time IS NOT NULL
)"""

DIMENSIONS_CTE = """
state AS ({state}),
users AS (
    SELECT TRY_CAST(id AS BIGINT) AS u_id, data['gender'] AS user_gender,
           coalesce(CAST(trunc((DATE '2026-03-16' - try_strptime(data['birthday'], '%Y-%m-%d')::DATE) / 365) AS INTEGER), 0)
               AS user_age
    FROM state WHERE sink_table = 'dim_user_info'
),
provinces AS (
    SELECT TRY_CAST(id AS BIGINT) AS p_id, data['name'] AS province_name, data['area_code'] AS province_area_code,
           data['iso_code'] AS province_iso_code, data['iso_3166_2'] AS province_3166_2_code
    FROM state WHERE sink_table = 'dim_base_province'
),
skus AS (
    SELECT TRY_CAST(id AS BIGINT) AS k_id, data['sku_name'] AS sku_name, TRY_CAST(data['price'] AS DECIMAL(16,2)) AS sku_price,
           TRY_CAST(data['spu_id'] AS BIGINT) AS spu_id, TRY_CAST(data['tm_id'] AS BIGINT) AS tm_id,
           TRY_CAST(data['category3_id'] AS BIGINT) AS category3_id
    FROM state WHERE sink_table = 'dim_sku_info'
),
spus AS (SELECT TRY_CAST(id AS BIGINT) AS s_id, data['spu_name'] AS spu_name FROM state WHERE sink_table = 'dim_spu_info'),
tms AS (SELECT TRY_CAST(id AS BIGINT) AS t_id, data['tm_name'] AS tm_name FROM state WHERE sink_table = 'dim_base_trademark'),
c3s AS (SELECT TRY_CAST(id AS BIGINT) AS c_id, data['name'] AS category3_name FROM state WHERE sink_table = 'dim_base_category3'),
wide_left AS (
    SELECT j.*, u.u_id, u.user_gender, u.user_age, p.p_id, p.province_name, p.province_area_code,
           p.province_iso_code, p.province_3166_2_code, k.k_id,
           CASE WHEN k.k_id IS NOT NULL THEN k.sku_name ELSE j.line_sku_name END AS sku_name,
           k.spu_id, k.tm_id, k.category3_id, s.s_id, s.spu_name, t.t_id, t.tm_name, c.c_id, c.category3_name
    FROM joined j
    LEFT JOIN users u ON j.user_id = u.u_id
    LEFT JOIN provinces p ON j.province_id = p.p_id
    LEFT JOIN skus k ON j.sku_id = k.k_id
    LEFT JOIN spus s ON k.spu_id = s.s_id
    LEFT JOIN tms t ON k.tm_id = t.t_id
    LEFT JOIN c3s c ON k.category3_id = c.c_id
),
wide AS (
    SELECT * FROM wide_left
    WHERE u_id IS NOT NULL AND p_id IS NOT NULL AND k_id IS NOT NULL AND s_id IS NOT NULL
      AND t_id IS NOT NULL AND c_id IS NOT NULL
)"""


TRADE_CTES = (
    f"{ch_sql.CAPTURED_CTE}, {ch_sql.RULE_VERSIONS_CTE}, {ch_sql.ROUTED_CTE}, {ch_sql.DDL_CTE}, {ch_sql.DIM_CELLS_CTE}, "
    f"{TYPED_FACTS_CTE}, "
    + DIMENSIONS_CTE.format(state="WITH " + ch_sql.STATE_SELECT.format(records="dim_records").strip())
)

WIDE_SELECT = """detail_id, order_id, sku_id, order_price, sku_num, sku_name, province_id, order_status, user_id,
    total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee,
    split_activity_amount, split_coupon_amount, split_total_amount, create_time, create_date, create_hour,
    province_name, province_area_code, province_iso_code, province_3166_2_code, user_age, user_gender,
    spu_id, tm_id, category3_id, spu_name, tm_name, category3_name"""

ORDER_LINE_JOIN_SQL = f"""WITH {TRADE_CTES}
SELECT detail_id, order_id, sku_id, sku_num, split_total_amount, total_amount, create_time AS order_time, line_time
FROM joined"""

ORDER_WIDE_SQL = f"WITH {TRADE_CTES} SELECT {WIDE_SELECT} FROM wide"

ORDER_WIDE_LEFT_LOOKUP_SQL = f"""WITH {TRADE_CTES}
SELECT detail_id, order_id, sku_id, sku_name, province_id, user_id, total_amount, split_total_amount, create_time,
       province_name, CASE WHEN u_id IS NOT NULL THEN user_age END AS user_age, user_gender, spu_id, tm_id,
       category3_id, spu_name, tm_name, category3_name
FROM wide_left"""

LOOKUP_MISSES_SQL = f"""WITH {TRADE_CTES}
SELECT detail_id, order_id,
       list_filter([
           CASE WHEN u_id IS NULL THEN 'user' END, CASE WHEN p_id IS NULL THEN 'province' END,
           CASE WHEN k_id IS NULL THEN 'sku' END,
           CASE WHEN k_id IS NOT NULL AND s_id IS NULL THEN 'spu' END,
           CASE WHEN k_id IS NOT NULL AND t_id IS NULL THEN 'trademark' END,
           CASE WHEN k_id IS NOT NULL AND c_id IS NULL THEN 'category3' END], lambda x: x IS NOT NULL) AS missing
FROM wide_left WHERE detail_id NOT IN (SELECT detail_id FROM wide)"""

PAYMENT_WIDE_SQL = f"""WITH {TRADE_CTES}
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
       w.detail_id, w.order_id, w.sku_id, w.order_price, w.sku_num, w.sku_name, w.province_id, w.order_status,
       p.user_id, p.total_amount, w.activity_reduce_amount, w.coupon_reduce_amount, w.original_total_amount,
       w.feight_fee, w.split_activity_amount, w.split_coupon_amount, w.split_total_amount,
       w.create_time AS order_create_time, w.province_name, w.province_area_code, w.province_iso_code,
       w.province_3166_2_code, w.user_age, w.user_gender, w.spu_id, w.tm_id, w.category3_id, w.spu_name,
       w.tm_name, w.category3_name
FROM payments p JOIN wide w
  ON p.order_id = w.order_id AND w.create_time BETWEEN p.create_time - INTERVAL 15 MINUTE AND p.create_time
WHERE p.id IS NOT NULL AND p.create_time IS NOT NULL"""

DIRTY_CHANGE_RECORDS_SQL = f"""WITH {TRADE_CTES}
SELECT seq, split_part(topic, '.', 3) AS "table", 'capture' AS stage
FROM (SELECT * FROM db_changes UNION ALL SELECT * FROM catalog_changes)
WHERE split_part(topic, '.', 2) = 'shop' AND op <> 'd' AND after IS NULL
GROUP BY ALL
UNION ALL
SELECT seq, source_table AS "table", 'typing' AS stage FROM routed
WHERE sink_table IN ('dwd_order_info', 'dwd_order_detail', 'dwd_payment_info')
  AND (TRY_CAST(data['id'] AS BIGINT) IS NULL
       OR (sink_table <> 'dwd_order_info' AND TRY_CAST(data['order_id'] AS BIGINT) IS NULL)
       OR try_strptime(data['create_time'], {_TIME}) IS NULL)"""

TRADE_RECONCILIATION_DAY_SQL = f"""WITH {TRADE_CTES},
dirty AS ({DIRTY_CHANGE_RECORDS_SQL}),
records AS (
    SELECT seq, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS dt,
           CASE split_part(topic, '.', 3) WHEN 'order_detail' THEN 'line' ELSE 'payment' END AS kind,
           TRY_CAST(CASE split_part(topic, '.', 3) WHEN 'order_detail' THEN after['split_total_amount']
                                                   ELSE after['total_amount'] END AS DECIMAL(16,2)) AS amount
    FROM (SELECT * FROM db_changes UNION ALL SELECT * FROM catalog_changes)
    WHERE split_part(topic, '.', 2) = 'shop' AND split_part(topic, '.', 3) IN ('order_detail', 'payment_info') AND op IN ('c', 'r')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ts_ms) = 1
),
line_steps AS (
    SELECT l.seq, max(CASE WHEN o.id IS NULL THEN 1
                           WHEN l.create_time NOT BETWEEN o.create_time - INTERVAL 5 SECOND AND o.create_time + INTERVAL 5 SECOND THEN 2
                           WHEN u_id IS NULL OR p_id IS NULL OR s_id IS NULL OR t_id IS NULL OR c_id IS NULL THEN 3 ELSE 4 END) AS step
    FROM lines l LEFT JOIN orders o ON l.order_id = o.id AND o.create_time IS NOT NULL
    LEFT JOIN users u ON o.user_id = u_id LEFT JOIN provinces p ON o.province_id = p_id LEFT JOIN skus k ON l.sku_id = k_id
    LEFT JOIN spus s ON k.spu_id = s_id LEFT JOIN tms t ON k.tm_id = t_id LEFT JOIN c3s c ON k.category3_id = c_id
    GROUP BY l.seq
),
payment_steps AS (
    SELECT p.seq, max(CASE WHEN w.order_id IS NULL THEN 1
                           WHEN w.create_time NOT BETWEEN p.create_time - INTERVAL 15 MINUTE AND p.create_time THEN 2 ELSE 4 END) AS step
    FROM payments p LEFT JOIN wide w ON p.order_id = w.order_id GROUP BY p.seq
),
steps AS (SELECT * FROM line_steps UNION ALL SELECT * FROM payment_steps)
SELECT dt, kind,
       CASE WHEN r.seq IN (SELECT seq FROM dirty) THEN 'quarantined'
            ELSE ['unrouted', 'no_order', 'out_of_time', 'no_dimension', 'wide'][coalesce(step, 0) + 1] END AS outcome,
       count(*) AS n, CAST(sum(coalesce(amount, 0)) AS DECIMAL(26,2)) AS amount
FROM records r LEFT JOIN steps USING (seq) GROUP BY ALL"""
