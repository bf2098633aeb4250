"""Journeys: visits, returning devices, the purchase funnel and the course of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.ratios import round_half_up_ratio
from martflow.functions.values import as_long, as_money, as_time
from martflow.operators import changes as ch
from martflow.operators import logs as lg
from martflow.operators import visitors as vs
from martflow.plans import changes as change_jobs
from martflow.plans import logs as log_jobs
from martflow.session import use_utc
from martflow.sources import tables

#: Page or table whose users reach each step of the funnel.
PAGE_STEPS = {"home": "home_users", "good_detail": "detail_users"}
TABLE_STEPS = {"cart_info": "cart_users", "order_info": "order_users", "payment_info": "paid_users"}
#: Order status: the time at which an order first had it.
STATUS_TIMES = {"1002": "paid_time", "1003": "cancel_time", "1004": "finish_time"}


def shop_changes(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Changes of the named shop tables; the scan skips all others before copies are removed."""
    use_utc(spark)
    topics = [f"binlog.shop.{name}" for name in names]
    return ch.capture_changes(tables.db_changes(spark, data_dir).filter(F.col("topic").isin(*topics)))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with its length, time and path of pages."""
    return vs.sessions(lg.page_log(log_jobs.good_lines(spark, data_dir)))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the devices that were new on a day are back on each later day."""
    lines = log_jobs.good_lines(spark, data_dir)
    new = lg.first_claims(lines).select("mid", vs.utc_day(F.col("ts")).alias("cohort_dt"))
    entries = vs.entry_pages(lg.page_log(lines))
    active = entries.select("mid", vs.utc_day(F.col("ts")).alias("dt")).distinct()
    day_n = F.date_diff("dt", "cohort_dt")
    back = active.join(new, "mid").filter(day_n >= 0).groupBy("cohort_dt", day_n.alias("day_n"))
    sizes = new.groupBy("cohort_dt").agg(F.count("*").alias("cohort_size"))
    counted = back.agg(F.count("*").alias("active_devices")).join(sizes, "cohort_dt")
    percent = round_half_up_ratio(100 * F.col("active_devices"), F.col("cohort_size"), 2).cast("decimal(5,2)")
    return counted.select("cohort_dt", "day_n", "active_devices", "cohort_size", percent.alias("retention_pct"))


def purchase_funnel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users at each step from home page to payment, each step counted on its own."""
    pages = lg.page_log(log_jobs.good_lines(spark, data_dir)).filter(F.col("page_id").isin(*PAGE_STEPS))
    seen = pages.select(vs.utc_day(F.col("ts")).alias("dt"), F.col("page_id").alias("step"), as_long(F.col("uid")).alias("user"))
    inserts = shop_changes(spark, data_dir, *TABLE_STEPS).filter(F.col("type") == ch.INSERT)
    day = F.to_date(as_time(F.col("data")["create_time"]))
    done = inserts.select(day.alias("dt"), F.col("table").alias("step"), as_long(F.col("data")["user_id"]).alias("user"))
    users = seen.union(done).dropna().distinct()
    steps = PAGE_STEPS | TABLE_STEPS
    return users.groupBy("dt").agg(*[F.count_if(F.col("step") == step).alias(name) for step, name in steps.items()])


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course of every order: payment, cancellation, completion, refunds and comments."""
    status, changed = F.col("data")["order_status"], as_time(F.col("data")["operate_time"])
    first = lambda code: F.min_by(changed, F.when(status == code, F.col("seq")))
    changes = shop_changes(spark, data_dir, "order_info").withColumn("order_id", as_long(F.col("data")["id"]))
    times = changes.groupBy("order_id").agg(*[first(code).alias(name) for code, name in STATUS_TIMES.items()])

    def records(table: str, amount: str | None = None) -> DataFrame:
        image = F.col("image")
        value = as_money(image[amount]) if amount else F.lit(None).cast("decimal(16,2)")
        latest = ch.latest_images(shop_changes(spark, data_dir, table), table)
        return latest.select(as_long(image["order_id"]).alias("order_id"), F.lit(table).alias("of"), value.alias("amount"))

    linked = records("order_detail").union(records("payment_info", "total_amount"))
    linked = linked.union(records("order_refund_info", "refund_amount")).union(records("comment_info"))
    number = lambda table: F.count_if(F.col("of") == table)
    amount = lambda table: F.sum(F.when(F.col("of") == table, F.col("amount")))
    totals = {
        "n_lines": number("order_detail"),
        "n_payments": number("payment_info"),
        "paid_amount": amount("payment_info"),
        "n_refunds": number("order_refund_info"),
        "refund_amount": amount("order_refund_info"),
        "n_comments": number("comment_info"),
    }
    counted = linked.groupBy("order_id").agg(*[total.alias(name) for name, total in totals.items()])
    orders = change_jobs.order_current_state(spark, data_dir).join(times, "order_id", "left").join(counted, "order_id", "left")
    seconds: Column = F.unix_timestamp("paid_time") - F.unix_timestamp("create_time")
    return orders.select(
        "order_id", "order_status", "user_id", "total_amount", "create_time", *STATUS_TIMES.values(), seconds.alias("seconds_to_pay"),
        *[F.coalesce(name, F.lit(0).cast("decimal(26,2)" if "amount" in name else "long")).alias(name) for name in totals],
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

VISIT_SESSIONS_SQL = f"""WITH {log_jobs.PARSED_CTE},
placed AS (
    SELECT *, last_value(CASE WHEN last_page_id IS NULL OR last_page_id = '' THEN seq END IGNORE NULLS)
                  OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
    FROM pages WHERE mid IS NOT NULL
)
SELECT visit AS seq, any_value(mid) AS mid, max(CASE WHEN seq = visit THEN ch END) AS ch, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS n_pages, CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum,
       list(page_id ORDER BY ts, seq) AS page_ids
FROM placed WHERE visit IS NOT NULL GROUP BY visit"""

DEVICE_RETENTION_SQL = f"""WITH {log_jobs.PARSED_CTE},
new_devices AS (
    SELECT mid, CAST(to_timestamp(ts / 1000) AS DATE) AS cohort_dt FROM events WHERE is_new = '1' AND mid IS NOT NULL
),
active AS (SELECT DISTINCT mid, CAST(to_timestamp(ts / 1000) AS DATE) AS dt FROM entries),
sizes AS (SELECT cohort_dt, count(*) AS cohort_size FROM new_devices GROUP BY ALL)
SELECT cohort_dt, CAST(dt - cohort_dt AS INTEGER) AS day_n, count(*) AS active_devices, cohort_size,
       CAST(((20000 * count(*) + cohort_size) // (2 * cohort_size)) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM active JOIN new_devices USING (mid) JOIN sizes USING (cohort_dt)
WHERE dt >= cohort_dt GROUP BY cohort_dt, dt, cohort_size"""

PURCHASE_FUNNEL_DAY_SQL = f"""WITH {log_jobs.PARSED_CTE}, {change_jobs.CAPTURED_CTE},
steps AS (
    SELECT CAST(to_timestamp(ts / 1000) AS DATE) AS dt, page_id AS step, TRY_CAST(uid AS BIGINT) AS user_id FROM pages
    UNION ALL
    SELECT CAST(try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE), "table", TRY_CAST(data['user_id'] AS BIGINT)
    FROM captured WHERE type = 'insert'
)
SELECT dt, {", ".join(f"count(DISTINCT user_id) FILTER (step = '{step}') AS {name}" for step, name in (PAGE_STEPS | TABLE_STEPS).items())}
FROM steps
WHERE dt IS NOT NULL AND user_id IS NOT NULL AND step IN ('home', 'good_detail', 'cart_info', 'order_info', 'payment_info')
GROUP BY dt"""

ORDER_LIFECYCLE_SQL = f"""WITH {change_jobs.CAPTURED_CTE},
keyed AS (
    SELECT "table", seq, type, data, CASE WHEN type = 'delete' THEN before['id'] ELSE data['id'] END AS id FROM captured
),
latest AS (
    SELECT "table", id, arg_max(type, seq) AS type, arg_max(data, seq) AS image FROM keyed WHERE id IS NOT NULL GROUP BY ALL
),
records AS (
    SELECT "table", TRY_CAST(image['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(image['total_amount'] AS DECIMAL(16,2)) AS paid, TRY_CAST(image['refund_amount'] AS DECIMAL(16,2)) AS refunded
    FROM latest WHERE type <> 'delete'
),
totals AS (
    SELECT order_id, count(*) FILTER ("table" = 'order_detail') AS n_lines,
           count(*) FILTER ("table" = 'payment_info') AS n_payments, sum(paid) FILTER ("table" = 'payment_info') AS paid_amount,
           count(*) FILTER ("table" = 'order_refund_info') AS n_refunds,
           sum(refunded) FILTER ("table" = 'order_refund_info') AS refund_amount,
           count(*) FILTER ("table" = 'comment_info') AS n_comments
    FROM records GROUP BY order_id
),
firsts AS (
    SELECT TRY_CAST(data['id'] AS BIGINT) AS order_id, data['order_status'] AS status,
           try_strptime(data['operate_time'], '%Y-%m-%d %H:%M:%S') AS at
    FROM captured WHERE "table" = 'order_info'
    QUALIFY row_number() OVER (PARTITION BY data['id'], data['order_status'] ORDER BY seq) = 1
),
orders AS (
    SELECT TRY_CAST(id AS BIGINT) AS order_id, image FROM latest
    WHERE "table" = 'order_info' AND type <> 'delete' AND TRY_CAST(id AS BIGINT) IS NOT NULL
)
SELECT o.order_id, image['order_status'] AS order_status, TRY_CAST(image['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(image['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       p.at AS paid_time, c.at AS cancel_time, f.at AS finish_time,
       date_diff('second', try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S'), p.at) AS seconds_to_pay,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_payments, 0) AS n_payments,
       CAST(coalesce(paid_amount, 0) AS DECIMAL(26,2)) AS paid_amount, coalesce(n_refunds, 0) AS n_refunds,
       CAST(coalesce(refund_amount, 0) AS DECIMAL(26,2)) AS refund_amount, coalesce(n_comments, 0) AS n_comments
FROM orders o LEFT JOIN totals t ON t.order_id = o.order_id
LEFT JOIN firsts p ON p.order_id = o.order_id AND p.status = '1002'
LEFT JOIN firsts c ON c.order_id = o.order_id AND c.status = '1003'
LEFT JOIN firsts f ON f.order_id = o.order_id AND f.status = '1004'"""
