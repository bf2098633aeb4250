"""Trade facts: typing, the order-line and payment interval joins, and dimension lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import age_in_years
from martflow.functions.values import as_long, as_money, as_time
from martflow.operators.joins import SMALL_TABLE_ROWS, heavy_keys, lookup_join
from martflow.sources.stage import stage

ORDER_TOPIC = "dwd_order_info"
LINE_TOPIC = "dwd_order_detail"
PAYMENT_TOPIC = "dwd_payment_info"

LINE_BEFORE = "5 seconds"
LINE_AFTER = "5 seconds"
PAYMENT_WITHIN = "15 minutes"
AGE_AS_OF = "2026-03-16"

ORDER_MONEY = ("total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee")
LINE_MONEY = ("order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount")

# Columns one partial wide row may take from another (the split amounts never are).
FILLABLE = (
    "order_status", "create_time", "create_date", "coupon_reduce_amount", "activity_reduce_amount",
    "original_total_amount", "feight_fee", "total_amount", "user_id", "sku_id", "sku_name", "order_price", "sku_num",
)


def _d(name: str) -> Column:
    return F.col("data").getItem(name)


def facts(routed: DataFrame, topic: str) -> DataFrame:
    return routed.filter(F.col("sink_table") == topic)


def typed_orders(routed: DataFrame) -> DataFrame:
    """Order facts typed; adds ``create_date`` ('yyyy-MM-dd') and ``create_hour`` ('HH')."""
    o = facts(routed, ORDER_TOPIC).select(
        "seq",
        as_long(_d("id")).alias("id"),
        as_long(_d("province_id")).alias("province_id"),
        as_long(_d("user_id")).alias("user_id"),
        _d("order_status").alias("order_status"),
        *[as_money(_d(c)).alias(c) for c in ORDER_MONEY],
        as_time(_d("expire_time")).alias("expire_time"),
        as_time(_d("create_time")).alias("create_time"),
        as_time(_d("operate_time")).alias("operate_time"),
    )
    return o.filter(F.col("id").isNotNull() & F.col("create_time").isNotNull()).select(
        "*",
        F.date_format("create_time", "yyyy-MM-dd").alias("create_date"),
        F.date_format("create_time", "HH").alias("create_hour"),
    )


def typed_lines(routed: DataFrame) -> DataFrame:
    """Order-line facts typed; lines without a parsable id, order id or time are left out."""
    d = facts(routed, LINE_TOPIC).select(
        "seq",
        as_long(_d("id")).alias("id"),
        as_long(_d("order_id")).alias("order_id"),
        as_long(_d("sku_id")).alias("sku_id"),
        _d("sku_name").alias("sku_name"),
        as_long(_d("sku_num")).alias("sku_num"),
        *[as_money(_d(c)).alias(c) for c in LINE_MONEY],
        as_time(_d("create_time")).alias("create_time"),
    )
    return d.filter(F.col("id").isNotNull() & F.col("order_id").isNotNull() & F.col("create_time").isNotNull())


def typed_payments(routed: DataFrame) -> DataFrame:
    p = facts(routed, PAYMENT_TOPIC).select(
        "seq",
        as_long(_d("id")).alias("id"),
        as_long(_d("order_id")).alias("order_id"),
        as_long(_d("user_id")).alias("user_id"),
        as_money(_d("total_amount")).alias("total_amount"),
        _d("subject").alias("subject"),
        _d("payment_type").alias("payment_type"),
        as_time(_d("create_time")).alias("create_time"),
        as_time(_d("callback_time")).alias("callback_time"),
    )
    return p.filter(F.col("id").isNotNull() & F.col("order_id").isNotNull() & F.col("create_time").isNotNull())


def untyped_trade_facts(routed: DataFrame) -> DataFrame:
    """Trade facts set aside because a key value or the time is absent or does not parse."""
    bad_id = as_long(_d("id")).isNull()
    bad_order = as_long(_d("order_id")).isNull()
    bad_time = as_time(_d("create_time")).isNull()
    is_order = F.col("sink_table") == ORDER_TOPIC
    reason = (
        F.when(bad_id, F.lit("id missing or not an integer"))
        .when(~is_order & bad_order, F.lit("order_id missing or not an integer"))
        .when(bad_time, F.lit("create_time missing or not a time"))
    )
    return (
        routed.filter(F.col("sink_table").isin(ORDER_TOPIC, LINE_TOPIC, PAYMENT_TOPIC))
        .select("seq", F.col("source_table").alias("table"), F.lit("typing").alias("stage"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def join_lines_to_orders(orders: DataFrame, lines: DataFrame, before: str = LINE_BEFORE, after: str = LINE_AFTER) -> DataFrame:
    """Inner interval join: line time within [order time - before, order time + after].

    The equality on the order id keeps it a hash/sort-merge join; the time range is a
    residual condition, and in a stream it is also what bounds the join state.
    Columns are prefixed ``o_`` and ``l_``.
    """
    o = orders.select([F.col(c).alias(f"o_{c}") for c in orders.columns])
    l = lines.select([F.col(c).alias(f"l_{c}") for c in lines.columns])
    cond = (
        (F.col("l_order_id") == F.col("o_id"))
        & (F.col("l_create_time") >= F.col("o_create_time") - F.expr(f"INTERVAL {before}"))
        & (F.col("l_create_time") <= F.col("o_create_time") + F.expr(f"INTERVAL {after}"))
    )
    return l.join(o, cond)


def order_line_rows(joined: DataFrame) -> DataFrame:
    """Order lines beside their order, before any dimension lookup; create_time is the order's."""
    return joined.select(
        F.col("l_id").alias("detail_id"),
        F.col("l_order_id").alias("order_id"),
        F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("order_price"),
        F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"),
        F.col("o_province_id").alias("province_id"),
        F.col("o_order_status").alias("order_status"),
        F.col("o_user_id").alias("user_id"),
        *[F.col(f"o_{c}").alias(c) for c in ORDER_MONEY[:1]],
        *[F.col(f"o_{c}").alias(c) for c in ORDER_MONEY[1:]],
        F.col("l_split_activity_amount").alias("split_activity_amount"),
        F.col("l_split_coupon_amount").alias("split_coupon_amount"),
        F.col("l_split_total_amount").alias("split_total_amount"),
        F.col("o_create_time").alias("create_time"),
        F.col("o_create_date").alias("create_date"),
        F.col("o_create_hour").alias("create_hour"),
        F.col("l_create_time").alias("line_time"),
    )


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def dimension(state: DataFrame, table: str) -> DataFrame:
    """One dimension table from the keyed dimension state: (id text, data map)."""
    return state.filter(F.col("sink_table") == table).select("id", "data")


def user_dimension(state: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    u = dimension(state, "dim_user_info")
    return u.select(
        as_long(F.col("id")).alias("u_id"),
        age_in_years(_d("birthday"), as_of).alias("user_age"),
        _d("gender").alias("user_gender"),
        F.lit(True).alias("u_found"),
    ).filter(F.col("u_id").isNotNull())


def province_dimension(state: DataFrame) -> DataFrame:
    p = dimension(state, "dim_base_province")
    return p.select(
        as_long(F.col("id")).alias("p_id"),
        _d("name").alias("province_name"),
        _d("area_code").alias("province_area_code"),
        _d("iso_code").alias("province_iso_code"),
        _d("iso_3166_2").alias("province_3166_2_code"),
        F.lit(True).alias("p_found"),
    ).filter(F.col("p_id").isNotNull())


def products(state: DataFrame, how: str = "inner") -> DataFrame:
    """The product snowflake joined once: sku with its spu, trademark and category names.

    With ``how='inner'`` a sku whose spu, trademark or category row is missing is left
    out; with ``how='left'`` it stays with nulls and ``*_found`` flags tell what was found.
    """
    sku = dimension(state, "dim_sku_info").select(
        as_long(F.col("id")).alias("k_id"),
        _d("sku_name").alias("dim_sku_name"),
        as_money(_d("price")).alias("sku_price"),
        as_long(_d("spu_id")).alias("spu_id"),
        as_long(_d("tm_id")).alias("tm_id"),
        as_long(_d("category3_id")).alias("category3_id"),
        F.lit(True).alias("k_found"),
    ).filter(F.col("k_id").isNotNull())
    spu = dimension(state, "dim_spu_info").select(
        as_long(F.col("id")).alias("s_id"), _d("spu_name").alias("spu_name"), F.lit(True).alias("s_found")
    )
    tm = dimension(state, "dim_base_trademark").select(
        as_long(F.col("id")).alias("t_id"), _d("tm_name").alias("tm_name"), F.lit(True).alias("t_found")
    )
    c3 = dimension(state, "dim_base_category3").select(
        as_long(F.col("id")).alias("c_id"), _d("name").alias("category3_name"), F.lit(True).alias("c_found")
    )
    out = (
        sku.join(spu, F.col("spu_id") == F.col("s_id"), how)
        .join(tm, F.col("tm_id") == F.col("t_id"), how)
        .join(c3, F.col("category3_id") == F.col("c_id"), how)
    )
    return out.drop("s_id", "t_id", "c_id")


def enrich_orders(rows: DataFrame, state: DataFrame, how: str = "inner", as_of: str = AGE_AS_OF,
                  broadcast_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """User, province and product lookups for wide order rows.

    ``how='inner'`` drops a row on any miss; ``how='left'`` keeps it with nulls, keeps the
    line's own sku name when the sku row is missing, and exposes ``*_found`` flags.

    Dimensions are broadcast if all of them together have at most ``broadcast_rows`` rows.
    Beyond that the rows are shuffled, and those of a user or sku with very many orders are
    split over several tasks.
    """
    u = user_dimension(state, as_of).withColumnRenamed("u_id", "user_id")
    k = products(state, how).withColumnRenamed("k_id", "sku_id")
    p = province_dimension(state).withColumnRenamed("p_id", "province_id")
    if state.count() <= broadcast_rows:
        out = rows.join(F.broadcast(u), "user_id", how).join(F.broadcast(k), "sku_id", how)
    else:
        rows = stage(rows, "order-lines")
        out = lookup_join(rows, u, "user_id", F.col("detail_id"), how, heavy_keys(rows, "user_id"))
        out = lookup_join(out, k, "sku_id", F.col("detail_id"), how, heavy_keys(rows, "sku_id"))
    out = out.join(p, "province_id", how)
    sku_name = F.when(F.col("k_found"), F.col("dim_sku_name")).otherwise(F.col("sku_name"))
    return out.withColumn("sku_name", sku_name).drop("dim_sku_name")


WIDE_COLUMNS = (
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id", "order_status", "user_id",
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "create_time", "create_date", "create_hour",
    "province_name", "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)


def order_wide(orders: DataFrame, lines: DataFrame, state: DataFrame, how: str = "inner", as_of: str = AGE_AS_OF) -> DataFrame:
    """Wide order rows: the interval join of lines to orders, then the dimension lookups."""
    rows = order_line_rows(join_lines_to_orders(orders, lines))
    return enrich_orders(rows, state, how, as_of)


def missing_dimensions(left_wide: DataFrame) -> DataFrame:
    """Rows of the left-lookup wide table that inner lookups drop, naming what was missing."""

    def found(flag: str) -> Column:
        return F.coalesce(F.col(flag), F.lit(False))

    sku = found("k_found")
    names = F.array(
        F.when(~found("u_found"), F.lit("user")),
        F.when(~found("p_found"), F.lit("province")),
        F.when(~sku, F.lit("sku")),
        F.when(sku & ~found("s_found"), F.lit("spu")),
        F.when(sku & ~found("t_found"), F.lit("trademark")),
        F.when(sku & ~found("c_found"), F.lit("category3")),
    )
    missing = F.filter(names, lambda x: x.isNotNull())
    return left_wide.select("detail_id", "order_id", missing.alias("missing")).filter(F.size("missing") > 0)


PAYMENT_WIDE_TAIL = (
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id", "order_status", "user_id",
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "order_create_time", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id",
    "category3_id", "spu_name", "tm_name", "category3_name",
)


def payment_wide(payments: DataFrame, wide: DataFrame, within: str = PAYMENT_WITHIN) -> DataFrame:
    """Each payment beside the wide rows of its order placed within ``within`` before it.

    The payment's ``total_amount`` and ``user_id`` replace the order's.
    """
    p = payments.select(
        F.col("id").alias("payment_id"),
        F.col("order_id").alias("p_order_id"),
        F.col("user_id").alias("p_user_id"),
        F.col("total_amount").alias("p_total_amount"),
        "subject",
        "payment_type",
        F.col("create_time").alias("payment_create_time"),
        "callback_time",
    )
    w = wide.withColumnRenamed("create_time", "order_create_time")
    cond = (
        (F.col("order_id") == F.col("p_order_id"))
        & (F.col("order_create_time") >= F.col("payment_create_time") - F.expr(f"INTERVAL {within}"))
        & (F.col("order_create_time") <= F.col("payment_create_time"))
    )
    joined = p.join(w, cond).withColumn("user_id", F.col("p_user_id")).withColumn("total_amount", F.col("p_total_amount"))
    return joined.select(
        "payment_id", "subject", "payment_type", "payment_create_time", "callback_time", *PAYMENT_WIDE_TAIL
    )


def fill_missing(wide: DataFrame, other: DataFrame, on: str = "detail_id") -> DataFrame:
    """Fill null columns of partial wide rows from a second partial row of the same line.

    Only the columns in ``FILLABLE`` are filled; the split amounts keep their own value.
    """
    o = other.select(F.col(on).alias("_other_key"), *[F.col(c).alias(f"_other_{c}") for c in FILLABLE if c in other.columns])
    joined = wide.join(o, F.col(on) == F.col("_other_key"), "left")
    for c in FILLABLE:
        if c in wide.columns and f"_other_{c}" in o.columns:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_other_{c}")))
    return joined.select(*wide.columns)
