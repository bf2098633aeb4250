"""Windowed summaries: visitors, products, provinces and search words.

Each summary is one row per non-empty (window, key) with the window bounds ``stt`` and
``edt``. The same code serves ten-second windows and whole-day backfills, and runs
unchanged on a streaming DataFrame once its inputs carry watermarks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import TEN_SECONDS, event_time, event_time_seconds, tumble
from martflow.functions.values import as_long, as_money, as_time
from martflow.functions.words import split_words
from martflow.operators.visitors import is_entry

SEARCH = "SEARCH"
AMOUNT = "decimal(26,2)"


def _window_bounds() -> list[Column]:
    return [F.col("w.start").alias("stt"), F.col("w.end").alias("edt")]


def emission_millis() -> Column:
    """Emission time of summary rows in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


# ---------------------------------------------------------------------------
# Visitors
# ---------------------------------------------------------------------------

VISITOR_DIMS = ("vc", "ch", "ar", "is_new")
VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def _visitor_rows(df: DataFrame, uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> DataFrame:
    return df.select(
        "ts",
        *VISITOR_DIMS,
        uv.cast("bigint").alias("uv_ct"),
        pv.cast("bigint").alias("pv_ct"),
        sv.cast("bigint").alias("sv_ct"),
        uj.cast("bigint").alias("uj_ct"),
        dur.cast("bigint").alias("dur_sum"),
    )


def visitor_measures(pages: DataFrame, visitors: DataFrame, bounce_rows: DataFrame) -> DataFrame:
    """One shape for all visitor contributions; page views and sessions come from one scan."""
    zero = F.lit(0)
    page_rows = _visitor_rows(
        pages,
        zero,
        F.lit(1),
        F.when(is_entry(F.col("last_page_id")), 1).otherwise(0),
        zero,
        F.coalesce(F.col("during_time"), zero),
    )
    uv_rows = _visitor_rows(visitors, F.lit(1), zero, zero, zero, zero)
    uj_rows = _visitor_rows(bounce_rows, zero, zero, zero, F.lit(1), zero)
    return page_rows.unionByName(uv_rows).unionByName(uj_rows)


def visitor_stats(measures: DataFrame, size: str = TEN_SECONDS) -> DataFrame:
    """Sums per (window, vc, ch, ar, is_new); ts is the earliest contributing ts."""
    timed = measures.withColumn("t", event_time(F.col("ts")))
    return (
        timed.groupBy(tumble(F.col("t"), size).alias("w"), *VISITOR_DIMS)
        .agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES], F.min("ts").alias("ts"))
        .select(*_window_bounds(), *VISITOR_DIMS, *VISITOR_MEASURES, "ts")
    )


# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------

COUNTS = ("display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct")
AMOUNTS = ("order_amount", "payment_amount", "refund_amount")
ORDER_KINDS = {"order": "order_ct", "payment": "paid_order_ct", "refund": "refund_order_ct"}


def _product_rows(df: DataFrame, sku: Column, ts_ms: Column, kind: str | None = None, order_id: Column | None = None,
                  **measures: Column) -> DataFrame:
    cols = [sku.alias("sku_id"), ts_ms.alias("ts")]
    cols += [measures.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    cols += [measures.get(c, F.lit(0)).cast("decimal(16,2)").alias(c) for c in AMOUNTS]
    cols += [F.lit(kind).cast("string").alias("kind"), (order_id if order_id is not None else F.lit(None)).cast("bigint").alias("order_id")]
    return df.select(*cols).filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull())


def product_measures(
    displays: DataFrame | None,
    pages: DataFrame | None,
    favors: DataFrame | None,
    carts: DataFrame | None,
    wide: DataFrame | None,
    payments_wide: DataFrame | None,
    refunds: DataFrame | None,
    comments: DataFrame | None,
) -> DataFrame:
    """All product contributions in one shape: (sku_id, ts ms, counts, amounts, kind, order_id).

    ``favors``, ``carts``, ``refunds`` and ``comments`` are routed fact records with a
    ``data`` map; ``wide`` and ``payments_wide`` are typed wide rows. Unparsable skus or
    times are skipped. A source given as None contributes nothing.
    """
    one = F.lit(1)

    def d(key: str) -> Column:
        return F.col("data").getItem(key)

    fact_ms = F.unix_millis(as_time(d("create_time")))
    parts = []
    if displays is not None:
        parts.append(_product_rows(
            displays.filter(F.col("item_type") == "sku_id"), as_long(F.col("item")), F.col("page_ts"), display_ct=one
        ))
    if pages is not None:
        parts.append(_product_rows(
            pages.filter((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")),
            as_long(F.col("item")),
            F.col("ts"),
            click_ct=one,
        ))
    if favors is not None:
        parts.append(_product_rows(favors, as_long(d("sku_id")), fact_ms, favor_ct=one))
    if carts is not None:
        parts.append(_product_rows(carts, as_long(d("sku_id")), fact_ms, cart_ct=one))
    if wide is not None:
        parts.append(_product_rows(
            wide,
            F.col("sku_id"),
            F.unix_millis(F.col("create_time")),
            "order",
            F.col("order_id"),
            order_sku_num=F.col("sku_num"),
            order_amount=F.col("total_amount"),
        ))
    if payments_wide is not None:
        parts.append(_product_rows(
            payments_wide,
            F.col("sku_id"),
            F.unix_millis(F.col("payment_create_time")),
            "payment",
            F.col("order_id"),
            payment_amount=F.col("split_total_amount"),
        ))
    if refunds is not None:
        parts.append(_product_rows(
            refunds, as_long(d("sku_id")), fact_ms, "refund", as_long(d("order_id")), refund_amount=as_money(d("refund_amount"))
        ))
    if comments is not None:
        parts.append(_product_rows(
            comments,
            as_long(d("sku_id")),
            fact_ms,
            comment_ct=one,
            good_comment_ct=F.when(d("appraise") == "1201", 1).otherwise(0),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_stats(measures: DataFrame, size: str = TEN_SECONDS) -> DataFrame:
    """Sums and exact distinct order counts per (window, sku).

    Two aggregations instead of COUNT(DISTINCT): first per (window, sku, order id), which
    combines map-side and spreads a hot sku over its orders, then per (window, sku).
    """
    timed = measures.withColumn("t", event_time(F.col("ts")))
    per_order = timed.groupBy(tumble(F.col("t"), size).alias("w"), "sku_id", "order_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS + AMOUNTS],
        F.min("ts").alias("ts"),
        *[F.max(F.when(F.col("kind") == k, 1).otherwise(0)).alias(f"has_{k}") for k in ORDER_KINDS],
    )

    def counted(kind: str) -> Column:
        return F.sum(F.when(F.col("order_id").isNotNull(), F.col(f"has_{kind}")).otherwise(0))

    return per_order.groupBy("w", "sku_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        *[F.sum(c).cast(AMOUNT).alias(c) for c in AMOUNTS],
        *[counted(k).cast("bigint").alias(name) for k, name in ORDER_KINDS.items()],
        F.min("ts").alias("ts"),
    ).select(*_window_bounds(), "sku_id", *COUNTS, *AMOUNTS, *ORDER_KINDS.values(), "ts")


PRODUCT_COLUMNS = (
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id",
    "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
    "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct", "ts",
)


def enrich_products(stats: DataFrame, product_dims: DataFrame) -> DataFrame:
    """Product names and ids looked up after aggregation, one row per (window, sku)."""
    joined = stats.join(product_dims, F.col("sku_id") == F.col("k_id"))
    return joined.withColumnRenamed("dim_sku_name", "sku_name").select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------------------
# Provinces
# ---------------------------------------------------------------------------

PROVINCE_DIMS = ("province_id", "province_name", "province_area_code", "province_iso_code", "province_3166_2_code")


def province_stats(wide: DataFrame, size: str = TEN_SECONDS, amount: str = "total_amount", distinct_orders: bool = False,
                   ts: Column | None = None) -> DataFrame:
    """Order lines and amounts per (window, province) of the order's create_time.

    By default every line counts and adds its order's ``total_amount``; pass
    ``amount='split_total_amount', distinct_orders=True`` to add line amounts and count
    each order once (two aggregations, the first per order).
    """
    w = tumble(F.col("create_time"), size).alias("w")
    if distinct_orders:
        per_order = wide.groupBy(w, *PROVINCE_DIMS, "order_id").agg(F.sum(amount).alias("amount"))
        out = per_order.groupBy("w", *PROVINCE_DIMS).agg(
            F.sum("amount").cast(AMOUNT).alias("order_amount"), F.count("order_id").alias("order_count")
        )
    else:
        out = wide.groupBy(w, *PROVINCE_DIMS).agg(
            F.sum(amount).cast(AMOUNT).alias("order_amount"), F.count(F.lit(1)).alias("order_count")
        )
    return out.select(*_window_bounds(), *PROVINCE_DIMS, "order_amount", "order_count", (ts if ts is not None else emission_millis()).alias("ts"))


# ---------------------------------------------------------------------------
# Search words
# ---------------------------------------------------------------------------


def search_phrases(pages: DataFrame) -> DataFrame:
    """Pages reached from search: ``item`` is the phrase; its item_type is not checked."""
    return pages.filter((F.col("last_page_id") == "search") & F.col("item").isNotNull())


def search_words(pages: DataFrame, dictionary=None) -> DataFrame:
    """One row per word occurrence: (seq, ts, pos, word); repeats kept."""
    phrases = search_phrases(pages)
    return phrases.select("seq", "ts", F.posexplode(split_words(F.col("item"), dictionary)).alias("i", "word")).select(
        "seq", "ts", (F.col("i") + 1).cast("int").alias("pos"), "word"
    )


def keyword_stats(words: DataFrame, size: str = TEN_SECONDS, source: str = SEARCH, ts: Column | None = None) -> DataFrame:
    """Occurrences per (window, word); event time is ts cut to whole seconds."""
    timed = words.withColumn("t", event_time_seconds(F.col("ts")))
    counted = timed.groupBy(tumble(F.col("t"), size).alias("w"), F.col("word").alias("keyword")).agg(
        F.count(F.lit(1)).alias("ct")
    )
    return counted.select(
        "keyword", "ct", F.lit(source).alias("source"), *_window_bounds(), (ts if ts is not None else emission_millis()).alias("ts")
    )


#: Where a product's words count, and the measure of the product summary that counts them.
PRODUCT_SOURCES = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}


def product_keywords(products: DataFrame, ts: Column | None = None) -> DataFrame:
    """Words of the product names in a product summary, counted per window and source.

    Each occurrence of a word in ``spu_name`` adds the row's clicks, carts and orders, so
    an order of two products that share a word counts twice. Sums of 0 give no row.
    """
    counts = F.array(*[F.struct(F.lit(source).alias("source"), F.col(measure).alias("n")) for source, measure in PRODUCT_SOURCES.items()])
    words = products.select("stt", "edt", F.explode(split_words(F.col("spu_name"))).alias("keyword"), counts.alias("counts"))
    each = words.select("stt", "edt", "keyword", F.inline("counts")).filter("n > 0")
    summed = each.groupBy("stt", "edt", "keyword", "source").agg(F.sum("n").alias("ct"))
    return summed.select("keyword", "ct", "source", "stt", "edt", (ts if ts is not None else emission_millis()).alias("ts"))
