"""Visitor operators over the page log: session entries, daily visitors, bounces, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNCE_TIMEOUT_MS = 10_000
SUMMARY_DELAY_MS = 11_000
WINDOW_MS = 10_000
SEQ_BLOCK = 1 << 16
MAX_BLOCKS = 100_000
HOUR_MS = 3_600_000


def is_entry(last_page_id: Column) -> Column:
    """A session entry has no previous page: absent, JSON null or exactly ''."""
    return last_page_id.isNull() | (last_page_id == "")


def entry_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(is_entry(F.col("last_page_id")))


def utc_day(ts_ms: Column) -> Column:
    return F.to_date(F.timestamp_millis(ts_ms))


def unique_visitors(pages: DataFrame) -> DataFrame:
    """First entry page of each device and UTC day by (ts, seq), passed on as the event.

    A min over a struct led by (ts, seq) is combined map-side, so a device with a very
    large share of traffic adds one partial row per task, not its whole history.
    """
    entries = entry_pages(pages).filter(F.col("mid").isNotNull())
    first = F.min(F.struct("ts", "seq", "page_id", "is_new", "ar", "ch", "vc"))
    return (
        entries.groupBy("mid", utc_day(F.col("ts")).alias("dt"))
        .agg(first.alias("f"))
        .select(
            F.col("f.seq").alias("seq"),
            "mid",
            "dt",
            F.col("f.page_id").alias("page_id"),
            F.col("f.ts").alias("ts"),
            F.col("f.is_new").alias("is_new"),
            F.col("f.ar").alias("ar"),
            F.col("f.ch").alias("ch"),
            F.col("f.vc").alias("vc"),
        )
    )


def sessions(pages: DataFrame) -> DataFrame:
    """One row per entry page of a device, with the pages up to its next entry page.

    Pages look for their entry within the device's hour first, and only the last entry of
    each hour is carried on to later hours, so a busy device's pages are sorted by hour and
    never all in one task. Pages before a device's first entry belong to no session.
    """
    entry = F.when(is_entry(F.col("last_page_id")), F.struct("ts", "seq"))
    hour = F.floor(F.col("ts") / HOUR_MS).alias("hour")
    placed = pages.filter(F.col("mid").isNotNull()).select("seq", "mid", "ch", "ts", "page_id", "during_time", hour, entry.alias("entry"))
    before = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = placed.groupBy("mid", "hour").agg(F.max("entry").alias("latest"))
    carried = hours.select("mid", "hour", F.max("latest").over(before).alias("carried"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    opened = placed.withColumn("opened", F.max("entry").over(so_far)).join(carried, ["mid", "hour"])
    opened = opened.withColumn("visit", F.coalesce("opened", "carried")["seq"]).filter(F.col("visit").isNotNull())
    path = F.array_sort(F.collect_list(F.struct("ts", "seq", "page_id")))
    return opened.groupBy(F.col("visit").alias("seq"), "mid").agg(
        F.max(F.when(F.col("seq") == F.col("visit"), F.col("ch"))).alias("ch"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_pages"),
        F.sum(F.coalesce("during_time", F.lit(0))).alias("dur_sum"),
        F.transform(path, lambda page: page["page_id"]).alias("page_ids"),
    )


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entry pages with no non-entry page of the same device in [t, t + timeout).

    Both sides are keyed by (device, time bucket of ``timeout_ms``). A follow-up page at
    time f can rescue entries in buckets floor(f / timeout) and the one before, so it is
    listed under both; the entry then needs one equi-join on its own bucket plus the
    exact range test. Keys stay fine-grained even for a device with a third of all
    traffic, and no device's history is gathered in one place.
    """

    def bucket(ts: Column) -> Column:
        return F.floor(ts / F.lit(timeout_ms))

    follow = (
        pages.filter(~is_entry(F.col("last_page_id")) & F.col("mid").isNotNull())
        .select(F.col("mid").alias("f_mid"), F.col("ts").alias("f_ts"))
        .distinct()
        .select("f_mid", "f_ts", F.explode(F.array(bucket(F.col("f_ts")), bucket(F.col("f_ts")) - 1)).alias("f_bucket"))
    )
    entries = entry_pages(pages).withColumn("bucket", bucket(F.col("ts")))
    cond = (
        (F.col("mid") == F.col("f_mid"))
        & (F.col("bucket") == F.col("f_bucket"))
        & (F.col("f_ts") >= F.col("ts"))
        & (F.col("f_ts") < F.col("ts") + F.lit(timeout_ms))
    )
    return entries.join(follow, cond, "left_anti").select("seq", "mid", "page_id", "ts", "is_new", "ar", "ch", "vc")


def running_max_before(df: DataFrame, order_col: str, value_col: str, block: int | None = None) -> DataFrame:
    """Adds ``prev_max``: the largest ``value_col`` over rows with a smaller ``order_col``.

    A two-level prefix scan: the rows are cut into blocks of ``order_col`` values, the
    block maxima are scanned in order (one small row per block), and each block is then
    scanned on its own. Without an explicit ``block`` the size grows with the range of
    ``order_col`` so that there are never more than ``MAX_BLOCKS`` blocks; no task sees
    more than one block of rows or the list of block maxima.
    """
    if block is None:
        bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
        span = (bounds["hi"] - bounds["lo"] + 1) if bounds["lo"] is not None else 1
        block = max(SEQ_BLOCK, -(-span // MAX_BLOCKS))
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    prior = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_inside", F.max(value_col).over(inside))
    return (
        scanned.join(prior, "_block")
        .withColumn("prev_max", F.greatest(F.col("_inside"), F.col("_prior")))
        .drop("_block", "_inside", "_prior")
    )


def late_pages(pages: DataFrame, delay_ms: int = SUMMARY_DELAY_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Page lines whose window has closed under the arrival-order watermark.

    The watermark of a line is the largest ts of earlier lines (by seq) minus
    ``delay_ms``; the line is late when its window end is at most that watermark.
    """
    scanned = running_max_before(pages.select("seq", "mid", "ts"), "seq", "ts")
    wm = F.col("prev_max") - F.lit(delay_ms)
    window_end = F.floor(F.col("ts") / F.lit(window_ms)) * F.lit(window_ms) + F.lit(window_ms)
    return (
        scanned.withColumn("watermark", wm)
        .filter(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("seq", "mid", "ts", "watermark", (F.col("watermark") + F.lit(delay_ms) - F.col("ts")).alias("lag_ms"))
    )
