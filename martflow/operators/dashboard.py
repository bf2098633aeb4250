"""Dashboard queries over the stored summaries, each for one UTC day.

A day is selected by the start of the summary window. The filter is written as a
half-open range on ``stt`` so that it reaches the scan, and prunes the ``dt``
partitions when the summaries are read from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.ratios import round_half_up_ratio

TOTAL = "decimal(38,2)"
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def on_day(stt: Column, day: str) -> Column:
    start = _dt.date.fromisoformat(day)
    end = start + _dt.timedelta(days=1)
    return (stt >= F.lit(f"{start} 00:00:00").cast("timestamp")) & (stt < F.lit(f"{end} 00:00:00").cast("timestamp"))


def day_rows(summary: DataFrame, day: str) -> DataFrame:
    return summary.filter(on_day(F.col("stt"), day))


def gmv(product_stats: DataFrame, day: str) -> DataFrame:
    """Total order amount of the day; 0, never null, on an empty day."""
    total = F.coalesce(F.sum("order_amount"), F.lit(0)).cast(TOTAL)
    return day_rows(product_stats, day).agg(total.alias("gmv"))


def gmv_of_lines(wide: DataFrame, day: str) -> DataFrame:
    """Total line amount of the wide order rows whose order was created on the day."""
    total = F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(TOTAL)
    return wide.filter(on_day(F.col("create_time"), day)).agg(total.alias("gmv"))


def province_sales(province_stats: DataFrame, day: str) -> DataFrame:
    """Amount per (province id, name) of the day; shows name and amount, unordered."""
    return (
        day_rows(province_stats, day)
        .groupBy("province_id", "province_name")
        .agg(F.sum("order_amount").cast(TOTAL).alias("order_amount"))
        .select("province_name", "order_amount")
    )


VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def visitors_by_new_flag(visitor_stats: DataFrame, day: str) -> DataFrame:
    return (
        day_rows(visitor_stats, day)
        .groupBy("is_new")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES])
    )


def visit_ratios(uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> dict[str, Column]:
    """Bounce rate (%), seconds per visit and pages per visit, half-up, 0 when uv or sv is 0.

    Seconds per visit is rounded to whole milliseconds first, then to one decimal of a
    second, as the dashboard always reported it.
    """
    empty = (uv == 0) | (sv == 0)
    zero = F.lit(0).cast(TOTAL)

    def guard(c: Column) -> Column:
        return F.when(empty, zero).otherwise(c.cast(TOTAL))

    millis = round_half_up_ratio(dur, sv, 0)
    return {
        "bounce_rate": guard(round_half_up_ratio(uj * F.lit(100), sv, 2)),
        "seconds_per_visit": guard(round_half_up_ratio(millis, F.lit(1000), 1)),
        "pages_per_visit": guard(round_half_up_ratio(pv, sv, 2)),
    }


def comparison_sums() -> list[Column]:
    """Sums of each visitor measure over new visitors and over all others."""
    is_new = F.coalesce(F.col("is_new") == "1", F.lit(False))
    return [
        F.coalesce(F.sum(F.when(flag, F.col(m))), F.lit(0)).cast("bigint").alias(f"{g}_{m}")
        for g, flag in (("new", is_new), ("old", ~is_new))
        for m in VISITOR_MEASURES
    ]


def comparison_rows(sums: DataFrame, *keep: str) -> DataFrame:
    """Five metric rows for each row of ``sums``, beside its columns ``keep``."""
    metrics = []
    for g in ("new", "old"):
        c = {m: F.col(f"{g}_{m}") for m in VISITOR_MEASURES}
        r = visit_ratios(c["uv_ct"], c["pv_ct"], c["sv_ct"], c["uj_ct"], c["dur_sum"])
        metrics.append(
            F.struct(
                c["uv_ct"].cast(TOTAL).alias("uv"),
                c["pv_ct"].cast(TOTAL).alias("pv"),
                r["bounce_rate"].alias("bounce_rate"),
                r["seconds_per_visit"].alias("seconds_per_visit"),
                r["pages_per_visit"].alias("pages_per_visit"),
            ).alias(g)
        )
    wide = sums.select(*keep, *metrics)
    names = ("uv", "pv", "bounce_rate", "seconds_per_visit", "pages_per_visit")
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"new.{n}").alias("new"), F.col(f"old.{n}").alias("old")) for n in names])
    return wide.select(*keep, F.inline(rows))


def visitor_comparison(visitor_stats: DataFrame, day: str) -> DataFrame:
    """Five metric rows (uv, pv and the three ratios) with a 'new' and an 'old' column."""
    return comparison_rows(day_rows(visitor_stats, day).agg(*comparison_sums()))


def hourly_sums() -> list[Column]:
    return [
        F.sum("uv_ct").cast("bigint").alias("uv_ct"),
        F.sum("pv_ct").cast("bigint").alias("pv_ct"),
        F.sum("uj_ct").cast("bigint").alias("uj_ct"),
        F.coalesce(F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct"))), F.lit(0)).cast("bigint").alias("new_uv"),
    ]


def visitors_by_hour(visitor_stats: DataFrame, day: str) -> DataFrame:
    """Per UTC hour of stt, ascending: uv, pv, bounces and new visitors."""
    hours = day_rows(visitor_stats, day).groupBy(F.hour("stt").cast("int").alias("hour"))
    return hours.agg(*hourly_sums()).orderBy("hour")


def hourly_series(spark: SparkSession, by_hour: DataFrame) -> DataFrame:
    """Always 24 rows, '00' to '23', with zeros for hours without data."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = hours.join(by_hour, "hour", "left")
    return joined.select(
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("uv_ct", "pv_ct", "new_uv")],
    ).orderBy("hour")


def ranked(df: DataFrame, by: Column, tie: str, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``by`` descending then ``tie`` ascending, numbered from 1."""
    order = [by.desc(), F.col(tie).asc()]
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sales(product_stats: DataFrame, day: str, key: str, name: str, limit: int = 10, with_orders: bool = False) -> DataFrame:
    """Groups of the day by (key, name) with positive sales, highest first."""
    aggs = [F.sum("order_amount").cast(TOTAL).alias("order_amount")]
    if with_orders:
        aggs.append(F.sum("order_ct").cast("bigint").alias("order_ct"))
    grouped = day_rows(product_stats, day).groupBy(key, name).agg(*aggs).filter(F.col("order_amount") > 0)
    return ranked(grouped, F.col("order_amount"), key, limit)


def keyword_weight(source: Column) -> Column:
    """Weight of a keyword source: SEARCH 10, ORDER 3, CART 2, CLICK 1, anything else 0."""
    w = F.lit(0)
    for name, value in reversed(KEYWORD_WEIGHTS.items()):
        w = F.when(source == name, F.lit(value)).otherwise(w)
    return w


def top_keywords(keyword_stats: DataFrame, day: str, limit: int = 20, rank_by: str = "count") -> DataFrame:
    """Keywords of the day with the weighted score as ``ct``.

    Ranked by the unweighted count (``rank_by='count'``, as the dashboard always did)
    or by the weighted score (``rank_by='weighted'``); ties by keyword.
    """
    grouped = day_rows(keyword_stats, day).groupBy("keyword").agg(
        F.sum(F.col("ct") * keyword_weight(F.col("source"))).cast("bigint").alias("score"),
        F.sum("ct").cast("bigint").alias("raw"),
    )
    by = F.col("raw") if rank_by == "count" else F.col("score")
    return ranked(grouped, by, "keyword", limit).select("keyword", F.col("score").alias("ct"), "rank")


def traffic_by_channel(visitor_stats: DataFrame) -> DataFrame:
    """Daily sums per channel with the bounce rate (half-up %, 0 when there are no sessions)."""
    sums = visitor_stats.groupBy(F.to_date("stt").alias("dt"), "ch").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]
    )
    rate = F.when(F.col("sv_ct") == 0, F.lit(0)).otherwise(round_half_up_ratio(F.col("uj_ct") * F.lit(100), F.col("sv_ct"), 2))
    return sums.withColumn("bounce_rate", rate.cast("decimal(10,2)"))


def traffic_by_area(visitor_stats: DataFrame, provinces: DataFrame) -> DataFrame:
    """Daily sums per area code, matched to the provinces whose area_code equals it.

    ``provinces`` holds (province_id, province_name, area_code); it is aggregated first,
    so the match joins one row per (day, area), and an area with no province keeps
    nulls.
    """
    sums = visitor_stats.groupBy(F.to_date("stt").alias("dt"), "ar").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("uv_ct", "pv_ct", "sv_ct", "uj_ct")]
    )
    joined = sums.join(provinces, sums["ar"] == provinces["area_code"], "left")
    return joined.select("dt", "ar", "province_id", "province_name", "uv_ct", "pv_ct", "sv_ct", "uj_ct")
