"""All panels of the dashboard for all days at once, from the stored summaries.

Every panel is one grouped pass over one summary. A day's rows equal those of the single-day
queries in ``dashboard``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators import dashboard as db


def _rows(df: DataFrame, panel: str, item: Column | str, *measures: str) -> DataFrame:
    """One row for each measure of each row of ``df``."""
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(db.TOTAL).alias("value")) for m in measures])
    rank = F.col("rank") if "rank" in df.columns else F.lit(None)
    named = df.select("dt", F.lit(panel).alias("panel"), item.cast("string").alias("item"), rank.cast("int").alias("rank"), F.inline(each))
    return named.select("dt", "panel", "item", "measure", "value", "rank")


def _first(df: DataFrame, by: str, tie: str, limit: int) -> DataFrame:
    """The first ``limit`` rows of each day by ``by`` descending, then ``tie``."""
    order = Window.partitionBy("dt").orderBy(F.desc(by), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)


def _top_sales(products: DataFrame, panel: str, key: str, name: str, limit: int, with_orders: bool = False) -> DataFrame:
    sums = products.groupBy("dt", key, name).agg(F.sum("order_amount").alias("order_amount"), F.sum("order_ct").alias("order_ct"))
    measures = ("order_amount", "order_ct") if with_orders else ("order_amount",)
    return _rows(_first(sums.filter("order_amount > 0"), "order_amount", key, limit), panel, F.col(key), *measures)


def daily_panels(visitors: DataFrame, products: DataFrame, provinces: DataFrame, keywords: DataFrame, top: int = 10, top_words: int = 20) -> DataFrame:
    """``dt``, ``panel``, ``item``, ``measure``, ``value`` and ``rank`` for every day that a summary has.

    The summaries have their day in ``dt``. A day that one of them lacks gets zeros from the panels
    that always have rows: sales, the comparison of visitors and the hours.
    """
    days = reduce(DataFrame.union, [s.select("dt").distinct() for s in (visitors, products, provinces, keywords)]).distinct()
    sales = days.join(products.groupBy("dt").agg(F.sum("order_amount").alias("gmv")), "dt", "left").fillna(0)
    by_province = provinces.groupBy("dt", "province_id", "province_name").agg(F.sum("order_amount").alias("order_amount"))
    words = keywords.groupBy("dt", "keyword").agg(F.sum(F.col("ct") * db.keyword_weight(F.col("source"))).alias("ct"), F.sum("ct").alias("raw"))

    groups = days.join(visitors.groupBy("dt").agg(*db.comparison_sums()), "dt", "left").fillna(0)
    compared = db.comparison_rows(groups, "dt")
    hours = days.select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    by_hour = visitors.groupBy("dt", F.hour("stt").alias("hour")).agg(*db.hourly_sums())
    series = hours.join(by_hour, ["dt", "hour"], "left").fillna(0)

    panels = [
        _rows(sales, "gmv", F.lit("total"), "gmv"),
        _rows(by_province, "province_sales", F.col("province_id"), "order_amount"),
        _top_sales(products, "top_brands", "tm_id", "tm_name", top),
        _top_sales(products, "top_categories", "category3_id", "category3_name", top),
        _top_sales(products, "top_spus", "spu_id", "spu_name", top, with_orders=True),
        _rows(_first(words, "raw", "keyword", top_words), "top_keywords", F.col("keyword"), "ct"),
        _rows(compared, "visitor_comparison", F.col("metric"), "new", "old"),
        _rows(series, "hourly_visitor_series", F.lpad(F.col("hour").cast("string"), 2, "0"), "uv_ct", "pv_ct", "new_uv"),
    ]
    return reduce(DataFrame.union, panels)
