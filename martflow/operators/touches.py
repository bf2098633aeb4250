"""The last page that a user saw before ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.values import as_long, epoch_millis
from martflow.sources.stage import stage

HOUR_MS = 3_600_000
TOUCH = ("ts", "seq", "mid", "ch", "page_id")
ORDER = ("order_id", "user_id", "create_time", "total_amount")


def last_touches(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Each order with the latest page of its user at or before its ``create_time``.

    Of pages at the same time the highest seq counts. Orders without such a page, user or
    time have nulls. The search goes by hour: first among the user's pages of the order's
    own hour, else the last page of an earlier hour. So the pages of a very busy user are
    spread over many tasks, and only one row for each hour is put in order per user.
    """
    touch = F.struct(*TOUCH).alias("touch")
    no_order = F.lit(None).cast(orders.select(F.struct(*ORDER)).schema[0].dataType)
    seen = pages.select(as_long(F.col("uid")).alias("user"), F.col("ts").alias("at"), touch, no_order.alias("order"))
    no_touch = F.lit(None).cast(seen.schema["touch"].dataType)
    placed = orders.select(F.col("user_id").alias("user"), epoch_millis(F.col("create_time")).alias("at"),
                           no_touch.alias("touch"), F.struct(*ORDER).alias("order"))
    both = seen.filter("user is not null and at is not null").union(placed)
    both = stage(both.withColumn("hour", F.floor(F.col("at") / HOUR_MS)), "touches")

    matched = both.filter("user is not null and at is not null")
    within = Window.partitionBy("user", "hour").orderBy("at", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = matched.withColumn("touch", F.max("touch").over(within)).filter("order is not null")
    hours = matched.groupBy("user", "hour").agg(F.max("touch").alias("latest"))
    before = Window.partitionBy("user").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user", "hour", F.max("latest").over(before).alias("earlier"))
    found = found.join(hours, ["user", "hour"]).select("order", F.coalesce("touch", "earlier").alias("touch"))
    unmatched = both.filter("order is not null and (user is null or at is null)").select("order", "touch")
    return found.union(unmatched).select(
        "order.*", F.col("touch.seq").alias("touch_seq"), F.col("touch.ts").alias("touch_ts"),
        "touch.mid", "touch.ch", "touch.page_id",
    )
