"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import broadcast_if_small


def baskets(lines: DataFrame) -> DataFrame:
    """``order_id`` and its different ``skus``, in order; lines without either id are left out."""
    known = lines.select("order_id", "sku_id").dropna()
    return known.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))


def bought_together(orders: DataFrame) -> DataFrame:
    """How many of the ``baskets`` hold both skus of a pair, and how that compares with chance.

    ``lift`` is 1 for skus that meet as often as independent ones would. ``orders`` is read
    three times, so it should be a stored table. Pairs are made within an order and counted
    before they are shuffled; how popular a sku is makes no difference.
    """
    firsts = orders.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    later = F.slice("skus", F.col("at") + 2, F.size("skus"))
    pairs = firsts.select("sku_a", F.explode(later).alias("sku_b"))
    both = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both"))
    each = orders.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    each = broadcast_if_small(each)
    joined = both.join(each.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
    joined = joined.join(each.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_both") * F.lit(float(orders.count())) / by_chance
    return joined.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
