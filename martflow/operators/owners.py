"""Devices that belong together because people use them with the same accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import heavy_keys, lookup_join
from martflow.sources.stage import stage


def least_linked(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the least node that a chain of links (columns a, b) leads to.

    In each pass a node takes the least label around it, then the label of that node, so
    the passes grow with the logarithm of the longest chain. Every pass is stored, and the
    links of a node with very many neighbours are split over several tasks. The join on
    labels, which the nodes of a large group share, is left to Spark's skewed joins.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    crowded = heavy_keys(both, "b")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")), "labels")
    while True:
        around = lookup_join(both, labels.withColumnRenamed("node", "b"), "b", F.col("a"), "inner", crowded)
        around = around.groupBy(F.col("a").alias("node")).agg(F.min("least").alias("near"))
        lower = labels.join(around, "node").select("node", F.col("least").alias("before"), F.least("least", "near").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("least").alias("further"))
        moved = lower.join(onward, "lower").select("node", F.least("lower", "further").alias("least"), "before")
        moved = stage(moved, "labels")
        labels = moved.select("node", "least")
        if moved.filter("least <> before").isEmpty():
            return labels


def owner_groups(events: DataFrame) -> DataFrame:
    """Each device (``mid``) with its group, and how many devices and accounts the group has.

    An event with a device and an account (``uid``) links the two, and chains of links make
    groups. A group is named by its least device. Missing and empty ids link nothing.
    """
    known = lambda name: F.when(F.col(name) != "", F.col(name)).alias(name)
    used = stage(events.select(known("mid"), known("uid")).filter("mid is not null").distinct(), "device-accounts")
    accounts = used.filter("uid is not null")
    first = accounts.groupBy("uid").agg(F.min("mid").alias("first"))  # stands for all devices of the account
    stars = lookup_join(accounts, first, "uid", F.col("mid"), "inner")
    linked = least_linked(stars.filter("mid <> first").select(F.col("first").alias("a"), F.col("mid").alias("b")))
    group = F.coalesce("least", "mid").alias("group_id")
    of_device = used.select("mid").distinct().join(linked, F.col("mid") == F.col("node"), "left").select("mid", group)
    of_account = first.join(linked, F.col("first") == F.col("node"), "left").select(F.coalesce("least", "first").alias("group_id"))
    sizes = of_device.groupBy("group_id").agg(F.count("*").alias("n_devices"))
    owners = of_account.groupBy("group_id").agg(F.count("*").alias("n_accounts"))
    sizes = sizes.join(owners, "group_id", "left").fillna(0, "n_accounts")
    return of_device.join(sizes, "group_id").select("mid", "group_id", "n_devices", "n_accounts")
