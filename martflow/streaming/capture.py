"""Continuous capture: chosen tables from a chosen start position, daily counts, raw lines.

A capture job fixes where it begins when it runs for the first time, and notes it beside its
checkpoint. Later runs continue from the checkpoint, whatever start they are given.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import changes as ch
from martflow.streaming.changes import CHANGE_SCHEMA
from martflow.streaming.topics import DRAIN, Trigger, completed_batches, drive, exists, read_topic, write_batch

INITIAL, LATEST = "initial", "latest"


def start_position(spark: SparkSession, path: str, topics: list[str], start: str) -> dict:
    """Where a job begins: the last batch of each topic to skip, the first time, and whether to
    take snapshot reads. It is decided once and kept under ``path``.

    ``start`` is 'initial' (everything), 'latest' (changes that arrive from now on) or a UTC
    time such as '2026-03-09 00:00:00' (changes from then on).
    """
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        position = {"after": [-1] * len(topics), "since_ms": 0, "snapshot": start == INITIAL}
        if start == LATEST:
            position["after"] = [max(completed_batches(spark, t), default=-1) for t in topics]
        elif start != INITIAL:
            since = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
            position["since_ms"] = int(since.timestamp() * 1000)
        spark.range(1).select(F.lit(json.dumps(position))).write.mode("overwrite").text(path)
    return json.loads(spark.read.text(path).first()[0])


def wanted_changes(spark: SparkSession, topics: list[str], position: dict, tables: tuple[str, ...] | None, files_per_batch: int | None) -> DataFrame:
    """The change feeds from ``position`` on, each record once, with its ``commit_time``.

    ``tables`` are names like 'shop.order_info'. Each feed has its own watermark, as it is in
    the order of commit times but the feeds together aren't.
    """
    name = F.split("topic", r"\.")
    feeds = []
    for topic, after in zip(topics, position["after"], strict=True):
        raw = read_topic(spark, topic, CHANGE_SCHEMA + ", batch bigint", files_per_batch).filter(F.col("batch") > after)
        raw = raw.filter((F.col("ts_ms") >= position["since_ms"]) & (F.lit(position["snapshot"]) | (F.col("op") != "r")))
        if tables is not None:
            raw = raw.filter(F.concat_ws(".", name[1], name[2]).isin(*tables) | F.col("topic").isNull())
        timed = raw.withColumn("commit_time", F.timestamp_millis("ts_ms")).withWatermark("commit_time", "1 hour")
        feeds.append(timed.dropDuplicatesWithinWatermark(["seq"]).drop("batch"))
    return reduce(DataFrame.unionByName, feeds)


def run_capture(spark: SparkSession, topics: list[str], into: str, checkpoint: str, tables: tuple[str, ...] | None = None,
                start: str = INITIAL, trigger: Trigger = DRAIN, files_per_batch: int | None = None) -> StreamingQuery:
    """Normalised changes of the chosen tables to the topic ``into``."""
    position = start_position(spark, checkpoint + "-start", topics, start)
    changes = ch.normalize_changes(wanted_changes(spark, topics, position, tables, files_per_batch))
    return drive(changes, lambda batch, batch_id: write_batch(batch, into, batch_id), checkpoint, trigger)


def run_daily_counts(spark: SparkSession, topics: list[str], into: str, checkpoint: str, trigger: Trigger = DRAIN,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """The running number of changes per table after each day on which the table changed.

    A day is given out once no feed can bring a change of it any more. ``into`` gets ``dt``,
    ``table`` and ``n``, in the order of days.
    """
    everything = {"after": [-1] * len(topics), "since_ms": 0, "snapshot": True}
    changes = ch.normalize_changes(wanted_changes(spark, topics, everything, None, files_per_batch), keep=("commit_time",))
    days = changes.groupBy(F.window("commit_time", "1 day").alias("day"), "table").agg(F.count("*").alias("new"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_date("day.start").alias("dt"), "table", "new")
        so_far = F.sum("new").over(Window.partitionBy("table").orderBy("dt"))  # a row for each day, not for each change
        rows = rows.select("dt", "table", so_far.alias("n"))
        if earlier := [b for b in completed_batches(spark, into) if b < batch_id]:
            told = spark.read.parquet(into).filter(F.col("batch") <= max(earlier)).groupBy("table").agg(F.max("n").alias("before"))
            rows = rows.join(told, "table", "left").select("dt", "table", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"))
        write_batch(rows.orderBy("dt", "table"), into, batch_id)

    return drive(days, write, checkpoint, trigger)


def run_forward(spark: SparkSession, source: str, into: str, checkpoint: str, trigger: Trigger = DRAIN,
                files_per_batch: int | None = None) -> StreamingQuery:
    """Every received line, unchanged, to the raw log topic ``into``.

    The archive reads that topic, so both hold each line once wherever a run is cut off.
    """
    lines = read_topic(spark, source, "seq bigint, received_at timestamp, line string, batch bigint", files_per_batch).drop("batch")
    return drive(lines, lambda batch, batch_id: write_batch(batch, into, batch_id), checkpoint, trigger)
