"""The change-feed jobs run continuously: routing with dimension snapshots, running counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import changes as ch
from martflow.operators.orders import untyped_trade_facts
from martflow.sources.sinks import create_dimension_tables
from martflow.streaming.topics import completed_batches, write_batch, write_topics

CHANGE_SCHEMA = (
    "seq bigint, topic string, op string, before map<string,string>, after map<string,string>, ts_ms bigint"
)


def deduplicated(raw: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop redelivered copies of a change record across micro-batches.

    The feed is ordered by commit time, so a watermark on it drops nothing late; copies
    share their ``seq`` and commit time, and state for a ``seq`` is kept only while a
    copy could still arrive.
    """
    timed = raw.withColumn("commit_time", F.timestamp_millis("ts_ms")).withWatermark("commit_time", delay)
    return timed.dropDuplicatesWithinWatermark(["seq"]).drop("commit_time")


class ChangeTopics:
    """Folders of the routing outputs under one root."""

    def __init__(self, root: str):
        self.root = root
        self.captured = f"{root}/captured_changes"
        self.facts = f"{root}/facts"
        self.dimension_cells = f"{root}/dimension_cells"
        self.routed = f"{root}/route_database_changes"
        self.unrouted = f"{root}/unrouted_changes"
        self.quarantine = f"{root}/dirty_change_records"
        self.dimension_tables = f"{root}/dimension_tables"

    def fact_topic(self, sink_table: str) -> str:
        return os.path.join(self.facts, sink_table)


def _latest_snapshot(spark: SparkSession, folder: str, before_batch: int) -> DataFrame | None:
    """The newest complete dimension snapshot written by an earlier batch, if any."""
    done = [b for b in completed_batches(spark, folder) if b < before_batch]
    return spark.read.parquet(os.path.join(folder, f"batch={done[-1]}")) if done else None


def upsert_cells(previous: DataFrame | None, records: DataFrame) -> DataFrame:
    """Column-wise upsert of keyed dimension records into a cell snapshot.

    Cells are (sink_table, id, column, value, seq, defined); each cell keeps the value of
    its latest seq, so a record carrying only some columns leaves the others as they were.
    """
    cells = records.select("sink_table", "id", "seq", "columns", F.explode("data").alias("column", "value")).select(
        "sink_table", "id", "seq", "column", "value", F.array_contains("columns", F.col("column")).alias("defined")
    )
    if previous is not None:
        cells = previous.unionByName(cells)
    return cells.groupBy("sink_table", "id", "column").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"), F.max("defined").alias("defined")
    )


def snapshot_state(cells: DataFrame) -> DataFrame:
    """A cell snapshot as dimension rows: (sink_table, id, data, last_seq)."""
    entry = F.when(F.col("defined"), F.struct("column", "value"))
    return cells.groupBy("sink_table", "id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("data"), F.max("seq").alias("last_seq")
    )


def route_writer(spark: SparkSession, topics: ChangeTopics, rules_path: str):
    """A micro-batch writer that routes one batch of changes and refreshes the dimensions.

    The rule feed is read afresh for every batch, so rule changes take effect as they
    arrive; each change uses the rule in force at its own commit time. Dimension records are
    upserted into a new snapshot that never overwrites the one being read, and a dimension
    table is created when a rule first names it. Facts follow, one topic per sink table, so
    whoever reads them finds their dimensions. Changes without a rule go to their own output.
    Records without data and trade facts that can't be typed go to the quarantine, whole,
    instead of the fact topics.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_path)
        batch = batch.persist()
        if completed_batches(spark, topics.unrouted) and batch.isEmpty():  # only time has passed
            batch.unpersist()
            return
        changes = ch.capture_changes(batch).persist()
        write_batch(changes, topics.captured, batch_id)
        routed = ch.route_changes(changes, rules).persist()
        write_batch(routed, topics.routed, batch_id)
        definitions = ch.dimension_definitions(rules)
        create_dimension_tables(spark, definitions, topics.dimension_tables)
        records = ch.dimension_records(routed, definitions, rules)
        previous = _latest_snapshot(spark, topics.dimension_cells, batch_id)
        write_batch(upsert_cells(previous, records), topics.dimension_cells, batch_id)

        untyped = untyped_trade_facts(routed)
        record = F.to_json(F.struct("topic", "op", "before", "after", "ts_ms")).alias("record")
        dirty = ch.changes_without_data(batch).unionByName(untyped)
        write_batch(dirty.join(batch.select("seq", record), "seq"), topics.quarantine, batch_id)
        facts = routed.filter(F.col("sink_type") == ch.FACT_SINK).join(untyped.select("seq"), "seq", "left_anti")
        write_topics(facts.select(*routed.columns), "sink_table", topics.facts, batch_id)
        write_batch(ch.unrouted_changes(changes, rules), topics.unrouted, batch_id)
        for stored in (routed, changes, batch):
            stored.unpersist()

    return write


def current_dimensions(spark: SparkSession, topics: ChangeTopics) -> DataFrame:
    """The newest dimension snapshot as (sink_table, id, data, last_seq), read fresh."""
    latest = _latest_snapshot(spark, topics.dimension_cells, 1 << 62)
    if latest is None:
        raise FileNotFoundError(f"no dimension snapshot under {topics.dimension_cells}")
    return snapshot_state(latest)


def running_counts(changes: DataFrame) -> DataFrame:
    """Unwindowed count of changes per table, updated as changes arrive (update mode)."""
    return changes.groupBy("table").agg(F.count(F.lit(1)).alias("n"))
