"""Topics: append-only streams of records, backed by a folder of parquet files or by Kafka.

A folder topic is what the file sink writes (exactly-once through its metadata log) or
what a micro-batch writer fills with one ``batch=<id>`` sub-folder per batch; readers
take new files in order of arrival. The Kafka forms carry each record as JSON text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Trigger:
    """How a continuous job is driven: until the input is drained, or on a fixed interval."""

    available_now: bool = True
    interval: str = "5 seconds"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


DRAIN = Trigger()

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(df: DataFrame, writer, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Start a stream of ``df`` with at most one state partition per core, and its state on disk.

    Each partition costs a task and a set of state files in every batch, even without rows.
    Other jobs of the session keep its settings, and a state store chosen there is used.
    """
    conf, cores = df.sparkSession.conf, df.sparkSession.sparkContext.defaultParallelism
    before = {name: conf.get(name, None) for name in (PARTITIONS, STATE_STORE)}
    conf.set(PARTITIONS, str(min(int(conf.get(PARTITIONS)), cores)))
    conf.set(STATE_STORE, before[STATE_STORE] or ROCKSDB)
    try:
        return trigger.apply(writer).start()
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _folder(spark, path)
    return files.exists(found)


def read_topic(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder topic as a streaming DataFrame, optionally limited to a few files per batch.

    Without a limit, a batch takes all files that have arrived. A limit can cut what was written
    together, and one part may then move the watermark past the rows of the next.

    A topic that nothing has been written to yet is created, so that jobs may start before
    those whose output they read.
    """
    files, folder = _folder(spark, path)
    files.mkdirs(folder)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_topic(df: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN,
                partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a folder topic with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(df, writer.outputMode("append"), trigger)


def write_batch(df: DataFrame, topic: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to ``<topic>/batch=<id>``, exactly once.

    The files go to a hidden folder that is renamed when complete, so readers see all of a
    batch or nothing. A batch that is there already stays as it is: if a job stops before it
    notes the batch as done and runs it again, readers don't meet its rows a second time.
    """
    files, target = _folder(df.sparkSession, os.path.join(topic, f"batch={batch_id}"))
    if files.exists(target):
        return
    hidden = os.path.join(topic, f".writing-{uuid.uuid4().hex}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(hidden)
    if not files.rename(_folder(df.sparkSession, hidden)[1], target):
        raise OSError(f"could not move the finished batch to {target}")


def write_topics(df: DataFrame, by: str, folder: str, batch_id: int) -> None:
    """Write one micro-batch to the topics ``<folder>/<value of by>``, each exactly once, in one job."""
    files, hidden = _folder(df.sparkSession, os.path.join(folder, f".writing-{uuid.uuid4().hex}"))
    df.withColumn("_topic", F.col(by)).write.partitionBy("_topic").parquet(hidden.toString())
    for part in files.listStatus(hidden):
        if not part.isDirectory():
            continue
        topic = os.path.join(folder, unquote(part.getPath().getName().removeprefix("_topic=")))
        files.mkdirs(_folder(df.sparkSession, topic)[1])
        target = _folder(df.sparkSession, os.path.join(topic, f"batch={batch_id}"))[1]
        if not files.exists(target) and not files.rename(part.getPath(), target):
            raise OSError(f"could not move the finished batch to {target}")
    files.delete(hidden, True)


def drive(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Hand each micro-batch to ``write``; a drained run returns when its input has ended."""
    query = start(df, df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
    if trigger.available_now:
        query.awaitTermination()
    return query


def completed_batches(spark: SparkSession, topic: str) -> list[int]:
    """Ids of the batches fully written to a topic, ascending (any Hadoop file system)."""
    files, path = _folder(spark, topic)
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))


def read_batches(spark: SparkSession, topic: str) -> DataFrame:
    """Everything written to a topic so far, as a batch DataFrame without the batch column."""
    df = spark.read.parquet(topic)
    return df.drop("batch") if "batch" in df.columns else df


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """A Kafka topic as a stream of text values (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
        .select(F.col("value").cast("string").alias("value"), "timestamp")
    )


def write_kafka(df: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                trigger: Trigger = DRAIN) -> StreamingQuery:
    """Write rows as JSON to one Kafka topic, or to the topic named in a ``topic`` column."""
    cols = [c for c in df.columns if c != "topic"]
    out = df.select(F.to_json(F.struct(*cols)).alias("value"), *(["topic"] if topic is None else []))
    writer = (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    return trigger.apply(writer).start()


def preview(df: DataFrame, label: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Print a stream under a label, for checking a job by eye."""
    return trigger.apply(df.writeStream.format("console").queryName(label).option("truncate", "false")).start()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows that stateful operators of a query dropped as too late, over its recent batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            n = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(n or 0)
    return total
