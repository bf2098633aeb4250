"""The whole deployment: every layer as its own restartable streaming query.

Each layer reads the topics of the layer before it and writes its own, with a
checkpoint per query, so a stopped deployment resumes where it left off without losing
or repeating rows. Outputs are written one folder per micro-batch, replaced as a whole
if the batch is re-run.

Run with ``Trigger(available_now=True)`` (the default) the layers drain their inputs one
after the other, as a backfill does, and can be run again when more input has arrived.
With ``final=True`` a drained layer closes each output topic with an end-of-input
heartbeat, a row whose key is null and whose event time lies far in the future, so that
downstream windows and joins close; rows that come after it are late. With a
processing-time trigger the layers run side by side and never end.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import changes as ch
from martflow.streaming import changes as sc
from martflow.streaming import logs as sl
from martflow.streaming import summaries as ss
from martflow.streaming import trade as stt
from martflow.streaming.topics import DRAIN, Trigger, completed_batches, read_batches, read_topic, start, write_batch

END_OF_INPUT_MS = 4_102_444_800_000  # 2100-01-01T00:00:00Z
END_BATCH = 999_999_999
SUMMARY_SCHEMA_TAIL = ", batch bigint"


@dataclass
class Deployment:
    """Folders of every topic and checkpoint of one deployment."""

    root: str
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        self.logs = sl.LogTopics(f"{self.root}/logs")
        self.changes = sc.ChangeTopics(f"{self.root}/changes")
        self.unique_visitors = f"{self.root}/unique_visitors"
        self.bounces = f"{self.root}/bounce_detail"
        self.visitor_stats = f"{self.root}/visitor_stats"
        self.keyword_stats = f"{self.root}/keyword_stats"
        self.order_wide = f"{self.root}/order_wide"
        self.payment_wide = f"{self.root}/payment_wide"
        self.orders_and_lines = f"{self.root}/orders_and_lines"
        self.province_stats = f"{self.root}/province_stats"
        self.product_stats = f"{self.root}/product_stats"
        self.running_counts = f"{self.root}/changes_per_table_running"
        self.archive = f"{self.root}/raw_log_archive"

    def checkpoint(self, job: str) -> str:
        return os.path.join(self.root, "_checkpoints", job)


def _start(df: DataFrame, writer, checkpoint: str, trigger: Trigger, name: str, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    return start(df, w, trigger)


def _batches_to(topic: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, topic, batch_id)

    return write


def _summaries_to(topic: str):
    """Summary rows per batch, partitioned by the UTC day of their window start."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("dt", F.to_date("stt")), topic, batch_id, partition_by=("dt",))

    return write


def _finish(query: StreamingQuery, trigger: Trigger) -> StreamingQuery:
    if trigger.available_now:
        query.awaitTermination()
    return query


def close_topic(spark: SparkSession, topic: str, schema: str, key: str, times: dict[str, object]) -> None:
    """Append the end-of-input heartbeat to a drained topic (once; it never moves)."""
    if END_BATCH in completed_batches(spark, topic):
        return
    struct = T._parse_datatype_string(schema)
    fields = [f for f in struct.fields if f.name != "batch"]
    row = {f.name: None for f in fields}
    row.update(times)
    row[key] = None
    df = spark.createDataFrame([tuple(row[f.name] for f in fields)], T.StructType(fields))
    write_batch(df, topic, END_BATCH)


def _end_time() -> dt.datetime:
    return dt.datetime.fromtimestamp(END_OF_INPUT_MS / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------------------
# Layers
# ---------------------------------------------------------------------------

RAW_LOG_SCHEMA = "seq bigint, received_at timestamp, line string"
WIDE_SCHEMA = (
    "detail_id bigint, order_id bigint, sku_id bigint, order_price decimal(16,2), sku_num bigint, sku_name string, "
    "province_id bigint, order_status string, user_id bigint, total_amount decimal(16,2), "
    "activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), original_total_amount decimal(16,2), "
    "feight_fee decimal(16,2), split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), "
    "split_total_amount decimal(16,2), create_time timestamp, create_date string, create_hour string, "
    "province_name string, province_area_code string, province_iso_code string, province_3166_2_code string, "
    "user_age int, user_gender string, spu_id bigint, tm_id bigint, category3_id bigint, spu_name string, "
    "tm_name string, category3_name string, batch bigint"
)
PAYMENT_WIDE_SCHEMA = (
    "payment_id bigint, subject string, payment_type string, payment_create_time timestamp, callback_time timestamp, "
    + WIDE_SCHEMA.replace("create_time timestamp, create_date string, create_hour string, ", "order_create_time timestamp, ")
)
VISITOR_TOPIC_SCHEMA = sl.VISITOR_SCHEMA + SUMMARY_SCHEMA_TAIL
BOUNCE_TOPIC_SCHEMA = (
    "seq bigint, mid string, page_id string, ts bigint, is_new string, ar string, ch string, vc string, batch bigint"
)
PRODUCT_FACTS = ("dwd_favor_info", "dwd_cart_info", "dwd_order_refund_info", "dwd_comment_info")


def run_split(spark: SparkSession, d: Deployment, raw_log_topic: str, trigger: Trigger = DRAIN,
              files_per_batch: int | None = None, final: bool = False) -> StreamingQuery:
    """Raw log lines to the start, page, display, quarantine and summary outputs."""
    lines = read_topic(spark, raw_log_topic, RAW_LOG_SCHEMA + ", batch bigint", files_per_batch).select("seq", "line")
    q = _finish(_start(sl.split_stream(lines), sl.split_writer(d.logs), d.checkpoint("split"), trigger, "split"), trigger)
    if trigger.available_now and final:
        close_topic(spark, d.logs.page, sl.PAGE_TOPIC_SCHEMA, "seq", {"ts": END_OF_INPUT_MS})
        close_topic(spark, d.logs.display, sl.DISPLAY_TOPIC_SCHEMA, "seq", {"page_ts": END_OF_INPUT_MS})
    return q


def run_archive(spark: SparkSession, d: Deployment, raw_log_topic: str, trigger: Trigger = DRAIN,
                files_per_batch: int | None = None) -> StreamingQuery:
    """Every raw line, good or bad, stored as text in one folder per arrival day (file sink)."""
    raw = read_topic(spark, raw_log_topic, RAW_LOG_SCHEMA + ", batch bigint", files_per_batch)
    out = raw.select(F.to_date("received_at").alias("dt"), "line")
    writer = (
        out.writeStream.queryName("archive").format("text").partitionBy("dt").option("path", d.archive)
        .option("checkpointLocation", d.checkpoint("archive")).outputMode("append")
    )
    return _finish(start(out, writer, trigger), trigger)


def pages(spark: SparkSession, d: Deployment) -> DataFrame:
    return read_topic(spark, d.logs.page, sl.PAGE_TOPIC_SCHEMA, d.files_per_batch)


def run_unique_visitors(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN, final: bool = False) -> StreamingQuery:
    """Daily visitors. A drained run counts every device and day, however late its pages arrive."""
    out = sl.unique_visitors_stream(pages(spark, d), **({"delay": sl.NO_CUT_OFF} if trigger.available_now else {}))
    q = _finish(_start(out, _batches_to(d.unique_visitors), d.checkpoint("unique_visitors"), trigger, "uv"), trigger)
    if trigger.available_now and final:
        close_topic(spark, d.unique_visitors, VISITOR_TOPIC_SCHEMA, "seq", {"ts": END_OF_INPUT_MS})
    return q


def run_bounces(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN, final: bool = False) -> StreamingQuery:
    out = sl.bounce_stream(pages(spark, d))
    q = _finish(_start(out, _batches_to(d.bounces), d.checkpoint("bounces"), trigger, "bounces"), trigger)
    if trigger.available_now and final:
        close_topic(spark, d.bounces, BOUNCE_TOPIC_SCHEMA, "seq", {"ts": END_OF_INPUT_MS})
    return q


def run_visitor_stats(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN) -> StreamingQuery:
    uv = read_topic(spark, d.unique_visitors, VISITOR_TOPIC_SCHEMA, d.files_per_batch)
    uj = read_topic(spark, d.bounces, BOUNCE_TOPIC_SCHEMA, d.files_per_batch)
    out = ss.visitor_stats_stream(pages(spark, d), uv, uj)
    return _finish(_start(out, _summaries_to(d.visitor_stats), d.checkpoint("visitor_stats"), trigger, "visitor_stats"), trigger)


def run_keyword_stats(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN) -> StreamingQuery:
    out = ss.keyword_stats_stream(pages(spark, d))
    return _finish(_start(out, _summaries_to(d.keyword_stats), d.checkpoint("keyword_stats"), trigger, "keyword_stats"), trigger)


def change_stream(spark: SparkSession, change_topics: list[str], files_per_batch: int | None = None) -> DataFrame:
    """The change feeds as one stream, each feed de-duplicated under its own watermark first.

    Every feed is ordered by commit time on its own, but not merged with the others,
    so each gets its watermark before the union; the slowest feed sets the pace.
    """
    feeds = [
        sc.deduplicated(read_topic(spark, t, sc.CHANGE_SCHEMA + ", batch bigint", files_per_batch).drop("batch"))
        for t in change_topics
    ]
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def run_route(spark: SparkSession, d: Deployment, change_topics: list[str], rules_path: str, trigger: Trigger = DRAIN,
              files_per_batch: int | None = None, final: bool = False) -> StreamingQuery:
    """Database changes to fact topics, dimension snapshots and the unrouted output."""
    changes = change_stream(spark, change_topics, files_per_batch)
    writer = sc.route_writer(spark, d.changes, rules_path)
    q = _finish(_start(changes, writer, d.checkpoint("route"), trigger, "route"), trigger)
    if trigger.available_now and final:
        end = {"create_time": "2100-01-01 00:00:00"}
        for topic in ("dwd_order_info", "dwd_order_detail", "dwd_payment_info", *PRODUCT_FACTS):
            path = d.changes.fact_topic(topic)
            if not completed_batches(spark, path):
                write_batch(spark.createDataFrame([], stt.FACT_TOPIC_SCHEMA).drop("batch"), path, 0)
            close_topic(spark, path, stt.FACT_TOPIC_SCHEMA, "seq", {"data": end})
    return q


def facts(spark: SparkSession, d: Deployment, sink_table: str) -> DataFrame:
    return read_topic(spark, d.changes.fact_topic(sink_table), stt.FACT_TOPIC_SCHEMA, d.files_per_batch)


def run_order_wide(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN, final: bool = False) -> StreamingQuery:
    orders = stt.timed_orders(facts(spark, d, "dwd_order_info"))
    lines = stt.timed_lines(facts(spark, d, "dwd_order_detail"))
    writer = stt.order_wide_writer(spark, d.changes, d.order_wide)
    q = _finish(_start(stt.order_line_stream(orders, lines), writer, d.checkpoint("order_wide"), trigger, "order_wide"), trigger)
    if trigger.available_now and final:
        close_topic(spark, d.order_wide, WIDE_SCHEMA, "detail_id", {"create_time": _end_time()})
    return q


def run_orders_and_lines(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Orders beside their lines, and those of either kind that found no partner in ten seconds.

    Each batch takes all files that have arrived: a part of them could move the watermark past the rest.
    """
    topics = [read_topic(spark, d.changes.fact_topic(t), stt.FACT_TOPIC_SCHEMA) for t in ("dwd_order_info", "dwd_order_detail")]
    out = stt.orders_with_or_without_lines(*topics)
    return _finish(_start(out, _batches_to(d.orders_and_lines), d.checkpoint("orders_and_lines"), trigger, "orders_and_lines"), trigger)


def run_payment_wide(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN, final: bool = False) -> StreamingQuery:
    wide = read_topic(spark, d.order_wide, WIDE_SCHEMA, d.files_per_batch)
    out = stt.payment_wide_stream(facts(spark, d, "dwd_payment_info"), wide)
    q = _finish(_start(out, _batches_to(d.payment_wide), d.checkpoint("payment_wide"), trigger, "payment_wide"), trigger)
    if trigger.available_now and final:
        close_topic(spark, d.payment_wide, PAYMENT_WIDE_SCHEMA, "payment_id", {"payment_create_time": _end_time()})
    return q


def run_province_stats(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN) -> StreamingQuery:
    wide = read_topic(spark, d.order_wide, WIDE_SCHEMA, d.files_per_batch)
    out = ss.province_stats_stream(wide)
    return _finish(_start(out, _summaries_to(d.province_stats), d.checkpoint("province_stats"), trigger, "province_stats"), trigger)


def run_product_stats(spark: SparkSession, d: Deployment, trigger: Trigger = DRAIN) -> StreamingQuery:
    displays = read_topic(spark, d.logs.display, sl.DISPLAY_TOPIC_SCHEMA, d.files_per_batch)
    wide = read_topic(spark, d.order_wide, WIDE_SCHEMA, d.files_per_batch)
    paid = read_topic(spark, d.payment_wide, PAYMENT_WIDE_SCHEMA, d.files_per_batch)
    out = ss.product_stats_stream(
        displays, pages(spark, d), facts(spark, d, "dwd_favor_info"), facts(spark, d, "dwd_cart_info"), wide, paid,
        facts(spark, d, "dwd_order_refund_info"), facts(spark, d, "dwd_comment_info"),
    )
    writer = ss.product_stats_writer(spark, d.changes, d.product_stats)
    return _finish(_start(out, writer, d.checkpoint("product_stats"), trigger, "product_stats"), trigger)


def run_running_counts(spark: SparkSession, d: Deployment, change_topics: list[str], trigger: Trigger = DRAIN,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Changes per table, re-emitted for every table whose count changed in a batch."""
    counts = sc.running_counts(ch.normalize_changes(change_stream(spark, change_topics, files_per_batch)))
    return _finish(_start(counts, _batches_to(d.running_counts), d.checkpoint("running_counts"), trigger, "counts",
                          mode="update"), trigger)


def latest_counts(spark: SparkSession, d: Deployment) -> DataFrame:
    """The last emitted count of every table."""
    updates = spark.read.parquet(d.running_counts)
    return updates.groupBy("table").agg(F.max_by("n", "batch").alias("n"))


def run_all_layers(spark: SparkSession, raw_log_topic: str, change_topics: list[str], rules_path: str, root: str,
                   trigger: Trigger = DRAIN, final: bool = False) -> list[StreamingQuery]:
    """Start every layer; in drain mode each runs to the end of its input before the next.

    A drain can be repeated when more input has arrived. With ``final`` the last windows
    are given out as well, and the deployment must not be run again: later rows are late.
    """
    d = Deployment(root)
    return [
        run_archive(spark, d, raw_log_topic, trigger),
        run_split(spark, d, raw_log_topic, trigger, final=final),
        run_route(spark, d, change_topics, rules_path, trigger, final=final),
        run_unique_visitors(spark, d, trigger, final=final),
        run_bounces(spark, d, trigger, final=final),
        run_visitor_stats(spark, d, trigger),
        run_keyword_stats(spark, d, trigger),
        run_order_wide(spark, d, trigger, final=final),
        run_payment_wide(spark, d, trigger, final=final),
        run_province_stats(spark, d, trigger),
        run_product_stats(spark, d, trigger),
        run_running_counts(spark, d, change_topics, trigger),
    ]


def layer_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Rows written to every output of a deployment, heartbeats left out."""
    d = Deployment(root)
    outputs = {
        "split_behavior_log": (d.logs.split, "seq"), "start_log": (d.logs.start, "seq"), "page_log": (d.logs.page, "seq"),
        "display_log": (d.logs.display, "seq"), "dirty_log_lines": (d.logs.dirty, "seq"),
        "route_database_changes": (d.changes.routed, "seq"), "unrouted_changes": (d.changes.unrouted, "seq"),
        "unique_visitors": (d.unique_visitors, "seq"), "bounce_detail": (d.bounces, "seq"),
        "visitor_stats": (d.visitor_stats, "stt"), "keyword_stats": (d.keyword_stats, "stt"),
        "order_wide": (d.order_wide, "detail_id"), "payment_wide": (d.payment_wide, "payment_id"),
        "province_stats": (d.province_stats, "stt"), "product_stats": (d.product_stats, "stt"),
        "changes_per_table_running": (d.running_counts, "table"),
    }
    archived = spark.read.text(d.archive).count() if completed_archive(spark, d) else 0
    rows = []
    for name, (path, key) in outputs.items():
        n = read_batches(spark, path).filter(F.col(key).isNotNull()).count() if completed_batches(spark, path) else 0
        rows.append((name, path, n))
    rows.append(("raw_log_archive", d.archive, archived))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def completed_archive(spark: SparkSession, d: Deployment) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(d.archive)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

