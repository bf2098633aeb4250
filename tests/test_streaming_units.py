"""Streaming operators on tiny hand-built topics, drained with an available-now trigger."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from martflow.session import new_work_dir
from martflow.streaming import logs as sl
from martflow.streaming import pipeline as pl
from martflow.streaming.topics import drive, read_batches, read_topic, rows_dropped_by_watermark, write_batch, write_topic, write_topics

PAGE_SCHEMA = "seq bigint, mid string, last_page_id string, page_id string, is_new string, ar string, ch string, vc string, ts bigint"
END = 4_102_444_800_000


def page(seq, mid, ts, entry=True):
    return (seq, mid, None if entry else "home", "p", "0", "1", "web", "v1", ts)


def drain(spark, df, out):
    q = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_ck").trigger(
        availableNow=True).start()
    q.awaitTermination()
    return q


def topic_of(spark, batches):
    where = tempfile.mkdtemp(prefix="topic-")
    for i, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1), where, i)  # one file, read as one batch
    return read_topic(spark, where, PAGE_SCHEMA + ", batch bigint", files_per_batch=1)


def test_bounce_is_emitted_once_the_watermark_passes_its_timeout(spark):
    s = 1000
    batches = [
        [page(1, "a", s), page(2, "b", s)],
        [page(3, "b", 5 * s, entry=False)],
        [(None, None, None, None, None, None, None, None, END)],  # heartbeat closing the input
    ]
    out = tempfile.mkdtemp(prefix="bounce-") + "/out"
    drain(spark, sl.bounce_stream(topic_of(spark, batches)), out)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1]


def test_daily_visitor_is_emitted_once_per_device_and_day(spark):
    day = 86_400_000
    batches = [[page(1, "a", 10), page(2, "a", 20)], [page(3, "a", 5)], [page(4, "a", day + 1)]]
    out = tempfile.mkdtemp(prefix="uv-") + "/out"
    drain(spark, sl.unique_visitors_stream(topic_of(spark, batches)), out)
    rows = spark.read.parquet(out).collect()
    by_day = {str(r.dt): r.seq for r in rows}
    assert len(rows) == 2 and by_day["1970-01-02"] == 4 and by_day["1970-01-01"] in (1, 2, 3)


def test_a_drained_run_counts_visitors_however_late_they_arrive(spark):
    day = 86_400_000
    d = pl.Deployment(new_work_dir(spark, "late-visitors"), files_per_batch=1)
    for i, row in enumerate([page(1, "a", 100 * day), page(2, "a", 101 * day), page(3, "a", 102 * day), page(4, "b", 0)]):
        write_batch(spark.createDataFrame([row], PAGE_SCHEMA).coalesce(1), d.logs.page, i)
    pl.run_unique_visitors(spark, d)
    assert sorted(r.seq for r in read_batches(spark, d.unique_visitors).collect()) == [1, 2, 3, 4]


def test_rows_behind_the_watermark_are_counted(spark):
    # A batch's watermark applies to late rows from the batch after the next one on.
    batches = [[page(1, "a", 100_000), page(2, "a", 200_000)], [page(3, "a", 200_001)], [page(4, "a", 10_000)]]
    stream = topic_of(spark, batches).withColumn("t", F.timestamp_millis("ts")).withWatermark("t", "1 second")
    counted = stream.groupBy(F.window("t", "10 seconds")).count()
    out = tempfile.mkdtemp(prefix="late-") + "/out"
    q = counted.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_ck").outputMode(
        "append").trigger(availableNow=True).start()
    q.awaitTermination()
    assert rows_dropped_by_watermark(q) == 1


def test_a_batch_written_again_reaches_readers_once(spark):
    work = new_work_dir(spark, "written-again")
    topic, seen = f"{work}/topic", f"{work}/seen"
    rows = read_topic(spark, topic, "seq long, batch bigint")  # starts before the topic has any rows
    for batch_id in (0, 0, 1):
        write_batch(spark.range(3).selectExpr(f"id + {10 * batch_id} AS seq"), topic, batch_id)
        write_topic(rows, seen, f"{work}/checkpoint").awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(seen).collect()) == [0, 1, 2, 10, 11, 12]


def test_a_stream_has_no_more_state_partitions_than_cores(spark):
    work, before = new_work_dir(spark, "partitions"), spark.conf.get("spark.sql.shuffle.partitions")
    for i in range(3):
        write_batch(spark.range(i, i + 2).selectExpr("id AS seq").repartition(2), f"{work}/topic", i)
    seen = []
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        rows = read_topic(spark, f"{work}/topic", "seq long, batch bigint").dropDuplicates(["seq"])
        drive(rows, lambda batch, _: seen.append((batch.count(), batch.rdd.getNumPartitions())), f"{work}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen == [(4, spark.sparkContext.defaultParallelism)]


def test_facts_of_a_batch_reach_each_topic_once(spark):
    work = new_work_dir(spark, "facts")
    rows = spark.createDataFrame([(1, "a"), (2, "b c"), (3, "a")], "seq long, sink string")
    for batch_id in (0, 0, 1):
        write_topics(rows, "sink", work, batch_id)
    assert sorted(r["seq"] for r in read_batches(spark, f"{work}/a").collect()) == [1, 1, 3, 3]
    assert [r["sink"] for r in read_batches(spark, f"{work}/b c").collect()] == ["b c", "b c"]


def fact(seq, ts_ms, **data):
    return (seq, "t", "insert", "kafka", "t", {k: str(v) for k, v in data.items()}, ts_ms)
