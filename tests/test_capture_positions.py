"""Start positions of continuous capture, on small change records made up here."""

from __future__ import annotations

import os

from martflow.streaming.capture import run_capture
from martflow.streaming.changes import CHANGE_SCHEMA
from martflow.streaming.topics import read_batches, write_batch

HOUR = 3_600_000
NINTH = 1_773_014_400_000  # 2026-03-09 00:00:00 UTC


def publish(spark, topic: str, batch: int, *records: tuple) -> None:
    rows = [(seq, f"binlog.{name}", op, None, {"id": str(seq)}, ts) for seq, name, op, ts in records]
    write_batch(spark.createDataFrame(rows, CHANGE_SCHEMA), topic, batch)


def captured(spark, root: str, topic: str, job: str, **options) -> list[int]:
    into = os.path.join(root, job)
    run_capture(spark, [topic], into, os.path.join(root, "checkpoints", job), **options)
    return sorted(r["seq"] for r in read_batches(spark, into).collect())


def test_the_start_counts_for_the_first_run_only(spark, tmp_path):
    root, topic = str(tmp_path), str(tmp_path / "feed")
    publish(spark, topic, 0, (1, "shop.a", "r", NINTH), (2, "shop.a", "c", NINTH - 1), (3, "shop.a", "c", NINTH), (4, "shop.b", "c", NINTH))
    since = {"start": "2026-03-09 00:00:00", "tables": ("shop.a",)}
    assert captured(spark, root, topic, "all") == [1, 2, 3, 4]
    assert captured(spark, root, topic, "since", **since) == [3]
    assert captured(spark, root, topic, "latest", start="latest") == []
    # A copy of a record in a later batch, a change of the other database, and a new change.
    publish(spark, topic, 1, (3, "shop.a", "c", NINTH), (5, "shop_test.a", "c", NINTH + HOUR), (6, "shop.a", "c", NINTH + HOUR))
    assert captured(spark, root, topic, "all", start="latest") == [1, 2, 3, 4, 6]
    assert captured(spark, root, topic, "since") == [3, 6]
    assert captured(spark, root, topic, "latest", start="initial") == [3, 6]
