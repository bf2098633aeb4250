"""The behaviour-log jobs run continuously: split with flag repair, daily visitors, bounces.

Rows whose key column (``seq``) is null are heartbeats: they carry only an event time,
move watermarks forward when a source goes quiet, and never reach an output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martflow.operators import logs as lg
from martflow.operators import visitors as vs
from martflow.streaming.topics import write_batch

DAY_MS = 24 * 3600 * 1000
# Join key given to heartbeats on the side of a join whose key Spark infers to be non-null;
# it matches no device, but keeps the heartbeat from being filtered out before the watermark.
HEARTBEAT_KEY = "\u0000heartbeat"
# A watermark delay longer than any feed: no page is too late, and no state expires.
NO_CUT_OFF = "1000000 days"


def is_heartbeat(key: str = "seq") -> Column:
    return F.col(key).isNull()


def keep(cond: Column, key: str = "seq") -> Column:
    """A filter that also lets heartbeats through, so they still reach the watermark."""
    return F.coalesce(cond, F.lit(False)) | is_heartbeat(key)


# ---------------------------------------------------------------------------
# Split with the new-device repair in arrival order
# ---------------------------------------------------------------------------


def _first_claim_in_arrival_order(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per device: the first claim ever seen keeps '1', every later claim becomes '0'."""
    claimed = state.exists
    for pdf in batches:
        pdf = pdf.sort_values("seq")
        flags = ["0"] * len(pdf)
        if not claimed and len(pdf):
            flags[0] = "1"
            claimed = True
        yield pdf.assign(claimed=pdf["is_new"], is_new=flags)
    state.update((True,))


def split_stream(lines: DataFrame) -> DataFrame:
    """Parse a stream of raw lines; repair the flags; tag good lines by kind and the rest 'dirty'.

    Only lines claiming '1' go through the keyed state (one boolean per device that ever
    claimed); all other lines pass straight through, so a very chatty device costs
    nothing extra. Columns: those of good lines plus ``claimed`` and the raw ``line``,
    and ``reason`` for dirty lines.
    """
    parsed = lg.parse_lines(lines)
    good = lg.good_lines(parsed, keep_line=True)
    is_claim = F.coalesce((F.col("is_new") == lg.CLAIM) & F.col("mid").isNotNull(), F.lit(False))
    out_schema = T.StructType(good.schema.fields + [T.StructField("claimed", T.StringType())])
    claims = good.filter(is_claim).groupBy("mid").applyInPandasWithState(
        _first_claim_in_arrival_order, out_schema, "claimed boolean", "append", GroupStateTimeout.NoTimeout
    )
    others = good.filter(~is_claim).withColumn("claimed", F.col("is_new"))
    dirty = lg.dirty_lines(parsed).withColumn("kind", F.lit("dirty"))
    return others.unionByName(claims).unionByName(dirty, allowMissingColumns=True)


class LogTopics:
    """Folders of the log split outputs under one root."""

    def __init__(self, root: str):
        self.root = root
        self.split = f"{root}/split_behavior_log"
        self.start = f"{root}/start_log"
        self.page = f"{root}/page_log"
        self.display = f"{root}/display_log"
        self.dirty = f"{root}/dirty_log_lines"


def split_writer(topics: LogTopics):
    """A micro-batch writer fanning one parsed batch out to all split outputs, once each."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.filter(F.col("kind") != "dirty")
        write_batch(lg.split_summary(good), topics.split, batch_id)
        write_batch(lg.start_log(good, keep=("line",)), topics.start, batch_id)
        write_batch(lg.page_log(good, keep=("line",)), topics.page, batch_id)
        write_batch(lg.display_log(good), topics.display, batch_id)
        write_batch(batch.filter(F.col("kind") == "dirty").select("seq", "line", "reason"), topics.dirty, batch_id)
        batch.unpersist()

    return write


PAGE_TOPIC_SCHEMA = (
    "seq bigint, mid string, uid string, ar string, ch string, vc string, is_new string, page_id string, "
    "last_page_id string, item string, item_type string, during_time bigint, ts bigint, line string, batch bigint"
)
DISPLAY_TOPIC_SCHEMA = (
    "seq bigint, pos int, page_id string, display_type string, item string, item_type string, display_order int, "
    "pos_id int, page_ts bigint, batch bigint"
)


# ---------------------------------------------------------------------------
# Daily unique visitors with expiring state
# ---------------------------------------------------------------------------

VISITOR_COLUMNS = ("seq", "mid", "dt", "page_id", "ts", "is_new", "ar", "ch", "vc")
VISITOR_SCHEMA = "seq bigint, mid string, dt date, page_id string, ts bigint, is_new string, ar string, ch string, vc string"


def _first_entry_of_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (device, day): pass the first entry page to arrive, then stay silent until expiry."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = [pdf for pdf in batches if len(pdf)]
    if not rows:
        return
    group = pd.concat(rows).sort_values("seq")
    if not state.exists:
        yield group.head(1)[list(VISITOR_COLUMNS)]
    state.update((True,))
    state.setTimeoutTimestamp(max(int(group["ts"].max()), 0) + DAY_MS)


def unique_visitors_stream(pages: DataFrame, delay: str = "31 hours") -> DataFrame:
    """Daily unique visitors from a page stream; each (device, day) is emitted once, never retracted.

    The state of a (device, day) expires one day of event time after its last write.
    An entry page that arrives later than ``delay`` is dropped, as its day's state could
    already have expired; with NO_CUT_OFF none is, and the state is kept for good.
    """
    time = F.timestamp_millis(F.greatest("ts", F.lit(1)))  # watermarks start at 0
    timed = pages.withColumn("t", time).withWatermark("t", delay)
    entries = timed.filter(vs.is_entry(F.col("last_page_id")) & F.col("mid").isNotNull() & ~is_heartbeat())
    keyed = entries.withColumn("dt", vs.utc_day(F.col("ts"))).select(*VISITOR_COLUMNS, "t")
    return keyed.groupBy("mid", "dt").applyInPandasWithState(
        _first_entry_of_day, VISITOR_SCHEMA, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


# ---------------------------------------------------------------------------
# Bounces
# ---------------------------------------------------------------------------

BOUNCE_COLUMNS = ("seq", "mid", "page_id", "ts", "is_new", "ar", "ch", "vc")


def bounce_stream(pages: DataFrame, timeout_ms: int = vs.BOUNCE_TIMEOUT_MS, delay: str = "1 second") -> DataFrame:
    """Entry pages that see no follow-up page of the device within ``timeout_ms``.

    A left outer stream-stream join of entries to follow-up pages on (device, time
    bucket) and the exact time range; an entry left unmatched is emitted once, when the
    watermark has passed its timeout, even if the device sends nothing more.
    """
    timed = pages.withColumn("t", F.timestamp_millis("ts"))
    entries = (
        timed.filter(keep(vs.is_entry(F.col("last_page_id"))))
        .withColumn("bucket", F.floor(F.col("ts") / F.lit(timeout_ms)))
        .withWatermark("t", delay)
    )
    follow = (
        timed.filter(keep(~vs.is_entry(F.col("last_page_id")) & F.col("mid").isNotNull()))
        .select(
            F.when(is_heartbeat(), F.lit(HEARTBEAT_KEY)).otherwise(F.col("mid")).alias("f_mid"),
            F.col("t").alias("f_t"),
            F.col("ts").alias("f_ts"),
        )
        .withColumn("f_bucket", F.explode(F.array(F.floor(F.col("f_ts") / F.lit(timeout_ms)),
                                                  F.floor(F.col("f_ts") / F.lit(timeout_ms)) - 1)))
        .withWatermark("f_t", delay)
    )
    cond = (
        (F.col("mid") == F.col("f_mid"))
        & (F.col("bucket") == F.col("f_bucket"))
        & (F.col("f_t") >= F.col("t"))
        & (F.col("f_t") < F.col("t") + F.expr(f"INTERVAL {timeout_ms} MILLISECONDS"))
    )
    joined = entries.join(follow, cond, "left_outer")
    # A heartbeat entry is never emitted: the watermark never passes its own timeout.
    return joined.filter(F.col("f_mid").isNull()).select(*BOUNCE_COLUMNS)
