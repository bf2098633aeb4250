"""Behaviour log: parsing, quarantine, new-device repair and the start/page/display split.

A good line is one JSON object whose ``common`` is an object and whose ``ts`` is an
integer (epoch milliseconds). A good line with a non-null ``start`` is an app launch;
every other good line is a page view that may carry ``displays`` (impressions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.values import as_int, digits_as_long

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time", "source_type")
DISPLAY_FIELDS = ("display_type", "item", "item_type", "order", "pos_id")

# Every leaf is read as text: numbers and numeric text are interchangeable, and a field
# of an unexpected type must not invalidate the rest of the line.
LINE_SCHEMA = (
    "common struct<" + ", ".join(f"{f}: string" for f in COMMON_FIELDS) + ">, "
    "ts bigint, start string, "
    "page struct<" + ", ".join(f"{f}: string" for f in PAGE_FIELDS) + ">, "
    "displays array<string>"
)
DISPLAY_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in DISPLAY_FIELDS) + ">"

START, PAGE = "start", "page"
CLAIM = "1"


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse each raw line once: (seq, line, is_object, e) with ``e`` the typed event.

    A line with text after its object, a second object or single quotes is no JSON object.
    Spark's JSON functions stop reading at the end of the first value, so the line must also
    fill its place both in an array and in an object with one more field.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), "line", F.lit(',"b":1}')))) == 2
    return raw.select(
        "seq",
        "line",
        (F.json_object_keys("line").isNotNull() & in_array & in_object).alias("is_object"),
        F.from_json("line", LINE_SCHEMA, {"allowSingleQuotes": "false"}).alias("e"),
    )


def _dirty_reason() -> Column:
    return (
        F.when(F.trim(F.col("line")) == "", F.lit("empty line"))
        .when(~F.coalesce("is_object", F.lit(False)), F.lit("not a JSON object"))
        .when(F.col("e.common").isNull(), F.lit("common missing or not an object"))
        .when(F.col("e.ts").isNull(), F.lit("ts missing or not an integer"))
    )


def good_lines(parsed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Usable events, flattened: seq, kind, common fields, ts, start, page fields, displays.

    ``keep_line`` also keeps the raw JSON line, which carries fields the typed columns
    leave out, for outputs that must pass every field on.
    """
    good = parsed.filter(_dirty_reason().isNull())
    e = F.col("e")
    return good.select(
        "seq",
        F.when(e["start"].isNotNull(), F.lit(START)).otherwise(F.lit(PAGE)).alias("kind"),
        *[e["common"][f].alias(f) for f in COMMON_FIELDS],
        e["ts"].alias("ts"),
        e["start"].alias("start"),
        *[e["page"][f].alias(f) for f in PAGE_FIELDS],
        e["displays"].alias("displays"),
        *([F.col("line")] if keep_line else []),
    )


def dirty_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: (seq, line, reason) for every line that is not a usable event."""
    return parsed.select("seq", "line", _dirty_reason().alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# New-device flag repair
# ---------------------------------------------------------------------------


def first_claims(lines: DataFrame) -> DataFrame:
    """Per device, the first line by (ts, seq) claiming ``is_new = '1'``: (mid, seq, ts).

    One aggregation with map-side combining, so a very chatty device costs no more
    than a quiet one.
    """
    claims = lines.filter((F.col("is_new") == CLAIM) & F.col("mid").isNotNull())
    first = F.min(F.struct("ts", "seq"))
    return claims.groupBy("mid").agg(first.alias("f")).select("mid", F.col("f.seq").alias("seq"), F.col("f.ts").alias("ts"))


def repair_new_flag(lines: DataFrame) -> DataFrame:
    """Keep the first '1' claim of each device and turn every later claim into '0'.

    The winning claims are matched back by ``seq``, which is unique and evenly spread,
    so the repair never routes a device's whole history through one task. Lines
    without a device id keep their flag. Adds ``claimed`` (the raw flag).
    """
    winners = first_claims(lines).select(F.col("seq").alias("win_seq"))
    joined = lines.join(winners, F.col("seq") == F.col("win_seq"), "left")
    repaired = (
        F.when((F.col("is_new") == CLAIM) & F.col("mid").isNotNull(), F.when(F.col("win_seq").isNotNull(), F.lit("1")).otherwise(F.lit("0")))
        .otherwise(F.col("is_new"))
    )
    return joined.withColumn("claimed", F.col("is_new")).withColumn("is_new", repaired).drop("win_seq")


def repair_new_flag_first_day(lines: DataFrame) -> DataFrame:
    """Variant: a device stays new for the whole UTC day of its first claim.

    A '1' on that day stays '1'; a '1' on a later day becomes '0'. Adds ``claimed``.
    """
    days = first_claims(lines).select("mid", F.to_date(F.timestamp_millis("ts")).alias("first_day"))
    joined = lines.join(days, "mid", "left")
    day = F.to_date(F.timestamp_millis("ts"))
    repaired = (
        F.when((F.col("is_new") == CLAIM) & F.col("mid").isNotNull(), F.when(day == F.col("first_day"), F.lit("1")).otherwise(F.lit("0")))
        .otherwise(F.col("is_new"))
    )
    return joined.withColumn("claimed", F.col("is_new")).withColumn("is_new", repaired).drop("first_day")


# ---------------------------------------------------------------------------
# Split outputs
# ---------------------------------------------------------------------------


def n_displays(displays: Column) -> Column:
    return F.when(displays.isNotNull(), F.size(displays)).otherwise(F.lit(0))


def split_summary(events: DataFrame) -> DataFrame:
    """One row per good line: seq, kind, mid, uid, is_new, page_id, last_page_id, ts, n_displays."""
    is_page = F.col("kind") == PAGE
    return events.select(
        "seq",
        "kind",
        "mid",
        "uid",
        "is_new",
        F.when(is_page, F.col("page_id")).alias("page_id"),
        F.when(is_page, F.col("last_page_id")).alias("last_page_id"),
        "ts",
        n_displays(F.col("displays")).cast("int").alias("n_displays"),
    )


def start_log(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """App launches: common fields, repaired flag, ``start.entry`` as text and ts.

    ``keep`` names further columns to carry, such as the raw line.
    """
    return events.filter(F.col("kind") == START).select(
        "seq",
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        "ba",
        "md",
        "os",
        "is_new",
        F.get_json_object("start", "$.entry").alias("entry"),
        "ts",
        *keep,
    )


def page_log(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page views, typed: during_time as whole milliseconds or null; ``keep`` as in start_log."""
    return events.filter(F.col("kind") == PAGE).select(
        "seq",
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        "is_new",
        "page_id",
        "last_page_id",
        "item",
        "item_type",
        digits_as_long(F.col("during_time")).alias("during_time"),
        "ts",
        *keep,
    )


def display_log(events: DataFrame) -> DataFrame:
    """One impression per element of a page line's displays, tagged with the page id.

    Impressions carry no time and no common fields; ``ts`` is kept as ``page_ts`` for
    callers that time impressions by their page.
    """
    pages = events.filter((F.col("kind") == PAGE) & F.col("displays").isNotNull())
    exploded = pages.select("seq", "page_id", F.col("ts").alias("page_ts"), F.posexplode("displays").alias("i", "raw"))
    d = F.from_json("raw", DISPLAY_SCHEMA)
    return exploded.select(
        "seq",
        (F.col("i") + 1).cast("int").alias("pos"),
        "page_id",
        d["display_type"].alias("display_type"),
        d["item"].alias("item"),
        d["item_type"].alias("item_type"),
        as_int(d["order"]).alias("display_order"),
        as_int(d["pos_id"]).alias("pos_id"),
        "page_ts",
    )


def archive_rows(raw: DataFrame) -> DataFrame:
    """Every raw line as received, with its UTC arrival day: (seq, dt, line)."""
    return raw.select("seq", F.to_date("received_at").alias("dt"), "line")
