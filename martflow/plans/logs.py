"""Jobs over the raw behaviour log: split, quarantine, archive, entries, visitors and bounces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import logs as lg
from martflow.operators import visitors as vs
from martflow.session import use_utc
from martflow.sources import tables
from martflow.sources.stage import stage


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lg.parse_lines(tables.spread(tables.log_lines(spark, data_dir).select("seq", "line")))


def good_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events, parsed once and stored: the flag repair reads them twice."""
    return stage(lg.good_lines(parsed_lines(spark, data_dir)), "good-log-lines")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines with the default new-device repair applied."""
    return lg.repair_new_flag(good_lines(spark, data_dir))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.page_log(events(spark, data_dir))


def split_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good line with its kind, repaired flag and page fields."""
    return lg.split_summary(events(spark, data_dir))


def start_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-launch records with the repaired new-device flag."""
    return lg.start_log(events(spark, data_dir))


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page-view records with the repaired new-device flag."""
    return pages(spark, data_dir)


def display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One impression row per displayed item of a page line."""
    return lg.display_log(events(spark, data_dir)).drop("page_ts")


def dirty_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that are not usable events, with a reason."""
    return lg.dirty_lines(parsed_lines(spark, data_dir))


def archive_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as received, with its arrival day."""
    use_utc(spark)
    return lg.archive_rows(tables.log_lines(spark, data_dir))


def new_flag_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new-device repair that keeps a device new for its whole first claiming day."""
    repaired = lg.repair_new_flag_first_day(good_lines(spark, data_dir))
    return repaired.select("seq", "mid", "claimed", "is_new")


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session entry pages."""
    return vs.entry_pages(pages(spark, data_dir)).select("seq", "mid", "is_new", "page_id", "ts")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First entry page per device and day."""
    return vs.unique_visitors(pages(spark, data_dir))


def bounce_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry pages not followed by another page of the device within ten seconds."""
    return vs.bounces(pages(spark, data_dir))


def late_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page lines the visitor summary's watermark would drop."""
    return vs.late_pages(pages(spark, data_dir))




# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

PARSED_CTE = """
parsed AS (
    SELECT seq, line,
           coalesce(try(json_valid(line)), false) AND try(json_type(line)) = 'OBJECT' AS is_object
    FROM log_lines
),
good AS (
    SELECT seq, line FROM parsed
    WHERE is_object AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
),
log_rows AS (
    SELECT seq,
           CASE WHEN coalesce(json_type(line, '$.start'), 'NULL') <> 'NULL' THEN 'start' ELSE 'page' END AS kind,
           line->>'$.common.mid' AS mid, line->>'$.common.uid' AS uid, line->>'$.common.is_new' AS claimed,
           line->>'$.common.ar' AS ar, line->>'$.common.ch' AS ch, line->>'$.common.vc' AS vc,
           line->>'$.common.ba' AS ba, line->>'$.common.md' AS md, line->>'$.common.os' AS os,
           CAST(line->>'$.ts' AS BIGINT) AS ts, line->>'$.start.entry' AS entry,
           line->>'$.page.page_id' AS page_id, line->>'$.page.last_page_id' AS last_page_id,
           line->>'$.page.item' AS item, line->>'$.page.item_type' AS item_type,
           CASE WHEN regexp_full_match(line->>'$.page.during_time', '[0-9]+')
                THEN TRY_CAST(line->>'$.page.during_time' AS BIGINT) END AS during_time,
           CASE WHEN json_type(line, '$.displays') = 'ARRAY' THEN json_array_length(line, '$.displays') ELSE 0 END
               AS n_displays,
           line
    FROM good
),
events AS (
    SELECT *,
           CASE WHEN claimed = '1' AND mid IS NOT NULL THEN
                CASE WHEN sum(CASE WHEN claimed = '1' THEN 1 ELSE 0 END)
                          OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) = 1
                     THEN '1' ELSE '0' END
                ELSE claimed END AS is_new
    FROM log_rows
),
pages AS (SELECT * FROM events WHERE kind = 'page'),
entries AS (SELECT * FROM pages WHERE last_page_id IS NULL OR last_page_id = '')"""

SPLIT_BEHAVIOR_LOG_SQL = f"""WITH {PARSED_CTE}
SELECT seq, kind, mid, uid, is_new,
       CASE WHEN kind = 'page' THEN page_id END AS page_id,
       CASE WHEN kind = 'page' THEN last_page_id END AS last_page_id,
       ts, CAST(n_displays AS INTEGER) AS n_displays
FROM events"""

START_LOG_SQL = f"""WITH {PARSED_CTE}
SELECT seq, mid, uid, ar, ch, vc, ba, md, os, is_new, entry, ts FROM events WHERE kind = 'start'"""

PAGE_LOG_SQL = f"""WITH {PARSED_CTE}
SELECT seq, mid, uid, ar, ch, vc, is_new, page_id, last_page_id, item, item_type, during_time, ts FROM pages"""

DISPLAY_LOG_SQL = f"""WITH {PARSED_CTE},
elements AS (
    SELECT seq, page_id, unnest(CAST(json_extract(line, '$.displays') AS JSON[])) AS e,
           unnest(range(1, CAST(n_displays AS BIGINT) + 1)) AS pos
    FROM pages WHERE n_displays > 0
)
SELECT seq, CAST(pos AS INTEGER) AS pos, page_id, e->>'$.display_type' AS display_type, e->>'$.item' AS item,
       e->>'$.item_type' AS item_type,
       CASE WHEN regexp_full_match(e->>'$.order', '-?[0-9]+') THEN TRY_CAST(e->>'$.order' AS INTEGER) END
           AS display_order,
       CASE WHEN regexp_full_match(e->>'$.pos_id', '-?[0-9]+') THEN TRY_CAST(e->>'$.pos_id' AS INTEGER) END AS pos_id
FROM elements"""

DIRTY_LOG_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT seq, line FROM log_lines WHERE seq NOT IN (SELECT seq FROM good)"""

ARCHIVE_RAW_LOG_SQL = "SELECT seq, CAST(received_at AS DATE) AS dt, line FROM log_lines"

NEW_FLAG_FIRST_DAY_SQL = f"""WITH {PARSED_CTE},
first_day AS (
    SELECT mid, CAST(to_timestamp(arg_min(ts, (ts, seq)) / 1000) AS DATE) AS d
    FROM log_rows WHERE claimed = '1' AND mid IS NOT NULL GROUP BY mid
)
SELECT l.seq, l.mid, l.claimed,
       CASE WHEN l.claimed = '1' AND l.mid IS NOT NULL THEN
            CASE WHEN CAST(to_timestamp(l.ts / 1000) AS DATE) = f.d THEN '1' ELSE '0' END
            ELSE l.claimed END AS is_new
FROM log_rows l LEFT JOIN first_day f USING (mid)"""

ENTRY_PAGES_SQL = f"WITH {PARSED_CTE} SELECT seq, mid, is_new, page_id, ts FROM entries"

UNIQUE_VISITORS_SQL = f"""WITH {PARSED_CTE}
SELECT seq, mid, CAST(to_timestamp(ts / 1000) AS DATE) AS dt, page_id, ts, is_new, ar, ch, vc
FROM entries WHERE mid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mid, CAST(to_timestamp(ts / 1000) AS DATE) ORDER BY ts, seq) = 1"""

BOUNCE_DETAIL_SQL = f"""WITH {PARSED_CTE}
SELECT e.seq, e.mid, e.page_id, e.ts, e.is_new, e.ar, e.ch, e.vc
FROM entries e
WHERE NOT EXISTS (
    SELECT 1 FROM pages f
    WHERE f.mid = e.mid AND NOT (f.last_page_id IS NULL OR f.last_page_id = '')
      AND f.ts >= e.ts AND f.ts < e.ts + 10000
)"""

LATE_PAGE_LINES_SQL = f"""WITH {PARSED_CTE},
marks AS (
    SELECT seq, mid, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 11000 AS watermark
    FROM pages
)
SELECT seq, mid, ts, watermark, watermark + 11000 - ts AS lag_ms
FROM marks WHERE watermark IS NOT NULL AND (ts // 10000) * 10000 + 10000 <= watermark"""
