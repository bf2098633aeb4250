"""Typed tables over text records: comma-separated and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def csv_table(lines: DataFrame, schema: str, column: str = "value") -> DataFrame:
    """Comma-separated records typed by a DDL schema; a field that does not fit is null.

    Fields are plain text: blanks around them and quotes are kept as they are.
    """
    options = {"quote": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return lines.select(F.from_csv(F.col(column), schema, options).alias("r")).select("r.*")


def json_table(lines: DataFrame, schema: str, column: str = "value", event_time: Column | None = None,
               delay: str | None = None) -> DataFrame:
    """JSON records typed by a DDL schema, with an optional event time and watermark."""
    out = lines.select(F.from_json(F.col(column), schema).alias("r")).select("r.*")
    if event_time is not None:
        out = out.withColumn("event_time", event_time)
        if delay:
            out = out.withWatermark("event_time", delay)
    return out
