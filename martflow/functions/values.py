"""Typed reading of text values.

Change images and JSON fields arrive as text. Numbers and numeric text are
interchangeable, so every typed value is read from text and is null when it does
not parse, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONEY = "decimal(16,2)"
INTEGRAL = r"^-?[0-9]+$"
DIGITS = r"^[0-9]+$"


def as_long(text: Column) -> Column:
    """Integer text as bigint; null when it is not an integer."""
    return F.when(text.rlike(INTEGRAL), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGRAL), text.try_cast("int"))


def digits_as_long(text: Column) -> Column:
    """Text made only of digits as bigint (no sign); null otherwise."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def as_money(text: Column) -> Column:
    return text.try_cast(MONEY)


def as_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp in the session zone (UTC); null if invalid."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def without_nulls(m: Column) -> Column:
    """A map without its null-valued entries: a column set to null is absent."""
    return F.map_filter(m, lambda k, v: v.isNotNull())
