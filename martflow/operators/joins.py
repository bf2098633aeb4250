"""Join helpers: size checks before broadcasting, and joins on keys that some rows crowd."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Configuration tables (routing rules, table definitions) hold a few rows per source
# table. Above this many rows we stop broadcasting and let Spark plan a shuffle join.
SMALL_TABLE_ROWS = 100_000
#: A key is heavy if it has more than one row in so many; there are always fewer heavy keys.
HEAVY = 1000
#: Parts that the rows of a heavy key are split into.
SALTS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The rows of ``bound`` (default ``df`` itself) are counted first; ``bound`` is a frame
    known to have at least as many rows as ``df``, such as the stored table ``df`` is
    derived from, whose count Spark answers from file footers. Beyond ``max_rows`` the
    frame is returned unmarked and the join shuffles instead.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def heavy_keys(rows: DataFrame, key: str, weight: Column | None = None) -> list:
    """The values of ``key`` with more than a thousandth of all rows, or of their ``weight``."""
    sums = rows.groupBy(key).agg(F.sum(weight if weight is not None else F.lit(1)).alias("_sum"))
    total = rows.agg(F.sum(weight if weight is not None else F.lit(1))).first()[0] or 0
    found = sums.filter(F.col(key).isNotNull() & (F.col("_sum") * HEAVY > total))
    return [r[key] for r in found.select(key).collect()]  # fewer than HEAVY


def lookup_join(rows: DataFrame, table: DataFrame, on: str, spread: Column, how: str = "left", heavy: list | None = None) -> DataFrame:
    """``rows`` joined to the row of ``table`` with the same ``on``, whatever the skew of ``on``.

    The rows of heavy keys are split into SALTS parts by ``spread``, a value that differs
    among the rows of one key, and the few rows of ``table`` with such a key are copied to
    every part. Unless ``heavy`` names these keys, ``rows`` is read once more to find them,
    so it should be a stored table.
    """
    heavy = heavy_keys(rows, on) if heavy is None else heavy
    if not heavy:
        return rows.join(table, on, how)
    is_heavy = F.coalesce(F.col(on).isin(heavy), F.lit(False))
    part = F.when(is_heavy, F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    every = F.sequence(F.lit(0).cast("long"), F.when(is_heavy, SALTS - 1).otherwise(0).cast("long"))
    return rows.withColumn("_part", part).join(table.withColumn("_part", F.explode(every)), [on, "_part"], how).drop("_part")
