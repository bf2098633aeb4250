"""What becomes of every order line and payment on the way to the wide tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.values import as_money
from martflow.operators import orders as od
from martflow.operators.changes import one_per_seq
from martflow.sources.stage import stage

#: Source table: kind of record and its amount.
KINDS = {"order_detail": ("line", "split_total_amount"), "payment_info": ("payment", "total_amount")}
#: How far a record got; each step needs the ones before it.
OUTCOMES = ("unrouted", "no_order", "out_of_time", "no_dimension", "wide")
QUARANTINED = "quarantined"


def new_records(raw: DataFrame, database: str = "shop") -> DataFrame:
    """Inserted and snapshot lines and payments, once per ``seq``: seq, dt, kind and amount."""
    parts = F.split("topic", r"\.")
    wanted = raw.filter(F.col("op").isin("c", "r") & (parts[1] == database) & parts[2].isin(*KINDS))
    choose = lambda values: F.coalesce(*[F.when(parts[2] == table, value) for table, value in values.items()])
    kind = choose({table: F.lit(kind) for table, (kind, _) in KINDS.items()})
    amount = choose({table: as_money(F.col("after")[column]) for table, (_, column) in KINDS.items()})
    return one_per_seq(wanted.select("seq", F.to_date(F.timestamp_millis("ts_ms")).alias("dt"), kind.alias("kind"), amount.alias("amount")))


def steps_reached(orders: DataFrame, lines: DataFrame, payments: DataFrame, state: DataFrame) -> DataFrame:
    """``seq`` and ``step``, a place in OUTCOMES, for each step that a typed line or payment reached.

    The joins are those of the wide tables. They carry a record's ``seq`` in place of its id, so
    that records which share an id are told apart.
    """
    at = lambda df, seq, outcome: df.select(F.col(seq).alias("seq"), F.lit(OUTCOMES.index(outcome)).alias("step"))
    lines, payments = (df.withColumn("id", F.col("seq")) for df in (lines, payments))
    in_time = stage(od.order_line_rows(od.join_lines_to_orders(orders, lines)), "lines-in-time")
    wide = stage(od.enrich_orders(in_time, state).select(*od.WIDE_COLUMNS), "wide-by-seq")
    ordered = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    paid = payments.join(wide.select("order_id"), "order_id", "left_semi")
    return reduce(DataFrame.union, [
        at(lines, "seq", "no_order"), at(payments, "seq", "no_order"),
        at(ordered, "seq", "out_of_time"), at(paid, "seq", "out_of_time"),
        at(in_time, "detail_id", "no_dimension"),
        at(wide, "detail_id", "wide"), at(od.payment_wide(payments, wide), "payment_id", "wide"),
    ])


def account_by_day(records: DataFrame, reached: DataFrame, set_aside: DataFrame) -> DataFrame:
    """Number and amount of the ``records`` per day, kind and outcome.

    Every record has exactly one outcome: ``set_aside`` ones are quarantined, the others are
    named after the step at which they stopped, or 'wide'. So the numbers add up to all records.
    """
    last = reached.groupBy("seq").agg(F.max("step").alias("step"))
    names: Column = F.array(*map(F.lit, OUTCOMES))
    aside = set_aside.select("seq", F.lit(True).alias("aside")).distinct()
    placed = records.join(last, "seq", "left").join(aside, "seq", "left")
    outcome = F.when(F.col("aside"), F.lit(QUARANTINED)).otherwise(F.get(names, F.coalesce("step", F.lit(0))))
    amount = F.sum(F.coalesce("amount", F.lit(0).cast("decimal(16,2)"))).cast("decimal(26,2)")
    return placed.groupBy("dt", "kind", outcome.alias("outcome")).agg(F.count("*").alias("n"), amount.alias("amount"))
