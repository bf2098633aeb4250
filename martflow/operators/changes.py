"""Change feeds: normalisation, routing rules, routing and dimension tables.

A raw change record carries ``seq`` (feed position), ``topic``
(``<prefix>.<database>.<table>``), ``op`` (c, u, d, or r for a snapshot read),
``before`` and ``after`` row images as text maps, and ``ts_ms`` (commit time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.values import without_nulls
from martflow.operators.joins import broadcast_if_small

INSERT, UPDATE, DELETE = "insert", "update", "delete"
FACT_SINK, DIMENSION_SINK = "kafka", "hbase"
DEFAULT_PK = "id"


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def capture_changes(raw: DataFrame, database: str = "shop", tables: tuple[str, ...] | None = None,
                    start: str = "initial") -> DataFrame:
    """Normalise raw change records to (seq, database, table, type, data, before, ts_ms).

    Copies with the same ``seq`` give one row. ``c`` and ``r`` become inserts, ``u`` an
    update and ``d`` a delete. ``data`` is the after image, or an empty map for a delete;
    a non-delete without an after image is dropped (see :func:`changes_without_data`).
    Null-valued entries are left out of both images, so a column set to null is absent.
    ``tables`` keeps only the listed tables; ``start='latest'`` skips the snapshot reads
    and keeps only changes, ``'initial'`` (the default) keeps both.
    """
    if start not in ("initial", "latest"):
        raise ValueError("start must be 'initial' or 'latest'")
    if start == "latest":
        raw = raw.filter(F.col("op") != "r")
    out = normalize_changes(one_per_seq(raw), database)
    return out.filter(F.col("table").isin(*tables)) if tables else out


def normalize_changes(records: DataFrame, database: str = "shop", keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`capture_changes` for records already free of copies (for example a stream
    de-duplicated within its watermark). The columns ``keep`` stay as they are."""
    parts = F.split(F.col("topic"), r"\.")
    typed = records.select(
        "seq",
        parts.getItem(1).alias("database"),
        parts.getItem(2).alias("table"),
        _change_type(F.col("op")).alias("type"),
        "after",
        "before",
        "ts_ms",
        *keep,
    ).filter(F.col("database") == database)
    return typed.filter((F.col("type") == DELETE) | F.col("after").isNotNull()).select(
        "seq",
        "database",
        "table",
        "type",
        F.when(F.col("type") == DELETE, empty_map()).otherwise(without_nulls(F.col("after"))).alias("data"),
        without_nulls(F.col("before")).alias("before"),
        "ts_ms",
        *keep,
    )


def one_per_seq(raw: DataFrame) -> DataFrame:
    """One record per feed position; redelivered copies are exact, so any copy will do.

    The record is carried as one struct through a single hash aggregation on ``seq``,
    which is cheaper than de-duplicating column by column.
    """
    others = [c for c in raw.columns if c != "seq"]
    return raw.groupBy("seq").agg(F.first(F.struct(*others)).alias("r")).select("seq", "r.*")


def changes_without_data(raw: DataFrame, database: str = "shop") -> DataFrame:
    """Records set aside by :func:`capture_changes`: non-deletes without an after image."""
    parts = F.split(F.col("topic"), r"\.")
    return (
        one_per_seq(raw)
        .select("seq", parts.getItem(1).alias("database"), parts.getItem(2).alias("table"), "op", "after")
        .filter((F.col("database") == database) & (F.col("op") != "d") & F.col("after").isNull())
        .select("seq", "table", F.lit("capture").alias("stage"), F.lit("no after image").alias("reason"))
    )


def _change_type(op: Column) -> Column:
    return (
        F.when(op.isin("c", "r"), F.lit(INSERT))
        .when(op == "u", F.lit(UPDATE))
        .when(op == "d", F.lit(DELETE))
        .otherwise(F.lower(op))
    )


# ---------------------------------------------------------------------------
# Routing rules
# ---------------------------------------------------------------------------

RULE_FIELDS = ("source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend")


def rule_versions(rule_feed: DataFrame) -> DataFrame:
    """Every version of every routing rule, one row per rule-feed record.

    A rule is the after image of a record, or its before image for a delete.
    ``deleted`` marks the delete records; ``sink_pk`` falls back to ``id``.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rules = one_per_seq(rule_feed).select("seq", "ts_ms", (F.col("op") == "d").alias("deleted"), image.alias("image"))
    cols = [F.col("image").getItem(f).alias(f) for f in RULE_FIELDS if f != "sink_pk"]
    pk = F.col("image").getItem("sink_pk")
    return rules.select(
        "seq",
        "ts_ms",
        "deleted",
        *cols,
        F.when(pk.isNull() | (pk == ""), F.lit(DEFAULT_PK)).otherwise(pk).alias("sink_pk"),
    )


def current_rules(rule_feed: DataFrame) -> DataFrame:
    """The rule in force per (source_table, operate_type) at the end of the feed.

    It is the latest non-delete version by seq; a later delete leaves it in force. A key
    seen only in delete records keeps the image of its latest delete.
    """
    v = rule_versions(rule_feed)
    order = F.struct((~F.col("deleted")).alias("live"), F.col("seq"))
    payload = F.struct(*[F.col(f) for f in RULE_FIELDS[2:]], F.col("ts_ms").alias("since_ms"))
    return (
        v.groupBy("source_table", "operate_type")
        .agg(F.max_by(payload, order).alias("r"))
        .select("source_table", "operate_type", "r.*")
    )


def rule_intervals(rule_feed: DataFrame) -> DataFrame:
    """Non-delete rule versions with the commit-time interval [since_ms, until_ms) they govern.

    Rule deletes are ignored, so a deleted rule stays in force. The last version of a
    key has no end.
    """
    live = rule_versions(rule_feed).filter(~F.col("deleted"))
    w = Window.partitionBy("source_table", "operate_type").orderBy("ts_ms", "seq")
    return live.select(
        "source_table",
        "operate_type",
        "sink_type",
        "sink_table",
        "sink_columns",
        "sink_pk",
        "sink_extend",
        F.col("ts_ms").alias("since_ms"),
        F.lead("ts_ms").over(w).alias("until_ms"),
    )


def match_rules(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Each change with the rule in force for its (table, type) at its commit time.

    The rule table is small configuration data; it is broadcast after a size check, so
    the large, skewed change stream is never shuffled by table name.
    """
    rules = broadcast_if_small(rule_intervals(rule_feed), bound=rule_feed).alias("r")
    c = changes.alias("c")
    cond = (
        (F.col("c.table") == F.col("r.source_table"))
        & (F.col("c.type") == F.col("r.operate_type"))
        & (F.col("c.ts_ms") >= F.col("r.since_ms"))
        & (F.col("r.until_ms").isNull() | (F.col("c.ts_ms") < F.col("r.until_ms")))
    )
    return c.join(rules, cond, "left").select("c.*", "r.sink_type", "r.sink_table", "r.sink_columns", "r.since_ms")


def keep_columns(data: Column, sink_columns: Column) -> Column:
    """Keep only the keys listed in a comma list; exact, case-sensitive, no trimming."""
    listed = F.split(sink_columns, ",")
    return F.map_filter(data, lambda k, v: F.array_contains(listed, k))


def route_changes(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Routed changes: facts (sink ``kafka``) and dimension records (sink ``hbase``).

    Columns: seq, source_table, type, sink_type, sink_table, data, ts_ms. Changes whose
    rule names another sink type are dropped silently.
    """
    m = match_rules(changes, rule_feed)
    return m.filter(F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)).select(
        "seq",
        F.col("table").alias("source_table"),
        "type",
        "sink_type",
        "sink_table",
        keep_columns(F.col("data"), F.col("sink_columns")).alias("data"),
        "ts_ms",
    )


def unrouted_changes(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Changes no rule covered when they happened: (seq, table, type, ts_ms)."""
    return match_rules(changes, rule_feed).filter(F.col("since_ms").isNull()).select("seq", "table", "type", "ts_ms")


# ---------------------------------------------------------------------------
# Dimension tables
# ---------------------------------------------------------------------------


def dimension_definitions(rule_feed: DataFrame) -> DataFrame:
    """Definition of each dimension table, fixed by the first ``hbase`` rule version naming it.

    Columns: sink_table, columns (the comma list split in order, text unchanged),
    pk ('id' when empty), extend. Later versions never alter a definition.
    """
    v = rule_versions(rule_feed).filter(~F.col("deleted") & (F.col("sink_type") == DIMENSION_SINK))
    first = F.min_by(F.struct("sink_columns", "sink_pk", "sink_extend"), F.col("seq"))
    return v.groupBy("sink_table").agg(first.alias("d")).select(
        "sink_table",
        F.split(F.col("d.sink_columns"), ",").alias("columns"),
        F.col("d.sink_pk").alias("pk"),
        F.col("d.sink_extend").alias("extend"),
    )


def dimension_records(routed: DataFrame, definitions: DataFrame, bound: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Routed dimension records with their key ``data[pk]`` and the table's column list.

    ``bound`` is the rule feed the definitions come from; its size bounds theirs.
    ``keep`` names further columns to carry.
    """
    defs = broadcast_if_small(definitions, bound=bound)
    dims = routed.filter(F.col("sink_type") == DIMENSION_SINK)
    keyed = dims.join(defs, "sink_table").select(
        "sink_table", "seq", "data", "columns", F.expr("data[pk]").alias("id"), *keep
    )
    return keyed.filter(F.col("id").isNotNull())


def upsert_dimensions(records: DataFrame) -> DataFrame:
    """Column-by-column upsert of keyed dimension records.

    Per (sink_table, id) each column takes the value of the latest record by seq that
    carries it; only columns of the table definition are kept; ``last_seq`` is the latest
    record touching the key. Both aggregations combine partially before shuffling, so a
    key updated very often does not gather its history in one task.
    """
    cells = records.select(
        "sink_table",
        "id",
        "seq",
        F.explode("data").alias("column", "value"),
        "columns",
    )
    per_cell = cells.groupBy("sink_table", "id", "column").agg(
        F.max_by("value", "seq").alias("value"),
        F.max("seq").alias("cell_seq"),
        F.max(F.array_contains("columns", F.col("column"))).alias("defined"),
    )
    entry = F.when(F.col("defined"), F.struct("column", "value"))
    touched = records.groupBy("sink_table", "id").agg(F.max("seq").alias("last_seq"))
    state = per_cell.groupBy("sink_table", "id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("data")
    )
    return state.join(touched, ["sink_table", "id"]).select("sink_table", "id", "data", "last_seq")


def dimension_versions(records: DataFrame) -> DataFrame:
    """Every content of each dimension row: (sink_table, id, valid_from, valid_to, data).

    ``records`` are keyed dimension records with their ``ts_ms``. At any time a column has
    the value of the highest seq so far, so a record that comes late but has a lower seq
    only fills columns that nothing newer has set. Only times at which some value differs
    start a version; the last one has no end. Histories are walked column by column, so no
    task holds more than one column's changes of one row.
    """
    key = ("sink_table", "id")
    cells = records.select(*key, "ts_ms", "seq", "columns", F.explode("data").alias("column", "value"))
    cells = cells.filter(F.array_contains("columns", F.col("column")))
    cells = cells.groupBy(*key, "column", "ts_ms").agg(F.max(F.struct("seq", "value")).alias("cell"))
    so_far = Window.partitionBy(*key, "column").orderBy("ts_ms")
    valued = cells.select(*key, "column", "ts_ms", F.max("cell").over(so_far)["value"].alias("value"))
    valued = valued.withColumn("before", F.lag("value").over(so_far))
    changed = valued.filter(~F.col("before").eqNullSafe(F.col("value"))).drop("before")

    starts = records.groupBy(*key).agg(F.min("ts_ms").alias("ts_ms"))
    times = changed.select(*key, "ts_ms").union(starts).distinct()
    every = times.join(changed.select(*key, "column").distinct(), [*key], "left")  # as many rows as the result has values
    filled = every.join(changed, [*key, "column", "ts_ms"], "left")
    filled = filled.withColumn("value", F.last("value", ignorenulls=True).over(so_far))
    entry = F.when(F.col("value").isNotNull(), F.struct("column", "value"))
    versions = filled.groupBy(*key, "ts_ms").agg(F.map_from_entries(F.collect_list(entry)).alias("data"))
    until = F.lead("ts_ms").over(Window.partitionBy(*key).orderBy("ts_ms"))
    return versions.select(
        *key, F.timestamp_millis("ts_ms").alias("valid_from"), F.timestamp_millis(until).alias("valid_to"), "data"
    )


def dimension_state(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Current content of every dimension table; deletes never remove a row."""
    routed = route_changes(changes, rule_feed)
    return upsert_dimensions(dimension_records(routed, dimension_definitions(rule_feed), rule_feed))


def dimension_deletes(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """(sink_table, id, del_seq): the latest source delete that removes each dimension key.

    A delete of a source table removes ``before['id']`` from every dimension table that an
    insert rule of that table, in force by then, names with sink ``hbase``.
    """
    rules = rule_versions(rule_feed).filter(
        ~F.col("deleted") & (F.col("operate_type") == INSERT) & (F.col("sink_type") == DIMENSION_SINK)
    )
    rules = broadcast_if_small(
        rules.select("source_table", "sink_table", F.col("ts_ms").alias("rule_ms")), bound=rule_feed
    ).alias("r")
    deletes = changes.filter(F.col("type") == DELETE).select(
        "seq", "table", "ts_ms", F.col("before").getItem("id").alias("id")
    ).filter(F.col("id").isNotNull()).alias("d")
    cond = (F.col("d.table") == F.col("r.source_table")) & (F.col("r.rule_ms") <= F.col("d.ts_ms"))
    return (
        deletes.join(rules, cond)
        .groupBy("r.sink_table", "d.id")
        .agg(F.max("d.seq").alias("del_seq"))
    )


def dimension_state_with_deletes(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """As :func:`dimension_state`, but a source delete removes the key; later changes start afresh."""
    routed = route_changes(changes, rule_feed)
    records = dimension_records(routed, dimension_definitions(rule_feed), rule_feed)
    deletes = dimension_deletes(changes, rule_feed)
    after_delete = records.join(deletes, ["sink_table", "id"], "left").filter(
        F.col("del_seq").isNull() | (F.col("seq") > F.col("del_seq"))
    ).drop("del_seq")
    return upsert_dimensions(after_delete)


# ---------------------------------------------------------------------------
# Change logs and latest states of source tables
# ---------------------------------------------------------------------------


def changelog(changes: DataFrame, table: str) -> DataFrame:
    """A source table as add ('+') and retract ('-') rows: (seq, sign, id, image).

    An insert adds its image, an update retracts the before image and adds the new one,
    a delete retracts the before image.
    """
    t = changes.filter(F.col("table") == table)
    minus = F.struct(F.lit("-").alias("sign"), F.col("before").alias("image"))
    plus = F.struct(F.lit("+").alias("sign"), F.col("data").alias("image"))
    rows = (
        F.when(F.col("type") == INSERT, F.array(plus))
        .when(F.col("type") == UPDATE, F.array(minus, plus))
        .when(F.col("type") == DELETE, F.array(minus))
    )
    return (
        t.select("seq", F.inline(rows))
        .filter(F.col("image").isNotNull())
        .select("seq", "sign", F.col("image").getItem("id").alias("id"), "image")
    )


def latest_images(changes: DataFrame, table: str) -> DataFrame:
    """Latest image per row id of one source table, deleted rows left out.

    The id is ``data['id']``, or ``before['id']`` for a delete. Columns: id (text),
    image, last_seq, n_changes.
    """
    t = changes.filter(F.col("table") == table)
    key = F.when(F.col("type") == DELETE, F.col("before").getItem("id")).otherwise(F.col("data").getItem("id"))
    keyed = t.select(key.alias("id"), "seq", "type", "data").filter(F.col("id").isNotNull())
    latest = keyed.groupBy("id").agg(
        F.max_by(F.struct("type", "data"), "seq").alias("last"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    return latest.filter(F.col("last.type") != DELETE).select(
        "id", F.col("last.data").alias("image"), "last_seq", "n_changes"
    )
