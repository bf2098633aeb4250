"""Jobs over the database change feeds: capture, routing, dimensions and source states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.values import as_long, as_money, as_time
from martflow.operators import changes as ch
from martflow.session import use_utc
from martflow.sources import tables
from martflow.sources.jdbc import camel_case


def captured(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ch.capture_changes(tables.change_feeds(spark, data_dir))


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both change feeds normalised to (seq, database, table, type, data, before, ts_ms)."""
    return captured(spark, data_dir)


def routing_rules_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing rules in force at the end of the rule feed."""
    return ch.current_rules(tables.rule_changes(spark, data_dir))


def route_database_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database changes routed to fact topics and dimension tables by the rule in force."""
    return ch.route_changes(captured(spark, data_dir), tables.rule_changes(spark, data_dir))


def unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that no rule covered when they happened."""
    return ch.unrouted_changes(captured(spark, data_dir), tables.rule_changes(spark, data_dir))


def dimension_tables_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definitions of the dimension tables the routing rules create."""
    return ch.dimension_definitions(tables.rule_changes(spark, data_dir))


def dimension_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension tables after upserting every routed dimension change column by column."""
    return ch.dimension_state(captured(spark, data_dir), tables.rule_changes(spark, data_dir))


def dimension_current_state_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension tables where source deletes remove the row."""
    return ch.dimension_state_with_deletes(captured(spark, data_dir), tables.rule_changes(spark, data_dir))


def dimension_changelog(spark: SparkSession, data_dir: str, table: str = "user_info") -> DataFrame:
    """The user table as add and retract rows."""
    return ch.changelog(captured(spark, data_dir), table)


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest image of every order, typed; deleted orders left out."""
    latest = ch.latest_images(captured(spark, data_dir), "order_info")
    img = F.col("image")
    return latest.select(
        as_long(F.col("id")).alias("order_id"),
        img.getItem("order_status").alias("order_status"),
        as_long(img.getItem("user_id")).alias("user_id"),
        as_long(img.getItem("province_id")).alias("province_id"),
        as_money(img.getItem("total_amount")).alias("total_amount"),
        as_time(img.getItem("create_time")).alias("create_time"),
        as_time(img.getItem("operate_time")).alias("operate_time"),
        "last_seq",
        "n_changes",
    ).filter(F.col("order_id").isNotNull())


def cart_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest image of every cart row, typed; deleted rows left out."""
    latest = ch.latest_images(captured(spark, data_dir), "cart_info")
    img = F.col("image")
    return latest.select(
        as_long(F.col("id")).alias("cart_id"),
        as_long(img.getItem("user_id")).alias("user_id"),
        as_long(img.getItem("sku_id")).alias("sku_id"),
        as_long(img.getItem("sku_num")).alias("sku_num"),
        as_money(img.getItem("cart_price")).alias("cart_price"),
        as_time(img.getItem("create_time")).alias("create_time"),
        as_time(img.getItem("operate_time")).alias("operate_time"),
        "last_seq",
    ).filter(F.col("cart_id").isNotNull())


def changes_per_table_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of changes per table over the whole feed (the final state of the running count)."""
    return captured(spark, data_dir).groupBy("table").agg(F.count(F.lit(1)).alias("n"))


def dimension_relation(spark: SparkSession, data_dir: str, table: str, camel: bool = True) -> DataFrame:
    """One dimension table as a relation: one text column per defined column, in order.

    The definition is a single configuration row, read to name the columns.
    """
    rules = tables.rule_changes(spark, data_dir)
    definition = (
        ch.dimension_definitions(rules).filter(F.col("sink_table") == table).select("columns", "pk").first()
    )
    if definition is None:
        raise ValueError(f"no dimension table {table!r} is defined by the routing rules")
    state = ch.dimension_state(captured(spark, data_dir), rules).filter(F.col("sink_table") == table)
    cols = [
        (F.col("id") if c == definition["pk"] else F.col("data").getItem(c)).alias(camel_case(c) if camel else c)
        for c in definition["columns"]
    ]
    return state.select(*cols)


def read_sql_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sku dimension read as a relation with camel-case column names."""
    return dimension_relation(spark, data_dir, "dim_sku_info", camel=True)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, used by the tests.
# Each statement reads the input tables registered as views under their own names.
# ---------------------------------------------------------------------------

CAPTURED_CTE = """
captured AS (
    SELECT seq, database, "table", type,
           CASE WHEN type = 'delete' THEN MAP {}::MAP(VARCHAR, VARCHAR)
                ELSE map_from_entries(list_filter(map_entries(after), lambda e: e.value IS NOT NULL)) END AS data,
           map_from_entries(list_filter(map_entries(before), lambda e: e.value IS NOT NULL)) AS before,
           ts_ms
    FROM (
        SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS "table",
               CASE op WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'update'
                       WHEN 'd' THEN 'delete' ELSE lower(op) END AS type,
               before, after, ts_ms
        FROM (SELECT * FROM db_changes UNION ALL SELECT * FROM catalog_changes)
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ts_ms) = 1
    )
    WHERE database = 'shop' AND (type = 'delete' OR after IS NOT NULL)
)"""

RULE_VERSIONS_CTE = """
rule_versions AS (
    SELECT seq, ts_ms, op = 'd' AS deleted,
           img['source_table'] AS source_table, img['operate_type'] AS operate_type,
           img['sink_type'] AS sink_type, img['sink_table'] AS sink_table,
           img['sink_columns'] AS sink_columns,
           coalesce(nullif(img['sink_pk'], ''), 'id') AS sink_pk, img['sink_extend'] AS sink_extend
    FROM (
        SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN before ELSE after END AS img
        FROM rule_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ts_ms) = 1
    )
)"""

ROUTED_CTE = """
matched AS (
    SELECT c.*, r.sink_type, r.sink_table, r.sink_columns, r.seq AS rule_seq
    FROM captured c
    LEFT JOIN LATERAL (
        SELECT * FROM rule_versions r
        WHERE NOT r.deleted AND r.source_table = c."table" AND r.operate_type = c.type AND r.ts_ms <= c.ts_ms
        ORDER BY r.seq DESC LIMIT 1
    ) r ON true
),
routed AS (
    SELECT seq, "table" AS source_table, type, sink_type, sink_table,
           map_from_entries(list_filter(map_entries(data),
               lambda e: list_contains(string_split(sink_columns, ','), e.key))) AS data,
           ts_ms
    FROM matched WHERE sink_type IN ('kafka', 'hbase')
)"""

DDL_CTE = """
ddl AS (
    SELECT sink_table, arg_min(string_split(sink_columns, ','), seq) AS columns,
           arg_min(sink_pk, seq) AS pk, arg_min(sink_extend, seq) AS extend
    FROM rule_versions WHERE NOT deleted AND sink_type = 'hbase' GROUP BY sink_table
)"""

DIM_CELLS_CTE = """
dim_records AS (
    SELECT r.sink_table, r.seq, r.data, d.columns, r.data[d.pk] AS id
    FROM routed r JOIN ddl d USING (sink_table)
    WHERE r.sink_type = 'hbase' AND r.data[d.pk] IS NOT NULL
)"""

STATE_SELECT = """
cells AS (
    SELECT sink_table, id, seq, columns, unnest(map_keys(data)) AS col, unnest(map_values(data)) AS val
    FROM {records}
),
latest AS (
    SELECT sink_table, id, col, arg_max(val, seq) AS val, bool_or(list_contains(columns, col)) AS defined
    FROM cells GROUP BY ALL
)
SELECT s.sink_table, s.id,
       coalesce((SELECT map_from_entries(list({{'k': l.col, 'v': l.val}})) FROM latest l
                 WHERE l.sink_table = s.sink_table AND l.id = s.id AND l.defined), MAP {{}}::MAP(VARCHAR, VARCHAR)) AS data,
       s.last_seq
FROM (SELECT sink_table, id, max(seq) AS last_seq FROM {records} GROUP BY ALL) s
"""

CAPTURE_CHANGES_SQL = f"WITH {CAPTURED_CTE} SELECT * FROM captured"

ROUTING_RULES_CURRENT_SQL = f"""WITH {RULE_VERSIONS_CTE}
SELECT source_table, operate_type,
       arg_max(sink_type, (NOT deleted, seq)) AS sink_type, arg_max(sink_table, (NOT deleted, seq)) AS sink_table,
       arg_max(sink_columns, (NOT deleted, seq)) AS sink_columns, arg_max(sink_pk, (NOT deleted, seq)) AS sink_pk,
       arg_max(sink_extend, (NOT deleted, seq)) AS sink_extend, arg_max(ts_ms, (NOT deleted, seq)) AS since_ms
FROM rule_versions GROUP BY ALL"""

ROUTE_DATABASE_CHANGES_SQL = f"WITH {CAPTURED_CTE}, {RULE_VERSIONS_CTE}, {ROUTED_CTE} SELECT * FROM routed"

UNROUTED_CHANGES_SQL = f"""WITH {CAPTURED_CTE}, {RULE_VERSIONS_CTE}, {ROUTED_CTE}
SELECT seq, "table", type, ts_ms FROM matched WHERE rule_seq IS NULL"""

DIMENSION_TABLES_DDL_SQL = f"WITH {RULE_VERSIONS_CTE}, {DDL_CTE} SELECT * FROM ddl"

DIMENSION_CURRENT_STATE_SQL = (
    f"WITH {CAPTURED_CTE}, {RULE_VERSIONS_CTE}, {ROUTED_CTE}, {DDL_CTE}, {DIM_CELLS_CTE},"
    + STATE_SELECT.format(records="dim_records")
)

DIMENSION_CURRENT_STATE_WITH_DELETES_SQL = (
    f"""WITH {CAPTURED_CTE}, {RULE_VERSIONS_CTE}, {ROUTED_CTE}, {DDL_CTE}, {DIM_CELLS_CTE},
deletes AS (
    SELECT r.sink_table, c.before['id'] AS id, max(c.seq) AS del_seq
    FROM captured c JOIN rule_versions r
      ON NOT r.deleted AND r.operate_type = 'insert' AND r.sink_type = 'hbase'
     AND r.source_table = c."table" AND r.ts_ms <= c.ts_ms
    WHERE c.type = 'delete' AND c.before['id'] IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT d.* FROM dim_records d LEFT JOIN deletes x USING (sink_table, id)
    WHERE x.del_seq IS NULL OR d.seq > x.del_seq
),"""
    + STATE_SELECT.format(records="kept")
)

DIMENSION_CHANGELOG_SQL = f"""WITH {CAPTURED_CTE},
rows AS (
    SELECT seq, '+' AS sign, data AS image FROM captured WHERE "table" = 'user_info' AND type IN ('insert', 'update')
    UNION ALL
    SELECT seq, '-' AS sign, before AS image FROM captured WHERE "table" = 'user_info' AND type IN ('update', 'delete')
)
SELECT seq, sign, image['id'] AS id, image FROM rows WHERE image IS NOT NULL"""

LATEST_IMAGE_CTE = """
keyed AS (
    SELECT seq, type, data, CASE WHEN type = 'delete' THEN before['id'] ELSE data['id'] END AS id
    FROM captured WHERE "table" = '{table}'
),
latest AS (
    SELECT id, arg_max(type, seq) AS type, arg_max(data, seq) AS image, max(seq) AS last_seq, count(*) AS n_changes
    FROM keyed WHERE id IS NOT NULL GROUP BY id
)"""

ORDER_CURRENT_STATE_SQL = f"""WITH {CAPTURED_CTE}, {LATEST_IMAGE_CTE.format(table='order_info')}
SELECT TRY_CAST(id AS BIGINT) AS order_id, image['order_status'] AS order_status,
       TRY_CAST(image['user_id'] AS BIGINT) AS user_id, TRY_CAST(image['province_id'] AS BIGINT) AS province_id,
       TRY_CAST(image['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(image['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time,
       last_seq, n_changes
FROM latest WHERE type <> 'delete' AND TRY_CAST(id AS BIGINT) IS NOT NULL"""

CART_CURRENT_STATE_SQL = f"""WITH {CAPTURED_CTE}, {LATEST_IMAGE_CTE.format(table='cart_info')}
SELECT TRY_CAST(id AS BIGINT) AS cart_id, TRY_CAST(image['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(image['sku_id'] AS BIGINT) AS sku_id, TRY_CAST(image['sku_num'] AS BIGINT) AS sku_num,
       TRY_CAST(image['cart_price'] AS DECIMAL(16,2)) AS cart_price,
       try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(image['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time,
       last_seq
FROM latest WHERE type <> 'delete' AND TRY_CAST(id AS BIGINT) IS NOT NULL"""

CHANGES_PER_TABLE_SQL = f'WITH {CAPTURED_CTE} SELECT "table", count(*) AS n FROM captured GROUP BY ALL'

READ_SQL_DIMENSION_SQL = (
    f"WITH {CAPTURED_CTE}, {RULE_VERSIONS_CTE}, {ROUTED_CTE}, {DDL_CTE}, {DIM_CELLS_CTE}, state AS (WITH "
    + STATE_SELECT.format(records="dim_records").strip()
    + """)
SELECT id, data['spu_id'] AS spuId, data['price'] AS price, data['sku_name'] AS skuName, data['sku_desc'] AS skuDesc,
       data['weight'] AS weight, data['tm_id'] AS tmId, data['category3_id'] AS category3Id,
       data['create_time'] AS createTime
FROM state WHERE sink_table = 'dim_sku_info'"""
)
