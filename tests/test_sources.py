"""Sources and sinks: JDBC on embedded in-memory Derby, text records, archives and tables."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F
from martflow.sources import jdbc, tables
from martflow.sources.stage import CLEANUP, stage
from martflow.sources.text import csv_table, json_table

DERBY = "jdbc:derby:memory:martflow_test;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip_with_camel_case(spark):
    rows = spark.createDataFrame([(1, "a", 3), (2, "b", 4)], "ID int, SKU_NAME string, CATEGORY3_ID int")
    jdbc.write_rows(rows, DERBY, "dim_sku", DRIVER, mode="overwrite")
    back = jdbc.read_sql(spark, DERBY, "SELECT id, sku_name, category3_id FROM dim_sku", camel=True, properties=DRIVER)
    assert back.columns == ["id", "skuName", "category3Id"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 3), (2, "b", 4)]
    split = jdbc.read_sql(spark, DERBY, "SELECT id, sku_name FROM dim_sku", properties=DRIVER, partition_column="ID",
                          lower=1, upper=3, partitions=2)
    assert split.count() == 2


def test_camel_case_names():
    assert jdbc.camel_case("sku_name") == "skuName"
    assert jdbc.camel_case("category3_id") == "category3Id"
    assert jdbc.camel_case("id") == "id"


def test_csv_records_keep_blanks_and_null_bad_numbers(spark):
    lines = spark.createDataFrame([("1, Acme ",), ("x,Beta",)], "value string")
    assert [tuple(r) for r in csv_table(lines, "id int, name string").collect()] == [(1, " Acme "), (None, "Beta")]


def test_json_records_with_event_time(spark):
    lines = spark.createDataFrame([('{"id": 1, "ts": 5000}',)], "value string")
    out = json_table(lines, "id int, ts bigint", event_time=F.timestamp_millis("ts"), delay="1 second")
    assert out.collect()[0].id == 1 and "event_time" in out.columns


def test_csv_keeps_quotes(spark):
    row = csv_table(spark.createDataFrame([('2,"Bolt"',)], "value string"), "id int, name string").collect()[0]
    assert tuple(row) == (2, '"Bolt"')


def test_a_stored_table_leaves_no_shuffle_files(spark):
    root = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    files = lambda: set(glob.glob(os.path.join(root, "blockmgr-*", "*", "shuffle_*.data")))
    before = files()
    stored = stage(spark.range(100_000).repartition(3, "id"), "moved")
    assert stored.count() == 100_000
    assert spark.conf.get(CLEANUP) == "false"
    own = lambda: {f for f in files() - before if os.path.exists(f) and os.path.getsize(f) > 5000}  # the count's own file is tiny
    for _ in range(50):  # Spark removes them in the background
        if not own():
            break
        time.sleep(0.2)
    assert not own()
