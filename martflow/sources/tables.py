"""Access to the raw input tables of the warehouse.

Inputs are stored as one parquet dataset per table under a data folder:
``log_lines`` (raw behaviour log), ``db_changes`` (change feed of the shop database),
``catalog_changes`` (change feed of the product and region catalogue) and
``rule_changes`` (change feed of the routing-rule table).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
DB_CHANGES = "db_changes"
CATALOG_CHANGES = "catalog_changes"
RULE_CHANGES = "rule_changes"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a DataFrame; projections and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks; CPU-heavy parsing
    after it would then run on a few cores. A large table split into many files keeps
    its scan partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop database feed and the catalogue feed, read together."""
    return read_table(spark, data_dir, DB_CHANGES).unionByName(read_table(spark, data_dir, CATALOG_CHANGES))


def db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DB_CHANGES)


def rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_CHANGES)
