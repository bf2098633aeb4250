"""Relational tables read and written over JDBC."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def camel_case(name: str) -> str:
    """snake_case to camelCase: each underscore is removed and the next letter upper-cased.

    Databases that fold unquoted names to upper case return ``SKU_NAME``; names are
    lower-cased first, so it also becomes ``skuName``.
    """
    return re.sub(r"_(.)", lambda m: m.group(1).upper(), name.lower()).replace("_", "")


def camel_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_case(c) for c in df.columns])


def read_sql(spark: SparkSession, url: str, query: str, camel: bool = False, properties: dict | None = None,
             partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
             partitions: int | None = None) -> DataFrame:
    """The result of a SQL query as a DataFrame, optionally with camelCase column names.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query" if partition_column is None else "dbtable",
                                                                  query if partition_column is None else f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 1))
    df = reader.load()
    return camel_case_columns(df) if camel else df


def write_rows(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000,
               mode: str = "append") -> None:
    """Append rows to a JDBC table, bound by column name, in batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
