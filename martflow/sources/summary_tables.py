"""Stored summaries that dashboards share: one table for each, one folder for each UTC day."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SummaryTables:
    """Parquet tables under ``root``, partitioned by ``dt``, the day on which a window starts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def replace_days(self, name: str, summary: DataFrame) -> None:
        """Store ``summary``; the days that it has rows of are replaced, all others stay.

        So a day is restated by storing it again, and a run that is repeated changes nothing.
        """
        days = summary.withColumn("dt", F.to_date("stt"))
        by_hour = days.repartition("dt", F.hour("stt")).write.mode("overwrite").partitionBy("dt")
        by_hour.option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        if not self.has(name):  # the schema comes last, and a table without rows has no files to tell it
            self.spark.range(1).select(F.lit(days.schema.json())).write.mode("overwrite").text(self._schema(name))

    def _schema(self, name: str) -> str:
        return os.path.join(self.root, "schemas", name)

    def has(self, name: str) -> bool:
        """Whether the table was stored to its end."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(self._schema(name), "_SUCCESS")
        return done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done)

    def read(self, name: str, day: str | None = None) -> DataFrame:
        """The whole table, or one day of it: only that day's folder is then read."""
        schema = self.spark.read.text(self._schema(name)).first()[0]
        table = self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(self.path(name))
        return table if day is None else table.filter(F.col("dt") == F.lit(dt.date.fromisoformat(day)))


def version_of(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present content of the files or folders ``paths``; new files change it."""
    files, parts = spark._jvm.org.apache.hadoop.fs, []
    for path in map(files.Path, paths):
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        size = system.getContentSummary(path)
        parts += [path.toString(), size.getLength(), size.getFileCount(), system.getFileStatus(path).getModificationTime()]
    return f"{spark.range(1).select(F.xxhash64(*map(F.lit, map(str, parts)))).first()[0] % 2**64:016x}"
