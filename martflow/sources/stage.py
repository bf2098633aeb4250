"""Stored intermediate tables in the shared folder.

A job that reads one derived table several times (the parsed log, the routed facts,
the dimension state) stores it once as parquet in the cluster's shared folder and reads
it back. Later stages then scan columnar files instead of re-parsing JSON, and the
stored table cuts the lineage, so a lost executor recomputes from the stored files
rather than from the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.session import new_work_dir


#: Removes the shuffle files of a query as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return it read back.

    The stored table takes the place of the shuffle files behind it. They go at once: Spark would
    keep them until its driver happens to collect its garbage, and disks would fill up meanwhile.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
