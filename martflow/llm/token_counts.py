"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed sums per group and committed under its name.
Committing the same batch again, after a crash or by a second worker, changes nothing:
each try stores its sums under an id of its own, and readers count one committed try per
batch. Totals are sums, so batches may arrive in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import map_columns, text_of
from martflow.llm.tokenizing import share_ranks, text_ids

GROUP = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the token count of each whole text.

    Missing texts have no tokens; missing sources and languages stay missing.
    """
    ranks = share_ranks(docs.sparkSession, ranks_path)

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        ids = text_ids(ranks)
        for batch in batches:
            yield batch | {"tokens": [len(ids.of(text)) // 4 for text in batch["text"]]}

    keep = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string"), F.col("lang").cast("string")]
    return map_columns(text_of(docs, *keep), "doc_id long, source string, lang string, tokens long", task)


class TokenTotals:
    """Totals stored under ``root``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.deltas, self.commits = spark, f"{root}/deltas", f"{root}/commits"

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> TokenTotals:
        """Start with no documents. ``root`` must not hold totals yet."""
        new = cls(spark, root)
        group = ", ".join(f"{c} string" for c in GROUP)
        spark.createDataFrame([], f"attempt string, {group}, documents long, tokens long").write.parquet(new.deltas)
        spark.createDataFrame([], "batch string, attempt string").write.parquet(new.commits)
        return new

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes, unless it is committed already; says if it was added.

        ``changes`` has the group's columns, ``old_tokens`` (missing for a new document)
        and ``new_tokens`` (missing for a deleted one). A document that moves to another
        group is deleted from the first and new in the second. Rows without either count
        change nothing.
        """
        if not self.spark.read.parquet(self.commits).filter(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        old, new = F.col("old_tokens"), F.col("new_tokens")
        signed = changes.select(
            *GROUP,
            (new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
            (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"),
        )
        sums = signed.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
        sums.select(F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(self.deltas)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.commits)
        return True

    def read(self) -> DataFrame:
        """Documents and tokens of each group that has any."""
        counted = self.spark.read.parquet(self.commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = self.spark.read.parquet(self.deltas).join(counted, "attempt").groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
        return sums.filter("documents <> 0 or tokens <> 0")
