"""Finds texts that are equal but for white space, however many copies one text has.

Copies are removed in three steps, so that a text with a third of all rows never meets in
one task: first within each batch of rows, then among the texts that share a digest and a
salt, last among the winners of all salts. Every step compares the whole texts; digests only
bring together what may be equal. Only digests with much text are salted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.corpus import BLANKS, documents, map_columns
from martflow.operators.joins import SALTS, heavy_keys
from martflow.sources.stage import stage

_BLANKS = BLANKS.encode()
#: One row for each different text of a batch: its best row, and the ids of all its rows.
LOCAL = "digest long, said binary, sha256 string, chars long, keep_id long, at int, members array<long>"


def local_copies(docs: DataFrame, digest_bytes: int = 8) -> DataFrame:
    """The different texts of each batch of rows, without white space, and who has them."""

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            groups: dict[bytes, list[int]] = {}
            for i, text in enumerate(batch["text"]):
                groups.setdefault(text.translate(None, _BLANKS), []).append(i)
            ids, chars = batch["doc_id"], batch["chars"]
            rank = lambda i: (-chars[i], ids[i] is None, ids[i])
            best = [min(range(len(rows)), key=lambda j: rank(rows[j])) for rows in groups.values()]
            first = [rows[j] for rows, j in zip(groups.values(), best, strict=True)]
            found = [hashlib.sha256(said) for said in groups]
            yield {
                "digest": [int.from_bytes(f.digest()[:digest_bytes], "little", signed=True) for f in found],
                "said": list(groups),
                "sha256": [f.hexdigest() for f in found],
                "chars": [chars[i] for i in first],
                "keep_id": [ids[i] for i in first],
                "at": best,
                "members": [[ids[i] for i in rows] for rows in groups.values()],
            }

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).cast("long").alias("chars"), text.cast("binary").alias("text"))
    return map_columns(rows, LOCAL, task)


def best_of(*alike: str) -> tuple[Column, Column]:
    """The best row and the number of rows among those with equal values in ``alike``.

    The longest original text wins, then the smallest id, then the row that was read first.
    """
    group = Window.partitionBy(*alike)
    rank = F.struct((-F.col("chars")).alias("less"), F.col("keep_id").isNull().alias("keyless"), "keep_id", "row")
    return F.min(rank).over(group).alias("best"), F.sum("size").over(group).alias("total")


def find_copies(docs: DataFrame, digest_bytes: int = 8) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal if they are the same after removing ASCII white space; a missing text
    counts as empty. The row with the most code points stays, ties go to the smaller
    ``doc_id``. Rows without an id take part and come last in ties; of repeated rows
    exactly one is ``kept``. Fewer ``digest_bytes`` only bring more texts together.
    """
    local = stage(local_copies(docs, digest_bytes).withColumn("row", F.monotonically_increasing_id()), "local-copies")
    heavy = F.col("digest").isin(heavy_keys(local, "digest", F.col("chars") + 64))
    salt = F.when(heavy, F.pmod(F.xxhash64("row"), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    salted = local.withColumns({"salt": salt, "size": F.size("members").cast("long"), "heavy": heavy})
    merged = salted.select("*", *best_of("digest", "salt", "said"))
    winner = F.col("heavy") & (F.col("row") == F.col("best.row"))
    small = ("row", "sha256", "at", "members", "heavy", "best", "total", "digest", "chars", "keep_id")
    merged = stage(merged.select(*small, F.when(winner, F.col("said")).alias("said")), "salt-winners")

    winners = merged.filter("said is not null").withColumn("size", F.col("total"))  # under HEAVY digests, SALTS rows each
    final = winners.select(F.col("row").alias("won"), *best_of("digest", "said"))
    rest = merged.drop("said", "digest", "chars", "keep_id")
    of_heavy = rest.filter("heavy").withColumn("won", F.col("best.row")).drop("best", "total").join(final, "won")
    both = rest.filter("not heavy").unionByName(of_heavy.drop("won"))
    each = both.select("*", F.posexplode("members").alias("place", "doc_id"))
    kept = (F.col("row") == F.col("best.row")) & (F.col("place") == F.col("at"))
    return each.select(
        "doc_id",
        F.col("best.keep_id").alias("keep_id"),
        F.col("total").alias("group_size"),
        kept.alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return find_copies(documents(spark, data_dir))
