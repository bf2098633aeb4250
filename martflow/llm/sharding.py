"""Places rows on shards through a lookup table that changes little when shards do.

Every shard has its own order of preference over the slots of a table whose size is a
prime number. Shards take turns, each claiming its next slot that is free, so all get
equal parts (or parts by weight). A row's key hashes to a slot, and the slot names the
shard: one look into a small broadcast table, without a shuffle. When a shard joins or
leaves, few other rows move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents

#: A prime number of slots, at least a hundred for each shard.
SLOTS = 65_537


def claim_slots(shards: Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. ``shards`` maps names to weights: slots claimed per turn."""
    if not shards or min(shards.values()) < 1:
        raise ValueError("name at least one shard, each with a weight of 1 or more")
    if slots < 3 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above 2")
    names = sorted(shards)
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    skips = [int.from_bytes(d[:8], "big") % (slots - 1) + 1 for d in digests]
    wanted = [int.from_bytes(d[8:16], "big") % slots for d in digests]
    owners, free = [""] * slots, slots
    while True:
        for i, name in enumerate(names):
            for _ in range(shards[name]):
                while owners[wanted[i]]:
                    wanted[i] = (wanted[i] + skips[i]) % slots
                owners[wanted[i]] = name
                free -= 1
                if not free:
                    return owners


def place(rows: DataFrame, key: str, shards: Mapping[str, int], slots: int = SLOTS, into: str = "shard") -> DataFrame:
    """``rows`` with the name of their shard in ``into``, which replaces a column of that name.

    Rows with equal keys share a shard. A row without a key goes by its other columns, so
    that such rows spread as well.
    """
    owners = F.split(F.lit(",".join(s.encode().hex() for s in claim_slots(shards, slots))), ",")
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
    table = table.select("_slot", F.decode(F.unhex("_owner"), "UTF-8").alias("_owner"))
    others = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    slot = F.pmod(F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(key)), F.lit(slots))
    placed = rows.withColumn("_of", slot.cast("int")).join(F.broadcast(table), F.col("_of") == F.col("_slot"))
    return placed.withColumn(into, F.col("_owner")).drop("_of", "_slot", "_owner")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """All documents with the training shard that each belongs to."""
    return place(documents(spark, data_dir), "doc_id", {f"shard-{i:05d}": 1 for i in range(shards)})
