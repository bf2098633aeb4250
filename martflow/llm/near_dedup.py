"""Groups texts that share at least four fifths of their shingles of five words.

Each text gets a ProbMinHash signature: every shingle sends a Poisson process of arrivals
at random registers, faster the more often it occurs, and a register keeps the shingle
that came first. Two registers agree with the texts' probability Jaccard similarity. A
shingle's process ends once its next arrival is later than all registers of its text.

A text that repeats shingles gets a second signature that takes each of them once: its
near copy may not repeat them, and similarity counts each once.

Texts with an equal band of registers are candidates, and candidates are compared by
their exact shingle sets. A bucket of candidates isn't compared pair by pair: all its
texts are held against one of them first. Texts of buckets that this leaves in several
groups are then held against those with which they share one of their rarest shingles,
as similar texts must. A large group of copies that differ too much to be linked has many
such pairs, so each text also carries the parity of its shingles in PARITIES classes. Every
parity that differs is a shingle that only one of the two texts has, and pairs with too many
of those are never made.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.corpus import documents, map_columns, numbered, text_of
from martflow.sources.stage import stage

WORDS = 5
SIMILAR = 0.8
#: Texts of similarity 0.8 share no band with a probability of 0.0002.
BANDS, ROWS = 28, 6
#: Counters for shingle frequencies. Shingles that share one count as equally rare, which
#: only adds candidates, and hardly to large groups: their shingles stand out.
COUNTERS = 1 << 20
#: Classes of shingles whose parity texts carry, a multiple of 64.
PARITIES = 1024
#: Characters that are hashed together, to bound a task's memory.
CHUNK = 500_000

_STEP, _MIX, _MULTIPLIER = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MULTIPLIER
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle. Shorter texts are one shingle."""
    sizes = np.array([len(words) for words in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    hashes = pd.util.hash_array(np.array([w for words in texts for w in words], object), categorize=False)
    starts = np.concatenate([[0], sizes.cumsum()[:-1]]) if len(sizes) else sizes
    place = np.arange(len(owner)) - starts[owner]
    first = np.flatnonzero(place <= np.maximum(sizes[owner] - WORDS, 0))
    joined = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        inside = place[first] + k < sizes[owner[first]]
        word = np.where(inside, hashes[np.minimum(first + k, len(hashes) - 1)], np.uint64(k)) if len(first) else joined
        joined = mix(joined * _STEP + word)
    apart = mix(owner[first].astype(np.uint64) + _STEP)  # equal shingles of different texts stay apart
    _, at, times = np.unique(joined ^ apart, return_index=True, return_counts=True)
    return owner[first][at], joined[at], times


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first at each register of each text."""
    earliest, winner = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    clock, round_ = np.zeros(len(owner)), 0
    while len(owner):
        round_ += 1
        draw = mix(shingle + np.uint64(2 * round_ * int(_STEP) % 2**64))
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        register = (mix(draw + _STEP) % np.uint64(registers)).astype(np.int64) + owner * registers
        np.minimum.at(earliest, register, clock)
        first = earliest[register] == clock
        winner[register[first]] = shingle[first]
        latest = earliest.reshape(texts, registers).max(axis=1)
        going = clock < latest[owner]
        owner, shingle, weight, clock = owner[going], shingle[going], weight[going], clock[going]
    return winner.reshape(texts, registers)


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One number per band of registers; equal numbers mean equal bands."""
    bands = found.reshape(len(found), BANDS, ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        total = mix(total * _STEP + bands[:, :, k])
    return total.view(np.int64)


def buckets(owner: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int) -> list[np.ndarray]:
    """The band hashes of each text, with shingles weighted by their counts and all alike."""
    found = list(band_hashes(signatures(owner, shingle, 1 + np.log(times), texts, BANDS * ROWS)))
    repeating = np.unique(owner[times > 1])  # for all others both signatures are the same
    own = np.isin(owner, repeating)
    alike = signatures(np.searchsorted(repeating, owner[own]), shingle[own], np.ones(own.sum()), len(repeating), BANDS * ROWS)
    for text, bands in zip(repeating, band_hashes(alike), strict=True):
        found[text] = np.union1d(found[text], bands)
    return found


def in_chunks(batch: dict) -> Iterator[tuple[list, list[list[str]]]]:
    """Keys and words of the texts, about CHUNK characters at a time; texts without words are left out."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch["key"], batch["text"], strict=True):
        if words := text.lower().split():
            keys.append(key)
            texts.append(words)
            size += len(text)
        if size >= CHUNK:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def text_id(words: list[str]) -> int:
    """Equal for texts that differ in letter case and white space only."""
    return int.from_bytes(hashlib.md5(" ".join(words).encode("utf-8", "replace")).digest()[:8], "little", signed=True)


def sign(docs: DataFrame) -> DataFrame:
    """``key``, ``text_id`` and the band hashes of each text that has words."""

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for keys, texts in in_chunks(batch):
                owner, shingle, times = shingles(texts)
                yield {"key": keys, "text_id": [text_id(t) for t in texts], "bands": buckets(owner, shingle, times, len(texts))}

    return map_columns(text_of(docs, F.col("doc_id").alias("key")), "key long, text_id long, bands array<long>", task)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``text_id`` and the distinct shingle hashes of each text."""

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for _, texts in in_chunks(batch):
                owner, shingle, _ = shingles(texts)
                order = np.argsort(owner, kind="stable")
                ends = np.bincount(owner, minlength=len(texts)).cumsum()[:-1]
                yield {"text_id": [text_id(t) for t in texts], "shingles": np.split(shingle[order].view(np.int64), ends)}

    return map_columns(text_of(docs, F.col("doc_id").alias("key")), "text_id long, shingles array<long>", task)


def sets_of(wanted: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored shingle sets of the text ids in ``wanted``."""
    keys = texts.join(wanted, "text_id").select(F.col("doc_id").alias("wanted_id")).distinct()
    sets = shingle_sets(docs.join(keys, F.col("doc_id") == F.col("wanted_id"), "left_semi"))
    return stage(sets.dropDuplicates(["text_id"]), "shingles")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of text ids whose shingle sets have a Jaccard similarity of SIMILAR."""
    side = lambda name: sets.select(F.col("text_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared, sizes = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return both.filter(shared >= SIMILAR * (sizes - shared)).select("a", "b")


def parities(shingle: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each of PARITIES classes, 64 to a number."""
    odd = np.bincount((shingle.view(np.uint64) >> np.uint64(32)).astype(np.int64) % PARITIES, minlength=PARITIES) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_similar() -> Column:
    """Whether the parities of sets x and y leave them similar; never false for similar sets."""
    differing = [F.bit_count(F.get("x.parities", F.lit(i)).bitwiseXOR(F.get("y.parities", F.lit(i)))) for i in range(PARITIES // 64)]
    return reduce(Column.__add__, differing) <= (F.col("x.size") + F.col("y.size")) * ((1 - SIMILAR) / (1 + SIMILAR)) + 1e-6


def rarest(sets: DataFrame) -> DataFrame:
    """``text_id``, ``size`` and ``parities`` of its set, and the ``shingle`` at each place ``at`` of its prefix.

    With all sets in one order, rare shingles first, similar sets share one of their prefixes.
    """
    counter = F.pmod("shingle", F.lit(COUNTERS)).alias("counter")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).count().toArrow()  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [np.array(s, np.int64) for s in batch["shingles"]]
            ranked = [s[np.lexsort((s, shared.value[s % COUNTERS]))] for s in found]
            heads = [s[: len(s) - math.ceil(len(s) * SIMILAR - 1e-9) + 1] for s in ranked]
            yield {"text_id": batch["text_id"], "size": list(map(len, found)), "parities": list(map(parities, found)), "heads": heads}

    heads = map_columns(sets, "text_id long, size int, parities array<long>, heads array<long>", task)
    return heads.select("text_id", "size", "parities", F.posexplode("heads").alias("at", "shingle"))


def group_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the least key in its group, for every document.

    Documents are in one group if a chain of similar texts leads from one to the other.
    Missing texts and texts without words are like no other. Rows without a key are left
    out; rows that repeat a key give one row for each of their groups.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    signed = stage(sign(docs), "signatures")
    texts = stage(signed.groupBy("text_id").agg(F.min("key").alias("doc_id"), F.first("bands").alias("bands")), "texts")
    members = texts.select("text_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("text_id").alias("a"), F.max("text_id").alias("most")).filter("a < most")
    members = stage(members.join(shared.select("bucket", "a"), "bucket"), "buckets")
    tested = stage(members.filter("text_id <> a").select("a", F.col("text_id").alias("b")).distinct(), "tested")
    compared = tested.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    sets = sets_of(compared, texts, docs)
    links = stage(similar_pairs(tested, sets), "similar")

    linked = connected_components(links)
    joined = members.join(linked, F.col("text_id") == F.col("node"), "left")
    placed = stage(joined.select("bucket", "text_id", F.coalesce("component", "text_id").alias("part")), "parts")
    parts = placed.groupBy("bucket", "part").count().groupBy("bucket")
    split = parts.agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = placed.join(split, "bucket").groupBy("text_id", "part").agg(F.max(F.col("part") != F.col("main")).alias("odd"))
    mixed = stage(mixed, "mixed")
    heads = stage(rarest(sets.join(mixed, "text_id", "left_semi")).join(mixed, "text_id"), "prefixes")
    enough = (F.col("x.size") + F.col("y.size")) * (SIMILAR / (1 + SIMILAR)) - 1e-6
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part")) & (left >= enough)
    met = heads.filter("odd").alias("x").join(heads.alias("y"), apart & may_be_similar())
    pairs = met.select(F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b")).distinct()
    more = similar_pairs(pairs.join(tested, ["a", "b"], "left_anti"), sets)
    links = linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)

    groups = connected_components(links).withColumnRenamed("node", "text_id")
    of_text = texts.join(groups, "text_id", "left").select("text_id", "doc_id", F.coalesce("component", "text_id").alias("part"))
    least = of_text.groupBy("part").agg(F.min("doc_id").alias("group_id"))
    of_text = of_text.join(least, "part").select("text_id", "group_id")
    found = signed.select(F.col("key").alias("doc_id"), "text_id").join(of_text, "text_id").select("doc_id", "group_id").distinct()
    alone = docs.select("doc_id").distinct().join(found.select("doc_id"), "doc_id", "left_anti")
    return found.union(alone.select("doc_id", F.col("doc_id").alias("group_id")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return group_texts(documents(spark, data_dir))


def keep_first(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group, the one with the least key; rows without a key come last."""
    rows = numbered(docs)
    groups = group_texts(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    key = F.col("doc_id").cast("long")
    place = F.struct(key.isNull().alias("keyless"), key.alias("key"), "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group_id").agg(F.min(place).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)
