"""Counts what conversations have in common: a trie of all their beginnings.

A node is a beginning that at least one conversation has: its first turns, word for word.
Nodes are known by 128-bit digests, which are chained turn by turn, so texts never leave the
task that reads them.

What a node's whole subtree holds is added up in shards of bounded size. A shard takes some
conversations, lists their different nodes and gives each a slot by a minimal perfect hash.
A slot remembers its node's digest, so that a look-up can tell another node apart. Values go
to flat arrays by slot and are added to the parents' slots, deepest nodes first. Sums of one
node from many shards are then added up by Spark. Every value is counted in one conversation
only, the smallest that has the node, so sums stay exact however conversations are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import map_columns
from martflow.operators.joins import lookup_join
from martflow.sources.stage import stage

#: Rows that a shard holds at a time, about 100 MB.
SHARD = 500_000
#: The digest of the beginning without turns, in two numbers.
ROOT = (0, 0)
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), 0x9E3779B97F4A7C15


class NodeSlots:
    """A minimal perfect hash of different digests (rows of two 64-bit numbers).

    On each level the digests left over are hashed to places, and those alone at theirs stay.
    A slot is the rank of a place among all places taken, so slots go from 0 without a gap.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros_like(digests)
        left, first = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            taken = np.bincount(place, minlength=2 * len(left)) == 1
            ranks = first + np.cumsum(taken) - 1
            alone = taken[place]
            self.digests[ranks[place[alone]]] = left[alone]
            self.levels.append((taken, ranks))
            first += int(taken.sum())
            left = left[~alone]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * _STEP % 2**64)
        mixed = ((digests[:, 0] ^ seed) * _MIX) ^ (digests[:, 1] + seed)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if it isn't one of the table's."""
        slots, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (taken, ranks) in enumerate(self.levels):
            place = self._place(digests[open_], level, len(taken))
            slots[open_[taken[place]]] = ranks[place[taken[place]]]
            open_ = open_[~taken[place]]
        known = slots >= 0
        known[known] = (self.digests[slots[known]] == digests[known]).all(axis=1)
        return np.where(known, slots, -1)


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different nodes, the sums of ``values`` over their subtrees, and their parents' slots.

    All arguments have one row for each place in a conversation. A parent that isn't among
    ``nodes`` has slot -1.
    """
    order = np.lexsort(nodes.T)
    at = order[np.concatenate([[True], (nodes[order[1:]] != nodes[order[:-1]]).any(axis=1)])]
    table = NodeSlots(nodes[at])
    slot = table.find(nodes[at])
    parent, depth = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
    parent[slot], depth[slot] = table.find(parents[at]), depths[at]
    parent[depth == 0] = -1
    sums = np.zeros((len(slot), values.shape[1]), np.int64)
    np.add.at(sums, table.find(nodes), values)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(sums, parent[inner], sums[inner])
    return table.digests, sums, parent


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every beginning of every conversation: ``conv_id``, ``depth``, its node
    (``node``, ``check``), the node without the last turn (``up``, ``up_check``), the ``words`` of the last
    turn, and whether it is the ``whole`` conversation.

    A task reads its conversations turn by turn, so their length doesn't matter.
    """

    def digest(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            said = [hashlib.blake2b(b"%d %b%b" % (len(r), r, t), digest_size=16).digest() for r, t in zip(batch["role"], batch["text"], strict=True)]
            yield {"conv_id": batch["conv_id"], "turn": batch["turn"], "role": batch["role"], "said": said, "words": [len(t.split()) for t in batch["text"]]}

    def chain(batches: Iterator[dict]) -> Iterator[dict]:
        names = ("conv_id", "depth", "node", "check", "up", "up_check", "words")
        held, depth, state = None, 0, b""
        for batch in batches:
            rows, whole = [], []
            for conv_id, said, words in zip(batch["conv_id"], batch["said"], batch["words"], strict=True):
                new = held is None or conv_id != held[0]
                if not (new or said):
                    continue  # named again
                if held is not None:
                    rows.append(held)
                    whole.append(new)
                if new:
                    depth, state, held = 0, b"", (conv_id, 0, *ROOT, None, None, 0)
                    if not said:
                        continue
                    rows.append(held)
                    whole.append(False)
                depth, up = depth + 1, held[2:4]
                state = hashlib.blake2b(state + said, digest_size=16).digest()
                node = (int.from_bytes(state[:8], "little", signed=True), int.from_bytes(state[8:], "little", signed=True))
                held = (conv_id, depth, *node, *up, words)
            if rows:
                yield dict(zip(names, zip(*rows, strict=True), strict=True)) | {"whole": whole}
        if held is not None:
            yield {name: [x] for name, x in zip(names, held, strict=True)} | {"whole": [True]}

    binary = lambda name: F.coalesce(name, F.lit("")).cast("binary").alias(name)
    key = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(key, F.col("turn").cast("long").alias("turn"), binary("role"), binary("text")).filter("conv_id is not null")
    rows = map_columns(rows, "conv_id long, turn long, role binary, said binary, words long", digest)
    named = conversations.select(key).filter("conv_id is not null").distinct()
    named = named.selectExpr("conv_id", "cast(null as long) turn", "cast(null as binary) role", "cast(null as binary) said", "0L words")
    rows = rows.union(named).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said")
    schema = "conv_id long, depth long, node long, check long, up long, up_check long, words long, whole boolean"
    return map_columns(rows, schema, chain)


def add_up_subtrees(places: DataFrame, values: tuple[str, ...], shard_rows: int) -> DataFrame:
    """``node``, ``check`` and the sums of the ``values`` of ``places`` over each node's subtree.

    A conversation may be longer than a shard. It is read from its end, and what its cut part
    adds up to is handed on to the turn before.
    """
    columns = ("node", "check", "up", "up_check", "depth", *values)

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        held, size, carried = [], 0, None

        def shard() -> tuple[dict, tuple | None]:
            rows = np.concatenate(held)
            if carried is not None:
                rows[0, 5:] += carried
            pairs = rows[:, :4].view(np.uint64)
            nodes, sums, parent = subtree_sums(pairs[:, :2], pairs[:, 2:4], rows[:, 4], rows[:, 5:])
            found = nodes.view(np.int64)
            last = rows[-1]
            cut = None
            if last[4] > 0:
                at = int(np.flatnonzero((found == last[:2]).all(axis=1))[0])
                cut = sums[at].copy() if parent[at] < 0 else np.zeros(len(values), np.int64)
            return {"node": found[:, 0], "check": found[:, 1]} | {v: sums[:, i] for i, v in enumerate(values)}, cut

        for batch in batches:
            held.append(np.array([[x or 0 for x in batch[c]] for c in columns], np.int64).T)
            size += len(held[-1])
            if size >= shard_rows:
                out, carried = shard()
                yield out
                held, size = [], 0
        if size:
            yield shard()[0]

    ordered = places.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).select(*columns)
    schema = ", ".join(f"{c} long" for c in ("node", "check", *values))
    return map_columns(ordered, schema, task).groupBy("node", "check").agg(*[F.sum(v).alias(v) for v in values])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node where it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` without turns. Turns go by ``turn``, missing numbers first, ties by role; repeated
    rows are turns of their own; missing roles and texts are empty. Rows without ``conv_id`` are
    left out.

    Nodes have ``node`` and ``check`` (their digest), ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id`` (that of the node without the last turn), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree) and ``saved_tokens``: the words that needn't be read again
    in the subtree if what conversations share is read once. Ends have ``conv_id``, ``node``, ``check``.
    """
    named = turns if conversations is None else conversations
    places = stage(beginnings(turns, named), "beginnings")
    fixed = [F.max(c).alias(c) for c in ("depth", "up", "up_check", "words")]  # the same in all rows of a node
    nodes = places.groupBy("node", "check").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *fixed)
    children = nodes.filter("depth > 0").groupBy(F.col("up").alias("node"), F.col("up_check").alias("check")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, ["node", "check"], "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.selectExpr("conv_id", "depth", "int(n_children = 0) n_leaves", "(n_convs - 1) * words saved_tokens")
    sums = add_up_subtrees(places.join(own, ["conv_id", "depth"], "left"), ("n_leaves", "saved_tokens"), shard_rows)
    inner = nodes.filter("n_children > 0").selectExpr("node up", "check parent_check", "conv_id parent_conv_id")
    known = lookup_join(nodes, inner.groupBy("up").agg(F.collect_list(F.struct("parent_check", "parent_conv_id")).alias("parents")), "up", F.col("node"))
    parent = F.filter("parents", lambda p: p["parent_check"] == F.col("up_check"))
    known = known.withColumn("parent_conv_id", F.get(parent, F.lit(0))["parent_conv_id"])
    columns = ("node", "check", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return known.join(sums, ["node", "check"]).select(*columns), places.filter("whole").select("conv_id", "node", "check")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node``, ``check`` and the SHA-256 of the ids of the conversations that end there.

    Ids are hashed in ascending order, joined by commas. A hash needs them one after the other,
    so a node's ids pass through one task, which keeps none of them.
    """

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        held, running = None, hashlib.sha256()
        for batch in batches:
            done = {"node": [], "check": [], "ends_sha256": []}
            ids = np.array([batch["node"], batch["check"]]).T
            starts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                said = ",".join(map(str, batch["conv_id"][start:stop])).encode()
                node = tuple(ids[start].tolist())
                if node == held:
                    running.update(b"," + said)
                    continue
                if held is not None:
                    for name, x in zip(done, (*held, running.hexdigest()), strict=True):
                        done[name].append(x)
                held, running = node, hashlib.sha256(said)
            if done["node"]:
                yield done
        if held is not None:
            yield {"node": [held[0]], "check": [held[1]], "ends_sha256": [running.hexdigest()]}

    rows = ends.repartition("node", "check").sortWithinPartitions("node", "check", "conv_id")
    return map_columns(rows.select("node", "check", "conv_id"), "node long, check long, ends_sha256 string", task)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    found = nodes.join(digest_ends(ends), ["node", "check"], "left").drop("node", "check")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
