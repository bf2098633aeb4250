"""Exact copies, whitening and the conversation trie on small rows made up here, against plain versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from martflow.llm import exact_dedup, prefix_trie, whitening

TEXTS = ["a b", "ab", "a\n\tb ", "", None, " \x0b\r\x0c", "A b", "a b", "é", "x" * 70_000, "x" * 70_000 + " ", "ab"]


@pytest.mark.parametrize("digest_bytes", [8, 0])  # with no digest only the whole texts tell rows apart
def test_exact_copies_equal_a_plain_grouping(spark, digest_bytes):
    ids = [5, 3, 9, 1, 2, 0, 7, 8, 4, 11, 12, None]
    rows = [(i, t, "x") for i, t in zip(ids, TEXTS, strict=True)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    got = exact_dedup.find_copies(docs, digest_bytes).collect()
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    want = []
    for said, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        want += [(m[2], keep, len(members), hashlib.sha256(said.encode()).hexdigest()) for m in members]
    assert sorted(((r[0], r[1], r[2], r[4]) for r in got), key=str) == sorted(want, key=str)
    assert sorted(r["keep_id"] for r in got if r["kept"]) == sorted(r["keep_id"] for r in {x["text_sha256"]: x for x in got}.values())
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def whitened(spark, rows: list) -> tuple[np.ndarray, list]:
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = whitening.whiten(table).orderBy("vec_id", "component").collect()
    width = max(len(v) for _, v in rows)
    distinct = np.array(sorted({tuple([*v, *[0] * (width - len(v))]) for _, v in rows}))
    return distinct, found


def test_whitening_equals_a_plain_eigendecomposition(spark):
    random = np.random.default_rng(2)
    mixed = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 100).astype(int)
    mixed[:, 3] = 7  # the same in all vectors
    mixed[:, 4] = 2 * mixed[:, 0] - mixed[:, 1]  # depends on others
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(300 + i, mixed[0].tolist()) for i in range(50)] + [(400, [1, 2])]
    distinct, found = whitened(spark, rows)
    centred = distinct - distinct.mean(axis=0)
    size, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    size, axes = size[::-1], axes[:, ::-1]
    assert len(found) == 4 * len(rows) and found[0]["identity_error"] < 1e-10
    full = np.array([[*v, *[0] * (6 - len(v))] for _, v in rows])
    want = (full - distinct.mean(axis=0)) @ axes[:, :4] / np.sqrt(size[:4])
    got = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose([r["explained"] for r in found[:4]], size[:4] / size.sum(), rtol=1e-9)
    n, totals = len(distinct), distinct.sum(axis=0)
    assert [r["deviation"] for r in found[::4]] == [int(((n * v - totals) ** 2).sum()) for v in full]


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitened(spark, [(1, [3, 4]), (2, [3, 4])])[1] == []
    found = whitened(spark, [(1, [3, 4]), (2, [3, 6]), (None, [3, 6])])[1]
    assert sorted(abs(round(r["whitened"], 9)) for r in found) == [1, 1, 1]
    empty = spark.createDataFrame([], "vec_id long, vector array<long>, component string")
    assert whitening.whiten(empty).count() == 0
    far = whitening.Whitening(10, np.array([2**40, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert far.deviations(np.array([[2**37, 5], [0, 0]])) == [(10 * 2**37 - 2**40) ** 2 + 2500 if (10 * 2**37 - 2**40) ** 2 < 2**63 else None, None]


def plain_trie(talks: dict[int, list]) -> set[tuple]:
    members: dict[tuple, list] = {}
    for conv_id, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(talks[c]) == len(node))
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(inside), len(node), parent, len(inside), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_rows", [1, 7, 1000])
def test_trie_equals_a_plain_one(spark, shard_rows):
    # Made-up turns; small shards cut conversations in the middle.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    random = np.random.default_rng(4)
    said = [("user", "hi there"), ("assistant", "a  b\nc"), ("user", ""), ("", "hi there"), ("us", "erhi there")]
    talks = {c: [said[i] for i in random.integers(0, 5, random.integers(0, 6))] for c in range(-5, 60)}
    talks[70], talks[71] = [said[1]] * 40, [said[1]] * 41
    rows = [(c, t, r or None, x or None, "x") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, node string")
    named = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = prefix_trie.build_trie(turns, named, shard_rows)
    found = nodes.join(prefix_trie.digest_ends(ends), ["node", "check"], "left").drop("node", "check").collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert len(found) == len(plain_trie(talks))
    assert {(*r[:-1], r[-1] or nothing) for r in map(tuple, found)} == plain_trie(talks)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_trie_of_no_conversations_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.shared_beginnings(turns).count() == 0


def test_slots_are_minimal_and_tell_other_nodes_apart():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    digests[:50, 0] = 7  # equal in one half
    table = prefix_trie.NodeSlots(digests)
    assert sorted(table.find(digests)) == list(range(5000))
    assert (table.find(digests + np.uint64(1)) == -1).all()
