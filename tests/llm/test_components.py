"""Connected components against plain merging of sets, and what a dense group costs."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from martflow.llm.components import connected_components, merge


def plain_components(links):
    least = {node: node for link in links for node in link}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_equal_plain_merging(spark):
    random = np.random.default_rng(5)
    loose = [(int(a), int(b)) for a, b in random.integers(-60, 60, (70, 2))]
    chain = [(i + 1, i) for i in range(1000, 1030)]
    star = [(5000, leaf) for leaf in range(4000, 4020)]
    links = [*loose, *chain, *star, (7, 7), (9000, 9000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(plain_components(links).items())


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_within_a_dense_group_are_gone_after_one_pass(spark):
    links = [*combinations(range(30), 2), *combinations(range(100, 130), 2)]
    merged, left = merge(spark.createDataFrame(links, "a long, b long"))
    assert {r["top"] for r in merged.collect()} == {0, 100}
    assert left.count() == 0
