"""Rule accuracies learnt from made-up votes, and verdicts on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from martflow.llm import quality_rules


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_accuracies_are_found_without_labels(seed):
    random = np.random.default_rng(seed)
    good = random.random(20_000) < 0.8
    right = np.array([[0.9, 0.7, 0.8, 0.6, 0.85], [0.95, 0.9, 0.7, 0.8, 0.9]])  # for bad documents, for good ones
    votes = np.where(random.random((20_000, 5)) < right[good.astype(int)], good[:, None], ~good[:, None]).astype(int)
    votes[random.random(votes.shape) < 0.3] = -1
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    share, rates = quality_rules.learn_accuracies(patterns, times)
    assert abs(share - 0.8) < 0.05
    assert np.abs(rates - np.array([1 - right[0], right[1]])).max() < 0.05


def test_a_bad_vote_without_support_is_outvoted():
    # Made-up votes: the first three rules agree on the bad documents, the last one on nothing.
    patterns = np.array([[1, 1, 1, 1], [0, 0, 0, 1], [1, 1, 1, 0], [1, -1, -1, -1]])
    share, rates = quality_rules.learn_accuracies(patterns, np.array([900, 60, 20, 5]))
    bad, good = quality_rules.added_odds(rates)
    start = np.log(share / (1 - share))
    assert start + good[:3].sum() + bad[3] > 0
    assert start + bad[:3].sum() + good[3] < 0
    assert start + good[0] > 0


def test_one_odd_measure_costs_a_text_nothing(spark):
    words = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}" for i in range(100)]
    plain = [(i, " ".join(words[i:] + words[:i]) + ".") for i in range(60)]
    loud = (100, " ".join(words).upper() + ".")
    junk = [(200 + i, " ".join(w + "$$$" for w in words[i:] + words[:i])) for i in range(6)]
    docs = spark.createDataFrame([*plain, loud, *junk], "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.judge(docs).filter("kept").collect()}
    assert kept == {i for i, _ in plain} | {100}
