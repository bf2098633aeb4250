"""Keeps documents by the joint verdict of rules whose accuracies are estimated.

Each rule votes good or bad, or abstains. Expectation-maximisation over the counts of all
vote patterns estimates how often each rule is right, without labels, and gives every
pattern a probability of being good. A rule is held against what the other rules make of a
document, never against its own vote, so rules only gain weight by agreeing with others.
One bad vote that no other rule bears out then costs a document nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents, map_columns, numbered, text_of
from martflow.llm.text_measures import MEASURES, SYMBOLS, measure
from martflow.sources.stage import stage

#: Rule: (measure, per measure, good up to, bad from). Between the bounds it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.2),
    "symbol_share": ("n_symbols", "word_chars", 0.01, 0.04),
    "marked_words": ("n_marked_words", "n_words", 0.05, 0.2),
    "shouting": ("n_upper", "word_chars", 0.2, 0.5),
    "exclaims": ("n_exclaims", "n_words", 0.1, 0.4),
    "same_lines": ("n_dup_lines", "n_lines", 0.2, 0.5),
    "same_windows": ("n_repeat_words", "n_words", 0.2, 0.4),
    "long_words": ("word_chars", "n_words", 10.0, 16.0),
    "few_stops": ("n_words", "n_stops", 60.0, 150.0),
    "digits": ("n_digits", "word_chars", 0.1, 0.3),
}
ROUNDS = 200
#: Share of a class's votes by which its rates lean towards those of all documents.
LEAN = 0.01
_MARKS = bytes.maketrans(SYMBOLS.encode(), b"#" * len(SYMBOLS))


def marked_words(text: str) -> int:
    """Words that hold one of the SYMBOLS."""
    return sum(b"#" in word for word in text.encode("utf-8", "replace").translate(_MARKS).split())


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each whole text; a missing text has no words."""

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            columns = zip(*map(measure, batch["text"]), strict=True) if batch["text"] else [()] * len(MEASURES)
            found = dict(zip(MEASURES, columns, strict=True))
            marked = [marked_words(t) if n else 0 for t, n in zip(batch["text"], found["n_symbols"], strict=True)]
            yield {"doc_id": batch["doc_id"]} | found | {"n_marked_words": marked}

    schema = ", ".join(f"{c} long" for c in ("doc_id", *MEASURES, "n_marked_words"))
    return map_columns(text_of(docs, F.col("doc_id").cast("long").alias("doc_id")), schema, task)


def vote(rule: str) -> Column:
    """1 good, 0 bad, -1 abstains."""
    part, whole, good, bad = RULES[rule]
    return F.when(F.col(part) <= good * F.col(whole), 1).when(F.col(part) >= bad * F.col(whole), 0).otherwise(-1)


def learn_accuracies(votes: np.ndarray, times: np.ndarray) -> tuple[float, np.ndarray]:
    """The share of good documents, and how often each rule votes good if it votes.

    ``votes`` has a row for each pattern of votes, ``times`` how many documents have it.
    The rates have two rows: for bad documents and for good ones.
    """
    good, cast, total = votes == 1, votes >= 0, times.sum()
    overall = ((good.T @ times) + 1) / ((cast.T @ times) + 2)
    more_bad = (votes == 0).sum(axis=1) / np.maximum(cast.sum(axis=1), 1)
    others = np.repeat(np.clip(1 - 2 * more_bad, 0.05, 0.95)[:, None], votes.shape[1], axis=1)
    share, rates = float((times @ others[:, 0] + 1) / (total + 2)), np.tile(overall, (2, 1))
    for _ in range(ROUNDS):
        for rule in range(votes.shape[1]):
            # The others aren't sure of a document, so each class's votes are a mixture of both rates.
            belief = np.stack([1 - others[:, rule], others[:, rule]])
            mixture = (belief * times * cast[:, rule]) @ belief.T
            lean = np.diag(LEAN * mixture.sum(axis=1) + 1)
            seen = belief @ (times * good[:, rule]) + lean @ np.full(2, overall[rule])
            rates[:, rule] = np.clip(np.linalg.solve(mixture + lean, seen), 0.001, 0.999)
        adds = added_odds(rates)
        each = np.where(good, adds[1], np.where(cast, adds[0], 0.0))
        odds = np.log(share / (1 - share)) + each.sum(axis=1)
        share = float(np.clip((times @ sigmoid(odds) + 1) / (total + 2), 0.01, 0.99))
        others = sigmoid(odds[:, None] - each)
    return share, rates


def added_odds(rates: np.ndarray) -> np.ndarray:
    """What a bad and a good vote of each rule add to the log odds of a good document.

    No vote speaks against its own meaning; abstaining adds nothing.
    """
    return np.stack([np.minimum(np.log((1 - rates[1]) / (1 - rates[0])), 0), np.maximum(np.log(rates[1] / rates[0]), 0)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``good_probability``, ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, or with over half of their words in repeated windows of
    three, fail outright; so do missing and empty texts. The rules learn from the others.
    Rows are judged one by one, so repeated rows get the same verdict.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    table = stage(measured(docs).withColumn("base_failed", failed), "quality-measures")
    votes = table.filter(~F.col("base_failed")).select(*[vote(r).alias(r) for r in RULES])
    patterns = votes.groupBy(*RULES).count().collect()  # at most 3 ** rules
    found = np.array(patterns, dtype=float).reshape(-1, len(RULES) + 1)
    share, rates = learn_accuracies(found[:, :-1], found[:, -1])
    odds = F.lit(float(np.log(share / (1 - share))))
    for rule, (bad, good) in zip(RULES, added_odds(rates).T.tolist(), strict=True):
        odds += F.when(vote(rule) == 0, bad).when(vote(rule) == 1, good).otherwise(0.0)
    verdict = table.withColumn("good_probability", 1 / (1 + F.exp(-odds)))
    return verdict.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge(documents(spark, data_dir))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows that the rules keep, each by its own text."""
    rows = numbered(docs)
    verdicts = judge(rows.select(F.col("_row").alias("doc_id"), "text"))
    rejected = verdicts.filter(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)
