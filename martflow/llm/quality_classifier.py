"""Scores texts for quality with a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature, and one per chosen pair of features.
Boosting visits the features in turn, each time fitting a shallow tree on one feature and
adding it to that feature's table, so no feature takes credit for another. A score is the
sum of one entry per table, and each table can be read and plotted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents, text_of
from martflow.llm.text_measures import MEASURES, measure
from martflow.sources.tables import read_table

#: Feature: (measure, per measure). The first is the length of the text.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "upper": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclaims": ("n_exclaims", "n_words"),
    "stops": ("n_stops", "n_words"),
    "lines": ("n_lines", "n_words"),
    "same_lines": ("n_dup_lines", "n_lines"),
    "same_windows": ("n_repeat_words", "n_words"),
    "distinct": ("n_distinct_words", "n_words"),
}
#: Most labelled rows that a model learns from; a text beyond them changes the model little.
SAMPLE = 20_000
#: Rows whose key falls into this fold are held out.
FOLDS, HELD_OUT = 5, 0


def features(texts: list[str]) -> np.ndarray:
    """A row of FEATURES for each text; shares of nothing are 0."""
    of = dict(zip(MEASURES, np.array([measure(t) for t in texts], float).reshape(-1, len(MEASURES)).T, strict=True))
    return np.stack([of[a] / np.maximum(of[b], 1) if b else of[a] for a, b in FEATURES.values()], axis=1)


def _leaves(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Steps of a tree over ordered bins, given the sums of slopes and weights per bin."""
    g, h = slope.cumsum(), weight.cumsum()
    value = lambda a, b: a * a / (b + 1)
    gain = value(g[:-1], h[:-1]) + value(g[-1] - g[:-1], h[-1] - h[:-1]) - value(g[-1], h[-1])
    if not depth or not len(gain) or gain.max() <= 1e-9:
        return np.full(len(slope), g[-1] / (h[-1] + 1))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_leaves(slope[:cut], weight[:cut], depth - 1), _leaves(slope[cut:], weight[cut:], depth - 1)])


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a grid into four blocks."""
    best, steps = 0.0, np.zeros_like(slope)
    for i in range(1, slope.shape[0]):
        for j in range(1, slope.shape[1]):
            blocks = [(a, b) for a in (slice(i), slice(i, None)) for b in (slice(j), slice(j, None))]
            sums = [(slope[x].sum(), weight[x].sum()) for x in blocks]
            if (gain := sum(g * g / (h + 1) for g, h in sums)) > best:
                best, steps = gain, np.zeros_like(slope)
                for x, (g, h) in zip(blocks, sums, strict=True):
                    steps[x] = g / (h + 1)
    return best, steps


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; all of it fits in a few kilobytes."""

    bins: int = 32
    coarse: int = 6
    rounds: int = 150
    pairs: int = 4
    rate: float = 0.1
    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    groups: list[np.ndarray] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T, strict=True)])

    def _grouped(self, binned: np.ndarray) -> np.ndarray:
        return np.stack([g[b] for g, b in zip(self.groups, binned, strict=True)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` with labels ``y`` of 0 and 1; without rows every score is 0.5."""
        shares = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, shares)) if len(c) else np.zeros(0) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.groups = [np.arange(len(e) + 1) * self.coarse // (len(e) + 1) for e in self.edges]
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        binned, total = self._binned(x), np.full(len(y), self.start)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(self.rounds):
            for table, b in zip(self.tables, binned, strict=True):
                g, h = (np.bincount(b, v, len(table)) for v in slopes())
                step = self.rate * _leaves(g, h, 2)
                table += step
                total += step[b]
        grouped, size = self._grouped(binned), self.coarse

        def best(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
            cell = grouped[i] * size + grouped[j]
            return *_quarters(*(np.bincount(cell, v, size * size).reshape(size, size) for v in slopes())), cell

        ranked = sorted(combinations(range(len(self.tables)), 2), key=lambda ij: -best(*ij)[0])
        self.grids = {ij: np.zeros((size, size)) for ij in ranked[: self.pairs]}
        for _ in range(self.rounds // 5):
            for (i, j), grid in self.grids.items():
                _, step, cell = best(i, j)
                grid += self.rate * step
                total += self.rate * step.ravel()[cell]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        binned = self._binned(x)
        total = self.start + sum(t[b] for t, b in zip(self.tables, binned, strict=True))
        grouped = self._grouped(binned)
        total += sum(grid[grouped[i], grouped[j]] for (i, j), grid in self.grids.items())
        return 1 / (1 + np.exp(-total))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training, by a checksum of its key."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """A model of ``labels.quality`` from at most ``sample`` rows outside the held-out fold.

    Rows without a label or key are left out. The sample goes by a hash of the key, so it
    is the same on every run.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().filter(~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    joined = text_of(docs, "doc_id").join(F.broadcast(chosen), "doc_id")  # bounded by sample

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(features(list(batch["text"])), columns=list(FEATURES))
            yield found.assign(quality=batch["quality"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(f"{c} double" for c in (*FEATURES, "quality")) + ", doc_id long"
    rows = joined.mapInPandas(task, schema).toPandas().sort_values("doc_id", kind="stable")
    return AdditiveModel().fit(rows[list(FEATURES)].to_numpy(), rows["quality"].to_numpy())


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The model's probability of good quality; a missing text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(list(texts.fillna("")))))

    return score(text)


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its score; ``predicted`` is 1 from the threshold on."""
    docs = documents(spark, data_dir)
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(model, F.col("text")) >= threshold)
