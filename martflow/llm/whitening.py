"""Whitens embeddings: uncorrelated components of variance one, the strongest first.

The centred vectors form a tall matrix A that is never gathered. Each pass adds up a small
Gram matrix over all tasks, takes its Cholesky factor and divides the vectors by it, so that
after a few passes A = QR with orthonormal columns in Q. A small shift in the first pass
keeps its factor from failing on nearly dependent columns. The singular values and vectors
of R, a matrix as wide as an embedding, are those of A: they give the components, with full
accuracy also where a plain covariance matrix would lose half the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import map_columns
from martflow.llm.topk_search import is_finite, matrix, scaled
from martflow.sources.stage import stage
from martflow.sources.tables import read_table

#: Passes over the vectors at most. Three are enough for full rank, dependent columns take one more.
PASSES = 4
ROUNDING = float(np.finfo(float).eps)
LARGEST = 2**63 - 1


def add_up(rows: DataFrame, width: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of the ``vector`` column, added up per task, then by Spark.

    The driver gets one number for each entry of the result, whatever the number of tasks.
    """

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        total = sum(part(matrix(b["vector"], width)).ravel() for b in batches if b["vector"])
        if not np.isscalar(total):
            yield {"sums": [total]}

    sums = map_columns(rows.select("vector"), f"sums array<{kind}>", task).select(F.posexplode("sums").alias("at", "x"))
    return np.array([r["x"] for r in sums.groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()])


@dataclass(frozen=True)
class Whitening:
    """``vectors`` were fitted with the sums ``totals``; a column of ``axes`` is a component."""

    vectors: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened components of each row."""
        return (rows - self.totals / self.vectors) @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times the squared number of vectors.

        Those beyond 64 bits are missing.
        """
        far = max(int(np.abs(rows).max(initial=0)) * self.vectors, int(np.abs(self.totals).max(initial=0)))
        if 4 * far * far * max(rows.shape[1], 1) <= LARGEST:
            return ((rows * self.vectors - self.totals) ** 2).sum(axis=1).tolist()
        exact = ((rows.astype(object) * self.vectors - self.totals.astype(object)) ** 2).sum(axis=1)
        return [x if x <= LARGEST else None for x in exact]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns up to ``components`` components from the stored ``vector`` column, whole numbers.

    Directions in which the vectors don't differ give no component. None without vectors.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return None
    totals = add_up(vectors, width, "long", lambda rows: rows.sum(axis=0))
    centre, factor = totals / count, np.eye(width)
    for turn in range(PASSES):

        def gram(rows: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            q = np.linalg.solve(factor.T, (rows - centre).T)  # triangular
            return q @ q.T

        found = add_up(vectors, width, "double", gram).reshape(width, width)
        scale = np.trace(found)
        if scale == 0 or np.abs(found - np.eye(width)).max() < 100 * ROUNDING * width:
            break
        shift = 11 * (width + 1) * width * ROUNDING * scale if turn == 0 else 0.0
        try:
            step = np.linalg.cholesky(found + shift * np.eye(width)).T
        except np.linalg.LinAlgError:  # dependent columns: what is left of them is no component
            break
        if turn + 1 < PASSES:
            factor = step @ factor
    # Q's own Gram matrix is the unit matrix but for dependent columns, which it takes out.
    size, turned = np.linalg.eigh(found)
    _, spread, axes = np.linalg.svd(np.sqrt(np.maximum(size, 0))[:, None] * turned.T @ factor)
    kept = min(components, int((spread > spread.max(initial=0) * ROUNDING * max(width, 100) * 10).sum()))
    axes = axes[:kept].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(kept)])
    variances = spread**2 / count
    return Whitening(count, totals, axes, variances[:kept], variances[:kept] / variances.sum() if kept else variances[:0])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The strongest whitened ``components`` of every row of ``vectors``, one row for each.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; shorter ones count as
    ending in zeros. Each different vector counts once in the fit, however many rows have it.
    ``identity_error`` is how far the covariance of the fitted vectors' result is from the unit
    matrix. Equal vectors only, or none, have no components, and the result no rows.
    """
    rows = stage(vectors.select("vec_id", "vector"), "vectors")
    distinct = stage(rows.select("vector").distinct(), "distinct-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    kept, width = len(model.variances), len(model.totals)

    def spread(block: np.ndarray) -> np.ndarray:
        found = model.apply(block)
        return found.T @ found

    covariance = add_up(distinct, width, "double", spread).reshape(kept, kept) / model.vectors
    error = float(np.abs(covariance - np.eye(kept)).max())

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            block = matrix(batch["vector"], width)
            n = len(block)
            yield {
                "vec_id": [i for i in batch["vec_id"] for _ in range(kept)],
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), n),
                "n": np.full(n * kept, model.vectors),
                "deviation": [d for d in model.deviations(block) for _ in range(kept)],
                "whitened": model.apply(block).ravel(),
                "explained": np.tile(model.explained, n),
                "identity_error": np.full(n * kept, error),
            }

    return map_columns(rows, schema, task)


def whiten_embeddings(spark: SparkSession, data_dir: str, factor: int = 256) -> DataFrame:
    """The four strongest whitened components of every embedding.

    Embeddings that are missing, or have missing or infinite components, take no part.
    """
    table = read_table(spark, data_dir, "embeddings").filter(is_finite(F.col("embedding")))
    return whiten(table.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), factor).alias("vector")))
