"""Text quality by regularised quadratic discriminant analysis.

Each class of the labelled documents is modelled as a normal distribution of
document statistics. Its covariance is shrunk towards its diagonal and towards
the pooled one, and kept as a Cholesky factor. A score is the logistic of the
difference between the classes' log densities and priors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POOLED = 0.1  # weight of the pooled covariance in a class's own
DIAGONAL = 0.05  # weight of its diagonal
FLOOR = 1e-4  # least variance
SEPARATORS = np.frombuffer(b"|\t;=<>{}[]", np.uint8)
MARKS = np.frombuffer(b"!#$%&*@^~_+\\", np.uint8)
STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Length, make-up and repetition of a text; shares are square roots, which spreads the small ones."""
    data = (text or "").encode()
    words, size = data.split(), max(1, len(data))
    seen, n = np.bincount(np.frombuffer(data, np.uint8), minlength=256), max(1, len(words))
    letters = int(seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum())
    shares = [
        seen[65:91].sum() / max(1, letters),
        seen[48:58].sum() / size,
        seen[MARKS].sum() / size,
        seen[SEPARATORS].sum() / size,
        (seen[44] + seen[46] + seen[58] + seen[63]) / n,
        (seen[10] + seen[13]) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        sum(len(w) == 1 for w in words) / n,
    ]
    return [float(np.log1p(len(words))), float(np.log1p(size / n)), letters / size, *(float(np.sqrt(x)) for x in shares)]


@dataclass(frozen=True)
class Model:
    """Log prior, mean and Cholesky factor of each class, and the share of label 1 where only one class was seen."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]
    share: float = 0.5

    def score(self, rows: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(rows), self.share)
        density = []
        for prior, mean, factor in self.classes:
            away = np.linalg.solve(factor, (rows - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (away**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """The rows with their statistics as columns x0, x1, ... in place of the text."""
    kept = docs.drop(text_col)
    names = [f"x{i}" for i in range(STATISTICS)]
    schema = T.StructType([*kept.schema, *(T.StructField(n, T.DoubleType()) for n in names)])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, STATISTICS)
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, *map(pa.array, rows.T)], names=schema.names)

    return docs.mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of the labels 0 and 1 from all documents that have one.

    Only sums over each class leave the tasks. Null labels are left out, and a
    document labelled several times counts as often.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").join(known, "id")
    x = [F.col(f"x{i}") for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    sums = rows.groupBy("label").agg(F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    total, parts = sum(row[1] for row in sums), []
    for row in sorted(sums, key=lambda r: r[0]):
        mean, spread = np.array(row[2 : 2 + STATISTICS]) / row[1], np.zeros((STATISTICS, STATISTICS))
        for (i, j), value in zip(pairs, row[2 + STATISTICS :]):
            spread[i, j] = spread[j, i] = value / row[1] - mean[i] * mean[j]
        parts.append((row[1], mean, spread))
    if len(parts) < 2:
        return Model((), float(sums[0][0]) if sums else 0.5)
    pooled, classes = sum(n * s for n, _, s in parts) / total, []
    for n, mean, spread in parts:
        own = (1 - POOLED) * spread + POOLED * pooled
        own = (1 - DIAGONAL) * own + DIAGONAL * np.diag(np.diag(own)) + FLOOR * np.eye(STATISTICS)
        classes.append((float(np.log(n / total)), mean, np.linalg.cholesky(own)))
    return Model(tuple(classes))


def with_scores(docs: DataFrame, model: Model, name: str = "score", text_col: str = "text") -> DataFrame:
    """The documents with a score from 0 to 1, higher where label 1 is likelier; null and empty texts are scored alike."""
    schema = T.StructType([*docs.schema, T.StructField(name, T.DoubleType())])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(rows))], names=schema.names)

    return docs.mapInArrow(run, schema)
