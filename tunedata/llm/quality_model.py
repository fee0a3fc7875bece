"""A document quality classifier: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Each class gets a mean
and a covariance shrunk towards its diagonal, all from sums that Spark adds up over
every labelled document. A score compares the two log-densities: the Cholesky factor
of each covariance turns the Mahalanobis distance into one product per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage

STATISTICS = ["words", "word_length", "symbols", "capitals", "exclamations", "repeats", "distinct", "bare"]
#: Added to every denominator, so that a few odd characters don't decide over a short text.
PRIOR = 20
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-3


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a text: its length in words, and shares on a square-root scale."""
    data = (text or "").encode()
    words = data.split()
    n, letters = len(words), len(data)
    if not n:
        return [0.0] * len(STATISTICS)
    symbols = letters - len(data.translate(None, b"#*$%&|<>~^_=\\{}[]"))
    capitals = letters - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    window = min(n, 200)  # distinct words among so many, wherever they stand, don't shrink with length
    parts = [words[k : k + window] for k in range(0, n - window + 1, window)]
    if n % window:
        parts.append(words[-window:])
    copies = sum(window - len(set(p)) for p in parts) / len(parts)
    bare = sum(not w.isalnum() for w in words if len(w) == 1)
    return [
        math.log1p(n) / 4,
        math.log((sum(map(len, words)) + 5 * PRIOR) / (n + PRIOR)),
        math.sqrt(symbols / (n + PRIOR)),
        math.sqrt(capitals / (letters + 5 * PRIOR)),
        math.sqrt(data.count(b"!") / (n + PRIOR)),
        math.sqrt(repeats / (n + PRIOR)),
        math.sqrt(copies / (window + PRIOR)),
        math.sqrt(bare / (n + PRIOR)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    weights: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely class 1 is for each row of statistics, from 0 to 1."""
        log = [
            w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
            for m, f, w in zip(self.means, self.factors, self.weights)
        ]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def _at(k: int) -> Column:
    return F.col("statistics")[k]


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on every row of ``labelled`` (``statistics``, ``quality`` 0 or 1).

    A class without rows gets the mean and covariance of the other, so that scores
    then follow the class sizes alone.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = labelled.groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(_at(k)) for k in range(d))).alias("sums"),
        F.array(*(F.sum(_at(i) * _at(j)) for i, j in pairs)).alias("products"),
    ).collect()  # one row per class
    counts, moments = {0: 0, 1: 0}, {}
    for row in rows:
        n, mean = row["n"], np.array(row["sums"]) / row["n"]
        second = np.zeros((d, d))
        for (i, j), product in zip(pairs, row["products"]):
            second[i, j] = second[j, i] = product / n
        own = second - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(own), 0) + LEAST_VARIANCE)
        counts[row["quality"]] = n
        moments[row["quality"]] = mean, (1 - SHRINKAGE) * own + SHRINKAGE * spread + LEAST_VARIANCE * np.eye(d)
    if not moments:
        moments[0] = np.zeros(d), np.eye(d)
    means, factors, weights = [], [], []
    for c in (0, 1):
        mean, covariance = moments.get(c) or moments[1 - c]
        cholesky = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(cholesky))
        weights.append(math.log((counts[c] + 1) / (sum(counts.values()) + 2)) - float(np.log(np.diag(cholesky)).sum()))
    return QualityModel(tuple(means), tuple(factors), tuple(weights))


def _measure(documents: DataFrame) -> DataFrame:
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [statistics(t.as_py()) for t in rows["text"]]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, statistics array<double>")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of ids, by checksum."""
    key = F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")
    return F.crc32(key) % 4 == 2


def _learn(documents: DataFrame, labels: DataFrame, folder: str | None) -> tuple[DataFrame, QualityModel]:
    """The statistics of all documents, and the model fitted on those with a usable label."""
    measured = Stage(documents.sparkSession, "quality-model", folder)(_measure(documents), "statistics")
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int"))
    return measured, fit(measured.join(known, "doc_id"))


def score_quality(documents: DataFrame, labels: DataFrame, *, folder: str | None = None) -> DataFrame:
    """Quality score of every document (``doc_id``, ``text``), learnt from ``labels`` (``doc_id``, ``quality``).

    Labels of held-out documents are never used. Returns ``doc_id``, ``held_out`` and
    ``score``. Null and empty texts get the score of a text without words. Labels that
    are null or match no document are ignored; repeated rows each get a score; a null
    doc id is scored but never learnt from. Other columns are ignored.
    """
    measured, model = _learn(documents, labels, folder)
    id_type = measured.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = rows["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", held_out().alias("held_out"), "score"
    )


def keep_good(documents: DataFrame, labels: DataFrame, *, least: float = 0.7, folder: str | None = None) -> DataFrame:
    """The rows of ``documents`` that score at least ``least``, with all their columns.

    Texts are scored where they are read, so none is shuffled.
    """
    _, model = _learn(documents, labels, folder)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.array([statistics(t.as_py()) for t in rows["text"]]).reshape(-1, len(STATISTICS))
            yield rows.filter(pa.array(model.score(found) >= least))

    return documents.mapInArrow(keep, documents.schema)
