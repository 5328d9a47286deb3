"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics, transformed so that they are
roughly normal.  Each class gets a mean and a covariance matrix shrunk towards
the pooled one and its diagonal.  A document's score comes from the difference
of its two log densities, computed from the matrices' Cholesky factors.

Training needs only the sums of the vectors and of their products, which Spark
adds up over all labelled rows; 2 x 13 x 13 numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateful.llm.measures import DIGITS, PUNCTUATION, STOPS, SYMBOLS, UPPER, count_in, repeated_words, repeats_near
from plateful.llm.words import SPACED, split_words, text_groups
from plateful.sources.tables import read_table


# A text's shares are taken as if it went on for so many plain words, of about so
# many bytes, so that a text of a few words isn't judged by the chances of those few.
_PLAIN_WORDS = 60
_PLAIN = {"length": 6.0, "upper": 0.03, "stops": 0.12, "short": 0.35, "long": 0.06, "punctuation": 0.03, "line": 15.0}


def _statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text."""
    found = []
    for texts in text_groups(column):
        words = split_words(texts, SPACED)
        data, (low, high) = texts.data, (texts.bounds[:-1], texts.bounds[1:])
        first, last = words.bounds[:-1], words.bounds[1:]
        n, plain = last - first + _PLAIN_WORDS, _PLAIN_WORDS
        sizes = words.ends - words.starts
        total = count_in(sizes, first, last) + plain * _PLAIN["length"]
        ends = data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
        lines = count_in(data == 10, low, high) + plain / _PLAIN["line"]

        def of_bytes(table: np.ndarray, usual: float = 0.0) -> np.ndarray:
            return np.sqrt((count_in(table[data], low, high) + usual * plain * _PLAIN["length"]) / total)

        def of_words(marked: np.ndarray, usual: float = 0.0) -> np.ndarray:
            return np.sqrt((count_in(marked, first, last) + usual * plain) / n)

        found.append(np.stack([
            np.log(total / n), np.log(n / lines),
            of_bytes(UPPER, _PLAIN["upper"]), of_bytes(DIGITS), of_bytes(SYMBOLS), of_bytes(PUNCTUATION, _PLAIN["punctuation"]),
            of_words(SYMBOLS[ends]), of_words(STOPS[ends], _PLAIN["stops"]), of_words(repeats_near(words)),
            of_words(repeated_words(words, 5)), of_words(sizes <= 3, _PLAIN["short"]), of_words(sizes >= 12, _PLAIN["long"]),
        ], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 12))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor and log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = [
            p - 0.5 * (np.square((x - m) @ f.T).sum(axis=1) + d)
            for p, m, f, d in zip(self.priors, self.means, self.factors, self.log_dets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, to_pooled: float = 0.3, to_diagonal: float = 0.1) -> QualityModel:
    """Fits the classifier to all rows of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    ``to_pooled`` and ``to_diagonal`` say how far each class covariance is moved
    to the pooled one and to its own diagonal.  Null ids and labels are skipped.
    A class without rows takes the other's mean, so all scores are then equal.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _statistics(batch.column(1))
            yield pa.record_batch({"doc_id": batch.column(0), "x": pa.array(list(x), pa.list_(pa.float64()))})

    measured = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, x array<double>")
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            y = batch.column(0).to_numpy()
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if len(y) else np.zeros((0, 1))
            x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            for label in np.unique(y).tolist():
                sums[label] = sums.get(label, 0) + x[y == label].T @ x[y == label]
        for label, s in sums.items():
            i = np.arange(s.size)
            yield pa.record_batch({"quality": np.full(s.size, label, np.int32), "i": i, "value": s.ravel()})

    sums = (
        measured.join(marked, "doc_id").select("quality", "x").mapInArrow(add, "quality int, i long, value double")
        .groupBy("quality", "i").agg(F.sum("value").alias("value")).toPandas()
    )
    size = int(np.sqrt(sums["i"].max() + 1)) if len(sums) else 13
    total = np.zeros((2, size, size))
    total.reshape(2, -1)[sums["quality"], sums["i"].astype(int)] = sums["value"]
    counts = total[:, 0, 0]
    pooled_mean = total.sum(axis=0)[0, 1:] / max(counts.sum(), 1)
    means = np.stack([t[0, 1:] / t[0, 0] if t[0, 0] else pooled_mean for t in total])
    scatter = np.stack([t[1:, 1:] - t[0, 0] * np.outer(m, m) for t, m in zip(total, means)])
    pooled = scatter.sum(axis=0) / max(counts.sum(), 1)
    factors, log_dets = [], []
    for s, n in zip(scatter, counts):
        own = s / n if n else pooled
        own = (1 - to_pooled) * own + to_pooled * pooled
        own = (1 - to_diagonal) * own + to_diagonal * np.diag(np.diag(own)) + 1e-4 * np.eye(len(own))
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    priors = np.log((counts + 1) / (counts.sum() + 2))
    return QualityModel(priors, means, np.stack(factors), np.array(log_dets))


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is of good quality.

    Null, empty and blank texts count as a short run of plain words.
    All rows and columns are kept; a column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(model.scores(_statistics(batch.column(at))))], names=[*batch.schema.names, score_col])

    schema = docs.withColumn(score_col, F.lit(0.0)).schema
    return docs.mapInArrow(score, schema)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id; a null id is."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def score_document_quality(spark, data_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learned from ``labels`` outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    model = fit_quality(docs.where("not held_out"), read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model).drop("text")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
