"""Scores document quality with a kernel ridge fit on document statistics.

Each text is reduced to a few statistics. Random Fourier features of them stand
in for a Gaussian kernel, so that a ridge fit needs only the normal equations,
which are summed over the partitions. Isotonic regression then turns raw scores into shares of
good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

FEATURES, WIDTH, RIDGE, STEPS = 256, 0.35, 1e-3, 512
UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)


def statistics_of(text: bytes | None) -> list[float]:
    """Shares and means that tell prose from lists, noise, shouting and repetition, each about 0 to 1."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, n_words = max(len(text), 1), max(len(words), 1)
    letters = counts[UPPER].sum() + counts[LOWER].sum() + counts[128:].sum()
    closing = counts[list(b".,;:?")].sum()
    spaces = counts[list(b" \t\r\n")].sum()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        counts[UPPER].sum() / max(letters, 1),
        counts[DIGITS].sum() / n,
        closing / n_words,
        counts[ord("!")] / n_words,
        counts[ord("|")] / n_words,
        (n - letters - counts[DIGITS].sum() - closing - spaces) / n_words / 4,
        repeats / n_words,
        (len(set(words)) / n_words) ** 0.5,
        min(np.log1p(len(words)) / 10, 1.5),
        min(letters / n_words / 10, 2.0),
        min(counts[10] / n_words * 5, 2.0),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, stats)`` of every row; a null text counts as empty."""
    def compute(batches):
        for batch in batches:
            stats = [statistics_of(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(compute, "doc_id long, stats array<double>"))


def fourier_features(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel of width ``WIDTH``, and a constant."""
    rng = np.random.default_rng(7)
    waves = rng.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(stats @ waves + shift) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])


def stats_matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, and the calibrated score (``levels``) at some raw scores (``knots``)."""
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(stats) @ self.weights, self.knots, self.levels)


def isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Rising shares of ``good`` in ``total`` that fit best: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for n, g in zip(total, good):
        pools.append([n, g, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for n, g, k in pools]) if pools else np.zeros(0)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows ``(stats, label)``. Without rows every score is 0.5."""
    size = FEATURES + 2  # the label is the last column of the normal equations

    def add_up(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = np.hstack([fourier_features(stats_matrix(batch.column(0))), np.asarray(batch.column(1))[:, None]])
            total += x.T @ x
        yield pa.record_batch([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    labelled = labelled.select("stats", F.col("label").cast("double"))
    sums = labelled.mapInArrow(add_up, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    normal = np.zeros(size * size)
    normal[sums["cell"]] = sums["total"]
    normal = normal.reshape(size, size)
    n = normal[-2, -2]
    if not n:
        return QualityModel(np.zeros(size - 1), np.zeros(1), np.full(1, 0.5))
    weights = np.linalg.solve(normal[:-1, :-1] + RIDGE * n / FEATURES * np.eye(size - 1), normal[:-1, -1])

    def count(batches):
        for batch in batches:
            raw = fourier_features(stats_matrix(batch.column(0))) @ weights
            yield pa.record_batch([pa.array(np.clip(np.round(raw * STEPS), -STEPS, 2 * STEPS).astype(np.int32)), batch.column(1)],
                                  ["step", "label"])

    bins = (labelled.mapInArrow(count, "step int, label double").groupBy("step")
            .agg(F.count("*").alias("n"), F.sum("label").alias("good")).toPandas().sort_values("step"))
    share = isotonic(bins["n"].to_numpy(float) + 0.02, bins["good"].to_numpy(float) + 0.01)
    return QualityModel(weights, bins["step"].to_numpy() / STEPS, share)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``: the calibrated chance that the document is good.

    ``labels`` has ``doc_id, label`` (1 good, 0 bad); ``learn_from`` is a condition
    on ``doc_id`` that learned rows meet. Null labels are passed over, and an id with
    several labels counts as bad if one of them is. Null and empty texts are scored
    like any other; other columns of ``docs`` are ignored.
    """
    stats = stored(document_statistics(docs, id_col, text_col), "statistics")
    labels = labels.select("doc_id", "label").where("label is not null")
    if learn_from is not None:
        labels = labels.where(learn_from)
    model = fit_quality(stats.join(labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"))

    def score(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(stats_matrix(batch.column(1))))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")
