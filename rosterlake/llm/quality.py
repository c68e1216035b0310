"""Quality classifier learned from good documents and unlabelled text.

Labels say which documents are good; that others are bad is never read. The
model minimises the non-negative unbiased risk of positive-unlabelled learning.
With the share p of good documents among all text, the loss on bad ones is that
of calling unlabelled text bad, less p times that of calling trusted text bad.
Where this difference falls below zero, which no true loss does, the model has
begun to tell trusted texts from equally good unlabelled ones, and steps back.

A text is described by its shape alone: length, how often words repeat, how
long they are, and which kinds of characters it holds. Each of these measures is
cut into classes at quantiles of the unlabelled text, and each class has a
weight. No words of any language are listed.

The model is fitted to bounded samples (``FIT_ROWS`` trusted and as many
unlabelled documents, chosen by a hash of their ids); every document is scored.

Null, empty and blank texts are scored like others, as the shortest ones. Rows
may repeat, and ids may be null. Other columns are ignored. Without trusted or
unlabelled text every score is the share p. An empty table gives no rows.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trusted and unlabelled documents that a model is fitted to at most, within chance.
FIT_ROWS = 20_000

#: Classes of each measure.
CLASSES = 16

GAPS = np.isin(np.arange(256), [32, *range(9, 14)])
UPPER, LETTERS = np.arange(65, 91), np.r_[65:91, 97:123, 128:256]
DIGITS, SIGNS = np.arange(48, 58), np.setdiff1d(np.r_[33:48, 58:65, 91:97, 123:127], [ord("."), ord(",")])


def shape(text: bytes | None) -> list[float]:
    """Measures of a text in UTF-8 that don't depend on its words' meaning."""
    text = text or b""
    data, words = np.frombuffer(text, np.uint8), text.split()
    n, size, counts = max(1, len(words)), max(1, len(data)), np.bincount(data, minlength=256)
    lengths = np.diff(np.concatenate([[-1], np.flatnonzero(GAPS[data]), [len(data)]])) - 1
    return [
        np.log1p(len(words)), len(set(words)) / n**0.9, sum(map(operator.eq, words, words[1:])) / n,
        ((lengths > 0) & (lengths <= 2)).sum() / n, ((lengths > 0) & (lengths <= 3)).sum() / n, size / n,
        counts[LETTERS].sum() / size, counts[DIGITS].sum() / size, counts[SIGNS].sum() / size, counts[UPPER].sum() / n,
        counts[ord(".")] / n, counts[ord(",")] / n, counts[ord("|")] / n, counts[ord("\n")] / n]


@dataclass
class QualityModel:
    """Class limits of each measure, a weight for each class, and a constant."""

    limits: list[np.ndarray]
    weights: np.ndarray
    constant: float

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        """How likely each text is a good one."""
        if not self.limits:
            return np.full(len(shapes), _logistic(np.array(self.constant)))
        return _logistic(_classes(shapes, self.limits) @ self.weights + self.constant)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _classes(shapes: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    """One column for each class of each measure, 1 where a text belongs to it."""
    return np.concatenate([np.eye(len(cuts) + 1)[np.searchsorted(cuts, shapes[:, i], side="right")] for i, cuts in enumerate(limits)], axis=1)


def fit_shapes(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-4, rounds: int = 1500) -> QualityModel:
    """The model with the least non-negative risk, by gradient steps of adaptive size."""
    if not len(trusted) or not len(unlabelled):
        return QualityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))
    cuts = np.linspace(0, 1, CLASSES + 1)[1:-1]
    limits = [np.unique(np.quantile(column, cuts)) for column in unlabelled.T]
    good, mixed = ((np.unique(_classes(x, limits), axis=0, return_counts=True)) for x in (trusted, unlabelled))
    theta = np.zeros(good[0].shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def slope(rows: np.ndarray, counts: np.ndarray, error: np.ndarray) -> np.ndarray:
        error = error * counts / counts.sum()
        return np.append(rows.T @ error, error.sum())

    for step in range(1, rounds + 1):
        p_good, p_mixed = (_logistic(rows @ theta[:-1] + theta[-1]) for rows, _ in (good, mixed))
        as_bad = [-np.average(np.log1p(-np.minimum(p, 1 - 1e-12)), weights=counts) for p, (_, counts) in ((p_good, good), (p_mixed, mixed))]
        on_bad = slope(*mixed, p_mixed) - prior * slope(*good, p_good)
        if as_bad[1] >= prior * as_bad[0]:
            change = prior * slope(*good, p_good - 1) + on_bad
        else:
            change = -on_bad
        change[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(limits, theta[:-1], float(theta[-1]))


def _sample(rows: DataFrame, limit: int) -> DataFrame:
    """All rows, or about ``limit`` of them, chosen by a hash of doc_id."""
    n = rows.count()
    return rows if n <= limit else rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(2**40 * limit / n))


def _shapes(docs: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([shape(text.as_py()) for text in batch.column(0).cast(pa.large_binary())],
                                                       pa.list_(pa.float64()))], ["shape"])

    rows = docs.select("text").mapInArrow(run, "shape array<double>").collect()
    return np.array([row["shape"] for row in rows])


def estimated_prior(labels: DataFrame) -> float:
    """The share of good documents, as a labelled sample has it; at least a hundredth away from none and all."""
    share = labels.filter("quality is not null").agg(F.avg((F.col("quality") > 0).cast("double"))).first()[0]
    return min(0.99, max(0.01, 0.5 if share is None else share))


def fit(docs: DataFrame, trusted: DataFrame, prior: float) -> QualityModel:
    """A model of ``docs`` (doc_id, text), of which those whose doc_id is in ``trusted`` are known to be good."""
    known = _sample(trusted.select("doc_id").distinct(), FIT_ROWS)  # this bounds the broadcast
    return fit_shapes(_shapes(docs.join(F.broadcast(known), "doc_id", "left_semi")), _shapes(_sample(docs, FIT_ROWS)), prior)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, 0 to 1, higher for better text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                shapes = np.array([shape(text.as_py()) for text in batch.column("text").cast(pa.large_binary())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(shapes))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
