"""Toxicity as a graded severity: cumulative-link ordinal regression on word stems.

A document's severity grade is 0 (clean) to K. Its features are the telling
stems' shares of the words, as multiples of the share that is typical of toxic
documents. Stems are a word's first four and first five letters, so forms that
no labelled document has are known by their stem, in any language. The model
has one weight a stem, never below 0, and K ordered
thresholds: P(grade >= k) = logistic(features . weights - t_k), so all
thresholds share the weights. A document's expected severity is the sum of
these probabilities.

The model is fitted to ``fit_rows`` labelled documents at most, chosen by a hash
of their ids. Stems that stand significantly more often in toxic than in clean
ones are counted with Spark. Each document is reduced to these stems' shares,
and documents alike are counted, since most have none; the counted rows go to
the driver, where the model is fitted. Scoring is one narrow pass over all
documents. No text is shuffled.

Labels that only say toxic or not are graded first: a toxic document whose
share of telling stems is above the median of toxic documents has grade 2.

Null and empty texts have no words and the severity of a text without telling
stems. Labels that are null or belong to no document are ignored; of labels
that repeat a doc_id, each counts. Without toxic and clean labels nothing can
be learned, and every severity is 0. Repeated documents are each scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

#: Labelled documents that are fitted (about, where there are more), and stems that carry weights at most.
FIT_ROWS, FIT_STEMS = 50_000, 256

#: Expected severity from which a document counts as toxic.
REJECT_FROM = 0.25

WORD, STEM_LETTERS = r"[^\W\d_]+", (4, 5)


def stem_shares(text: str | None, known: Collection[str]) -> dict[str, float]:
    """The share of the text's words that begin with each of the known stems."""
    text = (text or "").lower()
    if not any(stem in text for stem in known):  # few texts need to be cut into words
        return {}
    counts, found = Counter(re.findall(WORD, text)), Counter()
    for word, n in counts.items():
        for stem in {word[:letters] for letters in STEM_LETTERS}:
            if stem in known:
                found[stem] += n
    return {stem: n / counts.total() for stem, n in found.items()}


@dataclass
class OrdinalModel:
    """Stem weights, ascending thresholds and the typical share of telling stems in toxic text."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)
    typical: float = 1.0

    def severity(self, text: str | None) -> float:
        """Expected grade of a text."""
        shares = stem_shares(text, self.weights)
        score = sum(self.weights[stem] * share for stem, share in shares.items()) / self.typical
        return sum(1 / (1 + math.exp(min(t - score, 500.0))) for t in self.thresholds)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, counts: np.ndarray, penalty: float = 0.05,
                rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood, by gradient steps of adaptive size.

    Row i stands for ``counts[i]`` documents. Thresholds are the first one and positive distances, so they stay ordered.
    """
    levels, n = int(grades.max()), counts.sum()
    share = [np.clip(np.average(grades >= k, weights=counts), 1e-4, 1 - 1e-4) for k in range(1, levels + 1)]
    start = np.log(1 / np.array(share) - 1)
    steps = np.log(np.maximum(np.diff(start), 1e-2))
    theta = np.concatenate([np.zeros(x.shape[1]), start[:1], steps])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, rounds + 1):
        weights, gaps = theta[:x.shape[1]], np.exp(theta[x.shape[1] + 1:])
        thresholds = theta[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        score = x @ weights
        reach = np.column_stack([np.ones(len(x)), *(logistic(score - t) for t in thresholds), np.zeros(len(x))])
        rows = np.arange(len(x))
        above, below = reach[rows, grades], reach[rows, grades + 1]
        chance = np.maximum(above - below, 1e-12)
        # Slope of the log likelihood by score - t_k, for the threshold under and over each row's grade.
        low, high = counts * above * (1 - above) / chance, -counts * below * (1 - below) / chance
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades, -low)
        np.add.at(by_threshold, grades + 1, -high)
        by_threshold = by_threshold[1:levels + 1]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([x.T @ (low + high) - penalty * weights, tail[:1], tail[1:] * gaps]) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        theta[:x.shape[1]] = np.maximum(theta[:x.shape[1]], 0)
    return theta[:x.shape[1]], theta[x.shape[1]] + np.concatenate([[0], np.cumsum(np.exp(theta[x.shape[1] + 1:]))])


def telling_stems(labelled: DataFrame, limit: int = FIT_STEMS) -> list[str]:
    """Stems whose share among toxic documents exceeds that among clean ones beyond chance.

    ``labelled`` has text and toxic. Stems are ranked by their z value. Left
    out are those under 5.5, where chance alone finds some among thousands,
    and those in less than a hundredth of the toxic documents.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))

    def beginnings(letters: int) -> Column:
        return F.transform(found, lambda word: F.left(word, F.lit(letters)))

    stems = F.array_distinct(F.concat(*map(beginnings, STEM_LETTERS)))
    toxic = F.col("toxic") > 0
    sizes = labelled.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    if not all(sizes):
        return []
    seen = (labelled.select(toxic.alias("bad"), F.explode(stems).alias("stem")).groupBy("stem")
            .agg(F.count_if("bad").alias("a"), F.count_if(~F.col("bad")).alias("b")))
    p, total = (F.col("a") + F.col("b")) / sum(sizes), 1 / sizes[0] + 1 / sizes[1]
    z = (F.col("a") / sizes[0] - F.col("b") / sizes[1]) / F.sqrt(p * (1 - p) * total + 1e-12)
    return [row["stem"] for row in seen.filter(F.col("a") >= sizes[0] / 100).withColumn("z", z).filter("z >= 5.5")
            .orderBy(F.desc("z"), "stem").limit(limit).collect()]


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_rows: int) -> DataFrame:
    """(toxic, text) of the labelled documents, or of about ``fit_rows`` of them if there are more."""
    spark = docs.sparkSession
    usable = labels.filter("toxic is not null").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, fit_rows / max(1, usable.count()))
    folder = fresh_dir(spark, "toxicity-labels")
    usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < int(share * 2**30)).write.parquet(folder)
    return docs.join(F.broadcast(spark.read.parquet(folder)), "doc_id").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Learn severity from documents (doc_id, text) and labels (doc_id, toxic)."""
    labelled = labelled_sample(docs.select("doc_id", "text"), labels, fit_rows)
    stems = telling_stems(labelled)
    if not stems:
        return OrdinalModel()
    place = {stem: i for i, stem in enumerate(stems)}
    row = pa.schema([("toxic", pa.int32()), ("places", pa.list_(pa.int32())), ("shares", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                shares = stem_shares(text.as_py(), place)
                rows.append({"toxic": int(toxic > 0), "places": [place[stem] for stem in shares],
                             "shares": list(shares.values())})
            yield pa.RecordBatch.from_pylist(rows, row)

    found = labelled.mapInArrow(run, "toxic int, places array<int>, shares array<double>")
    rows = sorted(found.groupBy("toxic", "places", "shares").agg(F.count(F.lit(1))).collect())
    x = np.zeros((len(rows), len(stems)))
    for i, (_, places, shares, _) in enumerate(rows):
        x[i, places] = shares
    toxic, counts, share = np.array([row[0] for row in rows]), np.array([row[3] for row in rows]), x.sum(axis=1)
    bad = (toxic == 1) & (share > 0)
    telling = np.repeat(share[bad], counts[bad])
    if not len(telling):
        return OrdinalModel()
    typical = float(np.median(telling))
    weights, thresholds = fit_ordinal(x / typical, toxic * (1 + (share > typical)), counts)
    return OrdinalModel(dict(zip(stems, weights.tolist())), thresholds.tolist(), typical)


def expected_severity(text: Column, model: OrdinalModel) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.severity(text) for text in texts], dtype="float64")

    return score(text)


def severities(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Per document its expected severity and whether it reaches ``reject_from``."""
    return (docs.select("doc_id", expected_severity(F.col("text"), model).alias("severity"))
            .withColumn("toxic", F.col("severity") >= reject_from))


def drop_toxic(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents whose severity stays below ``reject_from``, all columns kept."""
    return docs.filter(expected_severity(F.col("text"), model) < reject_from)
