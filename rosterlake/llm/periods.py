"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least two periods and that no neighbouring word extends. Every
run ends in a branching square: a stretch of 2 q words whose halves are equal
and whose next word breaks the period.

An enhanced suffix array of the text's words finds these squares. All suffixes
that share their first d words, and no more, stand in one LCP interval. Two of
them that start d words apart make a square of period d. In each interval only
the suffixes of the smaller side ask, by the inverse suffix array, whether the
one d words before or after them stands on the other side, so a text of n words
takes n log n steps and no tree is built. A square is then moved to the left as
far as its period goes, which gives the run.

Documents are searched one by one. A text without any six words that stand
twice can't have a run of twelve words, and gets no suffix array.

Null, empty and blank texts have no words and no runs. Rows may repeat, and ids
may be null; each row is answered for itself, at its place. Further columns are
kept by ``collapse_runs`` and ignored by ``periodic_runs``; their names don't
matter. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

#: Texts that are answered in one batch take up to so many bytes, or are one text.
STEP = 4_000_000


def ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each k the ranks of the stretches of 2**k words that start at each word; in the last one all differ.

    Each array has one more place, -1, for the end of the text.
    """
    n, levels, width = len(words), [], 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        levels.append(np.append(rank, -1))
        if rank.max() == n - 1:
            return levels
        pairs = rank * (n + 1)
        pairs[:-width] += rank[width:] + 1
        rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes that start at a and at b, which differ, have in common."""
    length, n = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for k in range(len(levels) - 2, -1, -1):
        same = levels[k][np.minimum(a + length, n)] == levels[k][np.minimum(b + length, n)]
        length[same] += 1 << k
    return length


def _sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place between neighbours with common words: the place, and the first and last suffix of its interval."""
    depths, firsts, lasts, open_places = lcp.tolist(), np.zeros(len(lcp), np.int64), np.full(len(lcp), len(lcp)), []
    for place, depth in enumerate(depths):
        while open_places and depths[open_places[-1]] > depth:
            lasts[open_places.pop()] = place
        if open_places:
            firsts[place] = open_places[-1] + 1
        open_places.append(place)
    found = np.flatnonzero(lcp)
    return found, firsts[found], lasts[found]


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the branching squares."""
    place = levels[-1][:-1]  # of each suffix in the order of suffixes
    suffixes = np.empty_like(place)
    suffixes[place] = np.arange(len(place))
    depth = common(levels, suffixes[:-1], suffixes[1:])
    at, first, last = _sides(depth)
    left, right = at - first + 1, last - at
    small, large = left <= right, left > right
    size = np.where(small, left, right)
    asks = np.repeat(np.where(small, first, at + 1) - np.cumsum(size) + size, size) + np.arange(size.sum())
    low, high, period = (np.repeat(x, size) for x in (np.where(large, first, at + 1), np.where(large, at, last), depth[at]))
    starts, periods = [], []
    for other in (suffixes[asks] + period, suffixes[asks] - period):
        inside = (other >= 0) & (other < len(place))
        rank = place[np.where(inside, other, 0)]
        inside &= (low <= rank) & (rank <= high)
        starts.append(np.minimum(suffixes[asks], other)[inside])
        periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows of start, length and period of all runs of ``shortest`` words or more, by start and period."""
    none, half = np.zeros((0, 3), np.int64), shortest // 2
    if len(words) < max(2, shortest):
        return none
    # A run of n words has n / 2 words or more that stand twice.
    grams = np.zeros(len(words) - half + 1, np.uint64)
    for k in range(half):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + (words[k:k + len(grams)] + 1).astype(np.uint64)
    grams.sort()
    if half and not (grams[1:] == grams[:-1]).any():
        return none
    levels = ranks(words)
    first, period = squares(levels)
    end = first + 2 * period
    for k in range(len(levels) - 2, -1, -1):  # the words before both halves are equal
        before = first - (1 << k)
        first = np.where((before >= 0) & (levels[k][before] == levels[k][before + period]), before, first)
    found = np.column_stack([first, end, period])
    found = found[np.lexsort((period, end, first))]
    # A stretch also repeats with multiples of its period.
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
    found[:, 1] -= found[:, 0]
    found = found[found[:, 1] >= np.maximum(shortest, 2 * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def needless(found: np.ndarray, n: int) -> np.ndarray:
    """Which of n words stand in a run after its first period."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, found[:, 0] + found[:, 2], 1)
    np.add.at(steps, found[:, 0] + found[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def _read(text: bytes | None, shortest: int) -> tuple[int, list[dict], bytes]:
    """Number of words, runs, and the words that stay, joined by spaces."""
    words = (text or b"").split()  # at the six white-space characters of ASCII
    known: dict[bytes, int] = {}
    found = runs(np.array([known.setdefault(word, len(known)) for word in words], np.int64), shortest)
    kept = words
    if len(found):
        kept = [words[i] for i in np.flatnonzero(~needless(found, len(words))).tolist()]
    return len(words), [dict(zip(("start", "length", "period"), run)) for run in found.tolist()], b" ".join(kept)


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per row: doc_id, n_words, runs (array of start, length and period, by word) and collapsed, the text with one period of each run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.large_binary())
            at, rows, size = 0, [], 0
            for i, text in enumerate(texts):
                rows.append(_read(text.as_py(), shortest))
                size += len(rows[-1][2])
                if size > STEP or i == len(texts) - 1:
                    counts, found, collapsed = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids[at:i + 1], pa.array(counts, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                        ["doc_id", "n_words", "runs", "collapsed"])
                    at, rows, size = i + 1, [], 0

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per row: doc_id, the number of runs, the longest one with its exponent in thousandths, and digests of all runs and of the collapsed text.

    Of several longest runs the first counts. Without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    written = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (periodic_runs(docs, shortest).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
                    (-F.col("longest.shorter")).alias("period"),
                    F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
                    F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """The documents with one period of each run left; all columns kept, and texts without a run as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = [], batch.schema.get_field_index("text")
            for text in batch.column(place).cast(pa.large_binary()):
                _, found, collapsed = _read(text.as_py(), shortest)
                texts.append(collapsed if found else text.as_py())
            yield batch.set_column(place, "text", pa.array(texts, pa.binary()).cast(pa.string()))

    return docs.mapInArrow(run, docs.schema)
