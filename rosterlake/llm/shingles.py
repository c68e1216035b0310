"""Hashed word shingles of whole columns of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer text is hashed alone.
STEP = 250_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, A-Z lower-cased, and the index of the first word of each text."""
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    codes = mixed(letters + np.uint64(1))
    gap = np.zeros(257, bool)
    gap[[32, *range(9, 14)]] = True
    inside = ~gap[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    places = np.flatnonzero(inside)
    ranks = np.searchsorted(places, starts)
    within = np.arange(len(places)) - np.repeat(ranks, np.diff(np.append(ranks, len(places))))
    powers = np.multiply.accumulate(np.full(int(within.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    return mixed(np.add.reduceat(codes[data[places]] * powers[within], ranks)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted different hashes of its runs of ``words`` words.

    Words stand between ASCII white space; A-Z count as a-z. A text with fewer
    words has its whole sequence as one shingle; null and blank texts have none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + STEP, side="right")) - 1)
        hashes, bounds = _word_hashes(data[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at])
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = mixed(runs + hashes[k:k + len(runs)])
        for i in range(stop - at):
            first, last = bounds[i], bounds[i + 1]
            if last - first >= words:
                yield np.unique(runs[first:last - words + 1]).view(np.int64)
            else:
                whole = np.zeros(min(1, last - first), np.uint64)
                for k in range(first, last):
                    whole = mixed(whole + hashes[k:k + 1])
                yield whole.view(np.int64)
        at = stop
