"""Periodic runs, spelling variants and quality scores against brute force and held-out rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import periods, quality, spellings

ODD = "doc_id long, text string, row_key string, runs int, n int"


def _runs(words, shortest):
    """All runs, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= 2 * period:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items() if length >= shortest)


def _repeating(draw):
    words = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randint(0, 70))]
    if words and draw.random() < 0.5:
        a = draw.randrange(len(words))
        period = 1 + (len(words) - a) // draw.randint(2, 7)
        words = words[:a] + [words[a + i % period] for i in range(len(words) - a)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(11)
    for _ in range(3000):
        words, shortest = _repeating(draw), draw.choice([2, 5, 12])
        numbers = np.array([ord(word) for word in words], np.int64)
        assert [tuple(run) for run in periods.runs(numbers, shortest).tolist()] == _runs(words, shortest)


def test_runs_of_a_very_long_text():
    assert periods.runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert periods.runs(np.arange(300_000) % 70_000).tolist() == [[0, 300_000, 70_000]]


def test_run_report_and_collapsed_texts(spark):
    draw = random.Random(12)
    texts = [None, "", " \t\n", "x " * 12, "y z " * 15] + [draw.choice([" ", "\n ", "\x0b"]).join(_repeating(draw)) for _ in range(150)]
    rows = [(i // 2, text, "k", 1, 2) for i, text in enumerate(texts)] + [(None, "a b " * 9, None, None, None)]
    docs = spark.createDataFrame(rows, ODD)
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, 12)
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2])) if runs else (None, None, None)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected.append((doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
                         hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()))
    assert Counter(map(tuple, periods.run_report(docs).collect())) == Counter(expected)
    collapsed = periods.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert {r.text for r in collapsed.filter("doc_id is null or doc_id < 2").collect()} == {"a b", None, "", " \t\n", "x"}
    assert periods.run_report(docs.limit(0)).count() == periods.collapse_runs(docs.limit(0)).count() == 0


def _one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("indexed", [3, 5000])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spellings, "INDEXED", indexed)
    monkeypatch.setattr(spellings, "COUNTED", 50)
    draw = random.Random(indexed)
    words = ["".join(draw.choices("abÉé", k=draw.randint(4, 8))) for _ in range(400)] + ["tomorrow", "tommorow", "tomorow", "tommorrow"]
    weights = [draw.choice([1, 3, 10, 40]) for _ in words]
    rows = [(i, draw.choice([" ", "-", "1"]).join(draw.choices(words, weights, k=60)), None, 1, 1) for i in range(100)]
    rows += [(None, None, None, 1, 1), (1, "", None, 1, 1), (1, "TOMORROW tomorrow", None, 1, 1)]
    counts = Counter(word for _, text, *_ in rows for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    close = {word: [other for other in counts if _one_error(word, other)] for word in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    expected = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(close[word]), counts.get(form[word])))
    assert len({root for _, _, root, *_ in expected}) < len(expected)
    got = spellings.spelling_variants(spark.createDataFrame(rows, ODD)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_spelling_variants_without_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([(1, "too few words", None, 1, 1)], ODD)).count() == 0
    assert spellings.spelling_variants(spark.createDataFrame([], ODD)).count() == 0


def test_quality_of_held_out_documents(spark):
    """Made-up good prose, and bad texts that are lists, repeated words or signs."""
    draw = random.Random(13)
    word = lambda: "".join(draw.choices("aeionrstl", k=draw.choice([2, 2, 3, 5, 7])))

    def document(i):
        words, bad = [word() for _ in range(draw.randint(20, 200))], i % 4 == 0
        if bad:
            words = draw.choice([lambda: [w for w in words for _ in range(15)], lambda: [w + "%$#" for w in words],
                                 lambda: [x for w in words for x in (w + w + w, "|")]])()
        return i, " ".join(words).capitalize() + ".", None, 1, int(not bad)

    rows = [document(i) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None, 1, 1), (5000, "", None, 1, 1), (1, rows[1][1], None, 1, 1)], ODD)
    known = docs.filter("doc_id < 600")
    prior = quality.estimated_prior(known.select("doc_id", "n").withColumnRenamed("n", "quality"))
    assert abs(prior - 0.75) < 0.01
    model = quality.fit(known, known.filter("n = 1 and doc_id % 2 = 1").select("doc_id"), prior)
    got = quality.quality_scores(docs, model).collect()
    assert len(got) == 903 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert np.mean([(score[i] >= 0.7) == bool(good) for i, *_, good in rows[600:]]) >= 0.97


def test_quality_without_trusted_or_any_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None, 1, 1)], ODD)
    model = quality.fit(docs, docs.select("doc_id").limit(0), 0.8)
    assert abs(quality.quality_scores(docs, model).first().score - 0.8) < 1e-9
    assert quality.quality_scores(docs.limit(0), model).count() == 0
