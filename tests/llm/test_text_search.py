"""Similarity joins, copies, leaks and licence notices against brute-force versions on rows built here."""

import hashlib
import random
import re
import tracemalloc
import weakref
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlake.llm import exact, jaccard, leaks, licenses, lines
from rosterlake.llm.shingles import shingle_sets
from rosterlake.llm.workers import worker_state

from ..test_plans import plan_text

DOCS = "doc_id long, text string, lang string, block long"


def _documents(spark, seed, n=240):
    """Made-up documents: edited copies of a few texts, exact copies, short, blank and null ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "THE", "the"]
    bases = [[draw.choice(words) for _ in range(draw.choice([12, 40, 90]))] for _ in range(8)]
    rows = []
    for i in range(n):
        text = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = draw.choice(words)
        cut = draw.choice([None, " ".join(text), " ".join(text), " ".join(text), "\t".join(text), "", "  ", " ".join(text[:2])])
        rows.append((i * 7, cut, None, 1))
    return rows, spark.createDataFrame(rows, DOCS)


def _components(items, linked):
    """Smallest member of each item's component."""
    name = {item: item for item in items}

    def find(item):
        while name[item] != item:
            item = name[item]
        return item

    for i, a in enumerate(items):
        for b in items[:i]:
            if find(a) != find(b) and linked(a, b):
                low, high = sorted((find(a), find(b)))
                name[high] = low
    return {item: find(item) for item in items}


@pytest.mark.parametrize("words,percent,block", [(4, 85, 1000), (5, 80, 1000), (2, 60, 3)])
def test_near_copies_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    rows, docs = _documents(spark, words)
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    expected = _components(sorted(sets), lambda a, b: sets[a] and sets[b]
                           and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = jaccard.near_copies(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), expected[d]) for d in sets}


def test_shingles_of_a_large_batch_take_little_memory():
    texts = pa.array([" ".join(f"w{i}x{n}" for n in range(300)) for i in range(2000)])
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    sizes = [len(shingles) for shingles in shingle_sets(texts, 5)]
    peak = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert sizes == [296] * 2000
    assert peak < 30_000_000


def test_near_copies_free_what_other_tasks_left_in_a_worker():
    class Memo:
        def __init__(self):
            self.compute = self.__init__  # refers to itself, as an encoder's memo does

    class Table:
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    left = weakref.ref(worker_state("encoder", Memo))
    run = jaccard._describe(Table(), 5)
    rows = list(run(iter([pa.record_batch({"doc_id": [1], "text": ["one text"]})])))
    assert rows[0].column("n_shingles").to_pylist() == [1]
    assert left() is None


def test_near_copies_exchange_stored_sets_once_a_search(spark):
    """Made-up texts, some of them exact copies in different tasks, whose sets are stored more than once."""
    docs = spark.createDataFrame([(i, f"a b c d e f g h i {i % 3}") for i in range(12)] + [(12, None), (None, "")], "doc_id long, text string").repartition(4)
    ids = jaccard._describe(docs, 2).filter("set_id is not null").select("set_id").distinct()
    sets = jaccard._stored_sets(docs, ids, 2)
    assert "hashpartitioning" not in plan_text(sets)
    stored = spark.createDataFrame(sets.collect(), sets.schema)
    rows = ids.select(F.lit(1).alias("block"), F.lit(False).alias("later"), F.lit(True).alias("asks"), F.lit(True).alias("member"), "set_id")
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jaccard._searched(rows, stored, ["block"], 80)
        assert plan_text(found).count("Exchange hashpartitioning(set_id") == 2  # the rows and the sets
        assert found.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("slop", [0, 1])
def test_probes_are_found_with_one_exchange(spark, slop):
    """Repeated postings, a text without an id and probes of one, three and the most terms."""
    long = [(i, f"t{i}") for i in range(leaks.MOST_LISTS)]
    probes = [(1, [(0, "a")]), (2, [(0, "a"), (2, "b"), (5, "a")]), (3, long)]
    texts = {1: "a x b x x a a", 2: "a x b x x x", None: "a b", 4: " ".join(term for _, term in long), 5: " ".join(term for _, term in long[:-1])}
    index = [(doc, pos, term) for doc, text in texts.items() for pos, term in enumerate(text.split())] * 2
    got = leaks.intersect(spark.createDataFrame(index, "doc_id long, pos int, term string"),
                          spark.createDataFrame(probes, "probe_id long, probe array<struct<shift: int, term: string>>"), slop)
    assert plan_text(got).count("Exchange hashpartitioning(doc_id") == 1
    expected = set()
    for doc, text in texts.items():
        words = dict(enumerate(text.split()))
        for probe, terms in probes:
            for at in range(-5, 80):
                if all(any(words.get(at + shift + d) == term for d in (range(-2 * slop, 2 * slop + 1) if shift else [0])) for shift, term in terms):
                    expected.add((doc, probe, at))
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(expected) and set(found) == expected and {probe for _, probe, _ in found} == {1, 2, 3}


def test_near_copies_of_an_empty_table(spark):
    assert jaccard.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance():
    draw = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(draw.choices("ab", k=draw.randint(0, 9))) for _ in range(2))
        for edits in range(4):
            assert lines.within(a, b, edits) == (_edits(a, b) <= edits)


@pytest.mark.parametrize("edits,block", [(1, 5), (2, 1000)])
def test_similar_lines_match_all_pairs(spark, monkeypatch, edits, block):
    monkeypatch.setattr(lines, "BLOCK_LINES", block)
    draw = random.Random(edits)
    bases = ["".join(draw.choices("abcdé ", k=draw.randint(20, 40))) for _ in range(12)]

    def line():
        chars = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(chars))
            chars[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
        return draw.choice(["".join(chars)] * 4 + ["", " \r", "short", "shorts"])

    rows = [(i, None if i % 20 == 7 else "\n".join(line() for _ in range(draw.randint(1, 4))), None, 1) for i in range(90)]
    places = [(i, p, text) for i, whole, *_ in rows if whole is not None for p, text in enumerate(whole.split("\n")) if text.strip()]
    group = _components(sorted({text for *_, text in places}), lambda a, b: min(len(a), len(b)) >= 20 and _edits(a, b) <= edits)
    first, expected = {}, {i: [] for i, *_ in rows}
    for i, p, text in places:
        if first.setdefault(group[text], (i, p)) != (i, p):
            expected[i].append(p)
    assert {r.doc_id: r.repeated for r in lines.similar_lines(spark.createDataFrame(rows, DOCS), edits).collect()} == expected


def test_equal_short_lines_are_dropped_but_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nHome\n \nx"), (2, "Home\n\nMenus\n \nx"), (3, "Menu")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_similar_lines(docs).collect()} == {1: "Menu\n\nHome\n \nx", 2: "\nMenus\n ", 3: ""}


def test_similar_lines_of_rows_that_repeat_or_share_an_id(spark):
    line = "a line that stands in several of these documents"
    rows = [(1, f"{line}\nonly here", 7, "k"), (1, f"{line}\nonly here", 8, None), (1, "another text of this id", 7, "k"), (None, f"x\n{line}", 7, "k"),
            (None, None, 7, "k"), (2, f"{line}!\n{line}", 7, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id long, repeated string")
    assert Counter((r.doc_id, r.n_lines, tuple(r.repeated)) for r in lines.similar_lines(docs).collect()) == Counter(
        [(1, 2, ()), (1, 2, ()), (1, 1, ()), (None, 2, (1,)), (None, 0, ()), (2, 2, (0, 1))])
    dropped = lines.drop_similar_lines(docs)
    assert dropped.columns == docs.columns
    assert Counter(map(tuple, dropped.collect())) == Counter([*rows[:3], (None, "x", 7, "k"), rows[4], (2, "", 7, "k")])
    assert lines.drop_similar_lines(docs.limit(0)).count() == 0


def test_exact_groups(spark):
    rows, docs = _documents(spark, 3)
    plain = {doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text, *_ in rows}
    for r in exact.exact_groups(docs).collect():
        same = [d for d, text in plain.items() if text == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(plain.values()))


@pytest.mark.parametrize("drop", [exact.drop_copies, jaccard.drop_near_copies])
def test_copies_that_repeat_an_id_or_have_none_are_dropped(spark, drop):
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(None, a), (2, a), (1, a), (1, a), (None, b), (None, b), (3, c), (3, c), (4, None), (None, "alone")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (3, c), (4, None), (None, "alone")])


def test_cuckoo_index_grows_and_deletes():
    index, digests = exact.CuckooIndex(buckets=2), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.insert(digest, i)
        index.insert(digest, i + 5000)
    assert len(index.filter) > 2 and all(index.find(d) == [i, 2] for i, d in enumerate(digests))
    for i, digest in enumerate(digests[:1500]):
        index.delete(digest, i)
        assert index.find(digest) == [None, 1]
        index.delete(digest, i + 5000)
    assert not any(map(index.find, digests[:1500])) and all(map(index.find, digests[1500:]))


def test_index_follows_inserted_and_deleted_documents(spark):
    table = lambda rows: exact.digests(spark.createDataFrame(rows, "doc_id long, text string"))
    first = exact.update_index(None, table([(1, "a"), (2, "a"), (3, "b")]))
    second = exact.update_index(first, table([(4, "c"), (5, "a")]), table([(1, "a"), (3, "b"), (9, "never seen")]))
    live = table([(2, "a"), (5, "a"), (4, "c")])
    assert sorted((r.keep_id, r.copies) for r in exact.repair_index(second, live).collect()) == [(2, 2), (4, 1)]


def test_contamination_matches_a_scan(spark):
    draw = random.Random(5)
    words = ["the", "of", "ein", "naïve", "x1", "Zug", "rare", "of", "the"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=n))
    items = [(i, text(draw.choice([1, 3, 4, 9]))) for i in range(8)] + [(8, None), (9, "..."), (None, "naïve naïve naïve")]
    rows = [(i, text(draw.choice([0, 2, 5, 40])) if i % 9 else None, None, 1) for i in range(120)]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        w = cut(t)
        for i in range(max(1, len(w) - 3)) if w else []:
            windows.setdefault(tuple(w[i:i + 4]), set()).add(item)
    got = leaks.contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"), width=4)
    for r, (_, t, *_) in zip(got.orderBy("doc_id").collect(), rows):
        w, hit, found = cut(t), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        names = sorted(str(i) for i in found if i is not None)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(names), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()


def test_contaminated_rows_that_repeat_or_have_no_id(spark):
    docs = spark.createDataFrame([(1, "x a b c d"), (1, "x a b c d"), (None, "a b c d"), (None, "a b d c"), (2, "a b"), (2, "b c d a b c d")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in leaks.contamination(docs, items, width=4).collect())
    assert got == [(0, 4, 0), (0, 4, 4), (1, 5, 4), (1, 5, 4), (2, 2, 0), (2, 7, 4)]
    assert sorted(r.text for r in leaks.drop_contaminated(docs, items, width=4).collect()) == ["a b", "a b d c"]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_matches_equal_a_scan(spark, slop):
    """Made-up texts: item passages with words added, swapped or replaced, among others of the same words."""
    draw = random.Random(slop)
    words = [f"w{i}" for i in range(12)]
    items = [(i, draw.choices(words, k=draw.choice([2, 5, 5, 8]))) for i in range(9)]
    rows = []
    for i in range(150):
        text = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text))
            text[at:at + 2] = draw.choice([text[at:at + 2][::-1], [text[at], "w1", *text[at + 1:at + 2]], ["w2", *text[at + 1:at + 2]]])
        rows.append((i, " ".join(draw.choices(words, k=draw.randint(0, 3)) + text) if i else None))

    def near(w, window):
        return any(all(term in w[max(0, start + i - slop):max(0, start + i + slop + 1)] for i, term in enumerate(window))
                   for start in range(-slop, len(w) + slop))

    got = leaks.contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"), width=5, slop=slop)
    matches = 0
    for r, (_, t) in zip(got.orderBy("doc_id").collect(), rows):
        w, exact, close = (t or "").split(), set(), set()
        for item, run in items:
            for window in [run[i:i + 5] for i in range(max(1, len(run) - 4))]:
                if any(w[i:i + len(window)] == window for i in range(len(w))):
                    exact.add(str(item))
                if len(window) == 5 and near(w, window):
                    close.add(str(item))
        assert (r.n_items, r.near_items) == (len(exact), sorted(close - exact))
        matches += len(close - exact)
    assert bool(matches) == bool(slop)


def test_license_notices(spark):
    filler = "some words that say nothing at all about anything " * 5
    docs = spark.createDataFrame([
        (1, filler + "Released under the MIT License. " + filler), (2, "ALL RIGHTS RESERVED"), (3, None), (4, filler),
        (5, "licensed to drive under the old version"), (6, filler + "Licensed under CC BY-NC 4.0.\nAll rights reserved." + filler)],
        "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.license_report(docs).collect()}
    assert got == {1: ["MIT"], 2: ["reserved"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "reserved"]}


def test_notices_for_all_versions_name_the_family(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"
    docs = spark.createDataFrame([(1, gpl), (2, isc)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in licenses.license_report(docs).collect()} == {1: ["GPL"], 2: ["ISC"]}


def test_shortest_notice_is_found_within_other_words(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('a', id, ' b', id, ' All rights reserved') AS text")
    assert licenses.license_report(docs).filter("licenses = array('reserved')").count() == 6000
