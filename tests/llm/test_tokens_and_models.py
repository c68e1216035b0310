"""Chat formatting, tokenizers and learned models: round trips, the tokenizers library and held-out rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterlake.llm import bpe, chat, main_text, token_files, toxicity
from rosterlake.llm.workers import Memo
from rosterlake.session import fresh_dir

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "a", "b'", "'s", "hello", " the", "É", "23", "<|endoftext|>", "<|end", "?!",
          "\r\n", "日本", "😀", "́", "ΑΣ", "İ"]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(n)]


def test_byte_pairs_equal_the_library():
    path = _vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    library = Tokenizer.from_file(path)
    for text in [*_texts(3000), "a" * 5000, "﻿", "x y  z "]:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_encode_and_decode_tables(spark):
    rows = [(1, "two words", "en"), (2, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    encoded = bpe.encode(docs, _vocabulary("byte_bpe_50k.json"))
    assert encoded.columns == ["doc_id", "lang", "token_ids"]
    assert {r.doc_id: r.text for r in bpe.decode(encoded, _vocabulary("byte_bpe_50k.json")).collect()} == {1: "two words", 2: "", 3: ""}


def test_encoding_handles_a_large_batch_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run = bpe.encode(docs, _vocabulary("byte_bpe_50k.json"))
    texts = [f"word {i}" for i in range(2500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": texts})
    parts = list(run(iter([batch])))
    assert max(part.num_rows for part in parts) <= 1000
    library = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    assert [ids for part in parts for ids in part.column("token_ids").to_pylist()] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_learned_together_share_a_generation():
    memo = Memo(str.encode, limit=3)
    memo.learn(["a", "b"], lambda new: map(str.encode, new))
    memo.learn(["b", "c", "d"], lambda new: [key.encode() * 2 for key in new])
    assert set(memo) == {"c", "d"} and set(memo.old) == {"a", "b"}
    assert [memo[key] for key in "abcd"] == [b"a", b"b", b"cc", b"dd"]


def test_elias_fano():
    draw = random.Random(2)
    for n, top in ((0, 1), (1, 0), (1, 10**12), (700, 3), (2000, 10**6), (1500, 10**14)):
        values = np.sort(np.array([draw.randint(0, top) for _ in range(n)], np.int64))
        packed = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
        assert packed.values().tolist() == values.tolist() == [packed[i] for i in range(n)]
    bounds = token_files.EliasFano.encode(np.arange(0, 10**7, 1000))
    assert 8 * len(bounds.to_bytes()) < 13 * 10**4


def test_token_files_keep_documents_in_order(spark):
    path, texts = _vocabulary("word_bpe_49k.json"), _texts(200, 4)
    rows = [(i * 3 - 50, text) for i, text in enumerate(texts)] + [(None, "no id"), (1000, None)]
    folder = fresh_dir(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, end_id=2)
    library, at = Tokenizer.from_file(path), 0
    got = token_files.token_file_report(spark, folder).orderBy("start").collect()
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        n = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, n)
        at += n


def test_new_words_of_a_text_go_through_the_library_at_once():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls, self.last = tokenizer, 0, None

        def encode(self, text, **options):
            self.calls, self.last = self.calls + 1, text
            return self.tokenizer.encode(text, **options)

    path = _vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read(), end_id=2)
    library, encoder.tokenizer = Tokenizer.from_file(path), Counting(encoder.tokenizer)
    for i, text in enumerate([*_texts(2000, 6), " ".join(f"{n}th É\u0323\u0301{n}" for n in range(500)), "seen " + "long" * 40]):
        before = encoder.tokenizer.calls
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
        assert encoder.tokenizer.calls - before <= 1 + sum(len(word) > 64 for word in text.split(" "))
    encoder.encode("known words")
    text = "Known WORDS, words. Known."
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert encoder.tokenizer.last == ""


def test_escaping_is_reversible():
    for text in ["<|end|>", r"<\|end|>", r"<\\\|", "<", "|", r"\<|<||>", "plain"]:
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def test_parts_are_flattened_in_order():
    # Made-up turn with an imitated mark that two neighbouring texts would form together.
    part = lambda kind, text=None, ref=None, size=None: {"kind": kind, "text": text, "ref": ref, "size": size}
    turn = chat.format_turn("assistant", [part("text", "see <"), part("text", "|end|>"), part("image", ref="a.png", size=28 * 28 * 3 + 1),
                                          part("text", None), part("audio", ref="b.wav", size=0.8), part("video", ref="c"), part("text", "ok")],
                            True, chat.UNITS_PER_TOKEN)
    segment = turn["segment"]
    assert chat.read_segment(segment) == ("assistant", "see <|end|><|image|><|audio|><|video|>ok")
    assert [(a["kind"], a["ref"], a["tokens"]) for a in turn["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 10), ("video", "c", 1)]
    assert all(segment[a["at"]:].startswith(f"<|{a['kind']}|>") for a in turn["attachments"])
    assert [chat.unescape(segment[r["first"]:r["last"]]) for r in turn["learned"]] == ["see <|end|>", "ok"]


def test_toxicity_on_held_out_documents(spark):
    """Made-up labelled documents in which inflected forms of two stems mark the toxic ones."""
    draw = random.Random(3)

    def document(i):
        words = ["".join(draw.choices("aeinrst", k=draw.randint(2, 8))) for _ in range(80)]
        toxic = i % 4 == 0
        for _ in range(draw.randint(2, 6) if toxic else 0):
            words[draw.randrange(80)] = draw.choice(["grobx", "zumpf"]) + "".join(draw.choices("aeinrst", k=3))
        return i, " ".join(words), int(toxic)

    rows = [document(i) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:400]] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 2
    got = {r.doc_id: r.toxic for r in toxicity.severities(docs, model).collect()}
    assert sum(got[i] == bool(t) for i, _, t in rows[400:]) >= 198 and not got[9001] and not got[9002]
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, toxic in got.items() if not toxic}
    smaller = toxicity.labelled_sample(docs, labels, 200).count()
    assert 150 <= smaller <= 250 and toxicity.labelled_sample(docs, labels, 1000).count() == 400


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.severities(docs, model).first().severity == 0


@pytest.fixture(scope="module")
def page_model():
    return main_text.fit(main_text.layouts())


def test_main_text_of_held_out_layouts(page_model):
    right = 0
    for page in main_text.layouts(200, seed=99):
        tree = main_text.read_tree(page)
        marks = main_text.labels(tree)
        right += page_model.text(page) == " ".join(text for node, text in tree.texts if marks[node])
    assert right >= 160


#: Made-up pages, written by hand, and their main text.
WRITTEN = [
    ('<p>Only one bare paragraph of text.</p>',
     'Only one bare paragraph of text.'),
    ("<html><body><div class='cookie-notice'><p>We use cookies.</p></div><main><p>Short news.</p></main></body></html>",
     'Short news.'),
    ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>A story that goes on for a while and says something.</p><div id='disqus_thread'><p>First comment here!</p><p>Second comment there.</p></div></article><footer>c</footer></body></html>",
     'Title A story that goes on for a while and says something.'),
    ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Eaux.</h1><p>Eaux.</p></article><footer>Copyright</footer></body></html>",
     'Eaux. Eaux.'),
    ('<html><body><h1>Notes</h1><p>Some text without any container at all.</p><p>More of it.</p></body></html>',
     'Notes Some text without any container at all. More of it.'),
    ("<html><body><div id='menu'><a href='/a'>A</a> <a href='/b'>B</a></div><div id='content'><p>The text of the page.</p><ul><li>one thing</li><li>another</li></ul></div><div id='footer'>Imprint</div></body></html>",
     'The text of the page. one thing another'),
    ('Plain text and nothing else',
     'Plain text and nothing else'),
    ("<html><body><header><h1>Site</h1></header><main><h1>Headline</h1><p>Word.</p></main><aside><h3>Related</h3><ul><li><a href='/x'>x</a></li></ul></aside></body></html>",
     'Headline Word.'),
    ("<html><body><div class='post'><h2>Post</h2><p>Text of the post, a few words long.</p></div><section id='comments'><h2>Comments</h2><div class='comment'><p>Nice one.</p></div></section></body></html>",
     'Post Text of the post, a few words long.'),
    ("<html><body><article><p>Text before an advert.</p><div class='advert'>Buy now!</div><p>Text after it.</p></article></body></html>",
     'Text before an advert. Text after it.'),
    ("<html><body><form class='newsletter'><label>Mail</label><p>Get our letter.</p></form><article><p>News.</p></article></body></html>",
     'News.'),
    ('<html><body><table><tr><td>Text in a table, as old pages have it, with many words in one cell.</td></tr></table></body></html>',
     'Text in a table, as old pages have it, with many words in one cell.'),
]


@pytest.mark.parametrize("page,text", WRITTEN)
def test_main_text_of_hand_written_pages(page_model, page, text):
    assert page_model.text(page) == text


def test_marginals_equal_enumeration():
    model = main_text.TreeModel({"a": 0.7, "b": -1.1, "c": 0.2}, [[0.3, -0.4], [-0.8, 1.2]])
    parents, found = [-1, 0, 0, 1, 1], [["a"], ["b"], ["c"], ["a", "c"], ["b"]]
    total, content = 0.0, np.zeros(5)
    for code in range(32):
        state = [code >> i & 1 for i in range(5)]
        score = sum(model.unary[f] for i in range(5) if state[i] for f in found[i])
        weight = np.exp(score + sum(model.pair[state[parents[i]]][state[i]] for i in range(1, 5)))
        total, content = total + weight, content + weight * np.array(state)
    assert np.allclose(model.marginals(parents, found)[0], content / total)


def test_main_text_of_odd_pages(spark, page_model):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "<article><h1>A &amp; B</h1><p>one\n two <b>three<br>four<p>five</article><footer>no</footer>")]
    got = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "", 2: "", 3: "A & B one two three four five"}
