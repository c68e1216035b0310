"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. A node
has a potential from its features (tag, words in its class, id and role,
length, share of links), each parent and child share a potential, and messages
passed up and down the tree (sum-product) give every node's probability of
being content. So a bare paragraph under a comment list goes with its parent,
and a nameless container goes with the long paragraphs in it.

The weights are fitted to labelled pages: HTML in which ``data-main="1"`` marks
content and ``data-main="0"`` what isn't, down to the next mark. Without pages
of one's own, ``layouts`` makes some from the usual arrangements of a page.
Fitting takes seconds on the driver; reading the pages is one narrow pass.

Null, empty and text-free pages have an empty text. Broken markup is read as
far as it goes. Repeated pages are each read, and ids may be null. Other columns,
whatever their names, are ignored. An empty table gives no rows. Scripts, styles, the page head
and markup never count as text. Whole pages are read, whatever their length.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from ..functions.html import Element, parse

HIDDEN = frozenset({"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object"})
INLINE = frozenset({"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
                    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
                    "time", "tt", "u", "var", "wbr"})


@dataclass
class Tree:
    """A page's block elements, parents before children, and its texts in page order."""

    parents: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def read_tree(html: str | None) -> Tree:
    tree = Tree()
    pieces: list[str] = []

    def close(node: int) -> None:
        if text := " ".join("".join(pieces).split()):
            tree.texts.append((node, text))
            tree.words[node] += text.count(" ") + 1
        pieces.clear()

    def add(element: Element, parent: int) -> int:
        tree.parents.append(parent)
        tree.elements.append(element)
        tree.words.append(0)
        tree.linked.append(0)
        return len(tree.parents) - 1

    root = parse(html)
    # Entries: what to visit, the block it stands in, whether it stands in a link.
    stack: list[tuple[Element | str | None, int, bool]] = [(None, add(root, -1), False)]
    stack += [(child, 0, False) for child in reversed(root.children)]
    while stack:
        item, block, linked = stack.pop()
        if item is None:
            close(block)
        elif isinstance(item, str):
            pieces.append(item)
            if linked:
                tree.linked[block] += len(item.split())
        elif item.tag == "br":
            pieces.append(" ")
        elif item.tag in INLINE:
            stack += [(child, block, linked or item.tag == "a") for child in reversed(item.children)]
        elif item.tag not in HIDDEN:
            close(block)
            node = add(item, block)
            stack.append((None, node, linked))
            stack += [(child, node, linked) for child in reversed(item.children)]
    close(0)
    return tree


def features(tree: Tree) -> list[list[str]]:
    """Per node its tag and its parent's, the words of its class, id and role, and how long and how linked its text is."""
    words, linked = tree.words[:], tree.linked[:]
    for node in range(len(words) - 1, 0, -1):
        words[tree.parents[node]] += words[node]
        linked[tree.parents[node]] += linked[node]
    found = []
    for node, element in enumerate(tree.elements):
        names = " ".join(str(element.attrs.get(key) or "") for key in ("class", "id", "role"))
        own = tree.words[node]
        found.append([f"tag {element.tag}", f"in {tree.elements[max(0, tree.parents[node])].tag}", f"own {min(6, own.bit_length())}", f"all {min(9, words[node].bit_length())}",
                      f"links {round(4 * min(1, linked[node] / max(1, words[node])))}",
                      *{f"name {name.lower().removesuffix('s')}" for name in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}])
    return found


@dataclass
class TreeModel:
    """Weights of features for being content, and of (parent is content, child is content)."""

    unary: dict[str, float] = field(default_factory=dict)
    pair: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def marginals(self, parents: list[int], found: list[list[str]]) -> tuple[list[float], list[list[list[float]]]]:
        """Each node's probability of being content, and the joint ones of each node's parent and itself."""
        n = len(parents)
        weight = self.unary.get
        below = [[0.0, sum([weight(f, 0.0) for f in node])] for node in found]
        up = [[0.0, 0.0] for _ in range(n)]
        (ff, ft), (tf, tt) = self.pair
        for node in range(n - 1, 0, -1):
            no, yes = below[node]
            up[node] = message = [_log_sum(ff + no, ft + yes), _log_sum(tf + no, tt + yes)]
            parent = below[parents[node]]
            parent[0] += message[0]
            parent[1] += message[1]
        whole = [below[0]] + [[0.0, 0.0]] * (n - 1)
        joint = [[[0.0, 0.0], [0.0, 0.0]] for _ in range(n)]
        chance = [_share(below[0])] + [0.0] * (n - 1)
        for node in range(1, n):
            above = [whole[parents[node]][s] - up[node][s] for s in (0, 1)]
            no, yes = below[node]
            whole[node] = [no + _log_sum(above[0] + ff, above[1] + tf), yes + _log_sum(above[0] + ft, above[1] + tt)]
            chance[node] = _share(whole[node])
            total = _log_sum(*whole[node])
            joint[node] = [[math.exp(above[p] + self.pair[p][c] + below[node][c] - total) for c in (0, 1)] for p in (0, 1)]
        return chance, joint

    def text(self, html: str | None) -> str:
        tree = read_tree(html)
        if not tree.texts:
            return ""
        chance, _ = self.marginals(tree.parents, features(tree))
        return " ".join(text for node, text in tree.texts if chance[node] >= 0.5)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _share(scores: list[float]) -> float:
    gap = scores[0] - scores[1]
    return 0.0 if gap > 500 else 1 / (1 + math.exp(gap))


def labels(tree: Tree) -> list[int]:
    """Each node's nearest mark, its own first; 0 where there is none.

    The root can't have a mark: it has that of its only child, and is content if it has no child.
    """
    marks: list[int] = []
    for parent, element in zip(tree.parents, tree.elements):
        mark = element.attrs.get("data-main")
        marks.append(int(mark) if mark in ("0", "1") else marks[parent] if parent >= 0 else 0)
    if tree.parents.count(0) < 2:
        marks[0] = marks[1] if len(marks) > 1 else 1
    return marks


def fit(pages: Iterable[str], rounds: int = 40, penalty: float = 0.01) -> TreeModel:
    """Maximise the labelled pages' likelihood by gradient steps, one a page."""
    known = [(tree.parents, features(tree), labels(tree)) for tree in map(read_tree, pages)]
    model, past = TreeModel(), defaultdict(lambda: 1e-6)

    def step(key, slope: float, value: float) -> float:
        slope -= penalty * value
        past[key] += slope * slope
        return value + 0.3 * slope / math.sqrt(past[key])

    for _ in range(rounds):
        for parents, found, truth in known:
            chance, joint = model.marginals(parents, found)
            slopes: dict = defaultdict(float)
            for node, names in enumerate(found):
                for name in names:
                    slopes[name] += truth[node] - chance[node]
                if node:
                    slopes[truth[parents[node]], truth[node]] += 1
                    for p in (0, 1):
                        for c in (0, 1):
                            slopes[p, c] -= joint[node][p][c]
            for key, slope in slopes.items():
                if isinstance(key, str):
                    model.unary[key] = step(key, slope, model.unary.get(key, 0.0))
                else:
                    model.pair[key[0]][key[1]] = step(key, slope, model.pair[key[0]][key[1]])
    return model


def layouts(n: int = 500, seed: int = 8) -> list[str]:
    """Labelled pages in the usual arrangements, with filler for text; some are short or have next to no markup."""
    draw = random.Random(seed)

    def words(low: int, high: int, end: str = ".") -> str:
        return " ".join("lorem" if draw.random() < 0.5 else "ipsum" for _ in range(draw.randint(low, high))) + end

    def prose() -> str:
        inner = words(*draw.choice([(1, 3), (3, 12), (15, 60), (40, 200), (200, 900)]))
        return draw.choice(["{}", "{}", "<b>{}</b>", "{} <a href='/x'>lorem</a> ipsum.", "{}<br>lorem ipsum."]).format(inner)

    def links(tag: str) -> str:
        items = "".join(f"<li><a href='/{i}'>{words(1, 3, '')}</a></li>" for i in range(draw.randint(3, 9)))
        return tag.format(f"<ul>{items}</ul>")

    def named(names: str) -> str:
        return f"{draw.choice(['class', 'id'])}='{draw.choice(names.split())}'"

    def aside() -> str:
        kind = draw.randrange(7)
        if kind == 0:
            return links(f"<aside {named('sidebar related widget')}><h3>{words(1, 3, '')}</h3>{{}}</aside>")
        if kind == 1:
            return f"<div {named('ad ads advert advertisement sponsored promo banner')}>{words(3, 30)}</div>"
        if kind == 2:
            return f"<div {named('notice cookie-notice alert consent disclaimer')}><p>{words(5, 40)}</p></div>"
        if kind == 3:
            return (f"<form {named('search newsletter subscribe login')}><label>{words(1, 4, '')}</label><input name='q'>"
                    f"<p>{words(4, 12)}</p><button>{words(1, 2, '')}</button></form>")
        if kind == 4:
            return links(f"<div {named('menu breadcrumb tags share social pagination')}>{{}}</div>")
        if kind == 5:
            return f"<div {named('sidebar widget related')}><h3>{words(1, 4, '')}</h3><p>{words(8, 50)}</p></div>"
        return comments()

    def comments() -> str:
        inner = "".join((f"<{tag} class='comment'><p>{words(2, 60)}</p></{tag}>" if tag != "p" else f"<p>{words(2, 60)}</p>") for tag in
                        draw.choices(["div", "li", "article", "p"], k=draw.randint(1, 5)))
        title = draw.choice(["", f"<h2>{words(1, 3, '')}</h2>"])
        return f"<{(tag := draw.choice(['section', 'div']))} {named('comments responses discussion disqus_thread comment-list')}>{title}{inner}</{tag}>"

    def body() -> str:
        parts = [f"<h1>{words(*draw.choice([(1, 2), (2, 12), (12, 30)]), '')}</h1>"] if draw.random() < 0.85 else []
        for _ in range(draw.choice([1, 1, 2, 4, 8, 15])):
            parts.append(draw.choices(
                [f"<p>{prose()}</p>", f"<p>{prose()}", f"<h2>{words(2, 7, '')}</h2><p>{prose()}</p>",
                 f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>", f"<blockquote>{prose()}</blockquote>",
                 f"<table><tr><th>{words(1, 2, '')}</th><td>{words(1, 6, '')}</td></tr></table>", f"<pre>{words(4, 30)}</pre>"],
                [12, 3, 3, 2, 1, 1, 1])[0])
        for _ in range(draw.choice([0, 0, 1, 2])):
            parts.insert(draw.randint(1, len(parts)), aside().replace(" ", " data-main='0' ", 1))
        if draw.random() < 0.2:
            parts.append(comments().replace(" ", " data-main='0' ", 1))
        return "".join(parts)

    def plain() -> str:
        """A page without the usual surroundings."""
        text = body()
        around = draw.choice([str, str, lambda: aside().replace(" ", " data-main='0' ", 1)])
        return draw.choice(["<p data-main='1'>{1}</p>", words(2, 60), "<html><body>{2}<div data-main='1' " + named('content post entry story') + ">{0}</div></body></html>",
                            "<html><body data-main='1'>{0}{2}</body></html>", "<html><body>{2}<main data-main='1'>{0}</main></body></html>",
                            "<html><body>{2}<main data-main='1'><p>{1}</p></main></body></html>", "<body data-main='1'>{1}</body>",
                            "<html><body data-main='1'><table><tr><td>{1}</td></tr></table>{2}</body></html>",
                            "<html><body>{2}<article data-main='1'>{0}</article></body></html>",
                            "{2}<article data-main='1'>{0}</article><footer>" + words(1, 20) + "</footer>"]).format(text, prose(), around())

    def page() -> str:
        if draw.random() < 0.4:
            return plain()
        wrap = draw.choice(["<article data-main='1'>{}</article>"] * 3 + ["<main data-main='1'>{}</main>",
                           "<main><article data-main='1'>{}</article></main>", "<div data-main='1'>{}</div>",
                           f"<div data-main='1' {named('content post entry article story text main body')}>{{}}</div>"])
        top = draw.choice(["", f"<header><h1>{words(1, 4, '')}</h1><p>{words(2, 9)}</p></header>",
                           f"<div {named('header masthead top')}>{words(1, 8)}</div>"])
        bottom = draw.choice([f"<footer>{words(2, 40)}</footer>", f"<footer><p>{words(2, 30)}</p></footer>",
                              f"<div {named('footer copyright')}><p>{words(2, 30)}</p></div>"])
        around = [aside() for _ in range(draw.choice([0, 1, 1, 2, 4]))]
        cut = draw.randint(0, len(around))
        return (f"<html><head><title>{words(2, 5)}</title></head><body>{top}{links('<nav>{}</nav>')}{''.join(around[:cut])}"
                f"{wrap.format(body())}{''.join(around[cut:])}{bottom}</body></html>")

    return [page() for _ in range(n)]


def main_texts(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; learned from ``labelled`` or from the usual layouts.

    White space inside a block becomes one space; blocks are joined by one.
    """
    model = fit(layouts() if labelled is None else labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
