"""A small forgiving HTML tree for extraction tasks.

Stored pages are untidy: unclosed ``<br>``/``<p>``/``<td>``, entities,
no-break spaces and markup inside ``<script>``. ``html.parser`` is an event
parser, so this helper tracks open elements and applies the usual implied
closes. It runs inside Spark tasks over batches of pages; all selection
beyond "these elements, their text and attributes" happens in Spark.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "param", "source", "track", "wbr"})

# Opening the key closes an open element of the first set, searching
# outwards but not past an element of the second set.
IMPLIED_CLOSE = {
    "p": ({"p"}, {"div", "table", "body", "html", "td", "th", "li", "section", "article"}),
    "li": ({"li"}, {"ul", "ol", "div", "table", "body"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
}

# Text inside these elements is not page text.
NON_TEXT = frozenset({"script", "style"})

TAG = re.compile(r"<([^<>]*)>")

# What stands in an ordinary tag: a name and attributes that are quoted or have no value.
ORDINARY = re.compile(r"""/[A-Za-z][A-Za-z0-9]*|[A-Za-z][A-Za-z0-9]*(?:\s+[A-Za-z][A-Za-z0-9-]*(?:="[^"]*")?)*""")

# A comment or document type, without content that could end it early.
IGNORED = re.compile(r"!--[^<>-]+--|!(?:DOCTYPE|doctype) [A-Za-z]+")

# Elements whose content the event parser reads in other ways than markup.
RAW = frozenset({"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext", "svg", "math"})
PLAIN_TEXT = frozenset({"script", "style", "title"})


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def iter(self, tag: str | None = None):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if tag is None or node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def first(self, tag: str) -> Element | None:
        return next(self.iter(tag), None)

    def text(self) -> str:
        """Concatenated text of all descendants, script and style excluded."""
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in NON_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        rule = IMPLIED_CLOSE.get(tag)
        if rule:
            closes, stops = rule
            for i in range(len(self.stack) - 1, 0, -1):
                open_tag = self.stack[i].tag
                if open_tag in closes:
                    del self.stack[i:]
                    break
                if open_tag in stops:
                    break
        el = Element(tag, dict(attrs))
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


class _TagReader(HTMLParser):
    """Reads a single tag."""

    found: tuple[str, dict[str, str | None] | None] | None = None

    def handle_starttag(self, tag, attrs):
        self.found = tag, dict(attrs)

    def handle_endtag(self, tag):
        self.found = tag, None


# Tags read so far, by what stands between their brackets: (name, attributes), without attributes for an end tag.
_tags: dict[str, tuple[str, dict[str, str | None] | None] | None] = {}


def _read_tag(inside: str) -> tuple[str, dict[str, str | None] | None] | None:
    """The tag's name and attributes, or None if it is no ordinary one."""
    if inside not in _tags:
        reader = _TagReader()
        if ORDINARY.fullmatch(inside):
            reader.feed(f"<{inside}>")
        if len(_tags) >= 10_000:
            _tags.clear()
        _tags[inside] = reader.found
    return _tags[inside]


def _parse_ordinary(html: str) -> Element | None:
    """The tree of a page that has ordinary tags only, else None.

    Most pages repeat a few tags over and over, so each different tag is read
    once. This takes a fraction of the event parser's time.
    """
    parts = TAG.split(html)
    if html.count("<") != len(parts) // 2:
        return None
    builder = _TreeBuilder()
    stack, raw = builder.stack, None
    if parts[0]:
        builder.handle_data(unescape(parts[0]))
    for inside, text in zip(parts[1::2], parts[2::2]):
        tag = _read_tag(inside)
        if tag:
            name, attrs = tag
            if raw or name in RAW:
                # Those that hold plain text only are read like any element.
                if (name not in PLAIN_TEXT or attrs is None or (name != "title" and "&" in text)) if raw is None else tag != (raw, None):
                    return None
                raw = name if raw is None else None
            if attrs is None:
                builder.handle_endtag(name)
            else:
                builder.handle_starttag(name, attrs)
        elif raw or not IGNORED.fullmatch(inside):
            return None
        if text:
            stack[-1].children.append(unescape(text) if "&" in text else text)
    return None if raw else builder.root


def parse(html: str | None) -> Element:
    """Parse a page into an element tree; never raises on malformed markup."""
    if html and (root := _parse_ordinary(html)) is not None:
        return root
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def by_id(root: Element, element_id: str) -> Element | None:
    return next((e for e in root.iter() if e.attrs.get("id") == element_id), None)


def by_class(root: Element, tag: str, cls: str):
    return (e for e in root.iter(tag) if e.has_class(cls))


def clean_text(el: Element | None) -> str | None:
    """Entity-decoded text, trimmed; None for a missing element."""
    return None if el is None else el.text().strip()
