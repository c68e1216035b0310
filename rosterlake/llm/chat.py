r"""Chat formatting: conversations of typed content parts as training text.

A turn is a list of parts. A visitor flattens them in order: text is escaped
and written out, every attachment (image, audio, document) becomes a
placeholder, with its reference, its place and the number of tokens that the
model will expand it to recorded beside the text.

One turn is written as ``<|turn|>role``, a line end, its content and
``<|end|>``. A text can't forge these marks: wherever it has ``<``, any number
of backslashes and ``|``, one backslash is added, and reading takes it away
again. The text to be learned is marked by character ranges over the content
of the chosen roles.

Formatting is a narrow pass over turns. Only reading a conversation back as a
whole brings its turns together; that pass streams through sorted turns, so a
conversation of any length takes the memory of one turn.

Null role and null text count as empty; a null list of parts as no content. An
attachment of an unknown kind, or one without a size, expands to one token.
Turns of one conversation are ordered by turn, ties by role and text; repeated
turns are all kept. Other columns are ignored. No rows give no rows.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"

#: kind is text, image, audio or document; size is pixels, seconds or pages.
PARTS = "array<struct<kind:string,text:string,ref:string,size:double>>"

FORMATTED = ("conv_id bigint, turn bigint, segment string, learned array<struct<first:bigint,last:bigint>>, "
             "attachments array<struct<kind:string,ref:string,at:bigint,tokens:bigint>>")

#: Units of size that one token stands for.
UNITS_PER_TOKEN = {"image": 28 * 28.0, "audio": 0.08, "document": 1 / 500}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn into content with placeholders."""

    def __init__(self, units_per_token: dict[str, float]):
        self.units = units_per_token
        self.content: list[str] = []
        self.length = 0
        self.text: list[str] = []
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_attachment)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part["text"] or "")

    def visit_attachment(self, part: dict) -> None:
        self.close_text()
        kind = part["kind"] or "file"
        tokens = max(1, math.ceil((part["size"] or 0) / self.units.get(kind, math.inf)))
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length, "tokens": tokens})
        self._write(f"<|{re.sub(r'[^a-z0-9]', '', kind.lower())}|>")

    def close_text(self) -> None:
        """Write neighbouring texts as one, so that no mark arises where two meet."""
        if text := escape("".join(self.text)):
            self.texts.append((self.length, self.length + len(text)))
            self._write(text)
        self.text = []

    def _write(self, piece: str) -> None:
        self.content.append(piece)
        self.length += len(piece)


def format_turn(role: str, parts: list[dict], learn: bool, units_per_token: dict[str, float]) -> dict:
    """The turn's segment, its ranges to learn and its attachments; positions count from the segment's start."""
    head = f"{TURN}{escape(role)}\n"
    visitor = PartVisitor(units_per_token)
    for part in parts:
        visitor.visit(part)
    visitor.close_text()
    return {"segment": head + "".join(visitor.content) + END,
            "learned": [{"first": len(head) + a, "last": len(head) + b} for a, b in visitor.texts if learn],
            "attachments": [a | {"at": len(head) + a["at"]} for a in visitor.attachments]}


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain text column as turns with one text part."""
    return turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size"))).cast(PARTS).alias("parts"))


def format_conversations(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",),
                         units_per_token: dict[str, float] | None = None) -> DataFrame:
    """Turns (conv_id, turn, role, parts) as segments; a conversation's text is its segments by turn."""
    units = units_per_token or UNITS_PER_TOKEN
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("segment", pa.string()),
        ("learned", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()),
                                            ("tokens", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": row["conv_id"], "turn": row["turn"]}
                 | format_turn(row["role"] or "", row["parts"] or [], row["role"] in learned_roles, units)
                 for row in batch.to_pylist()], schema)

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(run, FORMATTED)


def read_segment(segment: str) -> tuple[str, str]:
    """Role and content of a written turn, both unescaped."""
    if not segment.startswith(TURN) or segment.find("<|end|>") != len(segment) - len(END):
        raise ValueError("not a written turn")
    role, _, content = segment[len(TURN):-len(END)].partition("\n")
    return unescape(role), unescape(content)


class _Reader:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def feed(self, segment: str, learned: list[dict]) -> None:
        role, content = read_segment(segment)
        self.turns += 1
        self.chars += len(segment)
        self.all.update(f"{role}\n{content}\n".encode())
        for part in learned:
            text = unescape(segment[part["first"]:part["last"]])
            self.learned_chars += len(text)
            self.learned.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars)


def conversation_report(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each with counts and digests of all text and of the learned text."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def table(readers: list[_Reader]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, reader.row())) for reader in readers], pa.schema(
            [(name, pa.string() if "sha" in name else pa.int64()) for name in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if reader is None or reader.conv_id != row["conv_id"]:
                    if reader is not None:
                        done.append(reader)
                    reader = _Reader(row["conv_id"])
                reader.feed(row["segment"], row["learned"])
            if done:
                yield table(done)
                done = []
        if reader is not None:
            yield table([reader])

    return (formatted.select("conv_id", "turn", "segment", "learned").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "segment").select("conv_id", "segment", "learned")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))
