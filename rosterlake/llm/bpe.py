"""Byte-pair encoding and decoding of whole documents.

A document is cut into the byte-level pattern's pieces. Each piece starts as
a doubly linked list of byte symbols with a priority queue of mergeable
neighbours by rank; the best pair is merged until none is left, and queue
entries whose symbols changed meanwhile are skipped as stale. Decoding
concatenates the vocabulary's byte strings.

The work is one narrow pass over the documents (no shuffle). A worker keeps a
bounded memo of the chunks between single spaces it has encoded, as words
repeat within and between documents.

Null text counts as empty: no ids, decoded to an empty text. Rows that repeat
are encoded each for itself; other columns pass through ``encode`` unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .workers import Memo, short_batches, worker_state

#: How the byte-level vocabulary's authors cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """Printable stand-in character -> byte, as byte-level vocabularies write bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary, read from the text of its tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.symbols = {alphabet[c]: vocab[c] for c in alphabet}
        self.pairs = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.pairs[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.pieces = regex.compile(PIECES)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # Few texts begin with a word that no other begins with.
        self.first, self.rest = Memo(self._chunk, limit=20_000), Memo(lambda chunk: self._chunk(" " + chunk), limit=250_000)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge one piece's symbols, lowest rank first, leftmost on ties."""
        pairs, last = self.pairs, len(ids) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        queue = []
        for i in range(last):
            if found := pairs.get(ids[i] << 32 | ids[i + 1]):
                queue.append((found[0], i, found[1], ids[i], ids[i + 1]))
        heapify(queue)
        while queue:
            _, i, merged, left, right = heappop(queue)
            j = after[i]
            if ids[i] != left or j > last or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k <= last:
                before[k] = i
                if found := pairs.get(merged << 32 | ids[k]):
                    heappush(queue, (found[0], i, found[1], merged, ids[k]))
            h = before[i]
            if h >= 0 and (found := pairs.get(ids[h] << 32 | merged)):
                heappush(queue, (found[0], h, found[1], ids[h], merged))
        return [i for i in ids if i >= 0]

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces.findall(chunk):
            ids += self.merge([self.symbols[b] for b in piece.encode()])
        return np.array(ids, "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        No piece reaches across a single space between two characters that
        aren't white space, so the chunks between them are encoded apart.
        """
        if LOOSE_SPACE.search(text):
            chunks = LONE_SPACE.split(text)
        else:
            chunks = text.split(" ")
        return self.first[chunks[0]] + b"".join(map(self.rest.__getitem__, chunks[1:]))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.special):
            return self._plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                        for part in self.specials.split(text))

    def decode(self, ids: list[int]) -> str:
        """The text; ids outside the vocabulary are passed over, broken UTF-8 is replaced."""
        return b"".join([self.strings.get(i, b"") for i in ids]).decode("utf-8", "replace")


LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LOOSE_SPACE = re.compile(r"\s\s|\A\s|\s\Z")


def _loaded(definition) -> ByteBpe:
    text = definition.value
    return worker_state(f"byte-bpe-{hash(text)}", lambda: ByteBpe(text))


def _shared(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file's text for all executors; its size is the vocabulary's, whatever the corpus."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents with their token_ids in place of text."""
    definition = _shared(docs.sparkSession, tokenizer_file)
    kept = [f for f in docs.schema.fields if f.name not in ("text", "token_ids")]
    schema = T.StructType([*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition)
        for batch in short_batches(batches):
            codes = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(c) // 4 for c in codes], dtype=np.int64)
            if ends[-1] >= 2**31:
                raise ValueError("over 2^31 ids in one Arrow batch; lower spark.sql.execution.arrow.maxRecordsPerBatch")
            ids = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(codes), "<i4")))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), ids], [f.name for f in schema])

    return docs.drop("token_ids").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The inverse of ``encode``: text in place of token_ids; null ids give an empty text."""
    definition = _shared(encoded.sparkSession, tokenizer_file)
    kept = [f for f in encoded.schema.fields if f.name not in ("text", "token_ids")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition)
        for batch in batches:
            texts = pa.array([bpe.decode(ids or []) for ids in batch.column("token_ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts], [f.name for f in schema])

    return encoded.drop("text").mapInArrow(run, schema)


def round_trip_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the count and digest of its ids, and the digest of the text decoded from them."""
    definition = _shared(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column("text"):
                codes = bpe.encode(text.as_py() or "")
                counts.append(len(codes) // 4)
                ids_sha.append(hashlib.sha256(codes).hexdigest())
                decoded = bpe.decode(np.frombuffer(codes, "<u4").tolist())
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
