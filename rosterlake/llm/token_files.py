"""Binary token files with near-minimal document offsets.

A folder holds shard files and a manifest. A shard is one file: a header, the
document boundaries and the document ids as Elias-Fano sequences, then the
ids of all its documents end to end as unsigned 16- or 32-bit integers. The
boundaries take about 2 + log2(mean document length) bits a document where a
table of 64-bit offsets takes 64; a sampled select structure finds any offset
without decoding the others.

Documents are range-partitioned by doc_id once, and each task encodes and
writes its own range, so shards follow each other in ascending doc_id order.
The position of a shard within the corpus comes from the manifest, which has
one row per shard. A task that is repeated writes a new file; the manifest
names the one that counts.

Null text counts as empty: such a document holds the end id alone. Documents
without a doc_id come first. Repeated ids are kept, each with its own tokens.
Columns other than doc_id and text are ignored; an empty table gives no shard.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .workers import Memo, worker_state

MAGIC = b"TOKENS01"
HEADER = "<8sBQQqQQ"  # magic, bytes an id, documents, documents without id, first doc_id, sizes of both sequences


class EliasFano:
    """A non-decreasing sequence of non-negative integers.

    The low bits of each value are stored as they are; the high parts are
    stored in unary, one set bit a value, in a bit vector of at most 3n bits.
    """

    SAMPLE = 512
    SIZES = "<QBQ"  # values, low bits, bytes of the high part

    def __init__(self, n: int, width: int, high: np.ndarray, low: np.ndarray):
        self.n, self.width, self.high, self.low = n, width, high, low
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        # For every SAMPLE-th set bit the byte it stands in, and the set bits before that byte.
        self.samples = np.searchsorted(ones, np.arange(0, n, self.SAMPLE), side="right")
        self.before = ones[self.samples] - np.bitwise_count(high[self.samples]) if n else ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        values = values.astype(np.uint64)
        width = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        heads = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(heads[-1]) + 1 if n else 0, np.uint8)
        bits[heads] = 1
        lows = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        return cls(n, width, np.packbits(bits, bitorder="little"),
                   np.packbits(lows.astype(np.uint8).ravel(), bitorder="little"))

    def select(self, i: int) -> int:
        """Position of set bit i in the high part."""
        byte, seen = int(self.samples[i // self.SAMPLE]), int(self.before[i // self.SAMPLE])
        while seen + (ones := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + ones, byte + 1
        rest = int(self.high[byte])
        for _ in range(i - seen):
            rest &= rest - 1
        return 8 * byte + (rest & -rest).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        first, last = i * self.width, (i + 1) * self.width
        chunk = int.from_bytes(self.low[first // 8:(last + 7) // 8].tobytes(), "little")
        return (self.select(i) - i) << self.width | chunk >> first % 8 & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        heads = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        lows = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        return (heads << self.width) + lows @ (1 << np.arange(self.width, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return struct.pack(self.SIZES, self.n, self.width, len(self.high)) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, size = struct.unpack_from(cls.SIZES, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(cls.SIZES))
        return cls(n, width, body[:size], body[size:])


class Shard:
    """One token file, opened for reading."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_file(name) as file:
            data = file.read()
        magic, wide, self.n_docs, self.unnamed, self.first_id, ends, ids = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        at = struct.calcsize(HEADER)
        self.bounds = EliasFano.from_bytes(data[at:at + ends])
        self.doc_ids = EliasFano.from_bytes(data[at + ends:at + ends + ids])
        self.ids = np.frombuffer(data, f"<u{wide}", offset=at + ends + ids)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.unnamed else self.first_id + self.doc_ids[i - self.unnamed]

    def tokens(self, i: int) -> np.ndarray:
        """Ids of the shard's document i."""
        return self.ids[self.bounds[i]:self.bounds[i + 1]]


def write_shard(path: str, doc_ids: list[int | None], lengths: list[int], ids: bytes, wide: int) -> None:
    """Write documents in ascending doc_id order, those without an id first."""
    named = np.array([i for i in doc_ids if i is not None], np.int64)
    first = int(named[0]) if len(named) else 0
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])).to_bytes()
    keys = EliasFano.encode(named - first).to_bytes()
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(name))
    with store.open_output_stream(name) as file:
        file.write(struct.pack(HEADER, MAGIC, wide, len(doc_ids), len(doc_ids) - len(named), first, len(bounds), len(keys)))
        file.write(bounds)
        file.write(keys)
        file.write(ids)


class LibraryEncoder:
    """Whole texts to ids with the tokenizers library.

    The vocabulary drops white space and never joins symbols across it, so
    the ids of the chunks between spaces and line ends are remembered. Chunks
    that a text is the first to have go through the library in one call.

    Where the vocabulary takes A-Z as a-z and cuts marks off words, "Word," has
    the ids of "word" and ","; so it is put together if these are known.
    """

    MARKS = (",", ".")

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self.wide = 2 if max(largest, end_id) < 2**16 else 4
        self.end = end_id.to_bytes(self.wide, "little")
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = bool(normalizer and cutter and normalizer.normalize_str("Word") == "word"
                          and all(len(cutter.pre_tokenize_str("word" + mark)) == 2 for mark in self.MARKS))
        self.marks = {mark: self._chunk(mark) for mark in self.MARKS} | {"": b""}
        self.memo = Memo(self._chunk, limit=700_000)

    def _chunk(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, f"<u{self.wide}").tobytes()

    def _from_known(self, chunk: str) -> bytes | None:
        """Ids of a chunk of ASCII letters, perhaps with a mark at its end, if the same word in a-z is known."""
        mark = chunk[-1:] if chunk.endswith(self.MARKS) else ""
        word = chunk.removesuffix(mark)
        if not (word.isascii() and word.isalpha()):
            return None
        ids = self.memo.known(word.lower())
        return None if ids is None else ids + self.marks[mark]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, from words that are known or from the library."""
        if not self.folds:
            return self._joined(chunks)
        found = list(map(self._from_known, chunks))
        rest = iter(self._joined([chunk for chunk, ids in zip(chunks, found) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    def _joined(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk; the library says where in the joined text each id begins."""
        found = self.tokenizer.encode(" ".join(chunks), add_special_tokens=False)
        ids = np.array(found.ids, f"<u{self.wide}").tobytes()
        starts = np.array([start for start, _ in found.offsets], np.int64)
        ends = self.wide * np.searchsorted(starts, np.cumsum([0] + [len(chunk) + 1 for chunk in chunks]))
        return [ids[first:last] for first, last in pairwise(ends.tolist())]

    def encode(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        self.memo.learn(chunks, self._chunks)
        return b"".join(map(self.memo.__getitem__, chunks)) + self.end


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every document, each closed by ``end_id``, into token files under a new folder.

    ``tokenizer_file`` is a tokenizers definition whose pre-tokenizer removes
    white space. The folder must be one that all executors can write to.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        encoder = worker_state(f"library-{hash(text)}-{end_id}", lambda: LibraryEncoder(text, end_id))
        doc_ids, lengths, ids = [], [], bytearray()
        for batch in batches:
            doc_ids += batch.column("doc_id").to_pylist()
            for value in batch.column("text"):
                codes = encoder.encode(value.as_py() or "")
                lengths.append(len(codes) // encoder.wide)
                ids += codes
        if doc_ids:
            path = f"{folder}/shards/{uuid.uuid4().hex}.tokens"
            write_shard(path, doc_ids, lengths, ids, encoder.wide)
            yield pa.RecordBatch.from_pylist([{
                "path": path, "n_docs": len(doc_ids), "n_ids": sum(lengths),
                "first_id": next((i for i in doc_ids if i is not None), None)}], SHARD_ROW)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "path string, n_docs bigint, n_ids bigint, first_id bigint")
     .write.parquet(f"{folder}/manifest"))


SHARD_ROW = pa.schema([("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("first_id", pa.int64())])


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with each shard's start: the ids of all shards before it."""
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("n_ids").over(order), F.lit(0))))


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: per document its start in the corpus, number of ids and their CRC-32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                # All documents are read, so the sequences are decoded whole.
                bounds, named = shard.bounds.values(), shard.first_id + shard.doc_ids.values()
                sums = [zlib.crc32(shard.ids[first:last].astype("<u4").tobytes()) for first, last in pairwise(bounds.tolist())]
                columns = [None] * shard.unnamed + named.tolist(), start + bounds[:-1], np.diff(bounds), sums
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = shards(spark, folder).select("path", "start")
    return (files.repartition(max(1, files.count()), "path")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
