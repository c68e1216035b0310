"""Similar lines: lines that differ by at most a few edits, across all documents.

A segment-partition join finds them. A line is cut into ``edits`` + 1 segments
of nearly equal length; a line within that many edits has one of the segments
unchanged, at a place that the difference in length bounds. So each line
writes the hashes of its own segments and of those pieces that can equal a
segment of a line as long or up to ``edits`` characters shorter. Lines that
meet under a hash form a block, named by its smallest line. Members are
compared with this line by a banded bit-parallel edit distance; those that
don't match it are compared with all members in the same way, in parts of
bounded size, where lengths and letter pairs allow a match. Equal lines are one line from the start.

Of each group of linked lines the first one stays, by doc_id and place. Lines
of under ``shortest`` characters are only grouped with equal lines, as few edits
make another line of them; those of white space alone set paragraphs apart and
stay all. Lines end at line feeds; a carriage return before one belongs to the line.
Two of N different lines share an id with a chance of N * N / 2**65.

Null text has no lines. Rows that repeat a doc_id and text are one document and
are answered alike; ids may also be null, or stand for several texts. Rows never
multiply. Other columns may have any names; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import connected_components
from ..session import fresh_dir
from .shingles import mixed
from .workers import free_name

#: Lines that are searched or searched for in one part of a block.
BLOCK_LINES = 1000

#: Characters that are hashed at a time; a longer text is hashed alone.
STEP = 1_000_000

BASE = 0x9E3779B97F4A7C15


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two texts is at most ``edits``.

    Bit d of ``reach[e]`` says that a's first j + d - edits characters become
    b's first j with e edits. Only these 2 * edits + 1 diagonals are kept, and
    one step moves all of them on by a character.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(a):
        places[char] |= 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    reach = [((1 << e + 1) - 1) << edits & band for e in range(edits + 1)]
    for j, char in enumerate(b):
        same = places.get(char, 0) >> j & band
        before, reach = reach, [reach[0] & same]
        for e in range(1, edits + 1):
            reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> len(a) - len(b) + edits & 1)


def _powers(n: int, base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, base, np.uint64))])


def segments(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, edits: int,
             shortest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, bool]]]:
    """Ids of the lines, and their keys as (keys, indexes of lines, whether they are own segments).

    ``chars`` has code points; a line starts at each of ``starts``. Those of
    under ``shortest`` characters have an id but no keys.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(chars.astype(np.uint64) + np.uint64(1)) * _powers(len(chars), BASE)[:-1])])
    back = _powers(len(chars), pow(BASE, -1, 2**64))

    def piece(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((sums[last] - sums[first]) * back[first])

    ids = piece(starts, starts + lengths).view(np.int64)
    lines = np.flatnonzero(lengths >= shortest)
    starts, lengths = starts[lines], lengths[lines]
    keys, parts = [], edits + 1
    for shorter in range(edits + 1):
        length = lengths - shorter
        for i in range(parts):
            size, longer = length // parts, parts - length % parts
            first = i * size + np.maximum(0, i - longer)
            size = size + (i >= longer)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                at = first + shift
                fits = (length >= parts) & (at >= 0) & (at + size <= lengths)
                key = piece(starts[fits] + at[fits], starts[fits] + (at + size)[fits])
                keys.append((mixed(key + mixed((length[fits] * parts + i).astype(np.uint64))).view(np.int64), lines[fits],
                             shorter == shift == 0))
    return ids, keys


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _read_lines(docs: DataFrame, edits: int, shortest: int, folder: str) -> None:
    """One pass over the texts: rows with a place are lines, rows with a key are what they are found by."""
    row = pa.schema([("text_id", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("line_id", pa.int64()), ("key", pa.int64()), ("own", pa.bool_())])

    def tables(ids: list[tuple[int, int | None]], texts: list[str]) -> Iterator[pa.RecordBatch]:
        chars = _chars("\n".join(texts) + "\n")
        ends = np.flatnonzero(chars == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        counts = np.array([text.count("\n") + 1 for text in texts])
        places = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
        long = ends - starts >= shortest
        inked = np.concatenate([[0], np.cumsum((chars != 32) & ((chars < 9) | (chars > 13)))])
        told = np.flatnonzero(long | (inked[ends] > inked[starts]))
        if not len(told):
            return
        line_ids, keys = segments(chars, starts[told], (ends - starts)[told], edits, shortest)
        owner = pa.array(np.repeat(np.arange(len(texts)), counts)[told])
        owners = [pa.array(column, pa.int64()).take(owner) for column in zip(*ids)]
        n = len(told)
        yield pa.RecordBatch.from_arrays([*owners, pa.array(places[told], pa.int32()), pa.array(line_ids), pa.nulls(n, pa.int64()),
                                          pa.nulls(n, pa.bool_())], schema=row)
        first = np.zeros(n, bool)  # a repeated line is found by its first copy's keys
        first[np.unique(line_ids, return_index=True)[1]] = True
        for key, lines, own in keys:
            key, line = key[first[lines]], line_ids[lines[first[lines]]]
            n = len(key)
            yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.array(line), pa.array(key),
                                              pa.array(np.full(n, own))], schema=row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for text_id, doc_id, text in zip(batch.column("text_id").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                if text := text.as_py():
                    ids.append((text_id, doc_id))
                    texts.append(text)
                    size += len(text)
                    if size >= STEP:
                        yield from tables(ids, texts)
                        ids, texts, size = [], [], 0
            if texts:
                yield from tables(ids, texts)

    (docs.select(_text_id().alias("text_id"), "doc_id", "text").mapInArrow(run, "text_id bigint, doc_id bigint, place int, line_id bigint, key bigint, own boolean")
     .write.partitionBy("own").parquet(folder))


def _blocks(keys: DataFrame) -> DataFrame:
    """(block, line_id): lines that share a key that is some line's own segment, without the smallest, the block's name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, name = None, None
        for batch in batches:
            keys, own, lines = (np.asarray(column) for column in batch.columns)
            if not len(keys):
                continue
            new = np.concatenate([[keys[0] != last_key or name is None], keys[1:] != keys[:-1]])
            starts = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            # Own segments come first; a list that begins with another piece joins nothing.
            names = np.where(starts >= 0, lines[starts], name if name is not None else 0)
            joins = np.where(starts >= 0, own[starts] == 0, name is not None and joined)
            last_key, name, joined = keys[-1], names[-1], joins[-1]
            chosen = joins & (names != lines)
            pairs = np.unique(np.column_stack([names[chosen], lines[chosen]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["block", "line_id"])

    return (keys.select("key", F.when(F.col("own"), 0).otherwise(1).alias("late"), "line_id")
            .repartition("key").sortWithinPartitions("key", "late", "line_id")
            .mapInArrow(run, "block bigint, line_id bigint").distinct())


def _text_id() -> Column:
    """Tells documents apart: rows that share it have one id and one text."""
    return F.xxhash64("doc_id", "text")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line_id, line) of each wanted line, read at one place where it stands."""
    by_doc = wanted.groupBy("text_id").agg(F.collect_list(F.struct("place", "line_id")).alias("wanted"))
    lines = F.split("text", "\n")
    return (docs.select(_text_id().alias("text_id"), "text").join(by_doc, "text_id").select(lines.alias("lines"), F.explode("wanted").alias("w"))
            .select("w.line_id", F.get("lines", F.col("w.place")).alias("line")).dropDuplicates(["line_id"]))


def letter_pairs(line: str) -> np.ndarray:
    """How often a line has each kind of two letters in a row; one edit changes the counts by 4 at most."""
    chars = _chars(line)
    return np.bincount((chars[:-1] * np.uint32(31) + chars[1:]) % np.uint32(128), minlength=128)


def _part_links(members: list[tuple[int, str, bool]], queries: list[tuple[int, str]], edits: int) -> list[tuple[int, int]]:
    """Links that join groups not yet connected; members that match the block's name are one group.

    Only lines of fitting length and letter pairs are compared in full.
    """
    lengths = np.array([len(line) for _, line, _ in members])
    pairs = np.array([letter_pairs(line) for _, line, _ in members])
    group = np.array([-1 if linked else i for i, (*_, linked) in enumerate(members)])
    place, links = {key: i for i, (key, *_) in enumerate(members)}, []
    for key, line in queries:
        own, joined = place.get(key), set()
        near = np.flatnonzero((np.abs(lengths - len(line)) <= edits) & (True if own is None else group != group[own]))
        near = near[np.abs(pairs[near] - letter_pairs(line)).sum(axis=1) <= 4 * edits]
        for i in near.tolist():
            if group[i] not in joined and within(line, members[i][1], edits):
                joined.add(group[i])
                links.append((key, members[i][0]))
        if joined:
            together = joined if own is None else joined | {group[own]}
            group[np.isin(group, list(together))] = min(together)
    return links


def _open_links(compared: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """(src, dst) within blocks, for members that don't match the line that names their block."""
    sizes = (compared.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("n_open"))
             .filter("n_open > 0 and n > 1")
             .select("block", F.ceil(F.col("n") / BLOCK_LINES).cast("int").alias("parts"),
                     F.ceil(F.col("n_open") / BLOCK_LINES).cast("int").alias("query_parts")))
    inside = compared.join(sizes, "block")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = inside.select("block", F.pmod("line_id", "parts").cast("int").alias("part"), every("query_parts").alias("query_part"),
                            F.lit(False).alias("asks"), "line_id", "linked")
    queries = inside.filter(~F.col("linked")).select(
        "block", every("parts").alias("part"), F.pmod("line_id", "query_parts").cast("int").alias("query_part"),
        F.lit(True).alias("asks"), "line_id", "linked")
    keys = ["block", "part", "query_part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, queries = None, [], []

        def links() -> pa.RecordBatch:
            found = _part_links(members, queries, edits) if members and queries else []
            return pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

        for batch in batches:
            for *key, asks, line_id, linked, line in zip(*(column.to_pylist() for column in batch.columns)):
                if key != here:
                    yield links()
                    here, members, queries = key, [], []
                if asks:
                    queries.append((line_id, line))
                else:
                    members.append((line_id, line, linked))
        yield links()

    return (members.unionByName(queries).join(texts, "line_id").repartition(*keys).sortWithinPartitions(*keys, "asks")
            .select(*keys, "asks", "line_id", "linked", "line").mapInArrow(run, "src bigint, dst bigint"))


def _repeated_places(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """(text_id, repeated): the places of needless lines, for each document that has some."""
    if shortest < 2 * edits + 1:
        raise ValueError("shortest must be at least 2 * edits + 1, so that every segment has a character")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "similar-lines")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    _read_lines(docs, edits, shortest, f"{folder}/read")
    read = spark.read.schema("text_id bigint, doc_id bigint, place int, line_id bigint, key bigint, own boolean").parquet(f"{folder}/read")
    lines = read.filter("own is null").select("text_id", "doc_id", "place", "line_id")
    blocks = stored(_blocks(read.filter("own is not null").select("key", "own", "line_id")), "blocks")
    involved = blocks.select("line_id").union(blocks.select("block")).distinct()
    sources = (lines.join(involved, "line_id").groupBy("line_id").agg(F.min(F.struct("text_id", "place")).alias("at"))
               .select("line_id", "at.text_id", "at.place"))
    texts = stored(_line_texts(docs, sources), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [within(a, b, edits) for a, b in zip(batch.column("named").to_pylist(), batch.column("line").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("line_id"), pa.array(linked, pa.bool_())],
                                             ["block", "line_id", "linked"])

    compared = stored(blocks.join(texts, "line_id").join(texts.toDF("block", "named"), "block")
                      .select("block", "line_id", "named", "line")
                      .mapInArrow(compare, "block bigint, line_id bigint, linked boolean"), "compared")
    links = stored(compared.filter("linked").select(F.col("block").alias("src"), F.col("line_id").alias("dst"))
                   .unionByName(_open_links(compared, texts, edits)), "links")
    groups = connected_components(links.select(F.col("src").alias("id")), links).withColumnsRenamed({"id": "line_id", "label": "group"})
    grouped = stored(lines.join(groups, "line_id", "left").select("text_id", "doc_id", "place", F.coalesce("group", "line_id").alias("group")), "grouped")
    # Documents without an id come last.
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", "place")
    first = (grouped.groupBy("group").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("group", "first"))
    later = (grouped.join(first, "group").filter((F.col("text_id") != F.col("first.text_id")) | (F.col("place") != F.col("first.place")))
             .groupBy("text_id").agg(F.array_sort(F.collect_set("place")).alias("repeated")))
    return later


def similar_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """Per row: doc_id, n_lines and repeated, the places (from 0) of lines that an earlier similar line makes needless."""
    count = F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
    return (docs.select(_text_id().alias("text_id"), "doc_id", count.cast("bigint").alias("n_lines"))
            .join(_repeated_places(docs, edits, shortest), "text_id", "left")
            .select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def drop_similar_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """The documents without lines that repeat an earlier one, all columns kept."""
    text_id, places = free_name(docs.columns, "text_id"), free_name(docs.columns, "repeated")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains(places, place)), "\n")
    return (docs.withColumn(text_id, _text_id()).join(_repeated_places(docs, edits, shortest).toDF(text_id, places), text_id, "left")
            .withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(kept)).select(docs.columns))
