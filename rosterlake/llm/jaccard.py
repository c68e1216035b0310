"""Near copies: groups of documents linked by the similarity of their word shingles.

Two documents link when their shingle sets' intersection is at least
``percent`` per cent of their union. All links count, none is estimated.

The search is a T-occurrence search over inverted lists (shingle -> sets). A
set that links to a given one shares at least T of its shingles, so it stands
in one of the lists that remain when T - 1 are set aside. The longest lists are
set aside (DivideSkip): the short ones are merged by a heap to find candidates,
and the long ones are only probed for these by binary search.

On Spark this takes three passes over the texts:

1. Each document's set gets an id from its content, so exact copies are one
   set from here on, and a signature of one or two bits a shingle. How often
   shingles occur is counted for all documents in a table of fixed size, by
   hash; it only sets the order of the lists.
2. Each set writes postings for its rarest shingles only (the short lists).
   A list is cut where neighbouring sizes differ too much for a link; the sets
   of each piece become a block, named by its smallest set. Blocks that share
   their name are one, so a group of near copies has few blocks. Sets whose
   signatures already show that they link with no other member leave a block.
3. Only the sets that are left, mostly true near copies, are read again and
   exchanged. In each block the name's set is searched for first; members that
   don't link to it are searched for among all members, in parts of bounded size.

Signatures keep the parity of the shingles in each slot. Slots that differ are
at most as many as the shingles that only one of two sets has, so a set that
links is never lost.

Two of N different sets get one id with a chance of N * N / 2**65.

Null, empty and blank texts have no shingles and link with nothing. Ids may be
null or repeat: each row is reported, with the smallest id that isn't null.
Columns other than doc_id and text are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import connected_components
from ..session import fresh_dir
from .exact import keyed_rows, without_rows
from .shingles import mixed, shingle_sets
from .workers import free_states, short_batches, sorted_groups

#: Counters for shingle frequencies (a power of 2), and the parts in which they are added up.
COUNTERS, PARTS = 2**22, 64

#: Sets, and shingles of sets, that are searched in one part of a block.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 4_000_000

#: Bits of the filter that says which sets are read again (a power of 2).
FILTER_BITS = 2**26


def set_id(shingles: np.ndarray) -> int:
    """An id of a sorted shingle set by its content."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.add.reduce(mixed(shingles.view(np.uint64) ^ mixed(places)), keepdims=True)).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each slot; one or two slots a shingle, 64 at least."""
    slots = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits((np.bincount(shingles & (slots - 1), minlength=slots) & 1).astype(bool)).tobytes()


def may_link(sizes: np.ndarray, signatures: list[bytes], percent: int) -> np.ndarray:
    """Which sets can link with another one, by sizes and signatures."""
    rows = [np.frombuffer(s, np.uint8) for s in signatures]
    width = min(map(len, rows))
    # The parity of a slot in a shorter signature is that of all its slots in the longer one.
    folded = np.stack([np.bitwise_xor.reduce(row.reshape(-1, width)) for row in rows])
    found = np.zeros(len(rows), bool)
    for i in range(len(rows) - 1):
        apart = np.bitwise_count(folded[i + 1:] ^ folded[i]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[i + 1:] + sizes[i])
        if near.any():
            found[i] = True
            found[i + 1:] |= near
    return found


def _counter(shingles: np.ndarray) -> np.ndarray:
    return shingles & (COUNTERS - 1)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """First pass: a row for every document, and in rows with a part the counted shingles."""
    row = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("signature", pa.binary()),
                     ("part", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_states()
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in short_batches(batches):
            sizes, ids, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
                np.add.at(counts, _counter(shingles), np.uint32(1))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=row)
        yield pa.RecordBatch.from_pylist([{"part": part, "counts": zlib.compress(counts_part.tobytes(), 1)}
                                          for part, counts_part in enumerate(counts.reshape(PARTS, -1)) if counts_part.any()], row)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, signature binary, part int, counts binary")


def _levels(counted: DataFrame) -> np.ndarray:
    """For each counter its frequency on a logarithmic scale, one byte each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
                sums[part] = sums.get(part, 0) + counts.astype(np.uint64)
        if sums:
            levels = [np.minimum(255, 6 * np.log2(1 + total)).astype(np.uint8).tobytes() for total in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    levels = np.zeros((PARTS, COUNTERS // PARTS), np.uint8)
    for row in counted.repartition(PARTS, "part").mapInArrow(run, "part int, levels binary").collect():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _postings(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Second pass: (shingle, n, set_id) for the shingles that a linked set may not all lack, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_states()
        levels, posted = shared.value, set()
        for batch in short_batches(batches):
            found, sizes = {}, []
            for shingles in shingle_sets(batch.column("text"), words):
                if n := len(shingles):
                    key = set_id(shingles)
                    if key not in posted:
                        posted.add(key)
                        short = n - (percent * n + 99) // 100 + 1
                        order = np.argsort(levels[_counter(shingles)], kind="stable")
                        found[key] = shingles[order[:short]]
                        sizes.append(n)
            if found:
                lengths = [len(short) for short in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(found.values()))), pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                     pa.array(np.repeat(np.fromiter(found, np.int64), lengths))], ["shingle", "n", "set_id"])

    return docs.select("text").mapInArrow(run, "shingle bigint, n int, set_id bigint")


def _blocks(postings: DataFrame, percent: int) -> DataFrame:
    """(block, set_id): the members of every piece of a list, its smallest set, which names the block, among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            shingles, sizes, sets = (np.asarray(column) for column in batch.columns)
            if not len(sets):
                continue
            if last is not None:
                shingles, sizes, sets = (np.concatenate([[before], column]) for before, column in zip(last, (shingles, sizes, sets)))
            new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (100 * sizes[:-1].astype(np.int64) < percent * sizes[1:].astype(np.int64))])
            names = sets[np.maximum.accumulate(np.where(new, np.arange(len(sets)), 0))]
            if last is not None:  # the first rows may go on with the last batch's piece
                names[:np.argmax(new[1:]) + 1 if new[1:].any() else len(new)] = name
            last, name = (shingles[-1], sizes[-1], sets[-1]), names[-1]
            found = names != sets
            pairs = np.unique(np.concatenate([np.column_stack([names, sets])[found], np.column_stack([names, names])[found]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["block", "set_id"])

    return (postings.repartition("shingle").sortWithinPartitions("shingle", "n", "set_id")
            .mapInArrow(run, "block bigint, set_id bigint").distinct())


def _small_blocks(members: DataFrame, percent: int) -> DataFrame:
    """(block, set_id, n, parts) of the members of small blocks that can link with another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_states()
        blocks, sets, sizes = [], [], []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()),
                                               pa.array([1] * len(sets), pa.int32())], ["block", "set_id", "n", "parts"])

        for (block,), group in sorted_groups(batches, 1):
            keys, counts, signatures = zip(*group)
            for i in np.flatnonzero(may_link(np.array(counts), signatures, percent)).tolist():
                blocks.append(block)
                sets.append(keys[i])
                sizes.append(counts[i])
            if len(sets) > 10_000:
                yield rows()
                blocks, sets, sizes = [], [], []
        yield rows()

    return (members.repartition("block").sortWithinPartitions("block").select("block", "set_id", "n", "signature")
            .mapInArrow(run, "block bigint, set_id bigint, n bigint, parts int"))


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A table of bits in which every id's bit is set; its size is fixed, so more ids let more others through."""
    width = FILTER_BITS // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = np.asarray(batch.column(0)) & (FILTER_BITS - 1)
            for part in np.unique(slots // width).tolist():
                parts.setdefault(part, np.zeros(width, bool))[slots[slots // width == part] % width] = True
        for part, bits in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    table = np.zeros((PARTS, width // 8), np.uint8)
    for row in (ids.repartition(PARTS, F.shiftright(F.col("set_id").bitwiseAND(FILTER_BITS - 1), width.bit_length() - 1))
                .mapInArrow(run, "part int, bits binary").toLocalIterator()):
        table[row["part"]] |= np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _stored_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Third pass: (set_id, shingles) of the wanted sets; copies that different tasks read repeat them, and a few others slip in."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_states()
        table, given = shared.value, set()
        for batch in short_batches(batches):
            found = {}
            for shingles in shingle_sets(batch.column("text"), words):
                if len(shingles):
                    key = set_id(shingles)
                    slot = key & (FILTER_BITS - 1)
                    if table[slot >> 3] >> (7 - (slot & 7)) & 1 and key not in given:
                        given.add(key)
                        found[key] = shingles
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))],
                                                 ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id bigint, shingles array<bigint>")


class Lists:
    """Inverted lists of a part's sets, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]

    def search(self, query: np.ndarray, percent: int, open_sets: np.ndarray) -> np.ndarray:
        """Indexes of the sets, among those marked open, that link to the query."""
        n = len(query)
        first, last = np.searchsorted(self.shingles, query), np.searchsorted(self.shingles, query, side="right")
        order = np.argsort(last - first, kind="stable")
        least = (percent * n + 99) // 100
        short, long = order[:n - least + 1], order[n - least + 1:]
        fits = open_sets & (100 * np.minimum(self.sizes, n) >= percent * np.maximum(self.sizes, n))
        lists = [self.owners[first[i]:last[i]] for i in short if last[i] > first[i]]
        merged = [(owner, len(list(same))) for owner, same in groupby(heapq.merge(*(entries[fits[entries]].tolist() for entries in lists)))]
        if not merged:
            return np.zeros(0, np.int64)
        found, overlap = np.array(merged).T
        for left, i in zip(range(len(long), 0, -1), long):
            if left % 16 == 0:  # those that can't reach the overlap any more
                reach = overlap + left >= least
                found, overlap = found[reach], overlap[reach]
            if not len(found):
                break
            entries = self.owners[first[i]:last[i]]
            if len(entries):
                at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
                overlap = overlap + (entries[at] == found)
        return found[100 * overlap >= percent * (self.sizes[found] + n - overlap)]


def _part_links(members: list[tuple[int, np.ndarray]], queries: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """(query, member) links that join groups not yet connected."""
    lists = Lists([shingles for _, shingles in members])
    ids = [key for key, _ in members]
    group, place, links = np.arange(len(ids)), {key: i for i, key in enumerate(ids)}, []
    for key, shingles in queries:
        own = place.get(key)
        apart = np.ones(len(ids), bool) if own is None else group != group[own]
        if not apart.any():
            continue
        joined = set() if own is None else {group[own]}
        for i in lists.search(shingles, percent, apart).tolist():
            if group[i] not in joined:
                joined.add(group[i])
                links.append((key, ids[i]))
        if len(joined) > 1:
            group[np.isin(group, list(joined))] = min(joined)
    return links


def _searched(rows: DataFrame, sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(src, dst) of the links in each part, from rows that ask, are members, or both.

    Repeated sets are dropped here, as one exchange of the shingles then serves that and the join.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_states()
        for _, group in sorted_groups(batches, len(keys)):
            members = [(key, shingles) for _, asks, member, key, shingles in group if member]
            queries = [(key, shingles) for _, asks, member, key, shingles in group if asks]
            if members and queries and (links := _part_links(members, queries, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*links)], ["src", "dst"])

    return (rows.join(sets.dropDuplicates(["set_id"]), "set_id").repartition(*keys).sortWithinPartitions(*keys, "later", "set_id")
            .select(*keys, "later", "asks", "member", "set_id", "shingles").mapInArrow(run, "src bigint, dst bigint"))


def _links(members: DataFrame, sets: DataFrame, percent: int, stored) -> DataFrame:
    """(src, dst) of links that connect all sets that links within blocks connect."""
    yes, no, part = F.lit(True), F.lit(False), F.pmod("set_id", "parts").cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    named, large = F.col("set_id") == F.col("block"), members.filter("parts > 1")
    # In a block of one part all members ask, the block's name first. A larger block's name asks in every part.
    first = stored(_searched(
        members.filter("parts = 1").select("block", F.lit(0).alias("part"), (~named).alias("later"), yes.alias("asks"), yes.alias("member"), "set_id")
        .unionByName(large.select("block", part, yes.alias("later"), no.alias("asks"), yes.alias("member"), "set_id"))
        .unionByName(large.select("block", "parts").distinct().select(
            "block", every.alias("part"), no.alias("later"), yes.alias("asks"), no.alias("member"), F.col("block").alias("set_id"))),
        sets, ["block", "part"], percent), "links-first")
    # Of larger blocks, the members that don't link to the name ask in every part.
    left = stored(large.filter(~named).join(first.toDF("block", "set_id"), ["block", "set_id"], "left_anti"), "left")
    if left.isEmpty():
        return first
    counts = left.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("query_parts"))
    query_part = F.pmod("set_id", "query_parts").cast("int").alias("query_part")
    second = _searched(
        large.join(counts, "block").select("block", part, F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"),
                                           no.alias("later"), no.alias("asks"), yes.alias("member"), "set_id")
        .unionByName(left.join(counts, "block").select("block", every.alias("part"), query_part, yes.alias("later"), yes.alias("asks"),
                                                       no.alias("member"), "set_id")),
        sets, ["block", "part", "query_part"], percent)
    return first.unionByName(stored(second, "links-second"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-copies")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    described = stored(_describe(docs, words), "described")
    known = described.filter("part is null").select("doc_id", "n_shingles", "set_id")
    levels = _levels(described.filter("part is not null").select("part", "counts"))
    blocks = stored(_blocks(_postings(docs, words, percent, levels), percent), "blocks")

    signed = (described.filter("set_id is not null").join(blocks.select("set_id").distinct(), "set_id", "left_semi")
              .groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))
    members = blocks.join(signed, "set_id")
    n_parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    large = stored(members.groupBy("block").agg(n_parts.alias("parts")).filter("parts > 1"), "large")
    members = stored(_small_blocks(members.join(large, "block", "left_anti"), percent)
                     .unionByName(members.join(large, "block").select("block", "set_id", "n", "parts")), "members")
    sets = stored(_stored_sets(docs, members.select("set_id").distinct(), words), "sets")

    links = _links(members, sets, percent, stored)
    groups = connected_components(links.select(F.col("src").alias("id")), links).withColumnsRenamed({"id": "set_id", "label": "group"})
    grouped = stored(known.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("group", "set_id").alias("group")), "grouped")
    smallest = (grouped.filter("group is not null").groupBy("group")
                .agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    return (grouped.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, one with the smallest doc_id; all columns kept. Ids may be null or repeat."""
    rows, row = keyed_rows(docs)
    groups = near_copies(rows.select(F.col(row).alias("doc_id"), "text"), words, percent)
    members = (groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
               .join(rows.select(F.col(row).alias("row"), "doc_id"), "row"))
    stay = (members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
            .select("first.row"))
    return without_rows(rows, row, members.join(stay, "row", "left_anti").select("row")).select(docs.columns)
