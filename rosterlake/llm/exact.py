"""Exact de-duplication with an index of live text digests.

Texts are equal when identical after every run of ASCII white space became
one space. Their SHA-256 digests are dealt over partitions, and each partition
keeps a cuckoo filter over its live digests beside their full keys: a digest
that the filter doesn't know is new; a hit is compared with the keys stored in
the same bucket; a filter that overflows is rebuilt at twice the size from
those keys. Digests can be deleted again, so the index follows a corpus that
gains and loses documents.

Only (doc_id, digest) pairs are shuffled, never texts. Copies are combined
before the shuffle, so a text that makes up a third of the corpus reaches its
partition as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .workers import free_name

SLOTS, KICKS = 4, 200


class CuckooIndex:
    """Live digests with their smallest document id and number of copies."""

    def __init__(self, buckets: int = 1024):
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.filter: list[list[int]] = [[] for _ in range(buckets)]
        self.keys: list[dict[bytes, list]] = [{} for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint, home bucket and other bucket of a digest."""
        mark = int.from_bytes(digest[:2], "little")
        home = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark + 1) * 0x5BD1E995) & self.mask

    def find(self, digest: bytes) -> list | None:
        """[smallest id, copies] of a live digest."""
        mark, home, other = self._places(digest)
        if mark not in self.filter[home] and mark not in self.filter[other]:
            return None
        return self.keys[home].get(digest)

    def insert(self, digest: bytes, doc_id: int | None, copies: int = 1) -> None:
        if entry := self.find(digest):
            entry[0] = min((i for i in (entry[0], doc_id) if i is not None), default=None)
            entry[1] += copies
            return
        mark, home, _ = self._places(digest)
        self.keys[home][digest] = [doc_id, copies]
        if not self._place(mark, home):
            self._grow()

    def _place(self, mark: int, bucket: int) -> bool:
        if len(self.filter[bucket]) >= SLOTS:
            bucket = self._other(bucket, mark)
        for kick in range(KICKS):
            if len(self.filter[bucket]) < SLOTS:
                self.filter[bucket].append(mark)
                return True
            slot = kick % SLOTS
            mark, self.filter[bucket][slot] = self.filter[bucket][slot], mark
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        entries, size = list(self.entries()), 2 * len(self.filter)
        while True:
            self._empty(size)
            for digest, doc_id, copies in entries:
                mark, home, _ = self._places(digest)
                self.keys[home][digest] = [doc_id, copies]
                if not self._place(mark, home):
                    break
            else:
                return
            size *= 2

    def delete(self, digest: bytes, doc_id: int | None, copies: int = 1) -> None:
        """Take copies away; the digest goes with its last one.

        When the smallest id itself leaves while copies remain, the entry's id
        is unknown (None) until it is looked up among the live documents.
        """
        entry = self.find(digest)
        if entry is None:
            return
        entry[1] -= copies
        if entry[0] == doc_id:
            entry[0] = None
        if entry[1] <= 0:
            mark, home, other = self._places(digest)
            del self.keys[home][digest]
            self.filter[home if mark in self.filter[home] else other].remove(mark)

    def entries(self) -> Iterator[tuple[bytes, int | None, int]]:
        for bucket in self.keys:
            for digest, (doc_id, copies) in bucket.items():
                yield digest, doc_id, copies


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8 with white-space runs as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))


ENTRY = "text_sha256 string, keep_id bigint, copies bigint"


def update_index(index: DataFrame | None, inserted: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """The index (text_sha256, keep_id, copies) after a batch of inserted and deleted documents.

    ``inserted`` and ``deleted`` have the columns doc_id and text_sha256. A
    deleted document that isn't in the index changes nothing. Where the kept
    document left and copies remain, keep_id is null; ``repair_index`` names
    the next one.
    """
    def combined(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")) \
                   .withColumn("step", F.lit(sign))

    changes = combined(inserted, 1)
    if index is not None:
        changes = changes.unionByName(index.withColumn("step", F.lit(0)))
    if deleted is not None:
        changes = changes.unionByName(combined(deleted, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live = CuckooIndex()
        for batch in batches:
            for digest, keep, copies, step in zip(*(column.to_pylist() for column in batch.columns)):
                (live.delete if step == 2 else live.insert)(bytes.fromhex(digest), keep, copies)
        entries = live.entries()
        while part := list(islice(entries, 50_000)):
            keys, keeps, copies = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.hex() for key in keys]), pa.array(keeps, pa.int64()), pa.array(copies, pa.int64())],
                ["text_sha256", "keep_id", "copies"])

    return (changes.repartition("text_sha256").sortWithinPartitions("step")
            .select("text_sha256", "keep_id", "copies", "step").mapInArrow(run, ENTRY))


def repair_index(index: DataFrame, live: DataFrame) -> DataFrame:
    """Name the smallest live document where the kept one was deleted; ``live`` has doc_id and text_sha256."""
    left = index.filter(F.col("keep_id").isNull()).select("text_sha256")
    found = (live.join(left, "text_sha256", "left_semi").groupBy("text_sha256")
             .agg(F.min("doc_id").alias("next_id")))
    return (index.join(found, "text_sha256", "left")
            .select("text_sha256", F.coalesce("keep_id", "next_id").alias("keep_id"), "copies"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the smallest doc_id is kept. Null and empty texts are equal.
    A null doc_id never wins over a number. doc_id is the documents' key: rows
    that repeat both id and text are one document given twice, and carry the
    same values. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "text-digests")
    digests(docs).write.parquet(folder)
    known = spark.read.parquet(folder)
    groups = update_index(None, known).filter(F.col("copies") > 1)
    return (known.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each row, and the key's column, whose name no other column has.

    They are written, so that every reading sees the same keys.
    """
    row, folder = free_name(docs.columns, "row_key"), fresh_dir(docs.sparkSession, "keyed-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), row


def without_rows(rows: DataFrame, row: str, later: DataFrame) -> DataFrame:
    """The ``rows`` whose key isn't in ``later``, a table of keys alone.

    The keys are written first. So Spark knows their size when it plans the
    join, and shuffles the texts only where the keys are too many to broadcast.
    """
    folder = fresh_dir(rows.sparkSession, "dropped-rows")
    later.toDF(row).write.parquet(folder)
    return rows.join(rows.sparkSession.read.schema(f"`{row}` bigint").parquet(folder), row, "left_anti")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, one with the smallest doc_id; all columns kept. Ids may be null or repeat.

    Further columns may have any names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    digest = free_name(docs.columns, "digest")
    rows, row = keyed_rows(docs.withColumn(digest, text_digest(F.col("text"))))
    known = rows.select(F.col(row).alias("row"), "doc_id", F.col(digest).alias("text_sha256"))
    folder = fresh_dir(spark, "text-copies")
    known.join(update_index(None, known).filter(F.col("copies") > 1), "text_sha256").write.parquet(folder)
    copies = spark.read.parquet(folder)
    stay = (copies.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy("text_sha256").agg(F.min("row").alias("row")).select("row"))
    return without_rows(rows, row, copies.select("row").join(stay, "row", "left_anti")).select(docs.columns)
