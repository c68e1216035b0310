"""Spelling variants: words that differ from a more frequent one by a single letter.

Two words are near if one inserted, deleted or replaced code point makes one of
the other. A word's form is its most frequent near word, if that is at least
``times`` as frequent; its root is the last word that forms lead to.

Near words are found through a bit-sliced position index. For each pair of a
position and a letter, one long integer has a bit for every word with that
letter there. A word reads it letter by letter and keeps sets of all words that
fit so far: without an error, with a replaced letter, with a letter too many and
with one too few, which are read one position earlier or later. Each step is a
few operations on whole sets.

The vocabulary is dealt by halves: a single error leaves the first half of the
shorter word's letters as they are, or its last ones. Words with one such half
in common, as long as it or by a letter longer, are indexed together; where many
share a half, they are split, and each part is asked by all of them. Each near
pair is found at exactly one place.

Counting reads all texts. Null and empty texts have no words; ids don't matter,
so rows that repeat count each time. Other columns are ignored. No documents, or
none with frequent words, give no rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .workers import sorted_groups

#: Words: letters of ASCII and Latin-1, with its two signs for times and division.
WORD = re.compile("[a-zÀ-ÿ]+")

#: Different words that a task counts before it hands them on, and words indexed in one part.
COUNTED, INDEXED = 200_000, 5000


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of all words of ``shortest`` code points or more that occur ``least`` times; only A-Z are lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [word for word in counts if len(word) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([counts[word] for word in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                if text.is_valid:
                    counts.update(WORD.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def position_index(words: list[str]) -> tuple[dict[tuple[int, str], int], dict[int, int]]:
    """Sets of words, as bits, by (position, letter) and by length."""
    letters, lengths = defaultdict(int), defaultdict(int)
    for i, word in enumerate(words):
        bit = 1 << i
        lengths[len(word)] |= bit
        for place in enumerate(word):
            letters[place] |= bit
    return letters, lengths


def near(word: str, length: int, letters: dict[tuple[int, str], int], lengths: dict[int, int], start: int = 0) -> int:
    """The set of words near ``word``, at least one of the two having ``length`` letters and none fewer.

    With a ``start``, words that share so many first letters are left out.
    """
    exact, replaced, many, few, get = -1, 0, 0, 0, letters.get
    shared = 0
    for at, letter in enumerate(word):
        here = get((at, letter), 0)
        few = (few | exact) & get((at + 1, letter), 0)
        many = many & get((at - 1, letter), 0) | exact
        replaced = replaced & here | exact
        exact &= here
        if at + 1 == start:
            shared = exact
    if len(word) == length:
        found = replaced & ~exact & lengths.get(length, 0) | (few | exact) & lengths.get(length + 1, 0)
    else:
        found = many & lengths.get(length, 0)
    return found & ~shared


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best) of words with near ones: how many, and the most frequent one as (n, word)."""
    def halves(length) -> list:
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(last).alias("last"),
                         (F.right("word", length - half) if last else F.left("word", half)).alias("half")) for last in (False, True)]

    size = F.length("word")
    keys = ["length", "last", "half"]
    keyed = counts.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("key")).select("key.*", "word", "n")
    large = (keyed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / INDEXED).cast("int").alias("parts")).filter("parts > 1"))
    keyed = keyed.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    dealt = keyed.select(*keys, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), own.alias("own"), "n", "word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (length, last, _, part), rows in sorted_groups(batches, 4):
            known = [(n, word) for own, _, n, word in rows if own == part]  # the most frequent first
            letters, lengths = position_index([word for _, word in known])
            found = []
            for _, _, _, word in rows:
                if others := near(word, length, letters, lengths, length // 2 if last else 0):
                    n, best = known[(others & -others).bit_length() - 1]
                    found.append((word, others.bit_count(), {"rank": -n, "word": best}))
            if found:
                words, counts, best = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts, pa.int64()), pa.array(best, pa.struct([("rank", pa.int64()), ("word", pa.string())]))],
                                                 ["word", "n_near", "best"])

    return (dealt.withColumn("rank", -F.col("n")).repartition(*keys, "part").sortWithinPartitions(*keys, "part", "rank", "word")
            .select(*keys, "part", "own", "rank", "n", "word")
            .mapInArrow(run, "word string, n_near bigint, best struct<rank: bigint, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("best")))


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Per word: word, form and root, n, n_near, and form_n, how often the form occurs; form is null where no near word is frequent enough."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "spellings")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    counts = stored(word_counts(docs, shortest, least), "counts")
    leads = F.col("best.n") >= times * F.col("n")
    words = stored(counts.join(near_words(counts), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(leads, F.col("best.word")).alias("form"), F.when(leads, F.col("best.n")).alias("form_n")), "words")
    # Each round doubles the way that a word has gone towards its root.
    ways, rounds = words.filter("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      f"ways-{rounds}")
        rounds += 1
        if ways.filter("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return words.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
