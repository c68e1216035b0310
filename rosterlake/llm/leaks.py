"""Benchmark decontamination with a positional inverted index of the corpus.

Training postings (document, position, term) are stored for the terms that
decide a search. The test items are cut into windows of consecutive words. For
each window the rarest of its terms are looked up first: their position lists,
shifted by the term's place in the window, are intersected, and what is left
is compared word for word. A window found in a document marks its words as hit.

A proximity match has all words of a window, each at most ``slop`` words from
its place: others were put in between, or some were swapped. For it the lists are
intersected with that tolerance. Items shorter than a window are only searched
exactly, as a few common words stand near each other by chance.

Everything is a DataFrame expression. Term counts and postings come from
narrow passes that broadcast only terms of the test set; if the test set has
more than ``BROADCAST_TERMS`` different terms, the joins are left to Spark.
Postings are shuffled by document and start, so a frequent term or a passage
that many documents share spreads over all tasks.

Null and empty texts have no words and no hits. Documents are searched by their
text, so each row is reported, also where a doc_id is null or repeats; test
items that repeat count once an item_id; a null item_id is a test item like others but isn't
counted among the items. Columns other than ids and texts are ignored. Empty
tables give reports without hits, or no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_dir

BROADCAST_TERMS = 500_000

#: Terms of a window that can be looked up: each has a bit of a bigint. What is found is compared word for word anyway.
MOST_LISTS = 63

#: ASCII characters that separate words, once A-Z are lower-cased.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words in order, without case; null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, GAPS), lambda word: word != "")


def test_windows(items: DataFrame, width: int) -> DataFrame:
    """(window_id, terms, size, item_ids): every different run of ``width`` words; a shorter item is one window."""
    cut = items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    runs = cut.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, width))).alias("terms"))
    return (runs.groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.xxhash64("terms").alias("window_id"), "terms", F.size("terms").alias("size"), "item_ids"))


def small(terms: DataFrame) -> DataFrame:
    """Broadcast a table of test terms when it is within its bound."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each term of ``terms`` occurs in all documents."""
    return (docs.select(F.explode(words(F.col("text"))).alias("term")).join(small(terms), "term")
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, pos, term): where the terms of ``terms`` stand in the documents, counted from 0."""
    return (docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
            .join(small(terms), "term").select("doc_id", "pos", "term"))


def rarest_terms(windows: DataFrame, counts: DataFrame, lists: int) -> DataFrame:
    """The windows with the ``lists`` terms to look up: those that are the rarest in the corpus.

    ``probe`` has these terms with their distances from the first of them,
    which stands ``lead`` words into the window. Overlapping windows mostly
    share a probe. A window with a term that the corpus lacks can't occur and
    is left out.
    """
    placed = windows.select("window_id", "size", F.posexplode("terms").alias("shift", "term")).join(counts, "term")
    by_window = Window.partitionBy("window_id")
    rare = (placed.withColumn("present", F.count(F.lit(1)).over(by_window))
            .withColumn("rank", F.row_number().over(by_window.orderBy("n", "term", "shift")))
            .filter((F.col("present") == F.col("size")) & (F.col("rank") <= min(lists, MOST_LISTS)))
            .groupBy("window_id").agg(F.sort_array(F.collect_list(F.struct("shift", "term"))).alias("rare")))
    lead = F.col("rare")[0]["shift"]
    probe = F.transform("rare", lambda x: F.struct((x["shift"] - lead).alias("shift"), x["term"].alias("term")))
    return (rare.select("window_id", lead.alias("lead"), probe.alias("probe"))
            .withColumn("probe_id", F.xxhash64("probe"))
            .join(windows.select("window_id", "size", "item_ids", F.transform("terms", lambda term: F.xxhash64(term)).alias("terms")), "window_id"))


def intersect(index: DataFrame, probes: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, probe_id, at): where all terms of a probe stand at their distances from position ``at``.

    With ``slop`` each distance may differ by twice as much: both terms can be that far from their places.
    A term found sets a bit, and the last of a probe all further ones, so that all terms together give -1. Unlike a
    count of different terms, that takes a single exchange.
    """
    bit = F.pow(F.lit(2), F.col("place")).cast("bigint")
    lists = (probes.select("probe_id", F.size("probe").alias("n"), F.posexplode("probe").alias("place", "p"))
             .select("probe_id", F.when(F.col("place") == F.col("n") - 1, -bit).otherwise(bit).alias("bits"), "p.term", "p.shift"))
    drift = F.when(F.col("shift") == 0, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(-2 * slop, 2 * slop + 1))))
    shifted = (index.join(small(lists), "term").withColumn("drift", F.explode(drift) if slop else F.lit(0))
               .select("doc_id", "probe_id", "bits", (F.col("pos") - F.col("shift") + F.col("drift")).alias("at")))
    return (shifted.groupBy("doc_id", "probe_id", "at").agg(F.bit_or("bits").alias("found"))
            .filter("found = -1").select("doc_id", "probe_id", "at"))


def stands_near(w: Column, window: Column, slop: int) -> Column:
    """Whether the words ``w`` have all terms of a window at most ``slop`` words from their places.

    The places are counted from a start that is itself at most ``slop`` words from the window's.
    """
    def begins(start: Column) -> Column:
        def placed(shift: Column) -> Column:
            first = F.greatest(start + shift - slop, F.lit(0))
            around = F.slice(w, first + 1, F.greatest(start + shift + slop + 1 - first, F.lit(0)))
            return F.exists(around, lambda word: F.xxhash64(word) == F.get(window["terms"], shift))

        return F.forall(F.sequence(F.lit(0), window["size"] - 1), placed)

    return F.exists(F.sequence(window["start"] - slop, window["start"] + slop), begins)


def _search(docs: DataFrame, carried: list[str], items: DataFrame, width: int, lists: int, slop: int = 0) -> DataFrame:
    """Per document: row, a struct of the ``carried`` columns, n_words, n_hit and the ids of the items found.

    ``near_ids`` are the items of which only proximity matches were found.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")  # equal texts are one document to the index
    folder = fresh_dir(spark, "test-postings")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = stored(test_windows(items, width), "windows")
    counts = term_counts(texts, windows.select(F.explode("terms").alias("term")).distinct())
    searches = stored(rarest_terms(windows, counts, lists), "searches")
    probes = searches.select("probe_id", "probe").dropDuplicates(["probe_id"])
    index = stored(postings(texts, probes.select(F.explode("probe.term").alias("term")).distinct()), "postings")
    terms = F.col("terms") if slop else F.array().cast("array<bigint>")  # only proximity matches are compared by term
    starts = (intersect(index, probes, slop).join(searches, "probe_id")
              .select("doc_id", F.struct((F.col("at") - F.col("lead")).alias("start"), "size", "window_id", "item_ids", terms.alias("terms")).alias("c"))
              .filter(F.col("c.start") >= -slop))
    candidates = stored(starts.groupBy(F.col("doc_id").alias("text_id")).agg(F.collect_list("c").alias("found")), "candidates")
    if (candidates.agg(F.sum(F.size("found"))).first()[0] or 0) <= BROADCAST_TERMS:
        candidates = F.broadcast(candidates)

    w = F.col("w")
    exact = F.filter("found", lambda c: (c["start"] >= 0) & (
        F.xxhash64(F.slice(w, F.greatest(c["start"], F.lit(0)) + 1, c["size"])) == c["window_id"]))
    close = F.filter("found", lambda c: (c["size"] == width) & stands_near(w, c, slop))
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))

    def cover(done: Column, c: Column) -> Column:
        end = c["start"] + c["size"]
        return F.struct((done["hit"] + F.greatest(F.lit(0), end - F.greatest(c["start"], done["end"]))).alias("hit"),
                        F.greatest(end, done["end"]).alias("end"))

    def ids(found: str) -> Column:
        named = F.array_distinct(F.flatten(F.transform(found, lambda c: c["item_ids"]))).cast("array<string>")
        return F.coalesce(F.array_sort(named), F.array().cast("array<string>"))

    return (docs.select(F.struct(*carried).alias("row"), "text", F.xxhash64("text").alias("text_id"))
            .join(candidates, "text_id", "left")
            .select("row", words(F.col("text")).alias("w"), "found")
            .select("row", F.size("w").alias("n_words"), F.when(F.col("found").isNotNull(), F.array_sort(exact)).alias("hits"),
                    F.when(F.col("found").isNotNull(), close).alias("close"))
            .select("row", "n_words", F.coalesce(F.aggregate("hits", none, cover)["hit"], F.lit(0)).alias("n_hit"), ids("hits").alias("ids"),
                    F.array_except(ids("close"), ids("hits")).alias("near_ids")))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, lists: int = 2, slop: int = 1) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256, contaminated and near_items.

    n_hit counts the words inside any occurrence of a window of ``width``
    consecutive item words; items_sha256 digests the ids of the items found,
    sorted as strings and joined by commas. near_items are the ids of further
    items that the document has with words added or swapped (proximity matches).
    """
    return (_search(docs, ["doc_id"], items, width, lists, slop)
            .select("row.doc_id", F.col("n_words").cast("bigint"), F.col("n_hit").cast("bigint"),
                    F.size("ids").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), F.col("near_ids").alias("near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents without a test window, all columns kept."""
    return _search(docs, docs.columns, items, width, lists=2).filter("n_hit = 0").select("row.*")
