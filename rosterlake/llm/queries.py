"""The operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import bpe, exact, jaccard, leaks, licenses, lines, main_text, quality, token_files, toxicity


def _vocabulary(name: str) -> str:
    """A public tokenizer file from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact.exact_groups(read_table(spark, folder, "documents"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to binary token files and read back."""
    out = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.token_file_report(spark, out)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to byte-pair ids and decoded again."""
    return bpe.round_trip_report(read_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that it shares with benchmark items."""
    return leaks.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected severity, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.severities(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that it names."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies by four-word shingles."""
    return jaccard.near_copies(read_table(spark, folder, "documents"), words=4, percent=85)


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its lines that repeat an earlier one but for two edits."""
    return lines.similar_lines(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned without a quarter of the documents that is held out to test it.

    predicted is 1 from a score of 0.7 on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").filter(~held_out)
    model = quality.fit(docs.filter(~held_out), labels.filter("quality > 0"), quality.estimated_prior(labels))
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
