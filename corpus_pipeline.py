"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes (spark, docs, folder), works on all documents that the one
before kept, and returns those that it keeps; the last returns their token ids.
Between stages the documents are written as Parquet, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterlake.llm import bpe, exact, jaccard, leaks, toxicity
from rosterlake.session import fresh_dir
from rosterlake.sources.tables import read_table


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_copies(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return leaks.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", clean_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_test_passages),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    work = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
