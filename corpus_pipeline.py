"""Preparing a text corpus for training: drop toxic texts, near copies and benchmark leaks,
redact secrets, and encode what remains.

``STAGES`` lists the steps in order.  Each takes the session, the documents left by the step
before and the folder of the tables; all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import encode_texts
from quarry.llm.decontamination import drop_leaks
from quarry.llm.secrets import redact_secrets
from quarry.llm.simhash import keep_one_of_each
from quarry.llm.toxicity import drop_toxic
from quarry.session import table_path
from quarry.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_leaks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), table_path(spark, tables_dir, "corpus/" + name.replace(" ", "_")))
    return docs
