"""The operators applied to the tables of a folder: ``documents``, ``pages``, ``embeddings``,
``labels`` and ``benchmark``.  Every job reads its whole tables and takes the session and
the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import round_trip_digests
from quarry.llm.decontamination import find_leaks
from quarry.llm.language_id import identify_languages
from quarry.llm.resampling import resample
from quarry.llm.secrets import find_secrets
from quarry.llm.shard_tree import deal_into_shards
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import score_toxicity
from quarry.llm.url_filter import judge_urls
from quarry.llm.vectors import near_duplicate_vectors
from quarry.sources.tables import read_table


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by patterns and learned grammars."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated toxicity score of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard after one more is added."""
    return deal_into_shards(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark, with every document's weight."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
