"""Word counts and term weighting over the lines of books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import normalized_tokens, space_tokens
from quarry.plans._common import publish, table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "book_lines")


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token split on single spaces (case, punctuation and the
    empty token kept)."""
    words = _lines(spark, tables_dir).select(F.explode(space_tokens(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of lower-cased tokens split on runs of non-word characters."""
    words = _lines(spark, tables_dir).select(F.explode(normalized_tokens(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized word counts from rarest to most frequent, ties by word."""
    return word_count_normalized(spark, tables_dir).orderBy(F.asc("n"), F.asc("word"))


def book_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` for every term of every book.

    Terms are the non-empty normalized tokens of a book's lines; ``N`` counts books
    with at least one line (one scalar aggregate).
    """
    lines = _lines(spark, tables_dir)
    n_books = lines.select("book_id").distinct().count()
    terms = (lines.select("book_id", F.explode(normalized_tokens(F.col("text"))).alias("term"))
             .filter(F.col("term") != ""))
    tf = terms.groupBy("book_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df, "term")
            .select("book_id", "term", "tf", "df",
                    (F.col("tf") * F.log(F.lit(float(n_books + 1)) / (F.col("df") + 1))).alias("weight")))


def book_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every term, the books and lines that contain it; written as the index table.

    Terms are runs of ASCII letters, digits and underscores in lower case.  Occurrences are
    counted per line first, so a frequent term moves one row per line.
    """
    terms = F.split(F.lower(F.translate("text", "\u0130\u212a", "  ")), "[^a-z0-9_]+")
    per_line = (_lines(spark, tables_dir).select("book_id", "line_no", F.explode(terms).alias("term")).filter("term <> ''")
                .groupBy("term", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n")))
    index = per_line.groupBy("term", "book_id").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    return publish(spark, tables_dir, "book_search_index", index)


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
_RAW_TOKENS = """
CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(text, ' '), ' ') END"""

_NORM_TOKENS = """
CASE WHEN text <> '' AND regexp_replace(text, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(text, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END"""

WORD_COUNT_RAW_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_RAW_TOKENS}) AS word FROM book_lines) GROUP BY word"""

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT lower(word) AS word, count(*) AS n FROM (SELECT unnest({_NORM_TOKENS}) AS word FROM book_lines)
GROUP BY 1"""

WORDS_BY_FREQUENCY_SQL = WORD_COUNT_NORMALIZED_SQL + " ORDER BY n, word"

BOOK_TF_IDF_SQL = f"""
WITH t AS (SELECT book_id, lower(unnest({_NORM_TOKENS})) AS term FROM book_lines),
tf AS (SELECT book_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY 1, 2),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(DISTINCT book_id) AS n FROM book_lines)
SELECT tf.book_id, tf.term, tf.tf, d.df, tf.tf * ln((n.n + 1) / (d.df + 1)) AS weight
FROM tf JOIN d USING (term), n"""
