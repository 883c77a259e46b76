"""The post feed: exactly-once ingestion and hashtag analytics fed by the stream.

Window counts and rankings are kept current from new posts: each batch rewrites only the
windows that its posts fall into, however late they arrive.  Another stream job extracts
hashtag occurrences from the de-duplicated posts into an append-only table (Spark's file
sink, exactly once), from which hourly author counts are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import hashtags
from quarry.operators import windows
from quarry.sources import read_table
from quarry.streaming import runtime
from quarry.streaming.current_windows import CurrentWindows

POST_COLUMNS = ["post_id", "posted_at", "received_at", "author_id", "lang", "text", "flagged"]
OCCURRENCE_COLUMNS = ["post_id", "posted_at", "author_id", "hashtag"]


def _post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.drop_redelivered(runtime.stream_table(spark, tables_dir, "posts"), "post_id")


def occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``(post_id, posted_at, author_id, hashtag)``."""
    return posts.select("post_id", "posted_at", "author_id", F.explode(hashtags(F.col("text"))).alias("hashtag"))


def ingest_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every post exactly once (redelivered copies dropped) to the posts table."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "ingest_posts")
    runtime.append_files(_post_stream(spark, tables_dir).select(*POST_COLUMNS), out, checkpoint)
    return spark.read.parquet(out).select(*POST_COLUMNS)


def hashtag_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the occurrence stream over what has arrived and return the occurrence table."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "hashtag_occurrences")
    runtime.append_files(occurrences(_post_stream(spark, tables_dir)), out, checkpoint)
    return spark.read.parquet(out).select(*OCCURRENCE_COLUMNS)


def _current_windows(spark: SparkSession, tables_dir: str, job: str, columns: list[str], every: str | None, size: int,
                     slide: int, **shape) -> DataFrame | StreamingQuery:
    out, checkpoint = runtime.job_paths(spark, tables_dir, f"{job}_{size}_{slide}")
    windows_now = CurrentWindows(out, "hashtag", size, slide, **shape)
    query = windows_now.follow(occurrences(_post_stream(spark, tables_dir)), "posted_at", checkpoint, every)
    return query or windows_now.read(spark, columns)


def sliding_hashtag_counts(spark: SparkSession, tables_dir: str, size_seconds: int = 300, slide_seconds: int = 1,
                           every: str | None = None) -> DataFrame | StreamingQuery:
    """Occurrences of each hashtag per sliding event-time window ``[end - size, end)``.

    Only windows that hold posts new since the last run are counted.  With ``every`` (such as
    ``"1 minute"``) the running query is returned, which keeps the windows current at that interval.
    """
    return _current_windows(spark, tables_dir, "hashtag_counts", ["window_end", "hashtag", "n"], every, size_seconds, slide_seconds)


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10, size_seconds: int = 300, slide_seconds: int = 1,
                      every: str | None = None) -> DataFrame | StreamingQuery:
    """The k most frequent hashtags of every window end; see :func:`sliding_hashtag_counts`."""
    def ranked(counts: DataFrame) -> DataFrame:
        return windows.top_per_window(counts, "window_end", "hashtag", k)

    return _current_windows(spark, tables_dir, f"trending_hashtags_{k}", ["window_end", "rank", "hashtag", "n"], every,
                            size_seconds, slide_seconds, shape=ranked)


def hashtag_hourly_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct authors per hashtag and event-time hour."""
    occ = hashtag_stream_table(spark, tables_dir)
    return (occ.groupBy(F.window("posted_at", "1 hour").start.alias("window_start"), "hashtag")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("author_id").alias("n_authors")))


def _distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts").dropDuplicates(["post_id"])


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence of every distinct post."""
    return occurrences(_distinct_posts(spark, tables_dir)).select("post_id", "posted_at", "hashtag")


def hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, posts and authors per hashtag over the whole feed."""
    return occurrences(_distinct_posts(spark, tables_dir)).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("post_id").alias("n_posts"),
        F.countDistinct("author_id").alias("n_authors"))


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
_OCC_SQL = """
d AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT post_id, posted_at, author_id, tag AS hashtag
      FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM d) WHERE starts_with(tag, '#'))"""

INGEST_POSTS_STREAM_SQL = "SELECT DISTINCT * FROM posts"

POST_HASHTAGS_SQL = f"WITH {_OCC_SQL} SELECT post_id, posted_at, hashtag FROM o"

HASHTAG_TOTALS_SQL = f"""
WITH {_OCC_SQL} SELECT hashtag, count(*) AS n, count(DISTINCT post_id) AS n_posts,
                       count(DISTINCT author_id) AS n_authors FROM o GROUP BY 1"""

SLIDING_HASHTAG_COUNTS_SQL = f"""
WITH {_OCC_SQL},
e AS (SELECT unnest(range(p + 1, p + 301)) AS k, hashtag
      FROM (SELECT CAST(floor(epoch(posted_at)) AS BIGINT) AS p, hashtag FROM o))
SELECT to_timestamp(k) AS window_end, hashtag, count(*) AS n FROM e GROUP BY 1, 2"""

TRENDING_HASHTAGS_SQL = f"""
WITH c AS ({SLIDING_HASHTAG_COUNTS_SQL})
SELECT window_end, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag) AS rank FROM c)
WHERE rank <= 10"""

HASHTAG_HOURLY_AUTHORS_SQL = f"""
WITH {_OCC_SQL}
SELECT date_trunc('hour', posted_at) AS window_start, hashtag, count(*) AS n,
       count(DISTINCT author_id) AS n_authors FROM o GROUP BY 1, 2"""
