"""Sessions of activity per author, from a stream of JSON files of posts.

Posts of one author within the same half hour always belong to one session, so each batch
is reduced to one row per author and half hour before anything is shuffled or stored.  These
rows can be merged in any order: a late post extends a session or joins two when the
sessions are next read, and a busy author adds no more rows than the day has half hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.schemas import BY_NAME
from quarry.streaming import runtime

#: A pause of this many seconds opens a new session; it is also the width of a pane.
PAUSE = 30 * 60
PANE_COLUMNS = ["author_id", "pane", "first_at", "last_at", "n"]


def panes(posts: DataFrame) -> DataFrame:
    """``(author_id, pane, first_at, last_at, n)``: posts of every author and half hour."""
    pane = F.floor(F.unix_micros("posted_at") / F.lit(PAUSE * 1_000_000)).alias("pane")
    return posts.groupBy("author_id", pane).agg(
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"), F.count(F.lit(1)).alias("n"))


def sessions(parts: DataFrame) -> DataFrame:
    """``(author_id, session_start, session_end, n)`` from panes of any number of batches.

    Posts without a time form a session of their own per author, without start and end.
    """
    merged = parts.groupBy("author_id", "pane").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"))
    order = Window.partitionBy("author_id").orderBy("pane")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    opens = merged.withColumn("opens", F.coalesce(pause >= PAUSE * 1_000_000, F.lit(True)).cast("int"))
    return (opens.withColumn("session", F.sum("opens").over(order)).groupBy("author_id", "session")
            .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"), F.sum("n").alias("n"))
            .drop("session"))


def follow_posts(spark: SparkSession, posts_path: str, every: str | None = None) -> StreamingQuery | None:
    """Read new JSON files under ``posts_path`` and store the panes of posts not seen before.

    Takes in what has arrived and stops; ``every`` keeps it running instead.
    """
    out, checkpoint = runtime.job_paths(spark, posts_path, "posting_panes")
    stream = runtime.drop_redelivered(spark.readStream.schema(BY_NAME["posts"]).json(posts_path), "post_id")
    return runtime.write_batches(stream, {"panes": (out, panes)}, checkpoint, every)


def current_sessions(spark: SparkSession, posts_path: str) -> DataFrame:
    """Sessions of all posts that :func:`follow_posts` has taken in so far."""
    out, _ = runtime.job_paths(spark, posts_path, "posting_panes")
    return sessions(runtime.read_batches(spark, out, PANE_COLUMNS))


def author_posting_sessions(spark: SparkSession, posts_path: str) -> DataFrame:
    """Sessions of every author after all JSON files that have arrived are read."""
    follow_posts(spark, posts_path)
    return current_sessions(spark, posts_path)


# The same result in SQL (DuckDB dialect) over the posts as a view; tests compare the job with it.
AUTHOR_POSTING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (post_id) post_id, author_id, posted_at FROM posts),
o AS (SELECT *, coalesce(posted_at - lag(posted_at) OVER w >= INTERVAL 30 MINUTE, true) AS opens
      FROM d WINDOW w AS (PARTITION BY author_id ORDER BY posted_at)),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY posted_at) AS session FROM o)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS n
FROM s GROUP BY author_id, session"""
