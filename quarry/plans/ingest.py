"""Ingestion jobs: validate raw tables, quarantine bad rows, write clean tables.

Each job writes its clean table and its quarantine as a new run under the output area
of the input folder (earlier runs are never touched) and returns the clean table read
back.  Rerunning a job over the same input writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.upsert import merge_batch, read_current
from quarry.plans._common import publish, table, usable_ratings
from quarry.session import table_path
from quarry.sources import loaders
from quarry.streaming import runtime


class QuarantineError(RuntimeError):
    """Raised in strict mode when an ingestion job set rows aside."""


def ingest_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings (valid ids and stars, exact repeats collapsed, UTC timestamps)."""
    clean, bad = loaders.clean_ratings(table(spark, tables_dir, "movie_ratings"))
    publish(spark, tables_dir, "movie_ratings_quarantine", bad)
    return publish(spark, tables_dir, "movie_ratings_clean", clean)


def ingest_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie dimension keyed by id: trimmed title, release year, genre list."""
    return publish(spark, tables_dir, "movie_catalog", loaders.parse_catalog(table(spark, tables_dir, "movies")))


def ingest_people(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """People with name, age and friend count; incomplete rows quarantined.

    With ``strict=True`` the job fails when any row was quarantined.
    """
    good, bad = loaders.clean_people(table(spark, tables_dir, "friends"))
    quarantined = publish(spark, tables_dir, "people_quarantine", bad)
    if strict and not quarantined.isEmpty():
        raise QuarantineError(f"{quarantined.count()} people rows lack a name, age or friend count")
    return publish(spark, tables_dir, "people", good)


def ingest_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a value and a real date, exact repeats collapsed, dates parsed."""
    clean, bad = loaders.clean_readings(table(spark, tables_dir, "weather_obs"))
    publish(spark, tables_dir, "weather_quarantine", bad)
    return publish(spark, tables_dir, "weather_readings", clean)


def ingest_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with an amount (repeats kept); lines without one quarantined."""
    good, bad = loaders.clean_orders(table(spark, tables_dir, "customer_orders"))
    publish(spark, tables_dir, "purchases_quarantine", bad)
    return publish(spark, tables_dir, "purchases", good)


def current_ratings_upsert(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Merge the usable ratings, arriving as ``batches`` hash-split batches, into the table
    of current ratings keyed by (user, movie); returns the final table.

    Each merge keeps, per key, the row with the latest ``rated_at`` and on a tie the
    higher rating, so the result does not depend on batch split, order or reruns.
    """
    path = table_path(spark, tables_dir, "current_ratings")
    rows = usable_ratings(spark, tables_dir).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_at"))
    batch_of = F.pmod(F.xxhash64("user_id", "movie_id", "rated_at", "rating"), F.lit(batches))
    for b in range(batches):
        merge_batch(spark, path, rows.filter(batch_of == b))
    current = read_current(spark, path)
    return rows.limit(0) if current is None else current


def streaming_movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rating rows per movie kept as checkpointed stream state."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "streaming_movie_popularity")
    counts = (runtime.stream_table(spark, tables_dir, "movie_ratings")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    runtime.replace_each_batch(counts, out, checkpoint)
    return runtime.read_latest(spark, out, ["movie_id", "n"])


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
INGEST_MOVIE_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, to_timestamp(rated_at) AS rated_at FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5"""

INGEST_MOVIE_CATALOG_SQL = r"""
SELECT movie_id, t AS title, CAST(nullif(regexp_extract(t, '\((\d{4})\)$', 1), '') AS INTEGER) AS year,
       CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genres
FROM (SELECT *, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies) WHERE movie_id IS NOT NULL"""

INGEST_PEOPLE_SQL = "SELECT * FROM friends WHERE name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL"

INGEST_WEATHER_READINGS_SQL = """
SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element, reading,
       m_flag, q_flag, s_flag, obs_time
FROM weather_obs
WHERE reading IS NOT NULL AND reading <> -9999 AND regexp_full_match(obs_date, '[0-9]{8}')
  AND strftime(try_strptime(obs_date, '%Y%m%d'), '%Y%m%d') = obs_date"""

INGEST_CUSTOMER_ORDERS_SQL = "SELECT * FROM customer_orders WHERE amount IS NOT NULL"

CURRENT_RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at * 10 + rating) AS rating,
       to_timestamp(max(rated_at)) AS rated_at
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2"""

STREAMING_MOVIE_POPULARITY_SQL = "SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY 1"
