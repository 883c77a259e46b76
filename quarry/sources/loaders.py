"""Validating loaders: each turns a raw table into (clean rows, quarantined rows).

Validation is a single boolean column evaluated once per row; the clean and quarantine
outputs are two filtered projections of the same scan, so nothing is collected and
every rule is a built-in expression.  Callers decide where the two outputs are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import genre_array, strip_white, title_year, usable_rating


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``valid`` is true, and all other rows (false or null) unchanged."""
    ok = F.coalesce(valid, F.lit(False))
    return df.filter(ok), df.filter(~ok)


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid ratings (ids present, whole stars 1..5), exact repeats collapsed, with
    ``rated_at`` as a UTC timestamp; plus the quarantined rows as given.

    Re-ratings of a movie by the same user stay: they differ in time or stars.
    """
    valid = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & usable_rating(F.col("rating"))
    good, bad = split_valid(ratings, valid)
    clean = (good.select("user_id", "movie_id", "rating", "rated_at")
             .distinct()
             .withColumn("rated_at", F.timestamp_seconds("rated_at")))
    return clean, bad


def parse_catalog(movies: DataFrame) -> DataFrame:
    """Movie dimension: trimmed title, release year from a final ``(YYYY)``, genre list."""
    return (movies.filter(F.col("movie_id").isNotNull())
            .select("movie_id",
                    strip_white(F.col("title")).alias("title"),
                    title_year(F.col("title")).alias("year"),
                    genre_array(F.col("genres")).alias("genres")))


def clean_people(friends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """People with name, age and friend count all present; others quarantined."""
    valid = F.col("name").isNotNull() & F.col("age").isNotNull() & F.col("num_friends").isNotNull()
    return split_valid(friends, valid)


def clean_readings(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings that are present, not the ``-9999`` marker, and dated by a real
    ``YYYYMMDD`` calendar date; exact repeats collapse and ``obs_date`` becomes a date."""
    parsed = F.to_date(F.try_to_timestamp(F.col("obs_date"), F.lit("yyyyMMdd")))
    real_date = (F.col("obs_date").rlike(r"^\d{8}$")
                 & (F.date_format(parsed, "yyyyMMdd") == F.col("obs_date")))
    valid = F.col("reading").isNotNull() & (F.col("reading") != -9999) & real_date
    good, bad = split_valid(weather, valid)
    clean = good.distinct().withColumn("obs_date", parsed)
    return clean.select(*weather.columns), bad


def clean_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchase lines with an amount (repeats stay: they can be real purchases)."""
    return split_valid(orders, F.col("amount").isNotNull())
