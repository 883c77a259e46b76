"""Small helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import usable_rating
from quarry.session import table_path
from quarry.sources import read_table, write_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def usable_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``movie_ratings`` with whole stars 1..5 (repeats and re-ratings stay)."""
    return table(spark, tables_dir, "movie_ratings").filter(usable_rating(F.col("rating")))


def publish(spark: SparkSession, tables_dir: str, name: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the output table ``name`` for ``tables_dir`` and return it read back."""
    return write_table(df, table_path(spark, tables_dir, name), partition_by)


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(movie_id, title)`` of the catalog as stored (movie ids are unique)."""
    return table(spark, tables_dir, "movies").select("movie_id", "title")
