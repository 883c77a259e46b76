"""Importing ratings and titles from text dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import usable_rating
from quarry.sources import write_table

FIELDS = ["user_id", "movie_id", "rating", "rated_at"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def _parsed(lines: DataFrame, separator: str) -> DataFrame:
    """``lines`` with their four numbers and whether they are usable ratings."""
    parts = F.split("line", separator, -1)

    def number(i: int) -> Column:
        return F.when(F.get(parts, F.lit(i)).rlike(r"^[+-]?\d+\z"), F.get(parts, F.lit(i))).try_cast("long")

    read = lines.select("line", "file", F.size(parts).alias("_size"), *(number(i).alias(name) for i, name in enumerate(FIELDS)))
    whole = F.col("_size") == len(FIELDS)
    for name in FIELDS:
        whole &= F.col(name).isNotNull()
    return read.withColumn("accepted", F.coalesce(whole & usable_rating(F.col("rating")), F.lit(False))).drop("_size")


def import_rating_dumps(spark: SparkSession, tabbed: str, coloned: str, titles: str, target: str) -> DataFrame:
    """Read rating lines from the folders ``tabbed`` (separated by tabs) and ``coloned`` (by ``::``),
    and titles from lines ``id|title``; store and return the accepted ratings with their titles.

    A rating line needs exactly four whole numbers and 1 to 5 stars.  Every other line is stored under
    ``<target>/rejected`` with its text and file, to be repaired and read again.
    """
    lines = _parsed(_lines(spark, tabbed), "\t").unionByName(_parsed(_lines(spark, coloned), "::"))
    write_table(lines.filter(~F.col("accepted")).select("line", "file"), f"{target}/rejected")
    cut = F.instr("line", "|")
    names = (_lines(spark, titles).filter(cut > 0)
             .select(F.expr("try_cast(substring(line, 1, instr(line, '|') - 1) as long)").alias("movie_id"),
                     F.expr("substring(line, instr(line, '|') + 1)").alias("title"))
             .groupBy("movie_id").agg(F.min("title").alias("title")))
    ratings = lines.filter("accepted").select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"), "rated_at")
    return write_table(ratings.join(names, "movie_id", "left").select(*FIELDS, "title"), f"{target}/ratings")
