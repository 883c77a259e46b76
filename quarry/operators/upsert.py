"""A keyed table of current values maintained by merging batches.

The table is split into buckets by a hash of the user.  Merging a batch rewrites only the
buckets that it touches, as a new version in a new folder ``v=<n>/attempt=<tag>``; a log names
the complete versions of every bucket, so a merge that broke off leaves the table as it was.
The merge rule keeps, per (user, movie), the row with the greatest (rated_at, rating): a max
over a total order is associative, commutative and idempotent, so batch split, batch order
and reruns do not change the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import attempt_tag, finished, record_finished

KEY = ["user_id", "movie_id"]
COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
BUCKETS = 64


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per key, the row with the greatest (rated_at, rating) over ``current`` and ``batch``."""
    rows = batch.select(*COLUMNS) if current is None else current.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    best = rows.groupBy(*KEY).agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    return best.select(*KEY, F.col("_best.rating").alias("rating"), F.col("_best.rated_at").alias("rated_at"))


def read_current(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame | None:
    """The table at ``path``, or just the buckets ``only``; None before the first merge."""
    log = finished(spark, path)
    if log is None:
        return None
    newest = log.groupBy("bucket").agg(F.max_by("attempt", "v").alias("attempt"), F.max("v").alias("v"))
    if only is not None:
        newest = newest.filter(F.col("bucket").isin(only))
    # One row per bucket, so the number of buckets bounds the broadcast.
    return spark.read.parquet(path).join(F.broadcast(newest), ["v", "attempt", "bucket"]).select(*COLUMNS)


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Merge ``batch`` into the table at ``path`` and return the buckets rewritten.

    A table must always be merged with the same number of buckets.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    touched = sorted(r[0] for r in batch.select(bucket.alias("b")).distinct().collect())
    if not touched:
        return []
    log = finished(spark, path)
    version = 1 if log is None else log.agg(F.max("v")).first()[0] + 1
    tag = attempt_tag()
    merged = merge_latest(read_current(spark, path, touched), batch).withColumn("bucket", bucket)
    (merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket")
     .parquet(f"{path}/v={version}/attempt={tag}"))
    record_finished(spark, path, [(version, tag, b) for b in touched], "v int, attempt string, bucket int")
    return touched
