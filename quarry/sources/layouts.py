"""Tables stored so that a lookup by either of two keys reads a small part of the files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import finished, fresh_path, latest_table, record_finished, write_table


def _slice_of(value: str, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``."""
    return F.size(F.filter(cuts, lambda cut: cut < F.col(value)))


def write_grid(rows: DataFrame, path: str, keys: list[str], files: int = 64) -> DataFrame:
    """Store ``rows`` as a new run of the table at ``path``, in about ``files`` files cut along both ``keys``.

    The rows are cut into slices of equal size by the first key, and each slice by the second, so a
    value of either key lies in about the square root of all files.  Rows that share a value of the
    first key stay in one slice, but are cut by the second.  Returns and stores one row per file:
    ``file``, ``n_rows`` and the least and greatest value of each key.
    """
    spark, (first, second) = rows.sparkSession, keys
    side = max(1, round(math.sqrt(files)))
    shares = [i / side for i in range(1, side)] or [1.0]
    # Two small tables: one row of cuts, then one per slice.
    outer = rows.agg(F.percentile_approx(first, shares, 10_000).alias("_cuts"))
    sliced = rows.join(F.broadcast(outer)).withColumn("_slice", _slice_of(first, F.col("_cuts"))).drop("_cuts")
    inner = sliced.groupBy("_slice").agg(F.percentile_approx(second, shares, 10_000).alias("_cuts"))
    cells = sliced.join(F.broadcast(inner), "_slice").withColumn("_cell", F.col("_slice") * side + _slice_of(second, F.col("_cuts")))
    target = fresh_path(path)
    (cells.drop("_slice", "_cuts").repartition(files, "_cell").write.mode("errorifexists").partitionBy("_cell").parquet(target))
    record_finished(spark, path, [(target,)], "run string")
    name = F.regexp_extract("_metadata.file_path", "_cell=[^/]*/[^/]*$", 0)
    ranges = [f(key).alias(f"{label}_{key}") for key in keys for label, f in (("min", F.min), ("max", F.max))]
    index = (spark.read.schema(rows.schema).parquet(target).groupBy(name.alias("file")).agg(F.count(F.lit(1)).alias("n_rows"), *ranges)
             .withColumn("run", F.lit(target)))
    return write_table(index, f"{path}_index").drop("run")


def look_up(spark: SparkSession, path: str, **values: int) -> DataFrame:
    """Rows of the newest run at ``path`` whose keys have the given ``values``, from the files that can hold them."""
    index = latest_table(spark, f"{path}_index")
    inside = index
    for key, value in values.items():
        inside = inside.filter(F.lit(value).between(F.col(f"min_{key}"), F.col(f"max_{key}")))
    names = [f"{row.run}/{row.file}" for row in inside.select("run", "file").collect()]  # at most all files of one run
    target = finished(spark, path).agg(F.max("run")).first()[0]
    rows = spark.read.parquet(*names) if names else spark.read.parquet(target).drop("_cell").filter("false")
    for key, value in values.items():
        rows = rows.filter(F.col(key) == value)
    return rows
