"""Repeatable splits: global numbering, per-user hold-out, k folds, hashed draws.

Positions are computed without a single-task window over the whole input: rows are
range-partitioned and sorted on the ordering key (a very active user is spread over
several ranges), each range numbers its rows locally, and a prefix sum over the
per-range counts (one number per range) gives every range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_root

_UNIT = float(2 ** 53)


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) determined by ``seed`` and the columns alone.

    Unlike ``rand``, it does not depend on partitioning or row order, so the same input
    and seed always give the same draw.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def global_positions(df: DataFrame, order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``, the 1-based position of each row in ``order``.

    Rows equal in every ordering column take consecutive positions in arbitrary order.
    The range-partitioned, sorted rows are checkpointed first so the counts and the
    numbering see the same partitioning even if a task is re-run.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranged = ranged.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, c in counts:
        offsets.append((pid, total))
        total += c
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    # One row per range partition, so the broadcast size is bounded by ``n``.
    return (ranged.join(F.broadcast(offset_df), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def holdout_per_user(ratings: DataFrame, order: list[str], start: int, stop: int,
                     max_test: int = 0, user: str = "user_id") -> DataFrame:
    """Rows plus ``position`` (1-based within the user, in ``order``) and ``split``.

    Positions ``start..stop`` are ``test``; the rest ``train``.  With ``max_test > 0``
    only the first ``max_test`` test rows in (user, position) order stay ``test``.
    """
    numbered = global_positions(ratings, [user] + order, "_g")
    first = numbered.groupBy(user).agg(F.min("_g").alias("_first"))
    pos = numbered.join(first, user).withColumn("position", (F.col("_g") - F.col("_first") + 1).cast("int"))
    in_range = (F.col("position") >= start) & (F.col("position") <= stop)
    out = pos.withColumn("split", F.when(in_range, F.lit("test")).otherwise(F.lit("train")))
    if max_test > 0:
        tests = global_positions(out.filter(F.col("split") == "test").select("_g"), ["_g"], "_t")
        out = (out.join(tests, "_g", "left")
               .withColumn("split", F.when(F.col("_t") <= max_test, "test").otherwise("train"))
               .drop("_t"))
    return out.drop("_g", "_first")


def kfold(df: DataFrame, order: list[str], k: int) -> DataFrame:
    """Rows plus ``fold`` in 1..k: ``floor((position - 1) * k / N) + 1`` in ``order``,
    so folds are contiguous blocks whose sizes differ by at most one."""
    numbered = global_positions(df, order, "_g")
    total = numbered.count()
    fold = (F.floor((F.col("_g") - 1) * k / F.lit(max(total, 1))) + 1).cast("int")
    return numbered.withColumn("fold", fold).drop("_g")


def hashed_sides(df: DataFrame, key: str, weights: tuple[float, ...], seed: int) -> DataFrame:
    """``df`` plus ``side`` (0, 1, ...) drawn from ``weights`` by a hash of ``key``."""
    total = float(sum(weights))
    u = uniform_hash(seed, F.col(key))
    side = F.lit(len(weights) - 1)
    bound = 0.0
    cases = []
    for i, w in enumerate(weights[:-1]):
        bound += w / total
        cases.append((bound, i))
    expr = None
    for bound, i in cases:
        expr = F.when(u < bound, F.lit(i)) if expr is None else expr.when(u < bound, F.lit(i))
    side = side if expr is None else expr.otherwise(side)
    return df.withColumn("side", side.cast("int"))


def numbered_copies(df: DataFrame, name: str = "_occ") -> DataFrame:
    """``df`` plus ``name``, which numbers equal rows from 1, however the rows are stored."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias(name))


def random_folds(df: DataFrame, k: int, seed: int) -> DataFrame:
    """``df`` plus ``fold`` in 1..k, drawn for each row by a hash; equal rows draw anew."""
    drawn = uniform_hash(seed, F.struct(*df.columns), F.col("_occ"))
    return numbered_copies(df).select(*df.columns, (F.floor(drawn * k) + 1).cast("int").alias("fold"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably, for any
    DataFrame (not only files).

    Identical rows are told apart by their occurrence number: rows are counted per
    distinct value and each occurrence draws its own hash, so the draw does not depend on
    how the rows are stored.
    """
    u = uniform_hash(seed, F.struct(*df.columns), F.col("_occ"))
    return numbered_copies(df).filter(u < fraction).select(*df.columns)


def weighted_sample(df: DataFrame, columns: list[str], weight: str, size: int, seed: int) -> DataFrame:
    """``columns`` and ``draw`` (1 to ``size``) of rows drawn without replacement by ``weight`` (positive).

    Every row runs for an exponential time with its weight as rate, and the ``size`` first to finish
    are drawn in that order; each task keeps only its own first ``size``.  Equal rows are counted
    before they run, and the finishing times of ``m`` equal rows follow from gaps with the rates
    ``m``, ``m - 1``, ... times the weight, so their number never loads one task.
    """
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
    places = F.sequence(F.lit(1), F.least(F.col("_m"), F.lit(size)).cast("int"))

    def gap(place: Column) -> Column:
        drawn = (F.pmod(F.xxhash64(F.lit(seed), place, *columns), F.lit(2 ** 53)).cast("double") + 0.5) / F.lit(_UNIT)
        return -F.log(drawn) / (F.col(weight).cast("double") * (F.col("_m") - place + 1))

    gaps = counted.withColumn("_gaps", F.transform(places, gap))
    times = F.transform("_gaps", lambda _, i: F.aggregate(F.slice("_gaps", 1, i + 1), F.lit(0.0), lambda total, g: total + g))
    first = gaps.select(*columns, F.explode(times).alias("_time")).orderBy("_time", *columns).limit(size)
    return first.withColumn("draw", F.row_number().over(Window.orderBy("_time", *columns))).drop("_time")
