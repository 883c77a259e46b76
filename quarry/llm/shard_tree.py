"""Dealing documents into shards down a weighted hash tree of regions, racks and shards.

At each level every child draws an exponential number for a key from a hash of both, divided
by the summed weight of the shards below it; the key descends to the child with the least draw.
A changed weight thus moves keys only into, out of or within the region and rack that hold it;
all other keys keep their shards.  An added shard opens a region of its own, so keys move only
into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_root

OVERHEAD_BYTES = 16


#: Weights of the shards, by region and rack.
Tree = list[list[list[float]]]


def tree_of(weights: list[float], per_rack: int = 5, racks: int = 4) -> Tree:
    """Shards in order, ``per_rack`` in a rack and ``racks`` racks in a region."""
    filled = [weights[i:i + per_rack] for i in range(0, len(weights), per_rack)]
    return [filled[i:i + racks] for i in range(0, len(filled), racks)]


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``rows`` with the shard of ``key`` as column ``name``; a null key is a key like any other.

    Shards are numbered through the tree from 0; their weights are positive.
    """
    def least(weights: Column, *path: Column) -> Column:
        """The child with the least draw, from 0, below the node that ``path`` leads to."""
        def draw(weight: Column, child: Column) -> Column:
            drawn = F.pmod(F.xxhash64(F.lit(len(path)), *path, child, key), F.lit(1 << 52)).cast("double")
            return F.struct((-F.log((drawn + 0.5) / float(1 << 52)) / weight).alias("draw"), child.alias("child"))

        return F.array_min(F.transform(weights, draw)).child

    region, rack = F.col("_region"), F.col("_rack")
    shards = [[[float(w) for w in rack] for rack in racks] for racks in tree]
    sizes = [len(rack) for racks in shards for rack in racks]
    before = iter([sum(sizes[:i]) for i in range(len(sizes))])
    first = [[next(before) for _ in racks] for racks in shards]
    return (rows.withColumn("_region", least(F.lit([sum(map(sum, racks)) for racks in shards])))
            .withColumn("_rack", least(F.get(F.lit([[sum(rack) for rack in racks] for racks in shards]), region), region))
            .withColumn(name, F.get(F.get(F.lit(first), region), rack)
                        + least(F.get(F.get(F.lit(shards), region), rack), region, rack))
            .drop("_region", "_rack"))


def deal_into_shards(docs: DataFrame, shards: int = 40, weights: list[float] | None = None,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, law, shard, slot, grown_shard)`` for every row.

    ``size`` is the text's bytes in UTF-8 plus 16 and ``slot`` numbers the rows of a shard
    from 0 without gaps.  ``grown_shard`` is the shard after one more, of weight 1, is added.
    Rows with the same key share a shard.  A null text counts as empty; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    weights = weights or [1.0] * shards
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    placed = docs.select(
        F.col(key), (F.octet_length(body) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    tree = tree_of(weights)
    placed = place(place(placed, key, tree, "shard"), key, [*tree, [[1.0]]], "grown_shard")
    # The stored rows keep their partitions, so counting and numbering agree after a retry.
    placed = (placed.checkpoint().withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    parts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    return (placed.withColumn("_inside", inside).join(offsets, ["shard", "_part"])
            .select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("_offset") + F.col("_inside") - 1).cast("long").alias("slot"), "grown_shard"))
