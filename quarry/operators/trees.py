"""A decision tree over the terms of texts, grown level by level with grouped counts.

A question is "does this term occur at least this many times?".  Each level needs one aggregation:
the rows and positive rows of every node for every question that some of its rows answer with yes.
Only terms that a text contains are counted, so the work follows the length of the texts and not
the size of the vocabulary, and every term of the vocabulary is a candidate at every node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class TermTree:
    """Nodes are numbered from 1; node n has the children 2n (no) and 2n + 1 (yes)."""

    levels: list[DataFrame] = field(default_factory=list)
    scores: dict[int, float] = field(default_factory=dict)

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``answers`` plus the ``node`` that each of them reaches."""
        rows = rows.withColumn("node", F.lit(1))
        for questions in self.levels:
            yes = F.array_contains("answers", F.col("question")).cast("int")
            rows = (rows.join(F.broadcast(questions), "node", "left")  # one row per node of a level
                    .withColumn("node", F.when(F.col("question").isNull(), F.col("node")).otherwise(2 * F.col("node") + yes))
                    .drop("question"))
        return rows

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``answers`` plus ``score``, the weighted share of positive training rows."""
        scores = rows.sparkSession.createDataFrame(list(self.scores.items()), "node int, score double")
        return self.place(rows).join(F.broadcast(scores), "node").drop("node", "answers")  # at most 2 ** (depth + 1) rows


def with_answers(rows: DataFrame) -> DataFrame:
    """``rows`` with ``terms`` plus ``answers``: a 64-bit hash of every question answered with yes."""
    rows = rows.withColumn("_sorted", F.array_sort("terms"))
    times = lambda term, i: i - F.array_position("_sorted", term).cast("int") + 2
    return rows.withColumn("answers", F.transform("_sorted", lambda term, i: F.xxhash64(term, times(term, i)))).drop("_sorted")


def _purity(rows: Column, positive: Column, weight: float) -> Column:
    """Sum of squared class weights over the total weight: the greater, the purer (Gini)."""
    one, other = positive * F.lit(weight), (rows - positive).cast("double")
    return F.when(rows > 0, (one * one + other * other) / (one + other)).otherwise(0.0)


def grow(train: DataFrame, label: str, depth: int = 8) -> TermTree:
    """A tree for the 0/1 column ``label`` over ``answers``; both classes weigh the same in total.

    Each node asks the question that leaves its two sides purest, on a tie that of the smallest
    hash, until a node is pure, no question improves it or ``depth`` is reached.  Counts are whole
    numbers, so the same rows give the same tree however they are dealt out.
    """
    spark, tree = train.sparkSession, TermTree()
    data = train.select("answers", F.col(label).cast("long").alias("positive")).persist()
    counts = {1: data.agg(F.count(F.lit(1)), F.sum("positive")).first()}
    total, positive = counts[1]
    weight = (total - positive) / positive if 0 < positive < total else 1.0
    for level in range(depth + 1):
        tree.scores |= {node: p * weight / (p * weight + n - p) for node, (n, p) in counts.items()}
        mixed = [(node, n, p) for node, (n, p) in counts.items() if 0 < p < n]
        if level == depth or not mixed:
            break
        nodes = F.broadcast(spark.createDataFrame(mixed, "node int, n long, p long"))  # at most 2 ** level rows
        sides = (tree.place(data).join(nodes.select("node"), "node").select("node", "positive", F.explode("answers").alias("question"))
                 .groupBy("node", "question").agg(F.count(F.lit(1)).alias("yes"), F.sum("positive").alias("yes_p"))
                 .join(nodes, "node").filter("yes < n"))
        n, p, yes, yes_p = (F.col(c) for c in ("n", "p", "yes", "yes_p"))
        gain = _purity(yes, yes_p, weight) + _purity(n - yes, p - yes_p, weight) - _purity(n, p, weight)
        best = (sides.withColumn("gain", gain).filter("gain > 1e-9 * n")
                .groupBy("node").agg(F.max(F.struct("gain", (-F.col("question")).alias("order"), "question", "yes", "yes_p", "n", "p")).alias("b"))
                .select("node", "b.*").collect())
        if not best:
            break
        tree.levels.append(spark.createDataFrame([(b.node, b.question) for b in best], "node int, question long"))
        counts = {2 * b.node + 1: (b.yes, b.yes_p) for b in best} | {2 * b.node: (b.n - b.yes, b.p - b.yes_p) for b in best}
    data.unpersist()
    return tree
