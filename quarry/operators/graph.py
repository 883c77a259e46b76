"""Graph algorithms as DataFrame jobs over an edge table ``(src, dst)``.

Iterative algorithms run a short driver loop whose body is a join and an aggregate;
only scalars (frontier size, number of changed labels, dangling mass) come back to the
driver.  The state carried between rounds is cut from its lineage with a reliable
``checkpoint()`` into the session's checkpoint folder, so plans stay small and a lost
executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import reach
from quarry.session import shared_root

# Edges whose sources' ranks one task hands on.
EDGES_PER_TASK = 4_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def total_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: in-degree plus out-degree, repeats kept, a self-loop twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``(degree, n)``: number of vertices with each total degree."""
    return total_degrees(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("n"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges, stored for the loop.  They are not dealt out by source: each
    round's join does that itself, so adaptive execution can split the edges of a hub."""
    return _checkpoint(edges.select("src", "dst").distinct())


def _dealt(edges: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """``edges`` kept in partitions by ``key``, so that rounds which join one row per vertex to them move only
    those rows.  The edges are distinct, so a vertex has at most one per other vertex."""
    parts = parts or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(parts, key).persist()


def bfs(edges: DataFrame, sources: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Fewest directed hops from every source to every vertex it reaches.

    ``sources`` has one column ``source``.  Returns ``(source, id, distance)`` including
    each source at distance 0.  Frontier expansion is a join of the frontier with the
    edges on ``src``, an anti join with what is already visited, and a count that
    stops the loop when the frontier is empty or ``max_depth`` is reached.
    """
    e = _distinct_edges(edges)
    frontier = _checkpoint(sources.select("source", F.col("source").alias("id")).distinct())
    visited = frontier.withColumn("distance", F.lit(0))
    depth = 0
    while max_depth is None or depth < max_depth:
        step = (frontier.join(e, frontier.id == e.src)
                .select("source", F.col("dst").alias("id")).distinct()
                .join(visited.select("source", "id"), ["source", "id"], "left_anti"))
        step = _checkpoint(step)
        if step.isEmpty():
            break
        depth += 1
        # Every level is stored once; the visited vertices are the union of the levels.
        visited = visited.unionByName(step.withColumn("distance", F.lit(depth)))
        frontier = step
    return visited


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row ``(distance, hits)`` from ``source`` to ``target`` along directed edges.

    ``hits`` counts the edges, repeats included, from vertices at ``distance - 1`` into
    the target.  The search stops at the first level that touches the target.
    """
    spark = edges.sparkSession
    schema = "distance int, hits bigint"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    into_target = _checkpoint(edges.filter(F.col("dst") == target).select("src"))
    e = _distinct_edges(edges)
    frontier = _checkpoint(spark.createDataFrame([(source,)], "id long"))
    visited = frontier
    for depth in range(1, max_depth + 1):
        hits = frontier.join(into_target, frontier.id == into_target.src).count()
        if hits:
            return spark.createDataFrame([(depth, hits)], schema)
        step = (frontier.join(e, frontier.id == e.src).select(F.col("dst").alias("id")).distinct()
                .join(visited, "id", "left_anti"))
        step = _checkpoint(step)
        if step.isEmpty():
            break
        visited = visited.unionByName(step)
        frontier = step
    return spark.createDataFrame([(None, 0)], schema)


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u < v``; self-loops dropped."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .distinct())


def pairs_within(edges: DataFrame, lg_k: int = 13) -> list[int]:
    """Estimated ordered pairs of different vertices at most 1, 2, ... directed hops apart.

    Every vertex holds a HyperLogLog sketch of the vertices it reaches; each round merges into it
    the sketches of its direct successors that grew in the round before (see
    :mod:`quarry.operators.reach`), so memory per vertex is fixed (``2 ** lg_k`` bytes at most) where
    a search from every vertex would store all pairs.
    Small sets are counted almost exactly, large ones with a standard error of
    ``1.04 / sqrt(2 ** lg_k)``, 1.1 percent by default.  The list ends with the last round in which
    a sketch grew; a graph without edges between different vertices gives an empty one.
    """
    steps = _distinct_edges(edges.filter("src <> dst"))
    if steps.isEmpty():
        return []
    state, found = _checkpoint(reach.start(steps, lg_k)), []
    blocks = state.agg(F.max("block")).first()[0] + 1
    while True:
        state = _checkpoint(reach.further(state, lg_k, blocks))
        pairs, grew = reach.reached(state, lg_k)
        if not grew:
            return found
        found.append(pairs)


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, component)``: smallest vertex id of each vertex's undirected component.

    Alternating star steps on the edge list.  The large star links every greater neighbour
    of a vertex to the smallest vertex around it; the small star does so for the smaller
    neighbours.  Both keep components and the number of edges at most, and after a few
    rounds each component is one star around its smallest vertex.  Neighbours are reduced
    by a partial minimum and re-attached by a join that adaptive execution can split, so
    a vertex that touches half of all edges needs no task of its own.
    """
    ids = vertices.select("id").distinct()
    links = _checkpoint(undirected_simple(edges))
    seen = None
    while True:
        both = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                            .alias("e")).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("m").alias("u"), "v").distinct())
        # From here every edge points from its greater end v to its smaller end u.
        nearest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(nearest, "v").select(
            F.col("m").alias("u"), F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("v"))
        links = _checkpoint(small.distinct())
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    return (ids.join(links.select(F.col("v").alias("id"), F.col("u").alias("component")), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 500) -> DataFrame:
    """``(id, rank)``: stationary PageRank with dangling mass spread uniformly.

    ``rank(v) = (1 - d) / V + d * (sum over u -> v of rank(u) / outdeg(u) + dangling / V)``
    over distinct directed edges without self-loops.  Power iteration until the largest
    relative change of any rank is below ``tolerance``; an error if ``max_iterations`` rounds
    do not reach it.
    """
    # The edges stay where the first round puts them.  A round moves one row per vertex to its edges, and
    # what a partition adds to a vertex is summed before it is sent on, so few large partitions send least.
    e = _distinct_edges(edges.filter("src <> dst"))
    e = _dealt(e, "src", max(edges.sparkSession.sparkContext.defaultParallelism, e.count() // EDGES_PER_TASK))
    ids = vertices.select("id").distinct()
    v_count = ids.count()
    if not v_count:
        e.unpersist()
        return ids.withColumn("rank", F.lit(0.0))
    out_deg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    # Vertices without out-edges have no ``deg``.
    ranks = _checkpoint(ids.join(out_deg, "id", "left").withColumn("rank", F.lit(1.0 / v_count)))
    dangling_mass = ranks.filter("deg IS NULL").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        # Joins by broadcast would send the ranks to every executor and leave them with the driver.
        shares = ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share")).hint("shuffle_hash")
        contrib = e.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("c")).hint("shuffle_hash")
        base = (1.0 - damping) / v_count + damping * dangling_mass / v_count
        new = (ranks.withColumnRenamed("rank", "old").join(contrib, "id", "left")
               .select("id", "deg", "old", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        # Each round reads the previous ranks twice, so the plan would double every
        # round; a reliable checkpoint per round keeps it one round deep.
        new = _checkpoint(new)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                        F.sum(F.when(F.col("deg").isNull(), F.col("rank"))).alias("mass")).first()
        ranks = new.drop("old")
        dangling_mass = stats["mass"] or 0.0
        if stats["delta"] is None or stats["delta"] < tolerance:
            e.unpersist()
            return ranks.select("id", "rank")
    e.unpersist()
    raise RuntimeError(f"ranks still change by {stats['delta']:.1e} after {max_iterations} rounds")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, n)``: triangles through each vertex of the simple undirected graph.

    Compact-forward counting: every edge is oriented from the endpoint with the lower
    (degree, id) to the higher, which bounds every vertex's out-list by about
    ``sqrt(2 * edges)``.  A triangle is then found exactly once, on its lowest edge,
    as a common element of the two endpoints' out-lists; no wedges (pairs of
    neighbours) are generated.  Vertices with edges but no triangle get 0.
    """
    simple = undirected_simple(edges)
    deg = (simple.select(F.explode(F.array("u", "v")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    du = deg.select(F.col("id").alias("u"), F.col("deg").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("deg").alias("dv"))
    ranked = simple.join(du, "u").join(dv, "v")
    forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = ranked.select(F.when(forward, F.col("u")).otherwise(F.col("v")).alias("a"),
                             F.when(forward, F.col("v")).otherwise(F.col("u")).alias("b"))
    out = oriented.groupBy("a").agg(F.collect_list("b").alias("out"))
    tri = (oriented
           .join(out.select(F.col("a"), F.col("out").alias("out_a")), "a")
           .join(out.select(F.col("a").alias("b"), F.col("out").alias("out_b")), "b", "left")
           .select("a", "b", F.array_intersect("out_a", F.coalesce("out_b", F.array().cast("array<long>")))
                   .alias("w"))
           .filter(F.size("w") > 0))
    credits = (tri.select(F.col("a").alias("id"), F.size("w").cast("long").alias("n"))
               .unionByName(tri.select(F.col("b").alias("id"), F.size("w").cast("long").alias("n")))
               .unionByName(tri.select(F.explode("w").alias("id"), F.lit(1).cast("long").alias("n"))))
    per_vertex = credits.groupBy("id").agg(F.sum("n").alias("n"))
    result = (deg.select("id").join(per_vertex, "id", "left")
              .select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    return result


def core_numbers(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, core)``: the greatest k whose k-core holds each vertex of the simple graph.

    Every vertex starts with its degree as an upper bound.  In each round it takes the
    greatest k for which k of its neighbours have a bound of k or more.  Bounds only fall, and
    those that no longer change are the core numbers.  Neighbours' bounds are counted by
    value before they are ranked, so a hub has one row per distinct bound, not per edge.
    """
    simple = undirected_simple(edges)
    both = _dealt(_checkpoint(simple.select(F.col("u").alias("a"), F.col("v").alias("b"))
                              .unionByName(simple.select(F.col("v").alias("a"), F.col("u").alias("b")))), "b")
    bounds = _checkpoint(both.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("core")))
    while True:
        # Broadcasts of every round would pile up in the driver, so both joins are dealt by vertex.
        old = bounds.select(F.col("id").alias("a"), F.col("core").alias("old")).hint("shuffle_hash")
        around = (both.join(bounds.select(F.col("id").alias("b"), "core").hint("shuffle_hash"), "b")
                  .groupBy("a", "core").agg(F.count(F.lit(1)).alias("n")).join(old, "a")
                  .withColumn("core", F.least("core", "old")))
        # Neighbours with this bound or a greater one.
        above = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("core")))
        new = _checkpoint(around.withColumn("k", F.least("core", above)).groupBy(F.col("a").alias("id"), "old")
                          .agg(F.max("k").alias("core")))
        bounds = new.select("id", "core")
        if new.filter(F.col("core") != F.col("old")).isEmpty():
            break
    both.unpersist()
    return (vertices.select("id").distinct().join(bounds, "id", "left")
            .select("id", F.coalesce("core", F.lit(0)).cast("long").alias("core")))
