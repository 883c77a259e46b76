"""Jobs over the co-appearance graph: raw adjacency lines and vertex-name lines.

Edges are one per neighbour token, directed from a line's first token; repeats and
self-loops are kept unless a job says otherwise.  Names come from the parsed names
table (last usable line per id wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import ordinal_label
from quarry.operators import graph
from quarry.operators.relational import top_k
from quarry.plans._common import publish, table
from quarry.sources import graph_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "hero_graph")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_text.edge_list(_lines(spark, tables_dir))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_text.vertex_names(table(spark, tables_dir, "hero_names"))


def _all_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id in any usable adjacency line, as first token or neighbour."""
    adj = graph_text.adjacency_lines(_lines(spark, tables_dir))
    return (adj.select(F.col("hero_id").alias("id"))
            .unionByName(adj.select(F.explode("neighbors").alias("id")))
            .distinct())


def parse_hero_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vertex with the neighbour ids of all its lines; written as the
    adjacency table."""
    adjacency = graph_text.merged_adjacency(_lines(spark, tables_dir))
    return publish(spark, tables_dir, "hero_adjacency", adjacency)


def parse_hero_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hero_id, name)`` from the usable name lines; written as the names table."""
    return publish(spark, tables_dir, "hero_names", _names(spark, tables_dir))


def hero_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed edge per neighbour token; written as the edge table."""
    return publish(spark, tables_dir, "hero_edges", _edges(spark, tables_dir))


def hero_connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour tokens per vertex over all its lines (a lone id counts 0)."""
    adj = graph_text.adjacency_lines(_lines(spark, tables_dir))
    return adj.groupBy("hero_id").agg(F.sum(F.size("neighbors")).cast("long").alias("n"))


def most_popular_heroes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k vertices with the most neighbour entries (ties: larger id), with names and
    ordinal labels ``1-st``, ``2-nd``, ..."""
    best = top_k(hero_connection_counts(spark, tables_dir), [F.desc("n"), F.desc("hero_id")], k)
    named = best.join(_names(spark, tables_dir), "hero_id", "left")
    # The window sees only the k rows kept above.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.desc("hero_id")))
    return (named.withColumn("rank", rank.cast("int"))
            .select("rank", ordinal_label(F.col("rank")).alias("ordinal"), "hero_id", "name", "n")
            .orderBy("rank"))


def hero_top_degrees(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Named vertices with the largest in-plus-out degree (ties: smaller id)."""
    deg = graph.total_degrees(_edges(spark, tables_dir)).withColumnRenamed("id", "hero_id")
    named = deg.join(_names(spark, tables_dir), "hero_id")
    return top_k(named, [F.desc("degree"), F.asc("hero_id")], k).select("hero_id", "name", "degree")


def hero_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of vertices per total degree."""
    return graph.degree_distribution(_edges(spark, tables_dir))


def hero_degrees_of_separation(spark: SparkSession, tables_dir: str, source: int = 1, target: int = 14,
                               max_depth: int = 10) -> DataFrame:
    """Directed hop distance from ``source`` to ``target`` and the edges that reach it."""
    return graph.degrees_of_separation(_edges(spark, tables_dir), source, target, max_depth)


def hero_shortest_hops(spark: SparkSession, tables_dir: str, source: int = 1, max_depth: int = 10,
                       target: int | None = None) -> DataFrame:
    """Directed hop distance from ``source`` to every named vertex (null if unreached)."""
    sources = spark.createDataFrame([(source,)], "source long")
    dist = graph.bfs(_edges(spark, tables_dir), sources, max_depth).select(
        F.col("id").alias("hero_id"), F.col("distance").cast("int").alias("distance"))
    names = _names(spark, tables_dir)
    if target is not None:
        names = names.filter(F.col("hero_id") == target)
    return names.join(dist, "hero_id", "left").select("hero_id", "name", "distance")


def hero_average_path_length(spark: SparkSession, tables_dir: str,
                             sources: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source: vertices reached (other than itself) and their mean hop distance."""
    src = spark.createDataFrame([(s,) for s in sources], "source long")
    dist = graph.bfs(_edges(spark, tables_dir), src)
    reached = (dist.filter(F.col("id") != F.col("source"))
               .groupBy("source").agg(F.count(F.lit(1)).alias("n_reached"),
                                      F.avg("distance").alias("avg_distance")))
    return (src.join(reached, "source", "left")
            .select("source", F.coalesce("n_reached", F.lit(0)).cast("long").alias("n_reached"),
                    "avg_distance"))


def hero_separation_profile(spark: SparkSession, tables_dir: str, lg_k: int = 13) -> DataFrame:
    """Per number of hops: ordered pairs of vertices at most so far apart, and their mean distance.

    All vertices are sources; the counts are estimates, see :func:`quarry.operators.graph.pairs_within`.
    The last row describes the whole graph.
    """
    rows, before, total = [], 0, 0
    for hops, pairs in enumerate(graph.pairs_within(_edges(spark, tables_dir), lg_k), 1):
        total += hops * (pairs - before)
        before = pairs
        rows.append((hops, pairs, total / pairs))
    return spark.createDataFrame(rows, "hops int, n_pairs long, avg_distance double")


def hero_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest vertex id of each vertex's component, edge direction ignored."""
    comp = graph.connected_components(_edges(spark, tables_dir), _all_vertices(spark, tables_dir))
    return comp.select(F.col("id").alias("hero_id"), "component")


def hero_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every vertex over distinct directed edges without self-loops."""
    ranks = graph.pagerank(_edges(spark, tables_dir), _all_vertices(spark, tables_dir), damping)
    return ranks.select(F.col("id").alias("hero_id"), "rank")


def hero_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph."""
    return graph.triangle_counts(_edges(spark, tables_dir)).select(F.col("id").alias("hero_id"), "n")


def hero_edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge (repeats kept) with the names of both ends, null when unnamed."""
    names = _names(spark, tables_dir)
    return (_edges(spark, tables_dir)
            .join(names.select(F.col("hero_id").alias("src"), F.col("name").alias("src_name")), "src", "left")
            .join(names.select(F.col("hero_id").alias("dst"), F.col("name").alias("dst_name")), "dst", "left")
            .select("src", "dst", "src_name", "dst_name"))


def hero_neighbor_array_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, distinct count, largest id and self-reference of each vertex's neighbours."""
    tokens = graph_text.adjacency_lines(_lines(spark, tables_dir)).select("hero_id", F.explode_outer("neighbors").alias("n"))
    return tokens.groupBy("hero_id").agg(
        F.count("n").alias("n_neighbors"), F.count_distinct("n").alias("n_distinct"), F.max("n").alias("max_neighbor"),
        F.coalesce(F.bool_or(F.col("n") == F.col("hero_id")), F.lit(False)).alias("has_self"))


def hero_k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest k for which each vertex belongs to a set whose members all have k
    neighbours inside the set; a vertex without edges has 0."""
    cores = graph.core_numbers(_edges(spark, tables_dir), _all_vertices(spark, tables_dir))
    return cores.select(F.col("id").alias("hero_id"), "core")


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
_ADJ_SQL = r"""
adj AS (
  SELECT line_no, toks[1] AS hero_id, toks[2:] AS neighbors FROM (
    SELECT line_no, CAST(regexp_split_to_array(t, '\s+') AS BIGINT[]) AS toks FROM (
      SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM hero_graph)
    WHERE regexp_full_match(t, '-?\d+(\s+-?\d+)*'))),
edges AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM adj)"""

_NAMES_SQL = r"""
nm AS (
  SELECT CAST(regexp_extract(t, '^(-?\d+)\s', 1) AS BIGINT) AS hero_id,
         regexp_extract(t, '^-?\d+\s[^"]*"(.*)"[^"]*$', 1) AS name, line_no
  FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM hero_names)
  WHERE regexp_full_match(t, '-?\d+\s[^"]*".*"[^"]*')),
names AS (SELECT hero_id, arg_max(name, line_no) AS name FROM nm GROUP BY hero_id)"""

PARSE_HERO_GRAPH_SQL = f"""
WITH {_ADJ_SQL}
SELECT hero_id, list_sort(flatten(list(neighbors))) AS neighbors FROM adj GROUP BY hero_id"""

HERO_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_ADJ_SQL},
vs AS (SELECT hero_id AS v FROM adj UNION SELECT dst FROM edges),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(v, r) AS (SELECT v, v FROM vs UNION SELECT reach.v, und.b FROM reach JOIN und ON und.a = reach.r)
SELECT v AS hero_id, min(r) AS component FROM reach GROUP BY v"""

PARSE_HERO_NAMES_SQL = f"WITH {_NAMES_SQL} SELECT hero_id, name FROM names"

HERO_EDGE_LIST_SQL = f"WITH {_ADJ_SQL} SELECT src, dst FROM edges"

HERO_CONNECTION_COUNTS_SQL = f"WITH {_ADJ_SQL} SELECT hero_id, sum(len(neighbors)) AS n FROM adj GROUP BY 1"

MOST_POPULAR_HEROES_SQL = f"""
WITH {_ADJ_SQL}, {_NAMES_SQL},
c AS (SELECT hero_id, sum(len(neighbors)) AS n FROM adj GROUP BY 1 ORDER BY n DESC, hero_id DESC LIMIT 10),
r AS (SELECT row_number() OVER (ORDER BY n DESC, hero_id DESC) AS rank, hero_id, n FROM c)
SELECT CAST(rank AS INTEGER) AS rank,
       CASE rank WHEN 1 THEN '1-st' WHEN 2 THEN '2-nd' WHEN 3 THEN '3-rd' ELSE rank || '-th' END AS ordinal,
       r.hero_id, names.name, r.n
FROM r LEFT JOIN names USING (hero_id) ORDER BY rank"""

_DEGREES = "deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)"

HERO_TOP_DEGREES_SQL = f"""
WITH {_ADJ_SQL}, {_NAMES_SQL}, {_DEGREES}
SELECT deg.id AS hero_id, names.name, deg.degree FROM deg JOIN names ON names.hero_id = deg.id
ORDER BY deg.degree DESC, deg.id LIMIT 10"""

HERO_DEGREE_DISTRIBUTION_SQL = f"WITH {_ADJ_SQL}, {_DEGREES} SELECT degree, count(*) AS n FROM deg GROUP BY 1"

HERO_EDGE_TRIPLETS_SQL = f"""
WITH {_ADJ_SQL}, {_NAMES_SQL}
SELECT e.src, e.dst, a.name AS src_name, b.name AS dst_name
FROM edges e LEFT JOIN names a ON a.hero_id = e.src LEFT JOIN names b ON b.hero_id = e.dst"""

HERO_NEIGHBOR_ARRAY_STATS_SQL = f"""
WITH {_ADJ_SQL},
m AS (SELECT hero_id, flatten(list(neighbors)) AS nb FROM adj GROUP BY hero_id)
SELECT hero_id, len(nb) AS n_neighbors, len(list_distinct(nb)) AS n_distinct,
       list_max(nb) AS max_neighbor, list_contains(nb, hero_id) AS has_self FROM m"""

_BFS_SQL = """
de AS (SELECT DISTINCT src, dst FROM edges),
bfs(id, d) AS (SELECT CAST({source} AS BIGINT), 0
               UNION SELECT de.dst, bfs.d + 1 FROM bfs JOIN de ON de.src = bfs.id WHERE bfs.d < {depth}),
dist AS (SELECT id, min(d) AS distance FROM bfs GROUP BY id)"""

HERO_SHORTEST_HOPS_SQL = f"""
WITH RECURSIVE {_ADJ_SQL}, {_NAMES_SQL}, {_BFS_SQL.format(source=1, depth=10)}
SELECT names.hero_id, names.name, CAST(dist.distance AS INTEGER) AS distance
FROM names LEFT JOIN dist ON dist.id = names.hero_id"""

HERO_DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_ADJ_SQL}, {_BFS_SQL.format(source=1, depth=9)},
t AS (SELECT min(dist.distance) + 1 AS d FROM dist JOIN edges e ON e.src = dist.id WHERE e.dst = 14)
SELECT CAST(t.d AS INTEGER) AS distance,
       (SELECT count(*) FROM dist JOIN edges e ON e.src = dist.id WHERE e.dst = 14 AND dist.distance = t.d - 1)
         AS hits
FROM t"""

HERO_AVERAGE_PATH_LENGTH_SQL = f"""
WITH RECURSIVE {_ADJ_SQL},
de AS (SELECT DISTINCT src, dst FROM edges),
s(source) AS (VALUES (1), (2), (3)),
bfs(source, id, d) AS (SELECT CAST(source AS BIGINT), CAST(source AS BIGINT), 0 FROM s
                       UNION SELECT bfs.source, de.dst, bfs.d + 1 FROM bfs JOIN de ON de.src = bfs.id
                       WHERE bfs.d < 64),
dist AS (SELECT source, id, min(d) AS distance FROM bfs GROUP BY 1, 2)
SELECT s.source, count(dist.id) AS n_reached, avg(dist.distance) AS avg_distance
FROM s LEFT JOIN dist ON dist.source = s.source AND dist.id <> s.source GROUP BY s.source"""

HERO_TRIANGLE_COUNTS_SQL = f"""
WITH {_ADJ_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT v, count(*) AS n FROM (SELECT p AS v FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
      GROUP BY v),
vs AS (SELECT a AS v FROM u UNION SELECT b FROM u)
SELECT vs.v AS hero_id, coalesce(c.n, 0) AS n FROM vs LEFT JOIN c USING (v)"""
