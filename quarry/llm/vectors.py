"""Near-duplicate vectors by hierarchical navigable small-world graphs, one per shard.

Vectors are dealt into shards of bounded size.  Each shard gets a graph whose upper layers
hold ever fewer of its vectors; a search descends from the smallest layer and widens around
the best vectors found.  Every vector queries every shard.  A shard's beam is widened until
an audit against brute force finds enough of the true links.  Where the vectors found may
have neighbours outside their own group, these are followed further along the graph, and each
link is verified in double precision.  The links found join vectors into components.

Links are then counted inside the components, block by block and in double precision, so both
ends of a link count it whichever end found it.  In a large component, vectors whose angles
to its centre add up to less than the limit are linked without a comparison.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import shared_root

#: Vectors of one shard at most, and of one block of queries; they bound a task's memory.
SHARD_ROWS, QUERY_ROWS = 50_000, 20_000
MIN_SHARDS = 8
#: Vectors that one comparison takes from each side at most, and the bands of angles to a
#: component's centre, each this part of the widest angle of a link.
BLOCK_ROWS, BANDS = 4096, 16
_TOGETHER = 256  # queries that move through a graph in step


class SmallWorld:
    """A layered graph over unit vectors; layer ``l`` holds the first ``n / 16**l`` of them."""

    def __init__(self, vectors: np.ndarray, degree: int = 12, width: int = 32):
        self.vectors, self.degree, self.width = vectors, degree, width
        self.exhaustive = False  # compare queries with all vectors
        sizes = [len(vectors)]
        while sizes[-1] > 16 * degree:
            sizes.append(sizes[-1] // 16)
        self.layers: list[np.ndarray] = []  # smallest first
        for size in reversed(sizes):
            self._build(size)

    def _build(self, size: int) -> None:
        links = np.full((size, 2 * self.degree), -1, np.int32)
        filled = len(self.layers[-1]) if self.layers else 0
        if filled:  # a layer starts from the links of the one above it
            links[:filled] = self.layers[-1]
        self.layers.append(links)
        while filled < size:
            new = np.arange(filled, min(size, max(2 * filled, self.degree + 1), filled + 1024), dtype=np.int32)
            inside = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(inside, -np.inf)
            take = min(self.degree, len(new))
            mates = np.argpartition(-inside, take - 1, axis=1)[:, :take]
            near = new[mates]
            near[np.take_along_axis(inside, mates, 1) == -np.inf] = -1
            if filled:
                known = np.concatenate([self._search(self.vectors[new[i:i + _TOGETHER]], self.width, filled)[0]
                                        for i in range(0, len(new), _TOGETHER)])
                near = np.concatenate([near, known], axis=1)
            links[new, :self.degree] = chosen = self._choose(new, near, self.degree)
            self._link_back(links, np.repeat(new, self.degree), chosen.ravel())
            filled = int(new[-1]) + 1

    def _choose(self, nodes: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """``keep`` neighbours per node, nearest first, preferring those that are nearer to
        the node than to a neighbour already chosen."""
        out = np.full((len(nodes), keep), -1, np.int32)
        for a in range(0, len(nodes), _TOGETHER):
            some = near[a:a + _TOGETHER]
            rows = np.arange(len(some))[:, None]
            to = np.einsum("nd,nkd->nk", self.vectors[nodes[a:a + _TOGETHER]], self.vectors[some])
            to[some < 0] = -np.inf
            order = np.argsort(-to, axis=1)
            some, to = some[rows, order], to[rows, order]
            found = self.vectors[some]
            among = found @ found.transpose(0, 2, 1)
            covered = np.full(some.shape, -np.inf, np.float32)
            rank = np.where(some < 0, np.inf, np.arange(some.shape[1]) + some.shape[1])
            for k in range(some.shape[1]):
                picked = (some[:, k] >= 0) & (covered[:, k] < to[:, k])
                rank[picked, k] = k
                covered = np.where(picked[:, None], np.maximum(covered, among[:, k]), covered)
            best = np.argsort(rank, axis=1, kind="stable")[:, :keep]
            out[a:a + len(some), :best.shape[1]] = some[rows, best]
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray, old: np.ndarray) -> None:
        new, old = new[old >= 0], old[old >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[new], self.vectors[old]), old))
        new, old = new[order], old[order]
        nodes, first, count = np.unique(old, return_index=True, return_counts=True)
        place = np.arange(len(old)) - np.repeat(first, count)
        room = links.shape[1]
        offered = np.full((len(nodes), room), -1, np.int32)
        fits = place < room
        offered[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = new[fits]
        both = np.concatenate([links[nodes], offered], axis=1)
        ordered = np.sort(both, axis=1)
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
        links[nodes] = self._choose(nodes, ordered, room)

    def _search(self, queries: np.ndarray, width: int, upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query and their cosines (node -1: none)."""
        entry = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            entry = self._beam(queries, links, entry, 8)[0]
        return self._beam(queries, self.layers[-1][:upto], entry, width)

    def _beam(self, queries, links, entry, width):
        count, row = len(queries), np.arange(len(queries))[:, None]
        seen = np.full((count, len(links) + 1), -1, np.int16)  # the last column takes absent nodes
        nodes, cosines = np.full((count, width), -1, np.int32), np.full((count, width), -np.inf, np.float32)
        open_, fresh = np.zeros((count, width), bool), entry
        while True:
            column = np.arange(fresh.shape[1], dtype=np.int16)
            new = (seen[row, fresh] < 0) & (fresh >= 0)
            seen[row, np.where(new, fresh, -1)] = column
            new &= seen[row, fresh] == column
            found = np.einsum("nd,nkd->nk", queries, self.vectors[fresh])
            found[~new] = -np.inf
            cosines = np.concatenate([cosines, found], axis=1)
            best = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
            cosines = cosines[row, best]
            nodes = np.concatenate([nodes, np.where(new, fresh, -1)], axis=1)[row, best]
            open_ = np.concatenate([open_, new], axis=1)[row, best]
            waiting = np.where(open_, cosines, -np.inf)
            if not open_.any():
                return nodes, cosines
            step = min(4, width)
            pick = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            at = np.where(open_[row, pick], nodes[row, pick], -1)
            open_[row, pick] = False
            fresh = np.where(at[..., None] >= 0, links[at], -1).reshape(count, -1)

    def within(self, queries: np.ndarray, least: float, width: int | None = None, groups: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query row, node) with a cosine of ``least`` or more, ordered by row.

        With ``groups`` not all nodes of a group that :meth:`group` closed need be listed.
        """
        if self.exhaustive:
            return np.nonzero(queries @ self.vectors.T >= least)
        nodes, cosines = self._search(queries, width or self.width)
        links, seen = self.layers[-1], np.zeros((len(queries), len(self.vectors)), bool)
        row, at = np.nonzero(cosines >= least)
        node = nodes[row, at]
        seen[row, node] = True
        rows, found = [row], [node]
        while len(row):
            if groups:
                row, node = row[self.open[node]], node[self.open[node]]
            row, node = np.repeat(row, links.shape[1]), links[node].ravel()
            new = (node >= 0) & ~seen[row, node]
            key = np.unique(row[new].astype(np.int64) * len(self.vectors) + node[new])
            row, node = np.divmod(key, len(self.vectors))
            seen[row, node] = True
            near = np.einsum("nd,nd->n", queries[row], self.vectors[node]) >= least
            row, node = row[near], node[near]
            rows.append(row)
            found.append(node)
        row, node = np.concatenate(rows), np.concatenate(found)
        order = np.argsort(row, kind="stable")
        return row[order], node[order]

    def audit(self, least: float, recall: float, sample: int = 256) -> float:
        """Widen the beam until disturbed members find ``recall`` of their links on average.

        Each member counts alike, so a large group does not hide the missed links of small ones.
        A graph that misses the target with its widest beam compares all its vectors from then on.
        """
        draw = np.random.default_rng(len(self.vectors))
        some = self.vectors[draw.permutation(len(self.vectors))[:sample]]
        noise = unit(draw.normal(size=some.shape))
        near = min(1.0, least + 0.01)
        asked = unit(near * some + math.sqrt(1 - near * near) * noise).astype(np.float32)
        true = (asked @ self.vectors.T >= least).sum(axis=1)
        linked = true > 0
        while True:
            found = np.bincount(self.within(asked, least)[0], minlength=len(asked))
            share = float((found[linked] / true[linked]).mean()) if linked.any() else 1.0
            if share >= recall:
                return share
            self.exhaustive = self.width >= len(self.vectors)
            self.width *= 2

    def group(self, exact: np.ndarray, least: float) -> None:
        """Join nodes whose edges are links into groups: ``root`` is a node's first group member.

        ``open`` marks groups with an edge to another group so short that one query may link
        with both ends; searches need to go on only from these.  ``exact`` holds the vectors in
        double precision.
        """
        links = self.layers[-1]
        one, two = np.nonzero(links >= 0)
        two = links[one, two]
        cosine = np.concatenate([np.einsum("nd,nd->n", exact[one[i:i + 65536]], exact[two[i:i + 65536]])
                                 for i in range(0, len(one), 65536)] or [np.empty(0)])
        self.root = _join(np.arange(len(exact)), one[cosine >= least], two[cosine >= least])
        apart = (self.root[one] != self.root[two]) & (cosine >= 2 * least * least - 1 - 1e-4)
        self.open = np.isin(self.root, self.root[np.concatenate([one[apart], two[apart]])])


def _join(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of ``one[i]`` and ``two[i]``; the least member leads."""
    root = root.copy()
    while len(one):
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        apart = low != high
        one, two = one[apart], two[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as doubles."""
    flat = column.combine_chunks()
    return np.asarray(flat.flatten().to_numpy(), np.float64).reshape(len(flat), -1)


def _usable(vector: str):
    """Neither null, empty or zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(table: DataFrame, least: float = 0.95, recall: float = 0.98,
                           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row, repeats included.

    ``n_links`` counts the other rows with a cosine of at least ``least``, ``component_id``
    is the smallest key that links reach, and ``kept`` marks that row.  Null, zero and
    non-finite vectors link with nothing; vectors of different lengths do not link.  Equal
    vectors are searched once and counted as often as they occur.  ``recall`` is the share
    of links that the audit of each shard asks for.
    """
    spark = table.sparkSession
    shared_root(spark)
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.filter(_usable("vector") & F.col("key").isNotNull())
    distinct = usable.groupBy("vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("dim", F.size("vector")).checkpoint()
    total = distinct.count()
    shards = max(MIN_SHARDS, math.ceil(total / SHARD_ROWS))
    slices = max(1, math.ceil(total / QUERY_ROWS))

    def build(keys: tuple, group: pa.Table) -> pa.Table:
        group = group.take(pa.array(np.random.default_rng(7).permutation(len(group))))
        exact = unit(_matrix(group["vector"]))
        graph = SmallWorld(exact.astype(np.float32))
        graph.audit(least, recall)
        graph.group(exact, least)
        graph.vectors = None  # made again from the exact ones
        held = pickle.dumps((graph, exact, group["id"].to_numpy()))
        return pa.table({"dim": [keys[0]], "shard": [keys[1]], "graph": [held]},
                        schema=pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("graph", pa.binary())]))

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    graphs = (distinct.withColumn("shard", shard).groupBy("dim", "shard")
              .applyInArrow(build, "dim int, shard int, graph binary").checkpoint())

    def search(keys: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        ids, others = [], []
        if len(asked) and len(stored):
            graph, known, names = pickle.loads(stored["graph"][0].as_py())
            graph.vectors = known.astype(np.float32)
            exact, own = unit(_matrix(asked["vector"])), asked["id"].to_numpy()
            for a in range(0, len(own), _TOGETHER):
                part = exact[a:a + _TOGETHER]
                row, node = graph.within(part.astype(np.float32), least - 1e-5, groups=True)
                true = np.einsum("nd,nd->n", part[row], known[node]) >= least
                pairs = np.unique(np.stack([a + row[true], graph.root[node[true]]]), axis=1)
                ids.append(own[pairs[0]])
                others.append(names[pairs[1]])
            inside = np.flatnonzero(graph.root != np.arange(len(names))) if keys[2].as_py() == 0 else []
            ids.append(names[inside])
            others.append(names[graph.root[inside]])
        one, two = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (ids, others))
        return pa.table({"id": one[one != two], "other": two[one != two]})

    queries = distinct.select("dim", "id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)).cast("int").alias("slice"),
                              F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    served = graphs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    by = ["dim", "shard", "slice"]
    found = (queries.groupBy(*by).cogroup(served.groupBy(*by))
             .applyInArrow(search, "id long, other long").checkpoint())
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("other").alias("dst")), distinct)
    members = distinct.join(groups, "id").checkpoint()
    known = (members.join(count_links(members, least), "id", "left")
             .select("vector", (F.coalesce("n", "copies") - 1).alias("n"), "component"))
    # Unusable rows have no partner; their vectors are set aside so that they never match.
    out = rows.withColumn("vector", F.when(_usable("vector") & F.col("key").isNotNull(), F.col("vector")))
    return (out.join(known, "vector", "left")
            .select(F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def count_links(members: DataFrame, least: float, block: int = BLOCK_ROWS) -> DataFrame:
    """``(id, n)``: the copies of vectors linked with each one, its own among them.

    ``members`` has the columns ``id, vector, copies, component``.  Vectors alone in their
    component are left out.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sized = members.join(sizes, "component").withColumn("vector", _scaled("vector"))
    small = sized.filter(F.col("size") <= block).withColumns({"band": F.lit(0), "part": F.lit(0), "sure": F.lit(0).cast("long")})
    large = sized.filter(F.col("size") > block)
    centres = (large.select("component", F.posexplode("vector").alias("at", "x")).groupBy("component", "at").agg(F.avg("x").alias("x"))
               .groupBy("component").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).getField("x").alias("centre")))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _dot("vector", _scaled("centre")))))
    large = large.join(centres, "component").withColumn("band", F.floor(angle * (BANDS / math.acos(least))).cast("int")).drop("centre")
    large = large.checkpoint()
    bands = large.groupBy("component", "band").agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("held"))
    near = bands.select("component", F.col("band").alias("other"), F.col("held").alias("near"))
    # Two bands whose upper ends add up to less than the widest angle hold only linked vectors.
    sure = F.coalesce(F.sum(F.when(F.col("band") + F.col("other") + 2 < BANDS, F.col("near"))), F.lit(0))
    bands = bands.join(near, "component").groupBy("component", "band", "rows").agg(sure.alias("sure"))
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.ceil(F.col("rows") / block)).cast("int")
    large = large.join(bands, ["component", "band"]).withColumn("part", part)
    columns = ["component", "band", "part", "id", "vector", "copies", "size", "sure"]
    dealt = small.select(columns).unionByName(large.select(columns)).checkpoint()

    blocks = dealt.select("component", "size", F.struct("band", "part").alias("one")).distinct()
    pairs = blocks.join(blocks.select("component", F.col("one").alias("two")), "component")
    apart = F.abs(F.col("one.band") - F.col("two.band"))
    unsure = (F.col("one.band") + F.col("two.band") + 2 >= BANDS) & (apart <= BANDS + 1)
    pairs = pairs.filter((F.col("one") <= F.col("two")) & ((F.col("size") <= block) | unsure))
    sides = F.when(F.col("one") == F.col("two"), F.array("one")).otherwise(F.array("one", "two"))
    pairs = pairs.select("component", "one", "two", F.posexplode(sides).alias("side", "own"))
    compared = dealt.select("component", F.struct("band", "part").alias("own"), "id", "vector", "copies").join(pairs, ["component", "own"])

    def compare(keys: tuple, group: pa.Table) -> pa.Table:
        side, vectors, copies = group["side"].to_numpy(), _matrix(group["vector"]), group["copies"].to_numpy()
        one, total = np.flatnonzero(side == 0), np.zeros(len(group), np.int64)
        two = np.flatnonzero(side == 1)
        two = two if len(two) else one
        for i in range(0, len(one), 512):
            some = one[i:i + 512]
            linked = vectors[some] @ vectors[two].T >= least
            total[some] += linked @ copies[two]
            if two is not one:
                total[two] += copies[some] @ linked
        return pa.table({"id": group["id"], "n": total})

    counts = compared.groupBy("component", "one", "two").applyInArrow(compare, "id long, n long")
    return dealt.select("id", F.col("sure").alias("n")).unionByName(counts).groupBy("id").agg(F.sum("n").alias("n"))


def _dot(one: str | Column, two: str | Column) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _scaled(vector: str) -> Column:
    """The vector with length one."""
    length = F.sqrt(_dot(vector, vector))
    return F.transform(vector, lambda x: x / length)
