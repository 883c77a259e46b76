"""Near-duplicate groups of documents by SimHash fingerprints and BK-trees.

A fingerprint takes the majority of every bit over the hashes of a text's word shingles.
Two fingerprints that differ in at most four bits agree on two of six bit blocks at least, so
each of the 15 pairs of blocks deals the fingerprints into small shards, and every link lies
inside a shard.  A shard's BK-tree hangs each fingerprint under its parent by the integer
Hamming distance between them; a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.operators.graph import connected_components
from quarry.session import shared_root

SEED = 42
_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words are cut at ASCII blanks.  A text with fewer
    words than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, size = [0, *ends], min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, _BLOCK):
        upto = min(at + _BLOCK, total)
        hashes = [digest(joined[i:j - 1], SEED) for i, j in zip(starts[at:upto], ends[at + size - 1:upto + size - 1])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def bk_links(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (positions) that join all fingerprints of ``points`` which a chain of steps of
    at most ``radius`` bits connects.

    The tree is built and searched for all its members at once, parent by parent.  Children
    within the radius are linked to their parent; a query that is linked to it as well needs
    no further link to them, so a tight cluster of any size costs one pass.
    """
    links, everyone = [], np.arange(len(points))
    todo = [(everyone, everyone)]
    while todo:
        queries, members = todo.pop()
        parent, children = members[0], members[1:]
        away = np.bitwise_count(points[queries] ^ points[parent]).astype(np.int16)
        near = away <= radius
        links += [(int(parent), int(q)) for q in queries[near] if q != parent]
        if not len(children):
            continue
        edges = np.bitwise_count(points[children] ^ points[parent])
        for edge in np.unique(edges).tolist():
            follow = abs(away - edge) <= radius
            if edge <= radius:
                follow &= ~near
            if follow.any():
                todo.append((queries[follow], children[edges == edge]))
    return links


def _block_masks(bits: int) -> list[int]:
    """Masks of which two fingerprints with at most ``bits`` differing bits share one."""
    count = bits + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Edges ``(src, dst)`` between ids that connect all distinct fingerprints of
    ``(fingerprint, id)`` within ``bits`` differing bits."""
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in _block_masks(bits)))
    dealt = (prints.select("fingerprint", "id", F.posexplode(masks).alias("table", "mask"))
             .select(F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("shard"),
                     "fingerprint", "id")
             .repartition("shard").sortWithinPartitions("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            shard, points, ids = held
            starts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)) if len(shard) else np.empty(0, int)
            ends = np.append(starts[1:], len(shard))
            if batch is not None:  # the last shard may go on in the next batch
                held, starts, ends = held[:, starts[-1]:] if len(starts) else held, starts[:-1], ends[:-1]
            found = []
            for a, b in zip(starts[(many := ends - starts > 1)].tolist(), ends[many].tolist()):
                found += [(ids[a + i], ids[a + j]) for i, j in bk_links(points[a:b].view(np.uint64), bits)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

    return dealt.mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row, repeats included.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest key that
    links of at most ``bits`` differing bits reach.  Null and blank texts have fingerprint 0
    and are linked like others.  A null key takes part only through rows with the same
    fingerprint.  An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    prints = map_texts(docs, lambda: lambda value: (fingerprint(value, shingle),), {"_print": "long"},
                       key, text, as_bytes=True).checkpoint()
    distinct = (prints.groupBy(F.col("_print").alias("fingerprint")).agg(F.min(key).alias("id"))
                .filter(F.col("id").isNotNull()).checkpoint())
    groups = connected_components(link_fingerprints(distinct, bits), distinct)
    named = distinct.join(groups, "id").select(F.col("fingerprint").alias("_print"), F.col("component").alias("component_id"))
    return (prints.join(named, "_print", "left")
            .select(key, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    Repeated rows of one key stay once.  Rows with a null key stay once per text.
    """
    groups = near_duplicates(docs, shingle, bits, key, text)
    copies = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    nameless = F.when(F.col(key).isNull(), F.xxhash64(text))
    kept = docs.join(copies, key, "left_anti").select(key, nameless.alias("_nameless"), F.struct(*docs.columns).alias("_row"))
    return kept.dropDuplicates([key, "_nameless"]).select("_row.*")
