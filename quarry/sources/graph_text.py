"""Parsers for the raw co-appearance graph lines and the vertex-name lines.

Adjacency lines hold a vertex id followed by neighbour ids separated by white space; a
vertex may span several lines.  Name lines look like ``ID "NAME"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import strip_white

_INTEGER = r"^-?\d+$"


def adjacency_lines(lines: DataFrame) -> DataFrame:
    """One row per usable line: ``(line_no, hero_id, neighbors)``.

    A line is trimmed and split on runs of white space; a line with no token or with a
    non-integer token is dropped.  ``neighbors`` keeps repeats and self-references.
    """
    trimmed = strip_white(F.col("line"))
    # Tokens are checked one by one: a pattern over the whole line would recurse with its length.
    tokens = F.transform(F.split(trimmed, r"\s+", -1), lambda t: F.when(t.rlike(_INTEGER), t.try_cast("long")))
    parsed = (lines.select("line_no", tokens.alias("tokens"))
              .filter(F.forall("tokens", lambda t: t.isNotNull())))
    return parsed.select(
        "line_no",
        F.col("tokens")[0].alias("hero_id"),
        F.slice("tokens", 2, F.size("tokens")).alias("neighbors"),
    )


def merged_adjacency(lines: DataFrame) -> DataFrame:
    """One row per vertex with the neighbour ids of all its lines (repeats kept), in
    ascending order so the table is the same however the lines were split into tasks."""
    return (adjacency_lines(lines)
            .groupBy("hero_id")
            .agg(F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors")))


def edge_list(lines: DataFrame) -> DataFrame:
    """One directed edge ``(src, dst)`` per neighbour token; repeats and self-loops stay."""
    return (adjacency_lines(lines)
            .select(F.col("hero_id").alias("src"), F.explode("neighbors").alias("dst")))


def vertex_names(lines: DataFrame, id_below: int | None = None) -> DataFrame:
    """``(hero_id, name)`` from lines ``ID "NAME"``.

    A usable line, once trimmed, starts with an integer id and white space and holds at
    least two double quotes; the name is the text between the first and the last
    quote, unchanged.  When an id has several usable lines the greatest ``line_no`` wins.
    ``id_below`` keeps only ids smaller than it.
    """
    trimmed = strip_white(F.col("line"))
    head = F.regexp_extract(trimmed, r"^(-?\d+)\s", 1)
    quoted = r'^-?\d+\s[^"]*"(.*)"[^"]*$'
    usable = lines.filter(trimmed.rlike(quoted)).select(
        "line_no",
        head.try_cast("long").alias("hero_id"),
        F.regexp_extract(trimmed, quoted, 1).alias("name"),
    ).filter(F.col("hero_id").isNotNull())
    if id_below is not None:
        usable = usable.filter(F.col("hero_id") < id_below)
    return (usable.groupBy("hero_id")
            .agg(F.max_by("name", "line_no").alias("name")))
