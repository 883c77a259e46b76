"""Sliding event-time window counts from tumbling panes.

A window of ``size`` sliding every ``slide`` would copy every event into
``size / slide`` windows (300 copies for five minutes sliding each second).  Instead,
events are counted once per (pane, key), with panes one ``slide`` long, and each pane
count becomes two change points: ``+c`` at the first window that contains the pane and
``-c`` just after the last.  A running sum over the change points of a key gives the
count of every window between two change points, and only the windows with a
non-zero count are generated.  Work is proportional to panes plus output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pane_index(ts_col: str, slide_seconds: int):
    """Index of the ``slide_seconds`` pane holding the timestamp (floor division)."""
    secs = F.unix_seconds(F.col(ts_col))
    return F.floor(secs / F.lit(slide_seconds)).cast("long")


def pane_counts(events: DataFrame, ts_col: str, key: str, slide_seconds: int) -> DataFrame:
    """``(pane, key, c)``: events per pane and key."""
    return (events.groupBy(pane_index(ts_col, slide_seconds).alias("pane"), F.col(key))
            .agg(F.count(F.lit(1)).alias("c")))


def sliding_spans(panes: DataFrame, key: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    """``(key, k, k_next, n)``: ``n > 0`` occurrences in every window from number ``k`` to before ``k_next``.

    Window ``k`` is half-open, ``[k * slide - size, k * slide)``; ``panes`` has columns ``pane``, ``key``
    and ``c`` (summed if repeated).  ``size`` must be a multiple of ``slide``.
    """
    if size_seconds % slide_seconds:
        raise ValueError("size must be a multiple of slide")
    span = size_seconds // slide_seconds
    # Window k holds panes k - span .. k - 1.
    changes = (panes.select(F.col(key), (F.col("pane") + 1).alias("k"), F.col("c").alias("delta"))
               .unionByName(panes.select(F.col(key), (F.col("pane") + 1 + span).alias("k"),
                                         (-F.col("c")).alias("delta")))
               .groupBy(key, "k").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy(key).orderBy("k")
    return (changes
            .withColumn("n", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("k_next", F.lead("k").over(w))
            .filter((F.col("n") > 0) & F.col("k_next").isNotNull())
            .select(key, "k", "k_next", F.col("n").cast("long").alias("n")))


def each_window(spans: DataFrame, slide_seconds: int) -> DataFrame:
    """The windows of :func:`sliding_spans` one by one, with ``window_end`` in place of their numbers."""
    ends = spans.withColumn("k", F.explode(F.sequence(F.col("k"), F.col("k_next") - 1)))
    return ends.withColumn("window_end", F.timestamp_seconds(F.col("k") * slide_seconds)).drop("k", "k_next")


def sliding_counts(panes: DataFrame, key: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    """``(window_end, key, n)`` for every window with ``n > 0``; see :func:`sliding_spans`."""
    spans = sliding_spans(panes, key, size_seconds, slide_seconds)
    return each_window(spans, slide_seconds).select("window_end", key, "n")


def top_per_window(counts: DataFrame, window_col: str, key: str, k: int) -> DataFrame:
    """The k largest counts of every window (ties by key ascending), ranked 1..k.

    The row-number filter is planned as a per-window limit applied before the shuffle.
    """
    w = Window.partitionBy(window_col).orderBy(F.desc("n"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(window_col, "rank", key, "n")
