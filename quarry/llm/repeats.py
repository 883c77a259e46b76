"""Stretches of text that repeat themselves: the same few words again and again.

A run is a stretch of words with period ``q``: words ``q`` apart are equal.  Runs are found with a
dictionary of basic factors, which names every factor of 1, 2, 4, ... words so that equal factors
have equal names.  Where a factor occurs three times at equal distances, no more than twice its
length apart, that distance is a possible period.  The dictionary also extends each proposal as far
as it holds, by comparing factors of falling length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts

#: Words that are searched together; longer texts are searched alone, and whole.
TOGETHER = 200_000


def _name(keys: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names for the factors at the ascending places ``at``, by their ``keys``.

    Returns the name at each of ``n`` places, and the places and names of repeated factors, grouped
    by name.  A factor that occurs once gets a negative name that no other place has.
    """
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    again = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
    names = -1 - np.arange(n, dtype=np.int32)
    names[at[again]] = group[again]
    return names, at[again], group[again]


def _matching(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """For each pair of places, how many words from there on, or before them, are equal."""
    length = np.zeros_like(a)
    for level in range(len(levels) - 1, -1, -1):
        names, size = levels[level], 1 << level
        left, right = (a - length - size, b - length - size) if back else (a + length, b + length)
        inside = (left >= 0) & (right < len(names))
        same = np.zeros(len(a), bool)
        same[inside] = names[left[inside]] == names[right[inside]]
        length += same * size
    return length


def runs(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in ``words`` (integers), by start and period.

    A run has its smallest period, cannot be extended, and has ``least_words`` words and
    ``least_repeats`` periods or more (4 at least, so that every run shows three equal distances).
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than four periods are not found")
    n = len(words)
    names, at, group = _name(words, np.arange(n), n)
    levels, starts, periods = [], [], []
    while len(at):
        size = 1 << len(levels)
        levels.append(names)
        gap = np.diff(at) * (np.diff(group) == 0)  # to the next occurrence; 0 after the last
        even = (gap[1:] == gap[:-1]) & (gap[1:] > 0) & (gap[1:] <= 2 * size)
        # Neighbouring places propose the same run; the first speaks for all.
        proposed = np.unique(gap[1:][even] * n + at[:-2][even])
        proposed = proposed[np.diff(proposed, prepend=-2) != 1]
        starts.append(proposed % n)
        periods.append(proposed // n)
        at = np.sort(at)
        at = at[at + size < n]
        at = at[names[at + size] >= 0]
        keys = names[at].astype(np.int64) * n + names[at + size]
        names, at, group = _name(keys, at, n)
    if not levels:
        return np.zeros((0, 3), np.int64)
    start, period = np.concatenate(starts), np.concatenate(periods)
    before = _matching(levels, start, start + period, back=True)
    length = before + period + _matching(levels, start, start + period, back=False)
    start = start - before
    long = length >= np.maximum(least_words, least_repeats * period)
    found = np.unique(np.stack([start, length, period], 1)[long], axis=0)
    # Multiples of the smallest period propose the same stretch.
    found = found[np.any(np.diff(found[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[bytes], least_words: int, least_repeats: int) -> Iterator[tuple]:
    """Runs and remaining text of each text.  Words of different texts get different numbers, so
    that one search finds the runs of all."""
    cut, numbers, ends = [text.split() for text in texts], [], []  # bytes split at ASCII blanks only
    for words in cut:
        seen, base = {}, len(numbers)
        numbers.extend([base + seen.setdefault(word, len(seen)) for word in words])
        ends.append(len(numbers))
    found = runs(np.array(numbers, np.int64), least_words, least_repeats)
    of = np.searchsorted(ends, found[:, 0], side="right")
    for i, words in enumerate(cut):
        own = found[of == i] - [ends[i] - len(words), 0, 0] if len(found) else found
        keep = np.ones(len(words), bool)
        for start, length, period in own.tolist():
            keep[start + period:start + length] = False
        yield *own.T.tolist(), b" ".join(compress(words, keep))


def find_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)`` for every row.

    Words are separated by ASCII blanks.  ``runs`` lists ``(start, length, period)`` in words,
    counted from 0, by start and period.  ``collapsed`` is the text with only the first period of
    every run, its words joined by single blanks.  Texts are read whole, each by one task, in memory
    that grows with its words times the log of its longest repeat.  A null text counts as empty;
    repeated rows, null keys and other columns do not matter, and an empty table gives no rows.
    """
    def start():
        def work(texts: tuple[bytes, ...]) -> list[tuple]:
            results, some, size = [], [], 0
            for body in texts:
                some.append(body)
                size += len(body) // 6
                if size >= TOGETHER:
                    results += _search(some, least_words, least_repeats)
                    some, size = [], 0
            return results + list(_search(some, least_words, least_repeats))
        return work

    columns = {"_start": "array<long>", "_length": "array<long>", "_period": "array<long>", "_kept": "binary"}
    found = map_texts(docs.select(F.col(key).alias("_key"), F.col(text).alias("_body")), start, columns,
                      key="_key", text="_body", as_bytes=True, together=2_000)
    zipped = F.transform(F.arrays_zip("_start", "_length", "_period"), lambda r: F.struct(
        r._start.alias("start"), r._length.alias("length"), r._period.alias("period")))
    return found.select(F.col("_key").alias(key), zipped.alias("runs"), F.col("_kept").cast("string").alias("collapsed"))


def summarize_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number, strongest run and digests of the runs that :func:`find_runs` returns.

    The strongest run has the most periods, then the smallest start, then the smallest period.
    ``exponent_milli`` is its length in thousandths of its period.  The digests are SHA-256 of
    ``start,length,period`` lines and of the collapsed text.
    """
    def strength(run: Column) -> Column:
        return F.struct((run.length / run.period).alias("times"), (-run.start).alias("start"), (-run.period).alias("period"), run.length.alias("length"))

    rows = found.select(key, "runs", "collapsed", F.array_max(F.transform("runs", strength)).alias("_top"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.start")).alias("start"), F.col("_top.length").alias("length"),
        (-F.col("_top.period")).alias("period"),
        F.expr("1000 * _top.length div -_top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
