"""Drawing the documents that look most like a target collection.

Features are runs of one to three words, hashed into buckets.  A bucket's gain is the log of how
much more often it occurs in the target than in the corpus; a document weighs the sum of its
features' gains.  Adding Gumbel noise to the weights and taking the highest sums draws without
replacement in proportion to the importance of each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quarry.llm.rows import map_texts
from quarry.operators.splits import global_positions
from quarry.session import shared_root

BUCKETS = 10_000
LONGEST = 3  # words in a feature

# Words are runs of anything but ASCII blanks, punctuation, control characters and capitals.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Features:
    """Buckets of a text's features.

    The pre-tokenizer returns every word with its offsets.  A feature is a window between a pair of
    offsets, from the start of its first word to the end of its last, with single blanks as gaps; its
    checksum extends that of the window that ends one word earlier.  Bytes are read as Latin-1
    characters, so offsets count bytes in any script.
    """

    def __init__(self, buckets: int = BUCKETS, longest: int = LONGEST):
        self.buckets, self.longest = buckets, longest
        self.split = Split(Regex(WORD), "removed", invert=True)

    def __call__(self, text: bytes) -> tuple[int, bytes]:
        """The number of words, and the buckets as unsigned integers of :func:`bucket_type`."""
        text = text.lower()  # of bytes, which changes A-Z only
        words = [text[start:end] for _, (start, end) in self.split.pre_tokenize_str(text.decode("latin-1"))]
        further = [b" " + word for word in words]
        windows = list(map(crc32, words))
        sums = windows[:]
        for n in range(1, self.longest):
            windows = list(map(crc32, further[n:], windows))
            sums += windows
        return len(words), (np.array(sums, np.uint32) % np.uint32(self.buckets)).astype(bucket_type(self.buckets)).tobytes()


def bucket_type(buckets: int) -> np.dtype:
    """The smallest type that holds every bucket."""
    return np.min_scalar_type(buckets - 1)


def featured(docs: DataFrame, text: str, keys: dict[str, Column], buckets: int) -> DataFrame:
    """``keys``, ``n_words`` and ``features`` of every row, stored so that texts are cut up once."""
    shared_root(docs.sparkSession)
    rows = docs.select(*(column.alias(name) for name, column in keys.items()), F.col(text).alias("_body"))
    found = map_texts(rows, lambda: Features(buckets), {"n_words": "long", "features": "binary"},
                      text="_body", as_bytes=True, keep=True)
    return found.drop("_body").checkpoint()


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of each bucket in all rows.  Every task sends one histogram of ``buckets`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), bucket_type(buckets)), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred with the highest scores
    are drawn, ties to the smaller key; ``rank`` numbers them from 1 and is null for all others.
    Both tables are read whole.  A null or empty text has no features and weight 0; repeated rows
    count as often as they occur, an empty target gives every bucket a gain as if it held nothing,
    and empty ``docs`` give no rows.  Other columns are ignored, whatever their names.
    """
    rows = featured(docs, text, {"_key": F.col(key)}, buckets)
    aim = featured(target, text, {}, buckets)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(aim, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_py(), bucket_type(buckets)) for row in batch.column("features")]
            columns = [pa.array([len(f) for f in found], pa.int64()), pa.array([int(gains[f].sum()) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("n_words"), *columns],
                                             names=["_key", "n_words", "n_features", "weight"])

    kind = rows.schema["_key"].dataType.simpleString()
    scored = (rows.mapInArrow(weigh, f"_key {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + _noise(F.col("_key"), seed))
              .withColumn("_short", F.col("n_words") < least_words).withColumn("_last", -F.col("score")))
    placed = global_positions(scored, ["_short", "_last", "_key"])
    drawn = placed.filter(~F.col("_short")).count() * percent // 100
    return placed.select(F.col("_key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
