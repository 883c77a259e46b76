"""Running a text function over documents inside Spark tasks.

Texts travel to Python in Arrow batches and are handled one at a time, so a task holds one
batch and its results, whatever the size of the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
          "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}

#: Distinct words that one Python worker remembers; a full memory is emptied and refilled.
REMEMBERED = 500_000


class Remember(dict):
    """A dict that computes missing values with ``find`` and never outgrows ``limit``."""

    def __init__(self, find: Callable[[str], Any], limit: int = REMEMBERED):
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, key: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.find(key)
        return value


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], outputs: dict[str, str],
              key: str = "doc_id", text: str = "text", as_bytes: bool = False, together: int = 0,
              keep: bool = False) -> DataFrame:
    """``key`` and one column per entry of ``outputs`` (name -> type) for every row of ``docs``.

    ``start()`` runs once per task and returns the function from a text to its values.  A
    null text is passed on as an empty one.  Only the two named columns are read.  With
    ``together`` the function takes lists of up to so many texts and returns a list.  With
    ``keep`` all columns of ``docs`` stay, followed by the new ones.
    """
    body = F.col(text).cast("binary") if as_bytes else F.col(text).cast("string")
    rows = docs.select(*(docs.columns if keep else [key]), body.alias("_text"))
    stay = rows.drop("_text").schema
    names, kinds = [*stay.names, *outputs], [_ARROW[t] for t in outputs.values()]
    empty = b"" if as_bytes else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = (value.as_py() or empty for value in batch.columns[-1])
            found = [x for some in batched(texts, together) for x in work(some)] if together else list(map(work, texts))
            columns = zip(*found, strict=True) if found else [[] for _ in kinds]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=names)

    schema = StructType([*stay, *StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in outputs.items()))])
    return rows.mapInArrow(run, schema)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def crc_fold(key: str = "doc_id", folds: int = 5) -> Column:
    """crc32 of the key as text modulo ``folds``; fold 0 is held out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % F.lit(folds)
