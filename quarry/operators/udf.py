"""Running user-supplied Python logic on Spark, always Arrow-batched.

The built-in jobs use Spark expressions only.  These helpers are for logic a user
brings (a custom parser, a per-group model): rows travel to Python workers in Arrow
batches, never one at a time, and the work stays partitioned by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch of rows (a pandas frame in, a frame of ``schema`` out)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[tuple], list[tuple]], schema: T.StructType | str) -> DataFrame:
    """Emit zero or more output rows per input row: ``fn(row) -> list of tuples``, where
    ``row`` is a named tuple of the columns."""
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for row in batch.itertuples(index=False, name="Row") for out in fn(row)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def aggregate_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each whole group of ``keys`` (the grouped-map role of a UDAF).

    Each group is handed to one Python call, so this is for groups of bounded size;
    prefer built-in aggregates for anything expressible as sums.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A vectorized scalar function usable in ``select``/``withColumn``."""
    return F.pandas_udf(fn, return_type)
