"""Build small raw tables for tests: one Parquet folder per table in a fresh folder."""

from __future__ import annotations

import tempfile

from quarry.sources import schemas


def write_tables(spark, tables: dict[str, list[tuple]], parts: int = 1) -> str:
    """Write ``tables`` (name -> rows in schema order) and return the folder."""
    folder = tempfile.mkdtemp(prefix="quarry-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.BY_NAME[name])
        df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder
