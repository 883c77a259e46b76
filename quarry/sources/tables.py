"""Reading the raw Parquet tables and writing derived tables.

Every raw table is one Parquet dataset ``<tables_dir>/<name>.parquet``, or headerless
comma-separated text at ``<tables_dir>/<name>.csv`` where there is none.  Reads use the
explicit schema of ``quarry.sources.schemas`` so a drifting file fails loudly instead of
being re-inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import schemas
from quarry.sources.delimited import read_delimited


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` with its declared schema (all columns nullable)."""
    schema = schemas.BY_NAME.get(name)
    if schema is None:
        return spark.read.parquet(table_location(tables_dir, name))
    try:
        return spark.read.schema(schema).parquet(table_location(tables_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_delimited(spark, f"{tables_dir.rstrip('/')}/{name}.csv", schema, quoted=True)


def fresh_path(path: str) -> str:
    """A new folder under ``path`` for one write: ``<path>/<UTC time>-<random>``.

    Writes never replace or delete earlier output.  A reader gets one run's folder, so
    rows of different runs never mix.
    """
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    return f"{path.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:12]}"


def attempt_tag() -> str:
    """A unique, always non-numeric partition value for one write attempt."""
    return "a" + uuid.uuid4().hex[:16]


def record_finished(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Note that writes under ``path`` are complete.  Readers trust only what is noted, so a
    write that broke off is never read."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}_finished")


def finished(spark: SparkSession, path: str) -> DataFrame | None:
    """What :func:`record_finished` noted for ``path``; None before the first write."""
    try:
        return spark.read.parquet(f"{path.rstrip('/')}_finished")
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path`` and return it read back.

    Returning the read-back run cuts the lineage, so later stages start from the stored
    files.  :func:`latest_table` reads the newest complete run.
    """
    target = fresh_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    spark = df.sparkSession
    record_finished(spark, path, [(target,)], "run string")
    if not partition_by:
        return spark.read.schema(df.schema).parquet(target)
    return spark.read.parquet(target).select(*df.columns)


def latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete run of the table at ``path``."""
    runs = finished(spark, path)
    if runs is None:
        raise FileNotFoundError(f"no finished run of {path}")
    return spark.read.parquet(runs.agg(F.max("run")).first()[0])


def latest_batch(spark: SparkSession, path: str, key: str, columns: list[str]) -> DataFrame:
    """Rows of the greatest ``key`` under ``path``, from one complete attempt."""
    last = finished(spark, path).orderBy(F.desc(key), "attempt").first()
    return spark.read.parquet(f"{path}/{key}={last[key]}/attempt={last['attempt']}").select(*columns)


def all_batches(spark: SparkSession, path: str, key: str, columns: list[str]) -> DataFrame:
    """Rows of every ``key`` under ``path``, from one complete attempt each."""
    firsts = finished(spark, path).groupBy(key).agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(path).join(firsts, [key, "attempt"]).select(*columns)
