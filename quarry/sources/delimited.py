"""Delimited text with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   lenient: bool = False, quoted: bool = False) -> DataFrame:
    """Headerless delimited files with a fixed positional schema.

    Quotes are not special by default, so a field is everything between two separators.
    With ``quoted`` a field in double quotes may hold separators, line breaks and doubled
    quotes; such a file cannot be cut at line breaks, so one task reads it from start to end.
    By default a malformed number fails the read; ``lenient=True`` turns it into NULL instead.
    """
    reader = spark.read.schema(schema)
    if quoted:  # a guessed line end would change other line ends inside quotes
        reader = reader.option("lineSep", "\n")
    return (reader.option("sep", sep)
            .option("header", "false")
            .option("quote", '"' if quoted else "\u0000")
            .option("escape", '"' if quoted else "\\")
            .option("multiLine", quoted)
            .option("mode", "PERMISSIVE" if lenient else "FAILFAST")
            .csv(path))
