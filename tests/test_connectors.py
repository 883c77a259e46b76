"""Connectors and user-function helpers: files written here are read back to the rows
they came from (all values made up for the tests)."""

import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import fixed_decimals, ordinal_label, zero_padded
from quarry.operators import udf
from quarry.plans import ratings


def test_published_table_is_readable_by_name(spark, small_dir):
    df = ratings.publish_movie_stats_table(spark, small_dir, name="movie_stats_test")
    by_name = sorted(tuple(r) for r in spark.sql("SELECT * FROM movie_stats_test").collect())
    assert by_name == sorted(tuple(r) for r in ratings.movie_stats(spark, small_dir).collect())
    assert df.count() == len(by_name)


def test_user_functions_run_in_arrow_batches(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, text string")
    doubled = udf.map_rows(df, lambda pdf: pdf.assign(id=pdf.id * 2), "id long, text string")
    assert sorted(r.id for r in doubled.collect()) == [2, 4, 6]
    words = udf.flat_map_rows(df, lambda row: [(row.id, w) for w in row.text.split()], "id long, word string")
    assert sorted(tuple(r) for r in words.collect()) == [(1, "a"), (1, "b"), (3, "c")]
    groups = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "k long, v double")
    spread = udf.aggregate_groups(groups, ["k"], lambda pdf: pd.DataFrame(
        {"k": [pdf.k.iloc[0]], "spread": [pdf.v.max() - pdf.v.min()]}), "k long, spread double")
    assert sorted(tuple(r) for r in spread.collect()) == [(1, 2.0), (2, 0.0)]
    square = udf.scalar_udf(lambda s: s * s, "double")
    assert [r[0] for r in groups.select(square("v")).orderBy(1).collect()] == [4.0, 16.0, 25.0]


def test_report_formats(spark):
    df = spark.createDataFrame([(1, 3.14159), (2, -0.5), (11, 1234567.891)], "r int, x double")
    got = df.select(ordinal_label(F.col("r")), fixed_decimals(F.col("x")), zero_padded(F.col("r"), 3)).collect()
    assert [tuple(r) for r in got] == [("1-st", "3.14", "001"), ("2-nd", "-0.50", "002"),
                                      ("11-th", "1234567.89", "011")]
