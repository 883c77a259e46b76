"""Stops, reruns, storage layouts and very large single rows must not change results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import spark_rows
from quarry.operators import graph
from quarry.operators.upsert import merge_batch, read_current
from quarry.plans import heroes, ingest, spend, text, weather
from quarry.plans import models as model_jobs
from quarry.session import table_path
from quarry.sources import latest_table
from quarry.streaming import logs, posts
from tables import write_tables


def _halves(name, folders):
    """Write the odd copy of a table into the first folder and its first half, in file order,
    into the second; returns a function that adds the other half there."""
    rows = pq.read_table(os.path.join(data_root(), "odd", f"{name}.parquet"))
    half = len(rows) // 2
    for folder, part in zip(folders, (rows, rows.slice(0, half))):
        os.mkdir(f"{folder}/{name}.parquet")
        pq.write_table(part, f"{folder}/{name}.parquet/a.parquet")
    return lambda: pq.write_table(rows.slice(half), f"{folders[1]}/{name}.parquet/b.parquet")


@pytest.mark.parametrize("name,job", [
    ("posts", posts.ingest_posts_stream), ("posts", posts.hashtag_hourly_authors),
    ("app_logs", logs.ingest_app_logs), ("app_logs", logs.error_log_filter_stream),
    ("app_logs", logs.running_action_counts), ("app_logs", logs.log_volume_windows)])
def test_a_stream_that_stopped_between_halves_equals_one_run(spark, name, job):
    once, twice = tempfile.mkdtemp(prefix="quarry-once-"), tempfile.mkdtemp(prefix="quarry-twice-")
    add_the_rest = _halves(name, (once, twice))
    job(spark, twice).count()
    add_the_rest()
    # Of copies of one row either may be kept; they differ only in when they were received.
    rows = [job(spark, d).drop("received_at") for d in (once, twice)]
    assert rows[0].count() == rows[1].count()
    assert rows[0].exceptAll(rows[1]).isEmpty()


def test_two_json_objects_on_a_line_are_malformed(spark):
    event = '{"time":"2026-11-02T00:00:00Z","action":"view"}'
    lines = [(1, event), (2, event + event), (3, event + " x}"), (4, f"  {event} ")]  # made up for the test
    df = spark.createDataFrame(lines, "log_id long, line string").withColumn("received_at", F.current_timestamp())
    assert {r.log_id for r in logs.valid_events(df).collect()} == {1, 4}


def test_reruns_leave_one_copy_of_a_table(spark, small_dir):
    first = spark_rows(ingest.ingest_movie_ratings(spark, small_dir))
    ingest.ingest_movie_ratings(spark, small_dir)
    assert spark_rows(latest_table(spark, table_path(spark, small_dir, "movie_ratings_clean"))) == first
    assert spend.export_spend_json(spark, small_dir).count() == spend.export_spend_json(spark, small_dir).count()


def test_a_graph_line_of_any_length_is_parsed(spark):
    line = " ".join(map(str, range(100_001)))
    folder = write_tables(spark, {"hero_graph": [(1, line), (2, "5 x"), (3, "")]})
    assert heroes.hero_edge_list(spark, folder).count() == 100_000
    assert [len(r.neighbors) for r in heroes.parse_hero_graph(spark, folder).collect()] == [100_000]


def test_the_sample_does_not_depend_on_files(spark, small_dir):
    ratings = spark.read.parquet(f"{small_dir}/movie_ratings.parquet")
    drawn = []
    for files in (1, 4):
        folder = tempfile.mkdtemp(prefix="quarry-sample-")
        ratings.repartition(files).write.parquet(f"{folder}/movie_ratings.parquet")
        drawn.append(sorted(tuple(r) for r in model_jobs.sample_ratings(spark, folder).fillna(-1).collect()))
    assert drawn[0] == drawn[1] and drawn[0]


def test_merging_one_user_rewrites_one_bucket(spark):
    path = tempfile.mkdtemp(prefix="quarry-upsert-") + "/table"
    rows = spark.range(200).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"), F.lit(3).alias("rating"),
                                   F.timestamp_seconds("id").alias("rated_at"))
    assert len(merge_batch(spark, path, rows)) > 30
    newer = rows.filter("user_id = 7").withColumn("rating", F.lit(5)).withColumn("rated_at", F.timestamp_seconds(F.lit(9999)))
    assert len(merge_batch(spark, path, newer)) == 1
    assert {r.user_id: r.rating for r in read_current(spark, path).collect()} == {i: 5 if i == 7 else 3 for i in range(200)}


def test_a_hub_of_half_the_edges_has_the_right_component(spark):
    edges = [(1_000, i) for i in range(300)] + [(2_000 + i, 2_001 + i) for i in range(300)]
    ids = sorted({v for e in edges for v in e} | {9_999})
    found = graph.connected_components(spark.createDataFrame(edges, "src long, dst long"),
                                       spark.createDataFrame([(i,) for i in ids], "id long"))
    assert {r.id: r.component for r in found.collect()} == {i: 0 if i <= 1_000 else 2_000 if i < 9_999 else i for i in ids}


def test_core_numbers(spark):
    lines = [(1, "1 2 3"), (2, "2 3 2"), (3, "4 1"), (4, "9")]  # a triangle, a pendant, a lone vertex
    folder = write_tables(spark, {"hero_graph": lines})
    assert {r.hero_id: r.core for r in heroes.hero_k_core(spark, folder).collect()} == {1: 2, 2: 2, 3: 2, 4: 1, 9: 0}


def test_daily_range_and_outliers(spark):
    def row(day, element, reading):
        return ("S1", day, element, reading, None, None, None, None)

    rows = [row("20250101", "TMAX", 50), row("20250101", "TMIN", -20), row("20250101", "TMIN", -30), row("20250102", "TMAX", 9),
            row("20250230", "TMAX", 1), row("20250230", "TMIN", 1)]
    rows += [row(f"202503{d:02}", "TAVG", 100 + d) for d in range(1, 20)] + [row("20250325", "TAVG", 900)]
    folder = write_tables(spark, {"weather_obs": rows})
    (only,) = weather.weather_station_daily_range(spark, folder).collect()
    assert (str(only.obs_date), only.max_reading, only.min_reading, only.daily_range) == ("2025-01-01", 50, -30, 80)
    assert [r.reading for r in weather.temperature_outliers(spark, folder).collect()] == [900]


def test_search_index(spark):
    folder = write_tables(spark, {"book_lines": [(1, 1, "Don't stop, don't!"), (1, 2, "STOP"), (1, 3, " é ")]})
    found = {r.term: (r.n, r.line_nos) for r in text.book_search_index(spark, folder).collect()}
    assert found == {"don": (2, [1]), "t": (2, [1]), "stop": (2, [1, 2])}
