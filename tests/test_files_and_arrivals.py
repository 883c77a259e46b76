"""Jobs that read text and JSON files, and streams that keep running.  Inputs are made up here."""

import datetime as dt
import glob
import tempfile
import time

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from oracle import duck_rows, same_rows, spark_rows
from quarry.operators.splits import random_folds
from quarry.plans import models, people, weather
from quarry.session import table_path
from quarry.sources import read_table, schemas
from quarry.streaming import moderation, sessions
from tables import write_tables

T0 = dt.datetime(2026, 11, 2)


def _posts(*rows):
    """Posts from ``(post_id, author_id, minute)``."""
    times = [T0 + dt.timedelta(minutes=m) for _, _, m in rows]
    return [(p, t, t, a, "en", "made up", None) for (p, a, _), t in zip(rows, times)]


def _add_json(spark, folder, rows):
    (spark.createDataFrame(rows, schemas.BY_NAME["posts"]).coalesce(1).write.mode("append")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder))


def _spans(df):
    minute = lambda c: (F.unix_micros(c) - F.unix_micros(F.lit(T0))) / 60_000_000
    return sorted(tuple(r) for r in df.select("author_id", minute("session_start"), minute("session_end"), "n").collect())


def test_late_post_joins_two_sessions_after_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    _add_json(spark, folder, _posts((1, 7, 0), (2, 7, 29.5), (3, 7, 59.5), (4, 8, 10)))
    # 30 minutes after the post before it, a post opens a new session.
    assert _spans(sessions.author_posting_sessions(spark, folder)) == [(7, 0, 29.5, 2), (7, 59.5, 59.5, 1), (8, 10, 10, 1)]
    _add_json(spark, folder, _posts((5, 7, 45), (1, 7, 0)))  # a late post and a redelivered one
    assert _spans(sessions.author_posting_sessions(spark, folder)) == [(7, 0, 59.5, 4), (8, 10, 10, 1)]


def test_sessions_of_a_split_feed_equal_sql_over_the_whole(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    posts = read_table(spark, small_dir, "posts")
    middle = posts.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for half in (F.col("received_at") <= middle, F.col("received_at") > middle):
        (posts.filter(half).write.mode("append").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder))
        found = sessions.author_posting_sessions(spark, folder)
    assert same_rows(spark_rows(found), duck_rows(small_dir, sessions.AUTHOR_POSTING_SESSIONS_SQL))


def test_stream_keeps_running_until_stopped(spark):
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    _add_json(spark, folder, _posts((1, 7, 0)))
    query = sessions.follow_posts(spark, folder, every="200 milliseconds")
    try:
        query.processAllAvailable()
        _add_json(spark, folder, _posts((2, 7, 5)))
        until = time.time() + 60
        while (found := _spans(sessions.current_sessions(spark, folder))) != [(7, 0, 5, 2)] and time.time() < until:
            time.sleep(0.2)
        assert query.isActive and found == [(7, 0, 5, 2)]
    finally:
        query.stop()


def test_temperature_report_keeps_station_names(spark):
    odd = ['A,1', ' B "x" ', "C\\", "D\r\nE", "é"]
    rows = [(name, "20250101", element, reading, None, None, "S", None)
            for name in odd for element, reading in (("TMIN", -50), ("TMIN", -9999), ("TMIN", 0), ("TMAX", 100), ("TMAX", None), ("tmax", 900))]
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    (spark.createDataFrame(rows, schemas.BY_NAME["weather_obs"]).write.mode("append").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    target = tempfile.mkdtemp(prefix="quarry-report-") + "/report"
    for _ in range(2):  # a second run leaves one newest report
        found = [tuple(r) for r in weather.station_temperature_report(spark, folder, target).collect()]
    assert found == [line for name in sorted(odd) for line in (
        (name, "TMIN", f"{name} minimum temperature: 23.00 F"), (name, "TMAX", f"{name} has maximum temperature:  50.00 F"))]
    newest = spark.read.parquet(f"{target}_finished").agg(F.max("run")).first()[0]
    assert [r[0] for r in spark.read.option("lineSep", " F\n").text(newest).collect()] == [line[:-2] for _, _, line in found]


def test_jobs_read_text_where_there_is_no_parquet(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="quarry-text-")
    for name in ("friends", "posts"):
        (read_table(spark, small_dir, name).write.option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(f"{folder}/{name}.csv"))
        stored, text = read_table(spark, small_dir, name), read_table(spark, folder, name)
        assert text.schema == stored.schema and text.exceptAll(stored).isEmpty() and stored.exceptAll(text).isEmpty()
    assert spark_rows(people.friends_by_age(spark, folder)) == spark_rows(people.friends_by_age(spark, small_dir))


def test_moderation_scores_each_post_once_across_restarts(spark):
    def post(i, text, flagged):
        return (i, T0, T0, i % 3, "en", text, flagged)

    reviewed = [post(i, "win cash now #bot" if i % 2 else f"a walk by lake {i}", i % 2 == 1) for i in range(40)]
    folder = write_tables(spark, {"posts": reviewed + [post(100, "win cash now #bot", None), post(101, None, None)]})
    first = {r.post_id: r for r in moderation.moderate_unreviewed_posts(spark, folder).collect()}
    assert set(first) == {100, 101} and first[100].prediction
    more = [post(100, "win cash now #bot", None), post(102, "win cash now #bot", None), post(103, "a walk by lake 4", None)]
    spark.createDataFrame(more, schemas.BY_NAME["posts"]).write.mode("append").parquet(f"{folder}/posts.parquet")
    rows = moderation.moderate_unreviewed_posts(spark, folder).collect()
    assert sorted(r.post_id for r in rows) == [100, 101, 102, 103]
    by_id = {r.post_id: r for r in rows}
    assert by_id[102].probability == first[100].probability and not by_id[103].prediction


def test_random_folds_spread_equal_rows_and_ignore_storage(spark):
    rows = spark.createDataFrame([(1, 5)] * 300 + [(i, 3) for i in range(200)], "a int, b int")
    folds = lambda df: sorted(tuple(r) for r in random_folds(df, 5, 7).collect())
    found = folds(rows.repartition(3))
    assert found == folds(rows.coalesce(1)) and len(found) == 500
    assert {fold for a, b, fold in found if b == 5} == {1, 2, 3, 4, 5}


def test_cross_validation_scores_the_same_rows_for_every_regularization(spark, small_dir):
    found = models.als_cross_validation(spark, small_dir, (0.1, 0.5), folds=2).collect()
    assert len({r.n_scored for r in found}) == 1 and found[0].n_scored > 0
    assert [r.chosen for r in found].count(True) == 1
    assert min(found, key=lambda r: r.rmse).chosen
    saved = sorted(glob.glob(table_path(spark, small_dir, "als_model") + "/*"))
    assert ALSModel.load(saved[-1]).rank == 10
