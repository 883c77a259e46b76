"""Streaming jobs: results equal the batch answer, and stopping and restarting with
more input in between neither loses nor repeats rows.  Inputs are made up here."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quarry.operators.upsert import merge_latest
from quarry.plans import ingest
from quarry.sources import schemas
from quarry.streaming import logs
from quarry.streaming import posts as post_jobs

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def _posts(start, count):
    rows = []
    for i in range(start, start + count):
        t = T0 + dt.timedelta(seconds=7 * i)
        text = f"post {i} #t{i % 3} #T{i % 2}" + (" #bot" if i % 5 == 0 else "")
        rows.append((i, t, t + dt.timedelta(seconds=2), i % 4, "en", text, None))
    return rows


def _append(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.BY_NAME[name]).coalesce(1).write.mode("append").parquet(
        f"{folder}/{name}.parquet")


def test_post_ingestion_resumes_exactly_once(spark):
    folder = tempfile.mkdtemp(prefix="quarry-stream-")
    first = _posts(0, 40)
    _append(spark, folder, "posts", first + first[:5])  # redelivered copies
    assert post_jobs.ingest_posts_stream(spark, folder).count() == 40
    second = _posts(40, 30)
    _append(spark, folder, "posts", second + first[10:12])  # late redeliveries of old posts
    out = post_jobs.ingest_posts_stream(spark, folder)
    ids = [r.post_id for r in out.collect()]
    assert sorted(ids) == list(range(70))
    # A run with nothing new changes nothing.
    assert post_jobs.ingest_posts_stream(spark, folder).count() == 70


def test_trending_after_restart_equals_one_run(spark):
    split = tempfile.mkdtemp(prefix="quarry-stream-")
    whole = tempfile.mkdtemp(prefix="quarry-stream-")
    rows = _posts(0, 60)
    _append(spark, split, "posts", rows[:25])
    post_jobs.trending_hashtags(spark, split, k=2)
    _append(spark, split, "posts", rows[25:])
    resumed = sorted(tuple(r) for r in post_jobs.trending_hashtags(spark, split, k=2).collect())
    _append(spark, whole, "posts", rows)
    once = sorted(tuple(r) for r in post_jobs.trending_hashtags(spark, whole, k=2).collect())
    assert resumed == once and resumed


def test_running_action_counts_survive_restart(spark):
    folder = tempfile.mkdtemp(prefix="quarry-stream-")
    t = T0

    def line(i, action):
        return (i, t + dt.timedelta(seconds=i),
                f'{{"time":"2026-11-02T00:00:{i % 60:02d}Z","action":"{action}","user_id":1,"latency_ms":{i}}}')

    batch1 = [line(i, "view" if i % 2 else "CLICK") for i in range(10)]
    _append(spark, folder, "app_logs", batch1 + batch1[:2])
    logs.running_action_counts(spark, folder)
    batch2 = [line(i, "open") for i in range(10, 14)] + [(99, t, "not json")]
    _append(spark, folder, "app_logs", batch2)
    got = {r.action: r.n for r in logs.running_action_counts(spark, folder).collect()}
    assert got == {"view": 5, "click": 5, "open": 4}


def test_movie_popularity_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="quarry-stream-")
    rows = [(u, m, r, 100 + u) for u, m, r in [(1, 1, 5), (1, 1, 5), (2, 1, None), (3, 2, 10), (4, 3, 1)]]
    _append(spark, folder, "movie_ratings", rows[:2])
    ingest.streaming_movie_popularity(spark, folder)
    _append(spark, folder, "movie_ratings", rows[2:])
    got = {r.movie_id: r.n for r in ingest.streaming_movie_popularity(spark, folder).collect()}
    assert got == {1: 3, 2: 1, 3: 1}


def test_upsert_ignores_batch_order_and_reruns(spark):
    cols = "user_id long, movie_id long, rating int, rated_at timestamp"
    a = spark.createDataFrame([(1, 1, 3, T0), (1, 2, 4, T0)], cols)
    b = spark.createDataFrame([(1, 1, 5, T0 + dt.timedelta(days=1)), (1, 2, 2, T0)], cols)
    c = spark.createDataFrame([(1, 1, 1, T0 - dt.timedelta(days=1))], cols)

    def apply(*batches):
        state = None
        for batch in batches:
            state = merge_latest(state, batch)
        return sorted(tuple(r) for r in state.collect())

    want = apply(a, b, c)
    assert apply(c, b, a) == want
    assert apply(a, b, b, c, a) == want
    assert dict(((r[0], r[1]), r[2]) for r in want) == {(1, 1): 5, (1, 2): 4}


def test_hashtag_windows_count_late_posts(spark):
    folder = tempfile.mkdtemp(prefix="quarry-stream-")
    on_time = [(1, T0, T0, 1, "en", "#x", None)]
    late = [(2, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(hours=2), 2, "en", "#x #y", None)]
    _append(spark, folder, "posts", on_time)
    post_jobs.sliding_hashtag_counts(spark, folder)
    _append(spark, folder, "posts", late)
    rows = post_jobs.sliding_hashtag_counts(spark, folder)
    peak = rows.filter(F.col("hashtag") == "#x").agg(F.max("n")).first()[0]
    assert peak == 2
    hourly = {(r.hashtag, r.n, r.n_authors) for r in post_jobs.hashtag_hourly_authors(spark, folder).collect()}
    assert hourly == {("#x", 2, 2), ("#y", 1, 1)}
