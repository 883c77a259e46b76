"""Hashtag windows kept current from new posts equal a full recount.  All posts are made up here."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from quarry.operators import windows
from quarry.sources import schemas
from quarry.streaming import posts
from quarry.streaming.current_windows import CurrentWindows

T0 = dt.datetime(2026, 11, 2)


def _append(spark, folder, rows):
    spark.createDataFrame(rows, schemas.BY_NAME["posts"]).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")


def _post(i, second, text):
    return (i, T0 + dt.timedelta(seconds=second), T0, i % 5, "en", text, None)


def _recount(spark, folder, size=300):
    found = posts.occurrences(spark.read.parquet(f"{folder}/posts.parquet").dropDuplicates(["post_id"]))
    return windows.sliding_counts(windows.pane_counts(found, "posted_at", "hashtag", 1), "hashtag", size, 1)


def test_each_run_equals_a_full_recount(spark):
    folder, draw = tempfile.mkdtemp(prefix="quarry-windows-"), random.Random(1)
    for first in range(0, 90, 30):  # in any order of time, over two days, with redelivered copies
        rows = [_post(i, draw.choice([3_590, 90_000, 0]) + draw.randint(0, 700), draw.choice(["#a", "#b #a", "no tag", "#c #c"]))
                for i in range(first, first + 30)]
        _append(spark, folder, rows + rows[:3])
        wanted = _recount(spark, folder)
        found = posts.sliding_hashtag_counts(spark, folder)
        assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()
        top = windows.top_per_window(wanted, "window_end", "hashtag", 2)
        assert posts.trending_hashtags(spark, folder, k=2).exceptAll(top).isEmpty()


def test_a_late_post_rewrites_its_own_windows_only(spark):
    folder, state = tempfile.mkdtemp(prefix="quarry-windows-"), tempfile.mkdtemp(prefix="quarry-state-")
    now = CurrentWindows(state + "/w", "hashtag")
    panes = [[(1_000 + 40 * i, "#a", 1) for i in range(200)], [(3_600, "#a", 2)], []]
    for i, rows in enumerate(panes):
        now.update(spark.createDataFrame(rows, "pane long, hashtag string, c long"), i)
    late = now.touched(spark).filter("batch = 1").agg(F.count("*"), F.min("window_end"), F.max("window_end")).first()
    assert (late[0], late[1].timestamp(), late[2].timestamp()) == (300, 3_601, 3_900)
    everything = spark.createDataFrame(sum(panes, []), "pane long, hashtag string, c long")
    wanted = windows.sliding_counts(everything, "hashtag", 300, 1)
    found = now.read(spark, ["window_end", "hashtag", "n"])
    assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()
    # A batch that is repeated after a failure changes nothing.
    now.update(spark.createDataFrame(panes[1], "pane long, hashtag string, c long"), 1)
    found = now.read(spark, ["window_end", "hashtag", "n"])
    assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()
    _append(spark, folder, [])
    assert posts.trending_hashtags(spark, folder).count() == 0


def test_windows_stay_current_while_posts_arrive(spark):
    folder = tempfile.mkdtemp(prefix="quarry-windows-")
    _append(spark, folder, [_post(1, 5, "#a")])
    query = posts.sliding_hashtag_counts(spark, folder, every="1 second")
    try:
        query.processAllAvailable()
        _append(spark, folder, [_post(2, 6, "#a #b")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert posts.sliding_hashtag_counts(spark, folder).agg(F.max("n")).first()[0] == 2
