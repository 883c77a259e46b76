"""Tables stored for later joins, lookups and summaries, and samples of fixed size.  Small tables are made up here."""

import statistics
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import dumps, latency, ratings, spend
from quarry.sources import latest_table
from quarry.streaming.logs import valid_events
from tables import write_tables


def test_tables_laid_out_by_user_are_joined_in_place(spark, small_dir):
    joined = ratings.publish_ratings_by_user(spark, small_dir, ("r_by_user", "v_by_user"), buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    again = ratings.publish_ratings_by_user(spark, small_dir, ("r_by_user", "v_by_user"), buckets=4)
    assert again.count() == spark.read.parquet(f"{small_dir}/movie_ratings.parquet").count()
    assert spark.table("v_by_user").exceptAll(spark.read.parquet(f"{small_dir}/viewers.parquet")).isEmpty()


def test_a_lookup_reads_few_files(spark):
    rows = [(int(200 * (i * 0.618 % 1) ** 2), 37 if i % 10 == 0 else i % 97, i % 6, i) for i in range(6_000)]
    folder = write_tables(spark, {"movie_ratings": rows})
    index = ratings.rating_lookup_files(spark, folder, files=36).collect()
    assert sum(f.n_rows for f in index) == 6_000 and max(f.n_rows for f in index) <= 3 * 6_000 / len(index)
    for key, low, high in ((0, "min_user_id", "max_user_id"), (1, "min_movie_id", "max_movie_id")):
        read = [sum(f[low] <= value <= f[high] for f in index) for value in {r[key] for r in rows}]
        assert statistics.mean(read) <= 0.3 * len(index)
    for ids in ({"user_id": 8}, {"movie_id": 37}, {"user_id": 8, "movie_id": 37}, {"user_id": -1}):
        found = ratings.look_up_ratings(spark, folder, **ids)
        wanted = [r for r in rows if all(r[("user_id", "movie_id").index(k)] == v for k, v in ids.items())]
        assert sorted(tuple(r) for r in found.select("user_id", "movie_id", "rating", "rated_at").collect()) == sorted(wanted)
    assert len(ratings.look_up_ratings(spark, folder, user_id=8).inputFiles()) <= 12


def test_the_audit_sample_has_a_fixed_size_and_follows_the_amounts(spark):
    amounts = [Decimal("9.00")] + [Decimal("1.00")] * 9 + [Decimal("-5.00"), Decimal("0.00"), None]
    folders = [write_tables(spark, {"customer_orders": [(1, 2, a) for a in some]}, parts) for some, parts in ((amounts, 1), (amounts[::-1], 3))]
    draws = [[tuple(r) for r in spend.purchase_audit_sample(spark, folder, size=4, seed=3).collect()] for folder in folders]
    assert draws[0] == draws[1] and [r[0] for r in draws[0]] == [1, 2, 3, 4]
    everything = spend.purchase_audit_sample(spark, folders[0], size=50).collect()
    assert sorted(r.amount for r in everything) == sorted(amounts[:10])
    first = [spend.purchase_audit_sample(spark, folders[0], size=1, seed=seed).first().amount for seed in range(80)]
    assert 20 <= sum(a == 9 for a in first) <= 60  # half of all amounts are in one line


def test_percentiles_of_any_period_come_from_the_same_summaries(spark, small_dir):
    summaries = latency.hourly_latency_summaries(spark, small_dir)
    events = valid_events(spark.read.parquet(f"{small_dir}/app_logs.parquet").dropDuplicates(["log_id"])).filter("latency_ms is not null").collect()
    for hours in (1, 6):
        rows = latency.rolling_percentiles(summaries, hours).collect()
        for row in rows:
            inside = sorted(e.latency_ms for e in events if e.action == row.action
                            and 0 < (row.period_end - e.event_time).total_seconds() <= hours * 3_600)
            assert len(inside) == row.n
            for value, share in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
                low, high = inside.index(value) + 1, row.n - inside[::-1].index(value)
                assert low - 0.005 * row.n - 1 <= share * row.n <= high + 0.005 * row.n + 1
        assert len(rows) > 10


def test_rejected_lines_keep_their_text_and_file(spark):
    folder = tempfile.mkdtemp(prefix="quarry-dumps-")
    tabbed = ["1\t7\t5\t100", "1\t7\t6\t100", "1\t7\t\t100", "1\t7\t5", "x\t7\t5\t1", "", "1\t7\t5\t99999999999999999999"]
    coloned = ["3::8::1::-5", "3::8::1::5::9", "3:8::1::5", " 3::8::1::5"]
    titles = ["7|A | B  ", "8|", "no title", "x|y"]
    for name, lines in (("tabbed", tabbed), ("coloned", coloned), ("titles", titles)):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{folder}/{name}")
    good = dumps.import_rating_dumps(spark, *(f"{folder}/{name}" for name in ("tabbed", "coloned", "titles")), f"{folder}/out")
    assert sorted(tuple(r) for r in good.collect()) == [(1, 7, 5, 100, "A | B  "), (3, 8, 1, -5, "")]
    bad = latest_table(spark, f"{folder}/out/rejected").collect()
    assert sorted(r.line for r in bad) == sorted(tabbed[1:] + coloned[1:])
    assert all(("/tabbed/" if r.line in tabbed else "/coloned/") in r.file for r in bad)
