"""Response times of the application, from stored hourly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans._common import publish, table
from quarry.streaming.logs import valid_events

#: Size of a quantile sketch.  The rank of an answer is off by about 2.3 / SKETCH ** 0.97 of the
#: values, 0.14 percent; up to so many values a sketch is exact.
SKETCH = 2_000


def hourly_latency_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per action and UTC hour: ``(action, hour, n, sketch)`` of its latencies."""
    events = valid_events(table(spark, tables_dir, "app_logs").dropDuplicates(["log_id"])).filter("latency_ms is not null")
    summaries = events.groupBy("action", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("latency_ms").cast("long"), SKETCH).alias("sketch"))
    return publish(spark, tables_dir, "hourly_latency", summaries)


def rolling_percentiles(summaries: DataFrame, hours: int) -> DataFrame:
    """Median, 95th and 99th percentile of every action over the ``hours`` before each full hour.

    Answered from the summaries alone; periods at the edges hold fewer hours.
    """
    ends = F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.timestamp_seconds(F.unix_seconds("hour") + h * 3_600))
    merged = (summaries.withColumn("period_end", F.explode(ends)).groupBy("action", "period_end")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    return merged.select("action", "period_end", "n", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))))


def latency_percentiles_rolling(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Response times per action over the last ``hours``, at every full hour."""
    return rolling_percentiles(hourly_latency_summaries(spark, tables_dir), hours)
