"""Application log events: parsing and the streaming jobs over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import schemas
from quarry.streaming import runtime

# An ISO-8601 instant with a 'Z' or a numeric UTC offset.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def parse_events(logs: DataFrame) -> DataFrame:
    """``logs`` plus ``valid`` and the parsed fields of each JSON line.

    A line is valid when it is one complete JSON object with an ISO-8601 ``time``
    carrying a zone, and a non-null ``action``.  ``action`` is lower-cased and
    ``event_time`` is the instant in UTC.
    """
    trimmed = F.trim(F.col("line"))
    parsed = F.from_json(F.col("line"), schemas.LOG_EVENT, {"mode": "PERMISSIVE"})
    with_fields = logs.withColumn("_e", parsed)
    time_ok = F.col("_e.time").rlike(_INSTANT)
    event_time = F.when(time_ok, F.col("_e.time").try_cast("timestamp"))
    # Inside brackets, one object is an array of one; text after it makes the array invalid.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("line"), F.lit("]"))) == 1
    valid: Column = (trimmed.startswith("{") & trimmed.endswith("}") & alone
                     & event_time.isNotNull() & F.col("_e.action").isNotNull())
    return with_fields.select(
        "log_id", "received_at", "line",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        event_time.alias("event_time"),
        F.lower(F.col("_e.action")).alias("action"),
        F.col("_e.user_id").alias("user_id"),
        F.col("_e.level").alias("level"),
        F.col("_e.latency_ms").alias("latency_ms"))


EVENT_COLUMNS = ["log_id", "event_time", "received_at", "action", "user_id", "level", "latency_ms"]


def valid_events(logs: DataFrame) -> DataFrame:
    return parse_events(logs).filter("valid").select(*EVENT_COLUMNS)


def log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.drop_redelivered(runtime.stream_table(spark, tables_dir, "app_logs"), "log_id")


def ingest_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log lines into a parsed events table and a quarantine of malformed
    lines, each log id once; returns the events."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "ingest_app_logs")
    events, quarantine = f"{out}/events", f"{out}/quarantine"
    runtime.write_batches(
        parse_events(log_stream(spark, tables_dir)),
        {"events": (events, lambda b: b.filter("valid").select(*EVENT_COLUMNS)),
         "quarantine": (quarantine, lambda b: b.filter(~F.col("valid")).select("log_id", "line"))},
        checkpoint)
    return runtime.read_batches(spark, events, EVENT_COLUMNS)


def app_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines set aside by :func:`ingest_app_logs` (run it first)."""
    out, _ = runtime.job_paths(spark, tables_dir, "ingest_app_logs")
    return runtime.read_batches(spark, f"{out}/quarantine", ["log_id", "line"])


def error_log_filter_stream(spark: SparkSession, tables_dir: str, needle: str = "error") -> DataFrame:
    """Log lines containing ``needle`` (case-sensitive), each log id once."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, f"error_log_filter_{needle}")
    matches = log_stream(spark, tables_dir).filter(F.col("line").contains(needle))
    runtime.append_files(matches.select("log_id", "received_at", "line"), out, checkpoint)
    return spark.read.parquet(out).select("log_id", "received_at", "line")


def running_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of valid events per action, kept as checkpointed stream state."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "running_action_counts")
    counts = valid_events(log_stream(spark, tables_dir)).groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    runtime.replace_each_batch(counts, out, checkpoint)
    return runtime.read_latest(spark, out, ["action", "n"])


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per action and event-time hour (late events count)."""
    out, checkpoint = runtime.job_paths(spark, tables_dir, "hourly_action_counts")
    counts = (valid_events(log_stream(spark, tables_dir))
              .groupBy(F.window("event_time", "1 hour").alias("w"), "action")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "action", "n"))
    runtime.replace_each_batch(counts, out, checkpoint)
    return runtime.read_latest(spark, out, ["window_start", "action", "n"])


def log_volume_windows(spark: SparkSession, tables_dir: str, size: str = "10 minutes",
                       slide: str = "1 minute") -> DataFrame:
    """Events and summed latency per sliding event-time window, without keys."""
    tag = f"log_volume_{size}_{slide}".replace(" ", "")
    out, checkpoint = runtime.job_paths(spark, tables_dir, tag)
    counts = (valid_events(log_stream(spark, tables_dir))
              .groupBy(F.window("event_time", size, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("latency_ms").alias("total_latency_ms"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "total_latency_ms"))
    runtime.replace_each_batch(counts, out, checkpoint)
    return runtime.read_latest(spark, out, ["window_start", "window_end", "n", "total_latency_ms"])


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
VALID_EVENTS = r"""
d AS (SELECT * FROM app_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at) = 1),
p AS (SELECT log_id, received_at, line,
             CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM d),
e AS (SELECT log_id, received_at,
             json_extract_string(j, '$.time') AS t, json_extract_string(j, '$.action') AS a,
             TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
             json_extract_string(j, '$.level') AS level,
             TRY_CAST(json_extract(j, '$.latency_ms') AS BIGINT) AS latency_ms FROM p),
ev AS (SELECT log_id, CAST(CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
              received_at, lower(a) AS action, user_id, level, latency_ms
       FROM e WHERE regexp_matches(t, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
                AND a IS NOT NULL)"""

INGEST_APP_LOGS_SQL = f"WITH {VALID_EVENTS} SELECT * FROM ev"

ERROR_LOG_FILTER_STREAM_SQL = """
SELECT DISTINCT log_id, received_at, line FROM app_logs WHERE contains(line, 'error')"""

RUNNING_ACTION_COUNTS_SQL = f"WITH {VALID_EVENTS} SELECT action, count(*) AS n FROM ev GROUP BY 1"

HOURLY_ACTION_COUNTS_SQL = f"""
WITH {VALID_EVENTS} SELECT date_trunc('hour', event_time) AS window_start, action, count(*) AS n FROM ev GROUP BY 1, 2"""

LOG_VOLUME_WINDOWS_SQL = f"""
WITH {VALID_EVENTS},
w AS (SELECT unnest(generate_series(date_trunc('minute', event_time) - INTERVAL 9 MINUTE,
                                    date_trunc('minute', event_time), INTERVAL 1 MINUTE)) AS window_start,
             latency_ms FROM ev)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n,
       sum(latency_ms) AS total_latency_ms
FROM w GROUP BY 1"""
