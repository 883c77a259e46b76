"""Users who met an error and then went silent, kept per user across batches.

A user's events fall into sessions: spans of time in which no pause is longer than the timeout.  An
error was the end of the visit exactly if it stands at the last instant of a session.  So the state
of a user is the list of sessions with the errors at their ends, whatever the number of events, and
events may arrive in any order and however late: they extend, join or begin sessions.

Most users have few events, so handing them over one by one would cost more than the work on them.
A hash deals users into groups; the state of a group holds the sessions of each of its users.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.streaming import logs, runtime

#: Errors at the last instant of a session are (log_id, action) pairs.
_ERRORS = "array<struct<log_id:bigint,action:string>>"
_STATE = f"sessions array<struct<known:boolean,user_id:bigint,first:bigint,last:bigint,errors:{_ERRORS}>>"
_OUTPUT = "known boolean, user_id long, latest timestamp, lost array<struct<at:timestamp,log_id:bigint,action:string>>"
_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Groups of users; a stored state is only valid for the number it began with.
GROUPS = 1 << 12


def join_sessions(sessions: list[tuple], timeout: int) -> list[tuple]:
    """Sessions ``(first, last, errors)`` in any order, joined where the pause is ``timeout`` or less."""
    joined: list[tuple] = []
    for first, last, errors in sorted(sessions, key=lambda s: s[:2]):
        if not joined or first - joined[-1][1] > timeout:
            joined.append((first, last, errors))
        elif last > joined[-1][1]:
            joined[-1] = (joined[-1][0], last, errors)
        elif last == joined[-1][1]:
            joined[-1] = (*joined[-1][:2], joined[-1][2] + errors)
    return joined


class Sessions(StatefulProcessor):
    """One row per batch and user with events in it: the latest event and the errors that ended a session."""

    def __init__(self, timeout_us: int):
        self.timeout = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("sessions", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = defaultdict(list)
        if self.state.exists():
            for known, user, first, last, errors in self.state.get()[0]:
                found[known, user].append((first, last, [tuple(e) for e in errors]))
        seen = set()
        for frame in rows:
            arrived = set()
            for known, user, at, error, log_id, action in zip(*(frame[c].tolist() for c in ("known", "user_id", "at", "error", "log_id", "action"))):
                found[known, user].append((at, at, [(log_id, action)] if error else []))
                arrived.add((known, user))
            for user in arrived:
                found[user] = join_sessions(found[user], self.timeout)
            seen |= arrived
        self.state.update(([(*user, *session) for user, sessions in found.items() for session in sessions],))
        users = sorted(seen)
        yield pd.DataFrame({
            "known": [known for known, _ in users], "user_id": [user for _, user in users],
            "latest": [pd.Timestamp(found[user][-1][1], unit="us") for user in users],
            "lost": [[{"at": pd.Timestamp(last, unit="us"), "log_id": i, "action": a} for _, last, errors in found[user] for i, a in errors]
                     for user in users]})

    def close(self) -> None:
        pass


def users_lost_after_error(spark: SparkSession, tables_dir: str, timeout_seconds: int = 7_200) -> DataFrame:
    """Errors after which their user did nothing for ``timeout_seconds``: ``(log_id, user_id, event_time, action)``.

    An event at the error's own time does not count, one exactly ``timeout_seconds`` later does.
    Errors less than that before the latest event of all are still undecided and left out.
    """
    out, checkpoint = runtime.job_paths(spark, tables_dir, f"silent_user_groups_{timeout_seconds}")
    events = logs.valid_events(logs.log_stream(spark, tables_dir)).select(
        F.col("user_id").isNotNull().alias("known"), F.coalesce("user_id", F.lit(0)).alias("user_id"), F.unix_micros("event_time").alias("at"),
        (F.col("user_id").isNotNull() & F.coalesce(F.lower("level") == "error", F.lit(False))).alias("error"), "log_id", "action")
    group = F.pmod(F.xxhash64("known", "user_id"), F.lit(GROUPS)).alias("group")
    users = events.withColumn("group", group).groupBy("group").transformWithStateInPandas(
        Sessions(timeout_seconds * 1_000_000), outputStructType=_OUTPUT, outputMode="Update", timeMode="None")
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")  # the only one with such state
    try:
        runtime.write_batches(users, {"users": (out, lambda batch: batch)}, checkpoint)
    finally:
        spark.conf.set(_STORE, before) if before else spark.conf.unset(_STORE)
    found = runtime.read_batches(spark, out, ["batch_id", "known", "user_id", "latest", "lost"])
    newest = found.groupBy("known", "user_id").agg(F.max_by(F.struct("latest", "lost"), "batch_id").alias("now"))
    end = found.agg((F.max("latest") - F.expr(f"interval {timeout_seconds} seconds")).alias("_end"))
    lost = newest.filter("known").select("user_id", F.explode("now.lost").alias("e"))
    return (lost.join(F.broadcast(end), F.col("e.at") <= F.col("_end"))  # one row
            .select("e.log_id", "user_id", F.col("e.at").alias("event_time"), "e.action"))


# The same result in SQL (DuckDB dialect) over the raw tables as views; tests compare the job with it.
USERS_LOST_AFTER_ERROR_SQL = f"""
WITH {logs.VALID_EVENTS}
SELECT log_id, user_id, event_time, action FROM ev AS e
WHERE lower(level) = 'error' AND user_id IS NOT NULL
  AND event_time <= (SELECT max(event_time) FROM ev) - INTERVAL 2 HOUR
  AND NOT EXISTS (SELECT 1 FROM ev AS o WHERE o.user_id = e.user_id AND o.event_time > e.event_time
                                          AND o.event_time <= e.event_time + INTERVAL 2 HOUR)"""
