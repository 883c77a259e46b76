"""Users who fell silent after an error, and distances over a whole graph.  All rows are made up here."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pandas as pd
import pytest

from quarry.plans import heroes
from quarry.sources import schemas
from quarry.streaming import silent_users
from tables import write_tables

T0 = dt.datetime(2026, 11, 2)


def _line(i, second, user, level):
    at = (T0 + dt.timedelta(seconds=second)).isoformat()
    return (i, T0, f'{{"time":"{at}Z","action":"View","user_id":{user},"level":"{level}"}}')


def test_silence_is_found_whatever_the_order_of_arrival(spark):
    draw = random.Random(2)
    events = [(i, draw.randint(0, 3_000), draw.choice([1, 2, 3, 4, "null"]), draw.choice(["ERROR", "error", "info"])) for i in range(120)]
    events += [(200, 4_000, 9, "error"), (201, 4_100, 9, "info"), (202, 4_200, 9, "error"), (203, 4_301, 9, "info"), (204, 9_000, "null", "info")]
    draw.shuffle(events)
    folder = tempfile.mkdtemp(prefix="quarry-silence-")
    for first in (0, 50, 100):
        rows = [_line(*e) for e in events[first:first + 50]]
        spark.createDataFrame(rows, schemas.BY_NAME["app_logs"]).coalesce(1).write.mode("append").parquet(f"{folder}/app_logs.parquet")
        found = silent_users.users_lost_after_error(spark, folder, timeout_seconds=100)
        seen = events[:first + 50]
        end = max(e[1] for e in seen) - 100
        wanted = {i for i, at, user, level in seen if level.lower() == "error" and user != "null" and at <= end
                  and not any(u == user and at < other <= at + 100 for _, other, u, _ in seen)}
        assert {r.log_id for r in found.collect()} == wanted
    assert 202 in wanted and 200 not in wanted


def test_sessions_join_in_any_order():
    sessions = [(1, 1, ["a"]), (5, 5, []), (9, 9, ["b"]), (9, 9, ["c"]), (14, 14, ["d"])]
    for _ in range(20):
        random.Random(_).shuffle(sessions)
        first = silent_users.join_sessions(sessions[:3], 4)
        joined = silent_users.join_sessions(first + sessions[3:], 4)
        assert [(s[0], s[1], sorted(s[2])) for s in joined] == [(1, 9, ["b", "c"]), (14, 14, ["d"])]


def test_one_call_handles_many_users(spark):
    class Stored:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    sessions = silent_users.Sessions(10)
    sessions.state = Stored()

    def call(*events):
        frame = pd.DataFrame(events, columns=["known", "user_id", "at", "error", "log_id", "action"])
        out, = sessions.handleInputRows((0,), iter([frame]), None)
        return {u: [e["log_id"] for e in lost] for u, lost in zip(out["user_id"], out["lost"])}

    assert call((True, 1, 5, True, 50, "view"), (True, 2, 5, True, 51, "view")) == {1: [50], 2: [51]}
    assert call((True, 1, 15, False, 52, "view")) == {1: []}
    assert call((True, 2, 16, False, 53, "view")) == {2: [51]}


def _exact(lines):
    out = {}
    for _, line in lines:
        first, *others = line.split()
        out.setdefault(first, set()).update(others)
    hops = Counter()
    for source in out:
        seen, level, depth = {source}, {source}, 0
        while level:
            level = {w for v in level for w in out.get(v, ())} - seen
            seen |= level
            depth += 1
            hops[depth] += len(level)
    return [(h, sum(hops[i] for i in range(1, h + 1)), sum(i * hops[i] for i in range(1, h + 1)) / sum(hops[i] for i in range(1, h + 1)))
            for h in sorted(hops) if hops[h]]


def test_separation_of_small_and_of_sketched_graphs(spark):
    def profile(lines):
        return [tuple(r) for r in heroes.hero_separation_profile(spark, write_tables(spark, {"hero_graph": lines})).collect()]

    assert profile([(1, "1 2"), (2, "2 3")]) == [(1, 2, 1.0), (2, 3, pytest.approx(4 / 3))]
    assert profile([(1, "1 1"), (2, "5")]) == []
    draw = random.Random(4)
    lines = [(v, f"{v} {' '.join(str(draw.randint(0, 2_999)) for _ in range(3))}") for v in range(3_000)]
    found, wanted = profile(lines), _exact(lines)
    assert abs(len(found) - len(wanted)) <= 2 and len(found) <= len(wanted)
    for (_, pairs, mean), (_, exact, exact_mean) in zip(found, wanted):
        assert pairs == pytest.approx(exact, rel=0.05) and mean == pytest.approx(exact_mean, rel=0.05)
