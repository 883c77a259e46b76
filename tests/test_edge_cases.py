"""Hand-worked edge cases on tiny tables built by the tests (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tables import write_tables
from quarry.functions import normalized_tokens, space_tokens
from quarry.operators import graph
from quarry.plans import heroes, ingest, models, people, ratings, spend, text, weather
from quarry.streaming import posts as post_jobs


def test_truncated_friend_average(spark):
    d = write_tables(spark, {"friends": [(1, "Ana", 30, 3), (2, "Bo", 30, 4), (3, None, None, 9)]})
    assert [tuple(r) for r in people.friends_by_age(spark, d).collect()] == [(30, 3)]


def test_initial_keeps_case_and_leading_blank(spark):
    d = write_tables(spark, {"friends": [(1, " ana", 20, 10), (2, "ana", 20, 4), (3, "Ana", 20, 7), (4, "", 20, 1)]})
    got = [tuple(r) for r in people.friends_by_initial(spark, d).collect()]
    assert got == [(" ", 10), ("A", 7), ("a", 4)]


def test_under_21_is_strict_and_teenagers_inclusive(spark):
    d = write_tables(spark, {"friends": [(1, "a", 21, 1), (2, "b", 20, 1), (3, "c", 13, 1), (4, "d", 19, 1),
                                         (5, "e", 12, 1), (6, "f", None, 1)]})
    assert sorted(r.person_id for r in people.people_under_21(spark, d).collect()) == [2, 3, 4, 5]
    assert sorted(r.person_id for r in people.teenagers_sql(spark, d).collect()) == [3, 4]


def test_min_temperature_in_fahrenheit(spark):
    rows = [("S1", "20250101", "TMIN", -50, None, None, None, None),
            ("S1", "20250102", "TMIN", 100, None, None, None, None),
            ("S1", "20250102", "TMAX", -200, None, None, None, None),
            ("S1", "20250103", "TMIN", -9999, None, None, None, None)]
    d = write_tables(spark, {"weather_obs": rows})
    got = weather.min_temperature_by_station(spark, d).collect()
    assert [(r.station_id, r.min_reading, r.temp_f) for r in got] == [("S1", -50, Decimal("23.00"))]


def test_precipitation_raw_and_converted(spark):
    rows = [("S1", "20250101", "PRCP", 0, None, None, None, None),
            ("S1", "20250102", "PRCP", 100, None, None, None, None)]
    d = write_tables(spark, {"weather_obs": rows})
    r = weather.precipitation_extremes_by_station(spark, d).first()
    assert (r.min_raw, r.max_raw, r.min_f, r.max_f) == (0, 100, Decimal("32.00"), Decimal("50.00"))


def test_space_and_word_splitting(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("Don't stop.",)], "t string")
    got = [r[0] for r in df.select(space_tokens(F.col("t"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["Don't", "stop."]]
    norm = df.select(normalized_tokens(F.col("t"))).collect()[3][0]
    assert norm == ["don", "t", "stop"]


def test_word_count_counts_empty_tokens(spark):
    d = write_tables(spark, {"book_lines": [(1, 1, " a  b  "), (1, 2, ""), (1, 3, "  ")]})
    got = {r.word: r.n for r in text.word_count_raw(spark, d).collect()}
    assert got == {"": 3, "a": 1, "b": 1}


def test_spender_extremes_tie_rules(spark):
    rows = [(1, 9, Decimal("5.00")), (2, 9, Decimal("5.00")), (3, 9, Decimal("9.00")), (4, 9, Decimal("4.00")),
            (4, 9, Decimal("5.00")), (5, 9, None)]
    d = write_tables(spark, {"customer_orders": rows})
    got = {r.kind: (r.customer_id, r.total) for r in spend.spender_extremes(spark, d).collect()}
    assert got == {"lowest": (1, Decimal("5.00")), "highest": (4, Decimal("9.00"))}


def _ratings(rows):
    return [(u, m, r, 1_600_000_000 + i) for i, (u, m, r) in enumerate(rows)]


def test_connection_counts_and_degrees(spark):
    d = write_tables(spark, {"hero_graph": [(1, "1 2"), (2, "2 1"), (3, "3")],
                             "hero_names": [(1, '1 "ONE"'), (2, '2 "TWO"'), (3, '3 "THREE"')]})
    counts = {r.hero_id: r.n for r in heroes.hero_connection_counts(spark, d).collect()}
    assert counts == {1: 1, 2: 1, 3: 0}
    top = {r.hero_id: r.degree for r in heroes.hero_top_degrees(spark, d).collect()}
    assert top == {1: 2, 2: 2}


def test_names_parsing_rules(spark):
    lines = [(1, ""), (2, "# comment"), (3, '5 "A"'), (4, '5 "B "JR""'), (5, "6 NOQUOTE"), (6, ' 7  "" '),
             (7, "x \"Y\""), (8, "8")]
    d = write_tables(spark, {"hero_names": lines})
    got = {r.hero_id: r.name for r in heroes.parse_hero_names(spark, d).collect()}
    assert got == {5: 'B "JR"', 7: ""}


def test_degrees_of_separation(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)], "src long, dst long")
    assert tuple(graph.degrees_of_separation(edges, 1, 4).first()) == (2, 2)
    assert tuple(graph.degrees_of_separation(edges, 1, 5).first()) == (3, 1)
    assert tuple(graph.degrees_of_separation(edges, 5, 1).first()) == (None, 0)
    assert tuple(graph.degrees_of_separation(edges, 3, 3).first()) == (0, 0)


def test_unknown_user_gets_no_recommendations(spark):
    rows = [(u, m, 1 + (u * m) % 5) for u in range(1, 8) for m in range(1, 8)]
    d = write_tables(spark, {"movie_ratings": _ratings(rows), "movies": [(1, "A", None)]})
    got = models.als_recommendations(spark, d, users=(3, 999), k=4).collect()
    assert {r.user_id for r in got} == {3}
    assert [r.rank for r in got] == [1, 2, 3, 4]


def test_sliding_window_example(spark):
    t0 = dt.datetime(2026, 11, 2, 0, 0, 0)
    posts = [(1, t0, t0, 7, "en", "#a #a #A #a! x#b", None),
             (1, t0, t0, 7, "en", "#a #a #A #a! x#b", None)]
    d = write_tables(spark, {"posts": posts})
    rows = post_jobs.sliding_hashtag_counts(spark, d).collect()
    ends = {(r.hashtag, r.n) for r in rows}
    assert ends == {("#a", 2), ("#A", 1), ("#a!", 1)}
    seconds = sorted({int((r.window_end - t0).total_seconds()) for r in rows})
    assert seconds == list(range(1, 301))


def test_missing_title_is_null(spark):
    d = write_tables(spark, {"movie_ratings": _ratings([(1, 5, 3), (2, 5, 4), (1, 6, 2)]),
                             "movies": [(6, "Six", None)]})
    got = [(r.movie_id, r.title, r.n) for r in ratings.top_movies_with_titles(spark, d).collect()]
    assert got == [(5, None, 2), (6, "Six", 1)]


def test_holdout_range_past_first_ten(spark):
    d = write_tables(spark, {"movie_ratings": _ratings([(1, m, 3) for m in range(12)])})
    got = models.holdout_split_per_user(spark, d, start=11, stop=20).collect()
    assert sum(r.split == "test" for r in got) == 2 and len(got) == 12
    assert sorted(r.position for r in got) == list(range(1, 13))


def test_holdout_cap(spark):
    rows = [(u, m, 3) for u in (1, 2) for m in range(5)]
    d = write_tables(spark, {"movie_ratings": _ratings(rows)})
    got = models.holdout_split_per_user(spark, d, start=1, stop=3, max_test=4).collect()
    tests = sorted((r.user_id, r.position) for r in got if r.split == "test")
    assert tests == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_people_strict_mode_fails_on_quarantine(spark):
    d = write_tables(spark, {"friends": [(1, "a", 30, 1), (2, None, 30, 1)]})
    assert ingest.ingest_people(spark, d).count() == 1
    with pytest.raises(ingest.QuarantineError):
        ingest.ingest_people(spark, d, strict=True)


def test_weather_dates_must_be_real(spark):
    rows = [("S", "20250230", "TMAX", 1, None, None, None, None), ("S", "2025011", "TMAX", 1, None, None, None, None),
            ("S", "20250101", "TMAX", 1, None, None, None, None), ("S", "20250101", "TMAX", 1, None, None, None, None)]
    d = write_tables(spark, {"weather_obs": rows})
    got = ingest.ingest_weather_readings(spark, d).collect()
    assert [(r.obs_date, r.reading) for r in got] == [(dt.date(2025, 1, 1), 1)]


def test_catalog_year_and_genres(spark):
    movies = [(1, "  Heat, The (1995)  ", "Action|Crime"), (2, "No Year", None), (3, "Odd (19x5)", "(no genres listed)")]
    d = write_tables(spark, {"movies": movies})
    got = {r.movie_id: (r.title, r.year, r.genres) for r in ingest.ingest_movie_catalog(spark, d).collect()}
    assert got == {1: ("Heat, The (1995)", 1995, ["Action", "Crime"]), 2: ("No Year", None, []),
                   3: ("Odd (19x5)", None, [])}


def test_ratings_ingest_quarantines_and_is_idempotent(spark):
    rows = [(1, 1, 5, 100), (1, 1, 5, 100), (1, 1, 4, 200), (None, 1, 3, 1), (2, 2, 6, 1), (2, 2, None, 1)]
    d = write_tables(spark, {"movie_ratings": rows})
    first = sorted(tuple(r) for r in ingest.ingest_movie_ratings(spark, d).collect())
    second = sorted(tuple(r) for r in ingest.ingest_movie_ratings(spark, d).collect())
    assert first == second and len(first) == 2


def test_invalid_log_lines_are_quarantined(spark):
    from quarry.streaming import logs
    t = dt.datetime(2026, 11, 2, 1, 0, 0)
    # Made-up log lines covering valid, offset, truncated, plain-text and missing-field cases.
    lines = [(1, t, '{"time":"2026-11-02T00:00:01.5Z","action":"VIEW","user_id":5,"level":"info","latency_ms":3}'),
             (2, t, '{"time":"2026-11-02T00:00:02+01:00","action":"open"}'),
             (3, t, '{"action":"view","time":"2026-11-02T00:00:03Z","user_id":2'),
             (4, t, "2026-11-02 00:00:04 INFO worker checkpoint ok"),
             (5, t, '{"action":"view","user_id":2}'),
             (6, t, '{"time":"2026-11-02 00:00:06","action":"view"}')]
    d = write_tables(spark, {"app_logs": lines})
    events = {r.log_id: r for r in logs.ingest_app_logs(spark, d).collect()}
    assert set(events) == {1, 2}
    assert events[1].action == "view" and events[1].latency_ms == 3
    assert events[2].event_time == dt.datetime(2026, 11, 1, 23, 0, 2)
    assert sorted(r.log_id for r in logs.app_log_quarantine(spark, d).collect()) == [3, 4, 5, 6]
