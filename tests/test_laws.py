"""Jobs without an exact SQL answer are held to their laws: brute-force models,
tolerances of approximate aggregates, and the quality bounds of fitted models."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import duck_rows
from quarry.operators.stats import chi_squared_sf
from quarry.plans import heroes, models, ratings, weather
from quarry.plans._common import usable_ratings
from quarry.sources import graph_text, read_table


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def _edges_py(spark, d):
    return [(r.src, r.dst) for r in graph_text.edge_list(read_table(spark, d, "hero_graph")).collect()]


def test_components_match_union_find(spark, small_dir):
    edges = _edges_py(spark, small_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    adj = graph_text.adjacency_lines(read_table(spark, small_dir, "hero_graph")).collect()
    for r in adj:
        find(r.hero_id)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: min(group) for group in members.values() for v in group}
    got = {r.hero_id: r.component for r in heroes.hero_connected_components(spark, small_dir).collect()}
    assert got == want


def test_pagerank_matches_linear_solve(spark, small_dir):
    edges = {(a, b) for a, b in _edges_py(spark, small_dir) if a != b}
    adj = graph_text.adjacency_lines(read_table(spark, small_dir, "hero_graph")).collect()
    ids = sorted({r.hero_id for r in adj} | {n for r in adj for n in r.neighbors})
    index = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[index[b], index[a]] += 1.0 / out[index[a]]
    dangling = (out == 0).astype(float)
    # rank = (1-d)/n + d * (M rank + (dangling . rank) / n), with sum(rank) = 1.
    system = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    want = np.linalg.solve(system, np.full(n, (1 - d) / n))
    got = {r.hero_id: r.rank for r in heroes.hero_pagerank(spark, small_dir).collect()}
    assert set(got) == set(ids)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for v, i in index.items():
        assert got[v] == pytest.approx(want[i], rel=1e-6)


def test_triangle_law(spark, small_dir):
    counts = [r.n for r in heroes.hero_triangle_counts(spark, small_dir).collect()]
    assert sum(counts) % 3 == 0


def test_point_split_is_repeatable_and_balanced(spark, mid_dir):
    a = models.train_test_split_points(spark, mid_dir, seed=3)
    b = models.train_test_split_points(spark, mid_dir, seed=3)
    pa = {r.point_id: r.side for r in a.collect()}
    pb = {r.point_id: r.side for r in b.repartition(7).collect()}
    assert pa == pb
    n = len(pa)
    share = sum(1 for s in pa.values() if s == 0) / n
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)


def test_sample_is_repeatable_and_sized(spark, mid_dir):
    n = read_table(spark, mid_dir, "movie_ratings").count()
    first = sorted(tuple(r) for r in models.sample_ratings(spark, mid_dir, 0.1, 5).collect())
    second = sorted(tuple(r) for r in models.sample_ratings(spark, mid_dir, 0.1, 5).collect())
    assert first == second
    assert abs(len(first) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_linear_regression_laws(spark, mid_dir):
    rows = models.linear_regression_predictions(spark, mid_dir).collect()
    points = {r.point_id: r.x for r in read_table(spark, mid_dir, "sample_points").collect()}
    xs = np.array([points[r.point_id] for r in rows])
    preds = np.array([r.prediction for r in rows])
    labels = np.array([r.label for r in rows])
    slope, intercept = np.polyfit(xs, preds, 1)
    assert np.allclose(intercept + slope * xs, preds, atol=1e-6)
    assert slope < 0
    assert np.corrcoef(preds, labels)[0, 1] ** 2 >= 0.7


@pytest.mark.parametrize("job,score", [("spam_logistic_regression", "probability"),
                                       ("spam_linear_svm", "margin"),
                                       ("spam_naive_bayes", "probability"),
                                       ("spam_decision_tree", None)])
def test_spam_classifier_laws(spark, mid_dir, job, score):
    rows = getattr(models, job)(spark, mid_dir).collect()
    labels = [r.flagged for r in rows]
    accuracy = sum(r.prediction == r.flagged for r in rows) / len(rows)
    majority = max(labels.count(True), labels.count(False)) / len(rows)
    assert accuracy >= majority
    spam = [r for r in rows if r.flagged]
    assert sum(r.prediction for r in spam) >= 0.5 * len(spam)
    if score == "probability":
        assert all((r.probability > 0.5) == r.prediction and 0 <= r.probability <= 1 for r in rows)
    if score == "margin":
        assert all((r.margin > 0) == r.prediction for r in rows)


def test_kmeans_fixed_point(spark, mid_dir):
    clusters = {r.user_id: r.cluster for r in models.viewer_kmeans(spark, mid_dir).collect()}
    act = (usable_ratings(spark, mid_dir).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).collect())
    ages = {r.user_id: r.age for r in read_table(spark, mid_dir, "viewers").collect() if r.age is not None}
    feats = {r.user_id: (ages[r.user_id], r.n, r.m) for r in act if r.user_id in ages}
    assert set(clusters) == set(feats)
    ids = sorted(feats)
    x = np.array([feats[i] for i in ids], dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([clusters[i] for i in ids])
    assert len(set(labels)) == 5
    means = np.array([x[labels == c].mean(axis=0) for c in range(5)])
    nearest = np.argmin(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.99


def _genre_matrix_py(spark, d):
    genres = ratings.catalog_genres(spark, d)
    counts = ratings.user_genre_counts(spark, d).collect()
    users = sorted({r.user_id for r in usable_ratings(spark, d).select("user_id").distinct().collect()})
    ui = {u: i for i, u in enumerate(users)}
    gi = {g: i for i, g in enumerate(genres)}
    m = np.zeros((len(users), len(genres)))
    for r in counts:
        m[ui[r.user_id], gi[r.genre]] = r.c
    return m


def test_pca_matches_numpy(spark, small_dir):
    m = _genre_matrix_py(spark, small_dir)
    cov = np.cov(m, rowvar=False, ddof=1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:3]
    got = models.genre_profile_pca(spark, small_dir).orderBy("component").collect()
    for row, idx in zip(got, order):
        assert row.explained_variance == pytest.approx(values[idx], rel=1e-6)
        vec = vectors[:, idx]
        vec = vec if vec[np.argmax(np.abs(vec))] > 0 else -vec
        assert np.allclose(row.loadings, vec, atol=1e-6)


def test_chi_squared_against_sql_and_tail(spark, mid_dir):
    row = models.rating_gender_chi_squared(spark, mid_dir).first()
    (stat, dof), = duck_rows(mid_dir, models.RATING_GENDER_CHI_SQUARED_STATISTIC_SQL)
    assert row.statistic == pytest.approx(stat, rel=1e-9) and row.dof == dof
    assert chi_squared_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi_squared_sf(9.487729036781154, 4) == pytest.approx(0.05, rel=1e-6)
    assert 0.0 <= row.p_value <= 1.0


def test_als_holdout_rmse_is_finite(spark, small_dir):
    r = models.als_holdout_rmse(spark, small_dir).first()
    assert r.n_test >= r.n_scored > 0
    assert math.isfinite(r.rmse) and r.rmse >= 0


def test_approximate_distinct_raters(spark, mid_dir):
    got = {r.movie_id: (r.n_users_est, r.n_rows) for r in ratings.approx_distinct_raters_per_movie(spark, mid_dir).collect()}
    exact = dict(duck_rows(mid_dir, "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY 1"))
    rows = dict(duck_rows(mid_dir, "SELECT movie_id, count(*) FROM movie_ratings GROUP BY 1"))
    close = sum(abs(got[m][0] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[m][1] == rows[m] for m in rows)


def test_approximate_quantile_ranks(spark, mid_dir):
    got = weather.approx_reading_quantiles(spark, mid_dir).collect()
    values = {}
    for element, reading in duck_rows(mid_dir, "SELECT element, reading FROM weather_obs "
                                               "WHERE reading IS NOT NULL AND reading <> -9999"):
        values.setdefault(element, []).append(reading)
    for r in got:
        v = sorted(values[r.element])
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(x < est for x in v)
            hi = sum(x <= est for x in v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
