"""Singular vectors against numpy's."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.svd import right_singular_vectors
from quarry.plans import models
from tables import write_tables


def _cells(spark, matrix):
    rows = [(i, 100 - j, float(v)) for (i, j), v in np.ndenumerate(matrix) if v]
    return spark.createDataFrame(rows, "row long, column long, value double")


def test_values_and_vectors_match_numpy(spark, small_dir):
    found = models.movie_taste_factors(spark, small_dir, k=4).collect()
    cells = {}
    for r in spark.read.parquet(f"{small_dir}/movie_ratings.parquet").filter("rating between 1 and 5").collect():
        cells[r.user_id, r.movie_id] = max(cells.get((r.user_id, r.movie_id), (0, 0)), (r.rated_at, r.rating))
    users, movies = sorted({u for u, _ in cells}), sorted({m for _, m in cells})
    matrix = np.zeros((len(users), len(movies)))
    for (user, movie), (_, stars) in cells.items():
        matrix[users.index(user), movies.index(movie)] = stars
    wanted = np.linalg.svd(matrix)[1]
    vectors = np.zeros((4, len(movies)))
    for r in found:
        vectors[r.factor - 1, movies.index(r.movie_id)] = r.loading
        assert r.singular_value == pytest.approx(wanted[r.factor - 1], rel=1e-3)
    assert len(found) == vectors.size
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-6)
    for value, vector in zip(wanted, vectors):
        assert np.linalg.norm(matrix.T @ (matrix @ vector) - value**2 * vector) <= 0.01 * value**2
        assert vector[np.argmax(abs(vector))] > 0


def test_a_matrix_of_low_rank_has_few_factors(spark):
    matrix = np.outer([1, 2, 0, 1], [3, 1, 1, 1, 2]) + np.outer([0, 1, 1, 1], [0, 0, 2, 1, 1])
    vectors, values = right_singular_vectors(_cells(spark, matrix), 4)
    assert np.allclose(values, np.linalg.svd(matrix)[1][:2])
    rows = np.array([r.vector for r in vectors.orderBy(F.desc("id")).collect()])
    assert np.allclose(matrix.T @ matrix @ rows, rows * values**2)


def test_no_ratings_give_no_factors(spark):
    folder = write_tables(spark, {"movie_ratings": [(1, 1, None, 5)]})
    assert models.movie_taste_factors(spark, folder).count() == 0
