"""Splits, recommenders, regression, classifiers, clustering and matrix statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models, splits
from quarry.operators.svd import right_singular_vectors
from quarry.plans._common import table, titles, usable_ratings
from quarry.plans.ratings import catalog_genres, user_genre_counts
from quarry.session import table_path
from quarry.sources import fresh_path

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
HOLDOUT_ORDER = ["rated_at", "movie_id", "rating"]


def holdout_split_per_user(spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 10,
                           max_test: int = 0) -> DataFrame:
    """Each user's usable ratings numbered by time; positions start..stop are test rows."""
    rows = usable_ratings(spark, tables_dir).select(*RATING_COLUMNS)
    return splits.holdout_per_user(rows, HOLDOUT_ORDER, start, stop, max_test).select(
        *RATING_COLUMNS, "position", "split")


def kfold_rating_splits(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every usable rating in one of k contiguous folds by (user, movie, time, stars)."""
    rows = usable_ratings(spark, tables_dir).select(*RATING_COLUMNS)
    return splits.kfold(rows, ["user_id", "movie_id", "rated_at", "rating"], k).select(*RATING_COLUMNS, "fold")


def train_test_split_points(spark: SparkSession, tables_dir: str, weights: tuple[float, ...] = (0.5, 0.5),
                            seed: int = 7) -> DataFrame:
    """Each regression point on side 0 or 1, drawn by a seeded hash of its id."""
    points = table(spark, tables_dir, "sample_points")
    return splits.hashed_sides(points, "point_id", weights, seed).select("point_id", "side")


def linear_regression_predictions(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Elastic-net fit of label on x over side 0 of the point split; predictions for side 1."""
    points = table(spark, tables_dir, "sample_points").filter(F.col("x").isNotNull())
    sided = splits.hashed_sides(points, "point_id", (0.5, 0.5), seed)
    train, test = sided.filter("side = 0"), sided.filter("side = 1")
    return models.linear_regression(train, test, ["x"]).select("point_id", "label", "prediction")


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each rating row kept independently with probability ``fraction``, repeatably."""
    return splits.bernoulli_sample(table(spark, tables_dir, "movie_ratings"), fraction, seed)


def als_recommendations(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (1, 2, 3),
                        k: int = 10) -> DataFrame:
    """ALS (rank 10, 5 iterations, regularization 0.01) on all usable ratings; the k
    best-scoring movies with titles for each listed user known to the model."""
    model, _ = models.fit_als(usable_ratings(spark, tables_dir))
    wanted = spark.createDataFrame([(u,) for u in users], "user_id long")
    recs = models.recommend(model, wanted, k)
    return (recs.join(titles(spark, tables_dir), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "score"))


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train ALS on all but each user's first ten ratings; RMSE on those ten where the
    user and the movie were seen in training."""
    split = holdout_split_per_user(spark, tables_dir, 1, 10).persist()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model, _ = models.fit_als(train)
    test_data = test.select(F.col("user_id").cast("int").alias("user"),
                            F.col("movie_id").cast("int").alias("item"),
                            F.col("rating").cast("double").alias("rating"))
    scored = model.transform(test_data)
    result = scored.agg(F.count(F.lit(1)).alias("n_scored"),
                        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"))
    n_test = test.count()
    out = result.select(F.lit(n_test).cast("long").alias("n_test"), "n_scored", "rmse")
    measured = spark.createDataFrame(out.collect(), out.schema)
    split.unpersist()
    return measured


def als_cross_validation(spark: SparkSession, tables_dir: str, regularizations: tuple[float, ...] = (0.01, 0.1, 0.3),
                         folds: int = 5, seed: int = 7) -> DataFrame:
    """Error of the recommender for each regularization, over all rounds of a cross-validation.

    Every usable rating is tested once, by a model trained on the other folds, if those hold
    its user and movie.  The regularization with the least error is ``chosen``, and a model
    trained with it on all rows is saved in a new folder under ``als_model``.
    """
    rows = splits.random_folds(usable_ratings(spark, tables_dir).select(*RATING_COLUMNS), folds, seed).persist()
    error = F.col("prediction") - F.col("rating")

    def tested(reg: float, fold: int) -> tuple[int, float]:
        model, _ = models.fit_als(rows.filter(F.col("fold") != fold), reg=reg)
        test = rows.filter(F.col("fold") == fold).select(F.col("user_id").cast("int").alias("user"),
                                                         F.col("movie_id").cast("int").alias("item"), "rating")
        n, total = model.transform(test).agg(F.count(F.lit(1)), F.sum(error * error)).first()
        return n, total or 0.0

    regs = sorted(regularizations)
    rounds = models.at_once(spark, tested, [(reg, fold) for reg in regs for fold in range(1, folds + 1)])
    measured = []
    for i, reg in enumerate(regs):
        counts, totals = zip(*rounds[i * folds:(i + 1) * folds])
        n = sum(counts)
        measured.append((float(reg), n, (sum(totals) / n) ** 0.5 if n else None))
    best = min(measured, key=lambda m: (m[2] is None, m[2], m[0]))[0] if measured[0][1] else None
    if best is not None:
        final, _ = models.fit_als(rows, reg=best)
        final.save(fresh_path(table_path(spark, tables_dir, "als_model")))
    rows.unpersist()
    return spark.createDataFrame([(*m, m[0] == best) for m in measured],
                                 "regularization double, n_scored long, rmse double, chosen boolean")


def _labelled_posts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct labelled posts split about 80/20 by a hash of the post id."""
    posts = (table(spark, tables_dir, "posts").filter(F.col("flagged").isNotNull()).dropDuplicates(["post_id"])
             .withColumn("label", F.col("flagged").cast("double")))
    sided = splits.hashed_sides(posts, "post_id", (0.8, 0.2), 11)
    return sided.filter("side = 0"), sided.filter("side = 1")


def _spam(spark: SparkSession, tables_dir: str, kind: str, score_name: str | None) -> DataFrame:
    train, test = _labelled_posts(spark, tables_dir)
    out = models.classify(train, test, kind)
    cols = ["post_id", "flagged", (F.col("prediction") == 1.0).alias("prediction")]
    if score_name:
        cols.append(F.col("score").alias(score_name))
    return out.select(*cols)


def spam_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on TF-IDF of post words and hashtags; held-out predictions."""
    return _spam(spark, tables_dir, "logistic", "probability")


def spam_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM on TF-IDF of post words and hashtags; held-out predictions and margins."""
    return _spam(spark, tables_dir, "svm", "margin")


def spam_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on word and hashtag counts; held-out predictions."""
    return _spam(spark, tables_dir, "bayes", "probability")


def spam_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree on word and hashtag counts; held-out predictions."""
    return _spam(spark, tables_dir, "tree", None)


def viewer_kmeans(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means of viewers on standardized age, usable rating count and mean stars."""
    activity = usable_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    viewers = table(spark, tables_dir, "viewers").filter(F.col("age").isNotNull()) \
        .select("user_id", F.col("age").cast("double").alias("age"))
    data = viewers.join(activity, "user_id")
    return models.kmeans_clusters(data, ["age", "n_ratings", "mean_rating"], k, seed).select("user_id", "cluster")


def _genre_matrix(spark: SparkSession, tables_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Catalog genres, and the column sums and products of users' rating counts per genre."""
    genres = catalog_genres(spark, tables_dir)
    return genres, *models.gram_matrix(user_genre_counts(spark, tables_dir), "user_id", "genre", "c", genres)


def genre_profile_pca(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Leading principal components of the centred user-by-genre count matrix."""
    _, sums, gram = _genre_matrix(spark, tables_dir)
    users = usable_ratings(spark, tables_dir).select("user_id").distinct().count()
    rows = models.principal_components(users, sums, gram, k)
    return spark.createDataFrame(rows, "component int, explained_variance double, loadings array<double>")


def genre_profile_svd(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Leading singular values of the (uncentred) user-by-genre count matrix."""
    genres, _, gram = _genre_matrix(spark, tables_dir)
    values = models.singular_values(gram, min(k, len(genres)))
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "idx int, singular_value double")


def movie_taste_factors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` main dimensions of taste: singular values of the viewer-by-movie matrix of latest
    stars, and where every movie stands on them (its loading, a unit vector's entry).

    Each vector's largest entry is positive, on a tie that of the smallest movie id.
    """
    latest = (usable_ratings(spark, tables_dir).groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("last"))
              .select(F.col("user_id").alias("row"), F.col("movie_id").alias("column"), F.col("last.rating").alias("value")))
    vectors, values = right_singular_vectors(latest, k)
    loadings = vectors.select(F.posexplode("vector").alias("factor", "loading"), F.col("id").alias("movie_id"))
    signs = (loadings.groupBy("factor").agg(F.max(F.struct(F.abs("loading"), -F.col("movie_id"), "loading")).alias("top"))
             .select("factor", F.signum("top.loading").alias("sign")))
    sizes = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "factor int, singular_value double")
    # One row per factor on the right.
    return loadings.join(F.broadcast(signs.join(sizes, "factor")), "factor").select(
        (F.col("factor") + 1).alias("factor"), "movie_id", "singular_value", (F.col("loading") * F.col("sign")).alias("loading"))


def rating_gender_chi_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared test of independence of star value and viewer gender."""
    viewers = table(spark, tables_dir, "viewers").filter(F.col("gender").isNotNull()).select("user_id", "gender")
    data = usable_ratings(spark, tables_dir).join(viewers, "user_id")
    statistic, dof, p_value = models.chi_squared_independence(data, "gender", "rating")
    return spark.createDataFrame([(statistic, dof, p_value)], "statistic double, dof int, p_value double")


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
HOLDOUT_SPLIT_PER_USER_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(position AS INTEGER) AS position,
       CASE WHEN position BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS position
      FROM movie_ratings WHERE rating BETWEEN 1 AND 5)"""

KFOLD_RATING_SPLITS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CAST(floor((pos - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
FROM (SELECT *, row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating) AS pos
      FROM movie_ratings WHERE rating BETWEEN 1 AND 5)"""

RATING_GENDER_CHI_SQUARED_STATISTIC_SQL = """
WITH d AS (SELECT v.gender, r.rating FROM movie_ratings r JOIN viewers v USING (user_id)
           WHERE r.rating BETWEEN 1 AND 5 AND v.gender IS NOT NULL),
c AS (SELECT gender, rating, count(*) AS o FROM d GROUP BY 1, 2),
g AS (SELECT gender, sum(o) AS og FROM c GROUP BY 1), s AS (SELECT rating, sum(o) AS os FROM c GROUP BY 1),
t AS (SELECT sum(o) AS n FROM c)
SELECT sum((o - og * os / n) ^ 2 / (og * os / n)) AS statistic,
       CAST(((SELECT count(*) FROM g) - 1) * ((SELECT count(*) FROM s) - 1) AS INTEGER) AS dof
FROM c JOIN g USING (gender) JOIN s USING (rating), t"""
