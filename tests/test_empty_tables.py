"""Jobs on empty tables, and months in other time zones."""

import os

import pytest

from quarry.plans import heroes, ingest, models, ratings
from quarry.streaming import moderation


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("movie_ratings", "movies", "viewers", "hero_graph", "hero_names", "posts", "sample_points"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [heroes.hero_pagerank, ingest.current_ratings_upsert])
def test_no_input_gives_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


@pytest.mark.parametrize("job", [
    models.als_recommendations, models.als_holdout_rmse, models.linear_regression_predictions, models.viewer_kmeans,
    models.spam_logistic_regression, models.spam_linear_svm, models.spam_naive_bayes, models.spam_decision_tree,
    moderation.moderate_unreviewed_posts])
def test_nothing_to_learn_from_is_named(spark, empty_dir, job):
    with pytest.raises(ValueError, match="no rows to train"):
        job(spark, empty_dir).count()


def test_cohort_months_do_not_depend_on_the_session(spark, small_dir):
    found = []
    for zone in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(tuple, ratings.viewer_retention_by_cohort(spark, small_dir).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
