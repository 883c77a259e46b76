"""Jobs over the ratings, the movie catalog and the viewer profiles.

Ratings are by far the largest input and one movie can hold a large share of them, so
every job that meets a dimension (catalog, viewers) first reduces the ratings to one
row per join key (per movie, per user or per user and movie) and joins afterwards;
the join then moves at most one row per key instead of every rating of a hot movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import age_band, genre_array, title_year, usable_rating
from quarry.operators.relational import top_k
from quarry.plans._common import table, titles, usable_ratings
from quarry.session import table_path
from quarry.sources import files, layouts


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per star value; null and out-of-range values are their own rows."""
    ratings = table(spark, tables_dir, "movie_ratings")
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_first("rating"))


def movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(movie_id, n)``: all rating rows per movie, whatever their stars."""
    return table(spark, tables_dir, "movie_ratings").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def movie_popularity(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    """Every rated movie with its number of rating rows, sorted by that count."""
    n = F.asc("n") if ascending else F.desc("n")
    return movie_counts(spark, tables_dir).orderBy(n, F.asc("movie_id"))


def top_movies_with_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated movies with their catalog titles (null when not catalogued)."""
    best = top_k(movie_counts(spark, tables_dir), [F.desc("n"), F.asc("movie_id")], k)
    return (best.join(titles(spark, tables_dir), "movie_id", "left")
            .select("movie_id", "title", "n")
            .orderBy(F.desc("n"), F.asc("movie_id")))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with the catalog title of its movie, or null."""
    ratings = table(spark, tables_dir, "movie_ratings")
    return ratings.join(titles(spark, tables_dir), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title")


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rating rows and their mean stars per movie."""
    return usable_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def _movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(movie_id, genre)`` for every distinct genre name of every catalog movie."""
    movies = table(spark, tables_dir, "movies")
    return movies.select("movie_id", F.explode(F.array_distinct(genre_array(F.col("genres")))).alias("genre"))


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings and mean stars per genre; a rating counts once per genre of its movie."""
    per_movie = usable_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return (per_movie.join(_movie_genres(spark, tables_dir), "movie_id")
            .groupBy("genre")
            .agg(F.sum("c").alias("n"), (F.sum("s") / F.sum("c")).alias("mean_rating")))


def daily_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies per UTC day of ``rated_at``."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    return (table(spark, tables_dir, "movie_ratings").withColumn("day", day)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("n_users"),
                 F.countDistinct("movie_id").alias("n_movies")))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies with no rating row at all.

    The rated ids are made distinct first (a map-side partial aggregate), so the anti
    join moves one row per movie and a heavily rated movie is not one hot task.
    """
    rated = table(spark, tables_dir, "movie_ratings").select("movie_id").distinct()
    return table(spark, tables_dir, "movies").join(rated, "movie_id", "left_anti")


def user_rating_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's usable ``(movie_id, rating)`` pairs as one list sorted by movie, stars."""
    pairs = F.struct(F.col("movie_id"), F.col("rating"))
    return (usable_ratings(spark, tables_dir).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(pairs)).alias("ratings")))


def _per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))


def ratings_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean stars per viewer age band."""
    viewers = table(spark, tables_dir, "viewers").select("user_id", age_band(F.col("age")).alias("age_band"))
    return (_per_user(spark, tables_dir).join(viewers, "user_id")
            .groupBy("age_band")
            .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_users"),
                 (F.sum("s") / F.sum("c")).alias("mean_rating")))


def user_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, genre, c, s)``: usable ratings and star sums per user and genre."""
    return (usable_ratings(spark, tables_dir).join(_movie_genres(spark, tables_dir), "movie_id")
            .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")))


def catalog_genres(spark: SparkSession, tables_dir: str) -> list[str]:
    """Sorted distinct genre names of the catalog."""
    return sorted(r["genre"] for r in _movie_genres(spark, tables_dir).select("genre").distinct().collect())


def user_genre_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewer against every catalog genre with usable rating counts, zeros filled.

    Spark computes the genre list once as a scalar subquery and unfolds it on each viewer
    row, so no join makes the grid; counts are joined on (user, genre).
    """
    genres = _movie_genres(spark, tables_dir).agg(F.collect_set("genre").alias("genres")).scalar()
    grid = (table(spark, tables_dir, "viewers").select("user_id", genres.alias("genres"))
            .select("user_id", F.explode("genres").alias("genre")))
    counts = user_genre_counts(spark, tables_dir).select("user_id", "genre", F.col("c").alias("n"))
    return (grid.join(counts, ["user_id", "genre"], "left")
            .select("user_id", "genre", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def _occupation_movies(spark: SparkSession, tables_dir: str, occupation: str) -> DataFrame:
    viewers = table(spark, tables_dir, "viewers").filter(F.col("occupation") == occupation).select("user_id")
    return table(spark, tables_dir, "movie_ratings").join(viewers, "user_id", "left_semi").select("movie_id")


def shared_movies_between_occupations(spark: SparkSession, tables_dir: str,
                                      occupation_a: str = "writer",
                                      occupation_b: str = "artist") -> DataFrame:
    """Distinct movies rated by viewers of both occupations."""
    a = _occupation_movies(spark, tables_dir, occupation_a).distinct()
    b = _occupation_movies(spark, tables_dir, occupation_b).distinct()
    return a.join(b, "movie_id", "left_semi")


def movies_only_in_occupation(spark: SparkSession, tables_dir: str, occupation_a: str = "writer",
                              occupation_b: str = "artist") -> DataFrame:
    """Rating rows (movie ids) of occupation A for movies occupation B never rated."""
    a = _occupation_movies(spark, tables_dir, occupation_a)
    b = _occupation_movies(spark, tables_dir, occupation_b).distinct()
    return a.join(b, "movie_id", "left_anti")


def movie_rating_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie id of either table: its catalog titles and its sorted rating values.

    Ratings are counted per star value first, so a movie with many ratings moves a few rows;
    its array is unfolded from the counts.
    """
    counts = table(spark, tables_dir, "movie_ratings").groupBy("movie_id", "rating").agg(F.count(F.lit(1)).cast("int").alias("n"))
    values = F.when(F.col("rating").isNull(), F.array().cast("array<int>")).otherwise(F.array_repeat("rating", F.col("n")))
    ratings = counts.groupBy("movie_id").agg(F.sort_array(F.flatten(F.collect_list(values))).alias("ratings"))
    titles_of = table(spark, tables_dir, "movies").groupBy("movie_id").agg(F.collect_list("title").alias("titles"))
    return titles_of.join(ratings, "movie_id", "full").select(
        "movie_id", F.coalesce("titles", F.array().cast("array<string>")).alias("titles"),
        F.coalesce("ratings", F.array().cast("array<int>")).alias("ratings"))


def viewer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the month (UTC) of their first rating, and how many rate again in later months."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "month")
    active = table(spark, tables_dir, "movie_ratings").select("user_id", month.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    n = (active.join(first, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return n.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "n_active",
                                                (F.col("n_active") / F.col("cohort_size")).alias("share"))


def movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: title, all rows, usable rows and mean usable stars."""
    usable = usable_rating(F.col("rating"))
    stats = table(spark, tables_dir, "movie_ratings").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(usable, 1)).alias("n_usable"),
        F.avg(F.when(usable, F.col("rating"))).alias("mean_rating"))
    return stats.join(titles(spark, tables_dir), "movie_id", "left").select(
        "movie_id", "title", "n_rows", "n_usable", "mean_rating")


def publish_movie_stats_table(spark: SparkSession, tables_dir: str, name: str = "movie_stats") -> DataFrame:
    """Store per-movie statistics as the catalog table ``name`` and read it back by name."""
    path = table_path(spark, tables_dir, name)
    return files.publish_table(movie_stats(spark, tables_dir), name, path)


def publish_ratings_by_user(spark: SparkSession, tables_dir: str, names: tuple[str, str] = ("ratings_by_user", "viewers_by_user"),
                            buckets: int = 64) -> DataFrame:
    """Publish all ratings and viewers as catalog tables laid out by user, and join the two.

    Returns every rating row with its viewer's age, gender and occupation, null where there is no
    profile.  Joins of the published tables on the user move neither of them.
    """
    stored = [files.publish_table(table(spark, tables_dir, source), name, table_path(spark, tables_dir, name), "user_id", buckets)
              for source, name in zip(("movie_ratings", "viewers"), names)]
    # A merge join keeps both tables in place, where a broadcast would send the viewers around.
    people = stored[1].select("user_id", "age", "gender", "occupation").hint("merge")
    return stored[0].join(people, "user_id", "left")


def rating_lookup_files(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """Store all ratings so that one user's or one movie's lie in few of about ``files`` files.

    One row per file: its name, rows and ranges of ids; :func:`look_up_ratings` reads by them.
    """
    path = table_path(spark, tables_dir, "ratings_by_user_and_movie")
    return layouts.write_grid(table(spark, tables_dir, "movie_ratings"), path, ["movie_id", "user_id"], files).select(
        "file", "n_rows", "min_user_id", "max_user_id", "min_movie_id", "max_movie_id")


def look_up_ratings(spark: SparkSession, tables_dir: str, **ids: int) -> DataFrame:
    """Ratings of ``user_id=...``, ``movie_id=...`` or both, from the files of :func:`rating_lookup_files`."""
    return layouts.look_up(spark, table_path(spark, tables_dir, "ratings_by_user_and_movie"), **ids)


def movies_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies per release year read from the title; no year is its own row."""
    return (table(spark, tables_dir, "movies").groupBy(title_year(F.col("title")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str,
                                     relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie, with the exact row count.

    The sketch is a fixed-size partial aggregate, so a movie with a huge share of the
    ratings costs the same shuffle as any other.
    """
    return table(spark, tables_dir, "movie_ratings").groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", relative_error).alias("n_users_est"),
        F.count(F.lit(1)).alias("n_rows"))


def ratings_by_occupation_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean stars per viewer occupation and movie genre."""
    viewers = table(spark, tables_dir, "viewers").select("user_id", "occupation")
    return (user_genre_counts(spark, tables_dir).join(viewers, "user_id")
            .groupBy("occupation", "genre")
            .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_users"),
                 (F.sum("s") / F.sum("c")).alias("mean_rating")))


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM movie_ratings GROUP BY rating ORDER BY rating NULLS FIRST"

MOVIE_POPULARITY_SQL = "SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY movie_id ORDER BY n, movie_id"

TOP_MOVIES_WITH_TITLES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10)
SELECT c.movie_id, m.title, c.n FROM c LEFT JOIN movies m USING (movie_id) ORDER BY c.n DESC, c.movie_id"""

RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM movie_ratings r LEFT JOIN movies m USING (movie_id)"""

MOVIE_MEAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id"""

_GENRES_SQL = """
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
      FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)')"""

GENRE_POPULARITY_SQL = f"""
WITH {_GENRES_SQL}
SELECT g.genre, count(*) AS n, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN g USING (movie_id) WHERE r.rating BETWEEN 1 AND 5 GROUP BY g.genre"""

DAILY_RATING_VOLUME_SQL = """
SELECT CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM movie_ratings GROUP BY 1"""

UNRATED_MOVIES_SQL = """
SELECT * FROM movies m WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.movie_id = m.movie_id)"""

USER_RATING_LISTS_SQL = """
SELECT user_id, list({'movie_id': movie_id, 'rating': rating} ORDER BY movie_id, rating) AS ratings
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id"""

MOVIE_RATING_COGROUP_SQL = """
WITH ids AS (SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_ratings),
t AS (SELECT movie_id, list(title) AS titles FROM movies GROUP BY 1),
r AS (SELECT movie_id, list(rating ORDER BY rating) FILTER (WHERE rating IS NOT NULL) AS ratings
      FROM movie_ratings GROUP BY 1)
SELECT ids.movie_id, coalesce(t.titles, []::VARCHAR[]) AS titles, coalesce(r.ratings, []::INTEGER[]) AS ratings
FROM ids LEFT JOIN t USING (movie_id) LEFT JOIN r USING (movie_id)"""

RATINGS_BY_AGE_BAND_SQL = """
SELECT CASE WHEN v.age IS NULL THEN NULL WHEN v.age < 18 THEN 'Under 18' WHEN v.age < 25 THEN '18-24'
            WHEN v.age < 35 THEN '25-34' WHEN v.age < 45 THEN '35-44' WHEN v.age < 50 THEN '45-49'
            WHEN v.age < 56 THEN '50-55' ELSE '56+' END AS age_band,
       count(*) AS n, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN viewers v USING (user_id) WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1"""

USER_GENRE_GRID_SQL = f"""
WITH {_GENRES_SQL},
names AS (SELECT DISTINCT genre FROM g),
c AS (SELECT r.user_id, g.genre, count(*) AS n FROM movie_ratings r JOIN g USING (movie_id)
      WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT v.user_id, names.genre, coalesce(c.n, 0) AS n
FROM viewers v CROSS JOIN names LEFT JOIN c ON c.user_id = v.user_id AND c.genre = names.genre"""

SHARED_MOVIES_BETWEEN_OCCUPATIONS_SQL = """
SELECT DISTINCT r.movie_id FROM movie_ratings r JOIN viewers v USING (user_id) WHERE v.occupation = 'writer'
INTERSECT
SELECT DISTINCT r.movie_id FROM movie_ratings r JOIN viewers v USING (user_id) WHERE v.occupation = 'artist'"""

MOVIES_ONLY_IN_OCCUPATION_SQL = """
SELECT r.movie_id FROM movie_ratings r JOIN viewers v USING (user_id)
WHERE v.occupation = 'writer' AND r.movie_id NOT IN (
  SELECT r2.movie_id FROM movie_ratings r2 JOIN viewers v2 USING (user_id) WHERE v2.occupation = 'artist')"""

PUBLISH_RATINGS_BY_USER_SQL = """
SELECT r.*, v.age, v.gender, v.occupation FROM movie_ratings AS r LEFT JOIN viewers AS v USING (user_id)"""

MOVIE_STATS_SQL = """
SELECT r.movie_id, m.title, count(*) AS n_rows,
       count(*) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS n_usable,
       avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS mean_rating
FROM movie_ratings r LEFT JOIN movies m USING (movie_id) GROUP BY r.movie_id, m.title"""

MOVIES_PER_RELEASE_YEAR_SQL = r"""
SELECT CAST(nullif(regexp_extract(trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                                  '\((\d{4})\)$', 1), '') AS INTEGER) AS year, count(*) AS n
FROM movies GROUP BY 1"""

RATINGS_BY_OCCUPATION_GENRE_SQL = f"""
WITH {_GENRES_SQL}
SELECT v.occupation, g.genre, count(*) AS n, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN viewers v USING (user_id) JOIN g USING (movie_id)
WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2"""
