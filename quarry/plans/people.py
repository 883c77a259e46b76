"""Jobs over the people table of a social site (name, age, friend count)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import grouped_truncated_mean
from quarry.operators.stats import pearson_and_spearman
from quarry.plans._common import table


def _friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "friends")


def friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean friend count per age, by age."""
    people = _friends(spark, tables_dir).filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    return grouped_truncated_mean(people, "age", "num_friends", "avg_friends").orderBy("age")


def friends_by_first_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean friend count per whole stored name (case and blanks matter)."""
    people = _friends(spark, tables_dir).filter(F.col("name").isNotNull() & F.col("num_friends").isNotNull())
    return grouped_truncated_mean(people, "name", "num_friends", "avg_friends").orderBy("name")


def friends_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean friend count per first character of the stored name."""
    people = (_friends(spark, tables_dir)
              .filter((F.length("name") > 0) & F.col("num_friends").isNotNull())
              .withColumn("initial", F.substring("name", 1, 1)))
    return grouped_truncated_mean(people, "initial", "num_friends", "avg_friends").orderBy("initial")


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per age; unknown age is its own row."""
    return _friends(spark, tables_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def people_under_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People younger than 21 (strict); unknown ages are left out."""
    return _friends(spark, tables_dir).filter(F.col("age") < 21).select("person_id", "name", "age")


def people_age_in_ten_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person with ``age + 10``."""
    return _friends(spark, tables_dir).select("person_id", "name", (F.col("age") + 10).alias("age_plus_10"))


def teenagers_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teenagers (13 to 19 inclusive) selected in SQL over the ``people`` view."""
    _friends(spark, tables_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT person_id, name, age, num_friends FROM people WHERE age >= 13 AND age <= 19")


def age_friends_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of age and friend count."""
    people = _friends(spark, tables_dir).filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    return pearson_and_spearman(people, "age", "num_friends")


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
FRIENDS_BY_AGE_SQL = """
SELECT age, sum(num_friends) // count(*) AS avg_friends FROM friends
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age"""

FRIENDS_BY_FIRST_NAME_SQL = """
SELECT name, sum(num_friends) // count(*) AS avg_friends FROM friends
WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name ORDER BY name"""

FRIENDS_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, sum(num_friends) // count(*) AS avg_friends FROM friends
WHERE length(name) > 0 AND num_friends IS NOT NULL GROUP BY 1 ORDER BY 1"""

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM friends GROUP BY age"

PEOPLE_UNDER_21_SQL = "SELECT person_id, name, age FROM friends WHERE age < 21"

PEOPLE_AGE_IN_TEN_YEARS_SQL = "SELECT person_id, name, age + 10 AS age_plus_10 FROM friends"

TEENAGERS_SQL = "SELECT person_id, name, age, num_friends FROM friends WHERE age BETWEEN 13 AND 19"

AGE_FRIENDS_CORRELATION_SQL = """
WITH p AS (SELECT age, num_friends FROM friends WHERE age IS NOT NULL AND num_friends IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY age) + (count(*) OVER (PARTITION BY age) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY num_friends) + (count(*) OVER (PARTITION BY num_friends) - 1) / 2.0 AS rb
      FROM p)
SELECT (SELECT count(*) FROM p) AS n,
       (SELECT CASE WHEN count(*) < 2 OR var_samp(age) = 0 OR var_samp(num_friends) = 0 THEN NULL
                    ELSE corr(age, num_friends) END FROM p) AS pearson,
       (SELECT CASE WHEN count(*) < 2 OR var_samp(ra) = 0 OR var_samp(rb) = 0 THEN NULL
                    ELSE corr(ra, rb) END FROM r) AS spearman"""
