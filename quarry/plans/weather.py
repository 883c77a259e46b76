"""Jobs over daily weather-station readings.

Every job filters on ``element`` and the missing-value marker first; both predicates
reach the Parquet scan, so only the needed element's row groups are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import fahrenheit
from quarry.plans._common import table
from quarry.session import shared_root
from quarry.sources import files, fresh_path, record_finished
from quarry.sources.schemas import BY_NAME

MISSING = -9999


def _present(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = table(spark, tables_dir, "weather_obs")
    return w.filter(F.col("reading").isNotNull() & (F.col("reading") != MISSING))


def _element(spark: SparkSession, tables_dir: str, element: str) -> DataFrame:
    return _present(spark, tables_dir).filter(F.col("element") == element)


def min_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN per station, raw (tenths of a degree C) and in Fahrenheit."""
    low = _element(spark, tables_dir, "TMIN").groupBy("station_id").agg(F.min("reading").alias("min_reading"))
    return low.withColumn("temp_f", fahrenheit(F.col("min_reading")))


def max_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX per station, raw and in Fahrenheit."""
    high = _element(spark, tables_dir, "TMAX").groupBy("station_id").agg(F.max("reading").alias("max_reading"))
    return high.withColumn("temp_f", fahrenheit(F.col("max_reading")))


def precipitation_extremes_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest PRCP per station in one pass, raw and also passed through the
    temperature formula (a compatibility column for consumers of converted values)."""
    ext = _element(spark, tables_dir, "PRCP").groupBy("station_id").agg(
        F.min("reading").alias("min_raw"), F.max("reading").alias("max_raw"))
    return ext.select("station_id", "min_raw", "max_raw",
                      fahrenheit(F.col("min_raw")).alias("min_f"),
                      fahrenheit(F.col("max_raw")).alias("max_f"))


def precipitation_total_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly PRCP total per station (repeats count) and the number of distinct days."""
    return _element(spark, tables_dir, "PRCP").groupBy("station_id").agg(
        F.sum("reading").alias("total_raw"), F.countDistinct("obs_date").alias("n_days"))


def _real_date() -> Column:
    """``obs_date`` as a date; null unless it is a real day written as YYYYMMDD."""
    return F.when(F.col("obs_date").rlike("^[0-9]{8}$"), F.try_to_date("obs_date", "yyyyMMdd"))


def weather_station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX minus lowest TMIN of every station and day that has both."""
    days = (_present(spark, tables_dir).filter(F.col("element").isin("TMAX", "TMIN"))
            .select("station_id", _real_date().alias("obs_date"), "element", "reading").filter(F.col("obs_date").isNotNull()))
    ends = days.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("reading"))).alias("max_reading"),
        F.min(F.when(F.col("element") == "TMIN", F.col("reading"))).alias("min_reading"))
    return ends.dropna().withColumn("daily_range", F.col("max_reading").cast("long") - F.col("min_reading"))


def station_temperature_report(spark: SparkSession, readings_path: str, report_path: str) -> DataFrame:
    """Lowest and highest temperature of every station as readable lines, from text files.

    ``readings_path`` holds headerless comma-separated readings with the columns of
    ``weather_obs``; fields may be quoted.  The lines are written as text, sorted by station
    with the minimum first, into a new folder under ``report_path``, which from then on is the
    report's newest run.  Returns ``(station_id, element, line)`` in the same order.
    """
    rows = files.read_delimited(spark, readings_path, BY_NAME["weather_obs"], quoted=True)
    known = rows.filter((F.col("reading") != MISSING) & F.col("element").isin("TMIN", "TMAX") & F.col("station_id").isNotNull())
    low = F.col("element") == "TMIN"
    ends = known.groupBy("station_id", "element").agg(F.min("reading").alias("least"), F.max("reading").alias("most"))
    degrees = fahrenheit(F.when(low, F.col("least")).otherwise(F.col("most"))).cast("string")
    says = F.when(low, " minimum temperature: ").otherwise(" has maximum temperature:  ")
    shared_root(spark)
    report = (ends.select("station_id", "element", F.concat("station_id", says, degrees, F.lit(" F")).alias("line"))
              .checkpoint().orderBy("station_id", F.desc("element")))
    target = fresh_path(report_path)
    report.select("line").write.mode("errorifexists").text(target)
    record_finished(spark, report_path, [(target,)], "run string")
    return report


def temperature_outliers(spark: SparkSession, tables_dir: str, least: float = 3.5) -> DataFrame:
    """Readings far from the median of their station, element and calendar month, measured in
    median absolute deviations; repeated rows count once."""
    group = ["station_id", "element", "_month"]
    rows = (_present(spark, tables_dir).filter(F.col("element").isin("TMAX", "TMIN", "TAVG"))
            .select("station_id", _real_date().alias("obs_date"), "element", "reading").filter(F.col("obs_date").isNotNull())
            .distinct().withColumn("_month", F.month("obs_date")))
    centred = rows.join(rows.groupBy(*group).agg(F.median("reading").alias("median")), group)
    away = F.abs(F.col("reading") - F.col("median"))
    scored = centred.join(centred.groupBy(*group).agg(F.median(away).alias("mad")), group).filter("mad > 0")
    score = F.lit(0.6745) * (F.col("reading") - F.col("median")) / F.col("mad")
    return (scored.select("station_id", "obs_date", "element", "reading", "median", score.alias("score"))
            .filter(F.abs("score") > least))


def weather_element_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample variance of readings per element."""
    return _present(spark, tables_dir).groupBy("element").agg(
        F.count(F.lit(1)).alias("n"), F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"), F.avg("reading").alias("mean"),
        F.when(F.count(F.lit(1)) > 1, F.var_samp("reading")).alias("variance"))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile per element from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task (relative rank error about
    ``1 / accuracy``), so no element's readings are gathered in one place.
    """
    return _present(spark, tables_dir).groupBy("element").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("reading", 0.5, accuracy).alias("p50"),
        F.percentile_approx("reading", 0.95, accuracy).alias("p95"))


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
_F = "CAST((CAST({c} AS BIGINT) * 18 + 3200) / 100.0 AS DECIMAL(12,2))"

MIN_TEMPERATURE_BY_STATION_SQL = f"""
SELECT station_id, min(reading) AS min_reading, {_F.format(c='min(reading)')} AS temp_f
FROM weather_obs WHERE element = 'TMIN' AND reading IS NOT NULL AND reading <> -9999 GROUP BY 1"""

MAX_TEMPERATURE_BY_STATION_SQL = f"""
SELECT station_id, max(reading) AS max_reading, {_F.format(c='max(reading)')} AS temp_f
FROM weather_obs WHERE element = 'TMAX' AND reading IS NOT NULL AND reading <> -9999 GROUP BY 1"""

PRECIPITATION_EXTREMES_BY_STATION_SQL = f"""
SELECT station_id, min(reading) AS min_raw, max(reading) AS max_raw,
       {_F.format(c='min(reading)')} AS min_f, {_F.format(c='max(reading)')} AS max_f
FROM weather_obs WHERE element = 'PRCP' AND reading IS NOT NULL AND reading <> -9999 GROUP BY 1"""

PRECIPITATION_TOTAL_BY_STATION_SQL = """
SELECT station_id, sum(reading) AS total_raw, count(DISTINCT obs_date) AS n_days
FROM weather_obs WHERE element = 'PRCP' AND reading IS NOT NULL AND reading <> -9999 GROUP BY 1"""

WEATHER_ELEMENT_STATISTICS_SQL = """
SELECT element, count(*) AS n, min(reading) AS min_reading, max(reading) AS max_reading,
       avg(reading) AS mean, CASE WHEN count(*) > 1 THEN var_samp(reading) END AS variance
FROM weather_obs WHERE reading IS NOT NULL AND reading <> -9999 GROUP BY 1"""
