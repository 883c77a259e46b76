"""Explicit schemas of the raw input tables (no inference at read time)."""

from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])

FRIENDS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("reading", T.IntegerType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

CUSTOMER_ORDERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

BOOK_LINES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("flagged", T.BooleanType()),
])

APP_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SAMPLE_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
])

# JSON fields of one application log event.
LOG_EVENT = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
])

BY_NAME = {
    "movie_ratings": MOVIE_RATINGS,
    "movies": MOVIES,
    "viewers": VIEWERS,
    "friends": FRIENDS,
    "weather_obs": WEATHER_OBS,
    "customer_orders": CUSTOMER_ORDERS,
    "book_lines": BOOK_LINES,
    "hero_graph": RAW_LINES,
    "hero_names": RAW_LINES,
    "posts": POSTS,
    "app_logs": APP_LOGS,
    "sample_points": SAMPLE_POINTS,
}
