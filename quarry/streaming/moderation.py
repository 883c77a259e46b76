"""A moderation queue: a saved spam classifier scores unreviewed posts as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import models
from quarry.session import table_path
from quarry.sources import finished, fresh_path, read_table, record_finished
from quarry.streaming import runtime

QUEUE = "post_id long, author_id long, prediction boolean, probability double"


def train_spam_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Learn spam from all reviewed posts, each once, and save the model as the newest one."""
    reviewed = (read_table(spark, tables_dir, "posts").filter(F.col("flagged").isNotNull())
                .dropDuplicates(["post_id"]).withColumn("label", F.col("flagged").cast("double")))
    model = models.fit_text_classifier(reviewed)
    path = table_path(spark, tables_dir, "spam_model")
    target = fresh_path(path)
    model.save(target)
    record_finished(spark, path, [(target,)], "run string")
    return model


def spam_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The newest saved model; the first call trains it.

    A stream that resumes keeps its model, so equal texts get equal scores before and after
    a stop.  :func:`train_spam_model` learns from reviews that came in since.
    """
    runs = finished(spark, table_path(spark, tables_dir, "spam_model"))
    if runs is None:
        return train_spam_model(spark, tables_dir)
    return PipelineModel.load(runs.agg(F.max("run")).first()[0])


def score_arrivals(spark: SparkSession, tables_dir: str, every: str | None = None) -> StreamingQuery | None:
    """Append each unreviewed post once, with its spam probability, to the moderation queue.

    Takes in what has arrived and stops; ``every`` keeps it running instead.
    """
    out, checkpoint = runtime.job_paths(spark, tables_dir, "moderation_queue")
    waiting = runtime.stream_table(spark, tables_dir, "posts").filter(F.col("flagged").isNull())
    posts = models.with_terms(runtime.drop_redelivered(waiting, "post_id").select("post_id", "author_id", "text"))
    chance = vector_to_array("probability")[1]
    scored = (spam_model(spark, tables_dir).transform(posts)
              .select("post_id", "author_id", (chance > 0.5).alias("prediction"), chance.alias("probability")))
    return runtime.append_files(scored, out, checkpoint, every=every)


def moderate_unreviewed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moderation queue after all posts that have arrived are scored."""
    score_arrivals(spark, tables_dir)
    return spark.read.schema(QUEUE).parquet(runtime.job_paths(spark, tables_dir, "moderation_queue")[0])
