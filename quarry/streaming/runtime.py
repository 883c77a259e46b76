"""Stream sources, sinks and the run loop shared by the streaming jobs.

Sources read a table's Parquet files as a file stream with the table's explicit
schema.  Sinks are exactly-once: either Spark's file sink (its commit log lists the
files of every finished batch) or ``foreachBatch`` writes that are idempotent per
batch id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import output_root
from quarry.sources import all_batches, attempt_tag, latest_batch, record_finished, schemas, table_location


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``name`` as a file stream with its declared schema.

    A table stored as one file is picked out of ``tables_dir`` by file name; a table
    stored as a folder of files is streamed from that folder.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = table_location(tables_dir, name)
    # Spark looks the files up, so the folder may lie in any store that it reads.
    files = spark.read.schema(schemas.BY_NAME[name]).parquet(location).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(location)


def drop_redelivered(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late it or a copy of it arrives.

    The ids seen stay in the checkpointed state for good: with a time limit, a stream that
    resumes after a stop would drop rows older than the newest one it has seen.
    """
    return stream.dropDuplicates([key])


# Version of the stream plans; bump it when a job's plan changes incompatibly, so the
# job starts from fresh state instead of resuming from a checkpoint of another plan.
STATE_VERSION = 4


def job_paths(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job."""
    root = f"{output_root(spark, tables_dir)}/streams/v{STATE_VERSION}/{job}"
    return f"{root}/output", f"{root}/checkpoint"


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run(writer, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Process what is available and stop, or keep running if ``every`` names an interval.

    With ``every`` (such as ``"1 second"``) the running query is returned; it takes in new
    files at that interval until it is stopped.  Both ways resume from ``checkpoint``.
    """
    if every is None:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def append_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 every: str | None = None) -> StreamingQuery | None:
    """Append the stream to Parquet files at ``path`` through the exactly-once file sink.

    ``every`` keeps the stream running; see :func:`run`.
    """
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run(writer, checkpoint, every)


def replace_each_batch(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "complete") -> None:
    """Write each batch's full result (complete mode) as ``batch=<id>/attempt=<tag>``.

    Nothing is overwritten: a replayed batch writes another attempt with the same rows,
    and :func:`read_latest` returns the result of the last batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = attempt_tag()
        batch.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={tag}")
        record_finished(batch.sparkSession, path, [(batch_id, tag)], "batch long, attempt string")

    run_available(stream.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint)


def write_batches(stream: DataFrame, outputs: dict[str, tuple[str, object]], checkpoint: str,
                  every: str | None = None) -> StreamingQuery | None:
    """Split every micro-batch into several outputs, each written under
    ``batch_id=<id>/attempt=<tag>``.

    ``outputs`` maps a name to ``(path, transform)`` where ``transform`` turns the batch
    into that output.  A replayed batch writes another attempt with the same rows and
    :func:`read_batches` keeps one attempt per batch, so nothing is overwritten.  ``every``
    keeps the stream running; see :func:`run`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tag = attempt_tag()
        for path, transform in outputs.values():
            transform(batch).write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={tag}")
            record_finished(batch.sparkSession, path, [(batch_id, tag)], "batch_id long, attempt string")
        batch.unpersist()

    return run(stream.writeStream.foreachBatch(write), checkpoint, every)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of every batch written by :func:`write_batches`, one attempt per batch."""
    return all_batches(spark, path, "batch_id", columns)


def read_latest(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The result of the last batch written by :func:`replace_each_batch`."""
    return latest_batch(spark, path, "batch", columns)


def append_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str,
                   properties: dict[str, str] | None = None) -> None:
    """Append each micro-batch to a database table through JDBC.

    Rows carry their ``batch_id``.  A batch replayed after a failure may be appended
    twice, so readers keep one copy per (batch_id, key); the JDBC driver jar must be on
    the classpath.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.jdbc(url, table, mode="append", properties=properties or {}))

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
