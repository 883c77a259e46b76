"""quarry: ratings, text, graph and event-stream analytics as Spark DataFrame jobs.

Layout:

* ``quarry.sources``   -- readers, validating loaders and writers for the raw tables.
* ``quarry.functions`` -- column expressions (tokenizers, unit conversions, labels).
* ``quarry.operators`` -- DataFrame-to-DataFrame operators (aggregates, pair
  similarity, graph search, models, splits).
* ``quarry.streaming`` -- Structured Streaming jobs with checkpointed, exactly-once sinks.
* ``quarry.plans``     -- named jobs ``job(spark, tables_dir, ...) -> DataFrame`` that
  compose the above over a folder of Parquet tables.
"""

__version__ = "0.1.0"
