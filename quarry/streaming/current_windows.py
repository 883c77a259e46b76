"""Sliding-window counts kept current from new events only.

Three tables hold the state, all of them append-only: the counts of every pane (one slide long) by
batch, the window ends that each batch touched, and the rows of those windows.  A batch adds its
panes, reads the panes that share a window with them and writes the touched windows anew; a window's
newest rows are the ones that count.  Work per batch therefore depends on the batch and the panes
around it, not on the history, and an event that arrives late touches ``size / slide`` windows.

The panes lie in one folder per block of event time, so a batch lists and reads only nearby blocks.  A
log names the batches that are complete; a batch that is repeated after a failure finds the panes of
earlier batches only and writes the same rows again, of which readers take one copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import windows
from quarry.sources import attempt_tag, finished, record_finished
from quarry.streaming.runtime import run

#: Least seconds of event time in one folder.
BLOCK_SECONDS = 3_600


class CurrentWindows:
    """The windows of ``size_seconds`` every ``slide_seconds`` over the values of ``key``.

    ``shape`` turns the counts ``(window_end, key, n)`` of whole windows into the rows to keep, such
    as a ranking.  Without it the counts are kept, as spans of windows with equal counts.
    """

    def __init__(self, path: str, key: str, size_seconds: int = 300, slide_seconds: int = 1,
                 shape: Callable[[DataFrame], DataFrame] | None = None):
        self.path, self.key, self.shape = path.rstrip("/"), key, shape
        self.size, self.slide = size_seconds, slide_seconds
        self.block_panes = -(-max(BLOCK_SECONDS, size_seconds) // slide_seconds)

    def follow(self, events: DataFrame, time: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
        """Take the stream ``events`` into the windows; see :func:`quarry.streaming.runtime.run`."""
        def update(batch: DataFrame, batch_id: int) -> None:
            self.update(windows.pane_counts(batch, time, self.key, self.slide), batch_id)

        return run(events.writeStream.foreachBatch(update), checkpoint, every)

    def update(self, panes: DataFrame, batch_id: int) -> None:
        """Add ``(pane, key, c)`` of one batch and write the windows over them anew."""
        spark, attempt = panes.sparkSession, attempt_tag()
        panes = panes.persist()
        added = panes.withColumn("block", self._block("pane"))
        blocks = sorted(row[0] for row in added.select("block").distinct().collect())  # few: hours of event time
        if not blocks:
            return
        self._append(panes, "panes", self._block("pane"), batch_id, attempt)
        known = self._complete(spark)
        earlier = [] if known is None else [r[0] for r in known.filter(F.col("batch") < batch_id).select("block").distinct().collect()]
        near = {b for block in blocks for b in (block - 1, block, block + 1)}
        around = self._read(spark, "panes", sorted(near & {*blocks, *earlier}))
        state = panes.select("pane", self.key, "c")
        if known is not None:
            before = known.filter(F.col("batch") < batch_id).select("batch", "attempt").distinct()
            state = state.unionByName(around.join(before, ["batch", "attempt"]).select("pane", self.key, "c"))

        # Slices as long as a window: panes beyond the neighbouring slices share no window with the new ones.
        span = self.size // self.slide
        part = F.floor(F.col("pane") / span)
        reached = added.select(F.explode(F.array(part - 1, part, part + 1)).alias("_slice")).distinct()
        state = state.withColumn("_slice", part).join(reached, "_slice", "left_semi")
        # Panes counted once per block instead of per key give the windows that hold a new one.
        new = added.select("pane", "block").distinct().withColumn("c", F.lit(1))
        ends = windows.sliding_counts(new, "block", self.size, self.slide).select("window_end").distinct()
        self._append(ends, "ends", None, batch_id, attempt)
        if self.shape is None:  # readers drop what the spans say about windows that were not touched
            rows = windows.sliding_spans(state, self.key, self.size, self.slide)
        else:
            # Read back, the ends have a known size, and Spark sends them to the counts where it is small.
            ends = self._read(spark, "ends").filter(F.col("attempt") == attempt).select("window_end")
            rows = self.shape(windows.sliding_counts(state, self.key, self.size, self.slide).join(ends, "window_end", "left_semi"))
        self._append(rows, "rows", None, batch_id, attempt)
        record_finished(spark, self.path, [(batch_id, attempt, b) for b in blocks], "batch long, attempt string, block long")
        panes.unpersist()

    def touched(self, spark: SparkSession) -> DataFrame:
        """``(batch, window_end)``: the windows that each batch has written."""
        known = self._complete(spark).select("batch", "attempt").distinct()
        return self._read(spark, "ends").join(known, ["batch", "attempt"]).select("batch", "window_end", "attempt")

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The current rows of all windows; no rows before the first event."""
        if self._complete(spark) is None:
            none = spark.createDataFrame([], f"pane long, `{self.key}` string, c long")
            counts = windows.sliding_counts(none, self.key, self.size, self.slide)
            return (self.shape(counts) if self.shape else counts).select(*columns)
        newest = self.touched(spark).groupBy("window_end").agg(F.max_by("attempt", "batch").alias("attempt"))
        rows = self._read(spark, "rows")
        rows = rows if self.shape else windows.each_window(rows, self.slide)
        # A semi join never sends the left side to all tasks, which holds far more rows than its files suggest.
        return rows.join(newest, ["window_end", "attempt"], "left_semi").select(*columns)

    def _block(self, pane: str) -> Column:
        return F.floor(F.col(pane) / self.block_panes)

    def _append(self, rows: DataFrame, table: str, block: Column | None, batch_id: int, attempt: str) -> None:
        rows = rows.select("*", F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
        if block is None:
            rows.write.mode("append").parquet(f"{self.path}/{table}")
        else:
            rows.withColumn("block", block).write.mode("append").partitionBy("block").parquet(f"{self.path}/{table}")

    def _read(self, spark: SparkSession, table: str, blocks: list[int] | None = None) -> DataFrame:
        root = f"{self.path}/{table}"
        folders = [root] if blocks is None else [f"{root}/block={b}" for b in blocks]
        return spark.read.option("basePath", root).parquet(*folders)

    def _complete(self, spark: SparkSession) -> DataFrame | None:
        """``(batch, attempt, block)`` of one attempt of every complete batch."""
        log = finished(spark, self.path)
        if log is None:
            return None
        return log.join(log.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"])
