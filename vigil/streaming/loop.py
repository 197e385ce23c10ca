"""Micro-batch driver for stateful monitoring streams.

Structured Streaming delivers each micro-batch to :class:`ClosedWindowLoop`
through ``foreachBatch``. The loop keeps its own progress table in the
output folder, so it can:

* track an event-time watermark (largest event time seen in earlier
  batches minus the allowed delay), count rows already behind it into a
  ``late`` side table and ignore them;
* land the remaining rows once per key (anti-join against the landed table,
  pruned to the batch's event dates);
* hand every window that closed in this batch (end passed by the new
  watermark) to a callback that runs the batch operators on landed data and
  carried state;
* make every write idempotent by key and record the batch last, so a replay
  after a crash (same batch id) neither loses nor repeats output.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import MICROS, utc_day
from vigil.sources.sinks import _exists, append_new


class ClosedWindowLoop:
    """``foreachBatch`` body: watermark, late-row count, landing and closed-window processing."""

    def __init__(self, out_dir: str, keys: list[str], ts_col: str = "ts", delay_s: int = 4 * 3600,
                 window_s: int | None = None, on_closed: Callable | None = None,
                 output_keys: list[str] | None = None, land: bool = True, every_batch: bool = False):
        self.out_dir = out_dir
        self.keys = keys
        self.ts_col = ts_col
        self.delay_us = delay_s * MICROS
        self.window_us = (window_s or 0) * MICROS
        self.on_closed = on_closed
        self.output_keys = output_keys
        self.land = land
        self.every_batch = every_batch

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _progress(self, spark):
        p = self.path("progress")
        if not _exists(spark.range(1), p):
            return None
        return spark.read.parquet(p)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prog = self._progress(spark)
        prev_max = None
        if prog is not None:
            if prog.filter(F.col("batch_id") == batch_id).limit(1).count():
                return
            prev_max = prog.filter(F.col("batch_id") < batch_id).agg(F.max("max_us")).first()[0]
        prev_wm = None if prev_max is None else prev_max - self.delay_us
        us = F.unix_micros(self.ts_col)
        if prev_wm is not None:
            late_n = batch.filter(us < F.lit(prev_wm)).count()
            kept = batch.filter(us >= F.lit(prev_wm))
        else:
            late_n = 0
            kept = batch
        append_new(spark.createDataFrame([(batch_id, late_n)], "batch_id long, late_rows long"),
                   self.path("late"), ["batch_id"])
        batch_max = kept.agg(F.max(us)).first()[0]
        new_max = max([m for m in (prev_max, batch_max) if m is not None], default=None)
        if self.land and batch_max is not None:
            rows = kept.dropDuplicates(self.keys).withColumn("event_date", utc_day(self.ts_col))
            landed_p = self.path("landed")
            if _exists(rows, landed_p):
                dates = [r[0] for r in rows.select("event_date").distinct().collect()]
                existing = (spark.read.parquet(landed_p).filter(F.col("event_date").isin(dates))
                            .select(*self.keys))
                rows = rows.join(existing, self.keys, "left_anti")
            rows.write.mode("append").partitionBy("event_date").parquet(landed_p)
        if self.on_closed is not None and new_max is not None:
            new_wm = new_max - self.delay_us
            if self.every_batch or prev_wm is None or new_wm > prev_wm:
                out = self.on_closed(self, spark, prev_wm, new_wm, batch_id, kept)
                if out is not None:
                    append_new(out, self.path("output"), self.output_keys)
        append_new(spark.createDataFrame([(batch_id, new_max)], "batch_id long, max_us long"),
                   self.path("progress"), ["batch_id"])

    def landed(self, spark, since_us: int | None = None, before_us: int | None = None) -> DataFrame | None:
        """The landed rows, or those with an event time in ``[since, before)``: only their days' files are opened."""
        if not _exists(spark.range(1), self.path("landed")):
            return None
        rows, us, day = spark.read.parquet(self.path("landed")), F.unix_micros(self.ts_col), 86400 * MICROS
        if since_us is not None:
            rows = rows.where((F.col("event_date") >= F.date_from_unix_date(F.lit(since_us // day))) & (us >= since_us))
        if before_us is not None:
            rows = rows.where((F.col("event_date") <= F.date_from_unix_date(F.lit(before_us // day))) & (us < before_us))
        return rows

    def save_state(self, state: DataFrame, batch_id: int) -> None:
        """Store what the batches after ``batch_id`` start from; a repeated batch leaves the first version in place."""
        path = self.path(f"state/v={batch_id}-{uuid.uuid4().hex[:8]}")
        state.write.parquet(path)
        append_new(state.sparkSession.createDataFrame([(batch_id, path)], "batch_id long, path string"), self.path("state_index"), ["batch_id"])

    def state_before(self, spark, batch_id: int | None) -> DataFrame | None:
        """The state that the last batch before ``batch_id`` (default: the last of all) has stored."""
        if not _exists(spark.range(1), self.path("state_index")):
            return None
        index = spark.read.parquet(self.path("state_index"))
        last = (index if batch_id is None else index.where(F.col("batch_id") < batch_id)).orderBy(F.desc("batch_id")).first()
        return spark.read.parquet(last["path"]) if last else None

    def end(self, spark) -> None:
        """Hand over what the watermark has not passed when the input has ended for good. Calling it again adds nothing."""
        progress = self._progress(spark)
        last = progress.agg(F.max("max_us")).first()[0] if progress is not None else None
        if last is not None:
            out = self.on_closed(self, spark, last - self.delay_us, last + 1, None, None)
            if out is not None:
                append_new(out, self.path("output"), self.output_keys)


def run_available_now(stream: DataFrame, loop: ClosedWindowLoop, checkpoint: str) -> None:
    """Process all input available now through ``loop`` and stop."""
    q = (stream.writeStream.foreachBatch(loop).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
