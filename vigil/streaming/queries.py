"""Streaming monitoring jobs over landed tables read as file streams.

Every function takes ``(spark, base_dir)``, runs its stream with
``availableNow`` into a fresh folder of the shared location (checkpoint and
outputs), and returns the final output table. Event-time watermarks allow
four hours of delay; a window or run is emitted once, when the watermark
passes its end.

Simple aggregations (log rate, severity counts, bursts) are native
Structured Streaming: ``withWatermark``, ``dropDuplicatesWithinWatermark``
and windowed ``groupBy`` in append mode. What has to be carried from run to run
lies in keyed streaming state, of which each batch writes only the changed keys:
the runs in which a container was heard, the baseline of a template, the last
values of a series. Whole runs and ticks are evaluated by the batch operators
inside :class:`ClosedWindowLoop` and then streamed on to that state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vigil.functions.time import MICROS, floor_ts
from vigil.operators import alerts as A
from vigil.operators import checks as C
from vigil.operators import detectors as D
from vigil.operators import logs as L
from vigil.operators import templates as TP
from vigil.operators import timeseries as TS
from vigil.session import ensure_utc, materialize, run_dir
from vigil.sources import tables
from vigil.sources.sinks import _exists, append_new, new_rows, write_once
from vigil.streaming.loop import ClosedWindowLoop, run_available_now

DELAY = "4 hours"
DELAY_S = 4 * 3600
RUN_S = 300
COOLDOWN_MIN = 15
#: Micro-batches of one run whose late lines are counted.
MAX_BATCHES = 100_000

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("ts_ns", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("host", T.StringType()), T.StructField("container", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("compose_service", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("labels", T.StringType()),
])
SAMPLE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
])
WEBHOOK_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()), T.StructField("body", T.StringType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, table: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A landed table of ``base_dir`` as a file stream with a declared schema.

    The table is either a folder of parquet files (``<table>.parquet/``), streamed
    file by file, or a single ``<table>.parquet`` file inside ``base_dir``.
    """
    ensure_utc(spark)
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def _sink(df: DataFrame, out: str) -> DataFrame:
    """Run a native stream to a parquet folder with availableNow and read the result.

    ``late`` gets the number of lines behind the watermark of each micro-batch, as the first stateful operator counts them.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", MAX_BATCHES)
    q = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start(f"{out}/data"))
    q.awaitTermination()
    late = [(p["batchId"], sum(o["numRowsDroppedByWatermark"] for o in p["stateOperators"] if o["operatorName"].startswith("dedupe"))) for p in q.recentProgress]
    counted = spark.createDataFrame(late, "batch_id long, late_rows long").groupBy("batch_id").agg(F.max("late_rows").alias("late_rows"))
    append_new(counted, f"{out}/late", ["batch_id"])
    return spark.read.schema(df.schema).parquet(f"{out}/data")


def _deduped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_stream(spark, base_dir, "log_lines", LOG_SCHEMA)
    return s.withWatermark("ts", DELAY).dropDuplicatesWithinWatermark(["seq"])


# ------------------------------------------------------------------ native aggregations

def stream_log_rate(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Lines per second per container over sliding 5-minute windows, emitted as windows close."""
    lines = _deduped_lines(spark, base_dir)
    agg = (lines.groupBy("host", "container", F.window("ts", "300 seconds", "60 seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("lines"))
           .select("host", "container", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "lines", (F.col("lines") / F.lit(300.0)).alias("rate")))
    return _sink(agg, out or run_dir(spark, "stream-log-rate"))


def stream_severity_counts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Lines per host, 300-second run and severity, emitted as runs close."""
    lines = L.line_features(_deduped_lines(spark, base_dir))
    agg = (lines.groupBy("host", F.window("ts", "300 seconds").alias("w"), "severity")
           .agg(F.count(F.lit(1)).alias("lines"))
           .select("host", F.col("w.start").alias("run_start"), "severity", "lines"))
    return _sink(agg, out or run_dir(spark, "stream-severity"))


def stream_burst_alerts(spark: SparkSession, base_dir: str, over: int = 50, out: str | None = None) -> DataFrame:
    """Every container 10-second bucket holding more than ``over`` lines."""
    lines = _deduped_lines(spark, base_dir)
    agg = (lines.groupBy("host", "container", F.window("ts", "10 seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("burst_count"))
           .filter(F.col("burst_count") > over)
           .select("host", "container", F.col("w.start").alias("time_bucket"), "burst_count"))
    return _sink(agg, out or run_dir(spark, "stream-bursts"))


# ------------------------------------------------------------------ landing

def land_log_stream(spark: SparkSession, base_dir: str, out: str) -> ClosedWindowLoop:
    loop = ClosedWindowLoop(out, ["seq"], "ts", DELAY_S)
    run_available_now(read_stream(spark, base_dir, "log_lines", LOG_SCHEMA), loop, f"{out}/_checkpoint")
    return loop


def stream_log_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land each log line once, counting rows already behind the watermark."""
    loop = land_log_stream(spark, base_dir, out or run_dir(spark, "stream-log-ingest"))
    return loop.landed(spark).select(*[f.name for f in LOG_SCHEMA.fields])


def stream_late_lines(spark: SparkSession, base_dir: str, delay_s: int = RUN_S, max_files: int | None = None, out: str | None = None,
                      end_of_input: bool = True) -> DataFrame:
    """How many log lines of each hour of arrival came in behind the watermark, and how far.

    The lines that arrive in one UTC hour are one batch. Its watermark is the newest event time of all batches before it
    minus ``delay_s``; a line is late when its own time is before that. An hour is counted when lines of the next but one
    have arrived, or at the end of the input, so several files may bring it; a run that more input will follow passes
    ``end_of_input=False``. Each trigger counts all hours that are complete in one pass and carries only the newest event
    time on.
    """
    out = out or run_dir(spark, "stream-late-lines")
    hour_us = 3600 * MICROS

    def closed(loop, spark_, prev_wm, new_wm, batch_id, kept):
        first, last = _closed_runs(prev_wm, new_wm, 3600)
        if batch_id is None:
            last += hour_us  # nothing more comes for the hour that is open
        if first is not None and first > last:
            return None
        lines = loop.landed(spark_, first, last + hour_us).withColumn("batch_hour", floor_ts("received_at", 3600))
        carried = loop.state_before(spark_, batch_id)
        before = carried.first()["newest"] if carried is not None else None
        earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour
        hours = materialize(lines.groupBy("batch_hour").agg(F.max("ts").alias("newest")), "hours")
        known = F.greatest(F.max("newest").over(earlier), F.lit(before).cast("timestamp"))
        marks = hours.select("batch_hour", (known - F.make_interval(secs=F.lit(delay_s))).alias("watermark"))
        if batch_id is not None:
            newest = hours.agg(F.greatest(F.max("newest"), F.lit(before).cast("timestamp")).alias("newest"))
            loop.save_state(newest, batch_id)
        late = F.col("ts") < F.col("watermark")
        behind = (F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(float(MICROS))
        return lines.join(F.broadcast(marks), "batch_hour").groupBy("batch_hour", "watermark").agg(
            F.count("*").alias("lines"), F.count_if(late).alias("late_lines"), F.max(F.when(late, behind)).alias("max_behind_s"))

    loop = ClosedWindowLoop(out, ["seq"], "received_at", 3600, 3600, closed, ["batch_hour"])
    run_available_now(read_stream(spark, base_dir, "log_lines", LOG_SCHEMA, max_files), loop, f"{out}/_checkpoint")
    if end_of_input:
        loop.end(spark)
    return _output(spark, loop, "batch_hour timestamp, watermark timestamp, lines long, late_lines long, max_behind_s double")


def stream_metric_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge scraped samples once per series and time."""
    from vigil.functions.labels import label_map, series_key

    out = out or run_dir(spark, "stream-metric-ingest")
    s = read_stream(spark, base_dir, "metric_samples", SAMPLE_SCHEMA)
    s = s.withColumn("series_key", series_key(label_map("labels")))
    loop = ClosedWindowLoop(out, ["name", "series_key", "ts"], "ts", DELAY_S)
    run_available_now(s, loop, f"{out}/_checkpoint")
    return loop.landed(spark).select("name", "series_key", "labels", "ts", "value")


def _output(spark: SparkSession, loop: ClosedWindowLoop, schema: str) -> DataFrame:
    """The rows a stream has put out so far; an empty table before the first."""
    p = loop.path("output")
    return spark.read.parquet(p) if _exists(spark.range(1), p) else spark.createDataFrame([], schema)


# ------------------------------------------------------------------ closed runs

def _closed_runs(prev_wm: int | None, new_wm: int, run_s: int = RUN_S) -> tuple[int | None, int]:
    """First and last run start (epoch micros) whose end lies in ``(prev_wm, new_wm]``."""
    w = run_s * MICROS
    last = ((new_wm - w) // w) * w
    first = None if prev_wm is None else ((prev_wm - w) // w) * w + w
    return first, last


def _silences(key, batches, state):
    """Runs in which a container is silent after one in which it was heard, once the watermark has passed them.

    The state holds the runs with lines whose next run is still open; a timer wakes it when the first of those closes.
    """
    heard = set(state.get[0]) if state.exists else set()
    for b in batches:
        heard.update(b["run"].tolist())
    still_open = state.getCurrentWatermarkMs() // (RUN_S * 1000)
    silent = sorted(r + 1 for r in heard if r + 1 < still_open and r + 1 not in heard)
    waiting = sorted(r for r in heard if r + 1 >= still_open)
    if waiting:
        state.update((waiting,))
        state.setTimeoutTimestamp((waiting[0] + 2) * RUN_S * 1000 - 1)
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"host": [key[0]] * len(silent), "container": [key[1]] * len(silent), "run": silent})


def stream_silent_containers(spark: SparkSession, base_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """One alert when a run closes with no line from a container active in the host's run before."""
    lines = read_stream(spark, base_dir, "log_lines", LOG_SCHEMA, max_files).select(
        "host", "container", "ts", F.expr(f"unix_micros(ts) div {RUN_S * MICROS}").alias("run"))
    runs = lines.withWatermark("ts", DELAY).dropDuplicatesWithinWatermark(["host", "container", "run"])
    silent = runs.groupBy("host", "container").applyInPandasWithState(
        _silences, "host string, container string, run long", "runs array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    alerts = silent.select("host", F.timestamp_seconds(F.col("run") * RUN_S).alias("run_start"), "container")
    return _sink(alerts.select(*TP.silent(["host", "run_start"])), out or run_dir(spark, "stream-silent"))


def _template_events(key, batches, state):
    """Runs in which a template is new or spikes; the state is its baseline, last alert (epoch micros) and runs used."""
    fold = TP.TemplateFold()
    if state.exists:
        avg, last, used = state.get
        fold.load(avg, None if last is None else pd.Timestamp(last, unit="us"), used)
    runs = pd.concat(list(batches), ignore_index=True).sort_values("run_start", ignore_index=True)
    steps = [fold.step(start, n) for start, n in zip(runs["run_start"], runs["count"].tolist(), strict=True)]
    state.update((fold.avg, None if fold.last is None else fold.last.value // 1000, fold.used))
    runs["event"] = [event for event, _, _ in steps]
    runs["avg_count"] = pd.array([int(before) if event == "spike" else None for event, before, _ in steps], "Int64")
    yield runs[runs["event"].isin(["new", "spike"])]


def stream_template_alerts(spark: SparkSession, base_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Mine each closed run and raise new-template and spike alerts, carrying baselines forward.

    One stream writes the statistics of closed runs; a second one reads them and keeps each template's baseline.
    """
    out = out or run_dir(spark, "stream-templates")

    def closed(loop, spark_, prev_wm, new_wm, batch_id, kept):
        first, last = _closed_runs(prev_wm, new_wm)
        if first is not None and first > last:
            return None
        return TP.template_stats(loop.landed(spark_, first, last + RUN_S * MICROS))

    loop = ClosedWindowLoop(out, ["seq"], "ts", DELAY_S, RUN_S, closed, ["host", "run_start", "template_id"])
    run_available_now(read_stream(spark, base_dir, "log_lines", LOG_SCHEMA, max_files), loop, f"{out}/_checkpoint")
    stats = "host string, run_start timestamp, template_id string, template string, count long, containers array<string>, sample string"
    columns = ["host", "run_start", "type", "template_id", "template", "containers", "count", "avg_count", "sample", "severity", "message"]
    if not _exists(spark.range(1), loop.path("output")):
        return spark.createDataFrame([], f"{stats}, type string, avg_count long, severity string, message string").select(*columns)
    events = (spark.readStream.schema(stats).parquet(loop.path("output")).groupBy("host", "template_id").applyInPandasWithState(
        _template_events, f"{stats}, event string, avg_count long", "avg_count double, last_alert long, runs_used long", "append",
        GroupStateTimeout.NoTimeout))
    is_new = F.col("event") == "new"
    told = F.when(is_new, F.struct(*TP.new_template_text())).otherwise(F.struct(*TP.spike_text()))
    alerts = events.withColumn("type", F.when(is_new, "new_template").otherwise("spike")).withColumn("told", told)
    return _sink(alerts.select(*columns[:-2], "told.*"), f"{out}/alerts")


# ------------------------------------------------------------------ metric alerts

def _with_last_values(key, batches, state):
    """A series' new values behind its last ones from before, which are marked ``carried``; the state holds the last values."""
    new = pd.concat(list(batches), ignore_index=True).sort_values("ts", ignore_index=True)
    times, values = state.get if state.exists else ([], [])
    before = pd.DataFrame({"metric_id": key[0], "series_key": key[1], "ts": pd.to_datetime(list(times), unit="us"), "value": list(values)})
    both = pd.concat([before.assign(carried=True), new.assign(carried=False)], ignore_index=True) if len(before) else new.assign(carried=False)
    last = both.tail(D.HISTORY)
    state.update((last["ts"].astype("datetime64[us]").astype("int64").tolist(), last["value"].tolist()))
    yield both


def metric_alert_stream(spark: SparkSession, base_dir: str, out: str,
                        max_files: int | None = None, end_of_input: bool = True) -> str:
    """Run the metric alert stream into ``out`` and return the folder of its alerts.

    A tick is evaluated when the watermark has passed it. The ticks then left are evaluated at the end of the input; a run
    that more input will follow passes ``end_of_input=False``. A second stream reads the check values and keeps the last ones
    of each series. Alerts before the cooldown cannot silence any more and are not read.
    """
    from vigil.functions.labels import label_map, series_key

    catalog = tables.lookup(spark, base_dir, "check_catalog")
    step = 60 * MICROS
    lookback = (3600 + 300 + 60) * MICROS

    def closed(loop, spark_, prev_wm, new_wm, batch_id, kept):
        last_tick = (new_wm - 1) // step * step
        if prev_wm is None:
            lo_tick = loop.landed(spark_).agg(F.min(F.unix_micros("ts"))).first()[0] // step * step
        else:
            lo_tick = -(-prev_wm // step) * step
        if lo_tick > last_tick:
            return None
        window = loop.landed(spark_, lo_tick - lookback, last_tick + 1)
        return C.evaluate_checks(window.select("name", "labels", "ts", "value"), catalog, TS.Ticks(lo_tick, last_tick)).where("value is not null")

    s = read_stream(spark, base_dir, "metric_samples", SAMPLE_SCHEMA, max_files)
    s = s.withColumn("series_key", series_key(label_map("labels")))
    loop = ClosedWindowLoop(out, ["name", "series_key", "ts"], "ts", DELAY_S, 60, closed, [*D.SERIES, "ts"])
    run_available_now(s, loop, f"{out}/_checkpoint")
    if end_of_input:
        loop.end(spark)
    alerts = f"{out}/alerts"
    if not _exists(spark.range(1), loop.path("output")):
        return alerts

    def each(batch: DataFrame, batch_id: int) -> None:
        detected = materialize(D.detect(D.with_history(batch).where("not carried"), with_forest=True), "detected")
        first = detected.agg(F.min("ts")).first()[0]
        if first is None:
            return
        carried = None
        if _exists(detected, alerts):
            # a stopped batch may have written alerts of its own ticks, which must not silence themselves
            since = F.lit(first) - F.make_interval(mins=F.lit(COOLDOWN_MIN))
            recent = batch.sparkSession.read.parquet(alerts).where((F.col("ts") < F.lit(first)) & (F.col("ts") > since))
            carried = recent.groupBy("service", "metric_id").agg(F.max("ts").alias("ts"))
        emitted = D.cooldown(detected, COOLDOWN_MIN, carried=carried).drop("metric_desc")
        append_new(emitted, alerts, ["id", "service", "metric_id", "series_key", "ts"])

    values = spark.read.parquet(loop.path("output")).schema
    histories = spark.readStream.schema(values).parquet(loop.path("output")).groupBy(*D.SERIES).applyInPandasWithState(
        _with_last_values, T.StructType([*values.fields, T.StructField("carried", T.BooleanType())]), "times array<long>, last array<double>",
        "append", GroupStateTimeout.NoTimeout)
    run_available_now(histories, each, f"{out}/_alerts_checkpoint")
    return alerts


METRIC_ALERTS = ("id string, service string, metric_id string, series_key string, value double, threshold double, severity string, "
                 "ts timestamp, detected_by string")


def stream_metric_alerts(spark: SparkSession, base_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Detect metric anomalies tick by tick and suppress repeats, carrying history and last alerts."""
    alerts = metric_alert_stream(spark, base_dir, out or run_dir(spark, "stream-metric-alerts"), max_files)
    return spark.read.schema(METRIC_ALERTS).parquet(alerts) if _exists(spark.range(1), alerts) else spark.createDataFrame([], METRIC_ALERTS)


# ------------------------------------------------------------------ enrichment
