"""Named metric queries over a data folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import MICROS, floor_ts, utc_day
from vigil.operators import checks as C
from vigil.operators import detectors as D
from vigil.operators import timeseries as TS
from vigil.sources import tables


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_metric_samples(spark, base_dir)


def _series(spark: SparkSession, base_dir: str) -> tuple[DataFrame, TS.Ticks]:
    raw = _samples(spark, base_dir)
    return TS.series(raw), TS.tick_bounds(raw)


def instant_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' latest fresh sample at every tick."""
    ser, ticks = _series(spark, base_dir)
    return TS.instant_value(ser, ticks).select("name", "series_key", "tick", "value")


def counter_increase(spark: SparkSession, base_dir: str, range_s: int = 3600) -> DataFrame:
    """Reset-corrected increase of each counter series over a trailing hour."""
    ser, ticks = _series(spark, base_dir)
    return TS.counter_increase(ser, ticks, range_s).select("name", "series_key", "tick", "increase")


def counter_rate(spark: SparkSession, base_dir: str, range_s: int = 300) -> DataFrame:
    """Per-second rate of each counter series over a trailing five minutes."""
    ser, ticks = _series(spark, base_dir)
    return TS.counter_rate(ser, ticks, range_s).select("name", "series_key", "tick", "rate")


def aggregate_series(spark: SparkSession, base_dir: str, fn: str = "sum", by: str = "instance") -> DataFrame:
    """Summed request rate per instance and tick."""
    ser, ticks = _series(spark, base_dir)
    rates = TS.counter_rate(ser.filter(F.col("name") == "http_requests_total"), ticks, 300)
    return TS.aggregate_series(rates, fn, [by], "rate").select(F.col(by).alias("instance"), "tick", "value")


def series_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory in use, percent: 100 * (1 - available / total) per series and tick."""
    ser, ticks = _series(spark, base_dir)
    vals = TS.instant_value(ser.filter(F.col("name").isin("node_memory_MemAvailable_bytes",
                                                         "node_memory_MemTotal_bytes")), ticks)
    return TS.series_ratio(vals.filter(F.col("name") == "node_memory_MemAvailable_bytes"),
                           vals.filter(F.col("name") == "node_memory_MemTotal_bytes"), complement=True)


def histogram_quantile(spark: SparkSession, base_dir: str, q: float = 0.99) -> DataFrame:
    """99th percentile request duration per series and tick from bucket rates."""
    ser, ticks = _series(spark, base_dir)
    rates = TS.counter_rate(ser.filter(F.col("name") == "http_request_duration_seconds_bucket"), ticks, 300)
    return TS.histogram_quantile(rates, q)


def check_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog check at every tick and series."""
    raw = _samples(spark, base_dir)
    catalog = tables.lookup(spark, base_dir, "check_catalog")
    return C.evaluate_checks(raw, catalog)


def evaluate_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog check at every tick and series, tagged from the catalog."""
    return check_values(spark, base_dir).select(*C.CHECK_COLUMNS)


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.with_history(check_values(spark, base_dir))


def metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 59 earlier values of the same check and series."""
    return _history(spark, base_dir).select("metric_id", "series_key", "ts", "value", "history")


def static_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check values strictly above their threshold."""
    return _history(spark, base_dir).select("metric_id", "series_key", "ts", "value", "threshold",
                                            F.col("static_fires").alias("fires"))


def rolling_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check values more than three population deviations from their recent mean."""
    return _history(spark, base_dir).select("metric_id", "series_key", "ts", "value", "zscore",
                                            F.col("zscore_fires").alias("fires"))


def rolling_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest verdict of each check value against its recent history."""
    from vigil.operators.forest import rolling_outliers

    return rolling_outliers(_history(spark, base_dir)).select(
        "metric_id", "series_key", "ts", "value", F.col("ml_fires").alias("fires"))


def detect_metric_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check values where the threshold, forest or z-score detector fires."""
    return D.detect(_history(spark, base_dir), with_forest=True)


def alert_cooldown(spark: SparkSession, base_dir: str, minutes: int = 15) -> DataFrame:
    """Threshold and z-score alerts after the per service and check cooldown."""
    fired = D.detect(_history(spark, base_dir), with_forest=False)
    return D.cooldown(fired, minutes).select(*D.ANOMALY_COLUMNS)


def metric_status(spark: SparkSession, base_dir: str, tick=None) -> DataFrame:
    """Value and status of every check at a tick (default: the last tick)."""
    raw = _samples(spark, base_dir)
    ticks = TS.tick_bounds(raw)
    catalog = tables.lookup(spark, base_dir, "check_catalog")
    values = C.evaluate_checks(raw, catalog, ticks)
    if tick is None:
        tick = F.timestamp_micros(F.lit(ticks.last_us))
    return D.metric_status(values, catalog, tick)


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resets, sample count and time range of every counter series."""
    ser = TS.series(_samples(spark, base_dir))
    finite = ser.filter(TS.is_counter(F.col("name")) & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    w = Window.partitionBy("name", "series_key").orderBy("ts")
    drop = (F.col("value") < F.lag("value").over(w)).cast("int")
    return (finite.select("name", "series_key", "ts", drop.alias("_d"))
            .groupBy("name", "series_key")
            .agg(F.count(F.lit(1)).alias("samples"), F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("resets"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def scrape_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected, present and missing scrape minutes and the longest gap per series."""
    ser = TS.series(_samples(spark, base_dir)).select("name", "series_key", "ts").distinct()
    w = Window.partitionBy("name", "series_key").orderBy("ts")
    gap = (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))) / F.lit(float(MICROS))
    g = ser.select("name", "series_key", "ts", floor_ts("ts", 60).alias("minute"), gap.alias("_gap"))
    agg = g.groupBy("name", "series_key").agg(
        F.min("minute").alias("a"), F.max("minute").alias("b"),
        F.countDistinct("minute").alias("present"), F.coalesce(F.max("_gap"), F.lit(0.0)).alias("longest_gap_s"))
    expected = ((F.unix_micros("b") - F.unix_micros("a")) / F.lit(60 * MICROS)).cast("long") + 1
    return agg.select("name", "series_key", expected.alias("expected"), "present",
                      (expected - F.col("present")).alias("missing"), "longest_gap_s")


def check_no_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks per check and day, and those with no value in any series."""
    raw = _samples(spark, base_dir)
    ticks = TS.tick_bounds(raw)
    catalog = tables.lookup(spark, base_dir, "check_catalog")
    values = C.evaluate_checks(raw, catalog, ticks)
    have = values.filter(F.col("value").isNotNull()).select("metric_id", F.col("ts").alias("tick")).distinct()
    cal = catalog.select("metric_id", F.explode(ticks.all()).alias("tick"))
    marked = cal.join(have.withColumn("_has", F.lit(1)), ["metric_id", "tick"], "left")
    return (marked.groupBy("metric_id", utc_day("tick").alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("_has").isNull()).alias("missing_ticks")))


def approx_check_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily p50, p95 and p99 of every check's values per series."""
    v = check_values(spark, base_dir).filter(F.col("value").isNotNull())
    return (v.groupBy("metric_id", "series_key", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.percentile_approx("value", [0.5, 0.95, 0.99], 10000).alias("p"))
            .select("metric_id", "series_key", "day", "n_values", F.col("p")[0].alias("p50"),
                    F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")))


def land_metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples merged once per series and scrape time into a samples table."""
    from vigil.session import run_dir
    from vigil.sources.sinks import append_new

    raw = _samples(spark, base_dir)
    landed = landed_samples(raw)
    path = run_dir(spark, "samples")
    append_new(landed, path, ["name", "series_key", "ts"])
    return spark.read.parquet(path).select("name", "series_key", "labels", "ts", "value")


def landed_samples(raw: DataFrame) -> DataFrame:
    """Deduplicated samples with their ``series_key``, labels kept as stored text."""
    from vigil.functions.labels import label_map, series_key

    d = raw.select("name", "labels", "ts", "value").distinct()
    return d.select("name", series_key(label_map("labels")).alias("series_key"), "labels", "ts", "value")
