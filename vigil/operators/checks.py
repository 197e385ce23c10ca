"""Metric checks evaluated from raw samples at every tick.

Seven built-in checks plus any ``gauge`` check from the catalog. Built-ins
aggregate per instance; ratio checks pair series on equal ``series_key``.
Non-finite results become null and zero denominators give null. The catalog
is a fixed lookup; it is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.labels import matches, selector
from vigil.operators import timeseries as TS
from vigil.sources.sinks import bounded_broadcast

# Built-in check ids and what they measure (thresholds, severities and
# services come from the catalog table).
BUILTIN_CHECKS = [
    "cpu_high",          # 100 * mean 5 min rate of node_cpu_seconds_total, mode != idle
    "memory_high",       # 100 * (1 - MemAvailable / MemTotal)
    "http_error_rate",   # 100 * sum 5 min rate of 5xx http_requests_total / sum of all
    "http_latency_p99",  # 0.99 quantile of 5 min rate of request duration buckets
    "disk_usage",        # 100 * (1 - free / size) of the filesystem mounted at /
    "db_connections",    # pg_stat_database_numbackends
    "pod_restarts",      # 1 h increase of kube_pod_container_status_restarts_total
]

# Metrics that the built-in checks read.
BUILTIN_METRICS = [
    "node_cpu_seconds_total", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes", "http_requests_total",
    "http_request_duration_seconds_bucket", "node_filesystem_free_bytes", "node_filesystem_size_bytes",
    "pg_stat_database_numbackends", "kube_pod_container_status_restarts_total",
]

CHECK_COLUMNS = ["metric_id", "series_key", "ts", "value", "threshold", "severity", "service", "metric_desc"]


def builtin_values(ser: DataFrame, ticks: TS.Ticks) -> DataFrame:
    """``(metric_id, series_key, tick, value)`` of the seven built-in checks.

    Counter rates and instant values are each computed once for all checks
    that use them and written to the shared folder, so the branches below
    read them instead of recomputing the per-series windows.
    """
    from vigil.session import materialize

    names = ["node_cpu_seconds_total", "http_requests_total", "http_request_duration_seconds_bucket"]
    restart_name = "kube_pod_container_status_restarts_total"
    pts = TS.counter_points(ser.filter(F.col("name").isin(*names, restart_name)))
    rates = materialize(TS.counter_rate(ser, ticks, 300, pts.filter(F.col("name").isin(*names))), "check-rates")
    inst = F.coalesce(F.col("labels")["instance"], F.lit(""))

    cpu = (rates.filter((F.col("name") == "node_cpu_seconds_total")
                        & (F.coalesce(F.col("labels")["mode"], F.lit("")) != "idle"))
           .groupBy(inst.alias("instance"), "tick").agg(F.avg("rate").alias("v"))
           .select(F.lit("cpu_high").alias("metric_id"), F.concat(F.lit("instance="), "instance").alias("series_key"),
                   "tick", (F.lit(100.0) * F.col("v")).alias("value")))

    root = F.col("labels")["mountpoint"] == "/"
    gauges = ser.filter(F.col("name").isin("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes",
                                           "pg_stat_database_numbackends")
                        | (F.col("name").isin("node_filesystem_free_bytes", "node_filesystem_size_bytes") & root))
    inst_vals = materialize(TS.instant_value(gauges, ticks), "check-instant")
    mem = TS.series_ratio(inst_vals.filter(F.col("name") == "node_memory_MemAvailable_bytes"),
                          inst_vals.filter(F.col("name") == "node_memory_MemTotal_bytes"), complement=True)
    mem = mem.select(F.lit("memory_high").alias("metric_id"), "series_key", "tick", "value")

    http = rates.filter(F.col("name") == "http_requests_total")
    is5xx = F.coalesce(F.col("labels")["status"], F.lit("")).rlike(r"^5..\z")
    err = (http.groupBy(inst.alias("instance"), "tick")
           .agg(F.sum(F.when(is5xx, F.col("rate"))).alias("bad"), F.sum("rate").alias("all"))
           .select(F.lit("http_error_rate").alias("metric_id"),
                   F.concat(F.lit("instance="), "instance").alias("series_key"), "tick",
                   F.when(F.col("bad").isNotNull() & (F.col("all") != 0),
                          F.lit(100.0) * F.col("bad") / F.col("all")).alias("value")))

    p99 = TS.histogram_quantile(rates.filter(F.col("name") == "http_request_duration_seconds_bucket"), 0.99)
    p99 = p99.select(F.lit("http_latency_p99").alias("metric_id"), "series_key", "tick", "value")

    disk = TS.series_ratio(inst_vals.filter(F.col("name") == "node_filesystem_free_bytes"),
                           inst_vals.filter(F.col("name") == "node_filesystem_size_bytes"), complement=True)
    disk = disk.select(F.lit("disk_usage").alias("metric_id"), "series_key", "tick", "value")

    db = inst_vals.filter(F.col("name") == "pg_stat_database_numbackends").select(
        F.lit("db_connections").alias("metric_id"), "series_key", "tick", "value")

    restarts = TS.counter_increase(ser, ticks, 3600, pts.filter(F.col("name") == restart_name))
    restarts = restarts.select(F.lit("pod_restarts").alias("metric_id"), "series_key", "tick",
                               F.col("increase").alias("value"))
    return cpu.unionByName(mem).unionByName(err).unionByName(p99).unionByName(disk).unionByName(db).unionByName(restarts)


def gauge_selectors(catalog: DataFrame) -> list[tuple[str, str]]:
    """``(metric_id, selector)`` of the catalog's ``gauge`` checks; the catalog is a short list kept by people."""
    rows = catalog.filter("kind = 'gauge' and source_metric is not null").select("metric_id", "source_metric").distinct().collect()
    return sorted((r["metric_id"], r["source_metric"]) for r in rows)


def selected_values(ser: DataFrame, ticks: TS.Ticks, selectors: list[tuple[str, str]]) -> DataFrame:
    """Instant values of every series that a check selects, as ``(metric_id, series_key, tick, value)``.

    Selectors are a metric name with optional label matchers; two checks may select one series.
    """
    chosen = []
    for metric_id, text in selectors:
        name, matchers = selector(text)
        chosen.append(F.when((F.col("name") == name) & matches(F.col("labels"), matchers), F.lit(metric_id)))
    checks = F.array_compact(F.array(*chosen)) if chosen else F.array().cast("array<string>")
    # the check takes the place of the metric's name
    vals = TS.instant_value(ser.select(F.explode(checks).alias("name"), "series_key", "ts", "value"), ticks)
    return vals.select(F.col("name").alias("metric_id"), "series_key", "tick", "value")


def evaluate_checks(samples: DataFrame, catalog: DataFrame, ticks: TS.Ticks | None = None) -> DataFrame:
    """Every catalog check's value per series and tick, tagged from the catalog."""
    from vigil.session import materialize

    if ticks is None:
        ticks = TS.tick_bounds(samples)
    gauges = gauge_selectors(catalog)
    needed = F.col("name").isin(*BUILTIN_METRICS, *[selector(text)[0] for _, text in gauges])
    ser = materialize(TS.series(samples.filter(needed)), "series")
    vals = builtin_values(ser, ticks).unionByName(selected_values(ser, ticks, gauges))
    cat = bounded_broadcast(catalog.select("metric_id", "kind", "threshold", "severity", "service", "metric_desc"))
    builtin = F.col("kind") == "builtin"
    out = vals.join(cat, "metric_id").filter(builtin & F.col("metric_id").isin(*BUILTIN_CHECKS) | (F.col("kind") == "gauge"))
    return out.select("metric_id", "series_key", F.col("tick").alias("ts"), TS.finite_or_null(F.col("value")).alias("value"),
                      F.col("threshold").cast("double").alias("threshold"), "severity", "service", "metric_desc")
