"""Reports on metric samples and check values: forecasts, availability, threshold trials and incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.labels import label
from vigil.functions.time import MICROS, floor_ts, seconds_between, utc_day
from vigil.operators import detectors as D
from vigil.operators import timeseries as TS

MINUTE = 60 * MICROS


def disk_full_forecast(samples: DataFrame, hours: int = 6) -> DataFrame:
    """When each volume will be full if it grows on as in its last ``hours``, by a least-squares line.

    ``hours_to_full`` is null for a volume that does not grow, and 0 for one that the line has full already.
    """
    names = ["node_filesystem_free_bytes", "node_filesystem_size_bytes"]
    vals = TS.instant_value(TS.series(samples.filter(F.col("name").isin(names))), TS.tick_bounds(samples))
    used = TS.series_ratio(*[vals.filter(F.col("name") == n) for n in names], complement=True)
    used = used.select("series_key", "tick", TS.finite_or_null(F.col("value")).alias("value")).where("value is not null")
    last = used.groupBy("series_key").agg(F.max("tick").alias("last_ts"), F.max_by("value", "tick").alias("used_pct"))
    at = seconds_between("tick", "last_ts") / 3600
    line = used.join(last, "series_key").where(at > -hours).groupBy("series_key", "last_ts", "used_pct").agg(
        F.regr_slope("value", at).alias("growth_per_hour"), F.regr_intercept("value", at).alias("now"))
    full = F.when(F.col("growth_per_hour") > 1e-6, F.greatest((100 - F.col("now")) / F.col("growth_per_hour"), F.lit(0.0)))
    return line.select("series_key", "last_ts", "used_pct", "growth_per_hour", full.alias("hours_to_full"))


def service_availability(samples: DataFrame) -> DataFrame:
    """Requests, errors and availability of each HTTP service and UTC day, with the day's worst hour.

    A sample adds what its counter has grown by since the one before, to the hour in which it was taken.
    """
    ser = TS.series(samples.filter("name = 'http_requests_total'")).where(TS.finite_or_null(F.col("value")).isNotNull())
    before = F.lag("value").over(Window.partitionBy("series_key").orderBy("ts"))
    grown = ser.withColumn("n", F.when(F.col("value") < before, F.col("value")).otherwise(F.col("value") - before)).where("n is not null")
    failed = F.when(label(F.col("labels"), "status").rlike(r"^5..\z"), F.col("n")).otherwise(0.0)
    hourly = (grown.groupBy(label(F.col("labels"), "service", "unknown").alias("service"), floor_ts("ts", 3600).alias("hour"))
              .agg(F.sum("n").alias("n"), F.sum(failed).alias("bad")).where("n > 0").withColumn("pct", 100 * (1 - F.col("bad") / F.col("n"))))
    worst = F.min(F.struct("pct", "hour"))
    return (hourly.groupBy("service", utc_day("hour").alias("day")).agg(F.sum("n").alias("requests"), F.sum("bad").alias("errors"), worst.alias("w"))
            .select("service", "day", "requests", "errors", (100 * (1 - F.col("errors") / F.col("requests"))).alias("availability_pct"),
                    F.col("w.hour").alias("worst_hour"), F.col("w.pct").alias("worst_hour_pct")))


def threshold_backtest(values: DataFrame, catalog: DataFrame, pcts: list[int]) -> DataFrame:
    """How often each check would have fired, and alerted after the cooldown, at other thresholds.

    ``pcts`` are per cent of the check's threshold. Checks that never fire have a row too.
    """
    trials = (catalog.select("metric_id", F.col("threshold").cast("double").alias("threshold")).distinct()
              .withColumn("pct", F.explode(F.array(*map(F.lit, pcts)))).select("metric_id", "pct", (F.col("threshold") * F.col("pct") / 100).alias("candidate")))
    hits = values.select("metric_id", "service", "series_key", "ts", "value").join(trials, "metric_id").where("value > candidate")
    counts = hits.groupBy("metric_id", "pct").agg(F.count("*").alias("breaches"), F.count_distinct("series_key").alias("breaching_series"))
    trial = F.concat_ws("|", "pct", "metric_id")
    alerts = D.cooldown(hits.withColumn("trial", trial), keys=("service", "trial")).groupBy("metric_id", "pct").agg(F.count("*").alias("alerts"))
    both = trials.join(counts, ["metric_id", "pct"], "left").join(alerts, ["metric_id", "pct"], "left")
    return both.na.fill(0, ["breaches", "breaching_series", "alerts"])


def series_host(series_key: str = "series_key") -> Column:
    """The host in a series' ``instance`` label, without the port; null where there is no such label."""
    instance = F.regexp_extract(series_key, r"(?:^|,)instance=([^,]*)", 1)
    return F.when(F.col(series_key).rlike(r"(?:^|,)instance="), F.substring_index(instance, ":", 1))


def alarm_onsets(hist: DataFrame, quiet_s: int = 900) -> DataFrame:
    """``metric_id, series_key, host, ts`` of values over their threshold or far from their history, after ``quiet_s`` seconds without any.

    ``hist`` has the verdicts of both detectors.
    """
    before = F.lag("ts").over(Window.partitionBy(*D.SERIES).orderBy("ts"))
    fired = hist.where("static_fires or zscore_fires").withColumn("before", before)
    return fired.where(F.col("before").isNull() | (seconds_between("ts", "before") > quiet_s)).select(*D.SERIES, series_host().alias("host"), "ts")


def hourly_parts(samples: DataFrame) -> DataFrame:
    """One row for each series and UTC hour, from ``name, series_key, ts, value``; values that are not finite are left out.

    ``grown`` is the increase between the hour's own samples. What a counter gained from the hour before depends on that
    hour's last value, so ``rollup`` adds it on reading and a late sample changes only the row of its own hour.
    """
    rows = samples.where(TS.finite_or_null(F.col("value")).isNotNull()).withColumn("hour", floor_ts("ts", 3600))
    key = ["name", "series_key", "hour"]
    before = F.lag("value").over(Window.partitionBy(*key).orderBy("ts"))
    return rows.withColumn("grown", growth(F.col("value"), before)).groupBy(*key).agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
        F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"), F.sum("grown").alias("grown"))


def growth(value: Column, before: Column) -> Column:
    """What a counter gained since the value before; nothing for its first one, and all of the new value after a reset."""
    return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)


def rollup(parts: DataFrame) -> DataFrame:
    """The hourly rows of series, with the whole increase of counters (names that end in ``_total`` or ``_bucket``)."""
    before = F.lag("last_value").over(Window.partitionBy("name", "series_key").orderBy("hour"))
    counter = F.col("name").endswith("_total") | F.col("name").endswith("_bucket")
    return parts.withColumn("increase", F.when(counter, F.col("grown") + growth(F.col("first_value"), before))).select(
        "name", "series_key", "hour", "samples", "min_value", "max_value", "avg_value", "last_value", "increase")


def incidents(values: DataFrame) -> DataFrame:
    """Every unbroken stretch in which a check's value stayed above its threshold, with its host.

    The readings at or below the threshold before a row number its stretch.
    """
    over = F.coalesce(F.col("value") > F.col("threshold"), F.lit(False))
    upto = Window.partitionBy("metric_id", "series_key").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    rows = values.where("value is not null").withColumn("over", over).withColumn("stretch", F.sum((~over).cast("int")).over(upto)).where("over")
    return rows.groupBy("metric_id", "series_key", "stretch").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("readings"), F.max("value").alias("peak")).select(
        "metric_id", "series_key", series_host().alias("host"), "start_ts", "end_ts", "readings", "peak")


def with_errors(found: DataFrame, errors: DataFrame, before_s: int = 900) -> DataFrame:
    """Incidents with the count, top container and top shape of their host's ``errors(host, ts, container, shape)``.

    Incidents start and end on full minutes. Lines are therefore counted first for each full minute and for the time
    between two, so that a long incident meets counts and not lines; they join by host and quarter of an hour.
    """
    us = F.unix_micros("ts")
    minute = us - F.pmod(us, F.lit(MINUTE))
    slot = F.when(us == minute, minute).otherwise(minute + MINUTE // 2)
    counts = errors.groupBy("host", slot.alias("slot"), "container", "shape").agg(F.count("*").alias("n"))
    quarter = 900 * MICROS
    start, end = F.unix_micros("start_ts") - before_s * MICROS, F.unix_micros("end_ts")
    spans = found.select("metric_id", "series_key", "host", "start_ts", start.alias("a"), end.alias("b")).withColumn(
        "quarter", F.explode(F.sequence(F.floor(F.col("a") / quarter), F.floor(F.col("b") / quarter))))
    key = ["metric_id", "series_key", "start_ts"]
    met = (spans.join(counts.withColumn("quarter", F.floor(F.col("slot") / quarter)), ["host", "quarter"]).where("slot between a and b")
           .groupBy(*key, "container", "shape").agg(F.sum("n").alias("n")))

    def top(name: str) -> DataFrame:
        most = F.min(F.struct((-F.col("n")).alias("less"), F.col(name).alias("name")))
        return met.groupBy(*key, name).agg(F.sum("n").alias("n")).groupBy(*key).agg(F.sum("n").alias("error_lines"), most["name"].alias(f"top_{name}"))

    return found.join(top("container"), key, "left").join(top("shape").drop("error_lines"), key, "left").na.fill(0, ["error_lines"])
