"""Metric anomaly detectors, alert ids and the alert cooldown.

History, rolling statistics and the forest all read the same trailing frame
of up to 59 earlier values per ``(metric_id, series_key)``, counted in rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ids import short_md5
from vigil.functions.time import utc_text

HISTORY = 59
SERIES = ["metric_id", "series_key"]


def _frame(size: int = HISTORY) -> Window:
    return Window.partitionBy(*SERIES).orderBy("ts").rowsBetween(-size, -1)


def with_history(values: DataFrame, z: float = 3.0, min_history: int = 10, size: int = HISTORY) -> DataFrame:
    """Non-null check values with ``history`` (up to ``size`` earlier values), ``zscore`` and the
    static and z-score verdicts."""
    kept = values.filter(F.col("value").isNotNull())
    w = _frame(size)
    out = kept.select(
        "*",
        F.collect_list("value").over(w).alias("history"),
        F.avg("value").over(w).alias("_mean"),
        F.stddev_pop("value").over(w).alias("_sd"),
        F.min("value").over(w).alias("_min"),
        F.max("value").over(w).alias("_max"),
        F.count("value").over(w).alias("_n"),
    )
    ok = (F.col("_n") >= min_history) & (F.col("_max") > F.col("_min")) & (F.col("_sd") > 0)
    zscore = F.when(ok, F.abs(F.col("value") - F.col("_mean")) / F.col("_sd"))
    return (out.withColumn("zscore", zscore)
            .withColumn("zscore_fires", F.coalesce(F.col("zscore") > F.lit(z), F.lit(False)))
            .withColumn("static_fires", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))
            .drop("_mean", "_sd", "_min", "_max", "_n"))


def alert_id(service: Column, metric_id: Column, series_key: Column, ts: Column) -> Column:
    """Stable alert id: short MD5 of ``check|service|metric|series|time``."""
    return short_md5(F.concat_ws("|", F.lit("check"), service, metric_id, series_key, utc_text(ts)))


def detected_by(static: Column, ml: Column, zscore: Column) -> Column:
    """Names of the detectors that fired, in fixed order, joined by ``+``."""
    return F.concat_ws("+", F.when(static, F.lit("static")), F.when(ml, F.lit("ml")), F.when(zscore, F.lit("zscore")))


ANOMALY_COLUMNS = ["id", "service", "metric_id", "series_key", "metric_desc", "value", "threshold",
                   "severity", "ts", "detected_by"]


def detect(hist: DataFrame, with_forest: bool = True) -> DataFrame:
    """Rows where any detector fires, with ``detected_by`` and the alert id."""
    if with_forest:
        from vigil.operators.forest import rolling_outliers

        hist = rolling_outliers(hist)
    else:
        hist = hist.withColumn("ml_fires", F.lit(False))
    fired = hist.filter(F.col("static_fires") | F.col("ml_fires") | F.col("zscore_fires"))
    return fired.select(
        alert_id(F.col("service"), F.col("metric_id"), F.col("series_key"), F.col("ts")).alias("id"),
        "service", "metric_id", "series_key", "metric_desc", "value", "threshold", "severity", "ts",
        detected_by(F.col("static_fires"), F.col("ml_fires"), F.col("zscore_fires")).alias("detected_by"))


def cooldown(alerts: DataFrame, minutes: int = 15, keys: tuple[str, ...] = ("service", "metric_id"),
             carried: DataFrame | None = None) -> DataFrame:
    """Emit an alert only when ``minutes`` have passed since the last emitted one per key.

    Suppressed alerts do not extend the wait. Only the first row at a time
    (lowest ``series_key``) can emit. The reduced candidates (one per key
    and time) are folded whole and in time order as a sorted stream, one pass
    per partition, so that nothing before them is computed a second time. ``carried`` holds the last
    emitted time per key from an earlier call (columns ``service``,
    ``metric_id``, ``ts``), so split calls equal one call.
    """
    keys = list(keys)
    gap = minutes * 60_000_000
    w_first = Window.partitionBy(*keys, "ts").orderBy("series_key")
    firsts = (alerts.where(reduce(and_, [F.col(k).isNotNull() for k in (*keys, "ts")]))
              .withColumn("_r", F.row_number().over(w_first)).filter(F.col("_r") == 1).drop("_r"))
    n_parts = int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fold(batches):
        # rows arrive sorted by key, then time; the last emitted time carries across batches
        key, last = None, None
        for batch in batches:
            keep = []
            for k1, k2, t, c in zip(*[batch[name].to_pylist() for name in (*keys, "_us", "_carried")]):
                if (k1, k2) != key:
                    key, last = (k1, k2), None
                emit = not c and (last is None or t - last >= gap)
                if c or emit:
                    last = t
                keep.append(emit)
            yield batch.filter(pa.array(keep, pa.bool_()))

    cand = firsts.withColumn("_carried", F.lit(False))
    if carried is not None:
        before = carried.select(F.col("service").alias(keys[0]), F.col("metric_id").alias(keys[1]), "ts", F.lit(True).alias("_carried"))
        cand = cand.unionByName(before, allowMissingColumns=True)
    cand = cand.withColumn("_us", F.unix_micros("ts"))
    return (cand.repartition(n_parts, *keys).sortWithinPartitions(*keys, "ts", F.col("_carried").desc())
            .mapInArrow(fold, cand.schema).select(*alerts.columns))


def metric_status(values: DataFrame, catalog: DataFrame, tick) -> DataFrame:
    """Each check's value at ``tick`` with ANOMALY / OK, or one NO DATA row."""
    at = values.filter((F.col("ts") == F.lit(tick).cast("timestamp")) & F.col("value").isNotNull())
    at = at.select("metric_id", "series_key", "value")
    cat = catalog.select("metric_id", F.col("threshold").cast("double").alias("threshold"))
    j = cat.join(at, "metric_id", "left")
    rounded = F.bround("value", 4)
    status = (F.when(F.col("value").isNull(), F.lit("NO DATA"))
              .when((F.col("value") > F.col("threshold")) & (F.col("value") != 0), F.lit("ANOMALY"))
              .otherwise(F.lit("OK")))
    return j.select("metric_id", "series_key", rounded.alias("value"), "threshold", status.alias("status"))
