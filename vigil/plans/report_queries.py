"""Reports for planning and review over a data folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import text as T
from vigil.operators import detectors as D
from vigil.operators import log_insights as LI
from vigil.operators import logs as L
from vigil.operators import metric_reports as MR
from vigil.operators import templates as TP
from vigil.plans.jobs import run_metric_rollup_job
from vigil.plans.metric_queries import check_values, landed_samples
from vigil.session import materialize, run_dir
from vigil.sources import payloads as P
from vigil.sources import tables

LINES = ["seq", "ts", "ts_ns", "host", "container", "message"]
#: Releases to judge where the caller names none: container and UTC time.
RELEASES = (("orders-api", dt.datetime(2026, 3, 2, 20)), ("auth-svc", dt.datetime(2026, 3, 2, 20)), ("worker-emails", dt.datetime(2026, 3, 3, 2)))


def disk_full_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every volume will be full at the growth of its last six hours."""
    return MR.disk_full_forecast(tables.raw_metric_samples(spark, base_dir))


def service_availability_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily availability of each HTTP service, with its worst hour."""
    return MR.service_availability(tables.raw_metric_samples(spark, base_dir))


def threshold_backtest(spark: SparkSession, base_dir: str, pcts: tuple[int, ...] = (50, 80, 90, 100, 110, 120)) -> DataFrame:
    """Alerts that each check would have sent at other thresholds."""
    values = materialize(check_values(spark, base_dir).where("value is not null"), "check-values")
    return MR.threshold_backtest(values, tables.lookup(spark, base_dir, "check_catalog"), list(pcts))


def incident_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches above a threshold, with the errors that the host logged in the quarter of an hour before and during them."""
    found = materialize(MR.incidents(check_values(spark, base_dir)), "incidents")
    feats = L.line_features(tables.log_lines(spark, base_dir, ["seq", "ts", "host", "container", "message"])).where(T.error_level())
    errors = feats.select("host", "ts", "container", F.array_join(T.mask_tokens(F.col("msg")), " ").alias("shape"))
    columns = ["metric_id", "series_key", "host", "start_ts", "end_ts", "readings", "peak", "error_lines", "top_container", "top_shape"]
    return MR.with_errors(found, errors).select(*columns)


def webhook_resolution_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each webhook alert stayed open."""
    return P.resolution_times(tables.read_table(spark, base_dir, "webhook_posts"))


def exception_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exceptions across the fleet by type and origin."""
    return LI.exception_groups(L.line_features(tables.log_lines(spark, base_dir, LINES)))


def false_silence_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silence alerts that late lines would have caused."""
    return LI.false_silences(tables.log_lines(spark, base_dir, ["seq", "ts", "host", "container", "received_at"]))


def template_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Templates whose share of a host's lines changed most from one day to the next."""
    lines = tables.log_lines(spark, base_dir, LINES)
    return LI.template_drift(materialize(TP.template_stats(lines), "template-stats"), lines)


def access_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily traffic, errors and bytes of each HTTP route."""
    return LI.access_log_report(tables.log_lines(spark, base_dir, ["seq", "ts", "message"]))


def release_impact_report(spark: SparkSession, base_dir: str, releases: tuple[tuple[str, dt.datetime], ...] = RELEASES) -> DataFrame:
    """Messages that are new or far more frequent in the hour after a release of their container."""
    known = [(name, at.replace(tzinfo=dt.timezone.utc)) for name, at in releases]
    hour, near = dt.timedelta(hours=1), F.lit(False)
    for name, at in known:  # only these lines are read and masked
        near = near | ((F.col("container") == name) & F.col("ts").between(F.lit(at - hour), F.lit(at + hour)))
    lines = tables.dedupe_lines(tables.raw_log_lines(spark, base_dir).where(near), LINES)
    return LI.release_impact(L.line_features(lines), spark.createDataFrame(known, "container string, released_at timestamp"))


def alert_precursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that tend to appear on a host in the quarter of an hour before a check raises an alarm there."""
    onsets = materialize(MR.alarm_onsets(D.with_history(check_values(spark, base_dir))), "onsets")
    counts = materialize(LI.shapes_by_minute(tables.log_lines(spark, base_dir, ["seq", "ts", "host", "message"])), "shapes-by-minute")
    return LI.precursors(onsets, counts)


def metric_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric samples as one row for each series and hour."""
    return run_metric_rollup_job(landed_samples(tables.raw_metric_samples(spark, base_dir)), run_dir(spark, "rollup"))
