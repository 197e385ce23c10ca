"""Named log queries over a data folder: each takes ``(spark, base_dir)``.

``base_dir`` holds the landed tables as ``<name>.parquet``. Every query
deduplicates redelivered lines by ``seq`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import FLAG_NAMES
from vigil.operators import logs as L
from vigil.operators import reports as R
from vigil.sources import tables


BASE = ["seq", "ts", "ts_ns", "host", "container", "source", "message"]


def _lines(spark: SparkSession, base_dir: str, columns: list[str] | None = BASE) -> DataFrame:
    return tables.log_lines(spark, base_dir, columns)


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-line flags and severity (no burst or repeat counts)."""
    return L.line_features(_lines(spark, base_dir))


def dedupe_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed line once, as stored, written partitioned by UTC event date."""
    from vigil.session import run_dir

    return tables.write_landed_lines(_lines(spark, base_dir, None), run_dir(spark, "landed-lines"))


def scan_host_window(spark: SparkSession, base_dir: str, host: str | None = None, end=None,
                     lookback_s: int = 3600, limit: int | None = None) -> DataFrame:
    """One host's lines in ``[end - lookback, end)``.

    Without arguments the window is the last hour of the first host by name,
    ending at the hour after the newest line.
    """
    lines = _lines(spark, base_dir)
    if host is None or end is None:
        row = (lines.groupBy("host").agg(F.max("ts").alias("m")).orderBy("host").limit(1).collect())
        if not row:
            return L.scan_window(lines, "", "1970-01-01 00:00:00", lookback_s, limit)
        host = host or row[0]["host"]
        if end is None:
            last = row[0]["m"]
            end = last.replace(minute=0, second=0, microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
            end = F.lit(end).cast("timestamp") + F.expr("INTERVAL 1 HOUR")
    return L.scan_window(lines, host, end, lookback_s, limit)


def match_labels_selector(spark: SparkSession, base_dir: str, matchers=None) -> DataFrame:
    """Lines whose raw stream labels satisfy the matchers."""
    return L.match_labels(_lines(spark, base_dir, BASE + ["labels"]), matchers)


def grep_error_lines(spark: SparkSession, base_dir: str, regex: str = "(?i)error|exception") -> DataFrame:
    """Lines mentioning an error or exception."""
    return L.grep_lines(_lines(spark, base_dir), regex)


def basic_log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and keyword score of each line."""
    return L.basic_features(_lines(spark, base_dir)).select("seq", "message_length", "level_score")


def log_pattern_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and the fifteen pattern flags of each line."""
    return L.pattern_flags(_lines(spark, base_dir))


def log_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity class and score of each line."""
    return L.classify_severity(_lines(spark, base_dir))


def mask_log_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked tokens of each line."""
    return L.mask_tokens(_lines(spark, base_dir))


def burst_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's container line count in its 10-second bucket."""
    return L.burst_counts(_lines(spark, base_dir)).select("seq", "host", "container", "time_bucket", "burst_count")


def repeat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's count of identical lines of its container in the hour."""
    return L.repeat_counts(_lines(spark, base_dir)).select("seq", "report_hour", "msg_repeat_count")


def log_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per second per container over sliding 5-minute windows."""
    return L.log_rate(_lines(spark, base_dir))


def severity_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per severity in each host-hour, all five levels."""
    return R.severity_breakdown(_features(spark, base_dir))


def top_repeated_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most repeated error-level messages per host-hour."""
    return R.top_repeated_errors(_features(spark, base_dir))


def network_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network failure lines per container and host-hour."""
    return R.network_failures(_features(spark, base_dir))


def failing_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most named failing endpoints per host-hour."""
    return R.failing_endpoints(_features(spark, base_dir))


def exceptions_per_container(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception lines per container and host-hour."""
    return R.exceptions_per_container(_features(spark, base_dir))


def exception_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named exception types per host-hour."""
    return R.exception_types(_features(spark, base_dir))


def top_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest 10-second bursts over 50 lines per host-hour."""
    return R.top_bursts(_lines(spark, base_dir))


def scored_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with length, flags, severity, burst and repeat counts, written partitioned by host and date."""
    from vigil.session import run_dir

    return write_scored(L.scored_lines(_lines(spark, base_dir)), run_dir(spark, "scored"))


def write_scored(scored: DataFrame, path: str) -> DataFrame:
    """Write scored lines partitioned by host and UTC date and read them back for every report."""
    from vigil.functions.time import utc_day

    cols = scored.columns
    (scored.withColumn("date", utc_day("report_hour")).hint("rebalance", "host", "date")
     .write.mode("errorifexists").option("compression", "zstd").partitionBy("host", "date").parquet(path))
    return scored.sparkSession.read.parquet(path).select(*cols)


# ------------------------------------------------------------------ outliers

DETAILED_FEATURES = [
    "message_length", "severity_score", "burst_count", "msg_repeat_count", "is_exception",
    "is_connection_fail", "is_no_route", "is_timeout", "is_stacktrace", "is_tcp_error", "is_oom",
]
BASIC_FEATURES = ["message_length", "level_score"]
WINDOW = ["host", "report_hour"]


def outliers_basic(lines: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Basic-report outlier labels per host-hour from length and keyword score."""
    from vigil.operators.forest import log_outliers
    from vigil.functions.time import floor_ts

    feats = L.basic_features(lines).withColumn("report_hour", floor_ts("ts", 3600))
    labels = log_outliers(feats, WINDOW, BASIC_FEATURES, contamination)
    return (feats.select("seq", *WINDOW, "message_length", "level_score")
            .join(labels.select("seq", "anomaly_score", "is_anomaly"), "seq")
            .withColumn("status", F.when(F.col("is_anomaly"), F.lit("❌ Anomaly")).otherwise(F.lit("✅ Normal"))))


def outliers_detailed(scored: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Detailed-report outlier labels per host-hour from eleven line features."""
    from vigil.operators.forest import log_outliers

    return log_outliers(scored, WINDOW, DETAILED_FEATURES, contamination).select(
        "seq", *WINDOW, "anomaly_score", "is_anomaly")


def with_detailed_labels(scored: DataFrame, stored: bool = False) -> DataFrame:
    """Scored lines with all their columns and their detailed outlier labels; ``stored`` tells that they are read from files."""
    from vigil.operators.forest import log_outliers

    return log_outliers(scored, WINDOW, DETAILED_FEATURES, keep=scored.columns, stored=stored).select(
        *scored.columns, "anomaly_score", "is_anomaly")


def labelled_lines(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Lines with the given columns of the scored table, ``msg``, ``ts_ns`` or ``source``, and their detailed outlier labels.

    The scored lines are written once, with these columns and the forest's features only, so that no text is sorted and
    stored for a report that does not read it. The labels are added to them there, without another join by ``seq``.
    """
    from vigil.operators.forest import log_outliers

    scored = L.scored_lines(_lines(spark, base_dir), keep=["ts_ns", "source", "msg"])
    return log_outliers(scored, WINDOW, DETAILED_FEATURES, keep=columns)


def log_outliers_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest outliers per host-hour on length and keyword score."""
    return outliers_basic(_lines(spark, base_dir))


def log_outliers_detailed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest outliers per host-hour on eleven line features."""
    return outliers_detailed(L.scored_lines(_lines(spark, base_dir)))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host-hour: time range, lines, containers, normal and outlier counts."""
    return R.run_summary(labelled_lines(spark, base_dir, ["ts", "container"]))


def anomalies_per_container(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per container and host-hour: outlier lines, severities, earliest message."""
    return R.anomalies_per_container(labelled_lines(spark, base_dir, ["container", "severity", "ts_ns", "msg"]))


def pattern_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag sums over outlier lines per host-hour."""
    return R.pattern_hits(labelled_lines(spark, base_dir, FLAG_NAMES))


def anomaly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier lines per host-hour with short severity, time, source and text."""
    return R.anomaly_lines(labelled_lines(spark, base_dir, ["container", "severity", "ts", "ts_ns", "source", "msg"]))
