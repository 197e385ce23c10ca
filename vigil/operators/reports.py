"""Hourly log reports per host.

Each report is a grouped aggregation keyed by ``(host, report_hour)`` plus
its own keys. Aggregations combine map-side before the shuffle, top-k
reports trim each partition before the exchange, and nothing is collected to
the driver. Inputs are the scored lines of :mod:`vigil.operators.logs`
(with ``msg``, ``ts_ns`` and ``source`` kept); the outlier reports also take
``is_anomaly``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import text as T
from vigil.functions.time import floor_ts, utc_text
from vigil.operators.common import top_k

WINDOW = ["host", "report_hour"]


def run_summary(scored: DataFrame) -> DataFrame:
    """Time range, line count, containers, normal and anomalous lines per window."""
    return (scored.groupBy(*WINDOW)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("total_lines"),
                 F.countDistinct("container").alias("containers"),
                 F.count_if(~F.col("is_anomaly")).alias("normal_count"),
                 F.count_if(F.col("is_anomaly")).alias("anomaly_count")))


def severity_breakdown(scored: DataFrame) -> DataFrame:
    """Lines per severity in each window, always all five levels in fixed order.

    One conditional count per level, then an unpivot: no join against a
    calendar of levels is needed.
    """
    names = [f"n{i}" for i in range(len(T.SEVERITY_LEVELS))]
    agg = scored.groupBy(*WINDOW).agg(*[
        F.count_if(F.col("severity") == F.lit(lvl)).alias(n) for lvl, n in zip(T.SEVERITY_LEVELS, names)
    ])
    long = agg.unpivot(WINDOW, names, "level_key", "lines")
    order = F.substring("level_key", 2, 2).cast("int")
    levels = F.array(*[F.lit(x) for x in T.SEVERITY_LEVELS])
    return long.select(*WINDOW, F.element_at(levels, order + 1).alias("severity"),
                       (order + 1).alias("level_order"), F.col("lines").cast("long").alias("lines"))


def anomalies_per_container(scored: DataFrame) -> DataFrame:
    """Per container: flagged lines, their distinct severities, earliest flagged message."""
    flagged = scored.filter(F.col("is_anomaly"))
    return (flagged.groupBy(*WINDOW, "container")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.array_join(F.array_sort(F.collect_set("severity")), ", ").alias("severities"),
                 F.min_by("msg", F.struct("ts_ns", "seq")).alias("first")))\
        .withColumn("first_message", F.substring("first", 1, 80)).drop("first")


def pattern_label(flag_name: str) -> str:
    """``is_connection_fail`` -> ``CONNECTION FAIL``."""
    return flag_name[3:].replace("_", " ").upper()


def pattern_hits(scored: DataFrame) -> DataFrame:
    """Sum of each flag over flagged lines per window; zero sums dropped."""
    flagged = scored.filter(F.col("is_anomaly"))
    agg = flagged.groupBy(*WINDOW).agg(*[F.sum(f).cast("long").alias(pattern_label(f)) for f in T.FLAG_NAMES])
    long = agg.unpivot(WINDOW, [pattern_label(f) for f in T.FLAG_NAMES], "pattern", "hits")
    return long.filter(F.col("hits") > 0)


def anomaly_lines(scored: DataFrame, width: int = 120) -> DataFrame:
    """Flagged lines with short severity, UTC time text, source and cut message."""
    from pyspark.sql import Window

    flagged = scored.filter(F.col("is_anomaly"))
    w = Window.partitionBy(*WINDOW).orderBy("container", "ts_ns", "seq")
    return flagged.select(
        "seq", *WINDOW, F.row_number().over(w).cast("long").alias("pos"), "container",
        F.substring("severity", 1, 4).alias("sev"), utc_text("ts").alias("time_text"), "source",
        F.substring("msg", 1, width).alias("short_message"))


def top_repeated_errors(scored: DataFrame, k: int = 10, width: int = 120) -> DataFrame:
    """Most repeated error-level ``(container, msg)`` pairs per window."""
    errs = scored.filter(T.error_level())
    counts = errs.groupBy(*WINDOW, "container", "msg").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, WINDOW, [F.col("occurrences").desc(), F.col("container"), F.col("msg")], k)
    return ranked.select(*WINDOW, F.col("rank").cast("int"), "container",
                         F.substring("msg", 1, width).alias("message"), "occurrences")


def _network(scored: DataFrame) -> DataFrame:
    return scored.filter((F.col("is_connection_fail") == 1) | (F.col("is_no_route") == 1)
                         | (F.col("is_tcp_error") == 1))


def network_failures(scored: DataFrame) -> DataFrame:
    """Network failure lines per container and window."""
    return _network(scored).groupBy(*WINDOW, "container").agg(F.count(F.lit(1)).alias("failures"))


def failing_endpoints(scored: DataFrame, k: int = 10) -> DataFrame:
    """Most named ``ip:port`` endpoints in network failure lines per window."""
    hits = (_network(scored)
            .select(*WINDOW, F.explode(T.extract_all(F.col("msg"), T.ENDPOINT_PATTERN)).alias("endpoint"))
            .groupBy(*WINDOW, "endpoint").agg(F.count(F.lit(1)).alias("hits")))
    ranked = top_k(hits, WINDOW, [F.col("hits").desc(), F.col("endpoint")], k)
    return ranked.select(*WINDOW, F.col("rank").cast("int"), "endpoint", "hits")


def exceptions_per_container(scored: DataFrame) -> DataFrame:
    """Exception lines per container and window."""
    return (scored.filter(F.col("is_exception") == 1)
            .groupBy(*WINDOW, "container").agg(F.count(F.lit(1)).alias("exceptions")))


def exception_types(scored: DataFrame) -> DataFrame:
    """Named ``XxxError`` / ``XxxException`` mentions in exception lines per window."""
    return (scored.filter(F.col("is_exception") == 1)
            .select(*WINDOW, F.explode(T.extract_all(F.col("msg"), T.EXCEPTION_NAME_PATTERN)).alias("exception"))
            .groupBy(*WINDOW, "exception").agg(F.count(F.lit(1)).alias("occurrences")))


def burst_buckets(logs: DataFrame, bucket_s: int = 10, over: int = 50) -> DataFrame:
    """Every ``(host, container, time_bucket)`` with more than ``over`` lines."""
    return (logs.groupBy("host", "container", floor_ts("ts", bucket_s).alias("time_bucket"))
            .agg(F.count(F.lit(1)).alias("burst_count"))
            .filter(F.col("burst_count") > over))


def top_bursts(logs: DataFrame, k: int = 10, over: int = 50) -> DataFrame:
    """Largest 10-second bursts over ``over`` lines per window."""
    b = burst_buckets(logs, over=over).withColumn("report_hour", floor_ts("time_bucket", 3600))
    ranked = top_k(b, WINDOW, [F.col("burst_count").desc(), F.col("time_bucket"), F.col("container")], k)
    return ranked.select(*WINDOW, F.col("rank").cast("int"), "container", "time_bucket", "burst_count")
