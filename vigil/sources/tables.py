"""Readers for the landed tables.

Every landed table may hold redelivered copies. Copies of a log line share
its ``seq`` and copies of a metric sample share ``(name, labels, ts)``, so
deduplication is a hash aggregation on that key: the shuffle spreads evenly
whatever the key distribution, and map-side partial aggregation drops most
copies before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import ensure_utc, table_path

LOG_COLUMNS = [
    "seq", "ts", "ts_ns", "received_at", "host", "container", "source",
    "compose_service", "message", "labels",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table of a data folder."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def raw_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed log lines as stored, copies included."""
    return read_table(spark, base_dir, "log_lines")


def dedupe_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``, keeping ``columns`` (all by default).

    Copies of a line are identical rows, so a distinct over ``seq`` plus the
    needed columns equals deduplication by ``seq`` followed by a projection.
    It plans as a hash aggregation with no buffers (no sort), and only the
    needed columns are read and shuffled. Lines are dealt by ``seq`` alone, so
    a later join on it moves no line again.
    """
    cols = LOG_COLUMNS if columns is None else ["seq"] + [c for c in columns if c != "seq"]
    return raw.select(*cols).repartition("seq").distinct()


def log_lines(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Landed log lines, each ``seq`` once."""
    return dedupe_lines(raw_log_lines(spark, base_dir), columns)


def raw_metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped samples as stored, copies included."""
    return read_table(spark, base_dir, "metric_samples")


def lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A fixed lookup table (check catalog, owners, rules, container status)."""
    return read_table(spark, base_dir, name)


def write_landed_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write deduplicated lines partitioned by UTC event date; return the written table."""
    from vigil.functions.time import utc_day

    (lines.withColumn("event_date", utc_day("ts"))
     .hint("rebalance", "event_date")
     .write.mode("errorifexists").partitionBy("event_date").parquet(path))
    spark = lines.sparkSession
    return spark.read.parquet(path).select(*LOG_COLUMNS)


__all__ = [
    "LOG_COLUMNS", "dedupe_lines", "log_lines", "lookup",
    "raw_log_lines", "raw_metric_samples", "read_table", "write_landed_lines",
]
