"""Per-line log features: cleaned text, length, pattern flags, severity, burst
and repeat counts, and window selection.

Counts of a line's neighbours (same container and 10 s bucket, or same text in
the same hour) are window counts over narrow rows: keys, times and hashes, never
texts. Where a line gets both, one shuffle by container and hour serves both, so
a task holds at least the lines that one container writes in an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import text as T
from vigil.functions.labels import label_map, matches
from vigil.functions.time import floor_ts

HOUR = 3600
BUCKET = 10


def with_msg(logs: DataFrame) -> DataFrame:
    """Add ``msg``: the message stripped of surrounding white space."""
    return logs.withColumn("msg", T.strip_ws("message"))


def basic_features(logs: DataFrame) -> DataFrame:
    """``message_length`` and ``level_score`` (any basic keyword present)."""
    msg = T.strip_ws("message")
    return logs.withColumn("message_length", F.length(msg)).withColumn("level_score", T.level_score(msg))


def line_features(logs: DataFrame, patterns: dict[str, str] | None = None, every_flag: bool = False) -> DataFrame:
    """Add msg, message_length, the pattern flags, severity, severity_score and report_hour.

    ``every_flag`` searches one folded copy of each text, which is faster where all flags are read. It is slower where rows
    are filtered by a flag, because the optimizer then folds the text again for every pattern.
    """
    base = logs.select("*", T.strip_ws("message").alias("msg"))
    flags = T.flag_columns(F.col("msg"), patterns)
    if every_flag and patterns is None:
        base = base.select("*", T.fold_case(F.col("msg")).alias("_folded"))
        flags = T.folded_flag_columns(F.col("_folded"))
    base = base.select(
        "*",
        F.length("msg").alias("message_length"),
        *flags,
        floor_ts("ts", HOUR).alias("report_hour"),
    ).drop("_folded")
    sev, score = T.severity_expr()
    return base.withColumn("severity", sev).withColumn("severity_score", score)


def pattern_flags(logs: DataFrame) -> DataFrame:
    """``seq``, ``message_length`` and the fifteen flags."""
    return line_features(logs).select("seq", "message_length", *T.FLAG_NAMES)


def classify_severity(logs: DataFrame) -> DataFrame:
    """``seq``, ``severity`` and ``severity_score``."""
    return line_features(logs).select("seq", "severity", "severity_score")


def mask_tokens(logs: DataFrame) -> DataFrame:
    """``seq`` and the masked token list of each line."""
    return logs.select("seq", T.mask_tokens(T.strip_ws("message")).alias("tokens"))


def burst_counts(logs: DataFrame, bucket_s: int = BUCKET) -> DataFrame:
    """Add ``time_bucket`` and ``burst_count``: lines of the container in that bucket."""
    keys = ["host", "container", "time_bucket"]
    if "report_hour" in logs.columns and HOUR % bucket_s == 0:
        keys.append("report_hour")  # changes no count, and lines that are dealt by hour need not move
    return (logs.withColumn("time_bucket", floor_ts("ts", bucket_s))
            .withColumn("burst_count", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def _text_keys(msg: Column | str) -> list[Column]:
    """96 bits that stand for a message in a group of one container's lines, so that no text is shuffled to count it."""
    return [F.xxhash64(msg).alias("_text1"), F.hash(msg).alias("_text2")]


def _hour_keys(logs: DataFrame) -> DataFrame:
    """Lines with ``report_hour`` and the hashes of their stripped texts."""
    return logs.withColumn("report_hour", floor_ts("ts", HOUR)).select("*", *_text_keys(T.strip_ws("message")))


def repeat_counts(logs: DataFrame) -> DataFrame:
    """Add ``report_hour`` and ``msg_repeat_count``: identical lines of the container that hour."""
    keyed = logs if "_text1" in logs.columns else _hour_keys(logs)
    same = Window.partitionBy("host", "container", "report_hour", "_text1", "_text2")
    return keyed.withColumn("msg_repeat_count", F.count(F.lit(1)).over(same)).drop("_text1", "_text2")


SCORED_COLUMNS = [
    "seq", "ts", "host", "container", "message", "message_length", *T.FLAG_NAMES,
    "severity", "severity_score", "time_bucket", "burst_count", "report_hour", "msg_repeat_count",
]


def scored_lines(logs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line that has a ``seq``, with length, flags, severity, burst and repeat counts.

    ``keep`` lists extra input columns to carry along (e.g. ``ts_ns``,
    ``source``, ``labels``, ``msg``).
    """
    logs = logs.where(F.col("seq").isNotNull())
    # the counts are taken on narrow rows and come back by seq, by which the lines with their texts are dealt already
    narrow = _hour_keys(logs).select("seq", "host", "container", "ts", "report_hour", "_text1", "_text2")
    narrow = narrow.repartition("host", "container", "report_hour")
    counts = burst_counts(repeat_counts(narrow)).select("seq", "time_bucket", "burst_count", "msg_repeat_count")
    feats = line_features(logs, every_flag=True).join(counts, "seq")
    extra = [c for c in (keep or []) if c not in SCORED_COLUMNS]
    return feats.select(*SCORED_COLUMNS, *extra)


def grep_lines(logs: DataFrame, regex: str = "(?i)error|exception") -> DataFrame:
    """Lines whose raw message contains a match of ``regex``."""
    return logs.filter(F.col("message").rlike("(?Ud)" + regex)).select("seq", "ts", "host", "container", "message")


def match_labels(logs: DataFrame, matchers: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Lines whose raw stream labels satisfy every ``(label, op, value)`` matcher.

    ``=`` and ``!=`` compare exactly; ``=~`` must match the whole value. A
    missing label counts as the empty string.
    """
    if matchers is None:
        matchers = [("job", "=", "docker"), ("service", "=~", "api|payments")]
    return logs.filter(matches(label_map("labels"), matchers)).select("seq", "ts", "host", "container", "message")


def log_rate(logs: DataFrame, range_s: int = 300, step_s: int = 60) -> DataFrame:
    """Lines per second per host and container over sliding windows."""
    w = F.window("ts", f"{range_s} seconds", f"{step_s} seconds")
    return (logs.groupBy("host", "container", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("host", "container", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "lines",
                    (F.col("lines") / F.lit(float(range_s))).alias("rate")))


def scan_window(logs: DataFrame, host: str, end, lookback_s: int = 3600, limit: int | None = None) -> DataFrame:
    """One host's lines with ``end - lookback <= ts < end``, oldest first.

    With a limit the newest ``limit`` lines by ``(ts_ns, seq)`` are kept; this
    plans as a bounded top-k. Without it, positions come from a distributed
    numbering so no single task holds the window.
    """
    from vigil.operators.common import number_rows

    end_c = F.lit(end).cast("timestamp")
    sel = logs.filter((F.col("host") == F.lit(host))
                      & (F.col("ts") >= end_c - F.make_interval(secs=F.lit(lookback_s)))
                      & (F.col("ts") < end_c))
    cols = ["seq", "ts", "ts_ns", "host", "container", "source", "message"]
    sel = sel.select(*cols)
    if limit is not None:
        newest = sel.orderBy(F.col("ts_ns").desc(), F.col("seq").desc()).limit(int(limit))
        w = Window.orderBy("ts_ns", "seq")
        return newest.withColumn("pos", F.row_number().over(w).cast("long")).select("pos", *cols)
    return number_rows(sel, ["ts_ns", "seq"], "pos").select("pos", *cols)
