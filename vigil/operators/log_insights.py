"""Fleet-wide views of log lines: exceptions by origin, wrong silence alerts, template drift, HTTP traffic, effects of
releases, and messages that come before alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import text as T
from vigil.functions.time import floor_ts, seconds_between, utc_day
from vigil.operators.common import top_k
from vigil.operators.templates import RUN_S, with_runs

PYTHON_FRAME = r'(?Ud)File "([^"]+)", line \d+, in (\S+)'
JAVA_FRAME = r"(?Ud)\sat ([^\s(]+)\("
#: An access log line: client, method, target, status and size.
ACCESS_LINE = r'^([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "([A-Z]+) ([^ "]+)[^"]*" ([0-9]{3}) ([0-9]{1,12}|-)( |\z)'


def exception_groups(feats: DataFrame) -> DataFrame:
    """Exception lines of all hosts by error type and the place that raised it.

    The place is the innermost frame: the last one of a Python trace, the first one of a Java trace.
    """
    msg = F.col("msg")
    file, function = (F.try_element_at(F.regexp_extract_all(msg, F.lit(PYTHON_FRAME), F.lit(i)), F.lit(-1)) for i in (1, 2))
    known = [F.concat(file, F.lit(" "), function), F.nullif(F.regexp_extract(msg, JAVA_FRAME, 1), F.lit(""))]
    kind = F.nullif(F.regexp_extract(msg, "(?Ud)" + T.EXCEPTION_NAME_PATTERN, 0), F.lit(""))
    rows = feats.where("is_exception = 1").select("host", "container", "ts", "msg", F.struct("ts_ns", "seq").alias("o"),
                                                  F.coalesce(kind, F.lit("unknown")).alias("error_type"), F.coalesce(*known, F.lit("unknown")).alias("origin"))
    first = F.min_by("msg", "o").alias("sample")
    key = ["error_type", "origin"]
    parts = rows.groupBy(*key, "host", "container").agg(
        F.count("*").alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b"), first, F.min("o").alias("first"))
    return parts.groupBy(*key).agg(
        F.sum("n").alias("lines"), F.count_distinct("host").alias("hosts"), F.array_sort(F.collect_set("container")).alias("containers"),
        F.min("a").alias("first_ts"), F.max("b").alias("last_ts"), F.min_by("sample", "first").alias("sample"))


def false_silences(lines: DataFrame, run_s: int = RUN_S) -> DataFrame:
    """Silence alerts that a check at the end of each run would have raised only because lines came late."""
    length = F.make_interval(secs=F.lit(run_s))
    runs = with_runs(lines, run_s).withColumn("end", F.col("run_start") + length)
    key = ["host", "container", "run_start"]
    seen = runs.groupBy(*key, "end").agg(F.count_if(F.col("received_at") < F.col("end")).alias("in_time"), F.count("*").alias("late_lines"),
                                         F.min("received_at").alias("first_received_at"))
    before = seen.where("in_time > 0").select("host", "container", F.col("end").alias("run_start"))
    return seen.where("in_time = 0").join(before, key, "left_semi").select(
        "host", "run_start", "container", "late_lines", "first_received_at", seconds_between("first_received_at", "end").alias("delay_s"))


def template_drift(stats: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` templates of each host and day whose share of its lines changed most since the day before.

    Shares of one day have one denominator, so they are ranked by whole numbers and never by rounded quotients.
    """
    daily = stats.groupBy("host", utc_day("run_start").alias("day"), "template_id", "template").agg(F.sum("count").alias("lines"))
    total = lines.groupBy("host", utc_day("ts").alias("day")).agg(F.count("*").alias("total"))
    none = F.lit(0).cast("long")
    both = (daily.withColumn("prev_lines", none)
            .unionByName(daily.select("host", F.date_add("day", 1).alias("day"), "template_id", "template", none.alias("lines"), F.col("lines").alias("prev_lines")))
            .groupBy("host", "day", "template_id").agg(F.min("template").alias("template"), F.sum("lines").alias("lines"), F.sum("prev_lines").alias("prev_lines"))
            .join(total, ["host", "day"])
            .join(total.select("host", F.date_add("day", 1).alias("day"), F.col("total").alias("prev_total")), ["host", "day"]))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("lines", "prev_lines", "total", "prev_total")}
    moved = F.abs(wide["lines"] * wide["prev_total"] - wide["prev_lines"] * wide["total"])
    share, prev = F.col("lines") / F.col("total"), F.col("prev_lines") / F.col("prev_total")
    return top_k(both, ["host", "day"], [moved.desc(), F.col("template_id")], k).select(
        "host", "day", "rank", "template_id", "template", "lines", "prev_lines", share.alias("share"), prev.alias("prev_share"), (share - prev).alias("change"))


def access_log_report(lines: DataFrame) -> DataFrame:
    """Requests, errors, clients and bytes of each HTTP method and route by UTC day, from access log lines.

    A route is the target without its query, with every segment of digits written as ``<NUM>``.
    """
    msg = T.strip_ws("message")
    client, method, target, status, size = (F.regexp_extract("msg", ACCESS_LINE, i) for i in range(1, 6))
    rows = lines.select("ts", msg.alias("msg")).where(F.rlike("msg", F.lit(ACCESS_LINE))).select(
        utc_day("ts").alias("day"), method.alias("method"),
        F.regexp_replace(F.substring_index(target, "?", 1), r"(?<![^/])[0-9]+(?![^/])", "<NUM>").alias("route"),
        client.alias("client"), status.cast("int").alias("status"), F.when(size == "-", 0).otherwise(size.try_cast("long")).alias("size"))
    return rows.groupBy("day", "method", "route").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.count_distinct("client").alias("clients"), F.sum("size").alias("bytes"))


def shape() -> Column:
    """A stripped line ``msg`` with its variable parts masked."""
    return F.array_join(T.mask_tokens(F.col("msg")), " ").alias("shape")


def release_impact(feats: DataFrame, releases: DataFrame, window_s: int = 3600) -> DataFrame:
    """Message shapes of a released container that are new, or far more frequent, in the ``window_s`` seconds after its release.

    ``releases`` has ``container, released_at``; each release is judged by itself. New shapes have three lines or more after
    and none before, spiking ones over ten and over three times as many as before.
    """
    known = F.broadcast(releases.select("container", "released_at").distinct())
    since = seconds_between("ts", "released_at")
    rows = feats.where("msg <> ''").join(known, "container").where((since >= -window_s) & (since < window_s))
    rows = rows.select("container", "released_at", shape(), "host", (since >= 0).alias("after"), F.struct("ts_ns", "seq").alias("o"),
                       F.struct(F.col("ts").alias("first_ts"), "severity", F.col("msg").alias("sample")).alias("line"))
    key = ["container", "released_at", "shape"]
    later = F.when(F.col("after"), F.col("o"))
    hosts = rows.groupBy(*key, "host").agg(F.count_if(~F.col("after")).alias("b"), F.count_if("after").alias("a"), F.min(later).alias("o"),
                                           F.min_by("line", later).alias("line"))
    both = hosts.groupBy(*key).agg(F.sum("b").alias("lines_before"), F.sum("a").alias("lines_after"), F.count_if(F.col("a") > 0).alias("hosts"),
                                   F.min_by("line", "o").alias("line"))
    change = (F.when((F.col("lines_before") == 0) & (F.col("lines_after") >= 3), "new")
              .when((F.col("lines_before") > 0) & (F.col("lines_after") > F.greatest(F.lit(10), 3 * F.col("lines_before"))), "spike"))
    return both.withColumn("change", change).where("change is not null").select(*key, "change", "lines_before", "lines_after", "hosts", "line.*")


def shapes_by_minute(lines: DataFrame) -> DataFrame:
    """``host, minute, shape, n``: how many lines of each shape a host wrote in each minute; blank lines have none."""
    rows = lines.select("host", floor_ts("ts", 60).alias("minute"), T.strip_ws("message").alias("msg")).where("msg <> ''")
    return rows.groupBy("host", "minute", shape()).agg(F.count("*").alias("n"))


def precursors(onsets: DataFrame, counts: DataFrame, before_min: int = 15, least: int = 3) -> DataFrame:
    """Message shapes that a host writes before a check raises an alarm there, and how much more often than at other times.

    ``onsets`` has ``metric_id, series_key, host, ts`` with ``ts`` on full minutes, so lines meet them as ``counts`` by host and
    minute. ``lift`` compares the shape's share of lines in the ``before_min`` minutes before alarms with that of all lines.
    """
    step = F.make_interval(mins=F.lit(1))
    minutes = F.sequence(F.col("ts") - F.make_interval(mins=F.lit(before_min)), F.col("ts") - step, step)
    near = onsets.where("host is not null").select("metric_id", "series_key", "host", "ts", F.explode(minutes).alias("minute"))
    preceded = (near.join(counts.drop("n"), ["host", "minute"]).groupBy("metric_id", "shape", "series_key", "ts").agg(F.lit(1).alias("one"))
                .groupBy("metric_id", "shape").agg(F.count("*").alias("onsets")))
    # the minutes before several alarms count once
    before = (near.select("metric_id", "host", "minute").distinct().join(counts, ["host", "minute"])
              .groupBy("metric_id", "shape").agg(F.sum("n").alias("lines_before")))
    usual = before.groupBy("metric_id").agg(F.sum("lines_before").alias("all_before"))
    all_lines = counts.agg(F.sum("n")).first()[0]
    total = counts.groupBy("shape").agg(F.sum("n").alias("lines"))
    lift = (F.col("lines_before") / F.col("lines")) / (F.col("all_before") / F.lit(all_lines))
    return (preceded.where(F.col("onsets") >= least).join(before, ["metric_id", "shape"]).join(total, "shape").join(F.broadcast(usual), "metric_id")
            .select("metric_id", "shape", "onsets", "lines_before", "lines", lift.alias("lift")))
