"""HTTP traffic, effects of releases, messages before alarms, and the hourly metric table."""

import collections
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from vigil.operators import log_insights as LI
from vigil.operators import logs as L
from vigil.operators import metric_reports as MR
from vigil.plans import jobs, report_queries
from vigil.plans.metric_queries import landed_samples

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
LINES = "seq long, ts timestamp, ts_ns long, host string, container string, message string"


def log_lines(spark, rows):
    """Rows are ``(minute, host, container, message)``; lines of one minute are in the order given."""
    full = [(i, T0 + dt.timedelta(minutes=m), int(m * 60) * 10**9, h, c, text) for i, (m, h, c, text) in enumerate(rows)]
    return spark.createDataFrame(full, LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_access_logs_against_a_plain_count(spark, data_root, folder):
    line = re.compile(r'([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "([A-Z]+) ([^ "]+)[^"]*" ([0-9]{3}) ([0-9]{1,12}|-)( |\Z)')
    rows = spark.read.parquet(f"{data_root}/{folder}/log_lines.parquet").select("seq", F.to_date("ts").alias("day"), "message").distinct().collect()
    want = collections.defaultdict(lambda: [0, 0, 0, set(), 0])
    for r in rows:
        m = line.match(r.message.strip())
        if m:
            route = "/".join("<NUM>" if re.fullmatch("[0-9]+", s) else s for s in m[3].split("?")[0].split("/"))
            x = want[(r.day, m[2], route)]
            x[0] += 1
            x[1] += m[4][0] == "4"
            x[2] += m[4][0] == "5"
            x[3].add(m[1])
            x[4] += 0 if m[5] == "-" else int(m[5])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report_queries.access_log_report(spark, f"{data_root}/{folder}").collect()}
    assert got == {k: (a, b, c, len(d), e) for k, (a, b, c, d, e) in want.items()}


def test_access_lines_of_odd_forms(spark):
    texts = ['c - - [t] "GET /v1/7/8?x=1 HTTP/1.1" 200 5 "-"', '  c - - [t] "GET /v1/7/9 HTTP/1.1" 404 -\r\n', 'd - - [] "GET /v1/12/x7" 500 999999999999',
             'c - - [t] "get /v1/7 HTTP/1.1" 200 5', 'c - - [t] "GET /a HTTP/1.1" 200 5x', 'c - - [t] "GET /a HTTP/1.1" 200 1234567890123', ""]
    got = sorted(map(tuple, LI.access_log_report(log_lines(spark, [(0, "h", "c", t) for t in texts])).drop("day").collect()))
    assert got == [("GET", "/v1/<NUM>/<NUM>", 2, 1, 0, 1, 5), ("GET", "/v1/<NUM>/x7", 1, 0, 1, 1, 999999999999)]


def test_release_impact(spark):
    rows = [(61, "a", "api", "error: cache miss 7"), (60, "b", "api", " ERROR: cache miss 8 "), (90, "a", "api", "error: cache miss 9")]
    rows += [(59, "a", "api", "tick 1")] * 2 + [(60 + i, "a", "api", f"tick {i}") for i in range(11)]
    rows += [(0, "a", "api", "slow 1")] * 4 + [(70, "a", "api", "slow 1")] * 12  # three times as many is not a spike
    rows += [(-1, "a", "api", "rare 1"), (120, "a", "api", "rare 1")] * 3  # both outside
    rows += [(70, "a", "other", "new thing")] * 5 + [(70, "a", "api", "  ")] * 5
    at = T0 + dt.timedelta(minutes=60)
    releases = spark.createDataFrame([("api", at), ("api", at), ("gone", at)], "container string, released_at timestamp")
    got = {r["shape"]: r for r in LI.release_impact(L.line_features(log_lines(spark, rows)), releases).collect()}
    new, spike = got.pop("error: cache miss <NUM>", None), got.pop("tick <NUM>")
    assert new is None and not got  # upper case makes another shape, so there are two and one of them
    assert (spike["change"], spike["lines_before"], spike["lines_after"], spike["hosts"]) == ("spike", 2, 11, 1)
    rows.append((62, "b", "api", "error: cache miss 1"))
    got = {r["shape"]: r for r in LI.release_impact(L.line_features(log_lines(spark, rows)), releases).collect()}
    new = got["error: cache miss <NUM>"]
    assert (new["change"], new["lines_before"], new["lines_after"], new["hosts"], new["sample"]) == ("new", 0, 3, 2, "error: cache miss 7")
    assert (new["first_ts"], new["severity"]) == (T0 + dt.timedelta(minutes=61), "ERROR")


def test_precursors(spark):
    def key(h):
        return f"instance={h}:90,job=x"

    alarms = [("m", key("a"), 20), ("m", key("a"), 21), ("m", key("a"), 37), ("m", key("b"), 100), ("m", "job=y", 100), ("n", key("a"), 20)]
    hist = spark.createDataFrame([(m, k, T0 + dt.timedelta(minutes=t), True, False) for m, k, t in alarms],
                                 "metric_id string, series_key string, ts timestamp, static_fires boolean, zscore_fires boolean")
    onsets = MR.alarm_onsets(hist)
    assert sorted((r.metric_id, r.host or "", (r.ts - T0).seconds // 60) for r in onsets.collect()) == [
        ("m", "", 100), ("m", "a", 20), ("m", "a", 37), ("m", "b", 100), ("n", "a", 20)]
    lines = [(5, "a", "c", "disk 1 slow"), (19.9, "a", "c", "disk 2 slow"), (22, "a", "c", "disk 2 slow"), (99, "b", "c", "disk 3 slow"), (99, "a", "c", "disk 4 slow"),
             (20, "a", "c", "late"), (84, "b", "c", "early"), (10, "a", "c", "twice"), (30, "a", "c", "twice"), (10, "a", "c", " ")]
    got = LI.precursors(onsets, LI.shapes_by_minute(log_lines(spark, lines))).collect()
    assert [(r.metric_id, r["shape"], r.onsets, r.lines_before, r.lines) for r in got] == [("m", "disk <NUM> slow", 3, 4, 5)]
    assert got[0].lift == pytest.approx((4 / 5) / (6 / 9))


def test_hourly_table_from_parts_equals_one_call(spark, scratch):
    points = [(0, 10), (30, 14), (59, 3), (61, 5), (250, 9), (251, float("nan")), (255, 8)]
    rows = [(n, json.dumps({"i": s}), T0 + dt.timedelta(minutes=m), float(v)) for n in ("x_total", "gauge") for s in ("a", "b") for m, v in points]
    df = landed_samples(spark.createDataFrame(rows * 2, "name string, labels string, ts timestamp, value double"))
    whole = sorted(map(tuple, jobs.run_metric_rollup_job(df, f"{scratch}/whole").collect()))
    assert [(r[2], r[3], r[8]) for r in whole if r[:2] == ("x_total", "i=a")] == [
        (T0, 3, 7.0), (T0 + dt.timedelta(hours=1), 1, 2.0), (T0 + dt.timedelta(hours=4), 2, 12.0)]
    assert all(r[8] is None for r in whole if r[0] == "gauge")
    minute = (F.unix_timestamp("ts") / 60).cast("long") % 1440
    for part in (minute > 60, minute.isin(0, 59), minute == 0, minute < 60):
        got = jobs.run_metric_rollup_job(df.where(part), f"{scratch}/parts")
    assert sorted(map(tuple, got.collect())) == whole
    versions = spark.read.parquet(f"{scratch}/parts/hours").count()
    assert sorted(map(tuple, jobs.run_metric_rollup_job(df, f"{scratch}/parts").collect())) == whole
    assert spark.read.parquet(f"{scratch}/parts/hours").count() == versions
