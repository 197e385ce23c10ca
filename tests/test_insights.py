"""Planning and review reports, model answers and user-defined checks on hand-built rows."""

import contextlib
import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from vigil.operators import alerts as A
from vigil.operators import log_insights as LI
from vigil.operators import logs as L
from vigil.operators import metric_reports as MR
from vigil.operators.forest import log_outliers
from vigil.plans import jobs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def samples(spark, name, labels, points):
    rows = [(name, json.dumps(labels), at(m), float(v)) for m, v in points]
    return spark.createDataFrame(rows, "name string, labels string, ts timestamp, value double")


def test_disk_full_forecast(spark):
    rows = None
    for mount, free in {"/grows": [(0, 50), (60, 40), (120, 30)], "/full": [(0, 10), (60, 0)], "/one": [(0, 7)], "/even": [(0, 7), (60, 7)]}.items():
        both = samples(spark, "node_filesystem_free_bytes", {"m": mount}, free).union(
            samples(spark, "node_filesystem_size_bytes", {"m": mount}, [(m, 100) for m, _ in free]))
        rows = both if rows is None else rows.union(both)
    got = {r["series_key"]: r for r in MR.disk_full_forecast(rows).collect()}
    # values stay valid for five minutes, so each line is slightly flatter than its samples
    assert got["m=/grows"]["used_pct"] == 70 and got["m=/grows"]["growth_per_hour"] == pytest.approx(10, rel=0.02)
    assert got["m=/grows"]["hours_to_full"] == pytest.approx(3, rel=0.05)
    assert got["m=/full"]["hours_to_full"] == pytest.approx(0, abs=0.1)
    assert got["m=/even"]["growth_per_hour"] == pytest.approx(0, abs=1e-9) and got["m=/even"]["hours_to_full"] is None


def test_service_availability_counts_resets_and_finds_the_worst_hour(spark):
    ok = samples(spark, "http_requests_total", {"service": "api", "status": "200"}, [(0, 10), (30, 100), (90, 40)])
    bad = samples(spark, "http_requests_total", {"service": "api", "status": "503"}, [(0, 0), (30, 10), (90, 50)])
    row = MR.service_availability(ok.union(bad).union(ok)).collect()
    assert len(row) == 1 and (row[0]["requests"], row[0]["errors"], row[0]["worst_hour"]) == (180.0, 50.0, at(60))
    assert row[0]["worst_hour_pct"] == pytest.approx(50) and row[0]["availability_pct"] == pytest.approx(100 * 130 / 180)


def check_values(spark, values, key="instance=web:90,job=x"):
    rows = [("m", key, at(i), None if v is None else float(v), 10.0, "api") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric_id string, series_key string, ts timestamp, value double, threshold double, service string")


def test_threshold_backtest(spark):
    catalog = spark.createDataFrame([("m", 10.0), ("quiet", 1.0)], "metric_id string, threshold double")
    got = {(r["metric_id"], r["pct"]): (r["breaches"], r["breaching_series"], r["alerts"])
           for r in MR.threshold_backtest(check_values(spark, [6, 11] * 10), catalog, [50, 100, 200]).collect()}
    assert got == {("m", 50): (20, 1, 2), ("m", 100): (10, 1, 2), ("m", 200): (0, 0, 0), **{("quiet", p): (0, 0, 0) for p in (50, 100, 200)}}


def test_incidents_with_their_errors(spark):
    # errors count from a quarter of an hour before the start up to the end, both included
    found = MR.incidents(check_values(spark, [11, 12, 5, None, 30, None, 20, 10]).union(check_values(spark, [99], "job=x")))
    lines = [("web", at(0), "a", "x"), ("web", at(1), "b", "y"), ("web", at(1) + dt.timedelta(microseconds=1), "b", "x"),
             ("web", at(-15), "b", "x"), ("web", at(-15) - dt.timedelta(microseconds=1), "a", "y"), ("db", at(0), "a", "x")]
    errors = spark.createDataFrame(lines, "host string, ts timestamp, container string, shape string")
    got = sorted((r["start_ts"], r["host"] or "", r["end_ts"], r["readings"], r["peak"], r["error_lines"], r["top_container"], r["top_shape"])
                 for r in MR.with_errors(found, errors).collect())
    assert got == [(at(0), "", at(0), 1, 99.0, 0, None, None), (at(0), "web", at(1), 2, 12.0, 3, "b", "x"), (at(4), "web", at(6), 2, 30.0, 3, "b", "x")]


def test_exception_groups(spark):
    # traces are made up for the test
    python = 'Traceback\n File "a.py", line 1, in f\n File "b.py", line 22, in g\nKeyError: 1'
    java = "IOException: no\n\tat org.x.A.run(A.java:1)\n\tat org.x.B.run(B.java:2)"
    rows = [(2, "h1", "c", python), (1, "h2", "b", python), (3, "h1", "b", java), (4, "h1", "b", "exception")]
    feats = spark.createDataFrame([(s, s, at(s), h, c, m, 1) for s, h, c, m in rows],
                                  "seq long, ts_ns long, ts timestamp, host string, container string, msg string, is_exception int")
    got = {(r["error_type"], r["origin"]): (r["lines"], r["hosts"], r["containers"], r["first_ts"]) for r in LI.exception_groups(feats).collect()}
    assert got == {("KeyError", "b.py g"): (2, 2, ["b", "c"], at(1)), ("IOException", "org.x.A.run"): (1, 1, ["b"], at(3)),
                   ("unknown", "unknown"): (1, 1, ["b"], at(4))}


def test_false_silences(spark):
    rows = [("late", 1, 1), ("late", 6, 10), ("late", 7, 12), ("gone", 1, 1), ("new", 6, 11), ("fine", 1, 1), ("fine", 6, 9), ("fine", 7, 20)]
    lines = spark.createDataFrame([("h", c, at(t), at(r)) for c, t, r in rows], "host string, container string, ts timestamp, received_at timestamp")
    got = [tuple(r) for r in LI.false_silences(lines).collect()]
    assert got == [("h", at(5), "late", 2, at(10), 0.0)]


def test_template_drift(spark):
    day = 24 * 60
    stats = [("h", at(0), "a", "A", 1), ("h", at(0), "b", "B", 3), ("h", at(day), "a", "A", 2), ("h", at(2 * day), "c", "C", 1)]
    stats = spark.createDataFrame(stats, "host string, run_start timestamp, template_id string, template string, count long")
    lines = spark.createDataFrame([("h", at(m)) for m in [0] * 4 + [day] * 4], "host string, ts timestamp")
    got = [(r["day"].day, r["rank"], r["template_id"], r["lines"], r["prev_lines"], r["change"]) for r in LI.template_drift(stats, lines).orderBy("rank").collect()]
    assert got == [(3, 1, "b", 0, 3, -0.75), (3, 2, "a", 2, 1, 0.25)]


def test_model_analysis_falls_back_to_rules(spark, scratch):
    # the answer and the addresses are made up for the test
    rows = [("1", "api", "cpu", at(20)), ("2", "api", "disk", at(20)), ("1", "db", "disk", at(21))]
    alerts = spark.createDataFrame(rows, "id string, service string, metric_id string, ts timestamp").selectExpr(
        "*", "cast(null as string) as series_key", "'d' as metric_desc", "1D as value", "2D as threshold", "'warning' as severity", "'static' as detected_by")
    logs = spark.createDataFrame([], "seq long, ts timestamp, ts_ns long, message string, labels string")
    rules = spark.createDataFrame([("disk", "disk rule", "fix")], "metric_id string, root_cause string, first_fix string")
    owners = spark.createDataFrame([("default", ["a@x"])], "service string, emails array<string>")

    def model(prompt):
        if "Metric: cpu" in prompt:
            return 'Sure: {"root_cause": "busy <loop>", "remediation": ["stop it"]}'
        raise RuntimeError("no answer")

    def run():
        done = jobs.run_model_analysis_job(alerts, logs, rules, owners, lambda p: A.explain_with_model(p, model), scratch)
        return {(r["service"], r["metric_id"]): r for r in done.collect()}, done.count()

    got, n = run()
    assert n == 3 and run()[1] == 3  # two alerts share a short id; a second run repeats none
    assert got["api", "cpu"]["source"] == "model" and got["api", "cpu"]["layer"] is None
    assert "busy <loop>" in got["api", "cpu"]["body"] and "stop it" in got["api", "cpu"]["body"]
    assert got["db", "disk"]["source"] == "rules" and got["db", "disk"]["root_cause"] == "disk rule"
    assert spark.read.parquet(f"{scratch}/analysed_outbox").count() == 3


def test_custom_checks(spark, scratch):
    import os

    rows = samples(spark, "q", {"queue": "a,}b"}, [(0, 5), (1, 50)]).union(samples(spark, "q", {"queue": "c"}, [(0, 99)]))
    owners = spark.createDataFrame([("default", ["a@x"])], "service string, emails array<string>")
    check = ("depth", 'q{queue="a,}b"}', 10.0, "warning", "api", "d")
    for bad in ("q{", 'q{queue=~"("}'):
        with pytest.raises(Exception):
            jobs.run_custom_check_job(rows, owners, f"{scratch}/bad", [check, ("x", bad, *check[2:])])
    assert not os.path.exists(f"{scratch}/bad")
    for _ in range(2):
        got = jobs.run_custom_check_job(rows, owners, f"{scratch}/out", [check], "").collect()
        assert [(r["series_key"], r["ts"], r["value"], r["recipients"]) for r in got] == [("queue=a,}b", at(1), 50.0, ["a@x"])]


def test_explained_log_alerts(spark, scratch):
    # log lines and the answer are made up for the test
    rows = [(i, at(0), i, "h", "c", "disk is slow") for i in range(3)] + [(9, at(11), 9, "h", "d", "hello")]
    lines = spark.createDataFrame(rows, "seq long, ts timestamp, ts_ns long, host string, container string, message string")
    got = jobs.run_explained_log_alert_job(lines, lambda p: p.withColumn("reply", F.lit(" because ")), scratch).orderBy("run_start").collect()
    assert [(r["run_start"], r["silent_containers"], r["new_templates"], r["explanation"]) for r in got] == [(at(0), 0, 1, "because"), (at(5), 1, 0, None)]
    assert "appeared 3x" in got[0]["message"] and "because" in got[0]["message"]


def test_counts_of_neighbours_share_one_shuffle(spark):
    """Lines meet their neighbours once, by container and hour; the other shuffles deal lines and counts by ``seq``."""
    rows = [(i, f"2026-03-02 00:00:{s:02d}", "h", c, m) for i, (s, c, m) in enumerate(
        [(1, "a", "x"), (9, "a", " x "), (10, "a", "x"), (11, "b", "x"), (12, "a", "y")])]
    lines = spark.createDataFrame(rows, "seq long, ts string, host string, container string, message string").withColumn("ts", F.col("ts").cast("timestamp"))
    scored = L.scored_lines(lines.repartition("seq").distinct())
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        scored.explain()
    assert plan.getvalue().count("Exchange hashpartitioning") <= 4
    got = {r["seq"]: (r["burst_count"], r["msg_repeat_count"]) for r in scored.collect()}
    assert got == {0: (2, 3), 1: (2, 3), 2: (2, 3), 3: (1, 1), 4: (2, 1)}


def test_outlier_labels_come_with_the_columns_to_keep(spark):
    lines = spark.range(300).selectExpr("id as seq", "'h' as host", "0 as report_hour", "cast(if(id = 77, 9000, 40 + id % 7) as int) as a", "concat('line ', id) as text")
    out = log_outliers(lines, ["host", "report_hour"], ["a"], keep=["text", "a"])
    assert dict(out.dtypes)["a"] == "int" and out.count() == 300
    assert out.where("seq = 77").first()["is_anomaly"] and out.where("text = concat('line ', seq)").count() == 300
