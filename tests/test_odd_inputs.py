"""Odd payloads, label values and texts, each with a result worked out by hand. All payloads and log lines are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vigil.operators import alerts, logs, templates
from vigil.plans import jobs
from vigil.sources import sinks
from vigil.streaming import queries

T0 = dt.datetime(2026, 3, 2, 12, 30, 30)
LINES = "seq long, ts timestamp, ts_ns long, message string, labels string"


def line(seq, seconds, labels, text="m"):
    ts = T0 + dt.timedelta(seconds=seconds)
    return seq, ts, int(ts.replace(tzinfo=dt.UTC).timestamp()) * 10**9, text, json.dumps(labels)


def context(spark, rows, service):
    wanted = spark.createDataFrame([("a", service, T0)], "id string, service string, ts timestamp")
    out = alerts.context_logs(wanted, spark.createDataFrame(rows, LINES)).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, len(out) + 1))
    return [(r.tier, r.seq) for r in out]


def test_context_takes_the_first_tier_with_lines(spark):
    tiers = [{"service": "pay"}, {"job": "pay"}, {"job": "x" * 300 + "pay"}, {"container": "/pay-1"}, {"app": "pay"}, {"job": "other"}]
    for k in range(6):
        rows = [line(10 * t + n, -900 * n, tiers[t]) for t in range(k, 6) for n in (0, 1)] + [line(99, 1, tiers[k]), line(98, -901, tiers[k])]
        assert context(spark, rows, "pay") == [(k + 1, 10 * k), (k + 1, 10 * k + 1)], k
    assert context(spark, [line(1, 0, {"app": "other"})], "pay") == []


@pytest.mark.parametrize(("labels", "tier", "kept"), [({"service": "pay"}, 1, 60), ({"job": "other"}, 6, 30)])
def test_context_of_busy_moments_is_the_newest_lines(spark, labels, tier, kept):
    rows = [line(k, -(k % 40), labels) for k in range(400)]
    newest = sorted(rows, key=lambda r: (-r[2], -r[0]))[:kept]
    assert context(spark, rows, "pay") == [(tier, r[0]) for r in newest]


def test_label_patterns_match_whole_values(spark):
    rows = [(k, T0, "h", "c", "m", json.dumps({"service": v})) for k, v in enumerate(["api", "api\n", "xapi"])]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, host string, container string, message string, labels string")
    assert [r.seq for r in logs.match_labels(df, [("service", "=~", "api")]).collect()] == [0]


def test_csv_files_give_back_what_was_written(spark, scratch):
    texts = ["", None, "  padded ", "two\nlines\r\n", 'say "hi", \\ok\\', "é😀", "\t", "tail\r", '"', ","]
    df = spark.createDataFrame([(k, T0, t, k % 2 == 0) for k, t in enumerate(texts)], "seq long, ts timestamp, message string, flag boolean")
    back = sinks.export_csv(df, os.path.join(scratch, "csv"))
    assert back.dtypes == df.dtypes and sorted(back.collect()) == sorted(df.collect())
    assert sinks.export_csv(df, "").count() == 0


def test_a_continued_log_alert_job_repeats_no_silence(spark, scratch):
    def at(minute, host, container, seq):
        ts = dt.datetime(2026, 3, 2, 10, minute)
        return seq, ts, int(ts.replace(tzinfo=dt.UTC).timestamp()) * 10**9, host, container, "hello"

    schema = "seq long, ts timestamp, ts_ns long, host string, container string, message string"
    status = spark.createDataFrame([], "host string, container string, status string, observed_at timestamp")
    first = spark.createDataFrame([at(1, "a", "x", 1), at(1, "b", "y", 2), at(6, "b", "y", 3)], schema)
    second = spark.createDataFrame([at(11, "b", "y", 4)], schema)
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    silent = F.col("type") == "silent_container"
    got = jobs.run_log_alert_job(first, status, one).where(silent).collect()
    assert [(r.host, r.containers) for r in got] == [("a", ["x"])]
    assert jobs.run_log_alert_job(first, status, one).where(silent).count() == 1  # the same folder again
    assert jobs.run_log_alert_job(second, status, two, state_dir=one).where(silent).count() == 0


def test_messages_name_every_alert(spark):
    row = ("h<1>", T0, "spike", "WARNING", "m", ["api"], "t", "GET <*>", 90, 10, "GET /a & b")
    silent = ("h<1>", T0, "silent_container", "CRITICAL", "gone", ["db"], None, None, None, None, None)
    df = spark.createDataFrame([row, silent], "host string, run_start timestamp, type string, severity string, message string, containers array<string>, "
                               "template_id string, template string, count long, avg_count long, sample string").select(*templates.LOG_ALERT_COLUMNS)
    message, = alerts.chat_digests(df).collect()
    assert message.alerts == 2 and message.message.index("db stopped logging") < message.message.index("api repeats a line 90 times instead of about 10")
    assert "<pre>GET /a &amp; b</pre>" in message.message and "h&lt;1&gt;" in message.message
    prompt, = alerts.digest_prompts(df).collect()
    assert [json.loads(x)["containers"] for x in prompt.prompt.split("\n") if x.startswith("{")] == [["db"], ["api"]]


def test_a_stream_without_closed_runs_gives_an_empty_table(spark, scratch):
    schema = "seq long, ts timestamp, ts_ns long, received_at timestamp, host string, container string, source string, compose_service string, message string, labels string"
    row = (1, T0, 0, T0, "h", "c", "stdout", None, "hello", "{}")
    spark.createDataFrame([row], schema).write.parquet(os.path.join(scratch, "log_lines.parquet"))
    out = queries.stream_template_alerts(spark, scratch)
    assert out.count() == 0 and "template_id" in out.columns


def test_csv_files_are_compressed_unless_plain_text_is_asked_for(spark, scratch):
    df = spark.range(3)
    for compression, ending in (("gzip", ".csv.gz"), ("none", ".csv")):
        path = os.path.join(scratch, compression)
        assert sinks.export_csv(df, path, **({} if compression == "gzip" else {"compression": compression})).count() == 3
        assert all(f.endswith(ending) for f in os.listdir(path) if f.startswith("part-"))
