"""Streams equal their batch form on windows the watermark has closed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import log_queries, template_queries
from vigil.streaming import queries as S


def watermark(spark, base):
    last = spark.read.parquet(f"{base}/log_lines.parquet").agg(F.max("ts")).first()[0]
    return last - dt.timedelta(hours=4)


def keyset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_log_ingest_lands_each_line_once(spark, sf0001):
    got = S.stream_log_ingest(spark, sf0001)
    assert keyset(got, ["seq"]) == keyset(log_queries.dedupe_log_lines(spark, sf0001), ["seq"])


def test_log_rate_stream_equals_batch(spark, sf0001):
    wm = watermark(spark, sf0001)
    cols = ["host", "container", "window_start", "lines"]
    batch = log_queries.log_rate(spark, sf0001).filter(F.col("window_end") <= F.lit(wm))
    assert keyset(S.stream_log_rate(spark, sf0001), cols) == keyset(batch, cols)


def in_parts(raw, folder, name, parts, n=4):
    """Write some of ``n`` equal spans of time of a table, one file each, into the table's folder."""
    first, last = raw.agg(F.min("ts"), F.max("ts")).first()
    span = (last - first) / n
    for i in parts:
        began = F.col("ts") >= F.lit(first + span * i)
        raw.where(began & ((F.col("ts") < F.lit(first + span * (i + 1))) | F.lit(i == n - 1))).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_silent_containers_stream_equals_batch(spark, sf0001, scratch):
    """In one trigger, and over several with a restart between them; the data have runs without any line, too."""
    wm = watermark(spark, sf0001)
    cols = ["host", "run_start", "container", "severity", "message"]
    batch = template_queries.silent_containers(spark, sf0001).filter(
        F.col("run_start") + F.expr("INTERVAL 300 SECONDS") <= F.lit(wm))
    expected = keyset(batch, cols)
    assert expected and keyset(S.stream_silent_containers(spark, sf0001), cols) == expected
    raw = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    for parts in ([0, 1], [2, 3], []):
        in_parts(raw, scratch, "log_lines", parts)
        got = keyset(S.stream_silent_containers(spark, scratch, max_files=1, out=f"{scratch}/out"), cols)
        assert set(got) <= set(expected) and len(got) == len(set(got))
    assert got == expected


def test_metric_alert_stream_over_several_batches_equals_batch(spark, sf0001, scratch):
    """Samples split into four files and read one file per trigger: carried history,
    forest seeds and cooldown state must give the batch alerts on every tick; a restart adds none."""
    import shutil

    from vigil.plans.jobs import metric_alerts
    from vigil.sources import tables

    raw = spark.read.parquet(f"{sf0001}/metric_samples.parquet")
    bounds = raw.agg(F.min("ts"), F.max("ts")).first()
    span = (bounds[1] - bounds[0]) / 4
    folder = f"{scratch}/metric_samples.parquet"
    for i in range(4):
        lo = bounds[0] + span * i
        part = raw.filter((F.col("ts") >= F.lit(lo)) & ((F.col("ts") < F.lit(lo + span)) if i < 3 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(folder)
    shutil.copy(f"{sf0001}/check_catalog.parquet", f"{scratch}/check_catalog.parquet")
    got = S.stream_metric_alerts(spark, scratch, max_files=1, out=f"{scratch}/out")
    catalog = tables.lookup(spark, sf0001, "check_catalog")
    want = metric_alerts(raw, catalog)
    cols = ["id", "metric_id", "series_key", "ts", "detected_by"]
    expected = keyset(want, cols)
    assert keyset(got, cols) == expected
    assert keyset(S.stream_metric_alerts(spark, scratch, max_files=1, out=f"{scratch}/out"), cols) == expected


def test_template_stream_over_several_batches_equals_batch(spark, sf001, scratch):
    """Lines come in four files, read one at a time, with a restart between them: baselines and cooldowns go on."""
    raw = spark.read.parquet(f"{sf001}/log_lines.parquet")
    closed = F.col("run_start") + F.expr("INTERVAL 300 SECONDS") <= F.lit(watermark(spark, sf001))
    cols = ["host", "run_start", "template_id", "count", "avg_count", "sample", "severity", "message"]
    new = template_queries.new_template_alerts(spark, sf001).withColumn("avg_count", F.lit(None).cast("long"))
    want = keyset(new.select(*cols).unionByName(template_queries.spike_alerts(spark, sf001).select(*cols)).filter(closed).na.fill(-1, ["avg_count"]), cols)
    assert want
    for parts in ([0, 1], [2, 3]):
        in_parts(raw, scratch, "log_lines", parts)
        got = S.stream_template_alerts(spark, scratch, max_files=1, out=f"{scratch}/out")
    assert keyset(got.na.fill(-1, ["avg_count"]), cols) == want


def plain_late_lines(rows, delay):
    """One batch for each hour of arrival, straight from the definition; rows are ``(seq, ts, received_at)``."""
    hours, newest, out = {}, None, []
    for _, ts, received in sorted(set(rows)):
        hours.setdefault(received.replace(minute=0, second=0, microsecond=0), []).append(ts)
    for hour, times in sorted(hours.items()):
        mark = newest and newest - dt.timedelta(seconds=delay)
        behind = [(mark - t).total_seconds() for t in times if mark and t < mark]
        out.append((hour, mark, len(times), len(behind), max(behind, default=None)))
        newest = max([*times, *([newest] if newest else [])])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_lines_by_hour_of_arrival(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/log_lines.parquet").select("seq", "ts", "received_at").collect()]
    assert sorted(map(tuple, S.stream_late_lines(spark, base).collect())) == plain_late_lines(rows, 300)


def test_late_lines_over_stops_and_files(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    rows = [tuple(r) for r in raw.select("seq", "ts", "received_at").collect()]
    first = min(r[2] for r in rows)
    for part in range(4):
        began, ended = (first + dt.timedelta(minutes=m) for m in (710 * part, 710 * (part + 1)))
        chosen = (F.col("received_at") >= F.lit(began)) & ((F.col("received_at") < F.lit(ended)) | F.lit(part == 3))
        raw.where(chosen).coalesce(1).write.mode("append").parquet(f"{scratch}/log_lines.parquet")
        got = S.stream_late_lines(spark, scratch, 600, out=f"{scratch}/out", end_of_input=part == 3).collect()
        want = plain_late_lines(rows, 600)
        assert sorted(map(tuple, got)) == (want if part == 3 else want[: len(got)]) and len(got) > 5
