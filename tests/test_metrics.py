"""Time-series operators and detectors on hand-built samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators import detectors as D
from vigil.operators import timeseries as TS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def samples(spark, name, labels, values, step=60, offset=0):
    rows = [(name, labels, T0 + dt.timedelta(seconds=offset + i * step), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "name string, labels string, ts timestamp, value double")


def test_counter_increase_and_rate_with_reset(spark):
    raw = samples(spark, "x_total", '{"instance": "a"}', [10, 40, 5, 35])
    ser, ticks = TS.series(raw), TS.tick_bounds(raw)
    inc = {r["tick"]: r["increase"] for r in TS.counter_increase(ser, ticks, 3600).collect()}
    assert inc[T0 + dt.timedelta(minutes=3)] == 65.0
    rate = {r["tick"]: r["rate"] for r in TS.counter_rate(ser, ticks, 300).collect()}
    assert rate[T0 + dt.timedelta(minutes=3)] == pytest.approx(65 / 180)
    assert T0 not in rate  # one sample only


def test_counter_increase_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    vals, v = [], 0.0
    for i in range(150):
        v = v + rnd.randint(0, 9) if rnd.random() > 0.05 else rnd.randint(0, 5)
        vals.append(v)
    raw = samples(spark, "y_total", '{"k": "v"}', vals, step=37, offset=5)
    ser, ticks = TS.series(raw), TS.tick_bounds(raw)
    got = {r["tick"]: r["increase"] for r in TS.counter_increase(ser, ticks, 600).collect()}
    times = [T0 + dt.timedelta(seconds=5 + i * 37) for i in range(150)]
    t = dt.datetime.fromtimestamp(ticks.first_us / 1e6, dt.timezone.utc).replace(tzinfo=None)
    last = dt.datetime.fromtimestamp(ticks.last_us / 1e6, dt.timezone.utc).replace(tzinfo=None)
    want = {}
    while t <= last:
        pts = [v for ts, v in zip(times, vals) if t - dt.timedelta(seconds=600) < ts <= t]
        if len(pts) >= 2:
            want[t] = sum(b - a if b >= a else b for a, b in zip(pts, pts[1:]))
        t += dt.timedelta(minutes=1)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_instant_value_staleness(spark):
    raw = samples(spark, "g", '{"a": "1"}', [1, 2], step=600)
    ser, ticks = TS.series(raw), TS.tick_bounds(raw)
    got = {r["tick"]: r["value"] for r in TS.instant_value(ser, ticks).collect()}
    assert got[T0] == 1.0 and got[T0 + dt.timedelta(minutes=4)] == 1.0
    assert T0 + dt.timedelta(minutes=5) not in got
    assert got[T0 + dt.timedelta(minutes=10)] == 2.0


def test_histogram_quantile(spark):
    rows = [("h_bucket", {"le": le}, T0, float(c)) for le, c in
            [("0.5", 50), ("1", 90), ("2", 98), ("5", 100), ("+Inf", 100)]]
    rates = spark.createDataFrame(rows, "name string, labels map<string,string>, tick timestamp, rate double")
    got = TS.histogram_quantile(rates, 0.99).collect()[0]["value"]
    assert got == pytest.approx(3.5)


def test_histogram_without_total_has_no_quantile(spark):
    rows = [("h_bucket", {"le": le, "handler": handler}, T0, float(c))
            for handler, le, c in [("/a", "0.5", 50), ("/a", "1", 90), ("/b", "1", 10), ("/b", "+Inf", 10)]]
    rates = spark.createDataFrame(rows, "name string, labels map<string,string>, tick timestamp, rate double")
    got = {r["series_key"]: r["value"] for r in TS.histogram_quantile(rates, 0.99).collect()}
    assert got == {"handler=/a": None, "handler=/b": pytest.approx(0.99)}


def check_rows(spark, values, threshold=85.0):
    rows = [("m", "k=v", T0 + dt.timedelta(minutes=i), float(v), threshold, "warning", "api", "d")
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric_id string, series_key string, ts timestamp, value double, "
                                       "threshold double, severity string, service string, metric_desc string")


def test_static_threshold_is_strict(spark):
    h = D.with_history(check_rows(spark, [85.0, 85.01])).orderBy("ts").collect()
    assert [r["static_fires"] for r in h] == [False, True]


@pytest.mark.parametrize("current,fires", [(13.0, False), (13.5, True), (6.5, True)])
def test_zscore(spark, current, fires):
    h = D.with_history(check_rows(spark, [9, 11] * 5 + [current], 1e9)).orderBy(F.col("ts").desc()).first()
    assert h["zscore_fires"] is fires


def test_zscore_needs_history_and_spread(spark):
    short = D.with_history(check_rows(spark, [5] * 9 + [1000], 1e9)).orderBy(F.col("ts").desc()).first()
    flat = D.with_history(check_rows(spark, [5] * 10 + [1000], 1e9)).orderBy(F.col("ts").desc()).first()
    assert not short["zscore_fires"] and not flat["zscore_fires"]


def test_cooldown(spark):
    secs = [0, 600, 901, 1200, 1802, 2702]
    rows = [("api", "m", "k", T0 + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "service string, metric_id string, series_key string, ts timestamp")
    got = sorted(int((r["ts"] - T0).total_seconds()) for r in D.cooldown(df).collect())
    assert got == [0, 901, 1802, 2702]
    carried = spark.createDataFrame([("api", "m", T0 - dt.timedelta(seconds=100))],
                                    "service string, metric_id string, ts timestamp")
    got = sorted(int((r["ts"] - T0).total_seconds()) for r in D.cooldown(df, carried=carried).collect())
    assert got == [901, 1802, 2702]


def test_metric_status(spark):
    values = check_rows(spark, [0.0], -1.0).withColumnRenamed("metric_id", "metric_id")
    catalog = spark.createDataFrame([("m", -1.0), ("n", 5.0)], "metric_id string, threshold double")
    got = {r["metric_id"]: r["status"] for r in D.metric_status(values, catalog, T0).collect()}
    assert got == {"m": "OK", "n": "NO DATA"}


def test_gauge_checks_select_series_by_label(spark):
    from vigil.operators import checks as C

    raw = (samples(spark, "queue_messages", '{"queue": "orders"}', [5, 7]).union(samples(spark, "queue_messages", '{"queue": "mail"}', [90, 90]))
           .union(samples(spark, "unused", "{}", [1])))
    catalog = spark.createDataFrame(
        [("orders", "gauge", 'queue_messages{queue="orders"}'), ("any", "gauge", "queue_messages"), ("none", "gauge", None)],
        "metric_id string, kind string, source_metric string")
    catalog = catalog.selectExpr("*", "6D as threshold", "'warning' as severity", "'queue' as service", "'d' as metric_desc")
    last = C.evaluate_checks(raw, catalog).where(F.col("ts") == F.lit(T0 + dt.timedelta(minutes=1)))
    assert sorted((r["metric_id"], r["series_key"], r["value"]) for r in last.collect()) == [
        ("any", "queue=mail", 90.0), ("any", "queue=orders", 7.0), ("orders", "queue=orders", 7.0)]


def test_selector():
    from vigil.functions.labels import selector

    assert selector("up") == ("up", []) and selector(" up { } ") == ("up", [])
    assert selector('q{a="x,}{", b!="t" ,c=~"o|p.*"}') == ("q", [("a", "=", "x,}{"), ("b", "!=", "t"), ("c", "=~", "o|p.*")])
    assert selector(r'q{a="say \"hi\""}')[1] == [("a", "=", 'say "hi"')]
    for bad in ("", "q{", 'q{a="x"', "q{a=x}", 'q{a="x" b="y"}', 'q{a="x"}z', '{a="x"}'):
        with pytest.raises(ValueError):
            selector(bad)
