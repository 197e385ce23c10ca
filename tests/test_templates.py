"""Template mining, the template alert fold and silent containers on hand-built rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from vigil.operators import templates as TP

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def log_rows(spark, rows):
    """rows: (seq, seconds, container, message)."""
    data = [(s, T0 + dt.timedelta(seconds=sec), int((T0 + dt.timedelta(seconds=sec)).replace(
        tzinfo=dt.timezone.utc).timestamp() * 1e9), "h1", c, m) for s, sec, c, m in rows]
    return spark.createDataFrame(data, "seq long, ts timestamp, ts_ns long, host string, container string, message string")


def test_mining_follows_arrival_order(spark):
    df = log_rows(spark, [(1, 1, "a", "job alpha done ok"), (2, 2, "a", "job beta done ok"),
                          (3, 3, "b", "job alpha done ok"), (4, 4, "a", "job x y z"), (5, 5, "a", "   ")])
    got = {r["seq"]: r["template_id"] for r in TP.mine_templates(df).collect()}
    assert got == {1: "1be747ff", 2: "8b3d8a60", 3: "8b3d8a60", 4: "a8580dea", 5: "empty"}


def test_dissimilar_line_starts_its_own_template(spark):
    df = log_rows(spark, [(1, 1, "a", "job alpha done ok"), (2, 2, "a", "job x y z")])
    got = {r["seq"]: r["template_id"] for r in TP.mine_templates(df).collect()}
    assert got == {1: "1be747ff", 2: "6a119576"}


def test_candidate_cap():
    lines = [[f"t{i}", f"u{i}", f"v{i}"] for i in range(101)]
    lines = [["w"] + l for l in lines] + [["w", "t100", "u100", "v100"]]
    out = TP.mine_group(lines)
    # the 101st distinct line is not kept as a candidate, so its repeat starts anew
    assert out[-1] == "w t100 u100 v100" and out[-2] == "w t100 u100 v100"


def fold(pairs):
    df = pd.DataFrame({"host": "h", "template_id": "t",
                       "run_start": [pd.Timestamp(T0) + pd.Timedelta(seconds=s) for s, _ in pairs],
                       "count": [c for _, c in pairs], "carried": False, "avg_count": None,
                       "last_alert": None, "runs_used": None})
    return TP.fold_template(df)


def test_fold_cases():
    o = fold([(0, 50), (300, 52), (600, 847)])
    assert list(o.event) == ["new", "skip", "skip"] and o.avg_after.iloc[-1] == 50
    o = fold([(0, 50), (1800, 52), (2100, 847)])
    assert list(o.event) == ["new", None, "spike"] and round(o.avg_after.iloc[-1], 2) == 209.72
    assert int(o.avg_before.iloc[-1]) == 50
    assert list(fold([(0, 3)]).event) == ["new"]
    o = fold([(0, 2), (300, 10)])
    assert list(o.event) == [None, None] and round(o.avg_after.iloc[-1], 2) == 3.6
    o = fold([(0, 2), (300, 11)])
    assert list(o.event) == [None, "spike"] and round(o.avg_after.iloc[-1], 2) == 3.8


def test_silent_containers_calendar(spark):
    # runs {a, b}, {a}, {a}, {} then a final line so the calendar reaches run 4
    df = log_rows(spark, [(1, 10, "a", "x"), (2, 20, "b", "x"), (3, 310, "a", "x"), (4, 610, "a", "x"),
                          (5, 1210, "c", "x")])
    got = sorted((r["container"], int((r["run_start"] - T0).total_seconds()))
                 for r in TP.silent_containers(df).collect())
    assert got == [("a", 900), ("b", 300)]


def test_split_equals_whole(spark, scratch):
    from vigil.plans.jobs import run_log_alert_job

    rows = []
    seq = 0
    for run in range(12):
        n = 12 if run in (0, 6) else 3
        for i in range(n):
            seq += 1
            rows.append((seq, run * 300 + i, "api", f"GET /item/{seq} took {i} ms"))
        if run < 8:
            seq += 1
            rows.append((seq, run * 300 + 200, "worker", "job done"))
    df = log_rows(spark, rows)
    status = spark.createDataFrame([("h1", "worker", "exited")], "host string, container string, status string")
    whole = run_log_alert_job(df, status, f"{scratch}/whole")
    cut = T0 + dt.timedelta(seconds=6 * 300)
    first = run_log_alert_job(df.filter(F.col("ts") < F.lit(cut)), status, f"{scratch}/a",
                              last_run=F.lit(cut - dt.timedelta(seconds=300)))
    second = run_log_alert_job(df.filter(F.col("ts") >= F.lit(cut)), status, f"{scratch}/b",
                               state_dir=f"{scratch}/a")
    key = lambda r: (r["run_start"], r["type"], r["template_id"] or "", tuple(r["containers"]))
    both = sorted([key(r) for r in first.collect()] + [key(r) for r in second.collect()])
    assert both == sorted(key(r) for r in whole.collect())
    assert any(r["type"] == "silent_container" for r in whole.collect())


def test_final_assignment_relabels_cluster(spark):
    df = log_rows(spark, [(1, 1, "a", "job alpha done ok"), (2, 2, "a", "job beta done ok"),
                          (3, 3, "b", "job alpha done ok"), (4, 4, "a", "job x y z")])
    got = {r["seq"]: r["template"] for r in TP.mine_templates(df, assign="final").collect()}
    assert got == {1: "job <*> <*> <*>", 2: "job <*> <*> <*>", 3: "job <*> <*> <*>", 4: "job <*> <*> <*>"}
