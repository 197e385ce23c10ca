"""Payload parsing, webhook normalization, analysis and remediation on hand-built rows."""

import datetime as dt
import json

from vigil.operators import alerts as A

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_parse_rca(spark):
    # model replies are made up for the test
    replies = spark.createDataFrame(
        [(1, "m1", "api", 'ok {"layer": "network", "remediation": ["a", "b"]} bye'), (2, "m1", "api", "{bad}"),
         (3, "zz", "api", "none"), (4, "m1", "api", None)],
        "reply_id long, metric_id string, service string, reply string")
    catalog = spark.createDataFrame([("m1", 85.0)], "metric_id string, threshold double")
    rules = spark.createDataFrame([("m1", "cause", "fix")], "metric_id string, root_cause string, first_fix string")
    got = {r["reply_id"]: r for r in A.parse_rca(replies, catalog, rules).collect()}
    assert got[1]["source"] == "model" and got[1]["layer"] == "network" and got[1]["remediation"] == ["a", "b"]
    assert got[1]["root_cause"] is None
    assert got[2]["source"] == "rules" and got[2]["root_cause"] == "cause" and got[2]["remediation"][0] == "fix"
    assert got[3]["root_cause"] == "zz exceeded threshold of 0.0" and got[3]["confidence"] == "low"
    assert got[4]["source"] == "rules"


def test_route_owners(spark):
    # addresses are made up for the test
    owners = spark.createDataFrame([("api", ["a@x", " b@x"]), ("search", []), ("default", ["noc@x"])],
                                   "service string, emails array<string>")
    services = spark.createDataFrame([("api",), ("search",), ("kubernetes",)], "service string")
    got = {r["service"]: r["recipients"] for r in A.route_owners(services, owners, "noc@x, Oncall@x ,").collect()}
    assert got == {"api": [" b@x", "Oncall@x", "a@x", "noc@x"], "search": ["Oncall@x", "noc@x"],
                   "kubernetes": ["Oncall@x", "noc@x"]}


def test_context_tiers_and_relevant_logs(spark):
    lines = [(1, T0 - dt.timedelta(minutes=1), '{"service": "api", "job": "docker"}', "harmless line"),
             (2, T0 - dt.timedelta(minutes=2), '{"job": "api-worker"}', "error one"),
             (3, T0 - dt.timedelta(minutes=3), '{"job": "api-worker"}', "error two"),
             (4, T0 - dt.timedelta(minutes=30), '{"service": "api"}', "too old")]
    logs = spark.createDataFrame([(s, t, int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1e9), l, m)
                                  for s, t, l, m in lines],
                                 "seq long, ts timestamp, ts_ns long, labels string, message string")
    alerts = spark.createDataFrame([("a1", "api", T0)], "id string, service string, ts timestamp")
    ctx = A.context_logs(alerts, logs)
    assert [(r["seq"], r["tier"]) for r in ctx.collect()] == [(1, 1)]
    rel = A.relevant_logs(alerts, ctx).collect()[0]
    assert rel["logs"] == ["harmless line"] and rel["matched"] is False


def most_rows(node):
    """The largest number of rows that a step of an executed plan has returned."""
    rows, children = node.metrics().get("numOutputRows"), node.children()
    return max([rows.get().value() if rows.isDefined() else 0] + [most_rows(children.apply(i)) for i in range(children.size())])


def test_alerts_meet_only_the_context_lines_they_keep(spark):
    epoch = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    # made-up lines: one every two seconds for each of three containers, two of them of the alerts' service
    sets = ['{"service": "api", "n": "1"}', '{"service": "api", "n": "2"}', '{"job": "docker"}']
    lines = [(3 * i + k, T0 + dt.timedelta(seconds=2 * i), (epoch + 2 * i) * 10**9, labels, f"line {3 * i + k}")
             for i in range(900) for k, labels in enumerate(sets)]
    logs = spark.createDataFrame(lines, "seq long, ts timestamp, ts_ns long, labels string, message string")
    asked = [(f"{service}{i}", service, T0 + dt.timedelta(seconds=11 * i)) for i in range(160) for service in ("api", "none")]
    alerts = spark.createDataFrame(asked, "id string, service string, ts timestamp")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        context = A.context_logs(alerts, logs)
        got = sorted((r["id"], r["pos"], r["seq"], r["tier"]) for r in context.collect())
        rows = most_rows(context._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    want = []
    for id_, service, at in asked:
        own, keep, tier = (("service", 60, 1) if service == "api" else ("job", 30, 6))
        found = sorted((ns, seq) for seq, ts, ns, labels, _ in lines if own in labels and at - dt.timedelta(minutes=15) <= ts <= at)
        want += [(id_, pos, seq, tier) for pos, (_, seq) in enumerate(found[::-1][:keep], 1)]
    assert got == sorted(want)
    assert rows <= len(asked) * 60


def test_remediation_plan(spark):
    alerts = spark.createDataFrame(
        [("h", T0, "silent_container", None, "CRITICAL", None, "gone", ["c1"]),
         ("h", T0, "spike", "t1", "ERROR", "x" * 300, "spiked", ["c2"])],
        "host string, run_start timestamp, template_id string, type string, severity string, sample string, "
        "message string, containers array<string>".replace("template_id string, type string", "type string, template_id string"))
    status = spark.createDataFrame([("h", "c1", "exited")], "host string, container string, status string")
    got = sorted((r["container"], r["action"], len(r["detail"])) for r in A.remediation_plan(alerts, status).collect())
    assert got == [("c1", "dump_logs_100", 4), ("c1", "start", 4), ("c2", "collect_stats", 200)]


def test_cooldown_computes_the_alerts_once(spark):
    from vigil.operators import detectors

    alerts = spark.range(6).selectExpr("'s' as service", "'m' as metric_id", "cast(id as string) as series_key",
                                       "timestamp_seconds(id * 400) as ts", "cast(null as bigint) as extra")
    out = detectors.cooldown(alerts, 15)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert sorted(r["series_key"] for r in out.collect()) == ["0", "3"]
