"""The log alerter on raw query responses. The responses here are made up for the test."""

import datetime as dt
import json
import os

from vigil.plans import template_queries
from vigil.plans.jobs import run_response_alert_job

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "payload_id long, received_at timestamp, host string, lookback_s int, body string"


def response(number, minutes, lines, status="success", host="h1"):
    """``lines`` maps containers to their lines."""
    result = [{"stream": {"host": "other", "container_name": c}, "values": [[str(10**18 + 1000 * minutes + k), line] for k, line in enumerate(said)]}
              for c, said in lines.items()]
    return number, T0 + dt.timedelta(minutes=minutes), host, 300, json.dumps({"status": status, "data": {"resultType": "streams", "result": result}})


def found(df):
    return sorted((r.payload_id, r.type, tuple(r.containers), r["count"]) for r in df.collect())


GETS = [f"GET /item/{k} took {k} ms" for k in range(4)]
RESPONSES = [
    response(1, 0, {"api": GETS, "worker": ["job done"]}),
    response(2, 5, {}, status="error"),
    (3, T0 + dt.timedelta(minutes=6), "h1", 300, '{"status": "success", "data": {'),
    response(4, 10, {"api": GETS[:1]}),
    response(5, 10, {}),
    response(6, 15, {"api": GETS[:1]}),
    response(7, 60, {"api": GETS * 4}),
    response(8, 20, {"api": ["x"]}, host="h2"),
    response(8, 20, {"api": ["x"]}, host="h2"),
]
ALERTS = [(1, "new_template", ("api",), 4), (4, "silent_container", ("worker",), None), (5, "silent_container", ("api",), None),
          (7, "spike", ("api",), 16)]


def test_only_successful_responses_are_runs(spark, scratch):
    got = run_response_alert_job(spark.createDataFrame(RESPONSES, SCHEMA), scratch + "/whole")
    assert found(got) == ALERTS
    assert got.columns == ["payload_id", "host", "received_at", "type", "severity", "message", "containers", "template_id", "template", "count",
                           "avg_count", "sample"]
    assert {(r.payload_id, r.reason) for r in spark.read.parquet(scratch + "/whole/quarantine").collect()} == {(2, "error_status"), (3, "invalid_json")}
    assert {(r.host, r.run_id) for r in spark.read.parquet(scratch + "/whole/run_state").collect()} == {("h1", 7), ("h2", 8)}


def test_later_call_goes_on_from_saved_state(spark, scratch):
    df = spark.createDataFrame(RESPONSES, SCHEMA)
    for cut in (1, 4, 5):
        first = run_response_alert_job(df.where(f"payload_id <= {cut}"), f"{scratch}/{cut}a")
        second = run_response_alert_job(df, f"{scratch}/{cut}b", f"{scratch}/{cut}a")
        assert sorted(found(first) + found(second)) == ALERTS, cut
        third = run_response_alert_job(df, f"{scratch}/{cut}c", f"{scratch}/{cut}b")
        assert found(third) == []
        states = [sorted(map(str, spark.read.parquet(f"{scratch}/{cut}{k}/{name}").collect())) for name in ("template_state", "container_state") for k in "bc"]
        assert states[0] == states[1] and states[2] == states[3]


def test_landed_responses(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = template_queries.response_alert_job(spark, os.path.join(data_root, folder)).collect()
        assert len({(r.payload_id, r.type, r.template_id, tuple(r.containers)) for r in rows}) == len(rows)
