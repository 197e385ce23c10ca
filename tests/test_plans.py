"""Plan checks: no nested-loop joins, cartesian products or row-at-a-time Python UDFs."""

import contextlib
import io

import pytest

from vigil.plans import  log_queries, metric_queries, template_queries

QUERIES = [
    (log_queries, "top_repeated_errors"), (log_queries, "severity_breakdown"), (log_queries, "burst_counts"),
    (log_queries, "repeat_counts"), (log_queries, "failing_endpoints"), (log_queries, "log_rate"),
    (log_queries, "match_labels_selector"), (metric_queries, "instant_value"), (metric_queries, "counter_increase"),
    (metric_queries, "histogram_quantile"), (metric_queries, "evaluate_checks"), (metric_queries, "rolling_zscore"),
    (template_queries, "template_stats"), (template_queries, "silent_containers"),
    
]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_shape(spark, sf0001, module, name):
    df = getattr(module, name)(spark, sf0001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)
    assert "Scan" in plan
