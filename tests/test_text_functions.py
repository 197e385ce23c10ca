"""Line features on hand-built rows: flags, severity, masks and extractors."""

import pytest
from pyspark.sql import functions as F

from vigil.functions import text as T
from vigil.operators import logs as L
from vigil.operators.templates import template_id


def lines(spark, messages):
    rows = [(i, m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "seq long, message string")
    return df.withColumn("ts", F.lit("2026-03-02 00:00:00").cast("timestamp"))


SEVERITY_CASES = [
    ("Connection to tcp://192.0.2.3:555 failed No route to host", {"is_connection_fail", "is_no_route", "is_tcp_error"}, "ERROR"),
    ("ValueError: bad input", set(), "INFO"),
    ("Traceback: ValueError", {"is_exception"}, "EXCEPTION"),
    ("non-critical notice", {"is_critical"}, "CRITICAL"),
    ("disk full", {"is_disk"}, "INFO"),
    ("I/O error", {"is_error", "is_disk"}, "ERROR"),
    ("request timed out", {"is_timeout"}, "WARNING"),
    ("connect timed out", {"is_connection_fail", "is_timeout"}, "ERROR"),
    ("", set(), "INFO"),
    ("  WARN: padded and upper-cased\r", {"is_warning"}, "WARNING"),
]


def test_flags_and_severity(spark):
    df = L.line_features(lines(spark, [m for m, _, _ in SEVERITY_CASES])).orderBy("seq").collect()
    for row, (msg, flags, sev) in zip(df, SEVERITY_CASES):
        on = {f for f in T.FLAG_NAMES if row[f] == 1}
        assert on == flags, msg
        assert row["severity"] == sev, msg


def test_folded_text_has_the_flags_of_a_case_insensitive_search(spark):
    # made-up lines, also with the four characters beyond ASCII that equal a letter when case is ignored
    made_up = ["EXCEPT\u0130ON", "d\u0131sk full", "BRO\u212aEN PAN\u0130C", "acce\u017fs denied", "warnings", "warning\u0130", "\u00e9rror error\u00e9",
               "HTTP 503", "http x", "Status-Code: 404", "status ok", 'File "a.PY", line 7', 'file "a.py"', "TCP://h refused", "[TCP @", "tcp://h",
               "container c Restart", "restart", "connect \u00c9\n failed", "CONNECT " + "\u0130" * 30 + "FAILED", "connect" + "x" * 31 + "failed", None]
    df = lines(spark, [m for m, _, _ in SEVERITY_CASES] + made_up)
    cols = ["seq", "severity", *T.FLAG_NAMES]
    want = L.line_features(df).select(cols).orderBy("seq").collect()
    assert L.line_features(df, every_flag=True).select(cols).orderBy("seq").collect() == want
    assert all(any(r[f] for r in want) for f in ("is_disk", "is_http_error", "is_restart", "is_stacktrace", "is_tcp_error"))


def test_strip_and_length_count_code_points(spark):
    df = L.line_features(lines(spark, ["　 mañana ✓ \t\r\n"])).collect()[0]
    assert df["msg"] == "mañana ✓"
    assert df["message_length"] == 8


def test_level_score(spark):
    df = L.basic_features(lines(spark, ["ValueError: bad input", "all good", "FATAL"])).orderBy("seq").collect()
    assert [r["level_score"] for r in df] == [1, 0, 1]


@pytest.mark.parametrize("message,tokens", [
    ("Connection to 1.2.3.4:555 failed", ["Connection", "to", "<IP>", "failed"]),
    ("took 12.5 ms at 0xFF on node7", ["took", "<NUM>.<NUM>", "ms", "at", "<HEX>", "on", "node7"]),
    ("can't open 'a b'", ["can<STR>a", "b'"]),
    ("   ", []),
])
def test_mask_tokens(spark, message, tokens):
    got = L.mask_tokens(lines(spark, [message])).collect()[0]["tokens"]
    assert got == tokens


def test_masked_template_id():
    assert template_id("Connection to <IP> failed") == "f461f9db"


def test_extractors(spark):
    df = lines(spark, ["Connect to 10.0.0.1:80 and 10.0.0.1:80 failed; RuntimeError then IOException"])
    row = df.select(T.extract_all(F.col("message"), T.ENDPOINT_PATTERN).alias("e"),
                    T.extract_all(F.col("message"), T.EXCEPTION_NAME_PATTERN).alias("x")).collect()[0]
    assert row["e"] == ["10.0.0.1:80", "10.0.0.1:80"]
    assert row["x"] == ["RuntimeError", "IOException"]
