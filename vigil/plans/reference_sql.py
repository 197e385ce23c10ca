"""Reference SQL (DuckDB dialect) for queries whose result can be stated in SQL.

Each constant reads the landed tables as views under their own names and
computes the same rows as the Spark query of the same name; the tests run
both and compare. Times are epoch-microsecond arithmetic rendered as naive
UTC timestamps.
"""

from __future__ import annotations

from vigil.functions.text import FLAG_NAMES, PATTERN_FLAGS, SEVERITY_RULES, WHITESPACE


def _chars(s: str) -> str:
    return "||".join(f"chr({ord(c)})" for c in s)


STRIP = f"trim(message, {_chars(WHITESPACE)})"


def _ts(expr_us: str) -> str:
    return f"make_timestamp({expr_us})"


def _floor(col: str, seconds: int) -> str:
    step = seconds * 1_000_000
    return _ts(f"(epoch_us({col}) // {step}) * {step}")


def _flag_cols() -> str:
    cols = []
    for name in FLAG_NAMES:
        pat = PATTERN_FLAGS[name].replace("'", "''")
        cols.append(f"CAST(regexp_matches(msg, '{pat}', 'i') AS INTEGER) AS {name}")
    return ",\n       ".join(cols)


def _severity() -> tuple[str, str]:
    sev, score = [], []
    for name, s, flags in SEVERITY_RULES:
        cond = " OR ".join(f"{f} = 1" for f in flags)
        sev.append(f"WHEN {cond} THEN '{name}'")
        score.append(f"WHEN {cond} THEN {s}")
    return ("CASE " + " ".join(sev) + " ELSE 'INFO' END", "CASE " + " ".join(score) + " ELSE 1 END")


_SEV, _SCORE = _severity()

# Deduplicated lines with msg, flags, severity and report hour.
FEATURES_CTE = f"""
lines AS (SELECT DISTINCT * FROM log_lines),
base AS (SELECT *, {STRIP} AS msg, {_floor('ts', 3600)} AS report_hour FROM lines),
flagged AS (SELECT *, length(msg) AS message_length,
       {_flag_cols()}
  FROM base),
feat AS (SELECT *, {_SEV} AS severity, {_SCORE} AS severity_score FROM flagged)
"""

LOG_SEVERITY_SQL = f"""
WITH {FEATURES_CTE}
SELECT seq, severity, CAST(severity_score AS INTEGER) AS severity_score FROM feat
"""

LOG_PATTERN_FLAGS_SQL = f"""
WITH {FEATURES_CTE}
SELECT seq, CAST(message_length AS INTEGER) AS message_length, {", ".join(FLAG_NAMES)} FROM feat
"""

BASIC_LOG_FEATURES_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines),
base AS (SELECT seq, {STRIP} AS msg FROM lines)
SELECT seq, CAST(length(msg) AS INTEGER) AS message_length,
       CAST(({" OR ".join(f"contains(lower(msg), '{k}')" for k in ['error', 'fail', 'critical', 'panic', 'exception', 'traceback', 'fatal', 'warning'])}) AS INTEGER) AS level_score
FROM base
"""

SEVERITY_BREAKDOWN_SQL = f"""
WITH {FEATURES_CTE},
levels AS (SELECT * FROM (VALUES ('CRITICAL', 1), ('EXCEPTION', 2), ('ERROR', 3), ('WARNING', 4), ('INFO', 5))
           AS t(severity, level_order)),
windows AS (SELECT DISTINCT host, report_hour FROM feat),
counts AS (SELECT host, report_hour, severity, count(*) AS n FROM feat GROUP BY ALL)
SELECT w.host, w.report_hour, l.severity, CAST(l.level_order AS INTEGER) AS level_order,
       CAST(coalesce(c.n, 0) AS BIGINT) AS lines
FROM windows w CROSS JOIN levels l
LEFT JOIN counts c ON c.host = w.host AND c.report_hour = w.report_hour AND c.severity = l.severity
"""

TOP_REPEATED_ERRORS_SQL = f"""
WITH {FEATURES_CTE},
g AS (SELECT host, report_hour, container, msg, count(*) AS occurrences FROM feat
      WHERE severity IN ('ERROR', 'EXCEPTION', 'CRITICAL') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host, report_hour
                                   ORDER BY occurrences DESC, container, msg) AS rank FROM g)
SELECT host, report_hour, CAST(rank AS INTEGER) AS rank, container, substring(msg, 1, 120) AS message,
       occurrences FROM r WHERE rank <= 10
"""

NETWORK_FAILURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT host, report_hour, container, count(*) AS failures FROM feat
WHERE is_connection_fail = 1 OR is_no_route = 1 OR is_tcp_error = 1 GROUP BY ALL
"""

EXCEPTIONS_PER_CONTAINER_SQL = f"""
WITH {FEATURES_CTE}
SELECT host, report_hour, container, count(*) AS exceptions FROM feat WHERE is_exception = 1 GROUP BY ALL
"""

FAILING_ENDPOINTS_SQL = f"""
WITH {FEATURES_CTE},
m AS (SELECT host, report_hour,
             unnest(regexp_extract_all(msg, '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}:\\d+')) AS endpoint
      FROM feat WHERE is_connection_fail = 1 OR is_no_route = 1 OR is_tcp_error = 1),
g AS (SELECT host, report_hour, endpoint, count(*) AS hits FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host, report_hour ORDER BY hits DESC, endpoint) AS rank FROM g)
SELECT host, report_hour, CAST(rank AS INTEGER) AS rank, endpoint, hits FROM r WHERE rank <= 10
"""

EXCEPTION_TYPES_SQL = f"""
WITH {FEATURES_CTE},
m AS (SELECT host, report_hour,
             unnest(regexp_extract_all(msg, '[A-Z][a-zA-Z]+Error|[A-Z][a-zA-Z]+Exception')) AS exception
      FROM feat WHERE is_exception = 1)
SELECT host, report_hour, exception, count(*) AS occurrences FROM m GROUP BY ALL
"""

TOP_BURSTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines),
b AS (SELECT host, container, {_floor('ts', 10)} AS time_bucket, count(*) AS burst_count
      FROM lines GROUP BY ALL HAVING count(*) > 50),
h AS (SELECT *, {_floor('time_bucket', 3600)} AS report_hour FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY host, report_hour
                                   ORDER BY burst_count DESC, time_bucket, container) AS rank FROM h)
SELECT host, report_hour, CAST(rank AS INTEGER) AS rank, container, time_bucket, burst_count FROM r WHERE rank <= 10
"""

BURST_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines),
b AS (SELECT seq, host, container, {_floor('ts', 10)} AS time_bucket FROM lines)
SELECT seq, host, container, time_bucket,
       count(*) OVER (PARTITION BY host, container, time_bucket) AS burst_count FROM b
"""

REPEAT_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines),
b AS (SELECT seq, host, container, {_floor('ts', 3600)} AS report_hour, {STRIP} AS msg FROM lines)
SELECT seq, report_hour, count(*) OVER (PARTITION BY host, container, report_hour, msg) AS msg_repeat_count FROM b
"""

GREP_ERROR_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM log_lines)
SELECT seq, make_timestamp(epoch_us(ts)) AS ts, host, container, message FROM lines
WHERE regexp_matches(message, 'error|exception', 'i')
"""

DEDUPE_LOG_LINES_SQL = """
SELECT DISTINCT seq, make_timestamp(epoch_us(ts)) AS ts, ts_ns, make_timestamp(epoch_us(received_at)) AS received_at,
       host, container, source, compose_service, message, labels FROM log_lines
"""

LOG_RATE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM log_lines),
s AS (SELECT host, container, unnest(generate_series(0, 4)) AS k,
             (epoch_us(ts) // 60000000) * 60000000 AS m FROM lines),
w AS (SELECT host, container, m - k * 60000000 AS start_us FROM s)
SELECT host, container, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS lines, count(*) / 300.0 AS rate FROM w GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH d AS (SELECT host, CAST(make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS DATE) AS day, seq,
                  count(*) AS copies, max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS delay
           FROM log_lines GROUP BY ALL)
SELECT host, day, count(*) AS lines, count(*) FILTER (WHERE delay > 600) AS late_lines,
       max(delay) AS max_delay_s, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered
FROM d GROUP BY ALL
"""

DAILY_ERROR_TRENDS_SQL = f"""
WITH {FEATURES_CTE},
d AS (SELECT host, container, CAST(make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS DATE) AS day,
             count(*) FILTER (WHERE severity IN ('ERROR', 'EXCEPTION', 'CRITICAL')) AS error_lines
      FROM feat GROUP BY ALL)
SELECT a.host, a.container, a.day, a.error_lines, coalesce(b.error_lines, 0) AS prev_error_lines,
       a.error_lines - coalesce(b.error_lines, 0) AS change
FROM d a LEFT JOIN d b ON a.host = b.host AND a.container = b.container AND b.day = a.day - INTERVAL 1 DAY
"""

SILENT_CONTAINERS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM log_lines),
p AS (SELECT DISTINCT host, container, (epoch_us(ts) // 300000000) * 300000000 AS run_us FROM lines),
last AS (SELECT max(run_us) AS m FROM p),
s AS (SELECT host, container, run_us + 300000000 AS run_us FROM p)
SELECT s.host, make_timestamp(s.run_us) AS run_start, s.container, 'CRITICAL' AS severity,
       'Container ''' || s.container || ''' has stopped sending logs. It was active in the previous run but sent 0 logs in the last 5 minutes. Container may have crashed or stopped.' AS message
FROM s, last
WHERE s.run_us <= last.m
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.host = s.host AND p.container = s.container AND p.run_us = s.run_us)
"""

MATCH_LABELS_SELECTOR_SQL = """
WITH lines AS (SELECT DISTINCT * FROM log_lines)
SELECT seq, make_timestamp(epoch_us(ts)) AS ts, host, container, message FROM lines
WHERE coalesce(json_extract_string(labels, '$.job'), '') = 'docker'
  AND regexp_full_match(coalesce(json_extract_string(labels, '$.service'), ''), 'api|payments')
"""

_SERIES_CTE = """
s AS (SELECT DISTINCT name, labels, ts, value FROM metric_samples),
k AS (SELECT name, ts, value,
             (SELECT string_agg(e.key || '=' || e.value, ',' ORDER BY e.key)
              FROM (SELECT unnest(map_keys(m)) AS key, unnest(map_values(m)) AS value) e) AS series_key
      FROM (SELECT *, CAST(json(labels) AS MAP(VARCHAR, VARCHAR)) AS m FROM s))
"""

COUNTER_RESETS_SQL = f"""
WITH {_SERIES_CTE},
c AS (SELECT * FROM k WHERE (name LIKE '%\\_total' ESCAPE '\\' OR name LIKE '%\\_bucket' ESCAPE '\\')
      AND NOT isnan(value) AND NOT isinf(value)),
l AS (SELECT *, lag(value) OVER (PARTITION BY name, series_key ORDER BY ts) AS prev FROM c)
SELECT name, series_key, count(*) AS samples, CAST(count(*) FILTER (WHERE value < prev) AS BIGINT) AS resets,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
FROM l GROUP BY ALL
"""

SCRAPE_GAP_REPORT_SQL = f"""
WITH {_SERIES_CTE},
d AS (SELECT DISTINCT name, series_key, ts FROM k),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY name, series_key ORDER BY ts))) / 1e6 AS gap,
             epoch_us(ts) // 60000000 AS minute FROM d)
SELECT name, series_key, CAST(max(minute) - min(minute) + 1 AS BIGINT) AS expected,
       count(DISTINCT minute) AS present,
       CAST(max(minute) - min(minute) + 1 - count(DISTINCT minute) AS BIGINT) AS missing,
       coalesce(max(gap), 0.0) AS longest_gap_s
FROM g GROUP BY ALL
"""

# Samples with their series key, the tick calendar and the series x tick grid.
_GRID_CTE = f"""
{_SERIES_CTE},
ku AS (SELECT *, epoch_us(ts) AS us FROM k),
b AS (SELECT (min(us) // 60000000) * 60000000 AS lo, (max(us) // 60000000) * 60000000 AS hi FROM ku),
t AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS tick FROM b),
ser AS (SELECT DISTINCT name, series_key FROM ku),
grid AS (SELECT ser.name, ser.series_key, t.tick FROM ser CROSS JOIN t)
"""

INSTANT_VALUE_SQL = f"""
WITH {_GRID_CTE},
j AS (SELECT g.name, g.series_key, g.tick, ku.value, ku.us FROM grid g
      ASOF JOIN ku ON g.name = ku.name AND g.series_key = ku.series_key AND g.tick >= ku.us)
SELECT name, series_key, make_timestamp(tick) AS tick, value FROM j WHERE us > tick - 300000000
"""


def _counter_sql(range_s: int, rate: bool) -> str:
    r = range_s * 1_000_000
    value = ("sum(d) / ((max(us) - min(us)) / 1e6)" if rate else "sum(d)")
    having = "count(*) >= 2 AND max(us) > min(us)" if rate else "count(*) >= 2"
    col = "rate" if rate else "increase"
    return f"""
WITH {_GRID_CTE},
c AS (SELECT * FROM ku WHERE (name LIKE '%\\_total' ESCAPE '\\' OR name LIKE '%\\_bucket' ESCAPE '\\')
      AND NOT isnan(value) AND NOT isinf(value)),
w AS (SELECT g.name, g.series_key, g.tick, c.us, c.value FROM grid g
      JOIN c ON c.name = g.name AND c.series_key = g.series_key AND c.us > g.tick - {r} AND c.us <= g.tick),
l AS (SELECT *, lag(value) OVER (PARTITION BY name, series_key, tick ORDER BY us) AS prev FROM w),
dd AS (SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END AS d FROM l)
SELECT name, series_key, make_timestamp(tick) AS tick, {value} AS {col} FROM dd GROUP BY name, series_key, tick
HAVING {having}
"""


COUNTER_INCREASE_SQL = _counter_sql(3600, False)
COUNTER_RATE_SQL = _counter_sql(300, True)

SERIES_RATIO_SQL = f"""
WITH {_GRID_CTE},
j AS (SELECT g.name, g.series_key, g.tick, ku.value, ku.us FROM grid g
      ASOF JOIN ku ON g.name = ku.name AND g.series_key = ku.series_key AND g.tick >= ku.us),
iv AS (SELECT * FROM j WHERE us > tick - 300000000),
a AS (SELECT series_key, tick, value FROM iv WHERE name = 'node_memory_MemAvailable_bytes'),
bb AS (SELECT series_key, tick, value FROM iv WHERE name = 'node_memory_MemTotal_bytes')
SELECT a.series_key, make_timestamp(a.tick) AS tick,
       CASE WHEN bb.value <> 0 THEN 100.0 * (1.0 - a.value / bb.value) END AS value
FROM a JOIN bb ON a.series_key = bb.series_key AND a.tick = bb.tick
"""

# Five-minute counter rates per series and tick, as rows of the counter_rate query.
_RATES = COUNTER_RATE_SQL.strip()

AGGREGATE_SERIES_SQL = f"""
WITH rates AS ({_RATES})
SELECT coalesce(regexp_extract(series_key, '(^|,)instance=([^,]*)', 2), '') AS instance, tick, sum(rate) AS value
FROM rates WHERE name = 'http_requests_total' GROUP BY ALL
"""

HISTOGRAM_QUANTILE_SQL = f"""
WITH rates AS ({_RATES}),
x AS (SELECT regexp_replace(regexp_replace(series_key, ',le=[^,]*', ''), '^le=[^,]*,?', '') AS series_key, tick,
             CASE WHEN regexp_extract(series_key, '(^|,)le=([^,]*)', 2) = '+Inf' THEN 'inf'::DOUBLE
                  ELSE TRY_CAST(regexp_extract(series_key, '(^|,)le=([^,]*)', 2) AS DOUBLE) END AS le, rate AS c
      FROM rates WHERE name = 'http_request_duration_seconds_bucket'
        AND regexp_matches(series_key, '(^|,)le=')),
y AS (SELECT *, coalesce(lag(le) OVER w, 0.0) AS prev_le, coalesce(lag(c) OVER w, 0.0) AS prev_c,
             max(CASE WHEN le = 'inf'::DOUBLE THEN c END) OVER (PARTITION BY series_key, tick) AS total,
             max(CASE WHEN le <> 'inf'::DOUBLE THEN le END) OVER (PARTITION BY series_key, tick) AS finite_max
      FROM x WHERE le IS NOT NULL WINDOW w AS (PARTITION BY series_key, tick ORDER BY le)),
hit AS (SELECT *, row_number() OVER (PARTITION BY series_key, tick ORDER BY le) AS rn FROM y WHERE c >= 0.99 * total),
g AS (SELECT DISTINCT series_key, tick, total FROM y)
SELECT g.series_key, g.tick,
       CASE WHEN g.total IS NULL OR g.total = 0 THEN NULL
            WHEN h.le = 'inf'::DOUBLE THEN h.finite_max
            ELSE h.prev_le + (h.le - h.prev_le) * (CASE WHEN h.c - h.prev_c <> 0
                 THEN (0.99 * h.total - h.prev_c) / (h.c - h.prev_c) END) END AS value
FROM g LEFT JOIN hit h ON h.series_key = g.series_key AND h.tick = g.tick AND h.rn = 1
"""

def _label(key: str) -> str:
    return f"coalesce(regexp_extract(series_key, '(^|,){key}=([^,]*)', 2), '')"


# Every catalog check per series and tick, built from the same operator SQL.
CHECK_VALUES_CTE = f"""
iv AS ({INSTANT_VALUE_SQL.strip()}),
rates AS ({_RATES}),
inc AS ({COUNTER_INCREASE_SQL.strip()}),
hq AS ({HISTOGRAM_QUANTILE_SQL.strip()}),
cpu AS (SELECT 'cpu_high' AS metric_id, 'instance=' || {_label('instance')} AS series_key, tick,
               100.0 * avg(rate) AS value
        FROM rates WHERE name = 'node_cpu_seconds_total' AND {_label('mode')} <> 'idle' GROUP BY ALL),
mem AS (SELECT 'memory_high' AS metric_id, a.series_key, a.tick,
               CASE WHEN b.value <> 0 THEN 100.0 * (1.0 - a.value / b.value) END AS value
        FROM iv a JOIN iv b ON a.series_key = b.series_key AND a.tick = b.tick
        WHERE a.name = 'node_memory_MemAvailable_bytes' AND b.name = 'node_memory_MemTotal_bytes'),
err AS (SELECT 'http_error_rate' AS metric_id, 'instance=' || inst AS series_key, tick,
               CASE WHEN bad IS NOT NULL AND total <> 0 THEN 100.0 * bad / total END AS value
        FROM (SELECT {_label('instance')} AS inst, tick,
                     sum(rate) FILTER (WHERE regexp_full_match({_label('status')}, '5..')) AS bad,
                     sum(rate) AS total
              FROM rates WHERE name = 'http_requests_total' GROUP BY ALL)),
p99 AS (SELECT 'http_latency_p99' AS metric_id, series_key, tick, value FROM hq),
disk AS (SELECT 'disk_usage' AS metric_id, a.series_key, a.tick,
                CASE WHEN b.value <> 0 THEN 100.0 * (1.0 - a.value / b.value) END AS value
         FROM iv a JOIN iv b ON a.series_key = b.series_key AND a.tick = b.tick
         WHERE a.name = 'node_filesystem_free_bytes' AND b.name = 'node_filesystem_size_bytes'
           AND regexp_matches(a.series_key, '(^|,)mountpoint=/(,|$)')),
db AS (SELECT 'db_connections' AS metric_id, series_key, tick, value FROM iv
       WHERE name = 'pg_stat_database_numbackends'),
pod AS (SELECT 'pod_restarts' AS metric_id, series_key, tick, increase AS value FROM inc
        WHERE name = 'kube_pod_container_status_restarts_total'),
gauge AS (SELECT c.metric_id, iv.series_key, iv.tick, iv.value FROM iv
          JOIN check_catalog c ON c.kind = 'gauge' AND c.source_metric = iv.name),
allv AS (SELECT * FROM cpu UNION ALL SELECT * FROM mem UNION ALL SELECT * FROM err UNION ALL SELECT * FROM p99
         UNION ALL SELECT * FROM disk UNION ALL SELECT * FROM db UNION ALL SELECT * FROM pod
         UNION ALL SELECT * FROM gauge),
cv AS (SELECT v.metric_id, v.series_key, v.tick AS ts,
              CASE WHEN isnan(v.value) OR isinf(v.value) THEN NULL ELSE v.value END AS value,
              CAST(c.threshold AS DOUBLE) AS threshold, c.severity, c.service, c.metric_desc
       FROM allv v JOIN check_catalog c ON c.metric_id = v.metric_id
       WHERE (c.kind = 'builtin' AND c.metric_id IN ('cpu_high', 'memory_high', 'http_error_rate',
              'http_latency_p99', 'disk_usage', 'db_connections', 'pod_restarts')) OR c.kind = 'gauge'),
hist AS (SELECT *,
                list(value) OVER w AS history, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS sd,
                min(value) OVER w AS lo, max(value) OVER w AS hi, count(value) OVER w AS n
         FROM cv WHERE value IS NOT NULL AND NOT isnan(value)
         WINDOW w AS (PARTITION BY metric_id, series_key ORDER BY ts ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)),
scored AS (SELECT *, CASE WHEN n >= 10 AND hi > lo AND sd > 0 THEN abs(value - mean) / sd END AS zscore FROM hist)
"""

EVALUATE_CHECKS_SQL = f"""
WITH {CHECK_VALUES_CTE}
SELECT metric_id, series_key, ts, value, threshold, severity, service, metric_desc FROM cv
"""

METRIC_HISTORY_SQL = f"""
WITH {CHECK_VALUES_CTE}
SELECT metric_id, series_key, ts, value, coalesce(history, []) AS history FROM scored
"""

STATIC_THRESHOLD_SQL = f"""
WITH {CHECK_VALUES_CTE}
SELECT metric_id, series_key, ts, value, threshold, coalesce(value > threshold, false) AS fires FROM scored
"""

ROLLING_ZSCORE_SQL = f"""
WITH {CHECK_VALUES_CTE}
SELECT metric_id, series_key, ts, value, zscore, coalesce(zscore > 3.0, false) AS fires FROM scored
"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE {CHECK_VALUES_CTE},
fired AS (SELECT *, coalesce(value > threshold, false) AS st, coalesce(zscore > 3.0, false) AS zs FROM scored
          WHERE coalesce(value > threshold, false) OR coalesce(zscore > 3.0, false)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service, metric_id, ts ORDER BY series_key) AS r
                          FROM fired) WHERE r = 1),
cand AS (SELECT service, metric_id, ts, epoch_us(ts) AS us FROM firsts),
nxt AS (SELECT a.service, a.metric_id, a.us, b.us AS next_us FROM cand a
        ASOF LEFT JOIN (SELECT service, metric_id, us FROM cand) b
        ON a.service = b.service AND a.metric_id = b.metric_id AND b.us >= a.us + 900000000),
chain AS (SELECT n.service, n.metric_id, n.us, n.next_us FROM nxt n
          WHERE n.us = (SELECT min(us) FROM cand c WHERE c.service = n.service AND c.metric_id = n.metric_id)
          UNION ALL
          SELECT n.service, n.metric_id, n.us, n.next_us FROM chain ch
          JOIN nxt n ON n.service = ch.service AND n.metric_id = ch.metric_id AND n.us = ch.next_us)
SELECT substring(md5('check|' || f.service || '|' || f.metric_id || '|' || f.series_key || '|' ||
                     strftime(f.ts, '%Y-%m-%d %H:%M:%S')), 1, 8) AS id,
       f.service, f.metric_id, f.series_key, f.metric_desc, f.value, f.threshold, f.severity, f.ts,
       concat_ws('+', CASE WHEN f.st THEN 'static' END, CASE WHEN f.zs THEN 'zscore' END) AS detected_by
FROM firsts f JOIN chain c ON c.service = f.service AND c.metric_id = f.metric_id AND c.us = epoch_us(f.ts)
"""

CONTAINER_HEALTH_SUMMARY_SQL = f"""
WITH {FEATURES_CTE},
vol AS (SELECT host, container, count(*) AS lines, count(*) FILTER (WHERE severity_score >= 3) AS error_lines,
               make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
        FROM feat GROUP BY ALL),
silent AS ({SILENT_CONTAINERS_SQL.strip()}),
sc AS (SELECT host, container, count(*) AS silent_alerts FROM silent GROUP BY ALL),
st AS (SELECT DISTINCT host, container, status FROM container_status),
keys AS (SELECT host, container FROM vol UNION SELECT host, container FROM st)
SELECT k.host, k.container, coalesce(v.lines, 0) AS lines, coalesce(v.error_lines, 0) AS error_lines,
       v.first_ts, v.last_ts, coalesce(sc.silent_alerts, 0) AS silent_alerts,
       coalesce(st.status, 'not_found') AS status
FROM keys k LEFT JOIN vol v USING (host, container) LEFT JOIN sc USING (host, container)
LEFT JOIN st USING (host, container)
"""

SCAN_HOST_WINDOW_SQL = """
WITH lines AS (SELECT DISTINCT * FROM log_lines),
h AS (SELECT min(host) AS host FROM lines),
e AS (SELECT h.host, (max(epoch_us(l.ts)) // 3600000000) * 3600000000 + 3600000000 AS end_us
      FROM lines l JOIN h ON l.host = h.host GROUP BY h.host),
w AS (SELECT l.* FROM lines l JOIN e ON l.host = e.host
      WHERE epoch_us(l.ts) >= e.end_us - 3600000000 AND epoch_us(l.ts) < e.end_us)
SELECT row_number() OVER (ORDER BY ts_ns, seq) AS pos, seq, make_timestamp(epoch_us(ts)) AS ts, ts_ns, host,
       container, source, message FROM w
"""

CHECK_NO_DATA_SQL = f"""
WITH {CHECK_VALUES_CTE},
have AS (SELECT DISTINCT metric_id, ts FROM cv WHERE value IS NOT NULL AND NOT isnan(value)),
tb AS (SELECT (min(epoch_us(ts)) // 60000000) * 60000000 AS lo, (max(epoch_us(ts)) // 60000000) * 60000000 AS hi
       FROM metric_samples),
ticks AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS tick FROM tb),
cal AS (SELECT c.metric_id, make_timestamp(ticks.tick) AS tick FROM check_catalog c CROSS JOIN ticks)
SELECT cal.metric_id, CAST(cal.tick AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE have.metric_id IS NULL) AS missing_ticks
FROM cal LEFT JOIN have ON have.metric_id = cal.metric_id AND have.ts = cal.tick GROUP BY ALL
"""

METRIC_STATUS_SQL = f"""
WITH {CHECK_VALUES_CTE},
last_tick AS (SELECT make_timestamp((max(epoch_us(ts)) // 60000000) * 60000000) AS tick FROM metric_samples),
cur AS (SELECT cv.metric_id, cv.series_key, cv.value FROM cv, last_tick
        WHERE cv.ts = last_tick.tick AND cv.value IS NOT NULL AND NOT isnan(cv.value))
SELECT c.metric_id, cur.series_key, round_even(cur.value, 4) AS value, CAST(c.threshold AS DOUBLE) AS threshold,
       CASE WHEN cur.value IS NULL THEN 'NO DATA' WHEN cur.value > c.threshold AND cur.value <> 0 THEN 'ANOMALY'
            ELSE 'OK' END AS status
FROM check_catalog c LEFT JOIN cur ON cur.metric_id = c.metric_id
"""

RULE_BASED_RCA_SQL = f"""
WITH alerts AS ({ALERT_COOLDOWN_SQL.strip().replace("WITH RECURSIVE", "WITH RECURSIVE", 1)})
SELECT a.id, coalesce(r.root_cause, a.metric_id || ' exceeded threshold of ' || CAST(a.threshold AS VARCHAR))
         AS root_cause,
       a.service AS affected_component, 'unknown' AS layer, a.service || ' service degraded' AS blast_radius,
       'low' AS confidence, 'Unknown — check recent deployments or traffic patterns' AS why_now,
       [coalesce(r.first_fix, 'Investigate service logs and recent changes'), 'Check recent deployments',
        'Review service logs', 'Escalate if not resolved in 15min'] AS remediation,
       'Set up auto-scaling and resource limits' AS prevention, 'unknown' AS estimated_fix_time,
       'Check related services for cascading issues' AS related_metrics,
       'Check ' || a.service || ' runbook in your wiki' AS runbook_hint
FROM alerts a LEFT JOIN rca_rules r ON r.metric_id = a.metric_id
"""

def _webhook_sql(route: str, default_id: str, default_desc: str, body_is_alert: bool) -> str:
    single = ("CASE WHEN json_type(body, '$.alerts') = 'ARRAY' THEN json_array_length(body, '$.alerts') ELSE 1 END"
              if body_is_alert else
              "CASE WHEN json_type(body, '$.alerts') = 'ARRAY' THEN json_array_length(body, '$.alerts') ELSE 0 END")
    pick = ("CASE WHEN json_type(body, '$.alerts') = 'ARRAY' THEN json_extract(body, '$.alerts[' || i || ']') "
            "ELSE json(body) END" if body_is_alert else "json_extract(body, '$.alerts[' || i || ']')")
    return f"""
WITH p AS (SELECT DISTINCT payload_id, received_at, route, body FROM webhook_posts
           WHERE route = '{route}' AND json_valid(body)),
n AS (SELECT *, {single} AS n FROM p),
e AS (SELECT payload_id, received_at, unnest(range(CAST(n AS BIGINT))) AS i, body FROM n),
a AS (SELECT payload_id, received_at, i, {pick} AS a FROM e)
SELECT payload_id, CAST(i AS INTEGER) AS alert_pos,
       coalesce(json_extract_string(a, '$.labels.service'), json_extract_string(a, '$.labels.job'), 'unknown')
         AS service,
       coalesce(json_extract_string(a, '$.labels.alertname'), '{default_id}') AS metric_id,
       coalesce(json_extract_string(a, '$.annotations.summary'), '{default_desc}') AS metric_desc,
       0.0 AS value, 0.0 AS threshold,
       coalesce(json_extract_string(a, '$.labels.severity'), 'warning') AS severity,
       make_timestamp(epoch_us(received_at)) AS ts, '{route}' AS detected_by
FROM a WHERE json_extract_string(a, '$.status') = 'firing'
"""


NORMALIZE_GRAFANA_WEBHOOKS_SQL = _webhook_sql("grafana", "grafana_alert", "Grafana Alert", True)
NORMALIZE_ALERTMANAGER_WEBHOOKS_SQL = _webhook_sql("alertmanager", "alert", "Alert", False)

_HOOKS_CTE = f"""
g AS ({NORMALIZE_GRAFANA_WEBHOOKS_SQL.strip()}),
am AS ({NORMALIZE_ALERTMANAGER_WEBHOOKS_SQL.strip()}),
hooks AS (SELECT substring(md5(detected_by || '|' || CAST(payload_id AS VARCHAR) || '|' || CAST(alert_pos AS VARCHAR)),
                           1, 8) AS id, * FROM (SELECT * FROM g UNION ALL SELECT * FROM am))
"""

ROUTE_OWNERS_SQL = f"""
WITH {_HOOKS_CTE},
svc AS (SELECT service FROM check_catalog UNION SELECT service FROM hooks),
d AS (SELECT emails FROM service_owners WHERE service = 'default'),
o AS (SELECT s.service, coalesce(so.emails, (SELECT emails FROM d), []) AS owners
      FROM svc s LEFT JOIN service_owners so ON so.service = s.service),
u AS (SELECT service, unnest(list_concat(owners, ['noc@example.invalid', 'Oncall@example.invalid'])) AS e FROM o)
SELECT service, list_sort(list(DISTINCT e)) AS recipients FROM u GROUP BY service
"""

RECENT_ANOMALIES_SQL = f"""
WITH RECURSIVE cooled AS ({ALERT_COOLDOWN_SQL.strip().replace("WITH RECURSIVE", "WITH RECURSIVE", 1)}),
{_HOOKS_CTE},
allv AS (SELECT id, service, metric_id, value, threshold, severity, ts FROM cooled
         UNION ALL SELECT id, service, metric_id, value, threshold, severity, ts FROM hooks),
top AS (SELECT *, row_number() OVER (ORDER BY ts DESC, id) AS rank FROM allv)
SELECT CAST(t.rank AS INTEGER) AS rank, t.id, t.service, t.metric_id, t.value, t.severity, t.ts,
       coalesce(r.root_cause, t.metric_id || ' exceeded threshold of ' || CAST(t.threshold AS VARCHAR)) AS root_cause,
       'low' AS confidence, 'unknown' AS fix_time
FROM top t LEFT JOIN rca_rules r ON r.metric_id = t.metric_id WHERE t.rank <= 50
"""

_CONTEXT_CTE = f"""
alerts AS ({ALERT_COOLDOWN_SQL.strip()}),
ll AS (SELECT DISTINCT seq, ts, ts_ns, message, labels FROM log_lines),
lt AS (SELECT a.id, l.seq, l.ts, l.ts_ns, l.message,
              CASE WHEN json_extract_string(l.labels, '$.service') = a.service THEN 1
                   WHEN json_extract_string(l.labels, '$.job') = a.service THEN 2
                   WHEN contains(json_extract_string(l.labels, '$.job'), a.service) THEN 3
                   WHEN contains(json_extract_string(l.labels, '$.container'), a.service) THEN 4
                   WHEN json_extract_string(l.labels, '$.app') = a.service THEN 5 END AS tier,
              json_extract_string(l.labels, '$.job') IS NOT NULL AS has_job
       FROM alerts a JOIN ll l ON epoch_us(l.ts) >= epoch_us(a.ts) - 900000000 AND epoch_us(l.ts) <= epoch_us(a.ts)),
best AS (SELECT id, min(tier) AS best FROM lt GROUP BY id),
chosen AS (SELECT lt.*, b.best FROM lt JOIN best b USING (id) WHERE lt.tier = b.best),
fallback AS (SELECT lt.*, 6 AS best FROM lt LEFT JOIN best b USING (id)
             WHERE (b.best IS NULL) AND lt.has_job),
ranked AS (SELECT id, seq, best AS tier, ts, message,
                  row_number() OVER (PARTITION BY id ORDER BY ts_ns DESC, seq DESC) AS pos FROM chosen
           UNION ALL
           SELECT id, seq, best AS tier, ts, message,
                  row_number() OVER (PARTITION BY id ORDER BY ts_ns DESC, seq DESC) AS pos FROM fallback),
ctx AS (SELECT * FROM ranked WHERE (tier < 6 AND pos <= 60) OR (tier = 6 AND pos <= 30))
"""

CONTEXT_LOGS_SQL = f"""
WITH RECURSIVE {_CONTEXT_CTE}
SELECT id, CAST(pos AS INTEGER) AS pos, seq, CAST(tier AS INTEGER) AS tier, make_timestamp(epoch_us(ts)) AS ts,
       message AS line FROM ctx
"""

_KEYWORDS = " OR ".join(f"contains(lower(line), '{k}')" for k in [
    "error", "fatal", "panic", "exception", "oomkilled", "timeout", "deadlock", "connection refused",
    "out of memory", "segfault", "kill", "failed", "critical"])

RELEVANT_LOGS_SQL = f"""
WITH RECURSIVE {_CONTEXT_CTE},
c AS (SELECT id, pos, message AS line FROM ctx),
m AS (SELECT id, list(line ORDER BY pos) FILTER (WHERE {_KEYWORDS}) AS hits, list(line ORDER BY pos) AS all_lines
      FROM c GROUP BY id)
SELECT a.id,
       CASE WHEN m.id IS NULL THEN []
            WHEN len(coalesce(m.hits, [])) > 0 THEN m.hits[1:30] ELSE m.all_lines[1:10] END AS logs,
       coalesce(len(coalesce(m.hits, [])) > 0, false) AS matched
FROM (SELECT DISTINCT id FROM alerts) a LEFT JOIN m USING (id)
"""

REFERENCE_SQL = {
    "log_severity": LOG_SEVERITY_SQL,
    "log_pattern_flags": LOG_PATTERN_FLAGS_SQL,
    "basic_log_features": BASIC_LOG_FEATURES_SQL,
    "severity_breakdown": SEVERITY_BREAKDOWN_SQL,
    "top_repeated_errors": TOP_REPEATED_ERRORS_SQL,
    "network_failures": NETWORK_FAILURES_SQL,
    "exceptions_per_container": EXCEPTIONS_PER_CONTAINER_SQL,
    "failing_endpoints": FAILING_ENDPOINTS_SQL,
    "exception_types": EXCEPTION_TYPES_SQL,
    "top_bursts": TOP_BURSTS_SQL,
    "burst_counts": BURST_COUNTS_SQL,
    "repeat_counts": REPEAT_COUNTS_SQL,
    "grep_error_lines": GREP_ERROR_LINES_SQL,
    "dedupe_log_lines": DEDUPE_LOG_LINES_SQL,
    "log_rate": LOG_RATE_SQL,
    "silent_containers": SILENT_CONTAINERS_SQL,
    "match_labels_selector": MATCH_LABELS_SELECTOR_SQL,
    "counter_resets": COUNTER_RESETS_SQL,
    "scrape_gap_report": SCRAPE_GAP_REPORT_SQL,
    "instant_value": INSTANT_VALUE_SQL,
    "counter_increase": COUNTER_INCREASE_SQL,
    "counter_rate": COUNTER_RATE_SQL,
    "series_ratio": SERIES_RATIO_SQL,
    "aggregate_series": AGGREGATE_SERIES_SQL,
    "histogram_quantile": HISTOGRAM_QUANTILE_SQL,
    "evaluate_checks": EVALUATE_CHECKS_SQL,
    "metric_history": METRIC_HISTORY_SQL,
    "static_threshold": STATIC_THRESHOLD_SQL,
    "rolling_zscore": ROLLING_ZSCORE_SQL,
    "alert_cooldown": ALERT_COOLDOWN_SQL,
    "scan_host_window": SCAN_HOST_WINDOW_SQL,
    "check_no_data": CHECK_NO_DATA_SQL,
    "metric_status": METRIC_STATUS_SQL,
}
