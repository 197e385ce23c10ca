"""End-to-end jobs. Each writes its tables under an output folder and returns
its main result read back from storage, so later use never recomputes it.

Alert tables are appended idempotently by key: a rerun or a restart after a
stop adds no alert twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.labels import matches, selector
from vigil.functions.text import strip_ws
from vigil.functions.time import floor_ts, utc_day, utc_text
from vigil.operators import alerts as A
from vigil.operators import checks as C
from vigil.operators import detectors as D
from vigil.operators import logs as L
from vigil.operators import metric_reports as MR
from vigil.operators import reports as R
from vigil.operators import templates as TP
from vigil.operators import timeseries as TS
from vigil.session import materialize
from vigil.sources import payloads as P
from vigil.sources.sinks import _exists, append_new, export_csv, write_once

GLOBAL_TO = "noc@example.invalid, Oncall@example.invalid ,"


def _p(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


# ------------------------------------------------------------------ log reports

def run_detailed_report_job(lines: DataFrame, out_dir: str, csv_dir: str | None = "csv") -> DataFrame:
    """Score lines, flag outliers, write the scored table, every report and the CSV export."""
    from vigil.plans.log_queries import with_detailed_labels, write_scored

    scored = write_scored(L.scored_lines(lines, keep=["ts_ns", "source", "labels"]), _p(out_dir, "scored"))
    lab_path = _p(out_dir, "labelled")
    with_detailed_labels(scored, stored=True).write.mode("errorifexists").option("compression", "zstd").parquet(lab_path)
    labelled = L.with_msg(lines.sparkSession.read.parquet(lab_path))
    reports = {
        "run_summary": R.run_summary(labelled),
        "severity_breakdown": R.severity_breakdown(labelled),
        "anomalies_per_container": R.anomalies_per_container(labelled),
        "pattern_hits": R.pattern_hits(labelled),
        "anomaly_lines": R.anomaly_lines(labelled),
        "top_repeated_errors": R.top_repeated_errors(labelled),
        "network_failures": R.network_failures(labelled),
        "failing_endpoints": R.failing_endpoints(labelled),
        "exceptions_per_container": R.exceptions_per_container(labelled),
        "exception_types": R.exception_types(labelled),
        "top_bursts": R.top_bursts(labelled),
    }
    for name, df in reports.items():
        df.write.mode("errorifexists").parquet(_p(out_dir, name))
    if csv_dir:
        export_csv(labelled.select("seq", "ts", "host", "container", "message", "labels", "severity",
                                   "severity_score", "burst_count", "msg_repeat_count"), _p(out_dir, csv_dir))
    return labelled.select("seq", "host", "report_hour", "container", "message", "severity", "severity_score",
                           "burst_count", "msg_repeat_count", "anomaly_score", "is_anomaly")


def run_basic_report_job(lines: DataFrame, out_dir: str, csv_dir: str | None = "csv") -> DataFrame:
    """Two features per line, outlier flags, summary, flagged lines, per-container counts and CSV."""
    from vigil.plans.log_queries import outliers_basic

    spark = lines.sparkSession
    rows = outliers_basic(lines)
    path = _p(out_dir, "basic_scored")
    rows.join(lines.select("seq", "ts", "ts_ns", "container", "message"), "seq").write.mode("errorifexists").parquet(path)
    full = spark.read.parquet(path)
    summary = R.run_summary(full)
    w = F.row_number().over(Window.partitionBy("host", "report_hour").orderBy("ts_ns", "seq"))
    flagged = full.filter("is_anomaly").select("host", "report_hour", w.cast("long").alias("pos"), "seq", "ts",
                                               "container", F.substring(strip_ws("message"), 1, 80).alias("message"))
    per_container = (full.filter("is_anomaly").groupBy("host", "report_hour", "container")
                     .agg(F.count(F.lit(1)).alias("anomalies")))
    most_first = Window.partitionBy("host", "report_hour").orderBy(F.desc("anomalies"), "container")
    per_container = per_container.withColumn("rank", F.row_number().over(most_first))
    summary.write.mode("errorifexists").parquet(_p(out_dir, "summary"))
    flagged.write.mode("errorifexists").parquet(_p(out_dir, "flagged_lines"))
    per_container.write.mode("errorifexists").parquet(_p(out_dir, "anomalies_per_container"))
    cols = ["seq", "host", "report_hour", "message_length", "level_score", "anomaly_score", "is_anomaly", "status"]
    if csv_dir:
        export_csv(full.select(*cols), _p(out_dir, csv_dir))
    return full.select(*cols)


# ------------------------------------------------------------------ log alerts

def write_log_alerts(lines: DataFrame, out_dir: str, state_dir: str | None = None, last_run=None) -> DataFrame:
    """Write the log alerts of ``lines`` and the state for a later call, continuing from ``state_dir`` when given.

    ``alerts`` is appended to by key; ``template_state`` and ``container_state`` (containers of the last run) are the state.
    """
    from vigil.plans.template_queries import alerts_of

    spark = lines.sparkSession
    state = previous = None
    if state_dir:
        state = spark.read.parquet(_p(state_dir, "template_state"))
        previous = spark.read.parquet(_p(state_dir, "container_state"))
    alerts, fold, stats = alerts_of(lines, state, previous, last_run)
    apath = _p(out_dir, "alerts")
    append_new(alerts.withColumn("_k", F.concat_ws("|", "type", F.coalesce("template_id", F.lit("")),
                                                   F.array_join("containers", ","))),
               apath, ["host", "run_start", "_k"])
    write_once(TP.template_state(fold, stats, state), _p(out_dir, "template_state"))
    runs = TP.with_runs(lines).select("host", "container", "run_start")
    # a container that is missing from the last run has been reported by this call
    if last_run is None:
        last_run = runs.agg(F.max("run_start")).first()[0]
    write_once(runs.where(F.col("run_start") == F.lit(last_run)).distinct(), _p(out_dir, "container_state"))
    return spark.read.parquet(apath).drop("_k")


def run_log_alert_job(lines: DataFrame, status: DataFrame, out_dir: str, state_dir: str | None = None,
                      last_run=None) -> DataFrame:
    """Log alerts over the given lines, with their state, ``chat_digests`` and ``remediation_plan`` under ``out_dir``."""
    alerts = write_log_alerts(lines, out_dir, state_dir, last_run)
    write_once(A.chat_digests(alerts), _p(out_dir, "chat_digests"))
    write_once(A.remediation_plan(alerts, status), _p(out_dir, "remediation_plan"))
    return alerts.select(*TP.LOG_ALERT_COLUMNS)


def run_response_alert_job(payloads: DataFrame, out_dir: str, state_dir: str | None = None) -> DataFrame:
    """Log alerts straight from raw log query responses, where each successful response is one run of its host.

    A failed or unreadable response says nothing about the host's containers: it goes to ``quarantine`` and is no run, so
    no container counts as silent for it. A successful response without lines is a run in which all are silent. Writes
    ``lines``, ``alerts``, ``template_state``, ``container_state`` and ``run_state`` (each host's last run). A later call
    with ``state_dir`` goes on from there; responses that are not newer than their host's last run are done already.
    """
    spark = payloads.sparkSession
    lines, quarantine = P.flatten_log_responses(payloads)
    quarantine = write_once(quarantine, _p(out_dir, "quarantine"))
    failed = quarantine.where("reason <> 'bad_time'").select("payload_id")
    runs = (payloads.select("host", F.col("received_at").alias("run_start"), F.col("payload_id").alias("run_id")).distinct()
            .join(failed, F.col("run_id") == F.col("payload_id"), "left_anti"))
    state = previous = last = None
    if state_dir:
        state, previous, last = (spark.read.parquet(_p(state_dir, name)) for name in ("template_state", "container_state", "run_state"))
        done = last.select("host", F.struct("run_start", "run_id").alias("done"))
        runs = runs.join(done, "host", "left").where(F.col("done").isNull() | (F.struct("run_start", "run_id") > F.col("done"))).drop("done")
    runs = write_once(runs, _p(out_dir, "runs"))
    place = F.shiftleft(F.col("stream_pos").cast("long"), 32) + F.col("entry_pos")
    lines = write_once(lines.select(F.col("payload_id").alias("run_id"), place.alias("seq"), "ts", "ts_ns", "container", "message").join(runs, "run_id"),
                       _p(out_dir, "lines"))
    stats = TP.template_stats(lines, ["host", "run_start", "run_id"])
    fold = TP.template_fold(stats, state)
    present = lines.select("run_id", "container").distinct()
    alerts = TP.log_alerts(TP.silent_in_next_run(present, runs, previous), TP.new_template_alerts(fold, stats), TP.spike_alerts(fold, stats))
    alerts = write_once(alerts, _p(out_dir, "alerts"))
    write_once(TP.template_state(fold, stats, state), _p(out_dir, "template_state"))
    newest = runs.groupBy("host").agg(F.max(F.struct("run_start", "run_id")).alias("last")).select("host", "last.*")
    heard = newest.join(present, "run_id").select("host", "container")
    if last is not None:  # hosts without a new run keep what they had
        newest = newest.unionByName(last.join(newest, "host", "left_anti"))
        heard = heard.unionByName(previous.join(runs, "host", "left_anti"))
    write_once(heard, _p(out_dir, "container_state"))
    write_once(newest, _p(out_dir, "run_state"))
    return alerts.select(F.col("run_id").alias("payload_id"), "host", F.col("run_start").alias("received_at"), *TP.LOG_ALERT_COLUMNS[2:])


def run_explained_log_alert_job(lines: DataFrame, ask: Ask, out_dir: str, state_dir: str | None = None, last_run=None) -> DataFrame:
    """Log alerts with one plain chat message per host and run, which a model explains if it answers.

    The model is not asked about a run in which the host has no lines. Its answers are stored before they are used.
    """
    alerts = write_log_alerts(lines, out_dir, state_dir, last_run)
    key = ["host", "run_start"]
    heard = TP.with_runs(lines).select(*key).distinct()
    replies = write_once(ask(A.digest_prompts(alerts).join(heard, key, "left_semi")).select(*key, "reply"), _p(out_dir, "model_replies"))
    kinds = {"silent_containers": "silent_container", "new_templates": "new_template", "spikes": "spike"}
    runs = alerts.groupBy(*key).agg(*[F.count_if(F.col("type") == kind).alias(name) for name, kind in kinds.items()],
                                    F.array_sort(F.collect_list(F.concat(F.lower("severity"), F.lit(": "), "message"))).alias("said"))
    answer = F.nullif(strip_ws("reply"), F.lit(""))
    message = F.concat_ws("\n", F.concat("host", F.lit(", five minutes from "), utc_text("run_start"), F.lit(" UTC")), F.array_join("said", "\n"),
                          F.concat(F.lit("Likely cause: "), F.col("explanation")))
    digests = runs.join(replies, key, "left").withColumn("explanation", answer).withColumn("message", message)
    return write_once(digests.select(*key, *kinds, "explanation", "message"), _p(out_dir, "explained_digests"))


# ------------------------------------------------------------------ metric and webhook alerts

#: What tells two alerts apart. Ids are short, so among very many alerts two may share one.
ALERT_KEY = ["id", "service", "metric_id", "series_key", "ts", "detected_by"]

#: Answers prompts: takes alerts with a ``prompt`` and returns them with a ``reply``, null where there is no answer.
Ask = Callable[[DataFrame], DataFrame]


def enrich(alerts: DataFrame, logs: DataFrame, rules: DataFrame, owners: DataFrame, global_to: str = GLOBAL_TO,
           ask: Ask | None = None, replies_path: str | None = None) -> DataFrame:
    """Attach relevant context lines, the analysis (``source``, ``rca``) and recipients to alerts.

    With ``ask``, a model is asked about every alert; its answers are stored in ``replies_path`` (a new shared folder by
    default) before they are used, and a later run with that folder asks nothing again. An alert without a readable
    answer, and every alert without ``ask``, gets the rule-based analysis. ``ask`` for a plain function of a prompt is
    ``lambda prompts: explain_with_model(prompts, function)``.
    """
    from vigil.session import run_dir

    alerts = alerts.withColumn("short_id", F.col("id")).withColumn("id", F.sha2(F.to_json(F.struct(*ALERT_KEY)), 256))
    ctx = materialize(A.context_logs(alerts, logs), "context")
    rel = A.relevant_logs(alerts, ctx)
    rca = A.rule_based_rca(alerts, rules).select("id", F.struct(*[F.col(c) for c in A.RCA_FIELDS]).alias("rules"))
    rec = A.route_owners(alerts.select("service"), owners, global_to)
    out = alerts.join(rel.select("id", "logs"), "id", "left").join(rca, "id", "left").join(rec, "service", "left")
    if ask is None:
        out = out.withColumn("source", F.lit("rules")).withColumnRenamed("rules", "rca")
    else:
        prompts = alerts.join(A.rca_prompts(alerts, ctx).select("id", "prompt"), "id")
        replies = write_once(ask(prompts).select("id", "reply"), replies_path or run_dir(alerts.sparkSession, "model-replies"))
        out = A.with_analysis(out.join(replies, "id", "left")).drop("reply", "rules")
    return out.withColumn("id", F.col("short_id")).drop("short_id")


def metric_alerts(samples: DataFrame, catalog: DataFrame, minutes: int = 15, with_forest: bool = True) -> DataFrame:
    """Detector alerts after the cooldown, applied to every detected row."""
    values = C.evaluate_checks(samples, catalog)
    detected = D.detect(D.with_history(values), with_forest=with_forest)
    return D.cooldown(detected, minutes).select(*D.ANOMALY_COLUMNS)


ENRICHED = ["id", "service", "metric_id", "series_key", "value", "threshold", "severity", "ts", "detected_by",
            "logs", "root_cause", "confidence", "recipients"]


def _write_outputs(enriched: DataFrame, out_dir: str, prefix: str) -> DataFrame:
    spark = enriched.sparkSession
    apath = _p(out_dir, f"{prefix}_anomalies")
    append_new(enriched, apath, ALERT_KEY)
    stored = spark.read.parquet(apath)
    append_new(A.email_outbox(stored), _p(out_dir, f"{prefix}_outbox"), ["id", "text_body"])
    return stored


def run_metric_check_job(samples: DataFrame, catalog: DataFrame, logs: DataFrame, rules: DataFrame,
                         owners: DataFrame, out_dir: str, global_to: str = GLOBAL_TO, ask: Ask | None = None) -> DataFrame:
    """Evaluate checks, detect, suppress repeats, enrich (with a model if given), and write anomalies, outbox and recent alerts."""
    alerts = metric_alerts(samples, catalog)
    apath = _p(out_dir, "emitted")
    append_new(alerts, apath, ALERT_KEY)
    alerts = samples.sparkSession.read.parquet(apath)
    enriched = enrich(alerts, logs, rules, owners, global_to, ask, _p(out_dir, "metric_replies"))
    stored = _write_outputs(enriched, out_dir, "metric")
    recent = (stored.orderBy(F.col("ts").desc(), F.col("id")).limit(50)
              .select("id", "service", "metric_id", "value", "severity", "ts", F.col("rca.root_cause").alias("root_cause"),
                      F.col("rca.confidence").alias("confidence"), F.col("rca.estimated_fix_time").alias("fix_time")))
    write_once(recent, _p(out_dir, "recent_anomalies"))
    return stored.select(*[c for c in ENRICHED if c not in ("root_cause", "confidence")],
                         F.col("rca.root_cause").alias("root_cause"), F.col("rca.confidence").alias("confidence")
                         ).select(*ENRICHED)


def run_webhook_alert_job(posts: DataFrame, logs: DataFrame, rules: DataFrame, owners: DataFrame,
                          out_dir: str, global_to: str = GLOBAL_TO, ask: Ask | None = None) -> DataFrame:
    """Firing webhook alerts enriched with context, cause (from a model if given) and recipients; no cooldown."""
    spark = posts.sparkSession
    g, qg = P.normalize_webhooks(posts, "grafana")
    a, qa = P.normalize_webhooks(posts, "alertmanager")
    write_once(qg.unionByName(qa), _p(out_dir, "webhook_quarantine"))
    alerts = materialize(P.webhook_alerts(posts).withColumn("series_key", F.lit(None).cast("string")), "webhooks")
    enriched = enrich(alerts, logs, rules, owners, global_to, ask, _p(out_dir, "webhook_replies"))
    stored = _write_outputs(enriched, out_dir, "webhook")
    return stored.select("id", "service", "metric_id", "severity", "ts", "detected_by", "logs",
                         F.col("rca.root_cause").alias("root_cause"), F.col("rca.confidence").alias("confidence"),
                         "recipients")


def run_model_analysis_job(alerts: DataFrame, logs: DataFrame, rules: DataFrame, owners: DataFrame, ask: Ask, out_dir: str,
                           global_to: str = GLOBAL_TO) -> DataFrame:
    """Have a model analyse alerts of any kind, and write the anomalies and an e-mail with the whole analysis for each."""
    stored = _write_outputs(enrich(alerts, logs, rules, owners, global_to, ask, _p(out_dir, "model_replies")), out_dir, "analysed")
    return stored.select("id", "service", "metric_id", "severity", "ts", "source", "rca.*", "recipients", A.email_text().alias("body"))


def run_metric_rollup_job(landed: DataFrame, out_dir: str) -> DataFrame:
    """Merge samples ``name, series_key, labels, ts, value`` into an hourly table for long retention, and return it.

    ``samples`` keeps each sample once. ``hours`` gets a new version of every hour that the call has samples for, unless it is
    as before; readers take the newest. Samples may come late, repeatedly and in any order over several calls, and a stopped
    call is repeated whole.
    """
    spark, key = landed.sparkSession, ["name", "series_key", "hour"]
    samples, hours = _p(out_dir, "samples"), _p(out_dir, "hours")
    landed = materialize(landed.withColumns({"hour": floor_ts("ts", 3600), "day": utc_day("ts")}), "samples-to-merge")
    days = [r["day"] for r in landed.select("day").distinct().collect()]
    fresh, touched = landed.dropDuplicates(["name", "series_key", "ts"]), landed.select(*key).distinct()
    if _exists(landed, samples):
        fresh = fresh.join(spark.read.parquet(samples).where(F.col("day").isin(days)), ["name", "series_key", "ts"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(samples)
    stored = spark.read.schema(landed.schema).parquet(samples).where(F.col("day").isin(days)).join(touched, key, "left_semi")
    parts, version = MR.hourly_parts(stored), 0
    if _exists(landed, hours):
        known = spark.read.parquet(hours)
        version = (known.agg(F.max("version")).first()[0] or 0) + 1
        # samples never change, so an hour is as before if it has as many
        parts = parts.join(_newest(known, key), [*key, "samples"], "left_anti")
    parts.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(hours)
    return MR.rollup(_newest(spark.read.parquet(hours), key))


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The newest ``version`` of each row."""
    rest = [c for c in rows.columns if c not in (*key, "version")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "version").alias("r")).select(*key, "r.*")


#: A check made by a user: metric_id, series selector, threshold, severity, service and description.
CUSTOM_CHECKS = [
    ("reports_queue", 'app_queue_depth{queue="reports"}', 500.0, "warning", "api", "Reports queue depth"),
    ("shop_sessions", 'pg_stat_database_numbackends{datname=~"orders|pay.*",job!="test"}', 80.0, "warning", "database", "Shop database sessions"),
]


def run_custom_check_job(samples: DataFrame, owners: DataFrame, out_dir: str, checks: list[tuple] = CUSTOM_CHECKS,
                         global_to: str = GLOBAL_TO) -> DataFrame:
    """Alerts of user-defined checks after the cooldown, with recipients, written to ``custom_anomalies``.

    A malformed selector raises an error before anything is written.
    """
    spark = samples.sparkSession
    selectors = [(c[0], c[1]) for c in checks]
    names = [selector(text)[0] for _, text in selectors]
    for _, text in selectors:  # a regular expression that cannot be compiled fails here
        spark.range(1).select(matches(F.create_map(F.lit(""), F.lit("")), selector(text)[1])).collect()
    catalog = spark.createDataFrame(checks, "metric_id string, selector string, threshold double, severity string, service string, metric_desc string")
    values = C.selected_values(TS.series(samples.filter(F.col("name").isin(names))), TS.tick_bounds(samples), selectors)
    values = values.withColumn("value", TS.finite_or_null(F.col("value"))).withColumnRenamed("tick", "ts").join(F.broadcast(catalog.drop("selector")), "metric_id")
    alerts = D.cooldown(D.detect(D.with_history(values), with_forest=False))
    out = alerts.join(A.route_owners(alerts.select("service"), owners, global_to), "service", "left").select(*CUSTOM_COLUMNS)
    path = _p(out_dir, "custom_anomalies")
    append_new(out, path, ALERT_KEY)
    return spark.read.schema(out.schema).parquet(path)


CUSTOM_COLUMNS = ["id", "service", "metric_id", "series_key", "metric_desc", "value", "threshold", "severity", "ts", "detected_by", "recipients"]
