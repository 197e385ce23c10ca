"""Named log-alert queries (templates, silences, alerts, digests, remediation)
over a data folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import alerts as A
from vigil.operators import templates as TP
from vigil.sources import tables

LINE_COLUMNS = ["seq", "ts", "ts_ns", "host", "container", "message"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.log_lines(spark, base_dir, LINE_COLUMNS)


def mine_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template and template id of every line, mined per host and 300 s run."""
    return TP.mine_templates(_lines(spark, base_dir))


def template_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and template: count, containers in first-seen order, earliest message."""
    return TP.template_stats(_lines(spark, base_dir))


def _fold(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    stats = TP.template_stats(_lines(spark, base_dir))
    return TP.template_fold(stats), stats


def template_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving-average baseline per template after all runs."""
    fold, stats = _fold(spark, base_dir)
    return TP.template_state(fold, stats).select("host", "template_id", "template", "avg_count", "last_alert",
                                                  "runs_used")


def new_template_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New templates seen at least three times in their first run."""
    fold, stats = _fold(spark, base_dir)
    return TP.new_template_alerts(fold, stats)


def spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known templates over three times their baseline and ten lines."""
    fold, stats = _fold(spark, base_dir)
    return TP.spike_alerts(fold, stats)


def template_cooldown_skips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template runs skipped during an alert cooldown."""
    fold, _ = _fold(spark, base_dir)
    return TP.cooldown_skips(fold)


def silent_containers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containers that went silent after logging in the previous run."""
    return TP.silent_containers(_lines(spark, base_dir))


def alerts_of(lines: DataFrame, state: DataFrame | None = None, previous: DataFrame | None = None,
              last_run=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(log_alerts, fold, stats)`` for the given lines and optional carried state."""
    stats = TP.template_stats(lines)
    fold = TP.template_fold(stats, state)
    alerts = TP.log_alerts(TP.silent_containers(lines, last_run=last_run, previous=previous),
                           TP.new_template_alerts(fold, stats), TP.spike_alerts(fold, stats))
    return alerts, fold, stats


def log_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silent-container, new-template and spike alerts per host and run."""
    return alerts_of(_lines(spark, base_dir))[0]


def remediation_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed remediation actions per log alert and container (nothing runs)."""
    status = tables.lookup(spark, base_dir, "container_status")
    return A.remediation_plan(log_alerts(spark, base_dir), status)


def digest_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One explanation prompt per host and run with log alerts."""
    return A.digest_prompts(log_alerts(spark, base_dir))


def chat_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One chat message per host and run with log alerts."""
    return A.chat_digests(log_alerts(spark, base_dir))


def log_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log alerter over the whole table, writing alerts, state, digests and plans."""
    from vigil.plans.jobs import run_log_alert_job
    from vigil.session import run_dir

    return run_log_alert_job(_lines(spark, base_dir), tables.lookup(spark, base_dir, "container_status"),
                             run_dir(spark, "log-alerts"))


def response_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log alerter over raw log query responses, in which a failed query is no silence."""
    from vigil.plans.jobs import run_response_alert_job
    from vigil.session import run_dir

    return run_response_alert_job(tables.read_table(spark, base_dir, "log_responses"), run_dir(spark, "response-alerts"))
