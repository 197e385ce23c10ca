"""Alert enrichment: context logs, keyword filtering, rule-based and model
root-cause analysis, owner routing, recent-alert lists, prompts and outbox rows.

Context selection resolves label tiers on distinct label sets, never on
lines: equality tiers are equi-joins on label values, and "contains" tiers
are equi-joins against those substrings of the distinct label values that are
as long as some alert's service. The lines of each service and tier are numbered
in time order, so an alert's newest lines are a short range of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ids import short_md5
from vigil.functions.labels import label, label_map
from vigil.functions.text import strip_ws
from vigil.functions.time import floor_ts, utc_text
from vigil.session import materialize
from vigil.sources.sinks import bounded_broadcast

CONTEXT_S = 900
CONTEXT_LIMIT = 60
FALLBACK_LIMIT = 30
JOB_TIER = 6

# Failure keywords that make a context line relevant (lower-case substrings).
CONTEXT_KEYWORDS = ["error", "fatal", "panic", "exception", "oomkilled", "timeout", "deadlock",
                    "connection refused", "out of memory", "segfault", "kill", "failed", "critical"]

# Fixed texts of the rule-based root-cause analysis.
GENERIC_FIRST_FIX = "Investigate service logs and recent changes"
RCA_STEPS = ["Check recent deployments", "Review service logs", "Escalate if not resolved in 15min"]
RCA_WHY_NOW = "Unknown — check recent deployments or traffic patterns"
RCA_PREVENTION = "Set up auto-scaling and resource limits"
RCA_RELATED = "Check related services for cascading issues"


def _substrings(value: Column, lengths: list[int]) -> Column:
    """Distinct substrings of a label value that have one of ``lengths``; none for a missing label."""
    n = F.coalesce(F.length(value), F.lit(-1))

    def of(size: int) -> Column:
        starts = F.when(n > size, F.sequence(F.lit(1), n - size + 1)).when(n == size, F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(value, i, F.lit(size)))

    return F.array_distinct(F.concat(F.array().cast("array<string>"), *map(of, lengths)))


def label_tiers(label_sets: DataFrame, services: DataFrame) -> DataFrame:
    """Best selector tier per ``(service, label_set)``: 1 service =, 2 job =,
    3 job contains, 4 container contains, 5 app =."""
    ls = label_sets.select("label_set", "lmap")
    svc = materialize(services.select("service").distinct(), "alert-services")
    lengths = sorted(r[0] for r in svc.where("service is not null").select(F.length("service")).distinct().collect())
    eq = []
    for tier, key in ((1, "service"), (2, "job"), (5, "app")):
        eq.append(ls.select("label_set", F.col("lmap")[key].alias("service")).filter(F.col("service").isNotNull())
                  .join(svc, "service").withColumn("tier", F.lit(tier)))
    for tier, key in ((3, "job"), (4, "container")):
        subs = ls.select("label_set", F.explode(_substrings(F.col("lmap")[key], lengths)).alias("service"))
        eq.append(subs.join(svc, "service").withColumn("tier", F.lit(tier)))
    allp = eq[0]
    for e in eq[1:]:
        allp = allp.unionByName(e)
    return allp.groupBy("service", "label_set").agg(F.min("tier").alias("tier"))


def context_logs(alerts: DataFrame, logs: DataFrame, window_s: int = CONTEXT_S, limit: int = CONTEXT_LIMIT,
                 fallback_limit: int = FALLBACK_LIMIT) -> DataFrame:
    """``id, pos, seq, tier, ts, line``: the newest context lines of each alert.

    All alerts of a service choose from the same lines. These are numbered once in time order, first within each minute
    and then across minutes, and the numbers at both ends of an alert's window tell which lines it gets. Alerts thus meet
    only lines that they keep, however many lines and alerts a service has. The lines with a job label, for alerts whose
    tiers have no line, are numbered likewise. Lines in minutes that no alert needs are left out before.
    """
    a = alerts.select("id", "service", F.col("ts").alias("ats")).where("ats is not null").distinct()
    begin = F.col("ats") - F.make_interval(secs=F.lit(window_s))
    needed = a.select(F.explode(F.sequence(floor_ts(begin, 60), floor_ts("ats", 60), F.expr("INTERVAL 1 MINUTE"))).alias("minute")).distinct()
    lines = materialize(logs.select("seq", "ts", "ts_ns", "message", F.col("labels").alias("label_set"), floor_ts("ts", 60).alias("minute"))
                        .join(bounded_broadcast(needed), "minute", "left_semi").withColumn("line_id", F.monotonically_increasing_id()),
                        "lines-near-alerts")
    label_sets = lines.select("label_set").distinct().withColumn("lmap", label_map("label_set"))
    with_job = label_sets.where(F.col("lmap")["job"].isNotNull()).select(F.lit("").alias("service"), "label_set", F.lit(JOB_TIER).alias("tier"))
    tiers = materialize(label_tiers(label_sets, a).unionByName(with_job), "label-tiers")

    feed = ["service", "tier"]
    asked = (a.join(tiers.where(F.col("tier") < JOB_TIER).select(*feed).distinct(), "service")
             .unionByName(a.withColumns({"service": F.lit(""), "tier": F.lit(JOB_TIER)})))
    # at equal times a window's start comes before the lines and its end after them
    ends = asked.select(*feed, "id", F.explode(F.array(F.struct(begin.alias("ts"), F.lit(0).alias("kind")),
                                                       F.struct(F.col("ats").alias("ts"), F.lit(2).alias("kind")))).alias("e")).select(*feed, "id", "e.*")
    places = (lines.drop("message", "minute").join(bounded_broadcast(tiers), "label_set").drop("label_set").withColumn("kind", F.lit(1))
              .unionByName(ends, allowMissingColumns=True).withColumn("minute", floor_ts("ts", 60)))
    is_line = (F.col("kind") == 1).cast("long")
    in_minute = Window.partitionBy(*feed, "minute").orderBy("ts", "kind", "ts_ns", "seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*feed).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (places.groupBy(*feed, "minute").agg(F.sum(is_line).alias("n"))
              .select(*feed, "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    numbered = materialize(places.withColumn("nr", F.sum(is_line).over(in_minute)).join(before, [*feed, "minute"])
                           .select(*feed, "kind", "id", "line_id", (F.col("before") + F.col("nr")).alias("nr")), "numbered-lines")

    found = (numbered.where("kind <> 1").groupBy("id", *feed)
             .agg(F.max(F.when(F.col("kind") == 0, F.col("nr"))).alias("first"), F.max(F.when(F.col("kind") == 2, F.col("nr"))).alias("last"))
             .where("last > first").groupBy("id").agg(F.min_by(F.struct(*feed, "first", "last"), "tier").alias("best")).select("id", "best.*"))
    keep = F.when(F.col("tier") == JOB_TIER, fallback_limit).otherwise(limit)
    chosen = found.select("id", *feed, "last", F.explode(F.sequence(F.greatest("first", F.col("last") - keep) + 1, "last")).alias("nr"))
    return (chosen.join(numbered.where("kind = 1").select(*feed, "nr", "line_id"), [*feed, "nr"])
            .select("id", (F.col("last") - F.col("nr") + 1).cast("int").alias("pos"), "tier", "line_id")
            .join(lines, "line_id").select("id", "pos", "seq", "tier", "ts", F.col("message").alias("line")))


def relevant_logs(alerts: DataFrame, context: DataFrame, keep: int = 30, fallback: int = 10,
                  keywords: list[str] | None = None) -> DataFrame:
    """``id, logs, matched``: keyword lines among the context, or its first lines."""
    keywords = keywords or CONTEXT_KEYWORDS
    per = (context.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("c"))
           .select("id", F.transform("c", lambda x: x["line"]).alias("lines")))

    def hit(x: Column) -> Column:
        low = F.lower(x)
        cond = F.lit(False)
        for kw in keywords:
            cond = cond | low.contains(kw)
        return cond

    rel = F.filter("lines", hit)
    out = alerts.select("id").distinct().join(per, "id", "left")
    matched = F.coalesce(F.size(rel) > 0, F.lit(False))
    logs = (F.when(F.col("lines").isNull(), F.array().cast("array<string>"))
            .when(F.size(rel) > 0, F.slice(rel, 1, keep))
            .otherwise(F.slice("lines", 1, fallback)))
    return out.select("id", logs.alias("logs"), matched.alias("matched"))


RCA_FIELDS = ["root_cause", "affected_component", "layer", "blast_radius", "confidence", "why_now",
              "remediation", "prevention", "estimated_fix_time", "related_metrics", "runbook_hint"]


def rule_rca_struct(metric_id: Column, service: Column, threshold: Column, root_cause: Column,
                    first_fix: Column) -> Column:
    """The fallback analysis as a struct of the eleven RCA fields."""
    generic = F.concat(metric_id, F.lit(" exceeded threshold of "), threshold.cast("double").cast("string"))
    return F.struct(
        F.coalesce(root_cause, generic).alias("root_cause"),
        service.alias("affected_component"),
        F.lit("unknown").alias("layer"),
        F.concat(service, F.lit(" service degraded")).alias("blast_radius"),
        F.lit("low").alias("confidence"),
        F.lit(RCA_WHY_NOW).alias("why_now"),
        F.array(F.coalesce(first_fix, F.lit(GENERIC_FIRST_FIX)), *[F.lit(s) for s in RCA_STEPS]).alias("remediation"),
        F.lit(RCA_PREVENTION).alias("prevention"),
        F.lit("unknown").alias("estimated_fix_time"),
        F.lit(RCA_RELATED).alias("related_metrics"),
        F.concat(F.lit("Check "), service, F.lit(" runbook in your wiki")).alias("runbook_hint"),
    )


def rule_based_rca(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """``id`` plus the eleven fallback RCA fields, from fixed rules keyed by check."""
    r = bounded_broadcast(rules.select("metric_id", "root_cause", "first_fix"))
    j = alerts.select("id", "metric_id", "service", "threshold").join(r, "metric_id", "left")
    s = rule_rca_struct(F.col("metric_id"), F.col("service"), F.col("threshold"), F.col("root_cause"),
                        F.col("first_fix")).alias("rca")
    return j.select("id", s).select("id", "rca.*")


def with_analysis(rows: DataFrame) -> DataFrame:
    """Add ``source`` and ``rca``: the fields of the JSON object in ``reply``, or the struct ``rules`` where there is none.

    A field that the object lacks is null.
    """
    obj = F.regexp_extract(strip_ws(F.col("reply")), r"(?s)\{.*\}", 0)
    v = F.col("_v")
    rows = rows.withColumn("_v", F.try_parse_json(F.when(F.col("reply").isNotNull() & (obj != ""), obj)))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    steps = F.when(F.schema_of_variant(F.try_variant_get(v, "$.remediation", "variant")).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                   F.try_variant_get(v, "$.remediation", "array<string>"))
    read = {c: steps if c == "remediation" else F.try_variant_get(v, f"$.{c}", "string") for c in RCA_FIELDS}
    rca = F.struct(*[F.when(is_obj, read[c]).otherwise(F.col("rules")[c]).alias(c) for c in RCA_FIELDS])
    return rows.withColumns({"source": F.when(is_obj, F.lit("model")).otherwise(F.lit("rules")), "rca": rca}).drop("_v")


def parse_rca(replies: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Model replies read into RCA fields, or the rule-based analysis when unreadable."""
    cat = bounded_broadcast(catalog.select("metric_id", "threshold"))
    r = bounded_broadcast(rules.select("metric_id", F.col("root_cause").alias("rule_cause"), "first_fix"))
    j = replies.select("reply_id", "metric_id", "service", "reply").join(cat, "metric_id", "left").join(r, "metric_id", "left")
    fallback = rule_rca_struct(F.col("metric_id"), F.col("service"), F.coalesce(F.col("threshold"), F.lit(0.0)),
                               F.col("rule_cause"), F.col("first_fix"))
    fields = ["root_cause", "affected_component", "layer", "confidence", "remediation", "estimated_fix_time"]
    return with_analysis(j.withColumn("rules", fallback)).select("reply_id", "source", *[F.col("rca")[c].alias(c) for c in fields])


def split_global(global_to: str) -> list[str]:
    """The global recipient list: comma-split, stripped, empties dropped."""
    return [p.strip() for p in global_to.split(",") if p.strip()]


def route_owners(services: DataFrame, owners: DataFrame, global_to: str) -> DataFrame:
    """Recipients per service: its owners or the default owners, plus the global list."""
    own = bounded_broadcast(owners.select("service", "emails"))
    default = own.filter(F.col("service") == "default").select(F.col("emails").alias("default_emails"))
    s = services.select("service").distinct()
    j = s.join(own, "service", "left")
    glob = F.array(*[F.lit(x) for x in split_global(global_to)]) if split_global(global_to) else F.array().cast(
        "array<string>")
    # the owners table has at most one 'default' row (service is unique)
    dflt = default.select(F.lit("default").alias("_dkey"), "default_emails")
    j = j.withColumn("_dkey", F.lit("default")).join(dflt, "_dkey", "left").drop("_dkey")
    owners_col = F.coalesce(F.col("emails"), F.col("default_emails"), F.array().cast("array<string>"))
    return j.select("service", F.array_sort(F.array_distinct(F.concat(owners_col, glob))).alias("recipients"))


def webhook_alert_id(route: Column, payload_id: Column, alert_pos: Column) -> Column:
    """Stable webhook alert id: short MD5 of ``route|payload_id|alert_pos``."""
    return short_md5(F.concat_ws("|", route, payload_id.cast("string"), alert_pos.cast("string")))


def rca_prompts(alerts: DataFrame, context: DataFrame) -> DataFrame:
    """One analysis prompt per alert: fields to four decimals, last 30 context lines, answer schema."""
    per = (context.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("c"))
           .select("id", F.transform("c", lambda x: x["line"]).alias("lines")))
    j = alerts.join(per, "id", "left")
    n = F.coalesce(F.size("lines"), F.lit(0))
    last30 = F.slice(F.col("lines"), F.greatest(n - 29, F.lit(1)), 30)
    ctx = F.when(n > 0, F.array_join(last30, "\n")).otherwise(F.lit("(no log lines found for this service)"))
    schema_text = ('{"root_cause": str, "affected_component": str, "layer": str, "blast_radius": str, '
                   '"confidence": "high|medium|low", "why_now": str, "remediation": [str], "prevention": str, '
                   '"estimated_fix_time": str, "related_metrics": str, "runbook_hint": str}')
    prompt = F.format_string(
        "Service: %s\nMetric: %s (%s)\nValue: %.4f\nThreshold: %.4f\nSeverity: %s\nTime: %s\n"
        "Detected by: %s\n\nRecent logs:\n%s\n\nAnswer with one JSON object: %s",
        F.col("service"), F.col("metric_id"), F.coalesce(F.col("metric_desc"), F.lit("")),
        F.coalesce(F.col("value"), F.lit(0.0)), F.coalesce(F.col("threshold"), F.lit(0.0)), F.col("severity"),
        utc_text("ts"), F.col("detected_by"), ctx, F.lit(schema_text))
    return j.select("id", "service", "metric_id", prompt.alias("prompt"))


def explain_with_model(prompts: DataFrame, fn=None, prompt_col: str = "prompt") -> DataFrame:
    """Add ``reply``: ``fn(prompt)`` per row on the executors; no function or a failure gives null."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([*prompts.schema.fields, StructField("reply", StringType())])

    def call(batches):
        for pdf in batches:
            out = []
            for p in pdf[prompt_col]:
                if fn is None or p is None:
                    out.append(None)
                    continue
                try:
                    r = fn(p)
                    out.append(None if r is None else str(r))
                except Exception:
                    out.append(None)
            pdf = pdf.copy()
            pdf["reply"] = out
            yield pdf

    return prompts.mapInPandas(call, schema)


def _html_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


SEVERITY_ICON = {"critical": "🔴", "warning": "🟡", "info": "🔵"}
SEVERITY_COLOR = {"critical": "#dc3545", "warning": "#ffc107", "info": "#17a2b8"}


# The analysis as a reader of an e-mail meets it; the remediation steps follow it.
ANALYSIS_TITLES = {"root_cause": "Root cause", "confidence": "Confidence", "affected_component": "Affected component", "layer": "Layer",
                   "blast_radius": "Impact", "why_now": "Why now", "prevention": "Prevention", "estimated_fix_time": "Time to fix",
                   "related_metrics": "Related metrics", "runbook_hint": "Runbook"}


def _last_lines() -> Column:
    lines = F.coalesce(F.col("logs"), F.array().cast("array<string>"))
    return F.slice(lines, F.greatest(F.size(lines) - 9, F.lit(1)), 10)


def email_text() -> Column:
    """The plain text of an alert's e-mail: what was measured, the whole analysis, the steps and the last log lines."""
    steps = F.transform(F.col("rca.remediation"), lambda s, i: F.concat((i + 1).cast("string"), F.lit(". "), s))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Alert "), "id", F.lit(": "), "metric_id", F.lit(" on "), "service"), F.col("metric_desc"),
        F.format_string("Value: %.4f (threshold %.4f)", F.coalesce("value", F.lit(0.0)), F.coalesce("threshold", F.lit(0.0))),
        F.concat(F.lit("Time: "), utc_text("ts"), F.lit(" UTC, detected by "), "detected_by"),
        *[F.concat(F.lit(f"{title}: "), F.col("rca")[c]) for c, title in ANALYSIS_TITLES.items()],
        F.lit("Remediation:"), F.array_join(steps, "\n"), F.lit("Recent logs:"), F.array_join(_last_lines(), "\n"))


def email_outbox(alerts: DataFrame) -> DataFrame:
    """One outbox row per alert with recipients: subject, text and HTML body.

    Input columns: id, service, metric_id, metric_desc, value, threshold,
    severity, ts, detected_by, logs, rca (struct), recipients.
    """
    sev = F.lower(F.col("severity"))
    icon = F.coalesce(*[F.when(sev == k, F.lit(v)) for k, v in SEVERITY_ICON.items()], F.lit("⚪"))
    color = F.coalesce(*[F.when(sev == k, F.lit(v)) for k, v in SEVERITY_COLOR.items()], F.lit("#6c757d"))
    steps = F.coalesce(F.col("rca.remediation"), F.array().cast("array<string>"))
    subject = F.format_string("%s [%s] %s on %s", icon, F.upper(F.col("severity")), F.col("metric_id"),
                              F.col("service"))
    log_items = F.array_join(F.transform(_last_lines(), lambda x: F.concat(
        F.lit("<li><code>"), _html_escape(F.substring(x, 1, 200)), F.lit("</code></li>"))), "")
    step_items = F.array_join(F.transform(steps, lambda s: F.concat(F.lit("<li>"), _html_escape(s), F.lit("</li>"))), "")
    html = F.concat(
        F.lit('<html><body><div style="border-left:6px solid '), color, F.lit('">'),
        F.lit("<h2>"), icon, F.lit(" "), _html_escape(F.col("metric_id")), F.lit(" on "),
        _html_escape(F.col("service")), F.lit("</h2>"),
        F.lit("<dl>"), F.concat_ws("", *[F.concat(F.lit(f"<dt>{title}</dt><dd>"), _html_escape(F.col("rca")[c]), F.lit("</dd>"))
                                         for c, title in ANALYSIS_TITLES.items()]), F.lit("</dl>"),
        F.lit("<ol>"), step_items, F.lit("</ol><ul>"), log_items, F.lit("</ul></div></body></html>"))
    return (alerts.filter(F.size(F.coalesce(F.col("recipients"), F.array().cast("array<string>"))) > 0)
            .select("id", "recipients", subject.alias("subject"), email_text().alias("text_body"), html.alias("html_body")))


def remediation_plan(alerts: DataFrame, status: DataFrame) -> DataFrame:
    """Proposed actions per log alert and container (an audit table; nothing runs)."""
    st = status.select("host", "container", "status").dropDuplicates(["host", "container"])
    rows = alerts.select("host", "run_start", "type", "template_id", "severity", "sample", "message",
                         F.explode("containers").alias("container"))
    j = rows.join(st, ["host", "container"], "left")
    silent = F.col("type") == "silent_container"
    acts = F.array(
        F.when(silent & F.col("status").isin("exited", "dead"), F.lit("start")),
        F.when(silent & F.col("status").isNull(), F.lit("note_missing")),
        F.when(silent & (F.col("status") == "running"), F.lit("dump_logs_50")),
        F.when(F.col("severity") == "CRITICAL", F.lit("dump_logs_100")),
        F.when(F.col("type") == "spike", F.lit("collect_stats")),
    )
    detail = F.coalesce(F.substring("sample", 1, 200), F.col("message"))
    return (j.select("host", "run_start", "type", "template_id", "container", "severity",
                     F.explode(F.filter(acts, lambda a: a.isNotNull())).alias("action"), detail.alias("detail")))


def _alert_order() -> Column:
    """Alerts of a run in a fixed order: silences, new templates, spikes; then by template and containers."""
    return F.struct(
        F.when(F.col("type") == "silent_container", 0).when(F.col("type") == "new_template", 1).otherwise(2),
        F.coalesce(F.col("template_id"), F.lit("")), F.array_join("containers", ","))


def _per_run(alerts: DataFrame, entry: Column, order: Column) -> DataFrame:
    """``host, run_start, alerts, entries`` with one entry for each alert of a run."""
    return (alerts.select("host", "run_start", order.alias("o"), entry.alias("e")).groupBy("host", "run_start")
            .agg(F.count("*").alias("alerts"), F.array_sort(F.collect_list(F.struct("o", "e"))).alias("sorted"))
            .select("host", "run_start", "alerts", F.col("sorted.e").alias("entries")))


def digest_prompts(alerts: DataFrame) -> DataFrame:
    """One explanation prompt per host and run with alerts; the alerts are JSON objects, one a line."""
    runs = _per_run(alerts, F.to_json(F.struct("type", "severity", "containers", "message", "sample")), _alert_order())
    task = ("These alerts come from one machine and one five-minute window, so they may have a common cause. "
            "State that cause, which users notice it, and the first command to run. Say so if the lines do not show a cause.")
    return runs.select("host", "run_start", F.concat_ws(
        "\n", F.lit(task), F.lit(""), F.concat(F.lit("machine: "), "host"), F.concat(F.lit("window start (UTC): "), utc_text("run_start")),
        F.array_join("entries", "\n")).alias("prompt"))


def chat_digests(alerts: DataFrame, explanations: DataFrame | None = None) -> DataFrame:
    """One chat message per host and run with alerts: what happened where, the most severe first, then any explanation.

    Every alert is one sentence about its containers, with the line in question below it.
    """
    happened = (F.when(F.col("type") == "silent_container", F.lit("stopped logging"))
                .when(F.col("type") == "new_template", F.concat(F.lit("logged something new, "), F.col("count").cast("string"), F.lit(" times")))
                .otherwise(F.concat(F.lit("repeats a line "), F.col("count").cast("string"), F.lit(" times instead of about "),
                                    F.col("avg_count").cast("string"))))
    rank = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, ["CRITICAL", "ERROR", "WARNING"])), F.col("severity")), F.lit(0)), F.lit(9))
    entry = F.concat_ws("\n", F.concat(F.lit("• "), _html_escape(F.array_join("containers", ", ")), F.lit(" "), happened, F.lit(" ["), F.lower("severity"), F.lit("]")),
                        F.concat(F.lit("<pre>"), _html_escape(F.substring(F.coalesce("sample", "template"), 1, 200)), F.lit("</pre>")))
    runs = _per_run(alerts, entry, F.struct(rank, _alert_order()))
    if explanations is None:
        runs = runs.withColumn("reply", F.lit(None).cast("string"))
    else:
        runs = runs.join(explanations.select("host", "run_start", "reply"), ["host", "run_start"], "left")
    text = F.concat_ws("\n", F.concat(F.lit("<b>"), _html_escape(F.col("host")), F.lit("</b>, five minutes from "), utc_text("run_start"), F.lit(" UTC")),
                       F.array_join("entries", "\n"), F.concat(F.lit("\nLikely cause: "), _html_escape(F.col("reply"))))
    return runs.select("host", "run_start", "alerts", text.alias("message"))
