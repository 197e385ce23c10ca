"""vigil: log and metric monitoring analytics as Spark DataFrame jobs.

The package turns landed container logs, scraped metric samples, raw query
responses and alert webhooks into scored log tables, reports, metric check
values, anomaly alerts, template alerts and notification tables.

Layout:

* ``vigil.functions`` - column expressions (text cleaning, pattern flags,
  severity, token masks, time buckets, label maps, short ids).
* ``vigil.sources`` - readers for the landed tables and raw payloads, and
  sinks (CSV export, idempotent keyed appends).
* ``vigil.operators`` - DataFrame -> DataFrame operators: log features and
  reports, time-series evaluation, detectors, isolation forests, template
  mining and alert enrichment.
* ``vigil.plans`` - end-to-end jobs and one function per named query, each
  taking ``(spark, base_dir)``.
* ``vigil.streaming`` - Structured Streaming versions of the continuous jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
