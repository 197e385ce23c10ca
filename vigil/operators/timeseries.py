"""Metric time-series operators evaluated at regular ticks.

A series is ``(name, series_key)`` where ``series_key`` is the sorted label
pairs. Ticks are the multiples of ``step`` seconds between the earliest and
latest sample, both floored. No operator extrapolates to window edges.

Lookups "as of a tick" are done by giving each sample the ticks it can serve
(a short interval, a handful of ticks) and aggregating per ``(series, tick)``:
an explode plus a partially aggregated group-by, never a range join.
Counter increases use per-series prefix sums of reset-corrected deltas, so a
tick needs only its first and last sample in range: the row count stays
proportional to the samples, not to samples times range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.labels import label_map, series_key

STEP = 60
MICROS = 1_000_000


@dataclass(frozen=True)
class Ticks:
    """Tick calendar bounds in epoch microseconds (inclusive)."""

    first_us: int
    last_us: int
    step: int = STEP

    def clip(self, lo_us: Column, hi_us: Column) -> Column:
        """Ticks ``t`` with ``lo <= t < hi`` inside the calendar, as an array of timestamps."""
        step = self.step * MICROS
        start = F.greatest(lo_us + F.pmod(-lo_us, F.lit(step)), F.lit(self.first_us))
        stop = F.least(hi_us - 1, F.lit(self.last_us))
        stop = stop - F.pmod(stop, F.lit(step))
        seq = F.sequence(start, stop, F.lit(step))
        return F.when(start <= stop, F.transform(seq, lambda u: F.timestamp_micros(u))).otherwise(
            F.array().cast("array<timestamp>"))

    def all(self) -> Column:
        """Every tick of the calendar."""
        return F.transform(F.sequence(F.lit(self.first_us), F.lit(self.last_us), F.lit(self.step * MICROS)),
                           lambda u: F.timestamp_micros(u))


def series(samples: DataFrame) -> DataFrame:
    """Deduplicated samples with parsed labels and ``series_key``."""
    m = label_map("labels")
    return (samples.select("name", "labels", "ts", "value").distinct()
            .select("name", m.alias("labels"), series_key(m).alias("series_key"), "ts", "value"))


def tick_bounds(samples: DataFrame, step: int = STEP) -> Ticks:
    """Calendar from the earliest to the latest sample (two scalars reach the driver)."""
    row = samples.agg(F.min(F.unix_micros("ts")).alias("a"), F.max(F.unix_micros("ts")).alias("b")).first()
    s = step * MICROS
    if row is None or row["a"] is None:
        return Ticks(0, -1, step)
    return Ticks(row["a"] - row["a"] % s, row["b"] - row["b"] % s, step)


def instant_value(ser: DataFrame, ticks: Ticks, staleness_s: int = 300) -> DataFrame:
    """Each series' latest sample with ``t - staleness < ts <= t`` at every tick.

    The aggregation buffer is fixed-width (time and value), so it plans as a
    hash aggregation with map-side combining.
    """
    us = F.unix_micros("ts")
    covered = ser.select("name", "series_key", "ts", "value",
                         F.explode(ticks.clip(us, us + F.lit(staleness_s * MICROS))).alias("tick"))
    return (covered.groupBy("name", "series_key", "tick")
            .agg(F.max_by("value", "ts").alias("value"))
            .select("name", "series_key", "tick", "value"))


def is_counter(name: Column) -> Column:
    return name.endswith("_total") | name.endswith("_bucket")


def _counter_points(ser: DataFrame) -> DataFrame:
    """Finite counter samples with reset-corrected running sums per series."""
    finite = ser.filter(is_counter(F.col("name")) & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    w = Window.partitionBy("name", "series_key").orderBy("ts")
    prev = F.lag("value").over(w)
    delta = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    return (finite.select("name", "series_key", "labels", "ts", "value",
                          delta.alias("delta"),
                          F.lag(F.unix_micros("ts")).over(w).alias("prev_us"),
                          F.lead(F.unix_micros("ts")).over(w).alias("next_us"),
                          F.row_number().over(w).alias("idx"))
            .withColumn("cum", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def counter_points(ser: DataFrame) -> DataFrame:
    """Counter samples with their running sums, written once to the shared folder."""
    from vigil.session import materialize

    return materialize(_counter_points(ser), "counter-points")


def counter_windows(ser: DataFrame, ticks: Ticks, range_s: int, points: DataFrame | None = None) -> DataFrame:
    """Per series and tick: first and last sample in ``(t - range, t]`` and their running sums.

    The per-series points feed both sides of the pairing, so they are written
    once to the shared folder instead of being recomputed for each side.
    """
    pts = points if points is not None else counter_points(ser)
    r = F.lit(range_s * MICROS)
    us = F.unix_micros("ts")
    # sample i is the last one at or before t for t in [ts_i, next_ts) (and within range)
    last_hi = F.least(F.coalesce(F.col("next_us"), us + r), us + r)
    last = pts.select("name", "series_key", "labels", F.col("ts").alias("ts_last"), F.col("cum").alias("cum_last"),
                      F.col("idx").alias("idx_last"), F.explode(ticks.clip(us, last_hi)).alias("tick"))
    # sample i is the first one after t - range for t in [max(ts_i, prev_ts + range), ts_i + range)
    first_lo = F.greatest(us, F.coalesce(F.col("prev_us") + r, us))
    first = pts.select("name", "series_key", F.col("ts").alias("ts_first"), F.col("cum").alias("cum_first"),
                       F.col("idx").alias("idx_first"), F.explode(ticks.clip(first_lo, us + r)).alias("tick"))
    j = last.join(first, ["name", "series_key", "tick"])
    return j.filter(F.col("idx_last") > F.col("idx_first"))


def counter_increase(ser: DataFrame, ticks: Ticks, range_s: int = 3600,
                     points: DataFrame | None = None) -> DataFrame:
    """Reset-corrected increase over ``(t - range, t]``; two samples needed."""
    w = counter_windows(ser, ticks, range_s, points)
    return w.select("name", "series_key", "labels", "tick",
                    (F.col("cum_last") - F.col("cum_first")).alias("increase"))


def counter_rate(ser: DataFrame, ticks: Ticks, range_s: int = 300, points: DataFrame | None = None) -> DataFrame:
    """Increase divided by the seconds between the first and last sample in range."""
    w = counter_windows(ser, ticks, range_s, points)
    secs = (F.unix_micros("ts_last") - F.unix_micros("ts_first")) / F.lit(float(MICROS))
    return (w.filter(secs > 0)
            .select("name", "series_key", "labels", "tick",
                    ((F.col("cum_last") - F.col("cum_first")) / secs).alias("rate")))


def aggregate_series(values: DataFrame, fn: str = "sum", by: list[str] | None = None,
                     value_col: str = "value") -> DataFrame:
    """``sum`` or ``avg`` across series per tick, grouped by label values."""
    by = by or []
    keys = [F.coalesce(F.col("labels")[k], F.lit("")).alias(k) for k in by]
    agg = {"sum": F.sum, "avg": F.avg}[fn]
    return values.groupBy(*keys, "tick").agg(agg(value_col).alias("value"))


def series_ratio(a: DataFrame, b: DataFrame, complement: bool = False, scale: float = 100.0,
                 keys: list[str] | None = None) -> DataFrame:
    """``scale * a / b`` (or ``scale * (1 - a / b)``) on equal keys and tick; b = 0 gives null."""
    keys = keys or ["series_key"]
    j = a.select(*keys, "tick", F.col("value").alias("a")).join(
        b.select(*keys, "tick", F.col("value").alias("b")), [*keys, "tick"])
    ratio = F.when(F.col("b") != 0, F.col("a") / F.col("b"))
    v = F.lit(scale) * (F.lit(1.0) - ratio) if complement else F.lit(scale) * ratio
    return j.select(*keys, "tick", v.alias("value"))


def histogram_quantile(rates: DataFrame, q: float = 0.99) -> DataFrame:
    """Quantile from cumulative bucket rates by linear interpolation in the bucket reaching it."""
    le = F.col("labels")["le"]
    le_num = F.when(le == "+Inf", F.lit(float("inf"))).otherwise(F.expr("try_cast(labels['le'] as double)"))
    key = series_key(F.col("labels"), drop=["le"])
    grouped = (rates.filter(le.isNotNull())
               .select(key.alias("series_key"), "tick", F.struct(le_num.alias("le"), F.col("rate").alias("c")).alias("b"))
               .filter(F.col("b.le").isNotNull())
               .groupBy("series_key", "tick").agg(F.array_sort(F.collect_list("b")).alias("bs")))
    inf = F.lit(float("inf"))
    # a scrape may lack the +Inf bucket, so that there is no total and no bucket reaches the rank
    total = F.try_element_at(F.filter("bs", lambda x: x["le"] == inf), F.lit(1))["c"]
    rank = F.lit(q) * total
    prev = F.concat(F.array(F.struct(F.lit(0.0).alias("le"), F.lit(0.0).alias("c"))),
                    F.slice("bs", 1, F.size("bs") - 1))
    pairs = F.arrays_zip(F.col("bs").alias("cur"), prev.alias("prev"))
    hit = F.try_element_at(F.filter(pairs, lambda p: p["cur"]["c"] >= rank), F.lit(1))
    finite_max = F.array_max(F.transform(F.filter("bs", lambda x: x["le"] != inf), lambda x: x["le"]))
    interp = hit["prev"]["le"] + (hit["cur"]["le"] - hit["prev"]["le"]) * F.try_divide(
        rank - hit["prev"]["c"], hit["cur"]["c"] - hit["prev"]["c"])
    value = (F.when(total.isNull() | (total == 0), F.lit(None).cast("double"))
             .when(hit["cur"]["le"] == inf, finite_max)
             .otherwise(interp))
    return grouped.select("series_key", "tick", value.alias("value"))


def finite_or_null(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
