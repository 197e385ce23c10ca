"""Log template mining, per-run template statistics and the template alert fold.

Mining follows the Drain idea (He et al., ICWS 2017) per host and 300 s run:
lines are masked and tokenised, and only earlier templates with the same
token count and first token are candidates. Those groups are independent,
so ``(host, run_start, n_tokens, first_token)`` is the shuffle key and each
group is replayed in ``(ts_ns, seq)`` order inside ``mapInArrow``. The
order dependence is inherent: a template widens as lines arrive and a line
keeps the template as it stood right after it was processed.

The alert fold walks each ``(host, template_id)`` over the runs where it
appears (one row per run after aggregation), carrying the moving-average
baseline and the last alert time; an optional state table continues a
previous call so split runs equal one whole run.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import text as TX
from vigil.functions.time import floor_ts

RUN_S = 300
WILDCARD = "<*>"
EMPTY_ID = "empty"
EMPTY_TEMPLATE = "<empty>"
#: Different lines of one candidate group that a miner remembers.
REMEMBERED_LINES = 100_000


def template_id(template: str) -> str:
    """First 8 hex digits of the MD5 of the template's UTF-8 text."""
    return hashlib.md5(template.encode("utf-8")).hexdigest()[:8]


class GroupMiner:
    """Incremental miner for one candidate group (same run, token count and first token).

    Candidates are rows of one table of token numbers (the wildcard is 0), which is
    written in place, so each line is compared with all of them in one vectorised
    step; the earliest of equally similar candidates wins. Lines are remembered with
    their candidate: it fits them fully from then on, so a repeated line needs no
    comparison unless an earlier candidate has widened since.
    """

    def __init__(self, sim_threshold: float = 0.4, max_candidates: int = 100):
        self.sim_threshold, self.max_candidates = sim_threshold, max_candidates
        self.numbers: dict[str, int] = {WILDCARD: 0}
        self.table = np.zeros((0, 0), np.int32)
        self.words: list[list[str]] = []
        self.current: list[tuple[str, str]] = []
        self.changes, self.changed = 0, []
        self.seen: dict[str, tuple[int, int]] = {}

    def add(self, line: str) -> tuple[int, tuple[str, str]]:
        """Process one line (tokens joined by spaces); return its candidate (-1 if not kept) and its template's id and text right after."""
        at, then = self.seen.get(line, (-1, 0))
        if at < 0 or (then < self.changes and max(self.changed[:at], default=0) > then):
            at = self._place(line.split(" "), line)
            if at < 0:
                return at, (template_id(line), line)
            if len(self.seen) >= REMEMBERED_LINES:
                self.seen.clear()
            self.seen[line] = at, self.changes
        return at, self.current[at]

    def _place(self, toks: list[str], line: str) -> int:
        kept = len(self.words)
        if kept:
            # a token that no candidate has is equal to none
            row = np.array([self.numbers.get(t, -1) for t in toks], np.int32)
            table = self.table[:kept]
            same = ((table == row) | (table == 0) | (row == 0)).sum(axis=1)
            best = int(same.argmax())
            if same[best] / len(toks) >= self.sim_threshold:
                differs = np.flatnonzero((table[best] != row) & (table[best] != 0))
                if len(differs):
                    table[best, differs] = 0
                    for k in differs:
                        self.words[best][k] = WILDCARD
                    text = " ".join(self.words[best])
                    self.current[best] = template_id(text), text
                    self.changes += 1
                    self.changed[best] = self.changes
                return best
        if kept >= self.max_candidates:
            return -1
        if kept == len(self.table):
            grown = np.zeros((min(self.max_candidates, max(4, 2 * kept)), len(toks)), np.int32)
            grown[:kept] = self.table if kept else 0
            self.table = grown
        self.table[kept] = [self.numbers.setdefault(t, len(self.numbers)) for t in toks]
        self.words.append(toks)
        self.current.append((template_id(line), line))
        self.changed.append(0)
        return kept


def mine_group(token_lists: list[list[str]], sim_threshold: float = 0.4, max_candidates: int = 100) -> list[str]:
    """Templates of one candidate group's lines, given in processing order."""
    miner = GroupMiner(sim_threshold, max_candidates)
    return [miner.add(" ".join(t))[1][1] for t in token_lists]


def with_runs(logs: DataFrame, run_s: int = RUN_S) -> DataFrame:
    """Add ``run_start``: the event time floored to the run length."""
    return logs.withColumn("run_start", floor_ts("ts", run_s))


def _in_order(logs: DataFrame, run: list[str], carried: list[str]) -> DataFrame:
    """Lines with tokens as ``(*run, n_tokens, first_token, line, *carried)``, each candidate group whole and in processing order."""
    toks = TX.mask_tokens(TX.strip_ws("message"))
    lines = logs.filter(TX.has_token(F.col("message"))).select(
        *run, "ts_ns", "seq", *[c for c in carried if c not in (*run, "ts_ns", "seq")], toks.alias("tokens")).withColumns({
        "n_tokens": F.size("tokens"), "first_token": F.col("tokens")[0], "line": F.array_join("tokens", " ")})
    keys = [*run, "n_tokens", "first_token"]
    n_parts = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n_parts, *keys).sortWithinPartitions(*keys, "ts_ns", "seq").select(*keys, "line", *carried)


def _groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Each batch with the rows that begin a new group; a group may span batches."""
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.columns[:n_keys]
        begins = np.zeros(b.num_rows, bool)
        begins[0] = last != [k[0] for k in keys]
        for k in keys:
            null = k.is_null().to_numpy(zero_copy_only=False)
            begins[1:] |= pc.not_equal(k[1:], k[:-1]).fill_null(False).to_numpy(zero_copy_only=False) | (null[1:] != null[:-1])
        last = [k[b.num_rows - 1] for k in keys]
        yield b, np.flatnonzero(begins).tolist()


def _mined(b: pa.RecordBatch, begins: list[int], miner: GroupMiner | None, new: Callable[[], GroupMiner]) -> tuple[list, GroupMiner]:
    """``(id, text)`` of each line of a batch, and the miner that the next batch goes on with."""
    lines, edges = b.column("line").to_pylist(), [*begins, b.num_rows]
    out = [miner.add(line)[1] for line in lines[: edges[0]]]
    for first, to in itertools.pairwise(edges):
        miner = new()
        out += [miner.add(line)[1] for line in lines[first:to]]
    return out, miner


def mine_templates(logs: DataFrame, sim_threshold: float = 0.4, max_candidates: int = 100,
                   run_s: int = RUN_S, assign: str = "arrival") -> DataFrame:
    """``seq, host, run_start, template_id, template`` for every line.

    ``assign="arrival"`` gives each line its template as it stood right after
    the line was processed; ``assign="final"`` relabels every line with its
    candidate's last template (only the current group is buffered).
    """
    logs = with_runs(logs, run_s)

    def new():
        return GroupMiner(sim_threshold, max_candidates)

    def labelled(b, names):
        ids, texts = zip(*names, strict=True)
        return pa.RecordBatch.from_arrays([b.column("seq"), b.column("host"), b.column("run_start"), pa.array(ids), pa.array(texts)],
                                          names=["seq", "host", "run_start", "template_id", "template"])

    def mine(batches):
        miner = None
        for b, begins in _groups(batches, 4):
            found, miner = _mined(b, begins, miner, new)
            yield labelled(b, found)

    def mine_final(batches):
        miner, held = None, []
        for b, begins in _groups(batches, 4):
            for first, to in itertools.pairwise(sorted({0, *begins, b.num_rows})):
                if first in begins:
                    yield from (labelled(part, [miner.current[at] if at >= 0 else own for at, own in found]) for part, found in held)
                    miner, held = new(), []
                part = b.slice(first, to - first)
                held.append((part, [miner.add(line) for line in part.column("line").to_pylist()]))
        yield from (labelled(part, [miner.current[at] if at >= 0 else own for at, own in found]) for part, found in held)

    schema = "seq bigint, host string, run_start timestamp, template_id string, template string"
    empty = (logs.filter(~TX.has_token(F.col("message")))
             .select("seq", "host", "run_start", F.lit(EMPTY_ID).alias("template_id"), F.lit(EMPTY_TEMPLATE).alias("template")))
    ordered = _in_order(logs, ["host", "run_start"], ["seq"])
    return ordered.mapInArrow(mine_final if assign == "final" else mine, schema).unionByName(empty)


def template_stats(logs: DataFrame, run: list[str] | None = None, sim_threshold: float = 0.4, max_candidates: int = 100) -> DataFrame:
    """Per run and template: count, containers in first-seen order, earliest message.

    A run is a host's lines in a window of ``RUN_S`` seconds, or what the columns ``run`` tell apart. Counts are taken in
    the mining pass, so each line is shuffled once; what leaves it is one row for each template, container and batch.
    """
    if run is None:
        run, logs = ["host", "run_start"], with_runs(logs)
    n_keys = len(run) + 2
    kinds = {f.name: f.dataType.simpleString() for f in logs.schema.fields}
    firsts = [*run, "container", "ts_ns", "seq", "message"]

    def mine(batches):
        miner = None
        for b, begins in _groups(batches, n_keys):
            found, miner = _mined(b, begins, miner, lambda: GroupMiner(sim_threshold, max_candidates))
            counts: dict[tuple, list[int]] = {}
            group, following = 0, [*begins, b.num_rows]
            for i, (name, container) in enumerate(zip(found, b.column("container").to_pylist(), strict=True)):
                while following[group] <= i:
                    group += 1
                counts.setdefault((group, name[0], container), [i, 0])[1] += 1
            rows = [i for i, _ in counts.values()]
            part = b.select(firsts).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([found[i][0] for i in rows]), pa.array([found[i][1] for i in rows]),
                                              pa.array([n for _, n in counts.values()])], names=[*firsts, "template_id", "template", "n"])

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in firsts) + ", template_id string, template string, n long"
    order = F.struct("ts_ns", "seq")
    key = [*run, "template_id"]
    per_container = (_in_order(logs, run, ["container", "ts_ns", "seq", "message"]).mapInArrow(mine, schema).groupBy(*key, "container")
                     .agg(F.sum("n").alias("n"), F.min(order).alias("first"), F.min_by(F.struct("message", "template"), order).alias("m")))
    grouped = per_container.groupBy(*key).agg(
        F.sum("n").alias("count"), F.array_sort(F.collect_list(F.struct("first", "container"))).alias("cs"), F.min_by("m", "first").alias("m"))
    return grouped.select(*key, F.col("m.template").alias("template"), F.col("count").cast("long").alias("count"),
                          F.transform("cs", lambda x: x["container"]).alias("containers"), TX.strip_ws(F.col("m.message")).alias("sample"))


STATE_SCHEMA = "host string, template_id string, template string, avg_count double, last_alert timestamp, runs_used bigint"

FOLD_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("template_id", T.StringType()),
    T.StructField("run_start", T.TimestampType()), T.StructField("count", T.LongType()),
    T.StructField("event", T.StringType()), T.StructField("avg_before", T.DoubleType()),
    T.StructField("last_alert_before", T.TimestampType()), T.StructField("avg_after", T.DoubleType()),
    T.StructField("last_alert_after", T.TimestampType()), T.StructField("runs_used", T.LongType()),
    T.StructField("run_id", T.LongType()),
])


class TemplateFold:
    """Running state of one template: baseline average, last alert time and runs used."""

    def __init__(self, cooldown_s: int = 1800, min_new: int = 3, factor: float = 3.0, min_spike: int = 10,
                 alpha: float = 0.2):
        self.cooldown_s, self.min_new, self.factor = cooldown_s, min_new, factor
        self.min_spike, self.alpha = min_spike, alpha
        self.avg = None
        self.last = None
        self.used = 0

    def load(self, avg, last, used) -> None:
        self.avg = None if pd.isna(avg) else float(avg)
        self.last = None if pd.isna(last) else last
        self.used = 0 if pd.isna(used) else int(used)

    def step(self, run_start, count: int) -> tuple:
        avg_before, last_before = self.avg, self.last
        if self.last is not None and (run_start - self.last).total_seconds() < self.cooldown_s:
            return ("skip", avg_before, last_before)
        event = None
        self.used += 1
        if self.avg is None:
            if count >= self.min_new:
                event = "new"
            self.avg = float(count)
        else:
            if count > self.factor * self.avg and count > self.min_spike:
                event = "spike"
            self.avg = (1.0 - self.alpha) * self.avg + self.alpha * count
        if event is not None:
            self.last = run_start
        return (event, avg_before, last_before)


def _fold_rows(rows, params: dict, key_state: list) -> list[tuple]:
    """Fold rows sorted by (host, template_id), carried state first, then run; state spans calls."""
    out = []
    for r in rows:
        k = (r.host, r.template_id)
        if k != key_state[0]:
            key_state[0], key_state[1] = k, TemplateFold(**params)
        f = key_state[1]
        if r.carried:
            f.load(r.avg_count, r.last_alert, r.runs_used)
            continue
        event, avg_b, last_b = f.step(r.run_start, int(r.count))
        out.append((r.host, r.template_id, r.run_start, int(r.count), event, avg_b, last_b, f.avg, f.last, f.used, getattr(r, "run_id", None)))
    return out


def fold_template(rows: pd.DataFrame, **params) -> pd.DataFrame:
    """Walk one template's runs in order; a ``carried`` row holds state from an earlier call."""
    rows = rows.sort_values(["carried", "run_start"], ascending=[False, True], kind="stable")
    out = _fold_rows(rows.itertuples(index=False), params, [None, None])
    return pd.DataFrame(out, columns=[x.name for x in FOLD_SCHEMA.fields])


def template_fold(stats: DataFrame, state: DataFrame | None = None, **params) -> DataFrame:
    """One row per template run with the fold's event (new, spike, skip or none).

    Runs that can start at the same time are told apart and ordered by a column ``run_id`` of ``stats``.
    """
    run_id = F.col("run_id").cast("long") if "run_id" in stats.columns else F.lit(None).cast("long").alias("run_id")
    runs = stats.select("host", "template_id", "run_start", run_id, "count",
                        F.lit(None).cast("double").alias("avg_count"),
                        F.lit(None).cast("timestamp").alias("last_alert"),
                        F.lit(None).cast("long").alias("runs_used"), F.lit(False).alias("carried"))
    if state is not None:
        runs = runs.unionByName(state.select(
            "host", "template_id", F.lit(None).cast("timestamp").alias("run_start"), F.lit(None).cast("long").alias("run_id"),
            F.lit(None).cast("long").alias("count"), "avg_count", "last_alert", "runs_used",
            F.lit(True).alias("carried")))
    n_parts = int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [x.name for x in FOLD_SCHEMA.fields]

    def fold(batches):
        key_state = [None, None]
        for pdf in batches:
            yield pd.DataFrame(_fold_rows(pdf.itertuples(index=False), params, key_state), columns=cols)

    return (runs.repartition(n_parts, "host", "template_id")
            .sortWithinPartitions("host", "template_id", F.col("carried").desc(), "run_start", "run_id")
            .mapInPandas(fold, FOLD_SCHEMA))


def template_state(fold: DataFrame, stats: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Baseline per host and template after all runs (carried state included)."""
    w = Window.partitionBy("host", "template_id").orderBy(F.col("run_start").desc(), F.col("run_id").desc())
    last = (fold.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("host", "template_id", F.col("avg_after").alias("avg_count"),
                    F.col("last_alert_after").alias("last_alert"), "runs_used"))
    names = stats.groupBy("host", "template_id").agg(F.max_by("template", "run_start").alias("template"))
    out = last.join(names, ["host", "template_id"], "left")
    if state is not None:
        prev = state.select("host", "template_id", "template", "avg_count", "last_alert", "runs_used")
        untouched = prev.join(last.select("host", "template_id"), ["host", "template_id"], "left_anti")
        out = out.unionByName(untouched.select(*out.columns))
    return out.select("host", "template_id", "template", "avg_count", "last_alert", "runs_used")


def _run_of(stats: DataFrame) -> list[str]:
    return ["host", "run_start", *[c for c in stats.columns if c == "run_id"]]


def new_template_text() -> list[Column]:
    """``severity, message`` of an alert on a new template."""
    return [F.lit("WARNING").alias("severity"), F.format_string("New log pattern never seen before appeared %dx", F.col("count")).alias("message")]


def spike_text() -> list[Column]:
    """``severity, message`` of an alert on a spiking template."""
    return [F.lit("ERROR").alias("severity"),
            F.format_string("Log pattern spiked to %dx (normal: ~%dx)", F.col("count"), F.col("avg_count")).alias("message")]


def new_template_alerts(fold: DataFrame, stats: DataFrame) -> DataFrame:
    """``WARNING`` rows for templates first seen at least three times in a run."""
    run = _run_of(stats)
    j = fold.filter(F.col("event") == "new").select(*run, "template_id").join(stats, [*run, "template_id"])
    return j.select(*run, "template_id", "template", "containers", "count", "sample", *new_template_text())


def spike_alerts(fold: DataFrame, stats: DataFrame) -> DataFrame:
    """``ERROR`` rows for known templates over three times their baseline and ten lines."""
    run = _run_of(stats)
    ev = fold.filter(F.col("event") == "spike").select(*run, "template_id", F.col("avg_before").cast("long").alias("avg_count"))
    j = ev.join(stats, [*run, "template_id"])
    return j.select(*run, "template_id", "template", "containers", "count", "avg_count", "sample", *spike_text())


def cooldown_skips(fold: DataFrame) -> DataFrame:
    """Template runs skipped because the template alerted under 30 minutes before."""
    return fold.filter(F.col("event") == "skip").select(
        "host", "template_id", "run_start", "count", F.col("last_alert_before").alias("last_alert"))


SILENT_MESSAGE = ("Container '{c}' has stopped sending logs. It was active in the previous run but sent "
                  "0 logs in the last 5 minutes. Container may have crashed or stopped.")


def silent(run: list[str]) -> list[str | Column]:
    """Columns of a silence alert for a row with a ``container`` and the run that lacks it."""
    return [*run, "container", F.lit("CRITICAL").alias("severity"),
            F.format_string(SILENT_MESSAGE.replace("{c}", "%s"), F.col("container")).alias("message")]


def silent_containers(logs: DataFrame, last_run=None, run_s: int = RUN_S,
                      previous: DataFrame | None = None) -> DataFrame:
    """Containers that logged in a host's previous run and not in the current one.

    Runs follow a calendar up to ``last_run`` (default: the latest run in the
    data), so empty runs count and nothing fires after the data ends.
    ``previous`` adds ``(host, container, run_start)`` presence carried from
    an earlier call (the last run's containers).
    """
    pres = with_runs(logs, run_s).select("host", "container", "run_start").distinct()
    if previous is not None:
        pres_all = pres.unionByName(previous.select("host", "container", "run_start")).distinct()
    else:
        pres_all = pres
    shifted = pres_all.select("host", "container",
                              (F.col("run_start") + F.make_interval(secs=F.lit(run_s))).alias("run_start"))
    if last_run is None:
        last_run = pres.agg(F.max("run_start")).first()[0]
    missing = shifted.filter(F.col("run_start") <= F.lit(last_run)).join(pres, ["host", "container", "run_start"], "left_anti")
    return missing.select(*silent(["host", "run_start"]))


def silent_in_next_run(present: DataFrame, runs: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Containers with lines in a host's run and none in its next one, whatever time lies between the two.

    ``runs`` has ``host, run_start, run_id``, runs without lines included, and ``present`` has ``run_id, container``.
    ``previous`` holds the containers of each host's last run of an earlier call, as ``host, container``.
    """
    in_order = Window.partitionBy("host").orderBy("run_start", "run_id")
    ordered = runs.withColumns({"before": F.lag("run_id").over(in_order), "nth": F.row_number().over(in_order)})
    expected = ordered.join(present.withColumnRenamed("run_id", "before"), "before").select("host", "run_start", "run_id", "container")
    if previous is not None:
        expected = expected.unionByName(ordered.where("nth = 1").join(previous, "host").select(*expected.columns))
    return expected.join(present, ["run_id", "container"], "left_anti").select(*silent(["host", "run_start", "run_id"]))


LOG_ALERT_COLUMNS = ["host", "run_start", "type", "severity", "message", "containers", "template_id",
                     "template", "count", "avg_count", "sample"]


def log_alerts(silent: DataFrame, new: DataFrame, spikes: DataFrame) -> DataFrame:
    """Silent-container, new-template and spike alerts in one schema."""
    run = _run_of(silent)
    s = silent.select(*run, F.lit("silent_container").alias("type"), "severity", "message",
                      F.array("container").alias("containers"),
                      F.lit(None).cast("string").alias("template_id"), F.lit(None).cast("string").alias("template"),
                      F.lit(None).cast("long").alias("count"), F.lit(None).cast("long").alias("avg_count"),
                      F.lit(None).cast("string").alias("sample"))
    n = new.select(*run, F.lit("new_template").alias("type"), "severity", "message", "containers",
                   "template_id", "template", "count", F.lit(None).cast("long").alias("avg_count"), "sample")
    p = spikes.select(*run, F.lit("spike").alias("type"), "severity", "message", "containers",
                      "template_id", "template", "count", "avg_count", "sample")
    return s.unionByName(n).unionByName(p)
