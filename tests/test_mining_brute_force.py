"""Template mining against a plain single-pass miner written with Python's re, on the landed lines."""

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from vigil.plans import template_queries

MASKS = [(r"\d{1,3}(?:\.\d{1,3}){3}(:\d+)?", "<IP>"), (r"0x[0-9a-fA-F]+", "<HEX>"), (r"\b\d+\b", "<NUM>"),
         (r"[\"'`].*?[\"'`]", "<STR>")]


def tokens(message):
    text = message.strip()
    for pattern, repl in MASKS:
        text = re.sub(pattern, repl, text)
    return text.split()


def mine_run(lines):
    """lines: token lists in processing order for one host and run."""
    groups = {}
    out = []
    for toks in lines:
        if not toks:
            out.append("empty")
            continue
        cands = groups.setdefault((len(toks), toks[0]), [])
        best, best_sim = None, -1.0
        for i, c in enumerate(cands):
            sim = sum(a == b or a == "<*>" or b == "<*>" for a, b in zip(c, toks)) / len(toks)
            if sim > best_sim:
                best, best_sim = i, sim
        if best is not None and best_sim >= 0.4:
            cands[best] = [a if a == b else "<*>" for a, b in zip(cands[best], toks)]
            tpl = cands[best]
        else:
            tpl = toks
            if len(cands) < 100:
                cands.append(list(toks))
        out.append(hashlib.md5(" ".join(tpl).encode("utf-8")).hexdigest()[:8])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mining_matches_single_pass(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = pq.read_table(os.path.join(base, "log_lines.parquet"), columns=["seq", "ts_ns", "host", "message"])
    df = t.to_pandas().drop_duplicates("seq")
    df["run"] = (df["ts_ns"] // 1000 // 300_000_000)
    df = df.sort_values(["host", "run", "ts_ns", "seq"])
    want = {}
    for _, g in df.groupby(["host", "run"], sort=False):
        for seq, tid in zip(g["seq"], mine_run([tokens(m) for m in g["message"]])):
            want[int(seq)] = tid
    got = {r["seq"]: r["template_id"] for r in template_queries.mine_templates(spark, base).collect()}
    bad = [(s, got.get(s), w) for s, w in want.items() if got.get(s) != w]
    assert not bad, bad[:5]


def test_stats_and_alerts_match_single_pass(spark, data_root):
    import datetime as dt

    base = os.path.join(data_root, "sf0.01")
    t = pq.read_table(os.path.join(base, "log_lines.parquet"), columns=["seq", "ts_ns", "host", "container", "message"])
    df = t.to_pandas().drop_duplicates("seq")
    df["run"] = (df["ts_ns"] // 1000 // 300_000_000)
    df = df.sort_values(["host", "run", "ts_ns", "seq"])
    stats = {}
    for (host, run), g in df.groupby(["host", "run"], sort=False):
        ids = mine_run([tokens(m) for m in g["message"]])
        for tid, c, m in zip(ids, g["container"], g["message"]):
            if tid == "empty":
                continue
            s = stats.setdefault((host, run, tid), {"count": 0, "containers": [], "sample": m.strip()})
            s["count"] += 1
            if c not in s["containers"]:
                s["containers"].append(c)
    got = {(r["host"], int(r["run_start"].replace(tzinfo=dt.timezone.utc).timestamp()) // 300, r["template_id"]):
           r for r in template_queries.template_stats(spark, base).collect()}
    assert set(got) == set(stats)
    for k, s in stats.items():
        assert (got[k]["count"], got[k]["containers"], got[k]["sample"]) == (s["count"], s["containers"], s["sample"])

    alerts = set()
    per_tpl = {}
    for (host, run, tid), s in sorted(stats.items(), key=lambda kv: kv[0][1]):
        per_tpl.setdefault((host, tid), []).append((run, s["count"]))
    for (host, tid), runs in per_tpl.items():
        avg, last = None, None
        for run, count in runs:
            if last is not None and (run - last) * 300 < 1800:
                continue
            if avg is None:
                if count >= 3:
                    alerts.add((host, run, tid, "new"))
                    last = run
                avg = float(count)
            else:
                if count > 3 * avg and count > 10:
                    alerts.add((host, run, tid, "spike"))
                    last = run
                avg = 0.8 * avg + 0.2 * count
    run_of = lambda ts: int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 300
    got_alerts = {(r["host"], run_of(r["run_start"]), r["template_id"], "new")
                  for r in template_queries.new_template_alerts(spark, base).collect()}
    got_alerts |= {(r["host"], run_of(r["run_start"]), r["template_id"], "spike")
                   for r in template_queries.spike_alerts(spark, base).collect()}
    assert got_alerts == alerts
