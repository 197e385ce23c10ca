"""Isolation Forest outlier detection (Liu, Ting and Zhou, ICDM 2008) on Spark.

The forest has 100 trees, each grown on ``psi = min(256, n)`` points drawn
without replacement, to depth ``ceil(log2 psi)``. A node splits on a random
feature among those not constant in it, at a uniform value between the
feature's minimum and maximum there; points at or below go left. A point's
path length is its leaf depth plus ``c(leaf size)`` and its score is
``2 ** (-mean path / c(psi))``. A point is an outlier when its score is
strictly above the ``1 - contamination`` quantile (linear interpolation) of
the scores of all points, so ties can flag fewer.

Log windows (:func:`log_outliers`) may hold any number of lines. Each tree takes
the ``psi`` lines of the window with the smallest hash of ``seq`` and tree, so it
samples the whole window whatever its size; lines that are too high up for every
tree are left out before anything is shuffled. Only distinct feature vectors are
scored, with their line counts as weights for the cutoff; identical lines
therefore always share a label, and the work grows with the number of distinct
vectors, not lines.

Metric histories (:func:`rolling_outliers`) are one-dimensional and short
(at most 60 points), so each row is refitted independently inside
``mapInPandas`` and results cannot depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649015329
N_TREES = 100
MAX_SAMPLES = 256
SEED = 42


def avg_path_length(n):
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def tree_order(keys: np.ndarray, n_trees: int = N_TREES) -> np.ndarray:
    """For every line key (rows) and tree (columns) a 64-bit hash: the place of the line in the tree's order."""
    z = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, n_trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return z ^ (z >> np.uint64(31))


def near_the_front(keys: np.ndarray, lines: np.ndarray, n_trees: int = N_TREES, psi: int = MAX_SAMPLES) -> np.ndarray:
    """Which lines may be among the first ``psi`` of some tree, given how many lines their windows have.

    Twice ``psi`` lines a tree are expected to pass, so that fewer than ``psi`` do has a chance below 1e-30.
    """
    share = np.minimum(2.0 * psi / lines, 1.0)
    keep = share == 1.0
    rest = np.flatnonzero(~keep)
    keep[rest] = tree_order(keys[rest], n_trees).min(axis=1) < share[rest] * 2.0**64
    return keep


def fit_forest(pts: np.ndarray, seed: int) -> dict:
    """Grow a forest on ``pts`` (trees, points of each, features), level by level over all trees."""
    n_trees, psi, d = pts.shape
    depth_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    n_nodes = 2 ** (depth_limit + 1) - 1
    rng = np.random.default_rng(seed)
    feat = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    thr = np.zeros((n_trees, n_nodes))
    size = np.zeros((n_trees, n_nodes), dtype=np.int64)
    node = np.zeros((n_trees, psi), dtype=np.int64)
    tree_ix = np.repeat(np.arange(n_trees), psi)
    for depth in range(depth_limit + 1):
        flat = (tree_ix * n_nodes + node.ravel())
        counts = np.bincount(flat, minlength=n_trees * n_nodes).reshape(n_trees, n_nodes)
        first, last = 2 ** depth - 1, 2 ** (depth + 1) - 1
        size[:, first:last] = counts[:, first:last]
        if depth == depth_limit:
            break
        # the bounds of each node of this level, from its points laid side by side; points in leaves above take no part
        here = np.flatnonzero(node.ravel() >= first)
        slot = tree_ix[here] * (last - first) + node.ravel()[here] - first
        by_slot = np.argsort(slot, kind="stable")
        starts = np.flatnonzero(np.diff(slot[by_slot], prepend=-1))
        lo = np.full((n_trees * (last - first), d), np.inf)
        hi = np.full((n_trees * (last - first), d), -np.inf)
        if len(here):
            vals = pts.reshape(-1, d)[here[by_slot]]
            lo[slot[by_slot][starts]] = np.minimum.reduceat(vals, starts, axis=0)
            hi[slot[by_slot][starts]] = np.maximum.reduceat(vals, starts, axis=0)
        lo = lo.reshape(n_trees, last - first, d)
        hi = hi.reshape(n_trees, last - first, d)
        varying = hi > lo                                # (T, L, d)
        n_var = varying.sum(axis=2)
        split = (counts[:, first:last] > 1) & (n_var > 0)
        pick = rng.random(n_var.shape)
        k = np.minimum((pick * n_var).astype(np.int64), np.maximum(n_var - 1, 0))
        order = np.cumsum(varying, axis=2) - 1           # rank among varying features
        chosen = np.argmax(varying & (order == k[:, :, None]), axis=2)
        u = rng.random(n_var.shape)
        lo_c = np.take_along_axis(lo, chosen[:, :, None], 2)[:, :, 0]
        hi_c = np.take_along_axis(hi, chosen[:, :, None], 2)[:, :, 0]
        lo_c = np.where(split, lo_c, 0.0)
        hi_c = np.where(split, hi_c, 0.0)
        t = lo_c + u * (hi_c - lo_c)
        t = np.where(t >= hi_c, lo_c, t)
        feat[:, first:last] = np.where(split, chosen, -1)
        thr[:, first:last] = np.where(split, t, 0.0)
        f_pt = feat[np.arange(n_trees)[:, None], node]   # (T, psi)
        moving = f_pt >= 0
        xv = np.take_along_axis(pts, np.maximum(f_pt, 0)[:, :, None], 2)[:, :, 0]
        left = xv <= thr[np.arange(n_trees)[:, None], node]
        node = np.where(moving, np.where(left, 2 * node + 1, 2 * node + 2), node)
    return {"feat": feat, "thr": thr, "size": size, "psi": psi, "depth_limit": depth_limit}


def score_forest(forest: dict, x: np.ndarray) -> np.ndarray:
    """Anomaly scores of the rows of ``x``.

    Leaves lead to themselves, so that every row takes as many steps as the trees are deep and its last node gives its path.
    """
    feat, thr, size = forest["feat"], forest["thr"], forest["size"]
    n_trees, n_nodes = feat.shape
    m, d = x.shape
    node_ix = np.arange(n_nodes)
    leaf = feat < 0
    after = np.stack([np.where(leaf, node_ix, 2 * node_ix + 2), np.where(leaf, node_ix, 2 * node_ix + 1)], axis=2).reshape(n_trees, -1)
    column = np.maximum(feat, 0)
    path = np.floor(np.log2(node_ix + 1)) + avg_path_length(size)
    values = np.ascontiguousarray(x).ravel()
    row_start = np.arange(m) * d
    total = np.zeros(m)
    for t in range(n_trees):
        node = np.zeros(m, dtype=np.int64)
        for _ in range(forest["depth_limit"]):
            left = values.take(row_start + column[t].take(node)) <= thr[t].take(node)
            node = after[t].take(2 * node + left)
        total += path[t].take(node)
    c = avg_path_length(np.array([forest["psi"]]))[0]
    if c == 0:
        return np.full(m, 0.5)
    return np.power(2.0, -(total / n_trees) / c)


# ---------------------------------------------------------------- log windows

def _window_seed(keys: pd.Series) -> int:
    return int(keys.iloc[0]) & 0x7FFFFFFF


def weighted_quantile(scored: DataFrame, lines: DataFrame, window: list[str], q: float) -> DataFrame:
    """``_cut``: the ``q`` quantile of each window's scores, every score counted ``_n`` times, by linear interpolation.

    Running totals over the distinct scores find the two lines next to the quantile; no window's scores are held at once.
    """
    upto = F.sum("_n").over(Window.partitionBy(*window).orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    at = (F.col("_lines") - 1) * F.lit(q)
    totals = scored.groupBy(*window, "score").agg(F.sum("_n").alias("_n")).withColumn("_upto", upto).join(lines, window)
    below, above = F.min(F.when(F.col("_upto") > F.floor(at), F.col("score"))), F.min(F.when(F.col("_upto") > F.ceil(at), F.col("score")))
    part = F.first(at - F.floor(at))
    return totals.groupBy(*window).agg((below + (above - below) * part).alias("_cut"))


def log_outliers(feats: DataFrame, window: list[str], features: list[str], contamination: float = 0.05,
                 seed: int = SEED, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                 vectors_per_task: int = 50_000, keep: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """Label every line of ``feats`` per ``window`` group.

    ``seq`` tells the lines apart. Lines that are ``stored`` in files already are not written again. Returns ``seq``, the window keys, the columns that ``keep`` names,
    ``score``, ``anomaly_score`` (-1 or 1) and ``is_anomaly``.
    """
    from vigil.session import materialize

    # the feature table feeds the samples, the distinct vectors and the final labels: write it once
    keep = [c for c in dict.fromkeys(keep) if c not in ("seq", *window)]
    table = feats.select("seq", *window, *dict.fromkeys([*features, *keep]))
    if not stored:
        table = materialize(table, "forest-features")
    keyed = table.select("seq", *window, *[F.col(f).cast("double").alias(f) for f in features])
    lines = keyed.groupBy(*window).agg(F.count(F.lit(1)).alias("_lines"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema.fields if f.name in window)

    def front(batches):
        for b in batches:
            yield b.filter(pa.array(near_the_front(b["_key"].to_numpy(), b["_lines"].to_numpy(), n_trees, max_samples)))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key")
        order = np.ascontiguousarray(tree_order(pdf["_key"].to_numpy(), n_trees).T)
        first = np.argpartition(order, min(max_samples, len(pdf)) - 1, axis=1)[:, :max_samples]
        forest = fit_forest(pdf[features].to_numpy(dtype=float)[first], _window_seed(pdf["_ws"]))
        out = {k: [pdf[k].iloc[0]] for k in window}
        out.update(feat=[forest["feat"].ravel()], thr=[forest["thr"].ravel()],
                   size=[forest["size"].ravel()], psi=[forest["psi"]],
                   depth_limit=[forest["depth_limit"]])
        return pd.DataFrame(out)

    forest_schema = (f"{key_schema}, feat array<bigint>, thr array<double>, size array<bigint>, "
                     "psi int, depth_limit int")
    n_parts = int(feats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = keyed.join(lines, window).select(*window, *features, "_lines", F.xxhash64("seq", F.lit(seed)).alias("_key"),
                                              F.xxhash64(*window, F.lit(seed)).alias("_ws"))
    # all trees together want most lines of a smaller window, so that looking for the others is not worth its time
    large = F.col("_lines") > 2 * n_trees * max_samples
    sampled = tagged.where(~large).unionByName(tagged.where(large).mapInArrow(front, tagged.schema))
    forests = (sampled.repartition(n_parts, *window)
               .groupBy(*window).applyInPandas(fit, forest_schema))

    vectors = keyed.groupBy(*window, *features).agg(F.count(F.lit(1)).alias("_n"))
    salts = (vectors.groupBy(*window).agg(F.count(F.lit(1)).alias("_v"))
             .select(*window, (F.floor(F.col("_v") / vectors_per_task) + 1).cast("int").alias("_s")))
    vectors = (vectors.join(salts, window)
               .withColumn("_salt", F.pmod(F.xxhash64(*features), F.col("_s")).cast("int")).drop("_s"))
    forests = (forests.join(salts, window)
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1))).drop("_s"))

    def score(vec: pd.DataFrame, fr: pd.DataFrame) -> pd.DataFrame:
        if vec.empty or fr.empty:
            return pd.DataFrame(columns=[*window, *features, "_n", "score"])
        row = fr.iloc[0]
        n_trees_ = len(row["feat"]) // (2 ** (int(row["depth_limit"]) + 1) - 1)
        forest = {
            "feat": np.asarray(row["feat"], dtype=np.int64).reshape(n_trees_, -1),
            "thr": np.asarray(row["thr"], dtype=float).reshape(n_trees_, -1),
            "size": np.asarray(row["size"], dtype=np.int64).reshape(n_trees_, -1),
            "psi": int(row["psi"]), "depth_limit": int(row["depth_limit"]),
        }
        out = vec[[*window, *features, "_n"]].copy()
        out["score"] = score_forest(forest, vec[features].to_numpy(dtype=float))
        return out

    score_schema = (f"{key_schema}, " + ", ".join(f"{f} double" for f in features)
                    + ", _n bigint, score double")
    scored = (vectors.repartition(n_parts, *window, "_salt").groupBy(*window, "_salt")
              .cogroup(forests.repartition(n_parts, *window, "_salt").groupBy(*window, "_salt"))
              .applyInPandas(score, score_schema))
    scored = materialize(scored, "forest-scores")
    cut = weighted_quantile(scored, lines, window, 1.0 - contamination)
    labelled = (scored.join(cut, window)
                .withColumn("is_anomaly", F.col("score") > F.col("_cut"))
                .select(*window, *[F.col(f).cast(table.schema[f].dataType).alias(f) for f in features], "score", "is_anomaly"))
    out = table.join(labelled, [*window, *features])
    return out.select("seq", *window, *keep, "score",
                      F.when(F.col("is_anomaly"), F.lit(-1)).otherwise(F.lit(1)).alias("anomaly_score"),
                      "is_anomaly")


# ------------------------------------------------------------ metric histories

def rolling_fires(values: np.ndarray, seed: int, contamination: float = 0.05, n_trees: int = N_TREES) -> bool:
    """Whether the last of ``values`` is an outlier of a forest fitted on all of them."""
    return rolling_fires_batch([values], [seed], contamination, n_trees)[0]


def rolling_fires_batch(rows: list[np.ndarray], seeds: list[int], contamination: float = 0.05,
                        n_trees: int = N_TREES) -> list[bool]:
    """Forest verdicts for many short one-dimensional histories at once.

    Each row's points are the history plus the current (last) value. With
    one feature and at most a few dozen points every tree holds all points
    and differs only in its random cuts, so a node is a contiguous range of
    the sorted points. Trees and rows are simulated together level by level:
    each point tracks its node's index range, and the size of a node's left
    part is a difference of prefix sums. A row's random draws come from its
    own seed, so verdicts do not depend on how rows are batched.
    """
    r_n = len(rows)
    sizes = np.array([len(r) for r in rows])
    width = int(sizes.max())
    limits = np.array([int(math.ceil(math.log2(n))) if n > 1 else 0 for n in sizes])
    levels = int(limits.max()) if r_n else 0
    v = np.full((r_n, width), np.inf)
    cur = np.zeros(r_n, dtype=np.int64)
    u_all = np.zeros((levels, r_n, n_trees, width))
    for i, (vals, seed) in enumerate(zip(rows, seeds)):
        n = len(vals)
        sd = vals.std()
        z = (vals - vals.mean()) / sd if sd > 0 else np.zeros(n)
        order = np.argsort(z, kind="stable")
        v[i, :n] = z[order]
        cur[i] = int(np.flatnonzero(order == n - 1)[0])
        rng = np.random.default_rng(seed)
        if limits[i]:
            u_all[:limits[i], i, :, :n] = rng.random((limits[i], n_trees, n))
    pos = np.arange(width)
    valid = (pos[None, :] < sizes[:, None])[:, None, :]                 # (R, 1, W)
    lo = (np.where(valid, 0, sizes[:, None, None]) * np.ones((1, n_trees, 1), dtype=np.int32)).astype(np.int32)
    hi = (np.where(valid, sizes[:, None, None], width) * np.ones((1, n_trees, 1), dtype=np.int32)).astype(np.int32)
    vb = v[:, None, :]
    v_flat = v.ravel()
    v_base = (np.arange(r_n, dtype=np.int32) * width)[:, None, None]
    rt = (np.arange(r_n, dtype=np.int32)[:, None] * n_trees + np.arange(n_trees, dtype=np.int32)[None, :])[:, :, None]
    u_base = rt * width
    c_base = rt * (width + 1)
    cum0 = np.zeros((r_n, n_trees, width + 1), dtype=np.int32)
    depth = np.zeros((r_n, n_trees, width), dtype=np.int32)
    with np.errstate(invalid="ignore"):
        for lev in range(levels):
            vlo = v_flat[v_base + lo]
            vhi = v_flat[v_base + hi - 1]
            # padded points sit in a node of +inf values, and a node of one point or of equal values
            # has vhi == vlo, so this single test marks exactly the nodes that split
            can = vhi > vlo
            if (limits < lev + 1).any():
                can &= (lev < limits)[:, None, None]
            if not can.any():
                break
            u = u_all[lev].ravel()[u_base + lo]
            thr = vlo + u * (vhi - vlo)
            left = vb <= thr
            np.cumsum(left, axis=2, dtype=np.int32, out=cum0[:, :, 1:])
            flat = cum0.ravel()
            k = lo + flat[c_base + hi] - flat[c_base + lo]
            go_left = can & left
            np.copyto(hi, k, where=go_left)
            np.copyto(lo, k, where=can ^ go_left)
            depth += can
    h = depth + avg_path_length(hi - lo)
    out = []
    for i in range(r_n):
        n = sizes[i]
        c = avg_path_length(np.array([n]))[0]
        if c == 0:
            out.append(False)
            continue
        scores = np.power(2.0, -h[i, :, :n].mean(axis=0) / c)
        cutoff = np.percentile(scores, 100.0 * (1.0 - contamination))
        out.append(bool(scores[cur[i]] > cutoff))
    return out


def may_fire(points: np.ndarray, contamination: float = 0.05) -> bool:
    """False where no forest can call the last point an outlier, because too many points equal it.

    Equal points have equal scores, and only the points above the cutoff's place in the order of scores can exceed it.
    """
    above = len(points) - 1 - math.floor((1.0 - contamination) * (len(points) - 1) - 1e-9)
    return int((points == points[-1]).sum()) <= above


def rolling_outliers(rows: DataFrame, history_col: str = "history", value_col: str = "value",
                     min_history: int = 15, contamination: float = 0.05, seed: int = SEED,
                     key_cols: list[str] | None = None) -> DataFrame:
    """Add ``ml_fires``: the forest verdict for each row's value against its history."""
    key_cols = key_cols or ["metric_id", "series_key", "ts"]
    tagged = rows.withColumn("_seed", F.xxhash64(*key_cols, F.lit(seed)))
    from pyspark.sql.types import BooleanType, StructField, StructType

    schema = StructType([*tagged.schema.fields, StructField("ml_fires", BooleanType())])

    def run(batches):
        for pdf in batches:
            fires = np.zeros(len(pdf), dtype=bool)
            todo, pts, seeds = [], [], []
            for i, (hist, val, s) in enumerate(zip(pdf[history_col], pdf[value_col], pdf["_seed"])):
                if hist is None or len(hist) < min_history or val is None or not np.isfinite(val):
                    continue
                points = np.append(np.asarray(hist, dtype=float), float(val))
                if may_fire(points, contamination):
                    todo.append(i)
                    pts.append(points)
                    seeds.append(int(s) & 0x7FFFFFFF)
            for b in range(0, len(todo), 64):
                fires[todo[b:b + 64]] = rolling_fires_batch(pts[b:b + 64], seeds[b:b + 64], contamination)
            pdf = pdf.copy()
            pdf["ml_fires"] = fires
            yield pdf

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = tagged.repartition(n, "_seed")
    return spread.mapInPandas(run, schema).drop("_seed")
