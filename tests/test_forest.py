"""Isolation forest laws: planted outliers, flagged share, partition independence, short histories."""

import numpy as np
from pyspark.sql import functions as F

from vigil.operators import forest as FO


def test_rolling_forest_laws():
    rng = np.random.default_rng(1)
    tight = rng.normal(0, 0.1, size=40)
    assert FO.rolling_fires(np.append(tight, 5.0), 3)  # 50 deviations away
    assert not FO.rolling_fires(np.append(np.ones(40), 1.0), 3)  # constant history
    rows = [rng.normal(size=30) for _ in range(20)]
    assert FO.rolling_fires_batch(rows, list(range(20))) == [FO.rolling_fires(r, i) for i, r in enumerate(rows)]


def test_points_that_cannot_fire_are_told_without_a_forest():
    rng = np.random.default_rng(2)
    rows = [np.append(rng.integers(0, k, n), rng.integers(0, k)).astype(float) for k in (2, 5, 30) for n in range(15, 60)]
    fires = FO.rolling_fires_batch(rows, list(range(len(rows))))
    told = [FO.may_fire(r) for r in rows]
    assert any(fires) and not all(told) and not any(f and not t for f, t in zip(fires, told, strict=True))


def test_rolling_outliers_min_history(spark):
    rows = [("m", "k", i, 1.0 + (i % 3), [1.0] * min(i, 14)) for i in range(20)]
    df = spark.createDataFrame(rows, "metric_id string, series_key string, ts long, value double, history array<double>")
    assert FO.rolling_outliers(df).filter("ml_fires").count() == 0


def test_log_outliers_laws(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "h", 0, float(rng.integers(40, 60)), float(rng.integers(0, 2))) for i in range(2000)]
    rows.append((5000, "h", 0, 4000.0, 1.0))  # a planted extreme line
    df = spark.createDataFrame(rows, "seq long, host string, report_hour long, a double, b double")
    out = FO.log_outliers(df, ["host", "report_hour"], ["a", "b"])
    got = {r["seq"]: r["is_anomaly"] for r in out.collect()}
    assert got[5000]
    assert sum(got.values()) <= 0.05 * len(got) + 1
    by_vec = {}
    for r in df.collect():
        by_vec.setdefault((r["a"], r["b"]), set()).add(got[r["seq"]])
    assert all(len(v) == 1 for v in by_vec.values())
    again = FO.log_outliers(df.repartition(3, F.col("seq")), ["host", "report_hour"], ["a", "b"])
    assert {r["seq"]: r["is_anomaly"] for r in again.collect()} == got


def test_each_tree_samples_the_whole_of_a_large_window(spark):
    n = 30_000
    keys = np.arange(n) * 7919
    order = FO.tree_order(keys)
    first = np.argsort(order, axis=0)[:FO.MAX_SAMPLES]
    kept = FO.near_the_front(keys, np.full(n, n))
    assert kept[first].all() and len(np.unique(first)) > 15_000
    assert FO.near_the_front(keys[:500], np.full(500, 500)).all()
    # an extreme line among more lines than all trees together can hold
    df = spark.range(n).selectExpr("id as seq", "'h' as host", "0 as report_hour", "if(id = 77, 9000D, 40D + id % 400) as a")
    got = FO.log_outliers(df, ["host", "report_hour"], ["a"])
    assert got.count() == n and got.where("seq = 77").first()["is_anomaly"]
    assert got.where("is_anomaly").count() <= 0.05 * n + 1


def test_cutoff_equals_the_quantile_of_all_lines(spark):
    scores = [(0.1, 3), (0.2, 1), (0.5, 4), (0.9, 2)]
    scored = spark.createDataFrame([("h", s, n) for s, n in scores], "host string, score double, _n long")
    lines = spark.createDataFrame([("h", 10)], "host string, _lines long")
    for q in (0.0, 0.3, 0.75, 0.95, 1.0):
        want = np.percentile(np.repeat(*map(np.array, zip(*scores))), 100 * q)
        assert abs(FO.weighted_quantile(scored, lines, ["host"], q).first()["_cut"] - want) < 1e-12


def test_scores_follow_each_row_to_its_leaf():
    import numpy as np

    from vigil.operators import forest as forests

    rng = np.random.default_rng(5)
    fitted = forests.fit_forest(rng.integers(0, 4, (10, 32, 3)).astype(float), 7)
    x = rng.integers(-1, 6, (20, 3)).astype(float)
    for row, score in zip(x, forests.score_forest(fitted, x)):
        paths = []
        for feat, thr, size in zip(fitted["feat"], fitted["thr"], fitted["size"]):
            node = depth = 0
            while feat[node] >= 0:
                node, depth = 2 * node + (1 if row[feat[node]] <= thr[node] else 2), depth + 1
            paths.append(depth + float(forests.avg_path_length(size[node])))
        assert np.isclose(score, 2 ** (-np.mean(paths) / float(forests.avg_path_length(32))))
