"""The metric-space join against a comparison of all documents that share a shingle."""

import random

import brute
import numpy as np
import pytest

from vigil.llm import components, metric_join


def report(df, **options):
    rows = metric_join.near_copies(df, **options).collect()
    return len(rows), {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_join_matches_brute_force(documents, n, percent):
    df, rows = documents
    assert report(df, n=n, percent=percent) == (len(rows), brute.near_copies(rows, n, percent))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_large_cells_are_split(spark):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(120)]
    rows = [(i, edited(rng, base, rng.choice([0, 1, 2, 3, 4, 6, 9]))) for i in range(150)]
    rows += [(1000 + i, " ".join(f"p{k}" for k in range(60)) + " " + " ".join(f"x{i}_{k}" for k in range(9))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute.near_copies(rows, 4, 85)
    assert report(df, n=4, percent=85, largest_cell=20)[1] == want
    assert report(df, n=4, percent=85)[1] == want


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one"), (7, "É a b c d"), (8, "é a b c d"), (9, "w " * 100_000), (10, "w " * 50),
            (11, "a b c d e")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert report(df, n=4, percent=85)[1] == brute.near_copies(rows, 4, 85)
    assert report(df.limit(0))[0] == 0
    kept = metric_join.one_of_each(df.selectExpr("*", "'x' as component_id", "1 as first"), 4, 85)
    assert kept.columns == ["doc_id", "text", "component_id", "first"] and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 11]


def test_regions_link_what_a_full_comparison_links():
    rng = np.random.default_rng(1)
    for _ in range(20):
        centres = [np.unique(rng.integers(0, 5000, 80)) for _ in range(6)]
        sets = [np.unique(np.where(rng.random(len(c)) < rng.choice([0, 0.03, 0.08, 0.3]), rng.integers(0, 5000, len(c)), c)).astype("<u8")
                for c in (centres[k % 6] for k in range(120))]
        region = metric_join.Region(np.arange(120), sets, 85)
        region.join(np.argsort(region.size, kind="stable"))
        plain = metric_join.Region(np.arange(120), sets, 85)
        for i in range(120):
            plain.distances(i, np.arange(120))
        assert (region.roots(np.arange(120)) == plain.roots(np.arange(120))).all()


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 250)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 250: 200, 300: 200}
