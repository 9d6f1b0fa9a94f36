import math
import random

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from pledgelens.llm import hard_negatives
from pledgelens.llm.hard_negatives import Search, Tree, mine_hard_negatives
from tests.conftest import data_dir

COLUMNS = "vec_id long, label int, embedding array<double>"


def plain(rows, anchor):
    """All pairs, scored one by one."""
    best = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        best[vec_id] = min(best.get(vec_id, (label, vector)), (label, vector))
    ints = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = []
    for a, (label, v) in ints.items():
        if not anchor(a):
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, own) for i, (own, w) in ints.items() if i != a)
        positives = [s for s in scored if s[2] == label][:5]
        for p, i, _ in positives:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(df, every):
    return sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()))


def clustered(n, width, seed):
    """Invented vectors around a few centres, so that subtrees can be ruled out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    return [(i, int(rng.integers(4)), (centres[rng.integers(12)] + 0.1 * rng.normal(size=width)).tolist()) for i in range(n)]


def test_small_rows_match_all_pairs(spark, monkeypatch):
    # Small blocks, so that leaves are dealt over several of them.
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "BUNDLE", 7)
    rows = clustered(700, 5, 1)
    same = rows[3][2]
    rows += [(i, i % 3, same) for i in range(700, 1000)]  # a crowded point with ties
    rows += [rows[10], (10, 9, rows[5][2]), (2001, None, same), (2002, 1, None), (2003, 1, [float("nan")] * 5), (2004, 1, [1.0, None]), (2005, 1, [float("inf")])]
    rows += [(2010, 1, []), (2020, 2, [0.5]), (2030, 7, same), (None, 1, same), (2040, 1, [-3e9, 2.0])]
    df = spark.createDataFrame(rows, COLUMNS).withColumn("score", F.lit("other"))
    got = mined(df, 10)
    assert len(got) > 1000
    assert got == plain(rows, lambda i: i % 10 == 0)
    assert mined(df.limit(0), 10) == []


def test_task_functions_can_be_sent_to_tasks():
    sample = pa.table({"vec_id": [1, 2], "label": [0, 1], "vector": [np.arange(3).tobytes(), np.ones(3, np.int64).tobytes()]})
    search = Search(sample, 2, 3, 5, 5, 80, 100)
    assert cloudpickle.dumps(search.route) and cloudpickle.dumps(search.meet)


def test_odd_table_matches_all_pairs(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    assert mined(df, 20) == plain(rows, lambda i: i % 20 == 0)


def test_search_leaves_out_subtrees_but_no_result():
    vectors = np.floor(256 * np.array([v for _, _, v in clustered(3000, 6, 2)])).astype(np.int64)
    tree = Tree(vectors[:500])
    leaf, passed = tree.place(vectors)
    tree.ranges = {i: (np.full((len(p), len(p) + 1), np.inf), np.full((len(p), len(p) + 1), -np.inf)) for i, p in enumerate(tree.points)}
    for node, child, _, gaps in passed:
        tree.ranges[node][0][child], tree.ranges[node][1][child] = gaps.min(0), gaps.max(0)
    scores = vectors[:100] @ vectors.T
    high = np.sort(scores)[:, -3].astype(float)
    low = np.sort(scores)[:, -20].astype(float)
    visited = np.zeros((100, tree.leaves), bool)
    for at, some in tree.search(vectors[:100], low, high):
        visited[some, at] = True
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    assert visited[:, leaf][inside].all()
    assert visited[:, leaf].mean() < 0.5
