import math

import numpy as np

from procnet.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, every, k=5):
    """All pairs, one anchor at a time, with Python's whole numbers."""
    rows = {i: (label, [math.floor(float(np.float32(x)) * 256) for x in v]) for i, label, v in rows}
    out = []
    for a in (i for i in rows if i % every == 0):
        label, v = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in rows.items() if i != a)
        for s, p in [(-s, i) for s, i in scores if rows[i][0] == label][:k]:
            near = [(-n, i) for n, i in scores if rows[i][0] != label and 80 * s <= 100 * -n <= 100 * s][:k]
            out += [(a, p, rank, i, s, n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


def clustered(count, seed, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    x = centres[rng.integers(8, size=count)] + rng.normal(size=(count, width)) * 0.2
    x *= rng.uniform(0.5, 1.5, size=(count, 1))
    return [(i, int(rng.integers(4)), [float(np.float32(v)) for v in row]) for i, row in enumerate(x)]


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 40)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 64)
    rows = clustered(1500, 3)
    # Equal vectors under many ids, whose ties the smaller ids win.
    rows += [(2000 + i, i % 2, rows[7][2]) for i in range(300)]
    odd = [(5000, None, [1.0] * 6), (5100, 1, None), (5200, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5300, 1, [float("nan")] * 6),
           (5400, 1, [float("inf")] * 6), (5500, 1, [1.0]), (None, 1, [1.0] * 6), rows[20], rows[100]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(df, "vec_id % 50 = 0").collect())
    assert got == brute_force(rows, 50)
    assert len(got) > 500


def test_few_rows_and_none(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.8, 0.0]), (3, 2, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in hn.hard_negatives(df, "vec_id = 0").collect()) == brute_force(rows, 100)
    assert hn.hard_negatives(df.where("false"), "true").count() == 0


def test_rings_rule_out_leaves_but_no_match():
    rows = np.array([v for *_, v in clustered(4000, 9)]) * 256 // 1
    tree = hn.SplitTree(rows[:800], 50, float(np.sqrt((rows**2).sum(axis=1).max())))
    seen = []

    def widen(number, far, own):
        node = tree.nodes[number]
        for i in set(own.tolist()):
            node.least[:, i] = np.minimum(node.least[:, i], far[own == i].min(axis=0))
            node.largest[:, i] = np.maximum(node.largest[:, i], far[own == i].max(axis=0))

    leaf = tree.place(tree.lift(rows), widen)
    anchors = rows[:60]
    scores = anchors @ rows.T
    high = np.sort(scores, axis=1)[:, -20]
    search, reached = tree.reached(anchors, 0.95 * high, high)
    for i in range(len(anchors)):
        hits = (scores[i] >= 0.95 * high[i]) & (scores[i] <= high[i])
        assert set(leaf[hits]) <= set(reached[search == i])
        seen.append(np.mean(np.isin(range(tree.leaves), reached[search == i])))
    assert np.mean(seen) < 0.6
