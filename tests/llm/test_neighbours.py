import os
import tracemalloc

import numpy as np
import pytest

from procnet.llm.neighbours import (COPIES, COPY_RATIO, LIST_ROWS, PROBE_RATIO, SAMPLE_PER_LIST, Centres, lists_to_read,
                                    nearest_vectors)

QUERIES = "vec_id % 50 = 0"


def brute_force(rows, k=5):
    """Exact neighbours of every 50th row."""
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def test_recall_on_the_sample_tables(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    df = spark.read.parquet(f"{root}/sf0.1/embeddings.parquet")
    want = brute_force([tuple(r) for r in df.select("vec_id", "embedding").where("embedding is not null").collect()])
    rows = nearest_vectors(df, QUERIES).collect()
    hits = sum(r.vec_id in {x for x, _ in want[r.query_id]} for r in rows)
    assert len(rows) == 5 * len(want)
    assert hits >= 0.9 * len(rows), hits / len(rows)


def test_queries_reach_their_neighbours_among_thousands_of_lists():
    x = np.random.default_rng(5).standard_normal((600_000, 64), dtype=np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    lists = len(x) // LIST_ROWS + 1
    centres = Centres.fit(x[:lists * SAMPLE_PER_LIST].astype(np.float64), lists)
    queries = x[-200:]
    near = np.argpartition(queries @ x[:-200].T, -5, axis=1)[:, -5:]
    row, entered = centres.nearest(x[near.ravel()], COPIES, COPY_RATIO)
    held = [{*entered[row == i]} for i in range(near.size)]
    row, read = centres.nearest(queries, lists_to_read(lists), PROBE_RATIO)
    reached = [not held[i].isdisjoint(read[row == i // 5]) for i in range(near.size)]
    assert np.mean(reached) >= 0.9, np.mean(reached)


def test_fitting_many_centres_needs_little_memory():
    sample = np.random.default_rng(6).standard_normal((2048 * SAMPLE_PER_LIST, 8))
    tracemalloc.start()
    centres = Centres.fit(sample, 2048)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(centres.place) == 2048
    assert peak < 100e6, peak


def test_small_and_odd_tables(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=4)], "x") for i in range(60)]
    rows += [(i, rows[50][1], "x") for i in range(100, 140)]
    odd = [(200, None, "x"), (250, [0.0] * 4, "x"), (300, [1.0, None, 1.0, 1.0], "x"), (350, [1.0, float("nan"), 1.0, 1.0], "x"),
           (400, [float("inf")] * 4, "x"), (450, [1.0], "x"), (None, [1.0] * 4, "x"), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in sorted(nearest_vectors(df, QUERIES).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for q, near in want.items():
        assert [x for x, _ in got[q]] == [x for x, _ in near]
        assert np.allclose([s for _, s in got[q]], [s for _, s in near], atol=1e-12)
    assert nearest_vectors(df.where("vec_id in (0, 1, 2)"), QUERIES).count() == 2
    assert nearest_vectors(df.where("false"), QUERIES).count() == 0
