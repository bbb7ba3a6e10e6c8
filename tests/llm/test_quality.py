import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from procnet.llm.quality import BUCKETS, FACTORS, MEASURES, FactorisationMachine, Features, good_documents, quality_report


def test_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    size = np.array([3, 5, 13])
    x = Features(size, rng.integers(0, BUCKETS, size.sum()), rng.normal(size=size.sum()))
    model = FactorisationMachine(0.1, rng.normal(size=BUCKETS + MEASURES), rng.normal(size=(BUCKETS + MEASURES, FACTORS)) / 3)
    at = 0
    for n, score in zip(size, model.score(x), strict=True):
        i, v = x.index[at:at + n], x.value[at:at + n]
        total = model.bias + model.weight[i] @ v + sum(
            model.vectors[i[a]] @ model.vectors[i[b]] * v[a] * v[b] for a in range(n) for b in range(a))
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
        at += n


def test_held_out_documents_are_told_apart(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1" if os.environ.get("TEST_DATA_DIR") else pytest.skip("TEST_DATA_DIR is not set")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_report(documents, labels).join(labels, "doc_id").where("held_out").select("score", "quality", "predicted").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    ranks = (good[:, None] > bad[None, :]).mean()
    print(ranks, (rows.predicted == rows.quality).mean(), len(rows), rows.predicted[rows.quality == 1].mean())
    assert ranks > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_odd_rows(spark):
    rows = [(1, "good text here", None, 1), (1, "good text here", None, 1), (2, None, 5, 1), (3, "", -4, 1), (None, "x " * 50000, 9, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    out = quality_report(df, labels).collect()
    assert len(out) == 5 and all(0 <= r.score <= 1 for r in out)
    assert {r.score for r in quality_report(df, labels.where("false")).collect()} == {0.5}
    assert good_documents(df, labels.where("false")).columns == df.columns
    assert quality_report(df.where("false"), labels).count() == 0
