import os
import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."
    passage, item, near = prose(70), prose(20), prose(300)
    texts = {i: prose(120) for i in range(60)}
    texts |= {i: prose(120).upper().replace(" ", "!! ") for i in range(60, 100)}
    texts |= {100: near, 101: near + " more", 102: prose(50) + passage, 103: prose(50) + passage, 104: prose(40) + " " + item, 105: None}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{i}"))
        kept.append({r.doc_id: r for r in docs.collect()})
        assert i == 4 or docs.columns == columns
    assert {*range(60), 100, 101, 102, 103, 104} <= kept[0].keys() and not {*range(60, 100)} & kept[0].keys()
    assert kept[0].keys() - kept[1].keys() == {101}
    assert kept[1].keys() == kept[2].keys()
    assert passage in kept[2][102].text and passage[:99] not in kept[2][103].text
    assert kept[2][103].n_chars == len(kept[2][103].text)
    assert kept[2].keys() - kept[3].keys() == {104}
    assert kept[3].keys() == kept[4].keys()
