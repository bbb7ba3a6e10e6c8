import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from procnet.llm.encoder import TextEncoder
from procnet.llm.packing import packing_report
from procnet.llm.token_files import EliasFano, token_file_report, write_token_files


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def plain_ids(path, texts, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def made_up_rows():
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["one", "tokens,", "längere", "x\n", "", "  ", "it's"], k=rng.choice([0, 5, 300, 2500]))))
            for i in range(120)]
    rows += [(200, None), (201, ""), (202, "word " * 9000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    path, rng = vocabulary(name), random.Random(3)
    texts = ["".join(rng.choices(" \n\t'sabÉ1! ́<|", k=rng.randint(0, 30))) for _ in range(5000)]
    texts += ["a  b \n c", "x<|endoftext|> y", "ΟΔΟΣ Σ", "", " ", None]
    got = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(path).encode(texts)]
    assert got == [x[:-1] for x in plain_ids(path, texts, 0)]


def test_packing_keeps_every_id_once(spark):
    path, rows = vocabulary("word_bpe_49k.json"), made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = packing_report(df, path, 2).collect()
    want = dict(zip([r[0] for r in rows], plain_ids(path, [r[1] for r in rows], 2), strict=True))
    of, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        of[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert of.keys() == want.keys()
    for doc_id, parts in of.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            ids = want[doc_id][p.start:p.start + p.length]
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(want[doc_id]), zlib.crc32(np.array(ids, "<u4").tobytes()))
            at += p.length
        assert at == len(want[doc_id])
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096
    total = sum(map(len, want.values()))
    assert len(sequences) <= total // 4096 + 2


def test_boundaries_in_few_bits():
    rng = np.random.default_rng(4)
    for values in ([0], [5], [3, 3, 3], [0, 2**31], np.cumsum(rng.integers(1, 2000, 5000)), np.arange(1000)):
        data = EliasFano.encode(np.array(values))
        found = EliasFano(data)
        assert found.values().tolist() == list(values)
        picks = range(0, len(values), 7)
        assert [found[i] for i in picks] == [values[i] for i in picks]
    assert len(EliasFano.encode(np.cumsum(rng.integers(1, 2000, 100_000)))) < 100_000 * 13 / 8
    assert EliasFano(EliasFano.encode(np.array([]))).values().tolist() == []


def test_files_return_what_was_encoded(spark, tmp_path):
    path, rows = vocabulary("byte_bpe_50k.json"), made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_files(df, str(tmp_path / "ids"), path, 0)
    got = sorted(map(tuple, token_file_report(spark, str(tmp_path / "ids")).collect()))
    rows.sort(key=lambda r: r[0])
    want, start = [], 0
    for (doc_id, _), ids in zip(rows, plain_ids(path, [r[1] for r in rows], 0), strict=True):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_tables_and_null_ids(spark, tmp_path):
    df = spark.createDataFrame([(None, "a b", 1), (None, "a b", 1)], "doc_id long, text string, start int")
    assert len(packing_report(df, vocabulary("word_bpe_49k.json"), 2).collect()) == 2
    assert packing_report(df.where("false"), vocabulary("word_bpe_49k.json"), 2).count() == 0
    for rows, name in ((df, "two"), (df.where("false"), "none")):
        write_token_files(rows, str(tmp_path / name), vocabulary("byte_bpe_50k.json"), 0)
        assert token_file_report(spark, str(tmp_path / name)).count() == rows.count()
