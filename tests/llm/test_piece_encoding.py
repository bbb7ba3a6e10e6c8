import hashlib
import os
import random

import pytest

from procnet.llm.piece_encoding import PieceEncoder, encode_pieces, piece_report

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), MODEL)


@pytest.fixture(scope="module")
def library(model):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


ODD = [None, "", " ", "   a  b ", "▁a b", "▁▁", "a_b", "e.g. x² 3½ __init__(self)", "<s> not special </s><unk><0x41>",
       "\x00a\tb\r\n\nc", "ideographic　space", "decomposed é and é, ﬁ", "🤖🤖 한국어 中文字符 สวัสดี कि", "a" * 3000,
       "ab" * 2000 + " " * 50 + "x", "中" * 500]


def test_ids_and_texts_equal_the_library(spark, model, library):
    rng = random.Random(4)
    letters = "aeiou thrn.,_▁\ń²ÿ中🤖"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    rows = encode_pieces(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "") + [library.eos_id()]
        assert row.ids == want
        assert row.decoded == library.decode(want)


def test_report_of_repeated_rows_and_null_ids(spark, model, library):
    docs = spark.createDataFrame([(None, "two words"), (1, "two words"), (1, "two words"), (2, None)], "doc_id long, text string")
    ids = library.encode("two words") + [library.eos_id()]
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = (len(ids), digest(" ".join(map(str, ids))), digest("two words"))
    got = sorted(piece_report(docs, model).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [tuple(r) for r in got] == [(None, *want), (1, *want), (1, *want),
                                       (2, 1, digest(str(library.eos_id())), digest(""))]
    assert piece_report(docs.where("false"), model).count() == 0


def test_long_and_short_words_are_merged_alike(model):
    encoder = PieceEncoder(model)
    words = ["▁the", "international", "aaaaaaaaaaaa", "thththth", "▁▁▁▁▁", "ß", "中文"]
    symbols, counts = encoder.merge_short(words)
    assert symbols.tolist() == [s for w in words for s in encoder.merge_long(w).tolist()]
    assert counts.tolist() == [len(encoder.merge_long(w)) for w in words]
