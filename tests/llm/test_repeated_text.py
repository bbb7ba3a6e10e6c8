import hashlib
import random

from procnet.llm.repeated_text import remove_repeats, repeat_report


def brute_force(rows, length):
    """Judge every string of every text against a set of those seen before it."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            s = body[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        out[doc_id] = (len(body), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (30, 60, 25)]
    rows = []
    for i in range(60):
        parts = [prose(rng.randint(0, 60))]
        for s in rng.sample(shared, rng.randint(0, 2)):
            cut = rng.randint(0, 40)
            parts += [s[cut:], prose(rng.randint(0, 20))]
        rows.append((i, " ".join(parts)))
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, "ab" * 400), (63, "x" * 350), (64, ""), (65, None),
             (66, "ab" * 60), (67, "a" * 99), (68, "a" * 100), (69, "a" * 101)]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in repeat_report(df).collect()}
    assert got == brute_force(rows, 100)


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten " * 3
    rows = [(None, long, 1), (None, long, 1), (3, long + "é", 2), (3, "short", 2), (4, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    out = remove_repeats(df)
    assert out.columns == df.columns
    got = sorted(out.collect(), key=str)
    assert len(got) == 5
    assert [r.text for r in got if r.doc_id is None][0] == [r.text for r in got if r.doc_id is None][1] != ""
    assert {r.text for r in got if r.doc_id == 3} == {"é", "short"}
    assert remove_repeats(df.where("false")).count() == 0
