import hashlib
import random
import re

from procnet.llm.decontamination import contamination_report, find_items, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(13, len(v))
            for i in range(len(v) - size + 1) if v else []:
                for j in range(len(w) - size + 1):
                    if w[j:j + size] == v[i:i + size]:
                        hit |= {*range(j, j + size)}
                        names.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_up_tables():
    rng = random.Random(2)
    some = lambda n, k=9: " ".join(rng.choices(["Alpha", "beta,", "gämma", "delta-x", "EPS", "zeta", "É", "10", "th"][:k], k=n))
    items = [(i, some(rng.choice([1, 2, 3, 5, 12, 13, 14, 30]))) for i in range(3, 25)]
    items += [(30, None), (31, ""), (32, "..."), (None, some(15)), (3, some(20)), (40, "th th"), (41, "q " * 20)]
    docs = []
    for i in range(80):
        parts = [some(rng.randint(0, 50), 3)]
        for _, text in rng.sample(items, rng.randint(0, 2)):
            parts += [(text or "").upper() if rng.random() < .5 else text or "", some(rng.randint(0, 30), 3)]
        docs.append((i, " ".join(parts)))
    return [*docs, (100, None), (101, ""), (102, "th"), (103, "q " * 300)], items


def test_matches_brute_force_in_one_block_and_in_many(spark):
    docs, items = made_up_tables()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert {r[0]: tuple(r[1:]) for r in contamination_report(df, bench).collect()} == want
    rows = find_items(df, bench, block_bytes=700).collect()
    got = {r.row.doc_id: (r.n_words, sum(r.hits[1::2]) - sum(r.hits[::2]), len(r["items"])) for r in rows}
    assert got == {k: v[:3] for k, v in want.items()}


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b c", 5), (1, "a b c", 5), (None, "x", 1)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert [tuple(r) for r in without_contaminated(df, bench).collect()] == [(None, "x", 1)]
    assert without_contaminated(df, bench.where("false")).count() == 3
    assert contamination_report(df.where("false"), bench).count() == 0
