import random
from itertools import combinations

import numpy as np

from procnet.llm import near_duplicates as operator
from procnet.llm.near_duplicates import COUNT_SLOTS, aligned, near_duplicates, one_of_each, rare_keys, similar


def made_up_groups():
    """Texts of groups far apart from each other, with few edits inside a group."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, groups = [], []
    common = " ".join(word() for _ in range(12))
    for size in [1] * 20 + [2] * 10 + [5, 40]:
        base = [word() for _ in range(rng.choice([150, 400, 2000]))]
        group = []
        for _ in range(size):
            text = base.copy()
            for _ in range(rng.randint(0, len(base) // 150)):
                text[rng.randrange(len(text))] = word()
            group.append(len(rows))
            rows.append((len(rows), " ".join(text) + " " + common))
        groups.append(group)
    return rows, groups


def shingles(text):
    words = text.split()
    return {*zip(*(words[i:] for i in range(5)), strict=False)}


def test_groups_of_edited_copies(spark):
    rows, groups = made_up_groups()
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    sets = [shingles(text) for _, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            assert got[a] == got[b]
    for group in groups:
        assert {got[i] for i in group} <= {*group}


def common_in_order(a, b):
    """Plain longest common subsequence."""
    row = [0] * (len(a) + 1)
    for y in b:
        before = 0
        for i, x in enumerate(a):
            before, row[i + 1] = row[i + 1], before + 1 if x == y else max(row[i + 1], row[i])
    return row[-1]


def test_alignment_equals_the_plain_one():
    rng = random.Random(2)
    for size, kinds in [(60, 12)] * 200 + [(1500, 400)] * 2:
        a = [rng.randrange(kinds) for _ in range(rng.randrange(size))]
        b = [x for x in a if rng.random() > 0.05] if size > 60 else [rng.randrange(kinds) for _ in range(rng.randrange(size))]
        common = common_in_order(a, b)
        a, b = np.array(a, np.uint32), np.array(b, np.uint32)
        assert aligned(a, b, max(100, len(a) - len(b))) == common
        assert similar(a, b) == (5 * common >= 4 * (len(a) + len(b) - common))


def test_copies_with_a_tenth_of_their_words_edited(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(100):
        base = [word() for _ in range(rng.choice([60, 200, 1200]))]
        copy = [word() if rng.random() < 0.08 else w for w in base]
        rows += [" ".join(base), " ".join(copy)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(enumerate(rows), "doc_id long, text string")).collect()}
    alike = [i for i in range(0, 200, 2)
             if 2 * common_in_order(a := rows[i].split(), b := rows[i + 1].split()) >= 0.9 * (len(a) + len(b))]
    assert len(alike) > 60
    assert sum(got[i] == got[i + 1] for i in alike) >= 0.9 * len(alike)
    assert all(got[i] in (i, i - i % 2) for i in got)


def test_similar_texts_share_a_rare_key():
    rng = np.random.default_rng(3)
    tried = 0
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        a = rng.choice(2000, size, replace=False).astype(np.uint32)
        b = np.delete(a, rng.integers(0, size, rng.integers(0, size // 5 + 1)))
        b = np.insert(b, rng.integers(0, len(b) + 1), np.arange(3000, 3000 + rng.integers(0, size // 8 + 1), dtype=np.uint32))
        if not similar(a, b):
            continue
        tried += 1
        counts = rng.integers(2, 30, COUNT_SLOTS) if tried % 50 == 1 else counts
        (short_a, long_a), (short_b, long_b) = rare_keys(a, counts), rare_keys(b, counts)
        assert np.isin(short_a, long_b).any() or np.isin(short_b, long_a).any()
    assert tried > 500


def test_links_of_a_common_passage_and_of_copies_unlike_their_leader(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, base = [word() for _ in range(60)], [word() for _ in range(140)]
    edited = lambda words, places: [word() if i in places else w for i, w in enumerate(words)]
    texts = [edited(base, rng.sample(range(140), 3)) for _ in range(150)] + [base]
    # So many edits are too many to be like the base, but two texts have the same ones.
    texts += [edited(t, {9}) for t in [edited(base, {*range(16, 140, 6)})] * 2]
    texts += [[word() for _ in range(40)] + passage for _ in range(150)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(151)} == {0}
    assert got[151] == got[152] == 151
    assert all(got[i] == i for i in range(153, 303))


def test_copies_of_one_text_give_next_to_no_keys(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base, keys = [word() for _ in range(140)], []
    edited = lambda words, places: [word() if i in places else w for i, w in enumerate(words)]
    texts = [edited(base, rng.sample(range(140), 3)) for _ in range(150)] + [base, base[:100], base[:100] + [word()]]
    stored = operator.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "rare-shingles":
            keys.append(table.count())
        return table

    monkeypatch.setattr(operator, "stored", counted)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < 151 else 151 for i in range(153)}
    assert sum(keys) < len(texts)


def test_order_counts(spark):
    rng = random.Random(1)
    parts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(6)]
    rows = [(1, " ".join(parts)), (2, " ".join(parts[::-1])), (3, " ".join(parts).upper() + "!")]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_short_texts_with_the_same_words_are_one_group(spark):
    rows = [(i, "That it." if i % 3 else f"Some {i} other text {i} of seven words.") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert got == {i: 1 if i % 3 else i for i in range(60)}


def test_odd_rows(spark):
    text = "the same ten words of text again and again here"
    rows = [(None, text, 1), (None, text, 1), (5, text + "!", 2), (6, None, 3), (7, "", 3), (8, "one two", 3), (9, "One two.", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, version int")
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, None)] * 2 + [(5, None), (6, 6), (7, 7), (8, 8), (9, 8)], key=str)
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [6, 7, 8, None]
    assert near_duplicates(df.where("false")).count() == 0
