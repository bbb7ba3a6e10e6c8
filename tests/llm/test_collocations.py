import random
import re
from collections import Counter

from procnet.llm.collocations import collocations, frequent_phrases


def brute_force_counts(docs):
    """Phrases of up to three words by language, counted one by one."""
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for size in (1, 2, 3):
                counts.update((lang, " ".join(w[i:i + size])) for i in range(len(w) - size + 1))
    return counts, words


def brute_force(docs, min_count, keep):
    f, n = brute_force_counts(docs)
    candidates = {p: a for p, a in f.items() if a >= min_count and " " in p[1]}
    out = []
    for (lang, phrase), a in candidates.items():
        if any(other[0] == lang and other[1] != phrase and f" {phrase} " in f" {other[1]} " and 100 * b >= 50 * a
               for other, b in candidates.items()):
            continue
        w = phrase.split(" ")
        cuts = [(f[lang, " ".join(w[:k])], f[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, phrase.encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= keep:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


def random_docs(seed=1, count=400):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "ÉTÉ", "été", "x-ray", "(a)", "hong", "kong", "中文", "b c"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", "!", ""]
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(40))))
            for _ in range(count)]
    return docs + [("en", "new york city " * 60), ("en", "new york city " * 60), ("en", None), ("en", ""), ("fr", " \t.\n"), ("en", "york")]


SCHEMA = "lang string, text string, phrase string, count string"


def test_equals_counting_one_by_one(spark):
    docs = random_docs()
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    got = sorted(tuple(r) for r in collocations(df, min_count=5, keep=25).collect())
    assert got == brute_force(docs, 5, 25)
    assert len({lang for lang, *_ in got}) == 3


def test_colliding_fingerprints_are_counted_by_text(spark):
    docs = random_docs(2, 150)
    counts, words = brute_force_counts(docs)
    want = {(*p, c) for p, c in counts.items() if c >= 5} | {(lang, "", c) for lang, c in words.items() if c >= 5}
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    for bits in (64, 6):
        got = [(r.lang, r.phrase, r["count"]) for r in frequent_phrases(df, 5, bits=bits).collect()]
        assert len(got) == len(want) and set(got) == want, bits


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert collocations(df).count() == 0
