"""Phrases whose words stand together more often than chance would have it.

Every run of one to ``longest`` words gets a Rabin-Karp fingerprint: prefix polynomials over
the text give the hash of any run in constant time. Spark adds up the fingerprints and keeps
one place where each occurs; only the text of frequent phrases is ever read out again, from
those places. Runs are counted by length, and a run counts only if both runs one word shorter
within it are frequent, which loses none that is frequent itself.

Each fingerprint carries a second one with another modulus. Phrases that collide differ in
it, and the phrases behind such fingerprints are counted again by their texts, so counts are
exact whatever the hashes do.

Words are runs of characters other than blanks and tabs within pieces, which end at
``.,;:!?`` and line breaks; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procnet.llm.storage import stored
from procnet.llm.text_arrays import FOLDED_CODES, RollingHash, chunks, large_text, mix
from procnet.operators.skew import grid_join

MIN_COUNT, LONGEST = 10, 3
NO_LANGUAGE = "und"

_kinds = np.zeros(256, np.uint8)
_kinds[[0x20, 0x09]] = 1
_kinds[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 32

# The second fingerprint is a polynomial modulo a prime.
_PRIME, _POINT = 2**31 - 1, 1_103_515_245
# A place is the hash of a text without its last bits, which hold the first word and the length.
_PLACE_BITS, _SIZE_BITS = 24, 2
_WORDS_APART = 1 << (_PLACE_BITS - _SIZE_BITS)
# A set of fingerprints is a table with one bit for every value of their first bits.
_SET_BITS = 27

# Bytes of text that are fingerprinted together; each takes some 100 bytes of memory.
_TEXT_BYTES = 1 << 18

# Parts of a language that are ranked on their own first.
_RANK_PARTS = 8

_ROWS = "key bigint, check bigint, count bigint, place bigint"


@lru_cache(maxsize=4)
def _prime_powers(point: int, room: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < room:
        out = np.concatenate([out, out * np.uint64(pow(point, len(out), _PRIME)) % np.uint64(_PRIME)])
    return out


class PhraseText:
    """The words of some texts, end to end with one blank after each, and their fingerprints."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, bits: int = 64):
        kind = _kinds[data]
        inside = np.concatenate([[False], kind == 0, [False]])
        edge = inside[1:] != inside[:-1]
        opens, closes = edge & inside[1:], edge & inside[:-1]
        # A word ends with its text even if the next text starts with one.
        joint = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]
        opens[joint] = closes[joint] = True
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        size = last - first
        self.words = len(first)
        self.text_of = np.searchsorted(bounds, first, "right") - 1
        self.word_bounds = np.searchsorted(first, bounds)
        stops = np.concatenate([[0], np.cumsum(kind == 2)])
        self._piece = stops[first] + self.text_of
        self._starts = np.cumsum(size + 1) - size - 1
        self._ends = self._starts + size
        self.letters = np.full(int(size.sum()) + self.words, 0x20, np.uint8)
        self.letters[np.arange(int(size.sum())) + np.repeat(np.arange(self.words), size)] = _lower[data[inside[1:-1]]]
        self._seeds, self._bits = seeds, bits
        self._hash = RollingHash(self.letters, FOLDED_CODES)
        room = 1 << max(16, len(self.letters).bit_length())
        self._back = _prime_powers(pow(_POINT, -1, _PRIME), room)
        terms = (self.letters.astype(np.uint64) + np.uint64(1)) * _prime_powers(_POINT, room)[:len(self.letters)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms % np.uint64(_PRIME))])

    def runs(self, size: int) -> np.ndarray:
        """The first words of all runs of ``size`` words within a piece."""
        if size < 2:
            return np.arange(self.words)
        return np.flatnonzero(self._piece[size - 1:] == self._piece[:self.words - size + 1])

    def _range(self, first: np.ndarray, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self._starts[first]
        return start, np.where(np.asarray(size) > 0, self._ends[np.minimum(first + np.maximum(size, 1) - 1, self.words - 1)], start)

    def keys(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """The fingerprint of each run; runs of texts with other seeds have others."""
        keys = mix(self._hash.ranges(*self._range(first, size)) ^ self._seeds[self.text_of[first]])
        return keys >> np.uint64(64 - self._bits) << np.uint64(64 - self._bits)

    def checks(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        start, end = self._range(first, size)
        prime = np.uint64(_PRIME)
        return ((self._sums[end] - self._sums[start]) % prime * self._back[start] % prime).astype(np.int64)

    def phrase(self, first: int, size: int) -> str:
        if not size:
            return ""
        return self.letters[self._starts[first]:self._ends[first + size - 1]].tobytes().decode()


def _holds(members: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - _SET_BITS)
    return members[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


def _member_table(groups: DataFrame) -> np.ndarray:
    """The bit table of the keys in ``groups``: 16 MB however many there are.

    Other keys may share a bit; that costs work, never a phrase.
    """
    slot = F.shiftrightunsigned("key", 64 - _SET_BITS)
    found = (groups.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _SET_BITS}) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (_SET_BITS - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _texts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, PhraseText]]:
    for batch in batches:
        for first, stop, data, bounds in chunks(large_text(batch.column("text")), _TEXT_BYTES):
            part = batch.slice(first, stop - first)
            seeds = part.column("seed").to_numpy().view(np.uint64)
            yield part, PhraseText(data, bounds, seeds, bits)


def _promising(text: PhraseText, size: int, members) -> np.ndarray:
    """Runs of ``size`` words whose parts of one word less are all among ``members``."""
    runs = text.runs(size)
    if size < 2:
        return runs
    good = _holds(members.value, text.keys(np.arange(text.words), 1)) if size == 2 else np.zeros(text.words, bool)
    if size > 2:
        shorter = text.runs(size - 1)
        good[shorter] = _holds(members.value, text.keys(shorter, size - 1))
    return runs[good[runs] & good[runs + 1]]


def _count(size: int, members, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per chunk of texts one row for each fingerprint (several where it covers several phrases)."""
        for part, text in _texts(batches, bits):
            runs = _promising(text, size, members)
            if not len(runs):
                continue
            keys, checks = text.keys(runs, size), text.checks(runs, size)
            order = np.lexsort((checks, keys)) if bits < 64 else np.argsort(keys, kind="stable")
            keys, checks, runs = keys[order], checks[order], runs[order]
            new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])]))
            runs, counts = runs[new], np.diff(np.append(new, len(keys)))
            of = text.text_of[runs]
            index = (runs - text.word_bounds[of]) % _WORDS_APART
            place = part.column("place").to_numpy()[of] | index << _SIZE_BITS | size
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(checks[new]), pa.array(counts), pa.array(place)],
                                             ["key", "check", "count", "place"])
    return count


def _read_out(bits: int):
    def read_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases at the wanted places of each text."""
        for batch in batches:
            out = {"lang": [], "phrase": [], "size": [], "count": []}
            for i, wanted in enumerate(batch.column("wanted")):
                part = batch.slice(i, 1)
                _, text = next(_texts(iter([part]), bits))
                want = pa.Table.from_struct_array(wanted.values)
                key, check, place, count = (want[c].to_numpy() for c in ("key", "check", "place", "count"))
                size = place & (1 << _SIZE_BITS) - 1
                first = place >> _SIZE_BITS & _WORDS_APART - 1
                # In a very long text a place stands for several, of which the fingerprint picks one.
                while len(first):
                    inside = first + np.maximum(size, 1) <= text.words
                    key, check, size, first, count = (x[inside] for x in (key, check, size, first, count))
                    hit = (text.keys(first, size).view(np.int64) == key) & (text.checks(first, size) == check)
                    for f, s, c in zip(first[hit].tolist(), size[hit].tolist(), count[hit].tolist(), strict=True):
                        out["lang"].append(batch.column("lang")[i].as_py())
                        out["phrase"].append(text.phrase(f, s))
                        out["size"].append(s)
                        out["count"].append(c)
                    key, check, size, first, count = (x[~hit] for x in (key, check, size, first + _WORDS_APART, count))
            yield pa.RecordBatch.from_pydict(out, _PHRASES)
    return read_out


_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("count", pa.int64())])


def _spell_out(longest: int, members, bits: int):
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every run whose fingerprint is among ``members``, by its text."""
        for part, text in _texts(batches, bits):
            langs = part.column("lang").to_pylist()
            for size in range(longest + 1):
                runs = text.runs(size)
                keys = text.keys(runs, size)
                hit = _holds(members.value, keys)
                runs = runs[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[hit].view(np.int64)), pa.array([langs[t] for t in text.text_of[runs]], pa.string()),
                     pa.array([text.phrase(r, size) for r in runs], pa.string()), pa.array(np.full(len(runs), size, np.int32))],
                    ["key", "lang", "phrase", "size"])
    return spell_out


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, bits: int = 64) -> DataFrame:
    """Phrases of at most ``longest`` (up to 3) words that occur ``min_count`` times in one language.

    Returns lang (null: ``und``), phrase, size in words and count; overlapping occurrences
    count, each row of ``docs`` counts, and columns other than ``lang`` and ``text`` are
    ignored. The empty phrase, of size 0, has the number of all words. ``bits`` is the
    length of the first fingerprint.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text <> ''")
    texts = texts.withColumn("seed", F.xxhash64("lang")).withColumn(
        "place", F.shiftleft(F.shiftright(F.xxhash64("lang", "text"), _PLACE_BITS), _PLACE_BITS))
    columns = ["text", "seed", "place"]
    levels, members = [], None
    for size in range(longest + 1):
        counted = texts.select(columns).mapInArrow(_count(size, members, bits), _ROWS)
        levels.append(stored(counted.groupBy("key").agg(
            F.sum("count").alias("count"), F.min("place").alias("place"), F.min("check").alias("check"), F.max("check").alias("other"))
            .where(F.col("count") >= min_count), f"phrases-{size}"))
        if 0 < size < longest:
            members = broadcast(_member_table(levels[-1]))
    groups = reduce(DataFrame.unionByName, levels)
    wanted = (groups.where("check = other").groupBy(F.shiftleft(F.shiftright("place", _PLACE_BITS), _PLACE_BITS).alias("place"))
              .agg(F.collect_list(F.struct("key", "check", "count", "place")).alias("wanted")))
    schema = "lang string, phrase string, size int, count bigint"
    found = texts.join(wanted, "place").mapInArrow(_read_out(bits), schema).dropDuplicates(["lang", "phrase"])
    mixed = groups.where("check <> other").select("key", F.expr(f"cast(place & {(1 << _SIZE_BITS) - 1} as int)").alias("size"))
    if not mixed.isEmpty():
        spelled = texts.select(*columns, "lang").mapInArrow(_spell_out(longest, broadcast(_member_table(mixed)), bits),
                                                            "key bigint, lang string, phrase string, size int")
        found = found.unionByName(spelled.join(mixed, ["key", "size"], "left_semi").groupBy("lang", "phrase", "size")
                                  .agg(F.count("*").alias("count")).where(F.col("count") >= min_count))
    return stored(found, "phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, covered: int = 50, keep: int = 2000) -> DataFrame:
    """The ``keep`` phrases of each language whose words are most drawn to each other.

    A phrase of ``a`` occurrences, cut into a first part with ``l`` and a second with ``r``,
    scores a million times a * a / (l * r), rounded down; of its cuts the one with the least
    score counts, the first of equals. A phrase goes if a longer one that contains it has at
    least ``covered`` percent of its occurrences. Ties in score go to the more frequent
    phrase, then to the first in byte order. Returns lang, rank from 1, phrase, a, l, r, n
    (the words of the language) and score.
    """
    phrases = frequent_phrases(docs, min_count, longest)
    counts = phrases.where("size > 0").select("lang", "phrase", "count")
    several = phrases.where("size > 1")
    cuts = several.select("lang", "phrase", F.col("count").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                       F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    # A common word is a part of a great many phrases.
    for part, count in (("left", "l"), ("right", "r")):
        parts = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(count))
        cuts = stored(grid_join(cuts, parts, ["lang", part], "phrase", count), f"phrase-{part}-parts")
    score = F.expr("(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.score", "best.l", "best.r"))
    inner = several.select("lang", "count", F.split("phrase", " ").alias("words"), F.explode(F.sequence(F.lit(2), F.lit(longest))).alias("part"))
    inner = (inner.where(F.size("words") > F.col("part"))
             .select("lang", "count", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("part") + 1),
                                                            lambda i: F.array_join(F.slice("words", i, F.col("part")), " "))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    left = best.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    # Most phrases may be of one language, so parts of it are ranked before all that is left.
    for by in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))], ["lang"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase")
        left = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    words = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    return left.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
