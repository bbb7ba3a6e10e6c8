"""Group documents that differ in small edits only (order MinHash).

Candidates are found by shingles of five words, each labelled with its occurrence, so that
repeats count. A sketch takes the few shingles of a text with the smallest hashes and keeps
them in text order; texts with an equal sketch are candidates. Since order counts, the
chance of meeting follows edit similarity. Candidates are then aligned word by word: the
words that they share in the same order, within a band as wide as the similarity allows,
make up at least ``SIMILARITY`` of all their words. An edited word so counts once, not for
each of the five shingles that hold it.

Texts with the same words are one text throughout. In each bucket of equal sketches every
text is aligned with one leader, the text that shares most sketches with others, so a group
of thousands of copies costs a few alignments a copy, not one for every pair. Buckets that
this leaves in several parts hold texts that share a common passage, or copies edited too
much to be like the leader. Their texts meet once more by their rarest shingles: a pair
with ``SIMILARITY`` of its shingles in common shares one of the first few in each text, and
how far down the first shared one stands bounds the lengths that can match. No such pair is
lost there, and texts with only a common passage between them do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.llm.storage import stored
from procnet.llm.text_arrays import as_long, chunks, mix, run_hashes, word_bounds, word_hashes
from procnet.operators.network import connected_components

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 32
SKETCH_SIZE = 3
# Shingle counts are kept in a table of this size; shingles that share a slot are counted together.
COUNT_SLOTS = 2**21

_PLACE_BITS = 26
_PLACE_MASK = np.uint64(2**_PLACE_BITS - 1)
_NONE = np.uint64(2**64 - 1)
# Stands for the homes of a slot if there are several.
_SEVERAL = -1


def _shingles(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of all texts, and the bounds of each text's among them."""
    runs = run_hashes(words, SHINGLE)
    count = np.maximum(np.diff(rows) - SHINGLE + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    runs = runs[np.arange(bounds[-1]) - bounds[text] + rows[text]]
    own = mix(runs ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]]) if len(own) else np.zeros(0, bool)
    place = np.arange(len(own))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(runs + occurrence), bounds


def _sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes of each text that has shingles."""
    out = np.zeros((len(bounds) - 1, SKETCHES), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out
    starts, place = bounds[full], np.arange(len(shingles), dtype=np.uint64)
    for i, factor in enumerate(mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)):
        rank = (shingles * factor) & ~_PLACE_MASK | place
        least = np.empty((len(full), SKETCH_SIZE), np.uint64)
        for k in range(SKETCH_SIZE):
            least[:, k] = np.minimum.reduceat(rank, starts)
            rank[(least[:, k] & _PLACE_MASK)[least[:, k] != _NONE].astype(np.int64)] = _NONE
        at = np.where(least == _NONE, _NONE, least & _PLACE_MASK)
        at.sort(axis=1)
        sketch = np.full(len(full), i, np.uint64)
        for k in range(SKETCH_SIZE):
            there = at[:, k] != _NONE
            sketch = mix(sketch * np.uint64(31) + np.where(there, shingles[np.where(there, at[:, k], 0).astype(np.int64)], 0))
        out[full, i] = sketch
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in chunks(batch.column("text")):
            starts, ends, rows = word_bounds(data, bounds)
            words = word_hashes(data, starts, ends)
            shingles, at = _shingles(words, rows)
            size = np.diff(rows)
            # The words in order: a sum of their hashes, each times a power of an odd number.
            place = np.arange(len(words)) - np.repeat(rows[:-1], size)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(mix(words + mix(place.astype(np.uint64))), out=sums[1:])
            content = mix(sums[rows[1:]] - sums[rows[:-1]] + size.astype(np.uint64))
            sketches = _sketches(shingles, at)[np.diff(at) > 0]
            cuts = np.concatenate([[0], np.cumsum(np.where(np.diff(at) > 0, SKETCHES, 0))])
            own = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), own.column("version"), pa.array(content.view(np.int64), mask=size == 0),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), as_long(sketches.ravel()))],
                ["id", "version", "content", "sketches"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in chunks(batch.column("text")):
            starts, ends, rows = word_bounds(data, bounds)
            short = (word_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("content").slice(first, end - first),
                 pa.array([short[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.binary())],
                ["content", "words"])


def _shingle_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """The labelled shingles of each of ``texts``, given as words."""
    for text in texts:
        words = np.frombuffer(text.as_buffer(), np.uint32).astype(np.uint64)
        yield (_shingles(words, np.array([0, len(words)]))[0] >> np.uint64(32)).astype(np.uint32)


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """How many items ``a`` and ``b`` share in the same order, none moved by over ``band`` places.

    Each bit of ``free`` is an item of ``a`` within reach; it falls when one more item of ``b``
    can be matched up to there. So a whole row of the alignment is one number (Hyyro, 2004).
    """
    step = max(band, 1024)
    free, low, high, found = 0, 0, 0, 0
    for start in range(0, len(b), step):
        reach = min(max(start - band, 0), len(a)), min(start + step + band, len(a))
        passed = reach[0] - low
        found += passed - (free & ((1 << passed) - 1)).bit_count()
        free = free >> passed | ((1 << (reach[1] - high)) - 1) << (high - reach[0])
        low, high = reach
        places: dict[int, int] = {}
        bit = 1
        for item in a[low:high].tolist():
            places[item] = places.get(item, 0) | bit
            bit <<= 1
        for at in map(places.get, b[start:start + step].tolist()):
            if at:
                met = free & at
                free = (free + met) | (free - met)
        free &= bit - 1
    return found + high - low - free.bit_count()


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    return int(differ.argmax()) if differ.any() else size


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two sequences share ``least`` of all they have, in order."""
    total = len(a) + len(b)
    needed = int(np.ceil(total * least / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return False
    band = total - 2 * needed
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    needed -= start + end
    return needed <= 0 or (np.isin(a, b).sum() >= needed and aligned(a, b, band) >= needed)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = (np.frombuffer(x.as_buffer(), np.uint32) for pair in zip(batch.column(3), batch.column(4), strict=True) for x in pair)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([similar(a, b) for a, b in zip(both, both, strict=True)], pa.bool_())],
            ["content", "other", "weight", "similar"])


def _aligned(pairs: DataFrame, sequences: DataFrame, name: str) -> DataFrame:
    """The similar ones of ``pairs`` (content, other, weight)."""
    both = (pairs.join(sequences, "content")
            .join(sequences.select(F.col("content").alias("other"), F.col("words").alias("others")), "other")
            .select("content", "other", "weight", "words", "others"))
    judged = both.mapInArrow(_align, "content bigint, other bigint, weight bigint, similar boolean")
    return stored(judged.where("similar").drop("similar"), name)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, marks = np.zeros((2, COUNT_SLOTS), np.int32)
    for batch in batches:
        for mark, shingles in zip(batch.column("mark").to_pylist(), _shingle_runs(batch.column("words")), strict=True):
            slots = shingles % COUNT_SLOTS
            np.add.at(counts, slots, 1)
            marks[slots] = np.where((marks[slots] == 0) | (marks[slots] == mark), mark, _SEVERAL)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slots, counts[slots], marks[slots])], ["slot", "n", "mark"])


def _shared_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in ``texts`` (mark, words); 1 if in one home only.

    Pairs of one home are not looked for, so what only its texts share is shared by no pair.
    """
    found = (texts.select("mark", "words").mapInArrow(_slot_counts, "slot bigint, n int, mark int").groupBy("slot")
             .agg(F.least(F.sum("n"), F.lit(2**31 - 1)).cast("int").alias("n"), F.min("mark").alias("low"), F.max("mark").alias("high"))
             .where(f"low < high or low = {_SEVERAL}").select("slot", "n").toArrow())
    counts = np.ones(COUNT_SLOTS, np.int32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _band(length: np.ndarray | int) -> np.ndarray:
    """Lengths in steps of a twentieth."""
    return np.floor(np.log(np.maximum(length, 1)) / np.log(1.05)).astype(np.int64)


def rare_keys(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text as the shorter and as the longer one of a pair.

    Two similar texts have a key in common, the shorter one's among the first and the longer
    one's among the second. ``counts`` only orders the shingles; any counts keep this true.
    """
    size = len(shingles)
    seen = counts[shingles % COUNT_SLOTS]
    order = np.lexsort((shingles, seen))[:int(size * (1 - SIMILARITY) + 1e-9) + 1]
    order = order[seen[order] > 1]
    # What stands before the first shared shingle is not shared.
    before = np.searchsorted(np.sort(seen), 2) + np.arange(len(order))
    share = SIMILARITY / (1 + SIMILARITY)
    longest = np.minimum(np.floor((size - before) / share - size + 1e-9), size)
    rare, own = shingles[order].astype(np.uint64), _band(size)
    key = lambda of, band: mix(of | np.uint64(band) << np.uint64(32))
    first = int(_band(int(np.ceil(size * SIMILARITY - 1e-9))))
    longer = [key(rare[_band(longest) >= band], band) for band in range(first, int(own) + 1)]
    return key(rare[longest >= size], own), np.concatenate(longer)


def _rare_keys(batches: Iterator[pa.RecordBatch], counts: Broadcast, met: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Keys of texts as the shorter one of a pair; given ``met``, as the longer one.

    ``met`` marks the home of the shorter texts' keys in each slot, so a longer text gives only
    keys that a text of another home may have. A group of copies thus gives next to none.
    """
    for batch in batches:
        keys = [np.zeros(0, np.uint64)]
        for mark, shingles in zip(batch.column("mark").to_pylist(), _shingle_runs(batch.column("words")), strict=True):
            own, longer = rare_keys(shingles, counts.value)
            if met is not None:
                there = met.value[longer % COUNT_SLOTS]
                own = longer[(there != 0) & (there != mark)]
            keys.append(own)
        of = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys[1:]]))
        yield pa.RecordBatch.from_arrays([as_long(np.concatenate(keys)), batch.column("content").take(of), batch.column("home").take(of)],
                                         ["key", "content", "home"])


def _rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs of ``texts`` (content, home, words) with different homes that may be similar."""
    share = texts.sparkSession.sparkContext.broadcast
    # Homes are hashes, of which 31 bits tell them apart in tables of slots.
    mark = F.greatest(F.shiftrightunsigned("home", 33), F.lit(1)).cast("int")
    texts = texts.withColumn("mark", mark)
    counts, columns = share(_shared_counts(texts)), "key bigint, content bigint, home bigint"
    shorter = stored(texts.mapInArrow(lambda batches: _rare_keys(batches, counts), columns), "rare-shingles")
    found = shorter.groupBy(F.col("key").bitwiseAND(COUNT_SLOTS - 1).alias("slot")).agg(
        F.when(F.min(mark) == F.max(mark), F.min(mark)).otherwise(_SEVERAL).alias("mark")).toArrow()
    marks = np.zeros(COUNT_SLOTS, np.int32)
    marks[found["slot"].to_numpy()] = found["mark"].to_numpy()
    met = share(marks)
    longer = texts.mapInArrow(lambda batches: _rare_keys(batches, counts, met), columns)
    shorter = shorter.select("key", F.col("content").alias("other"), F.col("home").alias("others"))
    return (longer.join(shorter, "key").where("home <> others")
            .select("content", "other", F.lit(0).cast("bigint").alias("weight")).distinct())


def _links(signed: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of similar contents (src, dst) that connect every group found."""
    one = signed.where("size(sketches) > 0").groupBy("content").agg(F.min(F.struct("id", "version")).alias("of"))
    keys = (signed.join(one.select("content", "of.*"), ["content", "id", "version"])
            .select("content", F.explode("sketches").alias("sketch")))
    shared = keys.groupBy("sketch").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    left = keys.join(shared.select("sketch"), "sketch").distinct()
    # A text that shares its sketches with many others is likely the one they were edited from.
    size = left.groupBy("sketch").agg(F.count("*").alias("n"))
    weight = left.join(size, "sketch").groupBy("content").agg(F.sum("n").alias("weight"))
    left = stored(left.join(weight, "content").select("sketch", "content", "weight"), "shared-sketches")
    texts = (left.select("content").distinct().join(one, "content").select("content", "of.*")
             .join(documents, ["id", "version"]).select("content", "text"))
    sequences = stored(texts.mapInArrow(_sequences, "content bigint, words binary").dropDuplicates(["content"]), "words")
    leaders = left.groupBy("sketch").agg(F.max(F.struct("weight", "content")).alias("first")).select(
        "sketch", F.col("first.content").alias("other"), F.col("first.weight").alias("weight"))
    tries = left.drop("weight").join(leaders, "sketch").where("content <> other").select("content", "other", "weight").distinct()
    near = _aligned(tries, sequences, "like-leaders")
    homes = near.groupBy("content").agg(F.max(F.struct("weight", "other"))["other"].alias("home"))
    # A leader may be like a leader of more texts, whose home is then that of both.
    for _ in range(2):
        above = homes.select(F.col("content").alias("home"), F.col("home").alias("above"))
        homes = homes.join(above, "home", "left").select("content", F.coalesce("above", "home").alias("home"))
    parts = left.join(homes, "content", "left").select("sketch", "content", F.coalesce("home", "content").alias("home"))
    several = (parts.groupBy("sketch").agg(F.count("*").alias("n"), F.min("home").alias("a"), F.max("home").alias("b"))
               .where("n > 2 and a < b").select("sketch"))
    unlike = stored(parts.join(several, "sketch").select("content", "home").distinct().join(sequences, "content"), "unlike-leaders")
    rest = _aligned(_rare_pairs(unlike), sequences, "like-others")
    return near.unionByName(rest).select(F.col("content").alias("src"), F.col("other").alias("dst"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of each row of ``documents`` (doc_id, text): doc_id, class_id and more.

    ``class_id`` is the smallest doc_id of the group, and ``version`` a hash of the text;
    ``first`` marks the row that stands for the group. Texts are in one group if a chain of
    similar texts connects them. Texts of fewer than five words match only the same words;
    a text without words is alone. A null id counts as the smallest; a row that occurs
    twice is in one group with itself, and both are marked if one is.
    """
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("id"),
                             F.xxhash64("text").alias("version"), "text")
    signed = stored(keyed.mapInArrow(_sign, "id bigint, version bigint, content bigint, sketches array<bigint>"), "sketches")
    rows = signed.select("id", "version", F.coalesce("content", F.xxhash64("id", "version")).alias("group"))
    groups = connected_components(_links(signed, keyed)).select(F.col("node").alias("group"), "component")
    rows = rows.join(groups, "group", "left").select("id", "version", F.coalesce("component", "group").alias("group"))
    first = rows.groupBy("group").agg(F.min(F.struct("id", "version")).alias("of"))
    known = lambda c: F.when(c != -2**63, c)
    return rows.join(first, "group").select(
        known(F.col("id")).alias("doc_id"), known(F.col("of.id")).alias("class_id"), "version",
        (F.struct("id", "version") == F.col("of")).alias("first"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near duplicates: that with the smallest id."""
    first = near_duplicates(documents.select("doc_id", "text")).where("first").select("doc_id", "version").distinct()
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    rows = rows.select("row", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("version"))
    same = rows["doc_id"].eqNullSafe(first["doc_id"]) & (rows["version"] == first["version"])
    return rows.join(first, same, "left_semi").dropDuplicates(["doc_id", "version"]).select("row.*")
