"""Find benchmark items that occur in training documents.

An item is matched by its windows of ``WINDOW`` consecutive words (all words of a shorter
item). To contain a window, a document must contain each of its shingles (runs of a few
words), so one is enough to look for: the rarest in the corpus, counted over all documents.
Where it occurs, its place in the window says where the window would have to start; starts
that would run out of the document are dropped, and the others are compared word by word.

The benchmark is broadcast in blocks of at most ``block_bytes`` of text, one pass over the
documents for each, so its size has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from procnet.llm.storage import stored
from procnet.llm.text_arrays import as_long, chunks, run_hashes, text_bytes, word_bounds, word_hashes

WINDOW = 13
SHINGLE = 4
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 20
_SHIFT = np.uint64(64 - _FILTER_BITS)


def _find(hashes: np.ndarray, known: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` has members of the sorted ``known``, and which. ``present``: a quick filter."""
    at = np.flatnonzero(present[(hashes >> _SHIFT).astype(np.int64)])
    which = np.searchsorted(known, hashes[at])
    hit = known[np.minimum(which, len(known) - 1)] == hashes[at]
    return at[hit], which[hit]


def _filter(known: np.ndarray) -> np.ndarray:
    present = np.zeros(2**_FILTER_BITS, bool)
    present[(known >> _SHIFT).astype(np.int64)] = True
    return present


@dataclass
class Windows:
    """The windows of a block of items: item, first word and number of words of each."""

    names: list[str]
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(items: list[tuple[object, str | None]], window: int) -> Windows:
        data, bounds = text_bytes(pa.array([t for _, t in items], pa.string()))
        starts, ends, rows = word_bounds(data, bounds)
        item, first, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            if a < b:
                at = np.arange(a, max(b - window, a) + 1)
                first.append(at)
                item.append(np.full(len(at), i))
                size.append(np.full(len(at), min(window, b - a)))
        return Windows(["" if n is None else str(n) for n, _ in items], word_hashes(data, starts, ends),
                       np.concatenate(item), np.concatenate(first), np.concatenate(size))


def _shingle_counts(documents: DataFrame, shingles: np.ndarray) -> dict[int, int]:
    """How often each of ``shingles`` (sorted) occurs in the texts of ``documents``."""
    known = documents.sparkSession.sparkContext.broadcast((shingles, _filter(shingles)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value[0]), np.int64)
        for batch in batches:
            for _, _, data, bounds in chunks(batch.column(0)):
                starts, ends, _ = word_bounds(data, bounds)
                runs = run_hashes(word_hashes(data, starts, ends), SHINGLE)
                total += np.bincount(_find(runs, *known.value)[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([as_long(known.value[0][found]), pa.array(total[found])], ["shingle", "n"])

    rows = (documents.mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")).collect())
    return {r.shingle % 2**64: r.n for r in rows}


def _prefixes(windows: Windows, counts: dict[int, int], shingles: np.ndarray) -> dict[int, tuple]:
    """By shingle length: sorted shingles to look for, a filter, and the windows of each."""
    table = {}
    for length in np.unique(np.minimum(windows.size, SHINGLE)).tolist():
        of = np.flatnonzero(np.minimum(windows.size, SHINGLE) == length)
        runs, offset = run_hashes(windows.words, length), np.zeros(len(of), np.int64)
        if length == SHINGLE:
            often = np.array([counts.get(int(s), 0) for s in shingles])[np.searchsorted(shingles, runs)]
            room = int(windows.size.max()) - SHINGLE + 1
            steps = np.arange(room)[None, :]
            inside = steps <= (windows.size[of] - SHINGLE)[:, None]
            at = np.minimum(windows.first[of][:, None] + steps, len(runs) - 1)
            offset = np.argmin(np.where(inside, often[at], np.iinfo(np.int64).max), axis=1)
        prefix = runs[windows.first[of] + offset]
        order = np.argsort(prefix, kind="stable")
        known, first, count = np.unique(prefix[order], return_index=True, return_counts=True)
        table[length] = known, _filter(known), first, count, of[order], offset[order]
    return table


def _hits(words: np.ndarray, rows: np.ndarray, windows: Windows, table: dict) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence; ``rows`` bounds the words of each text."""
    starts, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, (known, present, first, count, of, offset) in table.items():
        at, prefix = _find(run_hashes(words, length), known, present)
        each = count[prefix]
        place = np.repeat(first[prefix] - np.concatenate([[0], np.cumsum(each)[:-1]]), each) + np.arange(each.sum())
        window, start = of[place], np.repeat(at, each) - offset[place]
        text_end = rows[np.searchsorted(rows, np.repeat(at, each), "right")]
        text_start = rows[np.searchsorted(rows, np.repeat(at, each), "right") - 1]
        fits = (start >= text_start) & (start + windows.size[window] <= text_end)
        window, start = window[fits], start[fits]
        for step in range(int(windows.size.max())):
            same = step >= windows.size[window]
            same |= (words[np.minimum(start + step, len(words) - 1)]
                     == windows.words[np.minimum(windows.first[window] + step, len(windows.words) - 1)])
            window, start = window[same], start[same]
        starts.append(start)
        which.append(window)
    return np.concatenate(starts), np.concatenate(which)


def _merge(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def find_items(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``documents`` as ``row``, with what it holds of ``benchmark`` (item_id, text).

    ``n_words``: its words; ``hits``: word positions at which runs of matched words start and
    end, in turn; ``items``: ids of the items found, once each. Null texts have no words, and
    neither they nor items without words match anything. An item whose id is null is named
    by an empty string; items that share an id count as one.
    """
    found = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
                             F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<bigint>").alias("hits"),
                             F.array().cast("array<string>").alias("items"))
    schema = StructType([StructField("row", documents.schema), StructField("n_words", LongType()),
                         StructField("hits", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = documents.select(documents[f"`{text_column}`"])
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        windows = Windows.of([tuple(r) for r in own.collect()], window)
        shingles = np.unique(run_hashes(windows.words, SHINGLE))
        counts = _shingle_counts(texts, shingles) if len(shingles) else {}
        index = documents.sparkSession.sparkContext.broadcast((windows, _prefixes(windows, counts, shingles)))

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            windows, table = index.value
            for batch in batches:
                before = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
                sizes = np.zeros(batch.num_rows, np.int64)
                for first, end, data, bounds in chunks(batch.column("row").field(text_column)):
                    starts, ends, rows = word_bounds(data, bounds)
                    sizes[first:end] = np.diff(rows)
                    start, which = _hits(word_hashes(data, starts, ends), rows, windows, table)
                    row = np.searchsorted(rows, start, "right") - 1
                    order = np.argsort(row, kind="stable")
                    cuts = np.flatnonzero(np.diff(row[order])) + 1
                    for part in np.split(order, cuts) if len(order) else []:
                        i = int(row[part[0]])
                        own = start[part] - rows[i]
                        spans = set(zip(own.tolist(), (own + windows.size[which[part]]).tolist(), strict=True))
                        hits, names = before[0][first + i], before[1][first + i]
                        before[0][first + i] = _merge([*spans, *zip(hits[::2], hits[1::2], strict=True)])
                        before[1][first + i] = sorted({*names, *(windows.names[x] for x in np.unique(windows.item[which[part]]))})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(sizes), pa.array(before[0], pa.list_(pa.int64())),
                     pa.array(before[1], pa.list_(pa.string()))], ["row", "n_words", "hits", "items"])

        found = found.mapInArrow(find, schema)
        if k + 1 < blocks:
            found = stored(found, "benchmark-hits")
    return found


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` belongs to a benchmark item."""
    return (_n_hit() > 0) & (_n_hit() * share >= F.col("n_words"))


def _n_hit():
    return F.expr("aggregate(transform(hits, (x, i) -> if(i % 2 = 0, -x, x)), 0L, (n, x) -> n + x)")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, matched words, items found and whether it is contaminated."""
    return find_items(documents.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words", _n_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that are contaminated."""
    return find_items(documents, benchmark).where(~contaminated()).select("row.*")
