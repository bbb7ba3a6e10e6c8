"""Remove passages that the corpus already holds, byte for byte.

A byte goes when some string of ``length`` bytes that covers it also starts earlier: in a
document with a smaller id, or earlier in the same document. The corpus is parsed into
phrases without prefixes in common, and only phrases are put in corpus order:

1. A rolling hash over short byte strings (grams) triggers phrase bounds: every string of
   ``length`` bytes belongs to the smallest gram in it, so equal strings meet under the
   same trigger wherever they occur. A phrase is a run of such strings with one trigger.
2. The phrase dictionary is sorted by trigger, content and place, which is the order of a
   suffix array cut at ``length`` bytes. A phrase with an equal one before it is repeated
   as a whole. A trigger with a single content needs no more work; in ordinary text nearly
   all triggers are of this kind.
3. Phrases that share a trigger but not their whole content (the edges of repeated
   passages) are cut out and parsed again with longer grams, and what is left then is
   compared string by string.

Sorting is by range, so a passage that a third of the corpus holds is spread over many
tasks. Nothing is collected on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from procnet.llm.storage import stored
from procnet.llm.text_arrays import RollingHash, as_long, chunks

LENGTH = 100

# A place is a text version (22 bits) and a byte offset in it (40 bits).
_OFFSET_BITS = 40
# Grams are compared by their upper 40 bits; the place in a chunk of text breaks ties.
_PLACE_BITS = 24
_PLACE_MASK = np.uint64(2**_PLACE_BITS - 1)
# A chunk has to fit the place bits, so longer texts are parsed in overlapping parts.
_PART_BYTES = 2**_PLACE_BITS - 2**20

_PIECE = "id bigint, piece bigint, body binary"


def _phrases(data: np.ndarray, bounds: np.ndarray, gram: int, length: int):
    """Trigger hash, content hash, first string and number of strings of each phrase."""
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    rolling = RollingHash(data)
    grams = rolling.windows(gram)
    lowest = (grams & ~_PLACE_MASK) | np.arange(len(grams), dtype=np.uint64)
    width, room = 1, length - gram + 1
    while 2 * width <= room:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[room - width:room - width + count])
    whole = np.arange(count) + length <= np.repeat(bounds[1:], np.diff(bounds))[:count]
    turn = lowest[1:] != lowest[:-1]
    first = np.flatnonzero(whole & np.concatenate([[True], turn | ~whole[:-1]]))
    last = np.flatnonzero(whole & np.concatenate([turn | ~whole[1:], [True]]))
    trigger = grams[(lowest[first] & _PLACE_MASK).astype(np.int64)]
    return trigger, rolling.ranges(first, last + length), first, last - first + 1


def _parts(column: pa.Array, length: int):
    """Chunks of rows, with texts longer than a chunk may be given in overlapping parts."""
    for first, end, data, bounds in chunks(column):
        if len(data) <= _PART_BYTES:
            yield first, 0, data, bounds
            continue
        for start in range(0, len(data) - length + 1, _PART_BYTES - length + 1):
            part = data[start:start + _PART_BYTES]
            yield first, start, part, np.array([0, len(part)])


def _parse(gram: int, length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            for row, offset, data, bounds in _parts(batch.column(2), length):
                trigger, content, first, size = _phrases(data, bounds, gram, length)
                at = np.searchsorted(bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [as_long(trigger), as_long(content), pa.array(ids[row + at]), pa.array(pieces[row + at]),
                     pa.array(first - bounds[at] + offset), pa.array(size.astype(np.int32))],
                    ["trigger", "content", "id", "piece", "start", "size"])
    return parse


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of phrases in order, those with an equal one before them and those still undecided.

    Triggers at the edges of a batch may go on in another one, so the first phrase of each
    of their contents stays undecided.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger, content, ids, pieces, start = (batch.column(i).to_numpy() for i in range(5))
        new = np.concatenate([[True], trigger[1:] != trigger[:-1]])
        group = np.cumsum(new) - 1
        other = new | np.concatenate([[True], content[1:] != content[:-1]])
        # A row that the table holds twice is one text: its copy does not start later.
        same = np.concatenate([[False], (ids[1:] == ids[:-1]) & (pieces[1:] == pieces[:-1])
                               & (start[1:] == start[:-1])]) & ~other
        lead = np.maximum.accumulate(np.where(other, np.arange(len(other)), 0))
        copy = same & (np.maximum.accumulate(np.where(~same, np.arange(len(other)), 0)) == lead)
        contents = np.bincount(group, weights=other)
        contents[[0, -1]] = 2
        repeated = ~other & ~copy
        keep = repeated | (other & (contents[group] > 1))
        out = batch.select(["id", "piece", "start", "size"]).filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(repeated[keep])],
                                         ["id", "piece", "start", "size", "repeated"])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The undecided strings of each piece, neighbours in one new piece."""
        for batch in batches:
            ids, pieces, bodies = [], [], []
            for id_, piece, body, runs in zip(*(batch.column(i) for i in range(4)), strict=True):
                body, piece = body.as_buffer(), piece.as_py()
                runs = np.sort(runs.values.to_numpy())
                first, end = runs >> 20, (runs >> 20) + (runs & (2**20 - 1))
                gaps = np.flatnonzero(first[1:] > end[:-1])
                for a, b in zip(first[np.r_[0, gaps + 1]].tolist(), end[np.r_[gaps, len(end) - 1]].tolist(), strict=True):
                    ids.append(id_.as_py())
                    pieces.append(piece + a)
                    bodies.append(body[a:b + length - 1].to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pieces, pa.int64()), pa.array(bodies, pa.binary())],
                ["id", "piece", "body"])
    return cut


def _narrow(pieces: DataFrame, gram: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans known to be repeated, and pieces with the strings that need a closer look."""
    order = ["trigger", "content", "id", "piece", "start"]
    phrases = pieces.mapInArrow(
        _parse(gram, length), "trigger bigint, content bigint, id bigint, piece bigint, start bigint, size int")
    marks = stored(phrases.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, "id bigint, piece bigint, start bigint, size int, repeated boolean"), "repeated-phrases")
    spans = marks.where("repeated").select(
        "id", (F.col("piece") + F.col("start")).alias("place"), (F.col("size") + length - 1).alias("bytes"))
    runs = (marks.where("not repeated").groupBy("id", "piece")
            .agg(F.collect_list(F.shiftleft("start", 20) + F.col("size")).alias("runs")))
    rest = pieces.join(runs, ["id", "piece"]).select("id", "piece", "body", "runs").mapInArrow(_cut(length), _PIECE)
    return spans, stored(rest, "repeated-edges")


def _strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, offset, data, bounds in _parts(batch.column(2), length):
                hashes = RollingHash(data).windows(length)
                at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(hashes)]
                whole = np.flatnonzero(np.arange(len(hashes)) + length <= bounds[1:][at])
                at = at[whole]
                yield pa.RecordBatch.from_arrays(
                    [as_long(hashes[whole]), pa.array(ids[row + at]),
                     pa.array(pieces[row + at] + whole - bounds[at] + offset)], ["string", "id", "place"])
    return strings


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row as ``row`` with the id and the text version that name it here."""
    text = F.col(f"row.`{text_column}`")
    return documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row")).select(
        "row", F.coalesce(F.col(f"row.`{id_column}`").cast("bigint"), F.lit(-2**63)).alias("id"),
        F.shiftleft(F.xxhash64(text).bitwiseAND(2**22 - 1), _OFFSET_BITS).alias("piece"))


def repeated_spans(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every row of ``documents`` as ``row``, with the byte ranges of its text to remove.

    ``spans`` holds one long per range that may overlap others, start * 2^20 + bytes, or is
    null. A null text has no bytes; a null id counts as the smallest. Rows with the same id
    are different texts in a fixed order; a row that occurs twice is one text, and both
    get its ranges.
    """
    rows = _keyed(documents, id_column, text_column)
    texts = rows.select("id", "piece", F.col(f"row.`{text_column}`").cast("binary").alias("body"))
    texts = texts.where(F.length("body") >= length)
    spans, edges = _narrow(texts, max(1, length * 3 // 10), length)
    more, edges = _narrow(edges, max(1, length * 9 // 10), length)
    strings = edges.mapInArrow(_strings(length), "string bigint, id bigint, place bigint")
    place = F.struct("id", "place")
    first = (strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select("string", "first"))
    last = strings.join(first, "string").where(place > F.col("first")).select("id", "place", F.lit(length).alias("bytes"))
    offset = F.col("place").bitwiseAND(2**_OFFSET_BITS - 1)
    ranges = (spans.unionByName(more).unionByName(last)
              .groupBy("id", (F.col("place") - offset).alias("piece"))
              .agg(F.collect_list(F.shiftleft(offset, 20) + F.col("bytes")).alias("spans")))
    return rows.join(ranges, ["id", "piece"], "left").select("row", "spans")


def kept_ranges(size: int, spans: np.ndarray | None) -> list[tuple[int, int]]:
    """What is left of ``size`` bytes without ``spans``, as byte ranges in order."""
    if spans is None or not len(spans):
        return [(0, size)] if size else []
    spans = np.sort(np.asarray(spans, np.int64))
    starts, ends = spans >> 20, np.maximum.accumulate((spans >> 20) + (spans & (2**20 - 1)))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    cuts = np.concatenate([[0], np.column_stack([starts[np.r_[0, gaps + 1]], ends[np.r_[gaps, len(ends) - 1]]]).ravel(), [size]])
    return [(a, b) for a, b in cuts.reshape(-1, 2).tolist() if a < b]


_DIGEST = (StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
           .add("kept_sha256", "string"))


@F.pandas_udf(_DIGEST)
def _digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, cut in zip(texts, spans, strict=True):
        body = (text or "").encode()
        kept = kept_ranges(len(body), cut)
        left = sum(b - a for a, b in kept)
        edges = [0, *[x for r in kept for x in r], len(body)]
        runs = sum(b > a for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append((len(body), len(body) - left, runs, hashlib.sha256(b"".join(body[a:b] for a, b in kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def keep(text, cut):
        if text is None or cut is None:
            return text
        body = text.encode()
        return b"".join(body[a:b] for a, b in kept_ranges(len(body), cut)).decode(errors="ignore")
    return pd.Series([keep(*x) for x in zip(texts, spans, strict=True)], dtype=object)


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from their texts; every row stays.

    A character of which only a part is left goes too. A text that the corpus holds
    already becomes empty; a null text stays null. ``n_chars``, if there, is counted again.
    """
    rows = repeated_spans(documents, length, id_column, text_column)
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns}
    rows = rows.select(F.struct(*columns.values()).alias("row"), _without(columns[text_column], "spans").alias("kept"))
    columns[text_column] = F.col("kept")
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("kept").cast(documents.schema["n_chars"].dataType), columns["n_chars"])
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def repeat_report(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, bytes removed, runs removed and a digest of what is kept."""
    rows = repeated_spans(documents.select("doc_id", "text"), length)
    return rows.select("row.doc_id", _digest("row.text", "spans").alias("d")).select("doc_id", "d.*")
