"""Pack tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A document fills whole windows of its own
first; what is left of it goes to the open window with the least room that still fits it.
When none fits and no more may be opened, the fullest window is topped up with a part of the
document and closed. So memory per task is bounded, and closed windows have next to no
padding. The windows still open when tasks end are few; their pieces are packed again,
largest first, in groups of a bounded number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.llm.encoder import encoder
from procnet.llm.storage import stored

LENGTH = 4096
OPEN_WINDOWS = 16
# A window with less room than this is closed with padding rather than by cutting a document.
SHORTEST_CUT = 16
# Pieces of about so many windows are packed again in one task.
WINDOWS_A_GROUP = 2048

_PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


class _Packer:
    """Open windows, each a list of pieces, and the rows of windows that are closed."""

    def __init__(self, length: int, limit: int, sequence: int):
        self.length, self.limit, self.sequence = length, limit, sequence
        self.room: list[int] = []
        self.held: list[list[tuple]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes, start: int, total: int) -> None:
        """Place ``ids`` (four bytes each), which begin at token ``start`` of the document."""
        while ids:
            size = len(ids) // 4
            if size >= self.length:
                fits = self._open()
            else:
                fits = min((i for i, r in enumerate(self.room) if r >= size), key=self.room.__getitem__, default=None)
            if fits is None and len(self.room) < self.limit:
                fits = self._open()
            if fits is None:
                fits = min(range(len(self.room)), key=self.room.__getitem__)
                if self.room[fits] < SHORTEST_CUT:
                    self.close(fits)
                    continue
            cut = min(size, self.room[fits])
            self.held[fits].append((doc_id, start, cut, ids[:4 * cut], total))
            self.room[fits] -= cut
            ids, start = ids[4 * cut:], start + cut
            if not self.room[fits]:
                self.close(fits)

    def _open(self) -> int:
        self.room.append(self.length)
        self.held.append([])
        return len(self.room) - 1

    def close(self, i: int) -> None:
        offset = 0
        for piece in self.held.pop(i):
            self.rows.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.room.pop(i)
        self.sequence += 1

    def take(self, *more) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[] for _ in _FIELDS]
        out = pa.RecordBatch.from_arrays([*(pa.array(list(c), t) for c, (_, t) in zip(columns, _FIELDS, strict=True)),
                                          *(pa.array([x] * len(self.rows)) if self.rows else pa.array([], pa.bool_()) for x in more)],
                                         [n for n, _ in _FIELDS] + ["closed"] * len(more))
        self.rows = []
        return out


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` ends each document, and is
    all that a null or empty text has. Each row is a piece: ``length`` ids from token
    ``start`` of its document (of ``doc_tokens``), as little-endian unsigned 32-bit integers
    in ``ids``, at ``offset`` of sequence ``sequence_id``. Rows that repeat are documents of
    their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = encoder(tokenizer).encode(part.column(1).to_pylist())
                for doc_id, ids in zip(part.column(0).to_pylist(), texts, strict=True):
                    packer.add(doc_id, ids + end, 0, len(ids) // 4 + 1)
                yield packer.take(True)
        while packer.room:
            packer.close(0)
        yield packer.take(False)

    pieces = stored(documents.select(F.col("doc_id").cast("bigint"), "text")
                    .mapInArrow(fill, _PIECES + ", closed boolean"), "packed-pieces")
    left = pieces.where("not closed")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    groups = int(tokens // (WINDOWS_A_GROUP * length)) + 1

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(n).to_pylist() for n in ("doc_id", "ids", "start", "doc_tokens")), strict=True)]
        # No more windows than the tokens fill, so that the last pieces close the gaps.
        needed = -(-sum(len(r[1]) for r in rows) // (4 * length))
        packer = _Packer(length, needed, (2**30 + TaskContext.get().partitionId()) << 32)
        for row in sorted(rows, key=lambda r: -len(r[1])):
            packer.add(*row)
        while packer.room:
            packer.close(0)
        yield packer.take()

    again = left.drop("closed").repartition(groups, "sequence_id").mapInArrow(refill, _PIECES)
    return pieces.where("closed").drop("closed").unionByName(again)


def packing_report(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The pieces of ``pack`` with a checksum in place of their ids."""
    return pack(documents, tokenizer, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
