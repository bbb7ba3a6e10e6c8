"""Token ids of a corpus as binary tables with compact document boundaries.

The ids of many documents lie end to end in one array per segment. Where each document
ends is kept in Elias-Fano form: about two bits and the logarithm of the mean document
length per document, with samples from which the end of any one document is found
without reading the others. Segments are rows of Parquet files, in the order of document
ids: by ``part``, then ``before``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procnet.llm.encoder import encoder

# Documents of about so many bytes of ids share a segment.
SEGMENT_BYTES = 8 << 20
_SAMPLE = 256


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space.

    The lower bits of each value are packed end to end; the upper parts are a bit string in
    which value ``i`` with upper part ``u`` sets bit ``u + i``. The place of every 256th set
    bit is kept, so ``self[i]`` reads a few words only.
    """

    def __init__(self, data: bytes):
        self.size, self.low_bits, high_bytes, low_bytes = (int(x) for x in np.frombuffer(data, "<u4", 4))
        self._high = np.frombuffer(data, np.uint8, high_bytes, 16)
        self._low = np.frombuffer(data, np.uint8, low_bytes, 16 + high_bytes)
        self._samples = np.frombuffer(data[16 + high_bytes + low_bytes:], "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        size = len(values)
        low_bits = max(0, int((values[-1] + 1) // size).bit_length() - 1) if size else 0
        places = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high, low = np.packbits(high, bitorder="little"), np.packbits(low.astype(np.uint8), bitorder="little")
        head = np.array([size, low_bits, len(high), len(low)], "<u4")
        return b"".join(x.tobytes() for x in (head, high, low, places[::_SAMPLE].astype("<u4")))

    def __getitem__(self, i: int) -> int:
        at = int(self._samples[i // _SAMPLE])
        left = i % _SAMPLE
        byte = at // 8
        left += int(np.unpackbits(self._high[byte:byte + 1], bitorder="little")[:at % 8].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(self._high[byte:byte + 64], bitorder="little"))
            if left < len(bits):
                break
            left, byte = left - len(bits), byte + 64
        upper = byte * 8 + int(bits[left]) - i
        first = i * self.low_bits
        low = np.unpackbits(self._low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        low = low[first % 8:first % 8 + self.low_bits]
        return (upper << self.low_bits) + int((low.astype(np.int64) << np.arange(self.low_bits)).sum())

    def values(self) -> np.ndarray:
        """The whole sequence."""
        upper = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.size)
        low = np.unpackbits(self._low, count=self.size * self.low_bits, bitorder="little")
        low = low.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (upper << self.low_bits) + low


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts of ``documents`` (doc_id, text) and write them to the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file and ``end_id`` ends each document; a
    null text is empty. Null ids come first; rows that share an id follow each other.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        names, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            width = 2 if ids.max() < 2**16 else 4
            ends = np.cumsum([len(t) // 4 for t in texts])
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([before]), pa.array([len(ids)]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([EliasFano.encode(ends)]), pa.array([width]), pa.array([ids.astype(f"<u{width}").tobytes()])],
                ["part", "before", "n_ids", "doc_ids", "ends", "width", "ids"])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder(tokenizer).encode(rows.column(1).to_pylist()), strict=True):
                    names.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) + 4
                    if size >= SEGMENT_BYTES:
                        yield segment()
                        before += size // 4
                        names, texts, size = [], [], 0
        if texts:
            yield segment()

    (documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, "part bigint, before bigint, n_ids bigint, doc_ids array<bigint>, ends binary, width bigint, ids binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), ids (unsigned 32-bit)."""
    segments = spark.read.parquet(path)
    # One row per writing task.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", F.expr("sum(n) over (order by part) - n").alias("parts_before"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base, names, ends, width, ids = (batch.column(i)[row] for i in range(5))
                ends = EliasFano(ends.as_py()).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                bounds = np.concatenate([[0], ends]) * 4
                for first in range(0, len(ends), 1000):
                    last = min(first + 1000, len(ends))
                    body = ids[starts[first]:ends[last - 1]]
                    offsets = (bounds[first:last + 1] - bounds[first]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [names.values.slice(first, last - first), pa.array(starts[first:last] + base.as_py()),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(body)]).cast(pa.binary())],
                        ["doc_id", "start", "ids"])

    return (segments.join(F.broadcast(before), "part")
            .select(F.col("parts_before") + F.col("before"), "doc_ids", "ends", "width", "ids")
            .mapInArrow(split, "doc_id bigint, start bigint, ids binary"))


def token_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: first id, number of ids and their checksum."""
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
