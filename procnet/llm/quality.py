"""Score text quality with a factorisation machine.

A text is a sparse vector: its hashed words, and measures of its structure (share of upper
case, marks, digits, repeated words, length) and of its declared length. The model has a weight and a
short vector per feature; every pair of features interacts by the product of their vectors.
The sum over all pairs is half of (the square of the summed vectors minus the sum of their
squares), so scoring takes one pass over the features a text has.

The model is fitted on the driver to a bounded sample of labelled rows, and broadcast: its
size is fixed by ``BUCKETS`` and ``FACTORS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from procnet.llm.text_arrays import IS_WORD, chunks, word_bounds, word_hashes

BUCKETS = 1 << 14
FACTORS = 4
# Labelled rows that the model is fitted to, at most; which ones depends on a hash of their ids.
TRAINING_ROWS = 4000
THRESHOLD = 0.3

_codes = np.arange(256)
# Byte classes: other, lower, upper, digit, white space, full stop and comma, other ASCII marks.
_CLASS = np.select(
    [(_codes >= 97) & (_codes <= 122), (_codes >= 65) & (_codes <= 90), (_codes >= 48) & (_codes <= 57),
     np.isin(_codes, [9, 10, 13, 32]), np.isin(_codes, [44, 46]), (_codes > 32) & (_codes < 127) & ~IS_WORD],
    [1, 2, 3, 4, 5, 6], 0).astype(np.int64)
_CLASSES = 7
MEASURES = _CLASSES + 6


@dataclass
class Features:
    """The features of some texts: ``size`` of them per text, as index and value."""

    size: np.ndarray
    index: np.ndarray
    value: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray, declared: np.ndarray) -> Features:
    """Hashed words (their logarithmic counts, of length 1 together), then ``MEASURES`` measures."""
    texts = len(bounds) - 1
    starts, ends, rows = word_bounds(data, bounds)
    hashes = word_hashes(data, starts, ends)
    n_words = np.diff(rows)
    text = np.repeat(np.arange(texts), n_words)
    keys, counts = np.unique(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    value, of = np.log1p(counts), keys // BUCKETS
    value /= np.sqrt(np.bincount(of, value * value, texts))[of]
    kinds = np.bincount(np.repeat(np.arange(texts), np.diff(bounds)) * _CLASSES + _CLASS[data],
                        minlength=texts * _CLASSES).reshape(texts, _CLASSES)
    size, words = np.maximum(np.diff(bounds), 1), np.maximum(n_words, 1)
    again = np.zeros(texts) if len(hashes) < 2 else np.bincount(
        text[1:], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]), texts)
    measures = np.column_stack([
        np.sqrt(kinds / size[:, None]), np.bincount(of, minlength=texts) / words, again / words,
        np.log1p(n_words) / 10, np.minimum(size / words / 10, 3), np.log1p(np.maximum(declared, 0)) / 12,
        (kinds[:, 6] > n_words / 4)])
    size = np.bincount(of, minlength=texts)
    at = np.repeat(np.cumsum(size), MEASURES)
    return Features(size + MEASURES, np.insert(keys % BUCKETS, at, np.tile(BUCKETS + np.arange(MEASURES), texts)),
                    np.insert(value, at, measures.ravel()))


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    vectors: np.ndarray

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        first = np.cumsum(x.size) - x.size
        parts = self.vectors[x.index] * x.value[:, None]
        sums = np.add.reduceat(parts, first)
        pairs = (sums ** 2 - np.add.reduceat(parts ** 2, first)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weight[x.index] * x.value, first) + pairs, sums

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30)))

    @staticmethod
    def fit(x: Features, label: np.ndarray, epochs: int = 12, rate: float = 0.08, decay: float = 1e-4,
            batch: int = 64, seed: int = 7) -> FactorisationMachine:
        """Logistic loss by AdaGrad steps over small batches, in an order fixed by ``seed``."""
        rng = np.random.default_rng(seed)
        share = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
        model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS + MEASURES),
                                     rng.normal(0, 0.05, (BUCKETS + MEASURES, FACTORS)))
        if not 0 < label.sum() < len(label):
            model.vectors[:] = 0
            return model
        seen = np.full(BUCKETS + MEASURES, 1e-6), np.full(model.vectors.shape, 1e-6)
        first = np.cumsum(x.size) - x.size
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(label)), -(-len(label) // batch)):
                size = x.size[rows]
                at = np.repeat(first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
                part = Features(size, x.index[at], x.value[at])
                total, sums = model._sums(part)
                error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - label[rows]) / len(rows)
                model.bias -= rate * error.sum()
                error = np.repeat(error, size)
                value = part.value[:, None]
                slopes = (error * part.value)[:, None] * (np.repeat(sums, size, axis=0) - model.vectors[part.index] * value)
                used, which = np.unique(part.index, return_inverse=True)
                step = np.bincount(which, error * part.value) + decay * model.weight[used]
                steps = np.column_stack([np.bincount(which, slopes[:, f]) for f in range(FACTORS)]) + decay * model.vectors[used]
                seen[0][used] += step ** 2
                seen[1][used] += steps ** 2
                model.weight[used] -= rate * step / np.sqrt(seen[0][used])
                model.vectors[used] -= rate / 2 * steps / np.sqrt(seen[1][used])
        return model


def held_out(doc_id):
    """Rows kept for testing: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def _declared(documents: DataFrame):
    """The declared length, or that of the text where it is missing."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return (F.coalesce("n_chars", length) if "n_chars" in documents.columns else length).cast("double")


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model to at most ``rows`` rows of ``labels`` (doc_id, quality) that are not held out.

    Only texts are read from ``documents``. Labels other than 0 and 1 are left out; without
    both of them the model gives every text the same score.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in chunks(batch.column("text")):
                x = features(data, bounds, batch.column("declared").to_numpy()[first:end])
                cuts = pa.array(np.concatenate([[0], np.cumsum(x.size)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), batch.column("quality").slice(first, end - first),
                     pa.ListArray.from_arrays(cuts, pa.array(x.index, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(x.value, pa.float32()))], ["doc_id", "quality", "at", "value"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text", _declared(documents).alias("declared"))
    found = (texts.join(F.broadcast(sample.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))), "doc_id")
             .select("doc_id", "quality", "text", "declared")
             .mapInArrow(take, "doc_id bigint, quality int, at array<int>, value array<float>").toArrow())
    found = found.sort_by([("doc_id", "ascending"), ("quality", "ascending")]).combine_chunks()
    at, value = found["at"].combine_chunks(), found["value"].combine_chunks()
    x = Features(np.asarray(at.value_lengths(), np.int64), at.flatten().to_numpy().astype(np.int64),
                 value.flatten().to_numpy().astype(np.float64))
    return FactorisationMachine.fit(x, found["quality"].to_numpy().astype(np.float64))


def with_scores(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Every row of ``documents`` (text, and n_chars if present) as ``row``, with its ``score``.

    Null and empty texts are scored by their measures alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared = batch.column("declared").to_numpy()
            scores = [np.zeros(0)]
            for first, end, data, bounds in chunks(batch.column("row").field("text")):
                scores.append(shared.value.score(features(data, bounds, declared[first:end])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate(scores))], ["row", "score"])

    row = F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row")
    schema = StructType([StructField("row", documents.schema), StructField("score", DoubleType())])
    return documents.select(row, _declared(documents).alias("declared")).mapInArrow(score, schema)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it is held out, its score, and the label predicted from it."""
    texts = documents.select("doc_id", "text", "n_chars")
    return with_scores(texts, fit_quality(texts, labels)).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those whose score is below ``THRESHOLD``."""
    return with_scores(documents, fit_quality(documents, labels)).where(F.col("score") >= THRESHOLD).select("row.*")
