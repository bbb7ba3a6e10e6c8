"""Nearest vectors by cosine from balanced posting lists.

The space is cut into cells with about equally many vectors each; a cell's list holds the
vectors nearest to its centre and, so that neighbours across a boundary are not missed,
also those nearly as near to it as to their own. Every task holds the centres in memory and
compares a vector with all of them, in blocks, to find its lists. A query reads the lists
whose centres are not much farther than the nearest one.

Centres are fitted to a bounded sample; every vector is indexed. Equal vectors are one
entry that keeps just the smallest ids, so a vector that a third of all rows repeat costs
no more than any other. Queries whose lists hold too few vectors read all lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procnet.llm.storage import stored

# Distinct vectors a list is meant to hold, and the most centres kept in memory.
LIST_ROWS = 256
MAX_LISTS = 4096
SAMPLE_PER_LIST = 24
# Lists that a vector is entered in at most, and how much farther than the nearest they may be.
COPIES, COPY_RATIO = 6, 1.12
# Lists that a query may read in a small table, and how much farther than the nearest they may be.
PROBES, PROBE_RATIO = 48, 1.35
# Rows of a list that one task compares at a time.
BLOCK_ROWS = 4096
# Rows compared with all centres at a time.
CENTRE_ROWS = 1024


def lists_to_read(lists: int) -> int:
    """Lists that a query reads at most, of ``lists``.

    The neighbours of a vector are spread over more lists the more there are.
    """
    return max(PROBES, math.ceil(3 * math.sqrt(lists)))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _likeness(rows: np.ndarray, others: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of ``rows`` with all ``others``, a block of rows at a time."""
    for first in range(0, len(rows), CENTRE_ROWS):
        yield rows[first:first + CENTRE_ROWS] @ others.T


@dataclass
class Centres:
    """Unit centres of the lists."""

    place: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> Centres:
        """Halve the sample across its widest direction until there are ``lists`` parts."""
        parts, rng = [_unit(sample)], np.random.default_rng(3)
        while len(parts) < lists:
            part = parts.pop(0)
            if len(part) < 2:
                parts.append(part)
                break
            axis = rng.normal(size=part.shape[1])
            for _ in range(8):
                axis = (part - part.mean(axis=0)).T @ ((part - part.mean(axis=0)) @ axis)
                axis /= max(np.linalg.norm(axis), 1e-300)
            order = np.argsort(part @ axis, kind="stable")
            parts += [part[order[:len(order) // 2]], part[order[len(order) // 2:]]]
        place = _unit(np.array([p.mean(axis=0) for p in parts]))
        sample = _unit(sample)
        for _ in range(5):
            own = np.concatenate([np.argmax(likeness, axis=1) for likeness in _likeness(sample, place)])
            sums = np.zeros_like(place)
            np.add.at(sums, own, sample)
            place = np.where(np.bincount(own, minlength=len(place))[:, None] > 0, _unit(sums), place)
        return Centres(place)

    def nearest(self, rows: np.ndarray, count: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of the up to ``count`` nearest lists within ``ratio`` of the least distance."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        count = min(count, len(self.place))
        for block, likeness in enumerate(_likeness(_unit(rows), self.place)):
            lists = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
            far = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(likeness, lists, axis=1), 0))
            row, place = np.nonzero(far <= ratio * far.min(axis=1, keepdims=True) + 1e-9)
            out.append((row + block * CENTRE_ROWS, lists[row, place]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _enter(centres, count: int, ratio: float):
    """One row per vector and list that it belongs to."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, of = centres.value.nearest(_matrix(batch.column("embedding")), count, ratio)
                out = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(of, pa.int64())], [*batch.schema.names, "list"])
    return enter


def _compare(keep: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``keep`` nearest ids in one block of a list for each query."""
        queries, rows = queries.combine_chunks(), rows.combine_chunks()
        out = {"key": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            b = _matrix(rows["embedding"].combine_chunks())
            b_size = np.linalg.norm(b, axis=1)
            ids = rows["ids"].to_pylist()
            for first in range(0, len(queries), 512):
                part = queries.slice(first, 512).combine_chunks()
                a = _matrix(part["embedding"].combine_chunks())
                scores = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / b_size
                least = np.partition(scores, max(0, len(b) - keep), axis=1)[:, max(0, len(b) - keep)]
                for key, row, floor in zip(part["key"].to_pylist(), scores, least, strict=True):
                    near = np.flatnonzero(row >= floor)
                    best = sorted((-row[i], x) for i in near for x in ids[i])[:keep]
                    out["key"] += [key] * len(best)
                    out["vec_id"] += [x for _, x in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table(out, pa.schema([("key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return compare


def _search(queries: DataFrame, index: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best (vec_id, score) of each query ``key`` in the lists that it names."""
    # One row a list. A query grows by the number of its lists, so the planner takes that side for smaller than it is.
    blocks = F.broadcast(index.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    rows = index.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("embedding"), "blocks").cast("int")).drop("blocks")
    asked = queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = asked.groupBy("list", "block").cogroup(rows.groupBy("list", "block")).applyInArrow(
        _compare(keep), "key bigint, vec_id bigint, score double")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("key", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank"))


def nearest_vectors(embeddings: DataFrame, queries, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of ``embeddings`` (vec_id, embedding) for the rows where ``queries`` holds.

    Returns query_id, rank from 1, vec_id and score, the cosine in double precision; ties go
    to the smaller id. Vectors that are null, all zero, of another length than most, or
    hold null or non-finite numbers take no part, nor do rows without an id; a row that
    occurs twice counts once.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x.cast("double") * x.cast("double"))
    valid = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf")))
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("embedding") == (common.n if common else 0)).withColumn("key", F.xxhash64("embedding"))
    # The smallest ids of equal vectors answer for all of them.
    smallest = Window.partitionBy("key", "embedding").orderBy("vec_id")
    entries = stored(valid.distinct().withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= k + 1)
                     .groupBy("key", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    total = entries.count()
    lists = int(min(MAX_LISTS, total // LIST_ROWS + 1))
    sample = entries.orderBy("key").limit(lists * SAMPLE_PER_LIST).select("embedding").toArrow()["embedding"].combine_chunks()
    centres = Centres.fit(_matrix(sample), lists) if total else Centres(np.zeros((1, 1)))
    shared = embeddings.sparkSession.sparkContext.broadcast(centres)
    asked = valid.where(queries).select("vec_id", "key", "embedding")
    distinct = stored(asked.select("key", "embedding").distinct(), "query-vectors")
    index = stored(entries.mapInArrow(_enter(shared, COPIES, COPY_RATIO),
                                      "key bigint, embedding array<float>, ids array<bigint>, list bigint"), "posting-lists")
    probes = distinct.mapInArrow(_enter(shared, lists_to_read(len(centres.place)), PROBE_RATIO), "key bigint, embedding array<float>, list bigint")
    found = stored(_search(probes, index, k + 1), "found-vectors")
    few = distinct.join(found.groupBy("key").count().where(F.col("count") > k), "key", "left_anti")
    if not few.isEmpty():
        everywhere = few.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(centres.place) - 1)))).withColumn("list", F.col("list").cast("bigint"))
        more = _search(everywhere, index, k + 1)
        found = found.join(few, "key", "left_anti").unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "key").distinct().join(found, "key")
            .where("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
