"""Hard negatives: rows of another label that score a little below an anchor's positives.

Rows are kept in the leaves of a tree. A node has several split points; a row belongs below
the one nearest to it, which cuts space along the hyperplanes between them. For each pair of
split point and subtree the node knows how near to and how far from the point the subtree's
rows lie. An anchor that looks for scores between two bounds looks for rows in a ring around
it, and a subtree whose range of distances cannot meet the ring is left out with all below
it. In the leaves that remain every row is compared exactly, with whole numbers.

Scores are inner products, so vectors get one more coordinate that makes all of them equally
long: the larger the product with an anchor, the nearer the row. The split points come from a
bounded sample; the distance ranges and the leaves cover every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procnet.llm.storage import stored

# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
# Split points of a node, rows that a leaf is meant to hold, sampled rows for each leaf.
BRANCHES, LEAF_ROWS, SAMPLE_PER_LEAF = 16, 2048, 16
# Leaves at most; beyond them leaves hold more rows, in more blocks.
MAX_LEAVES = 4096
# Rows, and searches, that one task compares at a time.
BLOCK_ROWS = 4096

# Distances may be off by this share of the length of a vector through rounding.
_SLACK = 1e-6
_ANY = 2**62


@dataclass
class Node:
    """Split points and, per point (row) and subtree (column), the least and largest distance."""

    points: np.ndarray
    below: list[int]
    least: np.ndarray = field(init=False)
    largest: np.ndarray = field(init=False)

    def __post_init__(self):
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.largest = np.full((len(self.points),) * 2, -np.inf)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


class SplitTree:
    """Nodes by number; ``below`` holds numbers of nodes, or -1 - leaf."""

    def __init__(self, sample: np.ndarray, leaves: int, length: float):
        self.length, self.nodes, self.leaves = length, [], 0
        self._grow(self.lift(sample), max(1, len(sample) // leaves))

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the coordinate that makes them as long as the longest."""
        rest = np.maximum(self.length**2 - (rows**2).sum(axis=1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def _grow(self, sample: np.ndarray, leaf_sample: int) -> int:
        if len(sample) <= 2 * leaf_sample:
            self.leaves += 1
            return -self.leaves
        count = min(BRANCHES, math.ceil(len(sample) / leaf_sample))
        chosen, far = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < count and far.max() > 0:
            # The point farthest from those chosen so far.
            chosen.append(int(far.argmax()))
            far = np.minimum(far, _distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append(node := Node(sample[chosen], []))
        own = _distances(sample, node.points).argmin(axis=1)
        node.below += [self._grow(sample[own == i], leaf_sample) for i in range(len(chosen))]
        return number

    def place(self, rows: np.ndarray, seen=None) -> np.ndarray:
        """The leaf of each lifted row; ``seen`` gets (node, distances, subtree) on the way."""
        leaf = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))] if self.nodes else []
        while todo:
            number, which = todo.pop()
            far = _distances(rows[which], self.nodes[number].points)
            own = far.argmin(axis=1)
            if seen:
                seen(number, far, own)
            for i, below in enumerate(self.nodes[number].below):
                if len(part := which[own == i]):
                    if below >= 0:
                        todo.append((below, part))
                    else:
                        leaf[part] = -1 - below
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(search, leaf) for all leaves that may hold a row scoring from ``low`` to ``high``."""
        size = (anchors**2).sum(axis=1) + self.length**2
        slack = _SLACK * self.length
        inner = np.sqrt(np.maximum(size - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(size - 2 * low, 0)) + slack
        lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        out = [(np.zeros(0, np.int64),) * 2]
        todo = [(0 if self.nodes else -1, np.flatnonzero(low <= high))]
        while todo:
            number, which = todo.pop()
            if number < 0:
                out.append((which, np.full(len(which), -1 - number)))
                continue
            node = self.nodes[number]
            far = _distances(lifted[which], node.points)
            for i, below in enumerate(node.below):
                nearest = np.maximum(far - node.largest[:, i], node.least[:, i] - far).max(axis=1)
                farthest = (far + node.largest[:, i]).min(axis=1)
                meets = (nearest <= outer[which]) & (farthest >= inner[which])
                if meets.any():
                    todo.append((below, which[meets]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _ranges(tree):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distances between split points and subtrees in one task's rows."""
        nodes = [Node(n.points, []) for n in tree.value.nodes]

        def widen(number: int, far: np.ndarray, own: np.ndarray) -> None:
            for i in np.unique(own):
                part = far[own == i]
                nodes[number].least[:, i] = np.minimum(nodes[number].least[:, i], part.min(axis=0))
                nodes[number].largest[:, i] = np.maximum(nodes[number].largest[:, i], part.max(axis=0))

        for batch in batches:
            if batch.num_rows:
                tree.value.place(tree.value.lift(_matrix(batch.column("vector"))), widen)
        for number, node in enumerate(nodes):
            point, subtree = np.nonzero(np.isfinite(node.least))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(point), number)), pa.array(point), pa.array(subtree),
                 pa.array(node.least[point, subtree]), pa.array(node.largest[point, subtree])],
                ["node", "point", "subtree", "least", "largest"])
    return ranges


def _leaves(tree):
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.value.place(tree.value.lift(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])
    return leaves


def _reached(tree, home: bool):
    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per search and leaf to look in; ``home``: only the leaf nearest to the anchor."""
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                if home:
                    search, leaf = np.arange(len(rows)), tree.value.place(tree.value.lift(rows))
                else:
                    search, leaf = tree.value.reached(rows, *(batch.column(c).to_numpy().astype(np.float64) for c in ("low", "high")))
                out = batch.take(pa.array(search))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])
    return reached


_SEARCH = "anchor_id bigint, positive_id bigint, label bigint, vector array<int>, low bigint, high bigint"
_FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "vec_id", "score")])


def _compare(same_label: bool, keep: int):
    def compare(searches: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``keep`` best rows of one block of a leaf for each search."""
        out = [np.zeros((0, 4), np.int64)]
        if len(searches) and len(rows):
            vectors = _matrix(rows["vector"].combine_chunks())
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            order = np.argsort(ids, kind="stable")
            vectors, ids, labels = vectors[order], ids[order], labels[order]
            for first in range(0, len(searches), 256):
                part = searches.slice(first, 256)
                anchor, positive, label, low, high = (part[c].to_numpy()[:, None] for c in ("anchor_id", "positive_id", "label", "low", "high"))
                scores = np.rint(_matrix(part["vector"].combine_chunks()) @ vectors.T).astype(np.int64)
                fits = ((labels == label) == same_label) & (ids != anchor) & (scores >= low) & (scores <= high)
                scores = np.where(fits, scores, -_ANY)
                # Ids ascend, so a stable sort gives equal scores to the smaller ones.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
                found = np.take_along_axis(scores, best, axis=1)
                search, rank = np.nonzero(found > -_ANY)
                out.append(np.column_stack([anchor[search, 0], positive[search, 0], ids[best[search, rank]], found[search, rank]]))
        return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(out).T], schema=_FOUND)
    return compare


def _look(searches: DataFrame, rows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows for each search in the leaves that it names, ranked from 1."""
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # Every block of a leaf's rows meets every block of the searches that reach it.
    blocks = parts(rows, "row_parts").join(parts(searches, "search_parts"), "leaf")
    own = lambda of, parts: F.pmod(F.xxhash64(*of), F.col(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = (searches.join(blocks, "leaf").withColumn("search_part", own(["anchor_id", "positive_id"], "search_parts"))
            .withColumn("row_part", each("row_parts")).drop("row_parts", "search_parts"))
    right = (rows.join(blocks, "leaf").withColumn("row_part", own(["vec_id"], "row_parts"))
             .withColumn("search_part", each("search_parts")).drop("row_parts", "search_parts"))
    keys = ["leaf", "row_part", "search_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _compare(same_label, keep), "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _search(searches: DataFrame, rows: DataFrame, tree, same_label: bool, keep: int, name: str) -> DataFrame:
    """The ``keep`` best rows of all leaves for each search.

    What the nearest leaf holds already narrows the ring before the other leaves are chosen.
    """
    schema = f"{_SEARCH}, leaf bigint"
    near = _look(searches.mapInArrow(_reached(tree, True), schema), rows, same_label, keep)
    floor = near.where(F.col("rank") == keep).select("anchor_id", F.col("positive_id"), F.col("score").alias("floor"))
    narrowed = (searches.join(floor, ["anchor_id", "positive_id"], "left")
                .withColumn("low", F.greatest("low", "floor")).select(*searches.columns))
    reached = stored(narrowed.mapInArrow(_reached(tree, False), schema), f"{name}-leaves")
    return stored(_look(reached, rows, same_label, keep), name)


def hard_negatives(embeddings: DataFrame, anchors, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives for each positive of the rows of ``embeddings`` where ``anchors`` holds.

    ``embeddings`` has vec_id, label and embedding. The score of a row is its inner product
    with the anchor, both multiplied by 256 and rounded down by component; larger ones come
    first, then smaller ids. Positives are the first ``positives`` other rows with the
    anchor's label. Negatives of a positive are the first ``negatives`` rows with another
    label that score at least ``percent`` percent of the positive's score and no more than it.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score. Rows without id or label, and vectors that are null, of another length
    than most, or hold null or non-finite numbers take no part. A repeated row counts once,
    other columns are ignored, and a positive score below zero has no negatives.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
             .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = stored(valid.where(F.size("embedding") == (common.n if common else 0))
                  .select("vec_id", "label", vector.alias("vector")).distinct(), "whole-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x)
    total, length = rows.agg(F.count("*"), F.max(square)).first()
    leaves = min(MAX_LEAVES, total // LEAF_ROWS + 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(leaves * SAMPLE_PER_LEAF).select("vector").toArrow()["vector"].combine_chunks()
    tree = SplitTree(_matrix(sample) if total else np.zeros((1, 1)), leaves, math.sqrt(length or 0))
    ranges = (rows.select("vector").mapInArrow(_ranges(spark.sparkContext.broadcast(tree)),
                                               "node bigint, point bigint, subtree bigint, least double, largest double")
              .groupBy("node", "point", "subtree").agg(F.min("least").alias("least"), F.max("largest").alias("largest")))
    for r in ranges.toLocalIterator():
        node = tree.nodes[r.node]
        node.least[r.point, r.subtree], node.largest[r.point, r.subtree] = r.least, r.largest
    shared = spark.sparkContext.broadcast(tree)
    placed = stored(rows.mapInArrow(_leaves(shared), "vec_id bigint, label bigint, vector array<int>, leaf bigint"), "tree-leaves")

    asked = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    first = asked.select("anchor_id", F.lit(0).cast("bigint").alias("positive_id"), "label", "vector",
                         F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"))
    near = _search(first, placed, shared, True, positives, "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    least = F.ceil(F.col("positive_score").cast("decimal(20, 0)") * percent / 100).cast("bigint")
    second = asked.join(near, "anchor_id").select("anchor_id", "positive_id", "label", "vector", least.alias("low"), F.col("positive_score").alias("high"))
    found = _search(second.where("low <= high"), placed, shared, False, negatives, "negatives")
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
