"""Putting one-row aggregates side by side without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames (distinct column names).

    The frames are stacked, each filling only its own columns, and folded with ``max``, which
    skips the nulls of the other frames' columns.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    columns = [c for frame in rows for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
