"""Joins that stay balanced when one key holds a large share of the rows.

Pair detectors join a table with itself on a group key (an address, a company root, an
agency and supplier). A key with ``k`` rows yields up to ``k * k`` candidate rows, and a
plain hash join would make one task produce all of them. ``grid_join`` finds the keys with
more than ``cell_rows`` rows on either side and spreads each of them over a grid of tasks,
with as many rows as the left side needs and as many columns as the right side needs: a
left row picks its grid row by hashing its id and is copied to every grid column, a right
row picks its column and is copied to every row. A side that is small is not split, so the
other one is not copied. Each left-right pair
meets in exactly one cell, and no cell holds more than about ``cell_rows`` rows per side.
Keys below the limit are joined as they are, without copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.session import checkpoint_root

DEFAULT_CELL_ROWS = 4096
# The hot-key table is broadcast only up to this many rows and joined by shuffle beyond it.
MAX_BROADCAST_ROWS = 100_000


def keys_present(keys: list[str]):
    """True when every key column is non-null (null keys never join)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Materialise ``df`` in the checkpoint folder, count it and broadcast it if small.

    Returns the table to join with (broadcast-hinted only when within ``max_rows``) and its
    row count.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    rows = stored.count()
    return (F.broadcast(stored) if rows <= max_rows else stored), rows


def hot_keys(left: DataFrame, right: DataFrame, keys: list[str],
             cell_rows: int = DEFAULT_CELL_ROWS) -> tuple[DataFrame, int]:
    """Keys with more than ``cell_rows`` rows on either side, with the parts of each side
    (``_gl``, ``_gr``)."""
    def sizes(df: DataFrame, side: str) -> DataFrame:
        rows = df.where(keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return rows.select(*keys, *[(F.col("_n") if side == s else F.lit(0)).alias(s) for s in ("_gl", "_gr")])

    parts = lambda c: F.greatest(F.ceil(F.max(c) / F.lit(cell_rows)), F.lit(1)).cast("int").alias(c)
    hot = (sizes(left, "_gl").unionByName(sizes(right, "_gr")).groupBy(*keys)
           .agg(parts("_gl"), parts("_gr")).where((F.col("_gl") > 1) | (F.col("_gr") > 1)))
    return checked_broadcast(hot)


def grid_join(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str,
              cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys``, hot keys spread over a grid.

    ``left_id`` and ``right_id`` name columns that vary within a key (row ids); they choose
    each row's grid cell. Apart from ``keys`` the two sides must not share column names.
    """
    hot, count = hot_keys(left, right, keys, cell_rows)
    if count == 0:
        return left.join(right, keys)
    l = spread(left, hot, keys, "_cell_l", "_gl", "_cell_r", "_gr", left_id)
    r = spread(right, hot, keys, "_cell_r", "_gr", "_cell_l", "_gl", right_id)
    return l.join(r, keys + ["_cell_l", "_cell_r"]).drop("_cell_l", "_cell_r")


def spread(df: DataFrame, hot: DataFrame, keys: list[str], own: str, own_parts: str, other: str,
           other_parts: str, id_col: str) -> DataFrame:
    """Give each row its part of its own side, and a copy for each part of the other side."""
    parts = lambda c: F.coalesce(F.col(c), F.lit(1))
    return (df.join(hot, keys, "left")
            .withColumn(own, F.pmod(F.xxhash64(F.col(id_col)), parts(own_parts)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), parts(other_parts) - 1)))
            .drop("_gl", "_gr"))


def self_pairs(df: DataFrame, keys: list[str], id_col: str, carry: list[str] | None = None,
               cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Every unordered pair of different ``id_col`` values sharing ``keys``, smaller id first.

    Output columns: ``keys``, ``<id_col>_1`` < ``<id_col>_2`` and each ``carry`` column
    suffixed ``_1`` and ``_2``. Rows with a null key never pair.
    """
    carry = carry or []
    cols = [id_col] + carry
    base = df.select(*keys, *cols).where(keys_present(keys))
    left = base.select(*keys, *[F.col(c).alias(f"{c}_1") for c in cols])
    right = base.select(*keys, *[F.col(c).alias(f"{c}_2") for c in cols])
    joined = grid_join(left, right, keys, f"{id_col}_1", f"{id_col}_2", cell_rows)
    return joined.where(F.col(f"{id_col}_1") < F.col(f"{id_col}_2"))
