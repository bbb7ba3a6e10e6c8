"""Contract-pair detectors: repeat contracts, split purchases and their variants.

Two contracts pair when they share agency and supplier and were signed at most
``max_days`` apart. Instead of pairing every two contracts of a group and filtering by
date, signing days are cut into buckets ``max_days + 1`` wide: partners of a contract lie
in its own bucket or a neighbouring one, so the right side is copied into the three
buckets and joined on (agency, supplier, bucket). Busy buckets are spread by
``grid_join``. Every qualifying pair is found exactly once, smaller contract key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procnet.operators.skew import DEFAULT_CELL_ROWS, grid_join
from procnet.session import checkpoint_root

NO_BID_LIMIT = 10000
MAX_DAYS = 30

_PAIR_SIDE = ["contract_id", "contract_number", "signed_on", "total_value"]


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder.

    A pair join reads its input three times (hot-key sizes, left side, right side); graph
    contracts come from a shuffle of the whole fact, which is then done once, not three times.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def signing_bucket(max_days: int) -> Column:
    """The period of ``max_days + 1`` days that a contract was signed in."""
    return F.floor(F.unix_date(F.col("signed_on")) / F.lit(max_days + 1)).cast("bigint")


def close_pairs(contracts: DataFrame, group_keys: list[str], max_days: int = MAX_DAYS,
                cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Pairs of contracts equal in ``group_keys`` and signed at most ``max_days`` apart.

    Columns: the group keys, ``contract_id_1 < contract_id_2``, ``contract_1``/``_2``
    (numbers), ``signed_1``/``_2``, ``value_1``/``_2``, ``days_apart`` (absolute whole days)
    and ``combined_value``. Contracts with a null signing date never pair.
    """
    dated = _stored(contracts.where(F.col("signed_on").isNotNull()).withColumn("_bucket", signing_bucket(max_days)))
    keys = group_keys + ["_bucket"]

    def side(n: int, shift: bool) -> DataFrame:
        cols = [F.col("contract_id").alias(f"contract_id_{n}"),
                F.col("contract_number").alias(f"contract_{n}"),
                F.col("signed_on").alias(f"signed_{n}"),
                F.col("total_value").alias(f"value_{n}")]
        bucket = (F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1))
                  if shift else F.col("_bucket"))
        return dated.select(*group_keys, bucket.alias("_bucket"), *cols)

    joined = grid_join(side(1, False), side(2, True), keys, "contract_id_1", "contract_id_2",
                       cell_rows)
    gap = F.abs(F.datediff(F.col("signed_2"), F.col("signed_1")))
    return (joined.where((F.col("contract_id_1") < F.col("contract_id_2")) & (gap <= max_days))
            .withColumn("days_apart", gap.cast("bigint"))
            .withColumn("combined_value", (F.col("value_1") + F.col("value_2")).cast("decimal(28,2)"))
            .drop("_bucket"))


def close_pairs_with_new(new: DataFrame, old: DataFrame, group_keys: list[str],
                         max_days: int = MAX_DAYS, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """The close pairs that contracts ``new`` add to contracts ``old`` (disjoint by key).

    Pairs inside ``new`` plus pairs of one new and one old contract, each once and with the
    smaller contract key first, in the columns of ``close_pairs``. One join does both: each
    new contract meets new and old contracts in the neighbouring date buckets, and a new
    partner counts only when its key is the larger, so a pair of two new contracts is not
    found twice.
    """
    def tagged(df: DataFrame, is_old: bool) -> DataFrame:
        return (df.where(F.col("signed_on").isNotNull()).withColumn("_bucket", signing_bucket(max_days))
                .withColumn("_old", F.lit(is_old)))

    a = tagged(new, False)
    b = tagged(new, False).unionByName(tagged(old, True))
    left = a.select(*group_keys, "_bucket", F.col("contract_id").alias("_id_a"),
                    F.col("contract_number").alias("_num_a"), F.col("signed_on").alias("_signed_a"),
                    F.col("total_value").alias("_value_a"))
    right = b.select(*group_keys,
                     F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
                     F.col("contract_id").alias("_id_b"), F.col("contract_number").alias("_num_b"),
                     F.col("signed_on").alias("_signed_b"), F.col("total_value").alias("_value_b"), "_old")
    joined = grid_join(left, right, group_keys + ["_bucket"], "_id_a", "_id_b", cell_rows)
    gap = F.abs(F.datediff(F.col("_signed_b"), F.col("_signed_a")))
    once = F.col("_old") | (F.col("_id_a") < F.col("_id_b"))
    a_first = F.col("_id_a") < F.col("_id_b")

    def pick(first: str, second: str):
        return F.when(a_first, F.col(first)).otherwise(F.col(second))

    return joined.where((gap <= max_days) & once).select(
        *group_keys,
        pick("_id_a", "_id_b").alias("contract_id_1"), pick("_num_a", "_num_b").alias("contract_1"),
        pick("_signed_a", "_signed_b").alias("signed_1"), pick("_value_a", "_value_b").alias("value_1"),
        pick("_id_b", "_id_a").alias("contract_id_2"), pick("_num_b", "_num_a").alias("contract_2"),
        pick("_signed_b", "_signed_a").alias("signed_2"), pick("_value_b", "_value_a").alias("value_2"),
        gap.cast("bigint").alias("days_apart"),
        (F.col("_value_a") + F.col("_value_b")).cast("decimal(28,2)").alias("combined_value"))


def _with_names(pairs: DataFrame, agencies: DataFrame, suppliers: DataFrame) -> DataFrame:
    return (pairs.join(agencies.select("agency_id", "agency_name"), "agency_id", "left")
            .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left"))


def repeat_pairs(contracts: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Repeat-contract pairs with their agency and supplier keys (no names)."""
    return close_pairs(contracts, ["agency_id", "supplier_id"], max_days)


def split_pairs(contracts: DataFrame, threshold: int = NO_BID_LIMIT, max_days: int = MAX_DAYS,
                require_sum: bool = False) -> DataFrame:
    """Repeat pairs whose two values are both strictly below ``threshold``.

    The value filter runs before pairing. ``require_sum`` also keeps only pairs whose
    combined value exceeds ``threshold``.
    """
    small = contracts.where(F.col("total_value") < F.lit(threshold))
    pairs = close_pairs(small, ["agency_id", "supplier_id"], max_days)
    if require_sum:
        pairs = pairs.where(F.col("combined_value") > F.lit(threshold))
    return pairs


def pair_totals(contracts: DataFrame, threshold: int = NO_BID_LIMIT, max_days: int = MAX_DAYS) -> DataFrame:
    """How many pairs ``repeat_pairs`` and ``split_pairs`` have per agency and supplier.

    Returns ``repeat_pairs``, ``split_pairs`` and ``split_value`` (the combined values of the
    split pairs). No pair is built: contracts are summed per signing day, and each day's count
    meets the sums of the ``max_days`` days before it in a sliding frame. A group has at most
    one row per calendar day there, however many contracts it holds.
    """
    small = F.col("total_value") < F.lit(threshold)
    daily = (contracts.where(F.col("signed_on").isNotNull())
             .groupBy("agency_id", "supplier_id", F.unix_date("signed_on").alias("_day"))
             .agg(F.count(F.lit(1)).alias("_all"), F.count_if(small).alias("_small"),
                  F.coalesce(F.sum(F.when(small, F.col("total_value"))), F.lit(0)).cast("decimal(28,2)").alias("_value")))
    frame = Window.partitionBy("agency_id", "supplier_id").orderBy("_day").rangeBetween(-max_days, -1)
    earlier = {c: F.coalesce(F.sum(c).over(frame), F.lit(0)) for c in ("_all", "_small", "_value")}

    def pairs(c: str) -> Column:
        return F.shiftright(F.col(c) * (F.col(c) - 1), 1) + F.col(c) * earlier[c]

    # A contract's value counts once for each of its partners.
    value = F.col("_value") * (F.col("_small") - 1 + earlier["_small"]) + earlier["_value"] * F.col("_small")
    return (daily.select("agency_id", "supplier_id", pairs("_all").alias("_r"), pairs("_small").alias("_s"),
                         F.when(F.col("_small") > 0, value).otherwise(0).alias("_v"))
            .groupBy("agency_id", "supplier_id")
            .agg(F.sum("_r").alias("repeat_pairs"), F.sum("_s").alias("split_pairs"),
                 F.sum("_v").cast("decimal(28,2)").alias("split_value")))


REPEAT_COLUMNS = ["agency_name", "supplier_name", "contract_1", "signed_1", "contract_2",
                  "signed_2", "days_apart", "combined_value", "contract_id_1", "contract_id_2"]
SPLIT_COLUMNS = ["supplier_name", "agency_name", "contract_1", "value_1", "contract_2", "value_2",
                 "days_apart", "combined_value", "contract_id_1", "contract_id_2"]


def repeat_contracts(contracts: DataFrame, agencies: DataFrame, suppliers: DataFrame,
                     max_days: int = MAX_DAYS) -> DataFrame:
    """Every pair of contracts between one agency and one supplier within ``max_days``."""
    named = _with_names(repeat_pairs(contracts, max_days), agencies, suppliers)
    return (named.select(*REPEAT_COLUMNS)
            .orderBy(F.col("days_apart"), F.col("combined_value").desc(), "contract_id_1",
                     "contract_id_2"))


def split_purchases(contracts: DataFrame, agencies: DataFrame, suppliers: DataFrame,
                    threshold: int = NO_BID_LIMIT, max_days: int = MAX_DAYS,
                    require_sum: bool = False) -> DataFrame:
    """Possible split purchases: close pairs of contracts each below the no-bid limit."""
    named = _with_names(split_pairs(contracts, threshold, max_days, require_sum), agencies, suppliers)
    return named.select(*SPLIT_COLUMNS).orderBy("days_apart", "contract_id_1", "contract_id_2")


def pair_edges(pairs: DataFrame) -> DataFrame:
    """The two agency-contract-supplier paths of each pair as four edge rows."""
    def edge(step: int, src: str, rel: str, dst: str):
        return F.struct(F.lit(step).alias("step"), F.col(src).alias("src"),
                        F.lit(rel).alias("rel"), F.col(dst).alias("dst"))

    return pairs.select("contract_id_1", "contract_id_2", F.inline(F.array(
        edge(1, "agency_id", "AWARDED", "contract_id_1"),
        edge(2, "supplier_id", "SUPPLIED", "contract_id_1"),
        edge(3, "agency_id", "AWARDED", "contract_id_2"),
        edge(4, "supplier_id", "SUPPLIED", "contract_id_2"),
    )))


def linked_split_purchases(contracts: DataFrame, links: DataFrame,
                           threshold: int = NO_BID_LIMIT, max_days: int = MAX_DAYS,
                           cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Close pairs of small contracts of one agency with two different, linked suppliers.

    Links are followed in both directions: each small contract of a supplier is carried to
    the suppliers it links to, then paired with their contracts at the same agency in the
    neighbouring date buckets.
    """
    small = _stored(contracts.where((F.col("total_value") < F.lit(threshold)) & F.col("signed_on").isNotNull())
                    .withColumn("_bucket", signing_bucket(max_days)))
    pair_links = links.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    directed = (pair_links.select(F.col("src").alias("supplier_1"), F.col("dst").alias("supplier_2"))
                .unionByName(pair_links.select(F.col("dst").alias("supplier_1"),
                                               F.col("src").alias("supplier_2"))))
    left = small.select(F.col("supplier_id").alias("supplier_1"), "agency_id", "_bucket",
                        F.col("contract_id").alias("contract_id_1"),
                        F.col("signed_on").alias("signed_1"), F.col("total_value").alias("value_1"))
    carried = grid_join(left, directed.withColumn("_link_id", F.concat_ws("|", "supplier_1", "supplier_2")),
                        ["supplier_1"], "contract_id_1", "_link_id", cell_rows).drop("_link_id")
    right = small.select(F.col("supplier_id").alias("supplier_2"), "agency_id",
                         F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
                         F.col("contract_id").alias("contract_id_2"),
                         F.col("signed_on").alias("signed_2"), F.col("total_value").alias("value_2"))
    joined = grid_join(carried, right, ["supplier_2", "agency_id", "_bucket"], "contract_id_1",
                       "contract_id_2", cell_rows)
    gap = F.abs(F.datediff(F.col("signed_2"), F.col("signed_1")))
    pairs = joined.where((F.col("contract_id_1") < F.col("contract_id_2")) & (gap <= max_days))
    kinds = (links.groupBy(F.least("src", "dst").alias("_lo"), F.greatest("src", "dst").alias("_hi"))
             .agg(F.sort_array(F.collect_set("link_type")).alias("link_types")))
    return (pairs.join(kinds, (F.least("supplier_1", "supplier_2") == F.col("_lo"))
                       & (F.greatest("supplier_1", "supplier_2") == F.col("_hi")))
            .select("agency_id", "contract_id_1", "contract_id_2", "supplier_1", "supplier_2",
                    gap.cast("bigint").alias("days_apart"),
                    (F.col("value_1") + F.col("value_2")).cast("decimal(28,2)").alias("combined_value"),
                    "link_types"))


def split_purchase_series(contracts: DataFrame, threshold: int = NO_BID_LIMIT,
                          max_days: int = MAX_DAYS) -> DataFrame:
    """Runs of small purchases of one agency from one supplier, each within ``max_days`` of
    the previous one; one row per run of two or more contracts.

    Contracts are first summed per signing day. A group then has at most one row per
    calendar day, so the ordered scan that finds run boundaries stays small even for a
    supplier that holds a large share of all contracts.
    """
    daily = (contracts.where((F.col("total_value") < F.lit(threshold)) & F.col("signed_on").isNotNull())
             .groupBy("agency_id", "supplier_id", "signed_on")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_value").alias("_v")))
    w = Window.partitionBy("agency_id", "supplier_id").orderBy("signed_on")
    starts = daily.withColumn(
        "_start", F.when(F.datediff(F.col("signed_on"), F.lag("signed_on").over(w)) <= max_days, 0).otherwise(1))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("agency_id", "supplier_id", "_run")
            .agg(F.min("signed_on").alias("series_start"), F.max("signed_on").alias("series_end"),
                 F.sum("_n").cast("bigint").alias("contracts"),
                 F.sum("_v").cast("decimal(28,2)").alias("total_value"))
            .where(F.col("contracts") >= 2)
            .drop("_run"))
