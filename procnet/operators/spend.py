"""Spend and concentration reports over the graph contracts.

All of these are grouped aggregations, combined on each task before the shuffle, so a
supplier or agency holding a large share of the contracts does not gather in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procnet.session import checkpoint_root

NO_BID_METHODS = (30, 31)


def ordered_positions(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` without one-task windows.

    Rows are range-partitioned by the order (equal keys may be split because the order
    must end in a unique key), numbered inside each partition, and offset by the row
    counts of the partitions before them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_part", (F.sum("_c").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("int"))
            .drop("_part", "_local", "_off"))


def busiest_agency(contracts: DataFrame) -> DataFrame:
    """One row: the agency with most contracts, ties to the smallest key."""
    return (contracts.groupBy("agency_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("agency_id")).limit(1).select("agency_id"))


def agency_contracts(contracts: DataFrame, agencies: DataFrame, agency: str | DataFrame,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """One agency's contracts, highest total value first, with their position.

    ``agency`` is a key or a one-column table of keys. ``start`` and ``end`` are optional
    inclusive signing dates (off by default).
    """
    if isinstance(agency, str):
        chosen = contracts.where(F.col("agency_id") == agency)
    else:
        chosen = contracts.join(F.broadcast(agency.select("agency_id").limit(1)), "agency_id")
    if start:
        chosen = chosen.where(F.col("signed_on") >= F.lit(start).cast("date"))
    if end:
        chosen = chosen.where(F.col("signed_on") <= F.lit(end).cast("date"))
    rows = chosen.join(agencies.select("agency_id", "agency_name"), "agency_id").select(
        "agency_name", "contract_number", "description", "total_value", "signed_on", "contract_id")
    return ordered_positions(rows, [F.col("total_value").desc(), F.col("contract_id").asc()])


def agency_supplier_totals(contracts: DataFrame, suppliers: DataFrame, agency: str | DataFrame) -> DataFrame:
    """Contract count and total per supplier name for one agency (equal names merge)."""
    if isinstance(agency, str):
        chosen = contracts.where(F.col("agency_id") == agency)
    else:
        chosen = contracts.join(F.broadcast(agency.select("agency_id").limit(1)), "agency_id")
    return (chosen.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .groupBy("supplier_name")
            .agg(F.count(F.lit(1)).alias("contract_count"),
                 F.coalesce(F.sum("total_value"), F.lit(0)).cast("decimal(28,2)").alias("total_value"))
            .orderBy(F.col("total_value").desc(), "supplier_name"))


def multi_agency_suppliers(contracts: DataFrame, suppliers: DataFrame, more_than: int = 1,
                           limit: int | None = None) -> DataFrame:
    """Suppliers (by key) contracting with more than ``more_than`` distinct agencies."""
    counted = (contracts.groupBy("supplier_id").agg(F.count_distinct("agency_id").alias("agency_count"))
               .where(F.col("agency_count") > more_than)
               .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
               .select("supplier_id", "supplier_name", "agency_count")
               .orderBy(F.col("agency_count").desc(), "supplier_id"))
    return counted.limit(limit) if limit else counted


def top_multi_agency_suppliers(fact: DataFrame, k: int = 80) -> DataFrame:
    """The ``k`` raw supplier keys serving the most distinct agencies in the whole fact."""
    groups = (fact.groupBy("cnpj_contratada")
              .agg(F.count_distinct("orgao_entidade_id").alias("agency_count"),
                   F.sum("valor_global").alias("total_value"))
              .where(F.col("agency_count") > 1))
    order = [F.col("agency_count").desc(), F.col("total_value").desc_nulls_first(),
             F.col("cnpj_contratada").asc_nulls_first()]
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "cnpj_contratada", "agency_count", F.col("total_value").cast("decimal(28,2)"), "rank")


def approx_agency_counts(contracts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct agencies per supplier (HyperLogLog), clamped to [1, contracts].

    A sketch starts as a short list and grows with the agencies it has seen, so the many
    suppliers of a few agencies take little memory.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (contracts.groupBy("supplier_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("agency_id", registers)).alias("_est"), F.count(F.lit(1)).alias("_n"))
            .select("supplier_id", F.lit(1).alias("exact_floor"),
                    F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("_n")).cast("bigint").alias("approx_agencies")))


def spend_by_agency_supplier(contracts: DataFrame) -> DataFrame:
    return (contracts.groupBy("agency_id", "supplier_id")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("total_value").cast("decimal(28,2)").alias("total_value"),
                 F.min("signed_on").alias("first_signed"), F.max("signed_on").alias("last_signed")))


def supply_concentration(contracts: DataFrame) -> DataFrame:
    """Each supplier's share of an agency's spend, and its rank (ties share a rank).

    The window runs over one row per (agency, supplier) after aggregation, so its partition
    size is an agency's number of suppliers, not its number of contracts.
    """
    per = (contracts.groupBy("agency_id", "supplier_id")
           .agg(F.count(F.lit(1)).alias("contracts"),
                F.sum("total_value").cast("decimal(28,2)").alias("spend")))
    totals = contracts.groupBy("agency_id").agg(F.sum("total_value").alias("_total"))
    ranks = rank_within(per, "agency_id", "spend")
    return (per.join(totals, "agency_id")
            .join(ranks, ["agency_id", "spend"])
            .withColumn("share", F.when(F.col("_total") != 0,
                                        F.col("spend").cast("double") / F.col("_total").cast("double")))
            .select("agency_id", "supplier_id", "contracts", "spend", "share", "rank"))


def rank_within(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """(group, value, rank): the rank of each value inside its group, highest first, ties
    sharing a rank (1 + rows of the group with a strictly greater value).

    No task holds a whole group. Rows are counted per distinct (group, value), range-
    partitioned by group and value, and summed inside each partition; each partition then
    adds the rows its group has in the partitions before it, a table with at most one row
    per partition and group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group), F.col(value).desc_nulls_last()]
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    # Stored, so that sums and offsets come from the same partitions.
    checkpoint_root(spark)
    ranged = counted.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before_here = F.sum("_n").over(Window.partitionBy("_part", group).orderBy(F.col(value).desc())
                                   .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_before", F.coalesce(before_here, F.lit(0)))
    per_part = ranged.groupBy("_part", group).agg(F.sum("_n").alias("_c"))
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_part", group, "_off"), ["_part", group])
            .select(group, value, (F.col("_before") + F.col("_off") + 1).cast("int").alias("rank")))


def agency_supplier_hhi(contracts: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of supplier shares per agency, and the top share."""
    per = contracts.groupBy("agency_id", "supplier_id").agg(F.sum("total_value").alias("_spend"))
    totals = contracts.groupBy("agency_id").agg(F.sum("total_value").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("_spend").cast("double") / F.col("_total").cast("double"))
    return (per.join(totals, "agency_id").withColumn("_share", share)
            .groupBy("agency_id")
            .agg(F.count(F.lit(1)).alias("suppliers"),
                 F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
                 F.max("_share").alias("top_share")))


def no_bid_share_by_agency(contracts: DataFrame, methods: tuple[int, ...] = NO_BID_METHODS) -> DataFrame:
    no_bid = F.col("modality_id").isin(*methods)
    zero = F.lit(0).cast("decimal(18,2)")
    return (contracts.groupBy("agency_id")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("total_value").cast("decimal(28,2)").alias("total_value"),
                 F.sum(F.when(no_bid, 1).otherwise(0)).cast("bigint").alias("no_bid_contracts"),
                 F.sum(F.when(no_bid, F.col("total_value")).otherwise(zero)).cast("decimal(28,2)").alias("no_bid_value"))
            .withColumn("no_bid_share", F.when(F.col("total_value") != 0,
                                               F.col("no_bid_value").cast("double") / F.col("total_value").cast("double"))))


def monthly_agency_spend(contracts: DataFrame) -> DataFrame:
    """Spend by agency and signing month, with agency subtotals and a grand total.

    A rollup; month rows leave out contracts without a signing date, which the agency
    and grand totals still count.
    """
    rolled = (contracts.withColumn("month", F.date_format("signed_on", "yyyy-MM"))
              .rollup("agency_id", "month")
              .agg(F.count(F.lit(1)).alias("contracts"),
                   F.sum("total_value").cast("decimal(28,2)").alias("total_value"),
                   F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "agency").otherwise("all")
    return (rolled.withColumn("level", level)
            .where(~((F.col("level") == "month") & F.col("month").isNull()))
            .select("level", "agency_id", "month", "contracts", "total_value"))


def cluster_spend_by_agency(contracts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per agency and cluster of linked suppliers: members used, contracts, spend, share."""
    totals = contracts.groupBy("agency_id").agg(F.sum("total_value").alias("_total"))
    members = clusters.select("supplier_id", "cluster_id")
    per = (contracts.join(members, "supplier_id")
           .groupBy("agency_id", "cluster_id")
           .agg(F.count_distinct("supplier_id").alias("members_used"),
                F.count(F.lit(1)).alias("contracts"),
                F.sum("total_value").cast("decimal(28,2)").alias("spend")))
    return (per.join(totals, "agency_id")
            .withColumn("share", F.when(F.col("_total") != 0,
                                        F.col("spend").cast("double") / F.col("_total").cast("double")))
            .drop("_total"))
