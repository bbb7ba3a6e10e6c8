"""Per-supplier and per-agency roll-ups of the detectors, and load summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.operators.combine import side_by_side
from procnet.operators.skew import grid_join


def shared_agency_counts(suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per supplier, ``shared_agency_links``: at each of its agencies, the other suppliers of the
    same address that also contract with the agency.

    They are counted per address and agency, so suppliers of one address are never paired.
    """
    held = contracts.select("supplier_id", "agency_id").distinct()
    placed = suppliers.where(F.col("address").isNotNull()).select("supplier_id", "address").join(held, "supplier_id")
    company = placed.groupBy("address", "agency_id").agg((F.count(F.lit(1)) - 1).alias("_others")).where(F.col("_others") > 0)
    return (grid_join(placed, company, ["address", "agency_id"], "supplier_id", "_others")
            .groupBy("supplier_id").agg(F.sum("_others").alias("shared_agency_links")))


def risk_report(contracts: DataFrame, suppliers: DataFrame, pair_totals: DataFrame) -> DataFrame:
    """One row per supplier with its detector counts; zeros when nothing is found.

    ``pair_totals`` counts the contract pairs per agency and supplier.
    """
    base = (contracts.groupBy("supplier_id")
            .agg(F.count_distinct("agency_id").alias("agency_count"),
                 F.sum("total_value").cast("decimal(28,2)").alias("total_value")))
    pairs = pair_totals.groupBy("supplier_id").agg(F.sum("repeat_pairs").alias("repeat_pairs"),
                                                   F.sum("split_pairs").alias("split_pairs"))
    out = (suppliers.select("supplier_id", "supplier_name")
           .join(base, "supplier_id", "left")
           .join(shared_agency_counts(suppliers, contracts), "supplier_id", "left")
           .join(pairs, "supplier_id", "left"))
    counts = ["agency_count", "shared_agency_links", "repeat_pairs", "split_pairs"]
    return out.select("supplier_id", "supplier_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce("total_value", F.lit(0)).cast("decimal(28,2)").alias("total_value"))


def agency_alert_summary(agencies: DataFrame, pair_totals: DataFrame) -> DataFrame:
    """Per agency: repeat and split pair counts, split money and suppliers involved."""
    totals = (pair_totals.groupBy("agency_id")
              .agg(F.sum("repeat_pairs").alias("repeat_pairs"), F.sum("split_pairs").alias("split_pairs"),
                   F.sum("split_value").alias("split_value"), F.count_if(F.col("split_pairs") > 0).alias("split_suppliers")))
    kinds = {"repeat_pairs": "bigint", "split_pairs": "bigint", "split_value": "decimal(28,2)", "split_suppliers": "bigint"}
    return (agencies.select("agency_id").join(totals, "agency_id", "left")
            .select("agency_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]))


def load_summary(records: DataFrame, addresses: DataFrame, address_links: DataFrame) -> DataFrame:
    """One row: records, distinct suppliers, records with an address, address links.

    ``address_links`` is the one-row count of links between suppliers of one address.
    """
    with_addr = addresses.where(F.col("address").isNotNull()).select("supplier_id").distinct()
    flagged = records.join(with_addr.withColumn("_has", F.lit(1)), "supplier_id", "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("contracts"),
                         F.count_distinct("supplier_id").alias("suppliers"),
                         F.count("_has").alias("contracts_with_address"))
    return side_by_side(counts, address_links)
