"""The tender graph: tenders, the companies that bid in them and who owns those companies.

A node is named by digits where it has a tax id, so a company that is partner of one bidder
and bids itself is a single node, in both the ``bidders`` and the ``partners`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procnet.functions.text import company_root, digits_only, strip_ws
from procnet.operators.skew import DEFAULT_CELL_ROWS, grid_join


def partner_key() -> Column:
    """The node of a partners row: a company's digits, or masked id and name of anyone else.

    Masked ids of different people coincide, so the name is part of the key. Rows without a
    partner id, and companies without digits, have none.
    """
    digits = digits_only("partner_id")
    name = F.upper(strip_ws(F.coalesce("partner_name", F.lit(""))))
    return (F.when(F.col("partner_type") == "PJ", F.when(digits != "", digits))
            .otherwise(F.concat("partner_id", F.lit("|"), name)))


@dataclass(frozen=True)
class TenderGraph:
    """Node tables, edges (src, rel, dst, won) and the input rows that add no edge."""

    bidders: DataFrame
    partners: DataFrame
    tenders: DataFrame
    edges: DataFrame
    unused: DataFrame


def participations(bids: DataFrame) -> DataFrame:
    """One row per bidder (digits of its id) and tender: whether it won there."""
    return (bids.withColumn("bidder_id", digits_only("supplier_id"))
            .where((F.col("bidder_id") != "") & F.col("tender_id").isNotNull())
            .groupBy("bidder_id", "tender_id").agg(F.coalesce(F.bool_or("is_winner"), F.lit(False)).alias("won")))


def tender_graph(bids: DataFrame, partners: DataFrame, entered: DataFrame,
                 cell_rows: int = DEFAULT_CELL_ROWS) -> TenderGraph:
    """Declare the graph; ``entered`` holds the ``participations`` of ``bids``, best stored.

    A tender has the smallest agency id and date of its rows. A partner is joined to every
    bidding establishment of the company it owns.
    """
    bidders = entered.groupBy("bidder_id").agg(F.count("*").alias("tenders"), F.count_if("won").alias("wins"))
    bidders = bidders.withColumn("company_root", F.when(F.length("bidder_id") == 14, company_root("bidder_id")))
    tenders = (bids.where(F.col("tender_id").isNotNull()).groupBy("tender_id")
               .agg(F.min("agency_id").alias("agency_id"), F.min("tender_date").alias("tender_date")))

    keyed = partners.withColumn("owner_id", partner_key())
    owners = (keyed.where(F.col("owner_id").isNotNull()).groupBy("company_root", "owner_id")
              .agg(F.min("partner_name").alias("partner_name"), F.min("partner_type").alias("partner_type")))
    companies = bidders.where(F.col("company_root").isNotNull()).select("company_root", "bidder_id")
    owned = grid_join(owners, companies, ["company_root"], "owner_id", "bidder_id", cell_rows)

    edges = (entered.select(F.col("bidder_id").alias("src"), F.lit("PARTICIPATED").alias("rel"),
                            F.col("tender_id").alias("dst"), "won")
             .unionByName(owned.select(F.col("owner_id").alias("src"), F.lit("PARTNER_OF").alias("rel"),
                                       F.col("bidder_id").alias("dst"), F.lit(None).cast("boolean").alias("won"))))
    known = bidders.select(F.col("bidder_id").alias("owner_id"), F.lit(True).alias("_bids"))
    nodes = (owned.groupBy("owner_id").agg(F.min("partner_name").alias("partner_name"),
                                           F.min("partner_type").alias("partner_type"))
             .join(known, "owner_id", "left")
             .select(F.col("owner_id").alias("partner_id"), "partner_name", "partner_type",
                     F.col("_bids").isNotNull().alias("is_bidder")))
    return TenderGraph(bidders, nodes, tenders, edges, _unused_rows(bids, keyed, companies))


def _unused_rows(bids: DataFrame, keyed: DataFrame, companies: DataFrame) -> DataFrame:
    """Input rows without an edge, repeated ones counted: (input, id, other_id, reason, copies)."""
    idle = bids.select(
        F.lit("bids").alias("input"), F.col("supplier_id").alias("id"), F.col("tender_id").alias("other_id"),
        F.when(F.col("tender_id").isNull(), "no tender")
        .when(F.coalesce(digits_only("supplier_id"), F.lit("")) == "", "bidder without digits").alias("reason"))
    bidding = companies.select("company_root", F.lit(True).alias("_bids")).distinct()
    silent = keyed.join(bidding, "company_root", "left").select(
        F.lit("partners").alias("input"), F.col("partner_id").alias("id"), F.col("company_root").alias("other_id"),
        F.when(F.col("partner_id").isNull(), "no partner id").when(F.col("owner_id").isNull(), "company without digits")
        .when(F.col("_bids").isNull(), "company does not bid").alias("reason"))
    return (idle.unionByName(silent).where(F.col("reason").isNotNull())
            .groupBy("input", "id", "other_id", "reason").agg(F.count("*").alias("copies")))
