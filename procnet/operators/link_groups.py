"""What links suppliers, as groups: everyone who shares an address, a company or a partner.

``k`` suppliers at one office have k(k - 1)/2 links but only ``k`` memberships. Questions
about chains of links (clusters, shortest chains) are answered from the memberships, so a
shared office of ten thousand suppliers costs ten thousand rows and not fifty million.
Two suppliers are linked exactly when some group holds both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procnet.functions.text import company_root, partner_name_key
from procnet.operators.links import MAX_DOOR_GAP, doors_away, registered_doors
from procnet.operators.skew import DEFAULT_CELL_ROWS, grid_join

GROUP_COLUMNS = ["link_type", "group_key", "supplier_id"]


def _members(df: DataFrame, link_type: str, *key: str | Column) -> DataFrame:
    """``df`` as memberships; a group is named by its key columns, none of which is null."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    whole = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
    return df.where(whole).select(F.lit(link_type).alias("link_type"),
                                  F.concat_ws("\u0000", *[c.cast("string") for c in cols]).alias("group_key"), "supplier_id")


def supplier_groups(suppliers: DataFrame, tax_ids: DataFrame, registry: DataFrame,
                    partners: DataFrame, max_gap: int = MAX_DOOR_GAP) -> DataFrame:
    """Memberships (link_type, group_key, supplier_id) behind every supplier link.

    Doors at most ``max_gap`` apart are those that some run of ``max_gap + 1`` consecutive
    doors covers, so a supplier belongs to the runs that start at its door or a little before.
    """
    companies = (suppliers.where(F.col("party_type") == "PJ")
                 .join(tax_ids.select("supplier_id", "tax_id"), "supplier_id")
                 .select("supplier_id", company_root(F.col("tax_id")).alias("root")))
    head, tail = doors_away(-F.col("_back"))
    doors = (registered_doors(suppliers, tax_ids, registry)
             .withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(max_gap))))
             .select("supplier_id", "street", "municipio", "uf", head.alias("_first"), tail.alias("_last")))
    owners = (partners.where(F.col("partner_id").isNotNull())
              .select(F.col("company_root").alias("root"), "partner_id", partner_name_key("partner_name").alias("_name"))
              .distinct())
    # A company with many branches meets its partners branch by branch.
    owned = grid_join(companies, owners.withColumn("_owner", F.concat_ws("\u0000", "partner_id", "_name")),
                      ["root"], "supplier_id", "_owner")
    kinds = [_members(suppliers, "SAME_ADDRESS", "address"),
             _members(doors, "NEAR_ADDRESS", "street", "municipio", "uf", "_first", "_last"),
             _members(companies, "CORPORATE_GROUP", "root"),
             _members(owned, "SHARED_PARTNER", "_owner")]
    return reduce(DataFrame.unionByName, kinds).distinct()


def groups_of_links(links: DataFrame) -> DataFrame:
    """Any link table as memberships: each link is a group of its two ends."""
    ends = F.explode(F.array("src", "dst"))
    return links.where(F.col("src") != F.col("dst")).select(
        "link_type", F.concat_ws("\u0000", "src", "dst").alias("group_key"), ends.alias("supplier_id")).distinct()


def sized_groups(groups: DataFrame, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Memberships of groups with two members or more, with the group's ``lowest`` member and
    its number of ``members``."""
    sizes = (groups.groupBy("link_type", "group_key")
             .agg(F.min("supplier_id").alias("lowest"), F.count(F.lit(1)).alias("members"))
             .where(F.col("members") > 1))
    return grid_join(groups.select(*GROUP_COLUMNS), sizes, ["link_type", "group_key"], "supplier_id", "lowest", cell_rows)


def star_links(sized: DataFrame) -> DataFrame:
    """One link from each member to the lowest member of its group.

    These join the same suppliers into clusters as all pairs of members would.
    """
    return (sized.where(F.col("supplier_id") != F.col("lowest"))
            .select(F.col("lowest").alias("src"), F.col("supplier_id").alias("dst")).distinct())
