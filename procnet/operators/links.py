"""Supplier links: which graph suppliers are related, by address, company or partner.

Each detector emits one row per unordered pair with ``src < dst`` (binary text order).
Pairs are formed by joining on a shared key with ``self_pairs``/``grid_join``, so a busy
address, a company with many branches or a partner of many companies is spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procnet.functions.text import company_root, partner_name_key
from procnet.operators.addresses import registry_rows
from procnet.operators.skew import DEFAULT_CELL_ROWS, grid_join, self_pairs

LINK_COLUMNS = ["src", "dst", "link_type"]


DOOR_TAIL = 17
MAX_DOOR_GAP = 2


def same_address_links(suppliers: DataFrame, cell_rows: int = DEFAULT_CELL_ROWS,
                       id_prefix: str | None = None) -> DataFrame:
    """Every pair of suppliers with equal, non-null address text.

    ``id_prefix`` restricts both ends to supplier keys starting with it (a load of one
    batch of keys links only among them).
    """
    if id_prefix:
        suppliers = suppliers.where(F.col("supplier_id").startswith(id_prefix))
    pairs = self_pairs(suppliers, ["address"], "supplier_id", cell_rows=cell_rows)
    return pairs.select(F.col("supplier_id_1").alias("src"), F.col("supplier_id_2").alias("dst"),
                        F.lit("SAME_ADDRESS").alias("link_type"))


def registered_doors(suppliers: DataFrame, tax_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Suppliers with a numbered door on a known street: ``street``, ``municipio``, ``uf`` and
    the door number as ``_head`` and ``_tail``.

    A door number of any length is read exactly: its last ``DOOR_TAIL`` digits are a number,
    those before them a text. Doors that are not all digits (``S/N``, blanks) are left out.
    """
    reg = registry_rows(registry)
    door_text = F.trim(F.col("numero"))
    digits = F.regexp_replace(door_text, "^0+(?=[0-9])", "")
    return (suppliers.select("supplier_id")
            .join(tax_ids.where(F.length("tax_id") == 14).select("supplier_id", "tax_id"), "supplier_id")
            .join(reg, "tax_id")
            .where((F.col("street") != "") & (F.col("municipio") != "") & (F.col("uf") != "")
                   & door_text.rlike("^[0-9]+$"))
            .select("supplier_id", "street", "municipio", "uf",
                    F.regexp_extract(digits, f"^(.*?)([0-9]{{1,{DOOR_TAIL}}})$", 1).alias("_head"),
                    F.regexp_extract(digits, f"^(.*?)([0-9]{{1,{DOOR_TAIL}}})$", 2).cast("bigint").alias("_tail")))


def doors_away(gap: Column) -> tuple[Column, Column]:
    """Head and tail of the door number ``gap`` away (head null where there is none)."""
    # A gap that leaves the tail carries into the head, when that is short enough to count with.
    moved = F.col("_tail") + gap
    carry = F.when(moved < 0, -1).when(moved >= 10**DOOR_TAIL, 1).otherwise(0)
    head = F.expr("try_cast(if(_head = '', '0', _head) as decimal(38,0))") + carry
    return (F.when(carry == 0, F.col("_head")).when(head > 0, head.cast("string")).when(head == 0, ""),
            moved - carry * 10**DOOR_TAIL)


def near_address_links(suppliers: DataFrame, tax_ids: DataFrame, registry: DataFrame,
                       max_gap: int = MAX_DOOR_GAP, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Suppliers on the same street, city and state whose door numbers differ by at most
    ``max_gap``.

    The right side is copied to each door number within the gap, which turns the band into
    an equi-join on (street, city, state, door).
    """
    located = registered_doors(suppliers, tax_ids, registry)
    keys = ["street", "municipio", "uf", "_head", "_tail"]
    left = located.select(*keys, F.col("supplier_id").alias("supplier_1"))
    near = located.select("street", "municipio", "uf", "_head", "_tail", F.col("supplier_id").alias("supplier_2"),
                          F.explode(F.sequence(F.lit(-max_gap), F.lit(max_gap))).alias("_gap"))
    head, tail = doors_away(F.col("_gap"))
    right = near.select("street", "municipio", "uf", "supplier_2", "_gap", head.alias("_head"), tail.alias("_tail"))
    joined = grid_join(left, right, keys, "supplier_1", "supplier_2", cell_rows)
    return (joined.where(F.col("supplier_1") < F.col("supplier_2"))
            .select(F.col("supplier_1").alias("src"), F.col("supplier_2").alias("dst"),
                    F.lit("NEAR_ADDRESS").alias("link_type"), F.abs("_gap").cast("bigint").alias("gap")))


def corporate_group_links(suppliers: DataFrame, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Company suppliers sharing the 8-digit root of their tax id (branches of one firm)."""
    companies = (suppliers.where(F.col("party_type") == "PJ")
                 .select("supplier_id", company_root(F.col("tax_id")).alias("root")))
    pairs = self_pairs(companies, ["root"], "supplier_id", cell_rows=cell_rows)
    return pairs.select(F.col("supplier_id_1").alias("src"), F.col("supplier_id_2").alias("dst"),
                        F.lit("CORPORATE_GROUP").alias("link_type"), "root")


def shared_partner_links(suppliers: DataFrame, partners: DataFrame,
                         cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Company suppliers whose companies share registered partners, with how many.

    A partner is its id together with its upper-cased, trimmed name, since masked ids of
    different people coincide. Company roots are paired first through each shared partner
    and counted per root pair (combined on each task), then expanded to their suppliers.
    """
    people = (partners.where(F.col("partner_id").isNotNull())
              .select("company_root", "partner_id", partner_name_key("partner_name").alias("_pname"))
              .distinct())
    people = people.withColumn("_partner", F.concat_ws("\u0000", "partner_id", "_pname"))
    left = people.select("_partner", F.col("company_root").alias("root_1"))
    right = people.select("_partner", F.col("company_root").alias("root_2"))
    root_pairs = (grid_join(left, right, ["_partner"], "root_1", "root_2", cell_rows)
                  .where(F.col("root_1") <= F.col("root_2"))
                  .groupBy("root_1", "root_2").agg(F.count(F.lit(1)).alias("shared")))
    companies = (suppliers.where(F.col("party_type") == "PJ")
                 .select("supplier_id", company_root(F.col("tax_id")).alias("root")))
    s1 = companies.select(F.col("root").alias("root_1"), F.col("supplier_id").alias("s1"))
    s2 = companies.select(F.col("root").alias("root_2"), F.col("supplier_id").alias("s2"))
    expanded = root_pairs.join(s1, "root_1").join(s2, "root_2")
    keep = (F.col("root_1") < F.col("root_2")) | (F.col("s1") < F.col("s2"))
    return (expanded.where(keep & (F.col("s1") != F.col("s2")))
            .select(F.least("s1", "s2").alias("src"), F.greatest("s1", "s2").alias("dst"),
                    F.lit("SHARED_PARTNER").alias("link_type"), F.col("shared").cast("bigint")))


def all_supplier_links(*link_tables: DataFrame) -> DataFrame:
    """The union of link tables as distinct (src, dst, link_type) rows."""
    out = None
    for t in link_tables:
        part = t.select(*LINK_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def busy_addresses(suppliers: DataFrame) -> DataFrame:
    """Addresses held by two or more suppliers, with the links each one creates."""
    return (suppliers.where(F.col("address").isNotNull())
            .groupBy("address").agg(F.count(F.lit(1)).alias("supplier_count"))
            .where(F.col("supplier_count") >= 2)
            .withColumn("link_count", (F.col("supplier_count") * (F.col("supplier_count") - 1) / 2).cast("bigint")))


def insert_links(links: DataFrame, suppliers: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add externally supplied (a, b, link_type) rows between existing suppliers.

    Returns the stored links after insertion and the rejected input rows with a reason
    (``same_endpoint`` or ``unknown_supplier``). Inserting the same rows twice, or in the
    other direction, changes nothing.
    """
    known = suppliers.select("supplier_id")
    ka = known.select(F.col("supplier_id").alias("_ka"))
    kb = known.select(F.col("supplier_id").alias("_kb"))
    reason = (F.when(F.col("a").isNotNull() & (F.col("a") == F.col("b")), "same_endpoint")
              .when(F.col("_ka").isNull() | F.col("_kb").isNull(), "unknown_supplier"))
    checked = (rows.join(ka, rows["a"] == ka["_ka"], "left").join(kb, rows["b"] == kb["_kb"], "left")
               .withColumn("reason", reason))
    accepted = (checked.where(F.col("reason").isNull())
                .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"), "link_type"))
    stored = links.select(*LINK_COLUMNS).unionByName(accepted).distinct()
    rejected = checked.where(F.col("reason").isNotNull()).select("a", "b", "link_type", "reason")
    return stored, rejected


def link_agency_triples(links: DataFrame, contracts: DataFrame) -> DataFrame:
    """(src, dst, agency_id) for each link whose two ends both contract with the agency.

    Contracts are first reduced to distinct (supplier, agency) pairs.
    """
    held = contracts.select("supplier_id", "agency_id").distinct()
    by_src = links.select("src", "dst").join(
        held.select(F.col("supplier_id").alias("src"), "agency_id"), "src")
    return by_src.join(held.select(F.col("supplier_id").alias("dst"), "agency_id"),
                       ["dst", "agency_id"], "left_semi").select("src", "dst", "agency_id")


def linked_suppliers_shared_agency(links: DataFrame, contracts: DataFrame, suppliers: DataFrame,
                                   agencies: DataFrame) -> DataFrame:
    """Linked supplier pairs that both contract with the same agency, by name."""
    triples = link_agency_triples(links, contracts)
    a = suppliers.select(F.col("supplier_id").alias("src"), F.col("supplier_name").alias("supplier_a"),
                         "address")
    b = suppliers.select(F.col("supplier_id").alias("dst"), F.col("supplier_name").alias("supplier_b"))
    return (triples.join(a, "src").join(b, "dst")
            .join(agencies.select("agency_id", "agency_name"), "agency_id")
            .select("supplier_a", "supplier_b", "address", "agency_name").distinct())
