"""The audit graph: entity tables built from load records, and changes to a built graph.

Entities follow insert-only semantics: the first record of a key in load order supplies
every column, and later records never update it. Load order is the raw total value
descending with nulls first, then arrival time, then contract key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procnet.operators.combine import side_by_side
from procnet.session import checkpoint_root
from procnet.sources import schemas

CONTRACT_COLUMNS = [f.name for f in schemas.CONTRACTS.fields]


@dataclass(frozen=True)
class ProcurementGraph:
    """Four entity tables and the supplier links; contract edges are foreign keys."""

    agencies: DataFrame
    suppliers: DataFrame
    modalities: DataFrame
    contracts: DataFrame
    supplier_links: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"agencies": self.agencies, "suppliers": self.suppliers,
                "modalities": self.modalities, "contracts": self.contracts,
                "supplier_links": self.supplier_links}

    def with_tables(self, **tables: DataFrame) -> "ProcurementGraph":
        return replace(self, **tables)


def load_order_key(batch: str | None = None) -> Column:
    """Sort key whose minimum is the first record in load order.

    With a column ``batch``, records of smaller batches are loaded before all others.
    """
    return F.struct(*([F.col(batch)] if batch else []), F.col("raw_total").isNotNull(), -F.col("raw_total"),
                    F.col("arrived_at"), F.col("contract_id"))


def first_in_load_order(records: DataFrame, key: str, columns: list[str], batch: str | None = None) -> DataFrame:
    """For each ``key``, the ``columns`` of its first record in load order.

    A grouped ``min_by`` is combined on every task before the shuffle, so a key held by a
    large share of the records never gathers its rows in one place.
    """
    picked = (records.groupBy(key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), load_order_key(batch)).alias("_first")))
    return picked.select(key, *[F.col("_first")[c].alias(c) for c in columns])


# The contract columns the detectors read. Descriptions (up to thousands of characters) and
# the other text and amount columns are left out: a struct picked by ``min_by`` cannot be
# pruned afterwards, so a narrow pick keeps those columns out of the fact scan entirely.
DETECTOR_COLUMNS = ["contract_id", "agency_id", "supplier_id", "modality_id", "contract_number",
                    "total_value", "signed_on"]


def graph_contracts(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per contract key: its first record in load order.

    ``columns`` (default: all contract columns) limits the columns carried. The first record
    of a key is fixed by the load order alone, so a narrow pick agrees with the full one on
    every column it keeps.
    """
    columns = columns or CONTRACT_COLUMNS
    others = [c for c in columns if c != "contract_id"]
    return first_in_load_order(records, "contract_id", others).select("contract_id", *others)


def supplier_names(records: DataFrame) -> DataFrame:
    """Supplier keys with the contracted name of their first record in load order."""
    return first_in_load_order(records, "supplier_id", ["supplier_name"])


def graph_suppliers(records: DataFrame, tax_ids: DataFrame, addresses: DataFrame,
                    prefer_legal_name: bool = False, batch: str | None = None) -> DataFrame:
    """One row per supplier key among all records, with type and address.

    The name comes from the supplier's first record in load order: its contracted name, or
    with ``prefer_legal_name`` its registered legal name when that is not null.
    """
    first = first_in_load_order(records, "supplier_id", ["supplier_name", "legal_name"], batch)
    name = F.coalesce("legal_name", "supplier_name") if prefer_legal_name else F.col("supplier_name")
    return (first.select("supplier_id", name.alias("supplier_name"))
            .join(tax_ids.select("supplier_id", "party_type"), "supplier_id", "left")
            .join(addresses.select("supplier_id", "address"), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "party_type", "address"))


def graph_agencies(records: DataFrame, agencies_dim: DataFrame) -> DataFrame:
    """Agencies holding at least one record, with their dimension columns unchanged."""
    used = records.select("agency_id").distinct()
    dim = agencies_dim.select(
        F.col("orgao_entidade_id").alias("agency_id"), F.col("nome_orgao").alias("agency_name"),
        F.col("codigo_unidade").alias("unit_code"), F.col("nome_unidade").alias("unit_name"))
    return dim.join(used, "agency_id", "left_semi")


def graph_modalities(records: DataFrame, modalities_dim: DataFrame) -> DataFrame:
    used = records.select("modality_id").distinct()
    dim = modalities_dim.select(F.col("id_modalidade").alias("modality_id"),
                                F.col("nome_modalidade").alias("modality_name"))
    return dim.join(used, "modality_id", "left_semi")


def contract_edges(contracts: DataFrame, *carried: str) -> DataFrame:
    """The three edges of each contract as (src, rel, dst) rows, with its ``carried`` columns.

    Contract keys are unique in the graph, so the three rows of one contract never repeat
    another contract's rows and no de-duplication shuffle is needed.
    """
    return contracts.select(*carried, F.inline(F.array(
        F.struct(F.col("agency_id").alias("src"), F.lit("AWARDED").alias("rel"),
                 F.col("contract_id").alias("dst")),
        F.struct(F.col("supplier_id").alias("src"), F.lit("SUPPLIED").alias("rel"),
                 F.col("contract_id").alias("dst")),
        F.struct(F.col("contract_id").alias("src"), F.lit("HAS_MODALITY").alias("rel"),
                 F.col("modality_id").cast("string").alias("dst")),
    ))).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def merge_edges(existing: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Edges of ``new_edges`` that ``existing`` lacks, unioned with ``existing``."""
    keys = ["src", "rel", "dst"]
    return existing.unionByName(new_edges.select(*keys).distinct().join(existing, keys, "left_anti"))


def insert_absent(existing: DataFrame, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key ``existing`` does not hold (insert, never update)."""
    keys = [key] if isinstance(key, str) else key
    return incoming.join(existing.select(*keys), keys, "left_anti")


def graph_counts(graph: ProcurementGraph, prefixes: dict[str, str] | None = None) -> DataFrame:
    """One row of entity counts, each optionally restricted to keys with a prefix."""
    prefixes = prefixes or {}

    def count(df: DataFrame, key: str, entity: str) -> DataFrame:
        prefix = prefixes.get(entity)
        rows = df.where(F.col(key).startswith(prefix)) if prefix else df
        return rows.agg(F.count(F.lit(1)).alias(entity))

    one = side_by_side(count(graph.agencies, "agency_id", "agencies"),
                       count(graph.suppliers, "supplier_id", "suppliers"),
                       count(graph.contracts, "contract_id", "contracts"))
    return one.withColumn("total", F.col("agencies") + F.col("suppliers") + F.col("contracts"))


class KeyViolationError(ValueError):
    """A strict write met business keys that occur more than once."""


def require_unique(violations: DataFrame) -> None:
    """Raise when ``violations`` (rows of entity, key, copies) is not empty."""
    found = violations.limit(5).collect()
    if found:
        sample = ", ".join(f"{r['entity']} {r['key']!r} x{r['copies']}" for r in found)
        raise KeyViolationError(f"repeated business keys: {sample}")


def insert_entities(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Plain insert of entity rows: a key already present, or repeated, is an error."""
    dup = (existing.select(key).unionByName(rows.select(key))
           .groupBy(F.col(key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") > 1).select(F.lit(key).alias("entity"), "key", "copies"))
    require_unique(dup)
    return existing.unionByName(rows.select(*existing.columns))


def first_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest, column by column."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*").select(*rows.columns)


def insert_outcomes(existing: DataFrame, rows: DataFrame, entity: str, key: str) -> DataFrame:
    """What a plain insert of ``rows`` does with each of them: (entity, key, outcome).

    A key that ``existing`` holds makes a ``duplicate``; of the rows that share another key one
    is ``inserted`` and the rest are duplicates.
    """
    checkpoint_root(rows.sparkSession)
    numbered = rows.select(key, F.monotonically_increasing_id().alias("_row")).checkpoint()
    winners = (numbered.groupBy(key).agg(F.min("_row").alias("_row")).join(existing.select(key), key, "left_anti")
               .select("_row", F.lit("inserted").alias("outcome")))
    return numbered.join(winners, "_row", "left").select(
        F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key"), F.coalesce("outcome", F.lit("duplicate")).alias("outcome"))


def contract_insert_rejects(graph: ProcurementGraph, batch: DataFrame) -> DataFrame:
    """Rows of a contract batch that a plain insert into ``graph`` refuses, with the reason.

    ``batch`` holds fact-shaped rows mapped to contract columns (``contract_id``,
    ``agency_id``, ``supplier_id``, ``modality_id``, ``arrived_at``). Reasons are checked in
    order: unknown agency, unknown supplier, unknown method, then ``duplicate`` for a key
    the graph already holds or that an earlier-arriving row of the batch has, refused or not.
    Exact repeats of one row are refused all but once.
    """
    agencies = graph.agencies.select(F.col("agency_id").alias("_a")).distinct()
    suppliers = graph.suppliers.select(F.col("supplier_id").alias("_s")).distinct()
    modalities = graph.modalities.select(F.col("modality_id").alias("_m")).distinct()
    known = graph.contracts.select(F.col("contract_id").alias("_c")).distinct()
    # Copies of one row agree on key and arrival, so they are counted rather than tagged.
    copies = (batch.groupBy("contract_id", "arrived_at")
              .agg(F.first("agency_id").alias("agency_id"), F.first("supplier_id").alias("supplier_id"),
                   F.first("modality_id").alias("modality_id"), F.count(F.lit(1)).alias("_n")))
    flagged = (copies.join(agencies, copies["agency_id"] == agencies["_a"], "left")
               .join(suppliers, copies["supplier_id"] == suppliers["_s"], "left")
               .join(modalities, copies["modality_id"] == modalities["_m"], "left")
               .join(known, copies["contract_id"] == known["_c"], "left"))
    insertable = F.col("_a").isNotNull() & F.col("_s").isNotNull() & F.col("_m").isNotNull()
    # Only the earliest arrival of a key that the graph lacks can go in, once.
    first_arrival = batch.groupBy("contract_id").agg(F.min("arrived_at").alias("_first"))
    scored = flagged.join(first_arrival, "contract_id")
    reason = (F.when(F.col("_a").isNull(), "agency")
              .when(F.col("_s").isNull(), "supplier")
              .when(F.col("_m").isNull(), "modality")
              .otherwise("duplicate"))
    accepted_here = insertable & F.col("_c").isNull() & (F.col("arrived_at") == F.col("_first"))
    refused = F.when(accepted_here, F.col("_n") - 1).otherwise(F.col("_n")).cast("int")
    return (scored.withColumn("reason", reason)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), refused)))
            .select("contract_id", "arrived_at", "reason"))


def detach_delete_suppliers(graph: ProcurementGraph, supplier_ids: DataFrame) -> ProcurementGraph:
    """Remove suppliers with their links; their contracts stay, with a null supplier key."""
    return detach_delete(graph, "suppliers", supplier_ids)


def insert_contracts(graph: ProcurementGraph, rows: DataFrame, strict: bool = True) -> ProcurementGraph:
    """Plain insert of contract rows (contract columns) into ``graph``.

    A row adds its contract (and so its three edges) only when its agency, supplier and
    method are all in the graph; other rows add nothing. With ``strict`` a contract key
    already in the graph, or repeated among the rows, is an error, as a uniqueness
    constraint would refuse it; otherwise such rows are skipped and the first row of a new
    key in load order wins.
    """
    resolving = (rows.join(graph.agencies.select("agency_id"), "agency_id", "left_semi")
                 .join(graph.suppliers.select("supplier_id"), "supplier_id", "left_semi")
                 .join(graph.modalities.select("modality_id"), "modality_id", "left_semi")
                 .select(*graph.contracts.columns))
    if strict:
        return graph.with_tables(contracts=insert_entities(graph.contracts, resolving, "contract_id"))
    ordered = resolving.withColumn("raw_total", F.col("total_value")).withColumn(
        "arrived_at", F.lit(None).cast("timestamp"))
    others = [c for c in graph.contracts.columns if c != "contract_id"]
    fresh = first_in_load_order(insert_absent(graph.contracts, ordered, "contract_id"), "contract_id", others)
    return graph.with_tables(contracts=graph.contracts.unionByName(fresh.select(*graph.contracts.columns)))


# Foreign keys of the contracts table that point at each kind of node.
_CONTRACT_REFERENCE = {"agencies": "agency_id", "suppliers": "supplier_id", "modalities": "modality_id"}
_NODE_KEY = {"agencies": "agency_id", "suppliers": "supplier_id", "modalities": "modality_id",
             "contracts": "contract_id"}


def detach_delete(graph: ProcurementGraph, entity: str, keys: DataFrame | None = None) -> ProcurementGraph:
    """Remove nodes of one entity table with their edges; ``keys=None`` removes them all.

    Deleting agencies, suppliers or methods nulls the matching foreign key of their contracts,
    which stay; deleting suppliers also drops their supplier links. Deleting contracts drops
    the contracts and so their three edges. Unknown keys delete nothing.
    """
    key = _NODE_KEY[entity]
    table = graph.tables()[entity]
    if keys is None:
        gone = table.select(key).distinct()
    else:
        gone = keys.select(F.col(keys.columns[0]).cast(table.schema[key].dataType).alias(key)).distinct()
    changed = {entity: table.join(gone, key, "left_anti").select(*table.columns)}
    if entity == "contracts":
        return graph.with_tables(**changed)
    ref = _CONTRACT_REFERENCE[entity]
    flagged = graph.contracts.join(gone.withColumn("_gone", F.lit(True)), ref, "left")
    changed["contracts"] = (flagged.withColumn(ref, F.when(F.col("_gone").isNull(), F.col(ref)))
                            .select(*graph.contracts.columns))
    if entity == "suppliers":
        changed["supplier_links"] = (graph.supplier_links
                                     .join(gone.withColumnRenamed(key, "src"), "src", "left_anti")
                                     .join(gone.withColumnRenamed(key, "dst"), "dst", "left_anti")
                                     .select(*graph.supplier_links.columns))
    return graph.with_tables(**changed)
