"""Loading the audit graph from the relational extract.

``build_graph`` is lazy: it declares the entity tables over the records. ``load_graph``
writes them, checks key uniqueness when asked to, and reports the load counts. The whole
extract is loaded; the sample load keeps the top records of the top multi-agency suppliers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procnet.functions.text import digits_only, party_type, strip_ws, text_id, utc_month
from procnet.operators import addresses as addr_ops
from procnet.operators import entities as ent
from procnet.operators.combine import side_by_side
from procnet.operators.links import same_address_links
from procnet.operators.records import key_violations, one_supplier_per_tax_id, resolve_records, with_text_ids
from procnet.operators.reports import load_summary
from procnet.operators.spend import top_multi_agency_suppliers
from procnet.session import checkpoint_root
from procnet.sources import graph_store, schemas
from procnet.sources.tables import Star


@dataclass(frozen=True)
class GraphBuild:
    """A declared graph with the inputs it was built from."""

    graph: ent.ProcurementGraph
    records: DataFrame
    tax_ids: DataFrame
    addresses: DataFrame


def build_graph(star: Star, registry: DataFrame | None = None, responses: DataFrame | None = None,
                prefer_legal_name: bool = False, records: DataFrame | None = None) -> GraphBuild:
    """Declare the graph over all records, with addresses from the registry or responses."""
    records = resolve_records(star) if records is None else records
    tax_ids = addr_ops.supplier_tax_ids(star.suppliers)
    if registry is not None:
        addresses = addr_ops.registry_addresses(tax_ids, registry)
    elif responses is not None:
        addresses = addr_ops.response_addresses(tax_ids, responses)
    else:
        addresses = tax_ids.select("supplier_id", "tax_id", F.lit(None).cast("string").alias("address"))
    # One row per supplier, read by the load and twice by the address self-join: written
    # once so that the fact is not scanned again for each.
    checkpoint_root(star.fact.sparkSession)
    suppliers = ent.graph_suppliers(records, tax_ids, addresses, prefer_legal_name).checkpoint()
    graph = ent.ProcurementGraph(
        agencies=ent.graph_agencies(records, star.agencies),
        suppliers=suppliers,
        modalities=ent.graph_modalities(records, star.modalities),
        contracts=ent.graph_contracts(records),
        supplier_links=same_address_links(suppliers),
    )
    return GraphBuild(graph, records, tax_ids, addresses)


@dataclass(frozen=True)
class GraphLoad:
    """What a load wrote and reported."""

    graph: ent.ProcurementGraph
    violations: DataFrame
    summary: DataFrame


def load_graph(star: Star, build: GraphBuild, path: str, mode: str = "overwrite",
               strict: bool = False) -> GraphLoad:
    """Write the graph to ``path`` and return it as read back, with checks and counts.

    Repeated business keys and the load counts are written beside the graph, as the tables
    ``key_violations`` and ``load_summary``.
    ``strict`` refuses the load when any business key repeats in the input (contract keys
    repeat whenever the extract carries several versions of a contract).
    """
    violations = graph_store.write_report(key_violations(star, build.records), path, "key_violations")
    if strict:
        ent.require_unique(violations)
    graph_store.write_graph(build.graph, path, mode)
    stored = graph_store.read_graph(star.fact.sparkSession, path)
    counts = load_summary(build.records, build.addresses, stored.supplier_links.agg(F.count("*").alias("address_links")))
    summary = graph_store.write_report(counts, path, "load_summary")
    return GraphLoad(stored, violations, summary)


def loaded_contracts_view(graph: ent.ProcurementGraph) -> DataFrame:
    """One row per contract with its agency name and supplier name, type and address."""
    return (graph.contracts
            .join(graph.agencies.select("agency_id", "agency_name"), "agency_id")
            .join(graph.suppliers, "supplier_id")
            .select("contract_id", "agency_id", "agency_name", "supplier_id", "supplier_name",
                    "party_type", "address", "modality_id", "total_value", "signed_on"))


def load_graph_by_tax_id(star: Star, registry: DataFrame, path: str) -> DataFrame:
    """Load the graph with one supplier per tax id, whatever the spelling of its key.

    Returns one row per contract. ``recovered`` marks those that a load by exact key drops,
    because no version of them is spelled as its supplier is. Their number is written beside
    the graph with the other load counts, as the table ``recovery_summary``.
    """
    merged = one_supplier_per_tax_id(star)
    build = build_graph(merged, registry=registry)
    load = load_graph(merged, build, path)
    names = ent.first_in_load_order(build.records, "contract_id", ["supplier_name"])
    exact = resolve_records(star).select("contract_id", F.lit(False).alias("_exact")).distinct()
    loaded = (load.graph.contracts.join(names, "contract_id")
              .join(load.graph.suppliers.select("supplier_id", "party_type", "address"), "supplier_id")
              .join(exact, "contract_id", "left").withColumn("recovered", F.col("_exact").isNull())
              .select("contract_id", "agency_id", "supplier_id", "supplier_name", "party_type", "address",
                      "modality_id", "total_value", "signed_on", "recovered"))
    loaded = graph_store.write_report(loaded, path, "loaded_contracts")
    graph_store.write_report(side_by_side(load.summary, loaded.agg(F.count_if("recovered").alias("recovered_contracts"))),
                             path, "recovery_summary")
    return loaded


def insert_delivery(star: Star, existing: ent.ProcurementGraph, later: DataFrame, path: str,
                    strict: bool = False) -> DataFrame:
    """Insert all agencies, suppliers and methods of ``star`` into ``existing``, then ``later`` contracts.

    Returns the outcome of each delivered row. Entities already there keep their values. The
    records ``later`` add the contracts that the graph lacks, the first in load order of each,
    and their edges. The graph, its ``edges`` and the ``insert_outcomes`` are written to
    ``path``. With ``strict`` any duplicate is an error and nothing is written.
    """
    delivered = {
        "agencies": ("agency", "agency_id", star.agencies.select(
            F.col("orgao_entidade_id").alias("agency_id"), F.col("nome_orgao").alias("agency_name"),
            F.col("codigo_unidade").alias("unit_code"), F.col("nome_unidade").alias("unit_name"))),
        "suppliers": ("supplier", "supplier_id", star.suppliers.select(
            strip_ws("cnpj_contratada").alias("supplier_id"), F.col("nome_contratada").alias("supplier_name"),
            party_type(digits_only("cnpj_contratada")).alias("party_type"), F.lit(None).cast("string").alias("address"))),
        "modalities": ("modality", "modality_id", star.modalities.select(
            F.col("id_modalidade").alias("modality_id"), F.col("nome_modalidade").alias("modality_name"))),
    }
    tables = existing.tables()
    outcomes = reduce(DataFrame.unionByName, [ent.insert_outcomes(tables[name], rows, entity, key)
                                              for name, (entity, key, rows) in delivered.items()])
    if strict:
        ent.require_unique(outcomes.where("outcome = 'duplicate'").groupBy("entity", "key").agg(F.count("*").alias("copies")))
    grown = existing.with_tables(**{
        name: tables[name].unionByName(ent.insert_absent(tables[name], ent.first_of_each(rows, key), key).select(*tables[name].columns))
        for name, (_, key, rows) in delivered.items()})
    added = ent.insert_absent(existing.contracts, ent.graph_contracts(later), "contract_id").select(*existing.contracts.columns)
    grown = grown.with_tables(contracts=existing.contracts.unionByName(added))
    graph_store.write_graph(grown, path)
    graph_store.write_report(ent.merge_edges(ent.contract_edges(existing.contracts), ent.contract_edges(added)), path, "edges")
    return graph_store.write_report(outcomes, path, "insert_outcomes")


def sample_records(star: Star, k: int = 80, n: int = 200) -> DataFrame:
    """The ``n`` highest-value records of the ``k`` top multi-agency supplier keys.

    The top-``k`` table has at most ``k`` rows and is broadcast. It picks fact rows and
    suppliers before they are joined, so no row of another supplier is shuffled. Order: raw
    total descending with nulls first, then contract key, then arrival; ``position`` is 1-based.
    """
    top = top_multi_agency_suppliers(star.fact, k).where(F.col("cnpj_contratada").isNotNull())
    top = F.broadcast(graph_store.stored(top.select("cnpj_contratada"), "top-suppliers"))
    fact, suppliers = (table.join(top, "cnpj_contratada", "left_semi") for table in (star.fact, star.suppliers))
    cand = resolve_records(replace(star, fact=fact, suppliers=F.broadcast(suppliers)))
    order = [F.col("raw_total").desc_nulls_first(), F.col("contract_id").asc(), F.col("arrived_at").asc()]
    kept = cand.orderBy(*order).limit(n)
    return kept.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


@dataclass(frozen=True)
class SampleLoad:
    sample: DataFrame
    load: GraphLoad


def sample_multi_agency_load(star: Star, registry: DataFrame, path: str, k: int = 80,
                             n: int = 200) -> SampleLoad:
    """Sample load of the top multi-agency suppliers: select, enrich, load with first write
    winning, link."""
    checkpoint_root(star.fact.sparkSession)
    kept = sample_records(star, k, n).checkpoint()
    build = build_graph(star, registry=registry, records=kept.drop("position"))
    load = load_graph(star, build, path)
    suppliers = load.graph.suppliers
    sample = (kept.join(suppliers.select("supplier_id", "party_type", "address"), "supplier_id", "left")
              .select("position", "contract_id", "agency_id", "supplier_id", "supplier_name",
                      "party_type", "address", "total_value", "signed_on"))
    return SampleLoad(sample, load)


def incremental_graph_load(star: Star, registry: DataFrame, path: str,
                           months_per_pass: int | None = None) -> DataFrame:
    """Load the months of arrival that are not yet loaded into a growing graph at ``path``.

    The result is that of loading month by month, oldest first: only keys the stored graph
    lacks are added, from the first record of the earliest month that holds them, and never
    updated. All open months are loaded in one pass, in which each contract finds its month;
    ``months_per_pass`` commits after that many, so that a load stopped in between resumes
    there. A month is committed with its number of records: a rerun skips it unless it has
    received more since, and a replayed month adds only keys that are not stored.
    Returns the stored contracts with the month that inserted them.
    """
    spark = star.fact.sparkSession
    base = path.rstrip("/")
    # The records are resolved once and staged by arrival month, so a pass reads only the
    # files of its own months. Staging is derived from the input alone, so a resumed load
    # rewrites it unchanged. Descriptions, the bulk of a record, are staged once each and join
    # only the contracts that are stored.
    staging = f"{base}/_staging"
    texts = star.fact.select(F.col("objeto_contrato").alias("description")).where("description is not null").distinct()
    texts = graph_store.write_report(texts.withColumn("_text", text_id("description")), base, "_descriptions")
    (resolve_records(with_text_ids(star)).withColumn("_month", utc_month("arrived_at"))
     .drop("agency_name", "unit_code", "unit_name", "modality_name", "raw_supplier")
     .write.mode("overwrite").partitionBy("_month").parquet(staging))
    records = spark.read.parquet(staging)
    tax_ids = addr_ops.supplier_tax_ids(star.suppliers)
    checkpoint_root(spark)
    addresses = addr_ops.registry_addresses(tax_ids, registry).checkpoint()
    # One row per arrival month: bounded by the calendar, so fetching them is safe.
    months = [(r["_month"], r["count"]) for r in records.groupBy("_month").count().orderBy("_month").collect()]
    commit_path = f"{base}/_commits"
    commit_schema = "month string, records bigint"
    done = {(r["month"], r["records"]) for r in graph_store.read_or_empty(spark, commit_path, commit_schema).collect()}
    pending = [m for m in months if m not in done]
    stored_schema = {
        "contracts": T.StructType(schemas.CONTRACTS.fields + [T.StructField("loaded_month", T.StringType())]),
        "agencies": schemas.AGENCIES, "suppliers": schemas.SUPPLIERS,
        "modalities": schemas.MODALITIES,
        "edges": "src string, rel string, dst string, loaded_month string",
    }

    def stored(name: str) -> DataFrame:
        return graph_store.read_or_empty(spark, f"{base}/{name}", stored_schema[name])

    def append_by_month(df: DataFrame, name: str) -> None:
        df.write.mode("append").partitionBy("loaded_month").parquet(f"{base}/{name}")

    step = months_per_pass or max(len(pending), 1)
    for group in (pending[i:i + step] for i in range(0, len(pending), step)):
        names = [month for month, _ in group]
        batch = records.where(F.col("_month").isin(names))
        tables = {
            "agencies": ent.insert_absent(stored("agencies"), ent.graph_agencies(batch, star.agencies), "agency_id"),
            "suppliers": ent.insert_absent(stored("suppliers"),
                                           ent.graph_suppliers(batch, tax_ids, addresses, batch="_month"), "supplier_id"),
            "modalities": ent.insert_absent(stored("modalities"),
                                            ent.graph_modalities(batch, star.modalities), "modality_id"),
        }
        # The three dimension appends are independent Spark jobs and run side by side; all
        # finish before the contracts are written.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda item: graph_store.conform(item[1], item[0]).write.mode("append")
                          .parquet(f"{base}/{item[0]}"), tables.items()))
        columns = [c for c in ent.CONTRACT_COLUMNS if c != "contract_id"]
        first = ent.first_in_load_order(batch, "contract_id", [*columns, "_month"], "_month")
        absent = ent.insert_absent(stored("contracts"), first, "contract_id").withColumnsRenamed({"description": "_text", "_month": "loaded_month"})
        described = absent.join(texts, "_text", "left").select("contract_id", *columns, "loaded_month")
        # Rows of a month go to few files, those of a large month to several tasks.
        append_by_month(described.hint("rebalance", F.col("loaded_month")), "contracts")
        # Edges come from the stored contracts, so months replayed after a stop between the two
        # writes still gain theirs. A contract's edges are written together: one tells of all.
        # The contracts are read month by month, and so their edges need no shuffle.
        inserted, known = (stored(name).where(F.col("loaded_month").isin(names)) for name in ("contracts", "edges"))
        linked = known.where("rel = 'AWARDED'").select(F.col("dst").alias("contract_id"))
        append_by_month(ent.contract_edges(ent.insert_absent(linked, inserted, "contract_id"), "loaded_month"), "edges")
        spark.createDataFrame(group, commit_schema).write.mode("append").parquet(commit_path)
    return stored("contracts").select("contract_id", "agency_id", "supplier_id", "modality_id",
                                      "total_value", "signed_on", "loaded_month")
