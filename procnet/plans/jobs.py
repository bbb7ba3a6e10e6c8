"""Runnable audit queries: each takes a session and the folder of source tables.

Every function reads the tables it needs with declared schemas, declares its plan over
the whole extract and returns the result DataFrame without collecting it. Jobs that write
(graph loads, incremental loads) put their tables in a fresh folder under the session's
``spark.checkpoint.dir`` unless given an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procnet.operators import addresses as addr_ops
from procnet.operators import bids as bid_ops
from procnet.operators import entities as ent
from procnet.operators import link_groups as group_ops
from procnet.operators import links as link_ops
from procnet.operators import network as net
from procnet.operators import objects
from procnet.operators import pairs as pair_ops
from procnet.operators import records as rec
from procnet.operators import reports
from procnet.operators import spend
from procnet.operators import tender_graph as tenders
from procnet.plans import graph_build
from procnet.session import checkpoint_root, scratch_path
from procnet.sources import graph_store, schemas
from procnet.sources.tables import Star, read_bids, read_partners, read_registry, read_responses, read_star
from procnet.streaming import contract_stream

ARRIVAL_CUTOFF = "2026-01-01 00:00:00+00:00"
DELIVERY_CUTOFF = "2023-02-01 00:00:00+00:00"


class AuditContext:
    """Lazily declared inputs and derived tables shared by the jobs of one call."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, object] = {}

    def _memo(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    @property
    def star(self):
        return self._memo("star", lambda: read_star(self.spark, self.source))

    @property
    def registry(self) -> DataFrame:
        return self._memo("registry", lambda: read_registry(self.spark, self.source))

    @property
    def responses(self) -> DataFrame:
        return self._memo("responses", lambda: read_responses(self.spark, self.source))

    @property
    def partners(self) -> DataFrame:
        return self._memo("partners", lambda: read_partners(self.spark, self.source))

    @property
    def bids(self) -> DataFrame:
        return self._memo("bids", lambda: read_bids(self.spark, self.source))

    @property
    def build(self) -> graph_build.GraphBuild:
        """The graph with registry addresses and same-address links."""
        return self._memo("build", lambda: graph_build.build_graph(self.star, registry=self.registry))

    @property
    def graph(self) -> ent.ProcurementGraph:
        return self.build.graph

    @property
    def contracts(self) -> DataFrame:
        """Graph contracts with the columns the detectors read (no description or dates)."""
        return self._memo("contracts", lambda: ent.graph_contracts(rec.resolve_records(self.star),
                                                                   ent.DETECTOR_COLUMNS))

    @property
    def full_contracts(self) -> DataFrame:
        """Graph contracts with every column."""
        return self._memo("full_contracts", lambda: ent.graph_contracts(rec.resolve_records(self.star)))

    @property
    def agencies(self) -> DataFrame:
        return self._memo("agencies", lambda: ent.graph_agencies(rec.resolve_records(self.star), self.star.agencies))

    @property
    def suppliers(self) -> DataFrame:
        """Graph suppliers with registry addresses.

        One row per supplier, derived from a pass over the whole fact, and read by every link
        detector (often on both sides of a self-join). It is written once to the checkpoint
        folder so that the fact is scanned once rather than once per use.
        """
        def make():
            records = rec.resolve_records(self.star)
            tax_ids = addr_ops.supplier_tax_ids(self.star.suppliers)
            addresses = addr_ops.registry_addresses(tax_ids, self.registry)
            checkpoint_root(self.spark)
            return ent.graph_suppliers(records, tax_ids, addresses).checkpoint()
        return self._memo("suppliers", make)

    @property
    def supplier_names(self) -> DataFrame:
        """Graph suppliers with their name only, for jobs that need no address."""
        return self._memo("supplier_names", lambda: ent.supplier_names(rec.resolve_records(self.star)))

    @property
    def tax_ids(self) -> DataFrame:
        return self._memo("tax_ids", lambda: addr_ops.supplier_tax_ids(self.star.suppliers))

    def suppliers_with_tax_ids(self) -> DataFrame:
        return self.suppliers.join(self.tax_ids.select("supplier_id", "tax_id"), "supplier_id", "left")

    @property
    def same_address(self) -> DataFrame:
        return self._memo("same_address", lambda: link_ops.same_address_links(self.suppliers))

    @property
    def near_address(self) -> DataFrame:
        return self._memo("near", lambda: link_ops.near_address_links(self.suppliers, self.tax_ids, self.registry))

    @property
    def corporate(self) -> DataFrame:
        return self._memo("corp", lambda: link_ops.corporate_group_links(self.suppliers_with_tax_ids()))

    @property
    def shared_partner(self) -> DataFrame:
        return self._memo("partner", lambda: link_ops.shared_partner_links(self.suppliers_with_tax_ids(),
                                                                             self.partners))

    @property
    def all_links(self) -> DataFrame:
        return self._memo("all_links", lambda: link_ops.all_supplier_links(
            self.same_address, self.near_address, self.corporate, self.shared_partner).checkpoint())

    @property
    def link_groups(self) -> DataFrame:
        """What links suppliers, as stored group memberships: far fewer rows than the links."""
        def make():
            checkpoint_root(self.spark)
            groups = group_ops.supplier_groups(self.suppliers, self.tax_ids, self.registry, self.partners)
            return group_ops.sized_groups(groups.checkpoint()).checkpoint()
        return self._memo("link_groups", make)

    @property
    def busiest_agency(self) -> DataFrame:
        return self._memo("busiest", lambda: spend.busiest_agency(self.contracts))


# Records and checks on the extract.

def denormalized_contracts(spark: SparkSession, source: str) -> DataFrame:
    return rec.denormalized_contracts(AuditContext(spark, source).star)


def orphan_contract_rows(spark: SparkSession, source: str) -> DataFrame:
    return rec.orphan_contract_rows(AuditContext(spark, source).star)


def contract_quality_report(spark: SparkSession, source: str) -> DataFrame:
    return rec.contract_quality_report(AuditContext(spark, source).star)


def contract_version_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return rec.contract_version_conflicts(AuditContext(spark, source).star.fact)


def contract_version_history(spark: SparkSession, source: str) -> DataFrame:
    """What each later version of a contract changed, with the time for which each held."""
    return rec.contract_version_history(AuditContext(spark, source).star.fact)


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    return rec.key_violations(AuditContext(spark, source).star)


def tax_id_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    star = AuditContext(spark, source).star
    return rec.tax_id_spelling_variants(star.fact, star.suppliers)


# Entities.

def graph_contracts(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).full_contracts


def graph_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).suppliers


def graph_agencies(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).agencies


def contract_edges(spark: SparkSession, source: str) -> DataFrame:
    return ent.contract_edges(AuditContext(spark, source).contracts)


def graph_counts(spark: SparkSession, source: str) -> DataFrame:
    """Agencies, suppliers and contracts of the graph; addresses and links are not built for it."""
    ctx = AuditContext(spark, source)
    modalities = ent.graph_modalities(rec.resolve_records(ctx.star), ctx.star.modalities)
    no_links = spark.createDataFrame([], schemas.GRAPH_SCHEMAS["supplier_links"])
    return ent.graph_counts(ent.ProcurementGraph(ctx.agencies, ctx.supplier_names, modalities, ctx.contracts, no_links))


def supplier_tax_ids(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).tax_ids


def registry_addresses(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return addr_ops.registry_addresses(ctx.tax_ids, ctx.registry)


def response_addresses(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return addr_ops.response_addresses(ctx.tax_ids, ctx.responses)


def address_source_mismatches(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return addr_ops.address_source_mismatches(addr_ops.registry_addresses(ctx.tax_ids, ctx.registry),
                                              addr_ops.response_addresses(ctx.tax_ids, ctx.responses))


# Audit queries.

def agency_contracts(spark: SparkSession, source: str, agency_id: str | None = None) -> DataFrame:
    ctx = AuditContext(spark, source)
    return spend.agency_contracts(ctx.full_contracts, ctx.agencies, agency_id or ctx.busiest_agency)


def agency_supplier_totals(spark: SparkSession, source: str, agency_id: str | None = None) -> DataFrame:
    ctx = AuditContext(spark, source)
    return spend.agency_supplier_totals(ctx.contracts, ctx.supplier_names, agency_id or ctx.busiest_agency)


def multi_agency_suppliers(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return spend.multi_agency_suppliers(ctx.contracts, ctx.supplier_names)


def repeat_contracts(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return pair_ops.repeat_contracts(ctx.contracts, ctx.agencies, ctx.supplier_names)


def repeat_contract_edges(spark: SparkSession, source: str) -> DataFrame:
    return pair_ops.pair_edges(pair_ops.repeat_pairs(AuditContext(spark, source).contracts))


def split_purchases(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return pair_ops.split_purchases(ctx.contracts, ctx.agencies, ctx.supplier_names)


def split_purchases_over_limit(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return pair_ops.split_purchases(ctx.contracts, ctx.agencies, ctx.supplier_names, require_sum=True)


def split_purchase_edges(spark: SparkSession, source: str) -> DataFrame:
    return pair_ops.pair_edges(pair_ops.split_pairs(AuditContext(spark, source).contracts))


def split_purchase_series(spark: SparkSession, source: str) -> DataFrame:
    return pair_ops.split_purchase_series(AuditContext(spark, source).contracts)


def linked_split_purchases(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return pair_ops.linked_split_purchases(ctx.contracts, ctx.all_links)


def similar_object_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Small contracts of one agency for nearly the same thing within 30 days."""
    star = AuditContext(spark, source).star
    return objects.similar_object_purchases(contracts_with_text_ids(star), objects.small_purchase_texts(star.fact))


def contracts_with_text_ids(star: Star) -> DataFrame:
    """Graph contracts with a ``text_id`` in place of their description, which is never shuffled."""
    columns = ["contract_id", "agency_id", "supplier_id", "total_value", "signed_on", "description"]
    return ent.graph_contracts(rec.resolve_records(rec.with_text_ids(star)), columns).withColumnRenamed("description", "text_id")


def spend_by_agency_supplier(spark: SparkSession, source: str) -> DataFrame:
    return spend.spend_by_agency_supplier(AuditContext(spark, source).contracts)


def supply_concentration(spark: SparkSession, source: str) -> DataFrame:
    return spend.supply_concentration(AuditContext(spark, source).contracts)


def agency_supplier_hhi(spark: SparkSession, source: str) -> DataFrame:
    return spend.agency_supplier_hhi(AuditContext(spark, source).contracts)


def no_bid_share_by_agency(spark: SparkSession, source: str) -> DataFrame:
    return spend.no_bid_share_by_agency(AuditContext(spark, source).contracts)


def monthly_agency_spend(spark: SparkSession, source: str) -> DataFrame:
    return spend.monthly_agency_spend(AuditContext(spark, source).contracts)


def approx_agency_counts(spark: SparkSession, source: str) -> DataFrame:
    return spend.approx_agency_counts(AuditContext(spark, source).contracts)


def top_multi_agency_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return spend.top_multi_agency_suppliers(AuditContext(spark, source).star.fact)


# Links and the supplier network.

def same_address_links(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).same_address


def near_address_links(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).near_address


def corporate_group_links(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).corporate


def shared_partner_links(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).shared_partner


def all_supplier_links(spark: SparkSession, source: str) -> DataFrame:
    return AuditContext(spark, source).all_links


def busy_addresses(spark: SparkSession, source: str) -> DataFrame:
    return link_ops.busy_addresses(AuditContext(spark, source).suppliers)


def linked_suppliers_shared_agency(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return link_ops.linked_suppliers_shared_agency(ctx.same_address, ctx.contracts, ctx.suppliers, ctx.agencies)


def linked_supplier_clusters(spark: SparkSession, source: str) -> DataFrame:
    return net.linked_supplier_clusters(group_ops.star_links(AuditContext(spark, source).link_groups))


def cluster_spend_by_agency(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    clusters = net.linked_supplier_clusters(group_ops.star_links(ctx.link_groups)).checkpoint()
    return spend.cluster_spend_by_agency(ctx.contracts, clusters)


def supplier_shortest_path(spark: SparkSession, source: str, pairs: DataFrame) -> DataFrame:
    """Shortest chains for caller-given (source_id, target_id) pairs."""
    ctx = AuditContext(spark, source)
    return net.supplier_shortest_path(ctx.suppliers, ctx.link_groups, pairs)


def shortest_path_edges(spark: SparkSession, source: str, pairs: DataFrame) -> DataFrame:
    ctx = AuditContext(spark, source)
    paths = net.supplier_shortest_path(ctx.suppliers, ctx.link_groups, pairs)
    return net.shortest_path_edges(paths, ctx.link_groups)


def entity_network(spark: SparkSession, source: str, seeds: DataFrame, hops: int = 2) -> DataFrame:
    ctx = AuditContext(spark, source)
    return net.entity_network(ent.contract_edges(ctx.contracts), ctx.all_links, seeds, hops)


# Roll-ups.

def risk_report(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return reports.risk_report(ctx.contracts, ctx.suppliers, pair_ops.pair_totals(ctx.contracts))


def agency_alert_summary(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return reports.agency_alert_summary(ctx.agencies, pair_ops.pair_totals(ctx.contracts))


def load_summary(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    records = rec.resolve_records(ctx.star)
    addresses = addr_ops.registry_addresses(ctx.tax_ids, ctx.registry)
    # An address of k suppliers has k(k - 1)/2 links: no pair is built to be counted.
    links = link_ops.busy_addresses(ctx.suppliers).agg(
        F.coalesce(F.sum("link_count"), F.lit(0).cast("bigint")).alias("address_links"))
    return reports.load_summary(records, addresses, links)


# Bids.

def supplier_bid_stats(spark: SparkSession, source: str) -> DataFrame:
    return bid_ops.supplier_bid_stats(AuditContext(spark, source).bids)


def co_bidding_pairs(spark: SparkSession, source: str) -> DataFrame:
    return bid_ops.co_bidding_pairs(AuditContext(spark, source).bids)


def bid_rotation(spark: SparkSession, source: str) -> DataFrame:
    ctx = AuditContext(spark, source)
    return bid_ops.bid_rotation(ctx.bids, ctx.all_links)


# Loads and graph changes.

def build_graph_registry(spark: SparkSession, source: str, output: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Load the whole extract with registry addresses; returns the loaded contracts view."""
    ctx = AuditContext(spark, source)
    load = graph_build.load_graph(ctx.star, ctx.build, output or scratch_path(spark, "graph"), strict=strict)
    return graph_build.loaded_contracts_view(load.graph)


def build_graph_responses(spark: SparkSession, source: str, output: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Load the whole extract with addresses from stored lookups and legal names first."""
    ctx = AuditContext(spark, source)
    build = graph_build.build_graph(ctx.star, responses=ctx.responses, prefer_legal_name=True)
    load = graph_build.load_graph(ctx.star, build, output or scratch_path(spark, "graph"), strict=strict)
    return graph_build.loaded_contracts_view(load.graph)


def build_graph_by_tax_id(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load the whole extract, in either column layout, with one supplier per tax id."""
    star = read_star(spark, source, "registry")
    return graph_build.load_graph_by_tax_id(star, read_registry(spark, source), output or scratch_path(spark, "graph-by-tax-id"))


def insert_graph_entities(spark: SparkSession, source: str, cutoff: str = DELIVERY_CUTOFF, output: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Insert the dimension tables into the graph of the records that arrived before ``cutoff``,
    then the contracts that arrived later; returns the outcome of each dimension row."""
    star = AuditContext(spark, source).star
    records = rec.resolve_records(star)
    late = F.col("arrived_at") >= F.lit(cutoff).cast("timestamp")
    existing = graph_build.build_graph(star, records=records.where(~late)).graph
    return graph_build.insert_delivery(star, existing, records.where(late), output or scratch_path(spark, "delivery"), strict)


def build_tender_graph(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load tenders, their bidders and the bidders' partners as a graph; returns its edges.

    The node tables ``bidders``, ``partners`` and ``tenders`` and the input rows that add no
    edge, ``unused_rows``, are written beside the edges.
    """
    bids = read_bids(spark, source)
    path = output or scratch_path(spark, "tender-graph")
    entered = graph_store.stored(tenders.participations(bids), "participations")
    graph = tenders.tender_graph(bids, read_partners(spark, source), entered)
    for name, table in (("bidders", graph.bidders), ("partners", graph.partners), ("tenders", graph.tenders),
                        ("unused_rows", graph.unused)):
        graph_store.write_report(table, path, name)
    return graph_store.write_report(graph.edges, path, "edges")


def graph_snapshot_roundtrip(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    ctx = AuditContext(spark, source)
    path = output or scratch_path(spark, "graph")
    graph_store.write_graph(ctx.graph, path, "overwrite")
    return graph_store.read_graph(spark, path).contracts


def sample_multi_agency_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    ctx = AuditContext(spark, source)
    return graph_build.sample_multi_agency_load(ctx.star, ctx.registry,
                                                output or scratch_path(spark, "sample")).sample


def incremental_graph_load(spark: SparkSession, source: str, output: str | None = None,
                           months_per_pass: int | None = None) -> DataFrame:
    ctx = AuditContext(spark, source)
    return graph_build.incremental_graph_load(ctx.star, ctx.registry, output or scratch_path(spark, "incremental"),
                                              months_per_pass)


def _keys_before(ctx: AuditContext, cutoff: str) -> ent.ProcurementGraph:
    """The keys of the graph built only from records that arrived before ``cutoff``."""
    early = rec.resolve_records(ctx.star).where(F.col("arrived_at") < F.lit(cutoff).cast("timestamp"))
    return ent.ProcurementGraph(*[early.select(key).distinct() for key in ("agency_id", "supplier_id", "modality_id", "contract_id")],
                                supplier_links=ctx.spark.createDataFrame([], schemas.GRAPH_SCHEMAS["supplier_links"]))


def contract_insert_rejects(spark: SparkSession, source: str, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Rows arriving after ``cutoff`` that a plain insert into the earlier graph refuses."""
    ctx = AuditContext(spark, source)
    existing = _keys_before(ctx, cutoff)
    fact = ctx.star.fact
    batch = fact.where(F.col("atualizado_em") >= F.lit(cutoff).cast("timestamp")).select(
        F.col("id_contrato_pncp").alias("contract_id"), F.col("orgao_entidade_id").alias("agency_id"),
        F.regexp_replace("cnpj_contratada", r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "").alias("supplier_id"),
        F.col("id_modalidade").alias("modality_id"), F.col("atualizado_em").alias("arrived_at"))
    return ent.contract_insert_rejects(existing, batch)


def detach_delete_suppliers(spark: SparkSession, source: str, supplier_ids: DataFrame,
                            output: str | None = None) -> DataFrame:
    """Delete the given suppliers, write the changed graph to a new folder, return contracts."""
    ctx = AuditContext(spark, source)
    changed = ent.detach_delete_suppliers(ctx.graph, supplier_ids)
    path = output or scratch_path(spark, "graph-after-delete")
    graph_store.write_graph(changed, path, "overwrite")
    return graph_store.read_graph(spark, path).contracts.select("contract_id", "agency_id", "supplier_id",
                                                                "modality_id")


def insert_supplier_links(spark: SparkSession, source: str, rows: DataFrame,
                          output: str | None = None) -> DataFrame:
    """Stored links after inserting caller rows (a, b, link_type) between known suppliers.

    Rows with an unknown or equal endpoint are written beside the links, as the table
    ``rejected_links`` with the reason.
    """
    links, rejected = insert_supplier_links_with_rejects(spark, source, rows)
    path = output or scratch_path(spark, "supplier-links")
    graph_store.write_report(rejected, path, "rejected_links")
    return graph_store.write_report(links, path, "supplier_links")


def insert_supplier_links_with_rejects(spark: SparkSession, source: str,
                                       rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    ctx = AuditContext(spark, source)
    return link_ops.insert_links(ctx.same_address, ctx.suppliers, rows)


# Incremental detection over arriving contracts.

def new_split_alerts(spark: SparkSession, source: str, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Split-purchase pairs that contracts arriving from ``cutoff`` on add to earlier ones."""
    ctx = AuditContext(spark, source)
    checkpoint_root(spark)
    # Read by both sides of the pairing and by its hot-key sizing: stored once.
    accepted = contract_stream.accepted_contracts(ctx.star).checkpoint()
    late = F.col("arrived_at") >= F.lit(cutoff).cast("timestamp")
    small = F.col("total_value") < F.lit(pair_ops.NO_BID_LIMIT)
    pairs = pair_ops.close_pairs_with_new(accepted.where(late & small), accepted.where(~late & small),
                                          ["agency_id", "supplier_id"])
    return (pairs.join(ctx.agencies.select("agency_id", "agency_name"), "agency_id", "left")
            .join(ctx.supplier_names, "supplier_id", "left")
            .select(*pair_ops.SPLIT_COLUMNS))


def stream_into(spark: SparkSession, source: str, stream_dir: str, outputs: tuple[str, ...],
                store: str | None = None, files_per_batch: int = 1) -> str:
    """Run the contract stream over files arriving in ``stream_dir`` until caught up.

    Dimensions are read from ``source``. Returns the store folder of the stream's tables.
    """
    ctx = AuditContext(spark, source)
    root = store or scratch_path(spark, "stream")
    query = contract_stream.run_contract_stream(
        contract_stream.read_fact_stream(spark, stream_dir, files_per_batch), ctx.star,
        f"{root}/tables", f"{root}/checkpoint", outputs)
    query.awaitTermination()
    return f"{root}/tables"


def stream_contract_ingest(spark: SparkSession, source: str, stream_dir: str,
                           store: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Ingest the contract files arriving in ``stream_dir``; returns the accepted contracts.

    Rejected rows are kept in the store's ``quarantine`` table with the failing references.
    """
    root = stream_into(spark, source, stream_dir, ("contracts", "quarantine"), store, files_per_batch)
    return contract_stream.stream_contracts(spark, root)


def stream_quarantine(spark: SparkSession, store_tables: str) -> DataFrame:
    """The quarantined rows of a contract stream, all batches together."""
    return contract_stream.stream_table(spark, store_tables, "quarantine")


def stream_split_alerts(spark: SparkSession, source: str, stream_dir: str,
                        store: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Split-purchase alerts raised while the contract files in ``stream_dir`` arrive."""
    root = stream_into(spark, source, stream_dir, ("contracts", "split_alerts"), store, files_per_batch)
    return contract_stream.stream_table(spark, root, "split_alerts").select(*pair_ops.SPLIT_COLUMNS)


def stream_repeat_contracts(spark: SparkSession, source: str, stream_dir: str,
                            store: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Repeat-contract pairs reported while the contract files in ``stream_dir`` arrive."""
    root = stream_into(spark, source, stream_dir, ("contracts", "repeat_alerts"), store, files_per_batch)
    return contract_stream.stream_table(spark, root, "repeat_alerts").select(*pair_ops.REPEAT_COLUMNS)


def stream_agency_spend(spark: SparkSession, source: str, stream_dir: str,
                        store: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Running per-agency contract count and spend over the contract files in ``stream_dir``."""
    root = stream_into(spark, source, stream_dir, ("contracts", "agency_spend"), store, files_per_batch)
    return contract_stream.agency_spend_totals(spark, root)
