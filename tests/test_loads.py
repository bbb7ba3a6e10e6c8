"""Loads are repeatable: a second run over the same input changes nothing."""

import pytest
from pyspark.sql import functions as F

from procnet.operators.entities import KeyViolationError
from procnet.plans import graph_build, jobs
from procnet.sources import graph_store
from tests.conftest import data_root
from tests.frames import rows_of_spark


def test_incremental_load_rerun_adds_nothing(spark, tmp_path):
    source = f"{data_root()}/odd"
    out = str(tmp_path / "graph")
    first = jobs.incremental_graph_load(spark, source, out)
    before = rows_of_spark(first, first.columns)
    again = jobs.incremental_graph_load(spark, source, out)
    assert rows_of_spark(again, again.columns) == before
    edges = spark.read.parquet(f"{out}/edges")
    assert edges.count() == edges.select("src", "rel", "dst").distinct().count()
    # Every stored contract has its agency and supplier edge.
    contracts = spark.read.parquet(f"{out}/contracts")
    awarded = edges.where(F.col("rel") == "AWARDED").select(F.col("dst").alias("contract_id"))
    assert contracts.join(awarded, "contract_id", "left_anti").count() == 0


def test_graph_write_overwrites_and_reads_back(spark, tmp_path):
    source = f"{data_root()}/odd"
    ctx = jobs.AuditContext(spark, source)
    path = str(tmp_path / "snapshot")
    graph_store.write_graph(ctx.graph, path, "overwrite")
    graph_store.write_graph(ctx.graph, path, "overwrite")
    back = graph_store.read_graph(spark, path)
    for name, table in ctx.graph.tables().items():
        stored = back.tables()[name]
        conformed = graph_store.conform(table, name)
        assert stored.schema.simpleString() == conformed.schema.simpleString()
        assert rows_of_spark(stored, stored.columns) == rows_of_spark(conformed, conformed.columns)


def test_delivering_entities_again_inserts_nothing(spark, tmp_path):
    source = f"{data_root()}/odd"
    path = str(tmp_path / "grown")
    outcomes = jobs.insert_graph_entities(spark, source, output=path)
    assert {r.outcome for r in outcomes.collect()} == {"inserted", "duplicate"}
    grown = graph_store.read_graph(spark, path)
    star = jobs.AuditContext(spark, source).star
    records = jobs.rec.resolve_records(star)
    # All contracts are there, each with its three edges once.
    assert grown.contracts.count() == records.select("contract_id").distinct().count()
    edges = spark.read.parquet(f"{path}/edges")
    assert edges.count() == edges.distinct().count() == 3 * grown.contracts.count()
    again = graph_build.insert_delivery(star, grown, records, str(tmp_path / "again"))
    assert again.where("outcome = 'inserted'").count() == 0
    for name, table in graph_store.read_graph(spark, str(tmp_path / "again")).tables().items():
        assert rows_of_spark(table, table.columns) == rows_of_spark(grown.tables()[name], table.columns), name


def test_strict_delivery_writes_nothing(spark, tmp_path):
    path = tmp_path / "refused"
    with pytest.raises(KeyViolationError):
        jobs.insert_graph_entities(spark, f"{data_root()}/odd", output=str(path), strict=True)
    assert not path.exists()


def test_both_column_layouts_load_alike(spark, tmp_path):
    source = f"{data_root()}/odd"
    for name in ("fato_contratos", "dim_fornecedores", "estabelecimento", "dim_orgaos", "dim_modalidades"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        renamed = table.withColumnsRenamed({"nome_orgao": "orgao_entidade_nome", "nome_modalidade": "modalidade_nome"})
        renamed.write.parquet(str(tmp_path / f"{name}.parquet"))
    path = str(tmp_path / "graph")
    first = jobs.build_graph_by_tax_id(spark, source, path)
    second = jobs.build_graph_by_tax_id(spark, str(tmp_path))
    assert rows_of_spark(first, first.columns) == rows_of_spark(second, first.columns)
    # Contracts that only another spelling of their supplier's id resolves are back.
    exact = jobs.graph_contracts(spark, source)
    recovered = spark.read.parquet(f"{path}/recovery_summary").first().recovered_contracts
    assert recovered == first.count() - exact.count() > 0


def test_months_load_alike_in_one_pass_and_one_by_one(spark, tmp_path):
    source = f"{data_root()}/odd"
    jobs.incremental_graph_load(spark, source, str(tmp_path / "at-once"))
    jobs.incremental_graph_load(spark, source, str(tmp_path / "by-parts"), months_per_pass=15)
    for name in ("agencies", "suppliers", "modalities", "contracts", "edges", "_commits"):
        one, other = (spark.read.parquet(f"{tmp_path}/{run}/{name}") for run in ("at-once", "by-parts"))
        assert one.count() > 0
        assert rows_of_spark(one, one.columns) == rows_of_spark(other, one.columns), name


def test_months_are_staged_without_texts_and_stored_with_them(spark, tmp_path):
    source = f"{data_root()}/odd"
    jobs.incremental_graph_load(spark, source, str(tmp_path))
    staged = spark.read.parquet(f"{tmp_path}/_staging").where("description is not null")
    assert staged.where(F.octet_length("description") != 16).count() == 0 < staged.count()
    fact = spark.read.parquet(f"{source}/fato_contratos.parquet")
    published = fact.select(F.col("id_contrato_pncp").alias("contract_id"), F.col("objeto_contrato").alias("description"))
    contracts = spark.read.parquet(f"{tmp_path}/contracts").select("contract_id", "description")
    assert contracts.exceptAll(contracts.intersect(published)).count() == 0 < contracts.where("description is not null").count()


def test_tender_graph_counts_every_input_row(spark, tmp_path):
    source = f"{data_root()}/odd"
    path = str(tmp_path)
    edges = jobs.build_tender_graph(spark, source, path)
    table = lambda name: spark.read.parquet(f"{path}/{name}")
    ends = edges.groupBy("rel").agg(F.collect_set("src").alias("src"), F.collect_set("dst").alias("dst")).collect()
    ends = {r.rel: (set(r.src), set(r.dst)) for r in ends}
    keys = lambda name, key: {r[0] for r in table(name).select(key).collect()}
    assert ends["PARTICIPATED"][0] == keys("bidders", "bidder_id")
    assert ends["PARTICIPATED"][1] <= keys("tenders", "tender_id")
    assert ends["PARTNER_OF"][0] == keys("partners", "partner_id")
    both = {r.partner_id for r in table("partners").where("is_bidder").collect()}
    assert both == ends["PARTNER_OF"][0] & ends["PARTICIPATED"][0]
    # A row either has an edge or is listed with a reason.
    unused = {r.input: r.n for r in table("unused_rows").groupBy("input").agg(F.sum("copies").alias("n")).collect()}
    roots = {b[:8] for b in ends["PARTICIPATED"][0] if len(b) == 14}
    partners = spark.read.parquet(f"{source}/partners.parquet").collect()
    digits = lambda p: any(c in "0123456789" for c in p.partner_id)
    used = [p for p in partners if p.company_root in roots and p.partner_id and (p.partner_type != "PJ" or digits(p))]
    assert unused.get("partners", 0) == len(partners) - len(used)
