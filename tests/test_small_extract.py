"""Jobs over a small extract whose results are worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from procnet.operators.entities import KeyViolationError
from procnet.plans import jobs
from procnet.sources import schemas

AGENCY_1, AGENCY_2 = "11111111000101", "22222222000102"
PLAIN, PADDED, OTHER = "33333333000103", " 33333333000103", "44444444000104"


def contract(key, agency, supplier, total, signed, arrived, method=30):
    row = dict.fromkeys(schemas.FACT.names)
    row.update(id_contrato_pncp=key, numero_contrato=f"no. {key}", orgao_entidade_id=agency, cnpj_contratada=supplier,
               id_modalidade=method, valor_global=Decimal(total), data_assinatura=dt.date.fromisoformat(signed),
               atualizado_em=dt.datetime.fromisoformat(f"{arrived}T12:00:00+00:00"))
    return tuple(row.values())


def extract(spark, folder, facts):
    tables = {
        "fato_contratos": (schemas.FACT, facts),
        "dim_orgaos": (schemas.AGENCY_DIM, [(AGENCY_1, "Parks", None, None), (AGENCY_2, "Roads", None, None)]),
        "dim_fornecedores": (schemas.SUPPLIER_DIM, [(PLAIN, "Plain name", None), (PADDED, "Padded name", None), (OTHER, "Other", None)]),
        "dim_modalidades": (schemas.MODALITY_DIM, [(30, "No bid")]),
        "estabelecimento": (schemas.REGISTRY, [("33333333", "0001", "03", "Rua", "Azul", "7", None, "Natal", "RN"),
                                               ("44444444", "0001", "04", "Rua", "Azul", "7", None, "Natal", "RN")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_load_writes_its_reports(spark, tmp_path):
    source = extract(spark, tmp_path / "in", [
        contract("c1", AGENCY_1, PLAIN, 50, "2025-03-01", "2025-03-02"),
        contract("c1", AGENCY_1, PLAIN, 60, "2025-03-01", "2025-04-02"),
        contract("c2", AGENCY_2, OTHER, 70, "2025-03-01", "2025-03-02")])
    out = str(tmp_path / "graph")
    assert jobs.build_graph_registry(spark, source, out).count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/load_summary").collect()] == [(3, 2, 3, 1)]
    assert [tuple(r) for r in jobs.load_summary(spark, source).collect()] == [(3, 2, 3, 1)]
    found = {(r.entity, r.key, r.copies) for r in spark.read.parquet(f"{out}/key_violations").collect()}
    assert ("contract", "c1", 2) in found
    with pytest.raises(KeyViolationError):
        jobs.build_graph_registry(spark, source, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict" / "contracts").exists()


def test_plain_insert_refuses_keys_of_earlier_rows_even_if_refused(spark, tmp_path):
    source = extract(spark, tmp_path / "in", [
        contract("old", AGENCY_1, PLAIN, 50, "2025-03-01", "2025-03-02"),
        contract("old", AGENCY_1, PLAIN, 50, "2025-03-01", "2026-01-05"),
        contract("a", AGENCY_2, PLAIN, 50, "2026-01-01", "2026-01-05"),
        contract("a", AGENCY_1, PLAIN, 50, "2026-01-01", "2026-01-06"),
        contract("b", AGENCY_1, PLAIN, 50, "2026-01-01", "2026-01-07"),
        contract("b", AGENCY_1, PLAIN, 50, "2026-01-01", "2026-01-07"),
        contract("c", AGENCY_1, OTHER, 50, "2026-01-01", "2026-01-08")])
    got = sorted((r.contract_id, r.arrived_at.day, r.reason) for r in jobs.contract_insert_rejects(spark, source).collect())
    assert got == [("a", 5, "agency"), ("a", 6, "duplicate"), ("b", 7, "duplicate"), ("c", 8, "supplier"), ("old", 5, "duplicate")]


def test_month_that_grows_after_its_load_is_read_again(spark, tmp_path):
    early = [contract("c1", AGENCY_1, PLAIN, 50, "2025-03-01", "2025-03-02")]
    late = [contract("c2", AGENCY_2, OTHER, 70, "2025-03-01", "2025-03-30")]
    out = str(tmp_path / "graph")
    first = jobs.incremental_graph_load(spark, extract(spark, tmp_path / "a", early), out)
    assert [r.contract_id for r in first.collect()] == ["c1"]
    second = jobs.incremental_graph_load(spark, extract(spark, tmp_path / "b", early + late), out)
    assert sorted(r.contract_id for r in second.collect()) == ["c1", "c2"]
    assert spark.read.parquet(f"{out}/edges").count() == 6


def test_refused_links_are_kept(spark, tmp_path):
    source = extract(spark, tmp_path / "in", [
        contract("c1", AGENCY_1, PLAIN, 50, "2025-03-01", "2025-03-02"),
        contract("c2", AGENCY_1, OTHER, 70, "2025-03-01", "2025-03-02")])
    rows = spark.createDataFrame([(OTHER, PLAIN, "TOLD"), (PLAIN, PLAIN, "TOLD"), (PLAIN, "nobody", "TOLD")], "a string, b string, link_type string")
    out = str(tmp_path / "links")
    links = {tuple(r) for r in jobs.insert_supplier_links(spark, source, rows, out).select("src", "dst", "link_type").collect()}
    assert (PLAIN, OTHER, "TOLD") in links and len(links) == 2
    refused = {(r.b, r.reason) for r in spark.read.parquet(f"{out}/rejected_links").collect()}
    assert refused == {(PLAIN, "same_endpoint"), ("nobody", "unknown_supplier")}


def test_stream_alerts_name_a_supplier_as_the_graph_does(spark, tmp_path):
    source = extract(spark, tmp_path / "in", [
        contract("c1", AGENCY_1, PLAIN, 50, "2025-03-01", "2025-03-02"),
        contract("c2", AGENCY_1, PADDED, 70, "2025-03-04", "2025-03-05")])
    alerts = jobs.stream_split_alerts(spark, source, f"{source}/fato_contratos.parquet").collect()
    # The contract with the highest total comes first in load order and gives the name.
    assert [(r.supplier_name, r.contract_id_1, r.contract_id_2) for r in alerts] == [("Padded name", "c1", "c2")]


def test_quality_report_of_an_empty_extract(spark, tmp_path):
    report = jobs.contract_quality_report(spark, extract(spark, tmp_path / "in", []))
    assert {r.rows for r in report.collect()} == {0}
