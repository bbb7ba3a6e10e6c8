"""Detectors and graph changes on random contracts, against plain Python loops.

All agencies, suppliers and contracts are drawn by the test.
"""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from procnet.functions.address import response_address, response_fields
from procnet.operators import entities, links, pairs, skew, spend
from procnet.sources import schemas

LIMIT = Decimal(10_000)


def draw(count, first=0):
    rng = random.Random(first + 11)
    rows = []
    for i in range(first, first + count):
        day = dt.date(2024, 2, 1) + dt.timedelta(rng.randrange(150)) if rng.random() < 0.95 else None
        value = rng.choice([Decimal(9_999), LIMIT, Decimal(rng.randrange(1, 30_000))])
        rows.append((f"c{i:04}", f"agency {rng.randrange(4)}", f"supplier {rng.randrange(5)}", rng.randrange(3), f"n{i}", None,
                     "text", None, value, value, None, day, None, None, day))
    return rows


@pytest.fixture(scope="module")
def graph(spark):
    return entities.ProcurementGraph(
        spark.createDataFrame([(f"agency {i}", f"Office {i}", None, None) for i in range(4)], schemas.AGENCIES),
        spark.createDataFrame([(f"supplier {i}", f"Company {i}", "PJ", f"Street {i // 2}") for i in range(5)], schemas.SUPPLIERS),
        spark.createDataFrame([(i, f"method {i}") for i in range(3)], schemas.MODALITIES),
        spark.createDataFrame(draw(200), schemas.CONTRACTS),
        spark.createDataFrame([("supplier 0", "supplier 1", "SAME_ADDRESS")], schemas.SUPPLIER_LINKS))


def close(rows, small):
    return {(a[0], b[0]) for a, b in combinations(sorted(rows), 2)
            if a[1:3] == b[1:3] and a[11] and b[11] and abs((a[11] - b[11]).days) <= 30
            and (not small or max(a[9], b[9]) < LIMIT)}


def ids(rows):
    return {tuple(sorted((r["contract_id_1"], r["contract_id_2"]))) for r in rows}


def test_close_and_small_pairs(graph):
    named = graph.contracts, graph.agencies, graph.suppliers
    assert ids(pairs.repeat_contracts(*named).collect()) == close(draw(200), False)
    assert ids(pairs.split_purchases(*named).collect()) == close(draw(200), True)


def test_inserted_contracts_add_exactly_their_pairs(spark, graph):
    new = spark.createDataFrame(draw(20, 500), schemas.CONTRACTS)
    grown = entities.insert_contracts(graph, new)
    found = pairs.split_purchases(grown.contracts, graph.agencies, graph.suppliers).collect()
    assert ids(found) == close(draw(200) + draw(20, 500), True)
    with pytest.raises(entities.KeyViolationError):
        entities.insert_contracts(grown, new).contracts.count()


def test_deleted_suppliers_leave_their_contracts(spark, graph):
    changed = entities.detach_delete_suppliers(graph, spark.createDataFrame([("supplier 1",)], "supplier_id string"))
    assert changed.contracts.where("supplier_id is null").count() == sum(r[2] == "supplier 1" for r in draw(200))
    assert (changed.suppliers.count(), changed.supplier_links.count()) == (4, 0)


def test_ranks_of_many_wide_rows(spark, tmp_path):
    rows = spark.range(300_000).select((F.xxhash64("id") % 50_000).alias("v"), "id", F.repeat(F.lit("wide text "), 30).alias("t"))
    spend.ordered_positions(rows, [F.desc("v"), F.asc("id")], partitions=16).write.parquet(str(tmp_path / "ranks"))
    got = spark.read.parquet(str(tmp_path / "ranks")).select("rank", "v", "id").toPandas().sort_values("rank")
    assert (got["rank"].to_numpy() == range(1, 300_001)).all()
    assert got.sort_values(["v", "id"], ascending=[False, True])["rank"].is_monotonic_increasing


def test_doors_of_any_length(spark):
    doors = ["7", "009", "12", "9" * 17, "1" + "0" * 17, "9" * 38, "1" + "0" * 38, "8" * 39, "8" * 38 + "9", "S/N", "0"]
    ids_ = [f"{i:08}000100" for i in range(len(doors))]
    suppliers = spark.createDataFrame([(i, i, "PJ", None) for i in ids_], schemas.SUPPLIERS)
    tax_ids = suppliers.select("supplier_id", F.col("supplier_id").alias("tax_id"))
    registry = spark.createDataFrame([(i[:8], i[8:12], i[12:], "Rua", "Nova", d, "B", "Town", "XX") for i, d in zip(ids_, doors, strict=True)],
                                     "cnpj_basico string, cnpj_ordem string, cnpj_dv string, tipo_logradouro string, logradouro string, "
                                     "numero string, bairro string, municipio string, uf string")
    want = {(a, b, abs(int(doors[a]) - int(doors[b]))) for a, b in combinations(range(len(doors)), 2)
            if doors[a].isdigit() and doors[b].isdigit() and abs(int(doors[a]) - int(doors[b])) <= 2}
    got = {(ids_.index(r.src), ids_.index(r.dst), r.gap) for r in links.near_address_links(suppliers, tax_ids, registry).collect()}
    assert got == want and len(want) == 4


def test_one_sided_hot_keys_are_not_copied(spark):
    left = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias("a"))
    right = spark.range(1).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    hot, count = skew.hot_keys(left, right, ["k"], 100)
    assert [(r["_gl"], r["_gr"]) for r in hot.collect()] == [(10, 1)] and count == 1
    assert skew.spread(left, hot, ["k"], "_cell_l", "_gl", "_cell_r", "_gr", "a").count() == 1000
    assert skew.grid_join(left, right, ["k"], "a", "b", 100).count() == 1000


def test_only_whole_json_objects_give_an_address(spark):
    good = '{"logradouro": "Long Street", "numero": "5"}'
    df = spark.createDataFrame([(good,), (good + " x",), (good.replace('"', "'"),), ("[1]",), (None,)], "body string")
    got = [r[0] is not None for r in df.select(response_address(response_fields(F.col("body")))).collect()]
    assert got == [True, False, False, False, False]
