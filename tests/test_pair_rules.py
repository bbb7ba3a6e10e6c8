"""Edge cases of the pair detectors, tax ids and addresses on rows built by the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procnet.functions import address as addr
from procnet.functions.text import digits_only, party_type
from procnet.operators import pairs as pair_ops
from procnet.operators import spend

# Made-up contracts of one agency "A" and supplier "S" unless stated: (id, agency, supplier,
# total, signed).
ROWS = [
    ("c01", "A", "S", "100.00", "2026-01-01"),
    ("c02", "A", "S", "200.00", "2026-01-31"),   # 30 days after c01: inclusive bound
    ("c03", "A", "S", "300.00", "2026-02-01"),   # 31 days after c01: too far; 1 after c02
    ("c04", "A", "S", "-50.00", "2026-02-01"),   # same day as c03; negative value passes
    ("c05", "A", "S", "0.00", None),             # no signing date: never pairs
    ("c06", "A", "S", "10000.00", "2026-02-02"), # at the limit: not below it
    ("c07", "A", "T", "100.00", "2026-01-01"),   # other supplier
    ("c08", "B", "S", "100.00", "2026-01-01"),   # other agency
]


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [(cid, agency, supplier, 2, cid.upper(), Decimal(total),
             dt.date.fromisoformat(signed) if signed else None)
            for cid, agency, supplier, total, signed in ROWS]
    return spark.createDataFrame(rows, "contract_id string, agency_id string, supplier_id string, "
                                       "modality_id int, contract_number string, "
                                       "total_value decimal(18,2), signed_on date")


def pairs_of(df):
    return sorted((r["contract_id_1"], r["contract_id_2"], r["days_apart"]) for r in df.collect())


def test_repeat_pairs_bound_same_day_and_all_pairs(contracts):
    assert pairs_of(pair_ops.repeat_pairs(contracts)) == [
        ("c01", "c02", 30), ("c02", "c03", 1), ("c02", "c04", 1), ("c02", "c06", 2),
        ("c03", "c04", 0), ("c03", "c06", 1), ("c04", "c06", 1)]


def test_split_pairs_filter_values_first_and_ignore_the_sum(contracts):
    assert pairs_of(pair_ops.split_pairs(contracts)) == [
        ("c01", "c02", 30), ("c02", "c03", 1), ("c02", "c04", 1), ("c03", "c04", 0)]
    # Below 250: c01, c02 and c04; of their close pairs only c01 + c02 (300) exceeds 250.
    over = pair_ops.split_pairs(contracts, threshold=250, require_sum=True)
    assert pairs_of(over) == [("c01", "c02", 30)]


def test_bucketed_pairs_equal_all_pairs_filtered(contracts):
    """The date-bucket join finds exactly the pairs of a plain group self-join."""
    a = contracts.alias("a")
    b = contracts.alias("b")
    plain = (a.join(b, (F.col("a.agency_id") == F.col("b.agency_id"))
                    & (F.col("a.supplier_id") == F.col("b.supplier_id"))
                    & (F.col("a.contract_id") < F.col("b.contract_id")))
             .where(F.abs(F.datediff("b.signed_on", "a.signed_on")) <= 30)
             .select(F.col("a.contract_id").alias("x"), F.col("b.contract_id").alias("y")))
    assert sorted(tuple(r) for r in plain.collect()) == \
        [(x, y) for x, y, _ in pairs_of(pair_ops.repeat_pairs(contracts))]


def test_pairs_across_buckets_with_a_small_grid(contracts):
    """Spreading every key over a grid (one row per cell) changes no pair."""
    spread = pair_ops.close_pairs(contracts, ["agency_id", "supplier_id"], cell_rows=1)
    assert pairs_of(spread) == pairs_of(pair_ops.repeat_pairs(contracts))


def test_sum_over_no_values_is_zero(spark):
    rows = spark.createDataFrame([("x", "A", "S")], "contract_id string, agency_id string, supplier_id string")
    contracts = rows.withColumn("total_value", F.lit(None).cast("decimal(18,2)"))
    suppliers = spark.createDataFrame([("S", "Name")], "supplier_id string, supplier_name string")
    row = spend.agency_supplier_totals(contracts, suppliers, "A").collect()[0]
    assert row["contract_count"] == 1 and row["total_value"] == Decimal("0.00")


@pytest.mark.parametrize("raw,digits,kind", [
    ("12.345.678/0001-90", "12345678000190", "PJ"),
    ("  12345678000190 ", "12345678000190", "PJ"),
    ("123.456.789-01", "12345678901", "PF"),
    ("", "", "PF"),
])
def test_tax_id_digits_and_party_type(spark, raw, digits, kind):
    row = (spark.createDataFrame([(raw,)], "raw string")
           .select(digits_only("raw").alias("d")).select("d", party_type("d").alias("k")).collect()[0])
    assert (row["d"], row["k"]) == (digits, kind)


def test_response_address_rules(spark):
    # Made-up lookup bodies: a full one, one with JSON nulls, an empty object, HTML and
    # two objects in a row.
    bodies = [
        '{"descricao_tipo_de_logradouro": "RUA", "logradouro": "A", "numero": "1", '
        '"bairro": "B", "municipio": "C", "uf": "D"}',
        '{"descricao_tipo_de_logradouro": null, "logradouro": "Rua Longa", "numero": null, '
        '"bairro": null, "municipio": "Cidade", "uf": "UF"}',
        "{}",
        "<html>erro</html>",
        '{"logradouro": "Rua Longa", "municipio": "Cidade"} {"logradouro": "Outra Rua"}',
        '{"logradouro": "Rua Longa", "municipio": "Cidade"}, {"logradouro": "Outra Rua"}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r["a"] for r in df.select(addr.response_address(addr.response_fields(F.col("body"))).alias("a")).collect()]
    assert got == ["RUA A, 1 - B, C/D", "Rua Longa,  - , Cidade/UF", None, None, None, None]


def test_registry_address_city_only_and_empty(spark):
    df = spark.createDataFrame([(None, None, None, None, "Cidade", "UF"), (None, " ", "10", "B", "", None)],
                               "tipo_logradouro string, logradouro string, numero string, "
                               "bairro string, municipio string, uf string")
    got = [r["a"] for r in df.select(addr.registry_address(
        F.col("tipo_logradouro"), F.col("logradouro"), F.col("numero"), F.col("bairro"),
        F.col("municipio"), F.col("uf")).alias("a")).collect()]
    assert got == [",  - , Cidade/UF", None]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rank_within_matches_window_rank(spark, parts):
    from pyspark.sql import Window
    # Made-up spends: group "big" spans several partitions and has ties, "one" a single row.
    rows = [("big", f"s{i}", Decimal(v)) for i, v in enumerate([5, 9, 9, 1, 7, 9, 3, 3, 0, -2, 7, 8])]
    rows += [("one", "x", Decimal("4")), ("mid", "a", Decimal("2")), ("mid", "b", Decimal("2"))]
    df = spark.createDataFrame(rows, "g string, k string, v decimal(18,2)")
    ranks = spend.rank_within(df, "g", "v", partitions=parts)
    got = sorted((r["k"], r["rank"]) for r in df.join(ranks, ["g", "v"]).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted((r["k"], r["r"]) for r in df.withColumn("r", F.rank().over(w)).collect())
    assert got == want


def test_scale_conf_bounds():
    from procnet.session import scale_conf
    assert scale_conf(10**6)["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(100 * 2**40)["spark.sql.shuffle.partitions"] == "65536"
    assert scale_conf(1000 * 256 * 2**20)["spark.sql.shuffle.partitions"] == "1000"


def test_pair_totals_count_the_pairs(contracts):
    both = ["agency_id", "supplier_id"]
    repeat, split = (df.groupBy(*both).agg(F.count("*").alias("n"), F.sum("combined_value").alias("v"))
                     for df in (pair_ops.repeat_pairs(contracts), pair_ops.split_pairs(contracts)))
    want = {(r.agency_id, r.supplier_id): [r.n, 0, 0] for r in repeat.collect()}
    for r in split.collect():
        want[r.agency_id, r.supplier_id][1:] = r.n, r.v
    got = {(r.agency_id, r.supplier_id): [r.repeat_pairs, r.split_pairs, r.split_value]
           for r in pair_ops.pair_totals(contracts).where("repeat_pairs > 0").collect()}
    assert got == want and want["A", "S"][:2] == [7, 4]
