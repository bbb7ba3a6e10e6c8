"""Similar purchases: pairs over a period's end, and descriptions that stay out of shuffles."""

from procnet.functions.text import text_id
from procnet.operators import objects
from procnet.plans import jobs
from tests.conftest import data_root


def test_pairs_meet_over_the_end_of_a_period_whatever_their_order(spark):
    # Contracts and descriptions made up for the test; days 1 and 40 lie too far apart.
    texts = {"a": "Compra de papel sulfite", "b": "papel SULFITE compra", "c": "Obra na ponte"}
    contracts = [("z", "g", "s1", "2023-01-01", "a"), ("y", "g", "s2", "2023-01-20", "b"), ("x", "g", "s1", "2023-02-10", "a"),
                 ("w", "g", "s3", "2023-02-10", "a"), ("v", "g", "s3", "2023-02-10", "c"), ("u", "h", "s3", "2023-02-10", "a")]
    described = spark.createDataFrame(list(texts.items()), "name string, description string").withColumn("text_id", text_id("description"))
    rows = spark.createDataFrame(contracts, "contract_id string, agency_id string, supplier_id string, day string, name string")
    rows = rows.join(described, "name").selectExpr("contract_id", "agency_id", "supplier_id", "cast(10 as decimal(18,2)) total_value",
                                                   "cast(day as date) signed_on", "text_id")
    every = {("w", "x", "s3", "s1", 0), ("y", "z", "s2", "s1", 19), ("x", "y", "s1", "s2", 21), ("w", "y", "s3", "s2", 21)}
    for days in (1, 19, 30):
        found = objects.similar_object_purchases(rows, described.drop("name"), max_days=days).collect()
        pairs = sorted((r.contract_id_1, r.contract_id_2, r.supplier_1, r.supplier_2, r.days_apart) for r in found)
        assert pairs == sorted(p for p in every if p[-1] <= days)


def test_contracts_carry_short_ids_in_place_of_descriptions(spark):
    contracts = jobs.contracts_with_text_ids(jobs.AuditContext(spark, f"{data_root()}/odd").star)
    assert {len(r.text_id) for r in contracts.where("text_id is not null").select("text_id").collect()} == {16}
