"""What a batch of the contract stream reads of the contracts stored before it."""

import datetime as dt

from pyspark.sql import functions as F

from procnet.sources.tables import read_star
from procnet.streaming.contract_stream import ContractStreamBatch, StreamStore, key_year, keys_in_years, signed_near
from tests.conftest import data_root


def test_a_batch_reads_only_the_years_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "contracts")
    ids = ["a-2-1/2023", "a-2-2/2023", "b-2-1/2024", "c-2-1/2025", "no year"]
    rows = spark.createDataFrame([(i,) for i in ids], "contract_id string")
    rows.withColumn("key_year", key_year("contract_id")).write.partitionBy("key_year").parquet(path)
    stored = spark.read.schema("contract_id string, key_year string").parquet(path)
    batch = spark.createDataFrame([("z-2-9/2023",), ("b-2-1/2024",), ("odd",)], "contract_id string")
    looked_up = keys_in_years(stored, batch)
    assert {r.contract_id for r in looked_up.collect()} == {"a-2-1/2023", "a-2-2/2023", "b-2-1/2024", "no year"}
    plan = looked_up._jdf.queryExecution().executedPlan().toString()
    assert "key_year" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_signing_filter_covers_every_partner_and_skips_far_months(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2025, 2, 28), None]
    new = spark.createDataFrame([(d,) for d in days], "signed_on date")
    near = signed_near(new, 30)
    old = spark.createDataFrame([(dt.date(2023, 1, 1) + dt.timedelta(days=i),) for i in range(1200)], "signed_on date")
    kept = {r.signed_on for r in old.where(near).collect()}
    assert {r.signed_on for r in old.collect() if any(d and abs((r.signed_on - d).days) <= 30 for d in days)} <= kept
    assert dt.date(2024, 8, 1) not in kept and dt.date(2025, 6, 1) not in kept
    assert signed_near(new.where("signed_on is null"), 30) is None


def test_arriving_rows_are_read_once_a_batch(spark, tmp_path):
    star = read_star(spark, f"{data_root()}/sf0.001")
    seen = tmp_path / "seen"

    @F.udf("string")
    def counted(key):
        with open(seen, "a") as log:
            log.write("x")
        return key

    arrived = star.fact.limit(200).withColumn("id_contrato_pncp", counted("id_contrato_pncp"))
    ContractStreamBatch(star, StreamStore(str(tmp_path / "tables")), ("contracts", "quarantine"))(arrived, 0)
    assert len(seen.read_text()) == 200
