"""Approximate distinct agencies per supplier stay within the stated error of the exact count."""

import pytest
from pyspark.sql import functions as F

from procnet.operators import spend
from procnet.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_within_error_and_bounds(spark, scale):
    source = f"{data_root()}/{scale}"
    ctx = jobs.AuditContext(spark, source)
    exact = ctx.contracts.groupBy("supplier_id").agg(F.count_distinct("agency_id").alias("exact"),
                                                    F.count(F.lit(1)).alias("n"))
    approx = jobs.approx_agency_counts(spark, source)
    both = approx.join(exact, "supplier_id", "full").collect()
    assert all(r["approx_agencies"] is not None and r["exact"] is not None for r in both)
    assert approx.count() == ctx.suppliers.count()
    assert all(1 <= r["approx_agencies"] <= r["n"] and r["exact_floor"] == 1 for r in both)
    close = sum(abs(r["approx_agencies"] - r["exact"]) <= max(2, 0.05 * r["exact"]) for r in both)
    assert close >= 0.99 * len(both)


def test_a_supplier_of_few_agencies_takes_little_memory(spark):
    contracts = spark.range(10).selectExpr("cast(id as string) supplier_id", "'a' agency_id")
    plan = spend.approx_agency_counts(contracts)._jdf.queryExecution().executedPlan().toString()
    # The sketches of this function start small; those of approx_count_distinct have their full size at once.
    assert "hll_sketch_agg" in plan.lower()
    assert "approx_count_distinct" not in plan.lower()
