"""Plan checks: the pair and link detectors stay equi-joins in the JVM.

No cartesian product or nested-loop join (pairs come from equi-joins on a shared key), and
no Python evaluation (every expression is a built-in Spark function).
"""

import pytest

from procnet.plans import graph_build, jobs
from tests.conftest import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["same_address_links", "near_address_links", "corporate_group_links",
                                  "shared_partner_links", "linked_suppliers_shared_agency",
                                  "repeat_contracts", "split_purchases", "linked_split_purchases",
                                  "co_bidding_pairs", "bid_rotation", "risk_report"])
def test_no_cartesian_or_python(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plan has {found}"


def test_fact_scan_skips_descriptions(spark):
    df = jobs.split_purchases(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "fato_contratos" in plan
    assert "objeto_contrato" not in plan


def test_sample_load_shuffles_no_records_by_supplier(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = executed_plan(graph_build.sample_records(jobs.AuditContext(spark, f"{data_root()}/sf0.001").star))
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(raw_supplier" not in plan
