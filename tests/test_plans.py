"""Plan checks: no cross products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import re

import pytest

from greenledger import jobs
from greenledger.operators.reconcile import reconcile
from greenledger.plans.warehouse import _sums
from greenledger.schemas import STAR_SCHEMAS
from greenledger.sources.tables import read_feeds

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "reconcile_feeds", "cleaned_waste", "co2_trend_by_region", "missing_feed_cells",
    "sales_missing_waste", "feed_duplicate_keys", "unknown_warehouses", "implied_unit_price",
    "energy_allocation_by_sold_count", "fact_grain_duplicates",
])
def test_no_cross_product_or_row_udf(spark, test_data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{test_data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan uses {op}"


def test_scans_read_only_needed_columns(spark, test_data_dir):
    plan = physical_plan(jobs.sales_missing_energy(spark, f"{test_data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "date:string,warehouse_name:string" in schemas
    assert all("revenue" not in s and "notes" not in s for s in schemas)


def test_filters_reach_the_scan(spark, test_data_dir):
    from greenledger.operators.waste import waste_anomalies
    from greenledger.sources.tables import read_table
    plan = physical_plan(waste_anomalies(read_table(spark, f"{test_data_dir}/sf0.001", "waste_feed")))
    assert "PushedFilters: [IsNotNull(waste_kg), LessThan(waste_kg,0.0)]" in plan


def test_star_rows_keep_facts_in_place(spark, test_data_dir):
    plan = physical_plan(jobs.waste_rate_by_category(spark, f"{test_data_dir}/sf0.001"))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_region_rollup_shuffles_facts_only_to_reconcile(spark, test_data_dir):
    plan = physical_plan(jobs.co2_trend_by_region(spark, f"{test_data_dir}/sf0.001"))
    joins = re.findall(r"SortMergeJoin \[(\w+)#", plan)
    assert set(joins) <= {"sale_date"}  # the waste and energy feeds, never a dimension
    assert "subcategory" not in plan and "Scan ExistingRDD" not in plan


def test_energy_is_joined_while_rows_are_narrow(spark, test_data_dir):
    f = read_feeds(spark, f"{test_data_dir}/sf0.001")
    joins = re.findall(r"(?:Join|JoinExec) .*(energy_date|waste_date)#", physical_plan(reconcile(f.sales, f.waste, f.energy)))
    assert joins == ["waste_date", "energy_date"]  # the last join comes first in a plan


def shuffled_columns(df) -> str:
    """The columns, with their types, that the aggregate of ``df`` shuffles."""
    plan = df._jdf.queryExecution().sparkPlan()
    while "Aggregate" not in plan.nodeName():
        plan = plan.children().head()
    return plan.children().head().schema().json()


def test_sums_of_facts_shuffle_whole_numbers(spark):
    facts = spark.createDataFrame([], STAR_SCHEMAS["fact_sustainability"])
    assert "decimal" not in shuffled_columns(_sums(facts))
