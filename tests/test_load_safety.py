"""What must stop a load, and what must not change it; all rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from greenledger.operators.diagnostics import round_ratio
from greenledger.operators.quality import column_rule_violations
from greenledger.plans.load import LoadOptions, load_star
from greenledger.plans.star import build_star
from greenledger.plans.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/star")
    wh.create()
    return wh


def test_bad_date_on_a_rejected_waste_row_fails_the_load(spark, warehouse):
    waste = [*golden.WASTE, ("20251341", "Quarry Dock", "Shirt", "Apparel", -1.0, 1.0)]
    with pytest.raises(Exception, match="unparseable waste date"):
        load_star(spark, warehouse, golden.feeds(spark, waste=waste))
    assert warehouse.visible("fact_sustainability").count() == 0


def test_facts_without_a_location_are_refused_before_they_are_written(spark, warehouse):
    with pytest.raises(Exception, match=r"orphan_location \(\d+ rows\); location key \d+ and others missing for facts"):
        load_star(spark, warehouse, golden.feeds(spark), LoadOptions(locations="listed_only"), run_id="unlisted")
    assert warehouse.run_rows("fact_sustainability", "unlisted").isEmpty()


def test_huge_revenue_is_reported(spark):
    sales = [*golden.SALES, ("2025-10-01", 1, "Quarry Dock", 7, "Crane", 1, 1e20)]
    star = build_star(spark, golden.feeds(spark, sales=sales), strict=False)
    found = {(r["table_name"], r["column_name"], r["rule"]): r["rows"] for r in column_rule_violations(spark, star).collect()}
    assert found["fact_sustainability", "revenue", "range"] == 1


def test_ratios_are_exact_beyond_double_precision(spark):
    cases = [(2**60 + 1, 2), (-(2**60) - 1, 2), (7, 2), (7, 3), (0, 5)]
    df = spark.createDataFrame(cases, "n long, d long").select(round_ratio(F.col("n"), F.col("d")).alias("q"))
    assert [r["q"] for r in df.collect()] == [2**59 + 1, -(2**59) - 1, 4, 2, 0]
