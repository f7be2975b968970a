"""Rows for the rollups of a stored star, from the sums that each run keeps beside its facts.

A rollup after a load adds up these sums, a row per day and location or product for each run, and reads no facts. Runs
and days that a later run replaced are left out as they are for facts. The rollups themselves are those of
:mod:`greenledger.operators.analytics` that add up measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.operators.analytics import DEFAULT_CATEGORY
from greenledger.plans.warehouse import SUMS, Warehouse


def sums_by_location(warehouse: Warehouse) -> DataFrame:
    """Measures per day and location, with the attributes of both."""
    return _dated(warehouse, "location_id").join(warehouse.visible("dim_location"), "location_id")


def sums_by_product(warehouse: Warehouse) -> DataFrame:
    """Measures per day and product, with the attributes of both; a missing category gets the export's label."""
    rows = _dated(warehouse, "product_id").join(warehouse.visible("dim_product"), "product_id")
    return rows.withColumn("category", F.coalesce("category", F.lit(DEFAULT_CATEGORY)))


def _dated(warehouse: Warehouse, by: str) -> DataFrame:
    other = {"location_id": "product_id", "product_id": "location_id"}[by]
    sums = warehouse.visible(SUMS).where(F.col(by).isNotNull()).drop(other)
    return sums.join(F.broadcast(warehouse.visible("dim_date")), "date_id")  # one row per calendar day
