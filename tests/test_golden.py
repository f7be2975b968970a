"""The hand-checked example: reconciliation, star, export, rollups and variations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import golden
from greenledger.operators.parse import waste_typed
from greenledger.operators.reconcile import reconcile
from greenledger.operators.waste import category_medians, kept_waste, negative_count
from greenledger.plans.star import build_star, export_rows


def test_category_medians_round_half_away_from_zero(spark):
    f = golden.feeds(spark)
    medians = {r["category"]: (r["median_co2_kg"], r["n_values"])
               for r in category_medians(kept_waste(waste_typed(f.waste))).collect()}
    # Apparel: the mean of 2.0001 and 5.0000 is 3.50005, a tie that rounds up.
    assert medians["Apparel"] == (D("3.5001"), 2)
    assert medians["Electronics"] == (D("25.5000"), 1)
    assert medians["Beverage"] == (None, 0)


def test_negative_rows_counted_missing_not(spark):
    f = golden.feeds(spark)
    assert negative_count(f.waste).first()[0] == 2


def test_dimensions(spark):
    star = build_star(spark, golden.feeds(spark))
    dates = sorted(tuple(r) for r in star["dim_date"].collect())
    assert dates == [
        (1, dt.date(2025, 10, 1), 2025, 10, 4, "Wednesday"),
        (2, dt.date(2025, 10, 2), 2025, 10, 4, "Thursday"),
        (3, dt.date(2025, 11, 13), 2025, 11, 4, "Thursday"),
    ]
    products = {r["product_id"]: (r["product_name"], r["category"]) for r in star["dim_product"].collect()}
    # The charger's first sale lost its waste row (negative), so its category stays null.
    assert products == {1: ("Shirt", "Apparel"), 2: ("Bottle", "Beverage"), 4: ("Charger", None)}
    locations = {r["location_id"]: (r["warehouse_name"], r["city"], r["country"], r["region"])
                 for r in star["dim_location"].collect()}
    assert locations[9] == ("Mill Barn", "Unknown", "US", "Unknown")
    assert locations[1] == ("Quarry Dock", "Umea", "US", "Upland")


def test_repeated_waste_row_multiplies_sales(spark):
    f = golden.feeds(spark, waste=golden.WASTE + [golden.WASTE[0]])
    rec = reconcile(f.sales, f.waste, f.energy)
    assert rec.count() == 9
    assert rec.agg(F.sum("revenue")).first()[0] == D("892.75")


def test_nan_waste_is_missing(spark):
    waste = [r if r[4] is not None else r[:4] + (float("nan"),) + r[5:] for r in golden.WASTE]
    base = export_rows(build_star(spark, golden.feeds(spark))).collect()
    with_nan = export_rows(build_star(spark, golden.feeds(spark, waste=waste))).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, with_nan))


def test_invalid_day_first_date_fails(spark):
    energy = golden.ENERGY + [("31/02/2025", "Quarry Dock", "Umea", 1.0, 0.0, None)]
    f = golden.feeds(spark, energy=energy)
    with pytest.raises(Exception, match="31/02/2025"):
        reconcile(f.sales, f.waste, f.energy).collect()


def test_day_first_never_read_month_first(spark):
    energy = [("04/01/2025", "Quarry Dock", "Umea", 1.0, 0.0, None),
              ("4/1/2025", "Quarry Dock", "Umea", 2.0, 0.0, None)]
    from greenledger.operators.parse import energy_typed
    f = golden.feeds(spark, energy=energy)
    days = {r[0] for r in energy_typed(f.energy).select("energy_date").collect()}
    assert days == {dt.date(2025, 1, 4)}
