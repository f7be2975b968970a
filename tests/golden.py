"""A small, hand-checked set of feeds (all names and numbers made up for the tests).

Eight sales rows over three days and three warehouses, one of them missing
from the lookup; waste with a negative row, a missing waste value, a missing
CO2 value whose category median is a tie, and a category with no CO2 value at
all; energy with a reading on a day without sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from greenledger.schemas import ENERGY_FEED, SALES_FEED, WAREHOUSE_META, WASTE_FEED
from greenledger.sources.tables import Feeds

LANDED = dt.datetime(2025, 11, 20, 6, 0, 0)

SALES = [
    ("2025-10-01", 1, "Quarry Dock", 1, "Shirt", 10, 100.00),
    ("2025-10-01", 1, "Quarry Dock", 4, "Charger", 2, 300.50),
    ("2025-10-01", 3, "Lakeside Yard", 1, "Shirt", 5, 55.25),
    ("2025-10-02", 1, "Quarry Dock", 1, "Shirt", 7, 70.00),
    ("2025-10-02", 1, "Quarry Dock", 4, "Charger", 1, 150.00),
    ("2025-10-02", 9, "Mill Barn", 1, "Shirt", 3, 33.00),
    ("2025-11-13", 3, "Lakeside Yard", 1, "Shirt", 4, 44.00),
    ("2025-11-13", 3, "Lakeside Yard", 2, "Bottle", 20, 40.00),
]

ENERGY = [
    ("01/10/2025", "Quarry Dock", "Umea", 500.01, 20.0, None),
    ("01/10/2025", "Lakeside Yard", "Malmo", 250.00, 10.0, "Meter replaced."),
    ("2/10/2025", "Quarry Dock", "Umea", 100.00, 0.0, None),
    ("13/11/2025", "Lakeside Yard", "Malmo", 333.33, 5.5, None),
    ("14/11/2025", "Lakeside Yard", "Malmo", 999.00, 5.5, None),
]

WASTE = [
    ("20251001", "Quarry Dock", "Shirt", "Apparel", 1.00, 2.0001),
    ("20251001", "Quarry Dock", "Charger", "Electronics", -2.00, 17.0),
    ("20251001", "Lakeside Yard", "Shirt", "Apparel", 0.00, None),
    ("20251002", "Quarry Dock", "Shirt", "Apparel", 2.00, 5.0),
    ("20251002", "Quarry Dock", "Charger", "Electronics", 3.00, 25.5),
    ("20251002", "Mill Barn", "Shirt", "Apparel", -4.00, 900.0),
    ("20251113", "Lakeside Yard", "Shirt", "Apparel", None, 800.0),
    ("20251113", "Lakeside Yard", "Bottle", "Beverage", 1.50, None),
]

META = [
    ("Lakeside Yard", "Malmo", "Coast", "SE"),
    ("Orchard Gate", "Visby", "Coast", "SE"),
    ("Quarry Dock", "Umea", "Upland", "SE"),
]

# The flat export, in order.
EXPORT = [
    (dt.date(2025, 10, 1), 2025, 10, 4, "Lakeside Yard", "Malmo", "Coast", "Shirt", "Apparel", 5,
     D("55.25"), D("3.5001"), D("50.0000"), D("0.0000")),
    (dt.date(2025, 10, 1), 2025, 10, 4, "Quarry Dock", "Umea", "Upland", "Charger", "Electronics", 2,
     D("300.50"), D("0.0000"), D("100.0020"), D("0.0000")),
    (dt.date(2025, 10, 1), 2025, 10, 4, "Quarry Dock", "Umea", "Upland", "Shirt", "Apparel", 10,
     D("100.00"), D("2.0001"), D("100.0020"), D("1.0000")),
    (dt.date(2025, 10, 2), 2025, 10, 4, "Mill Barn", "Unknown", "Unknown", "Shirt", "Apparel", 3,
     D("33.00"), D("0.0000"), D("0.0000"), D("0.0000")),
    (dt.date(2025, 10, 2), 2025, 10, 4, "Quarry Dock", "Umea", "Upland", "Charger", "Electronics", 1,
     D("150.00"), D("25.5000"), D("20.0000"), D("3.0000")),
    (dt.date(2025, 10, 2), 2025, 10, 4, "Quarry Dock", "Umea", "Upland", "Shirt", "Apparel", 7,
     D("70.00"), D("5.0000"), D("20.0000"), D("2.0000")),
    (dt.date(2025, 11, 13), 2025, 11, 4, "Lakeside Yard", "Malmo", "Coast", "Bottle", "Beverage", 20,
     D("40.00"), D("0.0000"), D("66.6660"), D("1.5000")),
    (dt.date(2025, 11, 13), 2025, 11, 4, "Lakeside Yard", "Malmo", "Coast", "Shirt", "Apparel", 4,
     D("44.00"), D("0.0000"), D("66.6660"), D("0.0000")),
]


def landed(rows, src: str = "landing/test-1.csv"):
    return [tuple(r) + (src, LANDED) for r in rows]


def feeds(spark, sales=SALES, waste=WASTE, energy=ENERGY, meta=META) -> Feeds:
    return Feeds(sales=spark.createDataFrame(landed(sales), SALES_FEED),
                 waste=spark.createDataFrame(landed(waste), WASTE_FEED),
                 energy=spark.createDataFrame(landed(energy), ENERGY_FEED),
                 meta=spark.createDataFrame(meta, WAREHOUSE_META))
