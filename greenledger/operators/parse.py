"""Typed views of the raw feeds.

Internally measures are kept as wide exact decimals, so that rule checks can
see values that would overflow the stored column types; the ``*_parsed``
functions give the published column types and fail on overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.functions import (
    COMPACT_FORMAT,
    DAY_FIRST_FORMAT,
    ISO_FORMAT,
    double_to_decimal,
    nan_to_null,
    strict_decimal,
    to_date,
)

# Precision used for measures inside the pipeline, before they are cast to
# the stored column types.
WIDE = 18


def _parsed(df: DataFrame, spec: list, strict: bool) -> DataFrame:
    """Select ``spec`` from ``df``: names to keep, or (name, raw, parse, what) to parse.

    Values are parsed in one projection and checked in the next, so each
    value is parsed once; Spark does not merge the two projections because
    that would repeat a non-trivial expression. A non-null raw value that
    does not parse fails the job when ``strict``.
    """
    first = []
    for item in spec:
        if isinstance(item, str):
            first.append(F.col(item))
        else:
            name, raw, parse_fn, _ = item
            first.extend([raw.alias(f"_raw_{name}"), parse_fn(raw).alias(name)])
    staged = df.select(*first)
    final = []
    for item in spec:
        if isinstance(item, str):
            final.append(F.col(item))
            continue
        name, _, _, what = item
        value = F.col(name)
        if strict:
            raw = F.col(f"_raw_{name}")
            message = F.concat(F.lit(f"{what}: '"), raw.cast("string"), F.lit("'"))
            value = F.when(raw.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
        final.append(value.alias(name))
    return staged.select(*final)


def _date(fmt: str):
    return lambda raw: to_date(raw, fmt)


def _decimal(precision: int, scale: int, strict: bool = True):
    """Parse to a decimal; unless strict, a value too large becomes the largest one, not null."""
    if strict:
        return lambda raw: double_to_decimal(raw, precision, scale)
    largest = F.lit("9" * (precision - scale)).cast(T.DecimalType(precision, scale))
    return lambda raw: F.coalesce(raw.try_cast(T.DecimalType(precision, scale)),
                                  F.when(raw > 0, largest).when(raw < 0, -largest))


def sales_typed(sales: DataFrame, strict: bool = True) -> DataFrame:
    """Sales rows with sale_date parsed and revenue as an exact amount."""
    return _parsed(sales, [
        ("sale_date", F.col("date"), _date(ISO_FORMAT), f"unparseable sales date (expected {ISO_FORMAT})"),
        "warehouse_id", "warehouse_name", "product_id", "product_name", "units_sold",
        ("revenue", nan_to_null(F.col("revenue")), _decimal(WIDE, 2, strict), "revenue does not fit"),
        "src_file", "arrived_at",
    ], strict)


def waste_typed(waste: DataFrame, strict: bool = True) -> DataFrame:
    """Waste rows with waste_date parsed and NaN measures as null."""
    return _parsed(waste, [
        ("waste_date", F.col("trans_date").cast("string"), _date(COMPACT_FORMAT),
         f"unparseable waste date (expected {COMPACT_FORMAT})"),
        "wh_name", "prod_name", "category",
        ("waste_kg", nan_to_null(F.col("waste_kg")), _decimal(WIDE, 2, strict), "waste_kg does not fit"),
        ("co2_kg", nan_to_null(F.col("co2_kg")), _decimal(WIDE, 4, strict), "co2_kg does not fit"),
        "src_file", "arrived_at",
    ], strict)


def energy_typed(energy: DataFrame, strict: bool = True) -> DataFrame:
    """Energy rows with day-first dates and NaN readings as null."""
    return _parsed(energy, [
        ("energy_date", F.col("report_date"), _date(DAY_FIRST_FORMAT),
         f"unparseable energy date (expected {DAY_FIRST_FORMAT})"),
        "location", "city",
        ("energy_kwh", nan_to_null(F.col("energy_kwh")), _decimal(WIDE, 2, strict), "energy_kwh does not fit"),
        ("solar_pct", nan_to_null(F.col("solar_pct")), _decimal(WIDE, 1, strict), "solar_pct does not fit"),
        "notes", "src_file", "arrived_at",
    ], strict)


def sales_feed_parsed(sales: DataFrame) -> DataFrame:
    t = sales_typed(sales)
    return t.select("sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name",
                    "units_sold", strict_decimal(F.col("revenue"), 12, 2, "revenue").alias("revenue"),
                    "src_file", "arrived_at")


def waste_feed_parsed(waste: DataFrame) -> DataFrame:
    t = waste_typed(waste)
    return t.select("waste_date", "wh_name", "prod_name", "category",
                    strict_decimal(F.col("waste_kg"), 10, 2, "waste_kg").alias("waste_kg"),
                    strict_decimal(F.col("co2_kg"), 10, 4, "co2_kg").alias("co2_kg"),
                    "src_file", "arrived_at")


def energy_feed_parsed(energy: DataFrame) -> DataFrame:
    t = energy_typed(energy)
    return t.select("energy_date", "location", "city",
                    strict_decimal(F.col("energy_kwh"), 10, 2, "energy_kwh").alias("energy_kwh"),
                    strict_decimal(F.col("solar_pct"), 4, 1, "solar_pct").alias("solar_pct"),
                    "notes", "src_file", "arrived_at")
