"""Waste feed cleaning: anomaly quarantine, category medians and CO2 filling.

A waste row is an anomaly when waste_kg is below zero; such rows make up a
load's ``records_failed``. Rows with missing waste (null or NaN) are dropped
without being counted; zero waste is kept. Missing CO2 on kept rows is
filled with the exact median of the reported CO2 of its category (exact
text), computed over all kept rows, including rows that match no sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.operators.medians import approx_median_decimal, exact_median_of_units
from greenledger.operators.parse import waste_typed
from greenledger.session import store


def waste_anomalies(waste: DataFrame) -> DataFrame:
    """Raw waste rows with negative waste_kg, all columns as given.

    NaN compares above every number in Spark, so the plain comparison already
    leaves NaN out, and it is pushed down to the Parquet scan.
    """
    return waste.where(F.col("waste_kg") < 0)


def not_negative(waste: DataFrame) -> DataFrame:
    """Raw waste rows whose waste_kg is 0 or more (a filter the scan can apply).

    NaN passes this comparison; :func:`kept_waste` drops it after typing.
    """
    return waste.where(F.col("waste_kg") >= 0)


def kept_waste(typed_waste: DataFrame) -> DataFrame:
    """Typed waste rows with waste_kg of 0 or more (null goes, zero stays)."""
    return typed_waste.where(F.col("waste_kg") >= 0)


def category_medians(kept: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per non-null category of the kept rows: median_co2_kg and n_values.

    n_values counts non-null co2_kg values (repeats included); the median is
    null when it is 0.
    """
    if approximate:
        known = kept.where(F.col("category").isNotNull())
        result = approx_median_decimal(known, ["category"], "co2_kg", 4, accuracy).select(
            "category", F.col("median").alias("median_co2_kg"), F.col("n").alias("n_values"))
        return store(result, "category-medians")
    # The one pass over the waste rows. What follows reads this narrow table, where a row counts once: nearly
    # every reported value is another one, so counting equal ones first would only shuffle them all.
    values = kept.where(F.col("category").isNotNull()).select("category", _units("co2_kg"), F.lit(1).alias("rows"))
    return _medians(store(values, "co2-values"))


def _units(co2_kg: str) -> Column:
    return (F.col(co2_kg) * F.lit(10_000)).cast("long").alias("units")


def co2_counts(kept: DataFrame) -> DataFrame:
    """How many kept rows report each co2_kg (or none) in each known category: category, co2_kg and rows.

    Counts of several sets of rows may be added up.
    """
    return kept.where(F.col("category").isNotNull()).groupBy("category", "co2_kg").agg(F.count(F.lit(1)).alias("rows"))


def medians_of_counts(counts: DataFrame) -> DataFrame:
    """The medians of :func:`category_medians` from a stored table like that of :func:`co2_counts`; values may repeat."""
    return _medians(counts.select("category", _units("co2_kg"), "rows"))


def _medians(counts: DataFrame) -> DataFrame:
    groups = counts.groupBy("category").agg(
        F.sum(F.when(F.col("units").isNotNull(), F.col("rows")).otherwise(0)).alias("n_values"))
    medians = exact_median_of_units(counts, ["category"], "units", 4, times="rows")
    result = groups.join(medians.select("category", F.col("median").alias("median_co2_kg")), "category", "left")
    # Stored once: every plan filling CO2 reads a table whose size Spark knows, and
    # broadcasts it while it is small, so that no category gathers its waste rows.
    return store(result.select("category", "median_co2_kg", "n_values"), "category-medians")


def impute_co2(kept: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill null co2_kg with the category median; present values never change.

    Adds ``co2_imputed``.
    """
    joined = kept.join(medians.select("category", "median_co2_kg"), "category", "left")
    filled = F.coalesce(F.col("co2_kg"), F.col("median_co2_kg"))
    imputed = F.col("co2_kg").isNull() & F.col("median_co2_kg").isNotNull()
    return joined.select(
        *[c for c in kept.columns if c != "co2_kg"],
        filled.alias("co2_kg"), imputed.alias("co2_imputed"))


def clean_waste(waste: DataFrame, strict: bool = True) -> DataFrame:
    """Kept waste rows with CO2 filled, typed: the waste side of reconciliation."""
    # The rows of kept_waste, chosen by the raw value, as a filter on typed values would parse them twice.
    kept = waste_typed(not_negative(waste).where(~F.isnan("waste_kg")), strict)
    return impute_co2(kept, category_medians(kept))


def negative_count(waste: DataFrame) -> DataFrame:
    """One row: ``failed``, the number of waste rows below zero, and ``last_unused``.

    The latter is the last day of a row without usable waste. No later step
    reads those rows, so their dates are parsed here: a bad one fails the job.
    """
    unused = waste.where(F.col("waste_kg").isNull() | F.isnan("waste_kg") | (F.col("waste_kg") < 0))
    dated = waste_typed(unused.withColumn("waste_kg", F.when(F.col("waste_kg") < 0, -1.0)))
    return dated.agg(F.count("waste_kg").alias("failed"), F.max("waste_date").alias("last_unused"))
