"""From the CO2 that the waste feed reports to the CO2 that the loaded facts hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.operators.parse import energy_typed, sales_typed, waste_typed
from greenledger.operators.waste import clean_waste


def co2_total_bridge(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """step, waste_rows and co2_kg: what each cleaning and matching step removes or adds.

    A kept waste row is loaded once per matching sales row and energy reading. Those are
    counted per key and multiplied, so no joined rows are built.
    """
    rows = waste_typed(waste)
    co2 = F.coalesce("co2_kg", F.lit(0))
    one = F.lit(1)
    as_reported = rows.agg(*_totals("reported", F.lit(True), one, co2),
                           *_totals("negative_waste", F.col("waste_kg") < 0, -one, -co2),
                           *_totals("missing_waste", F.col("waste_kg").isNull(), -one, -co2))

    readings = energy_typed(energy).groupBy(F.col("energy_date").alias("day"), F.col("location").alias("site")).agg(F.count(one).alias("readings"))
    sold = (sales_typed(sales).groupBy(F.col("sale_date").alias("day"), F.col("warehouse_name").alias("site"), F.col("product_name").alias("product"))
            .agg(F.count(one).alias("sold")).join(readings, ["day", "site"], "left")
            .select("day", "site", "product", (F.col("sold") * F.coalesce("readings", one)).alias("times")))
    kept = clean_waste(waste).groupBy(F.col("waste_date").alias("day"), F.col("wh_name").alias("site"), F.col("prod_name").alias("product")).agg(
        F.count(one).alias("n"), F.sum(co2).alias("co2_kg"), F.sum(F.when(F.col("co2_imputed"), co2)).alias("imputed"))
    times, n = F.col("times"), F.col("n")
    as_loaded = kept.join(sold, ["day", "site", "product"], "left").agg(
        *_totals("imputed", F.lit(True), F.lit(0), F.col("imputed")),
        *_totals("no_sale", times.isNull(), -n, -F.col("co2_kg")),
        *_totals("repeated", times > 1, n * (times - 1), F.col("co2_kg") * (times - 1)),
        *_totals("loaded", times.isNotNull(), n * times, F.col("co2_kg") * times))
    return _steps(as_reported).union(_steps(as_loaded))


def _totals(step: str, condition: F.Column, rows: F.Column, co2: F.Column) -> list[F.Column]:
    return [F.coalesce(F.sum(F.when(condition, rows)), F.lit(0)).cast("long").alias(f"{step}.rows"),
            F.coalesce(F.sum(F.when(condition, co2.cast("decimal(28,4)"))), F.lit(0)).cast("decimal(20,4)").alias(f"{step}.co2")]


def _steps(totals: DataFrame) -> DataFrame:
    """One row per step, from one row with two columns per step."""
    steps = [c[:-5] for c in totals.columns if c.endswith(".rows")]
    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(s).alias("step"), F.col(f"`{s}.rows`").alias("waste_rows"), F.col(f"`{s}.co2`").alias("co2_kg"))
        for s in steps))))
