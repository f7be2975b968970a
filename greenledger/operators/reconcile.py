"""Reconciliation of the three feeds at sale grain.

Every sales row is kept. It is left-joined to the kept, CO2-filled waste rows
of the same day, warehouse name and product name, and to the energy readings
of the same day and warehouse name; names compare as exact text and repeated
rows on either side multiply. Each matched daily reading contributes a fixed
share (a fifth by default) to the row's energy_kwh.

Both joins are plain equi-joins that Spark plans as shuffle joins or, when a
side turns out small at runtime, broadcast joins; skewed join keys (a very
large warehouse) are split by adaptive execution. Energy is joined first, while
the rows are narrow: its join has other keys, so with many readings the sales
rows are shuffled once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.functions import allocate_evenly, parse_iso_date, strict_decimal
from greenledger.operators.parse import WIDE, energy_typed, sales_typed
from greenledger.operators.waste import clean_waste

RECONCILED_COLUMNS = ["sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name",
                      "units_sold", "revenue", "category", "waste_kg", "co2_kg", "energy_kwh"]


def reconcile(sales: DataFrame, waste: DataFrame, energy: DataFrame, energy_divisor: int = 5,
              carry: tuple[str, ...] = (), strict: bool = True,
              cleaned_waste: DataFrame | None = None, typed_energy: DataFrame | None = None,
              only_sale_days: bool = False) -> DataFrame:
    """The merged table of one load, from the raw feeds.

    ``carry`` names extra sales columns to keep (such as ``src_file``).
    ``cleaned_waste`` and ``typed_energy`` may supply already prepared sides
    (for example when many sales batches are reconciled against the same
    feeds). With ``only_sale_days`` both sides are first filtered to the days
    the sales carry (a list of at most one entry per calendar day); on sides
    stored partitioned by day this is partition pruning, so a small batch of
    sales does not read or shuffle the whole waste and energy feeds.
    Measures are exact decimals of scale 4 (revenue of scale 2) in wide types.
    """
    s = sales_typed(sales, strict)
    w = cleaned_waste if cleaned_waste is not None else clean_waste(waste, strict)
    w = w.select("waste_date", "wh_name", "prod_name", "category",
                 F.col("waste_kg").cast(f"decimal({WIDE},4)").alias("waste_kg"), "co2_kg")
    e = typed_energy if typed_energy is not None else energy_typed(energy, strict)
    share = allocate_evenly(F.col("energy_kwh"), energy_divisor, 4).cast(f"decimal({WIDE},4)")
    e = e.select("energy_date", "location", share.alias("energy_kwh"))
    if only_sale_days:
        # The distinct days of the sales: at most one per calendar day. Their texts are made distinct before they are parsed.
        days = [r[0] for r in sales.select("date").distinct().select(parse_iso_date(F.col("date"), strict)).collect()]
        w = w.where(F.col("waste_date").isin(days))
        e = e.where(F.col("energy_date").isin(days))

    merged = s.join(e, (s.sale_date == e.energy_date) & (s.warehouse_name == e.location), "left")
    merged = merged.join(w, (merged.sale_date == w.waste_date) & (merged.warehouse_name == w.wh_name)
                         & (merged.product_name == w.prod_name), "left")
    return merged.select(
        "sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name",
        "units_sold", "revenue", "category", "waste_kg", "co2_kg", "energy_kwh",
        *carry)


def reconcile_feeds_result(reconciled: DataFrame) -> DataFrame:
    """The reconciled rows in their published column types (fails on overflow)."""
    return reconciled.select(
        "sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name", "units_sold",
        strict_decimal(F.col("revenue"), 12, 2, "revenue").alias("revenue"),
        "category",
        strict_decimal(F.col("waste_kg"), 10, 4, "waste_kg").alias("waste_kg"),
        strict_decimal(F.col("co2_kg"), 10, 4, "co2_kg").alias("co2_kg"),
        strict_decimal(F.col("energy_kwh"), 10, 4, "energy_kwh").alias("energy_kwh"))


# Reference SQL (DuckDB dialect) of the typed feeds and the reconciled rows,
# as WITH-clause fragments that the reference SQL of other jobs builds on.
# Medians are taken on whole units of 0.0001 kg and rounded half away from zero.
TYPED_FEEDS_SQL = """
sales_t AS (
  SELECT strptime(date, '%Y-%m-%d')::DATE AS sale_date, warehouse_id, warehouse_name, product_id,
         product_name, units_sold,
         CAST(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS DECIMAL(18,2)) AS revenue,
         src_file, arrived_at
  FROM sales_feed),
waste_t AS (
  SELECT strptime(trans_date, '%Y%m%d')::DATE AS waste_date, wh_name, prod_name, category,
         CAST(CASE WHEN isnan(waste_kg) THEN NULL ELSE waste_kg END AS DECIMAL(18,2)) AS waste_kg,
         CAST(CASE WHEN isnan(co2_kg) THEN NULL ELSE co2_kg END AS DECIMAL(18,4)) AS co2_kg,
         src_file, arrived_at
  FROM waste_feed),
energy_t AS (
  SELECT strptime(report_date, '%d/%m/%Y')::DATE AS energy_date, location, city,
         CAST(CASE WHEN isnan(energy_kwh) THEN NULL ELSE energy_kwh END AS DECIMAL(18,2)) AS energy_kwh,
         CAST(CASE WHEN isnan(solar_pct) THEN NULL ELSE solar_pct END AS DECIMAL(18,1)) AS solar_pct,
         notes, src_file, arrived_at
  FROM energy_feed)"""

RECONCILED_SQL = """
kept AS (SELECT * FROM waste_t WHERE waste_kg >= 0),
medians AS (
  SELECT category, COUNT(co2_kg) AS n_values,
         CAST(CAST(round(median(CAST(co2_kg * 10000 AS BIGINT))) AS BIGINT) AS DECIMAL(18,0)) * 0.0001
           AS median_co2_kg
  FROM kept WHERE category IS NOT NULL GROUP BY category),
cleaned AS (
  SELECT k.waste_date, k.wh_name, k.prod_name, k.category, k.waste_kg,
         COALESCE(k.co2_kg, m.median_co2_kg) AS co2_kg,
         (k.co2_kg IS NULL AND m.median_co2_kg IS NOT NULL) AS co2_imputed
  FROM kept k LEFT JOIN medians m ON k.category = m.category),
reconciled AS (
  SELECT s.sale_date, s.warehouse_id, s.warehouse_name, s.product_id, s.product_name, s.units_sold,
         s.revenue, w.category, CAST(w.waste_kg AS DECIMAL(18,4)) AS waste_kg, w.co2_kg,
         CAST(e.energy_kwh * 0.2 AS DECIMAL(18,4)) AS energy_kwh
  FROM sales_t s
  LEFT JOIN cleaned w ON s.sale_date = w.waste_date AND s.warehouse_name = w.wh_name
                     AND s.product_name = w.prod_name
  LEFT JOIN energy_t e ON s.sale_date = e.energy_date AND s.warehouse_name = e.location)"""

RECONCILE_FEEDS_SQL = "WITH " + TYPED_FEEDS_SQL + "," + RECONCILED_SQL + """
SELECT sale_date, warehouse_id, warehouse_name, product_id, product_name, units_sold,
       CAST(revenue AS DECIMAL(12,2)) AS revenue, category, CAST(waste_kg AS DECIMAL(10,4)) AS waste_kg,
       CAST(co2_kg AS DECIMAL(10,4)) AS co2_kg, CAST(energy_kwh AS DECIMAL(10,4)) AS energy_kwh
FROM reconciled"""
