"""Runnable jobs: one function per report, check or load, taking
(spark, tables_dir).

``tables_dir`` is a folder of the feed and lookup tables (see
:mod:`greenledger.sources.tables`). Jobs that publish or stage data write
under a new folder in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return a DataFrame describing the outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import analytics, diagnostics, quality
from greenledger.operators import dimensions as dims
from greenledger.operators import parse
from greenledger.operators.analytics import EXPORT_COLUMNS
from greenledger.operators.bridge import co2_total_bridge as bridge_co2_total
from greenledger.operators import completion
from greenledger.operators.facts import fact_columns, with_dense_ids
from greenledger.operators.reconcile import (
    RECONCILED_SQL,
    TYPED_FEEDS_SQL,
    reconcile,
    reconcile_feeds_result,
)
from greenledger.operators.versions import on_time_rows
from greenledger.operators.waste import (
    category_medians,
    impute_co2,
    kept_waste,
    negative_count,
    not_negative,
    waste_anomalies as negative_waste_rows,
)
from greenledger.plans import etl
from greenledger.plans.load import load_star
from greenledger.plans.restate import load_then_restate
from greenledger.plans.rollups import sums_by_location
from greenledger.plans.star import STAR_PREFIX_SQL, build_star, export_rows, facts_by_day, rows_by_location, success_log_row
from greenledger.plans.warehouse import Warehouse
from greenledger.schemas import ENERGY_FEED, SALES_FEED, WASTE_FEED
from greenledger.session import checkpoint_root, store, work_dir
from greenledger.sources import csv_files, raw_zone
from greenledger.sources.tables import Feeds, read_feeds, read_table, table_stream_path
from greenledger.streaming.incremental import incremental_sales_load as run_incremental_load
from greenledger.streaming.live import FEEDS, LiveFacts
from greenledger.streaming.monitor import monitor_waste_files, rejected_waste_report

# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating the result of many jobs; the tests compare each job with it.
FEEDS_PREFIX_SQL = "WITH " + TYPED_FEEDS_SQL + "," + RECONCILED_SQL

# Cutoffs of the two-load demonstrations.
RESTATE_CUTOFF = dt.datetime(2025, 7, 1)
SECOND_LOAD_CUTOFF = dt.datetime(2025, 1, 1)


def _feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return read_feeds(spark, tables_dir)


def _reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return reconcile(f.sales, f.waste, f.energy)


class InjectedFailure(RuntimeError):
    """Raised on purpose to show what readers see after a failed run."""


def _fail_at(stage_name: str):
    def hook(stage: str) -> None:
        if stage == stage_name:
            raise InjectedFailure(f"run stopped on purpose after stage '{stage}'")
    return hook


# ---- typed feeds -------------------------------------------------------------

SALES_FEED_PARSED_SQL = FEEDS_PREFIX_SQL + """
SELECT sale_date, warehouse_id, warehouse_name, product_id, product_name, units_sold,
       CAST(revenue AS DECIMAL(12,2)) AS revenue, src_file, arrived_at
FROM sales_t"""


def sales_feed_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.sales_feed_parsed(read_table(spark, tables_dir, "sales_feed"))


ENERGY_FEED_PARSED_SQL = FEEDS_PREFIX_SQL + """
SELECT energy_date, location, city, CAST(energy_kwh AS DECIMAL(10,2)) AS energy_kwh,
       CAST(solar_pct AS DECIMAL(4,1)) AS solar_pct, notes, src_file, arrived_at
FROM energy_t"""


def energy_feed_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.energy_feed_parsed(read_table(spark, tables_dir, "energy_feed"))


WASTE_FEED_PARSED_SQL = FEEDS_PREFIX_SQL + """
SELECT waste_date, wh_name, prod_name, category, CAST(waste_kg AS DECIMAL(10,2)) AS waste_kg,
       CAST(co2_kg AS DECIMAL(10,4)) AS co2_kg, src_file, arrived_at
FROM waste_t"""


def waste_feed_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.waste_feed_parsed(read_table(spark, tables_dir, "waste_feed"))


# ---- cleaning and reconciliation ---------------------------------------------

WASTE_ANOMALIES_SQL = """
SELECT * FROM waste_feed WHERE (CASE WHEN isnan(waste_kg) THEN NULL ELSE waste_kg END) < 0"""


def waste_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative waste rows, written to a quarantine table and read back from it."""
    rows = negative_waste_rows(read_table(spark, tables_dir, "waste_feed"))
    path = f"{work_dir(spark, 'quarantine')}/waste_anomalies"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(WASTE_FEED).parquet(path)


CO2_MEDIAN_BY_CATEGORY_SQL = FEEDS_PREFIX_SQL + """
SELECT category, CAST(median_co2_kg AS DECIMAL(10,4)) AS median_co2_kg, n_values FROM medians"""


def co2_median_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_waste(parse.waste_typed(not_negative(read_table(spark, tables_dir, "waste_feed"))))
    m = category_medians(kept)
    return m.select("category", F.col("median_co2_kg").cast("decimal(10,4)").alias("median_co2_kg"),
                    "n_values")


def co2_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_waste(parse.waste_typed(not_negative(read_table(spark, tables_dir, "waste_feed"))))
    m = category_medians(kept, approximate=True)
    return m.select("category", F.col("median_co2_kg").cast("decimal(10,4)").alias("median_co2_kg"),
                    "n_values")


CLEANED_WASTE_SQL = FEEDS_PREFIX_SQL + """
SELECT waste_date, wh_name, prod_name, category, CAST(waste_kg AS DECIMAL(10,4)) AS waste_kg,
       CAST(co2_kg AS DECIMAL(10,4)) AS co2_kg, co2_imputed
FROM cleaned"""


def cleaned_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_waste(parse.waste_typed(not_negative(read_table(spark, tables_dir, "waste_feed"))))
    filled = impute_co2(kept, category_medians(kept))
    return filled.select("waste_date", "wh_name", "prod_name", "category",
                         F.col("waste_kg").cast("decimal(10,4)").alias("waste_kg"),
                         F.col("co2_kg").cast("decimal(10,4)").alias("co2_kg"), "co2_imputed")


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciled rows; a date that cannot be read fails the job, also on a waste row that is left out."""
    feeds = _feeds(spark, tables_dir)
    negative_count(feeds.waste).collect()
    return reconcile_feeds_result(reconcile(feeds.sales, feeds.waste, feeds.energy))


# ---- dimensions and facts ----------------------------------------------------

BUILD_DIM_LOCATION_SQL = STAR_PREFIX_SQL + """
SELECT * FROM dim_location"""


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = parse.sales_typed(read_table(spark, tables_dir, "sales_feed"))
    return dims.dim_location(sales, read_table(spark, tables_dir, "warehouse_meta"))


DIM_LOCATION_LISTED_ONLY_SQL = FEEDS_PREFIX_SQL + """
SELECT f.warehouse_id AS location_id, f.warehouse_name, m.city, 'US' AS country, m.region
FROM (SELECT warehouse_name, warehouse_id,
             row_number() OVER (PARTITION BY warehouse_name
                                ORDER BY sale_date, product_id, warehouse_id) AS rn
      FROM sales_t) f
JOIN warehouse_meta m ON f.warehouse_name = m.warehouse_name
WHERE f.rn = 1"""


def dim_location_listed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = parse.sales_typed(read_table(spark, tables_dir, "sales_feed"))
    return dims.dim_location_listed_only(sales, read_table(spark, tables_dir, "warehouse_meta"))


BUILD_DIM_PRODUCT_SQL = STAR_PREFIX_SQL + """
SELECT * FROM dim_product"""


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_product(_reconciled(spark, tables_dir))


PRODUCT_DIM_PREFER_CATEGORY_SQL = STAR_PREFIX_SQL + """
SELECT p.product_id, p.product_name, c.category, CAST(NULL AS VARCHAR) AS subcategory
FROM dim_product p
LEFT JOIN (SELECT product_id, category,
                  row_number() OVER (PARTITION BY product_id
                                     ORDER BY sale_date, warehouse_id, product_name, category) AS rn
           FROM reconciled WHERE category IS NOT NULL) c
  ON p.product_id = c.product_id AND c.rn = 1"""


def product_dim_prefer_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_product_prefer_category(_reconciled(spark, tables_dir))


PRODUCT_DIM_UPSERT_SQL = STAR_PREFIX_SQL + """
SELECT product_id, product_name, category, subcategory FROM stored_products
UNION ALL
SELECT product_id, product_name, category, subcategory FROM dim_product
WHERE product_id NOT IN (SELECT product_id FROM stored_products)"""


def product_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "stored_products")
    return dims.merge_products(stored, dims.dim_product(_reconciled(spark, tables_dir)))


BUILD_DIM_DATE_SQL = STAR_PREFIX_SQL + """
SELECT * FROM dim_date"""


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_date(parse.sales_typed(read_table(spark, tables_dir, "sales_feed")))


def build_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    rec = store(_reconciled(spark, tables_dir), "reconciled")
    dates = dims.dim_date(rec.select("sale_date"))
    return with_dense_ids(fact_columns(rec, dates, dt.datetime.now()), "fact_id", 0)


WAREHOUSE_REGION_LOOKUP_SQL = """
SELECT n.warehouse_name, COALESCE(m.city, 'Unknown') AS city, COALESCE(m.region, 'Unknown') AS region,
       m.warehouse_name IS NOT NULL AS listed
FROM (SELECT DISTINCT warehouse_name FROM sales_feed) n
LEFT JOIN warehouse_meta m ON n.warehouse_name = m.warehouse_name"""


def warehouse_region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "sales_feed").select("warehouse_name").distinct()
    return dims.warehouse_lookup(names, read_table(spark, tables_dir, "warehouse_meta"))


WAREHOUSE_FIRST_ID_SQL = FEEDS_PREFIX_SQL + """
SELECT a.warehouse_name, a.warehouse_id AS first_id, b.id_count
FROM (SELECT warehouse_name, warehouse_id,
             row_number() OVER (PARTITION BY warehouse_name
                                ORDER BY sale_date, product_id, warehouse_id) AS rn
      FROM sales_t) a
JOIN (SELECT warehouse_name, COUNT(DISTINCT warehouse_id) AS id_count FROM sales_t GROUP BY 1) b
  ON a.warehouse_name = b.warehouse_name
WHERE a.rn = 1"""


def warehouse_first_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.first_id_per_name(parse.sales_typed(read_table(spark, tables_dir, "sales_feed")))


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.product_category_conflicts(
        _reconciled(spark, tables_dir), read_table(spark, tables_dir, "stored_products"))


# ---- feed diagnostics --------------------------------------------------------

FEED_EXACT_REPEATS_SQL = """
SELECT 'sales' AS feed, (SELECT COUNT(*) FROM sales_feed) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS distinct_rows,
       (SELECT COUNT(*) FROM sales_feed) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_feed))
         AS repeated_rows
UNION ALL
SELECT 'waste', (SELECT COUNT(*) FROM waste_feed), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM waste_feed)),
       (SELECT COUNT(*) FROM waste_feed) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM waste_feed))
UNION ALL
SELECT 'energy', (SELECT COUNT(*) FROM energy_feed),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM energy_feed)),
       (SELECT COUNT(*) FROM energy_feed) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM energy_feed))"""


def feed_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.feed_exact_repeats(f.sales, f.waste, f.energy)


FEED_DUPLICATE_KEYS_SQL = FEEDS_PREFIX_SQL + """
SELECT 'sales' AS feed, sale_date AS key_date, warehouse_name, product_name, COUNT(*) AS rows,
       COUNT(DISTINCT {'a': warehouse_id, 'b': product_id, 'c': units_sold, 'd': revenue}) AS versions
FROM sales_t GROUP BY 2, 3, 4 HAVING COUNT(*) > 1
UNION ALL
SELECT 'waste', waste_date, wh_name, prod_name, COUNT(*),
       COUNT(DISTINCT {'a': category, 'b': waste_kg, 'c': co2_kg})
FROM waste_t GROUP BY 2, 3, 4 HAVING COUNT(*) > 1
UNION ALL
SELECT 'energy', energy_date, location, CAST(NULL AS VARCHAR), COUNT(*),
       COUNT(DISTINCT {'a': city, 'b': energy_kwh, 'c': solar_pct, 'd': notes})
FROM energy_t GROUP BY 2, 3, 4 HAVING COUNT(*) > 1"""


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.feed_duplicate_keys(f.sales, f.waste, f.energy)


SALES_MISSING_WASTE_SQL = FEEDS_PREFIX_SQL + """
SELECT s.sale_date, s.warehouse_id, s.warehouse_name, s.product_id, s.product_name,
       (SELECT COUNT(*) FROM waste_t w WHERE w.waste_date = s.sale_date AND w.wh_name = s.warehouse_name
          AND w.prod_name = s.product_name) AS waste_rows_any
FROM sales_t s
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.waste_date = s.sale_date
                  AND k.wh_name = s.warehouse_name AND k.prod_name = s.product_name)"""


def sales_missing_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.sales_missing_waste(f.sales, f.waste)


SALES_MISSING_ENERGY_SQL = FEEDS_PREFIX_SQL + """
SELECT sale_date, warehouse_name, COUNT(*) AS sales_rows
FROM sales_t s
WHERE NOT EXISTS (SELECT 1 FROM energy_t e WHERE e.energy_date = s.sale_date
                  AND e.location = s.warehouse_name)
GROUP BY 1, 2"""


def sales_missing_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.sales_missing_energy(f.sales, f.energy)


WASTE_WITHOUT_SALE_SQL = FEEDS_PREFIX_SQL + """
SELECT waste_date, wh_name, prod_name, category, CAST(waste_kg AS DECIMAL(10,2)) AS waste_kg,
       CAST(co2_kg AS DECIMAL(10,4)) AS co2_kg
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM sales_t s WHERE s.sale_date = k.waste_date
                  AND s.warehouse_name = k.wh_name AND s.product_name = k.prod_name)"""


def waste_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.waste_without_sale(f.sales, f.waste)


UNKNOWN_WAREHOUSES_SQL = """
WITH names AS (
  SELECT warehouse_name AS name, 'sales' AS feed FROM sales_feed
  UNION ALL SELECT wh_name, 'waste' FROM waste_feed
  UNION ALL SELECT location, 'energy' FROM energy_feed)
SELECT name AS warehouse_name, COUNT(*) FILTER (WHERE feed = 'sales') AS sales_rows,
       COUNT(*) FILTER (WHERE feed = 'waste') AS waste_rows,
       COUNT(*) FILTER (WHERE feed = 'energy') AS energy_rows
FROM names WHERE name NOT IN (SELECT warehouse_name FROM warehouse_meta)
GROUP BY name"""


def unknown_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.unknown_warehouses(f.sales, f.waste, f.energy, f.meta)


MISSING_FEED_CELLS_SQL = FEEDS_PREFIX_SQL + """,
grid AS (
  SELECT CAST(d.day AS DATE) AS day, p.warehouse_name, p.product_name
  FROM (SELECT DISTINCT warehouse_name, product_name FROM sales_t) p,
       (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM sales_t) d)
SELECT g.day, g.warehouse_name, g.product_name,
       EXISTS (SELECT 1 FROM sales_t s WHERE s.sale_date = g.day AND s.warehouse_name = g.warehouse_name
               AND s.product_name = g.product_name) AS has_sale,
       EXISTS (SELECT 1 FROM waste_t w WHERE w.waste_date = g.day AND w.wh_name = g.warehouse_name
               AND w.prod_name = g.product_name) AS has_waste,
       EXISTS (SELECT 1 FROM energy_t e WHERE e.energy_date = g.day AND e.location = g.warehouse_name)
         AS has_energy
FROM grid g
WHERE NOT (has_sale AND has_waste AND has_energy)"""


def missing_feed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.missing_feed_cells(f.sales, f.waste, f.energy)


def near_miss_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.near_miss_names(f.sales, f.waste, f.energy)


CO2_ESTIMATE_SQL = FEEDS_PREFIX_SQL + """
SELECT k.waste_date, k.wh_name, k.prod_name, k.category, CAST(k.waste_kg AS DECIMAL(10,2)) AS waste_kg,
       CAST(k.co2_kg AS DECIMAL(10,4)) AS co2_kg,
       CAST(round(k.waste_kg * CAST(f.kg_co2_per_kg AS DECIMAL(18,6)), 4) AS DECIMAL(12,4))
         AS estimated_co2_kg
FROM kept k LEFT JOIN emission_factors f ON k.category = f.category"""


def co2_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    est = diagnostics.co2_estimate(read_table(spark, tables_dir, "waste_feed"),
                                   read_table(spark, tables_dir, "emission_factors"))
    return est.drop("_factor")


def co2_report_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.co2_report_deviation(read_table(spark, tables_dir, "waste_feed"),
                                            read_table(spark, tables_dir, "emission_factors"))


IMPLIED_UNIT_PRICE_SQL = FEEDS_PREFIX_SQL + """,
priced AS (
  SELECT product_id, units_sold, CAST(revenue * 100 AS BIGINT) AS cents FROM sales_t
  WHERE revenue IS NOT NULL),
agg AS (
  SELECT product_id, SUM(units_sold) AS units,
         MIN((2 * cents + units_sold) // (2 * units_sold)) AS lo,
         MAX((2 * cents + units_sold) // (2 * units_sold)) AS hi, SUM(cents) AS total
  FROM priced GROUP BY product_id)
SELECT product_id, CAST(units AS BIGINT) AS units,
       CAST(CAST(lo AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS min_price,
       CAST(CAST(hi AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS max_price,
       CAST(CAST((2 * total * 100 + units) // (2 * units) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))
         AS avg_price
FROM agg"""


def implied_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.implied_unit_price(read_table(spark, tables_dir, "sales_feed"))


FEED_DATE_ROUNDTRIP_SQL = """
SELECT 'sales' AS feed, raw_date, parsed, strftime(parsed, '%Y-%m-%d') AS rendered,
       raw_date = strftime(parsed, '%Y-%m-%d') AS same
FROM (SELECT DISTINCT date AS raw_date, strptime(date, '%Y-%m-%d')::DATE AS parsed FROM sales_feed)
UNION ALL
SELECT 'waste', raw_date, parsed, strftime(parsed, '%Y%m%d'), raw_date = strftime(parsed, '%Y%m%d')
FROM (SELECT DISTINCT trans_date AS raw_date, strptime(trans_date, '%Y%m%d')::DATE AS parsed FROM waste_feed)
UNION ALL
SELECT 'energy', raw_date, parsed, strftime(parsed, '%d/%m/%Y'), raw_date = strftime(parsed, '%d/%m/%Y')
FROM (SELECT DISTINCT report_date AS raw_date, strptime(report_date, '%d/%m/%Y')::DATE AS parsed
      FROM energy_feed)"""


def feed_date_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.feed_date_roundtrip(f.sales, f.waste, f.energy)


LATE_ARRIVAL_REPORT_SQL = FEEDS_PREFIX_SQL + """
SELECT 'sales' AS feed, CAST(CAST(arrived_at AS DATE) - sale_date AS INTEGER) AS lag_days, COUNT(*) AS rows
FROM sales_t GROUP BY 1, 2
UNION ALL
SELECT 'waste', CAST(CAST(arrived_at AS DATE) - waste_date AS INTEGER), COUNT(*) FROM waste_t GROUP BY 1, 2
UNION ALL
SELECT 'energy', CAST(CAST(arrived_at AS DATE) - energy_date AS INTEGER), COUNT(*) FROM energy_t
GROUP BY 1, 2"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.late_arrival_report(f.sales, f.waste, f.energy)


ENERGY_ALLOCATION_BY_SOLD_COUNT_SQL = FEEDS_PREFIX_SQL + """
SELECT e.energy_date, e.location, CAST(e.energy_kwh AS DECIMAL(10,2)) AS energy_kwh, c.n AS sales_rows,
       CAST(CAST((2 * CAST(e.energy_kwh * 10000 AS BIGINT) + c.n) // (2 * c.n) AS DECIMAL(18,0)) * 0.0001
            AS DECIMAL(10,4)) AS kwh_per_row
FROM energy_t e
JOIN (SELECT sale_date, warehouse_name, COUNT(*) AS n FROM sales_t GROUP BY 1, 2) c
  ON e.energy_date = c.sale_date AND e.location = c.warehouse_name
WHERE e.energy_kwh IS NOT NULL"""


def energy_allocation_by_sold_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return diagnostics.energy_allocation_by_sold_count(f.sales, f.energy)


SALES_LATEST_VERSION_SQL = FEEDS_PREFIX_SQL + """
SELECT sale_date, warehouse_id, warehouse_name, product_id, product_name, units_sold,
       CAST(revenue AS DECIMAL(12,2)) AS revenue, src_file, arrived_at, versions
FROM (SELECT *, COUNT(*) OVER (PARTITION BY sale_date, warehouse_name, product_name) AS versions,
             row_number() OVER (PARTITION BY sale_date, warehouse_name, product_name
                                ORDER BY arrived_at DESC, src_file DESC, units_sold DESC,
                                         revenue DESC NULLS LAST) AS rn
      FROM sales_t)
WHERE rn = 1"""


def sales_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.sales_latest_version(read_table(spark, tables_dir, "sales_feed"))


CATEGORY_SPELLING_VARIANTS_SQL = """
SELECT w.category, f.category AS factor_category, COUNT(*) AS rows
FROM waste_feed w JOIN emission_factors f ON lower(w.category) = lower(f.category)
WHERE w.category NOT IN (SELECT category FROM emission_factors)
GROUP BY 1, 2"""


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.category_spelling_variants(read_table(spark, tables_dir, "waste_feed"),
                                                  read_table(spark, tables_dir, "emission_factors"))


SOLAR_SHARE_BY_REGION_MONTH_SQL = FEEDS_PREFIX_SQL + """
SELECT COALESCE(m.region, 'Unknown') AS region, CAST(year(e.energy_date) AS INTEGER) AS year,
       CAST(month(e.energy_date) AS INTEGER) AS month, COUNT(*) AS readings,
       CAST(SUM(e.energy_kwh) AS DECIMAL(22,2)) AS energy_kwh,
       CAST(SUM(e.energy_kwh * e.solar_pct) * 0.01 AS DECIMAL(24,4)) AS solar_kwh,
       CASE WHEN SUM(e.energy_kwh) = 0 THEN NULL
            ELSE CAST(CAST(SUM(e.energy_kwh * e.solar_pct) * 0.01 AS DECIMAL(24,4)) AS DOUBLE)
                 / CAST(SUM(e.energy_kwh) AS DOUBLE) END AS solar_share
FROM energy_t e LEFT JOIN warehouse_meta m ON e.location = m.warehouse_name
WHERE e.energy_kwh IS NOT NULL AND e.solar_pct IS NOT NULL
GROUP BY 1, 2, 3"""


def solar_share_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    energy = parse.energy_typed(read_table(spark, tables_dir, "energy_feed"))
    return analytics.solar_share_by_region_month(energy, read_table(spark, tables_dir, "warehouse_meta"))


COMPLETED_SALES_REVENUE_SQL = FEEDS_PREFIX_SQL + f""",
prices AS ({IMPLIED_UNIT_PRICE_SQL})
SELECT s.sale_date, s.warehouse_id, s.warehouse_name, s.product_id, s.product_name, s.units_sold,
       CAST(COALESCE(s.revenue, round(s.units_sold * p.avg_price, 2)) AS DECIMAL(12,2)) AS revenue,
       s.revenue IS NULL AND p.avg_price IS NOT NULL AS revenue_estimated
FROM sales_t s LEFT JOIN prices p ON s.product_id = p.product_id"""


def completed_sales_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion.completed_sales_revenue(read_table(spark, tables_dir, "sales_feed"))


COMPLETED_ENERGY_SERIES_SQL = """
WITH readings AS (
  SELECT location, strptime(report_date, '%d/%m/%Y')::DATE AS day, energy_kwh, arrived_at FROM energy_feed
  WHERE energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)
    AND location IN (SELECT warehouse_name FROM sales_feed)),
daily AS (
  SELECT location, day, energy_kwh FROM readings
  QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY arrived_at DESC, energy_kwh DESC) = 1),
grid AS (
  SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY location)
SELECT g.location, g.day,
       CASE WHEN a.day = g.day THEN a.energy_kwh
            ELSE a.energy_kwh + (b.energy_kwh - a.energy_kwh) * (g.day - a.day) / (b.day - a.day) END AS energy_kwh,
       a.day < g.day AS estimated
FROM grid g ASOF JOIN daily a ON g.location = a.location AND g.day >= a.day
ASOF JOIN daily b ON g.location = b.location AND g.day <= b.day"""


def completed_energy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return completion.completed_energy_series(f.sales, f.energy)


CO2_TOTAL_BRIDGE_SQL = FEEDS_PREFIX_SQL + """,
sold AS (SELECT k.*, EXISTS (SELECT 1 FROM sales_t s WHERE s.sale_date = k.waste_date AND s.warehouse_name = k.wh_name
                             AND s.product_name = k.prod_name) AS is_sold FROM cleaned k),
steps AS (
  SELECT 'reported' AS step, COUNT(*) AS waste_rows, SUM(co2_kg) AS co2_kg FROM waste_t
  UNION ALL SELECT 'negative_waste', -COUNT(*), -SUM(co2_kg) FROM waste_t WHERE waste_kg < 0
  UNION ALL SELECT 'missing_waste', -COUNT(*), -SUM(co2_kg) FROM waste_t WHERE waste_kg IS NULL
  UNION ALL SELECT 'imputed', 0, SUM(co2_kg) FROM cleaned WHERE co2_imputed
  UNION ALL SELECT 'no_sale', -COUNT(*), -SUM(co2_kg) FROM sold WHERE NOT is_sold
  UNION ALL SELECT 'repeated', (SELECT COUNT(*) FROM reconciled WHERE waste_kg IS NOT NULL) - COUNT(*),
                   COALESCE((SELECT SUM(co2_kg) FROM reconciled), 0) - COALESCE(SUM(co2_kg), 0) FROM sold WHERE is_sold
  UNION ALL SELECT 'loaded', COUNT(*), SUM(co2_kg) FROM reconciled WHERE waste_kg IS NOT NULL)
SELECT step, CAST(waste_rows AS BIGINT) AS waste_rows, CAST(COALESCE(co2_kg, 0) AS DECIMAL(20,4)) AS co2_kg FROM steps"""


def co2_total_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return bridge_co2_total(f.sales, f.waste, f.energy)


# ---- checks of what a load would publish ---------------------------------------

FACT_GRAIN_DUPLICATES_SQL = STAR_PREFIX_SQL + """
SELECT d.full_date, f.location_id, f.product_id, COUNT(*) AS facts,
       CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
FROM facts f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""


def fact_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, _feeds(spark, tables_dir))
    return diagnostics.fact_grain_duplicates(star["fact_sustainability"], star["dim_date"])


FACT_ORPHAN_KEYS_SQL = STAR_PREFIX_SQL + """,
listed AS (
  SELECT f.warehouse_id AS location_id
  FROM (SELECT warehouse_name, warehouse_id,
               row_number() OVER (PARTITION BY warehouse_name
                                  ORDER BY sale_date, product_id, warehouse_id) AS rn
        FROM sales_t) f
  JOIN warehouse_meta m ON f.warehouse_name = m.warehouse_name
  WHERE f.rn = 1)
SELECT 'location' AS dimension, location_id AS key_value, COUNT(*) AS facts
FROM facts WHERE location_id NOT IN (SELECT location_id FROM listed)
GROUP BY 1, 2"""


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, _feeds(spark, tables_dir), locations="listed_only")
    return quality.fact_orphans(star["fact_sustainability"], star)


def column_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir)
    run_time = dt.datetime.now()
    star = build_star(spark, feeds, run_time, strict=False)
    failed = negative_count(feeds.waste).first()[0]
    star["etl_log"] = success_log_row(spark, star["fact_sustainability"], failed, run_time)
    return quality.column_rule_violations(spark, star)


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir)
    run_time = dt.datetime.now()
    star = build_star(spark, feeds, run_time, fact_ids=True)
    failed = negative_count(feeds.waste).first()[0]
    star["etl_log"] = success_log_row(spark, star["fact_sustainability"], failed, run_time)
    return quality.integrity_checks(spark, star)


# ---- dashboard export and rollups ----------------------------------------------

def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_rows(build_star(spark, _feeds(spark, tables_dir)))


ANALYTICS_EXPORT_SQL = STAR_PREFIX_SQL + """
SELECT * FROM export_rows ORDER BY full_date, warehouse_name, product_name"""


def analytics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load an empty warehouse from the feeds, export it as one sorted CSV file, read it back."""
    root = work_dir(spark, "export")
    etl.etl_from_files(spark, tables_dir, f"{root}/warehouse")
    star = Warehouse(spark, f"{root}/warehouse").visible_star()
    export = analytics.analytics_export(export_rows(star))
    csv_files.write_single_csv(export, f"{root}/csv")
    schema = export.schema
    return csv_files.read_single_csv(spark, f"{root}/csv", schema).select(*EXPORT_COLUMNS)


CO2_TREND_BY_REGION_SQL = STAR_PREFIX_SQL + """
SELECT region, year, month, CAST(SUM(co2_kg) AS DECIMAL(20,4)) AS co2_kg FROM export_rows GROUP BY 1, 2, 3"""


def co2_trend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.co2_trend_by_region(rows_by_location(_feeds(spark, tables_dir)))


CO2_SLOPE_BY_REGION_SQL = f"""
SELECT region, COUNT(*) AS months,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(CAST(co2_kg AS DOUBLE), year * 12 + month) END AS kg_per_month
FROM ({CO2_TREND_BY_REGION_SQL}) GROUP BY region"""


def co2_slope_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.co2_slope_by_region(co2_trend_by_region(spark, tables_dir))


# The same trend over the feed rows that landed before the 2nd of the month after their day.
PUBLISHED_CO2_TREND_SQL = """
WITH sales_on_time AS (
  SELECT * FROM sales_feed WHERE arrived_at < last_day(strptime(date, '%Y-%m-%d')::DATE) + INTERVAL 2 DAY),
waste_on_time AS (
  SELECT * FROM waste_feed WHERE arrived_at < last_day(strptime(trans_date, '%Y%m%d')::DATE) + INTERVAL 2 DAY),
energy_on_time AS (
  SELECT * FROM energy_feed WHERE arrived_at < last_day(strptime(report_date, '%d/%m/%Y')::DATE) + INTERVAL 2 DAY),
""" + CO2_TREND_BY_REGION_SQL.removeprefix("WITH ").replace("_feed)", "_on_time)")

PUBLISHED_VS_FINAL_CO2_SQL = f"""
SELECT region, year, month, CAST(COALESCE(p.co2_kg, 0) AS DECIMAL(20,4)) AS published_co2_kg,
       CAST(COALESCE(f.co2_kg, 0) AS DECIMAL(20,4)) AS final_co2_kg,
       CAST(COALESCE(f.co2_kg, 0) - COALESCE(p.co2_kg, 0) AS DECIMAL(20,4)) AS change_kg
FROM ({PUBLISHED_CO2_TREND_SQL}) p FULL JOIN ({CO2_TREND_BY_REGION_SQL}) f USING (region, year, month)"""


def published_vs_final_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly CO2 per region as first shown, and after late and corrected rows landed."""
    feeds = _feeds(spark, tables_dir)
    trend = lambda f: analytics.co2_trend_by_region(rows_by_location(f))
    return analytics.co2_restatement(trend(on_time_rows(feeds)), trend(feeds))


REVENUE_BY_WAREHOUSE_SQL = STAR_PREFIX_SQL + """
SELECT warehouse_name, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue FROM export_rows GROUP BY 1"""


def revenue_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_by_warehouse(rows_by_location(_feeds(spark, tables_dir)))


CO2_BY_CATEGORY_SQL = STAR_PREFIX_SQL + """
SELECT category, CAST(SUM(co2_kg) AS DECIMAL(20,4)) AS co2_kg FROM export_rows GROUP BY 1
ORDER BY co2_kg DESC, category"""


def co2_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.co2_by_category(_rows(spark, tables_dir))


CARBON_INTENSITY_BY_WAREHOUSE_MONTH_SQL = STAR_PREFIX_SQL + """
SELECT warehouse_name, year, month, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(co2_kg) AS DECIMAL(20,4)) AS co2_kg, CAST(SUM(energy_kwh) AS DECIMAL(20,4)) AS energy_kwh,
       CASE WHEN SUM(revenue) IS NULL OR SUM(revenue) = 0 THEN NULL
            ELSE CAST(SUM(co2_kg) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) * 1000 END AS co2_per_1000_revenue
FROM export_rows GROUP BY 1, 2, 3"""


def carbon_intensity_by_warehouse_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carbon_intensity_by_warehouse_month(rows_by_location(_feeds(spark, tables_dir)))


ENERGY_PER_UNIT_BY_WAREHOUSE_SQL = STAR_PREFIX_SQL + """
SELECT warehouse_name, CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(energy_kwh) AS DECIMAL(20,4)) AS energy_kwh,
       CAST(SUM(energy_kwh) AS DOUBLE) / SUM(units_sold) AS kwh_per_unit
FROM export_rows GROUP BY 1"""


def energy_per_unit_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.energy_per_unit_by_warehouse(rows_by_location(_feeds(spark, tables_dir)))


WASTE_RATE_BY_CATEGORY_SQL = STAR_PREFIX_SQL + """
SELECT category, CAST(SUM(units_sold) AS BIGINT) AS units, CAST(SUM(waste_kg) AS DECIMAL(20,4)) AS waste_kg,
       CAST(SUM(co2_kg) AS DECIMAL(20,4)) AS co2_kg,
       CAST(SUM(waste_kg) AS DOUBLE) / SUM(units_sold) AS kg_waste_per_unit,
       CAST(SUM(co2_kg) AS DOUBLE) / SUM(units_sold) AS kg_co2_per_unit
FROM export_rows GROUP BY 1"""


def waste_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.waste_rate_by_category(_rows(spark, tables_dir))


REGION_MONTH_SCORECARD_SQL = STAR_PREFIX_SQL + """
SELECT region, year, month, COUNT(*) AS facts, CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(co2_kg) AS DECIMAL(20,4)) AS co2_kg,
       CAST(SUM(energy_kwh) AS DECIMAL(20,4)) AS energy_kwh, CAST(SUM(waste_kg) AS DECIMAL(20,4)) AS waste_kg
FROM export_rows GROUP BY 1, 2, 3"""


def region_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.region_month_scorecard(rows_by_location(_feeds(spark, tables_dir)))


#: Which products cause most CO2 per unit sold in each region.
TOP_EMITTERS_SQL = """
WITH totals AS (
  SELECT l.region, p.product_name, SUM(f.units_sold) AS units, SUM(f.co2_kg) AS co2_kg
  FROM fact_sustainability f JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY l.region, p.product_name)
SELECT region, product_name, units, co2_kg, co2_kg / units AS co2_per_unit
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY co2_kg / units DESC, product_name) AS place FROM totals)
WHERE place <= 10 ORDER BY region, place"""


def warehouse_sql_query(spark: SparkSession, tables_dir: str, statement: str = TOP_EMITTERS_SQL) -> DataFrame:
    """Load a star from the feeds and run a user's SQL query over its five tables."""
    root = work_dir(spark, "report")
    etl.etl_from_files(spark, tables_dir, root)
    return Warehouse(spark, root).query(statement)


# ---- loads -----------------------------------------------------------------------

def etl_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return etl.etl_from_files(spark, tables_dir, work_dir(spark, "warehouse"), raise_on_failure=False)


def raw_zone_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return raw_zone.land_feeds(spark, f.sales, f.energy, f.waste, work_dir(spark, "raw-zone"))


def _landed(spark: SparkSession, tables_dir: str) -> tuple[Feeds, str]:
    f = _feeds(spark, tables_dir)
    lake = work_dir(spark, "raw-zone")
    for name, df in (("source1_sales", f.sales), ("source2_energy", f.energy), ("source3_waste", f.waste)):
        raw_zone.land_collection(df, lake, name)
    return f, lake


def raw_zone_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, lake = _landed(spark, tables_dir)
    parts = []
    for name, source in (("source1_sales", f.sales), ("source2_energy", f.energy),
                         ("source3_waste", f.waste)):
        read = raw_zone.read_collection(spark, lake, name)
        parts.append(diagnostics.unmatched_rows(read, source).select(F.lit(name).alias("collection"), "rows", "unmatched"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    root = work_dir(spark, "csv")
    parts = []
    for name, source, schema in (("sales", f.sales, SALES_FEED), ("waste", f.waste, WASTE_FEED),
                                 ("energy", f.energy, ENERGY_FEED)):
        csv_files.write_csv(source, f"{root}/{name}")
        read = csv_files.read_csv(spark, f"{root}/{name}", schema)
        parts.append(diagnostics.unmatched_rows(read, source).select(F.lit(name).alias("feed"), "rows", "unmatched"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def etl_from_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of three runs: a reload from the raw zone, a load from files, and the same reload again.

    The first reload fails if a sale's warehouse has no listed location; the load from files stores a location for
    every warehouse, so the second reload can replace the facts.
    """
    f, lake = _landed(spark, tables_dir)
    root = work_dir(spark, "warehouse")
    etl.etl_from_raw_zone(spark, lake, f.meta, root, raise_on_failure=False)
    etl.etl_from_files(spark, tables_dir, root)
    etl.etl_from_raw_zone(spark, lake, f.meta, root, raise_on_failure=False)
    return Warehouse(spark, root).visible("etl_log")


LOAD_STAR_TABLES_SQL = STAR_PREFIX_SQL + """
SELECT 'dim_location' AS table_name, (SELECT COUNT(*) FROM dim_location) AS rows
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM dim_product)
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM dim_date)
UNION ALL SELECT 'fact_sustainability', (SELECT COUNT(*) FROM facts)
UNION ALL SELECT 'etl_log', 1"""


def load_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root)
    return Warehouse(spark, root).row_counts()


def published_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root)
    etl.etl_from_files(spark, tables_dir, root, on_stage=_fail_at("facts"), raise_on_failure=False)
    etl.etl_from_files(spark, tables_dir, root)
    return Warehouse(spark, root).row_counts()


def fact_append_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root, run_id="first")
    etl.etl_from_files(spark, tables_dir, root, run_id="second")
    etl.etl_from_files(spark, tables_dir, root, run_id="second")  # already done: adds nothing
    return Warehouse(spark, root).row_counts()


def fact_replace_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root)
    etl.etl_from_files(spark, tables_dir, root, options=etl.LoadOptions(mode="replace"))
    wh = Warehouse(spark, root)
    parts = []
    for table, key in (("dim_location", "location_id"), ("dim_product", "product_id"),
                       ("dim_date", "date_id"), ("fact_sustainability", "fact_id"), ("etl_log", "log_id")):
        parts.append(wh.visible(table).agg(F.count(F.lit(1)).alias("rows"),
                                           F.max(key).cast("long").alias("max_id"))
                     .select(F.lit(table).alias("table_name"), "rows", "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def etl_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root)
    etl.etl_from_files(spark, tables_dir, root, on_stage=_fail_at("reconciled"), raise_on_failure=False)
    return Warehouse(spark, root).visible("etl_log").select(
        "log_id", "run_time", "source", "records_processed", "records_failed", "status", "message")


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of a load and its export; merged rows are counted while they are written."""
    f = _feeds(spark, tables_dir)
    root = work_dir(spark, "warehouse")
    warehouse = Warehouse(spark, root)
    warehouse.create()
    seen = Observation()
    reconciled = store(reconcile(f.sales, f.waste, f.energy).observe(seen, F.count(F.lit(1)).alias("rows")), "reconciled")
    log = load_star(spark, warehouse, f, reconciled=reconciled)
    star = warehouse.visible_star()
    csv_dir = f"{root}/export"
    export = analytics.analytics_export(export_rows(star))
    csv_files.write_single_csv(export, csv_dir)
    exported = csv_files.read_single_csv(spark, csv_dir, export.schema)
    waste_kg = parse.waste_typed(f.waste).select("waste_kg")
    waste_counts = waste_kg.agg(F.count_if(F.col("waste_kg") < 0).alias("waste_negative"),
                                F.count_if(F.col("waste_kg").isNull()).alias("waste_missing"),
                                F.count_if(F.col("waste_kg") >= 0).alias("waste_kept"))

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")

    merged = spark.createDataFrame([("merged", seen.get["rows"])], "stage string, rows long")
    stacked = waste_counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).cast("long").alias("rows"))
        for c in ("waste_negative", "waste_missing", "waste_kept")])).alias("s")).select("s.*")
    loaded = log.select(F.lit("loaded").alias("stage"), F.col("records_processed").cast("long").alias("rows"))
    out = stage("extracted_sales", f.sales).unionByName(stage("extracted_energy", f.energy))
    for part in (stage("extracted_waste", f.waste), stacked, merged, loaded, stage("exported", exported)):
        out = out.unionByName(part)
    return out


DIM_DATE_INCREMENTAL_IDS_SQL = FEEDS_PREFIX_SQL + """,
first_days AS (SELECT DISTINCT sale_date AS full_date FROM sales_t WHERE arrived_at < TIMESTAMP '2025-01-01'),
later_days AS (SELECT DISTINCT sale_date AS full_date FROM sales_t WHERE arrived_at >= TIMESTAMP '2025-01-01'
               AND sale_date NOT IN (SELECT full_date FROM first_days)),
numbered AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date FROM first_days
  UNION ALL
  SELECT (SELECT COUNT(*) FROM first_days) + row_number() OVER (ORDER BY full_date), full_date FROM later_days)
SELECT CAST(date_id AS INTEGER) AS date_id, full_date, CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month, CAST(quarter(full_date) AS INTEGER) AS quarter,
       dayname(full_date) AS day_of_week
FROM numbered"""


def dim_date_incremental_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    cutoff = F.lit(SECOND_LOAD_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    root = work_dir(spark, "warehouse")
    etl.etl_from_files(spark, tables_dir, root, feeds=f.with_sales(f.sales.where(F.col("arrived_at") < cutoff)))
    etl.etl_from_files(spark, tables_dir, root, feeds=f.with_sales(f.sales.where(F.col("arrived_at") >= cutoff)))
    return Warehouse(spark, root).visible("dim_date")


def fact_restate_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rows landed before the cutoff, restate the touched days, return what readers see."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    wh.create()
    load_then_restate(spark, wh, _feeds(spark, tables_dir), RESTATE_CUTOFF)
    star = wh.visible_star()
    return facts_by_day(star["fact_sustainability"], star["dim_date"])


def co2_trend_after_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly CO2 per region of a star whose late days were restated, from the sums of its runs: no facts are read."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    wh.create()
    load_then_restate(spark, wh, _feeds(spark, tables_dir), RESTATE_CUTOFF)
    return analytics.co2_trend_by_region(sums_by_location(wh))


def staged_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of three runs: a staged run, a load from files that stores a location for every warehouse, and a staged run."""
    root = work_dir(spark, "staged")
    staged = lambda: etl.staged_daily_run(spark, tables_dir, f"{root}/warehouse", f"{root}/run", raise_on_failure=False)
    staged()
    etl.etl_from_files(spark, tables_dir, f"{root}/warehouse")
    staged()
    return Warehouse(spark, f"{root}/warehouse").visible("etl_log")


def incremental_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sales landing files into an empty warehouse; return the facts by day."""
    f = _feeds(spark, tables_dir)
    root = work_dir(spark, "incremental")
    run_incremental_load(spark, table_stream_path(tables_dir, "sales_feed"), f.waste, f.energy, f.meta,
                         f"{root}/warehouse", f"{root}/stream-checkpoint")
    star = Warehouse(spark, f"{root}/warehouse").visible_star()
    return facts_by_day(star["fact_sustainability"], star["dim_date"])


LIVE_CORRECTED_LOAD_SQL = """
WITH sales_latest AS (
  SELECT * FROM sales_feed QUALIFY row_number() OVER (
    PARTITION BY date, warehouse_name, product_name
    ORDER BY arrived_at DESC, units_sold DESC, CASE WHEN NOT isnan(revenue) THEN revenue END DESC NULLS LAST,
             warehouse_id DESC, product_id DESC) = 1),
waste_latest AS (
  SELECT * FROM waste_feed QUALIFY row_number() OVER (
    PARTITION BY trans_date, wh_name, prod_name
    ORDER BY arrived_at DESC, CASE WHEN NOT isnan(waste_kg) THEN waste_kg END DESC NULLS LAST,
             CASE WHEN NOT isnan(co2_kg) THEN co2_kg END DESC NULLS LAST, category DESC NULLS LAST) = 1),
energy_latest AS (
  SELECT * FROM energy_feed QUALIFY row_number() OVER (
    PARTITION BY strptime(report_date, '%d/%m/%Y'), location
    ORDER BY arrived_at DESC, CASE WHEN NOT isnan(energy_kwh) THEN energy_kwh END DESC NULLS LAST) = 1),
""" + FEEDS_PREFIX_SQL.removeprefix("WITH ").replace("_feed)", "_latest)") + """
SELECT sale_date AS full_date, warehouse_name, product_name, warehouse_id AS location_id, product_id, units_sold,
       CAST(revenue AS DECIMAL(12,2)) AS revenue, CAST(COALESCE(co2_kg, 0) AS DECIMAL(10,4)) AS co2_kg,
       CAST(COALESCE(energy_kwh, 0) AS DECIMAL(10,4)) AS energy_kwh,
       CAST(COALESCE(waste_kg, 0) AS DECIMAL(10,4)) AS waste_kg
FROM reconciled"""


def live_corrected_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the landing files of all three feeds as streams; return the facts as they stand after the last."""
    live = LiveFacts(spark, work_dir(spark, "live"))
    live.update({feed: table_stream_path(tables_dir, feed) for feed in FEEDS})
    return live.facts()


def star_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each year of sales as a run of its own, then let one run stand in for all: runs that readers use, before and after."""
    f = _feeds(spark, tables_dir)
    root = work_dir(spark, "compaction")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.create()
    reconciled = store(reconcile(f.sales, f.waste, f.energy), "reconciled")
    year = F.year("sale_date")
    for (number,) in reconciled.select(year).distinct().sort(year).collect():
        load_star(spark, warehouse, f, reconciled=reconciled.where(year == number), failed_count=0)
    before = store(warehouse.runs_read(), "runs-before").select("table_name", F.col("runs").alias("runs_before"))
    warehouse.compact("compacted")
    after = warehouse.runs_read().withColumnRenamed("runs", "runs_after")
    return after.join(before, "table_name").select("table_name", "rows", "runs_before", "runs_after")


def rejected_waste_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "waste-monitor")
    monitor_waste_files(spark, table_stream_path(tables_dir, "waste_feed"), f"{root}/sink",
                        f"{root}/stream-checkpoint")
    return rejected_waste_report(spark, f"{root}/sink")
