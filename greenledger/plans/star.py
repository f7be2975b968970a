"""The star of one load, built as DataFrames without publishing anything.

Used for checks of what a load would publish and for rollups that do not
need the stored tables. The reconciled rows are computed once and stored;
every dimension and the facts are derived from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import dimensions as dims
from greenledger.operators.analytics import star_rows
from greenledger.operators.facts import fact_columns, with_dense_ids
from greenledger.operators.parse import sales_typed
from greenledger.operators.reconcile import RECONCILED_SQL, TYPED_FEEDS_SQL, reconcile
from greenledger.schemas import ETL_LOG
from greenledger.session import store
from greenledger.sources.tables import Feeds


def build_star(spark: SparkSession, feeds: Feeds, run_time: dt.datetime | None = None,
               locations: str = "default", fact_ids: bool = False, strict: bool = True,
               reconciled: DataFrame | None = None) -> dict[str, DataFrame]:
    """dim_location, dim_product, dim_date and fact_sustainability of a fresh load.

    The reconciled rows are computed once and stored, since both the
    facts and the product dimension read them (pass ``reconciled`` to reuse
    stored rows). With ``fact_ids`` facts get ids 1..n; otherwise they have
    no fact_id column. ``strict=False`` skips the load-time checks and keeps
    wide measure types (for rule checks).
    """
    run_time = run_time or dt.datetime.now()
    rec = reconciled if reconciled is not None else store(reconcile(
        feeds.sales, feeds.waste, feeds.energy, strict=strict), "reconciled")
    # Every sales row appears among the reconciled rows (possibly repeated),
    # so the location and date dimensions can be taken from the stored rows.
    if locations == "listed_only":
        dim_location = dims.dim_location_listed_only(rec, feeds.meta)
    else:
        dim_location = dims.dim_location(rec, feeds.meta)
    dim_date = dims.dim_date(rec)
    facts = fact_columns(rec, dim_date, run_time, strict)
    if fact_ids:
        facts = with_dense_ids(facts, "fact_id", 0)
    return {"dim_location": dim_location, "dim_product": dims.dim_product(rec),
            "dim_date": dim_date, "fact_sustainability": facts}


def success_log_row(spark: SparkSession, processed: DataFrame, failed: int,
                    run_time: dt.datetime, source: str = "all_sources",
                    message: str = "Loaded {n} fact records", mode: str = "append") -> DataFrame:
    """The one log row a successful run of the star would append (log_id 1)."""
    n = processed.count()
    return spark.createDataFrame(
        [(1, run_time, source, n, failed, "SUCCESS", message.format(n=n), mode)], ETL_LOG)


def export_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Flat rows of a star (see :func:`greenledger.operators.analytics.star_rows`).

    The facts are joined where they are while the dimensions are small: the date
    dimension is broadcast (one row per calendar day); locations and products are
    stored first, so Spark knows their size in bytes and decides by it.
    """
    return star_rows(star["fact_sustainability"], F.broadcast(star["dim_date"]),
                     store(star["dim_location"], "dim-location"), store(star["dim_product"], "dim-product"))


def rows_by_location(feeds: Feeds) -> DataFrame:
    """Facts of a fresh load with their date and location attributes, without products.

    The feeds are reconciled and passed on in one go; only the locations are stored.
    """
    sales = sales_typed(feeds.sales)
    dates = dims.dim_date(sales)
    facts = fact_columns(reconcile(feeds.sales, feeds.waste, feeds.energy), dates, dt.datetime.now())
    locations = store(dims.dim_location(sales, feeds.meta), "dim-location")
    return facts.join(F.broadcast(dates), "date_id").join(locations, "location_id")


def facts_by_day(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Facts as full_date, location_id, product_id and the five measures."""
    d = F.broadcast(dim_date.select("date_id", "full_date"))  # one row per calendar day
    return facts.join(d, "date_id").select(
        "full_date", "location_id", "product_id", "units_sold", "revenue", "co2_kg",
        "energy_kwh", "waste_kg")


# The star of a fresh load and its flat rows ("Unknown" for unlisted warehouses,
# "Electronics" for a null category), as WITH-clause fragments.
STAR_SQL = """
dim_location AS (
  SELECT f.warehouse_id AS location_id, f.warehouse_name,
         COALESCE(m.city, 'Unknown') AS city, 'US' AS country, COALESCE(m.region, 'Unknown') AS region
  FROM (SELECT warehouse_id, warehouse_name,
               row_number() OVER (PARTITION BY warehouse_id
                                  ORDER BY sale_date, product_id, warehouse_name) AS rn
        FROM sales_t) f
  LEFT JOIN warehouse_meta m ON f.warehouse_name = m.warehouse_name
  WHERE f.rn = 1),
dim_product AS (
  SELECT product_id, product_name, category, CAST(NULL AS VARCHAR) AS subcategory
  FROM (SELECT product_id, product_name, category,
               row_number() OVER (PARTITION BY product_id ORDER BY sale_date, warehouse_id,
                                  product_name, category NULLS LAST) AS rn
        FROM reconciled)
  WHERE rn = 1),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS date_id, full_date,
         CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
         CAST(quarter(full_date) AS INTEGER) AS quarter, dayname(full_date) AS day_of_week
  FROM (SELECT DISTINCT sale_date AS full_date FROM sales_t)),
facts AS (
  SELECT d.date_id, r.warehouse_id AS location_id, r.product_id, r.units_sold,
         CAST(r.revenue AS DECIMAL(12,2)) AS revenue,
         CAST(COALESCE(r.co2_kg, 0) AS DECIMAL(10,4)) AS co2_kg,
         CAST(COALESCE(r.energy_kwh, 0) AS DECIMAL(10,4)) AS energy_kwh,
         CAST(COALESCE(r.waste_kg, 0) AS DECIMAL(10,4)) AS waste_kg
  FROM reconciled r JOIN dim_date d ON r.sale_date = d.full_date),
export_rows AS (
  SELECT d.full_date, d.year, d.month, d.quarter, l.warehouse_name, l.city, l.region, p.product_name,
         COALESCE(p.category, 'Electronics') AS category, f.units_sold, f.revenue, f.co2_kg,
         f.energy_kwh, f.waste_kg
  FROM facts f JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_product p ON f.product_id = p.product_id)"""

STAR_PREFIX_SQL = "WITH " + TYPED_FEEDS_SQL + "," + RECONCILED_SQL + "," + STAR_SQL
