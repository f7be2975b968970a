"""Dimension builders and insert-only merges.

"First row" always means the least row under an explicit, total order, found
with ``min_by`` over a struct key: a hash aggregate with map-side partial
aggregation, so a warehouse or product holding a large share of all rows
never lands in one task. Text compares by code point (Spark's binary string
order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import calendar_parts
from greenledger.session import store

UNKNOWN = "Unknown"
COUNTRY = "US"


def warehouse_lookup(names: DataFrame, meta: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Attach city and region by exact warehouse name; ``default`` on a miss.

    ``names`` must have a ``warehouse_name`` column. Adds ``listed``.
    """
    m = meta.select("warehouse_name", F.col("city").alias("_city"),
                    F.col("region").alias("_region"), F.lit(True).alias("_listed"))
    return (names.join(m, "warehouse_name", "left")
            .withColumn("city", F.coalesce("_city", F.lit(default)))
            .withColumn("region", F.coalesce("_region", F.lit(default)))
            .withColumn("listed", F.coalesce("_listed", F.lit(False)))
            .drop("_city", "_region", "_listed"))


def dim_location(sales_t: DataFrame, meta: DataFrame, default: str = UNKNOWN,
                 country: str = COUNTRY) -> DataFrame:
    """One row per warehouse_id: the name on its first sale, place from the lookup.

    First sale: least (sale_date, product_id, warehouse_name). An id missing
    from the lookup gets ``default`` city and region.
    """
    first = sales_t.groupBy("warehouse_id").agg(F.min_by(
        "warehouse_name", F.struct("sale_date", "product_id", "warehouse_name")).alias("warehouse_name"))
    placed = warehouse_lookup(first, meta, default)
    return placed.select(F.col("warehouse_id").alias("location_id"), "warehouse_name", "city",
                         F.lit(country).alias("country"), "region")


def on_first_day(stored: DataFrame, key: str) -> DataFrame:
    """The rows of each key's first sale day; a dimension built from them is that of all rows.

    To find the first day Spark reads two columns and sorts nothing, while text of the first row cannot be had
    without sorting. Meant for stored rows, as they are read twice.
    """
    first = store(stored.groupBy(key).agg(F.min("sale_date").alias("sale_date")), "first-days")
    return stored.join(first, [key, "sale_date"], "left_semi")


def first_id_per_name(sales_t: DataFrame) -> DataFrame:
    """warehouse_name, first_id (id on its first sale) and id_count.

    First sale: least (sale_date, product_id, warehouse_id).
    """
    return sales_t.groupBy("warehouse_name").agg(
        F.min_by("warehouse_id", F.struct("sale_date", "product_id", "warehouse_id")).alias("first_id"),
        F.count_distinct("warehouse_id").alias("id_count"))


def dim_location_listed_only(sales_t: DataFrame, meta: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Strict variant: only lookup-listed names seen in sales, one id per name."""
    first = first_id_per_name(sales_t).select("warehouse_name", "first_id")
    return first.join(meta.select("warehouse_name", "city", "region"), "warehouse_name").select(
        F.col("first_id").alias("location_id"), "warehouse_name", "city",
        F.lit(country).alias("country"), "region")


def _product_order() -> F.Column:
    # sale_date, warehouse_id, product_name, then category with null after any text.
    return F.struct("sale_date", "warehouse_id", "product_name",
                    F.col("category").isNull(), "category")


def dim_product(reconciled: DataFrame) -> DataFrame:
    """One row per product_id: name and category of its first reconciled row.

    The first row wins even when its category is null. subcategory is null.
    """
    first = reconciled.groupBy("product_id").agg(
        F.min_by(F.struct("product_name", "category"), _product_order()).alias("_f"))
    return first.select("product_id", "_f.product_name", "_f.category",
                        F.lit(None).cast("string").alias("subcategory"))


def dim_product_prefer_category(reconciled: DataFrame) -> DataFrame:
    """As :func:`dim_product`, but the category is the first non-null one."""
    first = reconciled.groupBy("product_id").agg(
        F.min_by("product_name", _product_order()).alias("product_name"),
        F.min_by("category", F.when(F.col("category").isNotNull(), _product_order())).alias("category"))
    return first.select("product_id", "product_name", "category",
                        F.lit(None).cast("string").alias("subcategory"))


def dim_date_rows(days: DataFrame, start_id: int | F.Column = 0) -> DataFrame:
    """Calendar rows for distinct ``full_date`` values, ids after ``start_id`` in date order.

    One row per calendar day, so the numbering window stays small however
    many facts share a day.
    """
    start = start_id if isinstance(start_id, F.Column) else F.lit(start_id)
    distinct = days.select("full_date").where(F.col("full_date").isNotNull()).distinct()
    numbered = distinct.withColumn("_rank", F.row_number().over(Window.orderBy("full_date")))
    return numbered.select((start + F.col("_rank")).cast("int").alias("date_id"), "full_date",
                           *calendar_parts(F.col("full_date")))


def dim_date(sales_t: DataFrame) -> DataFrame:
    """Calendar dimension for every sale day, ids 1, 2, 3, ... in date order."""
    return dim_date_rows(sales_t.select(F.col("sale_date").alias("full_date")))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key ``existing`` lacks; stored rows never change."""
    return incoming.join(existing.select(key), key, "left_anti")


def new_dates(existing: DataFrame, sale_days: DataFrame) -> DataFrame:
    """Calendar rows for days not yet stored, numbered after the current maximum id."""
    fresh = sale_days.select("full_date").join(existing.select("full_date"), "full_date", "left_anti")
    top = existing.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    return dim_date_rows(fresh, top)


def merge_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored product rows unchanged, plus incoming products not yet stored."""
    cols = ["product_id", "product_name", "category", "subcategory"]
    return stored.select(*cols).unionByName(insert_if_absent(stored, incoming, "product_id").select(*cols))
