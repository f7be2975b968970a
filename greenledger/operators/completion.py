"""Filling gaps in the feeds: missing sales revenue and days without an energy reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import parse_day_first_date
from greenledger.operators.diagnostics import implied_unit_price
from greenledger.operators.parse import sales_typed
from greenledger.operators.versions import latest_rows


def completed_sales_revenue(sales: DataFrame) -> DataFrame:
    """Sales rows with missing revenue filled as units times the product's average price.

    Present values never change; a product without any revenue keeps null. Only rows
    that lack revenue are joined to the prices.
    """
    columns = ["sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name", "units_sold"]
    rows = sales_typed(sales).select(*columns, "revenue")
    given = rows.where(F.col("revenue").isNotNull()).withColumn("revenue_estimated", F.lit(False))
    filled = (rows.where(F.col("revenue").isNull()).drop("revenue")
              .join(implied_unit_price(sales).select("product_id", "avg_price"), "product_id", "left")
              .select(*columns, F.round(F.col("units_sold") * F.col("avg_price"), 2).alias("revenue"))
              .withColumn("revenue_estimated", F.col("revenue").isNotNull()))
    return given.union(filled).withColumn("revenue", F.col("revenue").cast("decimal(12,2)"))


def completed_energy_series(sales: DataFrame, energy: DataFrame) -> DataFrame:
    """One energy value per selling warehouse and day, from its first to its last reading.

    The latest reading of a day counts. Days without one lie on the straight line
    between the readings around them and are marked as estimated.
    """
    sites = sales.select(F.col("warehouse_name").alias("location")).distinct()
    usable = energy.where(F.col("energy_kwh").isNotNull() & ~F.isnan("energy_kwh")).join(sites, "location", "left_semi")
    day = parse_day_first_date(F.col("report_date"))
    readings = latest_rows(usable, day, ["location"], ["energy_kwh"]).select(
        "location", day.alias("from_day"), F.col("energy_kwh").alias("from_kwh"))
    following = Window.partitionBy("location").orderBy("from_day")  # one row per calendar day
    spans = readings.withColumns({"to_day": F.lead("from_day").over(following), "to_kwh": F.lead("from_kwh").over(following)})
    days = spans.withColumn("day", F.explode(F.sequence(
        "from_day", F.coalesce(F.date_sub("to_day", 1), F.col("from_day")))))
    estimated = F.col("day") > F.col("from_day")
    part = F.datediff("day", "from_day") / F.datediff("to_day", "from_day")
    line = F.col("from_kwh") + (F.col("to_kwh") - F.col("from_kwh")) * part
    return days.select("location", "day", F.when(estimated, line).otherwise(F.col("from_kwh")).alias("energy_kwh"),
                       estimated.alias("estimated"))
