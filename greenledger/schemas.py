"""Declared column types of the raw feeds, lookups and star tables.

Feeds are always read with these schemas; types are never inferred.
"""

from pyspark.sql import types as T

SALES_FEED = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

WASTE_FEED = T.StructType([
    T.StructField("trans_date", T.StringType()),
    T.StructField("wh_name", T.StringType()),
    T.StructField("prod_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("waste_kg", T.DoubleType()),
    T.StructField("co2_kg", T.DoubleType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

ENERGY_FEED = T.StructType([
    T.StructField("report_date", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("solar_pct", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

WAREHOUSE_META = T.StructType([
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
])

EMISSION_FACTORS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("kg_co2_per_kg", T.DoubleType()),
])

STORED_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])

FEED_SCHEMAS = {
    "sales_feed": SALES_FEED,
    "waste_feed": WASTE_FEED,
    "energy_feed": ENERGY_FEED,
    "warehouse_meta": WAREHOUSE_META,
    "emission_factors": EMISSION_FACTORS,
    "stored_products": STORED_PRODUCTS,
}

# Star tables as stored. Every stored row also carries the run_id of the load
# that wrote it (a partition column), see greenledger.plans.warehouse.
DIM_LOCATION = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
])

FACT_SUSTAINABILITY = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("revenue", T.DecimalType(12, 2)),
    T.StructField("co2_kg", T.DecimalType(10, 4)),
    T.StructField("energy_kwh", T.DecimalType(10, 4)),
    T.StructField("waste_kg", T.DecimalType(10, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
])

ETL_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("records_processed", T.IntegerType()),
    T.StructField("records_failed", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("mode", T.StringType()),
])

STAR_SCHEMAS = {
    "dim_location": DIM_LOCATION,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sustainability": FACT_SUSTAINABILITY,
    "etl_log": ETL_LOG,
}

# Tables beside the star that describe its runs.
# Landed parts of sales files that runs have loaded, known by their content.
LOADED_PARTS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("content", T.StringType()),
])

# Days whose facts a restating run replaced.
RESTATED_DAYS = T.StructType([
    T.StructField("date_id", T.IntegerType()),
])

# What a run wrote into the fact table.
RUN_FIGURES = T.StructType([
    T.StructField("facts", T.LongType()),
    T.StructField("highest_fact_id", T.LongType()),
])

# The facts of a run, added up per day and location and per day and product; the other id is null.
RUN_SUMS = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
    T.StructField("co2_kg", T.DecimalType(20, 4)),
    T.StructField("energy_kwh", T.DecimalType(20, 4)),
    T.StructField("waste_kg", T.DecimalType(20, 4)),
])

# Runs that stand in for all successful runs up to a log row.
COMPACTED_RUNS = T.StructType([
    T.StructField("through_log_id", T.LongType()),
])

# Primary key of each star table.
STAR_KEYS = {
    "dim_location": "location_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "fact_sustainability": "fact_id",
    "etl_log": "log_id",
}
