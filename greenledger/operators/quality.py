"""Data-quality checks of the star tables, written as queries.

Parquet tables enforce neither keys nor column rules, so these checks run
before a load may publish: key uniqueness, references from facts to
dimensions, and per-column rules (not null, text length, numeric range).
Each check is an aggregate with partial aggregation; reference checks first
reduce facts to their distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.functions import fits_decimal

# Column rules of the stored tables: (table, column, rule, argument).
COLUMN_RULES = [
    ("dim_location", "warehouse_name", "not_null", None),
    ("dim_product", "product_name", "not_null", None),
    ("dim_date", "full_date", "not_null", None),
    ("fact_sustainability", "date_id", "not_null", None),
    ("fact_sustainability", "location_id", "not_null", None),
    ("fact_sustainability", "product_id", "not_null", None),
    ("fact_sustainability", "units_sold", "not_null", None),
    ("dim_location", "warehouse_name", "max_length", 100),
    ("dim_location", "city", "max_length", 100),
    ("dim_location", "country", "max_length", 100),
    ("dim_location", "region", "max_length", 100),
    ("dim_product", "product_name", "max_length", 200),
    ("dim_product", "category", "max_length", 100),
    ("dim_product", "subcategory", "max_length", 100),
    ("dim_date", "day_of_week", "max_length", 20),
    ("etl_log", "source", "max_length", 100),
    ("etl_log", "status", "max_length", 20),
    ("fact_sustainability", "revenue", "range", (12, 2)),
    ("fact_sustainability", "co2_kg", "range", (10, 4)),
    ("fact_sustainability", "energy_kwh", "range", (10, 4)),
    ("fact_sustainability", "waste_kg", "range", (10, 4)),
]


def _violation(rule: str, column: str, argument) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return c.isNotNull() & (F.char_length(c) > argument)
    precision, scale = argument
    return c.isNotNull() & ~fits_decimal(c, precision, scale)


def column_rule_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name, rule) with at least one violating row.

    Each table is scanned once, counting all of its rules in one aggregate.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in COLUMN_RULES):
        if table not in tables:
            continue
        rules = [(c, r, a) for t, c, r, a in COLUMN_RULES if t == table]
        counts = tables[table].agg(*[
            F.count_if(_violation(r, c, a)).alias(f"{c}:{r}") for c, r, a in rules])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(r).alias("rule"), F.col(f"`{c}:{r}`").alias("rows"))
            for c, r, _ in rules])).alias("v")).select("v.*")
        parts.append(stacked)
    empty = spark.createDataFrame([], "table_name string, column_name string, rule string, rows bigint")
    return reduce(DataFrame.unionByName, parts, empty).where(F.col("rows") > 0)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of rows whose key value occurs more than once."""
    return duplicate_keys(df, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))


def duplicate_numbers(df: DataFrame, key: str) -> DataFrame:
    """As :func:`duplicate_rows` for a long key that numbers many rows.

    64 consecutive numbers are one group, with a bit for each number that occurs. Only rows of groups
    that have more rows than bits are compared by their key.
    """
    block = F.shiftright(key, 6).alias("_block")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(F.lit(63)).cast("int"))
    blocks = df.where(F.col(key).isNotNull()).groupBy(block).agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_bits"))
    crowded = blocks.where(F.col("_rows") > F.bit_count("_bits")).select("_block")
    return duplicate_rows(df.select(key, block).join(F.broadcast(crowded), "_block", "left_semi"), key)


def orphan_keys(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Non-null fact key values missing from the dimension, with fact counts."""
    per_key = (facts.where(F.col(fact_key).isNotNull()).groupBy(fact_key)
               .agg(F.count(F.lit(1)).alias("facts")))
    keys = dim.select(F.col(dim_key).alias(fact_key))
    return per_key.join(keys, fact_key, "left_anti")


def fact_orphans(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """dimension, key_value, facts for every missing reference of the facts."""
    parts = [
        orphan_keys(facts, dims["dim_date"], "date_id", "date_id")
        .select(F.lit("date").alias("dimension"), F.col("date_id").cast("long").alias("key_value"), "facts"),
        orphan_keys(facts, dims["dim_location"], "location_id", "location_id")
        .select(F.lit("location").alias("dimension"), F.col("location_id").alias("key_value"), "facts"),
        orphan_keys(facts, dims["dim_product"], "product_id", "product_id")
        .select(F.lit("product").alias("dimension"), F.col("product_id").alias("key_value"), "facts"),
    ]
    return reduce(DataFrame.unionByName, parts)


def integrity_checks(spark: SparkSession, star: dict[str, DataFrame]) -> DataFrame:
    """check_name, violations for every key, reference and column-rule check.

    Every check is returned, also at 0; a load publishes only when all are 0.
    """
    def named(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))

    orphans = fact_orphans(star["fact_sustainability"], star)

    def orphan_total(dimension: str) -> DataFrame:
        return (orphans.where(F.col("dimension") == dimension)
                .agg(F.coalesce(F.sum("facts"), F.lit(0)).alias("violations")))

    rules = column_rule_violations(spark, star).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
    parts = [
        named("dup_location_id", duplicate_rows(star["dim_location"], "location_id")),
        named("dup_product_id", duplicate_rows(star["dim_product"], "product_id")),
        named("dup_date_id", duplicate_rows(star["dim_date"], "date_id")),
        named("dup_full_date", duplicate_rows(star["dim_date"], "full_date")),
        named("dup_fact_id", duplicate_numbers(star["fact_sustainability"], "fact_id")),
        named("dup_log_id", duplicate_rows(star["etl_log"], "log_id")),
        named("orphan_date", orphan_total("date")),
        named("orphan_location", orphan_total("location")),
        named("orphan_product", orphan_total("product")),
        named("column_rules", rules),
    ]
    return reduce(DataFrame.unionByName, parts)
