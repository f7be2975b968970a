"""Reading the feeds and lookups from a folder of tables.

A table folder holds one dataset per name (``sales_feed``, ``waste_feed``,
``energy_feed``, ``warehouse_meta``, ``emission_factors``, ``stored_products``)
as Parquet. Reads always use the declared schemas, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from greenledger.schemas import FEED_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path pattern a file stream can watch for a table (one file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds and the warehouse lookup of one load."""

    sales: DataFrame
    waste: DataFrame
    energy: DataFrame
    meta: DataFrame | None = None

    def with_sales(self, sales: DataFrame) -> "Feeds":
        return Feeds(sales, self.waste, self.energy, self.meta)


def read_feeds(spark: SparkSession, tables_dir: str, with_meta: bool = True) -> Feeds:
    return Feeds(
        sales=read_table(spark, tables_dir, "sales_feed"),
        waste=read_table(spark, tables_dir, "waste_feed"),
        energy=read_table(spark, tables_dir, "energy_feed"),
        meta=read_table(spark, tables_dir, "warehouse_meta") if with_meta else None,
    )
