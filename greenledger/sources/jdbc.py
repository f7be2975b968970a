"""Copying star tables into a relational database over JDBC.

Rows are written in batches by every partition in parallel. A reload empties
each target table first (``truncate``), keeping its definition, so running a
sync twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000, reload: bool = True) -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if reload:
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run a SQL query inside the database and return its result as a table."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def sync_star(star: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
              batch_size: int = 10000) -> None:
    """Write every star table to the table of the same name, emptying it first."""
    for name, df in star.items():
        write_table(df, url, name, properties, batch_size, reload=True)
