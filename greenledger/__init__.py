"""greenledger: a Spark-native retail sustainability warehouse.

Turns three raw daily feeds of a retail chain (sales, waste and energy) into a
star schema (location, product and date dimensions, one sustainability fact
table and an audit log), with data-quality checks, incremental loads and the
dashboard rollups built on top of it. Every job is a DataFrame plan that Spark
partitions, shuffles and optimizes; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
