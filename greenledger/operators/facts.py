"""Fact rows and dense surrogate keys.

Fact rows carry three dimension keys and five measures per reconciled row.
Missing co2, energy and waste become 0; a null key or units_sold, or a value
that does not fit its stored decimal type, fails the load.

Dense ids (1..n after an offset) are assigned without a global sort and
without a single-partition window: each row's position inside its partition
comes from ``monotonically_increasing_id``, and partition offsets come from a
table with one row per partition. This needs a deterministic input
partitioning, so callers pass a checkpointed or stored DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import require_not_null, strict_decimal

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def load_time_literal(run_time: dt.datetime) -> Column:
    """A timestamp_ntz literal of the load time (no time zone conversion)."""
    return F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def fact_columns(reconciled: DataFrame, dates: DataFrame, run_time: dt.datetime,
                 strict: bool = True) -> DataFrame:
    """Fact rows without fact_id, in stored types.

    ``dates`` maps full_date to date_id. It has one row per calendar day, a
    size bounded by the calendar rather than by the data, so it is broadcast.
    With ``strict=False`` nothing is checked and measures keep their wide
    decimal types, so that rule checks can report what would not fit.
    """
    d = F.broadcast(dates.select(F.col("full_date").alias("_day"), "date_id"))
    joined = reconciled.join(d, reconciled.sale_date == d._day, "left")
    zero = F.lit(0).cast("decimal(18,4)")
    if not strict:
        return joined.select(
            "date_id", F.col("warehouse_id").alias("location_id"), "product_id", "units_sold",
            "revenue", F.coalesce("co2_kg", zero).alias("co2_kg"),
            F.coalesce("energy_kwh", zero).alias("energy_kwh"),
            F.coalesce("waste_kg", zero).alias("waste_kg"),
            load_time_literal(run_time).alias("created_at"))
    return joined.select(
        require_not_null(F.col("date_id"), "date_id").alias("date_id"),
        require_not_null(F.col("warehouse_id"), "location_id").alias("location_id"),
        require_not_null(F.col("product_id"), "product_id").alias("product_id"),
        require_not_null(F.col("units_sold"), "units_sold").alias("units_sold"),
        strict_decimal(F.col("revenue"), 12, 2, "revenue").alias("revenue"),
        strict_decimal(F.coalesce("co2_kg", zero), 10, 4, "co2_kg").alias("co2_kg"),
        strict_decimal(F.coalesce("energy_kwh", zero), 10, 4, "energy_kwh").alias("energy_kwh"),
        strict_decimal(F.coalesce("waste_kg", zero), 10, 4, "waste_kg").alias("waste_kg"),
        load_time_literal(run_time).alias("created_at"),
        *[c for c in reconciled.columns if c in ("src_file",)],
    )


def with_dense_ids(df: DataFrame, id_col: str, start: int | Column = 0) -> DataFrame:
    """Prepend ``id_col`` numbering the rows start+1, start+2, ... start+n.

    ``df`` must be partitioned deterministically (checkpointed or read from
    storage); which row gets which id is otherwise unspecified.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _POSITION_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition of df: bounded by the partition count, not the data.
    numbered = tagged.join(F.broadcast(offsets), part == offsets._part)
    new_id = (start_col + F.col("_offset") + position + F.lit(1)).cast("long")
    return numbered.select(new_id.alias(id_col), *df.columns)
