"""Exact and approximate group medians that never gather a group in one task.

The exact median is a radix select. The lower and upper middle value are
located one 12-bit digit at a time (as many rounds as the range of values
needs, at most six): each round counts the values by digit, at most 4,096
per group, and takes a running sum over these counts. Values are counted where
they are, with map-side partial aggregation, so only counts are shuffled and no
window partition ever holds more than 4,096 rows, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.session import store

DIGIT_BITS = 12
DIGIT_MASK = (1 << DIGIT_BITS) - 1


def exact_middle_values(df: DataFrame, keys: list[str], value: str, times: str | None = None) -> DataFrame:
    """Per group: n (non-null values) and the lower and upper middle values.

    ``value`` must be a long column, whose values span less than 2^63. Groups without any non-null value are
    not returned. ``times`` names a column saying how often a row counts; such a
    table is read as it is in every round, so it should be stored. For odd n both
    middle values are the same element. The range of all values is measured
    first, so that only digits that can be non-zero are visited.
    """
    rows = df.dropna(subset=[*keys, value]).select(*keys, value, F.col(times).alias("_c") if times else F.lit(1).alias("_c"))
    if not times:
        rows = store(rows, "median-values")  # every round below reads it
    lowest, highest = rows.agg(F.min(value), F.max(value)).first()
    levels = max(1, -(-((highest or 0) - (lowest or 0)).bit_length() // DIGIT_BITS))
    offset = F.col(value) - F.lit(lowest or 0)

    def digit(level: int) -> Column:
        return F.shiftrightunsigned(offset, DIGIT_BITS * (levels - 1 - level)).bitwiseAND(F.lit(DIGIT_MASK)).alias("_d")

    def running(*group: str) -> Column:
        return F.sum("_dc").over(Window.partitionBy(*group).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def holding_middle(hist: DataFrame) -> DataFrame:
        """The digits that hold the element of rank _k, and its rank among the values with that digit."""
        before = F.col("_cum") - F.col("_dc")
        return hist.where((before < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
            *keys, "_n", "_side", (F.col("_k") - before).alias("_k"),
            F.shiftleft("_prefix", DIGIT_BITS).bitwiseOR(F.col("_d")).alias("_prefix"))

    # 1-based ranks of the lower and upper middle value of each group.
    sides = F.inline(F.array(
        F.struct(F.lit(0).alias("_side"), F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k")),
        F.struct(F.lit(1).alias("_side"), (F.floor(F.col("_n") / 2) + 1).cast("long").alias("_k"))))
    hist = rows.groupBy(*keys, digit(0)).agg(F.sum("_c").alias("_dc"))
    hist = hist.withColumns({"_cum": running(*keys), "_n": F.sum("_dc").over(Window.partitionBy(*keys)), "_prefix": F.lit(0).cast("long")})
    state = holding_middle(hist.select("*", sides))
    for level in range(1, levels):
        # Two rows per group. Stored, so that Spark knows how small they are and leaves the values where they are.
        state = store(state, "middle-digits")
        above = F.shiftrightunsigned(offset, DIGIT_BITS * (levels - level))
        hist = (rows.withColumn("_prefix", above).join(state, [*keys, "_prefix"])
                .groupBy(*keys, "_n", "_side", "_k", "_prefix", digit(level)).agg(F.sum("_c").alias("_dc")))
        state = holding_middle(hist.withColumn("_cum", running(*keys, "_side")))

    middle = lambda side: (F.max(F.when(F.col("_side") == side, F.col("_prefix"))) + F.lit(lowest or 0)).cast("long")
    return state.groupBy(*keys).agg(F.max("_n").alias("n"), middle(0).alias("lower"), middle(1).alias("upper"))


def exact_median_decimal(df: DataFrame, keys: list[str], value: str, scale: int,
                         times: str | None = None) -> DataFrame:
    """Exact median of a decimal column per group, rounded half away from zero.

    The median is the middle value, or the mean of the two middle values,
    computed on whole units of 10^-scale so that no floating point is
    involved. Returns keys, ``median`` (decimal(18, scale)) and ``n``.
    """
    units = (F.col(value) * F.lit(10 ** scale)).cast("long")
    return exact_median_of_units(df.select(*keys, units.alias("_units"), *([times] if times else [])), keys, "_units", scale, times)


def exact_median_of_units(df: DataFrame, keys: list[str], units: str, scale: int, times: str | None = None) -> DataFrame:
    """As :func:`exact_median_decimal` for a long column that counts units of 10^-scale."""
    factor = 10 ** scale
    middle = exact_middle_values(df, keys, units, times)
    total = (F.col("lower") + F.col("upper")).cast("decimal(20,0)")
    median = F.round(total / F.lit(2 * factor), scale).cast(f"decimal(18,{scale})")
    return middle.select(*keys, median.alias("median"), "n")


def approx_median_decimal(df: DataFrame, keys: list[str], value: str, scale: int,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch.

    The returned value is a value of the group whose rank is within
    n / ``accuracy`` of the middle rank. Memory per group is bounded by the
    sketch size, not by the group size. A group without values has a null median.
    """
    factor = 10 ** scale
    units = (F.col(value) * F.lit(factor)).cast("long")
    agg = (df.select(*keys, units.alias("_units"))
           .groupBy(*keys).agg(F.percentile_approx("_units", 0.5, accuracy).alias("_m"),
                               F.count("_units").alias("n")))
    median = (F.col("_m").cast("decimal(20,0)") / F.lit(factor)).cast(f"decimal(18,{scale})")
    return agg.select(*keys, median.alias("median"), "n")
