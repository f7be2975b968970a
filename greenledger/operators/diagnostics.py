"""Feed diagnostics: repeats, conflicting keys, gaps, unknown names,
emission checks, prices, date spellings and landing delays.

These answer questions a data team asks before (or instead of) loading. All
are aggregates or joins over whole feeds; where a set of distinct values is
needed (names, keys, days) it is reduced with partial aggregation first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions import (
    COMPACT_FORMAT,
    DAY_FIRST_CANONICAL,
    ISO_FORMAT,
    exact_decimal,
    nan_to_null,
    parse_compact_date,
    parse_day_first_date,
    parse_iso_date,
)
from greenledger.functions.text import folded
from greenledger.operators.parse import energy_typed, sales_typed, waste_typed
from greenledger.operators.waste import kept_waste, not_negative
from greenledger.session import store


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def nan_as_null_columns(df: DataFrame) -> DataFrame:
    """All double columns with NaN replaced by null."""
    return df.select(*[nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f.name) for f in df.schema.fields])


def digest(columns: list[str]) -> list[Column]:
    """128 bits that stand for the values of ``columns``, as two columns: rows compare by them without moving their texts."""
    # A hash skips nulls, so each value goes with a mark that tells whether it is there.
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("b"), *values).alias("_b")]


def unmatched_rows(read: DataFrame, source: DataFrame) -> DataFrame:
    """One row: ``rows`` of ``read``, and how many are left ``unmatched`` after pairing them one to one with equal rows of ``source``.

    Null equals null and NaN. Rows compare by :func:`digest`.
    """
    def digests(df: DataFrame, side: str) -> DataFrame:
        return nan_as_null_columns(df).select(*digest(df.columns), *(F.lit(int(side == s)).alias(s) for s in ("_read", "_source")))
    pairs = (digests(read, "_read").unionByName(digests(source.select(*read.columns), "_source")).groupBy("_a", "_b")
             .agg(F.sum("_read").alias("_read"), F.sum("_source").alias("_source")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return pairs.agg(total(F.col("_read")).alias("rows"),
                     total(F.greatest(F.col("_read") - F.col("_source"), F.lit(0))).alias("unmatched"))


def feed_exact_repeats(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """feed, rows, distinct_rows (over all columns), repeated_rows."""
    def one(name: str, df: DataFrame) -> DataFrame:
        groups = df.select(*digest(df.columns)).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
        return groups.agg(F.sum("_n").cast("long").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("feed"), F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated_rows"))
    return _union([one("sales", sales), one("waste", waste), one("energy", energy)])


def feed_duplicate_keys(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """Feed keys held by two or more rows, with how many distinct versions they have.

    Versions compare the typed business columns (dates parsed, measures as
    exact decimals, NaN as null), ignoring the landing columns. A first pass
    counts hashes of the keys; only rows whose hash occurs more than once are
    grouped by their key itself.
    """
    s = sales_typed(sales)
    w = waste_typed(waste)
    e = energy_typed(energy)

    def keyed(name: str, df: DataFrame, day: str, wh: str, product: str | None) -> DataFrame:
        business = [c for c in df.columns if c not in ("src_file", "arrived_at", day, wh, product)]
        keys = [F.col(day).alias("key_date"), F.col(wh).alias("warehouse_name"),
                (F.col(product) if product else F.lit(None).cast("string")).alias("product_name")]
        rows = df.select(*keys, F.struct(*business).alias("_v")).withColumn(
            "_hash", F.xxhash64("key_date", "warehouse_name", "product_name"))
        # Stored, so that Spark knows its size and broadcasts it while repeats are few.
        repeated = store(rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"),
                         "repeated-keys")
        return (rows.join(repeated, "_hash", "left_semi")
                .groupBy("key_date", "warehouse_name", "product_name")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_v").alias("versions"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("feed"), "key_date", "warehouse_name", "product_name",
                        "rows", "versions"))
    return _union([keyed("sales", s, "sale_date", "warehouse_name", "product_name"),
                   keyed("waste", w, "waste_date", "wh_name", "prod_name"),
                   keyed("energy", e, "energy_date", "location", None)])


def sales_missing_waste(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Sales rows with no kept waste row, and how many waste rows of any kind their key has."""
    s = sales_typed(sales)
    w = waste_typed(waste).select(F.col("waste_date").alias("sale_date"),
                                  F.col("wh_name").alias("warehouse_name"),
                                  F.col("prod_name").alias("product_name"), "waste_kg")
    keys = ["sale_date", "warehouse_name", "product_name"]
    any_rows = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("waste_rows_any"))
    kept_keys = w.where(F.col("waste_kg") >= 0).select(*keys)
    missing = s.join(kept_keys, keys, "left_anti")
    return (missing.join(any_rows, keys, "left")
            .select("sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name",
                    F.coalesce("waste_rows_any", F.lit(0)).cast("long").alias("waste_rows_any")))


def sales_missing_energy(sales: DataFrame, energy: DataFrame) -> DataFrame:
    """Sale days and warehouses without any energy reading, with their sales row counts."""
    s = sales_typed(sales).groupBy("sale_date", "warehouse_name").agg(
        F.count(F.lit(1)).alias("sales_rows"))
    e = energy_typed(energy).select(F.col("energy_date").alias("sale_date"),
                                    F.col("location").alias("warehouse_name"))
    return s.join(e, ["sale_date", "warehouse_name"], "left_anti")


def waste_without_sale(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Kept waste rows (not imputed) that match no sales row."""
    w = kept_waste(waste_typed(not_negative(waste)))
    s = sales_typed(sales).select(F.col("sale_date").alias("waste_date"),
                                  F.col("warehouse_name").alias("wh_name"),
                                  F.col("product_name").alias("prod_name"))
    return (w.join(s, ["waste_date", "wh_name", "prod_name"], "left_anti")
            .select("waste_date", "wh_name", "prod_name", "category",
                    F.col("waste_kg").cast("decimal(10,2)").alias("waste_kg"),
                    F.col("co2_kg").cast("decimal(10,4)").alias("co2_kg")))


def unknown_warehouses(sales: DataFrame, waste: DataFrame, energy: DataFrame,
                       meta: DataFrame) -> DataFrame:
    """Warehouse names of any feed missing from the lookup, with row counts per feed."""
    def per_name(df: DataFrame, col: str, feed: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("warehouse_name")).agg(
            F.count(F.lit(1)).alias("_n")).withColumn("_feed", F.lit(feed))
    names = _union([per_name(sales, "warehouse_name", "sales"), per_name(waste, "wh_name", "waste"),
                    per_name(energy, "location", "energy")])
    unknown = names.join(meta.select("warehouse_name"), "warehouse_name", "left_anti")

    def rows(feed: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_feed") == feed, F.col("_n"))), F.lit(0)).cast("long")
    return unknown.groupBy("warehouse_name").agg(rows("sales").alias("sales_rows"),
                                                 rows("waste").alias("waste_rows"),
                                                 rows("energy").alias("energy_rows"))


def calendar_grid(members: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` for every row of ``members``.

    The days are generated per member row with ``sequence`` and ``explode``,
    so the grid is built where the members are, without a cross join.
    """
    return members.select(F.explode(F.sequence(first_day, last_day)).alias("day"), *members.columns)


def missing_feed_cells(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """Grid cells (day x sold warehouse-product pair) that lack a row in some feed.

    The answer has about pairs x days rows, so feeds are matched per pair and
    month, with a bit for each day that has a row; only the matched months are
    spread out into days.
    """
    s = sales_typed(sales).select(F.col("sale_date").alias("day"), "warehouse_name", "product_name")
    w = waste_typed(waste).select(F.col("waste_date").alias("day"), F.col("wh_name").alias("warehouse_name"),
                                  F.col("prod_name").alias("product_name"))
    e = energy_typed(energy).select(F.col("energy_date").alias("day"), F.col("location").alias("warehouse_name"))

    def days_of_months(df: DataFrame, name: str) -> DataFrame:
        names = [c for c in df.columns if c != "day"]
        bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("day") - 1)
        return df.groupBy(F.trunc("day", "month").alias("month"), *names).agg(F.bit_or(bit).alias(name))

    first_day, last_day = s.agg(F.min("day")).scalar(), s.agg(F.max("day")).scalar()
    months = F.sequence(F.trunc(first_day, "month"), last_day, F.expr("INTERVAL 1 MONTH"))
    pairs = s.select("warehouse_name", "product_name").distinct()
    keys = ["month", "warehouse_name", "product_name"]
    matched = (pairs.select(F.explode(months).alias("month"), "*")
               .join(days_of_months(s, "has_sale"), keys, "left").join(days_of_months(w, "has_waste"), keys, "left")
               .join(days_of_months(e, "has_energy"), keys[:2], "left"))
    cells = calendar_grid(matched, F.greatest("month", first_day), F.least(F.last_day("month"), last_day))
    flags = [(F.bit_get(F.coalesce(c, F.lit(0)), F.datediff("day", "month")) == 1).alias(c)
             for c in ("has_sale", "has_waste", "has_energy")]
    out = cells.select("day", "warehouse_name", "product_name", *flags)
    return out.where(~(F.col("has_sale") & F.col("has_waste") & F.col("has_energy")))


def co2_estimate(waste: DataFrame, factors: DataFrame) -> DataFrame:
    """Kept waste rows with CO2 estimated from the category's emission factor.

    The factor table has one row per product category (a short, fixed list),
    so it is broadcast.
    """
    w = kept_waste(waste_typed(not_negative(waste)))
    f = F.broadcast(factors.select("category",
                                   exact_decimal(F.col("kg_co2_per_kg"), 18, 6, "kg_co2_per_kg")
                                   .alias("_factor")))
    joined = w.join(f, "category", "left")
    estimate = F.round(F.col("waste_kg") * F.col("_factor"), 4).cast("decimal(12,4)")
    return joined.select("waste_date", "wh_name", "prod_name", "category",
                         F.col("waste_kg").cast("decimal(10,2)").alias("waste_kg"),
                         F.col("co2_kg").cast("decimal(10,4)").alias("co2_kg"),
                         estimate.alias("estimated_co2_kg"), "_factor")


def co2_report_deviation(waste: DataFrame, factors: DataFrame, low: float = 0.8,
                         high: float = 1.2) -> DataFrame:
    """Waste rows whose reported CO2 is below ``low`` or above ``high`` times the estimate."""
    est = co2_estimate(waste, factors).where(
        (F.col("waste_kg") > 0) & F.col("co2_kg").isNotNull() & F.col("estimated_co2_kg").isNotNull())
    ratio = (F.col("co2_kg").cast("double")
             / (F.col("waste_kg") * F.col("_factor")).cast("double"))
    return (est.withColumn("ratio", ratio).where((F.col("ratio") < low) | (F.col("ratio") > high))
            .select("waste_date", "wh_name", "prod_name", "category", "waste_kg", "co2_kg", "ratio"))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two longs, rounded half away from zero, as a long."""
    n, d = (F.abs(x.cast("decimal(20,0)")) for x in (numerator, denominator))
    q = ((n * 2 + d - (n * 2 + d) % (d * 2)) / (d * 2)).cast("long")
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -q).otherwise(q)


def implied_unit_price(sales: DataFrame) -> DataFrame:
    """Per product: units, least and greatest row price, volume-weighted average price."""
    s = sales_typed(sales).where(F.col("revenue").isNotNull())
    cents = (F.col("revenue") * 100).cast("long")
    priced = s.select("product_id", "units_sold", cents.alias("_cents"),
                      round_ratio(cents, F.col("units_sold").cast("long")).alias("_price"))
    agg = priced.groupBy("product_id").agg(
        F.sum("units_sold").cast("long").alias("units"), F.min("_price").alias("_min"),
        F.max("_price").alias("_max"), F.sum("_cents").alias("_cents"))
    avg = round_ratio(F.col("_cents") * 100, F.col("units"))
    return agg.select(
        "product_id", "units",
        (F.col("_min").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("min_price"),
        (F.col("_max").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("max_price"),
        (avg.cast("decimal(24,0)") / 10000).cast("decimal(14,4)").alias("avg_price"))


def feed_date_roundtrip(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """Distinct raw date texts per feed, parsed and written back canonically."""
    def one(name: str, df: DataFrame, col: str, parse, canonical: str) -> DataFrame:
        raw = df.select(F.col(col).alias("raw_date")).distinct()
        parsed = raw.withColumn("parsed", parse(F.col("raw_date")))
        rendered = F.date_format("parsed", canonical)
        return parsed.select(F.lit(name).alias("feed"), "raw_date", "parsed",
                             rendered.alias("rendered"), (F.col("raw_date") == rendered).alias("same"))
    return _union([one("sales", sales, "date", parse_iso_date, ISO_FORMAT),
                   one("waste", waste, "trans_date", parse_compact_date, COMPACT_FORMAT),
                   one("energy", energy, "report_date", parse_day_first_date, DAY_FIRST_CANONICAL)])


def late_arrival_report(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """feed, lag_days (landing day minus event day), rows."""
    def one(name: str, df: DataFrame, day: Column) -> DataFrame:
        lag = F.datediff(F.to_date("arrived_at"), day).cast("int")
        return (df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("feed"), "lag_days", "rows"))
    return _union([one("sales", sales, parse_iso_date(F.col("date"))),
                   one("waste", waste, parse_compact_date(F.col("trans_date"))),
                   one("energy", energy, parse_day_first_date(F.col("report_date")))])


def energy_allocation_by_sold_count(sales: DataFrame, energy: DataFrame) -> DataFrame:
    """Each non-null reading split over the sales rows of its warehouse and day."""
    counts = sales_typed(sales).groupBy(F.col("sale_date").alias("energy_date"),
                                        F.col("warehouse_name").alias("location")).agg(
        F.count(F.lit(1)).alias("sales_rows"))
    e = energy_typed(energy).where(F.col("energy_kwh").isNotNull())
    joined = e.join(counts, ["energy_date", "location"])
    per_row = round_ratio((F.col("energy_kwh") * 10000).cast("long"), F.col("sales_rows"))
    return joined.select("energy_date", "location",
                         F.col("energy_kwh").cast("decimal(10,2)").alias("energy_kwh"), "sales_rows",
                         (per_row.cast("decimal(24,0)") / 10000).cast("decimal(10,4)").alias("kwh_per_row"))


def product_category_conflicts(reconciled: DataFrame, stored: DataFrame) -> DataFrame:
    """Products with several feed categories, or one that differs from the stored category.

    The per-product set holds distinct category texts only, a handful per product.
    """
    cats = reconciled.groupBy("product_id").agg(
        F.array_sort(F.collect_set("category")).alias("feed_categories"))
    joined = cats.join(stored.select("product_id", F.col("category").alias("stored_category")),
                       "product_id", "left")
    differs = F.exists("feed_categories", lambda c: c != F.col("stored_category"))
    return joined.where((F.size("feed_categories") >= 2)
                        | (F.col("stored_category").isNotNull() & differs)).select(
        "product_id", "feed_categories", "stored_category")


def near_miss_names(sales: DataFrame, waste: DataFrame, energy: DataFrame) -> DataFrame:
    """Waste and energy names that miss the exact join with sales but match after folding."""
    def candidates(df: DataFrame, col: str, feed: str, kind: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("raw_name")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), F.lit(col).alias("column_name"), F.lit(kind).alias("_kind"),
            "raw_name", "rows")
    cands = _union([candidates(waste, "wh_name", "waste", "warehouse"),
                    candidates(waste, "prod_name", "waste", "product"),
                    candidates(energy, "location", "energy", "warehouse")])
    names = _union([
        sales.select(F.lit("warehouse").alias("_kind"), F.col("warehouse_name").alias("sales_name")),
        sales.select(F.lit("product").alias("_kind"), F.col("product_name").alias("sales_name")),
    ]).distinct()
    missed = cands.join(names.withColumnRenamed("sales_name", "raw_name"), ["_kind", "raw_name"],
                        "left_anti")
    folded_missed = missed.withColumn("_folded", folded(F.col("raw_name")))
    folded_names = names.withColumn("_folded", folded(F.col("sales_name")))
    matched = folded_missed.join(folded_names, ["_kind", "_folded"])
    return matched.groupBy("feed", "column_name", "raw_name").agg(
        F.min("sales_name").alias("sales_name"), F.max("rows").alias("rows"))


def fact_grain_duplicates(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Day, location and product combinations held by more than one fact."""
    f = facts.join(F.broadcast(dim_date.select("date_id", "full_date")), "date_id")
    return (f.groupBy("full_date", "location_id", "product_id")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .where(F.col("facts") > 1))


def sales_latest_version(sales: DataFrame) -> DataFrame:
    """One row per sales key (day, warehouse name, product name): its latest version.

    Later files carry corrections, so the version that landed last wins
    (ties broken by landing file, units, revenue, warehouse and product id, highest first).
    ``versions`` counts the rows the key had, repeats included.
    """
    s = sales_typed(sales)
    cols = [c for c in s.columns]
    order = F.struct("arrived_at", "src_file", "units_sold", "revenue", "warehouse_id", "product_id")
    latest = s.groupBy("sale_date", "warehouse_name", "product_name").agg(
        F.max_by(F.struct(*cols), order).alias("_v"), F.count(F.lit(1)).alias("versions"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) for c in cols], "versions").select(
        "sale_date", "warehouse_id", "warehouse_name", "product_id", "product_name", "units_sold",
        F.col("revenue").cast("decimal(12,2)").alias("revenue"), "src_file", "arrived_at", "versions")


def category_spelling_variants(waste: DataFrame, factors: DataFrame) -> DataFrame:
    """Waste categories missing from the factor table that match one of its categories
    when case is ignored, with their row counts.

    Such rows get no emission estimate and form their own median group.
    """
    used = waste.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"))
    known = factors.select(F.col("category").alias("factor_category"))
    unknown = used.join(known, used.category == known.factor_category, "left_anti")
    return (unknown.join(F.broadcast(known), F.lower(unknown.category) == F.lower(known.factor_category))
            .select("category", "factor_category", "rows"))
