"""Dense ids, first-row choices and insert-only merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from greenledger.operators import dimensions as dims, quality
from greenledger.operators.facts import with_dense_ids


def test_dense_ids_cover_one_to_n(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") * 3).checkpoint(eager=True)
    ids = [r[0] for r in with_dense_ids(df, "fid", 10).select("fid").collect()]
    assert sorted(ids) == list(range(11, 1011))


def test_dense_ids_on_empty_input(spark):
    df = spark.range(0).checkpoint(eager=True)
    assert with_dense_ids(df, "fid", 0).count() == 0


def test_new_dates_numbered_after_existing(spark):
    existing = dims.dim_date_rows(spark.createDataFrame(
        [(dt.date(2025, 1, 5),), (dt.date(2025, 1, 9),)], "full_date date"))
    incoming = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 9),), (dt.date(2025, 2, 1),)],
                                     "full_date date")
    new = {r["full_date"]: r["date_id"] for r in dims.new_dates(existing, incoming).collect()}
    # Late dates earlier than stored ones still get ids after the current maximum.
    assert new == {dt.date(2025, 1, 1): 3, dt.date(2025, 2, 1): 4}


def test_first_id_per_name_and_listed_only(spark):
    rows = [(dt.date(2025, 1, 2), 7, "North", 1), (dt.date(2025, 1, 1), 8, "North", 5),
            (dt.date(2025, 1, 1), 6, "North", 5), (dt.date(2025, 1, 1), 3, "Ghost", 1)]
    sales = spark.createDataFrame(rows, "sale_date date, warehouse_id long, warehouse_name string, product_id long")
    first = {r["warehouse_name"]: (r["first_id"], r["id_count"]) for r in dims.first_id_per_name(sales).collect()}
    assert first == {"North": (6, 3), "Ghost": (3, 1)}
    meta = spark.createDataFrame([("North", "Nville", "N", "US")], "warehouse_name string, city string, region string, country string")
    listed = dims.dim_location_listed_only(sales, meta).collect()
    assert [(r["location_id"], r["warehouse_name"]) for r in listed] == [(6, "North")]


def test_product_first_row_prefers_text_over_null_on_ties(spark):
    rows = [(dt.date(2025, 1, 1), 1, 10, "P", None), (dt.date(2025, 1, 1), 1, 10, "P", "Toys"),
            (dt.date(2025, 1, 2), 1, 11, "Q", None), (dt.date(2025, 1, 3), 1, 11, "Q", "Garden")]
    rec = spark.createDataFrame(rows, "sale_date date, warehouse_id long, product_id long, product_name string, category string")
    got = {r["product_id"]: r["category"] for r in dims.dim_product(rec).collect()}
    assert got == {10: "Toys", 11: None}
    preferred = {r["product_id"]: r["category"] for r in dims.dim_product_prefer_category(rec).collect()}
    assert preferred == {10: "Toys", 11: "Garden"}


def test_product_merge_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "Old name", None, "Sub")], "product_id long, product_name string, category string, subcategory string")
    incoming = spark.createDataFrame([(1, "New name", "Toys", None), (2, "Two", "Garden", None)], stored.schema)
    merged = dims.merge_products(stored, incoming)
    assert sorted(map(tuple, merged.collect())) == [(1, "Old name", None, "Sub"), (2, "Two", "Garden", None)]
    again = dims.merge_products(merged, incoming)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_first_days_hold_the_first_row_of_each_product(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [(day(2), 1, "Dock", 7, "Mug", "Toys"), (day(2), 1, "Dock", 7, "Mug", None), (day(3), 1, "Dock", 7, "Cup", "Toys"),
            (day(3), 2, "Pier", 8, "Kite", None), (day(5), 1, "Dock", 8, "Kite", "Toys")]
    rec = spark.createDataFrame(rows, "sale_date date, warehouse_id long, warehouse_name string, product_id long, product_name string, category string")
    first = dims.on_first_day(rec, "product_id")
    assert sorted(r["sale_date"].day for r in first.collect()) == [2, 2, 3]
    assert {tuple(r) for r in dims.dim_product(first).collect()} == {tuple(r) for r in dims.dim_product(rec).collect()}


def test_repeated_numbers_are_found_from_one_row_per_64(spark):
    ids = [*range(-200, 1000), 5, 5, 64, -64, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "fact_id long").coalesce(1)
    assert quality.duplicate_numbers(df, "fact_id").first()[0] == quality.duplicate_rows(df, "fact_id").first()[0] == 7
    assert quality.duplicate_numbers(df.where("fact_id > 64"), "fact_id").first()[0] == 0
