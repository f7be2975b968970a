"""Whole jobs over the small hand-checked feeds, stored as a folder of tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import feeds
from greenledger import jobs
from greenledger.plans.user_sql import RefusedStatement
from greenledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    f = feeds(spark)
    for name, rows in (("sales_feed", f.sales), ("waste_feed", f.waste), ("energy_feed", f.energy), ("warehouse_meta", f.meta)):
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def logged(rows):
    return [(r.log_id, r.source, r.mode, r.status, r.records_processed, r.records_failed) for r in sorted(rows.collect(), key=lambda r: r.log_id)]


def test_reload_fails_until_every_location_is_stored(spark, tables):
    assert logged(jobs.etl_from_raw_zone(spark, tables)) == [
        (1, "mongodb_atlas", "replace", "FAILED", 0, 0), (2, "all_sources", "append", "SUCCESS", 8, 2), (3, "mongodb_atlas", "replace", "SUCCESS", 8, 2)]


def test_staged_run_fails_until_every_location_is_stored(spark, tables):
    assert logged(jobs.staged_daily_run(spark, tables)) == [
        (1, "airflow_dag", "append", "FAILED", 0, 0), (2, "all_sources", "append", "SUCCESS", 8, 2), (3, "airflow_dag", "append", "SUCCESS", 8, 2)]


def test_landed_and_written_feeds_come_back_whole(spark, tables):
    sizes = {"sales": 8, "waste": 8, "energy": 5}
    assert {r[0].split("_")[-1]: r[1] for r in jobs.raw_zone_landing(spark, tables).collect()} == sizes
    assert {r.collection.split("_")[-1]: (r.rows, r.unmatched) for r in jobs.raw_zone_roundtrip(spark, tables).collect()} == {k: (n, 0) for k, n in sizes.items()}
    assert {r.feed: (r.rows, r.unmatched) for r in jobs.feed_csv_roundtrip(spark, tables).collect()} == {k: (n, 0) for k, n in sizes.items()}


def test_bad_date_on_a_rejected_waste_row_fails_reconciliation(spark, tables, scratch):
    f = feeds(spark)
    bad = F.when(F.col("waste_kg") == -2, "2025-13-01").otherwise(F.col("trans_date"))
    for name, rows in (("sales_feed", f.sales), ("waste_feed", f.waste.withColumn("trans_date", bad)), ("energy_feed", f.energy), ("warehouse_meta", f.meta)):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(Exception, match="2025-13-01"):
        jobs.reconcile_feeds(spark, scratch).collect()


def test_user_sql_reads_the_star(spark, tables):
    rows = jobs.warehouse_sql_query(spark, tables, """
        WITH big AS (SELECT * FROM fact_sustainability WHERE units_sold >= (SELECT AVG(units_sold) FROM fact_sustainability))
        SELECT p.product_name, SUM(b.units_sold) AS units, rank() OVER (ORDER BY SUM(b.units_sold) DESC) AS place
        FROM big b JOIN dim_product p ON p.product_id = b.product_id GROUP BY p.product_name ORDER BY place""").collect()
    assert [tuple(r) for r in rows] == [("Bottle", 20, 1), ("Shirt", 17, 2)]
    assert jobs.warehouse_sql_query(spark, tables).count() > 0


@pytest.mark.parametrize("statement", [
    "DROP TABLE dim_date", "INSERT INTO dim_date SELECT * FROM dim_date", "CREATE TABLE x AS SELECT 1", "SET spark.sql.ansi.enabled = false",
    "SELECT * FROM parquet.`/etc`", "SELECT * FROM IDENTIFIER('parquet.`/etc`')", "SELECT * FROM other", "SELECT * FROM default.dim_date",
    "SELECT * FROM dim_date WHERE EXISTS (SELECT 1 FROM csv.`/etc/passwd`)", "WITH x AS (SELECT * FROM text.`/etc`) SELECT * FROM x",
    "SELECT java_method('java.lang.System', 'exit', 1)", "SELECT /* */ `reflect`('java.lang.Runtime', 'getRuntime')",
    "SELECT date_id FROM dim_date ORDER BY try_reflect('java.lang.System', 'gc')", "SELECT IDENTIFIER('reflect')('java.lang.System', 'gc')",
    "SELECT TRANSFORM(date_id) USING 'cat' FROM dim_date", "SELECT own_function(1)", "SELECT * FROM range(3)", "EXECUTE IMMEDIATE 'DROP TABLE dim_date'",
])
def test_other_statements_are_refused(spark, scratch, statement):
    with pytest.raises(RefusedStatement):
        Warehouse(spark, scratch).query(statement)
