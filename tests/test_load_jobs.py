"""Job-level checks of the load scenarios and the category-conflict report at sf0.001."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import FEED_TABLES
from greenledger import jobs
from greenledger.plans.star import STAR_PREFIX_SQL


@pytest.fixture(scope="module")
def folder(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="module")
def expected(folder) -> dict[str, int]:
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    counts = con.execute(STAR_PREFIX_SQL + """
        SELECT (SELECT COUNT(*) FROM dim_location), (SELECT COUNT(*) FROM dim_product),
               (SELECT COUNT(*) FROM dim_date), (SELECT COUNT(*) FROM facts),
               (SELECT COUNT(*) FROM waste_feed WHERE waste_kg < 0)""").fetchall()[0]
    return dict(zip(["dim_location", "dim_product", "dim_date", "facts", "negative"], counts))


def rows(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_etl_from_files_log_row(spark, folder, expected):
    row = jobs.etl_from_files(spark, folder).first()
    assert (row["log_id"], row["status"], row["source"], row["mode"]) == (1, "SUCCESS", "all_sources", "append")
    assert row["records_processed"] == expected["facts"]
    assert row["records_failed"] == expected["negative"]
    assert row["message"] == f"Loaded {expected['facts']} fact records"


def test_published_view_hides_the_failed_run(spark, folder, expected):
    got = rows(jobs.published_star_view(spark, folder))
    assert got["fact_sustainability"] == (2 * expected["facts"],)
    assert got["etl_log"] == (3,)
    for t in ("dim_location", "dim_product", "dim_date"):
        assert got[t] == (expected[t],)


def test_append_rerun_doubles_facts_only(spark, folder, expected):
    got = rows(jobs.fact_append_rerun(spark, folder))
    assert got["fact_sustainability"] == (2 * expected["facts"],)
    assert got["etl_log"] == (2,)
    assert got["dim_date"] == (expected["dim_date"],)


def test_replace_rerun_restarts_fact_ids(spark, folder, expected):
    got = rows(jobs.fact_replace_rerun(spark, folder))
    assert got["fact_sustainability"] == (expected["facts"], expected["facts"])
    assert got["etl_log"] == (2, 2)
    assert got["dim_date"] == (expected["dim_date"], expected["dim_date"])


def test_audit_log_has_success_then_failure(spark, folder, expected):
    log = jobs.etl_audit_log(spark, folder).orderBy("log_id").collect()
    assert [(r["log_id"], r["status"]) for r in log] == [(1, "SUCCESS"), (2, "FAILED")]
    assert (log[1]["records_processed"], log[1]["records_failed"]) == (0, 0)
    assert log[1]["run_time"] >= log[0]["run_time"]


def test_stage_counts_obey_their_laws(spark, folder, expected):
    got = {r["stage"]: r["rows"] for r in jobs.stage_row_counts(spark, folder).collect()}
    assert got["waste_negative"] + got["waste_missing"] + got["waste_kept"] == got["extracted_waste"]
    assert got["merged"] == got["loaded"] == got["exported"] == expected["facts"]
    assert got["merged"] >= got["extracted_sales"]
    assert got["waste_negative"] == expected["negative"]


def test_trend_from_sums_has_all_co2_of_the_restated_facts(spark, folder):
    trend = jobs.co2_trend_after_restatement(spark, folder)
    facts = jobs.fact_restate_late_rows(spark, folder)
    monthly = facts.groupBy(F.year("full_date"), F.month("full_date")).agg(F.sum("co2_kg"))
    assert sorted(map(tuple, trend.groupBy("year", "month").agg(F.sum("co2_kg")).collect())) == sorted(map(tuple, monthly.collect()))


def test_category_conflicts_against_brute_force(spark, folder):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    reconciled = con.execute(STAR_PREFIX_SQL + " SELECT product_id, category FROM reconciled").fetchall()
    stored = dict(con.execute("SELECT product_id, category FROM stored_products").fetchall())
    cats: dict[int, set] = {}
    for pid, cat in reconciled:
        cats.setdefault(pid, set())
        if cat is not None:
            cats[pid].add(cat)
    expected = {}
    for pid, found in cats.items():
        feed = sorted(found)
        s = stored.get(pid)
        if len(feed) >= 2 or (s is not None and any(c != s for c in feed)):
            expected[pid] = (feed, s)
    got = {r["product_id"]: (list(r["feed_categories"]), r["stored_category"])
           for r in jobs.product_category_conflicts(spark, folder).collect()}
    assert got == expected
