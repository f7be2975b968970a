"""Jobs without reference SQL, checked by brute force or by their stated laws."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from compare import FEED_TABLES, row_counter
from greenledger import jobs
from greenledger.functions.text import fold_text
from greenledger.operators import diagnostics, quality
from greenledger.plans.star import STAR_PREFIX_SQL
from greenledger.schemas import ENERGY_FEED, SALES_FEED, WASTE_FEED


def duck(folder: str, overrides: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name}_raw AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name in FEED_TABLES:
        body = (overrides or {}).get(name, f"SELECT * FROM {name}_raw")
        con.execute(f"CREATE VIEW {name} AS {body}")
    return con


def test_near_miss_names_against_brute_force(spark):
    # Made-up names: trailing space, upper case, decomposed accent, and one true miss.
    sales = spark.createDataFrame([
        ("2025-01-01", 1, "Quarry Dock", 1, "Shirt", 1, 1.0, "f", None),
        ("2025-01-01", 2, "Café Depot", 2, "Straße Mug", 1, 1.0, "f", None)], SALES_FEED)
    waste_names = [("Quarry Dock ", "shirt"), ("SEATTLE HUB", "Shirt"), ("Café Depot", "STRASSE MUG"),
                   ("Nowhere", "Shirt"), ("Quarry Dock", "Shirt")]
    waste = spark.createDataFrame([("20250101", w, p, "Apparel", 1.0, 1.0, "f", None) for w, p in waste_names],
                                  WASTE_FEED)
    energy = spark.createDataFrame([("1/1/2025", "seattle hub", None, 1.0, 1.0, None, "f", None)], ENERGY_FEED)
    got = {(r["feed"], r["column_name"], r["raw_name"]): (r["sales_name"], r["rows"])
           for r in diagnostics.near_miss_names(sales, waste, energy).collect()}

    sales_names = {"warehouse": ["Quarry Dock", "Café Depot"], "product": ["Shirt", "Straße Mug"]}
    candidates = Counter([("waste", "wh_name", w) for w, _ in waste_names]
                         + [("waste", "prod_name", p) for _, p in waste_names]
                         + [("energy", "location", "seattle hub")])
    expected = {}
    for (feed, column, raw), rows in candidates.items():
        kind = "product" if column == "prod_name" else "warehouse"
        if raw in sales_names[kind]:
            continue
        matches = sorted(n for n in sales_names[kind] if fold_text(n) == fold_text(raw))
        if matches:
            expected[(feed, column, raw)] = (matches[0], rows)
    assert got == expected
    assert ("waste", "prod_name", "STRASSE MUG") in got  # full case folding: sharp s


def test_co2_report_deviation_against_brute_force(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    got = row_counter((r["waste_date"], r["wh_name"], r["prod_name"], r["category"], r["waste_kg"], r["co2_kg"])
                      for r in jobs.co2_report_deviation(spark, folder).collect())
    con = duck(folder)
    factors = dict(con.execute("SELECT category, kg_co2_per_kg FROM emission_factors").fetchall())
    rows = con.execute("SELECT strptime(trans_date, '%Y%m%d')::DATE, wh_name, prod_name, category, waste_kg, co2_kg "
                       "FROM waste_feed").fetchall()
    expected, borderline = [], []
    for day, wh, prod, cat, waste, co2 in rows:
        if waste is None or math.isnan(waste) or co2 is None or math.isnan(co2) or cat not in factors:
            continue
        w, c, f = Decimal(repr(waste)), Decimal(repr(co2)), Decimal(repr(factors[cat]))
        if w <= 0:
            continue
        ratio = c / (w * f)
        row = (day, wh, prod, cat, w.quantize(Decimal("0.01")), c.quantize(Decimal("0.0001")))
        if abs(ratio - Decimal("0.8")) < Decimal("0.0001") or abs(ratio - Decimal("1.2")) < Decimal("0.0001"):
            borderline.append(row)
        elif ratio < Decimal("0.8") or ratio > Decimal("1.2"):
            expected.append(row)
    extra = got - row_counter(expected)
    assert not (row_counter(expected) - got)
    assert not (extra - row_counter(borderline))


def test_approximate_median_rank_bound_on_real_feed(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    approx = {r["category"]: (r["median_co2_kg"], r["n_values"])
              for r in jobs.co2_median_approx(spark, folder).collect()}
    con = duck(folder)
    values = {}
    for cat, co2 in con.execute(
            "SELECT category, CAST(co2_kg AS DECIMAL(18,4)) FROM waste_feed WHERE category IS NOT NULL "
            "AND NOT isnan(waste_kg) AND waste_kg >= 0 AND co2_kg IS NOT NULL AND NOT isnan(co2_kg)").fetchall():
        values.setdefault(cat, []).append(co2)
    for cat, (median, n) in approx.items():
        v = values.get(cat, [])
        assert n == len(v)
        if n:
            below = sum(1 for x in v if x < median)
            above = sum(1 for x in v if x > median)
            assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


def test_fact_rows_are_the_reconciled_rows_numbered(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    facts = jobs.build_fact_rows(spark, folder)
    rows = facts.collect()
    assert sorted(r["fact_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert len({r["created_at"] for r in rows}) == 1
    cols = ["date_id", "location_id", "product_id", "units_sold", "revenue", "co2_kg", "energy_kwh", "waste_kg"]
    expected = duck(folder).execute(STAR_PREFIX_SQL + f" SELECT {', '.join(cols)} FROM facts").fetchall()
    assert row_counter(tuple(r[c] for c in cols) for r in rows) == row_counter(expected)


def test_restated_facts_match_two_loads_by_brute_force(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    got = row_counter(jobs.fact_restate_late_rows(spark, folder).collect())
    cutoff = "TIMESTAMP '2025-07-01 00:00:00'"
    select = ("SELECT d.full_date, f.location_id, f.product_id, f.units_sold, f.revenue, f.co2_kg, "
              "f.energy_kwh, f.waste_kg FROM facts f JOIN dim_date d ON f.date_id = d.date_id")
    early = {t: f"SELECT * FROM {t}_raw WHERE arrived_at < {cutoff}" for t in ("sales_feed", "waste_feed", "energy_feed")}
    first = duck(folder, early).execute(STAR_PREFIX_SQL + " " + select).fetchall()
    touched_sql = (f"SELECT strptime(date, '%Y-%m-%d')::DATE FROM sales_feed_raw WHERE arrived_at >= {cutoff} "
                   f"UNION SELECT strptime(trans_date, '%Y%m%d')::DATE FROM waste_feed_raw WHERE arrived_at >= {cutoff} "
                   f"UNION SELECT strptime(report_date, '%d/%m/%Y')::DATE FROM energy_feed_raw WHERE arrived_at >= {cutoff}")
    touched = {r[0] for r in duck(folder).execute(touched_sql).fetchall()}
    again = duck(folder, {"sales_feed": f"SELECT * FROM sales_feed_raw WHERE strptime(date, '%Y-%m-%d')::DATE "
                                        f"IN ({touched_sql})"}).execute(STAR_PREFIX_SQL + " " + select).fetchall()
    expected = [r for r in first if r[0] not in touched] + list(again)
    assert got == row_counter(expected)


def test_star_checks_pass_on_clean_load(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    checks = {r["check_name"]: r["violations"] for r in jobs.star_integrity_check(spark, folder).collect()}
    assert len(checks) == 10 and set(checks.values()) == {0}
    assert jobs.column_rule_violations(spark, folder).count() == 0


def test_column_rules_report_long_and_missing_values(spark):
    dim = spark.createDataFrame([(1, "x" * 101, "c", "US", "r"), (2, None, "c", "US", "r")],
                                "location_id long, warehouse_name string, city string, country string, region string")
    facts = spark.createDataFrame([(1, None, 1, 1, Decimal("12345678901.00"), Decimal("0"), Decimal("0"), Decimal("0"))],
                                  "date_id int, location_id long, product_id long, units_sold int, revenue decimal(18,2), "
                                  "co2_kg decimal(18,4), energy_kwh decimal(18,4), waste_kg decimal(18,4)")
    got = {(r["table_name"], r["column_name"], r["rule"]): r["rows"] for r in quality.column_rule_violations(
        spark, {"dim_location": dim, "fact_sustainability": facts}).collect()}
    assert got == {("dim_location", "warehouse_name", "max_length"): 1,
                   ("dim_location", "warehouse_name", "not_null"): 1,
                   ("fact_sustainability", "location_id", "not_null"): 1,
                   ("fact_sustainability", "revenue", "range"): 1}


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_incremental_job_equals_fact_rows(spark, test_data_dir, tables):
    folder = f"{test_data_dir}/{tables}"
    got = row_counter(jobs.incremental_sales_load(spark, folder).collect())
    select = ("SELECT d.full_date, f.location_id, f.product_id, f.units_sold, f.revenue, f.co2_kg, "
              "f.energy_kwh, f.waste_kg FROM facts f JOIN dim_date d ON f.date_id = d.date_id")
    assert got == row_counter(duck(folder).execute(STAR_PREFIX_SQL + " " + select).fetchall())


def test_waste_monitor_job_matches_grouping(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    got = row_counter(jobs.rejected_waste_per_file(spark, folder).collect())
    expected = duck(folder).execute(
        "SELECT src_file, min(arrived_at), COUNT(*), COUNT(*) FILTER (WHERE waste_kg < 0), "
        "COUNT(*) FILTER (WHERE waste_kg IS NULL OR isnan(waste_kg)), "
        "COUNT(*) FILTER (WHERE co2_kg IS NULL OR isnan(co2_kg)) FROM waste_feed GROUP BY 1").fetchall()
    assert got == row_counter(expected)


def test_exact_repeats_group_rows_without_moving_their_texts(spark):
    # Made-up readings: two copies, a null and an empty text, and equal texts in other columns.
    rows = [("1/1/2025", "Dock", None, 1.0, None, "a", "f", None), ("1/1/2025", "Dock", None, 1.0, None, "a", "f", None),
            ("1/1/2025", "Dock", "a", 1.0, None, None, "f", None), ("1/1/2025", "Dock", "", 1.0, None, "a", "f", None),
            ("1/1/2025", "Dock", None, 0.0, None, "a", "f", None), ("1/1/2025", "Dock", None, -0.0, None, "a", "f", None),
            ("1/1/2025", "Dock", None, math.nan, None, "a", "f", None), ("1/1/2025", "Dock", None, None, 1.0, "a", "f", None)]
    found = diagnostics.feed_exact_repeats(spark.createDataFrame([], SALES_FEED), spark.createDataFrame([], WASTE_FEED),
                                           spark.createDataFrame(rows, ENERGY_FEED))
    assert {tuple(r) for r in found.collect()} == {("sales", 0, 0, 0), ("waste", 0, 0, 0), ("energy", 8, 6, 2)}
    exchanges = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in x]
    assert exchanges and not [x for x in exchanges if "location" in x]


def made_up_feeds(spark, sold: list[tuple], wasted: list[tuple], metered: list[tuple]):
    """Feeds of made-up rows: (day, product, units) sold, (day, product) wasted and (day,) metered, all at one warehouse."""
    return (spark.createDataFrame([(d, 1, "Dock", 1, p, n, 1.0, "f", None) for d, p, n in sold], SALES_FEED),
            spark.createDataFrame([(d, "Dock", p, "Toys", 1.0, 1.0, "f", None) for d, p in wasted], WASTE_FEED),
            spark.createDataFrame([(d, "Dock", None, 1.0, 1.0, None, "f", None) for (d,) in metered], ENERGY_FEED))


def test_duplicate_keys_move_only_rows_whose_key_repeats(spark):
    found = diagnostics.feed_duplicate_keys(*made_up_feeds(
        spark, [("2025-01-01", "Mug", 1), ("2025-01-01", "Mug", 2), ("2025-01-01", "Mug", 2), ("2025-01-02", "Mug", 1)],
        [("20250101", "Mug"), ("20250101", "Kite")], [("1/1/2025",), ("01/01/2025",)]))
    assert sorted((r["feed"], str(r["key_date"]), r["product_name"], r["rows"], r["versions"]) for r in found.collect()) == [
        ("energy", "2025-01-01", None, 2, 1), ("sales", "2025-01-01", "Mug", 3, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 3


def test_missing_cells_match_feeds_per_month(spark):
    found = diagnostics.missing_feed_cells(*made_up_feeds(
        spark, [("2025-01-30", "Mug", 1), ("2025-01-31", "Mug", 1), ("2025-03-01", "Mug", 1)],
        [("20250131", "Mug"), ("20250201", "Mug"), ("20250301", "Mug")], [("31/1/2025",), ("28/2/2025",)]))
    flags = {str(r["day"]): (r["has_sale"], r["has_waste"], r["has_energy"]) for r in found.collect()}
    assert len(flags) == found.count() == 30  # 31 days, of which January 31 lacks nothing
    assert {d: f for d, f in flags.items() if any(f)} == {
        "2025-01-30": (True, False, False), "2025-02-01": (False, True, False),
        "2025-02-28": (False, False, True), "2025-03-01": (True, True, False)}
    assert "hashpartitioning(day" not in found._jdf.queryExecution().executedPlan().toString()
