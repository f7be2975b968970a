"""Publishing semantics: all-or-nothing runs, append and replace, reruns, audit rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from greenledger.plans.load import LoadOptions, StarIntegrityError, load_star
from greenledger.plans.warehouse import Warehouse


class Stop(RuntimeError):
    pass


def stop_after(stage_name):
    def hook(stage):
        if stage == stage_name:
            raise Stop(f"stopped after {stage}")
    return hook


def counts(wh: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["rows"] for r in wh.row_counts().collect()}


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/star")
    wh.create()
    return wh


def test_one_run_publishes_everything(spark, warehouse):
    log = load_star(spark, warehouse, golden.feeds(spark)).collect()
    assert [(r["log_id"], r["status"], r["records_processed"], r["records_failed"], r["message"], r["mode"])
            for r in log] == [(1, "SUCCESS", 8, 2, "Loaded 8 fact records", "append")]
    assert counts(warehouse) == {"dim_location": 3, "dim_product": 3, "dim_date": 3,
                                 "fact_sustainability": 8, "etl_log": 1}
    ids = sorted(r[0] for r in warehouse.visible("fact_sustainability").select("fact_id").collect())
    assert ids == list(range(1, 9))


def test_failed_run_is_invisible_and_logged(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark))
    with pytest.raises(Stop):
        load_star(spark, warehouse, golden.feeds(spark), on_stage=stop_after("facts"))
    load_star(spark, warehouse, golden.feeds(spark))
    assert counts(warehouse)["fact_sustainability"] == 16
    statuses = [r["status"] for r in warehouse.visible("etl_log").orderBy("log_id").collect()]
    assert statuses == ["SUCCESS", "FAILED", "SUCCESS"]
    failed = warehouse.visible("etl_log").where(F.col("status") == "FAILED").first()
    assert (failed["records_processed"], failed["records_failed"]) == (0, 0)
    assert "stopped after facts" in failed["message"]


def test_rerun_of_successful_run_adds_nothing(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark), run_id="r1")
    load_star(spark, warehouse, golden.feeds(spark), run_id="r1")
    assert counts(warehouse)["fact_sustainability"] == 8
    assert counts(warehouse)["etl_log"] == 1


def test_append_then_replace(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark))
    load_star(spark, warehouse, golden.feeds(spark))
    dims_before = {t: sorted(map(tuple, warehouse.visible(t).collect()))
                   for t in ("dim_location", "dim_product", "dim_date")}
    load_star(spark, warehouse, golden.feeds(spark), LoadOptions(mode="replace"))
    c = counts(warehouse)
    assert c["fact_sustainability"] == 8 and c["etl_log"] == 3
    assert warehouse.visible("fact_sustainability").agg(F.max("fact_id")).first()[0] == 8
    for t, rows in dims_before.items():
        assert sorted(map(tuple, warehouse.visible(t).collect())) == rows


def test_failed_replace_keeps_previous_facts(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark))
    with pytest.raises(Stop):
        load_star(spark, warehouse, golden.feeds(spark), LoadOptions(mode="replace"),
                  on_stage=stop_after("facts"))
    assert counts(warehouse)["fact_sustainability"] == 8


def test_listed_only_rejects_unlisted_warehouse(spark, warehouse):
    options = LoadOptions(locations="listed_only")
    with pytest.raises(StarIntegrityError, match="location"):
        load_star(spark, warehouse, golden.feeds(spark), options)
    assert counts(warehouse)["fact_sustainability"] == 0
    assert [r["status"] for r in warehouse.visible("etl_log").collect()] == ["FAILED"]


def test_value_too_large_fails_whole_load(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark))
    waste = [golden.WASTE[0][:5] + (1000000.0,)] + golden.WASTE[1:]
    with pytest.raises(Exception, match="co2_kg"):
        load_star(spark, warehouse, golden.feeds(spark, waste=waste))
    assert counts(warehouse)["fact_sustainability"] == 8


def test_restate_run_replaces_only_its_days(spark, warehouse):
    load_star(spark, warehouse, golden.feeds(spark))
    # A corrected copy of the 2 October sales (made-up correction: units doubled).
    corrected = [r[:5] + (r[5] * 2,) + r[6:] for r in golden.SALES if r[0] == "2025-10-02"]
    load_star(spark, warehouse, golden.feeds(spark, sales=corrected), LoadOptions(mode="restate"))
    star = warehouse.visible_star()
    facts = star["fact_sustainability"].join(star["dim_date"], "date_id")
    units = {(str(r["full_date"]), r["location_id"], r["product_id"]): r["units_sold"] for r in facts.collect()}
    assert len(units) == 8 and facts.count() == 8
    assert units[("2025-10-02", 1, 1)] == 14 and units[("2025-10-02", 9, 1)] == 6
    assert units[("2025-10-01", 1, 1)] == 10 and units[("2025-11-13", 3, 2)] == 20


def test_a_load_stores_its_reconciled_rows_as_a_table(spark, warehouse, monkeypatch):
    """Checkpointed rows take several times the room of a table, and Spark computes them twice."""
    def checkpoint(*args, **kwargs):
        raise AssertionError("rows were checkpointed")
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint)
    assert load_star(spark, warehouse, golden.feeds(spark)).first()["records_processed"] == 8
