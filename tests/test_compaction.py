"""One run in place of many small ones: readers notice nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import SALES, feeds
from greenledger import jobs
from greenledger.plans.load import LoadOptions, load_star
from greenledger.plans.warehouse import DATA_TABLES, Warehouse


def seen(warehouse):
    return {t: sorted(map(tuple, warehouse.visible(t).collect())) for t in DATA_TABLES}


def test_readers_see_the_same_before_during_and_after(spark, scratch):
    f = feeds(spark)
    warehouse = Warehouse(spark, scratch)
    warehouse.create()
    for day in ("2025-10-01", "2025-10-02", "2025-11-13"):
        load_star(spark, warehouse, f.with_sales(f.sales.where(F.col("date") == day)), run_id=day)
    load_star(spark, warehouse, f.with_sales(f.sales.where("date = '2025-10-02'").limit(1)), LoadOptions(mode="restate"), run_id="again")
    before = seen(warehouse)

    log = warehouse.append_log
    states = []
    write = warehouse.write_run
    warehouse.write_run = lambda *args: (write(*args), states.append(seen(Warehouse(spark, scratch))))
    assert warehouse.compact("one")
    warehouse.write_run, warehouse.append_log = write, log
    assert len(states) == 7 and all(state == before for state in states)
    assert all(warehouse.visible_runs(t) == ["one"] for t in DATA_TABLES)
    assert {r.run_id for r in warehouse.unread_runs().collect()} == {"2025-10-01", "2025-10-02", "2025-11-13", "again"}
    assert not warehouse.compact("two") and seen(warehouse) == before

    # Later runs add to, restate or replace the compacted facts as usual.
    load_star(spark, warehouse, f.with_sales(f.sales.where("date = '2025-11-13'")), run_id="later")
    ids = [r.fact_id for r in warehouse.visible("fact_sustainability").collect()]
    highest = max(row[0] for row in before["fact_sustainability"])
    assert len(ids) == len(before["fact_sustainability"]) + 2 and sorted(ids)[-2:] == [highest + 1, highest + 2]
    load_star(spark, warehouse, f.with_sales(f.sales.where("date = '2025-11-13'")), LoadOptions(mode="restate"))
    assert warehouse.visible("fact_sustainability").count() == len(before["fact_sustainability"])
    load_star(spark, warehouse, f, LoadOptions(mode="replace"))
    assert warehouse.visible("fact_sustainability").agg(F.count("*"), F.max("fact_id")).first()[:] == (8, 8)


def test_sums_are_taken_over_without_adding_up_facts(spark, scratch, monkeypatch):
    f = feeds(spark)
    warehouse = Warehouse(spark, scratch)
    warehouse.create()
    for day in ("2025-10-01", "2025-10-02"):
        load_star(spark, warehouse, f.with_sales(f.sales.where(F.col("date") == day)), run_id=day)
    sums = lambda: sorted(map(str, warehouse.visible("fact_sums").collect()))
    before = sums()
    monkeypatch.setattr("greenledger.plans.warehouse._sums", lambda facts: 1 / 0)
    assert warehouse.compact("one") and sums() == before and before


def test_yearly_runs_become_one(spark, scratch):
    f = feeds(spark, sales=[(row[0].replace("2025-11", "2026-01"), *row[1:]) for row in SALES])
    for name, rows in (("sales_feed", f.sales), ("waste_feed", f.waste), ("energy_feed", f.energy), ("warehouse_meta", f.meta)):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(map(tuple, jobs.star_compaction(spark, scratch).collect())) == [
        ("dim_date", 3, 2, 1), ("dim_location", 3, 1, 1), ("dim_product", 3, 2, 1), ("fact_sustainability", 8, 2, 1)]
