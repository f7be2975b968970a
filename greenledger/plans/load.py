"""Loading one run of reconciled feeds into the warehouse.

A run reconciles the feeds once (stored in the shared checkpoint
folder, so every later step and any task retry reads the same rows), inserts
absent dimension members, writes its facts with dense ids, checks keys and
references, and appends its log row last. Any error appends a FAILED log row
instead, and nothing of the run becomes visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenledger.operators import dimensions as dims
from greenledger.operators.facts import fact_columns, load_time_literal, with_dense_ids
from greenledger.operators.quality import fact_orphans, integrity_checks, orphan_keys
from greenledger.operators.reconcile import reconcile
from greenledger.operators.waste import negative_count
from greenledger.plans.warehouse import RESTATED, RUN_COLUMN, Warehouse
from greenledger.schemas import ETL_LOG
from greenledger.session import checkpoint_root, store
from greenledger.sources.tables import Feeds


@dataclass(frozen=True)
class LoadOptions:
    """How a load behaves; the defaults are those of the batch load from files."""

    source: str = "all_sources"
    message: str = "Loaded {n} fact records"
    mode: str = "append"            # "append" keeps earlier facts; "replace" supersedes them;
                                    # "restate" supersedes earlier facts of the days it loads
    locations: str = "default"      # "default": unlisted warehouses get the label; "listed_only"
    unknown_label: str = "Unknown"
    energy_divisor: int = 5


class StarIntegrityError(RuntimeError):
    """Raised when a run's star rows break a key, reference or column rule."""


def new_run_id() -> str:
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _log_row(spark: SparkSession, log_id: int, run_time: dt.datetime, options: LoadOptions,
             processed: int, failed: int, status: str, message: str) -> DataFrame:
    return spark.createDataFrame(
        [(log_id, run_time, options.source, processed, failed, status, message,
          options.mode)], ETL_LOG)


def _message(template: str, n: F.Column, file: F.Column) -> F.Column:
    """The log message template with {n} and {file} filled from columns."""
    parts: list[F.Column] = []
    rest = template
    while rest:
        positions = [(rest.find(token), token) for token in ("{n}", "{file}") if token in rest]
        if not positions:
            parts.append(F.lit(rest))
            break
        at, token = min(positions)
        if at:
            parts.append(F.lit(rest[:at]))
        parts.append((n if token == "{n}" else file).cast("string"))
        rest = rest[at + len(token):]
    return F.concat(*parts)


def _next_log_id(warehouse: Warehouse) -> int:
    return warehouse.log().agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0] + 1


def _union(*frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def load_star(spark: SparkSession, warehouse: Warehouse, feeds: Feeds,
              options: LoadOptions = LoadOptions(), run_id: str | None = None,
              on_stage: Callable[[str], None] | None = None, raise_on_failure: bool = True,
              cleaned_waste: DataFrame | None = None, failed_count: int | None = None,
              log_per: str | None = None, reconciled: DataFrame | None = None,
              log_failure: bool = True, typed_energy: DataFrame | None = None,
              only_sale_days: bool = False) -> DataFrame:
    """Run one load and return its log row(s) as stored.

    ``cleaned_waste`` and ``typed_energy`` may supply prepared sides. With
    ``only_sale_days``, for sales of some days only, the run joins no other days
    of them (and reads no others where they are stored partitioned by day).
    ``on_stage`` is called with the name of each finished stage
    ("reconciled", "dimensions", "facts", "checked"); an exception it raises
    fails the run like any other error. ``log_per="src_file"`` writes one log
    row per sales landing file instead of one per run. ``reconciled`` may
    supply stored reconciled rows (the feeds' sales, waste and energy are then
    not read). With ``log_failure=False`` an error is raised without a FAILED
    log row (for an attempt that will be retried). Re-running a run id that
    already succeeded changes nothing and returns its log rows.
    """
    run_id = run_id or new_run_id()
    done = warehouse.succeeded(run_id)
    if done.limit(1).count() > 0:
        return done.drop(RUN_COLUMN)
    run_time = dt.datetime.now()
    stage = on_stage or (lambda name: None)
    try:
        checkpoint_root(spark)
        if reconciled is None:
            carry = (log_per, "arrived_at") if log_per else ()
            reconciled = store(reconcile(feeds.sales, feeds.waste, feeds.energy, options.energy_divisor,
                                         carry=carry, cleaned_waste=cleaned_waste, typed_energy=typed_energy,
                                         only_sale_days=only_sale_days), "reconciled")
        failed = failed_count if failed_count is not None else negative_count(feeds.waste).first()[0]
        stage("reconciled")

        # Dimensions: insert members whose keys are not stored yet.
        if options.locations == "listed_only":
            incoming_loc = dims.dim_location_listed_only(dims.on_first_day(reconciled, "warehouse_name"), feeds.meta)
        else:
            incoming_loc = dims.dim_location(dims.on_first_day(reconciled, "warehouse_id"), feeds.meta, options.unknown_label)
        seen_loc = warehouse.visible("dim_location")
        warehouse.write_run("dim_location", run_id,
                            dims.insert_if_absent(seen_loc, incoming_loc, "location_id"))
        seen_prod = warehouse.visible("dim_product")
        incoming_prod = dims.dim_product(dims.on_first_day(reconciled, "product_id"))
        warehouse.write_run("dim_product", run_id, dims.insert_if_absent(seen_prod, incoming_prod, "product_id"))
        seen_date = warehouse.visible("dim_date")
        days = reconciled.select(F.col("sale_date").alias("full_date"))
        warehouse.write_run("dim_date", run_id, dims.new_dates(seen_date, days))
        all_dims = {t: _union(warehouse.visible(t), warehouse.run_rows(t, run_id))
                    for t in ("dim_location", "dim_product", "dim_date")}
        stage("dimensions")

        if options.locations == "listed_only":  # warehouses may lack a row: known before any fact is written
            places = reconciled.select(F.col("warehouse_id").alias("location_id"))
            unplaced = orphan_keys(places, all_dims["dim_location"], "location_id", "location_id")
            rows, example = unplaced.agg(F.sum("facts"), F.min("location_id")).first()
            if rows:
                raise StarIntegrityError(_failed_checks([f"orphan_location ({rows} rows)", _missing("location", example)]))

        # Facts, numbered after the visible facts (or from 1 for a replace).
        start = 0 if options.mode == "replace" else warehouse.highest_fact_id()
        facts = with_dense_ids(fact_columns(reconciled, all_dims["dim_date"], run_time),
                               "fact_id", start)
        processed = warehouse.write_facts(run_id, facts)
        if options.mode == "restate":
            restated = reconciled.select(F.col("sale_date").alias("full_date")).distinct().join(
                F.broadcast(all_dims["dim_date"].select("full_date", "date_id")), "full_date")
            warehouse.write_run(RESTATED, run_id, restated)
        stage("facts")

        written = warehouse.run_rows("fact_sustainability", run_id)
        _check_run(spark, {**all_dims, "fact_sustainability": written, "etl_log": warehouse.visible("etl_log")})
        stage("checked")

        if log_per:
            # Every reconciled row is one fact, and every sales row is among them.
            per_file = reconciled.groupBy(log_per).agg(F.count(F.lit(1)).alias("_n"), F.min("arrived_at").alias("_landed"))
            order = Window.orderBy("_landed", log_per)  # one row per landing file of the run
            rows = per_file.select(
                (F.lit(_next_log_id(warehouse)) - 1 + F.row_number().over(order)).cast("long").alias("log_id"),
                load_time_literal(run_time).alias("run_time"),
                F.lit(options.source).alias("source"), F.col("_n").cast("int").alias("records_processed"),
                F.lit(0).alias("records_failed"), F.lit("SUCCESS").alias("status"),
                _message(options.message, F.col("_n"), F.col(log_per)).alias("message"),
                F.lit(options.mode).alias("mode"))
            warehouse.append_log(run_id, rows)
        else:
            warehouse.append_log(run_id, _log_row(
                spark, _next_log_id(warehouse), run_time, options, processed, failed, "SUCCESS",
                options.message.format(n=processed)))
    except Exception as error:  # every failure is logged, then re-raised if asked
        if not log_failure:
            raise
        warehouse.append_log(run_id, _log_row(
            spark, _next_log_id(warehouse), run_time, options, 0, 0, "FAILED", str(error)))
        if raise_on_failure:
            raise
        return warehouse.log().where(
            (F.col(RUN_COLUMN) == run_id) & (F.col("status") == "FAILED")).drop(RUN_COLUMN)
    return warehouse.succeeded(run_id).drop(RUN_COLUMN)


def record_failure(spark: SparkSession, warehouse: Warehouse, run_id: str, options: LoadOptions,
                   error: BaseException, run_time: dt.datetime | None = None) -> DataFrame:
    """Append a FAILED log row for a run that failed outside :func:`load_star`."""
    warehouse.append_log(run_id, _log_row(spark, _next_log_id(warehouse), run_time or dt.datetime.now(),
                                          options, 0, 0, "FAILED", str(error)))
    return warehouse.log().where(
        (F.col(RUN_COLUMN) == run_id) & (F.col("status") == "FAILED")).drop(RUN_COLUMN)


def _check_run(spark: SparkSession, star: dict[str, DataFrame]) -> None:
    """Refuse to publish a run unless every integrity check of the star finds nothing.

    The error names each failed check, with an example of missing keys.
    """
    failed = integrity_checks(spark, star).where(F.col("violations") > 0).collect()
    if failed:
        missing = (fact_orphans(star["fact_sustainability"], star).groupBy("dimension")
                   .agg(F.min("key_value").alias("example")).collect())
        detail = [f"{r['check_name']} ({r['violations']} rows)" for r in failed]
        detail += [_missing(r["dimension"], r["example"]) for r in missing]
        raise StarIntegrityError(_failed_checks(detail))


def _missing(dimension: str, example: int) -> str:
    return f"{dimension} key {example} and others missing for facts"


def _failed_checks(detail: list[str]) -> str:
    return "star integrity check failed: " + "; ".join(detail)
