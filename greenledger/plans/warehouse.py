"""A star-schema warehouse on plain Parquet with all-or-nothing publishing.

Every stored table lives under ``<root>/<table>/run_id=<run>/``. A load writes
its dimension rows and facts into its own run partitions and appends its
``etl_log`` row last; the log row is the commit record. Readers see:

* all log rows (a failed run is logged as FAILED),
* dimension rows of successful runs only,
* facts of successful runs from the latest successful ``replace`` run on,
  except facts of days that a later successful ``restate`` run replaced.

With its facts a run stores their sums per day and location and per day and product. Readers see sums of the same
runs and days as facts, so rollups (:mod:`greenledger.plans.rollups`) need not read the facts of a growing star.

Many small runs make reading slow, so :meth:`Warehouse.compact` writes what readers see as one run that
stands in for all before it. Nothing is deleted, and readers change over when its one-row record is there.

So a run that is in progress, crashed or failed is invisible, a retried run
simply overwrites its own partitions, and a ``replace`` load empties the fact
table for readers without deleting anything before it has succeeded. This
assumes a single writer at a time.
"""

from __future__ import annotations

import decimal
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.plans.user_sql import check_query
from greenledger.schemas import COMPACTED_RUNS, LOADED_PARTS, RESTATED_DAYS, RUN_FIGURES, RUN_SUMS, STAR_SCHEMAS

RUN_COLUMN = "run_id"
RESTATED = "restated_days"
LOADED = "loaded_parts"
FIGURES = "run_figures"
SUMS = "fact_sums"
COMPACTED = "compacted_runs"

# Tables beside the star that describe its runs.
RUN_TABLES = {RESTATED: RESTATED_DAYS, LOADED: LOADED_PARTS, FIGURES: RUN_FIGURES, SUMS: RUN_SUMS, COMPACTED: COMPACTED_RUNS}
DATA_TABLES = [table for table in STAR_SCHEMAS if table != "etl_log"]
FACT_TABLES = ("fact_sustainability", SUMS)


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(RUN_COLUMN, T.StringType())])


def _sums(facts: DataFrame) -> DataFrame:
    """Facts added up per day and location and per day and product (see :data:`greenledger.schemas.RUN_SUMS`).

    Measures are added as whole cents and whole units of 0.0001, which is exact and takes less room and time than decimals.
    """
    keys, measures = RUN_SUMS.names[:3], RUN_SUMS.fields[3:]
    units = {f.name: 10 ** getattr(f.dataType, "scale", 0) for f in measures}
    # A measure of at most 12 digits is exact as the nearest whole number of units of its double.
    whole = facts.select(*keys, *(F.rint(F.col(c).cast("double") * F.lit(float(n))).cast("long").alias(c)
                                   for c, n in units.items()))
    sums = whole.groupingSets([["date_id", "location_id"], ["date_id", "product_id"]], *keys).agg(*(F.sum(c).alias(c) for c in units))
    return sums.select(*keys, *((F.col(f.name).cast("decimal(20,0)") * F.lit(decimal.Decimal(1) / units[f.name])).cast(f.dataType).alias(f.name) for f in measures))


class Warehouse:
    """The five star tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def run_path(self, table: str, run_id: str) -> str:
        return f"{self.path(table)}/{RUN_COLUMN}={run_id}"

    def create(self) -> None:
        """Create the five tables if absent (an empty partitioned dataset each)."""
        for table in [*STAR_SCHEMAS, *RUN_TABLES]:
            empty = self.spark.createDataFrame([], _with_run(self._schema(table)))
            empty.write.mode("append").partitionBy(RUN_COLUMN).parquet(self.path(table))

    def _schema(self, table: str) -> T.StructType:
        return RUN_TABLES.get(table) or STAR_SCHEMAS[table]

    def stored(self, table: str) -> DataFrame:
        """Every stored row of a table, of every run, with its run_id."""
        return (self.spark.read.schema(_with_run(self._schema(table)))
                .option("basePath", self.path(table)).parquet(self.path(table)))

    def run_rows(self, table: str, run_id: str) -> DataFrame:
        """The rows one run wrote into a table (visible or not)."""
        return self.stored(table).where(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)

    def write_run(self, table: str, run_id: str, df: DataFrame) -> None:
        """Write (or overwrite) one run's rows of a data table."""
        cols = [f.name for f in self._schema(table).fields]
        # Facts are many, and never the side of a join whose file size lets Spark broadcast it.
        codec = "zstd" if table in FACT_TABLES else None
        df.select(*cols).write.mode("overwrite").parquet(self.run_path(table, run_id), compression=codec)

    def append_log(self, run_id: str, row: DataFrame) -> None:
        """Append a log row for a run (the commit record of a successful run)."""
        cols = [f.name for f in STAR_SCHEMAS["etl_log"].fields]
        row.select(*cols).write.mode("append").parquet(self.run_path("etl_log", run_id))

    def log(self) -> DataFrame:
        """All log rows, with run_id."""
        return self.stored("etl_log")

    def successful_runs(self) -> DataFrame:
        return (self.log().where(F.col("status") == "SUCCESS")
                .groupBy(RUN_COLUMN).agg(F.min("log_id").alias("log_id"), F.first("mode").alias("mode")))

    def succeeded(self, run_id: str) -> DataFrame:
        """The SUCCESS log rows of a run (empty when it has not succeeded)."""
        return self.log().where((F.col(RUN_COLUMN) == run_id) & (F.col("status") == "SUCCESS"))

    def _readable_runs(self, table: str) -> DataFrame:
        """run_id, log_id and mode of the runs whose rows of ``table`` readers see, one row each.

        A compacted run stands in the place of the last run that it holds. There is one row per load since then. The
        window runs over the log, one row per run.
        """
        columns = [RUN_COLUMN, "log_id", "mode", "holds_others"]
        runs = self.successful_runs().withColumn("holds_others", F.lit(False)).select(*columns).union(
            self.stored(COMPACTED).select(RUN_COLUMN, "through_log_id", F.lit("append"), F.lit(True)))
        latest = lambda rows: F.coalesce(F.max(F.when(rows, F.col("log_id"))).over(Window.partitionBy()), F.lit(0))
        reload = latest(F.col("mode") == "replace") if table in FACT_TABLES else F.lit(0)
        runs = runs.withColumns({"compacted": latest(F.col("holds_others")), "reload": reload})
        # A reload after the last compaction hides the compacted facts as well.
        read = F.when(F.col("holds_others"), (F.col("log_id") == F.col("compacted")) & (F.col("reload") <= F.col("compacted"))).otherwise(
            F.col("log_id") > F.greatest(F.col("compacted"), F.col("reload") - 1))
        return runs.where(read).select(RUN_COLUMN, "log_id", "mode")

    def visible_runs(self, table: str) -> list[str]:
        """Run ids whose rows of ``table`` readers see (one per load since the last compaction: a short list)."""
        return [r[RUN_COLUMN] for r in self._readable_runs(table).select(RUN_COLUMN).collect()]

    def visible(self, table: str) -> DataFrame:
        """What readers see of a table (see module docstring).

        The visible runs are a partition filter, so only their folders are read.
        """
        if table == "etl_log":
            return self.log().drop(RUN_COLUMN)
        return self._visible_by_run(table).drop(RUN_COLUMN)

    def _visible_by_run(self, table: str) -> DataFrame:
        runs = self.visible_runs(table)
        rows = self.stored(table).where(F.col(RUN_COLUMN).isin(runs))
        return self._without_restated_days(rows, runs) if table in FACT_TABLES else rows

    def _without_restated_days(self, facts: DataFrame, runs: list[str]) -> DataFrame:
        """Drop facts, or sums of facts, of days that a later successful restating run replaced."""
        order = self._readable_runs("fact_sustainability")
        restating = order.where(F.col("mode") == "restate")
        if restating.isEmpty():
            return facts
        # The last restating run per day: at most one row per calendar day.
        replaced = (self.stored(RESTATED).where(F.col(RUN_COLUMN).isin(runs)).join(restating, RUN_COLUMN)
                    .groupBy(F.col("date_id").alias("_day")).agg(F.max("log_id").alias("_by")))
        tagged = facts.join(F.broadcast(order.select(RUN_COLUMN, F.col("log_id").alias("_own"))), RUN_COLUMN)
        later = (tagged.date_id == replaced._day) & (replaced._by > tagged._own)
        return tagged.join(F.broadcast(replaced), later, "left_anti").drop("_own")

    def highest_fact_id(self) -> int:
        """The highest fact id that readers see, from the figures of the runs: no facts are read."""
        figures = self.stored(FIGURES).where(F.col(RUN_COLUMN).isin(self.visible_runs("fact_sustainability")))
        return figures.agg(F.coalesce(F.max("highest_fact_id"), F.lit(0))).first()[0]

    def write_facts(self, run_id: str, facts: DataFrame, sums: DataFrame | None = None) -> int:
        """Write one run's facts, their sums and, counted on the way, its figures; returns the number of facts.

        ``sums`` may supply the sums, where they are known already.
        """
        seen = Observation()
        self.write_run("fact_sustainability", run_id, facts.observe(
            seen, F.count(F.lit(1)).alias("facts"), F.coalesce(F.max("fact_id"), F.lit(0)).alias("highest_fact_id")))
        figures = self.spark.createDataFrame([(seen.get["facts"], seen.get["highest_fact_id"])], RUN_FIGURES)
        self.write_run(FIGURES, run_id, figures.coalesce(1))
        self.write_run(SUMS, run_id, _sums(self.run_rows("fact_sustainability", run_id)) if sums is None else sums)
        return seen.get["facts"]

    def compact(self, run_id: str) -> bool:
        """Store what readers see as the one run ``run_id`` that they read instead from then on.

        Readers see the same rows before, during and after. Returns False, and writes nothing, if they read one run already.
        """
        last = self.successful_runs().agg(F.max("log_id")).first()[0]
        if all(len(self.visible_runs(table)) <= 1 for table in DATA_TABLES):
            return False
        for table in DATA_TABLES:
            rows = self.visible(table).hint("rebalance")  # few large files in place of many small ones
            if table == "fact_sustainability":
                self.write_facts(run_id, rows, self.visible(SUMS).hint("rebalance"))
            else:
                self.write_run(table, run_id, rows)
        self.write_run(COMPACTED, run_id, self.spark.createDataFrame([(last,)], COMPACTED_RUNS).coalesce(1))
        return True

    def runs_read(self) -> DataFrame:
        """table_name, rows and runs: what readers see of each data table, and the number of runs that hold these rows."""
        return reduce(DataFrame.unionByName, [
            self._visible_by_run(t).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(RUN_COLUMN).alias("runs"))
            .select(F.lit(t).alias("table_name"), "rows", "runs") for t in DATA_TABLES])

    def unread_runs(self) -> DataFrame:
        """table_name and run_id of stored runs that no reader uses: failed, replaced or compacted ones."""
        return reduce(DataFrame.unionByName, [
            self.stored(t).where(~F.col(RUN_COLUMN).isin(self.visible_runs(t))).select(F.lit(t).alias("table_name"), RUN_COLUMN).distinct()
            for t in DATA_TABLES])

    def visible_star(self) -> dict[str, DataFrame]:
        return {table: self.visible(table) for table in STAR_SCHEMAS}

    def query(self, statement: str) -> DataFrame:
        """The result of a user's ``SELECT`` over the five star tables, as readers see them.

        The statement is checked first (:func:`greenledger.plans.user_sql.check_query`) and runs in a session of its own, which
        knows no other temporary tables or functions.
        """
        session = self.spark.newSession()
        for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
            session.conf.set(key, self.spark.conf.get(key))
        check_query(session, statement, {*STAR_SCHEMAS})
        for table, rows in Warehouse(session, self.root).visible_star().items():
            rows.createOrReplaceTempView(table)
        return session.sql(statement)

    def row_counts(self) -> DataFrame:
        """table_name, rows that readers see, for the five tables."""
        parts = [self.visible(t).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(t).alias("table_name"), "rows") for t in STAR_SCHEMAS]
        return reduce(DataFrame.unionByName, parts)
