"""Restating loaded facts when late feed rows arrive.

Facts are first loaded from the rows that had landed by a cutoff. Rows that
land later may belong to any earlier day; every day they carry (in any feed)
is "touched". The facts of touched days are rebuilt from all rows of those
days (CO2 medians from the whole waste feed), and facts of other days are
kept as first loaded. Touched days form a small set (one row per calendar
day), so it is broadcast into the semi and anti joins.

:func:`load_then_restate` does this in a warehouse with two ordinary runs
(the second in ``restate`` mode).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.functions import parse_compact_date, parse_day_first_date, parse_iso_date
from greenledger.plans.load import LoadOptions, load_star
from greenledger.plans.star import build_star, facts_by_day
from greenledger.plans.warehouse import Warehouse
from greenledger.sources.tables import Feeds


def arrived_before(feeds: Feeds, cutoff: dt.datetime) -> Feeds:
    """The rows of each feed that had landed before ``cutoff``."""
    before = F.col("arrived_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return Feeds(feeds.sales.where(before), feeds.waste.where(before), feeds.energy.where(before),
                 feeds.meta)


def touched_days(feeds: Feeds, cutoff: dt.datetime) -> DataFrame:
    """Distinct event days carried by rows landing at or after ``cutoff``."""
    late = F.col("arrived_at") >= F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    days = (feeds.sales.where(late).select(parse_iso_date(F.col("date")).alias("day"))
            .unionByName(feeds.waste.where(late).select(parse_compact_date(F.col("trans_date")).alias("day")))
            .unionByName(feeds.energy.where(late).select(
                parse_day_first_date(F.col("report_date")).alias("day"))))
    return days.distinct()


def load_then_restate(spark: SparkSession, warehouse: Warehouse, feeds: Feeds,
                      cutoff: dt.datetime) -> None:
    """Load the rows landed before ``cutoff``, then restate the days later rows touch.

    Both steps are ordinary warehouse runs: an append of the early rows and a
    ``restate`` run over the sales of the touched days (with the whole waste
    and energy feeds), after which readers see the restated facts for those
    days and the first facts for all others.
    """
    load_star(spark, warehouse, arrived_before(feeds, cutoff))
    touched = F.broadcast(touched_days(feeds, cutoff).select(
        F.date_format("day", "yyyy-MM-dd").alias("date")))
    late_sales = feeds.sales.join(touched, "date", "left_semi")
    load_star(spark, warehouse, feeds.with_sales(late_sales), LoadOptions(mode="restate"))
