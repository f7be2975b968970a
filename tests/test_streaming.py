"""Streaming jobs over landing folders: each file once, resume after a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import golden
from greenledger.schemas import WASTE_FEED
from greenledger.streaming.monitor import monitor_waste_files, rejected_waste_report


def land(spark, rows, schema, folder, name, minute):
    stamp = dt.datetime(2025, 11, 20, 6, minute)
    df = spark.createDataFrame([tuple(r) + (name, stamp) for r in rows], schema)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def fact_multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_waste_monitor_counts_each_file_once(spark, scratch):
    landing = f"{scratch}/waste"
    land(spark, golden.WASTE[:4], WASTE_FEED, landing, "waste-1", 1)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    monitor_waste_files(spark, f"{landing}/*", sink, ckpt, max_files_per_trigger=1)
    land(spark, golden.WASTE[4:], WASTE_FEED, landing, "waste-2", 2)
    monitor_waste_files(spark, f"{landing}/*", sink, ckpt, max_files_per_trigger=1)
    monitor_waste_files(spark, f"{landing}/*", sink, ckpt)
    got = {r["src_file"]: (r["rows"], r["negative"], r["missing_waste"], r["missing_co2"])
           for r in rejected_waste_report(spark, sink).collect()}
    assert got == {"waste-1": (4, 1, 0, 1), "waste-2": (4, 1, 1, 1)}
    assert rejected_waste_report(spark, sink).where(F.col("arrived_at").isNull()).count() == 0
