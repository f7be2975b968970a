"""Streaming quality monitor of waste landing files.

Each micro-batch is reduced to one row per landing file (rows, negative
waste, missing waste, missing CO2) and written to the batch's own partition
of the sink, overwriting it on a replay, so a restart neither loses nor
double counts a file. No streaming state is kept: the report re-aggregates
the (small) per-file rows of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.functions import nan_to_null
from greenledger.schemas import WASTE_FEED


def per_file_quality(waste: DataFrame) -> DataFrame:
    waste_kg = nan_to_null(F.col("waste_kg"))
    return waste.groupBy("src_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(waste_kg < 0).alias("negative"), F.count_if(waste_kg.isNull()).alias("missing_waste"),
        F.count_if(nan_to_null(F.col("co2_kg")).isNull()).alias("missing_co2"))


def monitor_waste_files(spark: SparkSession, waste_path: str, sink_dir: str,
                        stream_checkpoint: str, max_files_per_trigger: int = 64,
                        source_format: str = "parquet") -> None:
    """Process every waste landing file not seen yet, then stop (available-now trigger)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_file_quality(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    stream = (spark.readStream.schema(WASTE_FEED).format(source_format)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(waste_path))
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", stream_checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def rejected_waste_report(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per landing file seen so far."""
    rows = spark.read.parquet(sink_dir)
    return rows.groupBy("src_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.sum("rows").cast("long").alias("rows"),
        F.sum("negative").cast("long").alias("negative"),
        F.sum("missing_waste").cast("long").alias("missing_waste"),
        F.sum("missing_co2").cast("long").alias("missing_co2"))
