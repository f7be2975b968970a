"""Turns a table of documents into a training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their columns. `run`
writes every stage's result to the cluster's shared checkpoint folder and reads it back for the next one, so
a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm.benchmark_leaks import find_benchmark_items
from greenledger.llm.mixing import mix_sources
from greenledger.llm.near_duplicates import near_duplicates
from greenledger.llm.quality import score_quality
from greenledger.llm.queries import quality_model
from greenledger.llm.site_lines import drop_site_lines
from greenledger.session import store
from greenledger.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    scored = score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source repeat."""
    return drop_site_lines(docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each group of near duplicates, and all rows that have no near duplicate."""
    keyed = _keyed(docs)
    more = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).where("not kept")
    return keyed.join(more.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    # Only the text decides, so its hash stands for a document, also for one without a doc_id.
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    leaks = find_benchmark_items(keyed.select(F.col("_text").alias("doc_id"), "text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return keyed.join(leaks.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each."""
    keyed = _keyed(docs)
    taken = mix_sources(keyed, carry=("_row",)).where("copies > 0").select("_row", "copies")
    return keyed.join(taken, "_row").select("doc_id", *(c for c in docs.columns if c != "doc_id"), "copies")


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a key for each row, as rows may repeat a doc_id or have none. Stored, so that keys stay the same."""
    return store(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the mixed corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
