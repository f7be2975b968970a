"""Runnable queries of this subpackage: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm.benchmark_leaks import find_benchmark_items
from greenledger.llm.licences import find_licences
from greenledger.llm.mixing import mix_sources
from greenledger.llm.near_duplicates import near_duplicates
from greenledger.llm.nearest import top_inner_products
from greenledger.llm.page_text import extract_text
from greenledger.llm.passages import remove_repeated_passages
from greenledger.llm.quality import QualityModel, fit_quality_model, score_quality
from greenledger.llm.site_lines import drop_site_lines
from greenledger.llm.token_pairs import align_tokens
from greenledger.llm.warc import normalize_archives, read_archives, write_archives
from greenledger.session import work_dir
from greenledger.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words long repeated passages take, and a digest of what is left."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words a mix of all sources by weight takes from it."""
    return mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


#: Rows whose labels the quality model never learns from.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """The quality model of `docs`, fitted on four fifths of the labels."""
    return fit_quality_model(docs, _table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score, and whether its label was held out of the fit."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, docs, tables_dir)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of near duplicates that it belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that many pages of their source repeat."""
    return drop_site_lines(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with their number and the largest share of one item held."""
    found = find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.count("*").alias("n_items"), F.max("share").alias("share"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner products."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as it is read back from normalised web archives."""
    folder = work_dir(spark, "warc")
    archives = write_archives(_table(spark, tables_dir, "pages"), f"{folder}/streams")
    return read_archives(normalize_archives(archives, f"{folder}/records")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how its tokens under two vocabularies overlap and how common those pairs are in the corpus.

    `tokenizers` is the folder of both vocabularies, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


#: The licence names that are reported place by place.
MAIN_LICENCES = "mit license", "apache license", "general public license"


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where the names of the main licences stand, the labels of all licences found, and the largest share of one of them."""
    found = find_licences(_table(spark, tables_dir, "documents"))
    main = F.filter("matches", lambda m: m["template"].isin(*MAIN_LICENCES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(main, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(main).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(main).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
